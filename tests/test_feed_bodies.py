"""Tests for memory usage when building feed files, using synthetic entries."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludex.schemas import RECORD_FIELDS
from ludex.sources.record_files import _pack_bodies, export_csv_feed, export_json_feed


def test_single_emoji_does_not_inflate_feed_memory_usage():
    entries = ["😀", *["x" * 1000] * 2000]
    batches = pa.table({"crawl_id": [1] * len(entries), "entry": entries}).to_batches(
        100
    )
    tracemalloc.start()
    try:
        (packed_batch,) = _pack_bodies(("[", ",", "]"), 3_000_000, iter(batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert packed_batch.to_pylist() == [
        {"crawl_id": 1, "body": f"[{','.join(entries)}]"}
    ]
    assert peak_bytes < 3 * packed_batch.nbytes


@pytest.mark.parametrize("export", [export_csv_feed, export_json_feed])
def test_export_limits_arrow_input_batch_size(spark, tmp_path, monkeypatch, export):
    def count_records(layout, max_characters, batches):
        for batch in batches:
            yield pa.record_batch({"crawl_id": [1], "body": [str(batch.num_rows)]})

    monkeypatch.setattr("ludex.sources.record_files._pack_bodies", count_records)
    fields = dict.fromkeys(RECORD_FIELDS, F.lit("")) | {
        "description": F.repeat(F.lit("x"), 100_000)
    }
    records_df = (
        spark.newSession()
        .range(200, numPartitions=1)
        .withColumns({"crawl_id": F.lit(1), **fields})
    )
    export(records_df, str(tmp_path))
    batch_sizes = [int(path.read_text()) for path in tmp_path.rglob("part-*")]
    assert sum(batch_sizes) == 200 and max(batch_sizes) <= 50
