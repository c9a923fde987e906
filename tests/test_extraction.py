"""Tests for batch sizes and memory usage during extraction, using synthetic pages."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from ludex.operators.extraction import _scan_batches, extract
from ludex.operators.markup import Field, PageScanner

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_scan_limits_output_batch_size_without_dropping_rows():
    listing = "".join(f"<li><b>{pos}</b></li>" for pos in range(1300))
    pages = pa.record_batch(
        {
            "page_id": [7, 8, 9],
            "layouts": [["list"]] * 3,
            "html": [listing, None, listing],
        }
    )
    scanners = {"list": (PageScanner([Field("b")], "li"), ["name"])}
    batches = list(
        _scan_batches(scanners, ["page_id", "layout", "pos", "name"], iter([pages]))
    )
    assert max(batch.num_rows for batch in batches) <= 1000
    assert pa.Table.from_batches(batches).to_pylist() == [
        {"page_id": page_id, "layout": "list", "pos": pos, "name": [str(pos)]}
        for page_id in (7, 9)
        for pos in range(1300)
    ]


def test_extract_limits_arrow_input_batch_size(spark, monkeypatch):
    def count_pages(scanners, names, batches):
        for batch in batches:
            yield pa.record_batch(
                [["page"], pa.array([batch.num_rows], pa.int32())], names
            )

    monkeypatch.setattr("ludex.operators.extraction._scan_batches", count_pages)
    pages_df = (
        spark.newSession()
        .range(200, numPartitions=1)
        .select(F.repeat(F.lit("x"), 100_000).alias("html"))
    )
    batch_sizes = [row.pos for row in extract(pages_df, [], {}, rows="li").collect()]
    assert sum(batch_sizes) == 200 and max(batch_sizes) <= 50


def test_extract_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "1000")
    extract(
        session.range(1).select(F.lit("<p>x").alias("html")), [], {"text": Field("p")}
    )
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "1000"


def test_scans_entire_long_page_with_peak_memory_below_page_size():
    html = "<p>first</p><table>" + "<td>12</td>" * 20_000 + "</table><p>1 < 2 <"
    tracemalloc.start()
    try:
        records = PageScanner([Field("p")]).scan(html)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert records == [[["first", "1 < 2 <"]]]
    assert peak_bytes < len(html)
