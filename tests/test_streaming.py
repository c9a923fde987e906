"""Test that streams write each result exactly once, even when a micro-batch is replayed after a restart."""

from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from ludex.plans.upsert import UpsertCatalog
from ludex.queries.links_sql import FILTER_ALLOWED_DOMAINS, FILTER_ROBOTS_RULES
from ludex.sources.lookups import WantedKeys
from ludex.sources.record_files import read_csv, read_jsonl
from ludex.streaming import replay
from ludex.streaming.documents import stream_catalog
from ludex.streaming.runner import Inbox
from tests.support import (
    Stopped,
    assert_same_rows,
    document,
    to_rows,
    run_sql,
    write_table,
)

ALLOWED_LINKS_SQL = f"SELECT * FROM ({FILTER_ALLOWED_DOMAINS}) SEMI JOIN ({FILTER_ROBOTS_RULES}) USING (row_id)"


@pytest.fixture
def second_batch_comes_twice(monkeypatch):
    """Fail each query after it writes its second micro-batch but before the checkpoint commit, then restart it."""
    original_start = Inbox.start

    def start_with_restart(inbox, results, store):
        def write_then_fail(batch):
            store(batch)
            if batch.number == 1:
                raise Stopped

        first_query = original_start(inbox, results, write_then_fail)
        try:
            first_query.awaitTermination()
        except StreamingQueryException as exc:
            assert "Stopped" in str(exc)
            return original_start(inbox, results, store)
        return first_query

    monkeypatch.setattr(Inbox, "start", start_with_restart)


def check_queue(queue, data_dir):
    allowed_links = to_rows(run_sql(data_dir, ALLOWED_LINKS_SQL))
    assert all(request in allowed_links for request in to_rows(queue))
    distinct_links = run_sql(
        data_dir,
        f"SELECT DISTINCT crawl_id, source_key, host FROM ({ALLOWED_LINKS_SQL})",
    )
    assert_same_rows(queue.drop(["row_id"]), distinct_links)


@pytest.fixture
def deliveries_in_any_order(monkeypatch):
    """Simulate out-of-order arrival by assigning rows to batches by a hash of all columns instead of by ID range."""
    monkeypatch.setattr(
        replay,
        "_delivery_no",
        lambda df, _, n_batches: F.pmod(F.hash(*df.columns), F.lit(n_batches)),
    )


def test_key_lookup_is_used_only_when_batch_is_smaller_than_catalog(
    spark, tmp_path, monkeypatch
):
    def make_record(record_id, day, **overrides):
        return (
            document(
                record_id, source_key="moss", scraped_at=day and datetime(2024, 1, day)
            )
            | overrides
        )

    def track_lookup(rows, keys):
        lookups.append(WantedKeys(rows, keys))
        return lookups[-1]

    lookups = []
    other_records = [document(i) for i in range(100, 1100)]
    monkeypatch.setattr("ludex.sources.keyed_tables.WantedKeys", track_lookup)
    batches = [
        [make_record(1, None)],
        [
            make_record(2, 10),
            *[make_record(3, 20, name=None)] * 2,
            make_record(4, 30, source_key=None),
            *other_records,
        ],
        [make_record(5, 15), make_record(6, 5)],
    ]
    catalog = UpsertCatalog(spark, f"{tmp_path}/catalog")
    inbox = Inbox(f"{tmp_path}/inbox", f"{tmp_path}/progress")
    for batch_id, rows in enumerate(batches):
        write_table(tmp_path / "inbox" / f"{batch_id}.parquet", "game_records", rows)
        stream_catalog(spark, inbox, catalog).awaitTermination()
    titles = {title.source_key: title for title in catalog.read().collect()}
    assert len(titles) == len(other_records) + 1
    assert (
        titles["moss"].name,
        titles["moss"].first_seen_at.day,
        titles["moss"].last_seen_at.day,
    ) == (None, 5, 20)
    assert [row.reason for row in catalog.set_aside().collect()] == ["no_source_key"]
    assert [lookup.n_rows for lookup in lookups] == [2]
