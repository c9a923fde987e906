"""Streaming jobs over records arriving in the collection."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludex.operators.ordering import OrderedGroups, highest, lowest
from ludex.operators.skew import find_skewed_keys
from ludex.plans.upsert import UpsertCatalog
from ludex.schemas import (
    BOOLEAN,
    DOCUMENT_SCHEMA,
    DOUBLE,
    PRICE_PAID,
    TEXT,
    TIME,
    struct,
)
from ludex.scratch import materialize
from ludex.session import run_concurrently
from ludex.sources import folders
from ludex.sources.keyed_tables import KeyedTables
from ludex.streaming.runner import MicroBatch, Inbox

_ALERT_SCHEMA = struct(
    record_id=TEXT,
    source_key=TEXT,
    scraped_at=TIME,
    old_price=DOUBLE,
    new_price=DOUBLE,
    all_time_low=BOOLEAN,
)
_PRICE_STATE_SCHEMA = struct(source_key=TEXT, scraped_at=TIME, price=DOUBLE, low=DOUBLE)


def stream_catalog(
    spark: SparkSession, inbox: Inbox, catalog: UpsertCatalog
) -> StreamingQuery:
    """Upsert incoming records into ``catalog``. Records may arrive in any order, and batch replays are idempotent."""
    return inbox.start(
        inbox.read(spark, DOCUMENT_SCHEMA), lambda batch: catalog.load(batch.rows)
    )


def stream_price_drops(
    spark: SparkSession, inbox: Inbox, output_path: str
) -> StreamingQuery:
    """Append an alert whenever a fresh record has a lower price than the title's previous fresh record.

    Records must arrive in ``record_id`` order. A record is fresh if it was scraped later than all
    preceding records for its title. Each title's latest and lowest prices are stored in a table in the
    checkpoint directory rather than in per-key state, so a skewed title's rows can be split across tasks.
    """
    price = F.col(PRICE_PAID)
    prices_df = inbox.read(spark, DOCUMENT_SCHEMA).select(
        "record_id", "source_key", "scraped_at", price.alias("price")
    )
    state_path = f"{inbox.checkpoint}/known_prices"
    state = KeyedTables(
        spark,
        state_path,
        {"prices": _PRICE_STATE_SCHEMA},
        ["source_key"],
        looked_up=["prices"],
    )

    def process_batch(batch: MicroBatch) -> None:
        fresh_df = materialize(
            _get_fresh_prices(
                batch.rows, state.read("prices", before=batch.number, only=batch.rows)
            )
        )
        alerts_df = fresh_df.filter(F.col("price") < F.col("old_price")).withColumns(
            {
                "new_price": F.col("price"),
                "all_time_low": F.col("price") < F.col("old_low"),
            }
        )
        latest_df = fresh_df.groupBy("source_key").agg(
            F.max("scraped_at").alias("scraped_at"),
            F.max_by("price", "scraped_at").alias("price"),
            F.min(F.least("price", "old_low")).alias("low"),
        )
        append_alerts = partial(
            folders.append_rows,
            alerts_df.select(*_ALERT_SCHEMA.names),
            output_path,
            batch.load,
        )
        run_concurrently(
            spark,
            [append_alerts, partial(state.upsert, {"prices": latest_df}, batch.number)],
        )

    return inbox.start(prices_df.dropna(), process_batch)


def read_price_drops(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the alerts written by ``stream_price_drops``."""
    return folders.read_loads(spark, output_path, _ALERT_SCHEMA)


def _get_fresh_prices(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the batch's fresh records, each with the latest and lowest fresh prices that precede it.

    A title's state row has a null ``record_id``, so it sorts before the title's new records.
    """
    scraped_at = F.col("scraped_at")
    history_df = state_df.unionByName(
        batch_df.withColumn("low", F.col("price")), allowMissingColumns=True
    )
    is_fresh = F.col("newest").isNull() | (scraped_at > F.col("newest"))
    windowed = (
        OrderedGroups.of(
            history_df,
            ["source_key"],
            ["record_id"],
            sliced=bool(find_skewed_keys(batch_df, ["source_key"])),
        )
        .looking_back(newest=highest(scraped_at))
        .looking_back(
            previous=highest(F.when(is_fresh, F.struct(scraped_at, "price"))),
            old_low=lowest(F.when(is_fresh, F.col("low"))),
        )
    )
    fresh_df = windowed.rows.filter(is_fresh & F.col("record_id").isNotNull())
    return fresh_df.select(
        *batch_df.columns, F.col("previous.price").alias("old_price"), "old_low"
    )
