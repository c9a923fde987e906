"""Replay a stored table through a streaming job, for backfills and for testing a job on past crawls."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludex.scratch import new_scratch_path, scratch_scope
from ludex.session import temporary_settings, get_unset_settings
from ludex.sources import folders
from ludex.streaming.runner import Inbox

NUM_DELIVERIES = 3

_BOUNDARY_SAMPLE_SIZE = 1000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

StartJob = Callable[[Inbox], StreamingQuery]


def replay_table(
    rows: DataFrame,
    order_column: str,
    start: StartJob,
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Deliver all ``rows``, unchanged, as Parquet files in ascending ranges of ``order_column``.

    The job is started after each delivery and processes all available data, as a scheduled job would.
    """
    deliveries_df = rows.withColumn(
        "delivery", _delivery_no(rows, order_column, num_deliveries)
    )
    _replay_deliveries(
        rows.sparkSession, deliveries_df.write.partitionBy("delivery").parquet, start
    )


def replay_dump_files(
    files_df: DataFrame, start: StartJob, num_deliveries: int = NUM_DELIVERIES
) -> None:
    """Replay dump files like ``replay_table``, writing each row's ``body`` as a separate text file."""
    deliveries_df = files_df.select(
        _delivery_no(files_df, "file_id", num_deliveries).alias("delivery"),
        "crawl_id",
        "file_id",
        "body",
    )
    _replay_deliveries(
        files_df.sparkSession,
        deliveries_df.write.partitionBy("delivery", "crawl_id", "file_id").text,
        start,
    )


def _delivery_no(rows: DataFrame, order_column: str, num_deliveries: int) -> Column:
    """Assign rows to ranges of roughly equal size. Boundaries come from a sample to avoid a full sort."""
    sample = sorted(
        row[0]
        for row in rows.select(order_column)
        .orderBy(F.xxhash64(order_column))
        .take(_BOUNDARY_SAMPLE_SIZE)
    )
    boundaries = [
        sample[len(sample) * index // num_deliveries]
        for index in range(1, num_deliveries)
        if sample
    ]
    return sum(
        ((F.col(order_column) >= boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )


def _replay_deliveries(
    spark: SparkSession, write_deliveries: Callable[[str], None], start: StartJob
) -> None:
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    # Only this run uses the checkpoint, so state partitions and file listing parallelism can match the current cores.
    num_cores = spark.sparkContext.defaultParallelism
    with scratch_scope(spark), temporary_settings(
        spark, get_unset_settings(spark, {_LISTING_PARALLELISM_KEY: str(num_cores)})
    ):
        staging_path = new_scratch_path(spark, "waiting")
        inbox = Inbox(
            new_scratch_path(spark, "inbox"), checkpoint_path, partitions=num_cores
        )
        write_deliveries(staging_path)
        for name in sorted(
            folders.list_names(spark, staging_path),
            key=lambda name: int(name.split("=")[1]),
        ):
            folders.rename(spark, f"{staging_path}/{name}", f"{inbox.folder}/{name}")
            start(inbox).awaitTermination()
