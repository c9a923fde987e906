"""Read a directory as a file stream and run a streaming query over it."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ludex.scratch import scratch_scope
from ludex.session import temporary_settings, get_unset_settings

# Jobs must never evict a key, so state is stored off-heap in RocksDB.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A streaming query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


class MicroBatch(NamedTuple):
    """A micro-batch. Its ``load`` id is stable across replays and differs between checkpoints."""

    rows: DataFrame
    number: int
    load: str


@dataclass(frozen=True)
class Inbox:
    """A streaming job's input directory and the checkpoint that tracks its progress.

    Without an ``interval``, the job processes the available files and stops; with one, such as
    ``1 minute``, it keeps running on that trigger. ``max_files`` limits the files per batch, oldest first.
    ``partitions`` is the number of state partitions for a new checkpoint and defaults to the session's
    number of shuffle partitions.
    """

    folder: str
    checkpoint: str
    interval: str | None = None
    max_files: int | None = None
    partitions: int | None = None

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read the input directory recursively as a streaming DataFrame."""
        if self.max_files:
            options["maxFilesPerTrigger"] = str(self.max_files)
        return spark.readStream.load(
            self.folder, file_format, schema, recursiveFileLookup=True, **options
        )

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of new or updated rows to ``process_batch``.

        After a restart, the last batch may be replayed with the same id and rows, so ``process_batch``
        must be idempotent. Every action on the batch recomputes it.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(spark):
                process_batch(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        session = stream_df.sparkSession
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with _QUERY_START_LOCK, temporary_settings(
            session,
            get_unset_settings(session, _ROCKSDB_STATE_SETTINGS) | shuffle_settings,
        ):
            return writer.trigger(**trigger).foreachBatch(run_batch).start()
