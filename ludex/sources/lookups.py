"""Look up a batch's keys in stored tables without a shuffle or full table scan.

Rows are stored sorted by their key's hash bucket. A lookup filters on the buckets it needs, so
Parquet can skip the other row groups. The batch's keys are broadcast if their measured size is small enough.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludex.operators.skew import isin_large_list, key_slot
from ludex.schemas import INT, TEXT, struct
from ludex.session import MAX_BROADCAST_BYTES, get_size_threshold
from ludex.sources import folders

_BUCKET_COLUMN = "key_slot"
# Filtering on more buckets than this would skip very few row groups.
_MAX_FILTER_BUCKETS = 1024
# The size estimate Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def cluster_by_bucket(
    rows: DataFrame, keys: Sequence[str], *partition_columns: str
) -> DataFrame:
    """Add a hash bucket of ``keys``, then rebalance and sort by partition and bucket to support key lookups."""
    bucketed_df = rows.withColumn(_BUCKET_COLUMN, key_slot(keys))
    return bucketed_df.hint(
        "rebalance", *partition_columns, _BUCKET_COLUMN
    ).sortWithinPartitions(*partition_columns, _BUCKET_COLUMN)


def with_bucket_field(schema: StructType) -> StructType:
    """Return ``schema`` extended with the bucket column that ``cluster_by_bucket`` adds."""
    return StructType([*schema.fields, *struct(**{_BUCKET_COLUMN: INT})])


def should_use_lookup(batch_df: DataFrame, stored_bytes: int) -> bool:
    """Return whether a stored table may be larger than ``batch_df``, based on the size of the batch's sources.

    A lookup scans the batch twice for its keys, which is not worthwhile for a smaller table. This check reads no rows.
    """
    leaf_nodes = batch_df._jdf.queryExecution().optimizedPlan().collectLeaves()
    batch_bytes = sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )
    return batch_bytes >= _UNKNOWN_BYTES or batch_bytes < stored_bytes


class WantedKeys:
    """A batch's lookup keys, with statistics computed once and reused across lookups."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = rows.select(*keys)
        self.n_rows, self._n_bytes, self._slots, self._crawls = self._keys.agg(
            F.count("*"),
            F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct(*keys))))),
            F.collect_set(key_slot(keys)),
            F.collect_set("crawl_id") if "crawl_id" in keys else F.lit(None),
        ).first()

    def select_from(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows matching these keys from a table written with ``cluster_by_bucket``."""
        if self._crawls is not None:
            stored_df = stored_df.filter(isin_large_list("crawl_id", self._crawls))
        if len(self._slots) <= _MAX_FILTER_BUCKETS:
            stored_df = stored_df.filter(
                isin_large_list(_BUCKET_COLUMN, self._slots)
                | F.col(_BUCKET_COLUMN).isNull()
            )
        can_broadcast = self._n_bytes <= get_size_threshold(
            stored_df.sparkSession, MAX_BROADCAST_BYTES
        )
        keys_df = F.broadcast(self._keys) if can_broadcast else self._keys.distinct()
        return stored_df.join(keys_df, self._keys.columns, "left_semi")


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table, partitioned as ``load=<name>/crawl_id=<id>``, that supports lookups by ``keys``.

    ``crawl_id`` is one of the keys, so lookups prune the partitions of other crawls.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append rows, skipping the write if the named ``load`` already exists."""
        clustered_df = cluster_by_bucket(
            rows.select(*self.schema.names), self.keys, "crawl_id"
        )
        folders.append_load(
            self.spark,
            self.folder,
            clustered_df.write.partitionBy("crawl_id").parquet,
            load,
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan().select(*self.schema.names)

    def find(
        self, lookup_keys: WantedKeys, exclude_load: str | None = None
    ) -> DataFrame:
        """Return the rows matching ``lookup_keys``. A replayed batch excludes its own load to get its original result."""
        stored_df = (
            self._scan().filter(F.col("load") != exclude_load)
            if exclude_load
            else self._scan()
        )
        return lookup_keys.select_from(stored_df).select(*self.schema.names)

    def append_absent(self, rows: DataFrame, load: str | None = None) -> None:
        """Append only the ``rows`` whose keys are not already in the table."""
        existing_keys_df = self.find(WantedKeys(rows, self.keys)).select(*self.keys)
        self.append(rows.join(existing_keys_df, list(self.keys), "left_anti"), load)

    def _scan(self) -> DataFrame:
        schema = with_bucket_field(self.schema).add("load", TEXT)
        if not folders.list_names(self.spark, self.folder):
            return folders.create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.folder)
