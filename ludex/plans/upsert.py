"""A catalog with one current row per title, maintained by incremental upserts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludex.functions.keys import stable_key
from ludex.operators.cleaning import DEFAULT_RULES, CleaningRules
from ludex.operators.gates import filter_rejected
from ludex.operators.tables import join_tables, split_tables
from ludex.operators.titles import current_titles
from ludex.schemas import CATALOG_SCHEMAS, REJECTED_DOCUMENT_SCHEMA, TEXT, TIME, struct
from ludex.scratch import (
    materialize,
    materialize_and_count,
    new_scratch_path,
    scratch_scope,
)
from ludex.session import run_concurrently
from ludex.sources import folders
from ludex.sources.catalog import SOURCES_TABLE, check_written_keys
from ludex.sources.keyed_tables import KeyedTables
from ludex.sources.lookups import AppendOnlyTable

_TITLE_SOURCES_SCHEMA = struct(
    game_id=TEXT, source_key=TEXT, record_id=TEXT, first_seen_at=TIME, last_seen_at=TIME
)
# Keys are derived from the URL alone, so they stay stable when the name or publisher changes.
_KEY_PREFIXES = {"game_id": "g-", "publisher_id": "p-"}


class UpsertCatalog:
    """The four catalog tables under ``root``, holding each title's latest record that passes the cleaning rules.

    Loads are idempotent and order-independent.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
    ):
        schemas = CATALOG_SCHEMAS | {SOURCES_TABLE: _TITLE_SOURCES_SCHEMA}
        self._tables = KeyedTables(
            spark, f"{root}/tables", schemas, ["game_id"], looked_up=[SOURCES_TABLE]
        )
        self._spark, self._rules = spark, rules
        self._set_aside = AppendOnlyTable(
            spark,
            f"{root}/set_aside",
            REJECTED_DOCUMENT_SCHEMA,
            ["crawl_id", "record_id"],
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables as of the last completed load."""
        return self._read_together(*CATALOG_SCHEMAS)

    def read(self) -> DataFrame:
        """Return one wide row per title, with its latest ``record_id`` and when it was first and last seen."""
        return join_tables(self._read_together(SOURCES_TABLE, *CATALOG_SCHEMAS))

    def load(self, records: DataFrame) -> None:
        """Upsert valid raw records and quarantine the rest."""
        with scratch_scope(self._spark):
            run_concurrently(
                self._spark,
                [
                    partial(self._merge, records),
                    partial(self._set_aside_unfit, records),
                ],
            )

    def set_aside(self) -> DataFrame:
        """Return the deduplicated records that lack a ``source_key`` or fail cleaning, each with its ``reason``."""
        return self._set_aside.read()

    def _read_together(self, *table_names: str) -> dict[str, DataFrame]:
        """Read a consistent snapshot of the tables, even if a load commits concurrently."""
        version = self._tables.next_version()
        return {name: self._tables.read(name, before=version) for name in table_names}

    def _set_aside_unfit(self, records: DataFrame) -> None:
        reason = F.coalesce(
            F.when(F.col("source_key").isNull(), "no_source_key"),
            self._rules.drop_reason(),
        )
        self._set_aside.append_absent(
            materialize(filter_rejected(records.withColumn("reason", reason)))
        )

    def _merge(self, records: DataFrame) -> None:
        """Upsert new and changed titles, reading only the sources table from the stored catalog."""
        key_cols = {
            key: stable_key(F.lit(prefix), F.col("source_key"))
            for key, prefix in _KEY_PREFIXES.items()
        }
        # A title's first/last seen range only widens, so its versions can be merged in the join's existing shuffle.
        existing_df = (
            self._tables.read_unmerged(
                SOURCES_TABLE, covering=records.withColumns(key_cols)
            )
            .groupBy("source_key")
            .agg(
                F.max(_recency_key()).alias("known"),
                F.min("first_seen_at").alias("known_since"),
            )
        )
        joined_df = current_titles(records, self._rules).join(
            existing_df, "source_key", "left"
        )
        is_newer = F.col("known").isNull() | (_recency_key() > F.col("known"))
        changed_df, n_changed = materialize_and_count(
            joined_df.filter(
                is_newer | (F.col("first_seen_at") < F.col("known_since"))
            ).withColumns(key_cols)
        )
        if n_changed:
            sources_df = changed_df.select(
                "game_id",
                "source_key",
                F.least("first_seen_at", "known_since").alias("first_seen_at"),
                F.inline(F.array(F.greatest(_recency_key(), "known"))),
            )
            changes = split_tables(changed_df.filter(is_newer)) | {
                SOURCES_TABLE: sources_df
            }
            self._tables.upsert(changes, check=partial(check_written_keys, self._spark))


def _recency_key() -> Column:
    return F.struct("last_seen_at", "record_id")


def upsert_crawls(records: DataFrame, catalog: UpsertCatalog) -> None:
    """Load the records one crawl at a time; every completed load leaves a valid catalog.

    Records are first partitioned by crawl in a single pass, so that no load rescans the other crawls.
    The newest crawl is loaded first. Older crawls then mostly update ``first_seen_at``, which avoids
    writing, validating and compacting superseded values in the four tables.
    """
    spark = records.sparkSession
    with scratch_scope(spark):
        base_path = new_scratch_path(spark, "crawls")
        records.write.partitionBy("crawl_id").parquet(base_path)
        for partition in _list_crawls_newest_first(spark, base_path, records.schema):
            catalog.load(
                spark.read.schema(records.schema)
                .option("basePath", base_path)
                .parquet(f"{base_path}/{partition}")
            )


def _list_crawls_newest_first(
    spark: SparkSession, base_path: str, schema: StructType
) -> list[str]:
    """List crawl partition directories by latest ``scraped_at``, descending, since ids may not be chronological."""
    crawls_df = (
        spark.read.schema(schema)
        .parquet(base_path)
        .groupBy("crawl_id")
        .agg(F.max("scraped_at").alias("ended_at"))
    )
    sorted_df = (
        crawls_df.coalesce(1)
        .orderBy(F.desc("ended_at"), F.col("crawl_id").cast("string"))
        .select("crawl_id")
    )
    ranks = {
        f"crawl_id={crawl.crawl_id}": rank
        for rank, crawl in enumerate(sorted_df.collect())
    }
    return sorted(
        folders.list_names(spark, base_path),
        key=lambda name: ranks.get(name, len(ranks)),
    )
