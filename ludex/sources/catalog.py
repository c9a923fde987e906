"""Catalog storage: a directory of four Parquet tables, published only if its key constraints are satisfied."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.expressions import first_matching_label
from ludex.operators.constraints import require_valid_keys
from ludex.operators.tables import join_tables, split_tables
from ludex.schemas import (
    CATALOG_KEY_COLUMNS,
    CATALOG_SCHEMAS,
    CATALOG_VALUE_COLUMNS,
    LONG,
    TEXT,
    struct,
)
from ludex.scratch import materialize, materialize_and_count, scratch_scope
from ludex.sources import folders

# An additional lineage table that maps each game to its source record.
SOURCES_TABLE = "game_sources"
SOURCES_SCHEMA = struct(game_id=TEXT, record_id=TEXT, crawl_id=LONG, source_key=TEXT)

_REVISION_PREFIX = "revision="


def check_written_keys(spark: SparkSession, path: str) -> None:
    """Read back the four catalog tables and raise ``KeyViolation`` if a key constraint is violated."""
    require_valid_keys(folders.read_tables(spark, path, CATALOG_SCHEMAS))


def validate_and_publish(
    tables: Mapping[str, DataFrame], target: str, origin: str | None = None
) -> None:
    """Validate the keys of the four catalog tables and publish them atomically with any additional tables."""
    spark = next(iter(tables.values())).sparkSession

    def write_and_validate(staging_path: str) -> None:
        folders.write_tables(tables, staging_path)
        check_written_keys(spark, staging_path)

    folders.publish(spark, target, write_and_validate, origin)


def publish_catalog(df: DataFrame, target: str, origin: str | None = None) -> None:
    """Split keyed catalog rows into tables and publish them, reading the source only once."""
    with scratch_scope(df.sparkSession):
        staged = materialize(df)
        validate_and_publish(
            split_tables(staged)
            | {SOURCES_TABLE: staged.select(*SOURCES_SCHEMA.names)},
            target,
            origin,
        )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest catalog revision as one denormalized row per game, including its record lineage."""
    revision = _get_latest_revision(spark, path)
    revision_path = f"{path}/{_REVISION_PREFIX}{revision}" if revision else path
    return join_tables(
        folders.read_tables(
            spark, revision_path, CATALOG_SCHEMAS | {SOURCES_TABLE: SOURCES_SCHEMA}
        )
    )


def revise_catalog(df: DataFrame, path: str) -> DataFrame:
    """Replace the contents of a published catalog with ``df``, preserving the keys of existing records.

    If anything changed, the tables are republished as ``<path>/revision=<n>``. Returns each
    ``record_id`` with its ``change``: ``added``, ``updated``, ``unchanged`` or ``removed``.
    """
    spark = df.sparkSession
    values = F.struct(*CATALOG_VALUE_COLUMNS)
    existing = read_catalog(spark, path).select(
        "record_id", F.struct(*CATALOG_KEY_COLUMNS).alias("keys"), values.alias("old")
    )
    change_type = first_matching_label(
        {
            "added": F.isnull("old"),
            "removed": F.isnull("game_id"),
            "updated": values != F.col("old"),
        }
    )
    preserved_keys = {
        key: F.coalesce(f"keys.{key}", key) for key in CATALOG_KEY_COLUMNS
    }
    compared = (
        df.join(existing, "record_id", "full")
        .withColumns({"change": change_type, **preserved_keys})
        .drop("keys", "old")
    )
    compared, n_changes = materialize_and_count(compared, where=F.isnotnull("change"))
    if n_changes:
        active_rows = compared.filter(~F.col("change").eqNullSafe("removed"))
        publish_catalog(
            active_rows,
            f"{path}/{_REVISION_PREFIX}{_get_latest_revision(spark, path) + 1}",
        )
    return compared.select(
        "record_id", F.coalesce("change", F.lit("unchanged")).alias("change")
    )


def _get_latest_revision(spark: SparkSession, path: str) -> int:
    revision_dirs = [
        name
        for name in folders.list_names(spark, path)
        if name.startswith(_REVISION_PREFIX)
    ]
    return max(
        (int(name.removeprefix(_REVISION_PREFIX)) for name in revision_dirs), default=0
    )
