"""Jobs to safely append to and repair catalog tables that were loaded without key validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.expressions import first_matching_label
from ludex.operators.cleaning import clean_values, build_short_key_rows
from ludex.operators.gates import accepted
from ludex.operators.soundness import validate_games, get_invalid_rows
from ludex.operators.tables import Tables, split_tables, union_tables
from ludex.schemas import (
    CATALOG_KEY_COLUMNS,
    CATALOG_SCHEMAS,
    PARENT_TABLE,
    TEXT,
    struct,
)
from ludex.scratch import materialize, scratch_scope
from ludex.sources import folders
from ludex.sources.catalog import validate_and_publish

APPENDED, QUARANTINE = "appended", "quarantine"

_OUTCOME_SCHEMA = struct(record_id=TEXT, game_id=TEXT, publisher_id=TEXT, outcome=TEXT)


class AppendOnlyCatalog:
    """Catalog tables with ten-character keys, stored as ``<root>/load=<name>/<table>``.

    Each load is committed atomically across all four tables, and earlier loads are immutable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def tables(self) -> dict[str, DataFrame]:
        """Read the four tables across all loads."""
        load_paths = [
            f"{self._root}/{name}"
            for name in folders.list_names(self._spark, self._root)
        ]
        if not load_paths:
            return {
                name: folders.create_empty_df(self._spark, schema)
                for name, schema in CATALOG_SCHEMAS.items()
            }
        return {
            name: self._spark.read.schema(schema).parquet(
                *[f"{load_path}/{name}" for load_path in load_paths]
            )
            for name, schema in CATALOG_SCHEMAS.items()
        }

    def adopt(self, tables: Tables, load_name: str) -> None:
        """Import existing tables as is, including any invalid rows."""
        folders.append_load(
            self._spark,
            self._root,
            lambda staging_path: folders.write_tables(tables, staging_path),
            load_name,
        )

    def append(self, records_df: DataFrame, load_name: str) -> DataFrame:
        """Append records with non-null, non-conflicting keys and quarantine the rest.

        Returns each candidate's keys and ``outcome``. If ``load_name`` already exists, its results are only
        read back. Loading the same records under another name conflicts with their existing keys.
        """

        def write_load(staging_path: str) -> None:
            validated_df = materialize(
                clean_values(
                    _with_append_outcome(
                        build_short_key_rows(records_df), self.tables()
                    )
                )
            )
            is_new = F.col("outcome") == APPENDED
            logs = {
                APPENDED: validated_df.filter(is_new).select(*_OUTCOME_SCHEMA.names),
                QUARANTINE: validated_df.filter(~is_new),
            }
            folders.write_tables(
                split_tables(validated_df.filter(is_new)) | logs, staging_path
            )

        with scratch_scope(self._spark):
            folders.append_load(self._spark, self._root, write_load, load_name)
        log_schemas = {APPENDED: _OUTCOME_SCHEMA, QUARANTINE: _OUTCOME_SCHEMA}
        return union_tables(
            folders.read_tables(
                self._spark, folders.get_load_path(self._root, load_name), log_schemas
            ).values()
        )


def _with_append_outcome(
    candidates_df: DataFrame, existing_tables: Tables
) -> DataFrame:
    """Add ``outcome``: ``null_key``, ``repeated`` (within the batch), ``taken`` (already stored) or ``appended``.

    Keys end in the row number, so only a few candidates can share a key.
    """
    new_keys_df = candidates_df.unpivot(
        "record_id", list(CATALOG_KEY_COLUMNS), "key", "value"
    ).dropna(subset="value")
    existing_keys_df = union_tables(
        df.unpivot(
            [],
            [key for key in CATALOG_KEY_COLUMNS if key in df.columns],
            "key",
            "value",
        )
        for df in existing_tables.values()
    )
    conflicts_df = (
        union_tables([new_keys_df, existing_keys_df])
        .groupBy("key", "value")
        .agg(F.count("record_id").alias("n_claims"), F.count("*").alias("n_uses"))
        .filter((F.col("n_claims") > 0) & (F.col("n_uses") > 1))
    )
    max_counts_df = (
        new_keys_df.join(conflicts_df, ["key", "value"])
        .groupBy("record_id")
        .agg(F.max("n_claims").alias("n_claims"))
    )
    rejection_reason = first_matching_label(
        {
            "null_key": F.col("game_id").isNull() | F.col("publisher_id").isNull(),
            "repeated": F.col("n_claims") > 1,
            "taken": F.col("n_claims") == 1,
        }
    )
    joined_df = candidates_df.join(max_counts_df, "record_id", "left")
    return joined_df.withColumn(
        "outcome", F.coalesce(rejection_reason, F.lit(APPENDED))
    ).drop("n_claims")


def repair_tables(tables: Tables, output_path: str) -> None:
    """Publish the four tables of valid games and a ``quarantine`` table of all other rows to ``output_path``."""
    with scratch_scope(tables[PARENT_TABLE].sparkSession):
        validated_df = materialize(validate_games(tables))
        validate_and_publish(
            split_tables(accepted(validated_df))
            | {QUARANTINE: get_invalid_rows(tables, validated_df)},
            output_path,
        )
