"""Integrity checks that separate valid games from invalid rows left by reruns and key collisions.

The four tables are unioned and grouped rather than joined, so a key duplicated in several of
them never causes join fan-out. Exact duplicate rows count as one throughout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.expressions import first_matching_label
from ludex.operators.gates import accepted, filter_rejected
from ludex.operators.skew import find_skewed_keys, salted_join
from ludex.operators.tables import Tables, union_tables
from ludex.schemas import CATALOG_KEY_COLUMNS, CATALOG_SCHEMAS, CATALOG_VALUE_COLUMNS


def _all_rows_equal(row: Column | str) -> Column:
    """Return whether all rows in a group are identical, or null if it has none. Cheaper than a distinct count."""
    return F.min(row) == F.max(row)


def validate_games(tables: Tables) -> DataFrame:
    """Return one row per non-null ``game_id`` with its values and a rejection ``reason``, which is null if valid."""
    companies_df = tables["game_companies"]
    unique_publisher_games_df = (
        companies_df.dropna(subset="publisher_id")
        .groupBy("publisher_id")
        .agg(
            F.max("game_id").alias("game_id"),
            _all_rows_equal(F.struct(*companies_df.columns)).alias("is_sole_owner"),
        )
        .filter("is_sole_owner")
        .drop("publisher_id")
    )
    struct_dfs = [
        tables[name].select("game_id", F.struct(*schema.names[1:]).alias(name))
        for name, schema in CATALOG_SCHEMAS.items()
    ]
    rejection_reason = first_matching_label(
        {
            "conflicting_rows": ~F.least(*map(_all_rows_equal, CATALOG_SCHEMAS)),
            "missing_rows": F.least(*map(F.count, CATALOG_SCHEMAS)) == 0,
            "null_publisher_id": F.count("game_companies.publisher_id") == 0,
            "shared_publisher_id": F.count("is_sole_owner") == 0,
        }
    )
    return (
        union_tables([*struct_dfs, unique_publisher_games_df])
        .dropna(subset="game_id")
        .groupBy("game_id")
        .agg(
            *[F.max(name).alias(name) for name in CATALOG_SCHEMAS],
            rejection_reason.alias("reason"),
        )
        .select("game_id", *[f"{name}.*" for name in CATALOG_SCHEMAS], "reason")
    )


def get_valid_games(tables: Tables) -> DataFrame:
    """Return one wide row per game that has exactly one row in each table and a unique ``publisher_id``."""
    return accepted(validate_games(tables)).select(
        *CATALOG_KEY_COLUMNS, *CATALOG_VALUE_COLUMNS
    )


def get_invalid_rows(tables: Tables, validated_df: DataFrame) -> DataFrame:
    """Return the distinct rows with no valid game in ``validated_df``, adding ``table_name`` and ``reason``."""
    union_df = union_tables(
        tables[name].withColumn("table_name", F.lit(name)) for name in CATALOG_SCHEMAS
    )
    has_key = F.col("game_id").isNotNull()
    keyed_df = union_df.filter(has_key)
    null_key_df = union_df.filter(~has_key).withColumn("reason", F.lit("null_game_id"))
    reasons_df = filter_rejected(validated_df).select("game_id", "reason")
    invalid_df = salted_join(
        keyed_df.distinct(),
        reasons_df,
        ["game_id"],
        "inner",
        find_skewed_keys(keyed_df, ["game_id"]),
    )
    return invalid_df.unionByName(null_key_df.distinct())
