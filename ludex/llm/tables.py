"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.skew import (
    find_skewed_keys,
    fits_broadcast,
    lookup_join,
    salted_join,
)

Model = TypeVar("Model")


def task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages. An explicit count prevents AQE from coalescing them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each non-null ``key``, and all rows with a null key.

    The initial check for duplicates shuffles only the keys.
    """
    has_key = F.col(key).isNotNull()
    if df.filter(has_key).groupBy(key).count().filter("count > 1").count() == 0:
        return df
    max_row = F.max_by(F.struct("*"), F.struct(order_col)).alias("row")
    return (
        df.filter(has_key)
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
        .union(df.filter(~has_key))
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` (one row per ``key``), broadcasting it if its measured size allows, to avoid shuffling wide rows."""
    return lookup_join(df, lookup_df, [key], how, fits_broadcast(lookup_df))


def join_lookup_nested(
    df: DataFrame, key_expr: Column, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Run ``join_lookup`` on ``key_expr``, nesting the columns of ``df`` in a ``row`` struct to avoid name collisions."""
    return join_lookup(
        df.select(F.struct("*").alias("row"), key_expr.alias(key)), lookup_df, key
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Shuffle-join ``lookup_df`` (one row per ``key``), salting skewed keys. Its ``count_col`` is the key's row count in ``df``."""
    max_count = lookup_df.agg(F.max(count_col)).first()[0] or 0
    return salted_join(
        df, lookup_df, [key], how, find_skewed_keys(df, [key], at_most=max_count)
    )


def replicate_to_tiles(df: DataFrame, row_id: str, n_parts: Column) -> DataFrame:
    """Replicate rows for all-pairs comparison within groups that may be too large for one task.

    Each group is hash-partitioned into ``n_parts``, and each row is copied to every ``low_part, high_part``
    tile that includes its ``part``. Comparing across the two parts of each tile, or within the single
    part of a diagonal tile, covers every pair exactly once.
    """
    with_part = df.withColumn("part", F.pmod(F.xxhash64(row_id), n_parts))
    replicated = with_part.withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    tile_columns = {
        "low_part": F.least("part", "other_part"),
        "high_part": F.greatest("part", "other_part"),
    }
    return replicated.withColumns(tile_columns).drop("other_part")


def broadcast_model(
    spark: SparkSession, path: str, load: Callable[[bytes], Model]
) -> Callable[[], Model]:
    """Broadcast a model file and return a getter that lazily calls ``load(content)`` once per Python process."""
    with open(path, "rb") as file:
        broadcast = spark.sparkContext.broadcast({"content": file.read()})

    def get_model() -> Model:
        if "model" not in broadcast.value:
            broadcast.value["model"] = load(broadcast.value["content"])
        return broadcast.value["model"]

    return get_model


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component. Never returns null."""
    return F.nvl(
        F.forall(vector, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )
