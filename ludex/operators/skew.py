"""Aggregations and joins for data with skewed keys."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, get_size_threshold

# Skewed keys are tracked by hash bucket, which bounds the list size regardless of the number of keys.
_NUM_KEY_BUCKETS = 65_536
_SALTS_PER_PARTITION = 4
_SALT_COL = "_salt"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with any ``extra_aggs`` computed over all rows of the key.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _select_one_per_key(F.min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``. See ``first_per_key``."""
    return _select_one_per_key(F.max_by, df, keys, order_by, extra_aggs)


def _select_one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    return aggregated_df.select("*", "_row.*").drop("_row")


def key_slot(keys: Sequence[str]) -> Column:
    """Hash ``keys`` into one of a fixed number of buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_KEY_BUCKETS)).cast("int")


def isin_large_list(col_name: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for thousands of integers, sent to the JVM as one SQL string, not one by one."""
    in_list = ", ".join(map(str, values))
    return F.expr(f"{col_name} IN ({in_list})") if in_list else F.lit(False)


def find_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    at_most: int | None = None,
    limit: int | None = None,
) -> list[int]:
    """Return the hash buckets (``key_slot``) of keys that exceed the per-task row limit. Reads only the key columns.

    ``at_most`` is a known upper bound on rows per key. If it is within the limit, the count is skipped.
    """
    limit = limit or get_size_threshold(df.sparkSession, MAX_GROUP_ROWS)
    if at_most is not None and at_most <= limit:
        return []
    counts_df = df.groupBy(F.xxhash64(*keys), key_slot(keys).alias("slot")).count()
    return (
        counts_df.filter(F.col("count") > limit).agg(F.collect_set("slot")).first()[0]
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    skewed_buckets: Sequence[int],
) -> DataFrame:
    """Perform an inner or left join, salting the keys in ``skewed_buckets`` to spread them across tasks.

    Only right rows with those keys are replicated. The salt is derived from a row's values and partition id,
    which spreads even identical rows and, unlike a row number, is stable across task retries.
    """
    if not skewed_buckets:
        return left_df.join(right_df, list(keys), how)
    n_salts = _SALTS_PER_PARTITION * int(
        left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_skewed = isin_large_list(_SALT_COL, skewed_buckets)
    scalar_cols = [f"`{name}`" for name, dtype in left_df.dtypes if "<" not in dtype]
    salt = F.when(
        is_skewed, F.pmod(F.hash(F.spark_partition_id(), *scalar_cols), F.lit(n_salts))
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_skewed, n_salts - 1).otherwise(0))
    )
    salted_df = left_df.withColumn(_SALT_COL, key_slot(keys)).withColumn(
        _SALT_COL, salt
    )
    replicated_df = right_df.withColumn(_SALT_COL, key_slot(keys)).withColumn(
        _SALT_COL, all_salts
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COL], how).drop(_SALT_COL)


def fits_broadcast(
    df: DataFrame, copies: Column | int = 1, max_bytes: int | None = None
) -> bool:
    """Measure whether ``df``, with each row counted ``copies`` times, is small enough to broadcast.

    Spark's own estimate uses compressed file size and does not account for exploded rows.
    """
    limit = get_size_threshold(df.sparkSession, MAX_BROADCAST_BYTES)
    row_bytes = F.octet_length(F.to_json(F.struct("*"))).cast("double")
    total_bytes = df.agg(F.sum(row_bytes * copies)).first()[0] or 0
    return total_bytes <= min(limit, max_bytes or limit)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, small: bool
) -> DataFrame:
    """Join a lookup table with unique keys, using a broadcast join if ``small`` and a salted join otherwise."""
    if small:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(
        df, lookup_df.hint("merge"), keys, how, find_skewed_keys(df, keys)
    )
