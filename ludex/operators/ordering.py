"""Skew-resistant operations on ordered rows.

A window sends all rows of a key to a single task. To avoid this, skewed tables are range
partitioned. Each partition is aggregated independently and then merged with the aggregates of the
preceding partitions. Run detection, as-of joins and exact quantiles build on this prefix scan.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.skew import find_skewed_keys, salted_join
from ludex.scratch import materialize

_SLICE_COL = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results can be re-aggregated or merged pairwise."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum of ``value``, which is zero when there are no rows."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def highest(value: Column) -> RunningAggregate:
    """Return a running maximum of ``value``, ignoring nulls. A struct led by the sort key yields the latest value."""
    return RunningAggregate(value, F.max, F.greatest)


def lowest(value: Column) -> RunningAggregate:
    """Return a running minimum of ``value``, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys``, with ``order`` columns that form a unique sort key within each group."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], sliced: bool
    ) -> "OrderedGroups":
        """Group ``rows``. Set ``sliced`` to range partition them when a group is too large for one task.

        Partitions are materialized because their boundaries are sampled and must stay fixed across task retries.
        """
        if sliced:
            rows = materialize(
                rows.repartitionByRange(*keys, *order_by).withColumn(
                    _SLICE_COL, F.spark_partition_id()
                )
            )
        return cls(rows, keys, order_by)

    @property
    def rows(self) -> DataFrame:
        """The input rows with all aggregate columns added so far."""
        return self._rows.drop(_SLICE_COL)

    def looking_back(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add running aggregates over the preceding rows in each group, excluding the current row."""
        sliced = _SLICE_COL in self._rows.columns
        window = _preceding_rows_window(
            [*self.keys, _SLICE_COL] if sliced else self.keys, self.order
        )
        df = self._rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        if sliced:
            df = df.join(
                F.broadcast(self._carried_in(aggregates)),
                [*self.keys, _SLICE_COL],
                "left",
            )
        prefixes = {
            name: F.col("_carried")[name] if sliced else F.lit(None)
            for name in aggregates
        }
        merged = {
            name: agg.merge(F.col(name), prefixes[name])
            for name, agg in aggregates.items()
        }
        return replace(self, _rows=df.withColumns(merged).drop("_carried"))

    def _carried_in(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Return each group's aggregates over the preceding partitions.

        Only a partition's first group can start in an earlier one, so there is at most one row per partition.
        """
        partials_df = self._rows.groupBy(*self.keys, _SLICE_COL).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        window = _preceding_rows_window(self.keys, [_SLICE_COL])
        prefixes = F.struct(
            *[
                agg.aggregate(F.col(name)).over(window).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        prefix_col = F.when(F.count("*").over(window) > 0, prefixes).alias("_carried")
        return partials_df.select(*self.keys, _SLICE_COL, prefix_col).filter(
            F.col("_carried").isNotNull()
        )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], col_name: str
) -> DataFrame:
    """Add consecutive zero-based row numbers using one distributed sort. ``order_by`` must be a unique sort key."""
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumns(
            {
                _SLICE_COL: F.spark_partition_id(),
                col_name: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy(_SLICE_COL).agg(F.min(col_name), F.count("*")).collect()
    )
    starts = accumulate((n_rows for _, _, n_rows in partition_stats), initial=0)
    offsets = {
        partition_id: start - first_id
        for (partition_id, first_id, _), start in zip(partition_stats, starts)
    }
    offset_array = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return sorted_df.withColumn(
        col_name, F.col(col_name) + F.get(offset_array, _SLICE_COL)
    ).drop(_SLICE_COL)


def runs(
    groups: OrderedGroups, state: Column, time_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per run of consecutive rows with the same non-null ``state`` (gaps and islands).

    The output has the keys, a one-based ``run_no``, ``state``, ``first_at``, ``last_at``, ``n_rows`` and
    ``ended_at``, the ``time_col`` of the next run's first row. ``aggregates`` access rows via the ``member`` struct.
    """
    member_struct = F.struct(*groups.rows.columns, state.alias("state"))
    is_run_start = ~F.col("_previous.state").eqNullSafe(state)
    numbered_df = (
        groups.looking_back(
            _previous=highest(F.struct(*groups.order, state.alias("state")))
        )
        .looking_back(_runs_before=total(is_run_start.cast("int")))
        .rows
    )
    # Duplicate each run's first row into the previous run to supply that run's end time.
    run_no = F.col("_runs_before") + is_run_start.cast("int")
    exploded_df = numbered_df.withColumn(
        "run_no", F.explode(F.sequence(F.greatest("_runs_before", F.lit(1)), run_no))
    )
    is_member = F.col("run_no") == run_no
    return (
        exploded_df.withColumns(
            {
                "member": F.when(is_member, member_struct),
                "ended_at": F.when(~is_member, F.col(time_col)),
            }
        )
        .groupBy(*groups.keys, F.col("run_no").cast("int").alias("run_no"))
        .agg(
            F.min("member.state").alias("state"),
            F.min(f"member.{time_col}").alias("first_at"),
            F.max(f"member.{time_col}").alias("last_at"),
            F.count("member").alias("n_rows"),
            F.min("ended_at").alias("ended_at"),
            *aggregates,
        )
    )


def as_of_join(
    left_df: DataFrame, events_df: DataFrame, key: str, time_col: str, id_col: str
) -> DataFrame:
    """Join each left row to its key's latest event at or before its time, adding ``event`` and ``event_time``.

    ``events_df`` has the columns ``key``, ``time_col`` and ``event``; ties are broken by the maximum ``event``.
    Both sides are unioned into one timeline, so a left row never matches multiple events.
    """
    has_key = F.col(key).isNotNull()
    keyed_df = left_df.filter(has_key)
    events_df = events_df.filter(has_key)
    skewed_buckets = find_skewed_keys(
        keyed_df.select(key).union(events_df.select(key)), [key]
    )
    deduped_events_df = events_df.groupBy(key, time_col).agg(
        F.max("event").alias("event")
    )
    # Events have a null id, so they sort before left rows with the same timestamp.
    timeline_df = keyed_df.unionByName(deduped_events_df, allowMissingColumns=True)
    event_struct = F.when(
        F.col(id_col).isNull(), F.struct(F.col(time_col).alias("event_time"), "event")
    )
    matched_df = (
        OrderedGroups.of(
            timeline_df, [key], [time_col, id_col], sliced=bool(skewed_buckets)
        )
        .looking_back(_latest=highest(event_struct))
        .rows.filter(F.col(id_col).isNotNull())
        .select(*left_df.columns, "_latest.*")
    )
    return matched_df.unionByName(left_df.filter(~has_key), allowMissingColumns=True)


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, ignoring nulls and omitting all-null groups.

    Uses cumulative counts because ``percentile`` collects a group's distinct values in a single buffer.
    """
    counts_df = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_n"))
    )
    skewed_buckets = find_skewed_keys(counts_df, keys)
    ranked_df = (
        OrderedGroups.of(counts_df, keys, [value], bool(skewed_buckets))
        .looking_back(_below=total(F.col("_n")))
        .rows
    )
    group_sizes_df = counts_df.groupBy(*keys).agg(F.sum("_n").alias("_size"))

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(F.col("_below") <= position, F.col(value).cast("double")))

    def compute_quantile(probability: float) -> Column:
        position = (F.col("_size") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        weight = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return (
        salted_join(ranked_df, group_sizes_df, keys, "inner", skewed_buckets)
        .groupBy(*keys)
        .agg(
            *[
                compute_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ]
        )
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a one-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so few rows are shuffled even for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= n)
