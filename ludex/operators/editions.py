"""Compare consecutive crawl snapshots of a series, such as a chart.

Each window partition holds at most one row per crawl.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.skew import fits_broadcast, lookup_join


def number_snapshots(df: DataFrame, runs: DataFrame, series_col: str) -> DataFrame:
    """Number the known crawls of each series in ``df`` by start time, returning ``series_col, crawl_id, edition_no``."""
    start_times = runs.select("crawl_id", "started_at")
    series_crawls = df.select(series_col, "crawl_id").distinct()
    snapshots = lookup_join(
        series_crawls, start_times, ["crawl_id"], "inner", fits_broadcast(start_times)
    )
    snapshot_no = F.row_number().over(
        Window.partitionBy(series_col).orderBy("started_at", "crawl_id")
    )
    return snapshots.select(series_col, "crawl_id", snapshot_no.alias("edition_no"))


def previous_snapshot_value(value: Column, series_col: str, item_col: str) -> Column:
    """Return an item's ``value`` in the immediately preceding snapshot of its series, or null if it was absent."""
    return F.max(value).over(
        Window.partitionBy(series_col, item_col)
        .orderBy("edition_no")
        .rangeBetween(-1, -1)
    )
