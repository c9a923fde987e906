"""Approximate aggregates from fixed-size, single-pass sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from ludex.functions.text import is_filled
from ludex.functions.urls import app_number
from ludex.schemas import LONG, PRICE_PAID, struct
from ludex.sources import folders

# 2**14 HyperLogLog registers give a standard error of 0.8%.
TITLE_SKETCH_BITS = 14
PERCENTS = (10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# This many counters keep the error in a link's count below 0.1% of its crawl's rows.
TRACKED_LINKS = 3000
FREQUENT_LINK_THRESHOLD = 0.0075

_TITLE_SKETCH_SCHEMA = struct(crawl_id=LONG, month=DateType(), sketch=BinaryType())


def add_title_sketches(
    listing_rows: DataFrame, path: str, load_id: str | None = None
) -> None:
    """Append a HyperLogLog sketch of titles per crawl and month. Reloading rows does not affect estimates."""
    listed_titles = listing_rows.withColumn("app_no", app_number(F.col("href"))).dropna(
        subset="app_no"
    )
    sketches = listed_titles.groupBy(
        "crawl_id", F.trunc(F.to_date("seen_at"), "month").alias("month")
    ).agg(F.hll_sketch_agg("app_no", TITLE_SKETCH_BITS).alias("sketch"))
    folders.append_rows(sketches, path, load_id)


def estimate_distinct_titles(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct titles per crawl, per month and overall, using only the stored sketches."""
    level = (
        F.when(F.grouping("crawl_id") == 0, "crawl")
        .when(F.grouping("month") == 0, "month")
        .otherwise("all")
    )
    return (
        folders.read_loads(spark, path, _TITLE_SKETCH_SCHEMA)
        .groupingSets([["crawl_id"], ["month"], []], "crawl_id", "month")
        .agg(
            level.alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_titles"),
        )
        .select("level", "crawl_id", "month", "n_titles")
    )


def price_quantiles(records: DataFrame) -> DataFrame:
    """Estimate percentiles of the price paid per tag. Results are observed prices, never interpolated."""
    probabilities = [percent / 100 for percent in PERCENTS]
    per_tag = (
        records.filter(F.col(PRICE_PAID).isNotNull())
        .groupBy("game_tag")
        .agg(
            F.count("*").alias("n_prices"),
            F.percentile_approx(PRICE_PAID, probabilities, QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
    )
    percentile_columns = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTS)), "prices")
    ).alias("percent", "price")
    return per_tag.select("*", percentile_columns).select(
        "game_tag", "percent", "n_prices", "price"
    )


def frequent_links(listing_rows: DataFrame) -> DataFrame:
    """Find each crawl's heavy-hitter links: all with at least 1% of its listing rows, and none below 0.5%."""
    top_k = int(1 / FREQUENT_LINK_THRESHOLD) * 2
    per_crawl = (
        listing_rows.filter(is_filled(F.col("href")))
        .groupBy("crawl_id")
        .agg(
            F.call_function(
                "approx_top_k", "href", F.lit(top_k), F.lit(TRACKED_LINKS)
            ).alias("leaders"),
            F.count("*").alias("n_crawl_rows"),
        )
    )
    top_links = per_crawl.select(
        "crawl_id", F.inline("leaders").alias("href", "n_rows"), "n_crawl_rows"
    )
    return top_links.filter(
        F.col("n_rows") >= F.col("n_crawl_rows") * FREQUENT_LINK_THRESHOLD
    )
