"""Best-seller ranks derived from listing positions, and the effect of discounts on rank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.expressions import first_matching_label
from ludex.functions.prices import discount_percent
from ludex.functions.urls import app_number
from ludex.operators.editions import previous_snapshot_value, number_snapshots
from ludex.operators.gates import with_prices
from ludex.operators.ordering import OrderedGroups, exact_quantiles, total
from ludex.operators.skew import find_skewed_keys, salted_join
from ludex.schemas import LIST_PRICE, PRICE_PAID
from ludex.scratch import materialize, materialize_and_count

DISCOUNT_BUCKET_PERCENT = 25

_SNAPSHOT_KEYS = ("template_id", "crawl_id")


def chart_rank_moves(listing_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each title's rank per chart and crawl, and the positions gained since the chart's previous crawl."""
    return _compute_chart_ranks(listing_rows, runs).select(
        *_SNAPSHOT_KEYS, "app_no", "chart_rank", "previous_rank", "places_gained"
    )


def sale_rank_effect(listing_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate rank changes between consecutive crawls of a chart by sale transition and discount bucket.

    ``sale_change`` is ``started``, ``continued``, ``ended`` or ``none``. ``cut_band`` is the discount
    percentage rounded down to a multiple of 25; an ended sale uses the previous crawl's discount.
    """
    offers = _compute_chart_ranks(
        listing_rows, runs, "row_id", "original_price_text", "final_price_text"
    ).select("*", "slot.*")
    final_price = F.col(PRICE_PAID)
    discount_pct = discount_percent(F.col(LIST_PRICE), F.col(PRICE_PAID))
    comparisons = with_prices(offers).select(
        "places_gained",
        (
            final_price.isNotNull() & _previous_crawl_value(final_price).isNotNull()
        ).alias("is_priced"),
        discount_pct.alias("cut"),
        _previous_crawl_value(discount_pct).alias("previous_cut"),
    )
    is_on_sale = F.isnotnull("cut")
    was_on_sale = F.isnotnull("previous_cut")
    sale_change = first_matching_label(
        {
            "continued": is_on_sale & was_on_sale,
            "started": is_on_sale,
            "ended": was_on_sale,
        }
    )
    discount_bucket = (
        F.floor(F.coalesce("cut", "previous_cut", F.lit(0)) / DISCOUNT_BUCKET_PERCENT)
        * DISCOUNT_BUCKET_PERCENT
    )
    group_keys = {
        "sale_change": F.coalesce(sale_change, F.lit("none")),
        "cut_band": discount_bucket.cast("int"),
    }
    rank_changes = materialize(
        comparisons.filter("is_priced")
        .withColumns(group_keys)
        .select(*group_keys, "places_gained")
    )
    summaries = rank_changes.groupBy(*group_keys).agg(
        F.count("*").alias("n_moves"),
        (F.count_if(F.col("places_gained") > 0) / F.count("*")).alias("share_up"),
        F.avg("places_gained").alias("mean_gain"),
    )
    return summaries.join(
        exact_quantiles(
            rank_changes, list(group_keys), "places_gained", median_gain=0.5
        ),
        list(group_keys),
    )


def _compute_chart_ranks(
    listing_rows: DataFrame, runs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one ranked row per chart, crawl and title, with its first position and that row's ``extra_columns`` in ``slot``."""
    listings = listing_rows.withColumn("app_no", app_number(F.col("href"))).dropna(
        subset="app_no"
    )
    deduplicated = listings.groupBy(*_SNAPSHOT_KEYS, "app_no").agg(
        F.min(F.struct("page_no", "pos", *extra_columns)).alias("slot")
    )
    positions, n_positions = materialize_and_count(deduplicated)
    skewed_keys = find_skewed_keys(positions, _SNAPSHOT_KEYS, at_most=n_positions)
    chart_groups = OrderedGroups.of(
        positions,
        _SNAPSHOT_KEYS,
        ["slot.page_no", "slot.pos", "app_no"],
        sliced=bool(skewed_keys),
    )
    ranks = chart_groups.looking_back(ahead=total(F.lit(1))).rows.withColumn(
        "chart_rank", (F.col("ahead") + 1).cast("int")
    )
    snapshot_ranks = salted_join(
        ranks,
        number_snapshots(positions, runs, "template_id"),
        _SNAPSHOT_KEYS,
        "inner",
        skewed_keys,
    )
    with_previous_rank = snapshot_ranks.withColumn(
        "previous_rank", _previous_crawl_value(F.col("chart_rank"))
    )
    return with_previous_rank.withColumn(
        "places_gained", F.col("previous_rank") - F.col("chart_rank")
    )


def _previous_crawl_value(value: Column) -> Column:
    return previous_snapshot_value(value, "template_id", "app_no")
