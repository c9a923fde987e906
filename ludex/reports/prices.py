"""Reports on prices, discounts and sale periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.expressions import with_pushdown_barrier
from ludex.functions.prices import (
    currency_of,
    parse_local_price,
    parse_price,
    discount_percent,
    discount_ratio,
)
from ludex.functions.text import is_filled
from ludex.functions.urls import app_number
from ludex.operators.editions import previous_snapshot_value, number_snapshots
from ludex.operators.gates import with_prices
from ludex.operators.ordering import OrderedGroups, as_of_join, runs, top_n_per_key
from ludex.operators.skew import first_per_key, fits_broadcast, lookup_join
from ludex.operators.titles import newest_records
from ludex.schemas import LIST_PRICE, PRICE_FIELDS, PRICE_PAID
from ludex.scratch import materialize


def price_cube(games: DataFrame) -> DataFrame:
    """Aggregate prices and discounts by tag, review label and CPU tier, including all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions, which distinguishes subtotals from null values.
    """
    dimensions = ("game_tag", "review_summary", "cleaned_cpu")
    measures = {
        "n_titles": F.count("*"),
        "n_discounted": F.count_if(F.col(PRICE_PAID) < F.col(LIST_PRICE)),
        "min_price": F.min(PRICE_PAID),
        "mean_price": F.avg(PRICE_PAID),
        "max_price": F.max(PRICE_PAID),
    }
    cube = games.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return cube.select("level", *dimensions, *measures)


def top_discounts_per_tag(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest current discounts per tag, breaking ties by highest list price."""
    on_sale = (
        newest_records(records, "game_tag", "name", *PRICE_FIELDS)
        .withColumn(
            "discount_pct", discount_percent(F.col(LIST_PRICE), F.col(PRICE_PAID))
        )
        .filter(is_filled(F.col("game_tag")) & (F.col(PRICE_PAID) < F.col(LIST_PRICE)))
    )
    order_by = [F.desc("discount_pct"), F.desc(LIST_PRICE), F.asc("source_key")]
    top_discounts = top_n_per_key(on_sale, ["game_tag"], order_by, top_n)
    return top_discounts.select(
        "game_tag", "place", "source_key", "name", *PRICE_FIELDS, "discount_pct"
    )


def discount_spells(listing_rows: DataFrame) -> DataFrame:
    """Return each title's sale periods: consecutive crawls where its first observed price was below list price."""
    observations = with_prices(listing_rows).select(
        app_number(F.col("href")).alias("app_no"),
        "crawl_id",
        "seen_at",
        "row_id",
        discount_ratio(F.col(LIST_PRICE), F.col(PRICE_PAID)).alias("cut"),
    )
    order_by = ["seen_at", "row_id"]
    first_per_crawl = first_per_key(
        observations.dropna(subset="app_no"), ["app_no", "crawl_id"], order_by
    )
    # No skew handling is needed: after deduplication, each title has at most one row per crawl.
    timeline = OrderedGroups.of(first_per_crawl, ["app_no"], order_by, sliced=False)
    periods = runs(
        timeline,
        F.col("cut").isNotNull(),
        "seen_at",
        F.max("member.cut").alias("deepest_cut"),
    )
    # Sale and non-sale periods alternate, so ceil(run_no / 2) numbers the sales.
    return periods.filter("state").select(
        "app_no",
        F.ceil(F.col("run_no") / 2).cast("int").alias("spell_no"),
        F.col("first_at").alias("first_seen_at"),
        F.col("last_at").alias("last_seen_at"),
        "ended_at",
        F.col("n_rows").alias("n_crawls"),
        "deepest_cut",
    )


def listed_price_as_of(records: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Join each record's price to its title's latest parseable listing price as of the scrape time."""
    record_prices = records.select(
        "record_id",
        F.col(PRICE_PAID).alias("recorded_price"),
        app_number(F.col("source_key")).alias("app_no"),
        F.col("scraped_at").alias("at"),
    )
    parsed_listings = listing_rows.withColumn(
        "listed_price", parse_price(F.col("final_price_text"))
    )
    price_events = parsed_listings.dropna(subset="listed_price").select(
        app_number(F.col("href")).alias("app_no"),
        F.col("seen_at").alias("at"),
        F.struct("row_id", "listed_price").alias("event"),
    )
    return as_of_join(record_prices, price_events, "app_no", "at", "record_id").select(
        "record_id",
        "recorded_price",
        "event.row_id",
        F.col("event_time").alias("seen_at"),
        "event.listed_price",
    )


def price_index(listing_rows: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100) per currency and crawl.

    ``price_ratio`` is the geometric mean of the price ratios of titles also priced in the currency's
    previous crawl, so titles that enter or leave the charts do not affect the index. Uses each
    title's first observed price in a crawl and excludes free titles.
    """
    offer_columns = with_pushdown_barrier(
        app_no=app_number(F.col("href")),
        currency=F.coalesce(
            currency_of(F.col("final_price_text")),
            currency_of(F.col("original_price_text")),
        ),
        price=parse_local_price(F.col("final_price_text")),
    )
    offers = (
        listing_rows.select("crawl_id", "seen_at", "row_id", offer_columns)
        .dropna()
        .filter("price > 0")
    )
    prices = materialize(
        first_per_key(offers, ["currency", "crawl_id", "app_no"], ["seen_at", "row_id"])
    )
    snapshots = materialize(number_snapshots(prices, crawl_runs, "currency"))
    price_ratio = F.col("price") / previous_snapshot_value(
        F.col("price"), "currency", "app_no"
    )
    log_changes = (
        lookup_join(
            prices,
            snapshots,
            ["currency", "crawl_id"],
            "inner",
            fits_broadcast(snapshots),
        )
        .withColumn("change", F.log(price_ratio))
        .groupBy("currency", "crawl_id", "edition_no")
        .agg(
            F.count("*").alias("n_titles"),
            F.count("change").alias("n_matched"),
            F.avg("change").alias("change"),
        )
    )
    cumulative_log_change = F.sum(F.zeroifnull("change")).over(
        Window.partitionBy("currency").orderBy("edition_no")
    )
    index_columns = {
        "price_ratio": F.exp("change"),
        "index_value": 100 * F.exp(cumulative_log_change),
    }
    return log_changes.withColumns(index_columns).drop("edition_no", "change")
