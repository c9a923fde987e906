"""Reports on the catalog: hardware, prices, companies, charts and history."""

from pyspark.sql import DataFrame, SparkSession

from ludex.operators.cleaning import clean_records
from ludex.operators.soundness import get_valid_games
from ludex.queries.inputs import detail_pages, records
from ludex.reports import charts, companies, hardware, history, prices, sketches, tags
from ludex.scratch import new_scratch_path
from ludex.sources.folders import publish_tables
from ludex.sources.tables import read_loaded_tables, read_table


def titles_by_cpu_and_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the titles that run on 16 GB of RAM and 500 GB of storage by CPU tier and review label."""
    return hardware.titles_by_cpu_and_review(clean_records(records(spark, data_dir)))


def playable_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the loaded catalog each of 64 hardware configurations can run."""
    return hardware.playable_titles(
        read_table(spark, data_dir, "loaded_system_requirements")
    )


def requirements_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hardware requirement trends by release year for the valid loaded games."""
    return hardware.requirements_by_year(
        get_valid_games(read_loaded_tables(spark, data_dir))
    )


def tag_review_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices of the valid loaded games by tag, review label and CPU tier, with all subtotals."""
    return prices.price_cube(get_valid_games(read_loaded_tables(spark, data_dir)))


def top_discounts_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest current discounts per tag."""
    return prices.top_discounts_per_tag(records(spark, data_dir))


def discount_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's discount periods: consecutive crawls in which it was priced below its list price."""
    return prices.discount_spells(read_table(spark, data_dir, "listing_rows"))


def listed_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's price with the latest listing price seen before it was scraped (as-of join)."""
    return prices.listed_price_as_of(
        records(spark, data_dir), read_table(spark, data_dir, "listing_rows")
    )


def chart_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's best-seller rank per chart and crawl, with the change since the previous crawl."""
    listing_df = read_table(spark, data_dir, "listing_rows")
    return charts.chart_rank_moves(
        listing_df, read_table(spark, data_dir, "crawl_runs")
    )


def sale_rank_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rank changes when a sale starts, continues or ends, by discount depth, compared with full-price titles."""
    listing_df = read_table(spark, data_dir, "listing_rows")
    return charts.sale_rank_effect(
        listing_df, read_table(spark, data_dir, "crawl_runs")
    )


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the store's crawl-over-crawl price index per currency, using only same-title price changes."""
    return prices.price_index(
        read_table(spark, data_dir, "listing_rows"),
        read_table(spark, data_dir, "crawl_runs"),
    )


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag pairs that co-occur on titles, with their lift."""
    return tags.tag_pairs(detail_pages(spark, data_dir))


def publisher_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's current catalog: size, developers, typical price, reviews and top tag."""
    return companies.publisher_portfolios(records(spark, data_dir))


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company dimension, deduplicated across spellings, and its bridge table; return the dimension."""
    tables = companies.build_company_tables(records(spark, data_dir))
    return publish_tables(tables, new_scratch_path(spark, "companies"))["companies"]


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company name pairs with an edit distance of one, as merge candidates."""
    return companies.company_name_variants(records(spark, data_dir))


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of developers and publishers linked by shared titles."""
    return companies.company_groups(records(spark, data_dir))


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each title's name, price and review label history with validity intervals (SCD Type 2)."""
    tables = {"versions": history.title_history(records(spark, data_dir))}
    return publish_tables(tables, new_scratch_path(spark, "history"))["versions"]


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles added, removed or changed between consecutive finished crawls."""
    return history.crawl_diff(
        records(spark, data_dir), read_table(spark, data_dir, "crawl_runs")
    )


def title_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all records of a title to one entity ID, across renames, URL changes and missing links."""
    return history.title_identity(records(spark, data_dir))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches of the listed titles and estimate distinct counts per crawl, per month and overall."""
    sketch_path = new_scratch_path(spark, "title-sketches")
    sketches.add_title_sketches(
        read_table(spark, data_dir, "listing_rows"), sketch_path
    )
    return sketches.estimate_distinct_titles(spark, sketch_path)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the final price per tag."""
    return sketches.price_quantiles(records(spark, data_dir))


def approx_frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (frequently repeated promoted links) in each crawl's listings, with approximate counts."""
    return sketches.frequent_links(read_table(spark, data_dir, "listing_rows"))
