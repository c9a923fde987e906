"""Queries for resolving, filtering and deduplicating links and following redirects."""

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import redirects
from ludex.operators.links import (
    REQUEST_KEY,
    AllowedDomains,
    RobotsRules,
    first_distinct_occurrences,
)
from ludex.queries.inputs import read_listing_links
from ludex.sources.tables import read_table


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute URL, canonical URL and host of each listing link."""
    return (
        read_listing_links(spark, data_dir)
        .select("row_id", "link", "source_key", "host")
        .distinct()
    )


def filter_allowed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links within their crawl's allowed domains."""
    domains = AllowedDomains(read_table(spark, data_dir, "crawl_runs"))
    flagged_df = domains.mark(read_listing_links(spark, data_dir))
    return (
        flagged_df.filter("on_domain")
        .select("row_id", "crawl_id", "host", "source_key")
        .distinct()
    )


def filter_robots_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links allowed by their host's robots.txt rules, with the prefix of the rule that applied."""
    links_df = read_listing_links(spark, data_dir).select(
        "row_id", "source_key", "host"
    )
    flagged_df = RobotsRules(read_table(spark, data_dir, "robots_rules")).mark(links_df)
    return (
        flagged_df.filter("robots_allow")
        .select("row_id", "source_key", "rule_prefix")
        .distinct()
    )


def dedup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links by crawl and canonical URL, keeping the listing values of the first occurrence."""
    value_columns = ("name", "release_date", "original_price_text", "final_price_text")
    links_df = read_listing_links(spark, data_dir).select(
        *REQUEST_KEY, "seen_at", "row_id", *value_columns
    )
    deduplicated_df = first_distinct_occurrences(links_df, ["seen_at", "row_id"])
    return deduplicated_df.select(*REQUEST_KEY, "row_id", *value_columns, "n_sightings")


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored redirect chain to its final page, so titles whose URL changed are not lost."""
    return redirects.resolve_redirects(read_table(spark, data_dir, "store_pages"))
