"""Queries for routing stored pages and extracting fields from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.text import join_text_nodes
from ludex.operators import routing
from ludex.operators.extraction import extract
from ludex.operators.markup import Field
from ludex.operators.storefront import (
    OVERVIEW_COLUMNS,
    REQUIREMENT_COLUMNS,
    extract_credits,
    extract_detail_values,
    extract_listing_values,
)
from ludex.queries.inputs import detail_pages, listing_pages, build_page_router
from ludex.sources.tables import read_table, repartition_if_small

ARTICLE_FIELD_SPECS = {
    "title": Field("title"),
    "ad_text": Field("div.ad"),
    "nav_links": Field("nav a", "@href"),
    "article_text": Field("article", "all_text"),
}


def seed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a crawl's seed URLs by expanding each listing template over its page range."""
    return routing.seed_urls(read_table(spark, data_dir, "listing_templates"))


def route_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored response as listing, detail or unusable, before any parsing."""
    return build_page_router(spark, data_dir).route(
        read_table(spark, data_dir, "store_pages"), ["page_id", "crawl_id"]
    )


def extract_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, raw release date, raw prices and link from each result row on the listing pages."""
    listing_df = extract_listing_values(
        listing_pages(spark, data_dir), ["page_id", "crawl_id"]
    )
    return listing_df.select("page_id", "pos", "crawl_id", *listing_df.columns[3:])


def extract_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description, review label, developer, publisher and first tag from each detail page."""
    return extract_detail_values(
        detail_pages(spark, data_dir), ["page_id"], OVERVIEW_COLUMNS
    )


def extract_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each detail page's minimum requirement lines and their RAM, storage and CPU entries."""
    return extract_detail_values(
        detail_pages(spark, data_dir), ["page_id"], ("lines", *REQUIREMENT_COLUMNS)
    )


def extract_all_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all developers, publishers and tags from each detail page; records keep only the first of each."""
    return extract_credits(detail_pages(spark, data_dir))


def extract_page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, ad text, navigation links and article text from another site with the same extractor."""
    matches_df = extract(
        repartition_if_small(read_table(spark, data_dir, "pages"), "page_id"),
        ["page_id"],
        ARTICLE_FIELD_SPECS,
    )
    return matches_df.withColumns(
        {
            "title": F.get("title", 0),
            "ad_text": F.get("ad_text", 0),
            "article_text": join_text_nodes(F.col("article_text")),
        }
    )
