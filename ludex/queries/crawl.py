"""Queries for the crawl job, which turns stored pages into stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.links import REQUEST_KEY
from ludex.operators.tables import union_tables
from ludex.plans import crawl
from ludex.plans.crawl import CrawlScope, ScrapeRules
from ludex.queries.inputs import records, read_stored_pages
from ludex.schemas import LIST_PRICE, RECORD_FIELDS, REJECTED_DOCUMENT_SCHEMA
from ludex.scratch import new_scratch_path
from ludex.sources.collection import Collection
from ludex.sources.folders import read_loads
from ludex.sources.outputs import RecordOutputs


def pages_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape the stored pages, write to all five sinks and return the collection's records."""
    outputs = RecordOutputs.under(new_scratch_path(spark, "crawl"))
    crawl.run_crawl(
        read_stored_pages(spark, data_dir), CrawlScope.read(spark, data_dir), outputs
    )
    return outputs.collection.read(spark).drop("record_id", "scraped_at")


def scrape_with_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape records from the stored pages, following redirects to recover titles whose URL changed."""
    rules = ScrapeRules(follow_redirects=True)
    documents_df = crawl.scrape(
        read_stored_pages(spark, data_dir), CrawlScope.read(spark, data_dir), rules
    )
    return documents_df.select(*REQUEST_KEY, *crawl.JOURNEY, *RECORD_FIELDS)


def join_listing_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link a crawl follows to its stored detail page, keeping unmatched links."""
    return crawl.match_detail_pages(
        read_stored_pages(spark, data_dir), CrawlScope.read(spark, data_dir)
    )


def resume_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing and detail URLs that each crawl still has to fetch."""
    output_path = new_scratch_path(spark, "open-requests")
    return crawl.write_open_requests(
        read_stored_pages(spark, data_dir),
        CrawlScope.read(spark, data_dir),
        output_path,
    )


def route_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete records to a collection, quarantine the rest and return each record's validation result."""
    root = new_scratch_path(spark, "admission")
    collection = Collection(f"{root}/collection")
    quarantine_path = f"{root}/quarantine"
    crawl.admit_records(records(spark, data_dir), collection, quarantine_path)
    stored_df = union_tables(
        [
            collection.read(spark),
            read_loads(spark, quarantine_path, REJECTED_DOCUMENT_SCHEMA),
        ]
    )
    is_accepted = F.col("reason").isNull().alias("accepted")
    return stored_df.select(
        "record_id", is_accepted, "reason", "review_summary", LIST_PRICE
    )
