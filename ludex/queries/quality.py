"""Data quality reports for crawls, records and files."""

from pyspark.sql import DataFrame, SparkSession

from ludex.plans.crawl import CrawlScope
from ludex.queries.inputs import (
    detail_pages,
    dump_files,
    build_page_router,
    records,
    read_stored_pages,
)
from ludex.reports import quality


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per crawl, the records dropped by each cleaning rule and those that reach the catalog."""
    return quality.cleaning_funnel(records(spark, data_dir))


def crawl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per crawl, the stages at which titles are dropped between listing pages and stored records."""
    return quality.crawl_funnel(
        read_stored_pages(spark, data_dir), CrawlScope.read(spark, data_dir)
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each detail field's extraction coverage per crawl, to detect changes in the store's markup."""
    return quality.extraction_coverage(
        read_stored_pages(spark, data_dir), build_page_router(spark, data_dir)
    )


def publisher_mixups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail pages where the developer is wrongly extracted as the publisher, with the actual publisher."""
    return quality.publisher_mixups(detail_pages(spark, data_dir))


def profile_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each record field per crawl: null, empty-string and distinct counts, and maximum length."""
    return quality.profile_record_fields(records(spark, data_dir))


def reconcile_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that are inconsistent across a crawl's five sinks."""
    return quality.reconcile_outputs(
        dump_files(spark, data_dir), records(spark, data_dir)
    )


def damaged_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump files that contain malformed records or are unterminated, with the first error position."""
    return quality.damaged_dumps(dump_files(spark, data_dir))


def dump_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types observed in the JSON Lines dumps."""
    return quality.schema_drift(dump_files(spark, data_dir))
