"""Shared helpers for reading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ludex.operators.links import resolve_links
from ludex.operators.routing import PageRouter, PagesOfKind
from ludex.sources.collection import Collection
from ludex.sources.tables import read_table, repartition_if_small


def read_stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored responses, repartitioning small inputs so parsing uses every core."""
    return repartition_if_small(read_table(spark, data_dir, "store_pages"), "page_id")


def build_page_router(spark: SparkSession, data_dir: str) -> PageRouter:
    """Build a page router from the data directory's listing templates."""
    return PageRouter(read_table(spark, data_dir, "listing_templates"))


def listing_pages(spark: SparkSession, data_dir: str) -> PagesOfKind:
    """Return the usable listing pages."""
    return build_page_router(spark, data_dir).listing_pages(
        read_stored_pages(spark, data_dir)
    )


def detail_pages(spark: SparkSession, data_dir: str) -> PagesOfKind:
    """Return the usable detail pages."""
    return build_page_router(spark, data_dir).detail_pages(
        read_stored_pages(spark, data_dir)
    )


def listing_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``row_id`` and ``columns`` from the listing log, deduplicating redelivered rows."""
    return (
        repartition_if_small(read_table(spark, data_dir, "listing_rows"), "row_id")
        .select("row_id", *columns)
        .distinct()
    )


def read_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all listing rows, including duplicates, and add the resolved ``link``, ``source_key`` and ``host``."""
    return resolve_links(
        repartition_if_small(read_table(spark, data_dir, "listing_rows"), "row_id"),
        "page_url",
    )


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents in the record collection."""
    return read_table(spark, data_dir, "game_records")


def get_record_collection(data_dir: str) -> Collection:
    """Return the data directory's ``Collection``, for jobs that take one as input."""
    return Collection(f"{data_dir}/game_records.parquet")


def dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all dump files, repartitioning small inputs so parsing uses every core."""
    return repartition_if_small(read_table(spark, data_dir, "dump_files"), "file_id")
