"""Queries for writing records to files and feeds and recovering them from dumps."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.skew import fits_broadcast, lookup_join
from ludex.plans.restore import restore_collection, write_recovered_records
from ludex.queries.inputs import dump_files, records
from ludex.schemas import RECORD_FIELDS
from ludex.scratch import new_scratch_path
from ludex.sources import dumps, record_files
from ludex.sources.collection import Collection
from ludex.sources.tables import read_table


def sink_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records to JSON Lines files, one load per crawl, and read them back."""
    output_path = new_scratch_path(spark, "jsonl")
    record_files.append_jsonl(
        records(spark, data_dir), output_path, record_files.crawl_load_name()
    )
    return record_files.read_jsonl(spark, output_path)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records to headerless CSV files, one load per crawl, and read them back."""
    output_path = new_scratch_path(spark, "csv")
    record_files.append_csv(
        records(spark, data_dir), output_path, record_files.crawl_load_name()
    )
    return record_files.read_csv(spark, output_path)


def export_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each known crawl's records as a CSV feed with headers and read them back."""
    output_path = new_scratch_path(spark, "csv-feed")
    record_files.export_csv_feed(
        _read_known_crawl_records(spark, data_dir), output_path
    )
    return record_files.read_csv_feed(spark, output_path)


def export_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each known crawl's records as JSON array files and read them back."""
    output_path = new_scratch_path(spark, "json-feed")
    record_files.export_json_feed(
        _read_known_crawl_records(spark, data_dir), output_path
    )
    return record_files.read_json_feed(spark, output_path)


def read_jsonl_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank line of the JSON Lines dumps into a typed record, quarantining malformed lines."""
    return _recover_dump_records(spark, data_dir, dumps.jsonl_records, "line_no")


def read_csv_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV dumps and feeds into typed records, quarantining malformed records."""
    return _recover_dump_records(spark, data_dir, dumps.csv_records, "record_no")


def read_json_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each complete JSON feed object into a typed record, reporting unterminated files in the quarantine."""
    return _recover_dump_records(
        spark, data_dir, dumps.json_feed_records, "record_no"
    ).filter(F.col("status") != dumps.UNFINISHED)


def restore_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a collection from all dump files and return each record with its occurrence count."""
    root = new_scratch_path(spark, "restore")
    parsed_df = dumps.parse_dump_records(dump_files(spark, data_dir))
    return restore_collection(
        parsed_df, Collection(f"{root}/collection"), f"{root}/salvage"
    )


def _read_known_crawl_records(spark: SparkSession, data_dir: str) -> DataFrame:
    crawl_ids_df = read_table(spark, data_dir, "crawl_runs").select("crawl_id")
    return lookup_join(
        records(spark, data_dir),
        crawl_ids_df,
        ["crawl_id"],
        "inner",
        fits_broadcast(crawl_ids_df),
    )


def _recover_dump_records(
    spark: SparkSession,
    data_dir: str,
    parser: Callable[[DataFrame], DataFrame],
    position_alias: str,
) -> DataFrame:
    stored_df = write_recovered_records(
        parser(dump_files(spark, data_dir)), new_scratch_path(spark, "salvage")
    )
    return stored_df.select(
        "file_id", F.col("position").alias(position_alias), "status", *RECORD_FIELDS
    )
