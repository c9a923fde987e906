"""Tests for the output of the crawl and restore jobs, including interrupted runs and reruns."""

import json

import pytest
from pyspark.sql import functions as F
from ludex.plans.restore import restore_collection
from ludex.queries import steps
from ludex.queries.catalog_sql import RECORDS_TO_TABLES
from ludex.queries.inputs import read_stored_pages
from ludex.schemas import CATALOG_VALUE_COLUMNS, INPUT_SCHEMAS
from ludex.sources import record_files
from ludex.sources.collection import Collection
from ludex.sources.dumps import parse_dump_records
from ludex.sources.folders import read_loads
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    document,
    documents,
    select_columns,
    to_rows,
    run_sql,
    raise_stopped,
    write_table,
)

CATALOG_COLUMNS = ["crawl_id", "source_key", *CATALOG_VALUE_COLUMNS]


def names_by_output(spark, outputs):
    output_dfs = {
        "jsonl": record_files.read_jsonl(spark, outputs.jsonl),
        "csv": record_files.read_csv(spark, outputs.csv),
        "collection": outputs.collection.read(spark),
        "csv_feed": record_files.read_csv_feed(spark, outputs.csv_feed),
        "json_feed": record_files.read_json_feed(spark, outputs.json_feed),
    }
    return {
        output: sorted(row.name for row in df.collect())
        for output, df in output_dfs.items()
    }


def clean_with_sql(records, data_dir, columns=CATALOG_COLUMNS):
    """Clean brute-force records using the SQL equivalent of the cleaning job."""
    records_by_id = {str(index): record for index, record in enumerate(records)}
    for name in INPUT_SCHEMAS:
        rows = (
            [record | {"record_id": key} for key, record in records_by_id.items()]
            if name == "game_records"
            else []
        )
        write_table(data_dir / f"{name}.parquet", name, rows)
    cleaned_rows = to_rows(run_sql(str(data_dir), RECORDS_TO_TABLES))
    return select_columns(
        [records_by_id[row["record_id"]] | row for row in cleaned_rows], columns
    )


def test_connector_collection_does_not_duplicate_rows_when_load_is_rerun(
    spark, tmp_path
):
    collection = Collection(
        format="json", options={"path": str(tmp_path)}, id_field="_id"
    )
    for count in (1, 2):
        collection.insert(
            documents(spark, [document(doc_id) for doc_id in range(count)]), "june"
        )
    assert_same_rows(collection.read(spark), [document(0), document(1)])
    assert "_id" in spark.read.json(str(tmp_path)).columns


def test_records_match_brute_force_before_and_after_filtering(spark, awkward_dir):
    assembled_records = plain.assemble_records(awkward_dir)
    assert_same_rows(steps.assemble_item(spark, awkward_dir), assembled_records)
    scraped_table = steps.pages_to_items(spark, awkward_dir).toArrow()
    assert_same_rows(
        scraped_table.drop(["record_id", "scraped_at"]),
        plain.scrape_records(awkward_dir),
    )
    assert (
        len(set(scraped_table["record_id"].to_pylist()))
        == scraped_table.num_rows
        < len(assembled_records)
    )


def test_joined_text_nodes_match_descriptions(spark, awkward_dir):
    descriptions_df = steps.join_text_nodes(spark, awkward_dir).select(
        "page_id", F.col("text").alias("description")
    )
    assert_same_rows(
        descriptions_df,
        select_columns(plain.details(awkward_dir), descriptions_df.columns),
    )


def test_restore_quarantines_corrupt_records_and_is_idempotent(spark, tmp_path):
    # Synthetic corrupt dump files.
    files = [
        (1, 7, "jsonl", '{"name": "a", "game_tag": ""}\n\n{"name": "b'),
        (2, 7, "json_feed", '[{"name": "a"}][{"name": "b"}, {"na'),
        (3, 7, "csv_feed", "name,final_price_number_original\r\nc,Free\r\n"),
    ]
    files_df = spark.createDataFrame(files, INPUT_SCHEMAS["dump_files"])
    collection = Collection(f"{tmp_path}/collection")
    for attempt in ("first", "second"):
        restore_collection(
            parse_dump_records(files_df), collection, f"{tmp_path}/{attempt}"
        )
    assert sorted(row.name for row in collection.read(spark).collect()) == ["a", "b"]
    quarantine_df = spark.read.parquet(f"{tmp_path}/first/output=quarantine")
    assert sorted(
        quarantine_df.select("file_id", "position", "status", "text").collect()
    ) == [
        (1, 3, "malformed", '{"name": "b'),
        (2, 3, "unfinished", ', {"na'),
        (3, 1, "mistyped", "c,Free"),
    ]
