"""Test helpers for reading, writing and comparing tables."""

from collections import Counter
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ludex.schemas import DOCUMENT_SCHEMA, INPUT_SCHEMAS


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name])), path
    )


@cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def to_rows(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and duplicate counts match, ignoring order. Float columns are rounded to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    actual_counts, expected_counts = (
        Counter(
            tuple((name, normalize(row[name])) for name in sorted(row))
            for row in to_rows(table)
        )
        for table in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"
        )


def select_columns(rows: list[dict], columns: list[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def evaluate(spark, function, inputs: list, data_type: str = "string") -> list:
    """Apply a column function to each input and return the results in input order."""
    input_df = spark.createDataFrame(
        list(enumerate(inputs)), f"n int, value {data_type}"
    ).coalesce(1)
    return [
        row[1]
        for row in sorted(input_df.select("n", function(F.col("value"))).collect())
    ]


def document(number: int, **overrides) -> dict:
    """Build a valid document with optional field overrides."""
    return {
        "record_id": f"{number:024x}",
        "crawl_id": 1,
        "scraped_at": datetime(2024, 1, 1),
        "source_key": f"https://shop.example.com/app/{number}/",
        "name": "Moss Valley™",
        "release_date": "5 Mar, 2021",
        "final_price_number_discount": 90.0,
        "final_price_number_original": 120.0,
        "review_summary": "4 user reviews",
        "developer": "Fern & Co.",
        "publisher": "Lantern, Inc.",
        "game_tag": "Co-op",
        "description": "Grow a quiet farm.",
        "minimum_ram": " 8 GB RAM",
        "minimum_rom": " 20 GB available space",
        "minimum_cpu": " Intel Core i7 or better",
    } | overrides


def documents(spark, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(DOCUMENT_SCHEMA)), DOCUMENT_SCHEMA
    )


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def raise_stopped(*_):
    raise Stopped
