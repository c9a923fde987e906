"""Tests for key integrity and idempotency of the catalog jobs."""

import shutil
from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from ludex.operators.cleaning import build_catalog_rows
from ludex.operators.soundness import get_valid_games
from ludex.operators.tables import split_tables
from ludex.plans.maintenance import AppendOnlyCatalog, repair_tables
from ludex.plans.upsert import UpsertCatalog, upsert_crawls
from ludex.queries.inputs import records
from ludex.schemas import CATALOG_SCHEMAS, LONG, struct
from ludex.sources.catalog import publish_catalog
from ludex.sources.database import Database, private_database
from ludex.sources.folders import read_tables
from ludex.sources.keyed_tables import KeyedTables
from ludex.sources.tables import read_loaded_tables
from tests.support import assert_same_rows, document, documents, raise_stopped


def make_catalog_rows(spark, *doc_ids):
    return build_catalog_rows(
        documents(spark, [document(doc_id) for doc_id in doc_ids])
    )


def make_catalog_tables(spark, *doc_ids):
    return split_tables(make_catalog_rows(spark, *doc_ids))


def test_published_tables_match_declared_schemas(spark, tmp_path):
    publish_catalog(make_catalog_rows(spark, 1), f"{tmp_path}/catalog")
    assert {
        name: spark.read.parquet(f"{tmp_path}/catalog/{name}").schema
        for name in CATALOG_SCHEMAS
    } == CATALOG_SCHEMAS


def test_keys_are_independent_of_row_order_and_partitioning(spark, awkward_dir):
    df = records(spark, awkward_dir)
    assert_same_rows(
        build_catalog_rows(df.repartition(7, "name").sortWithinPartitions("developer")),
        build_catalog_rows(df),
    )


def test_publish_does_not_overwrite_existing_target(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        publish_catalog(make_catalog_rows(spark, 1), str(tmp_path))
    assert (tmp_path / "precious").exists()


def test_database_enforces_key_constraints_and_skips_existing_games(spark):
    with private_database(spark) as database:
        database.load_catalog(make_catalog_rows(spark, 1, 2))
        database.load_catalog(make_catalog_rows(spark, 2, 3))
        for name, expected_df in make_catalog_tables(spark, 1, 2, 3).items():
            assert_same_rows(database.read(spark, name), expected_df)
            with pytest.raises(
                Py4JJavaError,
                match="duplicate key" if name == "games" else "foreign key",
            ):
                database.append(
                    name, make_catalog_tables(spark, 1 if name == "games" else 9)[name]
                )
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            database.append(
                "game_companies", make_catalog_tables(spark, 1)["game_companies"]
            )


def test_read_partitions_are_balanced_regardless_of_key_prefix(spark):
    catalog_df = build_catalog_rows(
        documents(spark, [document(doc_id, name="zz") for doc_id in range(40)])
    )
    with private_database(spark) as database:
        database.load_catalog(catalog_df)
        partition_ids_df = (
            replace(database, connections=4)
            .read(spark, "games")
            .select(F.spark_partition_id())
        )
        assert sorted(row[0] for row in partition_ids_df.collect()) == sorted(
            [0, 1, 2, 3] * 10
        )


def test_load_fails_without_appending_when_foreign_key_cannot_be_added(spark):
    with private_database(spark) as database:
        database.append("game_details", make_catalog_tables(spark, 9)["game_details"])
        with pytest.raises(Py4JJavaError, match="Foreign key"):
            database.load_catalog(make_catalog_rows(spark, 1))
        assert [database.read(spark, name).count() for name in CATALOG_SCHEMAS] == [
            0,
            0,
            1,
            0,
        ]


def test_task_retry_after_commit_does_not_duplicate_rows(spark, monkeypatch):
    original_append = Database.append
    attempt_counts = [2]

    def append_with_one_retry(database, name, df):
        for _ in range(
            attempt_counts.pop() if attempt_counts and not df.isEmpty() else 1
        ):
            original_append(database, name, df)

    monkeypatch.setattr(Database, "append", append_with_one_retry)
    with private_database(spark) as database:
        database.load_catalog(make_catalog_rows(spark, 1, 2))
        assert [database.read(spark, name).count() for name in CATALOG_SCHEMAS] == [
            2
        ] * 4
    assert not attempt_counts


def test_upsert_crawls_does_not_store_superseded_values(spark, tmp_path):
    day_by_crawl = {1: 10, 2: 20, 3: 5}
    rows = [
        document(
            crawl_id,
            crawl_id=crawl_id,
            source_key="moss",
            scraped_at=datetime(2024, 1, day),
            name=f"Day {day}",
        )
        for crawl_id, day in day_by_crawl.items()
    ]
    catalog = UpsertCatalog(spark, str(tmp_path))
    upsert_crawls(documents(spark, rows), catalog)
    (game,) = catalog.read().collect()
    assert (game.name, game.first_seen_at.day, game.last_seen_at.day) == (
        "Day 20",
        5,
        20,
    )
    assert [
        row.name for row in spark.read.parquet(f"{tmp_path}/tables/*/games").collect()
    ] == ["Day 20"]


def test_upsert_of_dirty_and_overlapping_crawls_matches_sequential_loads(
    spark, tmp_path
):
    def make_record(doc_id, source_key, day, **overrides):
        return document(
            doc_id,
            source_key=source_key,
            scraped_at=day and datetime(2024, 1, day),
            **overrides,
        )

    crawls = {
        1: [
            make_record(1, "moss", 9, name=None),
            *[make_record(2, "fern", 3)] * 2,
            *[make_record(3, None, 4)] * 2,
        ],
        2: [
            make_record(4, "moss", 2),
            make_record(0, "fern", 3),
            make_record(5, "", 20),
            make_record(6, "ivy", 8, developer=None),
        ],
        3: [make_record(7, "moss", None), make_record(8, "reed", None)],
        None: [make_record(9, "", 25, description="")],
    }
    batches = [
        [row | {"crawl_id": crawl_id} for row in rows]
        for crawl_id, rows in crawls.items()
    ]
    sequential_catalog, catalog = (
        UpsertCatalog(spark, str(tmp_path / name)) for name in ("by_id", "catalog")
    )
    for rows in batches:
        sequential_catalog.load(documents(spark, rows))
    upsert_crawls(documents(spark, []), catalog)
    upsert_crawls(documents(spark, [row for rows in batches for row in rows]), catalog)
    assert catalog.read().count() == 4
    assert_same_rows(catalog.read(), sequential_catalog.read())
    assert_same_rows(catalog.set_aside(), sequential_catalog.set_aside())


def test_keyed_tables_merge_only_versions_since_latest_snapshot(spark, tmp_path):
    schemas = {"rows": struct(id=LONG, value=LONG)}
    tables = KeyedTables(
        spark,
        str(tmp_path / "all"),
        schemas,
        ["id"],
        looked_up=["rows"],
        max_change_ratio=1.5,
    )
    expected = {}
    for version in (7, 8, 9, 10, 11):
        updates_df = spark.range(version, version + 2).withColumn(
            "value", F.lit(version).cast(LONG)
        )
        tables.upsert({"rows": updates_df}, version)
        expected |= {version: version, version + 1: version}
        assert dict(tables.read("rows").collect()) == expected
    tables.upsert({"rows": spark.range(1).withColumn("value", F.col("id"))}, 11)
    assert dict(tables.read("rows").collect()) == expected
    assert dict(tables.read("rows", before=9).collect()) == {7: 7, 8: 8, 9: 8}
    assert {path.split("/")[-3] for path in tables.read("rows").inputFiles()} == {
        "10-whole",
        "11-changes",
    }

    def copy_without_versions(*excluded_versions):
        copy_dir = tmp_path / "".join(excluded_versions)
        shutil.copytree(
            tables.root, copy_dir, ignore=shutil.ignore_patterns(*excluded_versions)
        )
        return replace(tables, root=str(copy_dir))

    assert dict(copy_without_versions("7-whole").read("rows").collect()) == expected
    with pytest.raises(FileNotFoundError):
        copy_without_versions("7-whole", "10-whole").read("rows")


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    tables = KeyedTables(spark, str(tmp_path), {"rows": struct(id=LONG)}, ["id"])
    for num_rows in (100_000, *[1] * 11):
        tables.upsert({"rows": spark.range(num_rows, numPartitions=1)})
    assert [path.name for path in tmp_path.glob("*-whole")] == ["0-whole"]


def test_append_quarantines_all_rows_with_duplicate_keys(spark, tmp_path):
    names = {1: "M1", 11: "M", 5: None}
    documents_df = documents(
        spark,
        [document(doc_id, name=names.get(doc_id, "Moss")) for doc_id in range(12)],
    )
    rejected_df = (
        AppendOnlyCatalog(spark, str(tmp_path))
        .append(documents_df, "june")
        .filter("outcome != 'appended'")
    )
    assert [(row.game_id, row.outcome) for row in sorted(rejected_df.collect())] == [
        ("M11", "repeated"),
        (None, "null_key"),
        ("M11", "repeated"),
    ]


def test_repair_keeps_or_quarantines_every_row_and_preserves_valid_games(
    spark, awkward_dir, tmp_path
):
    corrupt_tables = read_loaded_tables(spark, awkward_dir)
    repair_tables(corrupt_tables, f"{tmp_path}/repaired")
    repaired_tables = read_tables(spark, f"{tmp_path}/repaired", CATALOG_SCHEMAS)
    quarantine_df = spark.read.parquet(f"{tmp_path}/repaired/quarantine")
    for name, repaired_df in repaired_tables.items():
        rejected_df = quarantine_df.filter(F.col("table_name") == name).select(
            *repaired_df.columns
        )
        assert_same_rows(
            repaired_df.union(rejected_df), corrupt_tables[name].distinct()
        )
    expected_reasons = {
        "null_game_id",
        "conflicting_rows",
        "missing_rows",
        "null_publisher_id",
        "shared_publisher_id",
    }
    assert {row.reason for row in quarantine_df.collect()} == expected_reasons
    assert_same_rows(get_valid_games(repaired_tables), get_valid_games(corrupt_tables))
