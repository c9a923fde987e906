"""Test the on-disk format of output files as read by external consumers."""

import csv
import json
from itertools import product

import pytest

from ludex.schemas import RECORD_FIELDS
from ludex.sources import record_files
from ludex.sources.record_files import CSV_FIELD_ORDER, JSON_FIELD_ORDER
from tests.support import assert_same_rows, document, documents, select_columns

EDGE_CASE_RECORDS = [
    document(
        1,
        name='a, "b" \\',
        description=" one\r\ntwo\nthree\rfour ",
        game_tag=None,
        developer="",
    ),
    document(2, name="#Café 😀", crawl_id=2, final_price_number_discount=None),
    document(3, crawl_id=2, **dict.fromkeys(RECORD_FIELDS)),
]


def list_data_files(directory):
    return sorted(
        path
        for path in directory.rglob("*")
        if path.is_file() and not path.name.startswith((".", "_"))
    )


def get_writer_and_reader(output_format):
    operation = "export" if output_format.endswith("feed") else "append"
    return getattr(record_files, f"{operation}_{output_format}"), getattr(
        record_files, f"read_{output_format}"
    )


def read_csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file, strict=True))


def as_cells(record):
    return [
        "" if record[field] is None else str(record[field]) for field in CSV_FIELD_ORDER
    ]


def test_jsonl_has_all_keys_in_order_and_unescaped_unicode(spark, tmp_path):
    record_files.append_jsonl(documents(spark, EDGE_CASE_RECORDS), str(tmp_path))
    content = "".join(path.read_text("utf-8") for path in list_data_files(tmp_path))
    parsed_records = [json.loads(line) for line in content.splitlines()]
    assert {tuple(record) for record in parsed_records} == {JSON_FIELD_ORDER}
    assert "Café 😀" in content
    assert_same_rows(parsed_records, select_columns(EDGE_CASE_RECORDS, RECORD_FIELDS))


def test_csv_is_rfc_4180_without_header(spark, tmp_path):
    record_files.append_csv(
        documents(spark, EDGE_CASE_RECORDS).coalesce(1), str(tmp_path)
    )
    (path,) = list_data_files(tmp_path)
    assert read_csv_rows(path) == [as_cells(record) for record in EDGE_CASE_RECORDS]
    assert path.read_bytes().startswith(b'"a, ""b"" \\","5 Mar, 2021",90.0,120.0,')
    assert path.read_bytes().endswith(b"better\r\n,,,,,,,,,,,\r\n")


@pytest.mark.parametrize("kind", ["jsonl", "csv"])
def test_append_preserves_existing_files_and_named_loads_are_idempotent(
    spark, tmp_path, kind
):
    append, read = get_writer_and_reader(kind)
    append(documents(spark, EDGE_CASE_RECORDS), str(tmp_path), "first")
    existing_files = {path: path.read_bytes() for path in list_data_files(tmp_path)}
    for load_name in ("first", None):
        append(documents(spark, EDGE_CASE_RECORDS), str(tmp_path), load_name)
    assert all(path.read_bytes() == content for path, content in existing_files.items())
    assert read(spark, str(tmp_path)).count() == 2 * len(EDGE_CASE_RECORDS)


def test_feeds_are_split_into_self_contained_files(spark, tmp_path):
    records = [*EDGE_CASE_RECORDS, *(document(i) for i in range(10, 30))]
    record_files.export_csv_feed(
        documents(spark, records).coalesce(1), str(tmp_path / "csv"), max_characters=500
    )
    record_files.export_json_feed(
        documents(spark, records).coalesce(1),
        str(tmp_path / "json"),
        max_characters=500,
    )
    csv_tables = [read_csv_rows(path) for path in list_data_files(tmp_path / "csv")]
    json_arrays = [
        json.loads(path.read_bytes()) for path in list_data_files(tmp_path / "json")
    ]
    assert len(csv_tables) > 2 and len(json_arrays) > 2 and all(json_arrays)
    assert all(rows[0] == list(CSV_FIELD_ORDER) and rows[1:] for rows in csv_tables)
    assert sorted(row for rows in csv_tables for row in rows[1:]) == sorted(
        map(as_cells, records)
    )
    assert_same_rows(
        [record for array in json_arrays for record in array],
        select_columns(records, RECORD_FIELDS),
    )


@pytest.mark.parametrize(
    "export", [record_files.export_csv_feed, record_files.export_json_feed]
)
def test_empty_feed_writes_no_files(spark, tmp_path, export):
    export(documents(spark, []), str(tmp_path))
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


@pytest.mark.parametrize("output", ["jsonl", "csv", "csv_feed", "json_feed"])
def test_special_characters_round_trip(spark, tmp_path, output):
    special_chars = " \t\r\n\",\\#'\x00\x85\u2028\ufeff😀a"
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    records = [
        document(0, name=text, developer=text, minimum_cpu=text) for text in texts
    ]
    write, read = get_writer_and_reader(output)
    write(documents(spark, records), str(tmp_path))
    assert_same_rows(
        read(spark, str(tmp_path)).select(*RECORD_FIELDS),
        select_columns(records, RECORD_FIELDS),
    )


@pytest.mark.parametrize("output", ["jsonl", "csv", "csv_feed", "json_feed"])
def test_reader_ignores_uncommitted_staging_files(spark, tmp_path, output):
    write, read = get_writer_and_reader(output)
    write(documents(spark, EDGE_CASE_RECORDS), str(tmp_path / "_draft-1"))
    write(documents(spark, EDGE_CASE_RECORDS[:1]), str(tmp_path))
    assert read(spark, str(tmp_path)).count() == 1


def test_append_by_crawl_keeps_late_records_and_is_idempotent_per_run(spark, tmp_path):
    late_records = [document(4, name="Late")]
    for records, run_id in (
        (EDGE_CASE_RECORDS[:1], "june"),
        (EDGE_CASE_RECORDS, "june"),
        (late_records, "july"),
        (late_records, "july"),
    ):
        record_files.append_jsonl(
            documents(spark, records),
            str(tmp_path),
            record_files.crawl_load_name(run_id),
        )
    assert {path.name for path in tmp_path.iterdir()} == {
        "load=crawl-1-june",
        "load=crawl-2-june",
        "load=crawl-1-july",
    }
    assert_same_rows(
        record_files.read_jsonl(spark, str(tmp_path)),
        select_columns(EDGE_CASE_RECORDS + late_records, RECORD_FIELDS),
    )


def test_load_name_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="load's name"):
        record_files.append_jsonl(
            documents(spark, EDGE_CASE_RECORDS), str(tmp_path), "june/../../elsewhere"
        )
