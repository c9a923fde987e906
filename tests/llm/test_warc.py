import gzip
import hashlib
import json
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from ludex.llm import queries, queries_sql
from ludex.llm.capture_index import url_key
from ludex.llm.files import new_file_name, write_files
from ludex.llm.warc import find_captures, read_captures, write_archive
from tests.llm.support import sort_rows, generate_text, table, collect_sorted_tuples
from tests.support import evaluate

PAGES_SCHEMA = "page_id long, url string, html string"
HOT_URL = "https://www.example.com/hot"
COMMON = "é" * 50
# Synthetic header injection payload, used in both a URL and a page body.
INJECTED_WARC_HEADER = "\r\nWARC-Type: revisit\r\n\r\n"


def pages() -> list[tuple]:
    rows = [
        (f"http://site{page_id % 7}.example.org/{page_id}", generate_text(page_id, 30))
        for page_id in range(150)
    ]
    rows += [(HOT_URL, COMMON)] * 80 + [
        (None, None),
        ("", ""),
        (f"http://example.com/ü {INJECTED_WARC_HEADER}", INJECTED_WARC_HEADER),
    ] * 2
    rows += [
        ("http://example.com/" + "x" * 300 + suffix, "y" * 99) for suffix in "abcdefgh"
    ] + [("::", generate_text(0, 500_000))]
    return [(page_id, *row) for page_id, row in enumerate(rows)] + [
        (None, HOT_URL, COMMON),
        (150, HOT_URL, COMMON),
    ]


def expected_records() -> list[tuple]:
    def get_type_and_original_id(page_id, html):
        return (
            ("revisit", 150)
            if html == COMMON and page_id != 150
            else ("response", None)
        )

    return sort_rows(
        (page_id, *get_type_and_original_id(page_id, html), (html or "").encode())
        for page_id, _, html in pages()
    )


def read_back(spark, urls: list, archive: str) -> list[tuple]:
    captures_df = find_captures(table(spark, zip(urls), "url string"), archive)
    return collect_sorted_tuples(read_captures(captures_df, archive).drop("url"))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_path = str(tmp_path_factory.mktemp("warc") / "an archive")
    write_archive(table(spark, pages(), PAGES_SCHEMA), archive_path, block_lines=5)
    return archive_path


def test_url_key_reverses_host(spark):
    urls = [
        "HTTPS://me@WWW.Example.com:443/A?b=2&a=1#top",
        "http://blog.example.com:8080",
        "//example.com/a b",
        None,
    ]
    expected = [
        "com,example)/a?a=1&b=2",
        "com,example,blog:8080)/",
        "com,example)/a%20b",
        ")/",
    ]
    assert evaluate(spark, url_key, urls) == expected


def test_index_lookup_returns_all_pages(spark, archive):
    assert (
        read_back(spark, [url for _, url, _ in pages()], archive) == expected_records()
    )


def test_hot_url_spans_multiple_shards(spark, as_if_huge, tmp_path):
    write_archive(
        table(spark, pages(), PAGES_SCHEMA), str(tmp_path / "archive"), block_lines=3
    )
    shards_df = spark.read.parquet(str(tmp_path / "archive/index/shards"))
    assert (
        shards_df.filter("'com,example)/hot' between first_key and last_key").count()
        > 1
    )
    assert (
        read_back(spark, [url for _, url, _ in pages()], str(tmp_path / "archive"))
        == expected_records()
    )


def test_archive_files_contain_well_formed_warc_records(archive):
    records = []
    for path in Path(archive, "records").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode("ascii").split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            records.append(
                fields | {"payload": remaining[:length].partition(b"\r\n\r\n")[2]}
            )
            remaining = remaining[length + 4 :]
    responses = [record for record in records if record["WARC-Type"] == "response"]
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    digests = {
        record[
            "WARC-Record-ID"
        ]: f"sha256:{hashlib.sha256(record['payload']).hexdigest()}"
        for record in responses
    }
    assert (len(responses), len(revisits)) == (len(pages()) - 80, 80)
    assert all(
        record["WARC-Payload-Digest"] == digests[record["WARC-Record-ID"]]
        for record in responses
    )
    assert all(
        record["WARC-Payload-Digest"] == digests[record["WARC-Refers-To"]]
        for record in revisits
    )
    assert not any(record["payload"] for record in revisits)


def test_lookup_reads_only_matching_index_block(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    lookup_key = "org,example,site3)/17"
    write_archive(
        table(spark, pages()[:150], PAGES_SCHEMA), archive_path, block_lines=5
    )
    for path in Path(archive_path, "index/blocks").iterdir():
        content = bytearray(path.read_bytes())
        for first_key, last_key, offset, length in json.loads(
            gzip.decompress(content).split(b"!blocks ")[1]
        ):
            if not first_key <= lookup_key <= last_key:
                content[offset : offset + length] = bytes(length)
        path.write_bytes(content)
    urls = ["https://SITE3.example.org/17#top", "http://never.example.net/"]
    assert read_back(spark, urls, archive_path) == [
        (17, "response", None, generate_text(17, 30).encode())
    ]


def test_write_files_discards_orphans_from_failed_task_attempts(spark, tmp_path):
    def write(folder):
        def write_partition(_):
            orphan_file = new_file_name(".bin")
            committed_file = new_file_name(".bin")
            for name in (orphan_file, committed_file):
                folder.create(name).close()
            yield pa.record_batch({"file": [committed_file]})

        return spark.range(2, numPartitions=2).mapInArrow(
            write_partition, "file string"
        )

    listed_files = [
        row.file for row in write_files(spark, str(tmp_path), write).collect()
    ]
    assert len(listed_files) == 2 and sorted(
        path.name for path in tmp_path.iterdir()
    ) == sorted(listed_files)


def test_web_archive_matches_sql_on_sample_pages(spark, store_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{store_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(queries_sql.WEB_ARCHIVE).fetchall()
    assert collect_sorted_tuples(queries.web_archive(spark, store_dir)) == sort_rows(
        expected
    )
