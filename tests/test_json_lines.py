"""Tests that JSON Lines validation matches a strict parser, using synthetic malformed lines."""

import json
from random import Random

from pyspark.sql import functions as F

from ludex.session import temporary_settings
from ludex.sources.dumps import JSONL, read_dumps, parse_json_records
from tests.brute_force import json_value

VALID_JSON_LINES = [
    '{"name": "a\\"]", "tags": ["x", {"end": ""}]}',
    '{"values": [{}, {"end": "1"}], "closed": true}',
    "{}",
]


def collect_statuses(spark, lines: list[str]) -> list[str]:
    parsed_df = parse_json_records(
        spark.createDataFrame(enumerate(lines), "n int, text string")
    )
    return [row.status for row in sorted(parsed_df.select("n", "status").collect())]


def test_validation_matches_stdlib_on_truncated_concatenated_and_spliced_lines(spark):
    rng = Random(0)
    fragments = [
        line[start:end]
        for line in VALID_JSON_LINES
        for start in range(len(line))
        for end in range(start, len(line) + 1)
    ]
    lines = [rng.choice(VALID_JSON_LINES) + fragment for fragment in fragments] + [
        '{"name":"a"}],"tags":["x"',
        '{},{"end":""}]}',
    ]
    lines += [
        line[:prefix_end] + line[suffix_start:]
        for line in VALID_JSON_LINES
        for prefix_end in range(len(line))
        for suffix_start in range(len(line))
    ]
    valid_flags = [status != "malformed" for status in collect_statuses(spark, lines)]
    assert [
        line
        for line, is_valid in zip(lines, valid_flags)
        if is_valid != isinstance(json_value(line), dict)
    ] == []


def test_unknown_keys_allow_long_numbers_and_deep_nesting(spark):
    values = ["7" * 1200, "[" * 1100 + "]" * 1100]
    assert collect_statuses(
        spark, [f'{{"name": "a", "more": {value}}}' for value in values]
    ) == ["ok", "ok"]


def test_file_is_split_across_partitions_with_correct_line_numbers(spark, tmp_path):
    lines = [
        "\r" if line_no % 7 == 0 else json.dumps({"name": str(line_no)}) + "\r"
        for line_no in range(1, 2001)
    ]
    (tmp_path / "dump.jsonl").write_bytes("\n".join(lines).encode())
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        rows = (
            read_dumps(spark, str(tmp_path), JSONL)
            .select("position", "name", F.spark_partition_id())
            .collect()
        )
    assert sorted(row[:2] for row in rows) == [
        (line_no, str(line_no)) for line_no in range(1, 2001) if line_no % 7
    ]
    assert len({row[2] for row in rows}) > 1
