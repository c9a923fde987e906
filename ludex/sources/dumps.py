"""Recover records from the possibly corrupt dump files written by crawl workers.

Each parser takes a DataFrame of files (``file_id, crawl_id, layout, body``) and returns one row per
record: the file's other columns, the record's 1-based ``position``, a ``status``, and either the twelve
fields if the status is ``ok`` or the raw ``text`` otherwise. None of these parsers shuffles.
"""

import json
import re
import sys
from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.expressions import let_bind, with_pushdown_barrier
from ludex.functions.json_values import (
    STRING_PREFIX,
    as_number,
    as_text,
    json_type,
    parse_tagged_object,
)
from ludex.functions.text import empty_to_null
from ludex.operators.skew import fits_broadcast, lookup_join
from ludex.schemas import PRICE_FIELDS, RECORD_FIELDS, TEXT, struct
from ludex.scratch import materialize
from ludex.sources import folders
from ludex.sources.record_files import CSV_FIELD_ORDER

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAYOUTS = JSONL, CSV, CSV_FEED, JSON_FEED = "jsonl", "csv", "csv_feed", "json_feed"
RECORD_STATUSES = OK, MALFORMED, MISTYPED = "ok", "malformed", "mistyped"
UNFINISHED = "unfinished"

_CSV_QUOTED = '(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_CSV_QUOTED}"?+)?+[^,\r\n]*+'
_CSV_RECORD = rf"(?=[^\r\n]){_CSV_FIELD}(?:,{_CSV_FIELD})*+"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Delimiters before a feed's first object and after each object. Both match up to the next object or end of input.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_NEXT_ARRAY = rf"(?:{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}\])*+{_JSON_WHITESPACE}(?:\[{_JSON_WHITESPACE}(?=\{{)|\Z)"
_FEED_START = re.compile(_NEXT_ARRAY)
_FEED_SEPARATOR = re.compile(
    rf"{_JSON_WHITESPACE}(?:,{_JSON_WHITESPACE}(?=\{{)|\]{_NEXT_ARRAY})"
)

_CSV_COLUMNS = "records", "header", "places", "width", "record"


class _Reading(NamedTuple):
    """The error flags and field values from parsing a record in one format."""

    malformed: Column
    mistyped: Column
    values: Mapping[str, Column]

    def unless(self, condition: Column, other: "_Reading") -> "_Reading":
        """Return a parse result that uses ``other`` where ``condition`` is true and this result elsewhere."""

        def choose(default: Column, override: Column) -> Column:
            return F.when(condition, override).otherwise(default)

        values = {
            name: choose(value, other.values[name])
            for name, value in self.values.items()
        }
        return _Reading(
            choose(self.malformed, other.malformed),
            choose(self.mistyped, other.mistyped),
            values,
        )


def read_dumps(
    spark: SparkSession, path: str, layout: str, crawl_id: int | None = None
) -> DataFrame:
    """Read dump records for one layout and crawl from ``path``, which may be a file, folder or glob.

    JSON Lines files of any size can be split across tasks. The other layouts are not splittable: they
    allow line breaks inside a record, so record boundaries can only be found by reading from the start.
    """
    is_splittable = layout == JSONL
    raw_df = spark.read.text(
        path, wholetext=not is_splittable, lineSep="\n", recursiveFileLookup=True
    )
    source_columns = (
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(crawl_id).cast("long").alias("crawl_id"),
        F.lit(layout).alias("layout"),
    )
    if is_splittable:
        return parse_jsonl_splits(raw_df.select(*source_columns, *split_line_columns()))
    files = raw_df.select(
        *source_columns,
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("body"),
    )
    return json_feed_records(files) if layout == JSON_FEED else csv_records(files)


def write_dump_files(files: DataFrame, target: str) -> None:
    """Write each file body in ``files`` to ``<target>/crawl_id=<id>/file_id=<id>/*.txt``."""
    bodies_df = files.select("crawl_id", "file_id", "body")
    folders.publish(
        files.sparkSession,
        target,
        bodies_df.write.partitionBy("crawl_id", "file_id").text,
    )


def split_line_columns() -> list[Column]:
    """Return the columns that ``parse_jsonl_splits`` requires from a scan of text lines."""
    column_mapping = {
        "path": "_metadata.file_path",
        "split": "_metadata.file_block_start",
        "text": "value",
    }
    return [F.col(source).alias(name) for name, source in column_mapping.items()]


def parse_jsonl_splits(lines_df: DataFrame) -> DataFrame:
    """Like ``jsonl_records``, but for files read in splits. Line numbers are derived from per-split line counts."""
    lines_df = materialize(
        lines_df.withColumn("position", F.monotonically_increasing_id())
    )
    splits_df = lines_df.groupBy("path", "split").agg(
        F.max("position").alias("last"), F.count("*").alias("n_lines")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("split")
    )
    offsets_df = materialize(
        splits_df.select(
            "path", "split", (cumulative_lines - F.col("last")).alias("shift")
        )
    )
    joined_df = lookup_join(
        _drop_blank_lines(lines_df),
        offsets_df,
        ["path", "split"],
        "inner",
        fits_broadcast(offsets_df),
    )
    position = (F.col("position") + F.col("shift")).cast("int")
    return parse_json_records(
        joined_df.withColumn("position", position).drop("split", "shift")
    )


def parse_dump_records(files: DataFrame) -> DataFrame:
    """Parse each file according to its layout in a single scan. Files with unsupported layouts are ignored."""
    # Parsers for the other layouts see an empty body, so each zipped entry holds only one record type.
    lines = F.split(_body_for_layouts(JSONL), "\n")
    entries = F.arrays_zip(
        lines.alias("line"),
        _csv_data_records().alias("record"),
        _json_feed_fragments().alias("piece"),
    )
    df = _explode_with_position(
        _parse_csv_files(files.filter(F.col("layout").isin(*LAYOUTS))), entries, "entry"
    )
    df = df.select("*", "entry.*").filter(
        F.isnotnull("record") | F.isnotnull("piece") | _is_non_blank(F.col("line"))
    )
    is_csv = F.isnotnull("record")
    df = df.withColumn("text", F.coalesce("record.text", "piece.text", "line"))
    parsed_df = _with_json_members(
        df, F.when(~is_csv & F.nvl(F.col("piece.whole"), F.lit(True)), F.col("text"))
    )
    validated_df = _with_status(
        parsed_df, _json_parse_result().unless(is_csv, _csv_parse_result())
    )
    return _mark_unfinished(validated_df).drop(
        "entry", "line", "members", *_CSV_COLUMNS
    )


def explode_jsonl_lines(files: DataFrame) -> DataFrame:
    """Explode JSON Lines files into non-blank lines with ``position`` and ``text`` columns."""
    return _drop_blank_lines(
        _explode_with_position(
            files.filter(F.col("layout") == JSONL), F.split("body", "\n"), "text"
        )
    )


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(_is_non_blank(F.col("text")))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"[^ \t\r]")


def jsonl_records(files: DataFrame) -> DataFrame:
    """Parse JSON Lines files into one row per non-blank line."""
    return parse_json_records(explode_jsonl_lines(files))


def json_feed_records(files: DataFrame) -> DataFrame:
    """Parse JSON feeds into one row per complete object. A feed may contain several arrays or be truncated.

    A file that is not properly terminated gets an extra ``unfinished`` row with the unparsed text.
    """
    fragments_df = _explode_with_position(
        files.filter(F.col("layout") == JSON_FEED), _json_feed_fragments(), "piece"
    )
    parsed_df = _with_json_members(
        fragments_df.withColumn("text", F.col("piece.text")),
        F.when(F.col("piece.whole"), F.col("text")),
    )
    return _mark_unfinished(_with_status(parsed_df, _json_parse_result())).drop(
        "members"
    )


def parse_json_records(lines_df: DataFrame) -> DataFrame:
    """Parse the ``text`` column as a JSON record. Unknown keys are ignored; duplicate keys use the last value."""
    return _with_status(
        _with_json_members(lines_df, F.col("text")), _json_parse_result()
    ).drop("members")


def csv_records(files: DataFrame) -> DataFrame:
    """Parse CSV files and CSV feeds into one row per record. Feed headers, including repeated ones, are skipped."""
    records_df = _explode_with_position(
        _parse_csv_files(files.filter(F.col("layout").isin(CSV, CSV_FEED))),
        _csv_data_records(),
        "record",
    )
    return _with_status(
        records_df.withColumn("text", F.col("record.text")), _csv_parse_result()
    ).drop(*_CSV_COLUMNS)


def _body_for_layouts(*layouts: str) -> Column:
    return F.when(F.col("layout").isin(*layouts), F.col("body")).otherwise("")


def _json_feed_fragments() -> Column:
    return F.arrow_udf(_split_feeds, "array<struct<text: string, whole: boolean>>")(
        _body_for_layouts(JSON_FEED)
    )


def _mark_unfinished(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "status", F.when(~F.col("piece.whole"), UNFINISHED).otherwise(F.col("status"))
    ).drop("piece")


def _with_json_members(df: DataFrame, text: Column) -> DataFrame:
    schema = struct(**{STRING_PREFIX + name: TEXT for name in RECORD_FIELDS})
    return df.select(
        "*", with_pushdown_barrier(members=parse_tagged_object(text, schema))
    )


def _json_parse_result() -> _Reading:
    raw = {name: F.col("members")[STRING_PREFIX + name] for name in RECORD_FIELDS}
    type_mismatches = [
        ~json_type(value).isin("null", "number" if name in PRICE_FIELDS else "string")
        for name, value in raw.items()
    ]
    values = {
        name: as_number(value) if name in PRICE_FIELDS else as_text(value)
        for name, value in raw.items()
    }
    return _Reading(F.col("members").isNull(), reduce(or_, type_mismatches), values)


def _parse_csv_files(files: DataFrame) -> DataFrame:
    """Add each file's CSV ``records``, ``header``, column count (``width``) and twelve field indexes (``places``)."""
    records = F.transform(
        F.regexp_extract_all(_body_for_layouts(CSV, CSV_FEED), F.lit(_CSV_RECORD), 0),
        _parse_csv_record,
    )
    header = F.when(
        F.col("layout") == CSV_FEED, F.get("records", 0)["cells"]
    ).otherwise(F.lit(list(CSV_FIELD_ORDER)))
    field_indexes = F.transform(
        F.lit(list(RECORD_FIELDS)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return (
        files.select("*", with_pushdown_barrier(records=records))
        .withColumn("header", header)
        .withColumns({"places": field_indexes, "width": F.array_size("header")})
    )


def _csv_data_records() -> Column:
    is_feed = F.col("layout") == CSV_FEED
    return F.filter(
        "records",
        lambda record: ~(is_feed & record["cells"].eqNullSafe(F.col("header"))),
    )


def _csv_parse_result() -> _Reading:
    cells = F.col("record.cells")
    raw = {
        name: empty_to_null(F.get(cells, F.col("places")[index]))
        for index, name in enumerate(RECORD_FIELDS)
    }
    mistyped = reduce(or_, [~raw[name].rlike(_DECIMAL) for name in PRICE_FIELDS])
    values = {
        name: value.try_cast("double") if name in PRICE_FIELDS else value
        for name, value in raw.items()
    }
    return _Reading(~F.array_size(cells).eqNullSafe(F.col("width")), mistyped, values)


def _parse_csv_record(text: Column) -> Column:
    """Return a struct of a record's ``text`` and unquoted ``cells``. ``cells`` is null if a quote is unterminated."""

    def unquote(cell: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(cell, f'(?s)"({_CSV_QUOTED})"(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            cell.startswith('"'),
            F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
        ).otherwise(cell)

    def unquote_if_terminated(cells: Column) -> Column:
        return F.when(
            ~F.element_at(cells, -1).rlike(rf'\A"{_CSV_QUOTED}\z'),
            F.transform(cells, unquote),
        )

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(f",({_CSV_FIELD})"), 1
    )
    return F.struct(
        text.alias("text"), let_bind(raw_cells, unquote_if_terminated).alias("cells")
    )


def _explode_with_position(
    files: DataFrame, items: Column, output_column: str
) -> DataFrame:
    exploded_df = files.select(
        "*", F.posexplode(items).alias("position", output_column)
    ).drop("body")
    return exploded_df.withColumn("position", F.col("position") + 1)


def _with_status(df: DataFrame, parse_result: _Reading) -> DataFrame:
    status = (
        F.when(parse_result.malformed, MALFORMED)
        .when(parse_result.mistyped, MISTYPED)
        .otherwise(OK)
    )
    is_ok = F.col("status") == OK
    fields = {name: F.when(is_ok, value) for name, value in parse_result.values.items()}
    return df.select("*", with_pushdown_barrier(status=status)).withColumns(
        {"text": F.when(~is_ok, F.col("text")), **fields}
    )


def _split_feeds(bodies: pa.Array) -> pa.Array:
    fragment_type = pa.struct({"text": pa.string(), "whole": pa.bool_()})
    return pa.array(
        [_split_feed(body.as_py()) for body in bodies], pa.list_(fragment_type)
    )


def _split_feed(body: str) -> list[tuple[str, bool]]:
    """Split a feed into complete objects and any unparsed remainder. A regex cannot find the end of a nested object."""
    # Numbers need no conversion here, and ``int`` rejects the non-standard NaN and Infinity.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
    fragments, end = [], 0
    delimiter_match = _FEED_START.match(body)
    while delimiter_match:
        if delimiter_match.end() == len(body):
            return fragments
        try:
            _, end = decoder.raw_decode(body, delimiter_match.end())
        except (ValueError, RecursionError):
            break
        fragments.append((body[delimiter_match.end() : end], True))
        delimiter_match = _FEED_SEPARATOR.match(body, end)
    return [*fragments, (body[end:], False)]
