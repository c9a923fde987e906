"""Read and write record files: append-only JSON Lines and CSV, and per-crawl CSV and JSON feeds.

Every writer appends each load atomically and without a shuffle; see ``folders.append_load``.
"""

import sys
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludex.functions.json_values import NO_SIZE_LIMITS
from ludex.functions.text import null_to_empty
from ludex.schemas import (
    DOCUMENT_SCHEMA,
    LIST_PRICE,
    PRICE_PAID,
    RECORD_SCHEMA,
    RECORD_FIELDS,
)
from ludex.session import configure_arrow_batch_size
from ludex.sources import folders

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field order for JSON objects and CSV lines. Consumers of existing files rely on both.
JSON_FIELD_ORDER = (
    "name",
    "release_date",
    LIST_PRICE,
    PRICE_PAID,
    "description",
    "review_summary",
    "developer",
    "publisher",
    "game_tag",
    "minimum_ram",
    "minimum_rom",
    "minimum_cpu",
)
CSV_FIELD_ORDER = (
    "name",
    "release_date",
    PRICE_PAID,
    LIST_PRICE,
    "review_summary",
    "developer",
    "publisher",
    "description",
    "game_tag",
    "minimum_ram",
    "minimum_rom",
    "minimum_cpu",
)
CRLF = "\r\n"

# Multiline CSV files and JSON arrays are not splittable, so keep these files small.
MAX_CSV_RECORDS_PER_FILE = 200_000
MAX_FEED_FILE_CHARACTERS = 16_000_000

_CSV_SCHEMA = StructType([RECORD_SCHEMA[name] for name in CSV_FIELD_ORDER])
# The reader's charToEscapeQuoteEscaping cannot be disabled, and it defaults to NUL, which may occur in the data.
_CSV_DIALECT = {
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": "\uffff",
    "lineSep": CRLF,
}


def crawl_load_name(run_id: str | None = None) -> Column:
    """Build a ``load`` expression that appends each crawl as a separate load.

    Rerunning with the same ``run_id`` appends only the crawls that run has not yet written. Any other
    run appends all its records, so late-arriving records for an existing crawl are kept.
    """
    return F.format_string(
        f"crawl-%d-{folders.validate_load_name(run_id or uuid.uuid4().hex)}", "crawl_id"
    )


def _to_json_object() -> Column:
    return F.to_json(F.struct(*JSON_FIELD_ORDER), {"ignoreNullFields": "false"})


def _to_csv_line() -> Column:
    """Serialize a record as RFC 4180 CSV. Spark's CSV writer would rewrite the line breaks inside values."""

    def format_field(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(r'[,"\r\n\x{FEFF}]'), quoted).otherwise(
            null_to_empty(value)
        )

    return F.concat_ws(
        ",", *[format_field(F.col(name).cast("string")) for name in CSV_FIELD_ORDER]
    )


def append_jsonl(
    records: DataFrame, folder: str, load: str | Column | None = None
) -> None:
    """Append one JSON object per record, with all twelve keys and non-ASCII text unescaped."""
    folders.append_loads(
        records, JSON_FIELD_ORDER, folder, load, "json", ignoreNullFields="false"
    )


def read_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``append_jsonl``."""
    return folders.read_loads(
        spark, folder, RECORD_SCHEMA, "json", mode="FAILFAST", **NO_SIZE_LIMITS
    )


def append_csv(
    records: DataFrame, folder: str, load: str | Column | None = None
) -> None:
    """Append records as CSV without a header. Nulls and empty strings are both written as empty fields."""
    options = {"lineSep": CRLF, "maxRecordsPerFile": str(MAX_CSV_RECORDS_PER_FILE)}
    folders.append_loads(records, [_to_csv_line()], folder, load, "text", **options)


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``append_csv``."""
    stored_df = folders.read_loads(
        spark, folder, _CSV_SCHEMA, "csv", mode="FAILFAST", **_CSV_DIALECT
    )
    return stored_df.select(*RECORD_FIELDS)


def export_csv_feed(
    records: DataFrame,
    folder: str,
    load: str | None = None,
    max_characters: int = MAX_FEED_FILE_CHARACTERS,
) -> None:
    """Write each crawl's records as CSV files that all start with a header line."""
    layout = (",".join(CSV_FIELD_ORDER) + CRLF, CRLF, "")
    _export_feed(
        records.select("crawl_id", _to_csv_line()), layout, folder, load, max_characters
    )


def read_csv_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``export_csv_feed``, including each feed's ``crawl_id``."""
    return _read_feed(spark, folder, "csv", _CSV_SCHEMA, header="true", **_CSV_DIALECT)


def export_json_feed(
    records: DataFrame,
    folder: str,
    load: str | None = None,
    max_characters: int = MAX_FEED_FILE_CHARACTERS,
) -> None:
    """Write each crawl's records as files that each hold one JSON array."""
    _export_feed(
        records.select("crawl_id", _to_json_object()),
        ("[\n", ",\n", "\n]"),
        folder,
        load,
        max_characters,
    )


def read_json_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``export_json_feed``, including each feed's ``crawl_id``."""
    return _read_feed(
        spark, folder, "json", RECORD_SCHEMA, multiLine="true", **NO_SIZE_LIMITS
    )


def _export_feed(
    entries_df: DataFrame,
    layout: tuple[str, str, str],
    folder: str,
    load: str | None,
    max_characters: int,
) -> None:
    """Pack entries into file bodies and write one file per body. A crawl with no entries produces no file."""
    configure_arrow_batch_size(entries_df.sparkSession)
    bodies_df = (
        entries_df.toDF("crawl_id", "entry")
        .sortWithinPartitions("crawl_id")
        .mapInArrow(
            partial(_pack_bodies, layout, max_characters), "crawl_id long, body string"
        )
    )
    writer = bodies_df.write.partitionBy("crawl_id").options(
        maxRecordsPerFile=1, lineSep=CRLF
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    folders.append_load(entries_df.sparkSession, folder, writer.text, load)


def _pack_bodies(
    layout: tuple[str, str, str], max_characters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each crawl's consecutive entries in a partition into file bodies of about ``max_characters``.

    Entries are joined as UTF-8 bytes, because a single emoji makes a Python string use four bytes per character.
    """
    prefix, separator, suffix = map(str.encode, layout)
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    for crawl_id, crawl_entries in groupby(entries, key=itemgetter(0)):
        while chunk := _take_characters(crawl_entries, max_characters):
            chunk[0] = prefix + chunk[0]
            chunk[-1] += suffix
            body = pa.array([separator.join(chunk)], pa.binary()).cast(pa.string())
            yield pa.record_batch({"crawl_id": [crawl_id], "body": body})


def _take_characters(entries: Iterator[tuple[int, str]], budget: int) -> list[bytes]:
    chunk = []
    for _, text in entries:
        chunk.append(text.encode())
        budget -= len(text)
        if budget <= 0:
            break
    return chunk


def _read_feed(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType,
    **options: str,
) -> DataFrame:
    feed_schema = StructType([*schema.fields, DOCUMENT_SCHEMA["crawl_id"]])
    feeds_df = spark.read.load(
        folder, file_format, feed_schema, mode="FAILFAST", **options
    )
    return feeds_df.select("crawl_id", *RECORD_FIELDS)
