"""Web archives (WARC 1.1) with payload deduplication and lookup by URL.

An archive is a folder containing ``records/*.warc.gz``, where each record is a separate gzip member,
and an ``index`` written by ``ludex.llm.capture_index``.
"""

import gzip
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import lru_cache, partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ludex.llm.arrays import CHUNK_BYTES
from ludex.llm.capture_index import BLOCK_LINES, look_up_urls, write_index
from ludex.llm.files import (
    SharedFolder,
    new_file_name,
    resolve_shared_folder,
    write_files,
)
from ludex.llm.tables import join_lookup, skew_join, task_count
from ludex.scratch import materialize, scratch_scope
from ludex.session import configure_arrow_batch_size
from ludex.sources.folders import publish

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
# Requested records within a file span of about this size are read by the same task.
_READ_SPAN_BYTES = 4 * 1024 * 1024

_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_CAPTURE_SCHEMA = f"url string, page_id long, record_type string, digest string, record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
_PAGE_FIELDS = {"url": pa.string(), "page_id": pa.int64(), "record_type": pa.string()}
_WRITE_RESULT_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_READ_RESULT_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"refers_to": pa.int64(), "payload": pa.binary()}
)


def write_archive(
    pages: DataFrame,
    output_path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one record per ``page_id, url, html`` row, plus an index, to a new folder at ``output_path``.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the smallest id becomes a response record, and the others become revisits that refer to it.

    Null HTML is written as an empty payload, a null URL is archived as ``about:blank``, and null ids sort
    last. Duplicate rows produce duplicate records of the same type. Empty input produces an empty
    archive. Other columns are ignored.
    """
    spark = pages.sparkSession
    configure_arrow_batch_size(spark)
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payload = F.nvl(F.col("html"), F.lit("")).cast("binary")
    url = F.make_valid_utf8("url")
    pages = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))

    def write_outputs(staging_dir: str) -> None:
        originals = materialize(
            _find_originals(pages.where(F.length("payload") >= min_revisit_bytes))
        )
        is_revisit = F.col("original").isNotNull() & ~F.col(
            "original.page_id"
        ).eqNullSafe(F.col("page_id"))
        records = join_lookup(pages, originals, "digest").withColumn(
            "original", F.when(is_revisit, F.col("original"))
        )
        write_results = write_files(
            spark,
            f"{staging_dir}/records",
            lambda folder: records.mapInArrow(
                partial(_write_records, folder, captured_at),
                from_arrow_schema(_WRITE_RESULT_SCHEMA),
            ),
        )
        captures = _resolve_revisits(write_results, originals).withColumn(
            "timestamp", F.lit(f"{captured_at:%Y%m%d%H%M%S}")
        )
        write_index(materialize(captures), f"{staging_dir}/index", block_lines)

    with scratch_scope(spark):
        publish(spark, output_path, write_outputs)


def find_captures(urls: DataFrame, archive_path: str) -> DataFrame:
    """Look up each ``url`` and return its captures as ``url, page_id, record_type, digest, record, original``.

    ``record`` is the capture's byte range; for a revisit, ``original`` is the byte range of the response it
    refers to. URLs are matched by ``url_key``, and those with no capture are omitted.
    """
    return look_up_urls(urls, f"{archive_path}/index", _CAPTURE_SCHEMA)


def read_captures(captures: DataFrame, archive_path: str) -> DataFrame:
    """Read the byte ranges returned by ``find_captures`` as ``url, page_id, record_type, refers_to, payload``.

    All values come from the WARC records. A revisit is returned with the full payload of the page it ``refers_to``.
    """
    folder = resolve_shared_folder(captures.sparkSession, f"{archive_path}/records")
    file = F.col("record.file")
    offset = F.col("record.offset")
    span = F.floor(offset / _READ_SPAN_BYTES)
    locations = captures.select("record", "original").repartition(
        task_count(captures.sparkSession), file, span
    )
    read_partition = partial(_read_records, folder)
    return locations.sortWithinPartitions(file, offset).mapInArrow(
        read_partition, from_arrow_schema(_READ_RESULT_SCHEMA)
    )


def _find_originals(pages: DataFrame) -> DataFrame:
    """Return the page with the smallest id (nulls last) for each duplicated payload."""
    original = F.min(
        F.struct(F.isnull("page_id").alias("unnumbered"), "page_id", "url")
    ).alias("original")
    return (
        pages.groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .where("copies > 1")
    )


def _resolve_revisits(write_results: DataFrame, originals: DataFrame) -> DataFrame:
    """Add the original response's byte range to each revisit to avoid a second lookup at read time."""
    captures = write_results.select(
        *_PAGE_FIELDS, "digest", F.struct("file", "offset", "length").alias("record")
    )
    responses, revisits = (
        captures.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    locations = responses.groupBy("digest").agg(F.min("record").alias("original"))
    locations = materialize(
        locations.join(originals.select("digest", "copies"), "digest")
    )
    resolved = skew_join(revisits, locations, "digest", "copies").drop("copies")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _write_records(
    folder: SharedFolder, captured_at: datetime, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    name = new_file_name(".warc.gz")
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    info = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
    }
    with folder.create(name) as file:
        file.write(
            _serialize_record(
                info | {"Content-Type": "application/warc-fields"},
                b"format: WARC File Format 1.1\r\n",
            )
        )
        for batch in batches:
            pages = batch.to_pylist()
            for page in pages:
                page["record_type"] = "revisit" if page["original"] else "response"
                page.update(
                    file=name,
                    offset=file.tell(),
                    length=file.write(_build_page_record(page, date)),
                )
            yield pa.RecordBatch.from_pylist(pages, _WRITE_RESULT_SCHEMA)


def _build_page_record(page: Mapping, date: str) -> bytes:
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["digest"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    original = page["original"]
    if not original:
        return _serialize_record(fields, http_header + page["payload"])
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], page["digest"], date
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(fields, http_header)


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL cannot terminate its header field."""
    return quote(url or "about:blank", safe=punctuation)


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=1, mtime=0
    )


def _parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a compressed record into its WARC header fields and HTTP payload."""
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]


def _read_records(
    folder: SharedFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_file = lru_cache(maxsize=16)(folder.open)

    def read_record(location: Mapping) -> tuple[dict[str, str], bytes]:
        return _parse_record(
            open_file(location["file"]).read_at(location["length"], location["offset"])
        )

    pages, n_bytes = [], 0
    for capture in (capture for batch in batches for capture in batch.to_pylist()):
        fields, payload = read_record(capture["record"])
        if fields["WARC-Type"] == "revisit":
            _, payload = read_record(capture["original"])
        ids = {
            "page_id": fields.get("WARC-Page-ID"),
            "refers_to": fields.get("WARC-Refers-To-Page-ID"),
        }
        page = {
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "payload": payload,
        }
        pages.append(page | {name: int(value) for name, value in ids.items() if value})
        n_bytes += len(payload) + capture["record"]["length"]
        if n_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(pages, _READ_RESULT_SCHEMA)
            pages, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, _READ_RESULT_SCHEMA)
