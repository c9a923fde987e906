"""Streaming ingestion of the JSON Lines files that crawl workers write to a directory."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludex.schemas import INT, LONG, TEXT, TIME, struct
from ludex.scratch import materialize
from ludex.session import run_concurrently
from ludex.sources import dumps, folders
from ludex.sources.collection import Collection
from ludex.streaming.runner import MicroBatch, Inbox

QUARANTINE_SCHEMA = struct(
    file_id=LONG, crawl_id=LONG, position=INT, status=TEXT, text=TEXT
)

_FILE_ID_DIGITS = 16


def stream_dumps(
    spark: SparkSession, inbox: Inbox, collection: Collection, quarantine_path: str
) -> StreamingQuery:
    """Insert each incoming file's valid lines into ``collection`` and quarantine the rest, exactly once.

    Each path must contain the crawl and file ids, as in ``crawl_id=7/file_id=12.jsonl``. A document's
    ``record_id`` combines the file id and line number, and its ``scraped_at`` is the file's modification time.
    """
    lines_df = inbox.read(spark, struct(value=TEXT), "text", lineSep="\n").select(
        _extract_id_from_path("file_id"),
        _extract_id_from_path("crawl_id"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        *dumps.split_line_columns(),
    )
    metadata_columns = {
        "record_id": F.format_string(
            f"%0{_FILE_ID_DIGITS}x%08x", "file_id", "position"
        ),
        "scraped_at": F.convert_timezone(
            None, F.lit("UTC"), F.col("written_at").cast(TIME)
        ),
        "source_key": F.lit(None).cast(TEXT),
    }
    is_valid = F.col("status") == dumps.OK

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = materialize(dumps.parse_jsonl_splits(batch.rows))
        insert_valid = partial(
            collection.insert,
            parsed_df.filter(is_valid).withColumns(metadata_columns),
            batch.load,
        )
        invalid_df = parsed_df.filter(~is_valid).select(*QUARANTINE_SCHEMA.names)
        run_concurrently(
            spark,
            [
                insert_valid,
                partial(folders.append_rows, invalid_df, quarantine_path, batch.load),
            ],
        )

    return inbox.start(lines_df, process_batch)


def _extract_id_from_path(name: str) -> Column:
    path = F.col("_metadata.file_path")
    parsed_id = F.regexp_extract(path, f".*/{name}=(-?[0-9]+)", 1).try_cast(LONG)
    return F.coalesce(
        parsed_id, F.raise_error(F.concat(F.lit(f"No {name} in the path "), path))
    ).alias(name)


def summarize_ingested_files(
    spark: SparkSession, collection: Collection, quarantine_path: str
) -> DataFrame:
    """Count each file's ingested and quarantined lines by status."""
    file_id = F.conv(F.substring("record_id", 1, _FILE_ID_DIGITS), 16, -10).cast(LONG)
    valid_df = collection.read(spark).select(
        file_id.alias("file_id"), "crawl_id", F.lit(dumps.OK).alias("status")
    )
    lines_df = valid_df.unionByName(
        folders.read_loads(spark, quarantine_path, QUARANTINE_SCHEMA).select(
            *valid_df.columns
        )
    )
    return lines_df.groupBy("file_id", "crawl_id").agg(
        *[
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in dumps.RECORD_STATUSES
        ]
    )
