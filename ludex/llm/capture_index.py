"""A two-level index mapping URLs to the storage locations of their captures.

Index lines (``key timestamp json``, the CDXJ format) are sorted by key into shards. A shard is a
sequence of independently compressed blocks, followed by a sparse directory with the key range and byte
range of each block. A lookup binary-searches the shards, then the blocks, then the lines, and reads
only the matching byte ranges.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.files import (
    SharedFolder,
    new_file_name,
    resolve_shared_folder,
    write_files,
)

BLOCK_LINES = 1000
# Boundary keys are truncated to this length to limit directory size. Index lines store the full key.
_BOUNDARY_KEY_CHARS = 120
_SHARD_SCHEMA = "first_key string, last_key string, file string, directory_offset long, directory_length long"
# Groups: host, port, path, query.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)(:\d*)?)?([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together: ``com,example,blog)/path?a=1&b=2``.

    Case, scheme, userinfo, a leading ``www.``, default ports, query parameter order and the fragment
    are ignored. A null URL is treated as an empty string.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(F.nvl(url, F.lit(""))), _URL_PATTERN, n)
        for n in range(1, 5)
    )
    labels = F.split(F.regexp_replace(host, r"^www\.|\.$", ""), r"\.")
    key = F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")"),
        F.nvl(F.nullif(path, F.lit("")), F.lit("/")),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )
    return F.regexp_replace(F.make_valid_utf8(key), r"[\x00-\x20]", "%20")


def write_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index ``captures`` by ``url``. Rows must have a 14-digit ``timestamp``; all other columns form the entry."""
    entry = F.to_json(F.struct(*captures.drop("timestamp").columns))
    lines = captures.select(
        url_key(F.col("url")).alias("key"),
        F.concat_ws(" ", "timestamp", entry).alias("rest"),
    )
    # Range-partition on the full line, so the captures of a hot URL are spread across multiple shards.
    sorted_lines = lines.repartitionByRange("key", "rest").sortWithinPartitions(
        "key", "rest"
    )
    shards = write_files(
        captures.sparkSession,
        f"{folder}/blocks",
        lambda target: sorted_lines.mapInArrow(
            partial(_write_shard, target, block_lines), _SHARD_SCHEMA
        ),
    )
    shards.repartition(1).write.parquet(f"{folder}/shards")


def look_up_urls(urls: DataFrame, folder: str, schema: str) -> DataFrame:
    """Return the entries matching the key of any ``url``, parsed with ``schema``. Lookup keys are deduplicated.

    Only the shard metadata is broadcast. It has one small row per task that wrote the index.
    """
    spark = urls.sparkSession
    shard_rows = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
    shards = spark.sparkContext.broadcast(
        sorted(map(tuple, shard_rows), key=itemgetter(2))
    )
    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    routed_keys = keys.mapInArrow(
        partial(_route_keys_to_shards, shards), "shard long, key string"
    )
    search = partial(
        _search_shards, resolve_shared_folder(spark, f"{folder}/blocks"), shards
    )
    keys_by_shard = routed_keys.repartitionById(
        max(len(shard_rows), 1), F.col("shard").cast("int")
    )
    entries = keys_by_shard.sortWithinPartitions("shard", "key").mapInArrow(
        search, "entry string"
    )
    return entries.select(F.inline(F.array(F.from_json("entry", schema))))


def _write_shard(
    folder: SharedFolder, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = _iter_rows(batches)
    block = list(islice(lines, block_lines))
    if not block:
        return
    file_name = new_file_name(".cdxj.gz")
    directory = []
    with folder.create(file_name) as file:
        while block:
            span = _append_block(
                file, "".join(f"{key} {payload}\n" for key, payload in block)
            )
            directory.append(
                (
                    block[0][0][:_BOUNDARY_KEY_CHARS],
                    block[-1][0][:_BOUNDARY_KEY_CHARS],
                    *span,
                )
            )
            block = list(islice(lines, block_lines))
        offset, length = _append_block(file, f"!blocks {json.dumps(directory)}\n")
    shard = {
        "first_key": directory[0][0],
        "last_key": directory[-1][1],
        "file": file_name,
    }
    yield pa.RecordBatch.from_pylist(
        [shard | {"directory_offset": offset, "directory_length": length}]
    )


def _append_block(file: pa.NativeFile, text: str) -> tuple[int, int]:
    return file.tell(), file.write(
        gzip.compress(text.encode(), compresslevel=6, mtime=0)
    )


def _read_block(file: pa.NativeFile, offset: int, length: int) -> list[list[str]]:
    """Decompress a block and split each line into its key and payload at the first space."""
    return [
        line.split(" ", 1)
        for line in gzip.decompress(file.read_at(length, offset))
        .decode()
        .split("\n")[:-1]
    ]


def _find_covering_entries(directory: Sequence[Sequence], key: str) -> range:
    """Return the indices of entries in a sorted ``directory`` of ``first_key, last_key, ...`` that may hold ``key``."""
    key = key[:_BOUNDARY_KEY_CHARS]
    return range(
        bisect_left(directory, key, key=itemgetter(1)),
        bisect_right(directory, key, key=itemgetter(0)),
    )


def _route_keys_to_shards(
    shards: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        routes = [
            (shard, key)
            for key in batch["key"].to_pylist()
            for shard in _find_covering_entries(shards.value, key)
        ]
        if routes:
            yield pa.record_batch(
                [list(column) for column in zip(*routes)], ["shard", "key"]
            )


def _search_shards(
    folder: SharedFolder, shards: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, routes in groupby(_iter_rows(batches), itemgetter(0)):
        entries = _search_shard(folder, shards.value[shard], map(itemgetter(1), routes))
        while entry_batch := list(islice(entries, BLOCK_LINES)):
            yield pa.record_batch({"entry": entry_batch})


def _search_shard(
    folder: SharedFolder, shard: tuple, keys: Iterator[str]
) -> Iterator[str]:
    _, _, file_name, *directory_span = shard
    with folder.open(file_name) as file:
        read_cached = lru_cache(maxsize=2)(partial(_read_block, file))
        directory = json.loads(read_cached(*directory_span)[0][1])
        for key in keys:
            for block_index in _find_covering_entries(directory, key):
                lines = read_cached(*directory[block_index][2:])
                start, end = (
                    search(lines, key, key=itemgetter(0))
                    for search in (bisect_left, bisect_right)
                )
                yield from (payload.split(" ", 1)[1] for _, payload in lines[start:end])


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
