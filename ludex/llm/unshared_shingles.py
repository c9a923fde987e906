"""Count the shingles in each document that occur in no other document.

Every shingle in the corpus is shuffled, so they are packed into one row per hash bucket and document
chunk, at under five bytes each. Within a bucket, a shingle is identified by a 31-bit hash tag. A tag
collision makes both shingles appear shared, so counts may be underestimated but never overestimated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ludex.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    run_boundaries,
    mix64,
    chunk_text_batches,
)
from ludex.llm.shingles import shingle_sets

# Target amount of input text per shingle bucket.
_BUCKET_TEXT_BYTES = 8 * 1024 * 1024
_SHARED_BIT = np.uint32(1 << 31)
# Each packed row holds (id, 32-bit value) entries. Ids are delta-encoded and split into byte planes,
# which are mostly zeros and compress well in the shuffle.
_ID_BYTES = [f"id_byte_{i}" for i in range(8)]
_PACKED_SCHEMA = (
    "bucket int, holds_sizes boolean, first_id long, value binary"
    + "".join(f", {n} binary" for n in _ID_BYTES)
)


def count_unshared_shingles(texts: DataFrame, n_words: int) -> DataFrame:
    """Return ``id, n_shingles, n_unshared`` for each ``id, text`` row. Ids must be unique."""
    n_buckets = (
        1
        + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // _BUCKET_TEXT_BYTES
    )
    n_partitions = min(
        n_buckets, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(n_partitions, "bucket").groupBy("bucket")

    tags = texts.mapInArrow(
        partial(_bucket_shingle_tags, n_words, n_buckets), _PACKED_SCHEMA
    )
    counts = group_by_bucket(tags).applyInArrow(
        lambda rows: _count_singleton_tags(n_buckets, rows), _PACKED_SCHEMA
    )
    return group_by_bucket(counts).applyInArrow(
        _sum_counts, "id long, n_shingles long, n_unshared long"
    )


def _bucket_shingle_tags(
    n_words: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-document shingle counts and shingle tags, packed by bucket.

    Shingles repeated within a chunk are flagged as shared and deduplicated, so a hot key is shuffled once per chunk.
    """
    for chunk in chunk_text_batches(batches):
        shingles, offsets = shingle_sets(chunk["text"], n_words)
        ids = chunk["id"].to_numpy()
        sizes = np.diff(offsets)
        yield _pack(_bucket_ids(ids, n_buckets), ids, sizes, holds_sizes=True)

        tags = shingles.astype(np.uint32) & ~_SHARED_BIT
        order, _ = _sort_uint32_keys(tags)
        duplicate_idx = np.flatnonzero(np.diff(shingles[order]) == 0)
        tags[order[duplicate_idx]] |= _SHARED_BIT
        entries = (shingles >> 32) * n_buckets >> 32, np.repeat(ids, sizes), tags
        yield _pack(
            *(np.delete(column, order[duplicate_idx + 1]) for column in entries)
        )


def _count_singleton_tags(n_buckets: int, rows: pa.Table) -> pa.Table:
    ids, tags = _unpack(rows, holds_sizes=False)
    is_singleton = tags < _SHARED_BIT
    order, tags = _sort_uint32_keys(tags & ~_SHARED_BIT)
    duplicate_idx = np.flatnonzero(tags[1:] == tags[:-1])
    is_singleton[order[duplicate_idx]] = is_singleton[order[duplicate_idx + 1]] = False
    boundaries = run_boundaries(ids := ids[is_singleton])
    counts = _pack(
        _bucket_ids(ids[boundaries[:-1]], n_buckets),
        ids[boundaries[:-1]],
        np.diff(boundaries),
    )
    return pa.concat_tables(
        [pa.table(counts), rows.filter(pc.field("holds_sizes")).cast(counts.schema)]
    )


def _sum_counts(rows: pa.Table) -> pa.Table:
    (ids, sizes), (count_ids, counts) = _unpack(rows, holds_sizes=True), _unpack(
        rows, holds_sizes=False
    )
    order = np.argsort(ids)
    totals = np.zeros_like(ids)
    np.add.at(
        totals, order[np.searchsorted(ids[order], count_ids)], counts.astype(np.int64)
    )
    return pa.table(
        {"id": ids, "n_shingles": sizes.astype(np.int64), "n_unshared": totals}
    )


def _bucket_ids(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return mix64(ids.view(np.uint64)) % n_buckets


def _pack(
    buckets: np.ndarray, ids: np.ndarray, values: np.ndarray, holds_sizes: bool = False
) -> pa.RecordBatch:
    order, buckets = _sort_uint32_keys(buckets)
    ids = ids[order]
    boundaries = run_boundaries(buckets)
    deltas = np.diff(ids, prepend=0)
    starts = boundaries[:-1]
    deltas[starts] = 0
    columns = {
        "bucket": buckets[starts].astype(np.int32),
        "holds_sizes": np.full(len(starts), holds_sizes),
        "first_id": ids[starts],
        "value": to_binary_array(values.astype(np.uint32)[order], boundaries),
    }
    id_bytes = [
        to_binary_array(plane, boundaries)
        for plane in deltas.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.record_batch(columns | dict(zip(_ID_BYTES, id_bytes)))


def _unpack(rows: pa.Table, holds_sizes: bool) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.filter(pc.field("holds_sizes") == holds_sizes)
    values, offsets = to_ragged_bytes(rows["value"], np.uint32)
    prefix_sums = lengths_to_offsets(
        np.column_stack([to_ragged_bytes(rows[name])[0] for name in _ID_BYTES])
        .view(np.int64)
        .ravel()
    )
    return (
        prefix_sums[1:]
        + np.repeat(
            rows["first_id"].to_numpy() - prefix_sums[offsets[:-1]], np.diff(offsets)
        ),
        values,
    )


def _sort_uint32_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort 32-bit keys, returning the sort indices and sorted keys. Several times faster than ``argsort``."""
    indexed_keys = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    indexed_keys.sort()
    return indexed_keys.astype(np.uint32), (indexed_keys >> 32).astype(np.uint32)
