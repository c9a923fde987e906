"""Deduplicate long byte substrings across the corpus using sharded suffix arrays.

A window is a substring of ``length`` bytes. All occurrences of a window must land in the same shard:

1. Equal windows have equal anchors, so a window with a unique anchor cannot be a duplicate.
2. The remaining windows are keyed by the smallest id of a document containing their anchor. Adjacent windows
   with the same key form a passage, so duplicated text is shuffled about once, not once per window.
3. A key is never split across shards. In a shard's suffix array, equal windows are adjacent and share
   a prefix of at least ``length`` bytes. Only the first occurrence is kept.

Identical passages are deduplicated before the shuffle. A key that is still too large for a shard is split
by longer anchors, and finally by whole windows, so no number of duplicates can overflow a shard.
Hashes are used only for partitioning: duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.anchors import anchor_runs
from ludex.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    concat_ranges,
    run_boundaries,
    chunk_text_batches,
)
from ludex.llm.suffix_array import permuted_lcp, suffix_array
from ludex.llm.tables import (
    join_lookup,
    join_lookup_nested,
    skew_join,
    deduplicate_by_key,
    task_count,
)
from ludex.scratch import materialize, materialize_and_count, run_and_materialize
from ludex.session import configure_arrow_batch_size
from ludex.sources.tables import repartition_if_small

# Target shard size, and the maximum number of bytes a single key may add to a shard.
_SHARD_BYTES = 256 * 1024
_MAX_KEY_BYTES = 2 * 1024 * 1024
# Anchors cannot split periodic text, such as a long line of dashes. Capping passage size makes its passages identical.
_MAX_WINDOWS_PER_PASSAGE = 1024


def find_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Find the duplicate spans in each ``doc_id, text`` document and return ``doc_id, spans, kept``.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs earlier: in a document
    with a smaller id, or at a smaller offset in the same one. Windows may overlap, never cross documents,
    and are matched against the original input. ``spans`` lists the maximal removed ranges as byte offsets
    ``start, end``, and ``kept`` holds the remaining bytes.

    Null text is treated as empty, and texts are never truncated. Rows with the same id are deduplicated,
    keeping the greatest text; rows with a null id are excluded from matching and keep their full text.
    Empty input produces empty output. Other columns are ignored.
    """
    docs_with_spans = _with_spans(
        docs.select("doc_id", F.nvl(F.col("text"), F.lit("")).alias("text")), length
    )
    return docs_with_spans.select(
        "row.doc_id",
        F.nvl(F.col("spans"), F.array()).alias("spans"),
        _retained_text(bytes).alias("kept"),
    )


def remove_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, dropping any partially removed character.

    Other columns and null texts are unchanged. A row is kept even if all of its text is removed.
    """
    retained_text = _retained_text(
        lambda fragment: fragment.decode(errors="ignore").encode()
    ).cast("string")
    return (
        _with_spans(docs, length)
        .select(F.col("row").withField("text", retained_text).alias("row"))
        .select("row.*")
    )


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    if length < 1:
        raise ValueError("A window needs at least one byte.")
    configure_arrow_batch_size(docs.sparkSession)
    docs = deduplicate_by_key(docs, "doc_id", "text")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).filter(F.isnotnull("doc_id"))
    spans = run_and_materialize(
        docs.sparkSession,
        partial(_find_spans, repartition_if_small(texts, "doc_id"), length),
    )
    return join_lookup_nested(docs, F.col("doc_id"), spans, "doc_id")


def _retained_text(clean_fragment: Callable[[bytes], bytes]) -> Column:
    """Concatenate the fragments of ``row.text`` outside its ``spans``, applying ``clean_fragment`` to each."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(boundary for span in spans for boundary in span.values()),
            len(text),
        ]
        return b"".join(
            clean_fragment(text[start:end])
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                doc_spans and remove_spans(text.as_py(), doc_spans)
                for text, doc_spans in zip(texts, spans.to_pylist())
            ],
            pa.binary(),
        )

    text = F.col("row.text").cast("binary")
    return F.coalesce(
        remove_spans_udf(F.when(F.isnotnull("spans"), text), "spans"), text
    )


def _find_spans(texts: DataFrame, length: int) -> DataFrame:
    candidates = materialize(_find_candidate_runs(texts, length))
    runs_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "start", "end")).alias("runs")
    )
    runs = join_lookup(texts, materialize(runs_by_doc), "doc_id", "inner").select(
        "doc_id", "text", F.inline("runs")
    )
    passage = F.col("text").substr(
        F.col("start") + 1, F.col("end") - F.col("start") + (length - 1)
    )
    first_occurrences = _first_occurrences(
        runs.select("key", "doc_id", "start", passage.alias("text")), length
    )
    return _covered_bytes(candidates.drop("key").unionByName(first_occurrences), length)


def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id, start, end, key`` for each maximal run of candidate duplicate windows with the same key."""
    schema = "doc_id long, start int, end int, anchor long, recurs boolean"
    runs = materialize(texts.mapInArrow(partial(_extract_anchors, length), schema))
    n_occurrences = F.sum(1 + F.col("recurs").cast("int"))
    anchor_stats = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("key"), n_occurrences.alias("n_places")
    )
    candidates = skew_join(
        runs.drop("recurs"),
        materialize(anchor_stats.filter("n_places > 1")),
        "anchor",
        "n_places",
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    continues_run = (F.lag("end").over(window_spec) == F.col("start")) & (
        F.lag("key").over(window_spec) == F.col("key")
    )
    with_run_starts = candidates.withColumn(
        "opening", F.when(continues_run, None).otherwise(F.col("start"))
    )
    merged = with_run_starts.withColumn("start", F.max("opening").over(window_spec))
    return merged.groupBy("doc_id", "start", "key").agg(F.max("end").alias("end"))


def _extract_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        runs = anchor_runs(
            *to_ragged_bytes(chunk["text"]),
            length,
            anchor_length=max(1, length * 8 // 25)
        )
        range_columns = {
            "start": runs.start.astype(np.int32),
            "end": runs.end.astype(np.int32),
        }
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(runs.row),
                **range_columns,
                "anchor": runs.anchor,
                "recurs": runs.recurs,
            }
        )


def _first_occurrences(passages: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id, start, end`` for the runs of windows in ``passages`` that have no earlier occurrence."""
    passages_within_limit = []
    for anchor_length in ((length + 1) // 2, length):
        passages = materialize(_deduplicate_passages(passages))
        key_sizes = passages.groupBy("key").agg(
            F.sum(F.length("text")).alias("n_bytes")
        )
        oversized_keys, n_oversized = materialize_and_count(
            key_sizes.filter(F.col("n_bytes") > _MAX_KEY_BYTES)
        )
        if not n_oversized:
            break
        flagged = join_lookup(passages, oversized_keys, "key")
        passages_within_limit.append(
            flagged.filter(F.isnull("n_bytes")).drop("n_bytes")
        )
        split_passages = partial(_split_by_anchors, length, anchor_length)
        passages = flagged.filter(F.isnotnull("n_bytes")).mapInArrow(
            split_passages, passages.schema
        )
    else:
        passages = _deduplicate_passages(passages)
    partitioned = reduce(
        DataFrame.unionByName, passages_within_limit, passages
    ).repartition(task_count(passages.sparkSession), "key")
    return partitioned.sortWithinPartitions("key").mapInArrow(
        partial(_search_shards, length), "doc_id long, start int, end int"
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("doc_id", "start")).alias("earliest")
    return (
        passages.groupBy("key", "text")
        .agg(earliest)
        .select("key", "earliest.*", "text")
    )


def _split_by_anchors(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _SHARD_BYTES):
        data, offsets = to_ragged_bytes(chunk["text"])
        runs = anchor_runs(data, offsets, length, anchor_length).split(
            _MAX_WINDOWS_PER_PASSAGE
        )
        sizes = runs.end - runs.start + length - 1
        starts = (chunk["start"].to_numpy()[runs.row] + runs.start).astype(np.int32)
        passages = pa.record_batch(
            {
                "key": runs.anchor,
                "doc_id": chunk["doc_id"].take(runs.row),
                "start": starts,
            }
        )
        for first, end in pairwise(run_boundaries(np.cumsum(sizes) // _SHARD_BYTES)):
            byte_indices = concat_ranges(
                offsets[runs.row[first:end]] + runs.start[first:end], sizes[first:end]
            )
            yield passages[first:end].append_column(
                "text",
                to_binary_array(
                    data[byte_indices], lengths_to_offsets(sizes[first:end])
                ),
            )


def _group_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group passages, already sorted by key, into shards without splitting any key."""
    pending, n_bytes, last_key = [], 0, None
    for batch in batches:
        keys, (_, offsets) = batch["key"].to_numpy(), to_ragged_bytes(batch["text"])
        slice_start = 0
        for boundary in run_boundaries(keys)[:-1]:
            if (
                keys[boundary] != last_key
                and n_bytes + offsets[boundary] - offsets[slice_start] >= _SHARD_BYTES
            ):
                yield pa.Table.from_batches([*pending, batch[slice_start:boundary]])
                pending, n_bytes, slice_start = [], 0, boundary
            last_key = keys[boundary]
        pending.append(batch[slice_start:])
        n_bytes += offsets[-1] - offsets[slice_start]
    if n_bytes:
        yield pa.Table.from_batches(pending)


def _search_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _group_into_shards(batches):
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = to_ragged_bytes(shard["text"])
        first_positions = _first_windows(data, offsets, length)
        rows = np.searchsorted(offsets, first_positions, "right") - 1
        boundaries = run_boundaries(
            rows, first_positions - np.arange(len(first_positions))
        )
        rows = rows[boundaries[:-1]]
        first_positions = first_positions[boundaries[:-1]]
        starts = (
            shard["start"].to_numpy()[rows] + first_positions - offsets[rows]
        ).astype(np.int32)
        ends = starts + np.diff(boundaries).astype(np.int32)
        yield pa.record_batch(
            {"doc_id": shard["doc_id"].to_numpy()[rows], "start": starts, "end": ends}
        )


def _first_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the offset of each distinct window's first occurrence in the concatenated passages."""
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero((permuted_lcp(data, suffixes) < length)[suffixes])
    is_window_start = np.ones(len(data), bool)
    is_window_start[
        concat_ranges(offsets[1:] - length + 1, np.full(len(offsets) - 1, length - 1))
    ] = False
    earliest = np.minimum.reduceat(
        np.where(is_window_start[suffixes], suffixes, len(data)), group_starts
    )
    return np.sort(earliest[earliest < len(data)])


def _covered_bytes(runs: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id, spans`` with the byte ranges covered by windows that are in exactly one of the ``runs``.

    These are the candidate windows that are not first occurrences. Equal boundaries cancel in pairs, the
    rest alternate between run starts and ends, and runs with overlapping or adjacent windows are merged.
    """
    window_spec = Window.partitionBy("doc_id").orderBy("at")
    boundaries = runs.select(
        "doc_id", F.explode(F.array("start", "end")).alias("at")
    ).repartition("doc_id")
    boundaries = boundaries.groupBy("doc_id", "at").count().filter("count % 2 = 1")
    is_start = F.row_number().over(window_spec) % 2 == 1
    adjacent_run_boundary = F.when(is_start, F.lag("at").over(window_spec)).otherwise(
        F.lead("at").over(window_spec)
    )
    is_outer = F.nvl(F.abs(adjacent_run_boundary - F.col("at")) >= length, F.lit(True))
    outer_boundaries = boundaries.withColumns(
        {"opens": is_start, "is_outer": is_outer}
    ).filter("is_outer")
    starts = F.sort_array(F.collect_list(F.when(F.col("opens"), F.col("at"))))
    ends = F.sort_array(
        F.collect_list(F.when(~F.col("opens"), F.col("at") + (length - 1)))
    )
    return outer_boundaries.groupBy("doc_id").agg(
        F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )
