"""An exact self-join of documents by the Jaccard similarity of their word shingles.

To reach similarity t, a document with n shingles must share at least T = ceil(t * n) with its match.
The join is therefore a T-occurrence search over posting lists, distributed as follows:

1. Prune documents with fewer than T shingles that occur in other documents, as they cannot match.
2. Deduplicate the remaining shingle sets, so each distinct set is searched only once.
3. Apply a prefix filter: matching documents share one of the n - T + 1 shortest posting lists of each.
   Route each document to the leaders (smallest ids) of those lists. Near-duplicates have few distinct
   leaders, so documents are rarely replicated.
4. In each task, index one leader's documents and run DivideSkip for each of them. Skewed leader groups
   are split into tiles. A pair is compared only in the group of its smallest common leader.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.arrays import (
    to_list_array,
    to_ragged_lists,
    offsets_to_row_indices,
    chunk_text_batches,
)
from ludex.llm.clusters import group_by_digest, assign_components, union_sets
from ludex.llm.inverted_lists import InvertedIndex
from ludex.llm.shingles import shingle_sets
from ludex.llm.tables import (
    join_lookup,
    join_lookup_nested,
    replicate_to_tiles,
    skew_join,
    deduplicate_by_key,
)
from ludex.llm.unshared_shingles import count_unshared_shingles
from ludex.scratch import materialize, run_and_materialize
from ludex.session import configure_arrow_batch_size
from ludex.sources.tables import repartition_if_small

# Soft limits on the number of documents and shingles on each side of a tile.
_PART_DOCUMENTS = 512
_SHINGLES_PER_PART = 500_000


def jaccard_join(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate ``doc_id, text`` rows and return ``doc_id, n_shingles, n_links, component_id``.

    Two documents are linked if the Jaccard similarity of their ``shingle_sets`` is at least
    ``threshold``, which is interpreted as an exact decimal. ``n_links`` counts a document's direct
    matches, and ``component_id`` is the smallest id in its connected component.

    Null or blank text has no shingles and no links. Texts are never truncated. Rows are deduplicated
    by id, keeping the greatest text, and rows with a null id are dropped. Empty input gives empty
    output. Other columns are ignored.
    """
    return _run_jaccard_join(
        deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text"),
        n_words,
        threshold,
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, unchanged, plus all rows with a null id."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicates = (
        _run_jaccard_join(docs, n_words, threshold)
        .filter("doc_id != component_id")
        .select("doc_id", "component_id")
    )
    return (
        join_lookup_nested(docs, F.col("doc_id"), duplicates, "doc_id")
        .filter(F.isnull("component_id"))
        .select("row.*")
    )


def _run_jaccard_join(docs: DataFrame, n_words: int, threshold: float) -> DataFrame:
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
        )
    configure_arrow_batch_size(docs.sparkSession)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter(
            F.isnotnull("id")
        ),
        "id",
    )

    def compute_components() -> DataFrame:
        shingle_counts = materialize(count_unshared_shingles(texts, n_words))
        can_match = (F.col("n_shingles") > 0) & _meets_min_overlap(
            F.col("n_shingles") - F.col("n_unshared"), ratio
        )
        candidates = join_lookup(
            texts, shingle_counts.filter(can_match).select("id"), "id", "inner"
        )
        schema = "id long, n_shingles long, digest binary, shingles array<long>"
        sets = materialize(
            candidates.mapInArrow(partial(_shingle_batches, n_words), schema)
        )
        members = sets.drop("shingles")
        digest_groups = materialize(group_by_digest(members))
        unique_sets = materialize(
            sets.drop("digest").join(digest_groups.drop("digest"), "id")
        )
        tiles = _assign_tiles(unique_sets, ratio).groupBy(
            "leader", "low_part", "high_part"
        )
        links = materialize(
            tiles.applyInArrow(
                lambda tile: _search_tile(ratio, tile),
                "id long, other long, n_links long",
            )
        )
        singletons = shingle_counts.filter(~can_match).selectExpr(
            "id", "n_shingles", "0 as n_links", "id as component_id"
        )
        return singletons.unionByName(
            assign_components(members, digest_groups, links)
        ).withColumnRenamed("id", "doc_id")

    return run_and_materialize(docs.sparkSession, compute_components)


def _meets_min_overlap(n_shared: Column, share: Fraction) -> Column:
    return n_shared * share.denominator >= F.col("n_shingles") * share.numerator


def _shingle_batches(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        shingles, offsets = shingle_sets(chunk["text"], n_words)
        digests = [
            xxhash.xxh3_128_digest(row) for row in np.split(shingles, offsets[1:-1])
        ]
        columns = [
            chunk["id"],
            np.diff(offsets),
            digests,
            to_list_array(shingles.view(np.int64), offsets),
        ]
        yield pa.record_batch(columns, ["id", "n_shingles", "digest", "shingles"])


def _assign_tiles(sets: DataFrame, share: Fraction) -> DataFrame:
    """Replicate each shingle set, with its full ``leaders`` list, to every tile in which it is searched."""
    postings = sets.select("id", "n_shingles", F.explode("shingles").alias("shingle"))
    list_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), F.min("id").alias("leader")
    )
    shared_postings = skew_join(
        postings, materialize(list_stats.filter("length > 1")), "shingle", "length"
    )
    longest_first = Window.partitionBy("id").orderBy(F.desc("length"), F.desc("leader"))
    counts = shared_postings.groupBy("id", "n_shingles", "length", "leader").count()
    prefixes = counts.withColumn("place", F.sum("count").over(longest_first)).filter(
        _meets_min_overlap(F.col("place"), share)
    )
    doc_leaders = materialize(prefixes.select("id", "n_shingles", "leader").distinct())

    n_parts = F.ceil(
        F.greatest(
            F.count("*") / _PART_DOCUMENTS, F.sum("n_shingles") / _SHINGLES_PER_PART
        )
    )
    groups = doc_leaders.groupBy("leader").agg(
        F.count("*").alias("size"), F.least(F.count("*"), n_parts).alias("n_parts")
    )
    routes = skew_join(
        doc_leaders, materialize(groups.filter("size > 1")), "leader", "size"
    ).groupBy("id")
    routed = sets.join(
        routes.agg(F.collect_list(F.struct("leader", "n_parts")).alias("routes")), "id"
    )
    exploded = routed.select(
        "id",
        "copies",
        "shingles",
        F.col("routes.leader").alias("leaders"),
        F.inline("routes"),
    )
    return replicate_to_tiles(exploded, "id", F.col("n_parts"))


def _search_tile(share: Fraction, tile: pa.Table) -> pa.Table:
    """Build an inverted index on the tile's ``low_part`` and probe it with each set in its ``high_part``."""
    tile = tile.sort_by([("part", "ascending"), ("id", "ascending")])
    ids, copies, parts = (tile[name].to_numpy() for name in ("id", "copies", "part"))
    leader, low_part, high_part = (
        tile[name][0].as_py() for name in ("leader", "low_part", "high_part")
    )
    shingles, offsets = to_ragged_lists(tile["shingles"])
    leaders, leader_offsets = to_ragged_lists(tile["leaders"])
    member_rows = offsets_to_row_indices(leader_offsets)[leaders < leader]
    leaders = leaders[leaders < leader]

    n_indexed = np.count_nonzero(parts == low_part)
    index = InvertedIndex(shingles[: offsets[n_indexed]], offsets[: n_indexed + 1])
    sizes, (num, denom) = np.diff(offsets)[:n_indexed], share.as_integer_ratio()
    n_links = np.zeros_like(ids)
    roots = np.arange(len(ids))
    for row in np.flatnonzero(parts == high_part):
        query = shingles[offsets[row] : offsets[row + 1]]
        is_new = np.arange(len(ids)) < row
        is_new[member_rows[np.isin(leaders, leaders[member_rows == row])]] = False
        eligible = is_new[:n_indexed] & (
            np.minimum(sizes, len(query)) * denom >= np.maximum(sizes, len(query)) * num
        )
        if eligible.any():
            min_overlap = ceil(
                share / (1 + share) * int(len(query) + sizes[eligible].min())
            )
            candidates, overlaps = index.search(query, min_overlap, eligible)
            matches = candidates[
                overlaps * denom >= (len(query) + sizes[candidates] - overlaps) * num
            ]
            n_links[row] += copies[matches].sum()
            n_links[matches] += copies[row]
            roots = union_sets(roots, matches, np.full_like(matches, row))
    return pa.table({"id": ids, "other": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )
