"""Find near-duplicate embeddings with multi-pass random projection LSH (based on Charikar, STOC 2002).

Each pass sorts the vectors by a key of random sign bits, so similar vectors tend to be adjacent,
and computes each vector's cosine similarity with those in a sliding window after it. The window is
extended to cover all keys with the same prefix. This avoids splitting dense buckets and gives each
pass a known probability of finding a pair, which determines the number of passes.

Each task sorts one key range (``stretch``) of a pass, identified by the key's leading bits. Skewed
ranges are split into tiles. To merge passes without materializing all pairs, a pair is counted in
the first pass where its prefixes collide; only the rare pairs that never collide are emitted
individually and deduplicated.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import acos, ceil, log, log2, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.arrays import to_list_array, to_padded_matrix
from ludex.llm.clusters import assign_components, union_sets
from ludex.llm.tables import (
    join_lookup,
    replicate_to_tiles,
    is_finite_vector,
    deduplicate_by_key,
)
from ludex.scratch import materialize, run_and_materialize

_KEY_BITS = 48
_MIN_PREFIX_BITS = 8
# Each key range spans 2 ** _STRETCH_BITS prefixes.
_STRETCH_BITS = 5
_PART_VECTORS = 4096
_BLOCK_VECTORS = 128
# Each pass shuffles the vectors once. Running passes in small batches limits shuffle disk usage.
_PASSES_PER_BATCH = 8


class _LshPasses(NamedTuple):
    threshold: float
    window: int
    prefix_bits: int
    count: int
    dimensions: int
    seed: int

    def keys(self, vectors: np.ndarray, n_bits: int = _KEY_BITS) -> np.ndarray:
        """Compute the first ``n_bits`` of each vector's LSH key for every pass."""
        rng = np.random.default_rng(self.seed)
        keys = np.zeros((len(vectors), self.count), np.int64)
        for _ in range(n_bits):
            keys = keys << 1 | (
                vectors @ rng.standard_normal((self.dimensions, self.count)) > 0
            )
        return keys

    def vectors(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert ``column`` to a float64 matrix, scaling rows by powers of two so squaring cannot overflow."""
        vectors = to_padded_matrix(column, self.dimensions, np.float64)
        return np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def find_near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 64,
    miss_chance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate ``vec_id, embedding`` rows and return ``vec_id, n_links, component_id, kept``.

    Only pairs with a cosine similarity of at least ``threshold`` are linked. A pair exactly at the
    threshold is missed with probability at most ``miss_chance`` regardless of table size, and more
    similar pairs far less often. ``component_id`` is the smallest id in the connected component, and
    the vector with that id is marked ``kept``.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector, and rows with a
    null id are dropped. Empty input gives empty output. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_chance < 1 and window >= 1):
        raise ValueError(
            "Needs 0 < threshold <= 1, 0 < miss_chance < 1 and a window of at least one."
        )
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    vectors = deduplicate_by_key(vectors.filter(F.isnotnull("id")), "id", "vector")
    is_valid = is_finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    digest = F.concat_ws(
        ":", F.xxhash64("vector"), F.xxhash64(F.lit(1), F.reverse("vector"))
    )

    def compute_components() -> DataFrame:
        members = vectors.filter(is_valid).withColumn("digest", digest)
        agg_exprs = F.min("id").alias("id"), F.count("*").alias("copies")
        unique_vectors = materialize(
            members.groupBy("digest", "vector").agg(*agg_exprs)
        )
        n_vectors, dimensions = unique_vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        prefix_bits = max(_MIN_PREFIX_BITS, ceil(log2(1 + n_vectors / window)))
        pass_miss_prob = 1 - (1 - acos(threshold) / pi) ** prefix_bits
        n_passes = ceil(log(miss_chance) / log(pass_miss_prob)) if pass_miss_prob else 1
        links = _find_links(
            unique_vectors,
            _LshPasses(threshold, window, prefix_bits, n_passes, dimensions or 1, seed),
        )
        singletons = vectors.filter(~is_valid).select(
            "id", F.lit(0).alias("n_links"), F.col("id").alias("component_id")
        )
        return singletons.unionByName(
            assign_components(members.drop("vector"), unique_vectors, links)
        )

    components = run_and_materialize(
        embeddings.sparkSession, compute_components
    ).withColumnRenamed("id", "vec_id")
    return components.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _find_links(unique_vectors: DataFrame, passes: _LshPasses) -> DataFrame:
    vectors = unique_vectors.select("id", "copies", "vector")
    schema = f"{vectors.schema.toDDL()}, keys array<long>"
    keyed = materialize(vectors.mapInArrow(partial(_add_lsh_keys, passes), schema))
    range_id = F.shiftright(
        "key", _KEY_BITS - passes.prefix_bits + _STRETCH_BITS
    ) * passes.count + F.col("pass")
    exploded = keyed.select(
        *vectors.columns, F.posexplode("keys").alias("pass", "key")
    ).withColumn("stretch", range_id)
    part_counts = exploded.groupBy("stretch").agg(
        F.ceil(F.count("*") / _PART_VECTORS).alias("n_parts")
    )
    exploded = join_lookup(
        exploded, materialize(part_counts.filter("n_parts > 1")), "stretch"
    )

    def run_pass_batch(first_pass: int) -> DataFrame:
        rows = exploded.filter(
            F.col("pass").between(first_pass, first_pass + _PASSES_PER_BATCH - 1)
        )
        tiles = replicate_to_tiles(
            rows, "id", F.nvl(F.col("n_parts"), F.lit(1))
        ).groupBy("stretch", "low_part", "high_part")
        schema = "id long, other long, n_links long, is_pair boolean"
        return materialize(
            tiles.applyInArrow(lambda tile: _compare_tile(passes, tile), schema)
        )

    links = reduce(
        DataFrame.union, map(run_pass_batch, range(0, passes.count, _PASSES_PER_BATCH))
    )
    return links.filter("not is_pair").union(links.filter("is_pair").distinct())


def _add_lsh_keys(
    passes: _LshPasses, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = passes.keys(passes.vectors(batch["vector"]))
        yield batch.append_column(
            "keys", to_list_array(keys.ravel(), np.arange(len(keys) + 1) * passes.count)
        )


def _compare_tile(passes: _LshPasses, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("key", "ascending"), ("id", "ascending")])
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = passes.vectors(tile["vector"])
    prefixes = passes.keys(vectors, passes.prefix_bits).T.copy()
    n_links = np.zeros_like(ids)
    roots = np.arange(len(ids))
    explicit_pairs = [np.empty((2, 0), np.int64)]
    for pairs in _verified_pairs(passes, tile, vectors):
        first_passes = _first_shared_pass(prefixes, pairs)
        left, right = pairs[:, first_passes == tile["pass"][0].as_py()]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = union_sets(roots, left, right)
        explicit_pairs += [pairs[:, first_passes < 0], pairs[::-1, first_passes < 0]]
    linked_rows, (left, right) = np.flatnonzero(n_links), np.concatenate(
        explicit_pairs, axis=1
    )
    return pa.table(
        {
            "id": ids[np.append(linked_rows, left)],
            "other": ids[np.append(roots[linked_rows], right)],
            "n_links": np.append(n_links[linked_rows], copies[right]),
            "is_pair": np.repeat([False, True], [len(linked_rows), len(left)]),
        }
    )


def _verified_pairs(
    passes: _LshPasses, tile: pa.Table, vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the in-window row index pairs that meet the threshold, one block of the sorted ``tile`` at a time."""
    rows = np.arange(len(tile))
    parts = tile["part"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    prefixes = tile["key"].to_numpy() >> _KEY_BITS - passes.prefix_bits
    window_ends = np.maximum(
        rows + passes.window + 1, np.searchsorted(prefixes, prefixes, "right")
    )
    has_two_parts = tile["low_part"][0] != tile["high_part"][0]
    for start in range(0, len(tile), _BLOCK_VECTORS):
        block = slice(start, start + _BLOCK_VECTORS)
        candidates = slice(start, window_ends[block][-1])
        cosines = (
            vectors[block]
            @ vectors[candidates].T
            / np.outer(norms[block], norms[candidates])
        )
        left, right = pairs = np.array(np.nonzero(cosines >= passes.threshold)) + start
        is_eligible = (
            (left < right)
            & (right < window_ends[left])
            & ((parts[left] != parts[right]) == has_two_parts)
        )
        if is_eligible.any():
            yield pairs[:, is_eligible]


def _first_shared_pass(prefixes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the first pass in which each pair's prefixes collide, or -1 if they never do."""
    first_passes = np.full(pairs.shape[1], -1)
    pending = np.arange(pairs.shape[1])
    for pass_idx, prefix in enumerate(prefixes):
        is_collision = prefix[pairs[0, pending]] == prefix[pairs[1, pending]]
        first_passes[pending[is_collision]] = pass_idx
        pending = pending[~is_collision]
        if not len(pending):
            break
    return first_passes
