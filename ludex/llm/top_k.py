"""Exact top-k search by integer inner product, using distributed histogram selection.

Query blocks are scored against candidate blocks. Instead of shuffling the scores, each task builds
a histogram of them. The merged histogram identifies the bin containing each query's k-th score, and
each subsequent pass subdivides that bin until it holds a single value. A final pass keeps the scores
at or above this threshold.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ludex.llm.arrays import to_padded_matrix
from ludex.llm.tables import is_finite_vector, deduplicate_by_key
from ludex.operators.ordering import top_n_per_key
from ludex.scratch import materialize, run_and_materialize

_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_BLOCK_VECTORS = 4096
# Number of queries a task scores at a time.
_QUERY_BATCH_SIZE = 32
_MAX_SCORE = 1 << 60


class _VectorTable(NamedTuple):
    """Materialized ``id, vector`` rows with their block count, maximum dimension and maximum L2 norm."""

    rows: DataFrame
    n_blocks: int
    dimensions: int
    longest: float


class _ScoringConfig(NamedTuple):
    k: int
    skip_own_id: bool
    dimensions: int
    # Every score lies strictly between -bound and bound.
    bound: int


def quantize(vector: Column, scale: float) -> Column:
    """Compute ``floor(scale * x)`` in double precision for each component x; return null if any is null or non-finite."""
    return F.when(
        is_finite_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` candidates per query, or all if there are fewer.

    Both inputs need ``vec_id`` and an integer ``embedding``, as produced by ``quantize``. Ranks start
    at 1, and ties are broken by the smaller id. ``skip_own_id`` excludes the candidate with the same
    id as the query. Raises ``ValueError`` if the vector norms are large enough for a score to exceed 60 bits.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows with
    the same id are deduplicated, keeping the greatest vector. If either input is empty, the result
    is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def search() -> DataFrame:
        query_table = _prepare_vectors(queries)
        candidate_table = _prepare_vectors(candidates)
        bound = int(query_table.longest * candidate_table.longest * 1.001) + 1
        if bound > _MAX_SCORE:
            raise ValueError(
                "Scores could overflow; quantize the vectors with a smaller scale."
            )
        config = _ScoringConfig(
            k,
            skip_own_id,
            max(query_table.dimensions, candidate_table.dimensions),
            bound,
        )
        query_table = query_table._replace(
            rows=query_table.rows.withColumn("floor", F.lit(-bound).cast("long"))
        )
        for shift in reversed(range(0, (2 * bound).bit_length(), _BIN_BITS)):
            query_table = query_table._replace(
                rows=materialize(
                    _refine_lower_bounds(query_table, candidate_table, config, shift)
                )
            )
        top_scores = _map_block_pairs(
            query_table,
            candidate_table,
            partial(_filter_top_k, config),
            "query_id long, vec_id long, score long",
        )
        ranked = top_n_per_key(
            top_scores, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
        )
        return ranked.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )

    return run_and_materialize(queries.sparkSession, search)


def _prepare_vectors(embeddings: DataFrame) -> _VectorTable:
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    if not isinstance(vectors.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError("The embeddings must hold integers; see quantize.")
    vectors = materialize(
        deduplicate_by_key(vectors, "id", "vector").filter(
            F.isnotnull("id") & is_finite_vector(F.col("vector"))
        )
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, dimensions, squared_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    return _VectorTable(
        vectors, 1 + count // _BLOCK_VECTORS, dimensions or 0, sqrt(squared_norm or 0)
    )


def _map_block_pairs(
    query_table: _VectorTable,
    candidate_table: _VectorTable,
    func: Callable[..., Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` once to every pair of query block and candidate block."""

    def group_by_tile(
        table: _VectorTable,
        block_col: str,
        other_table: _VectorTable,
        other_block_col: str,
    ) -> GroupedData:
        with_block = table.rows.withColumn(
            block_col, F.pmod(F.hash("id"), F.lit(table.n_blocks))
        )
        replicated = with_block.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(other_table.n_blocks - 1))),
        )
        return replicated.groupBy("query_block", "candidate_block")

    def process_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        results = [pa.table(columns) for columns in func(queries, candidates)]
        return pa.concat_tables(results) if results else pa.table({})

    queries = group_by_tile(
        query_table, "query_block", candidate_table, "candidate_block"
    )
    return queries.cogroup(
        group_by_tile(candidate_table, "candidate_block", query_table, "query_block")
    ).applyInArrow(process_tile, schema)


def _refine_lower_bounds(
    query_table: _VectorTable,
    candidate_table: _VectorTable,
    config: _ScoringConfig,
    shift: int,
) -> DataFrame:
    """Raise each query's lower bound (``floor``) to the bin of width ``2 ** shift`` that contains its k-th score."""
    counts = _map_block_pairs(
        query_table,
        candidate_table,
        partial(_count, config, shift),
        "id long, bin long, count long",
    )
    histograms = counts.groupBy("id", "bin").agg(F.sum("count").alias("count"))
    n_higher = F.sum("count").over(
        Window.partitionBy("id").orderBy(F.desc("bin"))
    ) - F.col("count")
    top_bins = histograms.withColumn("n_higher", n_higher).filter(
        F.col("n_higher") < config.k
    )
    increments = top_bins.groupBy("id").agg(
        F.shiftleft(F.min("bin"), shift).alias("step")
    )
    return query_table.rows.join(increments, "id").select(
        "id", "vector", (F.col("floor") + F.col("step")).alias("floor")
    )


def _iter_score_margins(
    config: _ScoringConfig, queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each batch of queries with its margins: the scores minus each query's lower bound."""
    # Doubles represent integers of up to 53 bits exactly and are much faster to multiply.
    dtype = np.float64 if config.bound < 1 << 53 else np.int64
    candidate_matrix = to_padded_matrix(
        candidates["vector"], config.dimensions, dtype
    ).T
    candidate_ids = candidates["id"].to_numpy()
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        margins = (
            to_padded_matrix(batch["vector"], config.dimensions, dtype)
            @ candidate_matrix
        ).astype(np.int64)
        margins -= batch["floor"].to_numpy()[:, None]
        if config.skip_own_id:
            margins[batch["id"].to_numpy()[:, None] == candidate_ids] = -1
        yield batch, margins


def _count(
    config: _ScoringConfig, shift: int, queries: pa.Table, candidates: pa.Table
) -> Iterator[dict]:
    """Yield the top histogram bins for each query. Bins below the tile's local k-th score cannot contain the global one."""
    for batch, margins in _iter_score_margins(config, queries, candidates):
        # Underflow and overflow bins collect the scores below the lower bound and above the range.
        bin_indices = (margins >> shift).clip(-1, _BINS) + (
            np.arange(len(batch)) * (_BINS + 2) + 1
        )[:, None]
        counts = np.bincount(
            bin_indices.ravel(), minlength=len(batch) * (_BINS + 2)
        ).reshape(len(batch), -1)[:, 1:]
        n_higher = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero((counts > 0) & (n_higher < config.k))
        yield {
            "id": batch["id"].to_numpy()[rows],
            "bin": bins,
            "count": counts[rows, bins],
        }


def _filter_top_k(
    config: _ScoringConfig, queries: pa.Table, candidates: pa.Table
) -> Iterator[dict]:
    """Yield the scores above each query's k-th score, plus up to k ties with the smallest ids."""
    candidates = candidates.sort_by("id")
    for batch, margins in _iter_score_margins(config, queries, candidates):
        is_tie = margins == 0
        rows, columns = np.nonzero(
            (margins > 0) | is_tie & (is_tie.cumsum(axis=1, dtype=np.int32) <= config.k)
        )
        yield {
            "query_id": batch["id"].to_numpy()[rows],
            "vec_id": candidates["id"].to_numpy()[columns],
            "score": margins[rows, columns] + batch["floor"].to_numpy()[rows],
        }
