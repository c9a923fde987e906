from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import embedding_dedup, queries, queries_sql, top_k
from ludex.llm.embedding_dedup import find_near_duplicate_embeddings
from ludex.llm.top_k import exact_top_k, quantize
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    connected_components,
    sort_rows,
    table,
    collect_sorted_tuples,
)

NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [None, [1.0, None], [NAN, 1.0], [1.0, -INFINITY]]


def make_clustered_vectors() -> np.ndarray:
    """Generate random vectors, near-threshold neighbours, a dense cluster larger than any window, and duplicates."""
    rng = np.random.default_rng(0)
    base = rng.standard_normal((300, 32))
    neighbours = base[:150] + rng.standard_normal((150, 32)) * 0.32
    dense_cluster = base[0] + rng.standard_normal((250, 32)) * 0.18
    return np.concatenate(
        [base, neighbours, dense_cluster, [base[1]] * 30, [4 * base[1]]]
    ).astype(np.float32)


def brute_force_clusters(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    is_similar = normalized @ normalized.T >= 0.95
    components = connected_components(
        range(len(normalized)),
        filter(is_similar.__getitem__, combinations(range(len(normalized)), 2)),
    )
    return sort_rows(
        (vec_id, degree, cluster_id, vec_id == cluster_id)
        for vec_id, (degree, cluster_id) in components.items()
    )


def test_near_duplicates_match_brute_force(spark):
    vectors = make_clustered_vectors()
    clusters_df = find_near_duplicate_embeddings(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), window=4
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(vectors)


def test_finds_all_pairs_in_dense_clusters(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_PART_VECTORS", 90)
    vectors = make_clustered_vectors()
    clusters_df = find_near_duplicate_embeddings(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(vectors)


def test_windows_exceed_prefix_recall_bound_without_double_counting_pairs(spark):
    vectors = make_clustered_vectors()[:450]
    clusters_df = find_near_duplicate_embeddings(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), miss_chance=0.15
    )
    degrees = np.array(
        [
            [row[1] for row in rows]
            for rows in (
                collect_sorted_tuples(clusters_df),
                brute_force_clusters(vectors),
            )
        ]
    )
    assert (degrees[0] <= degrees[1]).all() and degrees[0].sum() >= 0.97 * degrees[
        1
    ].sum()


def test_invalid_empty_and_zero_vectors_have_no_matches(spark):
    singletons = list(enumerate([*INVALID_VECTORS, [], [0.0, -0.0]] * 2))
    rows = [
        *singletons,
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38]),
        (21, [-1.0]),
        (None, [1.0, 0.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in singletons] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA))
    ) == sort_rows(expected)


def brute_force_top_k(vectors: dict, query_ids: list, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sort_rows(rows)


@pytest.mark.parametrize("largest", [2, 10**8])
def test_top_k_matches_brute_force_with_ties_and_multiple_blocks(
    spark, monkeypatch, largest
):
    monkeypatch.setattr(top_k, "_BLOCK_VECTORS", 40)
    random_vectors = (
        np.random.default_rng(1)
        .integers(-largest, largest, (200, 6), endpoint=True)
        .tolist()
    )
    vectors = dict(enumerate(random_vectors + [random_vectors[0]] * 100, -50))
    vectors_df = table(spark, vectors.items(), "vec_id long, embedding array<long>")
    expected = brute_force_top_k(vectors, list(vectors)[::5], 7)
    assert (
        collect_sorted_tuples(
            exact_top_k(vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7)
        )
        == expected
    )


def test_top_k_handles_invalid_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (10, [0.5, -0.01]),
        (10, [0.5, -0.01]),
        (11, [0.26]),
        (12, []),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(spark, rows, EMBEDDINGS_SCHEMA).withColumn(
        "embedding", quantize(F.col("embedding"), 4)
    )
    expected = brute_force_top_k({10: [2, -1], 11: [1], 12: []}, [10, 11, 12], 20)
    assert collect_sorted_tuples(exact_top_k(vectors_df, vectors_df, 20)) == expected
    assert exact_top_k(vectors_df, vectors_df.limit(0), 20).count() == 0


def test_top_k_matches_sql_on_sample_vectors(spark, store_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{store_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries_sql.EXACT_NEIGHBOURS).fetchall()
    assert collect_sorted_tuples(
        queries.exact_neighbours(spark, store_dir)
    ) == sort_rows(expected)
