import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ludex.llm import jaccard_join as module
from ludex.llm import queries, unshared_shingles
from ludex.llm.arrays import lengths_to_offsets
from ludex.llm.inverted_lists import InvertedIndex
from ludex.llm.jaccard_join import drop_near_duplicates, jaccard_join
from ludex.llm.shingles import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    connected_components,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import table_rows


def shingles(text: str | None, n_words: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, min(len(words), 1)))
    }


def brute_force_jaccard_join(
    texts: dict, n_words: int, threshold: float
) -> list[tuple]:
    sets = {doc_id: shingles(text, n_words) for doc_id, text in texts.items()}
    min_similarity = Fraction(str(threshold))
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap >= min_similarity * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return sort_rows(
        (doc_id, len(sets[doc_id]), *node_info)
        for doc_id, node_info in connected_components(sets, edges).items()
    )


def make_near_duplicate_texts() -> dict:
    """Build texts with exact, clustered and chained duplicates, borderline pairs, a shared passage and a long pair."""
    base = generate_text(1, 120)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    words = [f"w{i}" for i in range(400)]
    texts = [
        base,
        base.upper(),
        *(apply_random_edits(base, seed, 1 + seed % 3) for seed in range(60)),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [" ".join(words[start : start + 102]) for start in range(0, 100, 5)]
    texts += [" ".join(words[300 : 300 + length]) for length in (10, 11, 12, 14)]
    texts += [
        f"{passage} {generate_text(seed, seed % 12)}" for seed in range(100, 140)
    ] + [long_text, apply_random_edits(long_text, 1, 500)]
    random.Random(0).shuffle(texts)
    return {(i - 50) * 10**15: text for i, text in enumerate(texts)}


@given(
    st.lists(st.none() | st.text("abAB \t\n\x00é", max_size=40), min_size=1),
    st.integers(1, 4),
)
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts, n_words):
    values, offsets = shingle_sets(pa.array(texts, pa.string()), n_words)
    hashed = np.split(values, offsets[1:-1])
    unhashed = [shingles(text, n_words) for text in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert [len({*a} & {*b}) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(unhashed, 2)
    ]


@given(st.lists(st.none() | st.text("abAB \t\n\x00é", max_size=40)), st.integers(1, 20))
def test_shingles_are_independent_of_chunk_size(texts, chunk_bytes):
    texts = pa.array(texts, pa.string())
    expected = shingle_sets(texts, 3)
    with patch("ludex.llm.shingles._SLAB_BYTES", chunk_bytes):
        assert all(map(np.array_equal, shingle_sets(texts, 3), expected))


@pytest.mark.parametrize("n_elements, density", [(12, 0.5), (600, 0.9), (3000, 0.98)])
def test_divide_skip_finds_all_sets_meeting_overlap_threshold(n_elements, density):
    rng = np.random.default_rng(n_elements)
    membership = rng.random((70, n_elements)) < rng.uniform(density - 0.05, 1, (70, 1))
    index = InvertedIndex(
        np.nonzero(membership)[1], lengths_to_offsets(membership.sum(axis=1))
    )
    for query in membership[:15]:
        overlaps = (membership & query).sum(axis=1)
        eligible = rng.random(70) < 0.8
        for threshold in (
            np.quantile(overlaps, [0, 0.5, 0.9, 1]).astype(int).clip(1).tolist()
        ):
            matches, counts = index.search(np.flatnonzero(query), threshold, eligible)
            assert (
                matches.tolist()
                == np.flatnonzero(eligible & (overlaps >= threshold)).tolist()
            )
            assert counts.tolist() == overlaps[matches].tolist()


def test_counts_unshared_shingles_across_buckets_with_extreme_ids(spark, monkeypatch):
    monkeypatch.setattr(unshared_shingles, "_BUCKET_TEXT_BYTES", 50_000)
    texts = make_near_duplicate_texts() | {
        -(2**63): generate_text(7, 50),
        2**63 - 1: generate_text(8, 50),
    }
    sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    doc_freq = Counter(chain.from_iterable(sets.values()))
    expected = [
        (
            doc_id,
            len(doc_shingles),
            sum(doc_freq[shingle] == 1 for shingle in doc_shingles),
        )
        for doc_id, doc_shingles in sets.items()
    ]
    docs = corpus(spark, texts.items()).selectExpr("doc_id as id", "text")
    assert collect_sorted_tuples(
        unshared_shingles.count_unshared_shingles(docs, 3)
    ) == sort_rows(expected)


def test_jaccard_join_matches_brute_force(spark):
    texts = make_near_duplicate_texts()
    assert collect_sorted_tuples(
        jaccard_join(corpus(spark, texts.items()))
    ) == brute_force_jaccard_join(texts, 5, 0.8)


def test_tiled_and_salted_join_matches_brute_force(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(module, "_PART_DOCUMENTS", 7)
    monkeypatch.setattr(unshared_shingles, "_BUCKET_TEXT_BYTES", 50_000)
    texts = make_near_duplicate_texts()
    assert collect_sorted_tuples(
        jaccard_join(corpus(spark, texts.items()), 3, 0.9)
    ) == brute_force_jaccard_join(texts, 3, 0.9)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 1, 1)),
        (2, apply_random_edits(text, 1, 1)),
        (5, other_text),
        (5, ""),
        (None, text),
        (7, None),
    ]
    expected = [
        (2, apply_random_edits(text, 1, 1)),
        (5, other_text),
        (None, text),
        (7, None),
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(corpus(spark, rows))
    ) == collect_sorted_tuples(corpus(spark, expected))


def test_jaccard_join_matches_brute_force_on_sample_documents(spark, store_dir):
    texts = {row["doc_id"]: row["text"] for row in table_rows(store_dir, "documents")}
    result_df = queries.ngram_jaccard_join(spark, store_dir).select(
        "doc_id", "n_shingles", "n_links", "component_id"
    )
    assert collect_sorted_tuples(result_df) == brute_force_jaccard_join(texts, 3, 0.9)
