import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ludex.llm import anchors, queries
from ludex.llm import substring_dedup as module
from ludex.llm.arrays import lengths_to_offsets
from ludex.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from ludex.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import table_rows

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=150).map(
    bytes
)


def brute_force_dedup(texts: dict, min_length: int) -> dict:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) not in seen:
                seen.add(window)
            else:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + min_length,
                    )
                )
        remaining = bytearray(data)
        for start, end in reversed(spans):
            del remaining[start:end]
        results[doc_id] = spans, bytes(remaining)
    return results


def collect_dedup_results(spark, texts: dict, min_length: int) -> dict:
    rows = find_repeated_spans(corpus(spark, texts.items()), min_length).collect()
    return {row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept)) for row in rows}


def make_repetitive_texts() -> dict:
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    texts = (
        [base] * 4
        + [apply_random_edits(base, seed, 2) for seed in range(15)]
        + EDGE_CASE_TEXTS * 2
        + ["ab" * 400, "é" * 51]
    )
    texts += [
        f"{generate_text(seed, 30)} {passage[: 90 + seed]} {generate_text(-seed - 99, 9)}"
        for seed in range(4, 24)
    ]
    texts += [
        passage[:60],
        passage[60:],
        passage[:100] + base[:100],
        long_text + long_text[200_000:201_000],
    ]
    random.Random(0).shuffle(texts)
    return {(i - 20) * 10**15: text for i, text in enumerate(texts)}


@given((SMALL_ALPHABET_BYTES | st.binary()).filter(len))
def test_suffix_array_order_and_lcp_lengths(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    for prev_start, start, lcp in zip(
        order, order[1:], permuted_lcp(data, order)[order[1:]]
    ):
        assert text[prev_start : prev_start + lcp] == text[start : start + lcp]
        assert text[prev_start : prev_start + lcp + 1] != text[start : start + lcp + 1]


@given(
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5),
    st.integers(1, 20),
    st.integers(0, 9),
)
def test_each_window_has_one_content_defined_anchor(texts, anchor_length, extra_length):
    window_size = anchor_length + extra_length
    data = np.frombuffer(b"".join(texts * 2), np.uint8)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_SLAB_WINDOWS", 37)
        runs = anchors.anchor_runs(
            data,
            lengths_to_offsets(list(map(len, texts * 2))),
            window_size,
            anchor_length,
        )
    covered, anchor_by_content = [], {}
    for row, run_start, run_end, anchor, may_repeat in zip(*runs):
        windows = [
            (texts * 2)[row][start : start + window_size]
            for start in range(run_start, run_end)
        ]
        assert all(
            anchor_by_content.setdefault(content, anchor) == anchor
            for content in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
        covered += [(row, start) for start in range(run_start, run_end)]
    assert covered == [
        (row, start)
        for row, text in enumerate(texts * 2)
        for start in range(len(text) - window_size + 1)
    ]


@pytest.mark.parametrize("length", [100, 9])
def test_repeated_spans_match_brute_force(spark, length):
    texts = make_repetitive_texts()
    assert collect_dedup_results(spark, texts, length) == brute_force_dedup(
        texts, length
    )


def test_splitting_oversized_keys_preserves_results(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(module, "_MAX_KEY_BYTES", 400)
    monkeypatch.setattr(module, "_SHARD_BYTES", 2000)
    texts = make_repetitive_texts()
    assert collect_dedup_results(spark, texts, 100) == brute_force_dedup(texts, 100)


def test_shard_size_is_bounded_for_periodic_texts_of_varying_length(spark, monkeypatch):
    def size_checked_suffix_array(data):
        assert len(data) < 100_000
        return suffix_array(data)

    monkeypatch.setattr(module, "_MAX_KEY_BYTES", 50_000)
    monkeypatch.setattr(module, "suffix_array", size_checked_suffix_array)
    dash_run_texts = [
        f"{generate_text(seed, 5)} {'-' * (3000 + 211 * seed)} {generate_text(-seed - 1, 5)}"
        for seed in range(30)
    ]
    texts = dict(enumerate([*dash_run_texts, "-" * 400_000, "-=+" * 100_000]))
    assert collect_dedup_results(spark, texts, 100) == brute_force_dedup(texts, 100)


def test_span_removal_preserves_columns_and_character_boundaries(spark):
    passage = generate_text(1, 40)
    rows = [
        (1, f"{passage}é"),
        (1, f"{passage}é"),
        (2, f"x{passage}èy"),
        (3, passage),
        (None, passage),
        (4, None),
    ]
    expected = [(1, f"{passage}é"), (2, "xy"), (3, ""), (None, passage), (4, None)]
    assert collect_sorted_tuples(
        remove_repeated_spans(corpus(spark, rows)).drop("n_chars")
    ) == collect_sorted_tuples(corpus(spark, expected).drop("n_chars"))


def test_dedup_matches_brute_force_on_sample_documents(spark, store_dir):
    texts = {row["doc_id"]: row["text"] for row in table_rows(store_dir, "documents")}
    expected = set()
    for doc_id, (spans, remaining) in brute_force_dedup(texts, 100).items():
        n_bytes = len(texts[doc_id].encode())
        expected.add(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert (
        set(collect_sorted_tuples(queries.suffix_array_dedup(spark, store_dir)))
        == expected
    )
