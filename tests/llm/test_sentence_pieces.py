from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ludex.llm import merge_dropout, queries
from ludex.llm.arrays import mix64_scalar
from ludex.llm.merge_dropout import PieceModel
from ludex.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    sort_rows,
    measure_peak_memory,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import table_rows

pytestmark = pytest.mark.usefixtures("tokenizer_files")

LONG_WORDS = [" " * 300, "the" * 100, "=" * 254, "=" * 256]
TEXT = st.text() | st.text("the rain.=\n漢", max_size=90) | st.sampled_from(LONG_WORDS)
TEXTS = st.lists(TEXT, min_size=1, max_size=4)


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(Path(path).read_bytes())


def encode(
    model: PieceModel, texts: list[str], seed: int, dropout: float
) -> list[list[int]]:
    ids, offsets = model.encode(texts, np.full(len(texts), seed, np.uint64), dropout)
    return [row.tolist() for row in np.split(ids, offsets[1:-1])]


def brute_force_encode(
    processor: SentencePieceProcessor, text: str, seed: int, dropout: float
) -> list[int]:
    """Encode with BPE-dropout, merging the highest-scoring non-dropped pair in the whole text until none remain."""
    pieces = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    while True:
        pairs = [
            (start, processor[left + right])
            for (start, left), (_, right) in pairwise(pieces)
        ]
        candidates = [
            (-processor.get_score(piece_id), i)
            for i, (start, piece_id) in enumerate(pairs)
            if piece_id != processor.unk_id()
            and mix64_scalar(seed + (start << 24) + piece_id) / 2**64 >= dropout
        ]
        if not candidates:
            break
        _, i = min(candidates)
        pieces[i : i + 2] = [(pieces[i][0], pieces[i][1] + pieces[i + 1][1])]
    with_byte_fallback = (
        [piece] if processor[piece] else [f"<0x{byte:02X}>" for byte in piece.encode()]
        for _, piece in pieces
    )
    return [processor[piece] for parts in with_byte_fallback for piece in parts]


@settings(deadline=None)
@given(TEXTS)
def test_encoding_without_dropout_matches_sentencepiece(model, library, texts):
    texts = [text.replace("▁", "_") for text in texts]
    assert encode(model, texts, 0, 0.0) == library.encode(texts)


@settings(deadline=None, max_examples=30)
@given(TEXTS, st.integers(0, 2**64 - 1), st.sampled_from([0.1, 0.5, 1.0]))
def test_encoding_with_dropout_matches_brute_force_and_round_trips(
    model, library, texts, seed, dropout
):
    texts = [text.replace("▁", "_") for text in texts]
    rows = encode(model, texts, seed, dropout)
    assert rows == [brute_force_encode(library, text, seed, dropout) for text in texts]
    assert [library.decode(row) for row in rows] == texts


@settings(deadline=None, max_examples=50)
@given(TEXTS, st.integers(0, 2**64 - 1), st.integers(1, 40))
def test_token_ids_are_independent_of_chunk_size(model, texts, seed, chunk_chars):
    expected = encode(model, texts, seed, 0.3)
    with patch.object(merge_dropout, "_SLAB_CHARS", chunk_chars):
        assert encode(model, texts, seed, 0.3) == expected


def test_peak_memory_is_bounded_for_long_text(model):
    text = generate_text(1, 20_000) * 50
    assert measure_peak_memory(
        lambda: model.encode([text], np.zeros(1, np.uint64), 0.1)
    ) < 8 * len(text)


def test_edge_case_rows_round_trip(spark, path, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000), "ab" * 30_000]),
        (None, "no id"),
        (3, "one"),
    ]
    encoded_df = encode_pieces(corpus(spark, rows), path)
    assert collect_sorted_tuples(decode_pieces(encoded_df, path)) == sort_rows(rows)
    decoded = [
        (doc_id, ids if ids is None else library.decode(ids), round_trips)
        for doc_id, ids, round_trips in encoded_df.collect()
    ]
    assert sort_rows(decoded) == sort_rows((*row, True) for row in rows)


def test_segmentations_vary_with_id_and_seed_but_not_with_partitioning(spark, path):
    docs = corpus(spark, [(doc_id, generate_text(1, 100)) for doc_id in range(20)])
    baseline = collect_sorted_tuples(encode_pieces(docs, path))
    assert baseline == collect_sorted_tuples(encode_pieces(docs.repartition(5), path))
    assert (
        len(
            {
                tuple(ids)
                for _, ids, _ in baseline
                + collect_sorted_tuples(encode_pieces(docs, path, seed=1))
            }
        )
        == 40
    )


def test_decode_handles_control_tokens_invalid_ids_and_partial_utf8(
    spark, path, library
):
    rows = [
        (1, [1, *library.encode("so it is"), 2]),
        (2, [library["so"], None, 10**6]),
        (3, [library["<0xC3>"]]),
    ]
    decoded = collect_sorted_tuples(
        decode_pieces(spark.createDataFrame(rows, "doc_id long, ids array<int>"), path)
    )
    assert decoded == [(1, "so it is"), (2, "so ⁇  ⁇ "), (3, "�")]


def test_sample_documents_round_trip_through_sentencepiece(spark, store_dir, library):
    texts = {row["doc_id"]: row["text"] for row in table_rows(store_dir, "documents")}
    rows = queries.sentence_pieces(spark, store_dir).toArrow().to_pylist()
    assert {row["doc_id"]: library.decode(row["ids"]) for row in rows} == texts
    assert (
        1.03
        < sum(len(row["ids"]) for row in rows)
        / sum(map(len, library.encode(list(texts.values()))))
        < 1.3
    )
