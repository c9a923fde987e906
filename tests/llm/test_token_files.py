import zlib
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ludex.llm import queries, token_files
from ludex.llm.direct_codes import DirectAccessCodes, encode
from ludex.llm.token_files import read_tokens, read_tokens_at, write_tokens
from ludex.llm.tokenizing import TextTokenizer, WordTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tests.support import table_rows

pytestmark = pytest.mark.usefixtures("tokenizer_files")

BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    "It",
    "it",
    "J̌",
    "É",
    "Σ",
    "'s",
    "'",
    ".",
    ",",
    "?",
    "7",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str) -> bytes:
    with open(queries.tokenizer_path(name), "rb") as file:
        return file.read()


def brute_force_tokenize(name: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_buffer(read_tokenizer_definition(name))
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, sequences)
    ]


@pytest.fixture(scope="module")
def word_tokenizer():
    return WordTokenizer(read_tokenizer_definition(queries.WORD_TOKENIZER))


@pytest.mark.parametrize(
    "n_ids, n_symbols",
    [(0, 1), (1, 1), (257, 300), (4096, 256), (50_001, 9000), (200_000, 90_000)],
)
def test_codes_support_sequential_and_random_access(n_ids, n_symbols):
    rng = np.random.default_rng(n_ids)
    ids = rng.integers(0, n_symbols, n_ids).astype(np.uint32) * 3
    positions = rng.permutation(n_ids)
    codes = DirectAccessCodes(pa.BufferReader(encode(ids)))
    assert np.array_equal(codes.to_numpy(), ids) and np.array_equal(
        codes.take(positions), ids[positions]
    )


def test_point_lookup_reads_small_fraction_of_segment():
    ids = np.random.default_rng(0).integers(0, 49_000, 2_000_000).astype(np.uint32)
    file_bytes = b"8 before" + encode(ids)
    for position in (0, 1_234_567, len(ids) - 1):
        file = Mock(wraps=pa.BufferReader(file_bytes))
        assert DirectAccessCodes(file, offset=8).take([position]).tolist() == [
            ids[position]
        ]
        assert (
            sum(call.args[0] for call in file.read_at.call_args_list)
            < len(file_bytes) / 100
        )


def test_frequent_ids_are_encoded_compactly():
    ids = 49_000 - np.random.default_rng(0).zipf(1.3, 500_000).clip(max=49_000).astype(
        np.uint32
    )
    assert len(encode(ids)) < 1.5 * len(ids)


@settings(deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_word_tokenizer_matches_text_tokenizer(word_tokenizer, texts):
    assert word_tokenizer.encode(pa.array(texts)) == TextTokenizer.encode(
        word_tokenizer, pa.array(texts)
    )


def test_word_tokenizer_rejects_whitespace_preserving_definition():
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(read_tokenizer_definition(BYTE_TOKENIZER))


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_rows_round_trip_in_id_order_with_random_access(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(token_files, "_SEGMENT_TEXT_BYTES", 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80) for seed in range(100)),
        generate_text(0, 30_000),
    ]
    rows = [(50 - i, text) for i, text in enumerate(texts)] + [
        (None, "no id"),
        (7, "again"),
        (7, "again"),
    ]
    output_path = str(tmp_path / "corpus")
    expected = brute_force_tokenize(name, rows)
    write_tokens(
        corpus(spark, rows),
        output_path,
        queries.tokenizer_path(name),
        1,
        by_word=name != BYTE_TOKENIZER,
    )
    assert collect_sorted_tuples(read_tokens(spark, output_path)) == sort_rows(expected)

    stream = np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    valid_positions = [*range(0, len(stream), 7), len(stream) - 1]
    result_df = read_tokens_at(
        table(
            spark, zip([*valid_positions, 0, -1, len(stream), None]), "position long"
        ),
        output_path,
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        {(position, stream[position]) for position in valid_positions}
    )


def test_token_files_match_brute_force_on_sample_documents(spark, store_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(store_dir, "documents")]
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in brute_force_tokenize(queries.WORD_TOKENIZER, rows)
    ]
    assert collect_sorted_tuples(queries.token_files(spark, store_dir)) == sort_rows(
        expected
    )
