"""Compute 64-bit hashes of the word shingles in a batch of texts."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from ludex.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    to_ragged_bytes,
    concat_ranges,
    mix64,
)

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t\n\v\f\r".encode(), f"{ascii_lowercase}     ".encode()
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Hashing stores a dozen numbers per word, so bound memory with word-aligned chunks of about this size.
_SLAB_BYTES = 128 * 1024


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of each text's distinct ``n_words``-word shingle hashes, sorted ascending.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``n_words`` words produces one shingle containing all of them; a text with no words produces none.
    """
    word_hashes, word_offsets = _word_hashes(texts)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that a short one still fills a complete shingle.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], n_words - 1), 0)
    window_hashes = np.zeros(max(len(padded) - n_words + 1, 0), np.uint64)
    for pos in range(n_words):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[pos : pos + len(window_hashes)]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - n_words + 1, 1), 0
    )
    starts = word_offsets[:-1] + (n_words - 1) * np.arange(len(texts))
    return _distinct(
        mix64(window_hashes[concat_ranges(starts, shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_ragged_bytes(texts)
    normalized = (
        np.insert(data, offsets[1:], _SPACE).tobytes().translate(_NORMALIZATION_TABLE)
    )
    text_starts = offsets + np.arange(len(offsets))
    hash_chunks = [np.empty(0, np.uint64)]
    word_offsets = np.zeros_like(offsets)
    start = 0
    while start < len(normalized):
        end = normalized.find(_SPACE, start + _SLAB_BYTES) + 1 or len(normalized)
        hashes, word_starts = _hash_chunk_words(
            np.frombuffer(normalized, np.uint8, end - start, start)
        )
        hash_chunks.append(hashes)
        word_offsets += np.searchsorted(word_starts, text_starts - start)
        start = end
    return np.concatenate(hash_chunks), word_offsets


def _hash_chunk_words(chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start offset of each word in a normalized byte chunk, which must end with a space."""
    starts, ends = (
        np.flatnonzero(np.diff(chunk != _SPACE, prepend=False)).reshape(-1, 2).T
    )

    # A word's hash is the sum over its 8-byte blocks, each hashed with its distance from the end of the word.
    n_blocks = (ends - starts + 7) >> 3
    block_offsets = lengths_to_offsets(n_blocks)
    positions = np.repeat(starts - 8 * block_offsets[:-1], n_blocks) + np.arange(
        0, 8 * block_offsets[-1], 8
    )
    remaining_bytes = np.repeat(ends, n_blocks) - positions
    blocks = (
        sliding_uint64(chunk)[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumsum(mix64(mix64(blocks) + remaining_bytes.view(np.uint64)))[
        block_offsets[1:] - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0)), starts


def _distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    for row in np.split(values, offsets[1:-1]):
        row.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first)[offsets]
