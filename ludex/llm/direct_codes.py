"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for one segment of token ids.

Ids are replaced by their frequency ranks, so most values are small. Level 0 stores the low byte of
every rank and a continuation bitmap; each later level stores the next four bits of the entries that
continue. An entry's index on the next level is the number of set bits before its own, which a rank
directory provides in constant time. This allows random access without decoding neighbouring ids.

Binary layout (little-endian, each section padded to a multiple of eight bytes):

    uint32 n_symbols, n_levels
    uint32[n_levels]    entries per level
    uint32[n_symbols]   token id for each rank
    per level:
        chunks: one per byte on level 0, then two per byte, low nibble first
        except on the last level:
            continuation bitmap, least significant bit first, in 256-bit blocks
            uint32 per block: number of set bits in all preceding blocks
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ludex.llm.arrays import lengths_to_offsets
from ludex.llm.files import FileBackedArray

_FIRST_BITS, _FURTHER_BITS = 8, 4
_BLOCK_WORDS = 4
_BLOCK_BITS = 64 * _BLOCK_WORDS


def encode(ids: np.ndarray) -> bytes:
    """Encode a sequence of token ids as directly addressable codes."""
    counts = np.bincount(ids)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(
        "<u4"
    )
    rank_by_id = np.zeros(len(counts), np.uint32)
    rank_by_id[symbols] = np.arange(len(symbols))

    remaining, width, level_sizes, sections = rank_by_id[ids], _FIRST_BITS, [], []
    while len(remaining):
        level_sizes.append(len(remaining))
        chunks = _pad_to_multiple(remaining.astype(np.uint8), 2)
        sections.append(
            chunks if width == _FIRST_BITS else chunks[::2] & 15 | chunks[1::2] << 4
        )
        has_more = remaining >= 1 << width
        remaining = remaining.compress(has_more) >> width
        width = _FURTHER_BITS
        if len(remaining):
            bitmap = np.packbits(
                _pad_to_multiple(has_more, _BLOCK_BITS), bitorder="little"
            )
            popcounts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=np.int64)
            )
            sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u4")]
    header = [
        np.array([len(symbols), len(level_sizes)], "<u4"),
        np.array(level_sizes, "<u4"),
        symbols,
    ]
    return b"".join(
        _pad_to_multiple(section.view(np.uint8), 8).tobytes()
        for section in header + sections
    )


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


class _Level(NamedTuple):
    size: int
    width: int
    chunks: FileBackedArray
    # The bitmap and rank directory have one entry per block, and are empty on the last level.
    bitmap: FileBackedArray
    directory: FileBackedArray

    def all_chunks(self) -> np.ndarray:
        packed = self.chunks.read()
        return (
            packed
            if self.width == _FIRST_BITS
            else np.column_stack([packed & 15, packed >> 4]).ravel()[: self.size]
        )

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        if self.width == _FIRST_BITS:
            return self.chunks.take(indices)
        return self.chunks.take(indices >> 1) >> 4 * (indices & 1) & 15

    def follow(self, idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's continuation flag and next-level index (the number of set bits before it)."""
        blocks = idx // _BLOCK_BITS
        words = idx % _BLOCK_BITS >> 6
        bits = (idx & 63).astype(np.uint64)
        bitmaps = self.bitmap.take(blocks)
        entry_words = bitmaps[np.arange(len(idx)), words]
        in_block = np.bitwise_count(bitmaps).sum(
            axis=1, dtype=np.int64, where=np.arange(_BLOCK_WORDS) < words[:, None]
        )
        in_word = np.bitwise_count(entry_words & (np.uint64(1) << bits) - 1)
        return (
            entry_words >> bits & 1 == 1,
            self.directory.take(blocks) + in_block + in_word,
        )


class DirectAccessCodes:
    """Reader for ``encode`` output stored at ``offset`` in a file. Pages are read on demand."""

    def __init__(self, file: pa.NativeFile, offset: int = 0) -> None:
        self._file, self._next_offset = file, offset
        n_symbols, n_levels = self._next_part("<u4", 2).read().tolist()
        level_sizes = self._next_part("<u4", n_levels).read().tolist()
        self._symbols = self._next_part("<u4", n_symbols)
        self._levels = []
        for level_idx, size in enumerate(level_sizes):
            width = _FURTHER_BITS if level_idx else _FIRST_BITS
            n_blocks = -(-size // _BLOCK_BITS) if level_idx + 1 < n_levels else 0
            chunks = self._next_part("u1", -(-size * width // 8))
            bitmap = self._next_part(f"({_BLOCK_WORDS},)<u8", n_blocks)
            directory = self._next_part("<u4", n_blocks)
            self._levels.append(_Level(size, width, chunks, bitmap, directory))

    def _next_part(self, dtype: str, count: int) -> FileBackedArray:
        section = FileBackedArray(self._file, self._next_offset, dtype, count)
        self._next_offset += section.n_bytes + -section.n_bytes % 8
        return section

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the token ids at ``positions``. The cost per id depends only on its number of chunks."""
        ranks = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        indices = np.asarray(positions, np.int64)
        shift = 0
        for level in self._levels:
            ranks[pending] |= level.chunks_at(indices).astype(np.int64) << shift
            if level.bitmap.size:
                has_more, next_indices = level.follow(indices)
                pending = pending[has_more]
                indices = next_indices[has_more]
                shift = shift + level.width
        return self._symbols.take(ranks)

    def to_numpy(self) -> np.ndarray:
        """Decode all token ids. Sequential decoding needs no rank directory lookups."""
        ranks = np.zeros(0, np.uint32)
        for level in reversed(self._levels):
            high_bits = ranks
            ranks = level.all_chunks().astype(np.uint32)
            has_more = np.unpackbits(
                level.bitmap.read().view(np.uint8), bitorder="little"
            ).view(bool)
            ranks[np.flatnonzero(has_more)] |= high_bits << level.width
        return self._symbols.read()[ranks]
