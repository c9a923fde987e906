"""Batched SentencePiece BPE encoding with BPE-dropout (Provilkov, Emelianenko and Voita, ACL 2020).

Each text starts as a sequence of characters. A priority queue holds every adjacent pair that forms a
piece, ordered by highest score and then leftmost position. The top candidate is popped and merged,
unless a hash of the text's key, the position and the piece drops it. After a merge, the pairs on
either side of the new piece are added to the queue.

No piece spans two characters that are never adjacent in the vocabulary, so a text splits into words
with independent queues. Merging is vectorized across short words, one candidate per word per step.
"""

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ludex.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_boundaries,
    mix64,
    mix64_scalar,
)

_SPACE_MARKER = "▁"
# Merging stores several numbers per character, so bound memory with word-aligned chunks of about this size.
_SLAB_CHARS = 256 * 1024
# Upper bounds of the word-length buckets. Longer words are merged individually using a heap.
_WORD_LENGTHS = (1, 2, 3, 4, 6, 8, 10, 12, 16, 24, 64, 255)
# A candidate packs (piece rank, position in word, piece id) into one integer that sorts in priority order.
_PIECE_BITS, _RANK_SHIFT = 24, 32
_PIECE_MASK = (1 << _PIECE_BITS) - 1
_PLACE_AND_PIECE = (1 << _RANK_SHIFT) - 1
_NO_CANDIDATE = np.iinfo(np.int64).max
_TOMBSTONE = -1
# Detects unsupported models: one that is not BPE, normalizes text or lacks byte fallback encodes this differently.
_PROBE_TEXT = "  Unsegmentable  ﬁne-grained\twords, 1234 é ①\U0001fae0\n"


class PieceModel:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback and no text normalization."""

    def __init__(self, model_file: bytes) -> None:
        model = SentencePieceProcessor(model_proto=model_file)
        all_ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in regular_ids
        }
        # Add two sentinel symbols that never merge: out-of-vocabulary (OOV) character and end of text.
        self._foreign = len(all_ids)
        self._end = len(all_ids) + 1
        self._n_symbols = len(all_ids) + 2
        self._unknown_id = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        self._symbol_of = np.full(0x110000, self._foreign, np.int32)
        self._n_chars = np.ones(self._n_symbols, np.int64)
        surfaces = {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        surfaces[self._unknown_id] = model.decode([self._unknown_id]).encode()
        for piece, piece_id in ids.items():
            self._n_chars[piece_id], surfaces[piece_id] = len(piece), piece.encode()
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = piece_id
        self._surfaces = pa.array([surfaces.get(piece_id, b"") for piece_id in all_ids])

        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in all_ids], return_inverse=True
        )[1].tolist()
        self._index_pairs(ids, ranks)
        if self.encode([_PROBE_TEXT], np.zeros(1, np.uint64), dropout=0)[
            0
        ].tolist() != model.encode(_PROBE_TEXT):
            raise ValueError(
                "Needs a merge-type model with byte fallback that does not normalize text."
            )

    def _index_pairs(self, ids: dict[str, int], ranks: list[int]) -> None:
        """Index the mergeable symbol pairs and the character pairs that are adjacent in any piece."""
        adjacent_pairs = (
            (*pair, _NO_CANDIDATE) for piece in ids for pair in pairwise(piece)
        )
        merges = (
            (piece[:split], piece[split:], ranks[piece_id] << _RANK_SHIFT | piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
        )
        self._candidate_of = {
            ids[left] * self._n_symbols + ids[right]: candidate
            for left, right, candidate in chain(adjacent_pairs, merges)
            if left in ids and right in ids
        }
        self._pairs = pd.Index(list(self._candidate_of))
        self._candidates = np.array([*self._candidate_of.values(), _NO_CANDIDATE])

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` as a ragged array of token ids. Each text's 64-bit key seeds its dropout."""
        splits = [
            (row, *segment)
            for row, text in enumerate(texts)
            for segment in self._parts(text and f" {text}")
        ]
        rows, starts, segments = zip(*splits)
        rows = np.array(rows)
        segment_keys = keys[rows] + (np.array(starts, np.uint64) << _PIECE_BITS)
        chunks = pairwise(
            run_boundaries(
                lengths_to_offsets([len(segment) for segment in segments])[:-1]
                // _SLAB_CHARS
            )
        )
        encoded = [
            self._encode_parts(segments[start:end], segment_keys[start:end], dropout)
            for start, end in chunks
        ]
        ids, token_counts = map(np.concatenate, zip(*encoded))
        return ids, lengths_to_offsets(token_counts)[run_boundaries(rows)]

    def _parts(self, text: str) -> Iterator[tuple[int, str]]:
        """Split a text into one or more ``(start, segment)`` pairs at word boundaries, which no merge crosses."""
        start, end = 0, _SLAB_CHARS
        while end < len(text):
            left = self._symbol_of.item(ord(text[end - 1]))
            right = self._symbol_of.item(ord(text[end]))
            if left * self._n_symbols + right in self._candidate_of:
                end += 1
            else:
                yield start, text[start:end]
                start, end = end, end + _SLAB_CHARS
        yield start, text[start:]

    def _encode_parts(
        self, segments: Sequence[str], keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-segment token counts. A "." is the placeholder for each end symbol."""
        offsets = lengths_to_offsets([len(segment) + 1 for segment in segments])
        code_points = np.frombuffer(
            ".".join([*segments, ""]).encode("utf-32-le"), np.uint32
        )
        symbols = self._symbol_of[code_points]
        symbols[offsets[1:] - 1] = self._end
        self._merge(symbols, offsets, keys, skip_below=int(dropout * 2**63))

        is_oov = symbols == self._foreign
        symbols = symbols[symbols != _TOMBSTONE]
        oov = code_points[is_oov]
        n_ids = (symbols != self._end).astype(np.int64)
        n_ids[symbols == self._foreign] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov, "right"
        )
        ids = np.repeat(symbols, n_ids)
        ids[ids == self._foreign] = self._byte_ids[
            np.frombuffer(oov.tobytes().decode("utf-32-le").encode(), "u1")
        ]
        return ids, np.diff(np.cumsum(n_ids)[symbols == self._end], prepend=0)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode a ragged array of token ids to UTF-8 bytes."""
        pieces = self._surfaces.take(
            np.where((0 <= ids) & (ids < len(self._surfaces)), ids, self._unknown_id)
        )
        texts = pc.binary_join(to_list_array(pieces, offsets), b"")
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            left.astype(np.int64, copy=False) * self._n_symbols + right
        )

    def _merge(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        skip_below: int,
    ) -> None:
        """Merge ``symbols`` in place, storing each piece at the position of its first character."""
        pair_indices = self._find_pairs(symbols, np.roll(symbols, -1))
        bounds = np.append(0, np.flatnonzero(pair_indices < 0) + 1)
        starts, lengths = bounds[:-1], np.diff(bounds)
        text_keys = keys - (offsets[:-1].astype(np.uint64) << _PIECE_BITS)
        keys = np.repeat(text_keys, np.diff(np.searchsorted(bounds, offsets))) + (
            starts.view("u8") << _PIECE_BITS
        )
        piece_by_end = symbols.copy()
        for prev_max_length, max_length in pairwise(_WORD_LENGTHS):
            words = np.flatnonzero(
                (prev_max_length < lengths) & (lengths <= max_length)
            )
            positions = np.arange(max_length)[:, None]
            queues = self._candidates[
                pair_indices[starts[words] + np.minimum(positions, lengths[words] - 1)]
            ]
            queues |= positions << _PIECE_BITS
            self._merge_side_by_side(
                symbols, piece_by_end, starts[words], keys[words], queues, skip_below
            )
        for word in np.flatnonzero(lengths > _WORD_LENGTHS[-1]):
            span = slice(*bounds[word : word + 2])
            symbols[span] = self._merge_by_heap(
                symbols[span].tolist(), int(keys[word]), skip_below
            )

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        piece_by_end: np.ndarray,
        starts: np.ndarray,
        keys: np.ndarray,
        queues: np.ndarray,
        skip_below: int,
    ) -> None:
        """Apply merges in place, vectorized across words.

        ``queues`` has one column per word and one row per position. ``piece_by_end`` stores each piece
        at the position of its last character.
        """
        slots, n_words = queues.reshape(-1), len(starts)

        def enqueue(
            words: np.ndarray,
            positions: np.ndarray,
            left: np.ndarray,
            right: np.ndarray,
        ) -> None:
            slots[positions * n_words + words] = (
                self._candidates[self._find_pairs(left, right)]
                | positions << _PIECE_BITS
            )

        while len(
            words := np.flatnonzero((best := queues.min(axis=0)) != _NO_CANDIDATE)
        ):
            best = best[words] & _PLACE_AND_PIECE
            is_accepted = mix64(keys[words] + best.view(np.uint64)) >> 1 >= skip_below
            skipped = np.flatnonzero(~is_accepted)
            accepted = np.flatnonzero(is_accepted)
            slots[(best[skipped] >> _PIECE_BITS) * n_words + words[skipped]] = (
                _NO_CANDIDATE
            )
            words, best = words[accepted], best[accepted]
            positions, pieces = best >> _PIECE_BITS, best & _PIECE_MASK

            piece_starts = starts[words] + positions
            left_lengths = self._n_chars[symbols[piece_starts]]
            piece_ends = piece_starts + self._n_chars[pieces]
            slots[(positions + left_lengths) * n_words + words] = _NO_CANDIDATE
            symbols[piece_starts + left_lengths] = _TOMBSTONE
            symbols[piece_starts] = piece_by_end[piece_ends - 1] = pieces
            enqueue(words, positions, pieces, symbols[piece_ends])
            non_initial = np.flatnonzero(positions)
            previous = piece_by_end[piece_starts[non_initial] - 1]
            enqueue(
                words[non_initial],
                positions[non_initial] - self._n_chars[previous],
                previous,
                pieces[non_initial],
            )

    def _merge_by_heap(
        self, symbols: list[int], key: int, skip_below: int
    ) -> list[int]:
        n_chars = memoryview(self._n_chars)
        prev_pos = list(range(-1, len(symbols)))
        symbols.append(self._end)

        def get_candidate(pos: int) -> tuple[int, int, int] | None:
            left = symbols[pos]
            if left in (_TOMBSTONE, self._end):
                return None
            packed = self._candidate_of.get(
                left * self._n_symbols + symbols[pos + n_chars[left]], _NO_CANDIDATE
            )
            return (
                None
                if packed == _NO_CANDIDATE
                else (packed >> _RANK_SHIFT, pos, packed & _PIECE_MASK)
            )

        heap = list(filter(None, map(get_candidate, range(len(symbols)))))
        heapify(heap)
        while heap:
            _, pos, piece = best = heappop(heap)
            if (
                best == get_candidate(pos)
                and mix64_scalar(key + (pos << _PIECE_BITS | piece)) >> 1 >= skip_below
            ):
                symbols[pos + n_chars[symbols[pos]]] = _TOMBSTONE
                symbols[pos], prev_pos[pos + n_chars[piece]] = piece, pos
                for candidate in filter(None, map(get_candidate, (prev_pos[pos], pos))):
                    heappush(heap, candidate)
        return symbols[:-1]
