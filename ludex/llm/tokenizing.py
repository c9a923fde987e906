"""Batch text tokenization using a tokenizer file from the ``tokenizers`` library."""

import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, filterfalse, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ludex.llm.arrays import to_binary_array, lengths_to_offsets, to_ragged_bytes

_MAX_REMEMBERED_WORDS = 500_000
_MAX_REMEMBERED_LENGTH = 32
_WORDS_PER_CALL = 64
_PROBE_TEXT = " It's  one\tTwo,\n\n3,4\r\n(five)\vsix.\fété... A.b "
_BRACKETED = re.compile(r"[<\[][^\s.,]*[>\]]")
_is_lowercase_word = re.compile("[a-z]+").fullmatch


class TextTokenizer:
    """Encodes each text as a whole, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as a binary value of packed 32-bit integers. ``texts`` must not contain nulls."""
        token_ids = [
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(token_ids), np.uint32),
            lengths_to_offsets(list(map(len, token_ids))),
        )


class WordTokenizer(TextTokenizer):
    """Produces the same ids as ``TextTokenizer`` several times faster by caching the ids of each distinct word.

    Only valid for tokenizers that discard whitespace, ignore case and split punctuation from letters.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        super().__init__(tokenizer_json)
        self._known: dict[str, bytes] = {}
        probe = pa.array([_PROBE_TEXT])
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if self.encode(probe) != TextTokenizer.encode(self, probe) or not all(
            map(_BRACKETED.fullmatch, added_tokens)
        ):
            raise ValueError(
                "This tokenizer gives other ids when it is applied word by word."
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(
            texts, lambda words: _encode_by_word(_normalize_words(words), self._recall)
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_REMEMBERED_WORDS:
            # Evict the newest cache entries, since the words seen first tend to be the most frequent.
            self._known = dict(
                islice(self._known.items(), _MAX_REMEMBERED_WORDS * 3 // 4)
            )
        words = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, words)), pa.binary())
        new_words = words[np.asarray(cached_ids.is_null())].tolist()
        # Normalization and pre-tokenization are no-ops for lowercase ASCII words, so pass those directly to the model.
        fallback_ids = chain.from_iterable(
            map(
                self._encode_words,
                _batch_words(list(filterfalse(_is_lowercase_word, new_words))),
            )
        )
        tokenize = self._tokenizer.model.tokenize
        new_ids = [
            (
                array("I", [token.id for token in tokenize(word)]).tobytes()
                if _is_lowercase_word(word)
                else next(fallback_ids)
            )
            for word in new_words
        ]
        self._known |= {
            word: ids
            for word, ids in zip(new_words, new_ids)
            if len(word) <= _MAX_REMEMBERED_LENGTH
        }
        return pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), pa.array(new_ids, pa.binary())
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        packed_ids = np.array(encoding.ids, np.uint32).tobytes()
        offsets = (
            4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ).tolist()
        return [packed_ids[start:end] for start, end in zip(offsets, offsets[1:])]


def _batch_words(words: list[str]) -> Iterator[list[str]]:
    return (
        words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words), _WORDS_PER_CALL)
    )


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    packed_ids, offsets = to_ragged_bytes(
        encode_distinct(words.dictionary).take(words.indices)
    )
    return to_binary_array(packed_ids, offsets[word_lists.offsets.to_numpy()])


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,`` to greatly reduce the number of distinct words. Applies only to ASCII letters."""
    data, offsets = to_ragged_bytes(words)
    data = np.append(data, np.zeros(2, np.uint8))
    is_lower = (ord("a") <= data) & (data <= ord("z"))
    starts = offsets[:-1]
    data[
        starts[
            (ord("A") <= data[starts])
            & (data[starts] <= ord("Z"))
            & is_lower[starts + 1]
        ]
    ] += ord("a") - ord("A")
    punct_positions = (
        np.flatnonzero(
            is_lower[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    return to_binary_array(
        np.insert(data, punct_positions, ord(" ")),
        offsets + np.searchsorted(punct_positions, offsets),
    ).view(pa.string())
