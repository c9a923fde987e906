"""Count word stems in batches of texts and mine the stems that predict a label.

A stem is a prefix of a lowercased word. A stem with a trailing space matches only the whole word.
"""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    offsets_to_row_indices,
    run_boundaries,
    chunk_text_batches,
)

_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)
_UNICODE_PUNCTUATION = "¡¿«»‘’“”„–—…"
# Added to each text's word count for rates per 100 words, so one match cannot give a short text an extreme rate.
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Thresholds a mined stem must meet: precision, significance (a log-likelihood ratio), and the number of
# positive texts that contain it.
_MIN_PRECISION = 0.6
_MIN_EVIDENCE = 3.0
_MIN_TEXTS = 1.5
# Over-fetch candidates, since top stems can be prefixes of one another and are only deduplicated on the driver.
_CANDIDATES_PER_STEM = 20


class WordBatch:
    """Dictionary-encoded words of a batch of texts. Stems are matched once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = to_ragged_bytes(texts)
        normalized = to_binary_array(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        ).view(pa.string())
        word_lists = pc.ascii_split_whitespace(normalized)
        encoded = word_lists.flatten().dictionary_encode()
        trimmed = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _UNICODE_PUNCTUATION)
        self._distinct = pc.binary_join_element_wise(trimmed, "", " ")
        self._codes = encoded.indices.to_numpy()
        self._rows = offsets_to_row_indices(word_lists.offsets.to_numpy())
        self.rate_per_hit = 100 / (
            np.diff(word_lists.offsets.to_numpy()) + _SMOOTHING_WORDS
        )

    def count(self, stems: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse ``row, stem, hits`` counts, sorted by row. Each word counts for its longest matching stem."""
        matches = np.full(len(self._distinct), -1)
        stem_array = pa.array(stems, pa.string())
        lengths = sorted({len(stem) for stem in stems})
        if lengths:
            is_candidate = pc.is_in(
                _prefixes(self._distinct, lengths[0]), _prefixes(stem_array, lengths[0])
            )
            candidate_indices = np.flatnonzero(is_candidate)
            words = self._distinct.filter(is_candidate)
            matches_by_length = [
                pc.index_in(_prefixes(words, length), stem_array)
                for length in reversed(lengths)
            ]
            matches[candidate_indices] = pc.coalesce(*matches_by_length, -1).to_numpy()
        return self._count(matches)

    def count_all(
        self, length: int
    ) -> tuple[pa.Array, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return all stems of the given ``length`` and their counts, in the same format as ``count``."""
        prefixes = _prefixes(self._distinct, length)
        stems = pc.if_else(
            pc.equal(pc.utf8_length(prefixes), length), prefixes, None
        ).dictionary_encode()
        return stems.dictionary, self._count(stems.indices.fill_null(-1).to_numpy())

    def _count(
        self, word_to_stem: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        stems = word_to_stem[self._codes]
        hits = np.flatnonzero(stems >= 0)
        pairs = np.sort(self._rows[hits] << 32 | stems[hits])
        runs = run_boundaries(pairs)
        return pairs[runs[:-1]] >> 32, pairs[runs[:-1]] & 0xFFFFFFFF, np.diff(runs)


def _prefixes(words: pa.Array, length: int) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, length)


def mine_stems(examples: DataFrame, max_stems: int) -> dict[str, float]:
    """Find the stems in ``text`` that best predict a high ``label`` (0 to 1).

    Returns a mapping of stem to precision, most significant first. No returned stem is a prefix of another.
    """
    prior = examples.agg(F.avg("label")).first()[0]
    if not prior or prior == 1:
        return {}
    partials = examples.mapInArrow(
        _aggregate_stem_stats,
        "stem string, positive double, total double, n_texts double",
    )
    sums = partials.groupBy("stem").agg(
        *[F.sum(name).alias(name) for name in partials.columns[1:]]
    )
    precision = F.col("positive") / F.col("total")
    divergence = sum(
        F.zeroifnull(p * F.log(p / q))
        for p, q in ((precision, prior), (1 - precision, 1 - prior))
    )
    # Round so that the ranking does not depend on floating-point summation order.
    scored = sums.withColumns(
        {
            "precision": F.round(precision, 6),
            "evidence": F.round(F.col("total") * divergence, 6),
        }
    )
    is_predictive = (F.col("precision") > max(_MIN_PRECISION, prior)) & (
        F.col("evidence") >= _MIN_EVIDENCE
    )
    candidates = scored.filter(is_predictive & (F.col("n_texts") >= _MIN_TEXTS))
    top_candidates = candidates.orderBy(F.desc("evidence"), F.desc("stem")).take(
        max_stems * _CANDIDATES_PER_STEM
    )
    selected, selected_prefixes = {}, set()
    for row in top_candidates:
        prefixes = {row.stem[:length] for length in _STEM_LENGTHS}
        if (
            len(selected) < max_stems
            and row.stem not in selected_prefixes
            and selected.keys().isdisjoint(prefixes)
        ):
            selected[row.stem] = row.precision
            selected_prefixes |= prefixes
    return selected


def _aggregate_stem_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per stem, weighting each text by the stem's rate in it so long texts do not dominate."""
    for chunk in chunk_text_batches(batches):
        words = WordBatch(chunk["text"])
        labels = chunk["label"].to_numpy()
        for length in _STEM_LENGTHS:
            stems, (rows, stem_ids, hits) = words.count_all(length)
            weights = np.minimum(hits * words.rate_per_hit[rows], 1)
            terms = {
                "positive": weights * labels[rows],
                "total": weights,
                "n_texts": labels[rows],
            }
            sums = {
                name: np.bincount(stem_ids, values, len(stems)).astype(float)
                for name, values in terms.items()
            }
            yield pa.record_batch({"stem": stems} | sums)
