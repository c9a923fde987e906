"""Noisy labeling functions for weak supervision. Each votes for one fixed class (toxic or non-toxic) or abstains."""

from collections.abc import Mapping, Sequence
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ludex.llm.stems import WordBatch


class LexiconLabeler(NamedTuple):
    """Labels texts with at least ``min_hits`` stem matches and a rate per 100 words in ``[min_rate, max_rate)``."""

    name: str
    stems: Sequence[str]
    min_hits: int = 1
    min_rate: float = 0.0
    max_rate: float = inf
    says_toxic: bool = True


class RegexLabeler(NamedTuple):
    """Labels texts that contain a match for a regular expression (RE2)."""

    name: str
    expression: str
    says_toxic: bool = True

    def finds(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that contain a match. ``texts`` must not contain nulls."""
        return np.asarray(pc.match_substring_regex(texts, self.expression))


LabelingFunction = LexiconLabeler | RegexLabeler

# Stems of common abusive and polite English words. A trailing space marks a word boundary.
_INSULTS = (
    "cretin",
    "dumb ",
    "dumbass",
    "idiot",
    "imbecil",
    "jerk ",
    "loser",
    "moron",
    "scum",
    "stupid",
)
_CONTEMPT = (
    "despicable",
    "disgusting",
    "filth",
    "garbage",
    "pathetic",
    "trash",
    "vermin",
    "vile ",
    "worthless",
)
_PROFANITY = (
    "asshole",
    "bastard",
    "bitch",
    "bullshit",
    "dickhead",
    "fuck",
    "motherfuck",
    "shit ",
    "shitty",
)
_COURTESY = (
    "appreciat",
    "grateful",
    "kindly ",
    "please ",
    "sincerely",
    "thank ",
    "thanks ",
    "welcome",
)

DEFAULT_LABELING_FUNCTIONS = (
    LexiconLabeler("insults", _INSULTS),
    LexiconLabeler("contempt", _CONTEMPT),
    LexiconLabeler("profanity", _PROFANITY),
    LexiconLabeler("repeated abuse", _INSULTS + _CONTEMPT + _PROFANITY, min_hits=2),
    LexiconLabeler("courtesy", _COURTESY, says_toxic=False),
    RegexLabeler(
        "personal attack",
        rf"(?i)\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:{'|'.join(_INSULTS + _CONTEMPT)})",
    ),
    RegexLabeler(
        "threat",
        r"(?i)\b(?:(?:kill|hurt|hate) you(?:rself)?|shut up|go to hell|drop dead)\b",
    ),
    RegexLabeler(
        "masked profanity", r"(?i)\b(?:f[*#@]{1,3}c?k|sh[*#!]t|b[*#!]tch|a[*$]{2}hole)"
    ),
    RegexLabeler("shouting", r"(?:[A-Z]{2,} ){2}[A-Z]{2,}!"),
)


def build_labeling_functions(precisions: Mapping[str, float]) -> list[LabelingFunction]:
    """Build labeling functions with varying thresholds from the output of ``mine_stems``."""
    stems = tuple(precisions)
    if not stems:
        return []
    high_precision_stems = tuple(stem for stem in stems if precisions[stem] >= 0.9)
    toxic_stems = stems + _INSULTS + _CONTEMPT + _PROFANITY
    return [
        LexiconLabeler("surest mined stems", high_precision_stems, min_rate=0.5),
        LexiconLabeler("repeated mined stems", stems, min_hits=2, min_rate=0.5),
        LexiconLabeler("dense abuse", toxic_stems, min_hits=2, min_rate=1.0),
        LexiconLabeler(
            "sparse abuse", toxic_stems, min_hits=0, max_rate=0.75, says_toxic=False
        ),
        LexiconLabeler(
            "hardly any abuse", toxic_stems, min_hits=0, max_rate=0.25, says_toxic=False
        ),
    ]


def collect_stems(labelers: Sequence[LabelingFunction]) -> list[str]:
    """Return the sorted, distinct stems of all lexicon-based ``labelers``."""
    return sorted(
        {
            stem
            for labeler in labelers
            if isinstance(labeler, LexiconLabeler)
            for stem in labeler.stems
        }
    )


def compute_vote_masks(
    labelers: Sequence[LabelingFunction], texts: pa.Array
) -> np.ndarray:
    """Return a bitmask per text, with bit i set if labeling function i votes."""
    stems = collect_stems(labelers)
    words = WordBatch(texts)
    rows, stem_indices, counts = words.count(stems)
    vote_masks = np.zeros(len(texts), np.int64)
    for bit, labeler in enumerate(labelers):
        if isinstance(labeler, RegexLabeler):
            votes = labeler.finds(texts)
        else:
            in_lexicon = np.array(
                [stem.startswith(tuple(labeler.stems)) for stem in stems], bool
            )
            hits = np.bincount(rows, counts * in_lexicon[stem_indices], len(texts))
            rates = hits * words.rate_per_hit
            votes = (
                (hits >= labeler.min_hits)
                & (labeler.min_rate <= rates)
                & (rates < labeler.max_rate)
            )
        vote_masks |= votes.astype(np.int64) << bit
    return vote_masks
