"""Suffix array and longest common prefix (LCP) construction for a single shard.

Induced sorting (SA-IS) follows Nong, Zhang and Chan (DCC 2009); the permuted LCP array follows
Kärkkäinen, Manzini and Puglisi (CPM 2009).
"""

import numpy as np

from ludex.llm.arrays import sliding_uint64, lengths_to_offsets, concat_ranges


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``data``, in lexicographic suffix order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array with SA-IS. ``symbols`` must end with a unique zero sentinel."""
    if symbols.max() + 1 == len(symbols) and np.bincount(symbols).all():
        return _inverse(symbols)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from leftmost S-type (LMS) suffixes ordered only by first symbol sorts the LMS substrings.
    partially_sorted = _induced_sort(
        symbols, is_s_type, lms_positions[np.argsort(symbols[lms_positions])]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_order] = _rank_substrings(
        symbols,
        lms_positions[lms_order],
        np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1,
    )
    return _induced_sort(symbols, is_s_type, lms_positions[_sort_suffixes(ranks)])


def _inverse(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix), determined by the next differing symbol."""
    changes = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_increase = symbols[changes] < symbols[changes + 1]
    return np.append(np.repeat(is_increase, np.diff(changes, prepend=-1)), True)


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the ``sorted_lms`` suffixes at their bucket tails, then induce the order of all other suffixes."""
    bucket_offsets = lengths_to_offsets(np.bincount(symbols))
    lms_symbols = symbols[sorted_lms]
    suffixes = np.zeros(len(symbols), np.int32)
    shifts = bucket_offsets[1:] - np.cumsum(
        np.bincount(lms_symbols, minlength=len(bucket_offsets) - 1)
    )
    suffixes[shifts[lms_symbols] + np.arange(len(sorted_lms))] = sorted_lms
    _scan(
        suffixes, np.where(is_s_type, 0, symbols), bucket_offsets[:-1].tolist(), step=1
    )
    _scan(
        suffixes,
        np.where(is_s_type, symbols, 0),
        (bucket_offsets[1:] - 1).tolist(),
        step=-1,
    )
    return suffixes


def _scan(
    suffixes: np.ndarray, masked_symbols: np.ndarray, free_slots: list[int], step: int
) -> None:
    """Scan ``suffixes`` and write each predecessor to its bucket's next free slot, unless it is masked to zero.

    Zero represents both an empty slot and the first suffix; neither has a predecessor.
    """
    slots = memoryview(suffixes)
    prev_symbols = memoryview(np.roll(masked_symbols, 1))
    for start in slots[::step]:
        if symbol := prev_symbols[start]:
            slot = free_slots[symbol]
            slots[slot] = start - 1
            free_slots[symbol] = slot + step


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings."""
    is_new = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~is_new)
    positions = concat_ranges(starts[same_length], lengths[same_length])
    is_mismatch = (
        symbols[positions]
        != symbols[
            positions
            + np.repeat(
                starts[same_length + 1] - starts[same_length], lengths[same_length]
            )
        ]
    )
    is_new[np.repeat(same_length, lengths[same_length])[is_mismatch]] = True
    return lengths_to_offsets(is_new)


def permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each offset in ``data``, return the LCP length of its suffix and the preceding one in ``suffixes``.

    If both suffixes are preceded by the same byte, the value is reducible: the match ends at the same
    position as for the previous offset. Only irreducible values require a comparison.
    """
    starts = np.arange(len(data))
    prev_suffixes = np.full(len(data), len(data))
    prev_suffixes[suffixes[1:]] = suffixes[:-1]
    is_reducible = (
        (data[starts - 1] == data[prev_suffixes - 1])
        & (starts > 0)
        & (0 < prev_suffixes)
        & (prev_suffixes < len(data))
    )
    irreducible = np.flatnonzero(~is_reducible)
    ends = np.zeros(len(data), np.int64)
    ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, prev_suffixes[irreducible]
    )
    return np.maximum.accumulate(ends) - starts


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths)
    while len(active):
        n_matched = lengths[active]
        difference = words[left[active] + n_matched] ^ words[right[active] + n_matched]
        n_matched += np.bitwise_count(~difference & (difference - 1)) >> 3
        lengths[active] = n_matched
        active = active[(difference == 0) & (n_matched < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
