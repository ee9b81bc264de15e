"""Find maximal repeats in an integer sequence using its suffix array. The last symbol must be unique."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes in sorted order.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).
    In ordinary prose, almost no ties remain after the second pass.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    indices = np.arange(size)
    ranks = np.empty(size, np.int64)
    depth = 1
    while len(indices):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffix_array[indices]] = np.maximum.accumulate(
            indices * is_group_start[:-1]
        )
        indices = indices[~(is_group_start[:-1] & is_group_start[1:])]
        tied_suffixes = suffix_array[indices]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + depth]
        sort_order = np.argsort(keys)
        suffix_array[indices], keys, depth = (
            tied_suffixes[sort_order],
            keys[sort_order],
            2 * depth,
        )
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each sorted suffix and its predecessor.

    Only adjacent suffixes that are preceded by different symbols are compared. Every other match is a suffix
    of the match one position earlier (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)
    first_symbols = symbols[suffix_array]
    preceding_symbols = symbols[suffix_array - 1]
    indices = np.flatnonzero(
        (first_symbols[1:] == first_symbols[:-1])
        & (preceding_symbols[1:] != preceding_symbols[:-1])
    )
    current = suffix_array[indices + 1]
    previous = suffix_array[indices]
    match_ends, match_length = np.arange(size), 1
    while len(current):
        offsets = match_length + np.arange(min(match_length, size // len(current)))
        is_mismatch = symbols.take(
            current[:, None] + offsets, mode="clip"
        ) != symbols.take(previous[:, None] + offsets, mode="clip")
        has_ended = is_mismatch.any(axis=1)
        match_ends[current[has_ended]] += match_length + is_mismatch[has_ended].argmax(
            axis=1
        )
        current = current[~has_ended]
        previous = previous[~has_ended]
        match_length = match_length + len(offsets)
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends, both ascending, of repeated spans that are not contained in a longer repeat.

    The suffixes that begin with a repeat form an interval of the LCP array. The innermost interval around
    a suffix gives the longest repeat that starts there, and its length is the larger of the suffix's two
    LCP entries. That repeat is maximal unless the repeat starting one position earlier has the same end.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    lengths = np.empty_like(suffix_array)
    lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero((lengths >= min_length) & (lengths >= np.roll(lengths, 1)))
    return starts, starts + lengths[starts]


def non_overlapping_starts(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return adjusted starts so that the spans from ``find_maximal_repeats`` cover their union without overlap."""
    return np.maximum(starts, np.concatenate([[0], ends])[:-1])
