"""Suffix and longest common prefix (LCP) arrays by prefix doubling (Larsson and Sadakane, 2007)."""

import numpy as np

from farelane.llm.arrays import run_starts


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its predecessor.

    The last symbol must be a unique sentinel. Each pass sorts only the suffixes that are still
    tied, so input with little repetition takes only a few passes. The worst case is O(n log^2 n).
    """
    n = len(symbols)
    suffixes = np.arange(n)
    rank = np.empty(n, np.int64)
    tied, keys, prefix_len = np.arange(n), symbols, 1
    # Entry k ranks the suffixes by their first 2^k symbols.
    ranks_by_level = []
    while True:
        sort_order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied][sort_order]
        is_group_start = run_starts(keys[sort_order])
        rank[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(tied):
            return suffixes, _compute_lcp_array(suffixes, ranks_by_level)
        ranks_by_level.append(rank.astype(np.int32))
        keys = rank[suffixes[tied]] * n + rank[suffixes[tied] + prefix_len]
        prefix_len *= 2


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat not contained in a longer one, ordered by start.

    A suffix shares its longest prefix with an adjacent entry in the suffix array. The larger of
    those two LCP values is the depth of the innermost enclosing LCP interval, which is the length
    of the longest repeat starting there. That repeat is maximal unless the previous one covers it.
    """
    suffixes, lcp = suffix_array(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.append(0, repeat_lengths[:-1]))
    )
    return starts, repeat_lengths[starts]


def _compute_lcp_array(
    suffixes: np.ndarray, ranks_by_level: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP of adjacent suffixes by binary lifting. Equal ranks imply equal prefixes."""
    lcp = np.zeros(len(suffixes), np.int64)
    if ranks_by_level:
        match_indices = np.flatnonzero(~run_starts(ranks_by_level[0][suffixes]))
        curr_pos = suffixes[match_indices]
        prev_pos = suffixes[match_indices - 1]
        for level, rank in reversed(list(enumerate(ranks_by_level))):
            step = (rank[curr_pos] == rank[prev_pos]) * 2**level
            curr_pos = curr_pos + step
            prev_pos = prev_pos + step
        lcp[match_indices] = curr_pos - suffixes[match_indices]
    return lcp
