"""Candidate filters for a Jaccard join (Xiao et al., 2008), applied to one block of sets per task.

A set is represented by its size and its tokens in ascending order. Tokens unique to one set may be
omitted, provided that they sort first.
"""

from fractions import Fraction

import numpy as np

from farelane.llm.arrays import lengths_to_offsets, spans

_SUFFIX_PARTS = 8


def prefix_length(size, num_stored_tokens, threshold: Fraction):
    """Return how many stored tokens a prefix needs in order to overlap every similar set's prefix."""
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    return num_stored_tokens - min_overlap + 1


class PrefixIndex:
    """An inverted index over the prefixes of a block of sets, which are numbered from 0."""

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        self._threshold = threshold
        self._sizes = sizes
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        self._owners = np.repeat(np.arange(len(sizes)), self._lengths)
        self._vocabulary, self._ranks = np.unique(tokens, return_inverse=True)
        self._marked = np.zeros(len(self._vocabulary), bool)
        # These (set, rank) keys are sorted across the block, so one search locates a token in many sets.
        self._places = self._owners * (len(self._vocabulary) + 1) + self._ranks
        prefix_positions = spans(
            offsets[:-1], prefix_length(sizes, self._lengths, threshold)
        )
        self._postings = prefix_positions[np.argsort(tokens[prefix_positions])]
        self._posted_tokens = tokens[self._postings]

    def candidates(
        self, tokens: np.ndarray, size: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the ``eligible`` sets that pass the prefix, length, positional and suffix filters."""
        numerator, denominator = self._threshold.as_integer_ratio()
        length_mask = (
            np.minimum(size, self._sizes) * denominator
            >= np.maximum(size, self._sizes) * numerator
        )

        prefix = tokens[: prefix_length(size, len(tokens), self._threshold)]
        starts = np.searchsorted(self._posted_tokens, prefix)
        hit_counts = np.searchsorted(self._posted_tokens, prefix, "right") - starts
        probe_pos = np.repeat(np.arange(len(prefix)), hit_counts)
        index_pos = self._postings[spans(starts, hit_counts)]
        hit_mask = (eligible & length_mask)[self._owners[index_pos]]
        if not hit_mask.any():
            return np.empty(0, np.int64)
        # Reverse the hits, so each set's first hit is the last token common to both prefixes.
        probe_pos = probe_pos[hit_mask][::-1]
        index_pos = index_pos[hit_mask][::-1]
        set_ids, last_hit, prefix_overlap = np.unique(
            self._owners[index_pos], return_index=True, return_counts=True
        )
        probe_pos = probe_pos[last_hit] + 1
        index_pos = index_pos[last_hit] + 1

        min_suffix_overlap = self._needed_overlap(size, set_ids) - prefix_overlap
        feasible = (
            np.minimum(len(tokens) - probe_pos, self._offsets[set_ids + 1] - index_pos)
            >= min_suffix_overlap
        )
        set_ids = set_ids[feasible]
        probe_pos = probe_pos[feasible]
        index_pos = index_pos[feasible]
        min_suffix_overlap = min_suffix_overlap[feasible]
        return set_ids[
            self._suffix_bound(tokens, set_ids, probe_pos, index_pos)
            >= min_suffix_overlap
        ]

    def verify(
        self, tokens: np.ndarray, size: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates whose exact overlap meets the threshold."""
        ranks = np.searchsorted(self._vocabulary, tokens).clip(
            max=len(self._vocabulary) - 1
        )
        ranks = ranks[self._vocabulary[ranks] == tokens]
        lengths = self._lengths[candidates]
        self._marked[ranks] = True
        is_shared = self._marked[self._ranks[spans(self._offsets[candidates], lengths)]]
        self._marked[ranks] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        return candidates[overlap >= self._needed_overlap(size, candidates)]

    def _needed_overlap(self, size: int, set_ids: np.ndarray) -> np.ndarray:
        numerator, denominator = self._threshold.as_integer_ratio()
        return -(
            -(size + self._sizes[set_ids]) * numerator // (numerator + denominator)
        )

    def _suffix_bound(
        self,
        tokens: np.ndarray,
        set_ids: np.ndarray,
        probe_pos: np.ndarray,
        index_pos: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on suffix overlap.

        Split both suffixes at the same tokens and sum the shorter length of each pair of segments.
        """
        splits = np.arange(_SUFFIX_PARTS + 1) * len(tokens) // _SUFFIX_PARTS
        ranks = np.searchsorted(
            self._vocabulary, np.append(tokens[splits[:-1]], tokens[-1] + 1)
        )
        search_keys = set_ids[:, None] * (len(self._vocabulary) + 1) + ranks
        index_splits = np.maximum(
            np.searchsorted(self._places, search_keys), index_pos[:, None]
        )
        probe_splits = np.maximum(splits, probe_pos[:, None])
        return np.minimum(np.diff(probe_splits), np.diff(index_splits)).sum(axis=1)
