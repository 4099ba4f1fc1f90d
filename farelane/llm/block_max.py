"""Exact nearest-neighbour search on sparse vectors with a block-max index (Ding and Suel, 2011)."""

import numpy as np

from farelane.llm.arrays import run_starts, spans

# Scores are rounded to this many decimals so that floating-point error does not break ties.
_DECIMALS = 12


class BlockMaxIndex:
    """An inverted index over sparse vectors with positive weights and zero-based ids.

    Each term's posting list is split into runs, one per block of vector ids, and each run stores
    its maximum weight. These give an upper bound on the dot product of a query with any vector in
    a block, so most blocks can be skipped.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = 64,
    ):
        order = np.lexsort((vector_ids, terms))
        self._vectors = vector_ids[order]
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._vectors // block_size
        self._run_start = np.flatnonzero(run_starts(terms) | run_starts(blocks))
        self._run_length = np.diff(self._run_start, append=len(terms))
        self._run_term, self._run_block = (
            terms[self._run_start],
            blocks[self._run_start],
        )
        self._run_max = np.maximum.reduceat(self._weights, self._run_start)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to ``k`` vectors with the largest positive dot products.

        Results are sorted by descending score, with ties broken by ascending id.
        """
        first_runs = np.searchsorted(self._run_term, terms)
        run_counts = np.searchsorted(self._run_term, terms, "right") - first_runs
        runs = spans(first_runs, run_counts)
        run_weights = np.repeat(weights, run_counts)
        blocks = self._run_block[runs]
        bounds = np.bincount(blocks, run_weights * self._run_max[runs]).round(_DECIMALS)
        pending_blocks = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            in_batch = np.zeros(len(bounds), bool)
            in_batch[pending_blocks[:batch_size]] = True
            ids, scores = self._score(
                runs[in_batch[blocks]], run_weights[in_batch[blocks]]
            )
            top_ids = np.append(top_ids, ids)
            top_scores = np.append(top_scores, scores)
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    bounds[pending_blocks] >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _score(
        self, runs: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = spans(self._run_start[runs], self._run_length[runs])
        term_scores = (
            np.repeat(weights, self._run_length[runs]) * self._weights[postings]
        )
        scores = np.bincount(self._vectors[postings], term_scores)
        vector_ids = np.flatnonzero(scores)
        return vector_ids, scores[vector_ids].round(_DECIMALS)
