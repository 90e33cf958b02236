"""Exact nearest neighbours of sparse vectors with a block-max inverted index (Ding and Suel, 2011).

The indexed vectors are partitioned into blocks, and each posting list stores its maximum weight per
block. This gives an upper bound on the score of any vector in a block. A query scans blocks in
descending order of that bound and stops when the next block cannot beat its k-th result. The search
is vectorized over batches of queries of bounded size.
"""

from typing import NamedTuple

import numpy as np

from skytally.llm.ragged import RaggedArray, lengths_to_offsets, ranges

NO_NEIGHBOUR = -1

# Query batches are sized so one step reads up to about this many postings, roughly 40 bytes each.
_MAX_POSTINGS = 2 << 20
# Per-query overhead: its work arrays are about as large as the postings of this many terms.
_TERMS_PER_QUERY = 2


class SparseVectors(NamedTuple):
    """Sparse vectors, each stored as ascending term ids with one positive weight per term."""

    terms: RaggedArray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index of the given vectors over the term ids `0 .. n_terms - 1`."""

    def __init__(
        self, vectors: SparseVectors, n_terms: int, block_size: int = 128
    ) -> None:
        terms, weights = vectors
        vector_ids = terms.owners()
        # Group vectors into blocks by their highest-weight term to keep the other bounds low.
        non_empty = np.flatnonzero(terms.lengths)
        max_entries = np.lexsort((weights, vector_ids))[
            terms.offsets[non_empty + 1] - 1
        ]
        self._members = non_empty[
            np.lexsort((-weights[max_entries], terms.values[max_entries]))
        ]
        vector_slots = np.zeros(len(terms.lengths), np.int64)
        vector_slots[self._members] = np.arange(len(non_empty))

        n_blocks = -(-len(non_empty) // block_size)
        block_ids, block_offsets = np.divmod(vector_slots[vector_ids], block_size)
        list_ids = block_ids * n_terms + terms.values
        sort_order = np.argsort(list_ids, kind="stable")
        self._places = block_offsets[sort_order]
        self._weights = weights[sort_order]
        self._list_starts = lengths_to_offsets(
            np.bincount(list_ids, minlength=n_blocks * n_terms)
        )
        self._block_max = np.zeros((n_blocks, n_terms))
        np.maximum.at(self._block_max.ravel(), list_ids, weights)
        self._block_size = block_size

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dot products of each query's top-k vectors, highest score first.

        Only vectors that share a term with the query match; results are padded with `NO_NEIGHBOUR`
        and 0. Ties are broken by scan order, which depends only on the query and the index.
        """
        terms, weights = queries
        costs = (terms.lengths.astype(np.int64) + _TERMS_PER_QUERY) * self._block_size
        split_points = (
            np.flatnonzero(np.diff((np.cumsum(costs) - costs) // _MAX_POSTINGS)) + 1
        )
        results = []
        for start, stop in zip([0, *split_points], [*split_points, len(costs)]):
            offsets = terms.offsets[start : stop + 1]
            span = slice(offsets[0], offsets[-1])
            batch = SparseVectors(
                RaggedArray(terms.values[span], offsets - offsets[0]), weights[span]
            )
            results.append(self._search(batch, k))
        neighbours, scores = zip(*results)
        return np.vstack(neighbours), np.vstack(scores)

    def _search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        n_queries = len(queries.terms.lengths)
        query_ids = queries.terms.owners()
        upper_bounds = np.zeros((len(self._block_max), n_queries))
        for block_bounds, max_weights in zip(upper_bounds, self._block_max):
            term_bounds = max_weights[queries.terms.values] * queries.weights
            block_bounds[:] = np.bincount(query_ids, term_bounds, n_queries)

        slots = np.zeros((n_queries, k), np.int64)
        scores = np.zeros((n_queries, k))
        active = np.arange(n_queries)
        for blocks in np.argsort(-upper_bounds, axis=0, kind="stable"):
            active = active[upper_bounds[blocks[active], active] > scores[active, -1]]
            if not len(active):
                break
            block_slots = blocks[active, None] * self._block_size + np.arange(
                self._block_size
            )
            merged_slots = np.hstack([slots[active], block_slots])
            merged_scores = np.hstack(
                [scores[active], self._score(queries, active, blocks[active])]
            )
            top_k = np.argsort(-merged_scores, axis=1, kind="stable")[:, :k]
            slots[active] = np.take_along_axis(merged_slots, top_k, 1)
            scores[active] = np.take_along_axis(merged_scores, top_k, 1)

        neighbours = np.full(slots.shape, NO_NEIGHBOUR)
        neighbours[scores > 0] = self._members[slots[scores > 0]]
        return neighbours, scores

    def _score(
        self, queries: SparseVectors, active: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product of each active query with every vector in its current block."""
        lengths = queries.terms.lengths[active]
        entries = ranges(queries.terms.offsets[active], lengths)
        rows = np.repeat(np.arange(len(active)), lengths)
        list_ids = (
            blocks[rows] * self._block_max.shape[1] + queries.terms.values[entries]
        )
        list_sizes = self._list_starts[list_ids + 1] - self._list_starts[list_ids]
        postings = ranges(self._list_starts[list_ids], list_sizes)
        bins = np.repeat(rows * self._block_size, list_sizes) + self._places[postings]
        products = (
            np.repeat(queries.weights[entries], list_sizes) * self._weights[postings]
        )
        return np.bincount(bins, products, len(active) * self._block_size).reshape(
            len(active), -1
        )
