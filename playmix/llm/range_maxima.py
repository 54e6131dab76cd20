"""Top-k retrieval within one segment, using range-maximum queries on its posting lists.

The weighted sum of each query term's maximum impact within an interval of documents is an upper bound on the score of
every document in that interval. The search expands the intervals with the highest bounds first: it scores the document
with the largest weighted impact, then splits the interval around it. An interval whose bound cannot beat the k-th
result is pruned without scoring its documents.
"""

import math
from typing import NamedTuple

import numpy as np

from playmix.llm.tasks import expand_ranges

# An impact takes 20 bits of a sparse table entry, which leaves 12 for the document index.
DOC_BITS = 12
SEGMENT_DOCS = 1 << DOC_BITS
MAX_DOC_INDEX = SEGMENT_DOCS - 1
WORDS_PER_LIST = SEGMENT_DOCS // 64 + 1
# The number of intervals expanded per query grows by this factor each step, up to about RANGES_PER_BATCH range lookups.
WIDENING_FACTOR = 1.25
RANGES_PER_BATCH = 1 << 16


class ImpactLists:
    """Concatenated posting lists with a sparse table for range maxima. Each list is in ascending document order."""

    def __init__(self, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        # A bitmap per list, with cumulative popcounts, gives any document's posting offset without a search.
        self.bits = np.zeros(len(sizes) * WORDS_PER_LIST, np.uint64)
        word_indices = np.repeat(np.arange(len(sizes)) * WORDS_PER_LIST, sizes) + (
            docs >> 6
        )
        np.add.at(self.bits, word_indices, (1 << (docs & 63)).view(np.uint64))
        popcounts = np.bitwise_count(self.bits)
        self.before = np.cumsum(popcounts, dtype=np.int64) - popcounts

        # Row r holds the maximum of the 2 ** (r - 1) postings at each offset. Row 0 is all zeros, for empty ranges.
        self.table = np.zeros(
            (int(sizes.max()).bit_length() + 1, len(docs) + 1), np.uint32
        )
        self.table[1, :-1] = impacts << DOC_BITS | MAX_DOC_INDEX - docs
        for row in range(2, len(self.table)):
            half = 1 << row - 2
            np.maximum(
                self.table[row - 1, :-half],
                self.table[row - 1, half:],
                out=self.table[row, :-half],
            )
        self.row_for = np.frexp(np.arange(SEGMENT_DOCS + 1))[1].astype(np.int64)

    def peaks(
        self, list_indices: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's maximum impact over documents ``[start, stop)`` and the first document with that impact."""
        start_offset = self._place(list_indices, start)
        stop_offset = self._place(list_indices, stop)
        row = self.row_for[stop_offset - start_offset]
        base = row * self.table.shape[1]
        entry = np.maximum(
            self.table.take(base + start_offset),
            self.table.take(base + stop_offset - (1 << row >> 1)),
        )
        return entry >> DOC_BITS, MAX_DOC_INDEX - (entry & MAX_DOC_INDEX)

    def _place(self, list_indices: np.ndarray, docs: np.ndarray) -> np.ndarray:
        word_indices = list_indices * WORDS_PER_LIST + (docs >> 6)
        return self.before[word_indices] + np.bitwise_count(
            self.bits[word_indices] & ((1 << (docs & 63)) - 1).view(np.uint64)
        )


class QueryBatch(NamedTuple):
    """Concatenated query terms, as posting list indices and weights. ``floors`` holds each query's minimum score."""

    sizes: np.ndarray
    lists: np.ndarray
    weights: np.ndarray
    floors: np.ndarray


def find_top_k_documents(
    impact_lists: ImpactLists, queries: QueryBatch, n_docs: int, k: int
) -> np.ndarray:
    """Return each query's top ``k`` hits as three rows: query, document and score. Ties go to the earlier document."""
    term_offsets = np.cumsum(queries.sizes) - queries.sizes
    n_queries = len(queries.sizes)
    top_scores, top_docs = np.repeat(queries.floors[:, None], k, axis=1), np.full(
        (n_queries, k), n_docs
    )

    def compute_bounds(
        query: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return the non-empty intervals with two extra rows: the score upper bound and the pivot document to split at."""
        query, start, stop = np.stack([query, start, stop])[
            :, (start < stop) & (queries.sizes[query] > 0)
        ]
        sizes = queries.sizes[query]
        (interval, term), offsets = (
            expand_ranges(term_offsets[query], sizes),
            np.cumsum(sizes) - sizes,
        )
        impacts, docs = impact_lists.peaks(
            queries.lists[term], start[interval], stop[interval]
        )
        weighted = impacts * queries.weights[term]
        maxima = np.maximum.reduceat(
            weighted << DOC_BITS | MAX_DOC_INDEX - docs, offsets
        )
        return np.stack(
            [
                query,
                start,
                stop,
                np.add.reduceat(weighted, offsets),
                MAX_DOC_INDEX - (maxima & MAX_DOC_INDEX),
            ]
        )

    def prune_intervals(intervals: np.ndarray) -> np.ndarray:
        query, start, _, bound, _ = intervals
        return intervals[
            :, bound + (start < top_docs[query, -1]) > top_scores[query, -1]
        ]

    frontier = compute_bounds(
        np.arange(n_queries), np.zeros(n_queries, int), np.full(n_queries, n_docs)
    )
    width = 1
    max_width = math.ceil(RANGES_PER_BATCH / len(queries.lists))
    while (frontier := prune_intervals(frontier)).size:
        frontier = frontier[:, np.lexsort((-frontier[3], frontier[0]))]
        expand_mask = _rank_in_group(frontier[0]) < width
        query, start, stop, _, pivot = frontier[:, expand_mask]

        scored_queries, docs, _, scores, _ = prune_intervals(
            compute_bounds(query, pivot, pivot + 1)
        )
        current_top_k = [
            np.repeat(np.arange(n_queries), k),
            top_scores.ravel(),
            top_docs.ravel(),
        ]
        results = np.hstack([current_top_k, [scored_queries, scores, docs]])
        results = results[:, np.lexsort((results[2], -results[1], results[0]))]
        _, top_scores, top_docs = results[:, _rank_in_group(results[0]) < k].reshape(
            3, n_queries, k
        )

        subintervals = compute_bounds(
            np.tile(query, 2),
            np.concatenate([start, pivot + 1]),
            np.concatenate([pivot, stop]),
        )
        frontier = np.hstack([frontier[:, ~expand_mask], subintervals])
        width = min(math.ceil(width * WIDENING_FACTOR), max_width)
    query, rank = np.nonzero(top_docs < n_docs)
    return np.stack([query, top_docs[query, rank], top_scores[query, rank]])


def _rank_in_group(groups: np.ndarray) -> np.ndarray:
    sizes = np.bincount(groups)
    return np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[groups]
