"""MaxScore top-k search over one shard (Turtle and Flood, 1995), for signed integer weights."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemline.llm.kernels.tokens import run_starts

# Segments grow by this factor, so that the large ones are searched with a threshold from the small ones.
_SEGMENT_GROWTH_FACTOR = 8
_FIRST_SEGMENT_SIZE = 256
# Terms are non-essential while their upper bounds sum to at most the threshold divided by this value. Any divisor
# >= 1 gives exact results; a larger one traverses a few more posting lists but leaves far fewer vectors to probe.
_THRESHOLD_DIVISOR = 2
_NO_THRESHOLD = np.iinfo(np.int64).min


class Segment:
    """An inverted index over consecutive vectors. Posting lists covering at least 25% also get a dense array."""

    def __init__(self, vectors: pa.Table):
        self.size = len(vectors)
        terms, weights = (
            pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
        )
        order = np.argsort(terms, kind="stable")
        self._rows = np.repeat(
            np.arange(self.size), pc.list_value_length(vectors["terms"])
        )[order]
        self._weights = weights[order]
        starts = np.flatnonzero(run_starts(terms[order]))
        self._terms = terms[order][starts]
        self._starts = np.append(starts, len(terms))
        self._highest = np.maximum.reduceat(self._weights, starts).clip(min=0)
        self._lowest = np.minimum.reduceat(self._weights, starts).clip(max=0)
        self._arrays = {}
        for term_idx in np.flatnonzero(4 * np.diff(self._starts) >= self.size).tolist():
            rows, values = self._postings(term_idx)
            self._arrays[term_idx] = np.zeros(self.size, np.int64)
            self._arrays[term_idx][rows] = values

    def above(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows whose inner product with the query exceeds ``threshold``, along with their scores."""
        _, term_indices, query_indices = np.intersect1d(
            self._terms, terms, assume_unique=True, return_indices=True
        )
        weights = weights[query_indices]
        upper_bounds = np.maximum(
            weights * self._highest[term_indices], weights * self._lowest[term_indices]
        )
        order = np.argsort(upper_bounds)
        query_terms = list(zip(term_indices[order].tolist(), weights[order].tolist()))
        cumulative_bounds = np.cumsum(upper_bounds[order])
        n_non_essential = np.searchsorted(
            cumulative_bounds, threshold // _THRESHOLD_DIVISOR, "right"
        )

        scores = np.zeros(self.size, np.int64)
        for term_idx, weight in query_terms[n_non_essential:]:
            self._traverse(term_idx, weight, scores)
        rows = np.arange(self.size)
        for i in reversed(range(n_non_essential)):
            competitive = np.flatnonzero(scores > threshold - cumulative_bounds[i])
            rows = rows[competitive]
            scores = scores[competitive]
            if not len(rows):
                break
            term_idx, weight = query_terms[i]
            scores += weight * self._probe(term_idx, rows)
        above_threshold = scores > threshold
        return rows[above_threshold], scores[above_threshold]

    def _postings(self, term_idx: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._starts[term_idx], self._starts[term_idx + 1])
        return self._rows[span], self._weights[span]

    def _traverse(self, term_idx: int, weight: int, scores: np.ndarray) -> None:
        if term_idx in self._arrays:
            scores += weight * self._arrays[term_idx]
        else:
            rows, values = self._postings(term_idx)
            scores[rows] += weight * values

    def _probe(self, term_idx: int, candidate_rows: np.ndarray) -> np.ndarray:
        if term_idx in self._arrays:
            return self._arrays[term_idx][candidate_rows]
        rows, values = self._postings(term_idx)
        positions = np.searchsorted(rows, candidate_rows).clip(max=len(rows) - 1)
        return np.where(rows[positions] == candidate_rows, values[positions], 0)


def search_shard(
    queries: pa.Table, vectors: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` vectors for each query. Both tables have ``id``, ``version``, ``terms`` and ``weights``."""
    queries, vectors = _deduplicate_by_id(queries), _deduplicate_by_id(vectors)
    boundaries = [0, _FIRST_SEGMENT_SIZE]
    while boundaries[-1] < len(vectors):
        boundaries.append(boundaries[-1] * _SEGMENT_GROWTH_FACTOR)
    segments = [
        (start, Segment(vectors[start:stop])) for start, stop in pairwise(boundaries)
    ]
    self_rows = pc.index_in(queries["id"], vectors["id"]).fill_null(-1).to_pylist()

    results = [np.empty((3, 0), np.int64)]
    for query_idx, (terms, weights) in enumerate(
        zip(queries["terms"], queries["weights"])
    ):
        terms = terms.values.to_numpy()
        weights = weights.values.to_numpy()
        top_k = np.empty((2, 0), np.int64)
        for start, segment in segments:
            # Rows are sorted by id and ties go to the smaller id, so a later row needs a strictly higher score.
            rows, scores = segment.above(
                terms, weights, top_k[1, -1] if top_k.shape[1] == k else _NO_THRESHOLD
            )
            top_k = np.hstack([top_k, [rows + start, scores]])
            if exclude_self:
                top_k = top_k[:, top_k[0] != self_rows[query_idx]]
            top_k = top_k[:, np.argsort(-top_k[1], kind="stable")[:k]]
        results.append(np.vstack([np.full(top_k.shape[1], query_idx), top_k]))
    query_rows, rows, scores = np.hstack(results)
    return pa.table(
        {
            "query_id": queries["id"].take(query_rows),
            "vec_id": vectors["id"].take(rows),
            "score": scores,
        }
    )


def _deduplicate_by_id(vectors: pa.Table) -> pa.Table:
    vectors = vectors.sort_by([("id", "ascending"), ("version", "ascending")])
    return vectors.filter(run_starts(vectors["id"].to_numpy()))
