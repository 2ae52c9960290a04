"""Exact inner-product search in one task, based on LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are bucketed by norm, and buckets are scanned in descending order. A query's current score
threshold implies a minimum cosine similarity for each bucket. If it exceeds 1, the bucket is
pruned. Otherwise it bounds a normalised vector's values at the query's *focus* coordinates, those
with the largest magnitude. Each bound maps to a range in one of the bucket's sorted coordinate
lists, and only vectors within all of these ranges are scored exactly.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

FOCUS_COORDINATES = 3
LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1

# A bucket ends when norms fall below this fraction of its largest, subject to the row limits.
_LENGTH_SHARE = 0.9
_MIN_BUCKET_ROWS, _MAX_BUCKET_ROWS = 32, 2048

# Gathering a pair's vectors costs about as much as this many entries of a matrix product.
_ENTRIES_PER_GATHER = 32

# Widen ranges by far more than the floating-point error to avoid false negatives.
_EPSILON = 1e-6
_NO_MATCH_SCORE = LOWEST - 1


class Vectors(NamedTuple):
    """Integer vectors, one per row of ``values``. Vectors with equal ``tags`` never match."""

    ids: np.ndarray
    tags: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Vectors:
        """Return the vectors at the given indices."""
        return Vectors(*(column[indices] for column in self))

    def lengths(self) -> np.ndarray:
        """Return the L2 norm of each vector."""
        return np.linalg.norm(self.values, axis=1)

    def directions(self) -> np.ndarray:
        """Return the vectors normalised to unit length. Zero vectors are unchanged."""
        return self.values / np.maximum(self.lengths(), 1)[:, None]


class Bucket:
    """A group of vectors with similar norms."""

    def __init__(self, vectors: Vectors):
        self.rows = vectors
        self.shortest, self.longest = np.sort(vectors.lengths())[[0, -1]]

    @cached_property
    def lists(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted unit-vector values for each coordinate, and each row's rank among them."""
        columns = self.rows.directions().T.copy()
        order = np.argsort(columns, axis=1)
        return np.take_along_axis(columns, order, 1), np.argsort(order, axis=1).astype(
            np.int16
        )

    def least_cosines(
        self, query_norms: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the minimum cosine similarity needed to reach each query's score threshold."""
        norm_products = query_norms * np.where(
            thresholds > 0, self.longest, self.shortest
        )
        fallback = np.where(thresholds > 0, np.inf, -np.inf)
        return (
            np.divide(thresholds, norm_products, out=fallback, where=norm_products > 0)
            - _EPSILON
        )

    def candidates(
        self,
        focus_coords: np.ndarray,
        focus_values: np.ndarray,
        min_cosines: np.ndarray,
    ) -> np.ndarray:
        """Return a query-by-row mask of rows in the feasible range of every focus coordinate."""
        sorted_values, ranks = self.lists
        value_bounds = np.stack(feasible_range(focus_values, min_cosines[:, None]))
        rank_bounds = np.empty(value_bounds.shape, np.int16)
        for coordinate in np.unique(focus_coords):
            mask = focus_coords == coordinate
            rank_bounds[:, mask] = sorted_values[coordinate].searchsorted(
                value_bounds[:, mask]
            )
        focus_ranks = ranks[focus_coords]
        return (
            (focus_ranks >= rank_bounds[0, ..., None])
            & (focus_ranks < rank_bounds[1, ..., None])
        ).all(axis=1)

    def verify(self, queries: Vectors, candidates: np.ndarray) -> np.ndarray:
        """Compute exact scores for candidate pairs. Other pairs get a sentinel below ``LOWEST``."""
        score_bound = queries.lengths().max() * self.longest
        if score_bound >= 2**62:
            raise ValueError(
                "inner products would overflow a BIGINT; quantise on a smaller scale"
            )
        # float64 multiplication is much faster, and is exact for integers up to 2 ** 53.
        dtype = np.float64 if score_bound < 2**52 else np.int64
        left = queries.values.astype(dtype)
        right = self.rows.values.astype(dtype)
        if np.count_nonzero(candidates) * _ENTRIES_PER_GATHER > candidates.size:
            return np.where(
                candidates, (left @ right.T).astype(np.int64), _NO_MATCH_SCORE
            )
        scores = np.full(candidates.shape, _NO_MATCH_SCORE)
        for query_idx in np.flatnonzero(candidates.any(axis=1)):
            scores[query_idx, candidates[query_idx]] = (
                right[candidates[query_idx]] @ left[query_idx]
            )
        return scores


def feasible_range(
    focus_values: np.ndarray, min_cosine: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coordinate bounds a unit vector must meet to reach ``min_cosine`` with a query."""
    query_angle = np.arccos(focus_values.clip(-1, 1))
    max_angle = np.arccos(min_cosine.clip(-1, 1))
    low = np.cos(np.minimum(query_angle + max_angle, np.pi))
    high = np.cos(np.maximum(query_angle - max_angle, 0))
    return low - _EPSILON, high + _EPSILON


def build_length_buckets(vectors: Vectors) -> list[Bucket]:
    """Partition vectors into buckets in descending order of norm."""
    norms = vectors.lengths()
    order = np.lexsort((vectors.ids, -norms))
    negated_norms = -norms[order]
    buckets = []
    start = 0
    while start < len(order):
        n_similar = (
            negated_norms.searchsorted(negated_norms[start] * _LENGTH_SHARE, "right")
            - start
        )
        size = int(np.clip(n_similar, _MIN_BUCKET_ROWS, _MAX_BUCKET_ROWS))
        buckets.append(Bucket(vectors.take(order[start : start + size])))
        start += size
    return buckets


def top_k_in_windows(
    buckets: list[Bucket], queries: Vectors, low: np.ndarray, high: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Find the top ``k`` rows in each score window of each query, breaking ties by smaller id.

    ``low`` and ``high`` are inclusive bounds with one row per query and one column per window.
    Returns arrays of query ids, window indices, row ids and scores.
    """
    norms = queries.lengths()
    directions = queries.directions()
    focus_coords = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES]
    focus_values = np.take_along_axis(directions, focus_coords, 1)
    top_scores = np.full((*low.shape, k), _NO_MATCH_SCORE)
    top_ids = np.zeros((*low.shape, k), np.int64)
    for bucket in buckets:
        thresholds = np.where(
            low <= high, np.maximum(low, top_scores[..., -1]), HIGHEST
        )
        min_cosines = bucket.least_cosines(norms, thresholds.min(axis=1))
        if not len(active := np.flatnonzero(min_cosines <= 1)):
            break
        candidates = bucket.candidates(
            focus_coords[active], focus_values[active], min_cosines[active]
        )
        candidates &= queries.tags[active, None] != bucket.rows.tags
        scores = bucket.verify(queries.take(active), candidates)
        for window in range(low.shape[1]):
            query_idx, row_idx = _top_k_candidates(
                scores, thresholds[active, window], high[active, window], k
            )
            matches = (
                active[query_idx],
                bucket.rows.ids[row_idx],
                scores[query_idx, row_idx],
            )
            _merge_top_k(top_scores[:, window], top_ids[:, window], *matches)
    has_match = top_scores != _NO_MATCH_SCORE
    query_idx, window, _ = np.nonzero(has_match)
    return queries.ids[query_idx], window, top_ids[has_match], top_scores[has_match]


def _top_k_candidates(
    scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> tuple:
    """Return the indices of each query's top ``k`` scores within its bounds, including ties."""
    mask = (scores >= low[:, None]) & (scores <= high[:, None])
    if len(queries_over_k := np.flatnonzero(np.count_nonzero(mask, axis=1) > k)):
        masked_scores = np.where(
            mask[queries_over_k], scores[queries_over_k], _NO_MATCH_SCORE
        )
        mask[queries_over_k] = (
            masked_scores >= np.partition(masked_scores, -k, axis=1)[:, [-k]]
        )
    return np.nonzero(mask)


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_idx: np.ndarray,
    new_ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    updated_queries = np.unique(query_idx)
    k = top_scores.shape[1]
    query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx])
    new_ids = np.concatenate([top_ids[updated_queries].ravel(), new_ids])
    scores = np.concatenate([top_scores[updated_queries].ravel(), scores])
    order = np.lexsort((new_ids, ~scores, query_idx))
    top_idx = order[
        query_idx[order].searchsorted(updated_queries)[:, None] + np.arange(k)
    ]
    top_scores[updated_queries], top_ids[updated_queries] = (
        scores[top_idx],
        new_ids[top_idx],
    )
