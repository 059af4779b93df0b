"""Exact inner-product search in one shard, score-at-a-time over impact-ordered postings (Anh and Moffat, 2006)."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_IMPACT_BITS = 4
# A query terminates early once its score bounds leave at most this many candidates per requested result.
_RESCORED_PER_RESULT = 16


class Segment(NamedTuple):
    """A posting list segment: the rows with the same quantised impact in one dimension."""

    impact: float
    dimension: int
    rows: np.ndarray


class ImpactIndex:
    """An inverted index of integer vectors, with posting segments sorted by descending impact magnitude.

    An impact is a vector component quantised to four significant bits. Segments are summed into one accumulator per
    row and query. A row's residual (unread postings plus quantisation error) can change its score by at most the
    residual norm times the query norm (Cauchy-Schwarz), giving lower and upper bounds on every score.
    """

    def __init__(self, vec_ids: np.ndarray, vectors: np.ndarray) -> None:
        self._vec_ids, self._vectors = vec_ids, vectors
        dimensions, rows = np.nonzero(vectors.T)
        mantissas, exponents = np.frexp(vectors[rows, dimensions])
        impacts = np.ldexp(
            np.rint(mantissas * 2**_IMPACT_BITS), exponents - _IMPACT_BITS
        )
        order = np.lexsort((impacts, -np.abs(impacts)))
        impacts = impacts[order]
        dimensions = dimensions[order]
        rows = rows[order]
        starts = np.flatnonzero(
            (np.diff(impacts, prepend=0) != 0) | (np.diff(dimensions, prepend=0) != 0)
        )
        self.segments = list(
            map(
                Segment,
                impacts[starts].tolist(),
                dimensions[starts],
                np.split(rows, starts[1:]),
            )
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the query id, vector id and exact score of each query's top ``k`` rows, excluding self-matches."""
        for query_idx, rows, _ in self.possible_members(query_ids, queries, k):
            vectors = self._vectors[rows]
            if (np.abs(vectors @ queries[query_idx].astype(float)) >= 2**63).any():
                raise OverflowError(
                    f"a score of query {query_ids[query_idx]} doesn't fit 64 bits"
                )
            scores = vectors @ queries[query_idx]
            vec_ids = self._vec_ids[rows]
            for result_idx in np.lexsort((vec_ids, -scores))[:k]:
                yield query_ids[query_idx], vec_ids[result_idx], scores[result_idx]

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield each query's index, its top-k candidate rows, and the number of segments read to prune the rest."""
        is_self_match = self._vec_ids[:, None] == query_ids
        accumulators = np.where(is_self_match, np.float32(-np.inf), np.float32(0))
        weights = queries.T.astype(np.float32, order="C")
        active_queries = np.arange(len(queries))
        residuals = self._vectors.astype(float)
        float_error = np.linalg.norm(residuals, axis=1) * (len(weights) + 8) * 2.0**-22
        query_norms = np.linalg.norm(queries.astype(float), axis=1).astype(np.float32)

        # Check for early termination each time the impact magnitude halves.
        exponent_groups = itertools.groupby(
            self.segments, lambda segment: math.frexp(segment.impact)[1]
        )
        segments_read = 0
        for segments in [list(segments) for _, segments in exponent_groups] or [[]]:
            for impact, dimension, rows in segments:
                accumulators[rows] += impact * weights[dimension]
                residuals[rows, dimension] -= impact
            segments_read += len(segments)

            residual_bounds = (np.linalg.norm(residuals, axis=1) + float_error).astype(
                np.float32
            )
            error_bounds = np.outer(query_norms[active_queries], residual_bounds)
            kth = max(len(residual_bounds) - k, 0)
            kth_lower_bound = np.partition(accumulators.T - error_bounds, kth)[
                :, kth, None
            ]
            is_candidate = accumulators.T + error_bounds >= kth_lower_bound
            is_done = (is_candidate.sum(axis=1) <= k * _RESCORED_PER_RESULT) | (
                segments_read == len(self.segments)
            )
            for query_idx, rows in zip(active_queries[is_done], is_candidate[is_done]):
                yield query_idx, np.flatnonzero(
                    rows & ~is_self_match[:, query_idx]
                ), segments_read
            if is_done.all():
                return
            active_queries = active_queries[~is_done]
            accumulators = accumulators.compress(~is_done, axis=1)
            weights = weights.compress(~is_done, axis=1)
