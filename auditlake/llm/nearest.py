"""Approximate nearest neighbours by collision-counting hashing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.blocks import best_of, search_blocks, usable_vectors

#: Width of a query-centred window at search radius 1.  Two vectors at the radius then share a projection's window
#: with probability 0.83, two at twice the radius with probability 0.5.
WINDOW = 2.72


class CollisionIndex:
    """Sorted arrays of single random projections over one block of vectors.

    A query opens a window around its own value in every array.  Rows that lie
    in at least ``threshold`` of the windows are verified by true distance.
    The windows widen (virtual rehashing: the same arrays serve every radius)
    until the k-th best distance is within the radius, or until they cover the
    block.  A row at the radius has then collided often enough with probability
    0.8, a nearer one with a higher one.  ``verified`` counts the true distances
    that searches have computed.
    """

    def __init__(self, vectors: np.ndarray, projections: int = 96, threshold: float = 0.8, growth: float = 1.1,
                 seed: int = 7) -> None:
        self.vectors, self.verified = vectors, 0
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], projections))
        values = (vectors @ self.axes).T
        order = np.argsort(values, axis=1, kind="stable")
        self.order, self.values = order.astype(np.int32), np.take_along_axis(values, order, axis=1)
        self.threshold, self.growth = int(np.ceil(threshold * projections)), growth
        self.first_radius = max(0.75 * self.typical_distance(10), 1e-9 * float(np.abs(vectors).max()), 1e-300)

    def search(self, query: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """(positions, distances) of the ``k`` nearest found, nearest first; position ``skip`` takes no part."""
        n, own = len(self.vectors), query @ self.axes
        low = [int(np.searchsorted(v, x)) for v, x in zip(self.values, own, strict=True)]
        high = list(low)
        hits = np.zeros(n, np.int32)
        open_ = np.ones(n, bool)
        if skip >= 0:
            open_[skip] = False
        found, distances = np.empty(0, np.int64), np.empty(0)
        radius = self.first_radius
        while True:
            fresh = []
            for j, (values, order) in enumerate(zip(self.values, self.order, strict=True)):
                a, b = np.searchsorted(values, (own[j] - radius * WINDOW / 2, own[j] + radius * WINDOW / 2))
                a, b = min(a, low[j]), max(b, high[j])
                fresh += [order[a:low[j]], order[high[j]:b]]
                low[j], high[j] = a, b
            hits += np.bincount(np.concatenate(fresh), minlength=n).astype(np.int32)
            verify = np.flatnonzero(open_ & (hits >= self.threshold))
            if len(verify):
                self.verified += len(verify)
                open_[verify] = False
                apart = np.sqrt(((self.vectors[verify] - query) ** 2).sum(axis=1))
                found, distances = np.concatenate([found, verify]), np.concatenate([distances, apart])
                by_id = np.argsort(found)
                found, distances = found[by_id], distances[by_id]
                best = best_of(distances, k)
                found, distances = found[best], distances[best]
            if len(found) >= k and distances[k - 1] <= radius or not open_.any() or not np.isfinite(radius):
                return found, distances
            if min(high) == n and max(low) == 0:
                return found, distances
            radius *= self.growth

    def typical_distance(self, k: int, sample: int = 32) -> float:
        """The median distance from a row to its k-th nearest, over rows spread through the block."""
        rows = self.vectors[:: max(1, len(self.vectors) // sample)]
        distances = [np.sqrt(((self.vectors - row) ** 2).sum(axis=1)) for row in rows]
        return float(np.median([np.partition(d, min(k, len(d) - 1))[min(k, len(d) - 1)] for d in distances]))


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 10, block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query row, by Euclidean distance.

    ``is_query`` picks the queries by the columns ``id`` and ``vector``.  The
    answer is approximate only in which rows are found; every score is the
    exact distance in double precision.  A query with fewer than ``k`` other
    rows gets them all.

    Null and all-zero vectors and vectors with a null, NaN or infinite
    component take no part, neither do null ids; an id that occurs more than
    once counts once; equal distances go to the smaller id, so copies of a
    vector rank by id; an empty table gives no rows; other columns are ignored.
    """
    def search(query_ids, queries, row_ids, rows):
        index = CollisionIndex(rows)
        own = np.searchsorted(row_ids, query_ids)
        own = np.where(row_ids[np.minimum(own, len(row_ids) - 1)] == query_ids, own, -1)
        answers = [index.search(q, k, skip) for q, skip in zip(queries, own, strict=True)]
        return (np.repeat(np.arange(len(queries)), [len(r) for r, _ in answers]),
                np.concatenate([r for r, _ in answers]), np.concatenate([d for _, d in answers]))

    rows = usable_vectors(vectors, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    return search_blocks(rows, is_query, search, k=k, score_type="double", nearest_low=True, block_rows=block_rows)
