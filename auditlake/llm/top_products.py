"""Exact top-k search by inner product with the threshold algorithm."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.blocks import best_of, search_blocks, usable_vectors


def _check_scores_fit(queries: np.ndarray, rows: np.ndarray) -> None:
    """Raises an error if a score could leave the range of a long; whole numbers in float arrays."""
    largest = sum(int(q) * int(r) for q, r in zip(np.abs(queries).max(axis=0), np.abs(rows).max(axis=0), strict=True))
    if largest >= 2 ** 63:
        raise OverflowError(f"inner products of these vectors can reach {largest}, which doesn't fit a 64-bit integer; "
                            "use smaller components or a smaller scale")


class ThresholdLists:
    """One list per dimension over a block of integer vectors, sorted by component.

    A search reads all lists in step, each from the end that raises its
    query's score, and scores the rows it meets.  An unseen row scores no more
    than a row made of the components just read, so the search stops when that
    bound is below the k-th best score.  ``scored`` counts the rows that all
    searches have scored.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors, self.scored = vectors, 0
        columns = vectors.T
        order = np.argsort(columns, axis=1, kind="stable")
        self.order, self.sorted = order.astype(np.int32), np.take_along_axis(columns, order, axis=1)

    def search(self, query: np.ndarray, k: int, skip: int = -1, depth: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """(positions, scores) of the ``k`` rows with the highest inner product; ties by position."""
        n = len(self.vectors)
        seen = np.zeros(n, bool)
        scores = np.full(n, np.iinfo(np.int64).min)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        read = 0
        while True:
            until = min(n, read + depth)
            met = np.zeros(n, bool)
            met[self.order[up, n - until:n - read]] = True
            met[self.order[down, read:until]] = True
            if until == n:
                met[:] = True  # also rows that no list of a zero component names
            fresh = np.flatnonzero(met & ~seen)
            seen[fresh] = True
            scores[fresh] = self.vectors[fresh] @ query
            if skip >= 0:
                scores[skip] = np.iinfo(np.int64).min
            best = best_of(~scores, k)  # the complement reverses the order without overflow
            if until == n:
                break
            bound = query[up] @ self.sorted[up, n - until] + query[down] @ self.sorted[down, until - 1]
            if scores[best[-1]] > bound and len(best) == k:
                break
            read, depth = until, depth * 2
        self.scored += int(seen.sum())
        best = best[best != skip]
        return best, scores[best]


def top_inner_products(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 5, scale: int = 256, block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner product for each query row.

    Components x become the integers floor(scale * x), so scores are exact.
    Where the largest components of a block could give a score beyond 64 bits,
    the search fails with an OverflowError.  ``is_query`` picks the queries by
    the columns ``id`` and ``vector``.  A query with fewer than ``k`` other
    rows gets them all.

    Null vectors and vectors with a null, NaN or infinite component take no
    part, neither do null ids; an id that occurs more than once counts once;
    equal scores go to the smaller id; an empty table gives no rows; other
    columns are ignored.
    """
    def search(query_ids, queries, row_ids, rows):
        _check_scores_fit(queries, rows)
        lists = ThresholdLists(rows.astype(np.int64))
        own = np.searchsorted(row_ids, query_ids)
        own = np.where(row_ids[np.minimum(own, len(row_ids) - 1)] == query_ids, own, -1)
        answers = [lists.search(q, k, skip) for q, skip in zip(queries.astype(np.int64), own, strict=True)]
        return (np.repeat(np.arange(len(queries)), [len(r) for r, _ in answers]),
                np.concatenate([r for r, _ in answers]), np.concatenate([s for _, s in answers]))

    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = usable_vectors(vectors, id_col, vector_col).withColumn("vector", whole)
    return search_blocks(rows, is_query, search, k=k, score_type="long", nearest_low=False, block_rows=block_rows)
