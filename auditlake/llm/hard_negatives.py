"""Mine hard negatives: rows of another label that are almost as close to an anchor as its positives.

Rows are searched through trees of split points.  Every row belongs to its
nearest split point, and each split point keeps the range of its distances to
the rows of every sibling.  A search wants rows within a window of distances
from its anchor; siblings whose ranges can't meet the window are left out.
What remains ends in leaves, where every score is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Split points of a node, and rows up to which a node is a leaf.
SPLITS, LEAF = 8, 256


class SplitTree:
    """A tree over a block of whole-number vectors, searched for the highest inner products.

    Inner products become distances by one added component that brings all rows
    to the same length; a higher product is then a smaller distance.  ``scored``
    counts the products of anchors and rows that searches have computed in leaves.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 5) -> None:
        self.vectors, self.scored = vectors, 0
        squares = (vectors ** 2).sum(axis=1)
        self.reach = squares.max()
        self.lift = np.sqrt(self.reach - squares)
        self.random = np.random.default_rng(seed)
        self.root = self._node(np.arange(len(vectors)))

    def _apart(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        product = self.vectors[points] @ self.vectors[rows].T + np.outer(self.lift[points], self.lift[rows])
        return np.sqrt(np.maximum(2 * (self.reach - product), 0))

    def _node(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return rows, None, None, None, None
        # Split points lie far from each other: each is the candidate furthest from those before it.
        candidates = self.random.choice(rows, 4 * SPLITS, replace=False)
        between = self._apart(candidates, candidates)
        chosen, nearest = [0], between[0]
        while len(chosen) < SPLITS:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, between[chosen[-1]])
        points = candidates[chosen]
        apart = self._apart(points, rows)
        owner = apart.argmin(axis=0)
        members = [np.flatnonzero(owner == i) for i in range(SPLITS)]
        members = [m for m in members if len(m)]
        if len(members) == 1:  # copies of one vector can't be split
            return rows, None, None, None, None
        low = np.stack([apart[:, m].min(axis=1) for m in members], axis=1)
        high = np.stack([apart[:, m].max(axis=1) for m in members], axis=1)
        return rows, points, low, high, [self._node(rows[m]) for m in members]

    def search(self, queries: np.ndarray, lowest: np.ndarray, highest: np.ndarray, k: int, allowed) -> tuple[np.ndarray, np.ndarray]:
        """(positions, scores) of each query's ``k`` best rows with a score from ``lowest`` to ``highest``.

        ``allowed(queries, rows)`` says which positions may meet.  Best first;
        equal scores go to the smaller position; -1 fills up missing rows.
        """
        n = len(self.vectors)
        bound = sum(int(q) * int(r) for q, r in zip(np.abs(queries).max(axis=0), np.abs(self.vectors).max(axis=0), strict=True))
        # A key holds score and position in one number.  Python's integers take over where 64 bits are too few.
        kind = np.int64 if (bound + 2) * n < 2 ** 62 and bound < 2 ** 53 else object
        vectors = self.vectors if kind is np.int64 else _whole(self.vectors)
        asked = queries if kind is np.int64 else _whole(queries)
        none = -(bound + 2) * n
        best = np.full((len(queries), k), none, kind)
        lowest, highest = (np.array([min(max(int(x), -bound - 1), bound + 1) for x in side], kind) for side in (lowest, highest))
        squares = (queries ** 2).sum(axis=1) + self.reach
        slack = 1e-6 * np.sqrt(squares)

        def distance(scores: np.ndarray, of: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(squares[of] - 2 * scores.astype(float), 0))

        def visit(node: tuple, active: np.ndarray) -> None:
            rows, points, low, high, children = node
            if children is None:
                self.scored += len(active) * len(rows)
                for at in range(0, len(active), 2048):
                    some = active[at:at + 2048]
                    scores = (asked[some] @ vectors[rows].T).astype(kind)
                    fits = (scores >= lowest[some, None]) & (scores <= highest[some, None]) & allowed(some, rows)
                    keys = np.concatenate([best[some], np.where(fits, scores * n + (n - 1 - rows), none)], axis=1)
                    best[some] = np.sort(keys, axis=1)[:, -k:] if kind is object else np.partition(keys, -k, axis=1)[:, -k:]
                return
            to_points = distance(queries[active] @ self.vectors[points].T, active[:, None])
            own = np.argmin(to_points, axis=1)
            for first in (True, False):  # the nearest sibling narrows the window for the others
                for i, child in enumerate(children):
                    these = np.flatnonzero((own == i) == first)
                    some = active[these]
                    worst = best[some].min(axis=1)
                    far = distance(np.maximum(lowest[some], np.where(worst > none, worst // n, -bound - 1)), some)
                    near, between = distance(highest[some], some), to_points[these]
                    outside = ((low[:, i] - between > (far + slack[some])[:, None]) | (between - high[:, i] > (far + slack[some])[:, None])
                               | (between + high[:, i] < (near - slack[some])[:, None])).any(axis=1)
                    if not outside.all():
                        visit(child, some[~outside])

        visit(self.root, np.flatnonzero(lowest <= highest))
        best = -np.sort(-best, axis=1)
        found = best > none
        return np.where(found, n - 1 - best % n, -1), np.where(found, best // n, 0)


def _whole(values: np.ndarray) -> np.ndarray:
    """The same whole numbers as Python's integers, which never overflow."""
    return np.array([[int(x) for x in row] for row in values], object).reshape(values.shape)


def _search(rows: DataFrame, queries: DataFrame, k: int, same_label: bool, window: tuple[int, int],
            block_rows: int) -> DataFrame:
    """(anchor_id, limit, vec_id, score, rank): the best ``k`` rows of the same or of another label for every query.

    ``rows`` has (id, label, vector), ``queries`` also ``limit``: scores lie
    within ``window`` percent of it, or anywhere where it is null.  Rows and
    queries are cut into blocks; one task searches one block of each, so
    memory is bounded.  A tree is cheap next to the searches of a full block.
    """
    row_blocks, query_blocks = (max(1, -(-df.count() // block_rows)) for df in (rows, queries))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block(n: int, *keys: str) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")

    size = F.size("vector").alias("dim")
    cells = (rows.select("id", "label", "vector", size, F.lit(None).cast("long").alias("limit"), F.lit(False).alias("asks"),
                         block(row_blocks, "id").alias("rb"), every(query_blocks).alias("qb"))
             .unionByName(queries.select("id", "label", "vector", size, "limit", F.lit(True).alias("asks"),
                                         block(query_blocks, "id", "limit").alias("qb"), every(row_blocks).alias("rb"))))

    def best(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell["asks"].to_numpy()
        ask, row = cell[asks], cell[~asks].sort_values("id")
        if not len(ask) or not len(row):
            return pd.DataFrame({c: [] for c in ("anchor_id", "limit", "vec_id", "score")})
        ids, labels, own, own_labels = (df[c].to_numpy() for df in (row, ask) for c in ("id", "label"))
        limits = [None if pd.isna(x) else int(x) for x in ask["limit"].astype("Int64")]
        far = 2 ** 2200  # beyond any product of two doubles
        low = [-far if x is None else -(-window[0] * x // 100) for x in limits]
        high = [far if x is None else window[1] * x // 100 for x in limits]
        tree = SplitTree(np.stack(row["vector"].to_numpy()))
        at, scores = tree.search(np.stack(ask["vector"].to_numpy()), low, high, k, lambda q, r: (
            (own_labels[q][:, None] == labels[r]) == same_label) & (own[q][:, None] != ids[r]))
        q, nth = np.nonzero(at >= 0)
        return pd.DataFrame({"anchor_id": own[q], "limit": pd.array([limits[i] for i in q], "Int64"),
                             "vec_id": ids[at[q, nth].astype(np.int64)], "score": scores[q, nth]})

    found = cells.groupBy("dim", "qb", "rb").applyInPandas(best, "anchor_id long, limit long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                        scale: int = 256, block_rows: int = 16384) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` rows of its label with the
    highest inner product; the negatives of each are the ``negatives`` best
    rows of other labels whose score lies within ``window`` percent of the
    positive's.  Components x become the integers floor(scale * x), so scores
    are exact.  ``is_anchor`` picks the anchors by the columns ``id``,
    ``label`` and ``vector``.

    Rows with a null id or label, a null or empty vector, or a null, NaN or
    infinite component take no part; an id that occurs more than once counts
    once, with its smallest label and vector; vectors of different length are
    never compared; equal scores go to the smaller id.  An anchor without
    positives, and a positive without negatives, give no rows, as does an empty
    table.  Other columns are ignored.  A returned score beyond 64 bits ends
    the search with an error.
    """
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~odd)
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r"))
            .select("id", "r.label", F.transform("r.vector", lambda x: F.floor(x * scale).cast("double")).alias("vector")))
    anchors = rows.filter(is_anchor)
    near = _search(rows, anchors.withColumn("limit", F.lit(None).cast("long")), positives, True, window, block_rows)
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    asked = anchors.join(near.select(F.col("anchor_id").alias("id"), F.col("positive_score").alias("limit")).distinct(), "id")
    hard = _search(rows, asked, negatives, False, window, block_rows).select(
        "anchor_id", F.col("limit").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
