"""Search a stated set of query vectors against all rows, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: (query ids, query vectors, row ids, row vectors) to (query position, row position, score) of the best rows.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that can be compared: no null, NaN or infinite component, no empty vector.

    A null id takes no part; an id that occurs more than once counts once,
    with the smallest of its vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & ~odd)
            .groupBy("id").agg(F.min("vector").alias("vector")))


def search_blocks(rows: DataFrame, is_query: Column, search: Search, *, k: int, score_type: str, nearest_low: bool,
                  block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the best ``k`` rows for each query row, other than itself.

    ``rows`` has (id, vector).  Rows and queries are each cut into blocks of
    about ``block_rows``, and one task searches one block of queries in one
    block of rows, so memory is bounded whatever the table's size.  The best
    of every block then meet per query.  Ties go to the smaller id; vectors of
    different length are never compared.
    """
    rows = rows.withColumn("dim", F.size("vector"))
    queries = rows.filter(is_query)
    n_rows, n_queries = rows.count(), queries.count()
    row_blocks, query_blocks = (max(1, -(-n // block_rows)) for n in (n_rows, n_queries))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    cells = (rows.select("id", "vector", "dim", F.lit(False).alias("asks"), block(row_blocks).alias("rb"),
                         every(query_blocks).alias("qb"))
             .unionByName(queries.select("id", "vector", "dim", F.lit(True).alias("asks"),
                                         block(query_blocks).alias("qb"), every(row_blocks).alias("rb"))))

    def best(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell["asks"].to_numpy()
        ids = cell["id"].to_numpy()
        found = {"query_id": [], "vec_id": [], "score": []}
        if asks.any() and not asks.all():
            vectors = np.stack(cell["vector"].to_numpy())
            order = np.argsort(ids[~asks])  # rows by id: equal scores then rank by position
            row_ids, row_vectors = ids[~asks][order], vectors[~asks][order]
            q, r, score = search(ids[asks], vectors[asks], row_ids, row_vectors)
            found = {"query_id": ids[asks][q], "vec_id": row_ids[r], "score": score}
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64"})

    near = cells.groupBy("dim", "qb", "rb").applyInPandas(best, f"query_id long, vec_id long, score {score_type}")
    score = F.col("score").asc() if nearest_low else F.col("score").desc()
    return (near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id")))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores, smallest first; ties by position."""
    if len(scores) > k:
        limit = np.partition(scores, k - 1)[k - 1]
        near = np.flatnonzero(scores <= limit)
    else:
        near = np.arange(len(scores))
    return near[np.argsort(scores[near], kind="stable")][:k]
