"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than one part in so many of all rows; so there are never more hot keys than this.
HOT_SHARE = 1024


def hot_keys(counts: DataFrame, rows: Column | str) -> DataFrame:
    """The rows of ``counts`` (one per key) whose key is hot, with ``copies``: into how many parts to deal its rows.

    ``counts`` is read twice, so pass something already materialised or cheap.
    At most ``HOT_SHARE`` rows come out, so the result is safe to broadcast.
    """
    rows = F.col(rows) if isinstance(rows, str) else rows
    total = counts.agg(F.sum(rows)).first()[0] or 1
    return counts.withColumn("copies", F.floor(rows * HOT_SHARE / total).cast("int")).filter("copies >= 1")


def lookup(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` left-joined to ``table``, which has one row per ``key`` and in ``count`` how many rows hold it.

    Hot keys are looked up in a broadcast of at most ``HOT_SHARE`` rows; only
    the others are shuffled, so no task gathers a hot key.  Both inputs are
    read more than once: pass materialised ones.
    """
    hot = hot_keys(table, count).drop("copies")
    if hot.isEmpty():
        return rows.join(table, key, "left")
    names = F.broadcast(hot.select(key))
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(names, key, "left_anti").join(table.join(names, key, "left_anti"), key, "left"))
