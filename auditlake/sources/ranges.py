"""Cutting tables into id ranges that hold about equally many rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.sources.tracker import SOURCE_SCHEMAS, TrackerSource, id_column

# Coarse ranges in which ids are counted one by one.
_COARSE = 512


def id_ranges(table: DataFrame, id_col: str, parts: int) -> DataFrame:
    """(part, lower_id, upper_id, rows): at most ``parts`` ranges of ``id_col`` that together hold every row.

    A range starts with the first id that has a ``parts``-th of all rows more
    before it.  So apart from the rows of one id, which can't be cut, no range
    holds more than that, however uneven the ids are.  Counting is split at
    approximate quantiles; the ranges themselves are exact.
    """
    counts = table.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    total, cuts = counts.agg(F.sum("n"), F.percentile_approx("id", [i / _COARSE for i in range(1, _COARSE)], 10 * _COARSE)).first()
    if not total:
        return table.sparkSession.createDataFrame([], "part long, lower_id long, upper_id long, rows long")
    coarse = counts.withColumn("c", _position("id", sorted(set(cuts))))
    inside = Window.partitionBy("c").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = coarse.groupBy("c").agg(F.sum("n").alias("size"))  # at most _COARSE rows
    offsets = F.broadcast(sizes.select("c", F.coalesce(F.sum("size").over(
        Window.orderBy("c").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset")))
    before = F.col("offset") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    ranges = (coarse.join(offsets, "c").withColumn("nth", F.floor(before * parts / total))
              .groupBy("nth").agg(F.min("id").alias("first"), F.sum("n").alias("rows")))  # at most ``parts`` rows
    order = Window.orderBy("nth")
    return ranges.select(F.row_number().over(order).cast("long").alias("part"),
                         F.when(F.lag("nth").over(order).isNotNull(), F.col("first")).alias("lower_id"),
                         F.lead("first").over(order).alias("upper_id"), "rows")


def _position(column: str, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at most the column's value, by halving."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(column) < cuts[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(cuts))


def read_ranges(src: TrackerSource, parts: int) -> DataFrame:
    """(table_name, part, lower_id, upper_id, rows) for every source table."""
    return reduce(DataFrame.unionByName, [
        id_ranges(src.table(name), id_column(name), parts).select(F.lit(name).alias("table_name"), "*") for name in SOURCE_SCHEMAS])


def range_predicates(ranges: DataFrame, id_col: str) -> list[str]:
    """One SQL condition per range, for a database to select its rows; rows without an id go with the first."""
    def condition(lower: int | None, upper: int | None) -> str:
        bounds = [f"{id_col} >= {lower}"] * (lower is not None) + [f"{id_col} < {upper}"] * (upper is not None)
        text = " AND ".join(bounds) or "1 = 1"
        return text if lower is not None or not bounds else f"({text} OR {id_col} IS NULL)"

    return [condition(r["lower_id"], r["upper_id"]) for r in ranges.orderBy("part").collect()]
