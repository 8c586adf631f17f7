"""Daily rows kept as spans: a row with ``date`` and ``until`` stands for every day between them, both included.

An entity's row seldom changes from one day to the next, so spans are far
fewer than days.  The functions here compare and combine such rows without
writing out the days.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def each_day(spans: DataFrame) -> DataFrame:
    """One row per day of each span."""
    day = F.explode(F.sequence("date", "until")).alias("date")
    return spans.select(*[day if c == "date" else F.col(c) for c in spans.columns if c != "until"])


def days_in_order(spans: DataFrame, page: str, before: Sequence[int]) -> DataFrame:
    """Daily rows of ``spans`` with their ``position``: day by day within a page, each day in the order of the spans.

    ``page`` numbers the pages; each lies in one partition, as consecutive rows,
    and is held in memory.  ``before`` has the number of daily rows before each
    page.
    """
    kept = [c for c in spans.columns if c not in ("date", "until", page)]

    def by_page(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.flatnonzero(np.diff(batch[page].to_numpy())) + 1
            for a, b in pairwise([0, *edges.tolist(), batch.num_rows]):
                yield batch.slice(a, b - a)

    def write_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (b for b in batches if b.num_rows)
        for number, parts in groupby(by_page(filled), key=lambda b: b[page][0].as_py()):
            held = [(b.select(kept), *(b[c].cast(pa.int32()).to_numpy() for c in ("date", "until"))) for b in parts]
            position = before[number] + 1
            for day in range(min(first.min() for _, first, _ in held), max(last.max() for _, _, last in held) + 1):
                for rows, first, last in held:
                    shown = rows.filter(pa.array((first <= day) & (last >= day)))
                    n = shown.num_rows
                    if n:
                        date = pa.array(np.full(n, day, "int32")).cast(pa.date32())
                        yield pa.RecordBatch.from_arrays([date, *shown.columns, pa.array(np.arange(position, position + n))],
                                                         ["date", *kept, "position"])
                        position += n

    types = {f.name: f.dataType for f in spans.schema}
    schema = StructType([StructField(c, types[c]) for c in ("date", *kept)]).add("position", "long")
    return spans.mapInArrow(write_out, schema)


def days_of() -> Column:
    """Number of days in a span."""
    return (F.datediff("until", "date") + 1).cast("long")


def compare_spans(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """How often each daily row occurs on either side: spans with ``_expected`` and ``_stored``.

    Whole rows are compared, NULL equals NULL, and spans may be cut differently
    on the two sides.  ``stored`` has the columns of ``expected``.
    """
    row = [c for c in expected.columns if c not in ("date", "until")]

    def edges(spans: DataFrame, e: int, s: int) -> DataFrame:
        starts = F.struct(F.col("date").alias("day"), F.lit(e).alias("e"), F.lit(s).alias("s"))
        ends = F.struct(F.date_add("until", 1).alias("day"), F.lit(-e).alias("e"), F.lit(-s).alias("s"))
        return spans.select(*row, F.inline(F.array(starts, ends)))

    ordered = Window.partitionBy(*row).orderBy("day")
    so_far = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = edges(expected, 1, 0).unionByName(edges(stored, 0, 1)).select(
        *row, F.col("day").alias("date"), F.date_sub(F.lead("day").over(ordered), 1).alias("until"),
        F.sum("e").over(so_far).alias("_expected"), F.sum("s").over(so_far).alias("_stored"))
    return counted.filter((F.col("date") <= F.col("until")) & (F.col("_expected") + F.col("_stored") > 0))


def _by_quarter(spans: DataFrame) -> DataFrame:
    quarters = F.sequence(F.trunc("date", "quarter"), F.trunc("until", "quarter"), F.expr("interval 3 months"))
    return spans.withColumn("_quarter", F.explode(quarters)).withColumns({
        "date": F.greatest("date", "_quarter"), "until": F.least("until", F.date_sub(F.add_months("_quarter", 3), 1))})


def match_spans(spans: DataFrame, other: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """``spans`` with the struct ``name``: ``columns`` of the row that ``other`` has for the same id and days, or NULL.

    Spans are cut where a row of ``other`` begins or ends.  ``other`` has at
    most one row per id and day, so what meets in one row is bounded by the
    days of a quarter.
    """
    found = _by_quarter(other).groupBy("id", "_quarter").agg(
        F.collect_list(F.struct("date", "until", F.struct(*columns).alias("row"))).alias("_found"))
    joined = _by_quarter(spans).join(found, ["id", "_quarter"], "left")
    edges = F.flatten(F.transform("_found", lambda x: F.array(x["date"], F.date_add(x["until"], 1))))
    inner = F.filter(edges, lambda d: (d > F.col("date")) & (d <= F.col("until")))
    starts = F.array_sort(F.array_distinct(F.concat(F.array("date"), F.coalesce(inner, F.array().cast("array<date>")))))
    pieces = joined.withColumn("_starts", starts).withColumn("_piece", F.explode(F.transform("_starts", lambda d, n: F.struct(
        d.alias("date"), F.coalesce(F.date_sub(F.get("_starts", n + 1), 1), F.col("until")).alias("until")))))
    pieces = pieces.withColumns({"date": F.col("_piece")["date"], "until": F.col("_piece")["until"]})
    here = F.filter("_found", lambda x: (x["date"] <= F.col("date")) & (x["until"] >= F.col("date")))
    return pieces.withColumn(name, F.get(here, F.lit(0))["row"]).select(*spans.columns, name)
