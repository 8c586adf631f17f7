"""Ordered neighbours within a key, split into buckets so hot keys parallelise.

Per-entity timelines need, for every event, the previous and next event of
the same entity and its rank.  A window partitioned by the entity alone puts
all of a hot entity's events (an automation target can hold a third of the
log) into one task.  Here the window is partitioned by (entity, bucket),
where the bucket is a coarse value that is monotone in the order (the day of
an event ordered by time, or a journal id range), and a small per-bucket
summary stitches the buckets together:

1. lag, lead and row_number inside each (entity, bucket);
2. per (entity, bucket): row count, first row and last row -- a grouped
   aggregate, combined map-side;
3. over the buckets of each entity (few rows per entity): the previous
   bucket's last row, the next bucket's first row, and the rows before it;
4. a join on (entity, bucket) fills the neighbours at bucket edges and
   offsets the rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                       carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for each ``carry`` column and ``seq`` (1-based rank).

    ``order`` columns must give a total order within a key and ``bucket``
    must not decrease along it.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    row = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in carry])
    b = df.withColumn("_bucket", bucket).withColumn("_row", row)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = (b.withColumn("_prev", F.lag("_row").over(inner))
          .withColumn("_next", F.lead("_row").over(inner))
          .withColumn("_rn", F.row_number().over(inner)))
    summary = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"),
                                               F.max("_row").alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(
        *keys, "_bucket",
        F.lag("_last").over(across).alias("_prev_edge"),
        F.lead("_first").over(across).alias("_next_edge"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"))
    out = b.join(summary, [*keys, "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_edge"))
    nxt = F.coalesce(F.col("_next"), F.col("_next_edge"))
    extra = [prev[f"_v_{c}"].alias(f"prev_{c}") for c in carry] + \
            [nxt[f"_v_{c}"].alias(f"next_{c}") for c in carry]
    return out.select(*df.columns, *extra, (F.col("_before") + F.col("_rn")).cast("long").alias("seq"))
