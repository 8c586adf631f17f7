"""Mix the sources of a corpus to target weights by capped water-filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.words import broadcast_if_small, set_aside, word_count
from auditlake.operators.iterate import cut_lineage

#: Per-source tables of up to so many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    The total of all sizes is shared out by weight.  Sources take ``weights``
    in turn, ordered by code point with null last.  No target exceeds
    ``max_epochs`` times its source's size: what a capped source can't take is
    shared among the others by weight until none is above its cap.

    With sources ordered by cap per weight, the capped ones come first, and
    the water level (target per weight of the rest) is the highest level met
    along that order, so one pass of running sums settles every source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = Window.orderBy("fills_at", "turn").rowsBetween(Window.unboundedPreceding, -1)
    turns = F.array(*[F.lit(float(w)) for w in weights])
    levels = (sizes.withColumn("turn", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.get(turns, F.col("turn") % len(weights)))
              .withColumn("cap", F.col("source_size") * float(max_epochs))
              .withColumn("fills_at", F.col("cap") / F.col("weight"))
              .withColumn("open_size", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.max(F.col("open_size") / F.col("open_weight")).over(everything)))
    return levels.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` with the columns mix_size, mix_source_size, mix_target and mix_taken.

    ``mix_taken`` is how many of the document's words the mix takes, repeats
    counted.  Every document is taken as often as its source's target has
    whole epochs; the fraction that remains takes the first documents of a
    seeded order, and the document at the cut gives only part of its words, so
    a source meets its target to within a word.  Equal seeds give equal mixes.

    Texts stay where they are: the cut is found from sums over 4,096 ranges of
    the seeded order, then within the one range that holds it, and is then a
    threshold that every row compares itself with.  So a source that holds
    most of the corpus is no hot spot.

    A null source is a source of its own; null and empty texts have size 0 and
    are taken 0 times; repeated rows at the cut share its words equally,
    rounded down; an empty table gives no rows.  Other columns are kept,
    except those named like the new ones, which are replaced.
    """
    docs, own_names = set_aside(docs, "_mix_", "_cut_source")
    size = word_count(F.col(text_col))
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))  # a uniform order; equal for equal rows only
    span = F.shiftright(place, 52)
    ranges = (docs.select(F.col(source_col).alias("source"), span.alias("span"), size.alias("size"))
              .groupBy("source", "span").agg(F.sum("size").alias("size")))
    plans = cut_lineage(_find_range(ranges, weights, max_epochs))
    plans = broadcast_if_small(plans, BROADCAST_SOURCES)

    at_cut = (docs.join(plans, docs[source_col].eqNullSafe(plans["_mix_source"]) & (span == plans["_mix_span"]))
              .groupBy("_mix_source", "_mix_left", place.alias("_mix_place"))
              .agg(F.sum(size).alias("size"), F.count(F.lit(1)).alias("_mix_tied")))
    before = (Window.partitionBy("_mix_source").orderBy("_mix_place")
              .rowsBetween(Window.unboundedPreceding, -1))
    passed = F.coalesce(F.sum("size").over(before), F.lit(0))
    cuts = (at_cut.withColumn("_mix_left", F.col("_mix_left") - passed)
            .filter((F.col("_mix_left") >= 0) & (F.col("_mix_left") < F.col("size")))
            .select(F.col("_mix_source").alias("_cut_source"), "_mix_place",
                    F.expr("_mix_left div _mix_tied").alias("_mix_part")))
    whole = plans.drop("_mix_left", "_mix_span")
    cuts = cut_lineage(whole.join(cuts, whole["_mix_source"].eqNullSafe(cuts["_cut_source"]), "left")
                       .drop("_cut_source"))
    cuts = broadcast_if_small(cuts, BROADCAST_SOURCES)

    once_more = (F.when(place < F.col("_mix_place"), F.col("mix_size"))
                 .when(place == F.col("_mix_place"), F.col("_mix_part")).otherwise(0))
    return (docs.withColumn("mix_size", size)
            .join(cuts, docs[source_col].eqNullSafe(cuts["_mix_source"]), "left")
            .withColumns({"mix_source_size": F.col("_mix_source_size"), "mix_target": F.col("_mix_target"),
                          "mix_taken": F.col("mix_size") * F.col("_mix_epochs") + once_more})
            .drop(*cuts.columns).withColumnsRenamed(own_names))


def _find_range(ranges: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Per source its target, its whole epochs, and the range in which the last, partial epoch ends.

    ``_mix_left`` words of that range are still taken.  A source with nothing
    left after its whole epochs has no such range.
    """
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    words = F.round("target").cast("long")
    targets = (source_targets(sizes, weights, max_epochs)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0))
               .withColumn("rest", words - F.col("epochs") * F.col("source_size")))
    before = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    along = ranges.withColumn("passed", F.coalesce(F.sum("size").over(before), F.lit(0)))
    t, a = targets.alias("t"), along.alias("a")
    within = (F.col("a.passed") <= F.col("t.rest")) & (F.col("t.rest") < F.col("a.passed") + F.col("a.size"))
    return (t.join(a, F.col("t.source").eqNullSafe(F.col("a.source")) & within & (F.col("t.rest") > 0), "left")
            .select(F.col("t.source").alias("_mix_source"), F.col("t.source_size").alias("_mix_source_size"),
                    F.col("t.target").alias("_mix_target"), F.col("t.epochs").alias("_mix_epochs"),
                    F.col("a.span").alias("_mix_span"), (F.col("t.rest") - F.col("a.passed")).alias("_mix_left")))
