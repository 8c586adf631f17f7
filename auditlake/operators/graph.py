"""Components and reachability of graphs held as edge DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.iterate import cut_lineage
from auditlake.operators.skew import lookup


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component, size): component is the smallest vertex id reachable.

    Alternates two steps on edges that point from their larger to their
    smaller end.  The large-star step moves every edge's smaller end to that
    vertex's own smallest neighbour; the small-star step ties all smaller
    neighbours of a vertex to the smallest.  Whole trees move at once, so the
    number of rounds grows with the logarithm of the longest path.  Both keep
    the components, and end in stars around each component's smallest vertex.

    A star's centre is a key that holds a whole component; such keys are
    looked up by broadcast (see ``lookup``).  Edges are checkpointed every round.
    """
    ends = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
    edges = cut_lineage(ends.filter(F.col("a") > F.col("b")).distinct())
    while True:
        # Each vertex with its smallest neighbour, if that is smaller, and its numbers of edges up and down.
        up = edges.select(F.col("b").alias("v"), F.lit(None).cast(edges.schema["b"].dataType).alias("low"),
                          F.lit(1).alias("up"), F.lit(0).alias("down"))
        down = edges.select(F.col("a").alias("v"), F.col("b").alias("low"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        vertices = cut_lineage(up.unionByName(down).groupBy("v").agg(
            F.min("low").alias("low"), F.sum("up").alias("up"), F.sum("down").alias("down")))
        if vertices.filter("down > 1 OR (down = 1 AND up > 0)").isEmpty():
            break
        centres = vertices.filter("up > 0").select(F.col("v").alias("b"), "low", "up")
        large = cut_lineage(lookup(edges, centres, "b", "up").select("a", F.coalesce("low", "b").alias("b")).distinct())
        lowest = cut_lineage(large.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("down")))
        tied = lookup(large.join(lowest.filter("down > 1").select("a"), "a", "left_semi"), lowest.filter("down > 1"), "a", "down")
        edges = cut_lineage(tied.filter(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
    labels = vertices.select(F.col("v").alias("vertex"), F.coalesce("low", "v").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return lookup(labels, sizes, "component", "size").select("vertex", "component", "size")


def reachable(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(src, dst, distance): every vertex with each vertex that its directed edges lead to, by the fewest steps.

    A vertex is paired with itself only if it lies on a cycle.  A path longer
    than the reach so far begins with one of exactly that length, so each round
    extends just these pairs and doubles the reach: rounds grow with the
    logarithm of the longest distance.  The result has one row per pair, which
    is what counting them exactly takes.
    """
    known = cut_lineage(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct().withColumn("distance", F.lit(1)))
    reach = 1
    while True:
        farthest = known.filter(F.col("distance") == reach)
        if farthest.isEmpty():
            return known
        onward = known.select(F.col("src").alias("dst"), F.col("dst").alias("_end"), F.col("distance").alias("_more"))
        longer = (farthest.join(onward, "dst").groupBy("src", F.col("_end").alias("dst"))
                  .agg((F.min("_more") + reach).alias("distance")))
        known = known.unionByName(cut_lineage(longer.join(known, ["src", "dst"], "left_anti")))
        reach *= 2
