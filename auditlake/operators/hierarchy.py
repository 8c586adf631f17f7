"""The project hierarchy: closures, scopes, roots and depths.

Projects form a forest through ``parent_id``; the extract also holds parents
that no longer exist and a few parent cycles.  All walks derive from one
ancestry table built by a distributed pointer-doubling loop (about log2 of
the depth in rounds, each checkpointed so the plan does not grow); cycles end
because a pair is kept once with its shortest distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.iterate import cut_lineage


def split_identifiers(identifiers: str | None) -> list[str]:
    """Items of a comma-separated identifier list, exactly as written (no trimming).

    Empty items match nothing, so they are dropped.
    """
    if not identifiers:
        return []
    return [item for item in identifiers.split(",") if item != ""]


def _edges(projects: DataFrame) -> DataFrame:
    """(child, parent) for parent links that name an existing project."""
    p = projects.select(F.col("id").alias("child"), F.col("parent_id").alias("parent")).filter(
        F.col("parent").isNotNull())
    return p.join(projects.select(F.col("id").alias("parent")), "parent", "left_semi")


def project_closure(projects: DataFrame, identifiers: str | None, ancestry: DataFrame | None = None) -> DataFrame:
    """(id, identifier) of the listed projects and all their descendants.

    A project belongs when one of its ancestors (itself included) is a seed;
    on a parent cycle every member is an ancestor of every other.
    """
    items = split_identifiers(identifiers)
    spark = projects.sparkSession
    if not items:
        return spark.createDataFrame([], "id long, identifier string")
    ancestry = ancestry if ancestry is not None else project_ancestry(projects)
    seeds = projects.filter(F.col("identifier").isin(items)).select(F.col("id").alias("ancestor_id"))
    members = ancestry.join(seeds, "ancestor_id", "left_semi").select("id")
    return projects.join(members, "id", "left_semi").select("id", "identifier")


def project_scope(projects: DataFrame, include: str | None, exclude: str | None) -> DataFrame:
    """(id, identifier): the included subtrees (every project when ``include``
    is empty) minus the excluded subtrees."""
    if not split_identifiers(include) and not split_identifiers(exclude):
        return projects.select("id", "identifier")
    ancestry = project_ancestry(projects)
    included = project_closure(projects, include, ancestry) if split_identifiers(include) else \
        projects.select("id", "identifier")
    if not split_identifiers(exclude):
        return included
    return included.join(project_closure(projects, exclude, ancestry).select("id"), "id", "left_anti")


def legacy_project_scope(projects: DataFrame, include: str | None, exclude: str | None) -> DataFrame:
    """Scope as the legacy loader resolved it.

    An exclude list without an include list selects nothing; an include list
    whose subtrees are wholly excluded selects every existing project.
    """
    spark = projects.sparkSession
    inc, exc = split_identifiers(include), split_identifiers(exclude)
    if not inc and exc:
        return spark.createDataFrame([], "id long, identifier string")
    if not inc:
        return projects.select("id", "identifier")
    scope = project_scope(projects, include, exclude)
    if exc and scope.isEmpty():
        return projects.select("id", "identifier")
    return scope


def issues_in_scope(issues: DataFrame, scope: DataFrame) -> DataFrame:
    """Issues whose current project is in ``scope``; deleted projects are never in scope."""
    return issues.join(scope.select(F.col("id").alias("project_id")), "project_id", "left_semi")


def project_ancestry(projects: DataFrame) -> DataFrame:
    """(id, ancestor_id, distance): every project paired with itself and each ancestor.

    Pointer doubling: starting from the parent links, each round joins the
    pairs with themselves, so paths of up to 2^k links are known after k
    rounds and the loop needs about log2(depth) rounds.  Pairs are kept once
    with their shortest distance, so parent cycles converge too.  The result
    has one row per project and ancestor, bounded by the tree depth (plus the
    cycle length on cycles).
    """
    links = _edges(projects).select(F.col("child").alias("id"), F.col("parent").alias("ancestor_id"),
                                    F.lit(1).alias("distance"))
    pairs = cut_lineage(projects.select("id", F.col("id").alias("ancestor_id"), F.lit(0).alias("distance"))
                        .unionByName(links))
    known = pairs.count()
    while True:
        hop = pairs.filter(F.col("distance") > 0)
        longer = (hop.join(hop.select(F.col("id").alias("ancestor_id"), F.col("ancestor_id").alias("_up"),
                                      F.col("distance").alias("_d")), "ancestor_id")
                  .select("id", F.col("_up").alias("ancestor_id"), (F.col("distance") + F.col("_d")).alias("distance")))
        grown = cut_lineage(pairs.unionByName(longer).groupBy("id", "ancestor_id")
                            .agg(F.min("distance").alias("distance")))
        count = grown.count()
        pairs = grown
        if count == known:
            return pairs
        known = count


def project_depths(projects: DataFrame, ancestry: DataFrame | None = None) -> DataFrame:
    """(id, root_id, depth, in_cycle) for every project.

    The root is the ancestor whose parent is NULL or names no project; a
    project on a cycle, or below one, has no such ancestor and is flagged.
    """
    ancestry = ancestry if ancestry is not None else project_ancestry(projects)
    roots = projects.join(_edges(projects).select(F.col("child").alias("id")), "id", "left_anti") \
        .select(F.col("id").alias("ancestor_id"))
    root_of = ancestry.join(roots, "ancestor_id").select("id", F.col("ancestor_id").alias("root_id"),
                                                          F.col("distance").cast("long").alias("depth"))
    return (projects.select("id").join(root_of, "id", "left")
            .select("id", "root_id", "depth", F.col("root_id").isNull().alias("in_cycle")))
