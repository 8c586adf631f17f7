"""Relations between issues: clusters, and which issues hold up others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions import parse_int
from auditlake.operators.graph import connected_components, reachable
from auditlake.sources.tracker import TrackerSource


def current_relations(src: TrackerSource) -> DataFrame:
    """(issue_id, kind, other_id) for relations that exist after the whole log.

    A relation detail with a value adds a link to the issue named by the
    value; one with only an old value removes it.  Per (issue, kind, other)
    the detail with the highest journal id decides.
    """
    d = src.issue_details.filter(F.col("property") == "relation")
    d = d.select("issue_id", F.col("prop_key").alias("kind"), "journal_id",
                 parse_int(F.coalesce("value", "old_value")).alias("other_id"),
                 F.col("value").isNotNull().alias("adds")).filter(F.col("other_id").isNotNull())
    last = d.groupBy("issue_id", "kind", "other_id").agg(F.max(F.struct("journal_id", "adds")).alias("_l"))
    return last.filter(F.col("_l.adds")).select("issue_id", "kind", "other_id")


def relation_clusters(src: TrackerSource) -> DataFrame:
    """(issue_id, cluster_id, size) over the undirected graph of current relations."""
    rel = current_relations(src)
    cc = connected_components(rel, "issue_id", "other_id")
    return cc.select(F.col("vertex").alias("issue_id"), F.col("component").alias("cluster_id"), "size")


def blocking_issues(src: TrackerSource) -> DataFrame:
    """(issue_id, direct, total, in_cycle) for open issues that block other open ones.

    ``direct`` counts the issues it blocks, ``total`` all that wait for it
    through any chain of open issues, itself left out; ``in_cycle`` tells
    whether it waits for itself.  An issue with an unknown status is open.
    """
    closed = F.broadcast(src.issue_statuses.filter("is_closed").select(F.col("id").alias("status_id")))
    is_open = src.issues.join(closed, "status_id", "left_anti").select("id")
    blocks = (current_relations(src).filter((F.col("kind") == "blocks") & (F.col("issue_id") != F.col("other_id")))
              .join(is_open.select(F.col("id").alias("issue_id")), "issue_id", "left_semi")
              .join(is_open.select(F.col("id").alias("other_id")), "other_id", "left_semi"))
    itself = F.col("src") == F.col("dst")
    return reachable(blocks, "issue_id", "other_id").groupBy(F.col("src").alias("issue_id")).agg(
        F.count_if(F.col("distance") == 1).alias("direct"), F.count_if(~itself).alias("total"), F.max(itself).alias("in_cycle"))
