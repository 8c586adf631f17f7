"""The tracker's log stored by issue, so that jobs that work issue by issue don't shuffle it.

Joining details to their journals and bringing each issue's changes together
is what most timelines spend their time on.  ``store_by_issue`` does it once:
issues and their field changes become tables bucketed by the issue's id, and a
job run by ``over_stored`` reads each issue's rows in one place.  An issue with
more changes than a bucket should hold would make one task do most of the
work, so such issues are stored apart, unbucketed, and shuffled as usual.

Timelines also join on an issue and its day.  Spark shuffles for such joins
unless ``spark.sql.requireAllClusterKeysForCoPartition`` is false in the session.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.iterate import cut_lineage
from auditlake.sources.tracker import TrackerSource

# The stored tables and the column each is bucketed by.
_KEYS = {"issues": "id", "issue_details": "issue_id"}


def store_by_issue(src: TrackerSource, name: str, buckets: int = 64, folder: str | None = None) -> None:
    """Store issues and their field changes as the tables ``{name}_*`` of the session's catalog, which must be new.

    Choose ``buckets`` so that a task can sort one of them; a tracker with
    billions of changes needs thousands.  Files go below ``folder``, or to the
    warehouse.  Changes of issues that no longer exist are kept.
    """
    per_issue = cut_lineage(src.issue_journals.groupBy("issue_id").agg(F.count(F.lit(1)).alias("journals")))
    total = per_issue.agg(F.sum("journals")).first()[0] or 0
    # Each holds more than one part in ``buckets`` of all journals, so there are fewer of them than buckets.
    hot = F.broadcast(per_issue.filter(F.col("journals") * buckets > total).select(F.col("issue_id").alias("_hot")))
    for table, key in _KEYS.items():
        rows, is_hot = getattr(src, table), F.col(key) == F.col("_hot")
        # Rows are dealt out as buckets are, so every task writes one file.
        regular = (rows.join(hot, is_hot, "left_anti").repartition(buckets, key)
                   .write.bucketBy(buckets, key).sortBy(key))
        for part, writer in ((table, regular), (f"hot_{table}", rows.join(hot, is_hot, "left_semi").write)):
            if folder:
                writer = writer.option("path", f"{folder.rstrip('/')}/{part}")
            writer.format("parquet").saveAsTable(f"{name}_{part}")


def over_stored(src: TrackerSource, name: str, work: Callable[[TrackerSource], DataFrame]) -> DataFrame:
    """``work`` over what ``store_by_issue`` stored as ``name``; other tables come from ``src``.

    ``work`` runs once for the bucketed issues and once for the others, so each
    of its rows has to follow from a single issue.
    """
    regular, hot = [work(src.replaced(**{t: src.spark.table(f"{name}_{part}{t}") for t in _KEYS})) for part in ("", "hot_")]
    return regular.unionByName(hot)
