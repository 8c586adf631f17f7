"""Remove from the targets what they may no longer hold."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.hierarchy import issues_in_scope, project_scope
from auditlake.operators.iterate import cut_lineage
from auditlake.operators.spans import days_of
from auditlake.plans.carry import carry_changes, latest_changes
from auditlake.sources.targets import PART_COLUMNS, TargetStore
from auditlake.sources.tracker import TrackerSource

_COUNTS = {"issues": "issue_rows", "changes": "change_rows", "issuesbyday": "day_rows"}


def retract_out_of_scope(src: TrackerSource, store: TargetStore, include: str | None = None,
                         exclude: str | None = None) -> DataFrame:
    """Remove every row whose issue isn't in the scope now; (issue_id, issue_rows, change_rows, day_rows) counts them.

    The issue's current project decides, so deleted issues go too.  Only parts that hold such rows are
    rewritten, and what they replace is emptied, so that the rows are gone from the files
    as well; the states carried between loads are built anew.  Cursors stay.
    The targets are cleaned one after another: after a stop, the next run
    removes and reports the rest.
    """
    scope = cut_lineage(issues_in_scope(src.issues, project_scope(src.projects, include, exclude)).select("id"))
    removed = []
    for table, count in _COUNTS.items():
        issue, part = "issue_id" if table == "changes" else "id", PART_COLUMNS[table]
        kept = scope.select(F.col("id").alias(issue))
        daily = table == "issuesbyday"
        rows = store.read_spans() if daily else store.read_stored(table)
        outside = rows.join(kept, issue, "left_anti")
        removed.append(cut_lineage(outside.groupBy(F.col(issue).alias("issue_id"))
                                   .agg(F.sum(days_of() if daily else F.lit(1)).alias(count))))
        if not removed[-1].isEmpty():
            # Days share their files, so they are all rewritten.
            parts = list(store.parts(table)) if daily else [r[0] for r in outside.select(part).distinct().collect()]
            store.publish(table, (rows if daily else store.read_stored(table, parts)).join(kept, issue, "left_semi"),
                          [dt.date.fromisoformat(p) for p in parts] if daily else parts)
            store.forget_replaced(table)
    if store.parts("issuestates") and not removed[1].isEmpty():
        carry_changes(store, cut_lineage(store.read("changes")), latest_changes(store), purge=True)
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), removed)
    return counts.groupBy("issue_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS.values()])
