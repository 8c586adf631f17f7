"""Erase one account's name from the three targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import display_name
from auditlake.operators.iterate import stored_frame
from auditlake.operators.spans import days_of, match_spans
from auditlake.plans.carry import carry_changes, latest_changes
from auditlake.plans.export import export_changes, export_issues
from auditlake.plans.snapshot import daily_snapshot_spans
from auditlake.sources.targets import PART_COLUMNS, TargetStore
from auditlake.sources.tracker import SOURCE_SCHEMAS, TrackerSource

PLACEHOLDER = "[erased account]"
#: A private-use character that no name holds; it marks the account's name on its way through the exports.
MARK = "\ue000"


def _marked(src: TrackerSource, user_id: int) -> TrackerSource:
    """The same source, but with the account's name marked, so that every cell looked up from it shows."""
    login = F.when(F.col("id") == user_id, F.concat(F.lit(MARK), display_name())).otherwise(F.col("login"))
    tables = {name: src.table(name) for name in SOURCE_SCHEMAS}
    return TrackerSource.from_frames(src.spark, **tables | {"users": src.users.withColumn("login", login)})


def _is_marked(column: str) -> F.Column:
    return F.coalesce(F.startswith(F.col(column), F.lit(MARK)), F.lit(False))


def _same(column: str) -> F.Column:
    """A join key equal for equal names, marked or not, and for two NULLs."""
    return F.coalesce(F.replace(F.col(column), F.lit(MARK), F.lit("")), F.lit(MARK))


def erase_account(src: TrackerSource, store: TargetStore, user_id: int) -> DataFrame:
    """Replace the account's name in all targets; (target, column_name, cells) counts the cells.

    Names aren't unique, so cells are found by where they were looked up from:
    the exports run once more with this account's name marked, and a target's
    cell is replaced where the export's is marked.  Every other cell, each
    row count and the cursors stay.  A NULL cell stays NULL.  Only parts with
    such cells are rewritten, and what they replace is emptied, so that the name is gone
    from the files too; the states carried between loads are built anew.
    """
    marked = _marked(src, user_id)
    issues, changes = stored_frame(export_issues(marked)), stored_frame(export_changes(marked))
    issue_flags = issues.select("id", *[_is_marked(c).alias(f"_{c}") for c in ("author", "assigned_to")])
    keys = ["id", "_key", "_value", "_old_value", "_nth"]

    def numbered(rows: DataFrame) -> DataFrame:
        """Rows of one journal that look alike are told apart by number."""
        named = rows.withColumns({"_key": _same("prop_key"), "_value": _same("value"), "_old_value": _same("old_value")})
        alike = Window.partitionBy(*keys[:4]).orderBy("property", "value", "old_value")
        return named.withColumn("_nth", F.row_number().over(alike))

    def flagged_days() -> DataFrame:
        """The stored days as spans, with ``_assigned_to`` where the assignee's name is the account's."""
        rows, days = store.read_spans(), sorted(store.parts("issuesbyday"))
        if not days:
            return rows.withColumn("_assigned_to", F.lit(False))
        first, last = dt.date.fromisoformat(days[0]), dt.date.fromisoformat(days[-1])
        states = daily_snapshot_spans(issues, changes, first, (last - first).days, last + dt.timedelta(days=1))
        hits = match_spans(rows, states.filter(_is_marked("assigned_to")), ["id"], "_hit")
        return hits.withColumn("_assigned_to", F.col("_hit").isNotNull()).drop("_hit")

    change_flags = numbered(changes).select(*keys, *[_is_marked(c).alias(f"_is_{c}") for c in ("user", "value", "old_value")])
    found = []
    for table, columns in (("issues", {"author": "_author", "assigned_to": "_assigned_to"}),
                           ("changes", {"user": "_is_user", "value": "_is_value", "old_value": "_is_old_value"}),
                           ("issuesbyday", {"assigned_to": "_assigned_to"})):
        daily, part = table == "issuesbyday", PART_COLUMNS[table]
        if table == "issues":
            rows = store.read_stored(table).join(issue_flags, "id", "left")
        elif table == "changes":
            rows = numbered(store.read_stored(table)).join(change_flags, keys, "left")
        else:
            rows = flagged_days()
        hit = {c: F.coalesce(F.col(flag), F.lit(False)) & F.col(c).isNotNull() for c, flag in columns.items()}
        rows = stored_frame(rows.withColumns({flag: hit[c] for c, flag in columns.items()}))
        # Days share their files, so they are all rewritten.
        counts = rows.groupBy((F.lit(None) if daily else F.col(part)).alias("part")).agg(
            *[F.sum(F.when(F.col(flag), days_of() if daily else F.lit(1)).otherwise(0)).alias(c) for c, flag in columns.items()]).collect()
        found += [(table, c, sum(r[c] for r in counts)) for c in columns]
        parts = [r["part"] for r in counts if any(r[c] for c in columns)]
        if parts:
            erased = rows.withColumns({c: F.when(F.col(flag), F.lit(PLACEHOLDER)).otherwise(F.col(c)) for c, flag in columns.items()})
            erased = erased if daily else erased.filter(F.col(part).isin(parts))
            store.publish(table, erased.drop(*columns.values()), [dt.date.fromisoformat(d) for d in store.parts(table)] if daily else parts)
        store.forget_replaced(table)  # rows replaced before may hold the name too
    if store.parts("issuestates"):
        carry_changes(store, store.read("changes"), latest_changes(store), purge=True)
    return src.spark.createDataFrame(found, "target string, column_name string, cells long")
