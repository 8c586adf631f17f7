"""The daily as-of snapshot of every issue and the views built on it."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import has_text
from auditlake.operators.asof import daily_counts, intervals_of, state_at, state_intervals, states_at_events
from auditlake.operators.iterate import cut_lineage
from auditlake.operators.lookups import user_names
from auditlake.operators.spans import compare_spans, days_in_order, each_day, match_spans
from auditlake.plans.export import export_changes, export_issues
from auditlake.sources.targets import SNAPSHOT_ATTRS, TargetStore, conform
from auditlake.sources.tracker import TrackerSource

# The property of the change rows that move each snapshot attribute.
_ATTR_PROPERTY = {"tracker": "attr", "project": "attr", "priority": "attr", "status": "attr",
                  "assigned_to": "attr", "resolution": "cf"}

# Rows that a task writes to one file of a report, and spans that it holds in memory for them.
REPORT_TASK_ROWS, REPORT_TASK_SPANS = 32_000_000, 1 << 22
# An issue's times and names return on every day of a file.  Dictionaries and pages that hold more than a day's
# issues store them once; positions and ids are stored as differences.
REPORT_FILES = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.block.size": 512 << 20,
                "parquet.page.size": 32 << 20, "parquet.page.row.count.limit": 1 << 30, "parquet.dictionary.page.size": 32 << 20,
                "parquet.enable.dictionary#position": False, "parquet.enable.dictionary#id": False}


def to_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def snapshot_range(start: dt.date | str, max_days: int | None, as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """First and last date of a run: ``start`` to the earlier of ``start + max_days``
    and the day before ``as_of``, both inclusive (empty when first > last)."""
    first, cutoff = to_date(start), to_date(as_of) - dt.timedelta(days=1)
    last = cutoff if max_days is None else min(first + dt.timedelta(days=int(max_days)), cutoff)
    return first, last


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every date from ``first`` to ``last``, both inclusive."""
    return [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]


def tracked_changes(changes: DataFrame) -> DataFrame:
    """Exported change rows that move a snapshot attribute, in long form
    (id, attr, journal_id, value, created_on)."""
    cond = None
    for attr, prop in _ATTR_PROPERTY.items():
        c = (F.col("property") == prop) & (F.col("prop_key") == attr)
        cond = c if cond is None else cond | c
    return changes.filter(cond).select(F.col("issue_id").alias("id"), F.col("prop_key").alias("attr"),
                                       F.col("id").alias("journal_id"), "value", "created_on")


def updated_on(attrs=SNAPSHOT_ATTRS) -> Column:
    return F.greatest(F.col("created_on"), *[F.col(f"{a}_changed_on") for a in attrs])


def snapshot_intervals(issues: DataFrame, changes: DataFrame, first: dt.date, last: dt.date,
                       run_wide: bool = False, run_days: int | None = None) -> DataFrame:
    """Validity intervals of the exported issues' state (see ``state_intervals``)."""
    base = issues.select("id", "created_on", *SNAPSHOT_ATTRS)
    return state_intervals(base, tracked_changes(changes), SNAPSHOT_ATTRS, first, last, run_wide, run_days)


def daily_snapshot_rows(issues: DataFrame, changes: DataFrame, start: dt.date | str, max_days: int | None,
                        as_of: dt.date | str, run_wide: bool = False) -> DataFrame:
    """issuesbyday rows from exported issues and changes (target-table format).

    One row per issue and date whose created_on is at or before the date's
    00:00; each attribute as of that instant; ``updated_on`` the latest of
    created_on and the chosen changes' times.  ``run_wide`` reproduces the
    legacy window semantics.
    """
    return each_day(daily_snapshot_spans(issues, changes, start, max_days, as_of, run_wide))


def daily_snapshot_spans(issues: DataFrame, changes: DataFrame, start: dt.date | str, max_days: int | None,
                         as_of: dt.date | str, run_wide: bool = False) -> DataFrame:
    """``daily_snapshot_rows`` with one row for the days from ``date`` to ``until`` on which an issue's state stays the same."""
    first, last = snapshot_range(start, max_days, as_of)
    if first > last:
        return conform(issues.sparkSession.range(0), "issuesbyday", ", until date")
    return state_spans(snapshot_intervals(issues, changes, first, last, run_wide))


def snapshot_from_states(issues: DataFrame, states: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``daily_snapshot_spans`` of the days from ``first`` to ``last``, from the states that loads carry over.

    Only the states in force on these days are read, not the changes behind them.
    """
    return state_spans(intervals_from_states(issues, states, first, last))


def intervals_from_states(issues: DataFrame, states: DataFrame, first: dt.date | str, last: dt.date) -> DataFrame:
    in_force = states.filter((F.col("day") <= F.lit(last)) & (F.col("until").isNull() | (F.col("until") >= F.lit(first))))
    return intervals_of(issues.select("id", "created_on", *SNAPSHOT_ATTRS), in_force, SNAPSHOT_ATTRS, first, last)


def state_spans(intervals: DataFrame) -> DataFrame:
    """Snapshot rows of validity intervals, each from ``date`` to ``until``."""
    return intervals.filter(F.col("valid_from") <= F.col("valid_to")).select(
        "id", F.col("valid_from").alias("date"), *SNAPSHOT_ATTRS, "created_on", updated_on().alias("updated_on"),
        F.col("valid_to").alias("until"))


def state_at_instant(issues: DataFrame, changes: DataFrame, instant: Column) -> DataFrame:
    """Labelled state of every exported issue created at or before ``instant``."""
    base = issues.select("id", "created_on", *SNAPSHOT_ATTRS)
    st = state_at(base, tracked_changes(changes), SNAPSHOT_ATTRS, instant)
    return st.select("id", *SNAPSHOT_ATTRS, "created_on", updated_on().alias("updated_on"))


def snapshot_restatement(store: TargetStore, issues: DataFrame, changes: DataFrame, first: dt.date | str,
                         last: dt.date | str) -> DataFrame:
    """Correct the stored days from ``first`` to ``last``; returns the rows that were wrong, with their new values.

    Changes that arrived after a day was written may alter it.  The days are
    worked out again from all ``changes``; only dates with a different row are
    rewritten, and all of them appear at once.
    """
    first, last = to_date(first), to_date(last)
    new = daily_snapshot_spans(issues, changes, first, (last - first).days, last + dt.timedelta(days=1))
    compared = compare_spans(new, store.read_spans(days_between(first, last)))
    wrong = cut_lineage(compared.filter(F.col("_expected") > F.col("_stored")).select(new.columns))
    merge_restatement(store, wrong)
    return each_day(wrong)


def dates_of(spans: DataFrame) -> list[dt.date]:
    """The different days on which spans hold."""
    return [r["date"] for r in each_day(spans.select("date", "until").distinct()).distinct().collect()]


def merge_restatement(store: TargetStore, rows: DataFrame) -> None:
    """Upsert restated spans into issuesbyday on id and day, rewriting only their dates, all at once.

    ``rows`` is read twice, so pass something materialised.
    """
    dates = dates_of(rows)
    if dates:
        current = match_spans(store.read_spans(dates), rows, ["id"], "_restated")
        store.publish_days(current.filter(F.col("_restated").isNull()).drop("_restated").unionByName(rows), dates)


def state_at_comments(src: TrackerSource) -> DataFrame:
    """One row per comment with the labelled state its issue was in when it was written.

    A comment is a journal with some text in its notes.  Changes made together
    with it count.
    """
    issues = export_issues(src).select("id", *SNAPSHOT_ATTRS)
    comments = src.issue_journals_where(has_text("notes")).join(
        user_names(src.users).select(F.col("id").alias("user_id"), F.col("name").alias("author")), "user_id", "left")
    found = states_at_events(issues, tracked_changes(export_changes(src, tracked_only=True)), SNAPSHOT_ATTRS, comments.select(
        F.col("issue_id").alias("id"), F.col("created_on").alias("at"), F.col("id").alias("journal_id"), "author"))
    return found.select("journal_id", F.col("id").alias("issue_id"), "author", F.col("at").alias("commented_at"), *SNAPSHOT_ATTRS)


def report_blocks(spans: DataFrame) -> tuple[list[tuple], list[int]]:
    """Cut a report into pages that a task writes in one go.

    Returns blocks of days as (first day, last day, number of their first
    page, whether pages are cut by issue id too) and the rows before each
    page.  Only days with more than ``REPORT_TASK_SPANS`` rows are cut by id.
    """
    keys = spans.select("_ids", F.col("date").alias("valid_from"), F.col("until").alias("valid_to"))
    begun = spans.groupBy("date", "_ids").agg(F.count(F.lit(1)).alias("_begun"))
    # One row per day and range of issue ids.
    counts = daily_counts(keys, ["_ids"], "_n").join(begun, ["date", "_ids"], "left").fillna(0, ["_begun"]).collect()
    per_day: dict[dt.date, dict[int, int]] = {}
    starting: Counter = Counter()
    for r in counts:
        per_day.setdefault(r["date"], {})[r["_ids"]] = r["_n"]
        starting[r["date"]] += r["_begun"]
    total = sum(r["_n"] for r in counts)
    most = min(REPORT_TASK_ROWS, total // (3 * spans.sparkSession.sparkContext.defaultParallelism) + 1)
    blocks: list[tuple] = []
    before, done, rows, held = [], 0, 0, 0
    for day in sorted(per_day):
        n = sum(per_day[day].values())
        cut = n > REPORT_TASK_SPANS
        if blocks and not cut and not blocks[-1][3] and rows + n <= most and held + starting[day] <= REPORT_TASK_SPANS:
            blocks[-1] = (blocks[-1][0], day, *blocks[-1][2:])
            rows, held = rows + n, held + starting[day]
        else:
            blocks.append((day, day, len(before), cut))
            rows, held = n, n
            sizes = [per_day[day].get(k, 0) for k in range(max(per_day[day]) + 1)] if cut else [0]
            before += [done + x for x in accumulate(sizes[:-1], initial=0)]
        done += n
    return blocks, before


def report_positions(spans: DataFrame) -> DataFrame:
    """Daily rows of ``spans`` with their ``position`` in a report: day by day, within a day the newest issue first.

    Positions start at 1 and have no gaps.  The partitions of the result follow
    each other in this order, and so do the rows in each.  Spans are moved to
    the task that writes their days and written out there, so the shuffle
    doesn't grow with the number of days.
    ``spans`` is read several times, so pass something materialised.
    """
    ids = F.floor(F.col("id") / REPORT_TASK_SPANS)
    newest = spans.agg(F.max(ids)).first()[0] or 0
    spans = spans.withColumn("_ids", (F.lit(newest) - ids).cast("int"))
    blocks, before = report_blocks(spans)
    table = spans.sparkSession.createDataFrame(blocks, "_first date, _last date, _page int, _cut boolean")
    pieces = (spans.join(F.broadcast(table), (F.col("date") <= F.col("_last")) & (F.col("until") >= F.col("_first")))
              .withColumns({"date": F.greatest("date", "_first"), "until": F.least("until", "_last"),
                            "_page": F.col("_page") + F.when(F.col("_cut"), F.col("_ids")).otherwise(0)})
              .drop("_first", "_last", "_cut", "_ids"))
    # Pages differ in their number of spans.  With several partitions for each, none has to share one.
    ordered = pieces.repartitionByRange(8 * len(before) or 1, "_page").sortWithinPartitions("_page", F.desc("id"))
    return days_in_order(ordered, "_page", before)


def write_report(rows: DataFrame, folder: str) -> None:
    """Write the rows of ``report_positions`` so that the files, read by name, give them in order; ``folder`` must be new."""
    rows.write.options(**REPORT_FILES).parquet(folder)
