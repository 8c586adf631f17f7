"""Runnable jobs: each reads the tracker tables at ``location`` and returns a DataFrame.

``location`` is the folder holding one Parquet file per source table
(``issues.parquet``, ``journals.parquet`` ...).  Parameters default to a full
history run as of ``DEFAULT_AS_OF``; every job also accepts them as keyword
arguments.  Jobs that write targets do so below ``spark.checkpoint.dir``
(a fresh folder per run) unless a ``target`` folder is given, and return what
they published.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions import encode_base64
from auditlake.operators.changelog import as_of_cutoff, change_log as _change_log, decode_id_values, incremental_condition
from auditlake.operators.hierarchy import (issues_in_scope as _issues_in_scope, project_closure as _project_closure,
                                           project_depths as _project_depths, project_scope as _project_scope)
from auditlake.operators.iterate import stored_frame
from auditlake.operators.lookups import ID_KEYS, label_issues
from auditlake.plans import (audit, carry, erasure, export, extracts, graph, mending, quality, reports, retraction, snapshot, sync,
                             timeline, workflow)
from auditlake.session import prepare_session, scratch_path
from auditlake.sources.by_issue import over_stored, store_by_issue
from auditlake.sources.targets import TargetStore
from auditlake.sources.ranges import read_ranges
from auditlake.sources.tracker import TrackerSource

# The day loads run "as of": activity created before its 00:00 counts.
DEFAULT_AS_OF = dt.date(2024, 12, 31)
# Snapshot window of the daily_snapshot job: the first day and the span after it.
DEFAULT_SNAPSHOT_START = dt.date(2024, 6, 1)
DEFAULT_MAX_DAYS = 10
# Project list used by the scope jobs: the service desk's whole subtree.
DEFAULT_PROJECTS = "service-desk"
# Instant of the point-in-time view and upper limit of status durations.
DEFAULT_INSTANT = dt.datetime(2024, 6, 1, 12, 0, 0)
DEFAULT_UNTIL = dt.datetime(2025, 1, 1, 0, 0, 0)


def _src(spark: SparkSession, location: str) -> TrackerSource:
    prepare_session(spark)
    return TrackerSource(spark, location)


def _store(spark: SparkSession, purpose: str, target: str | None) -> TargetStore:
    return TargetStore(spark, target or scratch_path(spark, purpose))


# -- change log -------------------------------------------------------------------

def change_log(spark: SparkSession, location: str) -> DataFrame:
    """Issue journals joined to their field changes, blanks as NULL, text unchanged."""
    src = _src(spark, location)
    return _change_log(src.issue_journals, src.details)


def new_journals(spark: SparkSession, location: str, last_id: int = 0, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issue journals past the cursor and created before the as-of midnight."""
    src = _src(spark, location)
    return src.issue_journals_where(incremental_condition(last_id, as_of)).select("id", "issue_id", "user_id",
                                                                                   "created_on")


def decoded_change_values(spark: SparkSession, location: str) -> DataFrame:
    """Names behind the ids stored as text in attribute changes."""
    src = _src(spark, location)
    d = src.details.filter((F.col("property") == "attr") & F.col("prop_key").isin(list(ID_KEYS)))
    out = decode_id_values(d, src.issue_statuses, src.trackers, src.enumerations, src.users, src.projects)
    return out.select("journal_id", "prop_key", "old_value", "value", "old_name", "new_name")


def issue_initial_state(spark: SparkSession, location: str) -> DataFrame:
    """Attribute ids and resolution of each issue as they were at creation."""
    src = _src(spark, location)
    return export.rewound_issues(src).select("id", "tracker_id", "project_id", "priority_id", "status_id",
                                             "assigned_to_id", "due_date", "resolution")


def labelled_issues(spark: SparkSession, location: str) -> DataFrame:
    """Current state of every issue with names instead of ids."""
    src = _src(spark, location)
    out = label_issues(src.issues, src.trackers, src.projects, src.enumerations, src.issue_statuses, src.users)
    return out.select("id", "tracker", "project", "priority", "status", "is_closed", "author", "assigned_to",
                      "due_date", "created_on")


# -- exports and loads ----------------------------------------------------------------

def export_issues(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, include: str | None = None,
                  exclude: str | None = None, limit: int | None = None, target: str | None = None) -> DataFrame:
    """Load new in-scope issues, as at creation, into the issues target; returns the loaded batch."""
    src = _src(spark, location)
    store = _store(spark, "export_issues", target)
    cursor = sync.id_cursor(store, "issues")
    store.publish_batch("issues", export.export_issues(src, cursor, as_of, include, exclude, limit), cursor)
    return store.read("issues").filter(F.col("id") > cursor)


def export_changes(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, limit: int | None = None,
                   target: str | None = None) -> DataFrame:
    """Load new audit rows, decoded and redacted, into the changes target; returns the loaded batch."""
    src = _src(spark, location)
    store = _store(spark, "export_changes", target)
    cursor = sync.id_cursor(store, "changes")
    store.publish_batch("changes", export.export_changes(src, cursor, as_of, limit), cursor)
    return store.read("changes").filter(F.col("id") > cursor)


def export_issues_compat(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, include: str | None = None,
                         exclude: str | None = None) -> DataFrame:
    """Issue export with the legacy loader's rewind and scope rules."""
    return export.export_issues(_src(spark, location), 0, as_of, include, exclude, legacy=True)


def export_changes_compat(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Change export with the legacy loader's key renaming."""
    return export.export_changes(_src(spark, location), 0, as_of, legacy=True)


def export_changes_in_scope(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, include: str | None = None,
                            exclude: str | None = DEFAULT_PROJECTS, target: str | None = None) -> DataFrame:
    """Change export limited to issues whose current project is in scope; appended to a changes target."""
    src = _src(spark, location)
    scope = _issues_in_scope(src.issues, _project_scope(src.projects, include, exclude))
    store = _store(spark, "export_changes_in_scope", target)
    cursor = sync.id_cursor(store, "changes")
    store.publish_batch("changes", export.export_changes(src, cursor, as_of, scope=scope), cursor)
    return store.read("changes").filter(F.col("id") > cursor)


def first_issue_date(src: TrackerSource, as_of) -> dt.date | None:
    """Date of the earliest issue an export as of ``as_of`` holds (one-column scan)."""
    issues = _issues_in_scope(src.issues.filter(F.col("created_on") < as_of_cutoff(as_of)),
                              src.projects.select("id", "identifier"))
    return issues.agg(F.min(F.to_date("created_on"))).first()[0]


def daily_snapshot(spark: SparkSession, location: str, start=DEFAULT_SNAPSHOT_START, max_days: int | None = DEFAULT_MAX_DAYS,
                   as_of=DEFAULT_AS_OF, include: str | None = None, exclude: str | None = None,
                   target: str | None = None) -> DataFrame:
    """Write each issue's state at the start of each day to issuesbyday; returns the written days."""
    src = _src(spark, location)
    rows = snapshot.daily_snapshot_spans(export.export_issues(src, 0, as_of, include, exclude),
                                         export.export_changes(src, 0, as_of, tracked_only=True), start, max_days, as_of)
    store = _store(spark, "daily_snapshot", target)
    dates = snapshot.days_between(*snapshot.snapshot_range(start, max_days, as_of))
    store.publish_days(rows, dates)
    return store.read_stored("issuesbyday", dates)


def daily_snapshot_compat(spark: SparkSession, location: str, start=DEFAULT_SNAPSHOT_START,
                          max_days: int | None = DEFAULT_MAX_DAYS, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily snapshot with the legacy run-wide window semantics."""
    src = _src(spark, location)
    return snapshot.daily_snapshot_rows(export.export_issues(src, 0, as_of),
                                        export.export_changes(src, 0, as_of, tracked_only=True),
                                        start, max_days, as_of, run_wide=True)


def issue_state_at(spark: SparkSession, location: str, t=DEFAULT_INSTANT) -> DataFrame:
    """Labelled state of every issue at instant ``t``."""
    src = _src(spark, location)
    return snapshot.state_at_instant(export.export_issues(src), export.export_changes(src, tracked_only=True),
                                     F.lit(t).cast("timestamp_ntz"))


def state_at_comments(spark: SparkSession, location: str) -> DataFrame:
    """The state each issue was in when a comment was written."""
    return snapshot.state_at_comments(_src(spark, location))


def snapshot_report(spark: SparkSession, location: str, as_of=dt.date(2025, 1, 1), folder: str | None = None) -> DataFrame:
    """All daily issue states in reading order, also written to files that keep it."""
    src = _src(spark, location)
    start = first_issue_date(src, as_of)
    spans = snapshot.daily_snapshot_spans(export.export_issues(src, 0, as_of), export.export_changes(src, 0, as_of, tracked_only=True),
                                          start or as_of, None, as_of)
    folder = folder or scratch_path(spark, "snapshot_report")
    snapshot.write_report(snapshot.report_positions(stored_frame(spans)), folder)
    return spark.read.parquet(folder)


def source_read_ranges(spark: SparkSession, location: str, parts: int = 64) -> DataFrame:
    """Id ranges of about equally many rows for a parallel read of every source table."""
    return read_ranges(_src(spark, location), parts)


def issue_attribute_history(spark: SparkSession, location: str) -> DataFrame:
    """Periods during which each workflow attribute of each issue held a value."""
    return timeline.issue_attribute_history(_src(spark, location))


def daily_status_counts(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issues per status per day over the whole history."""
    return reports.daily_status_counts(_src(spark, location), as_of)


def snapshot_restatement(spark: SparkSession, location: str, target: str, first=DEFAULT_SNAPSHOT_START,
                         last=DEFAULT_SNAPSHOT_START + dt.timedelta(days=DEFAULT_MAX_DAYS), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Correct days in ``target`` that changes arriving later made wrong; returns the corrected rows."""
    src = _src(spark, location)
    return snapshot.snapshot_restatement(TargetStore(spark, target), export.export_issues(src, 0, as_of),
                                         export.export_changes(src, 0, as_of, tracked_only=True), first, last)


def snapshot_ranges(spark: SparkSession, location: str, loads=(dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2025, 1, 1)),
                    target: str | None = None) -> DataFrame:
    """Daily issue states as date ranges, carried forward from load to load; ``loads`` are their as-of dates."""
    src, store = _src(spark, location), _store(spark, "snapshot_ranges", target)
    for as_of in loads:
        carry.load_ranges(src, store, as_of)
    return carry.snapshot_ranges(store, loads[-1])


def incremental_sync(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, include: str | None = None,
                     exclude: str | None = None, max_issues: int | None = None, max_changes: int | None = None,
                     max_days: int | None = DEFAULT_MAX_DAYS, target: str | None = None) -> DataFrame:
    """One incremental run into the three targets; returns their row counts and cursors."""
    src = _src(spark, location)
    return sync.incremental_sync(src, _store(spark, "incremental_sync", target), as_of, include, exclude,
                                 max_issues, max_changes, max_days)


def backfill_skipped_rows(spark: SparkSession, location: str, target: str, as_of=dt.date(2025, 1, 1),
                          include: str | None = None, exclude: str | None = None) -> DataFrame:
    """Issues and journals that earlier loads into ``target`` passed over, now added to it."""
    return sync.backfill_skipped(_src(spark, location), TargetStore(spark, target), as_of, include, exclude)


def erase_account(spark: SparkSession, location: str, target: str, user_id: int = 2) -> DataFrame:
    """Replace one account's name in the three tables below ``target``; returns the cells replaced per column."""
    return erasure.erase_account(_src(spark, location), TargetStore(spark, target), user_id)


def retract_out_of_scope(spark: SparkSession, location: str, target: str, include: str | None = None,
                         exclude: str | None = DEFAULT_PROJECTS) -> DataFrame:
    """Remove rows of issues outside the scope from the three tables below ``target``; returns their numbers per issue."""
    return retraction.retract_out_of_scope(_src(spark, location), TargetStore(spark, target), include, exclude)


def audit_targets(spark: SparkSession, location: str, target: str, as_of=dt.date(2025, 1, 1)) -> DataFrame:
    """Rows missing from or surplus in the three tables below ``target``, per month, against one full load."""
    return audit.audit_targets(_src(spark, location), TargetStore(spark, target), as_of)


def mend_old_warehouse(spark: SparkSession, location: str, target: str, as_of=dt.date(2025, 1, 1)) -> DataFrame:
    """Replace the cells that the legacy loader got wrong in the three tables below ``target``; returns their numbers."""
    return mending.mend_targets(_src(spark, location), TargetStore(spark, target), as_of)


# -- extracts -------------------------------------------------------------------------

def archive_projects(spark: SparkSession, location: str, projects: str = DEFAULT_PROJECTS, folder: str | None = None) -> DataFrame:
    """Write project subtrees and all they refer to as tracker tables of their own; returns the archived ids."""
    return extracts.archive_projects(_src(spark, location), projects, folder or scratch_path(spark, "archive_projects"))


def shareable_extract(spark: SparkSession, location: str, folder: str | None = None, key: str | None = None) -> DataFrame:
    """Copy the tracker without names and free text; returns the copy's change log.  ``key`` defaults to a random one."""
    return extracts.shareable_extract(_src(spark, location), folder or scratch_path(spark, "shareable_extract"),
                                      key or secrets.token_hex(16))


# -- hierarchy ------------------------------------------------------------------------

def project_closure(spark: SparkSession, location: str, identifiers: str = DEFAULT_PROJECTS) -> DataFrame:
    """Listed projects and all their descendants."""
    return _project_closure(_src(spark, location).projects, identifiers)


def project_scope(spark: SparkSession, location: str, include: str | None = None,
                  exclude: str | None = DEFAULT_PROJECTS) -> DataFrame:
    """Included subtrees minus excluded subtrees."""
    return _project_scope(_src(spark, location).projects, include, exclude)


def issues_in_scope(spark: SparkSession, location: str, include: str | None = None,
                    exclude: str | None = DEFAULT_PROJECTS) -> DataFrame:
    """Issues whose current project lies in the scope."""
    src = _src(spark, location)
    return _issues_in_scope(src.issues, _project_scope(src.projects, include, exclude)).select("id", "project_id")


def project_depths(spark: SparkSession, location: str) -> DataFrame:
    """Root and depth of every project; projects on parent cycles flagged."""
    return _project_depths(_src(spark, location).projects)


def project_rollup_counts(spark: SparkSession, location: str) -> DataFrame:
    return reports.project_rollup_counts(_src(spark, location))


def project_moves(spark: SparkSession, location: str) -> DataFrame:
    return reports.project_moves(_src(spark, location))


def relation_clusters(spark: SparkSession, location: str) -> DataFrame:
    return graph.relation_clusters(_src(spark, location))


def blocking_issues(spark: SparkSession, location: str) -> DataFrame:
    """Open issues that others wait for, directly or through a chain."""
    return graph.blocking_issues(_src(spark, location))


# -- transport codec --------------------------------------------------------------------

def base64_encode_details(spark: SparkSession, location: str) -> DataFrame:
    """Base64 of every detail's old and new value, for text-only transport."""
    d = _src(spark, location).details
    return d.select("journal_id", "property", "prop_key", encode_base64("old_value").alias("old_b64"),
                    encode_base64("value").alias("value_b64"))


# -- reports ------------------------------------------------------------------------

def activity_hour_of_week(spark, location):
    return reports.activity_hour_of_week(_src(spark, location))


def approx_daily_active_users(spark, location):
    return reports.approx_daily_active_users(_src(spark, location))


def approx_heavy_hitter_issues(spark, location, share: float = 0.01):
    return reports.heavy_hitter_issues(_src(spark, location), share)


def top_active_issues(spark, location, k: int = 100):
    return reports.top_active_issues(_src(spark, location), k)


def top_contributors_per_project(spark, location):
    return reports.top_contributors_per_project(_src(spark, location))


def weekly_comment_volume(spark, location):
    return reports.weekly_comment_volume(_src(spark, location))


def first_response_time(spark, location):
    return reports.first_response_time(_src(spark, location))


def change_key_frequency(spark, location):
    return reports.change_key_frequency(_src(spark, location))


def user_daily_activity(spark, location):
    return reports.user_daily_activity(_src(spark, location))


def project_daily_activity(spark, location):
    return reports.project_daily_activity(_src(spark, location))


def status_transition_counts(spark, location):
    return reports.status_transition_counts(_src(spark, location))


def monthly_created_closed(spark, location):
    return reports.monthly_created_closed(_src(spark, location))


def priority_escalations(spark, location):
    return reports.priority_escalations(_src(spark, location))


def due_date_slips(spark, location):
    return reports.due_date_slips(_src(spark, location))


def reassignment_counts(spark, location):
    return reports.reassignment_counts(_src(spark, location))


def assignee_handoffs(spark, location):
    return reports.assignee_handoffs(_src(spark, location))


def resolution_mix_by_tracker(spark, location):
    return reports.resolution_mix_by_tracker(_src(spark, location))


def stale_open_issues(spark, location, as_of=DEFAULT_AS_OF, idle_days: int = 90):
    return reports.stale_open_issues(_src(spark, location), as_of, idle_days)


def daily_backlog_by_root_project(spark, location, as_of=DEFAULT_AS_OF):
    return reports.daily_backlog_by_root_project(_src(spark, location), as_of)


def daily_backlog_by_tracker(spark, location, as_of=DEFAULT_AS_OF):
    """Open issues per day per tracker, from each issue's as-of tracker and status."""
    return reports.daily_backlog_by_tracker(_src(spark, location), as_of)


def assignee_daily_load(spark, location, as_of=DEFAULT_AS_OF):
    return reports.assignee_daily_load(_src(spark, location), as_of)


def overdue_open_daily(spark, location, as_of=DEFAULT_AS_OF):
    return reports.overdue_open_daily(_src(spark, location), as_of)


def open_age_buckets_daily(spark, location, as_of=DEFAULT_AS_OF):
    return reports.open_age_buckets_daily(_src(spark, location), as_of)


def time_in_status(spark, location, until=DEFAULT_UNTIL):
    return timeline.time_in_status(_src(spark, location), until)


def issue_cycle_time(spark, location):
    return timeline.issue_cycle_time(_src(spark, location))


def reopened_issues(spark, location):
    return timeline.reopened_issues(_src(spark, location))


def issue_lifecycle_facts(spark, location):
    return timeline.issue_lifecycle_facts(_src(spark, location))


def field_churn(spark: SparkSession, location: str, stored: str | None = None, buckets: int = 64) -> DataFrame:
    """How often each field of an issue changed, and how often back to an earlier value.

    Reads the log stored by issue as ``stored``; without a name it is stored first.
    """
    src = _src(spark, location)
    if stored is None:
        stored = f"tracker_{secrets.token_hex(8)}"
        store_by_issue(src, stored, buckets, scratch_path(spark, "by_issue"))
    return over_stored(src, stored, timeline.field_churn)


def audit_chain_breaks(spark, location):
    return timeline.audit_chain_breaks(_src(spark, location))


def replay_consistency(spark, location):
    return timeline.replay_consistency(_src(spark, location))


def approx_close_time_quantiles(spark, location, accuracy: int = 10_000):
    """Median, 90th and 99th percentile of seconds to first closure per current tracker."""
    src = _src(spark, location)
    t = F.broadcast(src.trackers.select(F.col("id").alias("tracker_id"), F.col("name").alias("tracker")))
    cyc = (timeline.issue_cycle_time(src).filter(F.col("seconds").isNotNull())
           .join(src.issues.select(F.col("id").alias("issue_id"), "tracker_id"), "issue_id")
           .join(t, "tracker_id", "left"))
    q = F.percentile_approx(F.col("seconds").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (cyc.groupBy("tracker").agg(F.count(F.lit(1)).alias("closed"), q.alias("_q"))
            .select("tracker", "closed", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


# -- data quality ---------------------------------------------------------------------

def source_validation(spark, location, quarantine: str | None = None):
    """Offending rows per integrity rule; the rows are quarantined below the scratch folder."""
    return quality.source_validation(_src(spark, location), quarantine or scratch_path(spark, "quarantine"))


def dedup_audit_extract(spark, location, out: str | None = None):
    """Write de-duplicated journals and details; returns the written journals."""
    journals, _ = quality.dedup_audit_extract(_src(spark, location), out or scratch_path(spark, "dedup"))
    return journals


def orphan_changes(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Delete changes of issues that no longer exist from ``target``; returns the journals removed."""
    return quality.remove_orphan_changes(_src(spark, location), TargetStore(spark, target))


# -- streaming ------------------------------------------------------------------------

def export_changes_stream(spark, location, as_of=DEFAULT_AS_OF, work: str | None = None):
    """Stream journals and details into a changes table equal to the batch export."""
    from auditlake.streaming.jobs import stream_changes
    return stream_changes(spark, location, work or scratch_path(spark, "changes_stream"), as_of)


def status_change_counts_stream(spark, location, work: str | None = None):
    """Stream status changes into exact per-day, per-status counts."""
    from auditlake.streaming.jobs import stream_status_counts
    return stream_status_counts(spark, location, work or scratch_path(spark, "status_stream"))


def daily_snapshot_stream(spark, location, as_of=DEFAULT_AS_OF, work: str | None = None):
    """Stream journals and details into the full daily snapshot, revising days late rows alter."""
    from auditlake.streaming.jobs import stream_daily_snapshot
    return stream_daily_snapshot(spark, location, work or scratch_path(spark, "snapshot_stream"), as_of)


def time_to_close_model(spark, location):
    """Train a time-to-close model on closed issues and score the open ones."""
    from auditlake.plans.model import time_to_close_model as _fit_and_score
    return _fit_and_score(_src(spark, location))


def handoff_latency(spark, location):
    """Time from each assignment to the new assignee's first journal on the issue."""
    return timeline.handoff_latency(_src(spark, location))


# -- process mining -------------------------------------------------------------------

def status_dwell_percentiles(spark: SparkSession, location: str, until=DEFAULT_UNTIL) -> DataFrame:
    """Median, 90th and 99th percentile of the time issues stay in each status, per tracker."""
    return workflow.status_dwell_percentiles(_src(spark, location), until)


def workflow_variants(spark: SparkSession, location: str, until=DEFAULT_UNTIL) -> DataFrame:
    """Sequences of statuses that issues went through, with how many took each and how long."""
    return workflow.workflow_variants(_src(spark, location), until)


def rollback_account_edits(spark: SparkSession, location: str, user_id: int = 3, since=dt.datetime(2024, 1, 1),
                           until=DEFAULT_UNTIL) -> DataFrame:
    """Values to restore to undo one account's edits in a period; account 3 is the anonymous one."""
    return workflow.rollback_account_edits(_src(spark, location), user_id, since, until)


def suggest_assignees(spark: SparkSession, location: str, split=dt.datetime(2024, 7, 1)) -> DataFrame:
    """Three suggested first assignees for every issue created since ``split``, and who it really was."""
    return workflow.suggest_assignees(_src(spark, location), split)
