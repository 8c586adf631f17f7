"""Reports over the tracker: activity, workflow, hierarchy and daily backlog.

All are grouped aggregates or as-of interval counts; none expands issues to
days.  Counts are exact unless the name says approximate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import ceil_day, display_name, has_text, midnight, parse_date, parse_int
from auditlake.operators.asof import daily_counts, state_intervals
from auditlake.operators.changelog import incremental_filter
from auditlake.operators.hierarchy import issues_in_scope, project_ancestry, project_depths
from auditlake.operators.lookups import priority_names
from auditlake.plans.export import rewound_issues
from auditlake.plans.snapshot import to_date
from auditlake.plans.timeline import current_resolution, status_details
from auditlake.sources.tracker import TrackerSource


def _issue_journals_on_existing(src: TrackerSource) -> DataFrame:
    return src.issue_journals.join(src.issues.select(F.col("id").alias("issue_id"), "project_id"), "issue_id")


def _details_per_journal(src: TrackerSource) -> DataFrame:
    return src.details.groupBy(F.col("journal_id").alias("id")).agg(F.count(F.lit(1)).alias("_details"))


# -- activity ------------------------------------------------------------------

def activity_hour_of_week(src: TrackerSource) -> DataFrame:
    """Issue journals by ISO day of week (1 Monday) and hour of day."""
    j = src.issue_journals
    dow = ((F.dayofweek("created_on") + 5) % 7 + 1).cast("int")
    return (j.groupBy(dow.alias("dow"), F.hour("created_on").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("journals"), F.countDistinct("user_id").alias("users")))


def approx_daily_active_users(src: TrackerSource, lg_config_k: int = 16) -> DataFrame:
    """Distinct journal writers per day, estimated with an HLL sketch per day.

    The sketch is exact while a day has few writers (its list mode) and has a
    relative standard error of about 1.04 / sqrt(2 ** lg_config_k) (0.4% at
    16) beyond that.  Sketches merge, so per-day results can be rolled up.
    """
    return (src.journals.groupBy(F.to_date("created_on").alias("date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("active_users")))


def journals_per_issue(src: TrackerSource) -> DataFrame:
    """(issue_id, journals): distinct issue journals per journalized issue id (combined map-side)."""
    return src.issue_journals.groupBy("issue_id").agg(F.count(F.lit(1)).alias("journals"))


def heavy_hitter_issues(src: TrackerSource, share: float = 0.01) -> DataFrame:
    """Issues holding at least ``share`` of all issue journals, with their journal count.

    Counts are exact: a grouped count combines map-side, so it costs one
    shuffle of (issue, partial count) pairs and no sketch error is needed.
    """
    counts = journals_per_issue(src)
    total = counts.agg(F.sum("journals")).first()[0] or 0
    return (counts.filter(F.col("journals") >= F.lit(share * total))
            .select("issue_id", F.col("journals").cast("double").alias("journals")))


def top_active_issues(src: TrackerSource, k: int = 100) -> DataFrame:
    """The ``k`` issues with the most journals (ties by smaller id), ranked from 1."""
    top = journals_per_issue(src).orderBy(F.desc("journals"), "issue_id").limit(int(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("journals"), "issue_id")).cast("long"))


def top_contributors_per_project(src: TrackerSource, k: int = 3) -> DataFrame:
    """Top ``k`` users per current project by journals written on its issues."""
    counts = (_issue_journals_on_existing(src).groupBy("project_id", "user_id")
              .agg(F.count(F.lit(1)).alias("journals")))
    w = Window.partitionBy("project_id").orderBy(F.desc("journals"), "user_id")
    return (counts.withColumn("rank", F.row_number().over(w).cast("long"))
            .filter(F.col("rank") <= int(k)))


def weekly_comment_volume(src: TrackerSource) -> DataFrame:
    """Written comments per week (Monday start): count, characters, authors."""
    c = src.issue_journals.filter(has_text("notes"))
    return (c.groupBy(F.to_date(F.date_trunc("week", F.col("created_on").cast("timestamp"))).alias("week"))
            .agg(F.count(F.lit(1)).alias("comments"), F.sum(F.length("notes")).cast("long").alias("note_chars"),
                 F.countDistinct("user_id").alias("authors")))


def first_response_time(src: TrackerSource) -> DataFrame:
    """Earliest non-author comment per issue and the seconds it took."""
    issues = src.issues.select(F.col("id").alias("issue_id"), "author_id", F.col("created_on").alias("_created"))
    r = (src.issue_journals.filter(has_text("notes"))
         .join(issues, "issue_id").filter(F.col("user_id") != F.col("author_id")))
    first = r.groupBy("issue_id", "_created").agg(F.min(F.struct("created_on", "id", "user_id")).alias("_r"))
    micros = F.unix_micros(F.col("_r.created_on").cast("timestamp")) - F.unix_micros(F.col("_created").cast("timestamp"))
    return first.select("issue_id", F.col("_r.user_id").alias("responder_id"),
                        F.col("_r.created_on").alias("responded_at"),
                        F.floor(micros / F.lit(1_000_000)).cast("long").alias("seconds"))


def change_key_frequency(src: TrackerSource) -> DataFrame:
    """Field changes and affected issues per (property, key); attachment keys pooled."""
    d = src.issue_details
    key = F.when(F.col("property") == "attachment", F.lit(None).cast("string")).otherwise(F.col("prop_key"))
    return (d.groupBy("property", key.alias("prop_key"))
            .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("issue_id").alias("issues")))


def user_daily_activity(src: TrackerSource) -> DataFrame:
    """Per user and day: journals, their details and issues touched."""
    users = src.users.select(F.col("id").alias("user_id"), display_name().alias("user_name"))
    j = (src.journals.join(_details_per_journal(src), "id", "left")
         .withColumn("_issue", F.when(F.col("journalized_type") == "Issue", F.col("journalized_id"))))
    agg = (j.groupBy("user_id", F.to_date("created_on").alias("date"))
           .agg(F.count(F.lit(1)).alias("journals"),
                F.coalesce(F.sum("_details"), F.lit(0)).cast("long").alias("details"),
                F.countDistinct("_issue").alias("issues")))
    return agg.join(users, "user_id", "left").select("user_id", "date", "user_name", "journals", "details", "issues")


def project_daily_activity(src: TrackerSource) -> DataFrame:
    """Per day and top-level project: journals, details, distinct users and issues."""
    roots = project_depths(src.projects).select(F.col("id").alias("project_id"), F.col("root_id").alias("root_project_id"))
    j = (_issue_journals_on_existing(src).join(roots, "project_id", "left")
         .join(_details_per_journal(src), "id", "left"))
    return (j.groupBy(F.to_date("created_on").alias("date"), "root_project_id")
            .agg(F.count(F.lit(1)).alias("journals"),
                 F.coalesce(F.sum("_details"), F.lit(0)).cast("long").alias("details"),
                 F.countDistinct("user_id").alias("users"), F.countDistinct("issue_id").alias("issues")))


# -- workflow ------------------------------------------------------------------

def status_transition_counts(src: TrackerSource) -> DataFrame:
    """Transitions between named statuses, with distinct issues per pair."""
    st = F.broadcast(src.issue_statuses.select("id", "name"))
    d = (status_details(src)
         .join(st.select(F.col("id").alias("_o"), F.col("name").alias("from_status")), parse_int("old_value") == F.col("_o"))
         .join(st.select(F.col("id").alias("_n"), F.col("name").alias("to_status")), parse_int("value") == F.col("_n")))
    return (d.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("issue_id").alias("issues")))


def monthly_created_closed(src: TrackerSource) -> DataFrame:
    """Issues created per month against status changes from an open to a closed status."""
    st = F.broadcast(src.issue_statuses.select("id", "is_closed"))
    created = src.issues.groupBy(F.trunc(F.to_date("created_on"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("created"))
    closing = (status_details(src)
               .join(st.select(F.col("id").alias("_o"), F.col("is_closed").alias("_oc")), parse_int("old_value") == F.col("_o"))
               .join(st.select(F.col("id").alias("_n"), F.col("is_closed").alias("_nc")), parse_int("value") == F.col("_n"))
               .filter(F.col("_nc") & ~F.col("_oc")))
    closed = closing.groupBy(F.trunc(F.to_date("created_on"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("closed"))
    return (created.join(closed, "month", "full")
            .select("month", F.coalesce("created", F.lit(0)).cast("long").alias("created"),
                    F.coalesce("closed", F.lit(0)).cast("long").alias("closed")))


def _attr_details(src: TrackerSource, key: str) -> DataFrame:
    d = src.issue_details
    return d.filter((F.col("property") == "attr") & (F.col("prop_key") == key))


def priority_escalations(src: TrackerSource) -> DataFrame:
    """Monthly raises and lowerings of priority by the priorities' position."""
    pr = F.broadcast(priority_names(src.enumerations).select("id", "position"))
    d = (_attr_details(src, "priority_id")
         .join(pr.select(F.col("id").alias("_o"), F.col("position").alias("_op")), parse_int("old_value") == F.col("_o"))
         .join(pr.select(F.col("id").alias("_n"), F.col("position").alias("_np")), parse_int("value") == F.col("_n")))
    return (d.groupBy(F.trunc(F.to_date("created_on"), "month").alias("month"))
            .agg(F.count(F.when(F.col("_np") > F.col("_op"), 1)).alias("escalations"),
                 F.count(F.when(F.col("_np") < F.col("_op"), 1)).alias("deescalations")))


def due_date_slips(src: TrackerSource) -> DataFrame:
    """Issues whose due date moved later: how often and by how many days in total."""
    d = (_attr_details(src, "due_date").withColumn("_o", parse_date("old_value")).withColumn("_n", parse_date("value"))
         .filter(F.col("_n") > F.col("_o")))
    return d.groupBy("issue_id").agg(F.count(F.lit(1)).alias("slips"),
                                     F.sum(F.datediff("_n", "_o")).cast("long").alias("days_slipped"))


def reassignment_counts(src: TrackerSource) -> DataFrame:
    """Per issue: assignee changes and distinct people who held it."""
    d = _attr_details(src, "assigned_to_id")
    per = d.groupBy("issue_id").agg(F.count(F.lit(1)).alias("changes"))
    held = (d.select("issue_id", parse_int("value").alias("who"))
            .unionByName(rewound_issues(src).select(F.col("id").alias("issue_id"), F.col("assigned_to_id").alias("who")))
            .filter(F.col("who").isNotNull())
            .groupBy("issue_id").agg(F.countDistinct("who").alias("assignees")))
    return (src.issues.select(F.col("id").alias("issue_id"))
            .join(per, "issue_id", "left").join(held, "issue_id", "left")
            .select("issue_id", F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
                    F.coalesce("assignees", F.lit(0)).cast("long").alias("assignees")))


def assignee_handoffs(src: TrackerSource) -> DataFrame:
    """Directed hand-offs between assignees with the issues involved."""
    d = (_attr_details(src, "assigned_to_id").withColumn("from_user_id", parse_int("old_value"))
         .withColumn("to_user_id", parse_int("value"))
         .filter(F.col("from_user_id") != F.col("to_user_id")))
    return (d.groupBy("from_user_id", "to_user_id")
            .agg(F.count(F.lit(1)).alias("handoffs"), F.countDistinct("issue_id").alias("issues")))


def resolution_mix_by_tracker(src: TrackerSource) -> DataFrame:
    """Issues per (current tracker name, current resolution)."""
    t = F.broadcast(src.trackers.select(F.col("id").alias("tracker_id"), F.col("name").alias("tracker")))
    i = (src.issues.select(F.col("id").alias("issue_id"), "tracker_id")
         .join(current_resolution(src), "issue_id", "left").join(t, "tracker_id", "left"))
    return i.groupBy("tracker", "resolution").agg(F.count(F.lit(1)).alias("issues"))


def stale_open_issues(src: TrackerSource, as_of: dt.date | str, idle_days: int = 90) -> DataFrame:
    """Open issues with no journal activity for more than ``idle_days`` before ``as_of``."""
    cutoff = midnight(F.lit(to_date(as_of)))
    closed = F.broadcast(src.issue_statuses.filter(F.col("is_closed")).select(F.col("id").alias("status_id")))
    cand = (src.issues.filter(F.col("created_on") < cutoff).join(closed, "status_id", "left_anti")
            .select(F.col("id").alias("issue_id"), "created_on"))
    last = (src.issue_journals.filter(F.col("created_on") < cutoff).groupBy("issue_id")
            .agg(F.max("created_on").alias("_last")))
    act = cand.join(last, "issue_id", "left").select(
        "issue_id", F.greatest(F.coalesce("_last", "created_on"), F.col("created_on")).alias("last_activity"))
    idle = F.unix_micros(cutoff.cast("timestamp")) - F.unix_micros(F.col("last_activity").cast("timestamp"))
    return (act.filter(F.col("last_activity") < cutoff - F.expr(f"INTERVAL {int(idle_days)} DAYS"))
            .select("issue_id", "last_activity",
                    F.floor(idle / F.lit(86_400_000_000)).cast("long").alias("idle_days_actual")))


# -- hierarchy -----------------------------------------------------------------

def project_moves(src: TrackerSource) -> DataFrame:
    """Moves between projects and whether they stayed under the same top-level project."""
    depths = project_depths(src.projects).select("id", "root_id")
    d = (_attr_details(src, "project_id").withColumn("from_project_id", parse_int("old_value"))
         .withColumn("to_project_id", parse_int("value")).filter(F.col("from_project_id") != F.col("to_project_id"))
         .join(depths.select(F.col("id").alias("from_project_id"), F.col("root_id").alias("_fr")), "from_project_id", "left")
         .join(depths.select(F.col("id").alias("to_project_id"), F.col("root_id").alias("_tr")), "to_project_id", "left"))
    same = F.when(F.col("_fr").isNotNull() & F.col("_tr").isNotNull(), F.col("_fr") == F.col("_tr"))
    return d.select("journal_id", "issue_id", F.col("created_on").alias("moved_at"), "from_project_id",
                    "to_project_id", same.alias("same_root"))


def project_rollup_counts(src: TrackerSource) -> DataFrame:
    """Issues and open issues in each project's whole subtree."""
    closed = F.broadcast(src.issue_statuses.filter(F.col("is_closed")).select(F.col("id").alias("status_id"),
                                                                              F.lit(True).alias("_closed")))
    per = (src.issues.join(closed, "status_id", "left").groupBy(F.col("project_id").alias("id"))
           .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_closed").isNull(), 1)).alias("_open")))
    up = project_ancestry(src.projects).join(per, "id").groupBy(F.col("ancestor_id").alias("project_id")).agg(
        F.sum("_n").alias("issues"), F.sum("_open").alias("open_issues"))
    return (src.projects.select(F.col("id").alias("project_id")).join(up, "project_id", "left")
            .select("project_id", F.coalesce("issues", F.lit(0)).cast("long").alias("issues"),
                    F.coalesce("open_issues", F.lit(0)).cast("long").alias("open_issues")))


# -- daily backlog (as-of ids) ---------------------------------------------------

def daily_status_counts(src: TrackerSource, as_of: dt.date | str) -> DataFrame:
    """Issues per status and day, as in the daily snapshot, up to the day before ``as_of``.

    Only the status is followed, so changes to other attributes cut no interval.
    """
    issues = issues_in_scope(incremental_filter(src.issues, 0, as_of), src.projects)
    first = issues.agg(F.min(F.to_date("created_on"))).first()[0]
    names = F.broadcast(src.issue_statuses.select(F.col("id").alias("_status_id"), F.col("name").alias("status")))
    base = (rewound_issues(src, issues).join(names, F.col("status_id") == F.col("_status_id"), "left")
            .select("id", "created_on", "status"))
    changes = (status_details(src).join(names, parse_int("value") == F.col("_status_id"), "left")
               .select(F.col("issue_id").alias("id"), F.lit("status").alias("attr"), "journal_id", F.col("status").alias("value"),
                       "created_on"))
    iv = state_intervals(base, changes, ["status"], first, to_date(as_of) - dt.timedelta(days=1))
    return daily_counts(iv, ["status"], "issues").select("date", "status", "issues")


def backlog_intervals(src: TrackerSource, as_of: dt.date | str, *keys: str) -> tuple[DataFrame, dt.date, dt.date]:
    """As-of intervals of each issue's status and of the columns in ``keys`` (parsed), from the
    earliest issue's date through the day before ``as_of``, with ``open``.

    Changes to other columns cut no interval.
    """
    keys = ("status_id", *keys)
    first = src.issues.agg(F.min(F.to_date("created_on"))).first()[0]
    last = to_date(as_of) - dt.timedelta(days=1)
    base = rewound_issues(src).select("id", "created_on", *[F.col(c).cast("string").alias(c) for c in keys])
    changes = (src.issue_details
               .filter((F.col("property") == "attr") & F.col("prop_key").isin(list(keys)))
               .select(F.col("issue_id").alias("id"), F.col("prop_key").alias("attr"), "journal_id", "value",
                       "created_on"))
    iv = state_intervals(base, changes, keys, first, last)
    closed = F.broadcast(src.issue_statuses.filter(F.col("is_closed")).select(F.col("id").alias("_closed_id")))
    parsed = [(parse_date(c) if c == "due_date" else parse_int(c)).alias(c) for c in keys]
    iv = (iv.select("id", "valid_from", "valid_to", "created_on", *parsed)
          .join(closed, F.col("status_id") == F.col("_closed_id"), "left")
          .withColumn("open", F.col("_closed_id").isNull()).drop("_closed_id"))
    return iv, first, last


def daily_backlog_by_root_project(src: TrackerSource, as_of: dt.date | str) -> DataFrame:
    iv, _, _ = backlog_intervals(src, as_of, "project_id")
    roots = project_depths(src.projects).select(F.col("id").alias("project_id"), F.col("root_id").alias("root_project_id"))
    return daily_counts(iv.filter("open").join(roots, "project_id", "left"), ["root_project_id"], "open_issues") \
        .select("date", "root_project_id", "open_issues")


def daily_backlog_by_tracker(src: TrackerSource, as_of: dt.date | str) -> DataFrame:
    """Open issues per day per as-of tracker name (NULL when the tracker id is unknown)."""
    iv, _, _ = backlog_intervals(src, as_of, "tracker_id")
    names = F.broadcast(src.trackers.select(F.col("id").alias("tracker_id"), F.col("name").alias("tracker")))
    return daily_counts(iv.filter("open").join(names, "tracker_id", "left"), ["tracker"], "open_issues") \
        .select("date", "tracker", "open_issues")


def assignee_daily_load(src: TrackerSource, as_of: dt.date | str) -> DataFrame:
    iv, _, _ = backlog_intervals(src, as_of, "assigned_to_id")
    held = iv.filter(F.col("open") & F.col("assigned_to_id").isNotNull()).withColumnRenamed("assigned_to_id", "assignee_id")
    return daily_counts(held, ["assignee_id"], "open_issues").select("date", "assignee_id", "open_issues")


def overdue_open_daily(src: TrackerSource, as_of: dt.date | str) -> DataFrame:
    """Open issues past their as-of due date, per day; days with none show 0."""
    iv, first, last = backlog_intervals(src, as_of, "due_date")
    overdue = (iv.filter(F.col("open") & F.col("due_date").isNotNull())
               .withColumn("valid_from", F.greatest("valid_from", F.date_add("due_date", 1))))
    counts = daily_counts(overdue.withColumn("_all", F.lit(1)), ["_all"], "overdue")
    spark = src.spark
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    return (days.join(counts.select("date", "overdue"), "date", "left")
            .select("date", F.coalesce("overdue", F.lit(0)).cast("long").alias("overdue")))


# Age buckets in whole days since creation: label, lowest and highest age.
AGE_BUCKETS = (("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-365", 91, 365), ("366+", 366, None))


def open_age_buckets_daily(src: TrackerSource, as_of: dt.date | str) -> DataFrame:
    """Open issues per day by age bucket; each interval is cut at the bucket edges."""
    iv, _, _ = backlog_intervals(src, as_of)
    start_day = ceil_day("created_on")  # the age is the number of days since this date
    parts = F.array(*[F.struct(F.lit(label).alias("bucket"), F.lit(lo).alias("lo"),
                               F.lit(hi if hi is not None else 1 << 30).alias("hi"))
                      for label, lo, hi in AGE_BUCKETS])
    cut = (iv.filter("open").select("id", "valid_from", "valid_to", start_day.alias("_d0"),
                                    F.explode(parts).alias("_b"))
           .select("id", F.col("_b.bucket").alias("bucket"),
                   F.greatest("valid_from", F.date_add("_d0", F.col("_b.lo"))).alias("valid_from"),
                   F.least("valid_to", F.date_add("_d0", F.least(F.col("_b.hi"), F.lit(1 << 20)))).alias("valid_to")))
    return daily_counts(cut, ["bucket"], "open_issues").select("date", "bucket", "open_issues")
