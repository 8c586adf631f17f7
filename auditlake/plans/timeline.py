"""Per-issue timelines: status durations, closure, reopenings, attribute history.

Ordered per-issue scans use :func:`ordered_neighbours`, which splits each
issue's events by day (or journal id range) so a hot issue is spread over
many tasks; first/last events are grouped aggregates with map-side combine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import blank_to_null, has_text, parse_date, parse_int
from auditlake.operators.lookups import resolution_field
from auditlake.operators.rewind import REWOUND_COLUMNS
from auditlake.operators.sequence import ordered_neighbours
from auditlake.plans.export import export_changes, export_issues, rewound_issues
from auditlake.plans.snapshot import SNAPSHOT_ATTRS, tracked_changes
from auditlake.sources.tracker import TrackerSource

# Journal-id range used to split one issue's log into buckets of consecutive ids.
JOURNAL_ID_BUCKET = 1 << 16


def _seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps, read as UTC)."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def closed_statuses(src: TrackerSource) -> DataFrame:
    return F.broadcast(src.issue_statuses.filter(F.col("is_closed")).select(F.col("id").alias("closed_id")))


def status_details(src: TrackerSource) -> DataFrame:
    """Distinct attr status_id details of issue journals with their journal's issue and time."""
    d = src.issue_details
    return d.filter((F.col("property") == "attr") & (F.col("prop_key") == "status_id"))


def status_timeline(src: TrackerSource, until: dt.datetime | str | None = None) -> DataFrame:
    """Status segments (issue_id, status_id, start, end, kind) of every issue.

    The initial status (from the rewound state) holds from created_on.  Each
    status change -- one per journal, the greatest value -- sets the parsed
    value from the later of its own and the issue's created_on, in order of
    created_on then journal id.  A segment ends at the next change, or at
    ``until`` (NULL when open-ended).  Only issues and changes before
    ``until`` count.
    """
    limit = F.lit(until).cast("timestamp_ntz") if until is not None else None
    issues = rewound_issues(src).select(F.col("id").alias("issue_id"), F.col("created_on").alias("issue_created"),
                                        F.col("status_id").alias("init_status"))
    if limit is not None:
        issues = issues.filter(F.col("issue_created") < limit)
    ch = status_details(src)
    if limit is not None:
        ch = ch.filter(F.col("created_on") < limit)
    ch = (ch.groupBy("issue_id", "journal_id", "created_on").agg(F.max("value").alias("value"))
          .join(issues.select("issue_id", "issue_created"), "issue_id")
          .withColumn("eff", F.greatest("created_on", "issue_created")))
    nb = ordered_neighbours(ch, ["issue_id"], ["created_on", "journal_id"], F.to_date("created_on"), ["eff"])
    end_default = limit if limit is not None else F.lit(None).cast("timestamp_ntz")
    changes = nb.select("issue_id", parse_int("value").alias("status_id"), F.col("eff").alias("start"),
                        F.coalesce(F.col("next_eff"), end_default).alias("end"), F.lit("change").alias("kind"),
                        "journal_id", "created_on")
    first = ch.groupBy("issue_id").agg(F.min(F.struct("created_on", "journal_id", "eff")).alias("_f"))
    initial = (issues.join(first, "issue_id", "left")
               .select("issue_id", F.col("init_status").alias("status_id"), F.col("issue_created").alias("start"),
                       F.coalesce(F.col("_f")["eff"], end_default).alias("end"), F.lit("initial").alias("kind"),
                       F.lit(None).cast("long").alias("journal_id"),
                       F.col("issue_created").alias("created_on")))
    return initial.unionByName(changes)


def time_in_status(src: TrackerSource, until: dt.datetime | str) -> DataFrame:
    """(issue_id, status_id, seconds): total whole seconds each issue held each status."""
    seg = status_timeline(src, until)
    micros = F.unix_micros(F.col("end").cast("timestamp")) - F.unix_micros(F.col("start").cast("timestamp"))
    return (seg.groupBy("issue_id", "status_id").agg(F.sum(micros).alias("_us"))
            .select("issue_id", "status_id", F.floor(F.col("_us") / F.lit(1_000_000)).cast("long").alias("seconds"))
            .filter(F.col("seconds") > 0))


def issue_cycle_time(src: TrackerSource) -> DataFrame:
    """(issue_id, created_on, closed_at, seconds): time to the first closed status."""
    seg = status_timeline(src).join(closed_statuses(src), F.col("status_id") == F.col("closed_id"), "left")
    closed = seg.filter(F.col("closed_id").isNotNull())
    first = closed.groupBy("issue_id").agg(
        F.min(F.struct(F.col("kind") != "initial", "created_on", "journal_id", "start")).alias("_c"))
    issues = src.issues.select(F.col("id").alias("issue_id"), "created_on")
    return (issues.join(first, "issue_id", "left")
            .select("issue_id", "created_on", F.col("_c")["start"].alias("closed_at"))
            .withColumn("seconds", _seconds_between(F.col("created_on"), F.col("closed_at"))))


def reopenings(src: TrackerSource) -> DataFrame:
    """Status details going from a closed status to an open one (both existing)."""
    st = F.broadcast(src.issue_statuses.select("id", "is_closed"))
    d = status_details(src).withColumn("_old", parse_int("old_value")).withColumn("_new", parse_int("value"))
    d = (d.join(st.select(F.col("id").alias("_old"), F.col("is_closed").alias("_old_closed")), "_old")
          .join(st.select(F.col("id").alias("_new"), F.col("is_closed").alias("_new_closed")), "_new"))
    return d.filter(F.col("_old_closed") & ~F.col("_new_closed"))


def reopened_issues(src: TrackerSource) -> DataFrame:
    """(issue_id, reopens, last_reopened_at) for issues reopened at least once."""
    return reopenings(src).groupBy("issue_id").agg(F.count(F.lit(1)).alias("reopens"),
                                                    F.max("created_on").alias("last_reopened_at"))


def issue_lifecycle_facts(src: TrackerSource) -> DataFrame:
    """One wide row per issue: first assignment, first/last closure, counts."""
    closed = closed_statuses(src)
    seg = (status_timeline(src)
           .join(closed, F.col("status_id") == F.col("closed_id"), "left")
           .withColumn("is_closed", F.col("closed_id").isNotNull()))
    # A segment enters a closed status when the one before it was not closed.
    nb = ordered_neighbours(seg.withColumn("_order", F.col("kind") != "initial"), ["issue_id"],
                            ["_order", "created_on", "journal_id"], F.to_date("start"), ["is_closed"])
    entering = nb.filter(F.col("is_closed") & ~F.coalesce(F.col("prev_is_closed"), F.lit(False)))
    closures = entering.groupBy("issue_id").agg(F.max("start").alias("last_closed_at"))
    init = rewound_issues(src).select(F.col("id").alias("issue_id"), "created_on", "assigned_to_id")
    assigned = (src.issue_details
                .filter((F.col("property") == "attr") & (F.col("prop_key") == "assigned_to_id")
                        & parse_int("value").isNotNull())
                .groupBy("issue_id").agg(F.min("created_on").alias("_first_assigned")))
    status_counts = status_details(src).groupBy("issue_id").agg(F.count(F.lit(1)).alias("status_changes"))
    reopens = reopenings(src).groupBy("issue_id").agg(F.count(F.lit(1)).alias("reopens"))
    comments = (src.issue_journals.filter(has_text("notes")).groupBy("issue_id")
                .agg(F.count(F.lit(1)).alias("comments")))
    cycle = issue_cycle_time(src).select("issue_id", F.col("closed_at").alias("first_closed_at"))
    return (init.join(assigned, "issue_id", "left").join(cycle, "issue_id", "left")
            .join(closures, "issue_id", "left").join(status_counts, "issue_id", "left")
            .join(reopens, "issue_id", "left").join(comments, "issue_id", "left")
            .select("issue_id", "created_on",
                    F.when(F.col("assigned_to_id").isNotNull(), F.col("created_on"))
                    .otherwise(F.col("_first_assigned")).alias("first_assigned_at"),
                    "first_closed_at", "last_closed_at",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("status_changes", "reopens", "comments")]))


def issue_attribute_history(src: TrackerSource) -> DataFrame:
    """One row per period during which a workflow attribute held a value.

    seq 0 is the exported initial value from created_on; each later change
    (one per journal, the greatest value) opens the next period at its
    created_on, in order of created_on then journal id.
    """
    issues = export_issues(src)
    ids = issues.select(F.col("id").alias("issue_id"))
    changes = (tracked_changes(export_changes(src, tracked_only=True)).withColumnRenamed("id", "issue_id")
               .join(ids, "issue_id", "left_semi")
               .groupBy("issue_id", "attr", "journal_id", "created_on")
               .agg(F.max(F.struct(F.col("value").isNotNull(), F.col("value")))["value"].alias("value")))
    nb = ordered_neighbours(changes.withColumnRenamed("created_on", "valid_from"), ["issue_id", "attr"],
                            ["valid_from", "journal_id"], F.to_date("valid_from"), ["valid_from"])
    later = nb.select("issue_id", F.col("attr").alias("attribute"), "seq", "value", "journal_id", "valid_from",
                      F.col("next_valid_from").alias("valid_to"))
    first = changes.groupBy("issue_id", "attr").agg(F.min(F.struct("created_on", "journal_id")).alias("_f"))
    base = issues.select(F.col("id").alias("issue_id"), "created_on",
                         F.explode(F.array(*[F.struct(F.lit(a).alias("attr"), F.col(a).alias("value"))
                                             for a in SNAPSHOT_ATTRS])).alias("_a"))
    initial = (base.select("issue_id", "created_on", F.col("_a.attr").alias("attr"), F.col("_a.value").alias("value"))
               .join(first, ["issue_id", "attr"], "left")
               .select("issue_id", F.col("attr").alias("attribute"), F.lit(0).cast("long").alias("seq"), "value",
                       F.lit(None).cast("long").alias("journal_id"), F.col("created_on").alias("valid_from"),
                       F.col("_f")["created_on"].alias("valid_to")))
    return initial.unionByName(later)


def audit_chain_breaks(src: TrackerSource) -> DataFrame:
    """Details whose old value contradicts the previous detail's value for the same key."""
    res = resolution_field(src.custom_fields).select("resolution_key")
    d = src.issue_details.join(res, F.col("prop_key") == F.col("resolution_key"), "left")
    tracked = (((F.col("property") == "attr") & F.col("prop_key").isin(list(REWOUND_COLUMNS)))
               | ((F.col("property") == "cf") & F.col("resolution_key").isNotNull()))
    d = d.filter(tracked).select("issue_id", "property", "prop_key", "journal_id", "old_value", "value")
    # Within a journal, details of one key are ordered by value, then old value.
    nb = ordered_neighbours(d, ["issue_id", "property", "prop_key"], ["journal_id", "value", "old_value"],
                            F.floor(F.col("journal_id") / F.lit(JOURNAL_ID_BUCKET)), ["value"])
    brk = nb.filter((F.col("seq") > 1)
                    & (F.coalesce(F.col("prev_value"), F.lit("")) != F.coalesce(F.col("old_value"), F.lit(""))))
    return brk.select("issue_id", "prop_key", "journal_id", F.col("prev_value").alias("expected"),
                      F.col("old_value").alias("found"))


def _as_text(column: str, value: Column) -> Column:
    return F.date_format(value, "yyyy-MM-dd") if column == "due_date" else value.cast("string")


def replay_consistency(src: TrackerSource) -> DataFrame:
    """Attributes where replaying the log from the rewound state misses the current value."""
    d = src.issue_details.filter(F.col("property") == "attr")
    last = d.groupBy("issue_id").agg(*[
        F.max(F.when(F.col("prop_key") == c, F.struct("journal_id", "value"))).alias(f"_{c}")
        for c in REWOUND_COLUMNS])
    init = rewound_issues(src).select("id", *[F.col(c).alias(f"_init_{c}") for c in REWOUND_COLUMNS])
    cur = src.issues.join(init, "id").join(last, F.col("id") == F.col("issue_id"), "left")
    rows = []
    for c in REWOUND_COLUMNS:
        parse = parse_date if c == "due_date" else parse_int
        replayed = F.when(F.col(f"_{c}").isNotNull(), parse(F.col(f"_{c}")["value"])).otherwise(F.col(f"_init_{c}"))
        rows.append(F.struct(F.lit(c).alias("attribute"), _as_text(c, replayed).alias("replayed"),
                             _as_text(c, F.col(c)).alias("current")))
    out = cur.select(F.col("id").alias("issue_id"), F.explode(F.array(*rows)).alias("_r"))
    out = out.select("issue_id", "_r.attribute", "_r.replayed", "_r.current")
    return out.filter(~F.col("replayed").eqNullSafe(F.col("current")))


def current_resolution(src: TrackerSource) -> DataFrame:
    """(issue_id, resolution): the latest resolution detail's value, '' as NULL."""
    res = resolution_field(src.custom_fields).select("resolution_key")
    d = src.issue_details.join(res, F.col("prop_key") == F.col("resolution_key"))
    return (d.filter(F.col("property") == "cf").groupBy("issue_id")
            .agg(F.max(F.struct("journal_id", "value")).alias("_r"))
            .select("issue_id", blank_to_null(F.col("_r")["value"]).alias("resolution")))


def handoff_latency(src: TrackerSource) -> DataFrame:
    """Per assignment: time until the new assignee first wrote a journal on the issue.

    Assignments are attr assigned_to_id details whose value is an integer.
    The first journal of that user on the issue at or after the assignment's
    created_on answers it (NULL when none).  Instead of pairing every
    assignment with every journal of the same (issue, user) -- a hot issue
    and an automation account would multiply -- events are ordered per
    (issue, user, day): a suffix minimum gives the next journal within the
    day, and a small per-day summary gives it from later days.
    """
    assign = (status_like_details(src, "assigned_to_id")
              .select("issue_id", parse_int("value").alias("user_id"), "journal_id", "created_on")
              .filter(F.col("user_id").isNotNull()))
    wrote = src.issue_journals.select("issue_id", "user_id", F.col("created_on").alias("at"))
    keys = ["issue_id", "user_id"]
    events = (assign.select(*keys, F.col("created_on").alias("at"), F.lit(0).alias("kind"), "journal_id")
              .unionByName(wrote.select(*keys, "at", F.lit(1).alias("kind"),
                                        F.lit(None).cast("long").alias("journal_id")))
              .withColumn("day", F.to_date("at")))
    within = Window.partitionBy(*keys, "day").orderBy("at", "kind").rowsBetween(Window.currentRow,
                                                                              Window.unboundedFollowing)
    events = events.withColumn("_next_same_day", F.min(F.when(F.col("kind") == 1, F.col("at"))).over(within))
    per_day = (events.filter(F.col("kind") == 1).groupBy(*keys, "day").agg(F.min("at").alias("_first")))
    later = Window.partitionBy(*keys).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # Days with assignments but no journals need the next day's first journal too.
    days = (events.select(*keys, "day").distinct()
            .join(per_day.select(*keys, "day", "_first"), [*keys, "day"], "left")
            .withColumn("_after", F.min("_first").over(later)))
    out = (events.filter(F.col("kind") == 0).join(days.select(*keys, "day", "_after"), [*keys, "day"], "left")
           .select("journal_id", *keys, F.col("at").alias("assigned_at"),
                   F.coalesce("_next_same_day", "_after").alias("first_journal_at")))
    return out.withColumn("seconds", _seconds_between(F.col("assigned_at"), F.col("first_journal_at")))


def status_like_details(src: TrackerSource, key: str) -> DataFrame:
    """Distinct attr details of issue journals keyed by ``key``, with issue and time."""
    d = src.issue_details
    return d.filter((F.col("property") == "attr") & (F.col("prop_key") == key))


def field_churn(src: TrackerSource) -> DataFrame:
    """How often each field of an issue was changed, and how often to a value it had been given before.

    (issue_id, property, prop_key, changes, returns, first_changed_on,
    last_changed_on), for fields changed at least twice; '' counts as no value.  Many
    returns show a dispute, or two programs that overwrite each other.
    """
    field = ["issue_id", "property", "prop_key"]
    values = (src.issue_details.filter(F.col("property").isin("attr", "cf")).groupBy(*field, blank_to_null("value").alias("value"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("created_on").alias("first"), F.max("created_on").alias("last")))
    return (values.groupBy(*field)
            .agg(F.sum("n").alias("changes"), F.sum(F.col("n") - 1).alias("returns"), F.min("first").alias("first_changed_on"),
                 F.max("last").alias("last_changed_on"))
            .filter("changes > 1"))
