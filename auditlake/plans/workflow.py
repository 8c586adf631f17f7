"""Process mining over the audit log: stays in a status, workflow paths, undoing edits, first assignees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import parse_date, parse_int
from auditlake.operators.rewind import REWOUND_COLUMNS
from auditlake.operators.sequence import ordered_neighbours
from auditlake.plans.export import rewound_issues
from auditlake.plans.timeline import status_like_details, status_timeline
from auditlake.sources.tracker import TrackerSource


def _micros(column: str) -> F.Column:
    return F.unix_micros(F.col(column).cast("timestamp"))


def status_stays(src: TrackerSource, until: dt.datetime | str) -> DataFrame:
    """(issue_id, status_id, start, end): unbroken stays in one status, the last up to ``until``.

    Periods without duration are dropped first; what then adjoins with an
    equal status (NULL equals NULL) is one stay.
    """
    periods = (status_timeline(src, until).filter(F.col("start") < F.col("end"))
               .select("issue_id", "status_id", "start", "end", F.struct("status_id").alias("held")))
    day = F.to_date("start")
    opens = (ordered_neighbours(periods, ["issue_id"], ["start"], day, ["held"])
             .filter((F.col("seq") == 1) | ~F.col("prev_held.status_id").eqNullSafe(F.col("status_id")))
             .select("issue_id", "status_id", "start"))
    return (ordered_neighbours(opens, ["issue_id"], ["start"], day, ["start"])
            .select("issue_id", "status_id", "start",
                    F.coalesce("next_start", F.lit(until).cast("timestamp_ntz")).alias("end")))


def status_dwell_percentiles(src: TrackerSource, until: dt.datetime | str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the seconds that issues stay in each status, per current tracker.

    Every percentile is a length that occurs; its rank is off by at most
    1 / ``accuracy`` of the stays.
    """
    seconds = F.floor((_micros("end") - _micros("start")) / 1_000_000).cast("double")
    stays = status_stays(src, until).join(src.issues.select(F.col("id").alias("issue_id"), "tracker_id"), "issue_id")
    found = stays.groupBy("tracker_id", "status_id").agg(
        F.count(F.lit(1)).alias("stays"), F.percentile_approx(seconds, [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return (found.join(F.broadcast(src.trackers.select(F.col("id").alias("tracker_id"), F.col("name").alias("tracker"))),
                       "tracker_id", "left")
            .join(F.broadcast(src.issue_statuses.select(F.col("id").alias("status_id"), F.col("name").alias("status"))),
                  "status_id", "left")
            .select("tracker_id", "status_id", "tracker", "status", "stays",
                    *[F.col("_p")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]))


def workflow_variants(src: TrackerSource, until: dt.datetime | str) -> DataFrame:
    """(path, issues, avg_seconds): the sequences of statuses that issues went through.

    Paths are built by day first, so an issue with a very long history brings
    one short text a day to the task that joins them.
    """
    def joined(rows: str, field: str) -> F.Column:
        return F.array_join(F.transform(F.sort_array(rows), lambda r: r[field]), ">")

    step = F.struct("start", F.coalesce(F.col("status_id").cast("string"), F.lit("?")).alias("status"))
    days = (status_stays(src, until).groupBy("issue_id", F.to_date("start").alias("day"))
            .agg(F.collect_list(step).alias("steps"), F.min("start").alias("first"), F.max("start").alias("last"))
            .select("issue_id", "first", "last", F.struct("day", joined("steps", "status").alias("part")).alias("part")))
    paths = (days.groupBy("issue_id").agg(F.collect_list("part").alias("parts"), F.min("first").alias("first"),
                                          F.max("last").alias("last"))
             .select(joined("parts", "part").alias("path"),
                     ((_micros("last") - _micros("first")) / 1_000_000).alias("seconds")))
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("issues"), F.avg("seconds").alias("avg_seconds"))


def rollback_account_edits(src: TrackerSource, user_id: int, since: dt.datetime | str, until: dt.datetime | str) -> DataFrame:
    """(issue_id, attribute, restored, current, edits): how to undo an account's edits in a period.

    Only the unbroken run of the account's edits at the end of an attribute's
    history is undone, back to the value before the run; what others changed
    since stays.  The end of the others' history is one aggregate per issue
    and attribute, so no history is ever sorted.
    """
    times = [F.lit(t).cast("timestamp_ntz") for t in (since, until)]
    by = src.issue_journals.select(F.col("id").alias("journal_id"), (
        (F.col("user_id") == user_id) & (F.col("created_on") >= times[0]) & (F.col("created_on") < times[1])).alias("edit"))
    details = (src.issue_details
               .filter((F.col("property") == "attr") & F.col("prop_key").isin(list(REWOUND_COLUMNS)))
               .join(by, "journal_id").select("issue_id", F.col("prop_key").alias("attribute"), "journal_id", "old_value", "edit"))
    keys = ["issue_id", "attribute"]
    others = details.filter(~F.col("edit")).groupBy(*keys).agg(F.max("journal_id").alias("_kept"))
    runs = (details.filter("edit").join(others, keys, "left")
            .filter(F.col("_kept").isNull() | (F.col("journal_id") > F.col("_kept")))
            .groupBy(*keys, "journal_id").agg(F.min(F.struct("old_value")).alias("_old"))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("edits"), F.min(F.struct("journal_id", "_old"))["_old"]["old_value"]
                                .alias("_old")))
    current = src.issues.select(F.col("id").alias("issue_id"), F.explode(F.create_map(*[
        x for c in REWOUND_COLUMNS for x in (F.lit(c), F.col(c).cast("string"))])).alias("attribute", "current"))
    restored = F.when(F.col("attribute") == "due_date", parse_date("_old").cast("string")).otherwise(
        parse_int("_old").cast("string"))
    return (runs.join(current, keys).withColumn("restored", restored)
            .filter(~F.col("restored").eqNullSafe(F.col("current")))
            .select("issue_id", "attribute", "restored", "current", "edits"))


def first_assignees(src: TrackerSource) -> DataFrame:
    """(issue_id, created_on, project_id, user_id, assigned_at): who held each issue first, NULL if no one."""
    detail = (status_like_details(src, "assigned_to_id").withColumn("user_id", parse_int("value"))
              .filter(F.col("user_id").isNotNull()).groupBy("issue_id")
              .agg(F.min(F.struct("created_on", "journal_id", "user_id")).alias("_first")))
    issues = rewound_issues(src).select(F.col("id").alias("issue_id"), "created_on", "project_id", "assigned_to_id")
    return issues.join(detail, "issue_id", "left").select(
        "issue_id", "created_on", "project_id", F.coalesce("assigned_to_id", "_first.user_id").alias("user_id"),
        F.when(F.col("assigned_to_id").isNotNull(), F.col("created_on")).otherwise(F.col("_first.created_on"))
        .alias("assigned_at"))


def suggest_assignees(src: TrackerSource, split: dt.datetime | str, weight: float = 50.0) -> DataFrame:
    """(issue_id, rank, suggested_id, actual_id): three first assignees to try for every issue created since ``split``.

    Learns from first assignments before ``split`` how often each account was
    chosen in a project; ``weight`` assignments at the tracker's overall rates
    are added to every project, so small projects lean on the whole.
    """
    split_at = F.lit(split).cast("timestamp_ntz")
    first = first_assignees(src)
    learned = (first.filter(F.col("assigned_at") < split_at)
               .join(src.users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))
    overall = learned.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    total = overall.agg(F.sum("n")).first()[0] or 0
    top = [r["user_id"] for r in overall.orderBy(F.desc("n"), "user_id").limit(3).collect()]
    new = first.filter(F.col("created_on") >= split_at)
    # Of the accounts a project never chose, only the three most frequent overall can be among its best three.
    usual = new.select("project_id").distinct().select(
        "project_id", F.explode(F.array(*[F.lit(u) for u in top]).cast("array<bigint>")).alias("user_id"), F.lit(0).alias("here"))
    chances = (learned.select("project_id", "user_id", F.lit(1).alias("here")).unionByName(usual)
               .groupBy("project_id", "user_id").agg(F.sum("here").alias("here")).join(overall, "user_id")
               .withColumn("score", F.col("here") + F.col("n") * (weight / max(total, 1))))
    best = Window.partitionBy("project_id").orderBy(F.desc("score"), "user_id")
    ranked = (chances.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= 3)
              .select(F.col("project_id").alias("_project"), "rank", F.col("user_id").alias("suggested_id")))
    return (new.join(ranked, F.col("project_id").eqNullSafe(F.col("_project")))
            .select("issue_id", "rank", "suggested_id", F.col("user_id").alias("actual_id")))
