"""Rewinding the audit log to an entity's state at creation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import parse_date, parse_int

# Issue columns whose creation-time value is recovered from the log.
REWOUND_COLUMNS = ("tracker_id", "project_id", "priority_id", "status_id", "assigned_to_id", "due_date")


def _parse(column: str, text: Column) -> Column:
    return parse_date(text) if column == "due_date" else parse_int(text)


def issue_details(issue_journals: DataFrame, details: DataFrame) -> DataFrame:
    """Details of issue journals with the issue id: (issue_id, journal_id, created_on, property,
    prop_key, old_value, value), raw text kept."""
    j = issue_journals.select(F.col("id").alias("journal_id"), "issue_id", "created_on")
    return details.join(j, "journal_id")


def first_old_values(issue_details_df: DataFrame, resolution: DataFrame, any_property: bool = False) -> DataFrame:
    """Per issue, the earliest recorded old value of each rewound column and the resolution.

    ``<col>_first`` is min(struct(journal_id, old_value)) over the issue's attr
    details keyed by the column: the lowest journal id, then the smallest old
    value with NULL first.  NULL when the issue has no such detail.
    ``resolution_first`` is the same over cf details keyed by the resolution
    field whose old value is neither NULL nor ''.  ``any_property`` matches
    keys whatever the detail's property (legacy behaviour).

    One grouped aggregate with map-side partial aggregation: an issue holding
    a large share of the log is combined per task before the shuffle.
    """
    d = issue_details_df.join(resolution.select("resolution_key"), how="left",
                              on=F.col("prop_key") == F.col("resolution_key"))
    attr = F.lit(True) if any_property else (F.col("property") == "attr")
    cf = F.lit(True) if any_property else (F.col("property") == "cf")
    pick = F.struct(F.col("journal_id"), F.col("old_value"))
    aggs = [F.min(F.when(attr & (F.col("prop_key") == c), pick)).alias(f"{c}_first") for c in REWOUND_COLUMNS]
    aggs.append(F.min(F.when(cf & F.col("resolution_key").isNotNull()
                             & F.col("old_value").isNotNull() & (F.col("old_value") != ""), pick))
                .alias("resolution_first"))
    return d.groupBy("issue_id").agg(*aggs)


def initial_state(issues: DataFrame, firsts: DataFrame, as_text: bool = False,
                  null_falls_back: bool = False) -> DataFrame:
    """Issues with the rewound columns replacing the current ones, plus ``resolution``.

    With a matching detail its old value counts even when NULL or unparsable
    (``null_falls_back`` keeps the current value when the old value is NULL,
    as the legacy loader did).  Without one, the current column stays.
    ``as_text`` returns the rewound columns as text (ids as decimal text, the
    date as YYYY-MM-DD) instead of parsing them, for name lookups.
    """
    f = firsts.withColumnRenamed("issue_id", "_iid")
    joined = issues.join(f, F.col("id") == F.col("_iid"), "left")
    cols = []
    for c in REWOUND_COLUMNS:
        first = F.col(f"{c}_first")
        has = first.isNotNull()
        if null_falls_back:
            has = has & first["old_value"].isNotNull()
        if as_text:
            cols.append(F.when(has, first["old_value"]).otherwise(F.col(c).cast("string")).alias(c))
        else:
            cols.append(F.when(has, _parse(c, first["old_value"])).otherwise(F.col(c)).alias(c))
    cols.append(F.col("resolution_first")["old_value"].alias("resolution"))
    keep = [F.col(c) for c in issues.columns if c not in REWOUND_COLUMNS]
    return joined.select(*keep, *cols)
