"""Exports into the warehouse: issues at creation and the decoded change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.changelog import (change_log, decode_id_values, incremental_condition, incremental_filter,
                                           redact_and_rename)
from auditlake.operators.hierarchy import issues_in_scope, legacy_project_scope, project_scope
from auditlake.operators.lookups import ID_KEYS, label_issues, resolution_field, user_names
from auditlake.operators.rewind import first_old_values, initial_state
from auditlake.sources.targets import conform
from auditlake.sources.tracker import TrackerSource


def rewound_issues(src: TrackerSource, issues: DataFrame | None = None, legacy: bool = False,
                   page: DataFrame | None = None, firsts: DataFrame | None = None) -> DataFrame:
    """Issues with tracker, project, priority, status, assignee and due date as at
    creation (ids), plus the initial ``resolution`` text.  The whole log counts.

    ``page`` (a frame of issue ``id``s) limits the log aggregate to those
    issues by a semi-join that runs before the aggregation instead of after it.  ``firsts`` (see
    ``first_old_values``) takes the place of the log.
    """
    if firsts is not None:
        return initial_state(issues if issues is not None else src.issues, firsts)
    details = src.issue_details
    if page is not None:
        details = details.join(page.select(F.col("id").alias("issue_id")), "issue_id", "left_semi")
    firsts = first_old_values(details, resolution_field(src.custom_fields), any_property=legacy)
    return initial_state(issues if issues is not None else src.issues, firsts, null_falls_back=legacy)


def export_issues(src: TrackerSource, last_id: int = 0, as_of: dt.date | str | None = None,
                  include: str | None = None, exclude: str | None = None, limit: int | None = None,
                  legacy: bool = False, where: Column | None = None, firsts: DataFrame | None = None) -> DataFrame:
    """New in-scope issues in their state at creation, with ids turned into names.

    Issues past ``last_id`` and created before ``as_of`` 00:00 whose current
    project is in the scope; with ``limit`` only the lowest ids.  The page is
    cut before the rewind and the label joins.  ``legacy`` reproduces the old
    loader's rewind and scope rules for side-by-side comparison.  ``where`` is
    a further condition on the raw issues; ``firsts`` replaces the log in the rewind.
    """
    scope = (legacy_project_scope if legacy else project_scope)(src.projects, include, exclude)
    issues = incremental_filter(src.issues, last_id, as_of)
    issues = issues_in_scope(issues if where is None else issues.filter(where), scope)
    page = None
    if limit is not None:
        issues = issues.orderBy("id").limit(int(limit))
        page = issues.select("id")
    state = rewound_issues(src, issues, legacy=legacy, page=page, firsts=firsts)
    labelled = label_issues(state, src.trackers, src.projects, src.enumerations, src.issue_statuses, src.users)
    return conform(labelled.withColumn("due_date", F.col("due_date").cast("timestamp_ntz")), "issues")


def export_changes(src: TrackerSource, last_id: int = 0, as_of: dt.date | str | None = None,
                   limit: int | None = None, legacy: bool = False, scope: DataFrame | None = None,
                   tracked_only: bool = False, where: Column | None = None) -> DataFrame:
    """New audit rows flattened to one row per field change, decoded and redacted.

    Journals past ``last_id`` created before ``as_of`` 00:00.  ``limit`` keeps
    whole journals in id order up to the journal of the limit-th row, so a
    page never ends inside a journal.  ``scope`` (issues with an ``id``)
    restricts rows to those issues.  ``legacy`` renames any key equal to the
    resolution field's id, whatever the property.  ``tracked_only`` keeps only
    the attr id-key and resolution rows (those a snapshot follows), dropping
    the rest before the decode joins rather than after; who made a change and
    its old value aren't looked up then and are NULL.  ``where`` is a further
    condition on the raw journals.
    """
    # Of the notes only whether they are empty is exported, so the text stays behind before anything is shuffled.
    src = src.replaced(journals=src.raw_journals.withColumn("notes", F.when(F.col("notes") == "", F.lit(""))))
    new = incremental_condition(last_id, as_of)
    journals = src.issue_journals_where(new if where is None else new & where)
    if scope is not None:
        journals = journals.join(scope.select(F.col("id").alias("issue_id")), "issue_id", "left_semi")
    rows = change_log(journals, src.details)
    if tracked_only:
        rows = rows.filter(((F.col("property") == "attr") & F.col("prop_key").isin(list(ID_KEYS)))
                           | (F.col("property") == "cf"))
    if limit is not None:
        boundary = rows.select("id").orderBy("id").limit(int(limit)).agg(F.max("id")).first()[0]
        rows = rows.filter(F.col("id") <= F.lit(boundary if boundary is not None else last_id))
    if tracked_only:
        rows = rows.withColumns({"user": F.lit(None).cast("string"), "old_value": F.lit(None).cast("string")}).drop("user_id")
    else:
        users = user_names(src.users).select(F.col("id").alias("_uid"), F.col("name").alias("user"))
        rows = rows.join(users, F.col("user_id") == F.col("_uid"), "left").drop("_uid", "user_id")
    rows = decode_id_values(rows, src.issue_statuses, src.trackers, src.enumerations, src.users, src.projects,
                            row_key="id", sides=("new",) if tracked_only else ("old", "new"))
    res = resolution_field(src.custom_fields).select("resolution_key")
    rows = rows.join(res, F.col("prop_key") == F.col("resolution_key"), "left")
    if tracked_only:
        rows = rows.filter((F.col("property") == "attr") | F.col("resolution_key").isNotNull())
    return redact_and_rename(rows, F.col("resolution_key").isNotNull(), rename_any_property=legacy)
