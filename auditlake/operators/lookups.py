"""Dimension lookups: ids to names, the resolution field, user labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions import display_name

RESOLUTION_FIELD_NAME = "Resolution"
# Issue attributes that hold an id, with the dimension that names them.
ID_KEYS = ("status_id", "assigned_to_id", "tracker_id", "project_id", "priority_id")


def resolution_field(custom_fields: DataFrame) -> DataFrame:
    """One row: the id (and its text) of the issue field named exactly 'Resolution'.

    Several fields can carry the name (a project field, for instance); the
    lowest-id ``IssueCustomField`` is the one.  The row exists even when no
    field matches, with NULLs that match nothing.  A global aggregate has
    exactly one row, so broadcasting it is always safe.
    """
    row = (custom_fields
           .filter((F.col("type") == "IssueCustomField") & (F.col("name") == RESOLUTION_FIELD_NAME))
           .agg(F.min("id").alias("resolution_field_id")))
    return F.broadcast(row.withColumn("resolution_key", F.col("resolution_field_id").cast("string")))


def user_names(users: DataFrame) -> DataFrame:
    """(id, name) with the tracker's display name of each user or group."""
    return users.select("id", display_name("login", "lastname").alias("name"))


def priority_names(enumerations: DataFrame, any_type: bool = False) -> DataFrame:
    """(id, name, position) of priorities; ``any_type`` keeps every enumeration."""
    rows = enumerations if any_type else enumerations.filter(F.col("type") == "IssuePriority")
    return rows.select("id", "name", "position")


def fixed_key_names(issue_statuses: DataFrame, trackers: DataFrame, enumerations: DataFrame) -> DataFrame:
    """(key, id, name) for the id keys whose dimension is fixed configuration.

    Statuses, trackers and priorities are a handful of rows that do not grow
    with the data, so the union is broadcast.
    """
    return F.broadcast(
        issue_statuses.select(F.lit("status_id").alias("key"), "id", "name")
        .unionByName(trackers.select(F.lit("tracker_id").alias("key"), "id", "name"))
        .unionByName(priority_names(enumerations).select(F.lit("priority_id").alias("key"), "id", "name"))
    )


def entity_key_names(users: DataFrame, projects: DataFrame) -> DataFrame:
    """(key, id, name) for assignees and projects.

    These dimensions grow with the tracker, so no broadcast is forced: Spark
    broadcasts them only when their measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, with
    adaptive execution splitting skewed keys.
    """
    return (user_names(users).select(F.lit("assigned_to_id").alias("key"), "id", "name")
            .unionByName(projects.select(F.lit("project_id").alias("key"), "id", "name")))


def label_issues(issues: DataFrame, trackers: DataFrame, projects: DataFrame, enumerations: DataFrame,
                 issue_statuses: DataFrame, users: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Replace the id columns of issues by names with left joins.

    A NULL or dangling id gives a NULL name.  Priority is looked up in every
    enumeration, whatever its type, as the tracker's own labels do.  Adds
    ``is_closed`` from the status row.  ``author_id`` and ``assigned_to_id``
    name users; ``tracker_id``, ``project_id``, ``priority_id``,
    ``status_id`` name their dimensions.
    """
    t = F.broadcast(trackers.select(F.col("id").alias("_t_id"), F.col("name").alias("tracker")))
    s = F.broadcast(issue_statuses.select(F.col("id").alias("_s_id"), F.col("name").alias("status"),
                                          F.col("is_closed")))
    e = F.broadcast(priority_names(enumerations, any_type=True)
                    .select(F.col("id").alias("_e_id"), F.col("name").alias("priority")))
    p = projects.select(F.col("id").alias("_p_id"), F.col("name").alias("project"))
    names = user_names(users)
    a = names.select(F.col("id").alias("_a_id"), F.col("name").alias("author"))
    u = names.select(F.col("id").alias("_u_id"), F.col("name").alias("assigned_to"))
    out = (issues
           .join(t, F.col("tracker_id") == F.col("_t_id"), "left")
           .join(p, F.col("project_id") == F.col("_p_id"), "left")
           .join(e, F.col("priority_id") == F.col("_e_id"), "left")
           .join(s, F.col("status_id") == F.col("_s_id"), "left")
           .join(a, F.col("author_id") == F.col("_a_id"), "left")
           .join(u, F.col("assigned_to_id") == F.col("_u_id"), "left")
           .drop("_t_id", "_p_id", "_e_id", "_s_id", "_a_id", "_u_id"))
    if not keep_ids:
        out = out.drop("tracker_id", "project_id", "priority_id", "status_id", "author_id", "assigned_to_id")
    return out
