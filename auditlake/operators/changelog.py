"""Flattening, filtering, decoding and redacting the audit log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import blank_to_null, midnight, parse_int
from auditlake.operators.lookups import ID_KEYS, entity_key_names, fixed_key_names

# Placeholders written instead of free text that must not leave the tracker.
NOTES_MASK = "**Text not imported**"
SUBJECT_MASK = "*Subject not imported*"
DESCRIPTION_MASK = "*Description not imported*"


def as_of_cutoff(as_of: dt.date | str) -> Column:
    """00:00 of the as-of date: loads take rows created strictly before it."""
    return midnight(F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of))


def incremental_condition(last_id: int, as_of: dt.date | str | None,
                          id_col: str = "id", time_col: str = "created_on") -> Column:
    """Past the id cursor and created before the as-of midnight.

    Plain comparisons on scan columns, so they reach the Parquet reader (or
    the database) as pushed filters.
    """
    cond = F.col(id_col) > F.lit(int(last_id))
    if as_of is not None:
        cond = cond & (F.col(time_col) < as_of_cutoff(as_of))
    return cond


def incremental_filter(df: DataFrame, last_id: int, as_of: dt.date | str | None,
                       id_col: str = "id", time_col: str = "created_on") -> DataFrame:
    """Rows past the id cursor and created before the as-of midnight."""
    return df.filter(incremental_condition(last_id, as_of, id_col, time_col))


def change_log(issue_journals: DataFrame, details: DataFrame, blank_details: bool = True) -> DataFrame:
    """Each issue journal left-joined to its field changes.

    One row per detail; a journal without details keeps one row whose detail
    columns are NULL.  ``blank_details`` turns '' in property, key and values
    into NULL.  Both inputs are expected de-duplicated.
    """
    d = details.select(F.col("journal_id").alias("_jid"), "property", "prop_key", "old_value", "value")
    out = issue_journals.join(d, F.col("id") == F.col("_jid"), "left").drop("_jid")
    cols = ["id", "issue_id", "user_id", "notes", "property", "prop_key", "old_value", "value", "created_on"]
    if blank_details:
        return out.select([blank_to_null(c).alias(c) if c in ("property", "prop_key", "old_value", "value")
                           else F.col(c) for c in cols])
    return out.select(cols)


def decode_id_values(rows: DataFrame, issue_statuses: DataFrame, trackers: DataFrame,
                     enumerations: DataFrame, users: DataFrame, projects: DataFrame,
                     row_key: str = "journal_id", sides: Sequence[str] = ("old", "new")) -> DataFrame:
    """Add ``old_name`` and ``new_name`` for attr rows keyed by an id column; NULL on a side that isn't in ``sides``.

    Text that is an integer names the row with that id in the dimension the
    key refers to (statuses, users, trackers, projects, IssuePriority
    enumerations); anything else, or a missing row, gives NULL.

    Fixed dimensions are broadcast.  Users and projects are joined on a
    (key, id) pair; rows that need no lookup get a key that matches nothing
    and is spread by ``row_key``, so they do not pile up on a NULL key in one
    shuffle partition.
    """
    needs = (F.col("property") == "attr") & F.col("prop_key").isin(list(ID_KEYS))
    fixed = fixed_key_names(issue_statuses, trackers, enumerations)
    entity = entity_key_names(users, projects)
    out = rows.withColumn("_dk", F.when(needs, F.col("prop_key")))
    for side, src in (("old", "old_value"), ("new", "value")):
        if side not in sides:
            out = out.withColumn(f"{side}_name", F.lit(None).cast("string"))
            continue
        out = out.withColumn(f"_{side}_id", F.when(needs, parse_int(src)))
        f = fixed.select(F.col("key").alias(f"_fk_{side}"), F.col("id").alias(f"_fi_{side}"),
                         F.col("name").alias(f"_fn_{side}"))
        out = out.join(f, (F.col("_dk") == F.col(f"_fk_{side}")) & (F.col(f"_{side}_id") == F.col(f"_fi_{side}")),
                       "left")
        # Rows without a lookup carry a never-matching key spread by row id.
        ek = F.when(F.col("_dk").isin("assigned_to_id", "project_id") & F.col(f"_{side}_id").isNotNull(),
                    F.struct(F.col("_dk").alias("k"), F.col(f"_{side}_id").alias("i"))) \
              .otherwise(F.struct(F.lit("-").alias("k"), F.col(row_key).cast("long").alias("i")))
        e = entity.select(F.struct(F.col("key").alias("k"), F.col("id").alias("i")).alias(f"_ek_{side}r"),
                          F.col("name").alias(f"_en_{side}"))
        out = (out.withColumn(f"_ek_{side}", ek)
               .join(e, F.col(f"_ek_{side}") == F.col(f"_ek_{side}r"), "left"))
        out = out.withColumn(f"{side}_name", F.coalesce(F.col(f"_fn_{side}"), F.col(f"_en_{side}")))
    drop = [c for c in out.columns if c.startswith("_")]
    return out.drop(*drop)


def redact_and_rename(rows: DataFrame, is_resolution_key: Column, rename_any_property: bool = False) -> DataFrame:
    """Apply the export rules to decoded change rows.

    * notes: '' becomes NULL, anything else (NULL included) the notes mask;
    * property: '' becomes NULL;
    * prop_key: the five id keys lose ``_id``; the resolution field's id becomes
      ``resolution`` on cf rows (on any row with ``rename_any_property``);
      '' becomes NULL;
    * values: on attr rows subject and description become masks (also when
      NULL) and the id keys take the decoded names; other values keep their
      text with '' as NULL.

    Expects columns old_name and new_name from :func:`decode_id_values`.
    """
    prop, key = F.col("property"), F.col("prop_key")
    is_attr = prop == "attr"
    res_match = is_resolution_key
    if not rename_any_property:
        res_match = res_match & (prop == "cf")
    new_key = (F.when(key.isin(list(ID_KEYS)), F.regexp_replace(key, "_id$", ""))
               .when(F.coalesce(res_match, F.lit(False)), F.lit("resolution"))
               .otherwise(blank_to_null(key)))

    def value_rule(raw: str, name: str) -> Column:
        return (F.when(is_attr & (key == "subject"), F.lit(SUBJECT_MASK))
                .when(is_attr & (key == "description"), F.lit(DESCRIPTION_MASK))
                .when(is_attr & key.isin(list(ID_KEYS)), F.col(name))
                .otherwise(blank_to_null(raw)))

    return rows.select(
        F.col("id"), F.col("issue_id"), F.col("user"),
        F.when(F.col("notes") == "", F.lit(None).cast("string")).otherwise(F.lit(NOTES_MASK)).alias("notes"),
        blank_to_null(prop).alias("property"),
        new_key.alias("prop_key"),
        value_rule("value", "new_name").alias("value"),
        value_rule("old_value", "old_name").alias("old_value"),
        F.col("created_on"),
    )
