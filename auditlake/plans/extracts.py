"""Extracts of the tracker: all nine tables in the source's layout, so that every job runs on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import parse_int
from auditlake.functions.pseudonyms import pseudonymous_id
from auditlake.operators.changelog import DESCRIPTION_MASK, NOTES_MASK, SUBJECT_MASK, change_log
from auditlake.operators.hierarchy import project_ancestry, project_closure
from auditlake.sources.tracker import FIXED_LOOKUPS, SOURCE_SCHEMAS, TrackerSource, id_column


def _write(rows: DataFrame, folder: str, table: str) -> None:
    """Write one table of an extract; fails where there is one already."""
    rows.write.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _ids(*columns: tuple[DataFrame, Column]) -> DataFrame:
    """(id): the distinct values of the given columns."""
    return reduce(DataFrame.unionByName, [rows.select(c.alias("id")) for rows, c in columns]).distinct()


def archive_projects(src: TrackerSource, identifiers: str, folder: str) -> DataFrame:
    """Write the listed projects' subtrees below ``folder`` with everything they refer to.

    The issues now in these projects come with their whole log; users and
    projects come if one of these rows names them, now or in the past, and
    projects bring their parents.  So exports and snapshots of the archived
    issues are the same from the archive as from the tracker.  Each table is
    written before the next one is derived from it.  Without a matching project only the
    fixed lookup tables have rows.

    Returns (table_name, id, rows): how many rows each id has in the archive.
    """
    archive = TrackerSource(src.spark, folder, deduplicated=True)
    ancestry = project_ancestry(src.projects)
    listed = project_closure(src.projects, identifiers, ancestry)
    _write(src.issues.join(listed.select(F.col("id").alias("project_id")), "project_id", "left_semi")
           .select(src.issues.columns), folder, "issues")
    about = archive.issues.select(F.col("id").alias("journalized_id"))
    _write(src.raw_journals.filter(F.col("journalized_type") == "Issue").join(about, "journalized_id", "left_semi")
           .dropDuplicates(["id"]).select(src.raw_journals.columns), folder, "journals")
    kept = archive.journals.select(F.col("id").alias("journal_id"))
    _write(src.raw_details.join(kept, "journal_id", "left_semi").dropDuplicates(), folder, "journal_details")

    def recorded(key: str) -> list[tuple[DataFrame, Column]]:
        changes = archive.details.filter((F.col("property") == "attr") & (F.col("prop_key") == key))
        return [(changes, parse_int("old_value")), (changes, parse_int("value"))]

    people = _ids((archive.issues, F.col("author_id")), (archive.issues, F.col("assigned_to_id")),
                  (archive.journals, F.col("user_id")), *recorded("assigned_to_id"))
    _write(src.users.join(people, "id", "left_semi"), folder, "users")
    named = _ids((listed, F.col("id")), *recorded("project_id"))
    above = ancestry.join(named, "id", "left_semi").select(F.col("ancestor_id").alias("id")).distinct()
    _write(src.projects.join(above, "id", "left_semi"), folder, "projects")
    for table in FIXED_LOOKUPS:
        _write(src.table(table).distinct(), folder, table)
    return reduce(DataFrame.unionByName, [
        archive.table(t).groupBy(F.col(id_column(t)).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "id", "rows") for t in SOURCE_SCHEMAS])


def _masked(column: str, mask: str | Column) -> Column:
    """The mask in place of any text; NULL and '' stay."""
    return F.when(F.col(column) != "", mask if isinstance(mask, Column) else F.lit(mask)).otherwise(F.col(column))


def _anonymous_details(rows: DataFrame, key: str) -> DataFrame:
    """Field changes without free text and with other ids for assignees."""
    attr = F.coalesce(F.col("property") == "attr", F.lit(False))

    def value(column: str) -> Column:
        person = pseudonymous_id(parse_int(column), key).cast("string")
        return (F.when(attr & (F.col("prop_key") == "subject"), _masked(column, SUBJECT_MASK))
                .when(attr & (F.col("prop_key") == "description"), _masked(column, DESCRIPTION_MASK))
                .when(attr & (F.col("prop_key") == "assigned_to_id"), F.coalesce(person, F.col(column)))
                .otherwise(F.col(column)))

    return rows.withColumns({c: value(c) for c in ("old_value", "value")})


def shareable_extract(src: TrackerSource, folder: str, key: str) -> DataFrame:
    """Copy the tracker below ``folder`` without names and free text, all else intact and joinable.

    People get other ids (see ``pseudonymous_id``) and names made from these;
    notes, subjects and descriptions are masked.  NULL and '' stay, and so do
    repeated rows.  Whoever has ``key`` can tell the old ids, so keep it
    apart from the copy; with the same key, two copies can be joined.

    Returns the change log with the same replacements, one row per distinct
    original change, also where masks make them equal.
    """
    def person(column: str) -> Column:
        return pseudonymous_id(F.col(column), key)

    changed = {
        "users": lambda t: t.withColumn("id", person("id")).withColumns({
            "login": _masked("login", F.concat(F.lit("user-"), F.col("id"))),
            "lastname": _masked("lastname", F.concat(F.lit("Person "), F.col("id")))}),
        "issues": lambda t: t.withColumns({c: person(c) for c in ("assigned_to_id", "author_id")}),
        "journals": lambda t: t.withColumns({"user_id": person("user_id"), "notes": _masked("notes", NOTES_MASK)}),
        "journal_details": lambda t: _anonymous_details(t, key),
    }
    for table in SOURCE_SCHEMAS:
        _write(changed.get(table, lambda t: t)(src.table(table)), folder, table)
    log = change_log(src.issue_journals, src.details)
    return _anonymous_details(log, key).withColumns({"user_id": person("user_id"), "notes": _masked("notes", NOTES_MASK)})
