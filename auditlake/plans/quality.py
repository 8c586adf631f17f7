"""Data-quality jobs: validating and de-duplicating the extract, cleaning targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.operators.hierarchy import project_ancestry
from auditlake.operators.iterate import cut_lineage
from auditlake.operators.lookups import ID_KEYS
from auditlake.sources.targets import BATCH_COLUMN, TargetStore
from auditlake.sources.tracker import TrackerSource

# A decimal integer with nothing around it.
_DECIMAL = r"^[+-]?[0-9]+\z"


def _copies(raw: DataFrame) -> DataFrame:
    """Rows of ``raw`` beyond the first copy of each identical row."""
    cols = raw.columns
    counted = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return counted.select(*cols, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")).drop("_copy")


def _tag(df: DataFrame, table: str, rule: str, key: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col(key).cast("long").alias("row_id"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))


def validation_findings(src: TrackerSource) -> DataFrame:
    """(table_name, rule, row_id, row) for every offending row; rows as JSON text.

    Repeated rows count once for every rule but ``repeated``.
    """
    issue_ids = src.issues.select(F.col("id").alias("_ref"))
    user_ids = src.users.select(F.col("id").alias("_ref"))
    j, d, i, p = src.journals, src.details, src.issues, src.projects
    findings = [
        _tag(_copies(src.raw_journals), "journals", "repeated", "id"),
        _tag(j.filter(F.col("journalized_type") == "Issue")
             .join(issue_ids, F.col("journalized_id") == F.col("_ref"), "left_anti"), "journals", "missing_issue", "id"),
        _tag(j.join(user_ids, F.col("user_id") == F.col("_ref"), "left_anti"), "journals", "missing_user", "id"),
        _tag(late_journals(j), "journals", "late", "id"),
        _tag(_copies(src.raw_details), "journal_details", "repeated", "journal_id"),
        _tag(d.join(j.select(F.col("id").alias("_ref")), F.col("journal_id") == F.col("_ref"), "left_anti"),
             "journal_details", "missing_journal", "journal_id"),
        _tag(d.filter((F.col("property") == "attr") & F.col("prop_key").isin(list(ID_KEYS))
                      & ((F.col("old_value").isNotNull() & (F.col("old_value") != "") & ~F.col("old_value").rlike(_DECIMAL))
                         | (F.col("value").isNotNull() & (F.col("value") != "") & ~F.col("value").rlike(_DECIMAL)))),
             "journal_details", "bad_id", "journal_id"),
    ]
    for rule, col, dim in (("missing_tracker", "tracker_id", src.trackers), ("missing_project", "project_id", p),
                           ("missing_status", "status_id", src.issue_statuses), ("missing_author", "author_id", src.users),
                           ("missing_assignee", "assigned_to_id", src.users)):
        ref = dim.select(F.col("id").alias("_ref"))
        findings.append(_tag(i.filter(F.col(col).isNotNull()).join(ref, F.col(col) == F.col("_ref"), "left_anti"),
                             "issues", rule, "id"))
    prio = F.broadcast(src.enumerations.filter(F.col("type") == "IssuePriority").select(F.col("id").alias("_ref")))
    findings.append(_tag(i.join(prio, F.col("priority_id") == F.col("_ref"), "left_anti"), "issues", "bad_priority", "id"))
    findings.append(_tag(p.filter(F.col("parent_id").isNotNull())
                         .join(p.select(F.col("id").alias("_ref")), F.col("parent_id") == F.col("_ref"), "left_anti"),
                         "projects", "missing_parent", "id"))
    on_cycle = on_parent_cycle(p)
    findings.append(_tag(p.join(on_cycle, "id", "left_semi"), "projects", "in_cycle", "id"))
    out = findings[0]
    for f in findings[1:]:
        out = out.unionByName(f)
    return out


# Every rule, so that rules without offending rows still report 0.
VALIDATION_RULES = (
    ("journals", "repeated"), ("journals", "missing_issue"), ("journals", "missing_user"), ("journals", "late"),
    ("journal_details", "repeated"), ("journal_details", "missing_journal"), ("journal_details", "bad_id"),
    ("issues", "missing_tracker"), ("issues", "missing_project"), ("issues", "missing_status"),
    ("issues", "missing_author"), ("issues", "missing_assignee"), ("issues", "bad_priority"),
    ("projects", "missing_parent"), ("projects", "in_cycle"),
)


def late_journals(journals: DataFrame) -> DataFrame:
    """Journals created earlier than some journal with a lower id.

    The running maximum of created_on over ids is computed per id range and
    stitched with the maxima of earlier ranges, so no single task holds the
    whole log.
    """
    bucket = F.floor(F.col("id") / F.lit(1 << 16))
    j = journals.withColumn("_b", bucket)
    inner = Window.partitionBy("_b").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    j = j.withColumn("_prior_in", F.max("created_on").over(inner))
    per = j.groupBy("_b").agg(F.max("created_on").alias("_bmax"))
    per = per.withColumn("_prior_out", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    j = j.join(per.select("_b", "_prior_out"), "_b")
    prior = F.greatest("_prior_in", "_prior_out")
    return j.filter(F.col("created_on") < prior).drop("_b", "_prior_in", "_prior_out")


def on_parent_cycle(projects: DataFrame) -> DataFrame:
    """(id) of projects that are their own ancestor: the project is an ancestor of its parent."""
    anc = project_ancestry(projects)
    return (projects.select("id", F.col("parent_id").alias("_pp")).filter(F.col("_pp").isNotNull())
            .join(anc.select(F.col("id").alias("_pp"), F.col("ancestor_id").alias("id")), ["_pp", "id"], "left_semi")
            .select("id").distinct())


def source_validation(src: TrackerSource, quarantine: str | None = None) -> DataFrame:
    """(table_name, rule, rows) for every rule; offending rows optionally quarantined.

    With ``quarantine``, the tagged rows are written there partitioned by
    table and rule; the folder must be new.
    """
    findings = validation_findings(src)
    if quarantine:
        findings = cut_lineage(findings)
        findings.write.partitionBy("table_name", "rule").parquet(quarantine)
    counts = findings.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("rows"))
    rules = src.spark.createDataFrame(list(VALIDATION_RULES), "table_name string, rule string")
    return (F.broadcast(rules).join(counts, ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def dedup_audit_extract(src: TrackerSource, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """De-duplicated journals and the counts of dropped copies per table.

    Only rows equal in every column are copies: two journals that share an id
    but differ are both kept, for ``source_validation`` or a person to judge.
    With ``out``, writes ``journals.parquet``, ``journal_details.parquet`` and
    ``dropped`` there (it fails where one of them exists) and
    returns the written journals.  The two tables use the source layout, so a
    ``TrackerSource(..., deduplicated=True)`` over a lake holding them (with
    the other tracker tables) reads them without de-duplicating again.
    """
    journals, details = src.raw_journals.dropDuplicates(), src.details

    def copies(table: str, raw: DataFrame) -> DataFrame:
        counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        return counted.agg(F.lit(table).alias("table_name"), F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("dropped"))

    dropped = copies("journals", src.raw_journals).unionByName(copies("journal_details", src.raw_details))
    if out:
        base = out.rstrip("/")
        journals.sortWithinPartitions("id").write.parquet(f"{base}/journals.parquet")
        details.sortWithinPartitions("journal_id").write.parquet(f"{base}/journal_details.parquet")
        dropped.coalesce(1).write.parquet(f"{base}/dropped")
        spark = src.spark
        journals = spark.read.schema(src.raw_journals.schema).parquet(f"{base}/journals.parquet")
        dropped = spark.read.parquet(f"{base}/dropped")
    return journals, dropped


def remove_orphan_changes(src: TrackerSource, store: TargetStore) -> DataFrame:
    """Delete changes of issues that no longer exist from the changes target.

    Returns the journals removed: (id, issue_id, change_rows, created_on).  Only
    the load batches that held some are rewritten, all at once; one that held
    nothing else becomes empty.  The id cursor stays, so the next load doesn't
    bring them back.
    """
    stored = store.read_stored("changes")
    issues = src.issues.select(F.col("id").alias("issue_id"))
    orphans = cut_lineage(stored.join(issues, "issue_id", "left_anti")
                          .groupBy("id", "issue_id", "created_on", BATCH_COLUMN).agg(F.count(F.lit(1)).alias("change_rows")))
    batches = [r[0] for r in orphans.select(BATCH_COLUMN).distinct().collect()]
    if batches:
        store.publish("changes", store.read_stored("changes", batches).join(issues, "issue_id", "left_semi"), batches)
    return orphans.groupBy("id", "issue_id", "created_on").agg(F.sum("change_rows").alias("change_rows")).select(
        "id", "issue_id", "change_rows", "created_on")
