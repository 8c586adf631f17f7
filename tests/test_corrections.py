"""Corrections of loaded targets: late changes restate days, and changes of deleted issues go."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from auditlake import jobs
from auditlake.plans import snapshot
from auditlake.plans.export import export_changes, export_issues
from auditlake.plans.quality import remove_orphan_changes
from auditlake.plans.retraction import retract_out_of_scope
from auditlake.sources.targets import TargetStore

FIRST, LAST = dt.date(2024, 1, 2), dt.date(2024, 1, 6)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_restated_days_equal_new_ones(spark, golden, tmp_path):
    store = TargetStore(spark, str(tmp_path))
    issues, changes = export_issues(golden), export_changes(golden)
    days = snapshot.days_between(FIRST, LAST)
    # The load that wrote these days didn't know journal 12 yet, which closed issue 1 on 3 January at 15:00.
    store.publish_days(snapshot.daily_snapshot_rows(issues, changes.filter("id <> 12"), FIRST, 4, "2024-01-07"), days)
    before = store.parts("issuesbyday")
    wrong = snapshot.snapshot_restatement(store, issues, changes, FIRST, LAST)
    assert [(r["id"], str(r["date"]), r["status"], r["resolution"]) for r in wrong.orderBy("date").collect()] == [
        (1, "2024-01-04", "Closed", "Fixed"), (1, "2024-01-05", "Closed", "Fixed"), (1, "2024-01-06", "Closed", "Fixed")]
    want = snapshot.daily_snapshot_rows(issues, changes, FIRST, 4, "2024-01-07")
    assert _rows(store.read("issuesbyday")) == _rows(want.select(store.read("issuesbyday").columns))
    after = store.parts("issuesbyday")
    assert {d for d in after if after[d] != before[d]} == {"2024-01-04", "2024-01-05", "2024-01-06"}
    assert snapshot.snapshot_restatement(store, issues, changes, FIRST, LAST).count() == 0


def test_comment_states_follow_the_instant(spark, golden):
    found = {r["journal_id"]: r for r in snapshot.state_at_comments(golden).collect()}
    assert set(found) == {11, 13}
    # Journal 11 takes issue 2 from its assignee with the comment itself.
    assert (found[11]["author"], found[11]["status"], found[11]["assigned_to"]) == ("Support", "New", None)
    assert (found[13]["author"], found[13]["status"], found[13]["tracker"]) == ("ann", "New", "Bug")


def test_report_files_are_in_reading_order(spark, data_dir, tmp_path):
    folder = str(tmp_path / "report")
    rows = jobs.snapshot_report(spark, f"{data_dir}/sf0.001", dt.date(2022, 4, 1), folder).collect()
    files = sorted(p for p in (tmp_path / "report").iterdir() if p.name.startswith("part-"))
    read = [r for f in files for r in spark.read.parquet(str(f)).coalesce(1).select("position", "date", "id").collect()]
    assert [r["position"] for r in read] == list(range(1, len(rows) + 1))
    assert read == sorted(read, key=lambda r: (r["date"], -r["id"]))
    with pytest.raises(AnalysisException):  # a folder with something in it is left alone
        snapshot.write_report(spark.range(1).withColumnRenamed("id", "position"), folder)
    assert spark.read.parquet(folder).filter(F.col("position") == 1).count() == 1
