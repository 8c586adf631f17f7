"""Daily rows kept, compared and corrected as spans of days."""

import datetime as dt
import re

from pyspark.sql import functions as F

from auditlake import jobs
from auditlake.operators.asof import state_intervals
from auditlake.operators.spans import compare_spans, each_day
from auditlake.plans import snapshot
from auditlake.plans.erasure import erase_account
from auditlake.plans.export import export_changes, export_issues
from auditlake.plans.retraction import retract_out_of_scope
from auditlake.plans.snapshot import SNAPSHOT_ATTRS, report_positions, tracked_changes
from auditlake.sources.targets import TargetStore
from auditlake.sources.tracker import TrackerSource


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _on_disk(spark, store):
    return spark.read.parquet(store.path("issuesbyday")).filter("id IS NOT NULL")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_equal_days_are_stored_once_and_replaced_alone(spark, tmp_path):
    store, first = TargetStore(spark, str(tmp_path)), dt.date(2024, 1, 1)
    days = [first + dt.timedelta(days=n) for n in range(120)]
    span = spark.createDataFrame([(1, days[0], days[-1], "New")], "id long, date date, until date, status string")
    store.publish_days(span, days)
    assert _on_disk(spark, store).count() == 2  # one per quarter
    for n, status in ((40, "Active"), (40, "Closed"), (41, "Closed"), (0, "Active"), (0, "Closed")):
        store.publish_days(spark.createDataFrame([(1, days[n], status)], "id long, date date, status string"), [days[n]])
    shown = {r["date"]: r["status"] for r in store.read("issuesbyday").collect()}
    assert shown == {d: "Closed" if n in (0, 40, 41) else "New" for n, d in enumerate(days)}
    assert store.read("issuesbyday").count() == 120


def test_a_report_moves_daily_rows_once(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "REPORT_TASK_ROWS", 10)
    spans = spark.createDataFrame([(n, dt.date(2024, 1, n), dt.date(2024, 1, 9)) for n in range(1, 9)], "id long, date date, until date")
    rows = report_positions(spans)
    assert _plan(rows).count("rangepartitioning(") == 1 and "rangepartitioning(position" not in _plan(rows)
    want = sorted(((r["date"], -r["id"]) for r in each_day(spans).collect()))
    assert [(r["date"], -r["id"]) for r in rows.orderBy("position").collect()] == want


def test_a_report_of_large_days_is_cut_by_issue(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "REPORT_TASK_SPANS", 3)
    # From 1 to 12 issues a day, some with a second span from the tenth on, and no issue at all on the last but one.
    days = [(n, dt.date(2024, 1, n), dt.date(2024, 1, 9 if n % 2 else 12), "New") for n in range(1, 10)]
    days += [(n, dt.date(2024, 1, 10), dt.date(2024, 1, 12), "Closed") for n in (1, 3, 5)] + [(40, dt.date(2024, 1, 14), dt.date(2024, 1, 14), None)]
    spans = spark.createDataFrame(days, "id long, date date, until date, status string")
    rows = report_positions(spans)
    want = sorted((r["date"], -r["id"], r["status"]) for r in each_day(spans).collect())
    assert [(r["date"], -r["id"], r["status"]) for r in rows.collect()] == want
    assert [r["position"] for r in rows.collect()] == list(range(1, len(want) + 1))
    assert report_positions(spans.filter("id < 0")).count() == 0


def test_a_report_takes_little_space_for_unchanged_issues(spark, tmp_path):
    spans = spark.range(3000).selectExpr("id", "DATE'2024-01-01' AS date", "DATE'2024-04-09' AS until",
                                         "timestamp_ntz'2023-01-01' + make_dt_interval(0, 0, 0, abs(hash(id)) % 9999999) AS updated_on")
    rows = report_positions(spans)
    assert "explode" not in _plan(rows)  # spans are shuffled, not days
    snapshot.write_report(rows, str(tmp_path / "report"))
    assert spark.read.parquet(str(tmp_path / "report")).count() == 300_000
    assert sum(f.stat().st_size for f in (tmp_path / "report").glob("part-*")) < 3 * 300_000


def test_compared_spans_may_be_cut_differently(spark):
    def spans(*rows):
        return spark.createDataFrame([(1, dt.date(2024, 1, a), dt.date(2024, 1, b), s) for a, b, s in rows],
                                     "id long, date date, until date, status string")
    got = compare_spans(spans((1, 9, None), (10, 20, "New")), spans((1, 4, None), (5, 9, None), (10, 12, "New"), (13, 20, "Old")))
    differ = got.filter("_expected <> _stored").select("status", F.dayofmonth("date"), F.dayofmonth("until"), "_expected", "_stored")
    assert _rows(differ) == [("New", 13, 20, 1, 0), ("Old", 13, 20, 0, 1)]


def test_runs_worked_out_together_equal_single_runs(spark, golden):
    first, base = dt.date(2024, 1, 1), export_issues(golden).select("id", "created_on", *SNAPSHOT_ATTRS)
    changes = tracked_changes(export_changes(golden))

    def days(start, last, **how):
        found = state_intervals(base, changes, SNAPSHOT_ATTRS, start, last, run_wide=True, **how).filter("valid_from <= valid_to")
        return _rows(each_day(found.withColumnsRenamed({"valid_from": "date", "valid_to": "until"})))

    ends = [(first + dt.timedelta(days=n), min(first + dt.timedelta(days=n + 2), dt.date(2024, 1, 8))) for n in (0, 3, 6)]
    assert days(first, dt.date(2024, 1, 8), run_days=3) == sorted((r for a, b in ends for r in days(a, b)), key=str)


def test_the_model_computes_its_features_once(spark, data_dir):
    files = jobs.time_to_close_model(spark, f"{data_dir}/sf0.001").inputFiles()
    assert files and not any("journal" in f for f in files)


def test_a_snapshot_looks_up_only_new_values(spark, data_dir):
    changes = export_changes(TrackerSource(spark, f"{data_dir}/sf0.001"), tracked_only=True)
    scans = [x for x in _plan(tracked_changes(changes)).splitlines() if "FileScan" in x and "users.parquet" in x]
    assert len(scans) == 1


def test_texts_of_notes_are_not_shuffled(spark, data_dir):
    plan = _plan(export_changes(TrackerSource(spark, f"{data_dir}/sf0.001")))
    # Plans name the last step first: texts are replaced before repeated journals meet.
    assert re.search(r"Exchange.*CASE WHEN \(notes#\d+ = \)", plan, re.S)
