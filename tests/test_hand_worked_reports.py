"""Backlog and timeline reports over the hand-worked tracker."""

from auditlake.plans import reports, timeline
from auditlake.plans.quality import dedup_audit_extract
from auditlake.sources.tracker import SOURCE_SCHEMAS
from tests.conftest import day, ts

AS_OF = "2024-01-06"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_issues_per_status_and_day(golden):
    assert _rows(reports.daily_status_counts(golden, AS_OF)) == [
        (day("01-02"), "New", 2),
        (day("01-03"), "Active", 1), (day("01-03"), "New", 1),
        (day("01-04"), "Closed", 1), (day("01-04"), "New", 2),
        (day("01-05"), "Closed", 1), (day("01-05"), "New", 2)]


def test_open_issues_per_day(golden):
    assert _rows(reports.daily_backlog_by_tracker(golden, AS_OF)) == [
        (day(f"01-0{n}"), tracker, 1) for n in range(2, 6) for tracker in ("Bug", "Feature")]
    assert _rows(reports.daily_backlog_by_root_project(golden, AS_OF)) == [
        (day("01-02"), 1, 2), (day("01-03"), 1, 2), (day("01-04"), 1, 1), (day("01-04"), 4, 1), (day("01-05"), 1, 1), (day("01-05"), 4, 1)]
    assert _rows(reports.assignee_daily_load(golden, AS_OF)) == [(day("01-02"), 1, 1), (day("01-03"), 3, 1)]


def test_overdue_issues_per_day(golden):
    found = dict(map(tuple, reports.overdue_open_daily(golden, "2024-02-04").collect()))
    assert len(found) == 34 and {d for d, n in found.items() if n} == {day("02-02"), day("02-03")}


def test_time_in_status_and_to_closure(golden):
    hours = {(i, status): s / 3600 for i, status, s in timeline.time_in_status(golden, "2024-01-05 09:00:00").collect()}
    assert hours == {(1, 1): 25, (1, 2): 29, (1, 3): 42, (2, 1): 81, (3, 1): 45}
    closed = {r["issue_id"]: (r["closed_at"], r["seconds"]) for r in timeline.issue_cycle_time(golden).collect()}
    assert closed == {1: (ts("01-03 15:00"), 54 * 3600), 2: (None, None), 3: (None, None)}


def test_journals_that_share_an_id_but_differ_are_kept(golden, spark):
    # Made-up deliveries: journal 1 twice alike and once with another note.
    rows = [(1, 1, "Issue", 1, note, ts("01-02 10:00")) for note in ("a", "a", "b")]
    journals, dropped = dedup_audit_extract(golden.replaced(journals=spark.createDataFrame(rows, SOURCE_SCHEMAS["journals"])))
    assert sorted(r["notes"] for r in journals.collect()) == ["a", "b"]
    assert dict(map(tuple, dropped.collect())) == {"journals": 1, "journal_details": 0}
