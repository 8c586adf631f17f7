"""The hand-worked tracker: exports and snapshot in default and legacy modes."""

import datetime as dt

from auditlake.functions import decode_base64_lenient, encode_base64
from auditlake.operators.hierarchy import legacy_project_scope, project_closure, project_scope
from auditlake.plans.export import export_changes, export_issues
from auditlake.plans.snapshot import daily_snapshot_rows
from tests.conftest import day, ts

MASK, SUBJ = "**Text not imported**", "*Subject not imported*"
AS_OF = "2024-01-06"


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_export_issues(golden):
    got = _rows(export_issues(golden, as_of=AS_OF), "id", "tracker", "project", "priority", "status",
                "author", "assigned_to", "due_date", "resolution", "created_on")
    assert got == [
        (1, "Bug", "API", "Normal", "New", "ann", None, None, None, ts("01-01 09:00")),
        (2, "Feature", "Docs", "High", "New", "Support", "ann", dt.datetime(2024, 2, 1), None, ts("01-02 00:00")),
        (3, "Bug", "Secret", "Normal", "New", "ann", None, None, None, ts("01-03 12:00")),
    ]


def test_export_issues_legacy_keeps_current_assignee(golden):
    got = {r["id"]: r["assigned_to"] for r in export_issues(golden, as_of=AS_OF, legacy=True).collect()}
    assert got[1] == "o'neil"


def test_export_changes(golden):
    got = _rows(export_changes(golden, as_of=AS_OF), "id", "issue_id", "user", "notes", "property", "prop_key",
                "old_value", "value")
    want = [
        (10, 1, "ann", None, "attr", "status", "New", "Active"),
        (10, 1, "ann", None, "attr", "assigned_to", None, "o'neil"),
        (11, 2, "Support", MASK, "attr", "assigned_to", "ann", None),
        (12, 1, "o'neil", MASK, "attr", "status", "Active", "Closed"),
        (12, 1, "o'neil", MASK, "cf", "resolution", None, "Fixed"),
        (13, 3, "ann", MASK, None, None, None, None),
        (14, 2, "ann", None, "attr", "subject", SUBJ, SUBJ),
        (14, 2, "ann", None, "attachment", "7", None, "log.txt"),
    ]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_export_changes_legacy_renames_attachment_key(golden):
    got = [r["prop_key"] for r in export_changes(golden, as_of=AS_OF, legacy=True).collect()
           if r["property"] == "attachment"]
    assert got == ["resolution"]


def test_change_page_finishes_boundary_journal(golden):
    got = _rows(export_changes(golden, as_of=AS_OF, limit=1), "id", "prop_key")
    assert got == [(10, "assigned_to"), (10, "status")]


def _snapshot(golden, run_wide=False):
    issues = export_issues(golden, as_of=AS_OF)
    changes = export_changes(golden, as_of=AS_OF)
    return daily_snapshot_rows(issues, changes, "2024-01-02", 10, AS_OF, run_wide=run_wide)


def test_daily_snapshot(golden):
    got = _rows(_snapshot(golden), "id", "date", "status", "assigned_to", "resolution", "updated_on",
                "tracker", "project", "priority")
    want = []
    for i, dates, status, assignee, res, upd in [
        (1, ["01-02"], "New", None, None, "01-01 09:00"),
        (1, ["01-03"], "Active", "o'neil", None, "01-02 10:00"),
        (1, ["01-04", "01-05"], "Closed", "o'neil", "Fixed", "01-03 15:00"),
        (2, ["01-02"], "New", "ann", None, "01-02 00:00"),
        (2, ["01-03", "01-04", "01-05"], "New", None, None, "01-03 00:00"),
        (3, ["01-04", "01-05"], "New", None, None, "01-03 12:00"),
    ]:
        labels = {1: ("Bug", "API", "Normal"), 2: ("Feature", "Docs", "High"), 3: ("Bug", "Secret", "Normal")}[i]
        for d in dates:
            want.append((i, day(d), status, assignee, res, ts(upd), *labels))
    assert got == sorted(want, key=str)


def test_daily_snapshot_run_wide(golden):
    got = {(r["id"], r["date"]): r for r in _snapshot(golden, run_wide=True).collect()}
    one = got[(1, day("01-03"))]
    assert (one["status"], one["updated_on"], one["resolution"]) == ("Closed", ts("01-03 15:00"), None)
    assert got[(2, day("01-04"))]["assigned_to"] == "ann"


def test_scope_cases(golden):
    p = golden.projects
    def ids(df):
        return sorted(r["id"] for r in df.collect())

    assert ids(project_closure(p, "core")) == [1, 2, 3]
    assert ids(project_scope(p, "core", "api")) == [1]
    assert ids(project_scope(p, "", "secret")) == [1, 2, 3]
    assert ids(project_scope(p, "api", "core")) == []
    assert ids(legacy_project_scope(p, "", "secret")) == []
    assert ids(legacy_project_scope(p, "api", "core")) == [1, 2, 3, 4]


def test_base64_cases(spark):
    enc = spark.createDataFrame([(None,), ("",), ("a",), ("ab",), ("abc",)], "v string")
    assert [r[0] for r in enc.select(encode_base64("v")).collect()] == [None, "", "YQ==", "YWI=", "YWJj"]
    dec = spark.createDataFrame([("YW Jj",), ("YWJjYQ",), ("YQ==YWJj",)], "e string")
    assert [r[0] for r in dec.select(decode_base64_lenient("e")).collect()] == ["abc", "abc", "a"]


def test_transcode_round_trip(spark):
    from auditlake.functions import transcode_columns
    # Made-up values with white space and non-ASCII text.
    df = spark.createDataFrame([(1, "tab\there", "é ✓"), (2, None, "")], "k long, a string, b string")
    back = transcode_columns(transcode_columns(df, ["a", "b"], "encode"), ["a", "b"], "decode")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_no_free_text_reaches_the_change_export(spark, data_dir):
    from pyspark.sql import functions as F

    from auditlake.sources.tracker import TrackerSource
    rows = export_changes(TrackerSource(spark, f"{data_dir}/sf0.01"), as_of="2024-12-31")
    assert rows.filter(F.col("notes").isNotNull() & (F.col("notes") != MASK)).count() == 0
    prose = (F.col("property") == "attr") & F.col("prop_key").isin("subject", "description")
    masks = ["*Subject not imported*", "*Description not imported*"]
    assert rows.filter(prose & ~(F.col("value").isin(masks) & F.col("old_value").isin(masks))).count() == 0
    assert rows.filter(prose).count() > 0


def test_capped_issue_page_matches_the_uncapped_export(spark, data_dir):
    from auditlake.sources.tracker import TrackerSource
    src = TrackerSource(spark, f"{data_dir}/sf0.01")
    page = export_issues(src, last_id=100, as_of="2024-12-31", limit=40)
    whole = export_issues(src, last_id=100, as_of="2024-12-31")
    ids = sorted(r["id"] for r in whole.select("id").collect())[:40]
    assert sorted(map(tuple, page.collect()), key=str) == \
        sorted(map(tuple, whole.filter(whole.id.isin(ids)).collect()), key=str)
