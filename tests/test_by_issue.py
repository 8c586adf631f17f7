"""The log stored by issue gives the same results without a shuffle of the log."""

import uuid
from collections import Counter

import pytest

from auditlake.operators.lookups import resolution_field
from auditlake.operators.rewind import first_old_values
from auditlake.plans.timeline import field_churn, status_timeline, time_in_status
from auditlake.sources.by_issue import over_stored, store_by_issue
from auditlake.sources.tracker import TrackerSource


def _rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    src, name = TrackerSource(spark, f"{data_dir}/sf0.001"), f"log_{uuid.uuid4().hex}"
    store_by_issue(src, name, 16, str(tmp_path_factory.mktemp("by_issue")))
    return src, name


def _firsts(src):
    return first_old_values(src.issue_details, resolution_field(src.custom_fields))


@pytest.mark.parametrize("work", [_firsts, field_churn, lambda src: time_in_status(src, "2025-01-01")])
def test_stored_log_gives_the_same_rows(stored, work):
    src, name = stored
    assert _rows(over_stored(src, name, work)) == _rows(work(src))


def test_issues_too_large_for_a_bucket_are_stored_apart(stored, spark):
    src, name = stored
    journals = Counter(r[0] for r in src.issue_journals.select("issue_id").collect())
    large = {i for i, n in journals.items() if n > journals.total() / 16}
    assert 1 in large and large == {r[0] for r in spark.table(f"{name}_hot_issue_details").select("issue_id").collect()}
    assert not large & {r[0] for r in spark.table(f"{name}_issue_details").select("issue_id").collect()}


@pytest.mark.parametrize("work", [_firsts, field_churn, status_timeline])
def test_no_change_of_a_regular_issue_is_shuffled(stored, spark, work):
    src, name = stored
    regular = src.replaced(**{t: spark.table(f"{name}_{t}") for t in ("issues", "issue_details")})
    setting = "spark.sql.requireAllClusterKeysForCoPartition"  # joins on the issue and its day rely on it
    spark.conf.set(setting, "false")
    try:
        plans = [work(s)._jdf.queryExecution().executedPlan().toString() for s in (regular, src)]
    finally:
        spark.conf.unset(setting)
    assert ["Exchange hashpartitioning" in p for p in plans] == [False, True]


def test_churn_counts_returns_to_earlier_values(spark):
    from tests.conftest import ts
    # Made-up changes: the assignee goes to 5, to nobody twice (NULL and '') and back to 5.
    changes = spark.createDataFrame(
        [(1, n, ts(f"01-0{n} 10:00"), "attr", "assigned_to_id", None, v) for n, v in enumerate(["5", None, "", "5"], 1)]
        + [(1, 9, ts("01-09 10:00"), "attr", "status_id", "1", "2"), (2, 8, ts("01-08 10:00"), "cf", "7", "", "x"),
           (2, 9, ts("01-09 10:00"), "cf", "7", "x", "y")],
        "issue_id long, journal_id long, created_on timestamp_ntz, property string, prop_key string, old_value string, value string")
    got = field_churn(TrackerSource.from_frames(spark, issue_details=changes))
    assert sorted(map(tuple, got.collect())) == [
        (1, "attr", "assigned_to_id", 4, 2, ts("01-01 10:00"), ts("01-04 10:00")),
        (2, "cf", "7", 2, 0, ts("01-08 10:00"), ts("01-09 10:00"))]
