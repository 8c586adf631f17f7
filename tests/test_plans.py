"""Plan shape: work stays in the JVM, filters reach the scan, no cartesian products."""

import pytest

from auditlake import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def location(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("name", ["export_issues_compat", "export_changes_compat", "daily_snapshot_compat",
                                  "issue_attribute_history", "time_in_status", "daily_backlog_by_root_project",
                                  "source_validation", "audit_chain_breaks"])
def test_no_python_and_no_cartesian(spark, location, name):
    plan = _plan(getattr(jobs, name)(spark, location))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def _formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cursor_and_cutoff_are_pushed_to_the_scan(spark, location):
    plan = _formatted(jobs.new_journals(spark, location, last_id=100))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThan(id,100)" in p and "LessThan(created_on" in p and "EqualTo(journalized_type,Issue)" in p
               for p in pushed), pushed
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert all("notes" not in r for r in read), read


def test_fixed_lookups_are_broadcast(spark, location):
    plan = _plan(jobs.labelled_issues(spark, location))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_capped_page_is_broadcast_into_the_rewind(spark, location):
    from auditlake.plans.export import export_issues
    from auditlake.sources.tracker import TrackerSource
    plan = _plan(export_issues(TrackerSource(spark, location), last_id=0, as_of="2024-12-31", limit=50))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "TakeOrderedAndProject" in plan
