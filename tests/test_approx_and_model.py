"""Approximate reports stay within their error bounds; the close-time model holds up on unseen issues."""

import math

import pytest
from pyspark.sql import functions as F

from auditlake import jobs
from auditlake.plans.model import creation_features, train_close_time
from auditlake.sources.tracker import TrackerSource
from tests.sql_compare import duck


@pytest.fixture(scope="module")
def location(data_dir):
    return f"{data_dir}/sf0.01"


def test_daily_active_users_within_five_percent(spark, location):
    exact = dict(duck(location).execute(
        "SELECT CAST(created_on AS DATE), count(DISTINCT user_id) FROM "
        "(SELECT DISTINCT * FROM journals) GROUP BY 1").fetchall())
    got = {r["date"]: r["active_users"] for r in jobs.approx_daily_active_users(spark, location).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_close_time_quantiles_within_rank_error(spark, location):
    cycle = jobs.issue_cycle_time(spark, location).filter(F.col("seconds").isNotNull())
    trackers = TrackerSource(spark, location).trackers.select(F.col("id").alias("tracker_id"), F.col("name").alias("tracker"))
    groups = {}
    for r in (cycle.join(TrackerSource(spark, location).issues.select(F.col("id").alias("issue_id"), "tracker_id"),
                         "issue_id").join(trackers, "tracker_id", "left").collect()):
        groups.setdefault(r["tracker"], []).append(r["seconds"])
    rows = {r["tracker"]: r for r in jobs.approx_close_time_quantiles(spark, location).collect()}
    assert set(rows) == set(groups)
    for tracker, values in groups.items():
        values.sort()
        n = len(values)
        assert rows[tracker]["closed"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == rows[tracker][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters(spark, location):
    counts = dict(duck(location).execute(
        "SELECT journalized_id, count(*) FROM (SELECT DISTINCT * FROM journals WHERE journalized_type = 'Issue') "
        "GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["issue_id"]: r["journals"] for r in jobs.approx_heavy_hitter_issues(spark, location).collect()}
    assert {i for i, f in counts.items() if f >= 0.01 * total} <= set(got)
    assert all(counts[i] >= 0.005 * total and abs(got[i] - counts[i]) <= 0.001 * total for i in got)


def test_close_time_model_holds_out(spark, location):
    feats = creation_features(TrackerSource(spark, location)).filter(F.col("label").isNotNull()).persist()
    train, test = feats.randomSplit([0.8, 0.2], seed=11)
    model = train_close_time(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    rmse = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    base = test.agg(F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2))).first()[0]
    # Held-out error no worse than predicting the training mean.
    assert rmse <= 1.02 * base
    out = jobs.time_to_close_model(spark, location)
    assert out.filter(F.col("predicted_seconds") < 0).count() == 0
