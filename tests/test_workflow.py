"""Stay percentiles and assignee suggestions, against a direct count over the same tables."""

import math
from collections import Counter, defaultdict

from auditlake import jobs
from auditlake.plans.workflow import status_stays


def test_percentiles_are_lengths_near_their_rank(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    stays = status_stays(jobs._src(spark, location), jobs.DEFAULT_UNTIL).collect()
    tracker = {r["id"]: r["tracker_id"] for r in jobs._src(spark, location).issues.collect()}
    lengths = defaultdict(list)
    for r in stays:
        lengths[tracker[r["issue_id"]], r["status_id"]].append(math.floor((r["end"] - r["start"]).total_seconds()))
    found = jobs.status_dwell_percentiles(spark, location).collect()
    assert {(r["tracker_id"], r["status_id"]): r["stays"] for r in found} == {k: len(v) for k, v in lengths.items()}
    for r in found:
        group = sorted(lengths[r["tracker_id"], r["status_id"]])
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i for i, x in enumerate(group, 1) if x == r[name]]
            assert ranks and min(abs(i - math.ceil(q * len(group))) for i in ranks) <= 0.01 * len(group)


def test_suggestions_are_as_good_as_the_most_frequent(spark, data_dir):
    rows = jobs.suggest_assignees(spark, f"{data_dir}/sf0.1").collect()
    by_issue = defaultdict(list)
    for r in rows:
        by_issue[r["issue_id"]].append(r)
    assert all(sorted(r["rank"] for r in rs) == [1, 2, 3] and len({r["suggested_id"] for r in rs}) == 3 for rs in by_issue.values())
    known = [rs for rs in by_issue.values() if rs[0]["actual_id"] is not None]
    usual = [u for u, _ in Counter(r["suggested_id"] for r in rows).most_common(3)]
    hit = sum(any(r["suggested_id"] == r["actual_id"] for r in rs) for rs in known)
    assert hit >= sum(rs[0]["actual_id"] in usual for rs in known) - 0.02 * len(known)
