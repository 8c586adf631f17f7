"""Extracts of the tracker work on their own and hold nothing they shouldn't."""

import random

from auditlake.operators.graph import reachable
from auditlake.plans.export import export_changes, export_issues
from auditlake.plans.extracts import archive_projects, shareable_extract
from auditlake.sources.tracker import SOURCE_SCHEMAS, TrackerSource


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_archive_exports_the_same_issues_and_changes(spark, golden, tmp_path):
    found = archive_projects(golden, "api", str(tmp_path))
    archive = TrackerSource(spark, str(tmp_path))
    ids = {t: sorted(r["id"] for r in found.filter(found.table_name == t).collect()) for t in SOURCE_SCHEMAS}
    # "docs" lies below "api"; "core" comes as its parent, "secret" doesn't.
    assert ids["projects"] == [1, 2, 3] and ids["issues"] == [1, 2] and ids["journals"] == [10, 11, 12, 14]
    assert ids["users"] == [1, 2, 3] and ids["custom_fields"] == [7, 8]
    assert {(r["id"], r["rows"]) for r in found.filter("table_name = 'journal_details'").collect()} == {
        (10, 2), (11, 1), (12, 2), (14, 2)}
    assert _rows(export_issues(archive)) == _rows(export_issues(golden).filter("id IN (1, 2)"))
    assert _rows(export_changes(archive)) == _rows(export_changes(golden).filter("issue_id IN (1, 2)"))


def test_archive_of_no_project_has_only_lookups(golden, tmp_path):
    tables = {r["table_name"] for r in archive_projects(golden, "missing", str(tmp_path)).collect()}
    assert tables == {"trackers", "issue_statuses", "enumerations", "custom_fields"}


def test_shared_copy_joins_as_before_without_names_and_texts(spark, golden, tmp_path):
    log = shareable_extract(golden, str(tmp_path), "made up for this test")
    copy = TrackerSource(spark, str(tmp_path))
    assert all(copy.table(t).count() == golden.table(t).count() and copy.table(t).columns == golden.table(t).columns
               for t in SOURCE_SCHEMAS)
    old = {r["lastname"]: r["id"] for r in golden.users.collect()}
    shown = [r.asDict() for r in copy.users.collect()]
    assert not {r["id"] for r in shown} & set(old.values()) and len({r["lastname"] for r in shown}) == 3
    assert sum(r["login"] == "" for r in shown) == 1  # the group has no login here either
    texts = " ".join(str(r) for t in ("users", "journals", "journal_details") for r in copy.table(t).collect())
    assert not any(word in texts for word in ("ann", "Abel", "neil", "Support", "hello", "private"))

    # With the invented names put back, all people are who they were.
    def people(src):
        return {r["id"]: (r["author_id"], r["assigned_to_id"]) for r in src.issues.collect()}
    new = {}
    for issue, (author, assignee) in people(golden).items():
        new[author], new[assignee] = people(copy)[issue]
    assert new[None] is None and {new[i] for i in old.values()} == {r["id"] for r in shown}
    rows = {(r["id"], r["prop_key"]): r for r in log.collect()}
    assert rows[10, "assigned_to_id"]["value"] == str(new[3]) and rows[11, "assigned_to_id"]["old_value"] == str(new[1])
    assert rows[14, "subject"]["value"] == "*Subject not imported*" and rows[12, "7"]["value"] == "Fixed"
    assert rows[11, "assigned_to_id"]["notes"] == "**Text not imported**" and rows[10, "status_id"]["notes"] == ""


def test_reachability_equals_a_walk(spark):
    rng = random.Random(5)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(45)} | {(n, n + 1) for n in range(100, 120)} | {(7, 7)}
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
    want = {}
    for start in after:
        steps, seen, level = 0, {}, {start}
        while level:
            steps += 1
            level = {b for a in level for b in after.get(a, ())} - seen.keys()
            seen |= dict.fromkeys(level, steps)
        want |= {(start, b): n for b, n in seen.items()}
    found = reachable(spark.createDataFrame(sorted(edges), "src long, dst long")).collect()
    assert len(found) == len(want) and {(r["src"], r["dst"]): r["distance"] for r in found} == want
    assert reachable(spark.createDataFrame([], "src long, dst long")).count() == 0
