import datetime as dt
import os
import tempfile

import pytest

from auditlake.session import build_session
from auditlake.sources.tracker import SOURCE_SCHEMAS, TrackerSource


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="auditlake-ckpt-")
    session = build_session("local[4]", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def ts(text):
    return dt.datetime.fromisoformat(f"2024-{text}")


def day(text):
    return dt.date.fromisoformat(f"2024-{text}")


@pytest.fixture(scope="session")
def golden(spark):
    """A small hand-worked tracker: three issues, six journals (made up for the tests)."""
    rows = {
        "projects": [(1, None, "core", "Core"), (2, 1, "api", "API"), (3, 2, "docs", "Docs"),
                     (4, None, "secret", "Secret")],
        "users": [(1, "ann", "Abel", "User"), (2, "", "Support", "Group"), (3, "o'neil", "Neil", "User")],
        "trackers": [(1, "Bug"), (2, "Feature")],
        "issue_statuses": [(1, "New", False), (2, "Active", False), (3, "Closed", True)],
        "enumerations": [(1, "IssuePriority", "Normal", 1), (2, "IssuePriority", "High", 2),
                         (3, "TimeEntryActivity", "Design", 1)],
        "custom_fields": [(7, "IssueCustomField", "Resolution"), (8, "ProjectCustomField", "Resolution")],
        "issues": [(1, 1, 2, 1, 3, 3, None, 1, ts("01-01 09:00")),
                   (2, 2, 3, 2, 1, None, day("02-01"), 2, ts("01-02 00:00")),
                   (3, 1, 4, 1, 1, None, None, 1, ts("01-03 12:00"))],
        "journals": [(10, 1, "Issue", 1, "", ts("01-02 10:00")),
                     (11, 2, "Issue", 2, "hello", ts("01-03 00:00")),
                     (12, 1, "Issue", 3, None, ts("01-03 15:00")),
                     (13, 3, "Issue", 1, "private", ts("01-04 08:00")),
                     (14, 2, "Issue", 1, "", ts("01-04 09:00")),
                     (15, 1, "Other", 1, "", ts("01-04 10:00"))],
        "journal_details": [(10, "attr", "status_id", "1", "2"), (10, "attr", "assigned_to_id", None, "3"),
                            (11, "attr", "assigned_to_id", "1", None),
                            (12, "attr", "status_id", "2", "3"), (12, "cf", "7", "", "Fixed"),
                            (14, "attr", "subject", "a", "b"), (14, "attachment", "7", None, "log.txt")],
    }
    frames = {name: spark.createDataFrame(data, SOURCE_SCHEMAS[name]) for name, data in rows.items()}
    return TrackerSource.from_frames(spark, **frames)
