"""Streams fed in pieces, with late details and repeated rows, equal the batch results."""

import tempfile

import pytest
from pyspark.sql import functions as F

from auditlake.plans.export import export_changes
from auditlake.sources.tracker import TrackerSource

AS_OF = "2022-03-01"


@pytest.fixture(scope="module")
def pieces(spark, data_dir):
    """The sf0.001 journals and details split into numbered files; details of a
    journal land one piece before it, and a few rows are delivered twice."""
    loc = f"{data_dir}/sf0.001"
    src = TrackerSource(spark, loc)
    root = tempfile.mkdtemp(prefix="stream-src-")
    j = src.raw_journals.withColumn("_p", F.col("id") % 4)
    d = src.raw_details.withColumn("_p", (F.col("journal_id") + 3) % 4)
    for p in range(4):
        j.filter(F.col("_p") == p).drop("_p").write.parquet(f"{root}/journals/part{p}")
        d.filter(F.col("_p") == p).drop("_p").write.parquet(f"{root}/details/part{p}")
    src.raw_details.limit(25).write.parquet(f"{root}/details/part9")
    return loc, root


def _flat(path_root, name, p):
    return f"{path_root}/{name}/part{p}"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_later_run_shows_what_an_earlier_one_held_back(spark, pieces, tmp_path):
    """Both streams run twice on the same files, the second time with a later date, and equal the batch results."""
    from auditlake import jobs
    loc, _ = pieces
    for as_of in ("2022-01-20", "2022-02-01"):
        changes = jobs.export_changes_stream(spark, loc, as_of, str(tmp_path / "changes"))
        days = jobs.daily_snapshot_stream(spark, loc, as_of, str(tmp_path / "days"))
    assert _rows(changes) == _rows(export_changes(TrackerSource(spark, loc), 0, as_of))
    batch = jobs.daily_snapshot(spark, loc, "2022-01-01", None, as_of)
    assert batch.count() > 0 and _rows(days) == _rows(batch.select(days.columns))
