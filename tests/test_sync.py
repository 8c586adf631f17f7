"""Incremental loading: caps, repeats and interrupted runs give the same targets."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from auditlake import jobs
from auditlake.plans.erasure import erase_account
from auditlake.plans.export import export_changes, export_issues
from auditlake.plans.snapshot import daily_snapshot_rows
from auditlake.sources.targets import TargetStore, conform
from auditlake.sources.tracker import TrackerSource

AS_OF = "2022-03-01"


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return TrackerSource(spark, f"{data_dir}/sf0.001")


def _store(spark):
    return TargetStore(spark, tempfile.mkdtemp(prefix="targets-"))


def test_a_part_can_be_replaced_and_emptied(spark):
    store = _store(spark)
    rows = spark.range(1, 7).withColumn("created_on", F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz"))
    store.publish_batch("issues", rows.filter("id < 4"), 0)
    store.publish_batch("issues", rows.filter("id > 3"), 3)
    for kept in ([4, 6], [5], []):
        store.publish_batch("issues", store.read("issues").limit(0).unionByName(
            conform(rows.filter(F.col("id").isin(kept)), "issues")), 3)
        assert sorted(r["id"] for r in store.read("issues").collect()) == [1, 2, 3, *kept]
        assert store.last_id("issues") == 6


def test_ranges_are_the_same_whatever_the_loads(spark, src, data_dir):
    location = f"{data_dir}/sf0.001"
    once = jobs.snapshot_ranges(spark, location, ["2022-05-01"])
    often = jobs.snapshot_ranges(spark, location, ["2022-01-20", "2022-02-01", "2022-02-02", "2022-04-11", "2022-05-01"])
    assert once.exceptAll(often).count() == often.exceptAll(once).count() == 0
    last = dt.date(2022, 4, 30)
    days = once.select("id", F.explode(F.sequence("first_date", F.coalesce("last_date", F.lit(last)))).alias("date"),
                       *once.columns[3:])
    first = src.issues.agg(F.min(F.to_date("created_on"))).first()[0]
    want = daily_snapshot_rows(export_issues(src, 0, "2022-05-01"), export_changes(src, 0, "2022-05-01"), first, None, "2022-05-01")
    assert want.count() > 0 and days.exceptAll(want).count() == want.exceptAll(days).count() == 0
    ordered = Window.partitionBy("id").orderBy("first_date")
    same = F.struct(*once.columns[3:]).eqNullSafe(F.lag(F.struct(*once.columns[3:])).over(ordered))
    assert once.withColumn("same", same).filter("same").count() == 0


def test_clean_lake_reads_without_deduplicating(spark, src, tmp_path):
    from auditlake.plans.export import export_changes
    from auditlake.plans.quality import dedup_audit_extract
    lake = str(tmp_path / "lake")
    dedup_audit_extract(src, lake)
    clean = TrackerSource(spark, src.location, deduplicated=True)
    clean._tables["journals"] = spark.read.parquet(f"{lake}/journals.parquet")
    clean._tables["journal_details"] = spark.read.parquet(f"{lake}/journal_details.parquet")
    assert sorted(map(tuple, export_changes(clean, 0, AS_OF).collect()), key=str) == \
        sorted(map(tuple, export_changes(src, 0, AS_OF).collect()), key=str)
