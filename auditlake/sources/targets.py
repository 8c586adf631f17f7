"""The warehouse target tables and how rows are published.

Each target is a Parquet table below one folder, cut into parts: ``issues`` and
``changes`` by ``load_batch`` (the id cursor a load started from),
``issuesbyday`` by ``date``, and ``issuestates`` and ``issuefirsts`` (what a
load carries over to the next one) by ranges of issue ids.

Most issues stay as they are for weeks, so ``issuesbyday`` doesn't repeat them
day by day on disk: equal consecutive days of an issue are one row.  A date
partition holds the days from its own date on that were published together, at
most a quarter.  Reading gives one row per issue and day again.

A publication replaces any number of parts at once.  Every partition has slots.
New rows go to a slot that isn't in use; when all of them are in place, one
small file names the slots that count from now on.  A run that stops before
that leaves every table as it was, however many parts it had written, and its
leftovers are overwritten by the next publication.  A reader may go on through
one publication of the parts it reads, but not through a second.

Tables are read through ``TargetStore``, which knows the slots in use.  A
missing table reads as an empty frame of its declared schema.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.rewind import REWOUND_COLUMNS
from auditlake.operators.spans import each_day

#: Attributes that the daily snapshot follows.
SNAPSHOT_ATTRS = ("tracker", "project", "priority", "status", "assigned_to", "resolution")

TARGET_SCHEMAS = {
    "issues": "id long, tracker string, project string, priority string, status string, "
    "resolution string, author string, assigned_to string, start_date timestamp_ntz, "
    "due_date timestamp_ntz, estimated_hours double, created_on timestamp_ntz",
    "changes": "id long, issue_id long, user string, notes string, property string, "
    "prop_key string, value string, old_value string, created_on timestamp_ntz",
    "issuesbyday": "id long, date date, tracker string, project string, priority string, "
    "status string, assigned_to string, resolution string, created_on timestamp_ntz, "
    "updated_on timestamp_ntz",
    # From ``day`` until ``until`` (null: until now) these are the changes in force.
    "issuestates": "id long, day date, until date, " + ", ".join(
        f"{a} struct<journal_id:bigint,value:string,changed_on:timestamp_ntz>" for a in SNAPSHOT_ATTRS),
    # The first recorded old value of each column.
    "issuefirsts": "id long, " + ", ".join(
        f"{c}_first struct<journal_id:bigint,old_value:string>" for c in (*REWOUND_COLUMNS, "resolution")),
}

BATCH_COLUMN, BUCKET_COLUMN, SLOT_COLUMN = "load_batch", "bucket", "slot"
#: The column that cuts each table into parts.
PART_COLUMNS = {"issues": BATCH_COLUMN, "changes": BATCH_COLUMN, "issuesbyday": "date", "issuestates": BUCKET_COLUMN,
                "issuefirsts": BUCKET_COLUMN}
#: Issue ids in a bucket of a carried table: a load rewrites the buckets whose issues it touches.
BUCKET_IDS = 1 << 16

# One row per publication (without a part) and one for each of its parts, with the partition that holds it.
_PUBLISHED = "seq long, target string, part string, slot int, last_id long, as_of date, held_in string"


def conform(df: DataFrame, table: str, more: str = "") -> DataFrame:
    """Select and cast ``df`` to a target's declared columns and ``more``; absent columns are NULL."""
    spark = df.sparkSession
    fields = spark.createDataFrame([], TARGET_SCHEMAS[table] + more).schema.fields
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in fields
    ])


def day_blocks(dates: Sequence[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of every run of consecutive ``dates``, cut where a quarter begins."""
    blocks: list[tuple[dt.date, dt.date]] = []
    for day in sorted(set(dates)):
        if blocks and day - blocks[-1][1] == dt.timedelta(days=1) and not (day.day == 1 and day.month % 3 == 1):
            blocks[-1] = (blocks[-1][0], day)
        else:
            blocks.append((day, day))
    return blocks


def _cut_to_blocks(spans: DataFrame, blocks: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Spans as they are stored: ``date`` is the first day of the block, ``since`` and ``until`` lie within it."""
    if not blocks:
        return spans.withColumn("since", F.col("date")).filter(F.lit(False))
    known = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("last")) for a, b in blocks])
    met = F.filter(known, lambda b: (b["first"] <= F.col("until")) & (b["last"] >= F.col("date")))
    return spans.withColumn("_block", F.explode(met)).withColumns({
        "since": F.greatest("date", F.col("_block")["first"]), "until": F.least("until", F.col("_block")["last"]),
        "date": F.col("_block")["first"]}).drop("_block")


class TargetStore:
    """Target tables below one folder (a shared file system or object store)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def _stored_schema(self, table: str) -> str:
        part = ", since date, until date" if table == "issuesbyday" else f", {PART_COLUMNS[table]} long"
        return f"{TARGET_SCHEMAS[table]}{part}, {SLOT_COLUMN} int"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    # What has been published ------------------------------------------------
    def publications(self, table: str) -> DataFrame:
        """(seq, last_id, as_of) of every publication of ``table``, also of those that later ones replaced."""
        rows = self._read(f"{self.location}/_published", _PUBLISHED)
        return rows.filter((F.col("target") == table) & F.col("part").isNull()).select("seq", "last_id", "as_of")

    def parts(self, table: str, after: int = 0) -> dict[str, Row]:
        """The parts of ``table`` with (seq, slot, held_in) of their latest publication, if that is later than ``after``.

        There is one part per load, day or id range, so they fit the driver.
        """
        rows = self._read(f"{self.location}/_published", _PUBLISHED)
        latest = (rows.filter((F.col("target") == table) & F.col("part").isNotNull()).groupBy("part")
                  .agg(F.max(F.struct("seq", "slot", F.coalesce("held_in", "part").alias("held_in"))).alias("l"))
                  .select("part", "l.*").filter(F.col("seq") > after))
        return {r["part"]: r for r in latest.collect()}

    def last_id(self, table: str) -> int:
        """Highest id ever published in ``table``, or 0.  No data is read, and removed rows still count."""
        return self.publications(table).agg(F.max("last_id")).first()[0] or 0

    # Reading ----------------------------------------------------------------
    def read_stored(self, table: str, parts: Sequence | None = None, after: int = 0) -> DataFrame:
        """A target's rows with the column they are cut by: all, those of ``parts``, or those published ``after``.

        Slots and parts are folders, so only the files in use are opened.
        """
        live = self.parts(table, after)
        wanted = set(live) if parts is None else {str(p) for p in parts} & set(live)
        if table == "issuesbyday":
            return each_day(self.read_spans([dt.date.fromisoformat(d) for d in wanted]))
        return self._in_slots(table, {(live[p]["slot"], int(p)) for p in wanted}).drop(SLOT_COLUMN)

    def _in_slots(self, table: str, partitions: set[tuple]) -> DataFrame:
        """The rows in ``partitions``, given as slot and value of the column the table is cut by."""
        in_use = F.lit(False)
        for slot in sorted({s for s, _ in partitions}):
            in_use = in_use | ((F.col(SLOT_COLUMN) == slot)
                               & F.col(PART_COLUMNS[table]).isin(sorted(v for s, v in partitions if s == slot)))
        return self._read(self.path(table), self._stored_schema(table)).filter(in_use & F.col("id").isNotNull())

    def read_spans(self, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """The snapshot of ``dates`` (None: all) with equal consecutive days of an issue in one row, from ``date`` to ``until``."""
        live = self.parts("issuesbyday")
        shown: list[list] = []  # consecutive days in one slot of a partition
        for name in sorted(live if dates is None else {str(d) for d in dates} & set(live)):
            day, place = dt.date.fromisoformat(name), [live[name]["slot"], dt.date.fromisoformat(live[name]["held_in"])]
            if shown and shown[-1][:2] == place and day - shown[-1][3] == dt.timedelta(days=1):
                shown[-1][3] = day
            else:
                shown.append([*place, day, day])
        days = self.spark.createDataFrame([tuple(x) for x in shown], f"{SLOT_COLUMN} int, date date, _first date, _last date")
        rows = self._in_slots("issuesbyday", {(s, d) for s, d, _, _ in shown}).join(F.broadcast(days), [SLOT_COLUMN, "date"])
        rows = rows.withColumns({"date": F.greatest(F.coalesce("since", "date"), "_first"),
                                 "until": F.least(F.coalesce("until", "date"), "_last")}).filter(F.col("date") <= F.col("until"))
        return rows.select(*self.spark.createDataFrame([], TARGET_SCHEMAS["issuesbyday"]).columns, "until")

    def read(self, table: str) -> DataFrame:
        """The published rows of a target; empty with its schema when it does not exist."""
        return self.read_stored(table).select(self.spark.createDataFrame([], TARGET_SCHEMAS[table]).columns)

    def read_batch(self, table: str, batch: int) -> DataFrame:
        """The rows that load batch ``batch`` of ``issues`` or ``changes`` published."""
        return self.read_stored(table, [batch]).drop(BATCH_COLUMN)

    # Writing ----------------------------------------------------------------
    def publish(self, table: str, rows: DataFrame, parts: Sequence, *, last_id: int | None = None,
                as_of: dt.date | None = None) -> None:
        """Replace ``parts`` by ``rows``, all at once; a part without rows becomes empty.

        ``rows`` has the column the table is cut by, with no value outside
        ``parts``, and doesn't read what this replaces more than one
        publication ago.  For ``issuesbyday`` it may also have ``until``, the
        last day of a row that holds for several; days outside ``parts`` are
        left out then.  ``last_id`` defaults to the highest id written; it
        and ``as_of`` are kept with the publication.
        """
        in_use = {(r["held_in"], r["slot"]) for r in self.parts(table).values()}
        held_in = {str(p): str(p) for p in parts}
        if table == "issuesbyday":
            blocks = day_blocks(parts)
            held_in = {str(a + dt.timedelta(days=n)): str(a) for a, b in blocks for n in range((b - a).days + 1)}
            rows = _cut_to_blocks(rows if "until" in rows.columns else rows.withColumn("until", F.col("date")), blocks)
        slots = {p: next(s for s in count() if (p, s) not in in_use) for p in sorted(set(held_in.values()))}
        if slots:
            written = Observation()
            self._write(table, rows, list(slots.items()), written)
            last_id = written.get["last_id"] if last_id is None else last_id
        seq = (self._read(f"{self.location}/_published", _PUBLISHED).agg(F.max("seq")).first()[0] or 0) + 1
        record = [(seq, table, None, None, last_id, as_of, None)]
        record += [(seq, table, name, slots[place], None, None, place) for name, place in held_in.items()]
        # One file, which appears whole or not at all.
        self.spark.createDataFrame(record, _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.location}/_published")

    def _write(self, table: str, rows: DataFrame, slots: list[tuple[str, int]], written: Observation) -> None:
        """Replace what lies in ``slots`` (partition and slot of each) by ``rows``."""
        part = PART_COLUMNS[table]
        # A row without an id marks every partition, so that empty ones replace their slot too.
        marks = self.spark.createDataFrame(slots, f"{part} string, {SLOT_COLUMN} int").withColumn(
            part, F.col(part).cast("date" if table == "issuesbyday" else "long"))
        names = self.spark.createDataFrame([], self._stored_schema(table)).columns
        out = (rows.join(F.broadcast(marks), part).select(names)
               .unionByName(marks, allowMissingColumns=True).observe(written, F.max("id").alias("last_id")))
        # Rows of one partition meet in one task, or in several of about the advisory partition size where it
        # has many, so the number of files follows the data.  Sorted, so scans by id skip row groups.
        (out.hint("rebalance", part).sortWithinPartitions(SLOT_COLUMN, part, "id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SLOT_COLUMN, part).parquet(self.path(table)))

    def forget_replaced(self, table: str) -> None:
        """Empty every slot of ``table`` that isn't in use, so that replaced rows are gone from the disk too.

        Days of ``issuesbyday`` that were published together share their slot; it is
        in use until all of them are replaced.
        """
        part = PART_COLUMNS[table]
        in_use = {(r["held_in"], r["slot"]) for r in self.parts(table).values()}
        stored = self._read(self.path(table), self._stored_schema(table))
        found = stored.filter(F.col("id").isNotNull()).select(F.col(part).cast("string"), SLOT_COLUMN).distinct().collect()
        old = [tuple(r) for r in found if tuple(r) not in in_use]
        if old:
            self._write(table, stored.filter(F.lit(False)).drop(SLOT_COLUMN), old, Observation())

    def publish_batch(self, table: str, rows: DataFrame, batch: int, as_of: dt.date | None = None) -> None:
        """Publish ``rows`` as load batch ``batch`` of ``issues`` or ``changes``."""
        self.publish(table, conform(rows, table).withColumn(BATCH_COLUMN, F.lit(batch).cast("long")), [batch], as_of=as_of)

    def publish_days(self, rows: DataFrame, dates: Sequence[dt.date]) -> None:
        """Replace the snapshot of ``dates`` by ``rows``, one per issue and day, or per issue and span from ``date`` to ``until``."""
        self.publish("issuesbyday", conform(rows, "issuesbyday", ", until date" if "until" in rows.columns else ""), dates)


def issue_bucket(issue_id: str = "id") -> F.Column:
    """The bucket of a carried table that an issue belongs to."""
    return F.floor(F.col(issue_id) / BUCKET_IDS).alias(BUCKET_COLUMN)
