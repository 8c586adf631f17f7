"""Reading the tracker's source tables with declared schemas.

Nothing is inferred: each table has a fixed DDL schema, so a drifting extract
fails loudly instead of silently changing types.  Parquet extracts are read
directly (Catalyst pushes filters and column pruning into the scan); a live
database is read over JDBC, split on the id column so the read is parallel.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.rewind import issue_details

SOURCE_SCHEMAS = {
    "issues": "id long, tracker_id long, project_id long, priority_id long, status_id long, "
    "assigned_to_id long, due_date date, author_id long, created_on timestamp_ntz",
    "journals": "id long, journalized_id long, journalized_type string, user_id long, "
    "notes string, created_on timestamp_ntz",
    "journal_details": "journal_id long, property string, prop_key string, old_value string, value string",
    "projects": "id long, parent_id long, identifier string, name string",
    "users": "id long, login string, lastname string, type string",
    "trackers": "id long, name string",
    "issue_statuses": "id long, name string, is_closed boolean",
    "enumerations": "id long, type string, name string, position long",
    "custom_fields": "id long, type string, name string",
}

# Lookup tables whose content is fixed by the tracker's configuration (a handful
# of rows that do not grow with the data); they are safe to broadcast.
FIXED_LOOKUPS = ("trackers", "issue_statuses", "enumerations", "custom_fields")



def id_column(table: str) -> str:
    """The column by which a table is cut for a parallel read."""
    return "journal_id" if table == "journal_details" else "id"


def read_source(spark: SparkSession, location: str, table: str, fmt: str = "parquet",
                jdbc_options: dict | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Read one source table with its declared schema.

    ``fmt='parquet'`` reads ``{location}/{table}.parquet``; ``fmt='jdbc'`` reads
    the table from the database URL ``location``, in parallel for each of
    ``predicates`` (see ``range_predicates``) or between the bounds in ``jdbc_options``.
    """
    schema = SOURCE_SCHEMAS[table]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{table}.parquet")
    if fmt == "jdbc":
        options = dict(jdbc_options or {})
        if predicates:
            df = spark.read.jdbc(location, table, predicates=predicates, properties={k: str(v) for k, v in options.items()})
        else:
            if "lowerBound" in options and "upperBound" in options:
                options["partitionColumn"] = id_column(table)
            df = spark.read.format("jdbc").options(url=location, dbtable=table, **options).load()
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in spark.createDataFrame([], schema).schema.fields])
    raise ValueError(f"unknown source format {fmt!r}")


class TrackerSource:
    """The tracker's tables at one location, with clean views derived once.

    The extract delivers some journals and details twice; the ``journals`` and
    ``details`` properties keep one copy of each (journal copies share their
    id, so journals are de-duplicated on the id alone).
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet",
                 jdbc_options: dict | None = None, tables: dict[str, DataFrame] | None = None,
                 deduplicated: bool = False):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.jdbc_options = jdbc_options
        self._tables = dict(tables or {})
        # A lake already cleaned by the de-duplication job holds one copy of
        # each row; reading it skips the shuffle that removes repeats.
        self.deduplicated = deduplicated

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> "TrackerSource":
        """A source over DataFrames already in hand (tests, streams, staged copies)."""
        return cls(spark, location="<frames>", tables=tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_source(self.spark, self.location, name, self.fmt, self.jdbc_options)
        return self._tables[name]

    # Raw tables -------------------------------------------------------------
    @property
    def issues(self) -> DataFrame:
        return self.table("issues")

    @property
    def projects(self) -> DataFrame:
        return self.table("projects")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def trackers(self) -> DataFrame:
        return self.table("trackers")

    @property
    def issue_statuses(self) -> DataFrame:
        return self.table("issue_statuses")

    @property
    def enumerations(self) -> DataFrame:
        return self.table("enumerations")

    @property
    def custom_fields(self) -> DataFrame:
        return self.table("custom_fields")

    @property
    def raw_journals(self) -> DataFrame:
        return self.table("journals")

    @property
    def raw_details(self) -> DataFrame:
        return self.table("journal_details")

    # Clean views ------------------------------------------------------------
    @cached_property
    def journals(self) -> DataFrame:
        """Journals with repeated deliveries reduced to one copy.

        Copies share their id, so the de-duplication keys on the id alone:
        columns a query does not use (the long ``notes``) are pruned from the
        scan.
        """
        if self.deduplicated:
            return self.raw_journals
        return self.raw_journals.dropDuplicates(["id"])

    def issue_journals_where(self, condition: Column | None = None) -> DataFrame:
        """De-duplicated issue journals satisfying ``condition`` (on raw columns).

        Copies are identical, so the type and ``condition`` filter the raw rows
        before the de-duplication; both reach the Parquet scan as pushed
        filters and only matching rows are shuffled.
        """
        cond = F.col("journalized_type") == "Issue"
        if condition is not None:
            cond = cond & condition
        rows = self.raw_journals.filter(cond)
        if not self.deduplicated:
            rows = rows.dropDuplicates(["id"])
        return (rows.withColumnRenamed("journalized_id", "issue_id")
                .drop("journalized_type"))

    @cached_property
    def details(self) -> DataFrame:
        """Details with identical repeated rows reduced to one copy."""
        if self.deduplicated:
            return self.raw_details
        # Dealt out by journal, repeats meet as well, and the join with the journals needs no second shuffle.
        return self.raw_details.repartition("journal_id").dropDuplicates()

    @cached_property
    def issue_journals(self) -> DataFrame:
        """De-duplicated journals about issues, named for the issue they change."""
        return self.issue_journals_where()

    @cached_property
    def issue_details(self) -> DataFrame:
        """The field changes of issues (see ``operators.rewind.issue_details``), joined here or stored before."""
        if "issue_details" in self._tables:
            return self._tables["issue_details"]
        return issue_details(self.issue_journals, self.details)

    def replaced(self, **tables: DataFrame) -> "TrackerSource":
        """The same source with some tables, or ``issue_details``, taken from frames."""
        return TrackerSource(self.spark, self.location, self.fmt, self.jdbc_options, {**self._tables, **tables}, self.deduplicated)
