"""A content-addressed archive of web records.

A crawl meets the same payload again and again.  The archive stores the bytes
of each payload once, under their SHA-256 digest, and keeps the exact headers
of every record in a table of their own.  A join of the two gives the original
records back, and checks the bytes against their digest on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.skew import hot_keys, lookup

#: Shorter payloads are always stored as responses; a reference to another record wouldn't save anything.
SHORTEST_REVISIT = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "id string, digest string, length long, header string"
_PAYLOADS = "digest string, payload binary"


def _record_name(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), record_id.cast("string"), F.lit(">"))


def _header(date: str) -> Column:
    """The text before a record's payload: its own header fields, then those of the HTTP response."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "length", F.lit("\r\n\r\n"))
    revisit = F.col("first").isNotNull()
    # A line break in an address would end its field.
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_name(F.coalesce(F.col("id").cast("string"), F.lit(""))),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(revisit, _record_name(F.col("first"))),
        "WARC-Profile": F.when(revisit, _REVISIT_PROFILE),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("length"))).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # null, and left out, without a value
    return F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http)


def write_archive(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` to a new archive at ``path``.

    Of the records with equal payloads of at least ``SHORTEST_REVISIT`` bytes,
    the one with the smallest id is a ``response`` and the others are
    ``revisit`` records that refer to it.  Shorter payloads are responses.
    ``date`` is the crawl's time, which every record states.

    A null payload counts as empty, and a null address is written as an empty
    one.  Repeated rows are records of their own: all rows of the smallest id
    are responses.  Rows with a null id are responses unless a row with an id
    has the same payload.  An empty table gives an empty archive; other columns
    are ignored.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    whole = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                         F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("length"),
                         payload.alias("payload"))
    spark = pages.sparkSession
    whole.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    narrow = whole.drop("payload")
    (narrow.filter(F.col("length") >= SHORTEST_REVISIT).groupBy("digest")
     .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("records")).filter("records > 1")
     .write.parquet(f"{path}/repeated"))
    records = lookup(narrow, spark.read.parquet(f"{path}/repeated"), "digest", "records")
    first = F.when(F.col("id").isNull() | (F.col("id") != F.col("first")), F.col("first"))
    (records.withColumn("first", first)
     .select(F.col("id").cast("string").alias("id"), "digest", "length", _header(date).alias("header"))
     .write.parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(id, digest, header, payload) of every record in the archive at ``path``.

    ``payload`` is the full payload, also for a revisit.  Bytes that don't have
    the digest they are stored under, and payloads that are missing, end the
    read with an error.  Records that share a payload are dealt over several
    tasks where they are many.
    """
    records = spark.read.schema(_RECORDS).parquet(f"{path}/records")
    payloads = spark.read.schema(_PAYLOADS).parquet(f"{path}/payloads")
    hot = F.broadcast(hot_keys(records.groupBy("digest").agg(F.count(F.lit(1)).alias("n")), "n").select("digest", "copies"))
    copies = F.coalesce("copies", F.lit(1))
    dealt = records.join(hot, "digest", "left").withColumn("part", F.pmod(F.xxhash64("id", "header"), copies).cast("int"))
    stored = payloads.join(hot, "digest", "left").withColumn("part", F.explode(F.sequence(F.lit(0), copies - 1)))
    sound = F.coalesce(F.sha2("payload", 256) == F.col("digest"), F.lit(False))
    wrong = F.raise_error(F.concat(F.lit("no payload with the digest "), "digest")).cast("binary")
    return (dealt.drop("copies").join(stored.drop("copies"), ["digest", "part"], "left")
            .select("id", "digest", "header", F.when(sound, F.col("payload")).otherwise(wrong).alias("payload")))


def header_field(name: str) -> Column:
    """The value of a field in a record's ``header``, or null."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def named_page(name: str) -> Column:
    """The page id in a field that names a record."""
    return F.regexp_extract(header_field(name), "<urn:page:(.*)>", 1)


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write the ``records`` of an archive as plain WARC files, which other tools read.  Payloads must be UTF-8 text."""
    body = F.when(header_field("WARC-Type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    # Two line breaks end every record.
    records.select(F.concat("header", body)).write.option("lineSep", "\r\n\r\n").text(folder)
