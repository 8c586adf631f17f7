"""Find secrets in every version of every file, scanning each distinct content once.

The ledger is a table of (rule_version, blob, spans), where ``blob`` is the
SHA-256 of a content.  A run scans only the blobs the ledger lacks for the
current rules, adds them, and joins the findings back to all paths.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.spans import SPANS, as_spans, clear_of
from auditlake.operators.iterate import cut_lineage

#: Raise this whenever a rule below changes: the ledger then scans every blob anew.
RULE_VERSION = 2
#: Base kinds, in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Further kinds: a text that must occur for the pattern to match, and the pattern.
_MORE = {
    "private_key": ("-----BEGIN", re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*")),
    "web_token": ("eyJ", re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+")),
    "bot_token": ("xox", re.compile(r"xox[abprs]-[A-Za-z0-9-]{20,}")),
}


def find_secrets(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, base) of the secrets in ``text``, by start, then kind.

    Base kinds are an assignment to a telling name with a value of 12 or more
    characters, an access key id of 18 or more, and a hexadecimal run of 16 or
    more.  Other kinds are added only where no base span lies.
    """
    if not text:
        return []
    found = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        found += [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in _ACCESS.finditer(text)]
    found += [(2, *m.span()) for m in _HEX.finditer(text)]
    spans = [(start, kind, KINDS[kind], end, True) for kind, start, end in found]
    clear = clear_of((start, end) for _, start, end in found)
    for i, (name, (sign, pattern)) in enumerate(_MORE.items(), len(KINDS)):
        if sign in text:
            spans += [(m.start(), i, name, m.end(), False) for m in pattern.finditer(text) if clear(*m.span())]
    return [(name, start, end, base) for start, _, name, end, base in sorted(spans)]


def _scan(text: Column) -> Column:
    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([as_spans(find_secrets(t)) for t in texts], dtype=object)

    return of(text)


def read_ledger(spark: SparkSession, ledger: str, rule_version: int = RULE_VERSION) -> DataFrame:
    """(blob, spans) scanned so far under ``rule_version``; empty when the ledger doesn't exist."""
    schema = f"blob binary, spans {SPANS}, rule_version int"
    try:
        table = spark.read.schema(schema).parquet(ledger)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        table = spark.createDataFrame([], schema)
    return table.filter(F.col("rule_version") == rule_version).select("blob", "spans")


def scan_versions(versions: DataFrame, ledger: str, *, path_col: str = "path", version_col: str = "version",
                  text_col: str = "text") -> DataFrame:
    """(path_col, version_col, blob, spans) for every row of ``versions``; extends the ledger.

    ``ledger`` is a folder in shared storage, new or from earlier runs.  Of the
    rows that hold a new blob one is chosen to be scanned, so copies of a text
    cost one scan however many there are.  A run that fails adds nothing; runs
    that extend one ledger must follow each other.

    A null text counts as empty; null paths and versions are kept; repeated
    rows are returned once each; an empty table gives no rows; other columns
    are ignored.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.unhex(F.sha2(text.cast("binary"), 256))
    row = F.xxhash64(path_col, version_col, text_col)
    located = cut_lineage(versions.select(path_col, version_col, blob.alias("blob"), row.alias("row")))
    unseen = (located.groupBy("blob").agg(F.min("row").alias("row"))
              .join(read_ledger(spark, ledger), "blob", "left_anti").select("row"))
    chosen = versions.select(text.alias("text"), row.alias("row")).join(unseen.hint("shuffle_hash"), "row", "left_semi")
    text = F.col("text")
    (chosen.select(F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob"), _scan(text).alias("spans"),
                   F.lit(RULE_VERSION).alias("rule_version"))
     .dropDuplicates(["blob"])  # a row may be repeated
     .write.mode("append").partitionBy("rule_version").parquet(ledger))
    return located.join(read_ledger(spark, ledger), "blob").select(path_col, version_col, F.lower(F.hex("blob")).alias("blob"), "spans")
