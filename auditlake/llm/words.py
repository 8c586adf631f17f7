"""Column helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def set_aside(df: DataFrame, *internal: str) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns renamed that begin like an operator's ``internal`` ones, and the renames that undo it."""
    names = {}
    for column in df.columns:
        if column.lower().startswith(internal):
            names[column] = f"kept{column}"
            while names[column] in df.columns:
                names[column] = f"kept{names[column]}"
    return df.withColumnsRenamed(names), {new: old for old, new in names.items()}


def broadcast_if_small(small: DataFrame, most_rows: int) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``most_rows`` rows, else as it is.

    Counts the rows, so pass something already materialised.
    """
    return F.broadcast(small) if small.count() <= most_rows else small
