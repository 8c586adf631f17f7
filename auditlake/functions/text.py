"""Scalar helpers over text, ids and timestamps.

Audit values are stored as text that mixes ids, dates and prose, so every
conversion is a guarded ``try_cast``: bad text becomes NULL instead of failing
the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer, optionally signed, with nothing else but surrounding white space
# (space, tab, line feed, form feed, carriage return).
_WS = "[ \\t\\n\\f\\r]"
_INT_PATTERN = f"^{_WS}*[+-]?[0-9]+{_WS}*$"
# An ISO calendar date, exactly YYYY-MM-DD.
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """'' becomes NULL; everything else, white space included, is kept."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def parse_int(c: Column | str) -> Column:
    """Text holding a decimal integer (white space around allowed) as a long, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INT_PATTERN), F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "").try_cast("long"))


def parse_date(c: Column | str) -> Column:
    """Text in the form YYYY-MM-DD as a date; NULL for '' or anything else."""
    c = _col(c)
    return F.when(c.rlike(_DATE_PATTERN), c.try_cast("date"))


def display_name(login: Column | str = "login", lastname: Column | str = "lastname") -> Column:
    """The tracker's user label: the login, or the last name when the login is ''.

    A NULL login stays NULL (the condition is unknown, so the login is used).
    """
    login, lastname = _col(login), _col(lastname)
    return F.when(login == "", lastname).otherwise(login)


def has_text(c: Column | str) -> Column:
    """True when the text holds at least one non-white-space character."""
    return F.coalesce(_col(c).rlike(r"\S"), F.lit(False))


def midnight(day: Column | str) -> Column:
    """00:00 of a date as a zone-less timestamp."""
    return _col(day).cast("timestamp_ntz")


def ceil_day(ts: Column | str) -> Column:
    """First date whose 00:00 is at or after ``ts``.

    A state visible at a day's 00:00 includes every event with created_on at
    or before that instant, so an event at 09:00 is first seen the next day
    while one exactly at midnight is seen the same day.
    """
    ts = _col(ts)
    day = F.to_date(ts)
    return F.when(midnight(day) == ts, day).otherwise(F.date_add(day, 1))
