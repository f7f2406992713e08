"""Column expressions used by many operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation. Time expressions assume the session time zone is UTC
(``fareflow.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp (floor for sub-second parts)."""
    return F.unix_seconds(_col(ts))


def hour_utc(ts: str | Column) -> Column:
    """Hour of day 0-23."""
    return F.hour(_col(ts)).cast("int")


def weekday_utc(ts: str | Column) -> Column:
    """Day of week, 1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(_col(ts)).cast("int")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null.

    ANSI mode raises on division by zero; a ratio with no denominator is
    unknown, not an error.
    """
    return F.try_divide(_col(numerator), _col(denominator))


def negative_to_null(c: str | Column) -> Column:
    """Keep a value unless it is negative."""
    c = _col(c)
    return F.when(c < 0, F.lit(None)).otherwise(c)


def clip_upper(c: str | Column, cap: float) -> Column:
    """Replace values above ``cap`` by ``cap``; null stays null."""
    c = _col(c)
    return F.when(c > cap, F.lit(float(cap))).otherwise(c)


def as_int_flag(condition: Column) -> Column:
    """1 / 0 for true / false; null stays null."""
    return condition.cast("int")


def positive_flag(c: str | Column) -> Column:
    """1 when the amount is above zero, 0 when not, null when unknown."""
    return as_int_flag(_col(c) > 0)


def bucket_of(ts: str | Column, seconds: int) -> Column:
    """Number of the ``seconds``-wide bucket since the epoch holding ``ts``."""
    return F.floor(epoch_seconds(ts) / F.lit(seconds)).cast("bigint")


def zone_id(c: str | Column) -> Column:
    """A zone id held as text, read as an integer (null when not a number)."""
    return F.trim(_col(c)).try_cast("bigint")
