"""Dates and timestamps written in one of several formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spillway.functions.numbers import as_column

# Date layouts accepted for order dates, tried in this order.
ORDER_DATE_FORMATS = ["yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy"]


def parse_date(c: Column | str, formats: Sequence[str] = ORDER_DATE_FORMATS) -> Column:
    """First format that parses the whole text wins; no format gives NULL.  No trimming."""
    col = as_column(c)
    return F.coalesce(*[F.try_to_date(col, f) for f in formats])


def parse_timestamp(c: Column | str, formats: Sequence[str]) -> Column:
    """Like :func:`parse_date` for timestamps (session time zone)."""
    col = as_column(c)
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(f)) for f in formats])


def parse_micros_ntz(c: Column | str) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss.SSSSSS' -> timestamp without zone, all six digits kept."""
    col = as_column(c)
    exact = col.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$")
    return F.when(exact, col.try_cast("timestamp_ntz"))


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(as_column(seconds) / F.lit(86400)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1_000_000.0)
