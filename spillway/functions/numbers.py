"""Lenient numeric conversions of text, the way loose CSV and JSON feeds need them.

All conversions use ``try_cast`` so that they behave the same with ANSI mode
on or off: text that is not a number becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Decimal notation; casts alone would also take Java forms such as ``12d`` and ``0x1p3``.
NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def numeric_text(c: Column | str) -> Column:
    """The text where it is a number in decimal notation, else NULL."""
    col = as_column(c).cast("string")
    return F.when(col.rlike(NUMBER), col)


def to_double(c: Column | str) -> Column:
    """Text -> double; NULL when the text is not a number."""
    return numeric_text(c).try_cast("double")


def to_int_trunc(c: Column | str) -> Column:
    """Text -> int, truncating toward zero ('0.35' -> 0, '10000.0' -> 10000, '-2.7' -> -2)."""
    return numeric_text(c).try_cast("double").try_cast("int")


def to_long_trunc(c: Column | str) -> Column:
    """Text -> bigint; exact for integral text, truncating for fractional text."""
    col = as_column(c)
    return F.coalesce(col.try_cast("bigint"), col.try_cast("decimal(38,6)").try_cast("bigint"))


def exact_value(c: Column | str, spark_type: str) -> Column:
    """Text -> ``spark_type`` for text written in the plain form of its type alone; NULL for any other.

    Numbers are an optional minus, digits and, unless whole, a point with more digits; they are rounded half up to a
    decimal's scale.  Dates are yyyy-MM-dd.  Nothing is trimmed.
    """
    t, col = spark_type.lower(), as_column(c)
    if t == "string":
        return col
    form = (r"^\d{4}-\d{2}-\d{2}\z" if t == "date"
            else r"^-?\d+\z" if t in ("tinyint", "smallint", "int", "bigint") else r"^-?\d+(?:\.\d+)?\z")
    return F.when(col.rlike(form), col.try_cast(t))


def to_type(c: Column | str, spark_type: str) -> Column:
    """Convert text to ``spark_type`` with the lenient rules above."""
    t = spark_type.lower()
    if t in ("int", "integer"):
        return to_int_trunc(c)
    if t in ("long", "bigint"):
        return to_long_trunc(c)
    if t == "double":
        return to_double(c)
    if t == "string":
        return as_column(c).cast("string")
    return as_column(c).try_cast(spark_type)
