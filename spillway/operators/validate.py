"""Validate text fields against a typed table declaration; keep the reason of the first failure.

Bad rows are never dropped silently: every row gets either typed values or
a reason, so that loaded plus rejected always equals the input.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.functions.numbers import exact_value, numeric_text, to_double
from spillway.sinks.tables import TableSpec

COLUMN_COUNT = "column_count"
NULL_KEY = "null_key"
NOT_A_NUMBER = "not_a_number"
TOO_LONG = "too_long"
DECIMAL_OVERFLOW = "decimal_overflow"


def require_fields(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (present, missing): a field is missing when null or ''."""
    ok = None
    for c in cols:
        cond = F.col(c).isNotNull() & (F.col(c) != "")
        ok = cond if ok is None else ok & cond
    return df.filter(ok), df.filter(~ok)


def _decimal_bounds(spark_type: str) -> tuple[int, int] | None:
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", spark_type.lower())
    return (int(m.group(1)), int(m.group(2))) if m else None


def _field_check(f: Column, spark_type: str, max_length: int | None) -> tuple[Column, Column]:
    """(typed value, failure reason or NULL) of one present-or-null text field."""
    t = spark_type.lower()
    present = f.isNotNull()
    if t in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        v = f.try_cast(t)
        return v, F.when(present & v.isNull(), F.lit(NOT_A_NUMBER))
    if t in ("double", "float"):
        v = numeric_text(f).try_cast(t)
        return v, F.when(present & v.isNull(), F.lit(NOT_A_NUMBER))
    bounds = _decimal_bounds(t)
    if bounds:
        precision, scale = bounds
        wide = f.try_cast("decimal(38,18)")
        as_double = to_double(f)
        finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf")))
        rounded = F.round(wide, scale)
        limit = F.lit("9" * (precision - scale) + "." + "9" * scale).cast(f"decimal({precision},{scale})")
        overflow = (wide.isNull() & finite) | (F.abs(rounded) > limit)
        reason = (F.when(present & wide.isNull() & ~finite, F.lit(NOT_A_NUMBER))
                  .when(present & overflow, F.lit(DECIMAL_OVERFLOW)))
        return F.when(~overflow, rounded.cast(f"decimal({precision},{scale})")), reason
    v = f
    if max_length is not None:
        return v, F.when(present & (F.length(f) > max_length), F.lit(TOO_LONG))
    return v, F.lit(None).cast("string")


def conform_types(df: DataFrame, fields: str, spec: TableSpec, keep: list[str]) -> DataFrame:
    """Typed columns of ``spec`` from the text array ``fields``, plus ``reason``.

    ``reason`` is the first failing check in this order: the field count
    differs from the table's column count; a ``NOT NULL`` column is empty;
    then each column in table order (a number that does not parse into its
    type, text longer than its declared length, a decimal beyond its
    precision after rounding half up to its scale).  ``reason`` is NULL for a
    row that loads.
    """
    arr = F.col(fields)
    n = len(spec.columns)
    values, reasons = [], [F.when(F.size(arr) != n, F.lit(COLUMN_COUNT))]
    nulls = [F.when(F.try_element_at(arr, F.lit(i + 1)).isNull() | (F.try_element_at(arr, F.lit(i + 1)) == ""),
                    F.lit(NULL_KEY))
             for i, c in enumerate(spec.columns) if not c.nullable]
    reasons.extend(nulls)
    for i, c in enumerate(spec.columns):
        f = F.try_element_at(arr, F.lit(i + 1))
        v, r = _field_check(f, c.type, c.max_length)
        values.append(v.alias(c.name))
        reasons.append(r)
    reason = F.coalesce(*reasons)
    return df.select(*keep, F.col(fields), *values, reason.alias("reason"))


def exact_rows(df: DataFrame, fields: str, spec: TableSpec, keep: list[str]) -> DataFrame:
    """Rows whose text array ``fields`` holds exactly the values of ``spec``'s columns after ``keep``, typed.

    Every field must be null or written in the plain form of its type (see
    :func:`spillway.functions.numbers.exact_value`); rows with any other are left out.
    """
    columns = [c for c in spec.columns if c.name not in keep]
    texts = [F.try_element_at(F.col(fields), F.lit(i + 1)) for i in range(len(columns))]
    typed = df.filter(F.size(fields) == len(columns)).select(
        *keep, *[exact_value(text, c.type).alias(c.name) for text, c in zip(texts, columns)],
        F.forall(F.array(*[text.isNull() | exact_value(text, c.type).isNotNull() for text, c in zip(texts, columns) if c.type != "string"]),
                 lambda fits: fits).alias("_fits"))
    return typed.filter("_fits").drop("_fits")
