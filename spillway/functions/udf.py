"""User functions that never fail a job.

``safe_udf`` turns a plain Python function into a vectorised (Arrow-batched)
pandas UDF.  An exception raised for one value gives ``default`` for that
value instead of failing the task.  Built-in expressions are always faster;
this is for user logic that has no native equivalent, and for cross-checking
native parsing.
"""

from __future__ import annotations

import ast
from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def safe_udf(fn: Callable[..., Any], return_type: T.DataType | str, default: Any = None, **bound: Any):
    """Wrap ``fn(value, **bound)`` as a pandas UDF whose exceptions give ``default``.

    For a struct ``return_type`` the function returns a dict keyed by field
    name and ``default`` is such a dict.
    """
    if isinstance(return_type, str):
        from pyspark.sql.types import _parse_datatype_string

        return_type = _parse_datatype_string(return_type)
    is_struct = isinstance(return_type, T.StructType)

    def call(value: Any) -> Any:
        try:
            return fn(value, **bound)
        except Exception:
            return default

    if is_struct:
        names = [f.name for f in return_type.fields]

        def run(values: pd.Series) -> pd.DataFrame:
            rows = [call(v) or {} for v in values]
            return pd.DataFrame([[r.get(n) for n in names] for r in rows], columns=names)
    else:

        def run(values: pd.Series) -> pd.Series:
            return pd.Series([call(v) for v in values], dtype=object)

    return F.pandas_udf(run, return_type)


def first_weather_fields(text: str | None, fields=("main", "description", "icon"), default: str = "") -> dict:
    """Fields of the first element of a weather list written as a Python literal.

    Reads the literal with ``ast.literal_eval`` (never ``eval``).  Null,
    unparseable or empty input, or a missing field gives ``default``.
    """
    out = {f: default for f in fields}
    if text is None:
        return out
    if not str(text).lstrip().startswith("["):
        return out
    items = ast.literal_eval(text)
    if not items:
        return out
    first = items[0]
    if not isinstance(first, dict):
        return out
    for f in fields:
        value = first.get(f)
        out[f] = default if value is None else str(value)
    return out


def weather_fields_udf(c: Column | str) -> Column:
    """Column of struct<main, description, icon> computed by :func:`first_weather_fields`."""
    udf = safe_udf(
        first_weather_fields,
        "struct<main:string,description:string,icon:string>",
        default={"main": "", "description": "", "icon": ""},
    )
    return udf(F.col(c) if isinstance(c, str) else c)
