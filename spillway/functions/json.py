"""JSON column expressions: parse once, read fields, tolerate bad input.

Everything here is a native Catalyst expression, so it runs inside the JVM and
takes part in column pruning (``from_json`` schemas are pruned to the fields
that are used downstream).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spillway.functions.numbers import as_column


def first_element_fields(c: Column | str, fields: Sequence[str], default: str = "") -> dict[str, Column]:
    """Fields of the first element of a list of objects held as text.

    The text may be JSON or a Python literal (single-quoted strings, or double
    quotes around a string with an apostrophe); both parse natively.  Null,
    unparseable or empty input, input that is not a list, or an element that
    lacks a field gives ``default`` for that field.
    """
    col = as_column(c)
    schema = "array<struct<" + ",".join(f"`{f}`:string" for f in fields) + ">>"
    is_list = col.rlike(r"^\s*\[")
    parsed = F.when(is_list, F.from_json(_python_as_json(col), schema,
                                          {"allowBackslashEscapingAnyCharacter": "true"}))
    first = F.try_element_at(parsed, F.lit(1))
    return {f: F.coalesce(first.getField(f), F.lit(default)) for f in fields}


def _python_as_json(text: Column) -> Column:
    """Python's ``None`` outside of strings as ``null``, and ``\\x41`` escapes as ``\\u0041``."""
    string = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
    nulls = F.when(text.contains("None"), F.regexp_replace(
        text, F.lit(rf"""(?s)\G((?:{string}|[^'"N]|N(?!one\b))*+)None\b"""), F.lit("$1null"))).otherwise(text)
    return F.when(text.contains("\\x"), F.regexp_replace(
        nulls, F.lit(r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"), F.lit(r"$1\\u00$2"))).otherwise(nulls)


def json_number(c: Column | str, path: str, default: float = 0.0) -> Column:
    """Number at ``path`` of JSON text; ``default`` when the text itself is null.

    Non-null text without the path (or with a non-numeric value) gives NULL,
    so "no rain reported" (null) and "rain reported without a volume" differ.
    """
    col = as_column(c)
    return F.when(col.isNull(), F.lit(default)).otherwise(
        F.get_json_object(col, path).try_cast("double")
    )


#: Valid JSON only: no single quotes and no bare NaN or Infinity.
STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse objects that name a key twice as variants; the last value counts.  Such objects are valid JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one valid JSON value, with nothing after it.

    JSON parsers stop after the first value, so the text is parsed as the only
    element of an array and as a field that another one follows.  Keys may repeat.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_OPTIONS)) == 1
    closed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')), "struct<end:int>", STRICT_OPTIONS).getField("end") == 1
    return F.coalesce(alone & closed, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one valid JSON object (not an array or scalar)."""
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False)) & is_json_value(text)


def variant_is_object(v: Column) -> Column:
    """True when the variant value is a JSON object; cheap, as no field is extracted."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def variant_kind(v: Column) -> Column:
    """Top-level kind of a variant value: OBJECT, ARRAY, STRING, BIGINT, VOID ...

    This renders the schema of the whole value; use it on scalars, and
    :func:`variant_is_object` to test large values for being objects.
    """
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def json_records(text: Column, schema: str) -> Column:
    """``from_json`` with a corrupt-record field, keeping partial results."""
    return F.from_json(text, schema, {"columnNameOfCorruptRecord": "_corrupt_record"})


def response_array(status: Column, body: Column, field: str, element_schema: str) -> Column:
    """The ``field`` array of a JSON reply when ``status`` is 200; ``[]`` for any other status,
    a missing or non-array field, or a body that does not parse."""
    parsed = F.from_json(body, f"struct<`{field}`:array<{element_schema}>>").getField(field)
    empty = F.array().cast(f"array<{element_schema}>")
    return F.coalesce(F.when(status == 200, parsed), empty)
