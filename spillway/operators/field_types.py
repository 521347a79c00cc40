"""Survey of the fields in raw JSON documents and of the types that each takes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD = 100_000  # distinct fields counted in a task before they are passed on

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "double"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# numbers only matter by how they are written
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse)


def field_types(document: bytes) -> Counter:
    """How many values of each ``(path, type)`` a document holds."""
    try:
        left = [("", _DECODER.decode(document.decode()))]
    except (ValueError, RecursionError):
        return Counter({("", "invalid"): 1})
    found: Counter = Counter()
    while left:
        path, value = left.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            left += [(f"{path}.{_escaped(key)}", member) for key, member in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", element) for element in value]
    return found


def _escaped(key: str) -> str:
    key = key.encode("utf-8", "replace").decode()  # half a surrogate pair becomes "?"
    return key.replace("\\", "\\\\").replace(".", "\\.").replace("[", "\\[")


def json_field_types(documents: DataFrame) -> DataFrame:
    """Fields of the JSON texts in ``documents(source string, document binary)``: ``source, path, type, documents, occurrences``.

    A document has path ``''``; a member adds ``.key``, the elements of an array add ``[]``, and dots, opening brackets and
    backslashes within keys get a backslash.  Numbers written without point or exponent are ``integer``, others ``double``.
    The last of equal keys counts.  What is not UTF-8 text of one standard JSON value has type ``invalid``, and so has a
    document nested deeper than the parser goes (thousands of levels).  Null documents are left out.
    """
    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, values = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            sources, paths, types = zip(*holding)
            return pa.RecordBatch.from_arrays(
                [pa.array(sources, pa.string()), pa.array(paths), pa.array(types), pa.array(list(holding.values()), pa.int64()),
                 pa.array([values[k] for k in holding], pa.int64())], names=["source", "path", "type", "documents", "occurrences"])

        for batch in batches:
            for source, document in zip(batch.column("source").to_pylist(), batch.column("document")):
                for (path, kind), n in field_types(document.as_py()).items():
                    holding[source, path, kind] += 1
                    values[source, path, kind] += n
                if len(holding) > HELD:
                    yield counted()
                    holding.clear()
                    values.clear()
        if holding:
            yield counted()

    return (documents.select("source", "document").filter("document is not null")
            .mapInArrow(survey, "source string, path string, type string, documents bigint, occurrences bigint")
            .groupBy("source", "path", "type").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")))
