"""Compare a table with its migrated copy: counts, checksums, differing rows.

Rows are compared as multisets over all columns, nulls equal to nulls.  The
checksum is order-independent: each row is rendered as JSON (nulls written
out, so a null is told apart from a value and from a null in another column),
hashed to 64 bits and summed as ``decimal(38,0)``, which cannot overflow for
fewer than 10^19 rows.  Duplicated rows add their hash again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.operators.project import quoted

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def row_json(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The whole row as JSON text, null fields written out."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(quoted(c)) for c in cols]), JSON_OPTIONS)


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """SHA-256 of the row's JSON: equal rows give equal digests."""
    return F.sha2(row_json(df, columns), 256)


def table_summary(df: DataFrame, side: str, key: str) -> DataFrame:
    """Row count, distinct keys and order-independent checksum of one side."""
    h = F.xxhash64(row_json(df)).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("distinct_keys"),
        F.coalesce(F.sum(h), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("checksum"),
    ).select(F.lit(side).alias("side"), "*")


def row_count_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Each distinct row with its copies in ``source`` (s) and ``target`` (t), where s != t.

    One union and one aggregation over all columns; both sides are
    pre-aggregated map-side, so repeated rows shuffle once per task.
    """
    cols = source.columns
    both = (source.select(*[quoted(c) for c in cols], F.lit(1).alias("_s"), F.lit(0).alias("_t"))
            .unionByName(target.select(*[quoted(c) for c in cols], F.lit(0).alias("_s"), F.lit(1).alias("_t"))))
    return (both.groupBy(*[quoted(c) for c in cols])
            .agg(F.sum("_s").alias("s"), F.sum("_t").alias("t"))
            .filter(F.col("s") != F.col("t")))

