"""Dimension tables with keys of their own that stay the same from run to run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillway.sinks.files import current_version, write_version


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality of all ``columns``, where null equals null."""
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in columns))


def update_dimension(rows: DataFrame, columns: list[str], key: str, folder: str) -> DataFrame:
    """The dimension below ``folder`` with one row for each combination of ``columns`` that it or ``rows`` holds.

    Combinations keep the key of earlier runs; new ones get the next numbers.  They are written down
    first, since a number is only fixed once it is known how many come before it: counts by task are enough for that.
    """
    spark = rows.sparkSession
    found = rows.select(*columns).distinct()
    version = current_version(spark, f"{folder}/table")
    known = spark.read.parquet(version) if version else None
    if known is not None:
        found = found.join(known, _same(found, known, columns), "left_anti")
    new = spark.read.parquet(write_version(found.withColumn("_n", F.monotonically_increasing_id()), f"{folder}/new"))
    new = new.withColumn("_task", F.shiftright("_n", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task
    starts = new.groupBy("_task").agg(F.count("*").alias("n")).select("_task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    last = (known.agg(F.max(key)).first()[0] if known is not None else None) or 0
    place = F.col("_n").bitwiseAND((1 << 33) - 1)
    numbered = new.join(F.broadcast(starts), "_task").select((F.lit(last + 1) + F.col("_start") + place).alias(key), *columns)
    return spark.read.parquet(write_version(numbered if known is None else known.unionByName(numbered), f"{folder}/table"))


def with_keys(rows: DataFrame, dimension: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``rows`` with the dimension's ``key`` in place of its ``columns``."""
    return rows.join(dimension, _same(rows, dimension, columns)).select(*(rows[c] for c in rows.columns if c not in columns), key)


def without_keys(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """``rows`` with the dimension's columns in place of its ``key``."""
    return rows.join(dimension, key).drop(key)
