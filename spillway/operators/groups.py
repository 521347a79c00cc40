"""Groups of rows that belong together through any number of others."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, folder: str) -> DataFrame:
    """``id, group`` for every id in ``links(a, b)``, where ``group`` is the smallest id that links lead to.

    Each turn first moves the larger neighbours of an id to the smallest one around it, then the smaller
    ones, until every id links straight to its group; that takes few turns even for long chains.  The links of each turn
    are written below ``folder``, which all executors share, so a lost executor costs one turn at most.  A link
    of an id with itself says nothing: ids without other links are left out.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    earlier = None
    for turn in count():
        links.write.parquet(f"{folder}/turn={turn}")
        links = spark.read.parquet(f"{folder}/turn={turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20, 0)"))).first()
        if state == earlier:
            return links.select(F.col("a").alias("id"), F.col("b").alias("group"))
        earlier = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")).distinct()
