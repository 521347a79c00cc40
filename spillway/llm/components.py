"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def join_spread(many: DataFrame, few: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``few`` rows to ``many``, dealing the rows of a very frequent key out to several tasks."""
    salted = many.withColumn("salt", F.pmod(F.xxhash64(*(c for c in many.columns if c not in on)), F.lit(SALTS)).cast("int"))
    copied = few.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copied, [*on, "salt"], how).drop("salt")


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a[i] - b[i]`` in order, and the smallest node that each one reaches."""
    nodes, places = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    least = np.arange(len(nodes))
    while True:
        left, right = least[a], least[b]
        apart = left != right
        if not apart.any():
            return nodes, nodes[least]
        np.minimum.at(least, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (least[least] != least).any():
            least = least[least]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by ones that lead straight to the smallest node that they reach."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if parts:
        nodes, least = smallest_reachable(*(np.concatenate(ends) for ends in zip(*parts)))
        some = nodes != least
        yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(least[some])], names=["u", "v"])


def _merged_by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merged([batch])


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest reachable node of every linked node: ``node, component_id``.

    ``links(a, b)`` may repeat, go either way and hold null ends or loops, which
    are left out.  Every link leads from a node to a smaller one.  Each round
    brings all links of a node into one task, which merges what it holds, and
    then lets links to a node that has a smaller one skip to that.  It ends when
    every node has one link, to a node without any.  Links are merged where they
    lie before they move, so a node with very many has few left by then.

    Each round is written below ``folder``, a place that all executors share, and
    read back, so that a lost executor never costs earlier rounds.
    """
    spark = links.sparkSession
    schema = "u long, v long"
    edges = (links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .mapInArrow(_merged_by_batch, schema))
    step = 0
    while True:
        edges.repartition("u").mapInArrow(_merged, schema).write.parquet(f"{folder}/round-{step}")
        edges = spark.read.parquet(f"{folder}/round-{step}")
        ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("next")),
                                 F.struct(F.col("v").alias("node"), F.lit(None).cast("long").alias("next"))))
        (edges.select(ends.alias("end")).groupBy("end.node")
         .agg(F.min("end.next").alias("next"), F.count("end.next").alias("n"), F.count("*").alias("all"))
         .filter("n > 1 or n = 1 and all > 1").select("node", "next").write.parquet(f"{folder}/open-{step}"))
        unsettled = spark.read.parquet(f"{folder}/open-{step}")
        if unsettled.isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(
                edges.select("v", "v").distinct())
        step += 1
        # the salt spreads the links to a node that very many lead to
        skips = unsettled.select(F.col("node").alias("v"), "next", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
        edges = (edges.withColumn("salt", F.pmod(F.xxhash64("u"), F.lit(SALTS)).cast("int")).join(skips, ["v", "salt"], "left")
                 .select("u", F.coalesce("next", "v").alias("v")))
