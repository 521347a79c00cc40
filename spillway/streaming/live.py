"""Live queries: keep the result of a SQL statement current as a stream delivers rows.

The stream is registered as a temporary view and the statement runs over it
as a streaming query, with its aggregates kept in state.  After every
micro-batch the whole result stands in a folder of its own, so it can be read at any time,
whatever its columns are and whether its groups are null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spillway.session import path_exists
from spillway.sinks.files import current_version, write_batch_partition
from spillway.streaming.runner import run_to_end


def live_query(stream: DataFrame, view: str, sql: str, out_path: str, checkpoint: str) -> None:
    """Run ``sql`` over ``stream`` (visible as ``view``) until all present rows are in, and keep its result below ``out_path``.

    A query that aggregates has its result replaced by each micro-batch; one that only selects has rows added to it.
    Started again with the same ``checkpoint``, it goes on where it stopped; a repeated batch replaces what it wrote.
    """
    spark = stream.sparkSession
    stream.createOrReplaceTempView(view)
    result = spark.sql(sql)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/version={batch_id:012d}")

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, f"{out_path}/added", batch_id)

    try:
        run_to_end(result, replace, checkpoint, output_mode="complete")
    except AnalysisException as problem:
        if not (problem.getCondition() or "").startswith("STREAMING_OUTPUT_MODE"):
            raise
        run_to_end(result, add, checkpoint, output_mode="append")


def current_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The live result as of the last complete micro-batch."""
    if path_exists(spark, f"{out_path}/added"):
        return spark.read.parquet(f"{out_path}/added").drop("batch_id")
    return spark.read.parquet(current_version(spark, out_path))
