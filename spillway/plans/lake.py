"""Lake analytics over archived tick files: crawl into a catalog table, query files in place.

The archive lands as JSON files partitioned by broker day.  A crawl
discovers their schema and partitions and registers them as a catalog
table; ad hoc SQL can also run over the files directly, with no load step.
Partition columns let queries on a day range read only those folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.field_types import json_field_types
from spillway.plans.ticker import archive_rows, distinct_messages
from spillway.session import read_table, run_dir
from spillway.sources.catalog import crawl_table, query_files


def land_archive(messages: DataFrame, path: str, files_per_day: int | None = None) -> str:
    """Write the archive of distinct valid messages as JSON files partitioned by broker ``day``.

    ``files_per_day`` spreads each day over that many files by a hash of the
    message key (one shuffle), so the file count stays days x files_per_day
    instead of tasks x days; size it to about 256 MB of messages per file.
    """
    rows = archive_rows(distinct_messages(messages)).withColumn("day", F.to_date("timestamp"))
    if files_per_day:
        bucket = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(files_per_day))
        rows = rows.repartition("day", bucket)
    (rows.write.mode("errorifexists").partitionBy("day")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(path))
    return path


# Messages, traded volume and price range per exchange and day: the ad hoc question of the registered job.
EXCHANGE_ACTIVITY_SQL = """
SELECT day, get_json_object(payload, '$.exchange') AS exchange, COUNT(*) AS messages,
       SUM(CAST(get_json_object(payload, '$.volume') AS BIGINT)) AS volume,
       MIN(CAST(get_json_object(payload, '$.price') AS DOUBLE)) AS low_price,
       MAX(CAST(get_json_object(payload, '$.price') AS DOUBLE)) AS high_price
FROM ticks
GROUP BY day, get_json_object(payload, '$.exchange')
"""


def crawl_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the tick archive, crawl it and register it as a partitioned table; returns the table."""
    path = land_archive(read_table(spark, data_dir, "quote_messages"), f"{run_dir(spark, 'lake')}/ticks", files_per_day=1)
    return crawl_table(spark, path, "json", f"tick_archive_{uuid.uuid4().hex[:8]}")


def adhoc_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer an ad hoc question with SQL over the landed archive files in place."""
    path = land_archive(read_table(spark, data_dir, "quote_messages"), f"{run_dir(spark, 'lake-adhoc')}/ticks",
                        files_per_day=1)
    return query_files(spark, EXCHANGE_ACTIVITY_SQL, {"ticks": ("json", path)})


def json_field_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the raw ticks, forecasts and profile forms with the types it takes."""
    raw = [("ticks", "quote_messages", "value"), ("forecasts", "forecast_responses", "body"), ("profiles", "profile_requests", "event")]
    ticks, forecasts, forms = (
        read_table(spark, data_dir, table).select(F.lit(source).alias("source"), F.col(column).cast("binary").alias("document"))
        for source, table, column in raw)
    return json_field_types(ticks.union(forecasts).union(forms))
