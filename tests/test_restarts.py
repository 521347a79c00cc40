"""Streaming jobs that stop half-way and start again."""

import pytest

from conftest import  spark_rows
from spillway.plans import ticker
from spillway.session import read_table


def test_landed_orders_keep_every_value(spark, odd_dir):
    orders = read_table(spark, odd_dir, "legacy_orders")
    landed = ticker.orders_relay_job(spark, odd_dir)
    assert landed.dtypes == orders.dtypes + [("partition", "int"), ("offset", "bigint")]
    assert spark_rows(landed.select(orders.columns)) == spark_rows(orders)
    # Made-up text with everything that JSON has to escape.
    text = spark.createDataFrame([(1, ' "q" \\ \n\t\x01 é 語 ', None), (2, "", "null")], "a int, b string, c string")
    value = ticker.publish_rows(text, "x").selectExpr("value")
    from pyspark.sql import functions as F
    from spillway.operators.reconcile import JSON_OPTIONS
    assert spark_rows(value.select(F.from_json("value", text.schema, JSON_OPTIONS).alias("r")).select("r.*")) == spark_rows(text)
