"""Reading real stage files, and the small operators not covered by the domain jobs."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest

from spillway.functions.temporal import parse_timestamp
from spillway.operators.validate import require_fields


def test_require_fields_splits_present_and_missing(spark):
    df = spark.createDataFrame([("a@x",), ("",), (None,), (" ",)], "email string")
    ok, missing = require_fields(df, ["email"])
    assert sorted(r.email for r in ok.collect()) == [" ", "a@x"] and missing.count() == 2


def test_parse_timestamp_tries_formats_in_order(spark):
    df = spark.createDataFrame([("2025-04-01 10:00:00",), ("01/04/2025 10:00",), ("soon",)], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t", ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm"])).collect()]
    assert got[0] == got[1] == datetime(2025, 4, 1, 10, 0) and got[2] is None


def test_cluster_settings_size_shuffles_to_the_input():
    from spillway.session import cluster_settings

    big = cluster_settings(100 * 1024 ** 4, executor_cores=8, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    small = cluster_settings(10 * 1024 ** 2, executor_cores=4, executors=2)
    assert int(small["spark.sql.shuffle.partitions"]) == 16  # never fewer than two waves of tasks
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "RocksDB" in big["spark.sql.streaming.stateStore.providerClass"]
