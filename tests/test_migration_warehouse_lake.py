"""Migration checks, warehouse round trip, bulk import, lake crawl and REST source."""

from __future__ import annotations

import dataclasses
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import duck
from spillway.plans import lake
from spillway.session import derby_connection, read_table
from spillway.sources.rest import rest_scan


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.fixture(scope="module")
def sides(spark, mid_dir):
    return read_table(spark, mid_dir, "legacy_orders"), read_table(spark, mid_dir, "migrated_orders")


def _database(spark, orders):
    conn = derby_connection(spark, f"t_{uuid.uuid4().hex[:8]}")
    orders.write.format("jdbc").options(**conn.options()).option("dbtable", "LEGACY_ORDERS").save()
    return conn


def test_lake_crawl_and_adhoc(spark, mid_dir, tmp_path):
    messages = read_table(spark, mid_dir, "quote_messages")
    path = lake.land_archive(messages, str(tmp_path / "ticks"))
    table = lake.crawl_table(spark, path, "json", "ticks_crawled")
    assert "day" in table.columns and table.count() > 0
    one_day = table.select(F.min("day")).first()[0]
    assert table.filter(F.col("day") == one_day).count() == table.filter(F.col("day") == F.lit(one_day)).count()
    adhoc = lake.query_files(spark, lake.EXCHANGE_ACTIVITY_SQL, {"ticks": ("json", path)})
    assert adhoc.agg(F.sum("messages")).first()[0] == table.count()


def test_rest_scan_one_row_per_request(spark):
    # A made-up transport: request 2 fails on the network, request 3 gets a server error, the rest succeed.
    def transport(req):
        if req["request_id"] == 2:
            raise ConnectionError("unreachable")
        if req["request_id"] == 3:
            return 503, "busy"
        return 200, '{"q": "%s"}' % req["params"]["q"]

    reqs = spark.createDataFrame([(i, '{"q": "c%d"}' % i) for i in range(1, 6)], "request_id bigint, params string")
    got = {r.request_id: r for r in rest_scan(reqs, transport, partitions=2, retries=1, backoff=0.0).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1].status == 200 and got[1].body == '{"q": "c1"}'
    assert got[2].status is None and "ConnectionError" in got[2].error
    assert got[3].status == 503


def test_adhoc_query_matches_decoded_counts(spark, mid_dir, tmp_path):
    from spillway.plans import ticker

    messages = read_table(spark, mid_dir, "quote_messages")
    path = lake.land_archive(messages, str(tmp_path / "ticks"), files_per_day=2)
    adhoc = lake.query_files(spark, lake.EXCHANGE_ACTIVITY_SQL, {"ticks": ("json", path)})
    decoded = ticker.ticks(messages).withColumn("day", F.to_date("broker_time"))
    brute = decoded.groupBy("day", "exchange").agg(F.count(F.lit(1)).alias("messages"))
    got = {(r.day, r.exchange): r.messages for r in adhoc.collect()}
    assert got == {(r.day, r.exchange): r.messages for r in brute.collect()}


def test_rest_errors_do_not_leak_query_strings(spark):
    # A made-up transport failing with a message that repeats a request URL holding a made-up key.
    def transport(req):
        raise OSError("cannot reach https://api.example.com/forecast?q=x&appid=SECRETKEY")

    reqs = spark.createDataFrame([(1, '{"q": "x"}')], "request_id bigint, params string")
    row = rest_scan(reqs, transport, partitions=1, retries=0, backoff=0.0).first()
    assert "SECRETKEY" not in row.error and "api.example.com/forecast" in row.error
