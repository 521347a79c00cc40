"""Tick-topic jobs against independent SQL; streaming restart and replay; publish round trip."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, spark_rows
from spillway.plans import ticker, ticker_sql
from spillway.session import read_table


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.fixture(scope="module")
def messages(spark, mid_dir):
    return read_table(spark, mid_dir, "quote_messages")


@pytest.fixture(scope="module")
def decoded(messages):
    return ticker.ticks(messages)


def test_archive_and_rejects_match_sql(messages, con):
    distinct = ticker.distinct_messages(messages)
    assert_same(ticker.archive_rows(distinct), con, ticker_sql.ARCHIVE_SQL)
    assert_same(ticker.reject_rows(distinct), con, ticker_sql.MESSAGE_REJECTS_SQL)


def test_decode_matches_sql(decoded, con):
    assert_same(decoded, con, ticker_sql.DECODE_SQL)


def test_payloads_are_decoded_before_messages_are_shuffled(messages):
    plan = ticker.ticks(messages).select("symbol")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.index("Exchange ") < plan.index("from_json")


def test_exchange_gaps_carry_prices_over_days(spark, messages):
    trades = [("A", "X", 1, 10.0), ("A", "Y", 1, 12.0), ("A", "Y", 3, 9.0), ("A", "X", 4, 10.0), ("A", None, 4, 99.0), ("A", "Z", 4, None),
              ("A", "Z", 5, 20.0), ("B", "X", 1, 5.0), (None, "X", 1, 1.0), (None, "Y", 2, 2.0)]
    rows = [(symbol, exchange, datetime(2025, 1, day, 12, 0, n), price, "t", 0, n) for n, (symbol, exchange, day, price) in enumerate(trades)]
    decoded = spark.createDataFrame(rows, "symbol string, exchange string, trade_time timestamp_ntz, price double, topic string, partition int, offset bigint")
    assert spark_rows(ticker.exchange_gaps(decoded)) == [
        ("A", "X", "Y", 1, 1.0, 1.0), ("A", "Y", "X", 2, 1.5, 2.0), ("A", "Z", "X", 1, 10.0, 10.0), ("A", "Z", "Y", 1, 11.0, 11.0)]
    # trades are needed for the daily closes and for the comparison, not once more for each list of days or exchanges
    plan = ticker.exchange_gaps(ticker.ticks(messages))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2


def test_offset_audit_matches_sql(messages, con):
    assert_same(ticker.offset_audit(messages), con, ticker_sql.OFFSET_AUDIT_SQL)


@pytest.mark.parametrize("fn,sql", [
    (ticker.late_arrivals, ticker_sql.LATE_ARRIVALS_SQL),
    (ticker.symbol_stats, ticker_sql.LIVE_STATS_SQL),
    (ticker.minute_bars, ticker_sql.MINUTE_BARS_SQL),
    (ticker.archive_daily_counts, ticker_sql.ARCHIVE_DAILY_COUNTS_SQL),
])
def test_trade_reports_match_sql(decoded, con, fn, sql):
    assert_same(fn(decoded), con, sql)


def test_price_quantiles_within_rank_tolerance(decoded):
    got = {r.symbol: r for r in ticker.price_quantiles(decoded).collect()}
    groups = (decoded.filter("symbol is not null and price is not null").groupBy("symbol")
              .agg(F.sort_array(F.collect_list("price")).alias("v")).collect())
    for row in groups:
        v, n, g = row.v, len(row.v), got[row.symbol]
        assert g.trades == n
        for p, q in ((0.5, g.price_p50), (0.95, g.price_p95)):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_sample_is_exact_size_distinct_and_repeatable(messages):
    a = spark_rows(ticker.sample_messages(messages, 10, seed=7))
    b = spark_rows(ticker.sample_messages(messages, 10, seed=7))
    assert a == b and len(a) == 10 and len({r[:3] for r in a}) == 10
    tiny = messages.limit(3)
    assert len(spark_rows(ticker.sample_messages(tiny, 10, seed=7))) == ticker.distinct_messages(tiny).count()


def _split_topic(spark, messages, folder, parts):
    """Write the topic as ``parts`` Parquet files, each a slice of partitions' offsets, duplicates kept."""
    for i in range(parts):
        (messages.filter(F.col("offset") % parts == i).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/slice={i}"))


def test_publish_round_trip(spark, mid_dir):
    orders = read_table(spark, mid_dir, "legacy_orders")
    msgs = ticker.publish_rows(orders, "orders-feed", id_column="order_line_id")
    assert msgs.count() == orders.count()
    row = msgs.first()
    assert row.topic == "orders-feed" and row.key is None
    back = msgs.select(F.from_json("value", orders.schema).alias("r")).select("r.*")
    assert spark_rows(back) == spark_rows(orders)
    # a hand-made row with nulls, quotes and a timestamp keeps every value
    odd = spark.createDataFrame([(1, 'say "hi"', None, Decimal("1.50"), datetime(2025, 1, 2, 3, 4, 5, 6))],
                                "id bigint, t string, n string, d decimal(4,2), ts timestamp_ntz")
    v = json.loads(ticker.publish_rows(odd, "x").first().value)
    assert v == {"id": 1, "t": 'say "hi"', "n": None, "d": 1.5, "ts": "2025-01-02 03:04:05.000006"}


def test_publish_matches_sql(spark, mid_dir, con):
    msgs = ticker.publish_rows(read_table(spark, mid_dir, "legacy_orders"), "orders-feed", id_column="order_line_id")
    assert_same(msgs, con, ticker_sql.PUBLISH_ORDERS_SQL)


def test_published_messages_can_all_be_consumed(spark, tmp_path):
    for start in (0, 100):
        rows = spark.range(start, start + 100, numPartitions=3)
        ticker.write_to_topic(ticker.publish_rows(rows, "numbers"), f"{tmp_path}/topic")
    topic = spark.read.parquet(f"{tmp_path}/topic")
    assert ticker.distinct_messages(topic).count() == 200
    assert {(r.first_offset, r.gaps) for r in ticker.offset_audit(topic).collect()} == {(0, 0)}
    turns = topic.groupBy("partition").agg(*(F.expr(f"{f}(offset) filter (where get_json_object(cast(value AS string), '$.id') {side} 100)").alias(f)
                                             for f, side in (("max", "<"), ("min", ">=")))).collect()
    assert len(turns) == 6 and all(r["max"] + 1 == r["min"] for r in turns)
