"""Independent SQL (DuckDB dialect) stating what the tick-topic jobs return."""

from spillway.plans.orders_sql import _UTF8_TOKEN

_DISTINCT = """
  SELECT topic, partition, "offset", any_value(timestamp) AS timestamp, any_value(value) AS value
  FROM quote_messages GROUP BY 1, 2, 3
"""

_CLASSIFIED = f"""
  SELECT *, COALESCE(json_type(try(CAST(try(decode(value)) AS JSON))) = 'OBJECT', FALSE) AS ok
  FROM ({_DISTINCT})
"""

# Archived messages: every distinct message that is one UTF-8 JSON object.
ARCHIVE_SQL = f"""
SELECT topic, partition, "offset", timestamp, try(decode(value)) AS payload FROM ({_CLASSIFIED}) WHERE ok
"""

# Quarantined messages.
MESSAGE_REJECTS_SQL = f"""
SELECT topic, partition, "offset", timestamp,
  COALESCE(try(decode(value)), decode(unhex(array_to_string(
    list_transform(regexp_extract_all(hex(value), '{_UTF8_TOKEN}'),
                   lambda t: CASE WHEN length(t) = 2 AND t >= '80' THEN 'EFBFBD' ELSE t END), '')))) AS payload,
  'invalid_json' AS reason
FROM ({_CLASSIFIED}) WHERE NOT ok
"""


def _text(k: str) -> str:
    return f"CASE WHEN json_type(j, '$.{k}') = 'VARCHAR' THEN j->>'{k}' END"


# Typed trades of the archive.
DECODE_SQL = f"""
SELECT topic, partition, "offset", broker_time, {_text('symbol')} AS symbol, {_text('company')} AS company,
  CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j->>'price' AS DOUBLE) END AS price,
  CASE WHEN json_type(j, '$.volume') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'volume' AS BIGINT) END AS volume,
  {_text('side')} AS side, {_text('exchange')} AS exchange,
  CASE WHEN regexp_full_match({_text('trade_time')}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{6}}')
       THEN CAST(strptime({_text('trade_time')}, '%Y-%m-%d %H:%M:%S.%f') AS TIMESTAMP) END AS trade_time
FROM (SELECT topic, partition, "offset", timestamp AS broker_time, CAST(payload AS JSON) AS j FROM ({ARCHIVE_SQL}))
"""

# Redeliveries and offset gaps per partition.
OFFSET_AUDIT_SQL = """
SELECT topic, partition, count(*) AS messages, sum(copies - 1) AS redelivered, min("offset") AS first_offset,
  max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(*) AS gaps
FROM (SELECT topic, partition, "offset", count(*) AS copies FROM quote_messages GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

# Lateness of trades per partition.
LATE_ARRIVALS_SQL = f"""
SELECT partition, count(*) AS messages, count(*) FILTER (WHERE lag > 60) AS late_messages,
  max(lag) AS max_lag_seconds
FROM (SELECT partition, (epoch_us(broker_time) - epoch_us(trade_time)) / 1000000.0 AS lag
      FROM ({DECODE_SQL}) WHERE trade_time IS NOT NULL)
GROUP BY 1
"""

# Per-symbol trade statistics.
LIVE_STATS_SQL = f"""
SELECT symbol, count(*) AS trades, count(*) FILTER (WHERE price IS NOT NULL AND volume IS NOT NULL) AS priced_trades,
  sum(volume) AS volume,
  sum(price * volume) FILTER (WHERE price IS NOT NULL AND volume IS NOT NULL)
    / NULLIF(sum(volume) FILTER (WHERE price IS NOT NULL AND volume IS NOT NULL), 0) AS vwap,
  min(price) AS low_price, max(price) AS high_price
FROM ({DECODE_SQL}) WHERE symbol IS NOT NULL GROUP BY 1
"""

# One-minute bars per symbol.
MINUTE_BARS_SQL = f"""
SELECT symbol, date_trunc('minute', trade_time) AS minute,
  arg_min(price, (trade_time, partition, "offset")) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (trade_time, partition, "offset")) AS close, count(*) AS trades, sum(volume) AS volume
FROM ({DECODE_SQL}) WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
"""

# Daily counts per symbol over the archive.
ARCHIVE_DAILY_COUNTS_SQL = f"""
SELECT CAST(broker_time AS DATE) AS day, symbol, count(*) AS messages, sum(volume) AS volume,
  count(*) FILTER (WHERE CAST(trade_time AS DATE) < CAST(broker_time AS DATE)) AS late_messages
FROM ({DECODE_SQL}) GROUP BY 1, 2
"""

# Columns of the order table in table order, with how each is written in JSON.
_ORDER_COLUMNS = [
    ("order_line_id", "number"), ("order_id", "text"), ("order_date", "date"), ("ship_date", "date"),
    ("ship_mode", "text"), ("customer_name", "text"), ("segment", "text"), ("country", "text"), ("city", "text"),
    ("state", "text"), ("postal_code", "text"), ("region", "text"), ("category", "text"), ("sub_category", "text"),
    ("manufacturer", "text"), ("product_name", "text"), ("sales", "number"), ("quantity", "number"),
    ("discount", "number"), ("profit", "number"), ("updated_at", "timestamp"),
]
_JSON_VALUE = {
    "number": "CAST({c} AS VARCHAR)",
    "text": "CAST(to_json({c}) AS VARCHAR)",
    "date": "'\"' || strftime({c}, '%Y-%m-%d') || '\"'",
    "timestamp": "'\"' || strftime({c}, '%Y-%m-%d %H:%M:%S.%f') || '\"'",
}
_ORDER_JSON = " || ',' || ".join(
    f"'\"{c}\":' || COALESCE({_JSON_VALUE[kind].format(c=c)}, 'null')" for c, kind in _ORDER_COLUMNS)

# Each order row as one keyless JSON message of the orders feed.
PUBLISH_ORDERS_SQL = f"""
SELECT order_line_id, 'orders-feed' AS topic, CAST(NULL AS BLOB) AS key, '{{' || {_ORDER_JSON} || '}}' AS value
FROM legacy_orders
"""

# Trades, volume and turnover per exchange and side.
TURNOVER_SQL = f"""
SELECT exchange, side, COUNT(*) AS trades, SUM(volume) AS volume, SUM(price * volume) AS turnover FROM ({DECODE_SQL}) GROUP BY ALL
"""

# Daily close, return and volatility per symbol.
DAILY_VOLATILITY_SQL = f"""
WITH daily AS (
  SELECT symbol, CAST(trade_time AS DATE) AS day, arg_max(price, (trade_time, partition, "offset")) AS close
  FROM ({DECODE_SQL}) WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), returns AS (
  SELECT *, close / NULLIF(LAG(close) OVER (PARTITION BY symbol ORDER BY day), 0) - 1 AS daily_return FROM daily
)
SELECT *, stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY day ROWS 19 PRECEDING) AS volatility_20d FROM returns
"""

# Prices compared with the last one on each other exchange.
EXCHANGE_GAPS_SQL = f"""
WITH t AS (SELECT * FROM ({DECODE_SQL}) WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL),
x AS (SELECT DISTINCT symbol, exchange AS other_exchange FROM t),
m AS (
  SELECT symbol, exchange, other_exchange, price, last_value(CASE WHEN exchange = other_exchange THEN price END IGNORE NULLS) OVER (
    PARTITION BY symbol, other_exchange ORDER BY trade_time, topic, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last
  FROM t JOIN x USING (symbol)
)
SELECT symbol, exchange, other_exchange, count(*) AS comparisons, avg(abs(price - last)) AS mean_gap, max(abs(price - last)) AS max_gap
FROM m WHERE exchange <> other_exchange AND last IS NOT NULL GROUP BY ALL
"""
