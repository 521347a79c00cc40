"""Market-tick topic: archive, quarantine, decode, live statistics and bars.

Messages are identified by (topic, partition, offset); a redelivered copy
counts once.  A message whose value is UTF-8 text forming one JSON object is
archived as is; any other message goes to a rejects output with a reason, so
a malformed message never stops the consumer.  Archived payloads decode into
typed trades, which feed per-symbol statistics, one-minute OHLCV bars,
lateness measurements and approximate price quantiles.

Streaming jobs keep their position in a checkpoint, deduplicate by message
key in state, and write every micro-batch to a folder keyed by batch id, so
a restart or a replayed batch neither loses nor repeats a message.

Scale: decoding is a per-row native expression; per-partition audits and
per-symbol statistics aggregate map-side first, so the symbol that holds a
tenth of all ticks adds one partial row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spillway.functions.json import is_json_object, variant_kind
from spillway.functions.temporal import parse_micros_ntz, seconds_between
from spillway.functions.text import decode_lossy
from spillway.operators.analytics import approx_quantiles
from spillway.operators.reconcile import JSON_OPTIONS
from spillway.operators.sample import sample_n
from spillway.operators.upsert import latest_per_key
from spillway.session import job_dir, path_exists, read_table, run_dir
from spillway.sinks.files import write_version
from spillway.streaming.alerts import alert_stream, alerts_so_far
from spillway.streaming.live import current_result, live_query
from spillway.streaming.runner import run_to_end
from spillway.streaming.sources import subscribe, table_stream

MESSAGE_KEY = ["topic", "partition", "offset"]
ARCHIVE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp_ntz, payload string"
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_KINDS = INTEGER_KINDS + ["DECIMAL", "FLOAT", "DOUBLE"]
LATE_AFTER_SECONDS = 60.0


def _valid(value: Column) -> Column:
    text = value.cast("string")
    return F.is_valid_utf8(text) & is_json_object(text)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return messages.dropDuplicates(MESSAGE_KEY)


def archive_rows(messages: DataFrame, keep_rejects: bool = False) -> DataFrame:
    """Valid messages as archive rows: key columns, broker timestamp and the payload text unchanged.

    With ``keep_rejects`` the other messages stay too, with a null payload.
    """
    valid, payload = _valid(F.col("value")), F.col("value").cast("string")
    if keep_rejects:
        return messages.select(*MESSAGE_KEY, "timestamp", F.when(valid, payload).alias("payload"))
    return messages.filter(valid).select(*MESSAGE_KEY, "timestamp", payload.alias("payload"))


def reject_rows(messages: DataFrame) -> DataFrame:
    """Messages that are not one UTF-8 JSON object, lossily decoded, with reason 'invalid_json'."""
    return (messages.filter(~_valid(F.col("value")))
            .select(*MESSAGE_KEY, "timestamp", decode_lossy(F.col("value")).alias("payload"),
                    F.lit("invalid_json").alias("reason")))


TICK_FIELDS = ["symbol", "company", "price", "volume", "side", "exchange", "trade_time"]


def _typed(v: Column, key: str, kinds: list[str], spark_type: str) -> Column:
    field = v.getField(key)
    return F.when(variant_kind(field).isin(kinds), F.try_variant_get(field, "$", spark_type))


def decode_ticks(archive: DataFrame, *kept: str) -> DataFrame:
    """Typed trades from archived payloads, and the columns ``kept``; a missing key, JSON null or wrong type gives NULL."""
    v = F.col("_fields")
    fields = F.from_json("payload", ", ".join(f"{name} variant" for name in TICK_FIELDS))  # takes repeated keys too
    return archive.select(*MESSAGE_KEY, "timestamp", *kept, fields.alias("_fields")).select(
        *MESSAGE_KEY, F.col("timestamp").alias("broker_time"),
        _typed(v, "symbol", ["STRING"], "string").alias("symbol"),
        _typed(v, "company", ["STRING"], "string").alias("company"),
        _typed(v, "price", NUMBER_KINDS, "double").alias("price"),
        _typed(v, "volume", INTEGER_KINDS, "bigint").alias("volume"),
        _typed(v, "side", ["STRING"], "string").alias("side"),
        _typed(v, "exchange", ["STRING"], "string").alias("exchange"),
        parse_micros_ntz(_typed(v, "trade_time", ["STRING"], "string")).alias("trade_time"),
        *kept,
    )


def ticks(messages: DataFrame) -> DataFrame:
    """Decoded trades of every distinct valid message.

    Messages are decoded where they are read, so only the typed fields in use are shuffled to find copies, and a plan
    that reads the trades several times decodes them once.  Rejects are left out last: one may be the copy that counts.
    """
    rows = archive_rows(messages, keep_rejects=True).withColumn("valid", F.col("payload").isNotNull())
    return distinct_messages(decode_ticks(rows, "valid")).filter("valid").drop("valid")


def offset_audit(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct offsets, redeliveries, offset range and gaps."""
    per_offset = messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
    return agg.withColumn("gaps", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))


def late_arrivals(decoded: DataFrame) -> DataFrame:
    """Per partition: trades, trades reaching the topic over a minute late, and the largest lag."""
    lag = seconds_between(F.col("broker_time"), F.col("trade_time"))
    return (decoded.filter(F.col("trade_time").isNotNull()).withColumn("lag", lag)
            .groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_messages"),
                 F.max("lag").alias("max_lag_seconds")))


def symbol_stats(decoded: DataFrame) -> DataFrame:
    """Per symbol: trades, priced trades, volume, VWAP, low and high price."""
    priced = F.col("price").isNotNull() & F.col("volume").isNotNull()
    priced_volume = F.sum(F.when(priced, F.col("volume")))
    notional = F.sum(F.when(priced, F.col("price") * F.col("volume")))
    return (decoded.filter(F.col("symbol").isNotNull()).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count_if(priced).alias("priced_trades"),
                 F.sum("volume").alias("volume"),
                 F.try_divide(notional, F.nullif(priced_volume, F.lit(0)).cast("double")).alias("vwap"),
                 F.min("price").alias("low_price"),
                 F.max("price").alias("high_price")))


def _minute(t: Column) -> Column:
    """``t`` truncated to the minute, staying a timestamp without time zone."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))


def minute_bars(decoded: DataFrame) -> DataFrame:
    """OHLCV per symbol and trade-time minute; open/close by trade time, ties by (partition, offset)."""
    order = F.struct("trade_time", "partition", "offset")
    return (decoded.filter(F.col("symbol").isNotNull() & F.col("trade_time").isNotNull() & F.col("price").isNotNull())
            .groupBy("symbol", _minute(F.col("trade_time")).alias("minute"))
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.count(F.lit(1)).alias("trades"),
                 F.sum("volume").alias("volume")))


def daily_volatility(decoded: DataFrame, days: int = 20) -> DataFrame:
    """Close, return and volatility over the last ``days`` trading days per symbol and day of trade time.

    Ticks are reduced to one row a day before any window, so a symbol with most trades has a short series too.
    """
    daily = (decoded.filter("symbol is not null and trade_time is not null and price is not null")
             .groupBy("symbol", F.to_date("trade_time").alias("day"))
             .agg(F.max_by("price", F.struct("trade_time", "partition", "offset")).alias("close")))
    series = Window.partitionBy("symbol").orderBy("day")
    change = F.try_divide(F.col("close"), F.lag("close").over(series)) - 1
    return daily.withColumn("daily_return", change).withColumn(
        f"volatility_{days}d", F.stddev_samp("daily_return").over(series.rowsBetween(1 - days, 0)))


def exchange_gaps(decoded: DataFrame) -> DataFrame:
    """How far each trade's price lies from the symbol's last price on every other exchange, per pair of exchanges.

    Every trade is set beside each exchange of its symbol, and a window finds the last price there.  Trades are dealt out
    once, by symbol and day, so a symbol with most trades is spread over as many tasks as it has days; prices of
    earlier days come from a small table of daily closes.
    """
    order = ["trade_time", "topic", "partition", "offset"]
    trades = (decoded.dropna(subset=["symbol", "exchange", "trade_time", "price"])
              .select("symbol", "exchange", "price", *order, F.to_date("trade_time").alias("day")))
    closes = trades.groupBy("symbol", "exchange", "day").agg(F.max_by("price", F.struct(*order)).alias("close"))
    exchanges = F.collect_set("exchange").over(Window.partitionBy("symbol"))
    closes = (closes.select("*", exchanges.alias("exchanges")).select("*", F.explode("exchanges").alias("other_exchange"))
              .groupBy("symbol", "other_exchange", "day")
              .agg(F.max(F.when(F.col("exchange") == F.col("other_exchange"), F.col("close"))).alias("close")))
    earlier = Window.partitionBy("symbol", "other_exchange").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = closes.select("symbol", "other_exchange", "day", F.last("close", ignorenulls=True).over(earlier).alias("carried"))
    today = Window.partitionBy("symbol", "other_exchange", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    there = F.when(F.col("exchange") == F.col("other_exchange"), F.col("price"))
    compared = trades.repartition("symbol", "day").join(before, ["symbol", "day"]).withColumn(
        "last", F.coalesce(F.last(there, ignorenulls=True).over(today), "carried"))
    gap = F.abs(F.col("price") - F.col("last"))
    return (compared.filter("exchange != other_exchange and last is not null").groupBy("symbol", "exchange", "other_exchange")
            .agg(F.count("*").alias("comparisons"), F.avg(gap).alias("mean_gap"), F.max(gap).alias("max_gap")))


def price_quantiles(decoded: DataFrame) -> DataFrame:
    """Exact trade count and approximate median and 95th percentile price per symbol."""
    rows = decoded.filter(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    return approx_quantiles(rows, ["symbol"], "price", [0.5, 0.95], ["price_p50", "price_p95"], count_name="trades")


def archive_daily_counts(decoded: DataFrame) -> DataFrame:
    """Per broker day and symbol: messages, volume, and trades from an earlier calendar day."""
    return (decoded.groupBy(F.to_date("broker_time").alias("day"), "symbol")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum("volume").alias("volume"),
                 F.count_if(F.to_date("trade_time") < F.to_date("broker_time")).alias("late_messages")))


def sample_messages(messages: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly ``min(n, messages)`` distinct messages."""
    distinct = distinct_messages(messages)
    return sample_n(distinct, n, MESSAGE_KEY, seed).select(*MESSAGE_KEY, decode_lossy(F.col("value")).alias("payload"))


def publish_rows(df: DataFrame, topic: str, id_column: str | None = None) -> DataFrame:
    """Each row as one keyless UTF-8 JSON message: ``key`` NULL, ``value`` the row's JSON text.

    Null fields are written as null, dates as yyyy-MM-dd, timestamps with six
    fraction digits, decimals as JSON numbers.
    """
    value = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS)
    ident = [F.col(id_column)] if id_column else []
    return df.select(*ident, F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), value.alias("value"))


def write_to_topic(messages: DataFrame, topic_path: str, partitions: int = 6) -> None:
    """Append messages (``key``, ``value``, ``topic``) to a topic kept as a Parquet folder.

    Each gets one of ``partitions`` partitions, the next offset there, from 0 on without gaps, and the time of appending,
    so the folder reads like a topic.  One writer at a time may append.

    Messages are written down first, since a place is only fixed once it is known how many come before
    it: every task deals its messages out in turn, so their counts by task are enough.
    """
    spark = messages.sparkSession
    staged = write_version(messages.select("key", F.col("value").cast("binary").alias("value"), "topic",
                                           F.monotonically_increasing_id().alias("_n")), f"{topic_path.rstrip('/')}-outbox")
    turn = F.col("_n").bitwiseAND((1 << 33) - 1)
    placed = spark.read.parquet(staged).select(
        "*", F.shiftright("_n", 33).alias("_task"), F.pmod(turn, F.lit(partitions)).cast("int").alias("partition"),
        F.floor(turn / partitions).alias("_place"))
    counts = placed.groupBy("partition", "_task").agg(F.count("*").alias("n"))
    if path_exists(spark, topic_path):
        earlier = spark.read.parquet(topic_path).groupBy("partition").agg((F.max("offset") + 1).alias("n"))
        counts = counts.union(earlier.select("partition", F.lit(-1).cast("long"), "n"))
    before = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("partition", "_task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    (placed.join(starts, ["partition", "_task"])
     .select("key", "value", "topic", "partition", (F.col("_start") + F.col("_place")).alias("offset"),
             F.current_timestamp().cast("timestamp_ntz").alias("timestamp"))
     .write.mode("append").parquet(topic_path))


def publish_to_kafka(messages: DataFrame, servers: str) -> None:
    """Send messages (``key``, ``value``, ``topic``) to the Kafka cluster at ``servers``."""
    (messages.select("key", "value", "topic").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


# ---------------------------------------------------------------------------
# Streaming jobs.


def archive_stream(stream: DataFrame, archive_path: str, rejects_path: str, checkpoint: str,
                   dedupe_horizon: str | None = None) -> None:
    """Archive every distinct valid message as JSON and quarantine the rest, resuming from ``checkpoint``.

    Duplicates are dropped by message key in streaming state.  Without
    ``dedupe_horizon`` the state remembers every key (exact for any arrival
    order); with it, keys are forgotten once the broker-time watermark has
    passed them by that much, which bounds the state for time-ordered topics.
    """
    if dedupe_horizon:
        unique = stream.withWatermark("timestamp", dedupe_horizon).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    else:
        unique = stream.dropDuplicates(MESSAGE_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (archive_rows(batch).withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(archive_path))
            (reject_rows(batch).withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(rejects_path))
        finally:
            batch.unpersist()

    run_to_end(unique, handle, checkpoint)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archived messages (JSON files) with their typed columns."""
    return (spark.read.schema(ARCHIVE_SCHEMA + ", batch_id int")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(archive_path).drop("batch_id"))


def land_topic(stream: DataFrame, schema: StructType, out_path: str, checkpoint: str) -> None:
    """Land a topic of JSON rows as a typed table, each message once, resuming from ``checkpoint``.

    ``schema`` gives the fields of the messages, as :func:`publish_rows` writes them; the table adds ``partition`` and
    ``offset``.  A batch that is repeated after a stop replaces its own rows.
    """
    row = F.from_json(F.col("value").cast("string"), schema, JSON_OPTIONS)
    rows = stream.select(row.alias("row"), "partition", "offset").select("row.*", "partition", "offset")
    run_to_end(rows, _append_batch(out_path), checkpoint)


def live_stats_stream(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep per-symbol statistics current; each micro-batch writes the updated symbols.

    The aggregation state holds one row per symbol.  Every batch's updated
    rows go to ``batch_id=N``; the current table is the newest row per symbol
    (see :func:`current_rows`).
    """
    decoded = decode_ticks(archive_rows(stream.dropDuplicates(MESSAGE_KEY)))
    stats = symbol_stats(decoded)
    run_to_end(stats, _append_batch(out_path), checkpoint, output_mode="update")


def minute_bars_stream(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Maintain OHLCV bars with late trades included (no watermark drops any trade)."""
    run_to_end(minute_bars(ticks(stream)), _append_batch(out_path), checkpoint, output_mode="update")


def _append_batch(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return handle


def current_rows(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The newest version of each key among the per-batch updates under ``path``."""
    updates = spark.read.parquet(path)
    return latest_per_key(updates, key, ["batch_id"]).drop("batch_id")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: each takes (spark, data_dir) and returns its result.


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_messages")


def archive_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the tick topic from its earliest offset; returns the archive's content."""
    out = job_dir(spark, "ticks-archive", data_dir)
    archive_stream(table_stream(spark, data_dir, "quote_messages"), f"{out}/archive", f"{out}/rejects",
                   f"{out}/checkpoint")
    return read_archive(spark, f"{out}/archive")


def message_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick messages that are not one UTF-8 JSON object, quarantined with a reason."""
    return reject_rows(distinct_messages(_messages(spark, data_dir)))


def decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades of every distinct valid tick message."""
    return ticks(_messages(spark, data_dir))


def offset_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: distinct offsets, redeliveries, offset range and gaps."""
    return offset_audit(_messages(spark, data_dir))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: trades, trades over a minute late, and the largest lag."""
    return late_arrivals(ticks(_messages(spark, data_dir)))


def live_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol statistics maintained by a streaming query over the topic."""
    out = job_dir(spark, "ticks-stats", data_dir)
    live_stats_stream(table_stream(spark, data_dir, "quote_messages"), f"{out}/stats", f"{out}/checkpoint")
    return current_rows(spark, f"{out}/stats", ["symbol"])


def minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars maintained by a streaming query over the topic."""
    out = job_dir(spark, "ticks-bars", data_dir)
    minute_bars_stream(table_stream(spark, data_dir, "quote_messages"), f"{out}/bars", f"{out}/checkpoint")
    return current_rows(spark, f"{out}/bars", ["symbol", "minute"])


def daily_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closing price, return and 20-day volatility per symbol."""
    return daily_volatility(ticks(_messages(spark, data_dir)))


def exchange_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between a symbol's prices on different exchanges."""
    return exchange_gaps(ticks(_messages(spark, data_dir)))


#: What the registered live query asks of ``trades``.
TURNOVER_SQL = """
SELECT exchange, side, COUNT(*) AS trades, SUM(volume) AS volume, SUM(price * volume) AS turnover
FROM trades GROUP BY exchange, side
"""


def live_sql(stream: DataFrame, sql: str, out_path: str, checkpoint: str) -> None:
    """Keep the result of ``sql`` over ``trades``, the decoded ticks of a message stream, current below ``out_path``."""
    live_query(decode_ticks(archive_rows(stream.dropDuplicates(MESSAGE_KEY))), "trades", sql, out_path, checkpoint)


def live_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, volume and turnover per exchange and side, kept current by a streaming query."""
    out = job_dir(spark, "ticks-live-sql", data_dir)
    live_sql(table_stream(spark, data_dir, "quote_messages"), TURNOVER_SQL, f"{out}/result", f"{out}/checkpoint")
    return current_result(spark, f"{out}/result")


def price_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose price had moved 5% since the symbol's last alert, found by a streaming query over the topic."""
    out = job_dir(spark, "ticks-alerts", data_dir)
    stream = table_stream(spark, data_dir, "quote_messages").dropDuplicates(MESSAGE_KEY)
    alert_stream(decode_ticks(archive_rows(stream)), f"{out}/alerts", f"{out}/checkpoint")
    return alerts_so_far(spark, f"{out}/alerts")


def price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile price per symbol."""
    return price_quantiles(ticks(_messages(spark, data_dir)))


def archive_daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, volume and late trades per broker day and symbol."""
    return archive_daily_counts(ticks(_messages(spark, data_dir)))


def sample_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of exactly ten distinct messages."""
    return sample_messages(_messages(spark, data_dir))


def publish_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every legacy order row to the 'orders-feed' topic; returns the messages sent."""
    messages = publish_rows(read_table(spark, data_dir, "legacy_orders"), "orders-feed", id_column="order_line_id")
    write_to_topic(messages, f"{run_dir(spark, 'orders-feed')}/topic")
    return messages


def orders_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every legacy order row to a new topic, land the topic's messages as a typed table and return that."""
    orders = read_table(spark, data_dir, "legacy_orders")
    out = run_dir(spark, "orders-relay")
    write_to_topic(publish_rows(orders, "orders-relay"), f"{out}/topic")
    land_topic(subscribe(spark, f"{out}/topic"), orders.schema, f"{out}/landed", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/landed").select(*orders.columns, "partition", "offset")
