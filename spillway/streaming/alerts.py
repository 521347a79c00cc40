"""Alerts from a stream of prices: a row whenever a price has moved far enough since the last alert."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import isfinite

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.streaming.runner import run_to_end

_ORDER = ["broker_time", "topic", "partition", "offset"]
_SCHEMA = ("topic string, partition int, offset bigint, symbol string, broker_time timestamp_ntz, price double, "
           "reference_price double")


def moved(price: float, reference: float, share: Fraction) -> bool:
    """Whether ``price`` differs from ``reference`` by ``share`` of it or more, exactly, as decimal numbers."""
    if price == reference:
        return False
    if not (isfinite(price) and isfinite(reference)):
        return True
    if abs(price - reference) < 0.999999 * float(share) * abs(reference):
        return False  # clearly less, so most prices need no exact arithmetic
    exact = Fraction(repr(reference))
    return abs(Fraction(repr(price)) - exact) >= share * abs(exact)


def price_moves(trades: DataFrame, share: str = "0.05") -> DataFrame:
    """Alerts among ``trades``, and one row without ``offset`` for each symbol that holds its reference price for later trades.

    Such rows from earlier trades may stand among ``trades``; they come first.  Trades pass through a task
    one after the other, in order, so a symbol with most of them needs no more memory than others.
    """
    least = Fraction(share)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = reference = schema = None
        for batch in batches:
            schema = batch.schema.append(pa.field("reference_price", pa.float64()))
            places, references, ended = [], [], []
            for i, (name, price) in enumerate(zip(batch["symbol"].to_pylist(), batch["price"].to_pylist())):
                if name != symbol:
                    if symbol is not None:
                        ended.append({"symbol": symbol, "price": reference})
                    symbol, reference = name, price
                elif moved(price, reference, least):
                    places.append(i)
                    references.append(reference)
                    reference = price
            alerts = batch.take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays([*alerts.columns, pa.array(references, pa.float64())], schema=schema)
            yield pa.RecordBatch.from_pylist(ended, schema)
        if symbol is not None:
            yield pa.RecordBatch.from_pylist([{"symbol": symbol, "price": reference}], schema)

    columns = ["topic", "partition", "offset", "symbol", "broker_time", "price"]
    return (trades.select(*columns).filter("symbol is not null and price is not null")
            .repartition("symbol").sortWithinPartitions("symbol", *_ORDER).mapInArrow(follow, _SCHEMA))


def alert_stream(trades: DataFrame, out_path: str, checkpoint: str, share: str = "0.05") -> None:
    """Write the alerts of a stream of trades below ``out_path``, batch by batch, resuming from ``checkpoint``.

    Every batch stores its alerts together with the reference prices after it, in one folder, so a batch that is repeated after
    a stop starts from the same prices and replaces what it wrote.  Trades are put in order within a batch; one that
    arrives a batch late counts when it arrives.
    """
    spark = trades.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            earlier = spark.read.schema(_SCHEMA).parquet(f"{out_path}/batch_id={batch_id - 1}").filter("offset is null")
            batch = batch.select(*earlier.columns[:-1]).unionByName(earlier.drop("reference_price"))
        price_moves(batch, share).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    run_to_end(trades, handle, checkpoint)


def alerts_so_far(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts that :func:`alert_stream` has written, with the relative ``change`` of the price."""
    return (spark.read.schema(_SCHEMA).parquet(f"{out_path}/batch_id=*").filter("offset is not null")
            .withColumn("change", F.try_divide(F.col("price"), F.col("reference_price")) - 1))
