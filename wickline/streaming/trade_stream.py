"""Structured Streaming over the trade feed: distinct trades, hourly candles, alerts.

One streaming query reads the feed. Spark's state store holds the trades seen so far
and passes each on in the batch in which it first arrives. The batch appends its new
trades to one table and the hourly candles of these trades to another. A candle is
the sum of its parts, so late trades find their own hour however late they come.

A batch that Spark repeats after a stop is written once more as a new attempt, and
readers take the last attempt of every batch. So trades are neither lost nor counted
twice, and no file is ever changed or removed.

Alerts need no state of their own: adding up a candle's parts batch by batch tells
whether it is Green with High volatility now, and in which batch it first was.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.functions import metrics as M
from wickline.operators.joins import bounded
from wickline.operators.trades import TRADE_COLUMNS, distinct_trades, finish_candles, hourly_partials, merge_partials

TRADES_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("quote_qty", T.DoubleType()),
        T.StructField("trade_time", T.TimestampType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)


def source_glob(path: str) -> str:
    """A glob matching exactly ``path``: the file stream source needs a folder or a pattern."""
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]"


def read_trade_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The trade files under ``path`` (a folder, a pattern or one file) as a stream, in file order."""
    reader = spark.readStream.schema(TRADES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        path = source_glob(path)
    return reader.parquet(path)


def new_trades(feed: DataFrame) -> DataFrame:
    """Each trade in the batch in which it first arrives, with the earliest arrival of its copies there."""
    # All rows of a batch have one current time, also when the batch is repeated.
    seen = feed.withColumn("seen", F.current_timestamp())
    return distinct_trades(seen, extra=(F.min("seen").alias("seen"),)).where(F.col("seen") == F.current_timestamp()).select(*TRADE_COLUMNS)


class StreamTable:
    """Rows of a stream by batch and attempt."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark, self.path = spark, path
        self.schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])

    def write(self, rows: DataFrame, batch: int) -> None:
        attempt = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        named = rows.withColumns({"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt)})
        named.write.mode("append").partitionBy("batch", "attempt").parquet(self.path)

    def read(self) -> DataFrame:
        """All rows with their ``batch``."""
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        # A row for each file, which is not opened: its folders name the batch and the attempt.
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.path)
        batch, attempt = (F.regexp_extract("path", "/batch=([^/]+)/attempt=([^/]+)/[^/]+$", k) for k in (1, 2))
        last = files.groupBy(batch.cast("long").alias("batch")).agg(F.max(attempt).alias("attempt"))
        return rows.join(bounded(last), ["batch", "attempt"], "left_semi").drop("attempt")


class TradeTables:
    """The tables that the stream maintains under one folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        root, parts = root.rstrip("/"), hourly_partials(spark.createDataFrame([], TRADES_SCHEMA)).schema
        self.trade_log = StreamTable(spark, f"{root}/trades", TRADES_SCHEMA)
        self.candle_parts = StreamTable(spark, f"{root}/candle_parts", parts)

    def add(self, trades: DataFrame, batch: int) -> None:
        """Append a batch of new trades and their hourly candles."""
        trades.persist()  # for both tables
        try:
            self.trade_log.write(trades, batch)
            self.candle_parts.write(hourly_partials(trades), batch)
        finally:
            trades.unpersist()

    def trades(self) -> DataFrame:
        """Every trade once."""
        return self.trade_log.read().select(*TRADE_COLUMNS)

    def candles(self) -> DataFrame:
        """Hourly candles over all trades so far."""
        return finish_candles(merge_partials(self.candle_parts.read(), 3_600), "1h")

    def alerts(self) -> DataFrame:
        """One row per hourly candle that is Green with High volatility."""
        return green_high(self.candles())

    def alert_log(self) -> DataFrame:
        """Every alert at the batch in which its candle first was Green and High."""
        so_far = Window.partitionBy("symbol", "open_time").orderBy("batch")  # a row for each batch that touched the candle
        prices = (
            F.min_by("open", "first_key").over(so_far).alias("open"),
            F.max_by("close", "last_key").over(so_far).alias("close"),
            F.max("high").over(so_far).alias("high"),
            F.min("low").over(so_far).alias("low"),
        )
        versions = self.candle_parts.read().select("symbol", "open_time", "batch", *prices)
        raised = green_high(versions, "batch").groupBy("symbol", "open_time")
        raised = raised.agg(F.min("batch").alias("batch_id"), F.min_by("price_range_pct", "batch").alias("price_range_pct"))
        return raised.select("batch_id", "symbol", "open_time", "price_range_pct")


def green_high(candles: DataFrame, *others: str) -> DataFrame:
    """Candles that are Green with High volatility, as alert rows."""
    pct = M.price_range_pct("high", "low")
    flagged = candles.where((M.candle_color("open", "close") == "Green") & (M.volatility_level(pct) == "High"))
    return flagged.select("symbol", "open_time", pct.alias("price_range_pct"), *others)


def run_trade_stream(
    spark: SparkSession,
    source: str,
    tables: TradeTables,
    progress: str,
    max_files_per_trigger: int | None = None,
    every_seconds: int | None = None,
) -> None:
    """Consume ``source`` into the stream tables.

    By default everything available is consumed and the call returns. With
    ``every_seconds`` the stream keeps running, starting a batch at that
    interval, until it is stopped or fails. State and progress are saved in
    ``progress``: a later call with the same folders goes on where this one stopped.
    """
    trigger = {"processingTime": f"{every_seconds} seconds"} if every_seconds else {"availableNow": True}
    trades = new_trades(read_trade_stream(spark, source, max_files_per_trigger))
    writer = trades.writeStream.outputMode("update").foreachBatch(tables.add).option("checkpointLocation", progress)
    writer.trigger(**trigger).start().awaitTermination()
