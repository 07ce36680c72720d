"""Streaming queries over the trade feed, as functions of (spark, data_dir).

Each reads the feed's files as a stream, consumes everything available
(resuming from saved progress if the same folders are reused) and returns
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.plans.trade_feed import (
    CANDLE_SQL_TEMPLATE,
    DEDUPE_TRADES_SQL,
    DISTINCT_TRADES_SQL,
    INTRADAY_METRICS_SQL,
)
from wickline.session import work_folder
from wickline.sources.tables import table_path
from wickline.streaming.trade_stream import TradeTables, run_trade_stream


def consume_trades(
    spark: SparkSession,
    source: str,
    work: str | None = None,
    max_files_per_trigger: int | None = None,
    every_seconds: int | None = None,
) -> TradeTables:
    """Run the trade stream over ``source`` into the tables and progress folders of ``work``.

    Without ``every_seconds`` it consumes what is available and returns;
    with it, it keeps running on that trigger interval.
    """
    work = work or work_folder(spark, "trade-stream")
    tables = TradeTables(spark, f"{work}/tables")
    run_trade_stream(spark, source, tables, f"{work}/progress", max_files_per_trigger, every_seconds)
    return tables


def streaming_trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles maintained from the trade stream."""
    return consume_trades(spark, table_path(data_dir, "trades")).candles()


def streaming_dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade stream deduplicated, each trade written once at its first arrival."""
    return consume_trades(spark, table_path(data_dir, "trades")).trades()


def live_green_high_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per hourly candle that is Green with High volatility."""
    return consume_trades(spark, table_path(data_dir, "trades")).alerts()


def live_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts in the order a trading bot receives them: each at the batch it was first raised."""
    return consume_trades(spark, table_path(data_dir, "trades")).alert_log()


# DuckDB SQL: the stream tables equal these batch results.

STREAMING_TRADE_CANDLES_SQL = DISTINCT_TRADES_SQL + CANDLE_SQL_TEMPLATE.format(interval="1h", seconds=3600)
STREAMING_DEDUPE_TRADES_SQL = DEDUPE_TRADES_SQL
LIVE_GREEN_HIGH_ALERTS_SQL = f"""
SELECT symbol, date AS open_time, price_range_pct FROM ({INTRADAY_METRICS_SQL})
WHERE interval = '1h' AND candle_color = 'Green' AND volatility_level = 'High'
"""
