"""Queries over the raw trade feed.

Each query is a function of ``(spark, data_dir)``. Most start from the
distinct trades: the feed reduced to one row per trade_id with the symbol
upper-cased and the earliest arrival kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import trades as T
from wickline.operators.candles import newest_snapshot
from wickline.sources.tables import markets, ohlc_rows, trades


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed reduced to one row per trade."""
    return T.distinct_trades(trades(spark, data_dir))


def candles_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """OHLCV candles per pair at 1h, 4h and 1d from the distinct trades."""
    return T.candles_from_trades(dedupe_trades(spark, data_dir))


def intraday_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six candle metrics on 1h and 4h candles built from trades."""
    return T.intraday_metrics(T.candles_from_trades(dedupe_trades(spark, data_dir), ("1h", "4h")))


def volume_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """True volume-weighted price per pair and day."""
    return T.volume_weighted_price(dedupe_trades(spark, data_dir))


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late trades arrive per pair and day, and how many were redelivered."""
    return T.late_trade_report(T.distinct_trades(trades(spark, data_dir), with_copies=True))


def taker_buy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of volume initiated by buyers per pair and day."""
    return T.taker_buy_share(dedupe_trades(spark, data_dir))


def minute_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer- and seller-initiated quantity per pair and minute."""
    return T.minute_order_flow(dedupe_trades(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading activity per pair by hour of the UTC day."""
    return T.hourly_activity_profile(dedupe_trades(spark, data_dir))


def top_symbols_by_quote_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most traded pairs of each day by quote value."""
    return T.top_symbols_by_quote_volume(dedupe_trades(spark, data_dir), 5)


def largest_trades_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest trades by quote value of every pair."""
    return T.largest_trades(dedupe_trades(spark, data_dir), 10)


def daily_value_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price range that held 70% of each pair's daily volume."""
    return T.value_areas(dedupe_trades(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trade value per pair."""
    return T.approx_trade_size_quantiles(dedupe_trades(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct pairs trading in each hour."""
    return T.approx_active_symbols(trades(spark, data_dir))


def bad_tick_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades priced far from their pair's median in the same hour."""
    return T.bad_ticks(dedupe_trades(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs across the listing, candle and trade tables."""
    return T.symbol_coverage(markets(spark, data_dir), ohlc_rows(spark, data_dir), trades(spark, data_dir))


def quote_asset_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traded value per quote asset."""
    return T.quote_asset_daily_volume(dedupe_trades(spark, data_dir), markets(spark, data_dir))


def trade_candle_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor daily candles compared with daily candles built from trades."""
    vendor = newest_snapshot(ohlc_rows(spark, data_dir).where(F.col("interval") == "1d"))
    built = T.candles_from_trades(dedupe_trades(spark, data_dir), ("1d",))
    return T.reconcile_with_vendor(vendor, built)


# DuckDB SQL over the raw tables registered as views under
# their own names. DISTINCT_TRADES_SQL is the shared prefix defining D.
DISTINCT_TRADES_SQL = """
WITH D AS (
  SELECT trade_id, max(upper(symbol)) AS symbol, max(price) AS price, max(qty) AS qty,
         max(quote_qty) AS quote_qty, max(trade_time) AS trade_time,
         bool_or(is_buyer_maker) AS is_buyer_maker, min(ingest_time) AS ingest_time,
         count(*) AS copies
  FROM trades GROUP BY trade_id
)
"""

DEDUPE_TRADES_SQL = DISTINCT_TRADES_SQL + """
SELECT trade_id, symbol, price, qty, quote_qty, trade_time, is_buyer_maker, ingest_time FROM D
"""

CANDLE_SQL_TEMPLATE = """
SELECT symbol, '{interval}' AS interval,
       to_timestamp(epoch_us(trade_time) // ({seconds} * 1000000::BIGINT) * {seconds}) AS open_time,
       arg_min(price, (trade_time, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_time, trade_id)) AS close,
       sum(qty) AS volume, sum(quote_qty) AS quote_volume, count(*) AS trade_count,
       coalesce(sum(qty) FILTER (WHERE is_buyer_maker = false), 0) AS taker_buy_volume
FROM D WHERE price IS NOT NULL GROUP BY 1, 2, 3
"""

CANDLES_FROM_TRADES_SQL = DISTINCT_TRADES_SQL + " UNION ALL ".join(
    CANDLE_SQL_TEMPLATE.format(interval=i, seconds=s) for i, s in (("1h", 3600), ("4h", 14400), ("1d", 86400))
)

INTRADAY_METRICS_SQL = DISTINCT_TRADES_SQL + """
, K AS (""" + " UNION ALL ".join(
    CANDLE_SQL_TEMPLATE.format(interval=i, seconds=s) for i, s in (("1h", 3600), ("4h", 14400))
) + """)
SELECT symbol, interval, open_time AS date, (open + close) / 2 AS avg_price, high - low AS price_range,
       (high - low) / NULLIF(low, 0) * 100 AS price_range_pct, (open + high + low + close) / 4 AS vwap,
       CASE WHEN close > open THEN 'Green' ELSE 'Red' END AS candle_color,
       CASE WHEN (high - low) / NULLIF(low, 0) * 100 < 3 THEN 'Low'
            WHEN (high - low) / NULLIF(low, 0) * 100 < 7 THEN 'Medium' ELSE 'High' END AS volatility_level
FROM K
"""

VOLUME_WEIGHTED_PRICE_SQL = DISTINCT_TRADES_SQL + """
SELECT symbol, CAST(trade_time AS DATE) AS day, sum(price * qty) / sum(qty) AS weighted_price,
       sum(qty) AS base_volume, count(*) AS trades
FROM D WHERE price IS NOT NULL AND qty > 0 GROUP BY 1, 2
"""

LATE_TRADE_REPORT_SQL = DISTINCT_TRADES_SQL + """
SELECT symbol, CAST(trade_time AS DATE) AS day, count(*) AS trades,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(trade_time) > 3600000000) AS late_trades,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(trade_time) > 86400000000) AS very_late_trades,
       max(epoch_us(ingest_time) - epoch_us(trade_time)) / 1e6 AS max_lateness_s,
       count(*) FILTER (WHERE copies > 1) AS redelivered
FROM D GROUP BY 1, 2
"""

TAKER_BUY_SHARE_SQL = DISTINCT_TRADES_SQL + """
SELECT symbol, day, buy_qty, sell_qty, unknown_trades,
       buy_qty / NULLIF(buy_qty + sell_qty, 0) AS taker_buy_share
FROM (
  SELECT symbol, CAST(trade_time AS DATE) AS day,
         coalesce(sum(qty) FILTER (WHERE is_buyer_maker = false), 0) AS buy_qty,
         coalesce(sum(qty) FILTER (WHERE is_buyer_maker = true), 0) AS sell_qty,
         count(*) FILTER (WHERE is_buyer_maker IS NULL) AS unknown_trades
  FROM D GROUP BY 1, 2)
"""

MINUTE_ORDER_FLOW_SQL = DISTINCT_TRADES_SQL + """
SELECT symbol, minute, buy_qty, sell_qty, buy_qty - sell_qty AS net_qty, trades FROM (
  SELECT symbol, date_trunc('minute', trade_time) AS minute,
         coalesce(sum(qty) FILTER (WHERE is_buyer_maker = false), 0) AS buy_qty,
         coalesce(sum(qty) FILTER (WHERE is_buyer_maker = true), 0) AS sell_qty,
         count(*) AS trades
  FROM D GROUP BY 1, 2)
"""

HOURLY_ACTIVITY_PROFILE_SQL = DISTINCT_TRADES_SQL + """
SELECT symbol, CAST(hour(trade_time) AS INTEGER) AS hour_of_day, count(*) AS trades,
       coalesce(sum(quote_qty), 0) AS quote_volume,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share
FROM D GROUP BY 1, 2
"""

TOP_SYMBOLS_BY_QUOTE_VOLUME_SQL = DISTINCT_TRADES_SQL + """
SELECT day, CAST(k AS INTEGER) AS rank, symbol, quote_volume, trades FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY quote_volume DESC, symbol) AS k FROM (
    SELECT CAST(trade_time AS DATE) AS day, symbol, sum(quote_qty) AS quote_volume, count(*) AS trades
    FROM D WHERE quote_qty IS NOT NULL GROUP BY 1, 2))
WHERE k <= 5
"""

LARGEST_TRADES_PER_SYMBOL_SQL = DISTINCT_TRADES_SQL + """
SELECT symbol, CAST(k AS INTEGER) AS rank, trade_id, trade_time, price, qty, quote_qty FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY quote_qty DESC, trade_id) AS k
  FROM D WHERE quote_qty IS NOT NULL)
WHERE k <= 10
"""

BAD_TICK_DETECTION_SQL = DISTINCT_TRADES_SQL + """
, H AS (
  SELECT *, date_trunc('hour', trade_time) AS hour,
         row_number() OVER (PARTITION BY symbol, date_trunc('hour', trade_time) ORDER BY price) AS k,
         count(*) OVER (PARTITION BY symbol, date_trunc('hour', trade_time)) AS n
  FROM D WHERE price IS NOT NULL
), M AS (SELECT symbol, hour, price AS median_price FROM H WHERE k = CAST(ceil(n / 2) AS BIGINT))
SELECT trade_id, H.symbol, trade_time, price, median_price, price / median_price AS ratio
FROM H JOIN M ON H.symbol = M.symbol AND H.hour = M.hour
WHERE price > 5 * median_price OR price < median_price / 5
"""

SYMBOL_COVERAGE_SQL = """
WITH L AS (SELECT DISTINCT upper(symbol) AS symbol FROM markets),
Cn AS (SELECT upper(symbol) AS symbol, count(DISTINCT interval) AS candle_series FROM ohlc_rows GROUP BY 1),
T AS (SELECT upper(symbol) AS symbol, count(*) AS trade_rows,
             count(*) FILTER (WHERE symbol <> upper(symbol)) AS case_variants FROM trades GROUP BY 1),
S AS (SELECT symbol FROM L UNION SELECT symbol FROM Cn UNION SELECT symbol FROM T)
SELECT S.symbol, L.symbol IS NOT NULL AS listed, coalesce(Cn.candle_series, 0) AS candle_series,
       coalesce(T.trade_rows, 0) AS trade_rows, coalesce(T.case_variants, 0) AS case_variants
FROM S LEFT JOIN L ON S.symbol = L.symbol LEFT JOIN Cn ON S.symbol = Cn.symbol LEFT JOIN T ON S.symbol = T.symbol
"""

QUOTE_ASSET_DAILY_VOLUME_SQL = DISTINCT_TRADES_SQL + """
SELECT m.quote_asset, CAST(D.trade_time AS DATE) AS day, count(*) AS trades,
       count(DISTINCT D.symbol) AS pairs, coalesce(sum(D.quote_qty), 0) AS quote_volume
FROM D LEFT JOIN markets m ON upper(m.symbol) = D.symbol
GROUP BY 1, 2
"""

TRADE_CANDLE_RECONCILIATION_SQL = DISTINCT_TRADES_SQL + """
, T AS (""" + CANDLE_SQL_TEMPLATE.format(interval="1d", seconds=86400) + """),
v0 AS (SELECT * FROM ohlc_rows WHERE interval = '1d'),
V AS (
  SELECT v0.* FROM v0 JOIN (SELECT symbol, max(snapshot_date) AS s FROM v0 GROUP BY symbol) x
    ON v0.symbol = x.symbol AND v0.snapshot_date = x.s
  WHERE v0.open_time IS NOT NULL
)
SELECT V.symbol, V.open_time, V.close AS vendor_close, T.close AS trade_close,
       (T.close - V.close) / NULLIF(V.close, 0) * 100 AS close_diff_pct,
       V.volume AS vendor_volume, T.volume AS trade_volume
FROM V JOIN T ON V.symbol = T.symbol AND V.open_time = T.open_time
"""

DAILY_VALUE_AREA_SQL = """
WITH levels AS (
    SELECT symbol, day, price, sum(qty) AS qty, max(last) AS last
    FROM (
        SELECT upper(any_value(symbol)) AS symbol, CAST(any_value(trade_time) AS DATE) AS day,
               max(price) AS price, CAST(round(max(qty), 8) AS DECIMAL(24, 8)) AS qty, max(qty) AS raw_qty,
               (any_value(trade_time), trade_id) AS last
        FROM trades GROUP BY trade_id
    )
    WHERE price > 0 AND raw_qty > 0 AND NOT isnan(price)
    GROUP BY symbol, day, price
),
running AS (
    SELECT *, sum(qty) OVER (PARTITION BY symbol, day ORDER BY price) AS upto,
           sum(qty) OVER (PARTITION BY symbol, day) AS total,
           first_value(price) OVER (PARTITION BY symbol, day ORDER BY last DESC) AS last_price
    FROM levels
),
ranges AS (
    SELECT a.symbol, a.day, a.total, a.last_price, a.price AS low, b.price AS high, b.upto - a.upto + a.qty AS held
    FROM running a JOIN running b ON a.symbol = b.symbol AND a.day = b.day AND b.price >= a.price
    WHERE 10 * (b.upto - a.upto + a.qty) >= 7 * a.total
    QUALIFY row_number() OVER (PARTITION BY a.symbol, a.day ORDER BY b.price - a.price, a.price) = 1
)
SELECT symbol, day, CAST(total AS DOUBLE) AS volume, low AS value_low, high AS value_high,
       CAST(held AS DOUBLE) AS value_volume,
       CASE WHEN last_price > high THEN 'above' WHEN last_price < low THEN 'below' ELSE 'inside' END AS day_end
FROM ranges
"""
