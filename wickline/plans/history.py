"""Queries for backtests: what was known when, a history without holes, and stretches that repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.history import repaired_history, version_history
from wickline.operators.patterns import similar_patterns
from wickline.operators.trades import candles_from_trades
from wickline.operators.valuation import common_currency_turnover as turnover_of
from wickline.plans.series import CLEAN_DAILY_SERIES_SQL, clean_daily_series
from wickline.plans.trade_feed import CANDLE_SQL_TEMPLATE, DISTINCT_TRADES_SQL, dedupe_trades
from wickline.sources.tables import markets, ohlc_rows


def candle_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version each candle has had, with the snapshots in which it held."""
    return version_history(ohlc_rows(spark, data_dir))


def repaired_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily history without holes for every pair, each day with the source it came from."""
    return repaired_history(ohlc_rows(spark, data_dir), candles_from_trades(dedupe_trades(spark, data_dir), ("1d",)))


def similar_past_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of each pair's past that most resemble its latest prices, and what came next."""
    return similar_patterns(clean_daily_series(spark, data_dir))


def common_currency_turnover(spark: SparkSession, data_dir: str, currency: str = "USDQ") -> DataFrame:
    """Daily turnover of every pair in one currency, each trade valued at the rate of its own moment."""
    return turnover_of(dedupe_trades(spark, data_dir), markets(spark, data_dir), currency)


# DuckDB SQL over the raw tables.
CANDLE_VERSION_HISTORY_SQL = """
WITH snaps AS (
  SELECT *, row_number() OVER w AS place, lead(snapshot_date) OVER w AS next_date
  FROM (SELECT DISTINCT symbol, interval, snapshot_date FROM ohlc_rows)
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY snapshot_date)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval, snapshot_date, open_time
    ORDER BY close DESC, open DESC, high DESC, low DESC, volume DESC NULLS LAST) AS k
  FROM ohlc_rows
  WHERE open_time IS NOT NULL AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
), counted AS (
  SELECT r.*, s.place, s.next_date, coalesce(CAST(volume AS VARCHAR), '') AS v
  FROM ranked r JOIN snaps s USING (symbol, interval, snapshot_date) WHERE k = 1
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY symbol, interval, open_time, open, high, low, close, v ORDER BY place) AS run
  FROM counted
)
SELECT symbol, interval, open_time, open, high, low, close, any_value(volume) AS volume,
       min(snapshot_date) AS valid_from, arg_max(coalesce(next_date, DATE '9999-01-01'), place) AS upto
FROM runs GROUP BY symbol, interval, open_time, open, high, low, close, v, run
"""
CANDLE_VERSION_HISTORY_SQL = f"SELECT * EXCLUDE (upto), nullif(upto, DATE '9999-01-01') AS valid_to FROM ({CANDLE_VERSION_HISTORY_SQL})"

COMMON_CURRENCY_TURNOVER_SQL = DISTINCT_TRADES_SQL + """
, listed AS (SELECT upper(symbol) AS symbol, arg_min(quote_asset, market_id) AS quote_asset FROM markets GROUP BY 1),
points AS (SELECT symbol AS pair, trade_time, arg_max(price, trade_id) AS price FROM D WHERE price IS NOT NULL GROUP BY 1, 2),
t AS (SELECT D.*, quote_asset, quote_asset || 'USDQ' AS pair FROM D LEFT JOIN listed USING (symbol)),
valued AS (
  SELECT t.symbol, CAST(t.trade_time AS DATE) AS day, quote_asset,
         quote_qty * CASE WHEN quote_asset = 'USDQ' THEN 1 ELSE p.price END AS value
  FROM t ASOF LEFT JOIN points p ON t.pair = p.pair AND t.trade_time >= p.trade_time
), daily AS (
  SELECT symbol, day, quote_asset, count(*) AS trades, count(*) - count(value) AS unvalued_trades, sum(value) AS turnover
  FROM valued GROUP BY 1, 2, 3
)
SELECT *, turnover / nullif(sum(turnover) OVER (PARTITION BY day), 0) AS day_share FROM daily
"""

_SOUND_SQL = """open_time IS NOT NULL AND low > 0 AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND open BETWEEN low AND high AND close BETWEEN low AND high"""

REPAIRED_DAILY_HISTORY_SQL = DISTINCT_TRADES_SQL + f"""
, T AS ({CANDLE_SQL_TEMPLATE.format(interval="1d", seconds=86400)}),
sound AS (
  SELECT *, CAST(open_time AS DATE) AS day, max(snapshot_date) OVER (PARTITION BY symbol, interval) AS newest FROM ohlc_rows
), vendor AS (
  SELECT * FROM sound WHERE interval = '1d' AND {_SOUND_SQL}
  QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY snapshot_date DESC, close DESC, open DESC, high DESC, low DESC) = 1
), hours AS (
  SELECT * FROM sound WHERE interval = '1h' AND snapshot_date = newest AND {_SOUND_SQL} AND epoch_us(open_time) % 3600000000 = 0
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY close DESC, open DESC, high DESC, low DESC) = 1
), hourly AS (
  SELECT symbol, day, arg_min(open, open_time) AS open, max(high) AS high, min(low) AS low, arg_max(close, open_time) AS close
  FROM hours GROUP BY 1, 2 HAVING count(*) = 24
), traded AS (SELECT *, CAST(open_time AS DATE) AS day FROM T WHERE {_SOUND_SQL}),
calendar AS (
  SELECT symbol, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM vendor GROUP BY symbol
)
SELECT symbol, day, coalesce(v.open, h.open, t.open) AS open, coalesce(v.high, h.high, t.high) AS high,
       coalesce(v.low, h.low, t.low) AS low, coalesce(v.close, h.close, t.close) AS close,
       CASE WHEN v.snapshot_date = v.newest THEN 'daily' WHEN v.symbol IS NOT NULL THEN 'older'
            WHEN h.symbol IS NOT NULL THEN 'hourly' WHEN t.symbol IS NOT NULL THEN 'trades' ELSE 'missing' END AS source
FROM calendar LEFT JOIN vendor v USING (symbol, day) LEFT JOIN hourly h USING (symbol, day) LEFT JOIN traded t USING (symbol, day)
"""

SIMILAR_PAST_PATTERNS_SQL = f"""
WITH c AS (
  SELECT symbol, open_time, close, row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS n
  FROM ({CLEAN_DAILY_SERIES_SQL}) WHERE close > 0
), p AS (SELECT symbol, max(n) - 19 AS p FROM c GROUP BY symbol HAVING max(n) >= 20),
cand AS (
  SELECT a.symbol, a.n AS s, sqrt(sum((ln(b.close / a.close) - ln(q.close / f.close)) ** 2)) AS distance
  FROM p JOIN c a ON a.symbol = p.symbol AND a.n + 25 <= p.p
  JOIN c b ON b.symbol = a.symbol AND b.n BETWEEN a.n AND a.n + 19
  JOIN c q ON q.symbol = a.symbol AND q.n = p.p + b.n - a.n
  JOIN c f ON f.symbol = a.symbol AND f.n = p.p
  GROUP BY a.symbol, a.n
), best AS (
  SELECT x.*, row_number() OVER (PARTITION BY symbol ORDER BY distance, s) AS rank FROM cand x
  WHERE NOT EXISTS (SELECT 1 FROM cand y WHERE y.symbol = x.symbol AND abs(y.s - x.s) < 20
                    AND (y.distance < x.distance OR (y.distance = x.distance AND y.s < x.s)))
)
SELECT best.symbol, CAST(rank AS INTEGER) AS rank, a.open_time AS match_start, e.open_time AS match_end, distance,
       h.close / e.close - 1 AS next_return
FROM best JOIN c a ON a.symbol = best.symbol AND a.n = s JOIN c e ON e.symbol = best.symbol AND e.n = s + 19
JOIN c h ON h.symbol = best.symbol AND h.n = s + 24 WHERE rank <= 5
"""
