"""Time-series queries over the clean daily series of every pair.

Each query is a function of ``(spark, data_dir)`` that reads the raw candle
table, builds the clean daily series C (one candle per pair and UTC day from
the newest snapshot) and applies one analytic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.timecols import utc_day
from wickline.operators import series as TS
from wickline.operators import stats as ST
from wickline.operators.candles import clean_daily_series as _clean, clean_series

from wickline.sources.tables import ohlc_rows

# The pair the busiest-pair comparisons use as their base.
BASE_SYMBOL = "ORBUSDQ"


def clean_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean daily candle per pair and day from the newest snapshot."""
    return _clean(ohlc_rows(spark, data_dir))


def _c(spark, data_dir) -> DataFrame:
    return clean_daily_series(spark, data_dir)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close simple and log returns of every pair."""
    return TS.daily_returns(_c(spark, data_dir))


def rolling_volatility_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-candle mean percentage range and log-return volatility."""
    return TS.rolling_volatility(_c(spark, data_dir), 30)


def moving_average_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """7- and 30-candle moving averages of close and their crosses."""
    return TS.moving_average_crossover(_c(spark, data_dir), 7, 30)


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-candle exponential moving average of close."""
    return TS.ema(_c(spark, data_dir), 20)


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-candle average true range with Wilder smoothing."""
    return TS.average_true_range(_c(spark, data_dir), 14)


def volatility_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days with the same volatility level."""
    return TS.volatility_streaks(_c(spark, data_dir))


def longest_green_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's longest run of consecutive Green days."""
    return TS.longest_green_streak(_c(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's largest peak-to-trough fall in close."""
    return TS.max_drawdown(_c(spark, data_dir))


def all_time_high_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a pair closed at a new all-time high."""
    return TS.all_time_high_days(_c(spark, data_dir))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days in every pair's daily history."""
    return TS.gap_report(_c(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of the Green, High-volatility buy signal on every pair, beside simply holding it."""
    return TS.signal_backtest(_c(spark, data_dir))


def range_pct_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose percentage range is far above the pair's previous 90 days."""
    return TS.range_pct_anomalies(_c(spark, data_dir))


def volatility_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day volatility level transition counts and probabilities per pair."""
    return TS.volatility_transition_matrix(_c(spark, data_dir))


def volatility_regime_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run share of each volatility level from transitions pooled over all pairs."""
    return ST.stationary_distribution(TS.level_transitions(_c(spark, data_dir)))


def weekly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candles resampled into Monday-based weekly candles."""
    return TS.weekly_candles(_c(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly candle, Green days and High days of every pair."""
    return TS.monthly_summary(_c(spark, data_dir))


def volatility_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility level counts by day of week per pair."""
    return TS.volatility_by_weekday(_c(spark, data_dir))


def top_range_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's ten widest days by percentage range."""
    return TS.top_range_days(_c(spark, data_dir), 10)


def price_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line trend of average price per pair and month."""
    return TS.price_trend_slope(_c(spark, data_dir))


def return_correlation_with_hot(spark: SparkSession, data_dir: str, base: str = BASE_SYMBOL) -> DataFrame:
    """Correlation of every pair's daily returns with the busiest pair's."""
    return ST.correlation_with(daily_returns(spark, data_dir), base)


def market_beta(spark: SparkSession, data_dir: str, base: str = BASE_SYMBOL) -> DataFrame:
    """Beta and alpha of every pair's daily returns against the busiest pair's."""
    return ST.beta_against(daily_returns(spark, data_dir), base)


def interval_rollup(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Roll clean hourly candles up to fully covered UTC days and compare with daily candles."""
    days = hourly.groupBy("symbol", utc_day("open_time").alias("day")).agg(
        F.count(F.lit(1)).alias("_hours"),
        F.min_by("open", "open_time").alias("rolled_open"),
        F.max("high").alias("rolled_high"),
        F.min("low").alias("rolled_low"),
        F.max_by("close", "open_time").alias("rolled_close"),
    ).where(F.col("_hours") == 24)
    d = daily.select(
        "symbol",
        utc_day("open_time").alias("day"),
        F.col("open").alias("daily_open"),
        F.col("high").alias("daily_high"),
        F.col("low").alias("daily_low"),
        F.col("close").alias("daily_close"),
    )
    j = days.join(d, ["symbol", "day"], "inner")
    matches = (
        (F.col("rolled_open") == F.col("daily_open"))
        & (F.col("rolled_high") == F.col("daily_high"))
        & (F.col("rolled_low") == F.col("daily_low"))
        & (F.col("rolled_close") == F.col("daily_close"))
    )
    return j.select(
        "symbol", "day", "rolled_open", "rolled_high", "rolled_low", "rolled_close",
        "daily_open", "daily_high", "daily_low", "daily_close", matches.alias("matches"),
    )


def interval_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check hourly vendor candles against the daily vendor candle on fully covered days."""
    raw = ohlc_rows(spark, data_dir)
    return interval_rollup(clean_series(raw, "1h"), _clean(raw))




# DuckDB SQL over the raw tables registered as views under
# their own names. CLEAN_SERIES_SQL is the shared prefix that defines C.
CLEAN_SERIES_SQL = """
WITH d AS (SELECT * FROM ohlc_rows WHERE interval = '1d'),
newest AS (
  SELECT d.* FROM d
  JOIN (SELECT symbol, max(snapshot_date) AS s FROM d GROUP BY symbol) x
    ON d.symbol = x.symbol AND d.snapshot_date = x.s
),
valid AS (
  SELECT * FROM newest
  WHERE open_time IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
),
C AS (
  SELECT symbol, open_time, open, high, low, close, volume, number_of_trades AS trade_count
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, open_time
      ORDER BY close DESC, open DESC, high DESC, low DESC, volume DESC NULLS LAST,
               number_of_trades DESC NULLS LAST) AS rn
    FROM valid)
  WHERE rn = 1
),
P AS (
  SELECT *, lag(close) OVER w AS prev_close, lag(open_time) OVER w AS prev_time,
         row_number() OVER w AS rn,
         (high - low) / NULLIF(low, 0) * 100 AS pct
  FROM C WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
),
L AS (
  SELECT *, CASE WHEN pct < 3 THEN 'Low' WHEN pct < 7 THEN 'Medium' ELSE 'High' END AS volatility_level,
         CASE WHEN close > open THEN 'Green' ELSE 'Red' END AS candle_color,
         lag(CASE WHEN pct < 3 THEN 'Low' WHEN pct < 7 THEN 'Medium' ELSE 'High' END)
           OVER (PARTITION BY symbol ORDER BY open_time) AS prev_level,
         lag(CASE WHEN close > open THEN 'Green' ELSE 'Red' END)
           OVER (PARTITION BY symbol ORDER BY open_time) AS prev_color,
         epoch_us(open_time) - epoch_us(prev_time) = 86400000000 AS next_day
  FROM P
),
R AS (
  SELECT symbol, open_time, prev_close, prev_time,
         CAST((epoch_us(open_time) - epoch_us(prev_time)) // 86400000000 AS INTEGER) AS gap_days,
         close / NULLIF(prev_close, 0) - 1 AS ret,
         CASE WHEN close / NULLIF(prev_close, 0) > 0 THEN ln(close / NULLIF(prev_close, 0)) END AS log_ret
  FROM P WHERE prev_time IS NOT NULL
)
"""

CLEAN_DAILY_SERIES_SQL = CLEAN_SERIES_SQL + "SELECT * FROM C"

DAILY_RETURNS_SQL = CLEAN_SERIES_SQL + """
SELECT symbol, open_time, prev_close, gap_days, ret, log_ret FROM R
"""

ROLLING_VOLATILITY_30D_SQL = CLEAN_SERIES_SQL + """
SELECT P.symbol, P.open_time,
       CAST(count(*) OVER w AS INTEGER) AS window_rows,
       avg(P.pct) OVER w AS avg_range_pct,
       CASE WHEN count(R.log_ret) OVER w >= 2 THEN stddev_samp(R.log_ret) OVER w END AS ret_stddev
FROM P LEFT JOIN R ON P.symbol = R.symbol AND P.open_time = R.open_time
WINDOW w AS (PARTITION BY P.symbol ORDER BY P.open_time ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGE_CROSSOVER_SQL = CLEAN_SERIES_SQL + """
, S AS (
  SELECT symbol, open_time, close,
         CASE WHEN count(*) OVER w7 = 7 THEN avg(close) OVER w7 END AS sma_7,
         CASE WHEN count(*) OVER w30 = 30 THEN avg(close) OVER w30 END AS sma_30
  FROM C
  WINDOW w7 AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), T AS (
  SELECT *, lag(sma_7) OVER w AS p7, lag(sma_30) OVER w AS p30
  FROM S WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
)
SELECT symbol, open_time, close, sma_7, sma_30,
       CASE WHEN sma_7 IS NOT NULL AND sma_30 IS NOT NULL AND p7 IS NOT NULL AND p30 IS NOT NULL
                 AND p7 <= p30 AND sma_7 > sma_30 THEN 'golden_cross'
            WHEN sma_7 IS NOT NULL AND sma_30 IS NOT NULL AND p7 IS NOT NULL AND p30 IS NOT NULL
                 AND p7 >= p30 AND sma_7 < sma_30 THEN 'death_cross' END AS signal
FROM T
"""

VOLATILITY_STREAKS_SQL = CLEAN_SERIES_SQL + """
, G AS (
  SELECT *, sum(CASE WHEN prev_time IS NULL OR prev_level <> volatility_level OR NOT next_day THEN 1 ELSE 0 END)
             OVER (PARTITION BY symbol ORDER BY open_time) AS run_id
  FROM L
)
SELECT symbol, volatility_level, min(open_time) AS start_time, max(open_time) AS end_time,
       CAST(count(*) AS INTEGER) AS days
FROM G GROUP BY symbol, run_id, volatility_level
"""

LONGEST_GREEN_STREAK_SQL = CLEAN_SERIES_SQL + """
, G AS (
  SELECT *, sum(CASE WHEN prev_time IS NULL OR prev_color <> candle_color OR NOT next_day THEN 1 ELSE 0 END)
             OVER (PARTITION BY symbol ORDER BY open_time) AS run_id
  FROM L
), Runs AS (
  SELECT symbol, min(open_time) AS start_time, max(open_time) AS end_time, CAST(count(*) AS INTEGER) AS days
  FROM G WHERE candle_color = 'Green' GROUP BY symbol, run_id
)
SELECT symbol, start_time, end_time, days FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY days DESC, start_time) AS k FROM Runs)
WHERE k = 1
"""

ALL_TIME_HIGH_DAYS_SQL = CLEAN_SERIES_SQL + """
SELECT symbol, open_time, close, previous_high FROM (
  SELECT symbol, open_time, close,
         max(close) OVER (PARTITION BY symbol ORDER BY open_time
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high
  FROM C)
WHERE previous_high IS NULL OR close > previous_high
"""

GAP_REPORT_SQL = CLEAN_SERIES_SQL + """
SELECT symbol, CAST(prev_day + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(day - prev_day - 1 AS INTEGER) AS missing_days
FROM (
  SELECT symbol, CAST(open_time AS DATE) AS day,
         lag(CAST(open_time AS DATE)) OVER (PARTITION BY symbol ORDER BY open_time) AS prev_day
  FROM C)
WHERE prev_day IS NOT NULL AND day - prev_day > 1
"""

SIGNAL_BACKTEST_SQL = CLEAN_SERIES_SQL + """
, N AS (
  SELECT symbol, open_time AS entry_time, lead(open_time) OVER w AS exit_time, close AS entry_price,
         lead(close) OVER w AS exit_price, first_value(close) OVER w AS first_close,
         close > open AND coalesce((high - low) / NULLIF(low, 0) * 100 >= 7, true) AS buy
  FROM C WHERE close > 0 WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
)
SELECT symbol, entry_time, exit_time, entry_price, exit_price, exit_price / entry_price - 1 AS trade_return,
       exp(sum(ln(exit_price / entry_price)) OVER (PARTITION BY symbol ORDER BY entry_time)) AS equity,
       exit_price / first_close AS hold_equity
FROM N WHERE buy AND exit_time IS NOT NULL
"""

RANGE_PCT_ANOMALIES_SQL = CLEAN_SERIES_SQL + """
SELECT symbol, open_time, pct, baseline_mean, baseline_sd,
       (pct - baseline_mean) / NULLIF(baseline_sd, 0) AS z
FROM (
  SELECT symbol, open_time, pct,
         count(pct) OVER w AS n, avg(pct) OVER w AS baseline_mean,
         CASE WHEN count(pct) OVER w >= 2 THEN stddev_samp(pct) OVER w END AS baseline_sd
  FROM (SELECT * FROM P WHERE pct IS NOT NULL)
  WINDOW w AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING))
WHERE n >= 30 AND pct > baseline_mean + 3 * baseline_sd
"""

VOLATILITY_TRANSITION_MATRIX_SQL = CLEAN_SERIES_SQL + """
SELECT symbol, prev_level AS from_level, volatility_level AS to_level, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol, prev_level) AS probability
FROM L WHERE prev_time IS NOT NULL AND next_day
GROUP BY symbol, prev_level, volatility_level
"""

WEEKLY_CANDLES_SQL = CLEAN_SERIES_SQL + """
SELECT symbol, CAST(date_trunc('week', open_time) AS DATE) AS week_start,
       arg_min(open, open_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, open_time) AS close, sum(volume) AS volume, CAST(count(*) AS INTEGER) AS days
FROM C GROUP BY 1, 2
"""

MONTHLY_SUMMARY_SQL = CLEAN_SERIES_SQL + """
SELECT symbol, CAST(date_trunc('month', open_time) AS DATE) AS month,
       arg_min(open, open_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, open_time) AS close, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (WHERE candle_color = 'Green') AS INTEGER) AS green_days,
       CAST(count(*) FILTER (WHERE volatility_level = 'High') AS INTEGER) AS high_days,
       avg(pct) AS avg_range_pct
FROM L GROUP BY 1, 2
"""

VOLATILITY_BY_WEEKDAY_SQL = CLEAN_SERIES_SQL + """
SELECT symbol, CAST(isodow(open_time) AS INTEGER) AS weekday, volatility_level, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol, isodow(open_time)) AS share
FROM L GROUP BY symbol, isodow(open_time), volatility_level
"""

TOP_RANGE_DAYS_SQL = CLEAN_SERIES_SQL + """
SELECT symbol, CAST(k AS INTEGER) AS rank, open_time, pct AS price_range_pct, close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY pct DESC, open_time) AS k
  FROM P WHERE pct IS NOT NULL)
WHERE k <= 10
"""

PRICE_TREND_SLOPE_SQL = CLEAN_SERIES_SQL + """
SELECT symbol, month, CAST(n AS INTEGER) AS days, slope,
       my + slope * (x0 - mx) AS intercept_at_start,
       slope / NULLIF(my, 0) * 100 AS slope_pct
FROM (
  SELECT symbol, CAST(date_trunc('month', open_time) AS DATE) AS month, count(*) AS n,
         avg(epoch_us(open_time) / 86400000000.0) AS mx, avg((open + close) / 2) AS my,
         regr_slope((open + close) / 2, epoch_us(open_time) / 86400000000.0) AS slope,
         epoch_us(CAST(date_trunc('month', open_time) AS DATE)::TIMESTAMPTZ) / 86400000000.0 AS x0
  FROM C GROUP BY 1, 2)
WHERE n >= 2
"""

MAX_DRAWDOWN_SQL = CLEAN_SERIES_SQL + """
, X AS (
  SELECT symbol, open_time, close,
         max(close) OVER (PARTITION BY symbol ORDER BY open_time ROWS UNBOUNDED PRECEDING) AS peak
  FROM C WHERE close > 0
), Y AS (SELECT *, (peak - close) / peak AS dd FROM X),
T AS (
  SELECT symbol, max(dd) AS max_drawdown FROM Y GROUP BY symbol
), U AS (
  SELECT T.symbol, T.max_drawdown, min(Y.open_time) AS trough_time
  FROM T JOIN Y ON T.symbol = Y.symbol AND Y.dd = T.max_drawdown GROUP BY 1, 2
), V AS (
  SELECT U.*, Y.peak AS peak_close, Y.close AS trough_close
  FROM U JOIN Y ON U.symbol = Y.symbol AND Y.open_time = U.trough_time
)
SELECT V.symbol, V.max_drawdown, min(Y.open_time) AS peak_time, V.trough_time, V.peak_close, V.trough_close
FROM V JOIN Y ON V.symbol = Y.symbol AND Y.open_time <= V.trough_time AND Y.close = V.peak_close
GROUP BY V.symbol, V.max_drawdown, V.trough_time, V.peak_close, V.trough_close
"""

_PAIRED_RETURNS_SQL = """
, B AS (SELECT open_time, ret AS base_ret FROM R WHERE symbol = 'ORBUSDQ' AND ret IS NOT NULL),
Q AS (
  SELECT R.symbol, count(*) AS common_days, covar_pop(R.ret, B.base_ret) AS cov,
         var_pop(R.ret) AS var_s, var_pop(B.base_ret) AS var_b,
         avg(R.ret) AS mean_s, avg(B.base_ret) AS mean_b
  FROM R JOIN B ON R.open_time = B.open_time
  WHERE R.symbol <> 'ORBUSDQ' AND R.ret IS NOT NULL
  GROUP BY R.symbol HAVING count(*) >= 30
)
"""

RETURN_CORRELATION_WITH_HOT_SQL = CLEAN_SERIES_SQL + _PAIRED_RETURNS_SQL + """
SELECT symbol, common_days,
       CASE WHEN var_s > 0 AND var_b > 0 THEN cov / (sqrt(var_s) * sqrt(var_b)) END AS correlation
FROM Q
"""

MARKET_BETA_SQL = CLEAN_SERIES_SQL + _PAIRED_RETURNS_SQL + """
SELECT symbol, common_days,
       CASE WHEN var_b > 0 THEN cov / var_b END AS beta,
       mean_s - (CASE WHEN var_b > 0 THEN cov / var_b END) * mean_b AS alpha
FROM Q
"""

INTERVAL_ROLLUP_CHECK_SQL = CLEAN_SERIES_SQL + """
, hr AS (SELECT * FROM ohlc_rows WHERE interval = '1h'),
hn AS (
  SELECT hr.* FROM hr JOIN (SELECT symbol, max(snapshot_date) AS s FROM hr GROUP BY symbol) x
    ON hr.symbol = x.symbol AND hr.snapshot_date = x.s
  WHERE open_time IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
),
HC AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, open_time
      ORDER BY close DESC, open DESC, high DESC, low DESC, volume DESC NULLS LAST,
               number_of_trades DESC NULLS LAST) AS k
    FROM hn)
  WHERE k = 1
),
RD AS (
  SELECT symbol, CAST(open_time AS DATE) AS day, count(*) AS hours,
         arg_min(open, open_time) AS rolled_open, max(high) AS rolled_high,
         min(low) AS rolled_low, arg_max(close, open_time) AS rolled_close
  FROM HC GROUP BY 1, 2 HAVING count(*) = 24
)
SELECT RD.symbol, RD.day, rolled_open, rolled_high, rolled_low, rolled_close,
       C.open AS daily_open, C.high AS daily_high, C.low AS daily_low, C.close AS daily_close,
       rolled_open = C.open AND rolled_high = C.high AND rolled_low = C.low AND rolled_close = C.close AS matches
FROM RD JOIN C ON RD.symbol = C.symbol AND RD.day = CAST(C.open_time AS DATE)
"""
