"""Dashboard and trader screens over the daily metrics table.

Each query is a function of ``(spark, data_dir)``: it reads the raw candle
table of the data folder, derives the daily metrics (the '1d' rows of
daily_range over the newest snapshots) and applies one screen or
aggregation. Parameters default to the values the dashboard uses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import screens as S
from wickline.operators.candles import daily_metrics
from wickline.plans.daily_job import DAILY_RANGE_SQL, publish_partitioned_metrics, published_with_period
from wickline.session import work_folder
from wickline.sources.tables import ohlc_rows
from wickline.sources.warehouse import Warehouse


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics m: '1d' rows of daily_range over the newest snapshots."""
    return daily_metrics(ohlc_rows(spark, data_dir))


def published_daily(spark: SparkSession, warehouse: str, table: str = "daily_range_partitioned") -> DataFrame:
    """The daily rows of a published metrics table, with its ``period`` partition column.

    Every screen in ``wickline.operators.screens`` accepts this frame: date
    ranges then prune partition folders, and the helper column is dropped
    from results. This is the read path for a deployed dashboard.
    """
    return published_with_period(Warehouse(spark, warehouse), table).where(F.col("interval") == "1d")


def published_screens(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The date and volatility screens, answered from the published table; one row per screen and row it selects.

    The metrics are computed and published once. Every screen then reads only
    the partitions of its dates.
    """
    warehouse = warehouse or work_folder(spark, "warehouse")
    publish_partitioned_metrics(spark, data_dir, warehouse)
    p = published_daily(spark, warehouse)
    this_year, june = S.year_bounds(2026), S.month_bounds(2026, 6)
    screens = {
        "metrics_on_date": S.metrics_on(p, "2026-06-18"),
        "volatility_on_date": S.metrics_on(p, "2026-06-18"),
        "metrics_in_range": S.metrics_between(p, "2026-04-01", "2026-07-01"),
        "green_days_in_year": S.screen(p, "Green", None, *this_year),
        "high_volatility_green_days": S.screen(p, "Green", "High"),
        "low_volatility_month_trend": S.screen(p, None, "Low", *june),
        "high_volatility_range_pct": S.screen(p, None, "High", *this_year),
    }
    return reduce(DataFrame.unionByName, [rows.select(F.lit(n).alias("screen"), "*") for n, rows in screens.items()])


PUBLISHED_SCREENS_SQL = f"""
WITH p AS (SELECT * FROM ({DAILY_RANGE_SQL.strip().rstrip(";")}) WHERE "interval" = '1d'),
screens(screen, first_day, end_day, color, level) AS (VALUES
  ('metrics_on_date', DATE '2026-06-18', DATE '2026-06-19', NULL, NULL),
  ('volatility_on_date', DATE '2026-06-18', DATE '2026-06-19', NULL, NULL),
  ('metrics_in_range', DATE '2026-04-01', DATE '2026-07-01', NULL, NULL),
  ('green_days_in_year', DATE '2026-01-01', DATE '2027-01-01', 'Green', NULL),
  ('high_volatility_green_days', NULL, NULL, 'Green', 'High'),
  ('low_volatility_month_trend', DATE '2026-06-01', DATE '2026-07-01', NULL, 'Low'),
  ('high_volatility_range_pct', DATE '2026-01-01', DATE '2027-01-01', NULL, 'High'))
SELECT screen, p.* FROM screens JOIN p
  ON (first_day IS NULL OR (p.date >= first_day AND p.date < end_day))
 AND (color IS NULL OR candle_color = color) AND (level IS NULL OR volatility_level = level)
"""


def metrics_on_date(spark: SparkSession, data_dir: str, day: str = "2026-06-18") -> DataFrame:
    """Every pair's metrics for one UTC calendar day."""
    return S.metrics_on(metrics(spark, data_dir), day)


def metrics_in_range(
    spark: SparkSession, data_dir: str, start: str = "2026-04-01", end: str = "2026-07-01"
) -> DataFrame:
    """Every pair's metrics for a half-open date range, such as a quarter."""
    return S.metrics_between(metrics(spark, data_dir), start, end)


def volatility_on_date(spark: SparkSession, data_dir: str, day: str = "2026-06-18") -> DataFrame:
    """Each pair's percentage range and volatility level on one day."""
    return S.volatility_on(metrics(spark, data_dir), day)


def green_days_in_year(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Green days of a year for every pair, for backtesting."""
    start, end = S.year_bounds(year)
    return S.screen(metrics(spark, data_dir), color="Green", start=start, end=end)


def high_volatility_green_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that are both High volatility and Green, over the whole history."""
    return S.screen(metrics(spark, data_dir), color="Green", level="High")


def low_volatility_month_trend(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 6
) -> DataFrame:
    """Average price and percentage range on the Low days of one month, by symbol and time."""
    start, end = S.month_bounds(year, month)
    rows = S.screen(metrics(spark, data_dir), level="Low", start=start, end=end)
    return rows.select("symbol", "date", "avg_price", "price_range_pct").orderBy("symbol", "date")


def high_volatility_range_pct(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Percentage range on the High volatility days of a year."""
    start, end = S.year_bounds(year)
    rows = S.screen(metrics(spark, data_dir), level="High", start=start, end=end)
    return rows.select("symbol", "date", "price_range_pct")


def volatility_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's days per volatility level and their share."""
    return S.volatility_distribution(metrics(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Each pair's average price in time order."""
    return S.price_trend(metrics(spark, data_dir), start, end)


def volatility_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility distribution per pair and calendar year, with Green-day counts."""
    return S.volatility_by_year(metrics(spark, data_dir))


def color_level_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day counts over every combination of pair, colour and level, with all subtotals."""
    return S.color_level_cube(metrics(spark, data_dir))


def range_pct_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of each pair's daily percentage range in one-point buckets."""
    return S.range_pct_histogram(metrics(spark, data_dir))


def approx_range_pct_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each pair's daily percentage range."""
    return S.approx_range_pct_percentiles(metrics(spark, data_dir))


# DuckDB SQL stating what each screen returns, over the
# raw tables registered as views under their own names. DAILY_METRICS_SQL is
# the shared prefix that defines m.
DAILY_METRICS_SQL = """
WITH d AS (SELECT * FROM ohlc_rows WHERE interval = '1d'),
newest AS (
  SELECT d.* FROM d
  JOIN (SELECT symbol, max(snapshot_date) AS snapshot_date FROM d GROUP BY symbol) s
    ON d.symbol = s.symbol AND d.snapshot_date = s.snapshot_date
),
m0 AS (
  SELECT symbol, interval, open_time AS date,
         (open + close) / 2 AS avg_price,
         high - low AS price_range,
         (high - low) / NULLIF(low, 0) * 100 AS price_range_pct,
         (open + high + low + close) / 4 AS vwap,
         CASE WHEN close > open THEN 'Green' ELSE 'Red' END AS candle_color
  FROM newest
),
m1 AS (
  SELECT *, CASE WHEN price_range_pct < 3 THEN 'Low'
                 WHEN price_range_pct < 7 THEN 'Medium' ELSE 'High' END AS volatility_level
  FROM m0
),
m AS (
  SELECT * FROM m1 a
  WHERE NOT EXISTS (
    SELECT 1 FROM m1 b
    WHERE b.symbol = a.symbol AND b.interval = a.interval
      AND (b.date IS NULL OR b.avg_price IS NULL OR b.price_range IS NULL
           OR b.price_range_pct IS NULL OR b.vwap IS NULL))
)
"""

METRICS_ON_DATE_SQL = DAILY_METRICS_SQL + """
SELECT * FROM m WHERE date >= TIMESTAMPTZ '2026-06-18 00:00:00+00' AND date < TIMESTAMPTZ '2026-06-19 00:00:00+00'
"""

METRICS_IN_RANGE_SQL = DAILY_METRICS_SQL + """
SELECT * FROM m WHERE date >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""

VOLATILITY_ON_DATE_SQL = DAILY_METRICS_SQL + """
SELECT symbol, date, price_range_pct, volatility_level FROM m
WHERE date >= TIMESTAMPTZ '2026-06-18 00:00:00+00' AND date < TIMESTAMPTZ '2026-06-19 00:00:00+00'
"""

GREEN_DAYS_IN_YEAR_SQL = DAILY_METRICS_SQL + """
SELECT * FROM m WHERE candle_color = 'Green'
  AND date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND date < TIMESTAMPTZ '2027-01-01 00:00:00+00'
"""

HIGH_VOLATILITY_GREEN_DAYS_SQL = DAILY_METRICS_SQL + """
SELECT * FROM m WHERE volatility_level = 'High' AND candle_color = 'Green'
"""

LOW_VOLATILITY_MONTH_TREND_SQL = DAILY_METRICS_SQL + """
SELECT symbol, date, avg_price, price_range_pct FROM m
WHERE volatility_level = 'Low'
  AND date >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-07-01 00:00:00+00'
ORDER BY symbol, date
"""

HIGH_VOLATILITY_RANGE_PCT_SQL = DAILY_METRICS_SQL + """
SELECT symbol, date, price_range_pct FROM m
WHERE volatility_level = 'High'
  AND date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND date < TIMESTAMPTZ '2027-01-01 00:00:00+00'
"""

VOLATILITY_DISTRIBUTION_SQL = DAILY_METRICS_SQL + """
SELECT symbol, volatility_level, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share
FROM m GROUP BY symbol, volatility_level
"""

PRICE_TREND_SQL = DAILY_METRICS_SQL + """
SELECT symbol, date, avg_price FROM m ORDER BY symbol, date
"""

VOLATILITY_BY_YEAR_SQL = DAILY_METRICS_SQL + """
SELECT symbol, CAST(year(date) AS INTEGER) AS year, volatility_level, count(*) AS days,
       count(*) FILTER (WHERE candle_color = 'Green') AS green_days,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol, year(date)) AS share
FROM m GROUP BY symbol, year(date), volatility_level
"""

COLOR_LEVEL_CUBE_SQL = DAILY_METRICS_SQL + """
SELECT symbol, candle_color, volatility_level, count(*) AS days
FROM m GROUP BY CUBE (symbol, candle_color, volatility_level)
"""

RANGE_PCT_HISTOGRAM_SQL = DAILY_METRICS_SQL + """
SELECT symbol,
       CAST(CASE WHEN price_range_pct < 0 THEN -1 WHEN price_range_pct >= 50 THEN 50
                 ELSE floor(price_range_pct) END AS INTEGER) AS bucket,
       count(*) AS days
FROM m WHERE NOT isnan(price_range_pct)
GROUP BY 1, 2
"""
