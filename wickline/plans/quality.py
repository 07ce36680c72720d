"""Data-quality queries over the raw candle table, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import quality as QA
from wickline.sources.tables import ohlc_rows


def duplicate_candle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles repeated within one snapshot, exact repeats told from conflicting versions."""
    return QA.duplicate_candles(ohlc_rows(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles added, removed or revised between the two newest snapshots of every series."""
    return QA.snapshot_diff(ohlc_rows(spark, data_dir))


def ohlc_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-snapshot candles whose prices contradict each other."""
    return QA.ohlc_consistency(ohlc_rows(spark, data_dir))


# DuckDB SQL over the raw tables registered as views under
# their own names. DuckDB's GROUP BY and DISTINCT also treat NULL = NULL and NaN = NaN.
DUPLICATE_CANDLE_REPORT_SQL = """
SELECT symbol, interval, snapshot_date, open_time, count(*) AS rows,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       CASE WHEN count(DISTINCT (open, high, low, close, volume)) = 1 THEN 'exact' ELSE 'conflict' END AS kind
FROM ohlc_rows WHERE open_time IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

SNAPSHOT_DIFF_SQL = """
WITH snaps AS (
  SELECT symbol, interval, snapshot_date,
         row_number() OVER (PARTITION BY symbol, interval ORDER BY snapshot_date DESC) AS k
  FROM (SELECT DISTINCT symbol, interval, snapshot_date FROM ohlc_rows WHERE open_time IS NOT NULL)
), pairs AS (
  SELECT symbol, interval, max(snapshot_date) AS newer_snapshot, min(snapshot_date) AS older_snapshot
  FROM snaps WHERE k <= 2 GROUP BY 1, 2 HAVING count(*) = 2
), v AS (
  SELECT DISTINCT o.symbol, o.interval, p.older_snapshot, p.newer_snapshot, o.open_time,
         o.snapshot_date = p.newer_snapshot AS is_new, o.open, o.high, o.low, o.close, o.volume
  FROM ohlc_rows o JOIN pairs p ON o.symbol = p.symbol AND o.interval = p.interval
  WHERE o.open_time IS NOT NULL AND o.snapshot_date IN (p.newer_snapshot, p.older_snapshot)
), t AS (
  SELECT symbol, interval, older_snapshot, newer_snapshot, open_time, open, high, low, close, volume,
         max(CAST(is_new AS INTEGER)) AS in_new, max(CAST(NOT is_new AS INTEGER)) AS in_old
  FROM v GROUP BY ALL
), s AS (
  SELECT symbol, interval, older_snapshot, newer_snapshot, open_time,
         sum(in_new) AS n_new, sum(in_old) AS n_old, sum(in_new * in_old) AS n_both
  FROM t GROUP BY ALL
)
SELECT symbol, interval, older_snapshot, newer_snapshot, open_time,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'revised' END AS change
FROM s WHERE NOT (n_new = n_both AND n_old = n_both)
"""

OHLC_CONSISTENCY_CHECK_SQL = """
WITH newest AS (
  SELECT o.* FROM ohlc_rows o
  JOIN (SELECT symbol, interval, max(snapshot_date) AS s FROM ohlc_rows GROUP BY 1, 2) x
    ON o.symbol = x.symbol AND o.interval = x.interval AND o.snapshot_date = x.s
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
), p AS (
  SELECT symbol, interval, open_time,
         CASE WHEN isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN ['nan_price']
              ELSE list_filter([
                CASE WHEN high < low THEN 'high_below_low' END,
                CASE WHEN high < greatest(open, close) THEN 'high_below_body' END,
                CASE WHEN low > least(open, close) THEN 'low_above_body' END,
                CASE WHEN low <= 0 THEN 'nonpositive_low' END], lambda x: x IS NOT NULL) END AS problems
  FROM newest
)
SELECT * FROM p WHERE len(problems) > 0
"""
