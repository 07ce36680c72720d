"""Edge rules with rows worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wickline.functions.timecols import parse_candle_time
from wickline.operators import models, trades
from wickline.plans import daily_job


def test_missing_price_column_is_reported_before_any_work(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/ohlc_rows.parquet").drop("low").limit(5).write.parquet(f"{scratch}/ohlc_rows.parquet")
    spark.sparkContext.setJobGroup("missing-column", "missing column")
    try:
        with pytest.raises(ValueError, match="low"):
            daily_job.daily_range(spark, scratch)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("missing-column")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 1  # reading the file's schema
    assert os.listdir(scratch) == ["ohlc_rows.parquet"]


def test_utc_suffix_needs_a_time(spark):
    rows = [("2026-06-30 UTC",), ("2026-06-30",), ("2026-06-30 00:00:00 UTC",)]
    got = spark.createDataFrame(rows, "t string").select(F.unix_seconds(parse_candle_time("t")).alias("s")).collect()
    assert [r.s for r in got] == [None, 1782777600, 1782777600]


def test_zero_median_gives_no_ratio(spark):
    at = dt.datetime(2026, 6, 1, 10)
    rows = [(1, "A", 0.0, at), (2, "A", 0.0, at), (3, "A", 5.0, at)]
    ticks = trades.bad_ticks(spark.createDataFrame(rows, "trade_id long, symbol string, price double, trade_time timestamp"))
    assert [(r.trade_id, r.median_price, r.ratio) for r in ticks.collect()] == [(3, 0.0, None)]


def test_targets_come_from_the_next_day_alone(spark):
    rows = [("A", dt.datetime(2026, 6, d), 1.0, 3.0, 1.0, 2.0) for d in (1, 2, 4)]
    candles = spark.createDataFrame(rows, "symbol string, open_time timestamp, open double, high double, low double, close double")
    got = models.daily_features(candles).orderBy("open_time").collect()
    assert [r.next_green for r in got] == [1.0, None, None]
