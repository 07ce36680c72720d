"""Model queries over the clean daily series, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import models as MD
from wickline.operators.candles import clean_daily_series
from wickline.sources.tables import ohlc_rows


def next_day_color_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression predicting a Green next day, trained on earlier days, scoring every day."""
    return MD.next_day_color(clean_daily_series(ohlc_rows(spark, data_dir)))


def volatility_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days grouped into volatility regimes by k-means on percentage range and absolute return."""
    return MD.volatility_regimes(clean_daily_series(ohlc_rows(spark, data_dir)))


def next_day_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pair linear forecast of the next day's percentage range for every day."""
    return MD.next_day_range(clean_daily_series(ohlc_rows(spark, data_dir)))
