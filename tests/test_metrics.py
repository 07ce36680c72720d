"""The six candle metrics on hand-made rows, with ANSI mode on and off."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wickline.functions import metrics as M
from wickline.operators.candles import daily_range, declare_non_nullable
from wickline.operators.validation import require_columns

# Hand-made candles: (case, open, high, low, close) and the expected metrics
# (avg_price, price_range, price_range_pct, vwap, candle_color, volatility_level).
GOLDEN = [
    ("quiet rise", 100, 102, 100, 101, 100.5, 2.0, 2.0, 100.75, "Green", "Low"),
    ("exactly 3%", 102, 103, 100, 101, 101.5, 3.0, 3.0, 101.5, "Red", "Medium"),
    ("7% just above", 101, 107, 100, 106, 103.5, 7.0, 7.000000000000001, 103.5, "Green", "High"),
    ("3% just below", 30, 30.9, 30, 30.5, 30.25, 0.8999999999999986, 2.9999999999999956, 30.35, "Green", "Low"),
    ("7% just below", 10, 10.7, 10, 10.5, 10.25, 0.6999999999999993, 6.999999999999992, 10.3, "Green", "Medium"),
    ("flat", 100, 100, 100, 100, 100.0, 0.0, 0.0, 100.0, "Red", "Low"),
    ("crash", 120, 125, 100, 101, 110.5, 25.0, 25.0, 111.5, "Red", "High"),
    ("high below low", 95, 90, 100, 96, 95.5, -10.0, -10.0, 95.25, "Green", "Low"),
    ("negative low", 5, 10, -10, 1, 3.0, 20.0, -200.0, 1.5, "Red", "Low"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_golden_rows_exact(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [(c, float(o), float(h), float(lo), float(cl)) for c, o, h, lo, cl, *_ in GOLDEN]
        df = spark.createDataFrame(rows, "case string, open double, high double, low double, close double")
        df = df.withColumn("symbol", F.lit("X")).withColumn("interval", F.lit("1d")).withColumn(
            "open_time", F.lit("2026-01-01").cast("timestamp")
        )
        out = df.select("case", *M.metric_columns()).collect()
        got = {r.case: r for r in out}
        for c, *_, avg, rng, pct, vw, color, level in GOLDEN:
            r = got[c]
            assert (r.avg_price, r.price_range, r.price_range_pct, r.vwap) == (avg, rng, pct, vw), c
            assert (r.candle_color, r.volatility_level) == (color, level), c
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_level_edges_null_and_nan(spark):
    df = spark.createDataFrame([(3.0,), (7.0,), (None,), (float("nan"),)], "p double")
    assert [r[0] for r in df.select(M.volatility_level("p")).collect()] == ["Medium", "High", "High", "High"]


def test_nan_close_is_green_with_nan_prices(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0, float("nan"))], "open double, high double, low double, close double")
    r = df.select(M.candle_color("open", "close").alias("c"), M.avg_price("open", "close").alias("a"), M.vwap("open", "high", "low", "close").alias("v")).first()
    assert r.c == "Green" and math.isnan(r.a) and math.isnan(r.v)


def test_large_integer_prices_do_not_overflow(spark):
    df = spark.createDataFrame([(2000000000, 2000000000, 2000000000, 2000000000)], "open int, high int, low int, close int")
    assert df.select(M.vwap("open", "high", "low", "close")).first()[0] == 2.0e9


def test_zero_low_gives_null_pct_and_rejects_series(spark):
    rows = [("A", "1d", "2026-01-01", 1.0, 2.0, 0.0, 1.5), ("A", "1d", "2026-01-02", 1.0, 2.0, 1.0, 1.5), ("B", "1d", "2026-01-01", 1.0, 2.0, 1.0, 1.5)]
    df = spark.createDataFrame(rows, "symbol string, interval string, t string, open double, high double, low double, close double")
    df = df.withColumn("open_time", F.col("t").cast("timestamp"))
    m, report = daily_range(df)
    assert {r.symbol for r in m.collect()} == {"B"}
    rep = report.collect()
    assert [(r.symbol, r.null_column, r.null_rows) for r in rep] == [("A", "price_range_pct", 1)]


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1.0,)], "low double")
    with pytest.raises(ValueError, match="Open time"):
        require_columns(df)
    df2 = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0)], "`Open time` double, Open double, low double, Close double")
    with pytest.raises(ValueError, match="'High'"):
        require_columns(df2)


def test_declared_schema_is_non_nullable_and_null_fails(spark):
    rows = [("A", "1d", None, 1.0, 1.0, 1.0, 1.0, "Red", "Low")]
    schema = "symbol string, interval string, date timestamp, avg_price double, price_range double, price_range_pct double, vwap double, candle_color string, volatility_level string"
    df = spark.createDataFrame(rows, schema)
    out = declare_non_nullable(df)
    assert all(not f.nullable for f in out.schema.fields)
    with pytest.raises(Exception, match="date"):
        out.collect()


def test_metrics_plan_is_one_codegen_stage_without_python(spark, sf001):
    from wickline.plans import dashboard

    plan = dashboard.metrics_on_date(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange hashpartitioning" not in plan
    assert "PushedFilters: [IsNotNull(interval), IsNotNull(open_time), EqualTo(interval,1d)" in plan
