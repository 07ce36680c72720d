"""Physical-plan shapes the design relies on at scale."""

from __future__ import annotations

from wickline.operators import candles
from wickline.plans import dashboard, series, trade_feed
from wickline.sources.tables import ohlc_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_snapshot_and_rejection_are_broadcast_joins(spark, sf001):
    p = _plan(dashboard.metrics(spark, sf001))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p and "LeftAnti" in p
    assert "SortMergeJoin" not in p


def test_screen_pushes_filters_and_prunes_columns(spark, sf001):
    p = _plan(dashboard.volatility_on_date(spark, sf001))
    assert "PushedFilters: [IsNotNull(interval), IsNotNull(open_time), EqualTo(interval,1d)" in p
    scan = next(line for line in p.splitlines() if "FileScan parquet" in line)
    columns = scan.split("[", 1)[1].split("]", 1)[0]
    names = sorted(c.split("#")[0] for c in columns.split(","))
    # The percentage range and level need only high and low.
    assert names == ["high", "interval", "low", "open_time", "snapshot_date", "symbol"]


def test_trade_dedupe_is_hash_aggregated(spark, sf001):
    p = _plan(trade_feed.dedupe_trades(spark, sf001))
    assert "HashAggregate" in p and "SortAggregate" not in p


def test_series_windows_partition_by_symbol_only(spark, sf001):
    p = _plan(series.rolling_volatility_30d(spark, sf001))
    assert "Window" in p
    assert "hashpartitioning(symbol" in p


def test_no_python_in_core_plans(spark, sf001):
    for df in (
        dashboard.metrics_in_range(spark, sf001),
        series.ema_trend(spark, sf001),
        trade_feed.candles_from_trades(spark, sf001),
        trade_feed.bad_tick_detection(spark, sf001),
    ):
        p = _plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_candle_roll_up_is_hash_aggregated(spark, sf001):
    p = _plan(trade_feed.candles_from_trades(spark, sf001))
    assert "HashAggregate" in p and "SortAggregate" not in p


def test_trade_order_key_orders_like_time_then_id(spark):
    import datetime as dt

    from wickline.operators.trades import trade_order_key

    # Made-up trades on one UTC day: ties on the microsecond, extreme and negative ids.
    base = dt.datetime(1969, 12, 31, 23, 59, 59)
    rows = []
    for i, tid in enumerate([5, -3, 2**63 - 1, -(2**63), 0, 7, 7_000_000_000_000]):
        rows.append((base - dt.timedelta(microseconds=(i % 3) * 250_000), tid))
    df = spark.createDataFrame(rows, "trade_time timestamp, trade_id long").withColumn("k", trade_order_key())
    got = [(r.trade_time, r.trade_id) for r in df.orderBy("k").collect()]
    assert got == sorted(rows)


def test_one_pass_accepts_and_rejects_like_two(spark, odd_dir):
    rows = ohlc_rows(spark, odd_dir)
    one, two = candles.daily_range_latest(rows), candles.daily_range(candles.newest_snapshot(rows))
    assert one[1].count() > 0
    for a, b in zip(one, two):
        assert a.columns == b.columns
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
