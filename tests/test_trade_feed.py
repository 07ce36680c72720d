"""Trade-feed queries against DuckDB SQL, approximate ones against exact values."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.compare import assert_same, duck
from wickline.operators.trades import TRADE_COLUMNS, value_areas
from wickline.plans import trade_feed as Q

SQL_CASES = [
    ("dedupe_trades", Q.DEDUPE_TRADES_SQL),
    ("candles_from_trades", Q.CANDLES_FROM_TRADES_SQL),
    ("intraday_metrics", Q.INTRADAY_METRICS_SQL),
    ("volume_weighted_price", Q.VOLUME_WEIGHTED_PRICE_SQL),
    ("late_trade_report", Q.LATE_TRADE_REPORT_SQL),
    ("taker_buy_share", Q.TAKER_BUY_SHARE_SQL),
    ("minute_order_flow", Q.MINUTE_ORDER_FLOW_SQL),
    ("hourly_activity_profile", Q.HOURLY_ACTIVITY_PROFILE_SQL),
    ("top_symbols_by_quote_volume", Q.TOP_SYMBOLS_BY_QUOTE_VOLUME_SQL),
    ("largest_trades_per_symbol", Q.LARGEST_TRADES_PER_SYMBOL_SQL),
    ("daily_value_area", Q.DAILY_VALUE_AREA_SQL),
    ("bad_tick_detection", Q.BAD_TICK_DETECTION_SQL),
    ("symbol_coverage", Q.SYMBOL_COVERAGE_SQL),
    ("quote_asset_daily_volume", Q.QUOTE_ASSET_DAILY_VOLUME_SQL),
    ("trade_candle_reconciliation", Q.TRADE_CANDLE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trade_query_matches_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(Q, name)(spark, data_dir), duck(data_dir), sql, rel=1e-9)


def test_trade_size_quantiles_within_rank_error(spark, odd_dir):
    rows = Q.dedupe_trades(spark, odd_dir).select("symbol", "quote_qty").collect()
    vals = {}
    for r in rows:
        if r.quote_qty is not None:
            vals.setdefault(r.symbol, []).append(r.quote_qty)
    out = Q.approx_trade_size_quantiles(spark, odd_dir).collect()
    assert {r.symbol for r in out} == set(vals)
    for r in out:
        v = sorted(vals[r.symbol])
        n = len(v)
        assert r.trades == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_active_symbols_within_five_percent(spark, odd_dir):
    con = duck(odd_dir)
    exact = dict(
        con.execute(
            "SELECT date_trunc('hour', trade_time), count(DISTINCT upper(symbol)) FROM trades GROUP BY 1"
        ).fetchall()
    )
    exact = {k.replace(tzinfo=None) if k.tzinfo is None else k.astimezone(__import__('datetime').timezone.utc).replace(tzinfo=None): v for k, v in exact.items()}
    got = {r.hour: r.active_symbols for r in Q.approx_active_symbols(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= round(0.05 * n)


def test_largest_trades_uses_partial_group_limit(spark, sf001):
    plan = Q.largest_trades_per_symbol(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_value_area_is_the_lowest_of_equally_narrow_ranges(spark):
    # Made-up trades: exactly 70% lies in 1..2 and in 2..3; a huge quantity and one that rounds to nothing also count.
    trades = [("A", 1.0, 3.0), ("A", 2.0, 4.0), ("A", 3.0, 3.0), ("B", 5.0, 1e13), ("B", 4.0, 1e-9), ("C", None, 1.0), ("C", 1.0, 0.0)]
    start = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(i, s, p, q, None, start + dt.timedelta(seconds=i), None, start) for i, (s, p, q) in enumerate(trades)]
    types = ["long", "string", "double", "double", "double", "timestamp", "boolean", "timestamp"]
    feed = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(TRADE_COLUMNS, types)))
    found = {r.symbol: tuple(r)[2:] for r in value_areas(feed).collect()}
    assert found == {"A": (10.0, 1.0, 2.0, 7.0, "above"), "B": (1e13, 5.0, 5.0, 1e13, "below")}
