"""Time-series analytics against DuckDB SQL, and recursive indicators against loops."""

from __future__ import annotations

import math

import pytest

from tests.compare import assert_same, duck
from wickline.plans import series as Q

SQL_CASES = [
    ("clean_daily_series", Q.CLEAN_DAILY_SERIES_SQL),
    ("daily_returns", Q.DAILY_RETURNS_SQL),
    ("rolling_volatility_30d", Q.ROLLING_VOLATILITY_30D_SQL),
    ("moving_average_crossover", Q.MOVING_AVERAGE_CROSSOVER_SQL),
    ("volatility_streaks", Q.VOLATILITY_STREAKS_SQL),
    ("longest_green_streak", Q.LONGEST_GREEN_STREAK_SQL),
    ("all_time_high_days", Q.ALL_TIME_HIGH_DAYS_SQL),
    ("gap_report", Q.GAP_REPORT_SQL),
    ("signal_backtest", Q.SIGNAL_BACKTEST_SQL),
    ("range_pct_anomalies", Q.RANGE_PCT_ANOMALIES_SQL),
    ("volatility_transition_matrix", Q.VOLATILITY_TRANSITION_MATRIX_SQL),
    ("weekly_candles", Q.WEEKLY_CANDLES_SQL),
    ("monthly_summary", Q.MONTHLY_SUMMARY_SQL),
    ("volatility_by_weekday", Q.VOLATILITY_BY_WEEKDAY_SQL),
    ("top_range_days", Q.TOP_RANGE_DAYS_SQL),
    ("price_trend_slope", Q.PRICE_TREND_SLOPE_SQL),
    ("max_drawdown", Q.MAX_DRAWDOWN_SQL),
    ("return_correlation_with_hot", Q.RETURN_CORRELATION_WITH_HOT_SQL),
    ("market_beta", Q.MARKET_BETA_SQL),
    ("interval_rollup_check", Q.INTERVAL_ROLLUP_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_series_matches_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(Q, name)(spark, data_dir), duck(data_dir), sql, rel=1e-7)


def _by_symbol(rows):
    out = {}
    for r in rows:
        out.setdefault(r.symbol, []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r.open_time)
    return out


def test_ema_matches_recursion(spark, sf001):
    c = _by_symbol(Q.clean_daily_series(spark, sf001).collect())
    got = {(r.symbol, r.open_time): r for r in Q.ema_trend(spark, sf001).collect()}
    a = 2.0 / 21.0
    assert len(got) == sum(len(v) for v in c.values())
    for sym, rows in c.items():
        e = None
        for r in rows:
            e = r.close if e is None else a * r.close + (1 - a) * e
            g = got[(sym, r.open_time)]
            assert math.isclose(g.ema_20, e, rel_tol=1e-12, abs_tol=1e-300)
            assert g.above == (r.close > g.ema_20)


def test_atr_matches_wilder_recursion(spark, sf001):
    c = _by_symbol(Q.clean_daily_series(spark, sf001).collect())
    got = {(r.symbol, r.open_time): r for r in Q.average_true_range(spark, sf001).collect()}
    for sym, rows in c.items():
        prev_close, trs, atr = None, [], None
        for i, r in enumerate(rows, start=1):
            tr = r.high - r.low
            if prev_close is not None:
                tr = max(tr, abs(r.high - prev_close), abs(r.low - prev_close))
            trs.append(tr)
            if i == 14:
                atr = sum(trs) / 14
            elif i > 14:
                atr = (13 * atr + tr) / 14
            g = got[(sym, r.open_time)]
            assert math.isclose(g.tr, tr, rel_tol=1e-12)
            if i < 14:
                assert g.atr_14 is None
            else:
                assert math.isclose(g.atr_14, atr, rel_tol=1e-9)
            prev_close = r.close


def test_stationary_shares_solve_balance(spark, sf001):
    import numpy as np

    rows = Q.volatility_transition_matrix(spark, sf001).collect()
    levels = sorted({r.from_level for r in rows})
    idx = {s: i for i, s in enumerate(levels)}
    n = np.zeros((len(levels), len(levels)))
    for r in rows:
        if r.to_level in idx:
            n[idx[r.from_level], idx[r.to_level]] += r.transitions
    p = n / n.sum(axis=1, keepdims=True)
    w, v = np.linalg.eig(p.T)
    pi = np.real(v[:, np.argmin(abs(w - 1))])
    pi = pi / pi.sum()
    got = {r.level: r.share for r in Q.volatility_regime_stationary(spark, sf001).collect()}
    assert set(got) == set(levels)
    for s in levels:
        assert math.isclose(got[s], pi[idx[s]], rel_tol=1e-9)


def test_stationary_not_unique_gives_no_rows():
    import pandas as pd

    from wickline.operators.stats import stationary_shares

    # Two absorbing levels: every stationary vector mixing them is valid.
    counts = pd.DataFrame({"from_level": ["Low", "High", "Medium"], "to_level": ["Low", "High", "Low"], "n": [5, 5, 2]})
    assert stationary_shares(counts).empty
    one = pd.DataFrame({"from_level": ["Low", "Low", "High"], "to_level": ["High", "Low", "Low"], "n": [1, 1, 1]})
    out = stationary_shares(one).set_index("level")["share"]
    assert math.isclose(out["Low"], 2 / 3) and math.isclose(out["High"], 1 / 3)


@pytest.mark.parametrize("block", [1, 7, 16])
def test_recursions_are_exact_across_blocks(spark, sf001, block):
    from wickline.operators import series as TS

    c = Q.clean_daily_series(spark, sf001)
    for small, big in (
        (TS.ema(c, 20, block=block), TS.ema(c, 20)),
        (TS.average_true_range(c, 14, block=block), TS.average_true_range(c, 14)),
    ):
        col = small.columns[3]
        a = {(r.symbol, r.open_time): r[col] for r in small.collect()}
        b = {(r.symbol, r.open_time): r[col] for r in big.collect()}
        assert a.keys() == b.keys()
        for k in a:
            assert (a[k] is None and b[k] is None) or math.isclose(a[k], b[k], rel_tol=1e-11)


def test_long_made_up_series_matches_loops(spark):
    import datetime as dt

    from wickline.operators import series as TS

    # A made-up daily series of 3,000 days, long enough to span many blocks.
    n = 3000
    rows = []
    for i in range(n):
        close = 100 + 10 * math.sin(i / 17.0) + (i % 7)
        rows.append(("LONG", dt.datetime(2010, 1, 1) + dt.timedelta(days=i), close - 1, close + 2, close - 3, close))
    c = spark.createDataFrame(rows, "symbol string, open_time timestamp, open double, high double, low double, close double")
    got_ema = [r.ema_20 for r in TS.ema(c, 20).orderBy("open_time").collect()]
    got_atr = [r.atr_14 for r in TS.average_true_range(c, 14).orderBy("open_time").collect()]
    a, e = 2.0 / 21.0, None
    prev, trs, atr = None, [], None
    for i, (_, _, o, h, lo, cl) in enumerate(rows):
        e = cl if e is None else a * cl + (1 - a) * e
        assert math.isclose(got_ema[i], e, rel_tol=1e-12)
        tr = h - lo if prev is None else max(h - lo, abs(h - prev), abs(lo - prev))
        trs.append(tr)
        if i + 1 == 14:
            atr = sum(trs) / 14
        elif i + 1 > 14:
            atr = (13 * atr + tr) / 14
        if atr is None:
            assert got_atr[i] is None
        else:
            assert math.isclose(got_atr[i], atr, rel_tol=1e-11)
        prev = cl
