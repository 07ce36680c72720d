"""Models: held-out accuracy, cluster structure and least squares against numpy."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np

from wickline.operators import models as MD
from wickline.operators.candles import clean_daily_series
from wickline.plans import models as Q
from wickline.sources.tables import ohlc_rows


def test_color_model_scores_every_day_and_reports_held_out_accuracy(spark, sf001):
    out = Q.next_day_color_model(spark, sf001).collect()
    assert out and {r.split for r in out} == {"train", "test"}
    test = [r for r in out if r.split == "test" and r.next_green is not None]
    assert test
    acc = sum(r.predicted_green == r.next_green for r in test) / len(test)
    base = max(sum(r.next_green for r in test), sum(not r.next_green for r in test)) / len(test)
    assert 0.0 <= acc <= 1.0 and acc >= base - 0.15
    assert all(0.0 <= r.p_green <= 1.0 and r.predicted_green == (r.p_green > 0.5) for r in out)
    train_days = max(r.open_time for r in out if r.split == "train")
    assert all(r.open_time > train_days for r in out if r.split == "test")


def test_regimes_are_ordered_by_mean_range(spark, sf001):
    rows = Q.volatility_regime_clusters(spark, sf001).collect()
    by = {}
    for r in rows:
        if r.price_range_pct is not None:
            by.setdefault(r.regime, []).append(r.price_range_pct)
    assert sorted(by) == [0, 1, 2]
    means = [np.mean(by[k]) for k in sorted(by)]
    assert means == sorted(means)


def test_range_forecast_matches_numpy_least_squares(spark, sf001):
    got = {(r.symbol, r.open_time): r for r in Q.next_day_range_forecast(spark, sf001).collect()}
    x, y, own = [], [], {}
    for r in MD.daily_features(clean_daily_series(ohlc_rows(spark, sf001))).collect():
        today, week = (next((v for v in pair if v is not None), 0.0) for pair in ((r.pct, r.pct_avg7), (r.pct_avg7, r.pct)))
        row = [1.0, today, today if r.pct_prev is None else r.pct_prev, week]
        own.setdefault(r.symbol, []).append((r.open_time, row, len(x)))
        x.append(row)
        known = got[r.symbol, r.open_time].split == "train" and r.next_pct is not None
        y.append(r.next_pct if known else math.nan)
    x, y = np.array(x), np.array(y)
    used = ~np.isnan(y)
    for symbol, days in own.items():
        weight = np.full(len(y), MD.SHARED_DAYS / used.sum())
        weight[[i for *_, i in days]] += 1
        w = np.sqrt(weight[used])
        beta, *_ = np.linalg.lstsq(x[used] * w[:, None], y[used] * w, rcond=None)
        for day, row, _ in days:
            assert math.isclose(got[symbol, day].forecast_next_pct, beta @ row, rel_tol=1e-5, abs_tol=1e-5)


def test_every_day_gets_a_result(spark):
    """Made-up series: one long with a missing day, one of a single day."""
    start = datetime(2026, 1, 1)
    days = [("AAA", start + timedelta(days=d), 10.0 + d % 3) for d in range(40) if d != 20] + [("BBB", start, 5.0)]
    rows = [(s, t, p, p * 1.1, p * 0.9, p + 0.1 * (-1) ** t.day) for s, t, p in days]
    c = spark.createDataFrame(rows, "symbol string, open_time timestamp, open double, high double, low double, close double")
    for model in (MD.next_day_color, MD.volatility_regimes, MD.next_day_range):
        out = model(c).collect()
        assert sorted((r.symbol, r.open_time) for r in out) == sorted((s, t) for s, t, _ in days)
    assert all(r.forecast_next_pct is not None for r in out)
    assert [r.actual_next_pct for r in out if r.open_time == start + timedelta(days=19)] == [None]
