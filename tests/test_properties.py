"""Properties of the metrics and screens on generated candles (Hypothesis).

The candles are generated for the test: positive lows, highs at or above the
body, a few symbols and days, and repeated rows.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wickline.operators import screens as S
from wickline.operators.candles import daily_range

PRICE = st.floats(min_value=0.01, max_value=1e6, allow_nan=False, allow_infinity=False)


@st.composite
def candle(draw):
    low = draw(PRICE)
    o = low + draw(st.floats(min_value=0, max_value=100))
    c = low + draw(st.floats(min_value=0, max_value=100))
    high = max(o, c) + draw(st.floats(min_value=0, max_value=100))
    sym = draw(st.sampled_from(["AAA", "BBB", "CCC"]))
    day = draw(st.integers(min_value=0, max_value=40))
    return (sym, "1d", dt.datetime(2026, 1, 1) + dt.timedelta(days=day), o, high, low, c)


CANDLES = st.lists(candle(), min_size=1, max_size=40)
SCHEMA = "symbol string, interval string, open_time timestamp, open double, high double, low double, close double"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=CANDLES)
def test_metric_bounds_and_row_count(spark, rows):
    m, report = daily_range(spark.createDataFrame(rows, SCHEMA))
    out = m.collect()
    assert len(out) == len(rows) and report.count() == 0
    for r in out:
        src = [x for x in rows if x[0] == r.symbol and x[2] == r.date]
        lows = [x[5] for x in src]
        highs = [x[4] for x in src]
        eps = 1e-9 * max(1.0, max(highs))
        assert min(lows) - eps <= r.avg_price <= max(highs) + eps
        assert min(lows) - eps <= r.vwap <= max(highs) + eps
        assert r.price_range >= 0
        want = "Low" if r.price_range_pct < 3 else "Medium" if r.price_range_pct < 7 else "High"
        assert r.volatility_level == want


@SETTINGS
@given(rows=CANDLES)
def test_distribution_sums_and_order_independence(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    m, _ = daily_range(df)
    dist = S.volatility_distribution(m).collect()
    per_symbol = {}
    for r in dist:
        per_symbol.setdefault(r.symbol, []).append(r)
    for sym, rs in per_symbol.items():
        assert sum(r.days for r in rs) == sum(1 for x in rows if x[0] == sym)
        assert abs(sum(r.share for r in rs) - 1.0) < 1e-9
    shuffled, _ = daily_range(df.repartition(5).orderBy(F.rand(7)))
    key = ["symbol", "date", "avg_price", "price_range_pct", "candle_color", "volatility_level"]
    assert sorted(tuple(r) for r in m.select(*key).collect()) == sorted(tuple(r) for r in shuffled.select(*key).collect())
