"""Histories, pattern search and turnover against SQL, and their odd cases on made-up candles and trades."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.compare import assert_same, duck
from wickline.operators import history, patterns, valuation
from wickline.plans import history as plans

DAY = dt.date(2026, 1, 1)
CANDLE = "symbol string, interval string, snapshot_date date, open_time timestamp, open double, high double, low double, close double, volume double"


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2026, 1, day, hour, minute, second)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["candle_version_history", "repaired_daily_history", "similar_past_patterns", "common_currency_turnover"])
def test_query_matches_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert assert_same(getattr(plans, name)(spark, d), duck(d), getattr(plans, name.upper() + "_SQL"), rel=1e-7)


def test_versions_give_every_snapshot_back(spark):
    rng = random.Random(2)
    snaps = [DAY + dt.timedelta(days=k) for k in (0, 1, 3, 7)]
    rows, want = [], {}
    for snap in snaps:
        rows.append(("A", "1d", snap, None, 1.0, 1.0, 1.0, 1.0, 1.0))  # a snapshot of rows that don't count is one too
        for day in range(1, 12):
            copies = [(rng.choice([1.0, 2.0]), rng.choice([None, 5.0, float("nan")])) for _ in range(rng.choice([0, 1, 1, 2]))]
            rows += [("A", "1d", snap, at(day), 1.0, 3.0, 1.0, close, volume) for close, volume in copies]
            if copies:
                best = max(copies, key=lambda c: (c[0], {None: 0, 5.0: 1}.get(c[1], 2)))
                want[snap, at(day)] = best[0], str(best[1])
    versions = history.version_history(spark.createDataFrame(rows, CANDLE)).cache()
    for snap in snaps:
        known = {(snap, r.open_time): (r.close, str(r.volume)) for r in history.known_on(versions, str(snap)).collect()}
        assert known == {k: v for k, v in want.items() if k[0] == snap}
    keys = versions.select("open_time", "valid_from")
    assert keys.distinct().count() == keys.count()


def test_every_source_of_a_repaired_day(spark):
    def candle(interval, snap, time, close, low=1.0):
        return ("A", interval, DAY + dt.timedelta(days=snap), time, 2.0, 9.0, low, close, 1.0)

    rows = [candle("1d", 20, at(1), 3.0), candle("1d", 20, at(1), 4.0), candle("1d", 20, at(7), 3.0)]
    rows += [candle("1d", 20, at(2), 3.0, low=0.0), candle("1d", 10, at(2), 5.0), candle("1d", 9, at(2), 6.0)]
    rows += [candle("1h", 20, at(3, h), 2.0 + h / 10) for h in range(24)]
    rows += [candle("1h", 20, at(4, h), 2.0) for h in range(23)] + [candle("1h", 20, at(4, 22, 30), 2.0)]
    rows += [candle("1h", 10, at(5, h), 2.0) for h in range(24)]  # not the newest hourly snapshot
    trades = [candle("1d", 0, at(d), 7.0) for d in (3, 4)] + [candle("1d", 0, at(5), float("nan")), candle("1h", 0, at(6), 7.0)]
    found = history.repaired_history(spark.createDataFrame(rows, CANDLE), spark.createDataFrame(trades, CANDLE)).orderBy("day").collect()
    assert [(r.day.day, r.source, r.close) for r in found] == [
        (1, "daily", 4.0), (2, "older", 5.0), (3, "hourly", 4.3), (4, "trades", 7.0), (5, "missing", None), (6, "missing", None), (7, "daily", 3.0),
    ]


def test_scale_plays_no_part_in_patterns(spark):
    rng = random.Random(6)
    closes = [rng.choice([1.0, 2.0, 4.0]) for _ in range(120)]  # powers of two, so that scaling is exact and stretches tie
    rows = [(s, at(1) + dt.timedelta(days=k), c * f) for s, f in (("A", 1.0), ("B", 8.0)) for k, c in enumerate(closes)]
    rows += [("short", at(1) + dt.timedelta(days=k), 1.0) for k in range(5)]
    found = patterns.similar_patterns(spark.createDataFrame(rows, "symbol string, open_time timestamp, close double"), 4, 2, 50).collect()
    a, b = ([tuple(r)[1:] for r in found if r.symbol == s] for s in "AB")
    assert a == b and a and {r.symbol for r in found} == {"A", "B"}
    starts = sorted(r[1] for r in a)
    assert all(y - x >= dt.timedelta(days=4) for x, y in zip(starts, starts[1:]))


def test_rates_equal_a_plain_loop_on_a_busy_pair(spark):
    rng = random.Random(7)
    points = [(i, "ORB", at(rng.randint(1, 3), rng.randint(0, 1), rng.randint(0, 3), rng.randint(0, 2)), rng.random()) for i in range(3000)]
    sales = [(i, rng.choice(["ORB", "ORB", "ORB", "VEL"]), at(rng.randint(1, 4), 0, rng.randint(0, 5), rng.randint(0, 4))) for i in range(4000)]
    want = {}
    for i, asset, time in sales:
        known = [(t, k, price) for k, a, t, price in points if a == asset and t <= time]
        want[i] = max(known)[2] if known else None
    found = valuation.with_rates(
        spark.createDataFrame(sales, "id long, asset string, trade_time timestamp"),
        spark.createDataFrame(points, "trade_id long, asset string, trade_time timestamp, price double"),
    )
    assert found.columns == ["id", "asset", "trade_time", "rate"]
    assert {r.id: r.rate for r in found.collect()} == want
