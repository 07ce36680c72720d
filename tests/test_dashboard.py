"""Dashboard screens against their DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from wickline.plans import dashboard as D

CASES = [
    (D.metrics_on_date, D.METRICS_ON_DATE_SQL, False),
    (D.metrics_in_range, D.METRICS_IN_RANGE_SQL, False),
    (D.published_screens, D.PUBLISHED_SCREENS_SQL, False),
    (D.volatility_on_date, D.VOLATILITY_ON_DATE_SQL, False),
    (D.green_days_in_year, D.GREEN_DAYS_IN_YEAR_SQL, False),
    (D.high_volatility_green_days, D.HIGH_VOLATILITY_GREEN_DAYS_SQL, False),
    (D.low_volatility_month_trend, D.LOW_VOLATILITY_MONTH_TREND_SQL, False),
    (D.high_volatility_range_pct, D.HIGH_VOLATILITY_RANGE_PCT_SQL, False),
    (D.volatility_distribution, D.VOLATILITY_DISTRIBUTION_SQL, False),
    (D.price_trend, D.PRICE_TREND_SQL, False),
    (D.volatility_by_year, D.VOLATILITY_BY_YEAR_SQL, False),
    (D.color_level_cube, D.COLOR_LEVEL_CUBE_SQL, False),
    (D.range_pct_histogram, D.RANGE_PCT_HISTOGRAM_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_screen_matches_sql(spark, data_root, folder, query, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    n = assert_same(query(spark, data_dir), duck(data_dir), sql, ordered=ordered)
    assert n >= 0


def _sorted_by(rows, *idx):
    keys = [tuple(r[i] for i in idx) for r in rows]
    return keys == sorted(keys)


def test_ordered_outputs_are_sorted(spark, sf001):
    rows = D.price_trend(spark, sf001).collect()
    assert rows and _sorted_by(rows, 0, 1)
    rows = D.low_volatility_month_trend(spark, sf001).collect()
    assert _sorted_by(rows, 0, 1)


def test_approx_percentiles_within_rank_error(spark, sf001):
    import math

    m = D.metrics(spark, sf001)
    values = {}
    for r in m.select("symbol", "price_range_pct").collect():
        if r[1] is not None and not math.isnan(r[1]):
            values.setdefault(r[0], []).append(r[1])
    out = D.approx_range_pct_percentiles(spark, sf001).collect()
    assert {r.symbol for r in out} == set(values)
    for r in out:
        vals = sorted(values[r.symbol])
        n = len(vals)
        assert r.days == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_screens_on_the_published_table_match_and_prune(spark, sf001, tmp_path):
    from datetime import date

    from wickline.operators import screens as S
    from wickline.plans import daily_job

    wh = str(tmp_path / "wh")
    daily_job.publish_partitioned_metrics(spark, sf001, wh)
    pub = D.published_daily(spark, wh)
    con = duck(sf001)
    assert_same(S.metrics_on(pub, "2026-06-18"), con, D.METRICS_ON_DATE_SQL)
    assert_same(S.metrics_between(pub, date(2026, 4, 1), date(2026, 7, 1)), con, D.METRICS_IN_RANGE_SQL)
    start, end = S.year_bounds(2026)
    assert_same(S.screen(pub, color="Green", start=start, end=end), con, D.GREEN_DAYS_IN_YEAR_SQL)
    assert_same(S.volatility_distribution(pub.drop("period")), con, D.VOLATILITY_DISTRIBUTION_SQL)
    plan = S.metrics_on(pub, "2026-06-18")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period" in plan
