"""Table jobs: daily_range, publishing, full refresh, quarantine, incremental merge, failures."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wickline.plans import daily_job as J
from wickline.sources.warehouse import ChangeableTable, Warehouse


def stored_levels(folder):
    """Volatility levels of a partition's rows in the order of its files."""
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    return [lv for f in files for lv in pq.read_table(os.path.join(folder, f), partitioning=None)["volatility_level"].to_pylist()]


@pytest.fixture()
def wh_root(tmp_path):
    return str(tmp_path / "wh")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_range_table_matches_sql(spark, data_root, folder, wh_root):
    d = f"{data_root}/{folder}"
    out = J.daily_range(spark, d, wh_root)
    assert all(not f.nullable for f in out.schema.fields)
    assert_same(out, duck(d), J.DAILY_RANGE_SQL)


def test_publish_layout_and_pruning(spark, sf001, wh_root):
    out = J.publish_partitioned_metrics(spark, sf001, wh_root)
    assert_same(out, duck(sf001), J.DAILY_RANGE_SQL)
    wh = Warehouse(spark, wh_root)
    v = wh.current("daily_range_partitioned")
    dirs = sorted(p for p in os.listdir(v.path) if p.startswith("period="))
    assert dirs and all(len(p) == len("period=2026-01-01") for p in dirs)
    # In each day folder, rows of one volatility level lie together, also where the day has several files.
    for d in dirs:
        levels = stored_levels(os.path.join(v.path, d))
        runs = [lv for i, lv in enumerate(levels) if i == 0 or lv != levels[i - 1]]
        assert len(runs) == len(set(runs)), d
    from wickline.operators.screens import metrics_on

    q = metrics_on(J.published_with_period(wh, "daily_range_partitioned"), "2026-06-18")
    plan = q._jdf.queryExecution().executedPlan().toString()
    # A table stored by day is read from the screen's first day on, not from the start of the year.
    assert re.search(r"PartitionFilters: \[isnotnull\(period[^\]]*>= 2026-06-18", plan)


def test_publish_splits_a_hot_day_across_files(spark, wh_root):
    # Made-up metrics rows: one day holds 600 rows, two other days hold 3 each.
    import datetime as dt

    from wickline.operators.candles import METRICS_SCHEMA

    levels = ("Low", "Medium", "High")
    rows = []
    for i in range(600):
        t = dt.datetime(2026, 3, 1, i % 24, i % 60)
        rows.append((f"S{i % 40}", "1h", t, 1.0 + i, 2.0, 3.0, 4.0, "Green" if i % 2 else "Red", levels[i % 3]))
    for day in (2, 3):
        for i in range(3):
            t = dt.datetime(2026, 3, day, i)
            rows.append(("S0", "1h", t, 1.0, 2.0, 3.0, 4.0, "Red", levels[i]))
    rows.append(rows[0])  # an exact repeat stays a repeat
    wh = Warehouse(spark, wh_root)
    wh.replace("daily_range", spark.createDataFrame(rows, METRICS_SCHEMA))
    out = J.publish(wh, "daily_range", "daily_range_partitioned")
    assert sorted(tuple(r) for r in out.collect()) == sorted(rows)
    v = wh.current("daily_range_partitioned")
    hot = os.path.join(v.path, "period=2026-03-01")
    assert len([f for f in os.listdir(hot) if f.endswith(".parquet")]) > 1
    assert stored_levels(hot) == sorted(r[8] for r in rows if r[2].day == 1)


@pytest.mark.parametrize(("grain", "folders"), [("month", {"2025-12-01", "2026-01-01"}), ("year", {"2025-01-01", "2026-01-01"})])
def test_publish_coarser_grains(spark, wh_root, grain, folders):
    # Made-up metrics rows on both sides of a year boundary, one repeated.
    import datetime as dt

    from wickline.operators.candles import METRICS_SCHEMA

    rows = [
        ("A", "1d", dt.datetime(2025, 12, 30), 1.0, 2.0, 3.0, 4.0, "Red", "Low"),
        ("A", "1d", dt.datetime(2025, 12, 31), 1.0, 2.0, 8.0, 4.0, "Green", "High"),
        ("A", "1d", dt.datetime(2026, 1, 1), 1.0, 2.0, 5.0, 4.0, "Red", "Medium"),
        ("A", "1d", dt.datetime(2026, 1, 1), 1.0, 2.0, 5.0, 4.0, "Red", "Medium"),
    ]
    wh = Warehouse(spark, wh_root)
    wh.replace("daily_range", spark.createDataFrame(rows, METRICS_SCHEMA))
    out = J.publish(wh, "daily_range", "daily_range_partitioned", grain=grain)
    assert sorted(tuple(r) for r in out.collect()) == sorted(rows)
    v = wh.current("daily_range_partitioned")
    assert {p.split("=", 1)[1] for p in os.listdir(v.path) if p.startswith("period=")} == folders


def test_rejected_series_log_gives_total_and_table(spark, caplog):
    report = spark.createDataFrame(
        [(f"P{i:02d}", "1d", "avg_price", 1) for i in range(25)],
        "symbol string, interval string, null_column string, null_rows long",
    )
    with caplog.at_level("WARNING", logger=J.log.name):
        J.log_rejected(report, "daily_range_rejects")
        J.log_rejected(report.limit(0), "daily_range_rejects")
    assert caplog.messages == ["25 series rejected; table daily_range_rejects names each with its NULL column"]


def test_failed_replace_keeps_previous_content(spark, sf001, wh_root):
    J.daily_range(spark, sf001, wh_root)
    wh = Warehouse(spark, wh_root)
    before = wh.read("daily_range").count()
    bad = wh.read("daily_range").withColumn("vwap", F.when(F.col("symbol") != "", F.lit(None)).cast("double"))
    with pytest.raises(Exception):
        wh.replace("daily_range", J.declare_non_nullable(bad))
    assert wh.read("daily_range").count() == before


def test_full_refresh_equals_newest_snapshot_day(spark, sf001, wh_root):
    assert_same(J.full_refresh(spark, sf001, wh_root), duck(sf001), J.FULL_REFRESH_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_sql(spark, data_root, folder, wh_root):
    d = f"{data_root}/{folder}"
    assert_same(J.quarantine_invalid_candles(spark, d, wh_root), duck(d), J.QUARANTINE_INVALID_CANDLES_SQL)


def test_incremental_merge_writes_changes_only_and_repeats_nothing(spark, sf001, wh_root):
    assert_same(J.incremental_refresh_merge(spark, sf001, wh_root), duck(sf001), J.DAILY_RANGE_SQL)
    table = ChangeableTable(spark, wh_root)
    base, changes = table.current("daily_range"), table.current("daily_range_changes")
    assert 0 < table.changes("daily_range").count() < table.read("daily_range").count()
    assert J.merge_newest(table, spark.read.parquet(f"{sf001}/ohlc_rows.parquet")) == 0
    assert table.current("daily_range_changes").path == changes.path and table.current("daily_range").path == base.path


def test_incremental_merge_of_odd_candles(spark, odd_dir, wh_root):
    assert_same(J.incremental_refresh_merge(spark, odd_dir, wh_root), duck(odd_dir), J.DAILY_RANGE_SQL)


def test_merges_in_a_row_equal_the_last_rows(spark, wh_root):
    table, schema = ChangeableTable(spark, wh_root), "k long, v double"
    states = [
        [(1, 1.0), (2, 2.0), (2, 2.0), (3, None)],
        [(1, 1.0), (2, 2.0), (3, 3.0), (4, float("nan"))],
        [(1, 5.0), (2, 2.0), (2, 2.0), (4, float("nan"))],
        [],
        [(3, 3.0)],
    ]
    table.replace("t", spark.createDataFrame(states[0], schema))
    for rows, changed in zip(states[1:], [3, 3, 3, 1]):
        assert table.merge("t", spark.createDataFrame(rows, schema), ("k",)) == changed
        assert sorted(map(str, table.read_changed("t", ("k",)).collect())) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))
    table.replace("t", spark.createDataFrame(states[0], schema))
    assert table.changes("t") is None and table.read_changed("t", ("k",)).count() == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_series_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(J.rejected_series(spark, d), duck(d), J.REJECTED_SERIES_SQL)


def test_tables_are_queryable_by_name_in_sql(spark, sf001, wh_root):
    from wickline.sources.tables import scan_table

    J.publish_partitioned_metrics(spark, sf001, wh_root)
    wh = Warehouse(spark, wh_root)
    wh.register_view("daily_range_partitioned")
    by_sql = spark.sql(
        "SELECT count(*) AS n FROM daily_range_partitioned WHERE volatility_level = 'High' AND interval = '1d'"
    ).first().n
    by_api = scan_table(spark, "daily_range_partitioned").where("volatility_level = 'High' AND interval = '1d'").count()
    assert by_sql == by_api > 0
