"""CSV scans, format writes and the metrics transform over vendor column names.

The CSV files written here are made up for the test: the hand-made candles of
the metric tests, plus reordered, malformed and header-only files.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from tests.test_metrics import GOLDEN
from wickline.operators.candles import source_daily_range
from wickline.sources.tables import scan_csv, scan_table, write_csv, write_table

HEADER = "Open time,Open,High,Low,Close,Volume,Trade count"


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_inferred_csv_round_trip_keeps_doubles_and_drops_extras(spark, tmp_path):
    rows = [f"2026-01-{i + 1:02d},{o},{h},{lo},{c},{10 + i},{i}" for i, (_, o, h, lo, c, *_) in enumerate(GOLDEN)]
    _write(tmp_path / "in" / "part.csv", [HEADER, *rows])
    raw = scan_csv(spark, str(tmp_path / "in"))
    write_csv(raw, str(tmp_path / "out"))
    again = scan_csv(spark, str(tmp_path / "out"))
    out = source_daily_range(again).orderBy("date").collect()
    assert [f.name for f in source_daily_range(again).schema.fields] == [
        "date", "avg_price", "price_range", "price_range_pct", "vwap", "candle_color", "volatility_level"
    ]
    for r, (_, *_, avg, rng, pct, vw, color, level) in zip(out, GOLDEN):
        assert (r.avg_price, r.price_range, r.price_range_pct, r.vwap, r.candle_color, r.volatility_level) == (
            avg, rng, pct, vw, color, level
        )
    assert out[0].date == dt.datetime(2026, 1, 1)


def test_same_instant_in_every_time_format(spark, tmp_path):
    for i, t in enumerate(["2018-01-01", "2018-01-01 00:00:00", "2018-01-01 00:00:00.000000 UTC", "1514764800"]):
        _write(tmp_path / f"f{i}" / "a.csv", [HEADER, f"{t},1,2,1,1.5,1,1"])
        r = source_daily_range(scan_csv(spark, str(tmp_path / f"f{i}"))).first()
        assert r.date == dt.datetime(2018, 1, 1), t


def test_reordered_header_ok_when_inferred_fails_with_schema(spark, tmp_path):
    _write(tmp_path / "r" / "a.csv", ["Close,Open,High,Low,Open time", "1.5,1,2,1,2026-01-01"])
    r = source_daily_range(scan_csv(spark, str(tmp_path / "r"))).first()
    assert r.avg_price == 1.25
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("Open time", "Open", "High", "Low", "Close")])
    with pytest.raises(Exception):
        scan_csv(spark, str(tmp_path / "r"), schema).collect()


def test_malformed_row_fails_and_header_only_is_empty(spark, tmp_path):
    _write(tmp_path / "bad" / "a.csv", [HEADER, "2026-01-01,1,2,1,1.5,1,1,extra,fields"])
    with pytest.raises(Exception):
        scan_csv(spark, str(tmp_path / "bad")).collect()
    _write(tmp_path / "empty" / "a.csv", [HEADER])
    df = scan_csv(spark, str(tmp_path / "empty"))
    assert df.count() == 0 and "Open time" in df.columns


def test_missing_required_column_named(spark, tmp_path):
    _write(tmp_path / "m" / "a.csv", ["Open time,Open,High,low,Close", "2026-01-01,1,2,1,1.5"])
    with pytest.raises(ValueError, match="'Low'"):
        source_daily_range(scan_csv(spark, str(tmp_path / "m")))


def test_write_table_and_scan_table_through_formats(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    for fmt in ("parquet", "orc", "json"):
        target = str(tmp_path / fmt)
        write_table(df, target, format=fmt)
        back = scan_table(spark, target, format=fmt)
        assert sorted((r.k, r.v) for r in back.collect()) == [(1, "a"), (2, "b")]
