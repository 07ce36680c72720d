"""The command-line daily run over made-up vendor files in a temporary folder."""

from __future__ import annotations

import os

from tests.test_landed import MADE_UP_FILES
from wickline.__main__ import main
from wickline.sources.warehouse import Warehouse


def test_daily_run_command(spark, tmp_path):
    source = tmp_path / "vendor"
    for name, lines in MADE_UP_FILES.items():
        path = source / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    wh = str(tmp_path / "wh")
    args = ["daily-run", "--source", str(source), "--raw", str(tmp_path / "raw"), "--warehouse", wh, "--run-id", "r1"]
    assert main(args) == 0
    published = Warehouse(spark, wh).read("daily_range_partitioned")
    raw = Warehouse(spark, wh).read("raw_prices")
    # The first made-up file has NULL prices after landing, so its series is
    # rejected; the second file is rejected at landing (an extra field); the
    # third has a header only; the fourth names no column Open.
    assert raw.count() == 9
    assert published.count() == 0
    assert sorted(os.listdir(tmp_path / "raw" / "raw" / "klines")) == ["1d", "1h"]
    # Rerunning the same run id skips every finished stage.
    assert main(args) == 0


def test_daily_run_loads_only_the_files_it_landed(spark, tmp_path):
    raw = tmp_path / "raw"
    # An earlier day's file already in the raw zone, made up for the test.
    old = raw / "raw/klines/1d/OLDUSDQ_1d_2026-06-30.csv"
    os.makedirs(old.parent, exist_ok=True)
    old.write_text("Open time,Open,High,Low,Close\n2026-06-29,1,2,1,1.5\n", encoding="utf-8")
    source = tmp_path / "vendor"
    new = source / "raw/klines/1d/NEWUSDQ_1d_2026-07-01.csv"
    os.makedirs(new.parent, exist_ok=True)
    new.write_text("Open time,Open,High,Low,Close\n2026-06-30,1,2,1,1.5\n", encoding="utf-8")
    wh = str(tmp_path / "wh")
    assert main(["daily-run", "--source", str(source), "--raw", str(raw), "--warehouse", wh]) == 0
    rows = Warehouse(spark, wh).read("daily_range_partitioned").collect()
    assert [r.symbol for r in rows] == ["NEWUSDQ"]
