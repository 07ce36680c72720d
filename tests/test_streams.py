"""Streaming jobs: several batches, a stop within one, and a restart give the batch result."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType, StructField, StructType

from tests.compare import assert_same, duck
from wickline.plans import streams as S
from wickline.plans import trade_feed as T
from wickline.streaming import trade_stream as TS

HOURLY_SQL = T.DISTINCT_TRADES_SQL + T.CANDLE_SQL_TEMPLATE.format(interval="1h", seconds=3600)


def _split_feed(src: str, folder: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in arrival order, oldest file first."""
    table = pq.read_table(src).sort_by("ingest_time")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        t = time.time() - 1000 + i
        os.utime(path, (t, t))
        paths.append(path)
    return paths


def _offer(files: list[str], folder) -> None:
    """Make feed files visible to the stream, with their times."""
    for path in files:
        os.link(path, folder / os.path.basename(path))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("after_write", [False, True])
def test_batches_crash_and_restart(spark, data_root, folder, after_write, tmp_path, monkeypatch):
    d = f"{data_root}/{folder}"
    feed, staged, work = tmp_path / "feed", tmp_path / "staged", str(tmp_path / "work")
    feed.mkdir()
    staged.mkdir()
    files = _split_feed(f"{d}/trades.parquet", str(feed), 4)
    _offer(files[:2], staged)
    add = TS.TradeTables.add

    def stop_in_second_batch(self, trades, batch):
        if batch == 1 and not after_write:
            self.trade_log.write(trades, batch)
            raise RuntimeError("stopped before the candles were written")
        add(self, trades, batch)
        if batch == 1:
            raise RuntimeError("stopped before the batch was committed")

    monkeypatch.setattr(TS.TradeTables, "add", stop_in_second_batch)
    with pytest.raises(Exception, match="stopped before"):
        S.consume_trades(spark, str(staged), work, max_files_per_trigger=1)
    monkeypatch.setattr(TS.TradeTables, "add", add)
    _offer(files[2:], staged)
    tables = S.consume_trades(spark, str(staged), work, max_files_per_trigger=1)
    con = duck(d)
    assert_same(tables.candles(), con, HOURLY_SQL)
    assert_same(tables.trades(), con, T.DEDUPE_TRADES_SQL)
    assert_same(tables.alerts(), con, S.LIVE_GREEN_HIGH_ALERTS_SQL)
    assert {r.batch for r in tables.trade_log.read().select("batch").distinct().collect()} == {0, 1, 2, 3}


def test_registered_stream_queries(spark, sf001):
    con = duck(sf001)
    assert_same(S.streaming_trade_candles(spark, sf001), con, HOURLY_SQL)
    assert_same(S.streaming_dedupe_trades(spark, sf001), con, T.DEDUPE_TRADES_SQL)


def test_alert_log_raises_each_alert_once(spark, sf001, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    _split_feed(f"{sf001}/trades.parquet", str(feed), 3)
    tables = S.consume_trades(spark, str(feed), str(tmp_path / "work"), max_files_per_trigger=1)
    log = tables.alert_log().collect()
    keys = [(r.symbol, r.open_time) for r in log]
    assert len(keys) == len(set(keys))
    final = {(r.symbol, r.open_time) for r in tables.alerts().collect()}
    # Every alert still standing was raised once; a raised alert may later be
    # withdrawn from the keyed table when late trades change its candle.
    assert final <= set(keys)
    assert len({r.batch_id for r in log}) > 1


def test_continuous_trigger_picks_up_new_files(spark, sf001, tmp_path):
    import threading

    feed, live, work = tmp_path / "feed", tmp_path / "live", tmp_path / "work"
    feed.mkdir()
    live.mkdir()
    files = _split_feed(f"{sf001}/trades.parquet", str(feed), 2)
    _offer(files[:1], live)
    runner = threading.Thread(target=S.consume_trades, args=(spark, str(live), str(work), 1, 1), daemon=True)
    runner.start()

    def wait_for(batch):
        deadline = time.time() + 120
        while not (work / "progress" / "commits" / str(batch)).exists():
            assert time.time() < deadline, f"batch {batch} never committed"
            time.sleep(0.5)

    wait_for(0)
    _offer(files[1:], live)
    wait_for(1)
    for q in spark.streams.active:
        q.stop()
    runner.join(timeout=60)
    con, tables = duck(sf001), TS.TradeTables(spark, f"{work}/tables")
    assert_same(tables.trades(), con, T.DEDUPE_TRADES_SQL)
    assert_same(tables.candles(), con, HOURLY_SQL)


def test_last_attempts_are_found_without_reading_rows(spark, tmp_path, monkeypatch):
    table = TS.StreamTable(spark, str(tmp_path / "table"), StructType([StructField("n", LongType())]))
    table.write(spark.range(0).toDF("n"), 0)
    assert table.read().count() == 0
    for batch, start in ((1, 10), (2, 20), (1, 30)):
        table.write(spark.range(start, start + 3).toDF("n"), batch)
        time.sleep(1.1)  # attempts are told apart by the second
    lookups = []
    monkeypatch.setattr(TS, "bounded", lambda last: lookups.append(last) or last)
    assert sorted(map(tuple, table.read().collect())) == [(1, 30), (1, 31), (1, 32), (2, 20), (2, 21), (2, 22)]
    assert "Format: Parquet" not in lookups[0]._jdf.queryExecution().executedPlan().toString()
