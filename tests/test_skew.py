"""Trade queries on a feed where one pair holds a third of all rows.

The feed is made up for the test: 60,000 trades, a third of them for one
pair, with redelivered copies, lower-case symbols, NULL prices and bad ticks.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wickline.operators import trades
from wickline.plans import trade_feed as T


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    n = 60_000
    base = spark.range(n).select(
        (F.col("id") * 7 + 1000).alias("trade_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOTUSDQ"))
        .otherwise(F.concat(F.lit("P"), (F.col("id") % 47).cast("string"), F.lit("USDQ")))
        .alias("symbol"),
        (F.lit(100.0) + (F.col("id") % 997) / 10.0).alias("price0"),
        (F.lit(0.5) + (F.col("id") % 13)).alias("qty"),
        F.timestamp_seconds(F.lit(1_780_000_000) + F.col("id") * 37 % 864_000).alias("trade_time"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 2 == 0).cast("boolean").alias("is_buyer_maker"),
        F.col("id"),
    )
    priced = base.withColumn(
        "price",
        F.when(F.col("id") % 5001 == 0, F.lit(None).cast("double"))
        .when(F.col("id") % 2003 == 0, F.col("price0") * 100)
        .when(F.col("id") % 3001 == 0, F.col("price0") / 100)
        .otherwise(F.col("price0")),
    )
    rows = priced.select(
        "trade_id",
        F.when(F.col("id") % 17 == 0, F.lower("symbol")).otherwise(F.col("symbol")).alias("symbol"),
        "price",
        "qty",
        F.round(F.col("price") * F.col("qty"), 8).alias("quote_qty"),
        "trade_time",
        "is_buyer_maker",
        (F.col("trade_time") + F.expr("INTERVAL 1 SECOND")).alias("ingest_time"),
    )
    copies = rows.where(F.col("trade_id") % 9 == 0).withColumn("ingest_time", F.col("ingest_time") + F.expr("INTERVAL 2 HOURS"))
    rows.unionByName(copies).repartition(6).write.parquet(str(folder / "trades.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_trades",
        "candles_from_trades",
        "bad_tick_detection",
        "largest_trades_per_symbol",
        "top_symbols_by_quote_volume",
        "late_trade_report",
        "minute_order_flow",
    ],
)
def test_hot_pair_results_match_sql(spark, skewed_dir, name):
    assert_same(getattr(T, name)(spark, skewed_dir), duck(skewed_dir), getattr(T, name.upper() + "_SQL"))


def test_hot_pair_is_reduced_before_its_shuffle(spark, skewed_dir):
    top = T.largest_trades_per_symbol(spark, skewed_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in top
    candles = T.candles_from_trades(spark, skewed_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in candles and "partial_sum" in candles
    ticks = T.bad_tick_detection(spark, skewed_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in ticks


def test_value_area_of_a_busy_day_is_found_in_blocks(spark, skewed_dir, monkeypatch):
    monkeypatch.setattr(trades, "BLOCK_PRICES", 50)
    found = T.daily_value_area(spark, skewed_dir)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    sorted_by = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert any("block#" in keys for keys in sorted_by) and any("cell#" in keys for keys in sorted_by)
    assert_same(found, duck(skewed_dir), T.DAILY_VALUE_AREA_SQL)
