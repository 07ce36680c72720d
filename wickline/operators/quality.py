"""Data-quality reports over the raw candle table.

Comparisons of candle versions group by the full candle key plus the price
tuple, so each group is the copies of one candle: small and evenly spread.
Grouping treats NULL as equal to NULL and NaN as equal to NaN, which is the
set semantics the reports need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.candles import newest_snapshot, snapshot_ranks
from wickline.operators.joins import bounded

TUPLE = ("open", "high", "low", "close", "volume")
SERIES = ("symbol", "interval")


def duplicate_candles(ohlc: DataFrame) -> DataFrame:
    """Candles appearing more than once in one snapshot: exact repeats or conflicting versions."""
    key = ("symbol", "interval", "snapshot_date", "open_time")
    per_version = (
        ohlc.where(F.col("open_time").isNotNull())
        .groupBy(*key, *TUPLE)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    g = per_version.groupBy(*key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return g.where(F.col("rows") > 1).select(
        *key,
        F.col("rows").cast("long").alias("rows"),
        F.col("versions").cast("long").alias("versions"),
        F.when(F.col("versions") == 1, F.lit("exact")).otherwise(F.lit("conflict")).alias("kind"),
    )


def snapshot_diff(ohlc: DataFrame) -> DataFrame:
    """Candles added, removed or revised between the two newest snapshots of each series."""
    timed = ohlc.where(F.col("open_time").isNotNull())
    ranks = snapshot_ranks(timed).where(F.col("snapshot_rank") <= 2)
    pairs = ranks.groupBy(*SERIES).agg(
        F.max("snapshot_date").alias("newer_snapshot"),
        F.min("snapshot_date").alias("older_snapshot"),
        F.count(F.lit(1)).alias("_snaps"),
    ).where(F.col("_snaps") == 2).drop("_snaps")
    pairs = bounded(pairs)
    rows = timed.join(pairs, list(SERIES), "inner")
    rows = rows.where((F.col("snapshot_date") == F.col("newer_snapshot")) | (F.col("snapshot_date") == F.col("older_snapshot")))
    rows = rows.withColumn("_new", F.col("snapshot_date") == F.col("newer_snapshot"))
    versions = rows.groupBy(*SERIES, "older_snapshot", "newer_snapshot", "open_time", *TUPLE).agg(
        F.max(F.col("_new").cast("int")).alias("in_new"),
        F.max((~F.col("_new")).cast("int")).alias("in_old"),
    )
    per_time = versions.groupBy(*SERIES, "older_snapshot", "newer_snapshot", "open_time").agg(
        F.sum("in_new").alias("n_new"),
        F.sum("in_old").alias("n_old"),
        F.sum(F.col("in_new") * F.col("in_old")).alias("n_both"),
    )
    change = (
        F.when(F.col("n_old") == 0, F.lit("added"))
        .when(F.col("n_new") == 0, F.lit("removed"))
        .when((F.col("n_new") != F.col("n_both")) | (F.col("n_old") != F.col("n_both")), F.lit("revised"))
    )
    return per_time.select(*SERIES, "older_snapshot", "newer_snapshot", "open_time", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def ohlc_consistency(ohlc: DataFrame) -> DataFrame:
    """Newest-snapshot candles whose prices contradict each other, with problem codes in order."""
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    rows = newest_snapshot(ohlc).where(F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull())
    any_nan = F.isnan(prices[0]) | F.isnan(prices[1]) | F.isnan(prices[2]) | F.isnan(prices[3])
    o, h, lo, c = prices
    codes = F.array(
        F.when(h < lo, F.lit("high_below_low")),
        F.when(h < F.greatest(o, c), F.lit("high_below_body")),
        F.when(lo > F.least(o, c), F.lit("low_above_body")),
        F.when(lo <= 0, F.lit("nonpositive_low")),
    )
    problems = F.when(any_nan, F.array(F.lit("nan_price"))).otherwise(F.filter(codes, lambda x: x.isNotNull()))
    return rows.select("symbol", "interval", "open_time", problems.alias("problems")).where(F.size("problems") > 0)
