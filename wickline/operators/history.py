"""Histories that a backtest can trust: every version of a candle, and a daily series without holes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.timecols import MICROS_PER_HOUR, epoch_micros, utc_day
from wickline.operators.candles import PRICE_COLUMNS, SERIES_KEYS, newest_snapshot, valid_prices
from wickline.operators.joins import bounded

VERSION = ("close", "open", "high", "low", "volume")
DAY_PRICES = ("close", "open", "high", "low")
HOURS_PER_DAY = 24


def version_history(ohlc: DataFrame) -> DataFrame:
    """One row for every version that a candle has had over the snapshots of its series.

    A version holds over successive snapshots with the same five values, from
    ``valid_from`` up to, but not including, ``valid_to``, which is NULL while it
    holds in the newest snapshot. A value that comes back later is a new version.
    Windows run over the snapshots of one candle or one series, a few rows each.
    """
    in_series = Window.partitionBy(*SERIES_KEYS).orderBy("snapshot_date")
    snapshots = ohlc.select(*SERIES_KEYS, "snapshot_date").distinct()
    snapshots = snapshots.select(
        "*", F.row_number().over(in_series).alias("place"), F.lead("snapshot_date").over(in_series).alias("next_date")
    )
    valid = ohlc.where(F.col("open_time").isNotNull() & valid_prices(*PRICE_COLUMNS))
    counted = valid.groupBy(*SERIES_KEYS, "snapshot_date", "open_time").agg(F.max(F.struct(*VERSION)).alias("version"))
    key = [*SERIES_KEYS, "open_time"]
    over = Window.partitionBy(*key).orderBy("place")
    goes_on = (F.lag("place").over(over) == F.col("place") - 1) & F.lag("version").over(over).eqNullSafe(F.col("version"))
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    runs = (
        counted.join(bounded(snapshots), [*SERIES_KEYS, "snapshot_date"])
        .withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(over))
        .groupBy(*key, "run")
        .agg(
            F.first("version").alias("version"),
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "place").alias("valid_to"),
        )
    )
    return runs.select(*key, *(f"version.{c}" for c in ("open", "high", "low", "close", "volume")), "valid_from", "valid_to")


def known_on(versions: DataFrame, day: str) -> DataFrame:
    """The candles of every series as its snapshot of ``day``, or the one before it, had them."""
    date = F.lit(day).cast("date")
    return versions.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))


def is_sound() -> Column:
    """Whether a candle has four finite prices above zero, with open and close between low and high."""
    finite = [F.col(c).isNotNull() & (F.col(c) > 0) & (F.col(c) < float("inf")) for c in PRICE_COLUMNS]
    inside = [F.col(c).between(F.col("low"), F.col("high")) for c in ("open", "close")]
    sound = F.col("open_time").isNotNull()
    for part in finite + inside:
        sound = sound & part
    return F.coalesce(sound, F.lit(False))


def full_hourly_days(hourly: DataFrame) -> DataFrame:
    """Daily prices from the newest hourly candles, for days on which every full hour has a sound one."""
    rows = newest_snapshot(hourly, ("symbol",)).where(is_sound() & (epoch_micros("open_time") % MICROS_PER_HOUR == 0))
    hours = rows.groupBy("symbol", "open_time").agg(F.max(F.struct(*DAY_PRICES)).alias("best")).select("symbol", "open_time", "best.*")
    days = hours.groupBy("symbol", utc_day("open_time").alias("day")).agg(
        F.count("*").alias("hours"),
        F.min_by("open", "open_time").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "open_time").alias("close"),
    )
    return days.where(F.col("hours") == HOURS_PER_DAY).select("symbol", "day", F.struct(*DAY_PRICES).alias("hourly"))


def repaired_history(ohlc: DataFrame, trade_candles: DataFrame) -> DataFrame:
    """A row for every pair and day of its history, with the best source that has the day.

    ``source`` is ``daily`` for the newest daily snapshot, ``older`` for an earlier
    one, ``hourly`` for full days of hourly candles, ``trades`` for candles built
    from trades, and ``missing`` if none has the day. Only sound candles count.
    """
    daily = ohlc.where("interval = '1d'")
    newest = daily.groupBy("symbol").agg(F.max("snapshot_date").alias("newest"))
    best = daily.where(is_sound()).groupBy("symbol", utc_day("open_time").alias("day")).agg(
        F.max(F.struct("snapshot_date", *DAY_PRICES)).alias("vendor")
    )
    span = best.groupBy("symbol").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select("symbol", F.explode(F.sequence("first", "last")).alias("day"))
    traded = trade_candles.where((F.col("interval") == "1d") & is_sound())
    traded = traded.select("symbol", utc_day("open_time").alias("day"), F.struct(*DAY_PRICES).alias("trades"))
    vendor = F.col("vendor").isNotNull()
    source = (
        F.when(vendor & (F.col("vendor.snapshot_date") == F.col("newest")), "daily")
        .when(vendor, "older")
        .when(F.col("hourly").isNotNull(), "hourly")
        .when(F.col("trades").isNotNull(), "trades")
        .otherwise("missing")
    )
    own = F.struct(*(F.col("vendor")[c].alias(c) for c in DAY_PRICES))
    prices = F.when(vendor, own).otherwise(F.coalesce("hourly", "trades"))
    return (
        calendar.join(best, ["symbol", "day"], "left")
        .join(full_hourly_days(ohlc.where("interval = '1h'")), ["symbol", "day"], "left")
        .join(traded, ["symbol", "day"], "left")
        .join(newest, "symbol")
        .select("symbol", "day", prices.alias("prices"), source.alias("source"))
        .select("symbol", "day", *(f"prices.{c}" for c in PRICE_COLUMNS), "source")
    )
