"""Raw candle rows to metrics rows and clean daily series.

A raw candle table holds every loaded snapshot of every (symbol, interval)
series. The newest snapshot of a series is found with a grouped maximum,
which Spark pre-aggregates on the map side; the result has one row per
series and joins back as a broadcast semi join, so the large table is never
shuffled for it and a hot series costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.functions import metrics as M
from wickline.functions.timecols import MILLISECOND_DIGITS, epoch_time, parse_candle_time
from wickline.operators.joins import bounded
from wickline.operators.validation import REQUIRED_SOURCE_COLUMNS, enforce_not_null, require_columns

SERIES_KEYS = ("symbol", "interval")
PRICE_COLUMNS = ("open", "high", "low", "close")
# Required columns of a typed raw candle table, checked in this order, by exact name.
REQUIRED_TABLE_COLUMNS = ("open_time", "open", "high", "low", "close")

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), False),
        T.StructField("interval", T.StringType(), False),
        T.StructField("date", T.TimestampType(), False),
        T.StructField("avg_price", T.DoubleType(), False),
        T.StructField("price_range", T.DoubleType(), False),
        T.StructField("price_range_pct", T.DoubleType(), False),
        T.StructField("vwap", T.DoubleType(), False),
        T.StructField("candle_color", T.StringType(), False),
        T.StructField("volatility_level", T.StringType(), False),
    ]
)
METRICS_OUTPUT = tuple(f.name for f in METRICS_SCHEMA.fields)

CLEAN_COLUMNS = ("symbol", "open_time", "open", "high", "low", "close", "volume", "trade_count")


def newest_snapshot(rows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Rows of ``rows`` whose snapshot_date is the newest of their series."""
    newest = rows.groupBy(*keys).agg(F.max("snapshot_date").alias("snapshot_date"))
    return rows.join(bounded(newest), [*keys, "snapshot_date"], "left_semi")


def snapshot_ranks(rows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per (series, snapshot_date) with rank 1 for the newest, 2 for the one before, ..."""
    snaps = rows.select(*keys, "snapshot_date").distinct()
    w = Window.partitionBy(*keys).orderBy(F.col("snapshot_date").desc())
    # One row per snapshot of a series: the window holds a handful of rows per series.
    return snaps.withColumn("snapshot_rank", F.row_number().over(w))


def _first_null_column(m: DataFrame) -> Column:
    """Name of the first metrics column (in output order) that is NULL in a row, else NULL."""
    expr = F.lit(None).cast("string")
    for name in reversed(M.METRIC_COLUMNS):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def metrics_rows(rows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per-row metrics of typed candle rows, NULLs left in place; keeps the series keys."""
    require_columns(rows, REQUIRED_TABLE_COLUMNS)
    return rows.select(*keys, *M.metric_columns())


def split_by_series_nulls(m: DataFrame, keys=SERIES_KEYS) -> tuple[DataFrame, DataFrame]:
    """Split metrics rows into accepted rows and a report of rejected series.

    A series is rejected whole when any of its rows holds a NULL metric. The
    report has one row per rejected series: the first column (in output
    order) that held a NULL, and how many rows held one.
    """
    flagged = m.withColumn("_null_col", _first_null_column(m))
    order = F.array_position(F.array(*[F.lit(c) for c in M.METRIC_COLUMNS]), F.col("_null_col"))
    report = (
        flagged.where(F.col("_null_col").isNotNull())
        .groupBy(*keys)
        .agg(
            F.min_by("_null_col", order).alias("null_column"),
            F.count(F.lit(1)).alias("null_rows"),
        )
    )
    report = bounded(report)
    accepted = m.join(report.select(*keys), list(keys), "left_anti")
    return accepted, report


def daily_range(raw: DataFrame, keys=SERIES_KEYS) -> tuple[DataFrame, DataFrame]:
    """Metrics of every row of accepted series, plus the rejection report.

    The accepted rows hold no NULL by construction. ``declare_non_nullable``
    turns that into a declared schema; apply it at a write or a final read,
    never below a filter, because Catalyst may push a filter (with the guard
    inside it) beneath the join that removes rejected series.
    """
    return split_by_series_nulls(metrics_rows(raw, keys), keys)


def declare_non_nullable(m: DataFrame) -> DataFrame:
    """Metrics rows with every column declared non-nullable; a NULL fails the job."""
    return enforce_not_null(m, METRICS_SCHEMA, "daily_range")


def daily_range_latest(ohlc: DataFrame, keys=SERIES_KEYS) -> tuple[DataFrame, DataFrame]:
    """daily_range over the newest snapshot of every (symbol, interval) series.

    One pass over the candles finds both the newest snapshot of each series and
    the NULLs in its metrics; a second one reads the accepted rows.
    """
    require_columns(ohlc, REQUIRED_TABLE_COLUMNS)
    m = ohlc.select("snapshot_date", *keys, *M.metric_columns())
    names = F.array(*[F.lit(c) for c in M.METRIC_COLUMNS])
    snapshots = (
        m.withColumn("_null", F.array_position(names, _first_null_column(m)))
        .groupBy(*keys, "snapshot_date")
        .agg(F.min("_null").alias("first_null"), F.count("_null").alias("null_rows"))
        .groupBy(*keys)
        .agg(F.max(F.struct("snapshot_date", "first_null", "null_rows")).alias("newest"))
    )
    newest = bounded(snapshots.select(*keys, "newest.*").dropna(subset=[*keys, "snapshot_date"]))
    report = newest.where("null_rows > 0").select(*keys, names[F.col("first_null").cast("int") - 1].alias("null_column"), "null_rows")
    latest = m.join(newest, [*keys, "snapshot_date"], "left_semi").drop("snapshot_date")
    return latest.join(report.select(*keys), list(keys), "left_anti"), report


def daily_metrics(ohlc: DataFrame) -> DataFrame:
    """The daily ('1d') rows of daily_range, the table the dashboard screens read."""
    m, _ = daily_range_latest(ohlc.where(F.col("interval") == "1d"))
    return m


def valid_prices(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def clean_series(ohlc: DataFrame, interval: str = "1d") -> DataFrame:
    """One clean candle per (symbol, open_time) from the newest snapshot of one interval.

    Rows with a NULL open time or a NULL or NaN price are dropped. Of rows
    sharing an open time the greatest by (close, open, high, low, volume)
    wins, so exact repeats count once. Groups are the copies of one candle,
    so they stay small whatever the data size.
    """
    rows = ohlc.where(F.col("interval") == interval)
    latest = newest_snapshot(rows)
    valid = latest.where(F.col("open_time").isNotNull() & valid_prices(*PRICE_COLUMNS))
    best = valid.groupBy("symbol", "open_time").agg(
        F.max(
            F.struct(
                "close",
                "open",
                "high",
                "low",
                "volume",
                F.col("number_of_trades").alias("trade_count"),
            )
        ).alias("b")
    )
    return best.select(
        "symbol",
        "open_time",
        F.col("b.open").alias("open"),
        F.col("b.high").alias("high"),
        F.col("b.low").alias("low"),
        F.col("b.close").alias("close"),
        F.col("b.volume").alias("volume"),
        F.col("b.trade_count").cast("long").alias("trade_count"),
    )


def clean_daily_series(ohlc: DataFrame) -> DataFrame:
    """The clean daily series C: one daily candle per pair and day."""
    return clean_series(ohlc, "1d")


def with_labels(c: DataFrame) -> DataFrame:
    """Add pct, candle_color and volatility_level to clean candles by the metric formulas."""
    pct = M.price_range_pct("high", "low")
    return (
        c.withColumn("pct", pct)
        .withColumn("candle_color", M.candle_color("open", "close"))
        .withColumn("volatility_level", M.volatility_level(F.col("pct")))
    )


def candle_time(df: DataFrame, name: str) -> Column:
    """A candle open-time column as a timestamp, whatever type it was read as.

    Text is parsed as vendor time (dates, date-times with optional fraction
    and ' UTC', or an epoch number); numbers are epoch seconds, or
    milliseconds from twelve digits on; dates and timestamps are cast.
    Unparseable values become NULL.
    """
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_candle_time(col)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType, T.DoubleType, T.FloatType)):
        number = col.cast("long")
        return epoch_time(number, F.abs(number) >= 10 ** (MILLISECOND_DIGITS - 1))
    return col.cast("timestamp")


def source_daily_range(candles: DataFrame) -> DataFrame:
    """The seven metrics columns from a table with the vendor's column names.

    Checks 'Open time', 'Open', 'High', 'Low' and 'Close' by exact name
    first; other columns are dropped. Prices are cast to double before any
    arithmetic, so integer prices cannot overflow.
    """
    require_columns(candles, REQUIRED_SOURCE_COLUMNS)
    typed = candles.select(
        candle_time(candles, "Open time").alias("open_time"),
        *[F.col(f"`{src}`").cast("double").alias(src.lower()) for src in ("Open", "High", "Low", "Close")],
    )
    return typed.select(*M.metric_columns())
