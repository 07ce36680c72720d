"""Filters, screens and dashboard aggregations over a metrics table.

Every function takes a metrics DataFrame ``m`` (the columns of daily_range)
and returns a lazy DataFrame. Date ranges are half-open ``[start, end)`` on
the ``date`` column itself. When ``m`` is a published table with a stored
``period`` partition column, a predicate on ``period`` is added as well so
the scan prunes partitions; the predicate on ``date`` keeps results exact
when a range starts or ends inside a partition.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.timecols import day_literal, utc_day


def _as_date(d) -> date:
    return d if isinstance(d, date) else date.fromisoformat(str(d))


def _range_predicate(m: DataFrame, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= day_literal(_as_date(start).isoformat()))
    if end is not None:
        cond = cond & (F.col("date") < day_literal(_as_date(end).isoformat()))
    if "period" in m.columns:
        # Partition pruning: the period of a row is its UTC day truncated to the
        # table's grain, which the column's metadata names; a year is safe for every grain.
        if start is not None:
            first = F.lit(_as_date(start).isoformat()).cast("date")
            grain = m.schema["period"].metadata.get("grain", "year")
            cond = cond & (F.col("period") >= (first if grain == "day" else F.trunc(first, grain)))
        if end is not None:
            cond = cond & (F.col("period") < F.lit(_as_date(end).isoformat()).cast("date"))
    return cond


def _visible(m: DataFrame) -> DataFrame:
    return m.drop("period") if "period" in m.columns else m


def metrics_between(m: DataFrame, start, end) -> DataFrame:
    """Rows with start <= date < end, all columns unchanged."""
    return _visible(m.where(_range_predicate(m, start, end)))


def metrics_on(m: DataFrame, day) -> DataFrame:
    """Rows whose date falls in the UTC calendar day ``day``."""
    d = _as_date(day)
    return metrics_between(m, d, d + timedelta(days=1))


def volatility_on(m: DataFrame, day) -> DataFrame:
    """Percentage range and volatility level of each pair on one day."""
    return metrics_on(m, day).select("symbol", "date", "price_range_pct", "volatility_level")


def screen(m: DataFrame, color: str | None = None, level: str | None = None, start=None, end=None) -> DataFrame:
    """Rows matching an exact candle colour and/or volatility level, optionally in a date range."""
    out = m.where(_range_predicate(m, start, end))
    if color is not None:
        out = out.where(F.col("candle_color") == F.lit(color))
    if level is not None:
        out = out.where(F.col("volatility_level") == F.lit(level))
    return _visible(out)


def year_bounds(year: int) -> tuple[date, date]:
    return date(year, 1, 1), date(year + 1, 1, 1)


def month_bounds(year: int, month: int) -> tuple[date, date]:
    start = date(year, month, 1)
    end = date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def volatility_distribution(m: DataFrame) -> DataFrame:
    """Days per (symbol, volatility level) and their share of the symbol's days."""
    counts = m.groupBy("symbol", "volatility_level").agg(F.count(F.lit(1)).alias("days"))
    # At most three rows per symbol reach this window.
    per_symbol = Window.partitionBy("symbol")
    return counts.withColumn("share", F.col("days") / F.sum("days").over(per_symbol))


def price_trend(m: DataFrame, start=None, end=None) -> DataFrame:
    """Average price in time order per pair."""
    out = m.where(_range_predicate(m, start, end)) if (start or end) else m
    return out.select("symbol", "date", "avg_price").orderBy("symbol", "date")


def volatility_by_year(m: DataFrame) -> DataFrame:
    """Days, Green days and share per (symbol, UTC year, volatility level)."""
    counts = (
        m.withColumn("year", F.year(utc_day("date")).cast("int"))
        .groupBy("symbol", "year", "volatility_level")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("candle_color") == "Green").alias("green_days"),
        )
    )
    per_year = Window.partitionBy("symbol", "year")
    return counts.withColumn("share", F.col("days") / F.sum("days").over(per_year))


def color_level_cube(m: DataFrame) -> DataFrame:
    """Day counts over every subset of (symbol, candle_color, volatility_level); NULL means all.

    The grand total comes from a global aggregate so it exists (as 0) even
    when ``m`` is empty, as a SQL CUBE returns it.
    """
    dims = ("symbol", "candle_color", "volatility_level")
    cells = (
        m.cube(*dims)
        .agg(F.count(F.lit(1)).alias("days"), F.grouping_id().alias("_g"))
        .where(F.col("_g") != (1 << len(dims)) - 1)
        .drop("_g")
    )
    total = m.agg(F.count(F.lit(1)).alias("days")).select(
        *[F.lit(None).cast("string").alias(d) for d in dims], "days"
    )
    return cells.unionByName(total)


def range_pct_histogram(m: DataFrame) -> DataFrame:
    """Days per one-point bucket of percentage range: -1 for negatives, 50 for 50 and above."""
    pct = F.col("price_range_pct")
    bucket = (
        F.when(pct < 0, F.lit(-1))
        .when(pct >= 50, F.lit(50))
        .otherwise(F.floor(pct))
        .cast("int")
    )
    return (
        m.where(pct.isNotNull() & ~F.isnan(pct))
        .groupBy("symbol", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("days"))
    )


def approx_range_pct_percentiles(m: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact day count and approximate median and 90th percentile of percentage range per pair.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot pair is
    summarised map-side instead of being sorted in one task.
    """
    pct = F.col("price_range_pct")
    q = F.percentile_approx(pct, [0.5, 0.9], accuracy)
    return (
        m.where(pct.isNotNull() & ~F.isnan(pct))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
        .select("symbol", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
