"""Time-series analytics over a clean daily series C.

C has one row per (symbol, open_time) and one open time per UTC day, so a
symbol's daily series is bounded by the calendar (a few thousand rows for a
decade). Windows partitioned by symbol therefore hold a bounded number of
rows per task however large the trade or candle tables grow; the data grows
by adding symbols, which spreads over tasks.

Recursive indicators (EMA, Wilder's ATR) are first-order linear
recursions, computed exactly inside the JVM by folding fixed-size blocks of
rows with the ``aggregate`` higher-order function and carrying each block's
decay and sum into the blocks after it (``first_order_recursion``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions import metrics as M
from wickline.functions.timecols import MICROS_PER_DAY, epoch_micros, iso_weekday, utc_day, week_start



def _by_time():
    return Window.partitionBy("symbol").orderBy("open_time")


def _whole_series():
    return Window.partitionBy("symbol")


def _one_day_after(later: Column, earlier: Column) -> Column:
    return (epoch_micros(later) - epoch_micros(earlier)) == F.lit(MICROS_PER_DAY)


def with_previous(c: DataFrame) -> DataFrame:
    """Add prev_close and prev_time: the previous row of the same symbol, whatever the gap."""
    return c.withColumn("prev_close", F.lag("close").over(_by_time())).withColumn(
        "prev_time", F.lag("open_time").over(_by_time())
    )


def _returns(prev_close: Column, close: Column) -> tuple[Column, Column]:
    ratio = F.try_divide(close, prev_close)
    ret = ratio - F.lit(1.0)
    log_ret = F.when(ratio > 0, F.ln(ratio))
    return ret, log_ret


def daily_returns(c: DataFrame) -> DataFrame:
    """Close-to-close simple and log returns; a symbol's first row gives no output."""
    p = with_previous(c).where(F.col("prev_time").isNotNull())
    ret, log_ret = _returns(F.col("prev_close"), F.col("close"))
    gap = ((epoch_micros("open_time") - epoch_micros("prev_time")) / F.lit(MICROS_PER_DAY)).cast("long")
    return p.select(
        "symbol",
        "open_time",
        "prev_close",
        gap.cast("int").alias("gap_days"),
        ret.alias("ret"),
        log_ret.alias("log_ret"),
    )


def rolling_volatility(c: DataFrame, rows: int = 30) -> DataFrame:
    """Trailing ``rows``-candle mean percentage range and sample stddev of log returns."""
    p = with_previous(c)
    _, log_ret = _returns(F.col("prev_close"), F.col("close"))
    w = _by_time().rowsBetween(-(rows - 1), 0)
    return p.select(
        "symbol",
        "open_time",
        F.count(F.lit(1)).over(w).cast("int").alias("window_rows"),
        F.avg(M.price_range_pct("high", "low")).over(w).alias("avg_range_pct"),
        F.stddev_samp(log_ret).over(w).alias("ret_stddev"),
    )


def moving_average_crossover(c: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Short and long simple moving averages of close and the crosses between them."""

    def sma(n: int) -> Column:
        w = _by_time().rowsBetween(-(n - 1), 0)
        return F.when(F.count(F.lit(1)).over(w) == n, F.avg("close").over(w))

    s_name, l_name = f"sma_{short}", f"sma_{long}"
    a = c.select("symbol", "open_time", "close", sma(short).alias(s_name), sma(long).alias(l_name))
    a = a.withColumn("_ps", F.lag(s_name).over(_by_time())).withColumn("_pl", F.lag(l_name).over(_by_time()))
    both = F.col(s_name).isNotNull() & F.col(l_name).isNotNull() & F.col("_ps").isNotNull() & F.col("_pl").isNotNull()
    signal = (
        F.when(both & (F.col("_ps") <= F.col("_pl")) & (F.col(s_name) > F.col(l_name)), F.lit("golden_cross"))
        .when(both & (F.col("_ps") >= F.col("_pl")) & (F.col(s_name) < F.col(l_name)), F.lit("death_cross"))
    )
    return a.select("symbol", "open_time", "close", s_name, l_name, signal.alias("signal"))


def _fold(values: Column, seed: Column, step) -> Column:
    return F.aggregate(values, seed, step)


def first_order_recursion(
    t: DataFrame, value: str, alpha: float, seed: Column, start: int, name: str, block: int = 256
) -> DataFrame:
    """Add ``name``: y = seed on row ``start``, then y_r = alpha * value_r + (1 - alpha) * y_(r-1).

    ``t`` must hold ``symbol``, ``_rn`` (row number within the symbol) and
    ``value``; ``seed`` is constant within a symbol. Rows before ``start``
    get NULL. The recursion is exact for any series length: rows after
    ``start`` are cut into blocks of ``block`` rows; each row folds only its
    own block from zero, each block is summarised by its decay
    (1 - alpha)^len and its folded sum, and a row's block entry state is the
    seed carried through the summaries of the earlier blocks. Every list a
    row folds has at most ``block`` or (blocks so far) elements.
    """
    keep = 1.0 - alpha
    j = F.col("_rn") - F.lit(start)
    x = t.withColumn("_seed", seed)
    x = x.withColumn("_blk", F.when(j >= 1, F.floor((j - 1) / F.lit(block))).cast("long"))
    x = x.withColumn("_pos", F.when(j >= 1, F.pmod(j - 1, F.lit(block))).cast("int"))
    in_block = Window.partitionBy("symbol", "_blk").orderBy("_rn")
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    whole = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = x.withColumn(
        "_local",
        _fold(F.collect_list(value).over(upto), F.lit(0.0), lambda acc, v: F.lit(keep) * acc + F.lit(alpha) * v),
    )
    x = x.withColumn("_sum", F.last("_local").over(whole)).withColumn(
        "_decay", F.pow(F.lit(keep), F.count(F.lit(1)).over(whole).cast("double"))
    )
    marker = F.when(F.col("_pos") == 0, F.struct(F.col("_decay").alias("d"), F.col("_sum").alias("s")))
    earlier = Window.partitionBy("symbol").orderBy("_blk").rangeBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_blocks", F.collect_list(marker).over(earlier))
    entry = _fold(F.col("_blocks"), F.col("_seed"), lambda acc, b: b["d"] * acc + b["s"])
    y = F.pow(F.lit(keep), (F.col("_pos") + 1).cast("double")) * entry + F.col("_local")
    out = (
        F.when(F.col("_rn") < start, F.lit(None).cast("double"))
        .when(F.col("_rn") == start, F.col("_seed"))
        .otherwise(y)
    )
    return x.withColumn(name, out).drop("_seed", "_blk", "_pos", "_local", "_sum", "_decay", "_blocks")


def ema(c: DataFrame, n: int = 20, block: int = 256) -> DataFrame:
    """Exponential moving average of close: ema_1 = close_1, ema_t = a*close_t + (1-a)*ema_(t-1)."""
    alpha = 2.0 / (n + 1)
    name = f"ema_{n}"
    t = c.select("symbol", "open_time", "close").withColumn("_rn", F.row_number().over(_by_time()))
    first_close = F.first(F.when(F.col("_rn") == 1, F.col("close")), ignorenulls=True).over(_whole_series())
    t = first_order_recursion(t, "close", alpha, first_close, 1, name, block)
    return t.select("symbol", "open_time", "close", name, (F.col("close") > F.col(name)).alias("above"))


def true_range(c: DataFrame) -> DataFrame:
    """Add tr: the largest of high - low, |high - previous close|, |low - previous close|."""
    p = with_previous(c)
    tr = F.greatest(
        F.col("high") - F.col("low"),
        F.abs(F.col("high") - F.col("prev_close")),
        F.abs(F.col("low") - F.col("prev_close")),
    )
    return p.withColumn("tr", tr)


def average_true_range(c: DataFrame, n: int = 14, block: int = 256) -> DataFrame:
    """Wilder's average true range: mean of the first n tr, then (prev*(n-1) + tr) / n.

    (prev*(n-1) + tr) / n is the first-order recursion with alpha = 1/n,
    seeded on row n with the mean of the first n true ranges.
    """
    t = true_range(c).select("symbol", "open_time", "tr").withColumn("_rn", F.row_number().over(_by_time()))
    t = t.withColumn("_mean_n", F.when(F.col("_rn") == n, F.avg("tr").over(_by_time().rowsBetween(-(n - 1), 0))))
    seed = F.first("_mean_n", ignorenulls=True).over(_whole_series())
    t = first_order_recursion(t, "tr", 1.0 / n, seed, n, f"atr_{n}", block)
    return t.select("symbol", "open_time", "tr", f"atr_{n}")


def runs(c: DataFrame, label: Column, name: str) -> DataFrame:
    """Label each row with a run id: runs are maximal same-label rows exactly one day apart."""
    x = c.withColumn(name, label)
    x = x.withColumn("_prev_label", F.lag(name).over(_by_time())).withColumn(
        "_prev_time", F.lag("open_time").over(_by_time())
    )
    starts = (
        F.col("_prev_time").isNull()
        | (F.col("_prev_label") != F.col(name))
        | ~_one_day_after(F.col("open_time"), F.col("_prev_time"))
    )
    return x.withColumn("run_id", F.sum(F.when(starts, 1).otherwise(0)).over(_by_time()))


def volatility_streaks(c: DataFrame) -> DataFrame:
    """Maximal runs of one volatility level on consecutive days, single days included."""
    level = M.volatility_level(M.price_range_pct("high", "low"))
    r = runs(c, level, "volatility_level")
    return r.groupBy("symbol", "run_id", "volatility_level").agg(
        F.min("open_time").alias("start_time"),
        F.max("open_time").alias("end_time"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).select("symbol", "volatility_level", "start_time", "end_time", "days")


def longest_green_streak(c: DataFrame) -> DataFrame:
    """Each symbol's longest run of consecutive Green days, ties to the earliest start."""
    r = runs(c, M.candle_color("open", "close"), "candle_color")
    streaks = (
        r.where(F.col("candle_color") == "Green")
        .groupBy("symbol", "run_id")
        .agg(
            F.min("open_time").alias("start_time"),
            F.max("open_time").alias("end_time"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
    )
    w = Window.partitionBy("symbol").orderBy(F.col("days").desc(), F.col("start_time").asc())
    return (
        streaks.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("symbol", "start_time", "end_time", "days")
    )


def max_drawdown(c: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall in close per symbol, with the peak and trough times."""
    x = c.where(F.col("close") > 0).select("symbol", "open_time", "close")
    x = x.withColumn("peak", F.max("close").over(_by_time().rowsBetween(Window.unboundedPreceding, 0)))
    x = x.withColumn("dd", (F.col("peak") - F.col("close")) / F.col("peak"))
    x = x.withColumn("mdd", F.max("dd").over(_whole_series()))
    x = x.withColumn("trough_time", F.min(F.when(F.col("dd") == F.col("mdd"), F.col("open_time"))).over(_whole_series()))
    at_trough = F.col("open_time") == F.col("trough_time")
    x = x.withColumn("peak_close", F.first(F.when(at_trough, F.col("peak")), ignorenulls=True).over(_whole_series()))
    x = x.withColumn("trough_close", F.first(F.when(at_trough, F.col("close")), ignorenulls=True).over(_whole_series()))
    is_peak = (F.col("open_time") <= F.col("trough_time")) & (F.col("close") == F.col("peak_close"))
    return x.groupBy("symbol").agg(
        F.first("mdd").alias("max_drawdown"),
        F.min(F.when(is_peak, F.col("open_time"))).alias("peak_time"),
        F.first("trough_time").alias("trough_time"),
        F.first("peak_close").alias("peak_close"),
        F.first("trough_close").alias("trough_close"),
    )


def all_time_high_days(c: DataFrame) -> DataFrame:
    """Rows whose close beats every earlier close of the symbol; the first row counts."""
    earlier = _by_time().rowsBetween(Window.unboundedPreceding, -1)
    x = c.select("symbol", "open_time", "close", F.max("close").over(earlier).alias("previous_high"))
    return x.where(F.col("previous_high").isNull() | (F.col("close") > F.col("previous_high")))


def gap_report(c: DataFrame) -> DataFrame:
    """Runs of missing UTC days between consecutive rows of a symbol."""
    x = c.select("symbol", utc_day("open_time").alias("day"))
    x = x.withColumn("_prev", F.lag("day").over(Window.partitionBy("symbol").orderBy("day")))
    gap = F.datediff("day", "_prev") - F.lit(1)
    return x.where(F.col("_prev").isNotNull() & (gap >= 1)).select(
        "symbol",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        gap.cast("int").alias("missing_days"),
    )


def signal_backtest(c: DataFrame) -> DataFrame:
    """One trade per Green, High-volatility row: bought at its close, sold at the symbol's next close.

    ``equity`` compounds the symbol's trades so far; ``hold_equity`` is the
    gain of holding since its first row. Rows without a close above 0 are left out.
    """
    w = _by_time()
    buy = (M.candle_color("open", "close") == M.GREEN) & (M.volatility_level(M.price_range_pct("high", "low")) == "High")
    trades = c.where("close > 0").select(
        "symbol",
        F.col("open_time").alias("entry_time"),
        F.lead("open_time").over(w).alias("exit_time"),
        F.col("close").alias("entry_price"),
        F.lead("close").over(w).alias("exit_price"),
        F.first("close").over(w).alias("_first"),
        buy.alias("_buy"),
    ).where(F.col("_buy") & F.col("exit_time").isNotNull())
    growth = F.col("exit_price") / F.col("entry_price")
    so_far = Window.partitionBy("symbol").orderBy("entry_time").rowsBetween(Window.unboundedPreceding, 0)
    return trades.select(
        "symbol", "entry_time", "exit_time", "entry_price", "exit_price",
        (growth - 1).alias("trade_return"),
        F.product(growth).over(so_far).alias("equity"),
        (F.col("exit_price") / F.col("_first")).alias("hold_equity"),
    )


def range_pct_anomalies(c: DataFrame, baseline_rows: int = 90, min_rows: int = 30, k: float = 3.0) -> DataFrame:
    """Rows whose percentage range exceeds mean + k*sd of the previous ``baseline_rows`` rows."""
    x = c.select("symbol", "open_time", M.price_range_pct("high", "low").alias("pct")).where(
        F.col("pct").isNotNull()
    )
    w = _by_time().rowsBetween(-baseline_rows, -1)
    x = x.select(
        "symbol",
        "open_time",
        "pct",
        F.count("pct").over(w).alias("_n"),
        F.avg("pct").over(w).alias("baseline_mean"),
        F.stddev_samp("pct").over(w).alias("baseline_sd"),
    )
    hit = (F.col("_n") >= min_rows) & (F.col("pct") > F.col("baseline_mean") + F.lit(k) * F.col("baseline_sd"))
    z = F.try_divide(F.col("pct") - F.col("baseline_mean"), F.col("baseline_sd"))
    return x.where(hit).select("symbol", "open_time", "pct", "baseline_mean", "baseline_sd", z.alias("z"))


def level_transitions(c: DataFrame) -> DataFrame:
    """(symbol, from_level, to_level) for each pair of rows exactly one day apart."""
    level = M.volatility_level(M.price_range_pct("high", "low"))
    x = c.select("symbol", "open_time", level.alias("to_level"))
    x = x.withColumn("from_level", F.lag("to_level").over(_by_time())).withColumn(
        "_prev_time", F.lag("open_time").over(_by_time())
    )
    return x.where(
        F.col("_prev_time").isNotNull() & _one_day_after(F.col("open_time"), F.col("_prev_time"))
    ).select("symbol", "from_level", "to_level")


def volatility_transition_matrix(c: DataFrame) -> DataFrame:
    """Transition counts and probabilities between volatility levels of consecutive days."""
    counts = level_transitions(c).groupBy("symbol", "from_level", "to_level").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    w = Window.partitionBy("symbol", "from_level")
    return counts.withColumn("probability", F.col("transitions") / F.sum("transitions").over(w))


def weekly_candles(c: DataFrame) -> DataFrame:
    """Daily candles resampled to weeks starting Monday 00:00 UTC."""
    return c.groupBy("symbol", week_start(utc_day("open_time")).alias("week_start")).agg(
        F.min_by("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "open_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def monthly_summary(c: DataFrame) -> DataFrame:
    """Monthly candle, Green days, High days and mean percentage range per symbol."""
    pct = M.price_range_pct("high", "low")
    return c.groupBy("symbol", F.trunc(utc_day("open_time"), "month").alias("month")).agg(
        F.min_by("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "open_time").alias("close"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.count_if(M.candle_color("open", "close") == "Green").cast("int").alias("green_days"),
        F.count_if(M.volatility_level(pct) == "High").cast("int").alias("high_days"),
        F.avg(pct).alias("avg_range_pct"),
    )


def volatility_by_weekday(c: DataFrame) -> DataFrame:
    """Volatility level counts per ISO weekday (1 = Monday) and their share."""
    level = M.volatility_level(M.price_range_pct("high", "low"))
    counts = c.groupBy("symbol", iso_weekday(utc_day("open_time")).alias("weekday"), level.alias("volatility_level")).agg(
        F.count(F.lit(1)).alias("days")
    )
    w = Window.partitionBy("symbol", "weekday")
    return counts.withColumn("share", F.col("days") / F.sum("days").over(w))


def top_range_days(c: DataFrame, k: int = 10) -> DataFrame:
    """Each symbol's k widest days by percentage range, ties to the earlier open time."""
    x = c.select("symbol", "open_time", M.price_range_pct("high", "low").alias("price_range_pct"), "close").where(
        F.col("price_range_pct").isNotNull()
    )
    w = Window.partitionBy("symbol").orderBy(F.col("price_range_pct").desc(), F.col("open_time").asc())
    return (
        x.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("symbol", F.col("rank").cast("int").alias("rank"), "open_time", "price_range_pct", "close")
    )


def price_trend_slope(c: DataFrame) -> DataFrame:
    """Least-squares line of average price on day number per (symbol, month)."""
    x = c.select(
        "symbol",
        F.trunc(utc_day("open_time"), "month").alias("month"),
        (epoch_micros("open_time") / F.lit(float(MICROS_PER_DAY))).alias("x"),
        M.avg_price("open", "close").alias("y"),
    )
    g = x.groupBy("symbol", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
    )
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    x0 = F.unix_date("month").cast("double")
    return g.where(F.col("n") >= 2).select(
        "symbol",
        "month",
        F.col("n").cast("int").alias("days"),
        slope.alias("slope"),
        (F.col("my") + slope * (x0 - F.col("mx"))).alias("intercept_at_start"),
        (F.try_divide(slope, F.col("my")) * F.lit(100.0)).alias("slope_pct"),
    )
