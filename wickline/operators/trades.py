"""Trade-feed operators.

The raw feed repeats some trades (redelivered copies that agree in every
column except ingest_time and symbol case) and one pair may hold a large
share of all rows. The plans here follow three rules:

- Deduplication shuffles on trade_id, which spreads evenly whatever the
  pair mix. Everything after it groups by (symbol, time bucket) with
  map-side partial aggregation, so a hot pair reaches the shuffle as one
  partial row per map task.
- Coarse candles (4h, 1d) are rolled up from hourly partial candles, never
  recomputed from trades.
- Order statistics (medians, top-k) work on pre-aggregated or pre-limited
  rows: a per-price count table for medians, and Spark's partial
  window-group limit for top-k, so no hot group is sorted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions import metrics as M
from wickline.functions.timecols import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    utc_day,
    utc_floor,
    utc_hour_of_day,
)
from wickline.operators.joins import bounded

TRADE_COLUMNS = (
    "trade_id",
    "symbol",
    "price",
    "qty",
    "quote_qty",
    "trade_time",
    "is_buyer_maker",
    "ingest_time",
)

# Candle intervals built from trades, with their widths in seconds.
INTERVAL_SECONDS = {"1h": 3_600, "4h": 14_400, "1d": 86_400}

# The order key of a trade within its UTC day, as one decimal: microseconds
# since the day's start times 10^20, plus the trade id shifted by 2^63 so it is
# never negative (every 64-bit id then fits below 10^20). It orders trades
# exactly like (trade_time, trade_id), and a decimal buffer lets Spark
# hash-aggregate first and last trades.
ORDER_KEY_TYPE = "decimal(38,0)"
_ID_SPAN = 10**20
_ID_SHIFT = 2**63

# Value areas: prices of one cell differ by a ten-thousandth at most, and a day's
# quantity is cut into a block for each so many prices.
PRICE_CELLS = 10_000
BLOCK_PRICES = 10_000


def trade_order_key(ts: str = "trade_time", trade_id: str = "trade_id") -> Column:
    """Decimal key ordering trades like (trade_time, trade_id) within one UTC day."""
    micros = epoch_micros(ts)
    in_day = micros - F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long") * F.lit(MICROS_PER_DAY)
    span = F.lit(str(_ID_SPAN)).cast(ORDER_KEY_TYPE)
    shift = F.lit(str(_ID_SHIFT)).cast(ORDER_KEY_TYPE)
    return (in_day.cast(ORDER_KEY_TYPE) * span + (F.col(trade_id).cast(ORDER_KEY_TYPE) + shift)).cast(ORDER_KEY_TYPE)


def merge_aggs() -> list[Column]:
    """Aggregates that merge candle partials of windows within one UTC day."""
    return [
        F.min("first_key").alias("first_key"),
        F.min_by("open", "first_key").alias("open"),
        F.max("last_key").alias("last_key"),
        F.max_by("close", "last_key").alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("quote_volume").alias("quote_volume"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("taker_buy_volume").alias("taker_buy_volume"),
    ]


def distinct_trades(trades: DataFrame, with_copies: bool = False, extra: tuple[Column, ...] = ()) -> DataFrame:
    """One row per trade_id: symbol upper-cased, earliest ingest_time of its copies.

    With ``with_copies`` a ``copies`` column counts the raw rows of the trade.
    ``extra`` are more aggregates over the copies, which follow the other columns.
    """
    # Copies agree on the upper-cased symbol, so it is part of the key: every
    # remaining buffer is fixed-width and Spark can hash-aggregate.
    aggs = [
        F.max("price").alias("price"),
        F.max("qty").alias("qty"),
        F.max("quote_qty").alias("quote_qty"),
        F.max("trade_time").alias("trade_time"),
        F.max("is_buyer_maker").alias("is_buyer_maker"),
        F.min("ingest_time").alias("ingest_time"),
    ]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = trades.groupBy("trade_id", F.upper("symbol").alias("symbol")).agg(*aggs, *extra)
    return out.select(*TRADE_COLUMNS, *out.columns[len(TRADE_COLUMNS) :])


def _taker_buy(qty: Column, is_buyer_maker: Column) -> Column:
    return F.sum(F.when(is_buyer_maker == F.lit(False), qty).otherwise(F.lit(0.0)))


def _seller(qty: Column, is_buyer_maker: Column) -> Column:
    return F.sum(F.when(is_buyer_maker == F.lit(True), qty).otherwise(F.lit(0.0)))


def hourly_partials(distinct: DataFrame) -> DataFrame:
    """Hourly candle partials with the order keys of their first and last trade."""
    priced = distinct.where(F.col("price").isNotNull()).withColumn("_key", trade_order_key())
    return priced.groupBy("symbol", utc_floor("trade_time", 3_600).alias("open_time")).agg(
        F.min("_key").alias("first_key"),
        F.min_by("price", "_key").alias("open"),
        F.max("_key").alias("last_key"),
        F.max_by("price", "_key").alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("qty").alias("volume"),
        F.sum("quote_qty").alias("quote_volume"),
        F.count(F.lit(1)).alias("trade_count"),
        _taker_buy(F.col("qty"), F.col("is_buyer_maker")).alias("taker_buy_volume"),
    )


def merge_partials(parts: DataFrame, seconds: int) -> DataFrame:
    """Merge candle partials into candles of ``seconds`` width aligned to UTC midnight (at most a day)."""
    return parts.groupBy("symbol", utc_floor("open_time", seconds).alias("open_time")).agg(*merge_aggs())


def finish_candles(parts: DataFrame, interval: str) -> DataFrame:
    return parts.select(
        "symbol",
        F.lit(interval).alias("interval"),
        "open_time",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "quote_volume",
        F.col("trade_count").cast("long").alias("trade_count"),
        "taker_buy_volume",
    )


def candles_from_trades(distinct: DataFrame, intervals=("1h", "4h", "1d")) -> DataFrame:
    """OHLCV candles per pair at each interval; coarser ones roll up from the hourly partials."""
    hourly = hourly_partials(distinct)
    out = None
    for interval in intervals:
        seconds = INTERVAL_SECONDS[interval]
        parts = hourly if seconds == 3_600 else merge_partials(hourly, seconds)
        c = finish_candles(parts, interval)
        out = c if out is None else out.unionByName(c)
    return out


def intraday_metrics(candles: DataFrame) -> DataFrame:
    """The six candle metrics of 1h and 4h candles, with their symbol and interval."""
    intraday = candles.where(F.col("interval").isin("1h", "4h"))
    return intraday.select("symbol", "interval", *M.metric_columns())


def volume_weighted_price(distinct: DataFrame) -> DataFrame:
    """Volume-weighted average price, base volume and trade count per pair and UTC day."""
    t = distinct.where(F.col("price").isNotNull() & (F.col("qty") > 0))
    return t.groupBy("symbol", utc_day("trade_time").alias("day")).agg(
        (F.sum(F.col("price") * F.col("qty")) / F.sum("qty")).alias("weighted_price"),
        F.sum("qty").alias("base_volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def late_trade_report(distinct_with_copies: DataFrame) -> DataFrame:
    """Arrival lateness per pair and UTC day of trade time."""
    lateness = epoch_micros("ingest_time") - epoch_micros("trade_time")
    hour = 3_600 * MICROS_PER_SECOND
    return (
        distinct_with_copies.withColumn("_late", lateness)
        .groupBy("symbol", utc_day("trade_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(F.col("_late") > hour).alias("late_trades"),
            F.count_if(F.col("_late") > 24 * hour).alias("very_late_trades"),
            (F.max("_late") / F.lit(float(MICROS_PER_SECOND))).alias("max_lateness_s"),
            F.count_if(F.col("copies") > 1).alias("redelivered"),
        )
    )


def taker_buy_share(distinct: DataFrame) -> DataFrame:
    """Buyer- and seller-initiated quantity per pair and day and the buyer share."""
    g = distinct.groupBy("symbol", utc_day("trade_time").alias("day")).agg(
        _taker_buy(F.col("qty"), F.col("is_buyer_maker")).alias("buy_qty"),
        _seller(F.col("qty"), F.col("is_buyer_maker")).alias("sell_qty"),
        F.count_if(F.col("is_buyer_maker").isNull()).alias("unknown_trades"),
    )
    share = F.try_divide(F.col("buy_qty"), F.col("buy_qty") + F.col("sell_qty"))
    return g.withColumn("taker_buy_share", share)


def minute_order_flow(distinct: DataFrame) -> DataFrame:
    """Buyer- and seller-initiated quantity per pair and UTC minute."""
    g = distinct.groupBy("symbol", utc_floor("trade_time", 60).alias("minute")).agg(
        _taker_buy(F.col("qty"), F.col("is_buyer_maker")).alias("buy_qty"),
        _seller(F.col("qty"), F.col("is_buyer_maker")).alias("sell_qty"),
        F.count(F.lit(1)).alias("trades"),
    )
    return g.select(
        "symbol", "minute", "buy_qty", "sell_qty", (F.col("buy_qty") - F.col("sell_qty")).alias("net_qty"), "trades"
    )


def hourly_activity_profile(distinct: DataFrame) -> DataFrame:
    """Trades, quote volume and share of trades per pair and hour of the UTC day."""
    g = distinct.groupBy("symbol", utc_hour_of_day("trade_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("quote_qty"), F.lit(0.0)).alias("quote_volume"),
    )
    # At most 24 rows per symbol reach this window.
    return g.withColumn("share", F.col("trades") / F.sum("trades").over(Window.partitionBy("symbol")))


def top_symbols_by_quote_volume(distinct: DataFrame, k: int = 5) -> DataFrame:
    """The k pairs with the largest quote volume on each UTC day, ties by symbol."""
    g = (
        distinct.where(F.col("quote_qty").isNotNull())
        .groupBy(utc_day("trade_time").alias("day"), "symbol")
        .agg(F.sum("quote_qty").alias("quote_volume"), F.count(F.lit(1)).alias("trades"))
    )
    w = Window.partitionBy("day").orderBy(F.col("quote_volume").desc(), F.col("symbol").asc())
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "symbol", "quote_volume", "trades")
    )


def largest_trades(distinct: DataFrame, k: int = 10) -> DataFrame:
    """Each pair's k largest trades by quote value, ties by smaller trade_id.

    The row_number filter lets Spark insert a partial window-group limit
    before the shuffle, so each map task sends at most k rows per pair.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("quote_qty").desc(), F.col("trade_id").asc())
    return (
        distinct.where(F.col("quote_qty").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "symbol", F.col("rank").cast("int").alias("rank"), "trade_id", "trade_time", "price", "qty", "quote_qty"
        )
    )


def approx_trade_size_quantiles(distinct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trade count and approximate 50/90/99th percentiles of quote value per pair."""
    q = F.percentile_approx("quote_qty", [0.5, 0.9, 0.99], accuracy)
    return (
        distinct.where(F.col("quote_qty").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trades"), q.alias("q"))
        .select("symbol", "trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_active_symbols(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pairs trading in each UTC hour (HyperLogLog++ sketches, merged map-side)."""
    return trades.groupBy(utc_floor("trade_time", 3_600).alias("hour")).agg(
        F.approx_count_distinct(F.upper("symbol"), rsd).alias("active_symbols")
    )


def hourly_lower_medians(distinct: DataFrame) -> DataFrame:
    """Per-(symbol, hour, price) trade counts with the group's lower median price.

    Trades are first counted per distinct price, so the window that finds the
    ceil(n/2)-th smallest price sorts distinct prices, not trades.
    """
    counts = (
        distinct.where(F.col("price").isNotNull())
        .groupBy("symbol", utc_floor("trade_time", 3_600).alias("hour"), "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy("symbol", "hour")
    upto = group.orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("n").over(upto)).withColumn("_total", F.sum("n").over(group))
    need = F.ceil(F.col("_total") / F.lit(2.0))
    return counts.withColumn("median_price", F.min(F.when(F.col("_cum") >= need, F.col("price"))).over(group))


def bad_ticks(distinct: DataFrame, factor: float = 5.0) -> DataFrame:
    """Trades priced above factor x or below 1/factor of their pair's lower median in the hour.

    Only the flagged (symbol, hour, price) cells, which are rare, are joined
    back to the trades, as a size-checked broadcast.
    """
    cells = hourly_lower_medians(distinct)
    p, med = F.col("price"), F.col("median_price")
    flagged = cells.where((p > F.lit(factor) * med) | (p < med / F.lit(factor))).select(
        "symbol", "hour", "price", "median_price"
    )
    t = distinct.where(F.col("price").isNotNull()).withColumn("hour", utc_floor("trade_time", 3_600))
    j = t.join(bounded(flagged), ["symbol", "hour", "price"], "inner")
    return j.select(
        "trade_id", "symbol", "trade_time", "price", "median_price", F.try_divide("price", "median_price").alias("ratio")
    )


def symbol_coverage(markets: DataFrame, ohlc: DataFrame, trades: DataFrame) -> DataFrame:
    """Symbols across listing, candle and trade tables, compared upper-cased."""
    listed = markets.select(F.upper("symbol").alias("symbol")).distinct().withColumn("listed", F.lit(True))
    candles = (
        ohlc.select(F.upper("symbol").alias("symbol"), "interval")
        .distinct()
        .groupBy("symbol")
        .agg(F.count("interval").alias("candle_series"))
    )
    traded = trades.groupBy(F.upper("symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("trade_rows"),
        F.count_if(F.col("symbol") != F.upper("symbol")).alias("case_variants"),
    )
    j = listed.join(candles, "symbol", "full_outer").join(traded, "symbol", "full_outer")
    return j.select(
        "symbol",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("candle_series", F.lit(0)).cast("long").alias("candle_series"),
        F.coalesce("trade_rows", F.lit(0)).cast("long").alias("trade_rows"),
        F.coalesce("case_variants", F.lit(0)).cast("long").alias("case_variants"),
    )


def quote_asset_daily_volume(distinct: DataFrame, markets: DataFrame) -> DataFrame:
    """Trades, pairs and quote volume per quote asset and UTC day.

    Trades are aggregated per (symbol, day) before the join, so the join
    sees one row per pair and day instead of one per trade.
    """
    per_pair = distinct.groupBy("symbol", utc_day("trade_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("quote_qty").alias("quote_volume")
    )
    listing = markets.select(F.upper("symbol").alias("symbol"), "quote_asset")
    j = per_pair.join(bounded(listing), "symbol", "left")
    return j.groupBy("quote_asset", "day").agg(
        F.sum("trades").alias("trades"),
        F.count_distinct("symbol").alias("pairs"),
        F.coalesce(F.sum("quote_volume"), F.lit(0.0)).alias("quote_volume"),
    )


def reconcile_with_vendor(vendor_daily: DataFrame, trade_candles: DataFrame) -> DataFrame:
    """Vendor daily candles beside daily candles built from trades, on symbol and open time."""
    t = trade_candles.where(F.col("interval") == "1d").select(
        "symbol", "open_time", F.col("close").alias("trade_close"), F.col("volume").alias("trade_volume")
    )
    v = vendor_daily.where(F.col("open_time").isNotNull()).select(
        "symbol", "open_time", F.col("close").alias("vendor_close"), F.col("volume").alias("vendor_volume")
    )
    j = v.join(t, ["symbol", "open_time"], "inner")
    diff = F.try_divide(F.col("trade_close") - F.col("vendor_close"), F.col("vendor_close")) * F.lit(100.0)
    return j.select(
        "symbol", "open_time", "vendor_close", "trade_close", diff.alias("close_diff_pct"), "vendor_volume", "trade_volume"
    )


def value_areas(distinct: DataFrame, percent: int = 70) -> DataFrame:
    """The narrowest price range that holds ``percent`` of each pair's daily quantity, and where the day ended.

    Trades are summed by price first. Every price starts one range. Its end is
    the lowest price at which the running quantity reaches the share, found by a
    sort of starts and ends together. A busy pair's day is never sorted whole:
    running quantities are summed within cells of near prices and then over the
    cells, and starts meet ends in blocks of the day's quantity. An end stands in
    every block that it reaches over. Quantities are decimals of 8 places, so sums
    don't depend on the order of trades. Of equally narrow ranges the lowest
    counts. Trades with no price or quantity above 0 are left out.
    """
    group = ["symbol", "day"]
    sound = distinct.where("price > 0 AND qty > 0 AND NOT isnan(price)").select(
        "symbol",
        utc_day("trade_time").alias("day"),
        "price",
        F.round("qty", 8).cast("decimal(24,8)").alias("qty"),
        trade_order_key().alias("key"),
    )
    days = sound.groupBy(*group).agg(
        F.sum("qty").cast("decimal(28,8)").alias("total"),
        F.max_by("price", "key").alias("last_price"),
    )
    share = F.col("total") * F.lit(percent) / F.lit(100)

    levels = sound.groupBy(*group, "price").agg(F.sum("qty").alias("qty"))
    levels = levels.withColumn("cell", F.floor(F.ln("price") * F.lit(PRICE_CELLS)))
    day = Window.partitionBy(*group)
    lower = day.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = levels.groupBy(*group, "cell").agg(F.sum("qty").alias("held"), F.count("*").alias("prices")).select(
        *group,
        "cell",
        F.coalesce(F.sum("held").over(lower), F.lit(0)).cast("decimal(28,8)").alias("below"),
        F.sum("held").over(day).cast("decimal(28,8)").alias("total"),
        F.ceil(F.sum("prices").over(day) / F.lit(BLOCK_PRICES)).alias("blocks"),
    )
    upward = Window.partitionBy(*group, "cell").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    upto = (F.col("below") + F.col("inner")).cast("decimal(28,8)")
    running = (
        levels.withColumn("inner", F.sum("qty").over(upward).cast("decimal(28,8)"))
        .join(cells, [*group, "cell"])
        .select(*group, "price", "total", "blocks", upto.alias("upto"), (upto - F.col("qty")).alias("before"))
    )

    def block(at: Column) -> Column:
        part = F.try_divide(at.cast("double"), F.col("total").cast("double"))
        return F.coalesce(F.floor(part * F.col("blocks")), F.lit(0).cast("long"))

    def mark(place: Column, at: Column, is_end: int) -> Column:
        return F.struct(place.alias("block"), at.cast("decimal(38,10)").alias("at"), F.lit(is_end).alias("is_end"))

    need = (F.col("before") + share).cast("decimal(38,10)")
    reach = F.sequence(block(F.col("before")), block(F.col("upto")))
    ends = F.transform(reach, lambda place: mark(place, F.col("upto"), 1))
    marks = running.select(*group, "price", "total", F.inline(F.concat(ends, F.array(mark(block(need), need, 0)))))
    # From the top down, the last end seen is the lowest that reaches what a start needs.
    downward = Window.partitionBy(*group, "block").orderBy(F.desc("at"), F.desc("is_end"), F.desc("price"))
    reached = F.last(F.when(F.col("is_end") == 1, F.struct("price", "at")), ignorenulls=True)
    ranges = (
        marks.where("at <= total")
        .drop("total")
        .withColumn("high", reached.over(downward.rowsBetween(Window.unboundedPreceding, 0)))
        .where("is_end = 0")
    )
    width, beyond = F.col("high.price") - F.col("price"), F.col("high.at") - F.col("at")
    best = F.min(F.struct(width.alias("width"), F.col("price").alias("low"), F.col("high.price").alias("high"), beyond.alias("beyond")))
    found = ranges.groupBy(*group).agg(best.alias("area")).join(days, group)
    return found.select(
        *group,
        F.col("total").cast("double").alias("volume"),
        F.col("area.low").alias("value_low"),
        F.col("area.high").alias("value_high"),
        (F.col("area.beyond") + share).cast("decimal(28,8)").cast("double").alias("value_volume"),
        F.when(F.col("last_price") > F.col("area.high"), "above").when(F.col("last_price") < F.col("area.low"), "below").otherwise("inside").alias("day_end"),
    )
