"""Trades valued in one currency at the rate of their own moment.

The rate of a quote asset is the latest price of its pair with the currency. An
as-of join finds it without handing a busy asset to one task: time is cut into
short blocks, each block finds rates among its own trades, and only the last rate
of every block, one small row, is carried on to later blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.timecols import utc_day, utc_floor
from wickline.operators.joins import bounded
from wickline.operators.trades import trade_order_key
from wickline.session import checkpoint_dir

#: Length of a time block. A block's trades of one quote asset are sorted in one task.
BLOCK_SECONDS = 60


def listed_quotes(markets: DataFrame) -> DataFrame:
    """The quote asset of every listed pair; the lowest market counts where a pair is listed twice."""
    return markets.groupBy(F.upper("symbol").alias("symbol")).agg(F.min_by("quote_asset", "market_id").alias("quote_asset"))


def with_rates(sales: DataFrame, points: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Add ``rate`` to ``sales`` (asset, trade_time and others): the latest price of the asset in ``points``.

    ``points`` has asset, trade_time, trade_id and price. A point at the very time
    of a sale counts; of points at one time the highest trade_id does. The rate is
    NULL before the first point.
    """
    block = utc_floor("trade_time", block_seconds)
    sales, points = sales.withColumn("block", block), points.withColumn("block", block)
    last = points.groupBy("asset", "block").agg(F.max_by("price", trade_order_key()).alias("last"))
    blocks = last.unionByName(sales.select("asset", "block").distinct(), allowMissingColumns=True)
    blocks = blocks.groupBy("asset", "block").agg(F.max("last").alias("last"))
    before = Window.partitionBy("asset").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("asset", "block", F.last("last", ignorenulls=True).over(before).alias("carried"))
    # At one time, all points come before the sales.
    events = points.withColumn("sale", F.lit(None)).unionByName(
        sales.select("asset", "block", "trade_time", F.struct(*sales.columns).alias("sale")), allowMissingColumns=True
    )
    upto = Window.partitionBy("asset", "block").orderBy("trade_time", F.col("sale").isNotNull(), "trade_id")
    known = F.last("price", ignorenulls=True).over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.withColumn("known", known).where("sale IS NOT NULL").join(bounded(carried), ["asset", "block"], "left")
    return found.select("sale.*", F.coalesce("known", "carried").alias("rate")).drop("block")


def common_currency_turnover(
    distinct: DataFrame, markets: DataFrame, currency: str = "USDQ", block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Turnover of every pair and UTC day in one currency, and its share of the day's total.

    Trades without a rate or a quote quantity count as unvalued.
    """
    checkpoint_dir(distinct.sparkSession)
    day = utc_day("trade_time").alias("day")
    trades = distinct.join(bounded(listed_quotes(markets)), "symbol", "left").select(
        "symbol", "quote_asset", "trade_id", "trade_time", "price", "quote_qty"
    )
    trades = trades.checkpoint()  # read three times below
    own = F.col("quote_asset") == currency
    columns = ("symbol", "quote_asset", "trade_time", "quote_qty")
    sales = trades.where(~own).select(*columns, F.col("quote_asset").alias("asset"))
    pair = F.concat("quote_asset", F.lit(currency))
    assets = bounded(listed_quotes(markets).select(F.col("quote_asset").alias("asset"), pair.alias("symbol")).distinct())
    points = trades.where("price IS NOT NULL").join(assets, "symbol").select("asset", "trade_time", "trade_id", "price")
    plain = trades.where(F.coalesce(own, F.lit(True)))  # unlisted pairs have no quote asset and no rate
    valued = with_rates(sales, points, block_seconds).select(*columns, "rate").unionByName(
        plain.select(*columns, F.when(own, F.lit(1.0)).alias("rate"))
    )
    value = F.col("quote_qty") * F.col("rate")
    daily = valued.groupBy("symbol", day, "quote_asset").agg(
        F.count("*").alias("trades"), F.count_if(value.isNull()).alias("unvalued_trades"), F.sum(value).alias("turnover")
    )
    total = F.sum("turnover").over(Window.partitionBy("day"))  # a row for each pair and day
    return daily.select(
        "symbol", "day", "quote_asset", "trades", "unvalued_trades", "turnover", F.try_divide("turnover", total).alias("day_share")
    )
