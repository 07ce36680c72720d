"""The six per-candle trading metrics as Column expressions.

All arithmetic stays in IEEE doubles in a fixed operation order, so results
are bit-for-bit reproducible: a percentage that sits on a band edge in
decimal but not in binary (30.9 over 30 gives 2.9999999999999956) keeps its
binary side of the edge.

NULL and NaN rules follow from Spark's comparison semantics:

- a NULL comparison is not true, so a NULL price gives ``Red`` and a NULL
  percentage gives ``High``;
- NaN compares above every number, so a NaN close gives ``Green`` and a NaN
  percentage gives ``High``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Volatility bands on the percentage range: below 3 is Low, below 7 Medium, else High.
MEDIUM_FROM = 3.0
HIGH_FROM = 7.0

GREEN = "Green"
RED = "Red"
LEVELS = ("Low", "Medium", "High")

METRIC_COLUMNS = (
    "date",
    "avg_price",
    "price_range",
    "price_range_pct",
    "vwap",
    "candle_color",
    "volatility_level",
)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def avg_price(open_, close) -> Column:
    """Midpoint of the candle body: (open + close) / 2."""
    return (_c(open_).cast("double") + _c(close).cast("double")) / F.lit(2.0)


def price_range(high, low) -> Column:
    """Absolute range: high - low."""
    return _c(high).cast("double") - _c(low).cast("double")


def price_range_pct(high, low) -> Column:
    """Range as a percentage of the low, dividing before multiplying; NULL when low is 0."""
    return F.try_divide(price_range(high, low), _c(low).cast("double")) * F.lit(100.0)


def vwap(open_, high, low, close) -> Column:
    """Unweighted mean of the four prices, added in the order open, high, low, close."""
    total = (
        _c(open_).cast("double") + _c(high).cast("double") + _c(low).cast("double")
    ) + _c(close).cast("double")
    return total / F.lit(4.0)


def candle_color(open_, close) -> Column:
    """'Green' when close is strictly above open, otherwise 'Red' (flat candles are Red)."""
    return F.when(_c(close).cast("double") > _c(open_).cast("double"), F.lit(GREEN)).otherwise(
        F.lit(RED)
    )


def volatility_level(pct, medium: float = MEDIUM_FROM, high: float = HIGH_FROM) -> Column:
    """Band an unrounded percentage range into 'Low', 'Medium' or 'High'."""
    p = _c(pct)
    return (
        F.when(p < F.lit(medium), F.lit("Low"))
        .when(p < F.lit(high), F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def candle_timestamp(t) -> Column:
    """Cast a candle open time to a timestamp named ``date``; unparseable values become NULL."""
    return _c(t).try_cast("timestamp").alias("date")


def metric_columns(open_="open", high="high", low="low", close="close", time="open_time") -> list[Column]:
    """The seven output columns of a metrics row, in order, from the given price columns."""
    pct = price_range_pct(high, low)
    return [
        _c(time).cast("timestamp").alias("date"),
        avg_price(open_, close).alias("avg_price"),
        price_range(high, low).alias("price_range"),
        pct.alias("price_range_pct"),
        vwap(open_, high, low, close).alias("vwap"),
        candle_color(open_, close).alias("candle_color"),
        volatility_level(pct).alias("volatility_level"),
    ]
