"""Search of a pair's past for stretches that look like its latest prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def similar_patterns(candles: DataFrame, width: int = 20, ahead: int = 5, most: int = 5) -> DataFrame:
    """The ``most`` past stretches of each pair that are nearest to its last ``width`` closes.

    Stretches compare by their log prices relative to the first close, so scale
    plays no part. Of stretches that overlap only the nearest counts, the earlier
    one if they tie. ``next_return`` is what the price did over the ``ahead`` rows
    after a match, all of which lie before the latest stretch. Windows run over one
    pair's daily candles (symbol, open_time, close), whose number the calendar bounds.
    """
    series = Window.partitionBy("symbol").orderBy("open_time")
    stretch = series.rowsBetween(Window.currentRow, width - 1)
    rows = candles.where("close > 0").select(
        "symbol",
        F.row_number().over(series).alias("start"),
        F.col("open_time").alias("match_start"),
        F.lead("open_time", width - 1).over(series).alias("match_end"),
        F.collect_list("close").over(stretch).alias("closes"),
        (F.lead("close", width - 1 + ahead).over(series) / F.lead("close", width - 1).over(series) - 1).alias("next_return"),
    )
    shape = F.transform("closes", lambda close: F.ln(close / F.col("closes")[0]))
    whole = rows.where(F.size("closes") == width).withColumn("shape", shape).drop("closes")
    last = F.max(F.struct("start", "shape")).over(Window.partitionBy("symbol"))
    squares = F.zip_with("shape", F.col("last")["shape"], lambda a, b: (a - b) * (a - b))
    candidates = (
        whole.withColumn("last", last)
        .where(F.col("start") + width + ahead <= F.col("last")["start"])
        .withColumn("distance", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)))
    )
    overlapping = Window.partitionBy("symbol").orderBy("start").rowsBetween(1 - width, width - 1)
    nearest = F.min(F.struct("distance", "start")).over(overlapping)
    ranked = Window.partitionBy("symbol").orderBy("distance", "start")
    return (
        candidates.withColumn("nearest", nearest)
        .where(F.col("nearest")["start"] == F.col("start"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= most)
        .select("symbol", "rank", "match_start", "match_end", "distance", "next_return")
    )
