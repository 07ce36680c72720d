"""Models over daily metrics: next-day colour, volatility regimes, next-day range.

Features come from window functions over each pair's clean daily series
(bounded per pair by the calendar). Training uses Spark MLlib, whose
estimators aggregate over partitions, or per-pair least squares solved
from sufficient statistics that Spark sums per pair; only the small
per-pair matrices reach the solver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions import metrics as M
from wickline.operators.joins import bounded


def _by_time():
    return Window.partitionBy("symbol").orderBy("open_time")


def daily_features(c: DataFrame) -> DataFrame:
    """Per (symbol, day) features from the clean daily series, with next-day targets."""
    w = _by_time()
    pct = M.price_range_pct("high", "low")
    x = c.select(
        "symbol",
        "open_time",
        "open",
        "high",
        "low",
        "close",
        pct.alias("pct"),
        (F.col("close") > F.col("open")).cast("double").alias("green"),
    )
    prev_close = F.lag("close").over(w)
    x = x.withColumn("ret", F.try_divide(F.col("close"), prev_close) - F.lit(1.0))
    x = x.withColumn("body_pct", F.try_divide(F.col("close") - F.col("open"), F.col("open")) * F.lit(100.0))
    x = x.withColumn("pct_prev", F.lag("pct").over(w))
    x = x.withColumn("pct_avg7", F.avg("pct").over(w.rowsBetween(-6, 0)))
    x = x.withColumn("green_prev", F.lag("green").over(w))
    # Targets come from the next day alone, not from the next candle after a gap.
    next_day = F.datediff(F.lead("open_time").over(w), "open_time") == 1
    x = x.withColumn("next_green", F.when(next_day, F.lead("green").over(w)))
    x = x.withColumn("next_pct", F.when(next_day, F.lead("pct").over(w)))
    return x


COLOR_FEATURES = ("pct", "ret", "body_pct", "pct_avg7", "green", "green_prev")


def _filled(df: DataFrame, cols) -> tuple[DataFrame, list[str]]:
    """Put 0 for absent features and add a 0/1 column for each that says where; returns all feature names."""
    absent = {f"{c}_absent": (F.col(c).isNull() | F.isnan(c)).cast("double") for c in cols}
    df = df.withColumns(absent)
    df = df.withColumns({f"{c}_filled": F.when(F.col(f"{c}_absent") == 0, F.col(c)).otherwise(0.0) for c in cols})
    return df, [f"{c}_filled" for c in cols] + list(absent)


def time_split(df: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Label rows 'train' or 'test' by a date cutoff: the last ``holdout`` share of days is held out.

    The cutoff is one number computed with an approximate percentile.
    """
    day = F.floor(F.unix_micros("open_time") / F.lit(86_400_000_000))
    cutoff = df.agg(F.percentile_approx(day, 1.0 - holdout, 10_000)).first()[0]
    if cutoff is None:
        return df.withColumn("split", F.lit("train"))
    return df.withColumn("split", F.when(day <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("test")))


def next_day_color(c: DataFrame, holdout: float = 0.2, seed: int = 7) -> DataFrame:
    """Train a logistic regression for 'next day is Green' on earlier days; score every day.

    Output per (symbol, day): the actual next-day colour when known, the
    predicted probability and class, and whether the day was used for
    training or held out.
    """
    f, features = _filled(daily_features(c), COLOR_FEATURES)
    f = time_split(f, holdout)
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="next_green", maxIter=50, regParam=0.01)
    train = f.where((F.col("split") == "train") & F.col("next_green").isNotNull())
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(f)
    return scored.select(
        "symbol",
        "open_time",
        F.col("next_green").cast("boolean").alias("next_green"),
        vector_to_array("probability")[1].alias("p_green"),
        (F.col("prediction") == 1.0).alias("predicted_green"),
        "split",
    )


REGIME_FEATURES = ("range", "abs_ret")


def volatility_regimes(c: DataFrame, k: int = 3, seed: int = 11) -> DataFrame:
    """Cluster days on percentage range and absolute return; regimes numbered calm to wild.

    Regime 0 has the lowest mean percentage range among the clusters. A day
    without a previous close is judged by its move from open to close, and one
    without a percentage range by its return.
    """
    f = daily_features(c).withColumn("abs_ret", F.abs(F.coalesce(F.nanvl("ret", F.lit(None).cast("double")), F.col("body_pct") / 100)))
    f = f.withColumn("range", F.coalesce(F.nanvl("pct", F.lit(None).cast("double")), F.col("abs_ret") * 100))
    f, features = _filled(f, REGIME_FEATURES)
    assembler = VectorAssembler(inputCols=features[: len(REGIME_FEATURES)], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, km]).fit(f)
    scored = model.transform(f)
    order = scored.groupBy("cluster").agg(F.avg("range").alias("_m"))
    order = order.withColumn("regime", F.row_number().over(Window.orderBy("_m")) - 1)
    # One row per cluster: k rows.
    out = scored.join(F.broadcast(order.select("cluster", "regime")), "cluster")
    return out.select(
        "symbol", "open_time", F.col("pct").alias("price_range_pct"), "ret", F.col("regime").cast("int").alias("regime")
    )


RANGE_FEATURES = ("pct", "pct_prev", "pct_avg7")


#: Average days of all pairs that count towards each pair's fit, beside its own days.
SHARED_DAYS = 30


def next_day_range(c: DataFrame, holdout: float = 0.2, shared_days: int = SHARED_DAYS) -> DataFrame:
    """Per-pair linear regression of next-day percentage range on today's, yesterday's and the 7-day mean.

    Fitted on earlier days (``split`` is train); every day gets a forecast.
    Each pair's sums hold ``shared_days`` average days of all pairs too, so a
    pair with a short history, or none, leans on the others. The 7-day mean
    stands in for a day without a range, and today for an absent yesterday.
    """
    f = time_split(daily_features(c), holdout)
    today, before, week = (F.nanvl(n, F.lit(None).cast("double")) for n in RANGE_FEATURES)
    f = f.withColumn("x1", F.coalesce(today, week, F.lit(0.0)))
    f = f.withColumns({"x2": F.coalesce(before, "x1"), "x3": F.coalesce(week, "x1")})
    xs = [F.lit(1.0), F.col("x1"), F.col("x2"), F.col("x3")]
    k = len(xs)
    used = (F.col("split") == "train") & F.col("next_pct").isNotNull() & ~F.isnan("next_pct")
    terms = [x * y for x in xs for y in xs] + [x * F.col("next_pct") for x in xs]
    sums = F.array(*[F.coalesce(F.sum(F.when(used, t)), F.lit(0.0)) for t in terms])
    stats = f.groupBy("symbol").agg(F.count_if(used).alias("n"), sums.alias("sums"))
    whole = f.agg(F.count_if(used).alias("n"), sums.alias("sums")).first()
    shared = np.array(whole["sums"]) * shared_days / max(1, whole["n"])

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            total = np.array(frame["sums"].tolist(), dtype=float).reshape(len(frame), k * k + k) + shared
            inverse = np.linalg.pinv(total[:, : k * k].reshape(-1, k, k), hermitian=True)
            weights = (inverse @ total[:, k * k :, None])[:, :, 0]
            yield pd.DataFrame({"symbol": frame["symbol"], "n": frame["n"], "weights": weights.tolist()})

    fitted = stats.mapInPandas(solve, "symbol string, n long, weights array<double>")
    forecast = sum((F.col("weights")[i] * x for i, x in enumerate(xs)), F.lit(0.0))
    return f.join(bounded(fitted), "symbol").select(
        "symbol",
        "open_time",
        F.col("pct").alias("price_range_pct"),
        forecast.alias("forecast_next_pct"),
        F.col("next_pct").alias("actual_next_pct"),
        F.col("n").alias("train_days"),
        "split",
    )
