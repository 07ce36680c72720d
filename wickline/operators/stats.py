"""Cross-pair statistics: correlation and beta against a base pair, and the
long-run share of volatility levels implied by day-to-day transitions.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.joins import bounded


def paired_returns(ret: DataFrame, base: str) -> DataFrame:
    """Each other symbol's non-NULL returns paired with the base symbol's on the same open time.

    The base series has one row per day, so it is a bounded lookup table.
    """
    valid = ret.where(F.col("ret").isNotNull())
    base_rows = valid.where(F.col("symbol") == base).select(
        "open_time", F.col("ret").alias("base_ret")
    )
    others = valid.where(F.col("symbol") != base).select("symbol", "open_time", "ret")
    return others.join(bounded(base_rows), "open_time", "inner")


def _pair_stats(pairs: DataFrame, min_days: int) -> DataFrame:
    return (
        pairs.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("common_days"),
            F.covar_pop("ret", "base_ret").alias("cov"),
            F.var_pop("ret").alias("var_s"),
            F.var_pop("base_ret").alias("var_b"),
            F.avg("ret").alias("mean_s"),
            F.avg("base_ret").alias("mean_b"),
        )
        .where(F.col("common_days") >= min_days)
    )


def correlation_with(ret: DataFrame, base: str, min_days: int = 30) -> DataFrame:
    """Pearson correlation of each symbol's returns with the base symbol's on common days."""
    s = _pair_stats(paired_returns(ret, base), min_days)
    denom = F.sqrt(F.col("var_s")) * F.sqrt(F.col("var_b"))
    corr = F.when((F.col("var_s") > 0) & (F.col("var_b") > 0), F.col("cov") / denom)
    return s.select("symbol", "common_days", corr.alias("correlation"))


def beta_against(ret: DataFrame, base: str, min_days: int = 30) -> DataFrame:
    """Least-squares beta and alpha of each symbol's returns on the base symbol's."""
    s = _pair_stats(paired_returns(ret, base), min_days)
    beta = F.when(F.col("var_b") > 0, F.col("cov") / F.col("var_b"))
    alpha = F.col("mean_s") - beta * F.col("mean_b")
    return s.select("symbol", "common_days", beta.alias("beta"), alpha.alias("alpha"))


def _closed_classes(states: list[str], edges: dict[str, set[str]]) -> list[set[str]]:
    reach = {}
    for s in states:
        seen, todo = {s}, [s]
        while todo:
            for t in edges.get(todo.pop(), ()):
                if t not in seen:
                    seen.add(t)
                    todo.append(t)
        reach[s] = seen
    classes = []
    for s in states:
        cls = {t for t in reach[s] if s in reach[t]}
        if cls not in classes and all(reach[t] <= cls for t in cls):
            classes.append(cls)
    return classes


def stationary_shares(counts: pd.DataFrame) -> pd.DataFrame:
    """Stationary distribution of a small transition-count table (from_level, to_level, n).

    Levels without outgoing transitions are dropped with the transitions into
    them, repeatedly, and rows renormalised. No rows are returned when the
    stationary vector is not unique (more than one closed class).
    """
    counts = counts[counts["n"] > 0]
    while True:
        sources = set(counts["from_level"])
        kept = counts[counts["to_level"].isin(sources)]
        if len(kept) == len(counts):
            break
        counts = kept
    states = sorted(set(counts["from_level"]))
    empty = pd.DataFrame({"level": pd.Series([], dtype=object), "share": pd.Series([], dtype=float)})
    if not states:
        return empty
    edges: dict[str, set[str]] = {}
    for a, b in zip(counts["from_level"], counts["to_level"]):
        edges.setdefault(a, set()).add(b)
    if len(_closed_classes(states, edges)) != 1:
        return empty
    idx = {s: i for i, s in enumerate(states)}
    k = len(states)
    p = np.zeros((k, k))
    for a, b, n in zip(counts["from_level"], counts["to_level"], counts["n"]):
        p[idx[a], idx[b]] += float(n)
    p = p / p.sum(axis=1, keepdims=True)
    a_mat = np.vstack([p.T - np.eye(k), np.ones((1, k))])
    rhs = np.concatenate([np.zeros(k), [1.0]])
    pi, *_ = np.linalg.lstsq(a_mat, rhs, rcond=None)
    return pd.DataFrame({"level": states, "share": pi})


def stationary_distribution(transitions: DataFrame) -> DataFrame:
    """Long-run share per level from (from_level, to_level) transition rows pooled over symbols.

    The transitions are first counted per level pair (at most nine rows), and
    only that tiny table reaches the pandas solver, in a single task.
    """
    pooled = transitions.groupBy("from_level", "to_level").agg(F.count(F.lit(1)).alias("n"))
    return pooled.groupBy().applyInPandas(stationary_shares, "level string, share double")
