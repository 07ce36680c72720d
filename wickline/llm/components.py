"""Connected components of an edge table, by alternating star contractions.

Every round is two grouped minima joined back to the edges, so a node with any
number of neighbours is combined on the map side and never gathered in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.tables import materialised


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_parent(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them. Edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    siblings = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return siblings.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node that it reaches, for each node with an edge.

    Edges have no direction; those with a NULL end and those from a node to
    itself are ignored. Both ends must be of one orderable type.
    """
    now = materialised(
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct(),
        "edges",
    )
    state = None
    while True:
        row = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state or row[0] == 0:
            break
        state = tuple(row)
        now = materialised(_to_parent(_to_smallest(now)), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
