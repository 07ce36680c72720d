"""Joining against small derived tables without shuffling the large side.

A table derived by aggregation (one row per series, per symbol, per file) is
usually tiny, but its size is only known once it exists. ``bounded`` computes
it once into the shared checkpoint folder, counts it, and marks it for
broadcast only when the count is within the limit; above the limit the join
falls back to a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.session import checkpoint_dir

# Rows a derived lookup table may have and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 500_000


def bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialise a small derived table and broadcast it only if it has at most ``max_rows`` rows."""
    checkpoint_dir(df.sparkSession)
    # Persist first so writing the checkpoint reuses the computed rows
    # instead of computing them a second time.
    df.persist()
    try:
        solid = df.checkpoint(eager=True)
    finally:
        df.unpersist()
    if solid.count() <= max_rows:
        return F.broadcast(solid)
    return solid
