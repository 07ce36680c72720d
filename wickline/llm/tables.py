"""Working tables and running totals shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.session import work_folder


#: Texts go to Python workers in batches of about this many bytes, however long they are.
BATCH_BYTES = 8 << 20

#: What this worker process keeps from one task of a stage to the next, and the stage.
_kept: dict[Hashable, Any] = {}
_stage: list[int] = []


def kept_in_stage(key: Hashable, make: Callable[[], Any]) -> Any:
    """An object that the worker's tasks of one stage share; the next stage's first task lets it go."""
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def _begin_task() -> None:
    stage = [TaskContext.get().stageId()]
    if stage != _stage:
        _kept.clear()
        _stage[:] = stage


def map_texts(df: DataFrame, function: Callable, schema: object) -> DataFrame:
    """``df.mapInArrow``, with batches bounded by bytes and not only by rows.

    The bound is a setting of the session, which this sets. Workers live on for
    other stages, so a task gives back what memory it can when it ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _begin_task()
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def column(name: str) -> Column:
    """The column of exactly this name, also if it holds dots."""
    return F.col(f"`{name.replace('`', '``')}`")


def materialised(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new working table in the shared checkpoint folder and read it back.

    This cuts the lineage with files that survive the loss of an executor.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_total_before(
    df: DataFrame, group: list[str], block: Column, order: list[str], value: Column, name: str
) -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier in the row's group.

    Rows of a group are ordered by ``block``, then by ``order``. Only a block is
    ever sorted in one task; blocks are joined up by the running total of their
    sums, so a group may hold any share of the rows. ``group`` columns must not
    be NULL. Rows that tie in ``order`` are numbered in no particular order.
    """
    parts = df.withColumns({"_block": block, "_value": value})
    keys = [*group, "_block"]
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        parts.groupBy(*keys)
        .agg(F.sum("_value").alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(blocks, keys)
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_block", "_value", "_inside", "_offset")
    )


def with_full_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: ``key`` as a long or, where that is NULL, a number above all keys that no other row has."""
    keyed = df.withColumn(name, F.col(key).cast("long"))
    top, missing = keyed.agg(F.coalesce(F.max(name), F.lit(0)), F.count_if(F.col(name).isNull())).first()
    if not missing:
        return keyed
    without = keyed.where(F.col(name).isNull()).withColumn("_row", F.monotonically_increasing_id())
    without = materialised(without, "without-key")  # the numbers stay the same whenever they are read
    part = F.shiftright("_row", 33)
    numbered = with_total_before(without, [], part, ["_row"], F.lit(1), name).withColumn(name, F.col(name) + F.lit(top + 1))
    return keyed.where(F.col(name).isNotNull()).unionByName(numbered.drop("_row"))
