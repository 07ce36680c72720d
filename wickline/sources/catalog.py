"""Tables of a named database, replaced whole and read by qualified name.

``database.table`` is a view over the newest version of the table, which is a
table of its own, ``database.table__v<time>_<id>``. Replacing writes a new
version with ``saveAsTable`` and then points the view at it, so readers see the
old content or the new and a failed write leaves the old in place. Superseded
versions stay until the database's owner drops them; ``versions`` lists them.

The view's properties say by which columns the version is partitioned and at
which grain. Such columns only serve storage, but stay visible, so that queries
can prune by them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORAGE = "storage.columns"
GRAIN = "storage.grain"


def quoted(name: str) -> str:
    """A qualified name for use in SQL."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")


def replace_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = (), grain: str = "") -> None:
    """Make ``df`` the content of the table ``name``, at once for all readers."""
    spark = df.sparkSession
    version = f"{name}__v{time.strftime('%Y%m%d%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).format("parquet").saveAsTable(version)
    columns = ", ".join(quoted(c) for c in df.columns)
    properties = f"{_text(STORAGE)} = {_text(','.join(partition_by))}, {_text(GRAIN)} = {_text(grain)}"
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} TBLPROPERTIES ({properties}) AS SELECT {columns} FROM {quoted(version)}")


def properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quoted(name)}").collect()}


def storage_columns(spark: SparkSession, name: str) -> list[str]:
    """Columns of a table that only serve its partitioning."""
    return [c for c in properties(spark, name).get(STORAGE, "").split(",") if c]


def versions(spark: SparkSession, name: str) -> list[str]:
    """Qualified names of all stored versions of a table, oldest first; the last one is current."""
    database, table = name.rsplit(".", 1)
    found = spark.sql(f"SHOW TABLES IN {quoted(database)}").where(F.col("tableName").startswith(f"{table}__v"))
    return [f"{database}.{r['tableName']}" for r in found.orderBy("tableName").collect()]


def profile_table(spark: SparkSession, name: str) -> DataFrame:
    """One row for each column of a table but storage columns: position, name, type, rows, NULLs and distinct values.

    NaN is one value and -0.0 equals 0.0.
    """
    table = spark.table(name).drop(*storage_columns(spark, name))
    counts = [F.struct(F.count_if(F.col(quoted(c)).isNull()).alias("nulls"), F.count_distinct(quoted(c)).alias("distinct")) for c in table.columns]
    about = [
        F.struct(
            F.lit(k + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
            F.col("counts")[k]["nulls"].alias("null_count"), F.col("counts")[k]["distinct"].alias("distinct_count"),
        )
        for k, (c, t) in enumerate(table.dtypes)
    ]
    measured = table.agg(F.count("*").alias("row_count"), F.array(*counts).alias("counts"))
    return measured.select(F.lit(name.rsplit(".", 1)[-1]).alias("table_name"), "row_count", F.inline(F.array(*about))).select(
        "table_name", "position", "column_name", "data_type", "row_count", "null_count", "distinct_count"
    )
