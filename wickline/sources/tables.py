"""Reading the raw input tables.

Each input table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Readers return lazy DataFrames, so Catalyst pushes filters and column
pruning down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("markets", "ohlc_rows", "landed_lines", "trades")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, table: str, format: str | None = None, **options) -> DataFrame:
    """Scan a catalog table by name, or a path through any data source format."""
    if format is None:
        return spark.table(table)
    return spark.read.format(format).options(**options).load(table)


def ohlc_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ohlc_rows")


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines")


def scan_csv(spark: SparkSession, uri: str, schema=None) -> DataFrame:
    """Read headered CSV files; infer column types unless a schema is given.

    A malformed row fails the read (no bad-record allowance). With an
    explicit schema the header must match it by name, so a reordered header
    fails instead of silently binding columns by position.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST").option("enforceSchema", False)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(uri)


def write_csv(df: DataFrame, uri: str) -> None:
    """Write headered CSV files to ``uri``, replacing what is there."""
    df.write.mode("overwrite").option("header", True).csv(uri)


def write_table(df: DataFrame, target: str, format: str = "parquet", mode: str = "overwrite", **options) -> None:
    """Write through any data source format (a path, or a table for catalog-backed formats).

    For tables readers must never see half-written, use ``Warehouse.replace``.
    """
    df.write.format(format).options(**options).mode(mode).save(target)
