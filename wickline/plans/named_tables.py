"""The daily job over tables of a named database.

Loading, transforming and publishing hand over nothing but qualified names: each
stage reads its source by name, as any user of the database would.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.candles import (
    METRICS_OUTPUT,
    REQUIRED_TABLE_COLUMNS,
    daily_range as metrics_of,
    declare_non_nullable,
    newest_snapshot,
)
from wickline.operators.validation import require_columns
from wickline.plans.daily_job import DAILY_RANGE_SQL, period_of
from wickline.sources import catalog
from wickline.sources.tables import ohlc_rows, scan_table

log = logging.getLogger(__name__)

TABLES = ("raw_prices", "daily_range", "daily_range_partitioned")


def load(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Truncate and reload the raw table with all rows and columns."""
    catalog.replace_table(rows, target)


def transform(spark: SparkSession, source: str, target: str) -> None:
    """Replace the metrics table by the metrics of the newest snapshots in the raw table."""
    raw = require_columns(scan_table(spark, source), REQUIRED_TABLE_COLUMNS)
    metrics, rejected = metrics_of(newest_snapshot(raw))
    log.info("%d series of %s rejected", rejected.count(), source)
    catalog.replace_table(declare_non_nullable(metrics), target)


def publish(spark: SparkSession, source: str, target: str, grain: str = "day") -> None:
    """Replace the published table by the metrics table's rows, partitioned by period and clustered by volatility.

    Tasks write ranges of rows, so a period of any size is shared out.
    """
    order = ("period", "volatility_level", "symbol", "interval", "date")
    rows = scan_table(spark, source).withColumn("period", period_of(F.col("date"), grain))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    catalog.replace_table(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order), target, ("period",), grain)


def published(spark: SparkSession, name: str) -> DataFrame:
    """The published table with its grain noted on ``period``, for screens that prune partitions by date."""
    grain = catalog.properties(spark, name).get(catalog.GRAIN) or "year"
    return scan_table(spark, name).withMetadata("period", {"grain": grain})


def run(spark: SparkSession, rows: DataFrame, database: str, grain: str = "day") -> list[str]:
    """Run the three stages in a database, made if need be; returns the tables' qualified names."""
    catalog.create_database(spark, database)
    raw, metrics, partitioned = names = [f"{database}.{table}" for table in TABLES]
    load(spark, rows, raw)
    transform(spark, raw, metrics)
    publish(spark, metrics, partitioned, grain)
    return names


def named_warehouse_tables(spark: SparkSession, data_dir: str, database: str = "candles") -> DataFrame:
    """Load, transform and publish in a named database, then profile each table as its users find it."""
    names = run(spark, ohlc_rows(spark, data_dir), database)
    return reduce(DataFrame.unionByName, (catalog.profile_table(spark, name) for name in names))


def _profile_sql(table: str, source: str, columns: dict[str, str]) -> str:
    """DuckDB SQL that profiles the columns of ``source``."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {k} AS position, '{column}' AS column_name, '{kind}' AS data_type, "
        f'count(*) AS row_count, count(*) FILTER ("{column}" IS NULL) AS null_count, '
        + f'count(DISTINCT {"%s + 0.0" if kind == "double" else "%s"}) AS distinct_count FROM {source}' % f'"{column}"'
        for k, (column, kind) in enumerate(columns.items(), 1)
    )


_RAW = dict.fromkeys(
    ["symbol", "interval", "snapshot_date", "open_time", "open", "high", "low", "close", "volume", "close_time"], "double"
) | {
    "symbol": "string", "interval": "string", "snapshot_date": "date", "open_time": "timestamp", "close_time": "timestamp",
    "quote_asset_volume": "double", "number_of_trades": "bigint", "taker_buy_base_asset_volume": "double",
    "taker_buy_quote_asset_volume": "double", "ignore": "string",
}
_METRICS = dict.fromkeys(METRICS_OUTPUT, "double") | dict.fromkeys(["symbol", "interval", "candle_color", "volatility_level"], "string")
_METRICS["date"] = "timestamp"


# DuckDB SQL over the raw candle table.
NAMED_WAREHOUSE_TABLES_SQL = f"WITH metrics AS ({DAILY_RANGE_SQL}) " + " UNION ALL ".join(
    [_profile_sql("raw_prices", "ohlc_rows", _RAW), *(_profile_sql(table, "metrics", _METRICS) for table in TABLES[1:])]
)
