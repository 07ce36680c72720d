"""The daily candle job: land, load, transform, publish.

Every stage replaces whole tables through the warehouse's atomic pointer
swap, so readers never see a partial table, a failed stage leaves the
tables it would have written unchanged, and rerunning a stage with the
same input produces the same content. Stages of one run record a marker
when they finish; a restarted run with the same run id skips finished
stages and redoes the rest, ignoring any files a killed attempt left.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.timecols import utc_day
from wickline.operators.candles import (
    METRICS_OUTPUT,
    REQUIRED_TABLE_COLUMNS,
    daily_range as metrics_of,
    declare_non_nullable,
    metrics_rows,
    newest_snapshot,
    snapshot_ranks,
)
from wickline.operators.joins import bounded
from wickline.operators.validation import require_columns
from wickline.plans import ingest
from wickline.sources.tables import ohlc_rows
from wickline.sources.warehouse import ChangeableTable, Warehouse, _read_text, _write_text_atomically
from wickline.session import work_folder

log = logging.getLogger(__name__)

GRAINS = ("day", "month", "year")


@dataclass
class DailyRunConfig:
    """Locations and names for one deployment of the daily job."""

    source_folder: str
    raw_folder: str
    warehouse: str
    raw_table: str = "raw_prices"
    metrics_table: str = "daily_range"
    rejects_table: str = "daily_range_rejects"
    published_table: str = "daily_range_partitioned"
    grain: str = "day"
    stages: tuple[str, ...] = field(default=("land", "load", "transform", "publish"))


def period_of(date_col, grain: str):
    """Partition value of a metrics row: its UTC day, truncated to the grain."""
    day = utc_day(date_col)
    if grain == "day":
        return day
    if grain in ("month", "year"):
        return F.trunc(day, grain)
    raise ValueError(f"grain must be one of {GRAINS}")


def log_rejected(report: DataFrame, rejects_table: str) -> None:
    """Log how many series were rejected and which table names them."""
    total = report.count()
    if total:
        log.warning("%d series rejected; table %s names each with its NULL column", total, rejects_table)


def transform(spark: SparkSession, raw: DataFrame, wh: Warehouse, metrics_table: str, rejects_table: str) -> DataFrame:
    """Write daily_range of ``raw`` (rows of one snapshot) and its rejected-series report.

    When the raw rows carry the file they were loaded from, each file is a
    series of its own; otherwise a series is a (symbol, interval) pair.
    """
    keys = ("symbol", "interval", "file") if "file" in raw.columns else ("symbol", "interval")
    m, report = metrics_of(raw, keys)
    wh.replace(rejects_table, report)
    log_rejected(wh.read(rejects_table), rejects_table)
    wh.replace(metrics_table, declare_non_nullable(m))
    return declare_non_nullable(wh.read(metrics_table))


def publish(
    wh: Warehouse,
    metrics_table: str,
    published_table: str,
    grain: str = "day",
    read_back: bool = True,
):
    """Create or replace the published table from the metrics table.

    Rows are stored in partitions by the UTC day (or month or year) of date.
    Writing tasks take ranges of (period, volatility level, series, date), so a
    period of any size is shared out by its rows, and each of its files holds
    one run of levels: filters on date prune folders, and filters on
    volatility_level skip files and row groups by their statistics.
    """
    m = wh.read(metrics_table).withColumn("period", period_of(F.col("date"), grain))
    order = ("period", "volatility_level", "symbol", "interval", "date")
    # A fixed task count keeps adaptive execution from merging all periods into one writing task.
    out = m.repartitionByRange(int(wh.spark.conf.get("spark.sql.shuffle.partitions")), *order)
    wh.replace(
        published_table,
        out,
        partition_by=("period",),
        sort_within=order,
        properties={"grain": grain},
    )
    return published_view(wh, published_table) if read_back else None


def published_view(wh: Warehouse, published_table: str) -> DataFrame:
    """The published rows without the helper partition column, columns declared non-nullable."""
    return declare_non_nullable(wh.read(published_table).select(*METRICS_OUTPUT))


def published_with_period(wh: Warehouse, published_table: str) -> DataFrame:
    """The published table with its ``period`` column, which names its grain, for screens that prune partitions."""
    return wh.read(published_table).withMetadata("period", {"grain": wh.properties(published_table).get("grain", "year")})


class DailyRun:
    """One run of the daily job with restartable stages."""

    def __init__(
        self,
        spark: SparkSession,
        config: DailyRunConfig,
        run_id: str | None = None,
        raw_input: DataFrame | None = None,
    ):
        """``raw_input``, when given, is the transform's input instead of the raw table
        (for runs that start from an existing raw candle table)."""
        self.spark = spark
        self.config = config
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.wh = Warehouse(spark, config.warehouse)
        self.raw_input = raw_input

    def _marker(self, stage: str) -> str:
        return f"{self.config.warehouse.rstrip('/')}/_runs/{self.run_id}/{stage}"

    def finished(self, stage: str) -> bool:
        return _read_text(self.spark, self._marker(stage)) is not None

    def _finish(self, stage: str, detail: dict) -> None:
        _write_text_atomically(self.spark, self._marker(stage), json.dumps(detail))

    def _detail(self, stage: str) -> dict:
        text = _read_text(self.spark, self._marker(stage))
        return json.loads(text) if text else {}

    def land(self) -> dict:
        """Land the source files; the names landed and rejected are kept in the stage marker."""
        status = ingest.land_raw_csv(self.spark, self.config.source_folder, self.config.raw_folder)
        files = status.select("file", "status").collect()
        landed = sorted(r.file for r in files if r.status == "landed")
        rejected = sorted(r.file for r in files if r.status == "rejected")
        for f in rejected:
            log.warning("rejected file %s", f)
        return {"stage": "land", "landed": landed, "rejected": rejected}

    def load(self) -> None:
        """Reload the raw table from the files this run landed (all raw files when landing is not a stage).

        Vendor file names carry the snapshot date, so the raw folder keeps
        earlier days' files; loading only this run's files keeps one snapshot.
        """
        files = self._detail("land").get("landed") if "land" in self.config.stages else None
        ingest.load_raw_prices(
            self.spark, self.config.raw_folder, self.config.warehouse, self.config.raw_table, files
        )

    def transform(self) -> None:
        raw = self.raw_input if self.raw_input is not None else self.wh.read(self.config.raw_table)
        transform(self.spark, raw, self.wh, self.config.metrics_table, self.config.rejects_table)

    def publish(self) -> None:
        publish(self.wh, self.config.metrics_table, self.config.published_table, self.config.grain, read_back=False)

    def run(self) -> DataFrame:
        """Run the stages in order, skipping those this run id already finished.

        A failing stage is logged and re-raised; later stages do not run and
        their tables keep their previous content.
        """
        for stage in self.config.stages:
            if self.finished(stage):
                log.info("run %s: stage %s already finished, skipped", self.run_id, stage)
                continue
            try:
                detail = getattr(self, stage)()
            except Exception:
                log.exception("run %s: stage %s failed", self.run_id, stage)
                raise
            self._finish(stage, detail or {"stage": stage})
            log.info("run %s: stage %s finished", self.run_id, stage)
        return published_view(self.wh, self.config.published_table)


def run_daily(spark: SparkSession, config: DailyRunConfig, run_id: str | None = None) -> DataFrame:
    """Entry point of the daily job: land, load, transform and publish; returns the published table."""
    return DailyRun(spark, config, run_id).run()


def newest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot of every series; a missing price column is reported before any work is done."""
    return newest_snapshot(require_columns(ohlc_rows(spark, data_dir), REQUIRED_TABLE_COLUMNS))


def metrics_run(spark: SparkSession, data_dir: str, warehouse: str, run_id: str | None = None) -> DailyRun:
    """A restartable transform-and-publish run over the newest snapshots of a raw candle table."""
    config = DailyRunConfig(source_folder="", raw_folder="", warehouse=warehouse, stages=("transform", "publish"))
    return DailyRun(spark, config, run_id, raw_input=newest_candles(spark, data_dir))


def daily_range(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Metrics of the newest snapshot of every series, written to the daily_range table and read back."""
    wh = Warehouse(spark, warehouse or work_folder(spark, "warehouse"))
    raw = newest_candles(spark, data_dir)
    return transform(spark, raw, wh, "daily_range", "daily_range_rejects")


def publish_partitioned_metrics(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """daily_range published as a table partitioned by UTC day and clustered by volatility level."""
    wh = Warehouse(spark, warehouse or work_folder(spark, "warehouse"))
    raw = newest_candles(spark, data_dir)
    transform(spark, raw, wh, "daily_range", "daily_range_rejects")
    return publish(wh, "daily_range", "daily_range_partitioned")


def refresh_from_snapshot(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> None:
    """One daily run over a snapshot's rows as the whole raw table: replace raw, metrics, published."""
    wh.replace("raw_prices", rows)
    transform(spark, wh.read("raw_prices"), wh, "daily_range", "daily_range_rejects")
    publish(wh, "daily_range", "daily_range_partitioned", read_back=False)


def full_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the daily job once per snapshot date in order, then repeat the last run.

    Each run replaces every table, so added, revised and removed candles all
    show and the repeated run changes nothing. The list of snapshot dates is
    a handful of values, not data.
    """
    wh = Warehouse(spark, warehouse or work_folder(spark, "warehouse"))
    rows = ohlc_rows(spark, data_dir)
    dates = [r.snapshot_date for r in rows.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    if not dates:
        raise ValueError("no snapshots to refresh from")
    for d in dates + dates[-1:]:
        log.info("full refresh run for snapshot %s", d)
        refresh_from_snapshot(spark, wh, rows.where(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date"))
    return published_view(wh, "daily_range_partitioned")


def quarantine_reason():
    """First matching reason a raw candle row cannot be measured, or NULL for a valid row."""
    price_null = F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()
    return (
        F.when(F.col("open_time").isNull(), F.lit("null_open_time"))
        .when(price_null, F.lit("null_price"))
        .when(F.col("low") == 0, F.lit("zero_low"))
    )


def quarantine_split(ohlc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Newest-snapshot rows split into metrics of valid rows and quarantined rows with a reason."""
    latest = newest_snapshot(ohlc).withColumn("reason", quarantine_reason())
    bad = latest.where(F.col("reason").isNotNull()).select("symbol", "interval", "snapshot_date", "open_time", "reason")
    good = metrics_rows(latest.where(F.col("reason").isNull()))
    return good, bad


def quarantine_invalid_candles(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write metrics of valid rows and quarantined rows with reasons; return the quarantined rows."""
    wh = Warehouse(spark, warehouse or work_folder(spark, "warehouse"))
    good, bad = quarantine_split(ohlc_rows(spark, data_dir))
    wh.replace("candle_quarantine", bad)
    wh.replace("daily_range", declare_non_nullable(good))
    return wh.read("candle_quarantine")


# DuckDB SQL over the raw tables registered as views under
# their own names.
DAILY_RANGE_SQL = """
WITH newest AS (
  SELECT o.* FROM ohlc_rows o
  JOIN (SELECT symbol, interval, max(snapshot_date) AS s FROM ohlc_rows GROUP BY 1, 2) x
    ON o.symbol = x.symbol AND o.interval = x.interval AND o.snapshot_date = x.s
),
m0 AS (
  SELECT symbol, interval, open_time AS date, (open + close) / 2 AS avg_price, high - low AS price_range,
         (high - low) / NULLIF(low, 0) * 100 AS price_range_pct, (open + high + low + close) / 4 AS vwap,
         CASE WHEN close > open THEN 'Green' ELSE 'Red' END AS candle_color,
         CASE WHEN (high - low) / NULLIF(low, 0) * 100 < 3 THEN 'Low'
              WHEN (high - low) / NULLIF(low, 0) * 100 < 7 THEN 'Medium' ELSE 'High' END AS volatility_level
  FROM newest
)
SELECT * FROM m0 a
WHERE NOT EXISTS (
  SELECT 1 FROM m0 b WHERE b.symbol = a.symbol AND b.interval = a.interval
    AND (b.date IS NULL OR b.avg_price IS NULL OR b.price_range IS NULL OR b.price_range_pct IS NULL OR b.vwap IS NULL))
"""

FULL_REFRESH_SQL = DAILY_RANGE_SQL.replace(
    """JOIN (SELECT symbol, interval, max(snapshot_date) AS s FROM ohlc_rows GROUP BY 1, 2) x
    ON o.symbol = x.symbol AND o.interval = x.interval AND o.snapshot_date = x.s""",
    """WHERE o.snapshot_date = (SELECT max(snapshot_date) FROM ohlc_rows)""",
)

QUARANTINE_INVALID_CANDLES_SQL = """
WITH newest AS (
  SELECT o.* FROM ohlc_rows o
  JOIN (SELECT symbol, interval, max(snapshot_date) AS s FROM ohlc_rows GROUP BY 1, 2) x
    ON o.symbol = x.symbol AND o.interval = x.interval AND o.snapshot_date = x.s
)
SELECT symbol, interval, snapshot_date, open_time,
       CASE WHEN open_time IS NULL THEN 'null_open_time'
            WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
            WHEN low = 0 THEN 'zero_low' END AS reason
FROM newest
WHERE open_time IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR low = 0
"""


def second_newest_snapshot(ohlc: DataFrame) -> DataFrame:
    """Rows of each series' second-newest snapshot, or its newest where it has only one."""
    ranks = snapshot_ranks(ohlc)
    chosen = ranks.groupBy("symbol", "interval").agg(
        F.max(F.when(F.col("snapshot_rank") == 2, F.col("snapshot_date"))).alias("_second"),
        F.max("snapshot_date").alias("_newest"),
    ).select("symbol", "interval", F.coalesce("_second", "_newest").alias("snapshot_date"))
    return ohlc.join(bounded(chosen), ["symbol", "interval", "snapshot_date"], "left_semi")


#: What tells one candle's metrics from another's.
CANDLE_KEY = ("symbol", "interval", "date")


def merge_newest(table: ChangeableTable, ohlc: DataFrame, name: str = "daily_range") -> int:
    """Bring the metrics table up to the newest snapshots; returns how many candles were added, revised or removed."""
    target, _ = metrics_of(newest_snapshot(ohlc))
    changed = table.merge(name, target, CANDLE_KEY)
    log.info("merge changed %d candles of %s", changed, name)
    return changed


def incremental_refresh_merge(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Start from metrics of the previous snapshots, then merge in only what the newest snapshot changed.

    Candles that were added, revised or removed, and those of series that are
    accepted or rejected anew, go into the table's changes; all other rows stay
    where they are. Merging the same snapshot again finds no difference and
    writes nothing.
    """
    table = ChangeableTable(spark, warehouse or work_folder(spark, "warehouse"))
    ohlc = ohlc_rows(spark, data_dir)
    start, _ = metrics_of(second_newest_snapshot(ohlc))
    table.replace("daily_range", start)
    merge_newest(table, ohlc)
    return declare_non_nullable(table.read_changed("daily_range", CANDLE_KEY))


def rejected_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of the newest snapshots that daily_range rejects, with the first column that held a NULL."""
    _, report = metrics_of(newest_candles(spark, data_dir))
    return report.select("symbol", "interval", "null_column", F.col("null_rows").cast("long").alias("null_rows"))


REJECTED_SERIES_SQL = """
WITH newest AS (
  SELECT o.* FROM ohlc_rows o
  JOIN (SELECT symbol, interval, max(snapshot_date) AS s FROM ohlc_rows GROUP BY 1, 2) x
    ON o.symbol = x.symbol AND o.interval = x.interval AND o.snapshot_date = x.s
),
f AS (
  SELECT symbol, interval,
         CASE WHEN open_time IS NULL THEN 1
              WHEN open IS NULL OR close IS NULL THEN 2
              WHEN high IS NULL OR low IS NULL THEN 3
              WHEN (high - low) / NULLIF(low, 0) IS NULL THEN 4
              WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 5 END AS k
  FROM newest
)
SELECT symbol, interval,
       ['date', 'avg_price', 'price_range', 'price_range_pct', 'vwap'][min(k)] AS null_column,
       count(*) AS null_rows
FROM f WHERE k IS NOT NULL GROUP BY 1, 2
"""
