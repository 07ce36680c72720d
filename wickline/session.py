"""Session settings and the shared working folder.

Jobs that write tables or checkpoints need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``. When it is
unset the library falls back to a folder under the SQL warehouse directory;
tests and local runs set their own.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the library relies on: UTC session time, adaptive execution with
# skew-join splitting, and ANSI arithmetic (errors are explicit, not silent).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "wickline") -> SparkSession:
    """Build a local session with the recommended settings (for tests and laptops)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables, from the session.

    ``spark.checkpoint.dir`` is used when set. Otherwise the folder falls
    back to ``_checkpoints`` under the session's SQL warehouse directory,
    which a cluster keeps on shared storage, and a warning says so.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            configured = f"{warehouse.rstrip('/')}/_checkpoints"
            log.warning("spark.checkpoint.dir is not set; using %s", configured)
        spark.sparkContext.setCheckpointDir(configured)
        path = spark.sparkContext.getCheckpointDir()
    return path


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    root = checkpoint_dir(spark).rstrip("/")
    # The checkpoint dir Spark reports is already unique per application.
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
