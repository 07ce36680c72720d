"""Atomically replaced Parquet tables in a shared folder.

A table ``name`` under a warehouse root is a set of immutable version
folders plus one small pointer file, ``<root>/<name>/_current``, naming the
version readers should use and its schema:

    <root>/<name>/v-<time>-<id>/...parquet   (written once, never modified)
    <root>/<name>/_current                   (JSON: version, schema, partitioning)

Replacing a table writes a new version folder with Spark's Parquet writer
and then swaps the pointer with a rename that overwrites it in one step.
Readers therefore see either the previous content in full or the new
content in full; a job that fails or is killed mid-write leaves an orphan
version folder that no pointer names and no reader sees. Version folders
whose names start with ``v-`` are visible to Spark; the pointer file, which
starts with ``_``, is hidden from Spark's file listing.

``register_view`` makes a temporary view named after the table in the
current session, so SQL users can query it by name.

Each table has one writer at a time (the job that owns it); readers may be
many and run at any moment.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.operators.joins import bounded

POINTER = "_current"


@dataclass(frozen=True)
class TableVersion:
    name: str
    path: str
    schema: T.StructType
    partition_by: tuple[str, ...]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    jvm, conf, dest, fs = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(dest.toUri(), conf).rename(tmp, dest, opts)


def _read_text(spark: SparkSession, path: str) -> str | None:
    jvm, conf, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class Warehouse:
    """Named, atomically replaced Parquet tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> TableVersion | None:
        text = _read_text(self.spark, f"{self._table_dir(name)}/{POINTER}")
        if text is None:
            return None
        meta = json.loads(text)
        return TableVersion(
            name=name,
            path=f"{self._table_dir(name)}/{meta['version']}",
            schema=T.StructType.fromJson(meta["schema"]),
            partition_by=tuple(meta.get("partition_by", ())),
        )

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: tuple[str, ...] = (),
        sort_within: tuple[str, ...] = (),
        range_partition: tuple[str, ...] = (),
        properties: dict | None = None,
    ) -> TableVersion:
        """Write ``df`` as a new version of ``name`` and make it current in one atomic step.

        ``range_partition`` range-partitions rows on those columns first so
        large partitions are split across tasks while files stay sorted;
        ``sort_within`` orders rows inside each written file.
        """
        version = f"v-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        path = f"{self._table_dir(name)}/{version}"
        out = df
        if range_partition:
            out = out.repartitionByRange(*range_partition)
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        meta = {
            "version": version,
            "schema": json.loads(df.schema.json()),
            "partition_by": list(partition_by),
            "properties": properties or {},
        }
        _write_text_atomically(self.spark, f"{self._table_dir(name)}/{POINTER}", json.dumps(meta))
        return self.current(name)

    def register_view(self, name: str) -> None:
        """Expose the current content of ``name`` as a temporary view of the same name."""
        self.read(name).createOrReplaceTempView(name)

    def read(self, name: str) -> DataFrame:
        """The current content of ``name``; raises if the table was never written."""
        v = self.current(name)
        if v is None:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        reader = self.spark.read.schema(v.schema)
        if v.partition_by:
            reader = reader.option("basePath", v.path)
        return reader.parquet(v.path).select(*[f.name for f in v.schema.fields])

    def properties(self, name: str) -> dict:
        text = _read_text(self.spark, f"{self._table_dir(name)}/{POINTER}")
        return json.loads(text).get("properties", {}) if text else {}


class ChangeableTable(Warehouse):
    """Tables that take up changes without being rewritten.

    Beside the table ``name`` lies ``name_changes``: for every key whose rows have
    changed since the table was written, all rows that it has now, or one row that
    is not ``present`` if it has none. Readers take these in place of the table's
    own rows for the key. Replacing the table makes its changes void.
    """

    def changes(self, name: str) -> DataFrame | None:
        """The changes since the table was last replaced, if any."""
        table = f"{name}_changes"
        if not self.exists(table) or self.properties(table)["since"] != self.current(name).path:
            return None
        return self.read(table)

    def read_changed(self, name: str, keys: tuple[str, ...]) -> DataFrame:
        """The table's rows with all changes."""
        base, changes = self.read(name), self.changes(name)
        if changes is None:
            return base
        kept = base.join(bounded(changes.select(*keys).distinct()), list(keys), "left_anti")
        return kept.unionByName(changes.where("present").select(*base.columns))

    def merge(self, name: str, rows: DataFrame, keys: tuple[str, ...]) -> int:
        """Make the table hold exactly ``rows``, repeats included, by writing the changed keys' rows; returns their number.

        Without a difference nothing is written. Key columns must not hold NULL.
        """
        columns, on = self.read(name).columns, list(keys)
        sides = self.read_changed(name, keys).withColumn("_n", F.lit(-1)).unionByName(rows.select(*columns).withColumn("_n", F.lit(1)))
        differing = sides.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0").select(*keys).distinct()
        differing = bounded(differing)
        count = differing.count()
        if not count:
            return 0
        new = rows.select(*columns).join(differing, on, "left_semi").withColumn("present", F.lit(True))
        found = differing.join(new, on, "left").withColumn("present", F.coalesce("present", F.lit(False)))
        earlier = self.changes(name)
        if earlier is not None:
            found = found.unionByName(earlier.join(differing, on, "left_anti"))
        self.replace(f"{name}_changes", found, properties={"since": self.current(name).path})
        return count
