"""Token ids of a corpus in a compact file format of byte planes.

Documents are written in ascending order of their ids, each followed by an end
id. Every part of the store holds blocks of a fixed number of ids. A block's
ids are transposed into four byte planes, and each plane is compressed with
zstandard on its own: high bytes hardly vary and shrink to almost nothing. The
chunk index beside the planes says which documents a block holds and where; a
small table of parts says where each part begins in the corpus. Both are
Parquet files, so any store that Spark reaches can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.llm.encoding import read_tokenizer, task_encoder, with_end_ids
from wickline.llm.tables import map_texts
from wickline.llm.words import slices
from wickline.session import work_folder

BLOCK_IDS = 1 << 16

BLOCK_SCHEMA = (
    "part int, block int, first long, n_ids int, planes array<binary>, "
    "doc_id array<long>, doc_first array<long>, doc_ids array<long>"
)
PIECE_SCHEMA = "part int, doc_id long, doc_first long, n_tokens long, at long, ids binary"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes of 32-bit ids, lowest bytes first."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of a block."""
    rows = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    """Encode sorted documents and cut their ids into blocks; the last one may be shorter."""
    encoder, part, block, first = task_encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
    waiting = np.empty(0, "<u4")
    docs = np.empty((0, 4), np.int64)  # id, first position in the part, number of ids, whether it has no id
    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32())]
        + [("planes", pa.list_(pa.binary()))]
        + [(name, pa.list_(pa.int64())) for name in ("doc_id", "doc_first", "doc_ids")]
    )

    def cut(count: int) -> pa.RecordBatch:
        held = docs[(docs[:, 1] < first + count) & (docs[:, 1] + docs[:, 2] > first)]
        names = pa.array(held[:, 0], mask=held[:, 3] == 1).to_pylist()
        row = [part, block, first, count, to_planes(waiting[:count]), names, *held[:, 1:3].T.tolist()]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

    for batch in slices(batches):
        ids, counts = with_end_ids(*encoder.encode(batch["text"]), end_id)
        starts = first + len(waiting) + np.cumsum(counts) - counts
        names = pc.fill_null(batch["doc_id"], 0).to_numpy()
        nameless = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        docs = np.concatenate([docs, np.stack([names, starts, counts, nameless], axis=1)])
        waiting = np.concatenate([waiting, ids])
        while len(waiting) >= size:
            yield cut(size)
            waiting, first, block = waiting[size:], first + size, block + 1
        docs = docs[docs[:, 1] + docs[:, 2] > first]
    if len(waiting):
        yield cut(len(waiting))


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write the store to a new folder.

    A NULL text counts as empty. Equal ids keep together and rows without a
    doc_id come last, both in no particular order.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_id = F.col("doc_id").asc_nulls_last()
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))  # rows without an id may fill several parts
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(parts, by_id, spread)
        .sortWithinPartitions(by_id)
    )
    ordered.transform(map_texts, lambda batches: _blocks(batches, tokenizer, end_id, block_ids), BLOCK_SCHEMA).write.parquet(
        f"{folder}/blocks"
    )
    sizes = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def _pieces(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """The documents that a block holds whole, or the pieces of those that it doesn't."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = from_planes(row["planes"]).tobytes()
            start, size = (np.array(row[c], np.int64) for c in ("doc_first", "doc_ids"))
            a = np.maximum(start - row["first"], 0)
            b = np.minimum(start + size - row["first"], row["n_ids"])
            pick = (b - a == size) == whole
            name = pa.array(row["doc_id"], pa.int64()).filter(pa.array(pick))
            start, size, a, b = (x[pick] for x in (start, size, a, b))
            cut = pa.array([ids[4 * x : 4 * y] for x, y in zip(a.tolist(), b.tolist())], pa.binary())
            part = pa.array(np.full(len(name), row["part"], np.int32))
            columns = [part, name, *map(pa.array, (start, size, row["first"] + a)), cut]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "doc_first", "n_tokens", "at", "ids"])


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store back: doc_id, ``start`` (ids of all documents before), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, with the end id.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    whole = blocks.transform(map_texts, lambda b: _pieces(b, True), PIECE_SCHEMA).drop("at")
    joined = (
        blocks.transform(map_texts, lambda b: _pieces(b, False), PIECE_SCHEMA)
        .groupBy("part", "doc_id", "doc_first", "n_tokens")
        .agg(F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("pieces"))
        .withColumn("ids", F.aggregate("pieces", F.lit(b""), lambda done, p: F.concat(done, p["ids"])))
        .drop("pieces")
    )
    parts = spark.read.schema("part int, part_start long").parquet(f"{folder}/parts")
    return (
        whole.unionByName(joined)
        .join(F.broadcast(parts), "part")  # a row for each task of the writer
        .select("doc_id", (F.col("part_start") + F.col("doc_first")).alias("start"), "n_tokens", "ids")
    )


def store_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json", end_id: int = 1
) -> DataFrame:
    """Write all documents to a new store in the shared working folder and return what it holds, by checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_folder(spark, "token-store")
    write_ids(docs, folder, read_tokenizer(name, tokenizer_dir), end_id)
    return read_ids(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
