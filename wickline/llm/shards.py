"""Rendezvous hashing of records over weighted shards.

Each shard draws a score for a record's key, and the highest score wins. A new
shard can only win records for itself, so growing from n to n + 1 equal shards
moves about one record in n + 1 and no record between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.tables import with_total_before

#: Parts in which the rows of a shard are numbered; each is sorted in one task.
NUMBERING_BLOCKS = 1024


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key; shares follow the weights.

    Weights must be positive. NULL keys hash alike and share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    key = F.col(key) if isinstance(key, str) else key
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
        uniform = (bits + F.lit(0.5)) * F.lit(2.0**-53)
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def shard_records(df: DataFrame, key: str, weights: Sequence[float], order: Sequence[str] = ()) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless number within its shard from 0.

    Slots follow a hash of the key, then the key and ``order``; rows equal in
    all of these take neighbouring slots. Columns of these names are replaced.
    """
    placed = df.withColumn("shard", rendezvous_shard(key, weights))
    block = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(NUMBERING_BLOCKS))
    return with_total_before(placed, ["shard"], block, [key, *order], F.lit(1).cast("long"), "slot")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Place every document in one of ``shards`` equal shards by its id.

    ``size`` is the text's UTF-8 bytes plus 8 and ``text_crc32`` its checksum; a
    NULL text counts as no bytes. ``grown_shard`` is the place after one more
    shard is added.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard("doc_id", [1.0] * (shards + 1)).alias("grown_shard"),
    )
    placed = shard_records(sized, "doc_id", [1.0] * shards, ["text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
