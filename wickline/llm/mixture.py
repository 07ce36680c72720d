"""Packing of documents into training windows with a controlled mixture of sources.

Every source is a queue of documents served by round-robin. In each round a
source earns its target share of one window in tokens and sends as many of its
queue; a document is cut where the credit ends and goes on in the next round.
What is sent is laid end to end and cut at every window's end, so every window
is full and holds the target mixture to within a few tokens for each source.

A source whose share of a window is small would send its documents in shreds. It
saves its credit up instead until that covers a least piece, and sits out the rounds
before. A source that then earns q tokens every p rounds has sent floor(r * q) tokens
of its queue after round r * p. This rule gives the whole schedule from running
totals, so no task has to play the rounds, and credit carries over all partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.encoding import read_tokenizer, task_encoder, with_end_ids
from wickline.llm.tables import map_texts, materialised, with_total_before
from wickline.llm.words import slices

#: Parts in which a queue, and the schedule, are summed up; each is sorted in one task.
BLOCKS = 1024
#: Tokens that a source with a small share sends at once, when a corpus is packed.
LEAST_PIECE = 64

ENCODED_SCHEMA = "doc_id long, queue string, row long, n long, ids binary"


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Ids of each document as little-endian unsigned 32-bit integers, with a number that no other row has."""
    encoder, row = task_encoder(tokenizer), TaskContext.get().partitionId() << 33
    for batch in slices(batches):
        ids, sizes = with_end_ids(*encoder.encode(batch["text"]), end_id)
        places = pa.py_buffer(np.concatenate([[0], 4 * np.cumsum(sizes)]).astype(np.int32))
        packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, places, pa.py_buffer(ids)])
        numbers = pa.array(np.arange(row, row + len(sizes)))
        row += len(sizes)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["queue"], numbers, pa.array(sizes), packed], ["doc_id", "queue", "row", "n", "ids"]
        )


def round_robin_places(
    sizes: DataFrame, window: int, targets: Mapping[str, float] | None = None, least_piece: int = 1
) -> DataFrame:
    """Cut each row's ``n`` tokens by rounds: ``row``, ``at``, ``size`` and ``place`` of every piece.

    ``at`` is the piece's first token in its row and ``place`` that token's
    position in the packed corpus. ``sizes`` has row, queue and n. ``targets`` gives the share of each queue in
    a window; without it, and for queues that it leaves out, the shares are
    those of the corpus, so that all queues end together. A queue that ends
    early leaves its room to the others. Queues that earn fewer than
    ``least_piece`` tokens a round save up for that many, so a document of n tokens
    is cut into about n / ``least_piece`` pieces at most, however rare its queue is.
    """
    totals = sizes.groupBy("queue").agg(F.sum("n").alias("tokens"))
    whole = totals.agg(F.coalesce(F.sum("tokens"), F.lit(1))).first()[0]
    share = F.col("tokens") / F.lit(float(whole))
    if targets:
        given = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
        share = F.coalesce(given[F.col("queue")], share)
    earned = F.greatest(share * window, F.lit(1e-12))  # so that a share of nothing comes last, not never
    pause = F.greatest(F.ceil(F.lit(least_piece) / earned), F.lit(1))
    credit = totals.select("queue", (earned * pause).alias("credit"), pause.alias("pause"))
    queued = with_total_before(sizes, ["queue"], F.pmod("row", F.lit(BLOCKS)), ["row"], F.col("n"), "before")
    end = F.col("before") + F.col("n")
    # Division may be off by one round; such a round has no token of the row.
    rounds = F.sequence(F.floor(F.col("before") / F.col("credit")), F.ceil(end / F.col("credit")) + 1)
    begin = F.greatest("before", F.floor((F.col("round") - 1) * F.col("credit")))
    size = F.least(end, F.floor(F.col("round") * F.col("credit"))) - begin
    pieces = (
        queued.join(credit, "queue")
        .select("*", F.explode(rounds).alias("round"))
        .select("row", "queue", (F.col("round").cast("double") * F.col("pause")).alias("round"), "before", (begin - F.col("before")).alias("at"), size.alias("size"))
        .where("size > 0")
    )
    step = max(1, whole // window // BLOCKS)
    order = ["round", "queue", "before"]
    placed = with_total_before(pieces, [], F.floor(F.col("round") / step), order, F.col("size"), "place")
    return placed.select("row", "at", "size", "place")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    source: str = "source",
    targets: Mapping[str, float] | None = None,
    least_piece: int = 1,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text and the source column) into windows; one row for each piece of a document.

    Each document's ids are followed by ``end_id``. ``start`` is the piece's
    first id in its document, ``sequence_id`` its window and ``offset`` its
    place there; only the last window is not full. A NULL text is empty, and
    documents without a source form a queue of their own.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.col(source).cast("string"), F.lit("")).alias("queue")
    )
    encoded = map_texts(rows, lambda batches: _encode(batches, tokenizer, end_id), ENCODED_SCHEMA)
    encoded = materialised(encoded, "ids")
    places = materialised(round_robin_places(encoded.select("row", "queue", "n"), window, targets, least_piece), "places")
    first, last = F.expr(f"place DIV {window}"), F.expr(f"(place + size - 1) DIV {window}")
    pieces = encoded.join(places.hint("shuffle_hash"), "row").select(
        "doc_id", "n", "ids", "at", "size", "place", F.explode(F.sequence(first, last)).alias("sequence_id")
    )
    begin = F.col("sequence_id") * window - F.col("place")
    skipped = F.greatest(begin, F.lit(0).cast("long"))
    length = F.least(begin + window, F.col("size")) - skipped
    start = F.col("at") + skipped
    return pieces.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.col("n").alias("doc_tokens"),
        "sequence_id",
        (skipped - begin).alias("offset"),
        F.substring("ids", (4 * start + 1).cast("int"), (4 * length).cast("int")).alias("ids"),
    )


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json", end_id: int = 1
) -> DataFrame:
    """All documents in windows of 2048 tokens, each with the corpus's own mixture of sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(docs, read_tokenizer(name, tokenizer_dir), end_id, least_piece=LEAST_PIECE)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
