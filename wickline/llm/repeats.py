"""Removal of long passages that a corpus holds more than once.

Every window of the least length is kept only where it comes first; windows are
compared by their hashes. Overlapping windows that are not first make up the
maximal repeats, which are cut out.

Anchors spare most windows the comparison. Of the short word runs inside a
window, the one with the smallest hash is its anchor, so equal windows have
equal anchors wherever they stand. A window whose anchor stands in one document
only can't be repeated in another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.tables import map_texts, materialised, with_full_key
from wickline.llm.words import Words, first_in_text, of_text, run_hashes, slices, split_words, whole_runs

#: Words of a seed.
SEED = 8


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    best, have = hashes, 1
    while have < width:
        step = min(have, width - have)
        best, have = np.minimum(best[:-step], best[step:]), have + step
    return best


def _windows(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """Start, document, hash and anchor of every window of ``width`` words, and whether it is its document's first."""
    start, doc = whole_runs(words.first, width)
    if not len(start):
        return start, doc, start.astype(np.uint64), start.astype(np.uint64), start.astype(bool)
    hashes = words.hashes()
    seed = min(SEED, width)
    window = run_hashes(hashes, width)[start]
    anchor = _smallest(run_hashes(hashes, seed), width - seed + 1)[start]
    return start, doc, window, anchor, first_in_text(window, doc)


def _seeds(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        _, doc, _, anchor, _ = _windows(split_words(batch["text"]), width)
        new = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(doc) != 0)])[: len(doc)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(doc[new])), pa.array(anchor[new].view(np.int64))], ["doc_id", "anchor"]
        )


def _member(values: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in its owner's list."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    of = np.repeat(np.arange(len(lists)), sizes)
    return pd.Series(of_text(values, owner)).isin(of_text(flat, of)).to_numpy()


def _shared(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Windows whose anchor stands in other documents too, once for each document."""
    for batch in slices(batches):
        _, doc, window, anchor, first = _windows(split_words(batch["text"]), width)
        pick = first & ~_member(anchor, doc, batch["own"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(doc[pick])), pa.array(window[pick].view(np.int64))], ["doc_id", "window"]
        )


def _spans(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """What to cut from each document, and the words that stay."""
    for batch in slices(batches):
        words = split_words(batch["text"])
        start, doc, window, anchor, first = _windows(words, width)
        stays = first.copy()
        stays[first] = _member(anchor[first], doc[first], batch["own"]) | _member(
            window[first], doc[first], batch["earliest"]
        )
        change = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(change, start[~stays], 1)
        np.add.at(change, start[~stays] + width, -1)
        cut = np.cumsum(change[:-1]) > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(cut)])[words.first])
        left = words.vocabulary.take(pa.array(words.codes[~cut]))
        first = words.first - np.concatenate([[0], np.cumsum(removed)])
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), left)
        kept = pc.binary_join(lists, pa.scalar(" ", left.type)).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(words.counts()), pa.array(removed), kept], ["row", "n_words", "n_removed", "kept"]
        )


def remove_repeats(docs: DataFrame, width: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept``, the text without repeats of ``width`` words or more.

    A word goes if a window around it also starts earlier: in a document with a
    smaller key, or further up in its own. ``kept`` joins the other words by
    single spaces. NULL texts have no words. Rows with equal keys count as one
    document at the same place and don't remove each other's words. Rows without
    a key are documents of their own and come after all others. Windows are
    compared by 64-bit hashes. Columns of the added names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    others = [c for c in docs.columns if c != text]
    docs = with_full_key(docs, key, "_place")
    texts = docs.select(F.col("_place").alias("doc_id"), F.col(text).alias("text"))
    own = (
        texts.transform(map_texts, lambda b: _seeds(b, width), "doc_id long, anchor long")
        .groupBy("anchor")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("other"))
        .where("doc_id = other")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("own"))
    )
    own = materialised(own, "seeds")
    seeded = docs.select(
        F.struct(*others).alias("row"),
        F.col("_place").alias("doc_id"),
        F.col(text).alias("text"),
    ).join(own.hint("shuffle_hash"), "doc_id", "left")
    earliest = (
        seeded.select("doc_id", "text", "own")
        .transform(map_texts, lambda b: _shared(b, width), "doc_id long, window long")
        .groupBy("window")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("window").alias("earliest"))
    )
    row = seeded.schema["row"].dataType.simpleString()
    return (
        seeded.join(earliest.hint("shuffle_hash"), "doc_id", "left")
        .transform(map_texts, lambda b: _spans(b, width), f"row {row}, n_words long, n_removed long, kept string")
        .select("row.*", "n_words", "n_removed", "kept")
    )


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that stand earlier in the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
