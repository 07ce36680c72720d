"""Text quality by compression: which of two dictionaries makes a text smaller?

One zstandard dictionary is built from texts labelled good and one from texts
labelled bad. A text that is like the good ones shrinks more with the first. The
difference of its two compressed sizes, divided by their sum, becomes the chance
that the text is good through a logistic curve, which is fitted to labelled texts
that the dictionaries haven't seen. The curve allows for how far the text shrinks
at all: one that repeats itself leaves little for the dictionaries to tell apart.

Texts are compressed whole, in pieces that each start from the dictionary anew.
Otherwise a long text would soon serve as its own dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.llm.tables import column, map_texts, materialised

#: Bytes that are compressed together.
PIECE_BYTES = 2048
#: A model is fitted on about this many labelled texts of each class, chosen by a hash of their ids.
SAMPLE_TEXTS = 6000
#: A dictionary is built from about this many pieces of these texts, chosen by a hash of the piece.
SAMPLE_PIECES = 4000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
#: About what zstandard adds to every text, which would make short ones look hard to compress.
FRAME_BYTES = 20


def _pieces(text: bytes) -> list[bytes]:
    return [text[at : at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]


def build_dictionary(pieces: list[bytes]) -> bytes:
    """What the pieces have in common; of too few pieces for that, their own content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = None
    if dictionary:
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False)


@dataclass
class QualityModel:
    """A dictionary for each class and the curve from compressed sizes to chances."""

    good: bytes
    bad: bytes
    slopes: tuple[float, float] = (0.0, 0.0)
    offset: float = 0.0

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Two numbers for each text: the share by which the good dictionary makes it smaller, and how small it gets.

        The second is the logarithm of compressed by whole size. Both are 0 for NULL and empty texts.
        """
        good, bad = _compressor(self.good), _compressor(self.bad)
        found = np.zeros((len(texts), 2))
        for row, text in enumerate(texts.cast(pa.large_binary())):
            pieces = _pieces(text.as_py() or b"")
            if pieces:
                a, b = (sum(len(by.compress(piece)) for piece in pieces) for by in (good, bad))
                found[row] = (b - a) / (a + b), np.log((a + b) / 2 / (sum(map(len, pieces)) + FRAME_BYTES))
        return found

    def chances(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ np.array(self.slopes) + self.offset, -30, 30)))


def fit_curve(measures: np.ndarray, good: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Slopes and offset of the logistic curve under which the labels are most likely, with a slight pull to zero."""
    if not len(good):
        return (0.0,) * measures.shape[1], 0.0
    centre, scale = measures.mean(axis=0), np.maximum(measures.std(axis=0), 1e-9)
    x = np.column_stack([(measures - centre) / scale, np.ones(len(good))])
    weights, pull = np.zeros(x.shape[1]), 1e-2
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x.T * (chance * (1 - chance))) @ x + pull * np.eye(len(weights))
        weights = weights - np.linalg.solve(curvature, x.T @ (chance - good) + pull * weights)
    slopes = weights[:-1] / scale
    return tuple(slopes.tolist()), float(weights[-1] - slopes @ centre)


def _sampled(rows: DataFrame, most: int, sizes: dict[bool, int], by: str) -> DataFrame:
    """About ``most`` rows of each class, of which there are ``sizes``; a hash of column ``by`` decides before any shuffle."""
    shares = F.create_map(*[F.lit(x) for good in (True, False) for x in (good, most / max(1, sizes.get(good, 0)))])
    place = F.pmod(F.xxhash64(by, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(place < shares[F.col("good")])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for good, text in zip(batch["good"].to_pylist(), batch["text"].cast(pa.large_binary())):
            pieces = _pieces(text.as_py())
            yield pa.RecordBatch.from_arrays([pa.array([good] * len(pieces)), pa.array(pieces, pa.binary())], ["good", "piece"])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> QualityModel:
    """Fit a model to the texts of ``docs`` (key, text) that ``labels`` (key, good) marks; NULLs are left out.

    Two thirds of the sampled texts go into the dictionaries, the curve is
    fitted to the rest. Equal texts fall on the same side. Only the sample's ids
    are broadcast; pieces of a bounded number reach one task for each class, and
    dictionaries and measures reach the driver.
    """
    labels = labels.select(key, F.col("good").cast("boolean")).dropna()
    found = {r["good"]: r["n"] for r in labels.groupBy("good").agg(F.count("*").alias("n")).collect()}
    chosen = _sampled(labels, SAMPLE_TEXTS, found, key)
    rows = docs.select(key, "text").dropna().join(F.broadcast(chosen), key).select("good", "text")
    rows = materialised(rows, "labelled-texts")
    for_curve = F.pmod(F.xxhash64("text"), F.lit(3)) == 0

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        dictionary = build_dictionary(frame["piece"].sort_values().tolist())
        return pd.DataFrame({"good": frame["good"].iloc[:1].tolist(), "dictionary": [dictionary]})

    pieces = map_texts(rows.where(~for_curve), _cut, "good boolean, piece binary")
    pieces_found = {r["good"]: r["n"] for r in pieces.groupBy("good").agg(F.count("*").alias("n")).collect()}
    pieces = _sampled(pieces, SAMPLE_PIECES, pieces_found, "piece")
    built = pieces.groupBy("good").applyInPandas(build, "good boolean, dictionary binary").collect()
    dictionaries = {r["good"]: bytes(r["dictionary"]) for r in built}
    model = QualityModel(dictionaries.get(True, b""), dictionaries.get(False, b""))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            difference, size = map(pa.array, model.measure(batch["text"]).T)
            yield pa.RecordBatch.from_arrays([batch["good"], difference, size], ["good", "difference", "size"])

    seen = map_texts(rows.where(for_curve), measure, "good boolean, difference double, size double").collect()
    seen = np.array([(r["difference"], r["size"], r["good"]) for r in seen], float).reshape(-1, 3)
    model.slopes, model.offset = fit_curve(seen[:, :2], seen[:, 2])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the chance that a document is good, in place of the text.

    NULL and empty texts get the score of a text that neither dictionary
    shrinks. A column named ``score`` is replaced.
    """
    others = [column(c) for c in docs.columns if c not in ("score", text)]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.chances(model.measure(batch["text"])))
            yield pa.RecordBatch.from_arrays([batch["row"], scores], ["row", "score"])

    schema = T.StructType([rows.schema["row"]]).add("score", "double")
    return map_texts(rows, score, schema).select("row.*", "score")


def score_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document, by a model that never saw the fifth of them that is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    held_out = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(5)) == 0
    model = train(docs.where(~held_out), labels)
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
