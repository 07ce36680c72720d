"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams. The model is trained with
follow-the-regularised-leader under an elastic-net penalty, which leaves most
weights at zero, on parts of a balanced sample at once; the parts' weights are
averaged. A temperature fitted on the rest of the sample turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.llm.tables import column, map_texts, materialised

#: Features that n-grams of one to three characters are hashed to.
FEATURES = 1 << 16
#: About how many documents of each language the model is fitted on, a fifth of them for the temperature.
SAMPLE = 2000
#: Parts of the sample that are trained at once.
PARTS = 8
EPOCHS = 3
#: Learning rate, its offset, and the weights of the absolute and the squared penalty.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.05, 0.05

UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages in order, inverse document frequencies, a column of weights for each language, temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs in a text, ignoring case."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts, code = np.zeros(FEATURES, np.int64), np.zeros(len(chars), np.uint32)
    for size in range(1, 4):
        code = (code[: len(chars) - size + 1] + chars[size - 1 :] + np.uint32(size)) * np.uint32(0x9E3779B1)
        if len(code):
            counts += np.bincount(code >> np.uint32(16), minlength=FEATURES)
    return counts


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and their values, of length 1."""
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    return at, values / max(np.sqrt(values @ values), 1e-12)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            seen += ngram_counts(text.as_py()) > 0
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["feature", "n"])


def fit_weights(texts: list[str], classes: np.ndarray, n_classes: int, idf: np.ndarray) -> np.ndarray:
    """Follow-the-regularised-leader over the texts, in a fixed shuffled order."""
    total, squares = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = total[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    vectors = [vector(t, idf) for t in texts]
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(texts)):
            at, x = vectors[i]
            w = weights(at)
            error = softmax(x @ w)
            error[classes[i]] -= 1
            step = np.outer(x, error)
            grown = squares[at] + step**2
            total[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * w
            squares[at] = grown
    return weights(slice(None))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The temperature under which the classes are most likely; 1 without scores."""
    if not len(scores):
        return 1.0
    choices = np.geomspace(0.02, 20, 200)
    loss = [-np.log(softmax(scores / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to ``labelled`` (doc_id, text, lang); rows with a NULL in text or lang are left out.

    Frequencies come from all rows, weights from a sample of about ``SAMPLE``
    documents of each language, chosen by a hash of their ids.
    """
    rows = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    found = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages, total = sorted(found), sum(found.values())
    frequency = np.zeros(FEATURES)
    counts = rows.select("text").transform(map_texts, _document_frequencies, "feature long, n long")
    for r in counts.groupBy("feature").agg(F.sum("n").alias("n")).collect():  # FEATURES rows at most
        frequency[r["feature"]] = r["n"]
    idf = np.log((1 + total) / (1 + frequency)) + 1
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)))

    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    shares = F.create_map(*[F.lit(x) for name in languages for x in (name, SAMPLE / found[name])])
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS * 5))
    sample = materialised(
        rows.where(place < shares[F.col("lang")]).select("text", "lang", part.alias("part")), "language-sample"
    )

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        classes = np.searchsorted(languages, frame["lang"])
        weights = fit_weights(frame["text"].tolist(), classes, len(languages), idf)
        return pd.DataFrame({"n": [len(frame)], "weights": [weights.astype("<f4").tobytes()]})

    fitted = (
        sample.where(f"part < {PARTS * 4}")
        .groupBy(F.pmod("part", F.lit(PARTS)).alias("shard"))
        .applyInPandas(fit, "n long, weights binary")
        .collect()
    )
    weights = sum(
        (r["n"] * np.frombuffer(r["weights"], "<f4").reshape(FEATURES, -1) for r in fitted),
        np.zeros((FEATURES, len(languages))),
    ) / max(1, sum(r["n"] for r in fitted))
    model = LanguageModel(languages, idf, weights.astype(np.float32))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = [_scores(t, model).tolist() for t in frame["text"]]
            yield pd.DataFrame({"lang": frame["lang"], "scores": scores})

    rest = sample.where(f"part >= {PARTS * 4}").mapInPandas(score, "lang string, scores array<double>").collect()
    classes = np.searchsorted(languages, [r["lang"] for r in rest])
    model.temperature = fit_temperature(np.array([r["scores"] for r in rest]), classes)
    return model


def _scores(text: str, model: LanguageModel) -> np.ndarray:
    at, values = vector(text, model.idf)
    return values @ model.weights[at]


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, scores = [], []
        for text in batch["text"]:
            text = text.as_py()
            if not model.languages or text is None or not any(map(str.isalpha, text)):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            chances = softmax(_scores(text, model).astype(np.float64) / model.temperature)
            names.append(model.languages[int(chances.argmax())])
            scores.append(float(chances.max()))
        rows = [batch[c] for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*rows, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
            [*(c for c in batch.schema.names if c != "text"), "lang_pred", "score"],
        )


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents; ``keep_text`` returns the text column too.

    A text that is NULL or has no letter is ``und`` with score 0. Columns of the
    added names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score") and (keep_text or c != text)]
    rows = docs.select(F.struct(*map(column, columns)).alias("row"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double")
    return rows.transform(map_texts, lambda b: _predict(b, shared.value), schema).select("row.*", "lang_pred", "score")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the third of them that is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(3)) == 1
    model = train(docs.where(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
