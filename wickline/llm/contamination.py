"""Benchmark texts in a training corpus: what overlaps, and documents without it.

Each slice of the corpus gets a full-text index, and every window of every
benchmark item is searched in it backwards, word by word. Occurrences are
merged into the spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.llm.phrase_index import PhraseIndex
from wickline.llm.tables import map_texts
from wickline.llm.words import LOWER_ALNUM, slices, split_words, whole_runs

#: Benchmark texts are searched in blocks of about this size, each sent to all tasks.
BLOCK_BYTES = 32 << 20
#: A word of the original text; case is ignored when words are compared.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


@dataclass
class Phrases:
    """Windows of benchmark items by their number of words, as word numbers, with the item of each."""

    numbers: dict[str, int]
    windows: list[tuple[np.ndarray, np.ndarray]]
    items: np.ndarray


def item_phrases(items: list[tuple[str, str]], width: int) -> Phrases:
    """All windows of ``width`` words of each item; a shorter item is one window, one without words has none."""
    words = split_words(pa.array([text for _, text in items], pa.string()), LOWER_ALNUM)
    codes, windows = words.codes + 1, []
    for size in np.unique(np.minimum(words.counts(), width)):
        if size:
            start, item = whole_runs(words.first, size)
            fits = np.minimum(words.counts(), width)[item] == size
            windows.append((codes[start[fits, None] + np.arange(size)], item[fits]))
    numbers = dict(zip(words.vocabulary.to_pylist(), range(1, len(words.vocabulary) + 1)))
    return Phrases(numbers, windows, np.array([name for name, _ in items], dtype=object))


def _occurrences(codes: np.ndarray, first: np.ndarray, phrases: Phrases) -> Iterator[tuple[np.ndarray, ...]]:
    """Item, first word and number of words of every occurrence.

    Only runs of words that benchmark items use, and that are long enough for a
    phrase, go into the index; nothing else can match.
    """
    if not phrases.windows or not len(codes):
        return
    breaks = codes == 0
    begins = np.zeros(len(codes), bool)
    begins[first[:-1][first[:-1] < len(codes)]] = True
    starts = np.flatnonzero(~breaks & (begins | np.concatenate([[True], breaks[:-1]])))
    ends = np.flatnonzero(~breaks & np.concatenate([begins[1:] | breaks[1:], [True]])) + 1
    keep = ends - starts >= min(w.shape[1] for w, _ in phrases.windows)
    starts, sizes = starts[keep], (ends - starts)[keep]
    if not len(starts):
        return
    places = np.cumsum(sizes + 1) - sizes - 1  # of the runs in the index, with a zero after each
    text = np.zeros(places[-1] + sizes[-1] + 1, np.int64)
    source = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    text[source + np.repeat(places - starts, sizes)] = codes[source]
    index = PhraseIndex(text)
    for windows, item in phrases.windows:
        phrase, at = index.search(windows)
        run = np.searchsorted(places, at, "right") - 1
        yield item[phrase], at - places[run] + starts[run], np.full(len(at), windows.shape[1])


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases, keep_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch["text"], LOWER_ALNUM)
        number = phrases.numbers.get
        codes = np.fromiter((number(w, 0) for w in words.vocabulary.to_pylist()), np.int64, len(words.vocabulary))
        found = [np.stack(f) for f in _occurrences(codes[words.codes], words.first, phrases)]
        item, start, size = np.concatenate([np.empty((3, 0), np.int64), *found], axis=1)
        doc = np.searchsorted(words.first, start, "right") - 1
        change = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + size, -1)
        # Spans begin and end where the cover does, and at the borders of documents.
        cover = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
        borders = np.zeros(len(cover), bool)
        borders[words.first + 1] = True
        opens = np.flatnonzero((cover[1:-1] == 1) & ((cover[:-2] == 0) | borders[1:-1]))
        closes = np.flatnonzero((cover[1:-1] == 1) & ((cover[2:] == 0) | borders[2:])) + 1
        owner = np.searchsorted(words.first, opens, "right") - 1
        pairs = np.unique(np.stack([doc, item]), axis=1)
        spans = np.stack([opens - words.first[owner], closes - words.first[owner]], axis=1)
        earlier = batch["found"].to_pylist() if "found" in batch.schema.names else [None] * batch.num_rows
        rows = [
            {"n_words": int(n), "spans": old["spans"] if old else [], "items": old["items"] if old else []}
            for n, old in zip(words.counts(), earlier)
        ]
        for at, span in zip(owner.tolist(), spans.tolist()):
            rows[at]["spans"].append(span)
        for at, name in zip(pairs[0].tolist(), phrases.items[pairs[1]]):
            rows[at]["items"].append(name)
        kind = pa.struct(
            [("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))]
        )
        names = ["row"] + ["text"] * keep_text
        yield pa.RecordBatch.from_arrays([*[batch[n] for n in names], pa.array(rows, kind)], [*names, "found"])


def _merged(found: str) -> Column:
    """The spans of struct column ``found`` in order, with those that overlap joined."""
    return F.aggregate(
        F.array_sort(F.col(found)["spans"]),
        F.expr("CAST(array() AS array<array<bigint>>)"),
        lambda done, s: F.when(
            s[0] < F.element_at(F.element_at(F.concat(F.array(F.array(F.lit(0), F.lit(-1))), done), -1), 2),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.array(F.element_at(done, -1)[0], F.greatest(F.element_at(done, -1)[1], s[1]))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, text: str = "text") -> DataFrame:
    """Add ``found`` to documents: ``n_words``, ``spans`` and ``items`` of what overlaps with ``benchmark``.

    ``benchmark`` has item_id and text. A window is ``width`` consecutive words
    of an item, or all of a shorter one. ``spans`` are first word and end
    (exclusive) of each run of words covered by windows, ``items`` the sorted
    ids of the items found. NULL texts have no words. A column ``found`` is replaced.
    """
    bytes_in = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = bytes_in // BLOCK_BYTES + 1
    columns = [c for c in docs.columns if c != "found"]
    marked = docs.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    for block in range(blocks):
        own = named.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        phrases = docs.sparkSession.sparkContext.broadcast(item_phrases([tuple(r) for r in own.collect()], width))
        last = block == blocks - 1
        schema = T.StructType([marked.schema["row"], *[marked.schema["text"]] * (not last), T.StructField("found", FOUND)])
        marked = marked.transform(map_texts, lambda b, p=phrases, last=last: _search(b, p.value, not last), schema)
    found = F.struct(
        F.col("found")["n_words"].alias("n_words"),
        _merged("found").alias("spans"),
        F.array_sort(F.array_distinct(F.col("found")["items"])).alias("items"),
    )
    return marked.select("row.*", found.alias("found"))


def remove_spans(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans`` and what stands between them; NULL stays NULL.

    ``spans`` are in order and don't overlap, as ``find_contamination`` gives them.
    """
    gaps, words = F.split(text, WORD, -1), F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    pieces = F.flatten(F.zip_with(gaps, words, lambda gap, word: F.array(gap, F.coalesce(word, F.lit("")))))
    # Word k is piece 2k + 1, counted from 0. What is kept begins after a span's last word and ends before the next span.
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: (2 * s[1]).cast("int")))
    ends = F.transform(spans, lambda s: (2 * s[0] + 1).cast("int"))

    def kept(own: Column) -> Column:
        parts = F.zip_with(
            begins, F.concat(ends, F.array(F.size(own))), lambda a, b: F.array_join(F.slice(own, a + 1, b - a), "")
        )
        return F.array_join(parts, "")

    # As the only element of an array, the pieces are made once and not again for each span.
    return F.when(text.isNotNull(), F.transform(F.array(pieces), kept)[0])


def mark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document overlaps with the benchmark's items, in windows of ten words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_contamination(docs, benchmark)
    hits = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hits.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
