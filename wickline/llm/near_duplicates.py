"""Exact join of documents whose word n-grams overlap, as a sparse matrix product.

Documents are rows and n-grams columns of a sparse incidence matrix. An entry
of its product with itself counts the n-grams that two documents share. Three
bounds that follow from set sizes keep the product small without losing a pair:

- a document needs most of its n-grams in other documents to have a partner, so
  rows with too many columns of their own are left out;
- with columns ordered from rare to common, partners share one among their first
  few, so the product runs over these columns, in blocks that Spark deals out;
- a pair's count over those columns limits its whole overlap, and pairs that
  can't reach the threshold are dropped before whole rows are compared.

Documents with equal sets are one row. Large groups of near copies are first
joined through the members that are most like the rest, and then only pairs from
different groups are multiplied. A parity sketch of each row, 128 bytes long,
gives a least size of two rows' difference, so most of these pairs are dropped
where they arise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.components import connected_components
from wickline.llm.tables import map_texts, materialised
from wickline.llm.words import LOWER, Words, first_in_text, mix, run_hashes, slices, split_words, whole_runs
from wickline.operators.joins import BROADCAST_ROW_LIMIT

#: Share of the columns, of 1024, in which rows are searched for columns of their own.
PROBED = 300
#: Bits of a row's sketch. Each holds whether an odd number of the row's columns falls on it. With too
#: few bits, changed copies of one text that are just too different to link all pass for near ones.
SKETCH = 1024
#: Columns of a pair of rows ``ra`` and ``rb``.
PAIR = ("ra.key AS a", "ra.n AS na", "rb.key AS b", "rb.n AS nb")


def _shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each document by hash, document by document; a shorter text is one n-gram."""
    hashes = words.hashes()
    start, doc = whole_runs(words.first, width)
    found, owner = [run_hashes(hashes, width)[start].view(np.int64)], [doc]
    for size in range(1, width):
        short = np.flatnonzero(words.counts() == size)
        if len(short):
            found.append(run_hashes(hashes, size)[words.first[short]].view(np.int64))
            owner.append(short)
    values, doc = np.concatenate(found), np.concatenate(owner)
    new = first_in_text(values, doc)
    values, doc = values[new], doc[new]
    order = np.argsort(doc, kind="stable")
    return values[order], doc[order]


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """N-grams, their documents, each document's number of n-grams and a hash of its whole set."""
    values, doc = _shingles(split_words(texts, LOWER), width)
    sizes = np.bincount(doc, minlength=len(texts))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values.view(np.uint64)), out=total[1:])
    ends = np.cumsum(sizes)
    return values, doc, sizes, mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _measure(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        _, _, sizes, keys = _sets(batch["text"], width)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), pa.array(keys)], ["doc_id", "n", "key"])


def _probe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values, doc, _, keys = _sets(batch["text"], width)
        pick = (values & 1023) < PROBED
        yield pa.RecordBatch.from_arrays([pa.array(values[pick]), pa.array(keys[doc[pick]])], ["shingle", "key"])


def _sketches(values: np.ndarray, doc: np.ndarray, docs: int) -> pa.Array:
    """A sketch of each set. Two sketches differ in no more bits than their sets do in members."""
    bit = (mix(values.view(np.uint64)) % np.uint64(SKETCH)).astype(np.int64)
    odd = (np.bincount(doc * SKETCH + bit, minlength=docs * SKETCH) & 1).astype(np.uint8)
    words = np.packbits(odd).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(docs + 1) * (SKETCH // 64), pa.int32()), pa.array(words))


def _rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values, doc, sizes, keys = _sets(batch["text"], width)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))
        columns = [pa.array(keys), pa.array(sizes), _sketches(values, doc, len(keys)), lists]
        yield pa.RecordBatch.from_arrays(columns, ["key", "n", "sketch", "shingles"])


def _spare(n: str, percent: int) -> Column:
    """How many of its ``n`` n-grams a document may lack in a partner."""
    return F.floor(F.col(n) * (100 - percent) / 100)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two rows (structs of n and sketch) can overlap enough, judged by their sizes and sketches."""
    na, nb = F.col(a)["n"], F.col(b)["n"]
    bits = [F.bit_count(F.col(a)["sketch"][k].bitwiseXOR(F.col(b)["sketch"][k])) for k in range(SKETCH // 64)]
    near = (na * 100 >= nb * percent) & (nb * 100 >= na * percent)
    return near & (sum(bits[1:], bits[0]) * (100 + percent) <= (na + nb) * (100 - percent))


def _linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, na, nb, shared) whose whole rows overlap enough; they have at most ``shared`` first columns in common."""
    rest = F.greatest(F.col("na") - _spare("na", percent) - 1, F.col("nb") - _spare("nb", percent) - 1)
    possible = pairs.where((F.col("shared") + rest) * (100 + percent) >= percent * (F.col("na") + F.col("nb")))
    left = rows.select(F.col("key").alias("a"), F.col("shingles").alias("sa"))
    right = rows.select(F.col("key").alias("b"), F.col("shingles").alias("sb"))
    overlap = F.size(F.array_intersect("sa", "sb"))
    return (
        possible.join(left, "a")
        .join(right, "b")
        .where(overlap * 100 >= (F.col("na") + F.col("nb") - overlap) * percent)
        .select("a", "b")
    )


def _join_sets(rows: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of the sets in ``rows`` (key, n, sketch, shingles) that have a partner."""
    entries = rows.select("key", "n", F.explode("shingles").alias("c"))
    shared = entries.groupBy("c").agg(F.count("*").alias("m")).where("m > 1")
    # Rare columns come first; those that a row has to itself count among its first but join nothing.
    room = _spare("n", percent) + 1 - F.col("n") + F.size("cs")
    first = (
        entries.join(shared, "c")
        .groupBy("key", "n")
        .agg(F.sort_array(F.collect_list(F.struct("m", "c"))).alias("cs"), F.sum(F.ln("m")).alias("popular"))
        .select(
            "key",
            "n",
            (F.col("popular") / F.col("n")).alias("centre"),
            F.explode(F.slice("cs", 1, F.greatest(room, F.lit(0)).cast("int"))["c"]).alias("c"),
        )
    )
    first = materialised(first, "first-columns")
    # The hub of a column is the row whose columns are the most common ones: copies with fewer changes than others.
    hubs = first.groupBy("c").agg(F.max(F.struct("centre", "key", "n")).alias("hub"), F.count("*").alias("m")).where("m > 1")
    first = materialised(first.join(hubs, "c").select("c", "key", "n", "hub"), "columns")
    marked = rows.select("key", F.struct("key", "n", "sketch").alias("row"))
    to_hubs = (
        first.where("key != hub.key")
        .select("key", F.col("hub.key").alias("to"), F.least("n", "hub.n").alias("shared"))  # at most
        .distinct()
        .join(marked.withColumnRenamed("row", "ra"), "key")
        .join(marked.select(F.col("key").alias("to"), F.col("row").alias("rb")), "to")
        .where(_may_link("ra", "rb", percent))
        .select(*map(F.expr, PAIR), "shared")
    )
    links = materialised(_linked(to_hubs, rows, percent), "links")
    groups = materialised(connected_components(links, "a", "b"), "groups")
    # All pairs that share a column and aren't in one group yet, from the group with fewer members there.
    nodes = marked.join(groups, marked["key"] == groups["node"], "left").select(
        "key", "row", F.coalesce("component", "key").alias("g")
    )
    placed = first.select("c", "key").join(nodes, "key").select("c", "g", "row")
    open_columns = placed.groupBy("c").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low < high")
    placed = materialised(placed.join(open_columns.select("c"), "c"), "open-columns")
    heads = placed.groupBy("c", "g").agg(F.count("*").alias("m"), F.any_value("row").alias("row"))
    heads = heads.select("c", "g", F.struct("m", "g").alias("size"), "row")
    crossing = (
        heads.select("c", F.col("g").alias("ga"), F.col("size").alias("sa"), F.col("row").alias("ra"))
        .join(heads.select("c", F.col("g").alias("gb"), F.col("size").alias("sb"), F.col("row").alias("rb")), "c")
        .where((F.col("sa") < F.col("sb")) & ((F.col("sb")["m"] > 1) | _may_link("ra", "rb", percent)))  # single rows at once
        .select("c", "ga", "gb")
    )
    left = placed.select("c", F.col("g").alias("ga"), F.col("row").alias("ra"))
    right = placed.select("c", F.col("g").alias("gb"), F.col("row").alias("rb"))
    others = (
        crossing.join(left, ["c", "ga"])
        .join(right, ["c", "gb"])
        .where(_may_link("ra", "rb", percent))
        .select(F.least("ra", "rb").alias("ra"), F.greatest("ra", "rb").alias("rb"))  # a pair may meet both ways round
        .groupBy(*map(F.expr, PAIR))
        .agg(F.count("*").alias("shared"))
    )
    return connected_components(links.unionByName(_linked(others, rows, percent)), "a", "b")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Documents link when they share ``percent`` of the union of their distinct
    ``width``-word n-grams or more; A-Z count as a-z. ``component_id`` is the
    smallest key that a document reaches over links. A text of fewer words is
    one n-gram; one without words has none and no link. N-grams are compared by
    64-bit hashes. Rows with equal keys are judged each by its own text.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = materialised(texts.transform(map_texts, lambda b: _measure(b, width), "doc_id long, n long, key long"), "sets")
    classes = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    alone = (
        texts.transform(map_texts, lambda b: _probe(b, width), "shingle long, key long")
        .groupBy("shingle")
        .agg(F.min("key").alias("key"), F.max("key").alias("other"))
        .where("key = other")
        .groupBy("key")
        .agg(F.count("*").alias("alone"))
    )
    able = classes.join(alone, "key", "left").where(F.coalesce("alone", F.lit(0)) <= _spare("n", percent))
    able = materialised(able.select("doc_id", "key"), "able")
    few = able.count() <= BROADCAST_ROW_LIMIT
    wanted = able.select("doc_id").distinct()
    rows = (
        texts.join(F.broadcast(wanted) if few else wanted.hint("shuffle_hash"), "doc_id", "left_semi")
        .select("text")
        .transform(map_texts, lambda b: _rows(b, width), "key long, n long, sketch array<long>, shingles array<long>")
        .join(able.select("key"), "key", "left_semi")
        .dropDuplicates(["key"])
    )
    groups = _join_sets(materialised(rows, "rows"), percent)
    named = groups.join(classes, groups["node"] == classes["key"]).select("key", "doc_id", "component")
    least = named.groupBy("component").agg(F.min("doc_id").alias("least"))
    named = named.join(least, "component").select("key", "least")
    own = classes.select("key", F.col("doc_id").alias("first_id"))
    return (
        sets.join(own.join(named, "key", "left").select("key", F.coalesce("least", "first_id").alias("least")), "key", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
