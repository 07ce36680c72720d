"""Which tokens of two tokenizers end together, and how common each such pair is in the corpus.

Both tokenizers cut the bytes of a text. Where two tokens end at the same byte
they are linked, and the links cut a text into groups of tokens that stand for
the same bytes. A pair's count is the number of its links in the whole corpus.

Pairs are counted outside memory. Every task deals its pair-document records into
radix partitions by the second tokenizer's id and spills them as sorted,
compressed runs. A heap merges the runs of a partition and adds up each pair.
Since all pairs of an id of the second tokenizer stand together there, its most
frequent partner is known once they are read. The sums then stream past the runs
again, which send every document its share. Tasks handle a bounded number of
runs, so a pair found in every document is spread over many of them.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wickline.llm.encoding import read_tokenizer
from wickline.llm.tables import kept_in_stage, map_texts, materialised
from wickline.llm.words import slices

#: Words are encoded in lines of about this many bytes.
LINE_BYTES = 1024
#: Partitions that pairs are dealt into by the second tokenizer's id.
RADIX = 16
#: Links that a task gathers before it spills them.
RUN_LINKS = 3_000_000
#: Runs of one partition that a task merges or reads at once.
FAN_IN = 64

DOCUMENT = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
RUN = "radix int, run long, first long, pairs binary, sums binary, sizes binary, docs binary, counts binary"
SUMS = "radix int, run long, pairs binary, sums binary"


def pack(values: np.ndarray) -> bytes:
    """64-bit integers as compressed byte planes; small ones cost next to nothing for their high bytes."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.compress(planes.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places ``start, start + 1, ...`` of each range, range after range."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def places_and_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts, with the end of the last, and the bytes up to there."""
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return places, np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: places[-1]]


class ByteTokens:
    """Token ids of words, and the bytes that each id stands for."""

    def __init__(self, entries: list[bytes]) -> None:
        self.lengths = np.array([len(e) for e in entries], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._pool = np.frombuffer(b"".join(entries), np.uint8)
        if any(re.search(rb"[!-~] ", e) for e in entries):
            raise ValueError("a token reaches from a word into the space after it, so words can't be encoded one by one")

    def ids(self, words: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _encode_each(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, how many each has, and whether their bytes are the text's."""
        found = self.ids(texts.to_pylist())
        sizes = np.array([len(f) for f in found], np.int64)
        ids = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
        ends = np.append(0, np.cumsum(self.lengths[ids]))[np.append(0, np.cumsum(sizes))]
        data = self._pool[spread(self._starts[ids], self.lengths[ids])]
        back = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return ids, sizes, pc.equal(back, texts.cast(pa.large_binary())).to_numpy(zero_copy_only=False)

    def encode(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, where those of each start, how many it has, and whether their bytes are the word's.

        A call for each word costs more than finding its tokens, so words are
        encoded in lines. No token reaches from a visible character into the space
        before the next word; after any other character a new line begins. Where
        the tokens don't give back a line, its words are encoded one by one.
        """
        places, data = places_and_bytes(words)
        last = data[places[1:-1] - 1]
        full = np.diff(places[:-1] // LINE_BYTES) > 0
        first = np.append(0, np.flatnonzero(full | (last <= 32) | (last >= 127)) + 1)
        line_places = places[np.append(first, len(words))]
        lines = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(line_places), words.buffers()[2])
        ids, line_sizes, same = self._encode_each(lines)
        whole = np.repeat(same, np.diff(first, append=len(words)))
        ids = ids[np.repeat(same, line_sizes)]
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(np.diff(places)[whole]), "right")
        more, more_sizes, more_same = self._encode_each(words.filter(pa.array(~whole)))
        order = np.concatenate([np.flatnonzero(whole), np.flatnonzero(~whole)])
        starts, sizes, same = np.empty(len(words), np.int64), np.empty(len(words), np.int64), whole.copy()
        sizes[order] = np.append(np.diff(ends, prepend=0), more_sizes)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        same[~whole] = more_same
        return np.append(ids, more), starts, sizes, same


class ByteLevelTokens(ByteTokens):
    """A byte-level BPE of the tokenizers library. Names of special tokens in a text are plain text."""

    def __init__(self, content: str) -> None:
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        entries = [b""] * self._tokenizer.get_vocab_size()
        for token, i in self._tokenizer.get_vocab().items():
            entries[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        super().__init__(entries)

    def ids(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class PieceTokens(ByteTokens):
    """A sentencepiece model, which puts a space before the text itself."""

    def __init__(self, content: bytes) -> None:
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        super().__init__([bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self._space = [model.piece_to_id("▁")]

    def ids(self, words: list[str]) -> list[list[int]]:
        found = self._model.encode([word[1:] for word in words], num_threads=1)
        return [self._space if word == " " else f for word, f in zip(words, found)]


def _sides(a: str, b: bytes) -> tuple[ByteTokens, ByteTokens, np.ndarray]:
    """Both tokenizers and the written form of every id with what may follow it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    sides = ByteLevelTokens(a), PieceTokens(b)
    top = max(len(s.lengths) for s in sides)
    return *sides, np.array([f"{i}{after}" for after in ",|;" for i in range(top)], object)


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of each text with the space before them, and the number of each one's text.

    A space is put before the text first. Words are cut only between a visible
    character and a space, where neither tokenizer ever has a token across.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    places, data = places_and_bytes(texts)
    # White space beyond ASCII ends in a byte from 128 on, so a word is cut only after an ASCII character.
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)
    starts[places] = True
    cut = np.flatnonzero(starts[places[0] :]) + places[0]
    words = pa.LargeStringArray.from_buffers(len(cut) - 1, pa.py_buffer(cut), texts.buffers()[2])
    return words, np.searchsorted(places, cut[:-1], "right") - 1


class _Links:
    """Links of a task's documents until they are spilled."""

    def __init__(self, run: int, first: int) -> None:
        self.run, self.first, self.pairs, self.docs, self.size = run, first, [], [], 0

    def add(self, pairs: np.ndarray, docs: np.ndarray) -> None:
        self.pairs.append(pairs)
        self.docs.append(docs)
        self.size += len(pairs)

    def spill(self) -> pa.RecordBatch:
        """A run for each radix partition: pairs in order and, for each pair, its documents and their links."""
        pairs, at = np.unique(np.concatenate(self.pairs), return_inverse=True)
        docs = np.concatenate(self.docs) - self.first
        width = int(docs.max()) + 1
        records, counts = np.unique(at * width + docs, return_counts=True)
        at, docs = np.divmod(records, width)
        part = (pairs >> 32) % RADIX
        rows = []
        for radix in np.unique(part):
            mine = part[at] == radix
            heads = np.flatnonzero(np.diff(at[mine], prepend=-1))
            sums, sizes = np.add.reduceat(counts[mine], heads), np.diff(heads, append=mine.sum())
            columns = np.diff(pairs[part == radix], prepend=0), sums, sizes, docs[mine], counts[mine]
            rows.append([int(radix), self.run, self.first, *map(pack, columns)])
        names = [c.split()[0] for c in RUN.split(", ")]
        return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], _both_schema())


def _both_schema() -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(c.split()[0], types[c.split()[1]]) for c in f"{DOCUMENT}, {RUN}".split(", ")])


def _gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a sequence of known words, and how many each word has."""
    return ids[spread(starts[words], sizes[words])], sizes[words]


def _align(batches: Iterator[pa.RecordBatch], a: str, b: bytes) -> Iterator[pa.RecordBatch]:
    """A row for each document, and the runs with its links."""
    side_a, side_b, written = kept_in_stage((a, b), lambda: _sides(a, b))
    top, task = len(written) // 3, TaskContext.get().partitionId()
    row = task << 33
    links = _Links(row, row)
    for batch in slices(batches):
        words, doc = spaced_words(batch["text"])
        coded = words.dictionary_encode()
        word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        *tokens_a, same_a = side_a.encode(coded.dictionary)
        *tokens_b, same_b = side_b.encode(coded.dictionary)
        lost = np.bincount(doc, ~(same_a & same_b)[word], batch.num_rows) > 0
        word, doc = word[~lost[doc]], doc[~lost[doc]]
        ids_a, per_word_a = _gather(*tokens_a, word)
        ids_b, per_word_b = _gather(*tokens_b, word)
        doc_a, doc_b = np.repeat(doc, per_word_a), np.repeat(doc, per_word_b)
        ends_a, ends_b = np.cumsum(side_a.lengths[ids_a]), np.cumsum(side_b.lengths[ids_b])
        last_a, last_b = (np.flatnonzero(np.isin(x, y, assume_unique=True)) for x, y in ((ends_a, ends_b), (ends_b, ends_a)))
        # A group is written as its ids of the first tokenizer, then those of the second.
        group_a, group_b = (np.searchsorted(last, np.arange(len(ids))) for last, ids in ((last_a, ids_a), (last_b, ids_b)))
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        follow_a, follow_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        follow_a[last_a], follow_b[last_b] = top, 2 * top
        order[np.arange(len(ids_a)) + np.concatenate([[0], last_b + 1])[group_a]] = ids_a + follow_a
        order[np.arange(len(ids_b)) + np.append(last_a, 0)[group_b] + 1] = ids_b + follow_b
        parts = written[order].tolist()
        n_a, n_b, n_groups = (np.bincount(d, minlength=batch.num_rows) for d in (doc_a, doc_b, doc_a[last_a]))
        ends = np.cumsum(n_a + n_b).tolist()
        texts = ("".join(parts[i:j])[:-1] for i, j in zip([0, *ends], ends))
        hashes = [sha256(t.encode()).hexdigest() if t else "" for t in texts]
        rows = np.arange(row, row + batch.num_rows)
        columns = [pa.array(rows), batch["doc_id"], *map(pa.array, (n_a, n_b, n_groups)), pa.array(hashes, pa.string())]
        blank = [pa.nulls(len(rows), f.type) for f in _both_schema()][len(columns) :]
        yield pa.RecordBatch.from_arrays(columns + blank, schema=_both_schema())
        if len(last_a):
            links.add((ids_b[last_b] << 32) | ids_a[last_a], row + doc_a[last_a])
        row += batch.num_rows
        if links.size >= RUN_LINKS:
            yield links.spill()
            links = _Links(row, row)
    if links.size:
        yield links.spill()


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of pairs and sums by a heap, adding up equal pairs."""
    pairs, sums, last = array("q"), array("q"), None
    for pair, count in heapq.merge(*(zip(p.tolist(), s.tolist()) for p, s in runs)):
        if pair == last:
            sums[-1] += count
        else:
            pairs.append(pair)
            sums.append(count)
            last = pair
    return np.array(pairs, np.int64), np.array(sums, np.int64)


def _merge(group: pa.Table) -> pa.Table:
    runs = [(np.cumsum(unpack(r["pairs"])), unpack(r["sums"])) for r in group.select(["pairs", "sums"]).to_pylist()]
    pairs, sums = merge_runs(runs)
    row = group["radix"][0].as_py(), group["into"][0].as_py(), pack(np.diff(pairs, prepend=0)), pack(sums)
    types = pa.int32(), pa.int64(), pa.binary(), pa.binary()
    return pa.table([pa.array([v], t) for v, t in zip(row, types)], ["radix", "run", "pairs", "sums"])


def _pair_sums(runs: DataFrame, n_runs: int) -> DataFrame:
    """Sums of all pairs over the corpus, a row for each radix partition. Rounds of merges keep every task's share small."""
    sums = runs.select("radix", "run", "pairs", "sums")
    while True:
        groups = -(-n_runs // FAN_IN)
        into = F.pmod(F.xxhash64("run"), F.lit(groups)).alias("into")
        sums = materialised(sums.select("*", into).groupBy("radix", "into").applyInArrow(_merge, SUMS), "pair-sums")
        if groups <= 1:
            return sums
        n_runs = groups


def _contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream the sums of a partition past its runs: what each document's links add up to, and how many are the best."""
    for batch in batches:
        for r in batch.to_pylist():
            if r["docs"] is None:
                pairs, sums = np.cumsum(unpack(r["pairs"])), unpack(r["sums"])
                heads = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
                best = np.repeat(np.maximum.reduceat(sums, heads), np.diff(heads, append=len(pairs))) == sums
                continue
            at = np.repeat(np.searchsorted(pairs, np.cumsum(unpack(r["pairs"]))), unpack(r["sizes"]))
            docs, counts = unpack(r["docs"]), unpack(r["counts"])
            total, most = np.zeros((2, docs.max() + 1), np.int64)
            np.add.at(total, docs, counts * sums[at])
            np.add.at(most, docs, counts * best[at])
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (r["first"] + seen, total[seen], most[seen])], ["row", "count_sum", "n_best"]
            )


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Align the tokens of ``docs`` (doc_id, text) under two tokenizers, given by their files' content.

    ``n_a`` and ``n_b`` are the numbers of tokens, ``n_groups`` that of groups
    and ``n_links`` that of links, one at the end of each group. ``count_sum``
    adds up the corpus-wide counts of a document's links; ``n_best`` says how
    many of them are the most frequent, ties included, for their id of the
    second tokenizer. ``groups_sha256`` is a checksum of the groups, written as
    ``a1,a2|b1;a3|b2,b3``. Texts that are NULL, empty or not given back by the
    bytes of their tokens count as having no tokens. Each row counts on its own,
    also where a doc_id repeats or is NULL.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = materialised(map_texts(rows, lambda b: _align(b, byte_level, pieces), f"{DOCUMENT}, {RUN}"), "aligned")
    runs = found.where("radix IS NOT NULL").select(*(c.split()[0] for c in RUN.split(", ")))
    n_runs = runs.select("run").distinct().count()
    sums = _pair_sums(runs, n_runs)
    # Every slice of a partition's runs is read behind a copy of the partition's sums.
    count = max(1, n_runs // FAN_IN)
    copies = sums.select(
        "radix", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("slice"), F.lit(-1).cast("long").alias("run"), "pairs", "sums"
    )
    dealt = runs.withColumn("slice", F.pmod(F.xxhash64("run"), F.lit(count)).cast("int"))
    dealt = dealt.unionByName(copies, allowMissingColumns=True).repartition(count * RADIX, "radix", "slice")
    shares = map_texts(
        dealt.sortWithinPartitions("radix", "slice", "run"), _contribute, "row long, count_sum long, n_best long"
    )
    shares = shares.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    aligned = found.where("radix IS NULL").select(*(c.split()[0] for c in DOCUMENT.split(", ")))
    zero = F.lit(0).cast("long")
    return aligned.join(shares, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def align_corpus(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    byte_level: str = "byte_bpe_50k.json",
    pieces: str = "piece_bpe_32k.model",
) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], pieces), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_documents(docs, read_tokenizer(byte_level, tokenizer_dir), model)
