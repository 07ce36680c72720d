"""Token ids of whole texts, with a memory of words encoded before."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wickline.llm.tables import kept_in_stage
from wickline.llm.words import LOWER, hash_strings, split_words

#: Words remembered by a task; beyond that it starts afresh. At about 40 bytes each, twice while new ones join, this is 160 MB.
MEMORY_WORDS = 2_000_000
#: New words encoded in one call.
CHUNK = 256


class TextEncoder:
    """Encodes texts with a tokenizers file, without special tokens.

    For tokenizers that give a text the ids of its white-space separated parts
    one after the other, each distinct part is encoded once and remembered by a
    64-bit hash. Other tokenizers encode every text whole. Words are lower-cased
    first if case makes no difference to their ids, but never where the name of
    an added token stands, which counts in its own case only.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self._by_word = self._ids([" ab  c\n d1 "])[0] == sum(self._ids(["ab", "c", "d1"]), [])
        self._table = LOWER if self._ids([letters]) == self._ids([letters.lower()]) else None
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._names = [token.content.encode().translate(LOWER).decode() for token in added]
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)  # sorted, as are places and sizes with them
        self._places = np.empty(0, np.int64)
        self._sizes = np.empty(0, np.int64)
        self._pool = np.empty(1 << 20, dtype="<u4")
        self._used = 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words laid end to end, and how many each has."""
        ids, sizes = [np.empty(0, "<u4")], [np.empty(0, np.int64)]
        for k in range(0, len(words), 16 * CHUNK):
            chunks = [words[c : c + CHUNK] for c in range(k, min(k + 16 * CHUNK, len(words)), CHUNK)]
            for chunk, encoded in zip(
                chunks, self._tokenizer.encode_batch(chunks, is_pretokenized=True, add_special_tokens=False)
            ):
                places = encoded.word_ids
                if None in places:  # a special token's name, which belongs to no word
                    each = self._ids(chunk)
                    ids.append(np.array(sum(each, []), dtype="<u4"))
                    sizes.append(np.array([len(e) for e in each]))
                else:
                    ids.append(np.array(encoded.ids, dtype="<u4"))
                    sizes.append(np.bincount(np.array(places, dtype=np.int64), minlength=len(chunk)))
        return np.concatenate(ids), np.concatenate(sizes)

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self._word_ids(words)
        if self._used + len(ids) > len(self._pool):
            self._pool = np.concatenate([self._pool[: self._used], np.empty(len(self._pool) + len(ids), "<u4")])
        self._pool[self._used : self._used + len(ids)] = ids
        order = np.argsort(hashes)
        at = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, at, hashes[order])
        self._places = np.insert(self._places, at, (self._used + np.cumsum(sizes) - sizes)[order])
        self._sizes = np.insert(self._sizes, at, sizes[order])
        self._used += len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and how many each has; a NULL text has none."""
        if not self._by_word:
            each = self._ids([t or "" for t in texts.to_pylist()])
            return np.concatenate([np.empty(0, "<u4"), *each]).astype("<u4"), np.array(list(map(len, each)), np.int64)
        words = split_words(texts, self._table)
        if self._table and any(pc.any(pc.match_substring(words.vocabulary, name)).as_py() for name in self._names):
            words = split_words(texts)
        hashes = hash_strings(words.vocabulary)
        near = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = near < len(self._hashes)
        new[inside] = self._hashes[near[inside]] != hashes[inside]
        if len(self._hashes) + new.sum() > MEMORY_WORDS:
            self._forget()
            new[:] = True
        self._remember(hashes[new], words.vocabulary.filter(pa.array(new)).to_pylist())
        at = np.searchsorted(self._hashes, hashes)
        sizes = self._sizes[at][words.codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        gather = np.repeat(self._places[at][words.codes] - ends[:-1], sizes) + np.arange(ends[-1])
        return self._pool[gather], np.diff(ends[words.first])


def with_end_ids(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after the ids of each text."""
    return np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1


def task_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this worker process, kept from one task of a stage to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return kept_in_stage(tokenizer_json, lambda: TextEncoder(tokenizer_json))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizers file, by default from the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
