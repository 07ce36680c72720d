"""Words of whole texts as Arrow and NumPy arrays, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Texts of a batch are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20

#: Byte tables: lower-case A-Z; the same and every ASCII character but digits and letters turned to a space.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
LOWER_ALNUM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


@dataclass
class Words:
    """Words of several texts laid end to end.

    ``codes`` points into ``vocabulary``; the words of text i are those from
    ``first[i]`` up to ``first[i + 1]``.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        return hash_strings(self.vocabulary)[self.codes]

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``SLICE_BYTES`` of text; a single text is never cut."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, before + SLICE_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def split_words(texts: pa.Array, table: bytes | None = None) -> Words:
    """Split texts at ASCII white space, after mapping their bytes by ``table``; a NULL text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if table is not None:
        _, places, data = texts.buffers()
        places = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        mapped = data.slice(places[0], places[-1] - places[0]).to_pybytes().translate(table) if data else b""
        places = pa.py_buffer(places - places[0])
        texts = pa.LargeStringArray.from_buffers(len(texts), places, pa.py_buffer(mapped))
    found = pc.ascii_split_whitespace(texts)
    first = np.asarray(found.offsets, dtype=np.int64)
    words = found.flatten()
    first = first - first[0]
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False).astype(bool)
    if not filled.all():
        first = np.concatenate([[0], np.cumsum(filled)])[first]
        words = words.filter(pa.array(filled))
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, first)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbours; runs may cross from one text into the next."""
    total = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for k in range(width):
        total = total * _FACTOR + hashes[k : k + len(total)]
    return mix(total)


def whole_runs(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of ``width`` words that lie within one text, and the number of each one's text."""
    runs = np.maximum(np.diff(first) - width + 1, 0)
    text = np.repeat(np.arange(len(runs)), runs)
    return np.arange(len(text)) + (first[:-1] - (np.cumsum(runs) - runs))[text], text


def of_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that stand for a value together with the number of its text."""
    return mix(values.view(np.uint64) ^ (text.astype(np.uint64) * _FACTOR))


def first_in_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each value is the first of its kind in its text."""
    return ~pd.Series(of_text(values, text)).duplicated().to_numpy()
