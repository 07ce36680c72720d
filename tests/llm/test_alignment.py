"""Token alignment against a plain comparison of all token ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from wickline.llm import alignment
from wickline.llm.encoding import read_tokenizer

# Made-up texts: names of special tokens, the space mark of pieces, odd white space, bytes that no piece has.
ODD = ["<|endoftext|> </s> <0x41> x", "a▁b", "  two  spaces \n\n  y ", " ", "é è ü  　z", "\x00\x01 \t.", "it's 12 345!", "日本 語 🙂🙂 "]


def plain(texts, name="byte_bpe_50k.json", pieces="piece_bpe_32k.model"):
    first = Tokenizer.from_str(read_tokenizer(name))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sides = [[bytes(byte[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]]
        if not text or any(b"".join(side) != whole for side in sides):
            rows.append(([], [], [], ""))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in sides]
        places = [{e: k for k, e in enumerate(side)} for side in ends]
        shared = sorted(places[0].keys() & places[1].keys())
        links = [(a[places[0][e]], b[places[1][e]]) for e in shared]
        groups, done = [], (0, 0)
        for e in shared:
            upto = places[0][e] + 1, places[1][e] + 1
            groups.append("|".join(",".join(map(str, ids[k:m])) for ids, k, m in zip((a, b), done, upto)))
            done = upto
        rows.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for row in rows for link in row[2])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (len(a), len(b), len(links), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), digest)
        for a, b, links, digest in rows
    ]


def test_every_link_is_counted(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 2)  # several rounds of merges and slices of runs
    texts = [t if t is None or len(t) < 20_000 else t[:20_000] for _, t, *_ in odd_rows] + ODD + ODD[:3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    got = alignment.align_documents(docs, read_tokenizer("byte_bpe_50k.json"), model).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(enumerate(plain(texts)))
    assert alignment.align_documents(docs.limit(0), read_tokenizer("byte_bpe_50k.json"), model).count() == 0


def test_words_are_encoded_in_lines():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        sides = alignment.ByteLevelTokens(read_tokenizer("byte_bpe_50k.json")), alignment.PieceTokens(file.read())
    # Made-up words: thousands of plain ones, and some that end in odd characters or that no pieces give back.
    texts = [" ".join(f"word{k}" for k in range(3000)), *ODD, None, "", "a▁b c", "the end ", "日本", "tab\t", " x"]
    words = alignment.spaced_words(pa.array(texts))[0].dictionary_encode().dictionary
    for side in sides:
        calls, ids = [], side.ids
        each = [ids([word])[0] for word in words.to_pylist()]
        side.ids = lambda texts: calls.extend(texts) or ids(texts)
        found, starts, sizes, same = side.encode(words)
        assert [found[a : a + n].tolist() for a, n in zip(starts, sizes)] == each
        back = [b"".join(side._pool[side._starts[i] : side._starts[i] + side.lengths[i]].tobytes() for i in e) for e in each]
        assert same.tolist() == [b == w.encode() for b, w in zip(back, words.to_pylist())]
        assert len(calls) < len(words) / 10
        assert [len(x) for x in side.encode(words[:0])] == [0, 0, 0, 0]


def test_merged_runs_add_up():
    runs = [(np.array([1, 4, 9]), np.array([2, 1, 5])), (np.array([4, 9]), np.array([7, 1])), (np.array([0]), np.array([3]))]
    pairs, sums = alignment.merge_runs(runs)
    assert pairs.tolist() == [0, 1, 4, 9] and sums.tolist() == [3, 2, 8, 6]


def test_packed_numbers_come_back():
    values = np.array([0, 1, -5, 1 << 62, 255, 256])
    assert alignment.unpack(alignment.pack(values)).tolist() == values.tolist()
    assert alignment.unpack(alignment.pack(values[:0])).tolist() == []
