"""The compression classifier on made-up texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np

from wickline.llm import compression


def test_unseen_texts_are_told_apart(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]

    def text(good):
        said = [rng.choice(words) for _ in range(rng.randint(5, 400))]
        return " ".join(said) + "." if good else "!! ".join(said).upper()

    rows = [(i, text(i % 5 > 0), i % 5 > 0) for i in range(900)]
    known = spark.createDataFrame(rows[:600] + [(700, None, True), (701, "x", None)], "doc_id long, text string, good boolean")
    model = compression.train(known.select("doc_id", "text"), known.select("doc_id", "good"))
    odd = [(-1, None, True), (-2, "", True), (-3, "a" * 3_000_000, True)]
    docs = spark.createDataFrame(rows[600:] + odd, "doc_id long, text string, score boolean")
    scored = compression.score_quality(docs, model)
    assert scored.columns == ["doc_id", "score"]
    got = {r.doc_id: r.score for r in scored.collect()}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 303 and got[-1] == got[-2]
    assert np.mean([(got[i] >= 0.5) == good for i, _, good in rows[600:]]) > 0.97
    assert compression.score_quality(docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_told(spark):
    none = spark.createDataFrame([], "doc_id long, text string, good boolean")
    model = compression.train(none, none)
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert {r.score for r in compression.score_quality(docs, model).collect()} == {0.5}
