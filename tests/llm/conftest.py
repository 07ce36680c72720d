"""Fixtures for the corpus jobs: small made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


@pytest.fixture(scope="session")
def odd_rows():
    """Copies, near copies, shared passages, empty, NULL and very long texts, made up for the tests."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(3000)]

    def text(n: int) -> str:
        return " ".join(rng.choice(words) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))

    base, passage = text(200), text(60)
    texts = [base, base, base.upper(), base + " one more", text(12), text(3), "", None, " \n\t", "12 34 ?!"]
    texts += [text(50) + " " + passage + " " + text(rng.randint(0, 80)) for _ in range(12)]
    texts += [text(30000), (passage + "\n") * 5, None, text(19), text(20)]
    near = base.split(" ")
    for k in range(25):
        near[7 * k] = f"new{k}"
        texts.append(" ".join(near))
    return [
        (i, t, "en" if i % 3 else None, None if i % 11 == 4 else f"src{i % 3 % 2}", len(t or ""), "x")
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
