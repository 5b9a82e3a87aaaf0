"""Small documents with the rows that real collections have: null, empty, repeated, odd."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for a seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    base, shared = prose(1, 200), prose(2, 120)
    words = base.split()
    texts = [
        base, base, " ".join([*words[:100], "changed", *words[101:]]), " ".join(words[:150]), prose(3, 90) + " " + shared,
        shared + "\n" + prose(4, 90), None, "", " \n ", "four words are short", "Four WORDS are short", "ab" * 700, "é" * 300,
        "one line\n" * 80, prose(5, 6000),
    ]
    return spark.createDataFrame([(k, t, None, None, len(t or "")) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}
