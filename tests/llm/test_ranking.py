"""Ranked search against scores computed word by word."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from keelpath.llm import ranking
from keelpath.llm.queries import ranked_documents
from keelpath.llm.ranking import rank_documents
from tests.llm.conftest import prose

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def bag(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").translate(LOWER)))


def expected(docs: list[tuple], items: list[tuple], top: int = 50) -> list[tuple]:
    bags = [(doc_id, bag(text)) for doc_id, text in docs]
    filled = [(doc_id, b, b.total()) for doc_id, b in bags if b]
    total, holding = sum(n for *_, n in filled), Counter(w for _, b, _ in filled for w in b)
    out = []
    for item_id, text in items:
        ranked = []
        for doc_id, b, n in filled:
            m = 100 - 50 + 50 * n * len(filled) // total
            weight = lambda w: math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * holding[w] + 1)))
            score = sum(weight(w) * (1_000_000_000 * b[w] // (1000 * b[w] + 20 * m)) for w in bag(text) if w in b)
            ranked += [(-score, doc_id)] * (score > 0)
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(ranked)[:top], 1)]
    return out


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()))


@pytest.fixture(scope="module")
def collection():
    odd = [None, "", " \n.", "Straße ÉÉ éé x1 X1", "a\x00b_c-a", "ÀB àb", "a", "A!", prose(5, 40_000)]
    texts = odd + ["red fish blue fish"] * 70 + ["Blue, red; fish fish"] * 5 + [prose(k, 30 + k) for k in range(60)]
    return list(enumerate(texts))


ITEMS = [(1, "One fish, two fish, RED fish"), (2, prose(7, 20)), (3, None), (4, ""), (5, "éé àb X1 a c"), (6, "unheard-of")]


@pytest.mark.parametrize("block_chars, at_once", [(8_000_000, 4_000_000), (40, 50)])
def test_ranks_equal_those_of_every_score(spark, collection, monkeypatch, block_chars, at_once):
    monkeypatch.setattr(ranking, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(ranking, "AT_ONCE", at_once)
    docs = spark.createDataFrame(collection, "doc_id long, text string").repartition(4)
    got = found(rank_documents(spark, docs, spark.createDataFrame(ITEMS, "item_id int, text string")))
    assert got == expected(collection, ITEMS)
    assert [r[2] for r in got if r[0] == 1] == list(range(9, 59))


def test_repeated_rows_clashing_columns_and_empty_tables(spark, no_docs):
    rows = [(1, "fish", 1, "x"), (1, "fish", 1, "x"), (2, "bird", 1, "x"), (None, "fish", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class int, score string")
    items = spark.createDataFrame([(1, "fish", 1), (1, "fish bird", 1)], "item_id long, text string, rank int")
    assert [r[:3] for r in found(rank_documents(spark, docs, items))] == [(1, 1, 2), (1, 2, 1), (1, 3, 1)]
    assert rank_documents(spark, no_docs, items).count() == 0
    assert rank_documents(spark, docs, items.limit(0)).count() == 0


def test_the_job_ranks_all_documents_for_all_items(spark, sf0001):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(*columns).collect()]
    assert found(ranked_documents(spark, sf0001)) == sorted(expected(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text")))
