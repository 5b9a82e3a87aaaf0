"""Exact copies against a plain grouping of the texts."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from keelpath.llm import exact_copies
from keelpath.llm.exact_copies import find_copies
from keelpath.llm.queries import exact_copies as exact_copies_job
from tests.llm.conftest import prose

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def expected(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }


def found(df) -> list[tuple]:
    return [tuple(r) for r in df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()]


def test_groups_equal_those_of_the_texts(spark):
    odd = [None, "", " ", "İ ÀÉ Σ", "i̇ àé σ", "ABC Àé", "abc Àé", "Abc", "aBC", "K", "k", "\x00A", "\x00a", prose(1, 60_000)]
    rows = list(enumerate(odd * 2 + ["a third of all rows"] * 20 + [prose(k, 5) for k in range(30)]))
    got = found(find_copies(spark, spark.createDataFrame(rows, "doc_id long, text string")))
    assert len(got) == len(rows)
    assert set(got) == expected(rows)


def test_texts_beyond_the_broadcast_ones_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "FREQUENT", 2)
    rows = list(enumerate(["many"] * 40 + ["some"] * 9 + ["few"] * 3 + ["One", "one", "single"]))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert set(found(find_copies(spark, df))) == expected(rows)


def test_one_of_several_rows_with_the_same_id_stays(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c")]
    got = found(find_copies(spark, spark.createDataFrame(rows, "doc_id long, text string")))
    assert sorted((g[4][:2], g[2]) for g in got if g[3]) == sorted((sha256(t.encode()).hexdigest()[:2], n) for t, n in [("a", 3), ("b", 1), ("c", 2)])
    assert {g[:2] for g in got} == {(1, 1), (None, 1), (None, None)}


def test_no_documents_and_clashing_columns(spark, no_docs):
    assert find_copies(spark, no_docs).count() == 0
    clashing = "doc_id long, text string, row string, winner int, text_sha256 string, group_size int, top string, sketch int"
    df = spark.createDataFrame([(1, "a", "x", 1, "x", 1, "x", 1), (2, "A", "x", 1, "x", 1, "x", 1)], clashing)
    assert {g[:4] for g in found(find_copies(spark, df))} == {(1, 2, 2, False), (2, 2, 2, True)}


def test_the_job_reads_the_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert set(found(exact_copies_job(spark, sf0001))) == expected([tuple(r) for r in docs])
