"""Operators that judge, clean, compare or pack single texts."""

from __future__ import annotations

import os
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelpath.llm import contamination
from keelpath.llm.contamination import contaminated, drop_contaminated, tiles
from keelpath.llm.language import identify_languages, language, train_languages
from keelpath.llm.packing import pack_documents
from keelpath.llm.privacy import base_spans, emails, find_personal_data, sanitise, span_digest
from keelpath.llm.quality import document_quality, keep_good
from tests.llm.conftest import prose


@pytest.fixture(scope="session")
def corpus(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def test_held_out_languages_are_recognised(corpus):
    found = identify_languages(corpus).join(corpus.where("lang is not null").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(docs, no_docs):
    rows = docs.withColumn("lang", F.lit("xx"))
    found = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language("text", train_languages(rows)).alias("p")).collect()}
    assert [found[k]["lang_pred"] for k in (0, 6, 7, 8)] == ["xx", "und", "und", "und"]
    assert found[6]["score"] == 0.0
    assert identify_languages(no_docs).count() == 0


def test_quality_follows_the_labels(spark, sf001, corpus):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = document_quality(corpus, labels).join(labels, "doc_id").where("not base_failed and quality is not null")
    assert found.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95


def test_quality_measures_without_labels(spark, docs, texts):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for row in document_quality(docs, none).collect():
        words = re.findall("[^\x20\x09-\x0d]+", texts[row["doc_id"]])
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)} if len(words) < 500 else set()
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))
    assert keep_good(docs, none).columns == docs.columns


def test_base_spans_equal_the_plain_patterns():
    # Made-up addresses and numbers, joined without care.
    text = "a@b.c.d_e@f.g @x.y m@n 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111 1111 1111 +1 (555) 010-9999 +12 x@@y.z"
    assert list(emails(text)) == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [(k, text[a:b]) for k, a, b in base_spans(text) if k] == [
        (1, "1.2.3.4"), (1, "5.6.7.8"), (3, "+1 (555) 010-9999"),
    ]


def test_terms_that_reveal_a_number_are_found(spark, no_docs):
    # Made-up customers: one name always comes with the same address.
    rows = [(k, f"{prose(k, 30)} Quillfeather wrote from quill@example.com {prose(100 + k, 30)}", None) for k in range(6)]
    rows += [(k, f"{prose(k, 60)} wrote from home", None) for k in range(6, 200)] + [(200, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    found = {r["doc_id"]: r for r in span_digest(find_personal_data(spark, docs)).collect()}
    assert len(found) == 201 and found[200]["spans"] == ""
    assert found[0]["n_email"] == 1 and found[0]["spans"].count("term:") == 1
    clean = {r["doc_id"]: r["text"] for r in sanitise(spark, docs).collect()}
    assert "Quillfeather" not in clean[3] and "<EMAIL>" in clean[3] and clean[9] == rows[9][1]
    assert sanitise(spark, no_docs).count() == 0


def test_revealing_terms_are_found_wherever_they_stand(spark):
    # A made-up customer, named far from the address and in a text without it.
    rows = [(k, f"Quillfeather {prose(k, 60)} quill@example.com {prose(100 + k, 30)}") for k in range(6)]
    rows += [(k, prose(k, 60)) for k in range(6, 200)] + [(200, f"{prose(200, 40)} QUILLFEATHER called")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in sanitise(spark, docs).collect()}
    assert not [k for k, text in clean.items() if "quillfeather" in text.lower()]
    assert clean[200] == rows[200][1].replace("QUILLFEATHER", "") and clean[9] == rows[9][1]


def test_repeated_rows_and_shared_ids_stay_apart(spark):
    # Made-up addresses.
    rows = [(1, "to a@example.com", "x", 0), (1, "to a@example.com", "x", 0), (1, "or to b@example.com", None, 0), (1, "no one", "x", 0), (None, "c@example.com", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, spans int")
    clean = sorted(tuple(r) for r in sanitise(spark, docs).select("text", "key", "spans").collect())
    assert clean == [("<EMAIL>", "x", 0), ("no one", "x", 0), ("or to <EMAIL>", None, 0), ("to <EMAIL>", "x", 0), ("to <EMAIL>", "x", 0)]


def test_reworked_copies_are_no_evidence(spark):
    # A made-up address in one text, which is copied with changes next to it.
    story = f"{prose(1, 60)} %s quill@example.com {prose(2, 60)}"
    rows = [(k, story % prose(50 + k, 5)) for k in range(6)] + [(k, prose(k, 60)) for k in range(6, 100)]
    found = span_digest(find_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert not [r["spans"] for r in found if "term" in r["spans"]]


def test_reordered_passages_are_tiles():
    a, b, gap = np.arange(1, 11, dtype=np.uint64), np.arange(21, 31, dtype=np.uint64), np.zeros(3, np.uint64)
    assert tiles(np.r_[a, b], np.r_[b, gap, a], 5) == [10, 10]
    assert tiles(a, a[:4], 5) == []


def test_texts_of_one_word_take_little_memory(monkeypatch):
    word = np.ones(150_000, np.uint64)
    assert tiles(word[:100], word, 5) == [100]
    whole = tiles(np.r_[word[:30], np.arange(9, dtype=np.uint64)], np.tile(np.arange(7, dtype=np.uint64), 40), 5)
    monkeypatch.setattr(contamination, "PAIRS_AT_ONCE", 50)
    assert tiles(np.r_[word[:30], np.arange(9, dtype=np.uint64)], np.tile(np.arange(7, dtype=np.uint64), 40), 5) == whole == [7]


def test_documents_with_benchmark_items_are_found(spark, docs, no_docs):
    item = prose(2, 120).split()
    items = [(1, " ".join(item[:40])), (2, " ".join(item[60:90] + item[:30])), (3, prose(9, 40)), (4, "too short"), (5, None)]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = contaminated(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["n_tiles"]) for r in found} == {(4, 1, 1), (5, 1, 1), (4, 2, 2), (5, 2, 2)}
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()} == set(range(15)) - {4, 5}
    assert contaminated(no_docs, benchmark).count() == 0


def test_items_that_repeat_a_line_are_found(spark):
    item = " ".join([prose(1, 10)] * 10)
    docs = spark.createDataFrame([(1, f"{prose(2, 50)} {item}"), (2, prose(3, 90))], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in found] == [(1, 7, 1.0)]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_sequences_hold_every_token_once(spark, docs, texts, no_docs, vocabulary):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_str(vocabulary).encode
    rows = pack_documents(spark, docs, vocabulary, 512).collect()
    for row in rows:
        ids = [*encode(texts[row["doc_id"]], add_special_tokens=False).ids, 1][row["start"] : row["start"] + 512]
        assert row["start"] == 512 * row["piece"] and row["length"] == len(ids)
        assert row["ids_crc32"] == crc32(np.array(ids, "<u4").tobytes())
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 512 and len(ends) <= sum(ends.values()) / 512 + 2
    assert pack_documents(spark, no_docs, vocabulary).count() == 0


def test_few_words_are_kept_and_frequent_ones_stay(vocabulary, monkeypatch):
    from keelpath.llm import tokens

    monkeypatch.setattr(tokens, "MAX_WORDS", 100)
    tokenizer, encoded = tokens.WordTokenizer(vocabulary), []
    encode = tokenizer.encode_word
    monkeypatch.setattr(tokenizer, "encode_word", lambda word: encoded.append(word) or encode(word))
    for seed in range(60):
        text = f"frequent {prose(seed, 20)}, again."
        assert tokenizer(text) == tokenizer.encode(text)
        assert len(tokenizer.known) + len(tokenizer.older) <= 2 * (100 + 24)
    assert encoded.count("frequent") == 1


def test_lengths_stored_apart_are_packed_together(spark, vocabulary):
    one = pack_documents(spark, spark.createDataFrame([(0, "word " * 300)], "doc_id long, text string"), vocabulary, 4096).first()["length"]
    # Long and short texts, of about 0.6 and 0.3 of a sequence, in files of their own.
    rows = [(k, "word " * (300 if k < 200 else 150)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(4, "doc_id")
    packed = pack_documents(spark, docs, vocabulary, int(one / 0.6))
    assert packed.count() == 400 and packed.select("sequence_id").distinct().count() <= 204
