"""Named jobs over a folder of tables: each reads its tables whole and applies one operator."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from keelpath.llm.contamination import contaminated
from keelpath.llm.exact_copies import find_copies
from keelpath.llm.language import identify_languages
from keelpath.llm.near_duplicates import similar_documents
from keelpath.llm.packing import pack_documents
from keelpath.llm.pages import extract_pages
from keelpath.llm.privacy import find_personal_data, span_digest
from keelpath.llm.quality import document_quality
from keelpath.llm.ranking import rank_documents
from keelpath.llm.repeats import remove_repeats
from keelpath.llm.warc import archive_round_trip


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The tokenizer file that sequences are packed for, from the folder TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    return identify_languages(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data and the terms that reveal it."""
    return span_digest(find_personal_data(spark, table(spark, folder, "documents")))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that stand elsewhere too."""
    return remove_repeats(spark, table(spark, folder, "documents"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether to keep it."""
    return document_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_pages(table(spark, folder, "pages"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What a WARC archive of the crawled pages holds, read back from its headers."""
    return archive_round_trip(spark, table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, named after its smallest id."""
    return similar_documents(spark, table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents and benchmark items that the documents hold."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in training sequences of 4096 tokens."""
    return pack_documents(spark, table(spark, folder, "documents"), vocabulary())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of exact copies and whether it is the one to keep."""
    return find_copies(spark, table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
