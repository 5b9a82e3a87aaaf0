"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, and its result is stored before the next begins.
Texts are long, so Python tasks get few rows at a time: ten thousand texts fill hundreds of MB
in every task, on both sides of the pipe.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelpath.llm.contamination import drop_contaminated
from keelpath.llm.near_duplicates import keep_one_of_each
from keelpath.llm.packing import pack_documents
from keelpath.llm.privacy import sanitise
from keelpath.llm.quality import keep_good
from keelpath.llm.queries import table, vocabulary
from keelpath.sources.workspace import scratch_path

BATCH_ROWS, ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "500"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with few rows to a batch, unless the session says how many.

    The stage's result is computed after the call, so the setting stays in the session."""

    @wraps(stage)
    def prepared(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_ROWS, None) is None:
            spark.conf.set(BATCH_ROWS, ROWS)
        return stage(spark, docs, sf_dir)

    return prepared


@in_small_batches
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the length and repetition rules or the learned verdict."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


@in_small_batches
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(spark, docs)


@in_small_batches
def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


@in_small_batches
def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take personal data and terms that reveal it out of the texts; ``n_chars`` follows."""
    clean = sanitise(spark, docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences of 4096 tokens."""
    return pack_documents(spark, docs, vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, own = table(spark, sf_dir, "documents"), spark.conf.get(BATCH_ROWS, None)
    folder = scratch_path(spark, "pipeline")
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    finally:
        if own is None:
            spark.conf.unset(BATCH_ROWS)
    return docs
