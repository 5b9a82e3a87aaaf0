"""Exact copies of documents, with the most frequent texts settled where they are read.

A text that a third of all documents share would send a third of all rows to one task.  So a
Misra-Gries sketch of the texts' digests names the candidates for frequent ones.  They are
recounted exactly, and the results, at most ``FREQUENT`` rows, are broadcast, which settles
the copies of frequent texts without a shuffle.  The other digests meet in an ordinary shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelpath.sources.workspace import stored

#: Digests that are broadcast, and digests that a sketch counts.  A text that more than a few
#: thousandths of all documents share is always among the first; others need no special care.
FREQUENT, TRACKED = 1000, 10_000
#: Groups of tasks whose sketches are merged before the last merge.
MERGES = 64


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; ``lower`` does just that where all is ASCII."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Up to ``FREQUENT`` values of ``text_sha256`` that may be frequent."""
    merged = (
        digests.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGES)))
        .agg(F.expr(f"approx_top_k_accumulate(text_sha256, {TRACKED})").alias("sketch"))
        .groupBy(F.lit("all"))  # unlike a plain aggregate, no row without a sketch
        .agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED}), {FREQUENT})").alias("top"))
    )
    return merged.select(F.explode("top.item").alias("text_sha256"))


def find_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its group of equal texts.

    Texts are equal if they are identical once A-Z are lower-cased; a null text counts as an
    empty one.  Returns ``doc_id``; ``keep_id``, the largest doc_id of the group; ``group_size``,
    its rows; ``kept``, true for one row of each group, also where rows share a doc_id; and
    ``text_sha256``, by which texts are compared.  A null doc_id stays only if the group has no
    other.  Other columns of ``docs`` play no part.
    """
    digests = stored(
        docs.select(
            "doc_id",
            F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    winner = [F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("group_size")]
    candidates = F.broadcast(stored(frequent_digests(digests), "frequent-digests"))
    frequent = stored(digests.join(candidates, "text_sha256").groupBy("text_sha256").agg(*winner), "frequent-texts")
    others = digests.join(F.broadcast(frequent), "text_sha256", "left_anti")
    settled = digests.join(F.broadcast(frequent), "text_sha256").unionByName(
        others.join(others.groupBy("text_sha256").agg(*winner), "text_sha256")
    )
    return settled.select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner.row") == F.col("row")).alias("kept"),
        "text_sha256",
    )
