"""Document quality: fixed repetition and length rules, and a learned verdict.

The learned part is a logistic regression over hashed words, word pairs and character
trigrams, trained on labelled documents and calibrated on labelled documents that the
training did not see, so that its output can be held against a fixed probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelpath.llm.arrow import struct_udf
from keelpath.llm.words import Words

SYMBOLS = re.compile(r"[#*$%&|<>]")
BUCKETS = 1 << 14
RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, probability double, kept boolean"
)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, and the calibration ``sigmoid(slope * margin + shift)``."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, words: Words, text: str) -> float:
        margin = sum(self.weights[kind].mean() for kind in features(words, text) if len(kind))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500))))


def features(words: Words, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words, word pairs and character trigrams, each in a range of its own."""
    hashes = np.fromiter(map(crc32, words.index), np.int64, len(words.index))
    single = hashes[words.ids]
    pairs = single[:-1] * 31 + single[1:]
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.int64)
    grams = (raw[:-2] * 961 + raw[1:-1] * 31 + raw[2:]) * 2654435761 >> 8
    return single % BUCKETS, pairs % BUCKETS + BUCKETS, grams % BUCKETS + 2 * BUCKETS


def feature_vector(text: str | None) -> SparseVector:
    """The features' shares of their kind, as the regression is trained on them."""
    total = np.zeros(3 * BUCKETS)
    for kind in features(Words(text or ""), text or ""):
        total += np.bincount(kind, minlength=len(total)) / max(1, len(kind))
    at = np.flatnonzero(total)
    return Vectors.sparse(len(total), at, total[at])


def train_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, calibration_share: float = 0.25
) -> QualityModel:
    """Fit the model on the documents that ``labels`` (doc_id, quality 0 or 1) covers.

    At most about ``max_rows`` labelled documents are used, chosen by a hash of their id; a
    quarter of them only calibrates.  Labels that are null, and ids without a document, are
    ignored.  With fewer than two classes there is nothing to learn and every document gets
    the share of good labels (1 without any label).
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    n, good = known.agg(F.count("*"), F.avg("label")).first()
    if not n or good in (0.0, 1.0):
        return QualityModel(np.zeros(3 * BUCKETS), 0.0, 50.0 if good is None or good else -50.0)
    draw = lambda seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw("sample") < min(1.0, max_rows / n))
    vector = F.udf(feature_vector, VectorUDT())
    rows = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("label", vector("text").alias("features"), (draw("fold") < calibration_share).alias("held"))
        .persist()
    )
    fitted = LogisticRegression(regParam=1e-3, maxIter=40).fit(rows.where("not held"))
    weights = fitted.coefficients.toArray()
    margin = F.udf(lambda v: Vectors.dense([float(v.dot(weights))]), VectorUDT())
    held = rows.where("held").select("label", margin("features").alias("features"))
    slope, shift = 1.0, fitted.intercept
    if held.select("label").distinct().count() == 2:
        platt = LogisticRegression(regParam=1e-4).fit(held)
        slope, shift = float(platt.coefficients[0]), platt.intercept
    rows.unpersist()
    return QualityModel(weights, slope, shift)


def measures(text: str, words: Words) -> tuple[int, int, int]:
    """Symbols, repeated lines and words in repeated three-word windows."""
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.encode().split(b"\n"):
        if line.strip():
            repeated_lines += line in seen
            seen.add(line)
    ids, n = words.ids, len(words.index)
    covered = np.zeros(len(ids), bool)
    if len(ids) > n + 2:  # else fewer than three words come again
        # Pairs get dense numbers first, so that a window's key stays exact for any length.
        _, pair = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)
        _, which, times = np.unique(pair[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
        twice = np.flatnonzero(times[which] > 1)
        for k in range(3):
            covered[twice + k] = True
    return len(SYMBOLS.findall(text)), repeated_lines, int(covered.sum())


def quality(
    text: Column | str, model: QualityModel, min_words: int = 50, max_repeat_percent: int = 50, threshold: float = 0.5
) -> Column:
    """Struct of a text's measures and verdict.

    ``base_failed`` marks texts of fewer than ``min_words`` words, null and empty ones
    included, and those with more than ``max_repeat_percent`` of their words in repeated
    three-word windows.  Others are kept if the model's ``probability`` reaches ``threshold``.
    """

    def row(value: str | None) -> tuple:
        value = value or ""
        words = Words(value)
        found, n = measures(value, words), len(words.ids)
        failed = n < min_words or 100 * found[-1] > max_repeat_percent * n
        p = model.probability(words, value)
        return (n, words.chars, *found, failed, p, not failed and p >= threshold)

    return struct_udf(RESULT, row)(text)


def document_quality(docs: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """Every document's id, measures and verdict, by a model trained on ``labels``."""
    model = train_quality(docs, labels)
    return docs.select("doc_id", quality("text", model, **limits).alias("q")).select("doc_id", "q.*")


def keep_good(docs: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """The documents worth keeping, with all their columns as they were."""
    model = train_quality(docs, labels)
    return docs.where(quality("text", model, **limits).getField("kept"))
