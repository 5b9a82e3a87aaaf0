"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters with one gap between words.  Every run of one to
three of these characters falls into one of ``BUCKETS`` hash buckets; a language's model is
the log-probability of each bucket.  The matrix (languages x buckets, 1 MB for four
languages) goes to the tasks once, which score batches of texts with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelpath.llm.arrow import struct_udf, values

BUCKETS = 1 << 16
LONGEST = 3
UNDETERMINED = "und"
#: Texts are taken in pieces of this many characters, so that memory stays bounded.
PIECE = 1 << 18


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's character n-grams, piece by piece; none if it has no letter."""
    for at in range(0, len(text), PIECE):
        piece = text[at : at + PIECE].lower()
        points = np.frombuffer(f" {piece} ".encode("utf-32-le"), np.uint32)
        letter = letters()[points]
        if not letter.any():
            continue
        points = np.where(letter, points, 0)[letter | np.r_[True, letter[:-1]]].astype(np.uint64)
        run = np.zeros(len(points), np.uint64)
        for size in range(LONGEST):
            run = run[: len(points) - size] * np.uint64(0x9E3779B97F4A7C15) + points[size:] + np.uint64(1)
            yield (run * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log priors, and per hash bucket the log-probability in each."""

    languages: list[str]
    priors: np.ndarray
    log_probability: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        total, found = self.priors.copy(), False
        for buckets in grams(text or ""):
            found = True
            total += self.log_probability.take(buckets, axis=0).sum(axis=0)
        if not found or not self.languages:
            return UNDETERMINED, 0.0
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train_languages(docs: DataFrame, max_rows: int = 20_000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of documents; rows without either are ignored.

    At most about ``max_rows`` documents are counted, chosen by a hash of their id, and the
    n-grams are counted where the texts are: what reaches the model is one number for each
    language and bucket.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(values(batch["text"]), values(batch["lang"])):
                counts = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                texts[lang] = texts.get(lang, 0) + 1
                for buckets in grams(text):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        for lang, counts in seen.items():
            at = np.flatnonzero(counts)
            rows = np.r_[at, -1], np.r_[counts[at], texts[lang]]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(at) + 1)), *map(pa.array, rows)], ["lang", "bucket", "n"])

    counted = sample.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[table["bucket"], np.searchsorted(languages, table["lang"])] = table["n"]  # row -1 counts texts
    seen = counts[:-1] + 0.5
    return LanguageModel(languages, np.log(np.maximum(counts[-1], 1) / max(1, counts[-1].sum())), np.log(seen / seen.sum(axis=0)))


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct ``lang_pred, score`` of a text: a learned language, or ``und`` with score 0 for
    texts that are null or have no letter (and for all if nothing was learned)."""
    return struct_udf("lang_pred string, score double", model.predict)(text)


def identify_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Predict every document's language, learning from all folds but the first.

    A document's fold is the CRC-32 of its id modulo ``folds``; ``held_out`` marks the fold
    that was not learned from, on which the accuracy can be measured.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    model = train_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("p")).select(
        "doc_id", "held_out", "p.*"
    )
