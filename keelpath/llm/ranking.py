"""Ranked lexical search: the best documents of a whole collection for every search text.

Only words that the search texts hold can score.  So each document shrinks to the bag of those
words (with their counts) and a measure of its length, and many documents, copies above all,
become equal.  Each class of equal bags is scored once.  Only the members of classes that
reach a list are looked up, by ascending doc_id.

Search texts are taken in blocks, whose words are broadcast.  Each block reads all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from keelpath.llm.arrow import values
from keelpath.llm.top import Best
from keelpath.sources.workspace import stored

#: Characters of search texts in a block, and scores that a task adds up at once.
BLOCK_CHARS, AT_ONCE = 8_000_000, 4_000_000
#: ASCII letters and digits (lower-cased) and all bytes beyond ASCII form words; others part them.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if chr(b) in ascii_lowercase + ascii_uppercase + digits else b if b > 127 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class SearchTexts:
    """The words of a block of search texts, numbered, and the texts that hold each of them."""

    def __init__(self, ids: pa.Array, texts: list[str | None]) -> None:
        self.ids = ids
        held = [set(words(text)) for text in texts]
        self.number = {w: k for k, w in enumerate(sorted(set().union(*held)))}
        pairs = np.array([(self.number[w], k) for k, s in enumerate(held) for w in s], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.holders = pairs[:, 1]
        self.times = np.bincount(pairs[:, 0], minlength=len(self.number))
        self.starts = np.cumsum(self.times) - self.times

    def bag(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """All words of ``text`` counted, then the numbers and counts of those known here."""
        found = words(text)
        known = np.fromiter(map(self.number.get, found, repeat(-1)), np.int32, len(found))
        return len(found), *np.unique(known[known >= 0], return_counts=True)


def bags(docs: DataFrame, search) -> DataFrame:
    """(doc_id, n, words, counts): each document's length in words and its bag."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [search.value.bag(text) for text in values(batch["text"])]
            n, numbers, counts = zip(*found) if found else ([], [], [])
            ints = pa.list_(pa.int32())
            columns = [batch["doc_id"], pa.array(n, pa.int64()), pa.array(numbers, ints), pa.array(counts, ints)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "words", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return texts.mapInArrow(run, "doc_id long, n long, words array<int>, counts array<int>")


def best_classes(classes: DataFrame, search, weights, top: int, id_type) -> DataFrame:
    """(item_id, score, first, class): each task's best classes for every search text."""
    arrow_id = to_arrow_type(id_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, weight = search.value, weights.value
        best = Best(np.ones(len(texts.ids)), top, 2)
        for batch in batches:
            first, number, m = (batch[c].to_numpy() for c in ("first", "class", "m"))
            sizes = batch["words"].value_lengths().to_numpy()
            word, tf = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("words", "counts"))
            points = weight[word] * (1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(m, sizes)))
            owner = np.repeat(np.arange(len(m)), sizes)
            # Parts of bounded size, by the scores they have and the additions they take.
            work = np.cumsum(np.bincount(owner, texts.times[word], len(m)) + len(texts.ids)) // AT_ONCE
            for part in np.split(np.arange(len(m)), np.flatnonzero(np.diff(work)) + 1):
                mine = slice(*np.searchsorted(owner, [part[0], part[-1] + 1]))
                times = texts.times[word[mine]]
                within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                holder = texts.holders[np.repeat(texts.starts[word[mine]], times) + within]
                scores = np.zeros((len(part), len(texts.ids)), np.int64)
                at = np.repeat(owner[mine] - part[0], times) * len(texts.ids) + holder
                np.add.at(scores.reshape(-1), at, np.repeat(points[mine], times))
                k, text = np.nonzero(scores >= best.least)
                best.add(text, scores[k, text], first[part][k], number[part][k])
        text, score, first, number = best.rows
        columns = [texts.ids.take(pa.array(text)).cast(arrow_id), *map(pa.array, (score, first, number))]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "score", "first", "class"])

    schema = f"item_id {id_type.simpleString()}, score long, first long, class long"
    return classes.select("first", "class", "m", "words", "counts").mapInArrow(run, schema)


def rank_block(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """``rank_documents`` for search texts of bounded size."""
    by_id = items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text")).toArrow()
    texts = SearchTexts(by_id["item_id"].combine_chunks(), by_id["text"].to_pylist())
    search = spark.sparkContext.broadcast(texts)
    found = stored(bags(docs, search), "word-bags")

    n_docs, n_words = found.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(texts.number), np.int64)
    for word, n in found.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        holding[word] = n
    ratio = ((2 * n_docs + 2) / (2 * n + 1) for n in holding.tolist())
    weights = spark.sparkContext.broadcast(np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64))

    length = F.expr(f"50 + (50 * cast(n AS decimal(20, 0)) * {n_docs}) div {n_words}").alias("m")
    measured = found.where(F.size("words") > 0).select("doc_id", length, "words", "counts")
    # Hashes bring equal bags together, and the bags themselves are compared.
    hashed = measured.withColumn("hash", F.xxhash64("m", "words", "counts"))
    bag = ["hash", "m", "words", "counts"]
    classes = hashed.groupBy(bag).agg(F.min("doc_id").alias("first")).withColumn("class", F.monotonically_increasing_id())
    classes = stored(classes, "bag-classes")

    # 50 classes of equal or better score and lower first doc_id leave no place to a member of another one.
    place = lambda part, *order: F.row_number().over(Window.partitionBy(part).orderBy(*order))
    scored = best_classes(classes, search, weights, top, items.schema["item_id"].dataType)
    listed = scored.withColumn("place", place("item_id", F.desc("score"), "first", "class")).where(F.col("place") <= top)
    listed = stored(listed.drop("place", "first"), "listed-classes")
    wanted = stored(classes.join(listed.select("class").distinct(), "class").drop("first"), "wanted-classes")
    members = hashed.join(wanted, bag).select("class", "doc_id")
    members = members.withColumn("place", place("class", "doc_id")).where(F.col("place") <= top).drop("place")
    ranked = listed.join(members, "class").withColumn("rank", place("item_id", F.desc("score"), "doc_id"))
    result = stored(ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"), "ranked-documents")
    search.unpersist()
    weights.unpersist()
    return result


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each text of ``items`` (item_id, text).

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.  A
    document scores points for each different word of the item: more if few documents hold the
    word, if this one repeats it and if this one is short.  All is computed in integers, but for
    the logarithm in a word's weight.  Returns ``item_id, rank, doc_id, score`` with ranks from 1,
    highest score first, equal ones by ascending doc_id.  Documents without any word of the item
    are not ranked, so an item may have fewer rows, and a null or empty one has none.

    Rows of ``items`` that share an item_id are one item.  Repeated rows of ``docs`` are ranked
    one by one; rows without a doc_id are ignored.
    """
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    of_block = lambda k: items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)
    ranked = [rank_block(spark, docs, of_block(k), top) for k in range(blocks)]
    out = ranked[0]
    for more in ranked[1:]:
        out = out.unionByName(more)
    return out
