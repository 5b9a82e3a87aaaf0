"""Find benchmark items in documents by greedy string tiling.

A tile is a run of at least ``min_words`` equal words in an item and a document.  Tiles are
taken longest first and never overlap, so an item is found even if its passages appear in
another order or with text between them.  The share of the item's words under tiles decides.

Windows of ``min_words`` words seed the search.  A Bloom filter of the benchmark's windows
(fixed size, so it can go to every task) lets the tasks that read the documents pass on only
those that may share a window; the exact join of windows follows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelpath.llm.arrow import struct_udf, values
from keelpath.llm.bloom import collect_filter, may_hold
from keelpath.llm.words import Words, windows
from keelpath.sources.workspace import stored

#: Pairs of equal windows that are held at once.
PAIRS_AT_ONCE = 2_000_000
HASHED = "id long, words binary, seeds array<long>"


def hashed_words(texts: DataFrame, min_words: int, seen: np.ndarray | None = None) -> DataFrame:
    """Rows (id, words, seeds) of texts (id, text): word hashes, and the windows at all places.

    With the filter ``seen``, only distinct windows that it may hold, and only texts with one.
    """
    shared = None if seen is None else texts.sparkSession.sparkContext.broadcast(seen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(values(batch["id"]), values(batch["text"])):
                words = Words((text or "").lower()).hashes()
                seeds = windows(words, min_words)
                if shared is not None:
                    seeds = np.unique(seeds[may_hold(shared.value, seeds)])
                if len(seeds):
                    rows.append((key, words.tobytes(), seeds.view(np.int64)))
            if rows:
                kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["id", "words", "seeds"])

    return texts.mapInArrow(run, HASHED)


def runs(i: np.ndarray, j: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins matches of ``n`` windows from places ``i`` and ``j`` on that follow on one another."""
    order = np.lexsort((i, j - i))
    i, j, n = i[order], j[order], n[order]
    new = np.r_[True, (i[1:] != i[:-1] + n[:-1]) | (np.diff(j - i) != 0)][: len(i)]
    starts = np.flatnonzero(new)
    return i[starts], j[starts], np.add.reduceat(n, starts) if len(starts) else n


def matches(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the longest runs of equal windows in both arrays, and their numbers of windows.

    ``other`` is searched in parts, so that a text that repeats itself takes no more memory."""
    found, step = [], max(1, PAIRS_AT_ONCE // max(1, len(own)))
    for start in range(0, len(other), step):
        part = other[start : start + step]
        order = np.argsort(part, kind="stable")
        low, high = (np.searchsorted(part, own, side, sorter=order) for side in ("left", "right"))
        i = np.repeat(np.arange(len(own)), high - low)
        j = start + order[np.arange(len(i)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        found.append(runs(i, j, np.ones(len(i), np.int64)))
    return runs(*map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3


def tiles(item: np.ndarray, text: np.ndarray, min_words: int) -> list[int]:
    """Lengths of the tiles between two arrays of word hashes, longest first."""
    i, j, n = matches(windows(item, min_words), windows(text, min_words))
    heap = list(zip((1 - min_words - n).tolist(), i.tolist(), j.tolist()))
    heapq.heapify(heap)
    marked_item, marked_text, out = np.zeros(len(item), bool), np.zeros(len(text), bool), []
    while heap:
        n, a, b = heapq.heappop(heap)
        taken = marked_item[a : a - n] | marked_text[b : b - n]
        if not taken.any():
            marked_item[a : a - n] = marked_text[b : b - n] = True
            out.append(-n)
            continue
        edges = np.flatnonzero(np.diff(np.r_[True, taken, True]))  # what is free may still be a tile
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= min_words:
                heapq.heappush(heap, (start - end, a + start, b + start))
    return out


def contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.8
) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds at least ``min_coverage`` of the item.

    Words are compared in lower case.  Texts are searched whole.  Null and empty texts, and
    items of fewer than ``min_words`` words, match nothing; repeated rows of either table with
    one id and text count once.
    """
    items = hashed_words(benchmark.select(F.col("item_id").cast("long").alias("id"), "text"), min_words).distinct()
    seen = collect_filter(items.select(F.explode("seeds").alias("key")))
    found = stored(hashed_words(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), min_words, seen).distinct(), "likely-leaks")

    seeds = lambda rows, name: rows.select(F.col("id").alias(name), F.explode("seeds").alias("seed"))
    enough = F.ceil(min_coverage * F.length("words") / 8 / min_words)
    # Tiles cover places of the item, so a window counts as often as the item repeats it.
    places = seeds(items, "item_id").groupBy("item_id", "seed").agg(F.count("*").alias("times"))
    pairs = seeds(found, "doc_id").join(places, "seed").groupBy("doc_id", "item_id").agg(F.sum("times").alias("n"))
    row = lambda own, other: measure(own, other, min_words)
    tiling = struct_udf("coverage double, n_tiles int, longest int", row)
    return (
        pairs.join(items.select(F.col("id").alias("item_id"), F.col("words").alias("item"), enough.alias("enough")), "item_id")
        .where("n >= enough")
        .join(found.select(F.col("id").alias("doc_id"), "words"), "doc_id")
        .select("doc_id", "item_id", tiling("item", "words").alias("t"))
        .where(F.col("t.coverage") >= min_coverage)
        .groupBy("doc_id", "item_id")
        .agg(F.max("t").alias("t"))
        .select("doc_id", "item_id", "t.*")
    )


def measure(item: bytes, text: bytes, min_words: int) -> tuple[float, int, int]:
    """Share of the item's words under tiles, number of tiles, and the longest."""
    own, other = (np.frombuffer(x, np.uint64) for x in (item, text))
    found = tiles(own, other, min_words)
    return sum(found) / len(own), len(found), max(found, default=0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns as they were."""
    return docs.join(contaminated(docs, benchmark, **limits).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
