"""Hard negatives: for an anchor vector and each of its nearest neighbours of the same label,
the vectors of other labels that are almost as near.

1. Vectors are stored in blocks of one label, along a Hilbert curve, so that a block's vectors
   are alike.  Each block has a zone map: the least and greatest value of every dimension.
2. Interval arithmetic on a zone map bounds the scores that an anchor can have in the block.
   An anchor reads a block only if these bounds meet the range of scores it looks for: above
   five guaranteed ones for its positives, within a window below each positive for negatives.
3. Anchors come in waves of bounded size, which are broadcast.  A wave first reads zone maps
   alone; Parquet then skips stretches of blocks that no anchor of the wave needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelpath.llm.top import Best
from keelpath.sources.workspace import scratch_path, stored

#: Rows of a block, anchors compared with a block at once, and components of the anchors of a wave.
BLOCK_ROWS, ANCHORS_AT_ONCE, WAVE_COMPONENTS = 1024, 1024, 4_000_000
#: The curve runs through cells of the dimensions that vary most.
CURVE_DIMENSIONS, CURVE_BITS = 15, 4
#: Components beyond it count as this much.  Scores stay exact in double precision.
LARGEST = 1 << 18
#: Below every score.
NOWHERE = -(1 << 50)
#: ``n`` counts different ids.
BLOCKS = "block long, label long, n int, low binary, high binary, ids binary, vectors binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of rows of cell numbers below ``2 ** bits``.

    From the highest bit down, each dimension's bit turns or mirrors the finer bits of the curve
    below it; a Gray code then numbers the cells in passing order.
    """
    x = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for d in range(x.shape[1]):
            upper = (x[:, d] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[:, 0] ^ x[:, d]) & finer)
            x[:, d] ^= swapped
            x[:, 0] ^= np.where(upper, finer, swapped)
    x = np.bitwise_xor.accumulate(x, axis=1)
    turned = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[:, -1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned[:, None]
    key = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for d in range(x.shape[1]):
            key = key << 1 | x[:, d] >> bit & 1
    return key


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equally long lists."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def usable(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector): complete rows, with whole numbers padded to one length."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)
    taken = rows.where(complete).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform("embedding", whole).alias("vector")
    )
    longest = taken.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    padding = F.array_repeat(F.lit(0), F.lit(max(longest, 1)) - F.size("vector"))
    return taken.withColumn("vector", F.concat("vector", padding))


def vector_blocks(rows: DataFrame) -> DataFrame:
    """The rows of ``usable`` as stored ``BLOCKS``, each of one label and in ascending order of ids."""
    spread = rows.select(F.posexplode("vector").alias("d", "x")).groupBy("d").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("dev"))
    chosen = spread.orderBy(F.desc("dev"), "d").limit(CURVE_DIMENSIONS).collect()
    d, mean, dev = (np.array([r[c] for r in chosen]) for c in ("d", "mean", "dev"))

    def place(vectors: pa.Array) -> pa.Array:
        cells = (matrix(vectors)[:, d] - mean) / np.maximum(dev, 1) * (1 << CURVE_BITS) / 4 + (1 << CURVE_BITS) / 2
        return pa.array(hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, before = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            ids, label, vectors = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"])
            every = np.c_[label, ids, vectors]
            new = np.any(np.diff(every, axis=0, prepend=every[:1] - 1 if before is None else before) != 0, axis=1)
            before = every[-1:]
            ids, label, vectors = ids[new], label[new], vectors[new].astype(np.int32)
            for same in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(label)) + 1):
                for part in np.split(same, range(BLOCK_ROWS, len(same), BLOCK_ROWS)):
                    if len(part):
                        part = part[np.argsort(ids[part], kind="stable")]
                        x = vectors[part]
                        row = (block, label[part[0]], len(np.unique(ids[part])), x.min(0), x.max(0), ids[part], x)
                        row = [c.tobytes() if isinstance(c, np.ndarray) else int(c) for c in row]
                        yield pa.RecordBatch.from_pylist([dict(zip(BLOCK_SCHEMA.names, row))], BLOCK_SCHEMA)
                        block += 1

    keyed = rows.withColumn("place", F.arrow_udf(place, "long")("vector")) if chosen else rows.withColumn("place", F.lit(0))
    order = ["label", "place", "vec_id"]  # the id parts vectors that many rows share
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order, "vector")
    path = scratch_path(rows.sparkSession, "vector-blocks")
    placed.select("vec_id", "label", "vector").mapInArrow(pack, BLOCKS).write.option("parquet.block.size", 4 << 20).parquet(path)
    return rows.sparkSession.read.schema(BLOCKS).parquet(path)


BLOCK_SCHEMA = pa.schema(
    [("block", pa.int64()), ("label", pa.int64()), ("n", pa.int32()), *[(c, pa.binary()) for c in ("low", "high", "ids", "vectors")]]
)


class Anchors:
    """The anchors of a wave and, for each, one or more ranges of scores it looks for."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids, self.label = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = matrix(rows["vector"].combine_chunks()).astype(float) if len(rows) else np.empty((0, 1))
        self.same_label = True
        self.low, self.high = np.full((len(rows), 1), NOWHERE + 1), np.full((len(rows), 1), -NOWHERE)

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each anchor can have between ``low`` and ``high``."""
        above, below = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        return above @ low + below @ high, above @ high + below @ low

    def readers(self, label: int, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """(anchors, ranges): who must read a block with this label and zone map, and for which range.

        ``least`` may be higher than ``self.low`` where enough is found."""
        lowest, highest = self.bounds(low, high)
        meets = (lowest[:, None] <= self.high) & (highest[:, None] >= np.maximum(least, self.low)) & (self.low <= self.high)
        return meets & ((self.label == label) == self.same_label)[:, None]


def zone(block: dict) -> tuple[int, np.ndarray, np.ndarray]:
    return block["label"], np.frombuffer(block["low"], np.int32), np.frombuffer(block["high"], np.int32)


def guaranteed(blocks: DataFrame, wave, top: int) -> np.ndarray:
    """For each anchor a score that ``top`` others of its label reach for certain."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = wave.value
        best = np.full(len(anchors.ids), NOWHERE + 1)
        for batch in batches:
            for block in batch.to_pylist():
                label, low, high = zone(block)
                if block["n"] > top:  # the anchor itself may be one of them
                    mine = anchors.label == label
                    best[mine] = np.maximum(best, anchors.bounds(low, high)[0])[mine]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(best))), pa.array(best.astype(np.int64))], ["anchor", "score"])

    found = blocks.select("label", "n", "low", "high").mapInArrow(run, "anchor long, score long")
    best = found.groupBy("anchor").agg(F.max("score").alias("score")).toArrow()
    out = np.full(len(wave.value.ids), NOWHERE + 1)
    out[best["anchor"].to_numpy()] = best["score"].to_numpy()
    return out


def needed(blocks: DataFrame, wave) -> Column:
    """A condition on ``block`` that holds at least for the blocks that an anchor must read.

    It has one stretch of blocks for each part of the curve, so its size is bounded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["block"]).filter(pa.array([bool(wave.value.readers(*zone(b), wave.value.low).any()) for b in batch.to_pylist()]))

    found = blocks.select("block", "label", "low", "high").mapInArrow(run, "block long")
    part = found.groupBy(F.shiftright("block", 32)).agg(F.min("block").alias("first"), F.max("block").alias("last"))
    return reduce(Column.__or__, (F.col("block").between(r["first"], r["last"]) for r in part.collect()), F.lit(False))


def first_of_each(scores: np.ndarray, least: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``top`` highest scores from ``least`` on, earlier columns first."""
    hit = scores >= least[:, None]
    many = np.flatnonzero(hit.sum(axis=1) > top)
    if len(many):
        order = scores[many] * scores.shape[1] - np.arange(scores.shape[1])
        hit[many] = order >= np.partition(order, -top, axis=1)[:, -top, None]
    return np.nonzero(hit)


def best_in_ranges(blocks: DataFrame, wave, top: int) -> DataFrame:
    """(anchor, range, rank, vec_id, score): the ``top`` best rows in every anchor's ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = wave.value
        ranges = anchors.low.shape[1]
        best = Best(anchors.low.reshape(-1), top, 1)
        for batch in batches:
            for block in batch.to_pylist():
                reads = anchors.readers(*zone(block), best.least.reshape(-1, ranges))
                who = np.flatnonzero(reads.any(axis=1))
                if not len(who):
                    continue
                ids = np.frombuffer(block["ids"], np.int64)
                vectors = np.frombuffer(block["vectors"], np.int32).reshape(len(ids), -1).astype(float)
                for part in np.split(who, range(ANCHORS_AT_ONCE, len(who), ANCHORS_AT_ONCE)):
                    scores = (anchors.vectors[part] @ vectors.T).astype(np.int64)
                    scores[anchors.ids[part][:, None] == ids] = NOWHERE
                    for r in range(ranges):
                        mine = np.flatnonzero(reads[part, r])
                        group = part[mine] * ranges + r
                        within = np.where(scores[mine] <= anchors.high[part[mine], r, None], scores[mine], NOWHERE)
                        k, at = first_of_each(within, best.least[group], top)
                        if len(k):
                            best.add(group[k], within[k, at], ids[at])
        group, score, ids = best.rows
        columns = [group // ranges, group % ranges, ids, score]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "range", "vec_id", "score"])

    found = blocks.where(needed(blocks, wave)).mapInArrow(run, "anchor long, range long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def mine_wave(spark: SparkSession, blocks: DataFrame, rows: pa.Table, positives: int, negatives: int, percent: int) -> DataFrame:
    """``mine_negatives`` for anchors (vec_id, label, vector) of bounded number."""
    anchors = Anchors(rows)
    first = spark.sparkContext.broadcast(anchors)
    anchors.low = guaranteed(blocks, first, positives)[:, None]
    second = spark.sparkContext.broadcast(anchors)
    near = best_in_ranges(blocks, second, positives).toArrow()

    at = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
    ids = np.zeros((len(anchors.ids), positives), np.int64)
    high = np.full(ids.shape, NOWHERE)
    ids[at], high[at] = near["vec_id"].to_numpy(), near["score"].to_numpy()
    # Of a negative score no window is left, nor of a missing positive.
    anchors.same_label, anchors.high, anchors.low = False, high, -(-percent * high // 100)
    third = spark.sparkContext.broadcast(anchors)
    found = best_in_ranges(blocks, third, negatives)

    def name(anchor: pa.Array, place: pa.Array) -> pa.Array:
        k, r = anchor.to_numpy(), place.to_numpy()
        return pa.StructArray.from_arrays([pa.array(x) for x in (anchors.ids[k], ids[k, r], high[k, r])], ["a", "p", "s"])

    anchors.vectors = None  # the names don't need them
    named = found.withColumn("of", F.arrow_udf(name, "a long, p long, s long")("anchor", "range")).select(
        F.col("of.a").alias("anchor_id"), F.col("of.p").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("of.s").alias("positive_score"), F.col("score").alias("negative_score"),
    )
    result = stored(named, "hard-negatives")
    for used in (first, second, third):
        used.unpersist()
    return result


def mine_negatives(
    spark: SparkSession, rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives among ``rows`` (vec_id, label, embedding) for the anchors, whose vec_id is
    divisible by ``every``.

    Components are multiplied by ``scale`` and rounded down, so scores (inner products) are whole
    numbers; equal ones are ordered by vec_id.  An anchor's positives are the ``positives`` other
    rows of its label with the highest scores.  For each, the result has the ``negatives`` rows of
    other labels with the highest scores that are at least ``percent`` % of the positive's score
    and don't exceed it: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows that lack an id, a label, a vector or a finite component take no part.  Exact repeats
    count once; rows that share only the id are vectors of their own, but not positives of each
    other.  Shorter vectors are filled up with zeros, and components beyond 2 ** 18 / ``scale``
    count as that.  Each anchor is compared with all rows but those that its bounds exclude.
    """
    taken = usable(rows, scale)
    blocks = vector_blocks(taken)
    anchors = stored(taken.where(F.col("vec_id") % every == 0).distinct(), "anchors")
    n, length = anchors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    waves = max(1, -(-n * length // WAVE_COMPONENTS))
    of_wave = lambda k: anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(waves)) == k).toArrow()
    mined = [mine_wave(spark, blocks, of_wave(k), positives, negatives, percent) for k in range(waves)]
    return reduce(DataFrame.unionByName, mined)
