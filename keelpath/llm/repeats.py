"""Cut text that repeats: every byte under a string of 400 bytes that also stands elsewhere.

Instead of sorting all suffixes of the corpus, the suffixes at a difference cover are named
first.  A difference cover of a period holds, for any two positions, a common distance at
which both are sampled.  So two equal long strings have equal sampled strings inside them.

1. Sampled suffixes get a name from their first bytes, and sorting brings equal names together.
2. Only suffixes that begin shortly before a repeated name can repeat.  These remaining
   suffixes are sorted by the name of their first 400 bytes, and neighbours are compared.

Names are hashes.  Texts lie in packs of about 2 MB, and a pack sends each of its names once,
so that a string which stands everywhere is as light as any other.  One bit for each name comes
back.  Texts that are equal as a whole take part once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelpath.llm.arrow import values
from keelpath.llm.bloom import collect_filter, may_hold
from keelpath.llm.words import mix
from keelpath.sources.workspace import scratch_path

PERIOD = 200
#: {0..9} and the tens up to half the period: every distance modulo PERIOD is a difference.
COVER = np.array(sorted({*range(10), *range(10, PERIOD // 2 + 10, 10)}))
BASE = 0x9E3779B97F4A7C15
#: Bytes of text in a pack; a longer text is a pack of its own.
PACK_BYTES = 1 << 21
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
PACK = "keys binary, ends binary, text binary, near binary"


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse modulo 2**64."""
    ones = np.ones(n, np.uint64)
    up, down = ones.copy(), ones
    up[1:], down[1:] = BASE, pow(BASE, -1, 1 << 64)
    return np.cumprod(up), np.cumprod(down)


def names(text: bytes, length: int, at: np.ndarray) -> np.ndarray:
    """Hashes of the ``length`` bytes at each position."""
    up, down = powers(1 << max(17, len(text).bit_length()))
    raw = np.frombuffer(text, np.uint8)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[raw] * up[: len(raw)], out=sums[1:])
    return mix((sums[at + length] - sums[at]) * down[at])


class Pack:
    """Texts one after the other: their keys, where each ends, and ``near``, the ranges of
    positions (from, to) at which a repeated string may start."""

    def __init__(self, keys: np.ndarray, ends: np.ndarray, text: bytes, near: np.ndarray) -> None:
        self.keys, self.ends, self.text, self.near = keys, ends, text, near
        self.starts = np.r_[0, ends[:-1]]

    @classmethod
    def of(cls, texts: list[tuple[int, bytes]], near: np.ndarray = np.empty(0, np.int64)) -> Pack:
        keys, texts = zip(*texts)
        return cls(np.array(keys, np.int64), np.cumsum([len(t) for t in texts]), b"".join(texts), near)

    @classmethod
    def read(cls, row: dict) -> Pack:
        keys, ends, near = (np.frombuffer(row[c], np.int64) for c in ("keys", "ends", "near"))
        return cls(keys, ends, pa.decompress(row["text"], int(ends[-1]), "zstd", asbytes=True), near)

    def row(self) -> dict:
        text = pa.compress(self.text, "zstd", asbytes=True)
        return {"keys": self.keys.tobytes(), "ends": self.ends.tobytes(), "text": text, "near": self.near.tobytes()}

    def fitting(self, at: np.ndarray, length: int) -> np.ndarray:
        """The positions with ``length`` bytes of their text behind them."""
        return at[at + length <= self.ends[np.searchsorted(self.ends, at, "right")]]

    def sampled(self, length: int) -> np.ndarray:
        """Positions at the difference cover."""
        at = (np.arange(0, len(self.text), PERIOD)[:, None] + COVER).ravel()
        return self.fitting(at[at < len(self.text)], length)

    def remaining(self, width: int) -> np.ndarray:
        """Positions in the ranges of ``near``."""
        first, last = self.near.reshape(-1, 2).T
        change = np.zeros(len(self.text) + 1, np.int8)
        change[first], change[last] = 1, -1
        return self.fitting(np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8)), width)

    def narrowed(self, at: np.ndarray, width: int) -> Pack | None:
        """The texts with a repeated name at one of the positions ``at``, and what is near one."""
        n, start = len(self.text), self.starts[np.searchsorted(self.ends, at, "right")]
        change = np.bincount(np.maximum(at - PERIOD + 1, start), minlength=n + 1) - np.bincount(at + 1, minlength=n + 1)
        open_at = np.cumsum(change)[:-1] > 0
        texts, near, size = [], [], 0
        for key, a, b in zip(self.keys.tolist(), self.starts.tolist(), self.ends.tolist()):
            edges = np.flatnonzero(np.diff(open_at[a : b - width + 1], prepend=False, append=False))
            if len(edges):
                texts.append((key, self.text[a:b]))
                near.append(edges + size)
                size += b - a
        return Pack.of(texts, np.concatenate(near)) if texts else None

    def cut(self, at: np.ndarray, width: int) -> Iterator[dict]:
        """Per text, the bytes removed, the runs they form, and the SHA-256 of the rest."""
        change = np.zeros(len(self.text) + 1, np.int64)
        change[at] += 1
        change[at + width] -= 1
        gone, raw = np.cumsum(change)[:-1] > 0, np.frombuffer(self.text, np.uint8)
        for key, a, b in zip(self.keys.tolist(), self.starts.tolist(), self.ends.tolist()):
            out = gone[a:b]
            spans = int(np.count_nonzero(np.diff(out, prepend=False) & out))
            yield {"key": key, "removed": int(out.sum()), "spans": spans, "kept": sha256(raw[a:b][~out].tobytes()).hexdigest()}


def table_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one after the other, so that only one is unpacked at a time."""
    for batch in batches:
        for row in zip(*map(values, batch.columns)):
            yield dict(zip(batch.schema.names, row))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct names, where each name is among them, and how often they occur."""
    return np.unique(keys, return_inverse=True, return_counts=True)


def with_repeated(packs: DataFrame, keys_of: Callable[[Pack], np.ndarray], kind: type) -> DataFrame:
    """Add to each pack ``twice``: a bit for each of its distinct names that another pack has too.

    Names are dealt to buckets by their leading bits, so a pack's sorted names already lie in
    the order of buckets.  Of a name, as many low bits travel as ``kind`` holds.
    """
    partitions = int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * partitions

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in table_rows(batches):
            keys = distinct(keys_of(Pack.read(row)))[0]
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            ends = np.r_[np.flatnonzero(np.diff(bucket, prepend=-1)), len(keys)]
            parts = [keys[a:b].astype(kind).tobytes() for a, b in zip(ends, ends[1:])]
            columns = [pa.array(bucket[ends[:-1]]), pa.array([row["pack"]] * len(parts), pa.int64()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "pack", "names"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort each bucket's names, and mark those that equal a neighbour."""
        for bucket, rows in groupby(table_rows(batches), itemgetter("bucket")):
            owners, parts = zip(*[(r["pack"], np.frombuffer(r["names"], kind)) for r in rows])
            keys = np.concatenate(parts)
            order = np.argsort(keys)
            same = np.diff(keys[order]) == 0
            twice = np.zeros(len(keys), bool)
            twice[order[np.r_[False, same] | np.r_[same, False]]] = len(keys) > 1
            bits = [np.packbits(b).tobytes() for b in np.split(twice, np.cumsum([len(p) for p in parts])[:-1])]
            sizes = [len(p) for p in parts]
            columns = [pa.array(owners, pa.int64()), pa.array([bucket] * len(parts), pa.int64()), pa.array(sizes, pa.int64()), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["pack", "bucket", "n", "bits"])

    sent = packs.mapInArrow(send, "bucket long, pack long, names binary").repartition(partitions, "bucket").sortWithinPartitions("bucket")
    answers = sent.mapInArrow(compare, "pack long, bucket long, n long, bits binary")
    twice = F.sort_array(F.collect_list(F.struct("bucket", "n", "bits")))
    return packs.join(answers.groupBy("pack").agg(twice.alias("twice")), "pack")


def repeated_at(at: np.ndarray, keys: np.ndarray, answers: list[dict]) -> np.ndarray:
    """The positions whose name occurs again, in the same pack or in another."""
    _, place, times = distinct(keys)
    bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in answers]
    return at[(np.concatenate(bits).astype(bool) | (times > 1))[place]]


def later_copies(digests: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test, by key, for copies that need not take part as an equal text does.

    One Bloom filter holds these copies, and a second all other documents that the first
    takes for one.  So no other document is ever left out, and no text moves for the test.
    """
    share = digests.sparkSession.sparkContext.broadcast
    copy = F.col("copied") & (F.col("key") != F.col("first"))
    ids = digests.select("key", F.coalesce(copy, F.lit(False)).alias("copy"))
    copies = share(collect_filter(ids.where("copy")))

    def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(copies.value, batch["key"].to_numpy().view(np.uint64))))

    others = share(collect_filter(ids.where("not copy").select("key").mapInArrow(mistaken, "key long")))

    def test(keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        return may_hold(copies.value, keys) & ~may_hold(others.value, keys)

    return test


def remove_repeats(spark: SparkSession, docs: DataFrame, width: int = 400) -> DataFrame:
    """Per document (doc_id, text) what is left without repeated strings of ``width`` bytes.

    ``n_bytes`` of UTF-8, ``n_removed``, ``n_spans`` (runs of removed bytes) and the
    ``kept_sha256`` of the remaining bytes.  Strings do not cross documents; occurrences may
    overlap and may lie in one document.  Null texts are empty; shorter ones stay whole.  Rows
    may share a ``doc_id``: each is a document of its own.  Other columns are not read.
    ``width`` must exceed ``PERIOD``.
    """
    path, length = scratch_path(spark, "repeats"), width - PERIOD + 1
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = docs.select(F.col("doc_id").cast("long"), raw.alias("text")).where("doc_id is not null")
    # Rows with one key are equal, and so is what is left of them.
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    digests = docs.select("doc_id", "key", F.length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha"))
    digests.write.parquet(f"{path}/digests")
    digests = spark.read.parquet(f"{path}/digests")
    copies = digests.groupBy("sha").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    digests = digests.join(copies, "sha", "left").withColumn("copied", F.col("n").isNotNull() & (F.col("n_bytes") >= width))
    spared = later_copies(digests)

    def written(packs: Iterator[Pack | None]) -> Iterator[pa.RecordBatch]:
        for pack in packs:
            if pack:
                yield pa.RecordBatch.from_pylist([pack.row()], pa.schema([(c.split()[0], pa.binary()) for c in PACK.split(", ")]))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packs() -> Iterator[Pack]:
            held, size = [], 0
            chosen = (batch.filter(pa.array(~spared(batch["key"].to_numpy()))) for batch in batches)
            for row in table_rows(chosen):
                if held and size + len(row["text"]) > PACK_BYTES:
                    yield Pack.of(held)
                    held, size = [], 0
                held.append((row["key"], row["text"]))
                size += len(row["text"])
            if held:
                yield Pack.of(held)

        return written(packs())

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packs() -> Iterator[Pack | None]:
            for row in table_rows(batches):
                pack = Pack.read(row)
                at = pack.sampled(length)
                yield pack.narrowed(repeated_at(at, names(pack.text, length, at), row["twice"]), width)

        return written(packs())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in table_rows(batches):
            pack = Pack.read(row)
            at = pack.remaining(width)
            yield pa.RecordBatch.from_pylist(list(pack.cut(repeated_at(at, names(pack.text, width, at), row["twice"]), width)))

    def keep(packs: DataFrame, name: str) -> DataFrame:
        packs.withColumn("pack", F.monotonically_increasing_id()).write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    long_enough = docs.where(F.length("text") >= width).select("key", "text")
    packs = keep(long_enough.mapInArrow(gather, PACK), "packs")
    # Half a name is enough here: a wrong match only lets more positions through.
    named = with_repeated(packs, lambda pack: names(pack.text, length, pack.sampled(length)), np.uint32)
    near = keep(named.mapInArrow(narrow, PACK), "near")
    compared = with_repeated(near, lambda pack: names(pack.text, width, pack.remaining(width)), np.uint64)
    done = compared.mapInArrow(finish, "key long, removed long, spans long, kept string").dropDuplicates(["key"])
    whole = lambda when_copied, name, otherwise: F.when(F.col("copied"), when_copied).otherwise(F.coalesce(name, otherwise))
    return digests.join(done, "key", "left").select(
        "doc_id",
        "n_bytes",
        whole(F.col("n_bytes"), "removed", F.lit(0)).cast("long").alias("n_removed"),
        whole(F.lit(1), "spans", F.lit(0)).cast("long").alias("n_spans"),
        whole(F.sha2(F.lit(b""), 256), "kept", F.col("sha")).alias("kept_sha256"),
    )
