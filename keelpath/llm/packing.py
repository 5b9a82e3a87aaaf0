"""Pack documents into as few training sequences of a fixed length as possible.

Hierarchical best fit: every task packs its own pieces, largest first, each into the
fullest sequence that still takes it.  Nearly full sequences are final.  The underfull
ones become items themselves: the underfull sequences of several tasks meet in one task,
which packs them the same way, until one task holds what is left.  Pieces are never moved
for that; only (sequence, length) pairs travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelpath.llm.arrow import values
from keelpath.llm.tokens import worker_tokenizer
from keelpath.sources.workspace import scratch_path

END_OF_DOCUMENT = (1).to_bytes(4, "little")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces that a task packs at once, and tasks whose leftovers meet.
LOCAL_PIECES, FAN_IN = 400_000, 8


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and each bin's fill; largest items first."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    fill: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room for exactly r more
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = at, fill[at]
        fill[at] += size
        with_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins, offsets, np.array(fill, np.int64)


def token_pieces(docs: DataFrame, vocabulary: str, max_tokens: int) -> DataFrame:
    """One row per piece: its place in the document, length and the CRC-32 of its ids.

    A document is its text's ids (none for null) and the end-of-document id; only documents
    longer than ``max_tokens`` are cut, into full pieces and a rest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_tokenizer(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(values(batch["doc_id"]), values(batch["text"])):
                ids = encode(text or "") + END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_locally(capacity: int):
    """Per task: give each piece a sequence, its offset there and the sequence's fill."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, held, n = TaskContext.get().partitionId() << 36, [], 0
        for frame in frames:
            held.append(frame)
            n += len(frame)
            if n >= LOCAL_PIECES:
                yield (done := packed(pd.concat(held), first))
                first, held, n = int(done["sequence"].max()) + 1, [], 0
        if n:
            yield packed(pd.concat(held), first)

    def packed(pieces: pd.DataFrame, first: int) -> pd.DataFrame:
        bins, offsets, fill = best_fit(pieces["length"].to_numpy(), capacity)
        return pieces.assign(sequence=first + bins, offset=offsets, fill=fill[bins])

    return pack


def merge_open(capacity: int, nearly_full: int, partners: int):
    """Per task: best-fit underfull sequences into one another, and leave the ``partners``
    emptiest open.

    Rows are (sequence, members, fill, open); ``members`` are the local sequences it is made
    of, with their offsets.  A merged sequence takes the number of its first member.
    """

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = pd.concat([*frames, pd.DataFrame(columns=["sequence", "members", "fill", "open"])])
        if items.empty:
            return
        bins, offsets, fill = best_fit(items["fill"].to_numpy(np.int64), capacity)
        members: list[list[dict]] = [[] for _ in fill]
        for at, offset, own in zip(bins, offsets, items["members"]):
            members[at] += [{"sequence": x["sequence"], "base": int(x["base"] + offset)} for x in own]
        still = np.zeros(len(fill), bool)
        still[np.argsort(fill, kind="stable")[:partners]] = True
        yield pd.DataFrame(
            {"sequence": [x[0]["sequence"] for x in members], "members": members, "fill": fill, "open": still & (fill < nearly_full)}
        )

    return merge


def pack_documents(
    spark: SparkSession, docs: DataFrame, vocabulary: str, max_tokens: int = 4096, nearly_full_share: float = 0.99
) -> DataFrame:
    """Every piece of every document with the ``sequence_id`` and ``offset`` it is packed at.

    ``docs`` needs ``doc_id`` and ``text``; null and empty texts are a lone end-of-document
    id.  Equal documents are packed once each.  ``vocabulary`` is the content of a tokenizer
    file.  Sequences have no gaps and at most ``max_tokens`` tokens.
    """
    nearly_full = int(max_tokens * nearly_full_share)
    path = scratch_path(spark, "packed")
    pieces = token_pieces(docs, vocabulary, max_tokens)
    tasks = max(1, pieces.rdd.getNumPartitions())
    # Files may hold texts of one length.  Dealt anew, each task has pieces of all lengths.
    pieces = pieces.repartition(tasks, "doc_id", "piece")
    pieces.mapInPandas(pack_locally(max_tokens), PIECES + ", sequence long, offset long, fill long").write.parquet(f"{path}/local")
    local = spark.read.parquet(f"{path}/local")

    itself = F.array(F.struct("sequence", F.lit(0).cast("long").alias("base")))
    items = local.where((F.col("offset") == 0) & (F.col("fill") < nearly_full)).select(
        "sequence", itself.alias("members"), "fill", F.lit(True).alias("open")
    )
    # Of two sequences that fit together one is at most half full, and best fit leaves a task few
    # of these.  So each task needs to pass on only as many partners as there are such sequences.
    partners = items.where(F.col("fill") <= max_tokens // 2).count()
    merged, level = [], 0
    while True:
        tasks = -(-tasks // FAN_IN)
        items.where("open").repartition(tasks).mapInPandas(
            merge_open(max_tokens, nearly_full, partners),
            "sequence long, members array<struct<sequence: long, base: long>>, fill long, open boolean",
        ).write.parquet(f"{path}/level-{level}")
        items = spark.read.parquet(f"{path}/level-{level}")
        merged.append(items if tasks == 1 else items.where("not open"))
        if tasks == 1:
            break
        level += 1
    moved = merged[0]
    for more in merged[1:]:
        moved = moved.unionByName(more)
    moved = moved.where(F.size("members") > 1).select(F.col("sequence").alias("sequence_id"), F.inline("members"))
    return local.join(moved, "sequence", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("sequence_id", "sequence").alias("sequence_id"),
        (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset"),
    )
