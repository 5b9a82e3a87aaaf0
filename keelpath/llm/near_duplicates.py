"""Exact Jaccard join of documents on five-word shingles, and the groups its links form.

1. Counting.  A document can only have a partner if most of its shingles occur in another
   one.  Shingles meet by hash, packed in arrays, to learn how many of each document's are
   shared.  Few documents get past this.
2. Candidates.  Equal sets become one.  With all shingles ordered from rare to common, two
   similar sets share one of their first few; sets connected in this way form a family.
3. Prefix-tree join.  A family's sets, ordered from common to rare, are laid into a tree, so
   that sets share the overlap of their common beginning.  A search leaves a branch as soon
   as the shingles left on both sides can't make up for those missed, or if all below it is
   linked with the searched set already.  Large families are joined in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelpath.llm.arrow import values
from keelpath.llm.bloom import collect_filter, may_hold
from keelpath.llm.words import Words, windows
from keelpath.operators.groups import connected_components
from keelpath.sources.workspace import scratch_path

WIDTH = 5
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
#: Shingles and documents that a task packs together, and sets per block of a family.
PACKED_SHINGLES, BLOCK_SETS = 250_000, 1000
PACKED = "bucket int, owners binary, counts binary, shared binary, same binary, keys binary"


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct runs of ``WIDTH`` words; a shorter text is one
    run, a text without words has none.  Only A-Z are lower-cased."""
    words = Words((text or "").translate(LOWER)).hashes()
    return np.unique(windows(words, min(WIDTH, max(1, len(words)))))


def pack(owners: np.ndarray, sets: list[np.ndarray], buckets: int) -> Iterator[tuple]:
    """Rows of ``PACKED``: first what is known of the documents, then their shingles by bucket.

    A shingle that several of these documents have is known to be shared, and sent once.
    """
    sizes = np.array([len(s) for s in sets])
    keys, first, times = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
    of = np.repeat(np.arange(len(sets)), sizes)
    repeated = keys[times > 1]
    shared = np.array([np.isin(s, repeated, assume_unique=True).sum() if len(repeated) else 0 for s in sets])
    same = np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64)
    yield int(owners[0]) % buckets, owners.tobytes(), sizes.tobytes(), shared.tobytes(), same.tobytes(), None
    owner = np.where(times > 1, -1, of[first])
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((owner, bucket))
    keys, owner, bucket = keys[order].astype(np.uint32), owner[order], bucket[order]
    for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(bucket)) + 1):
        if len(part):
            who, n = np.unique(owner[part], return_counts=True)
            ids = np.where(who < 0, np.iinfo(np.int64).min, owners[who])
            yield int(bucket[part[0]]), ids.tobytes(), n.tobytes(), None, None, keys[part].tobytes()


def shared_shingles(docs: DataFrame, partitions: int) -> DataFrame:
    """Per document (doc_id, n_shingles, shared, same): set size, how many others have too,
    and a hash that equal sets share.

    ``shared`` may be slightly too high, as keys are short, but never too low.  Rows that
    repeat a doc_id are one document.
    """
    buckets = 4 * partitions

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, sets, n = [], [], 0
        for batch in batches:
            for doc_id, text in zip(values(batch["doc_id"]), values(batch["text"])):
                owners.append(doc_id)
                sets.append(shingles(text))
                n += len(sets[-1]) + 1
                if n > PACKED_SHINGLES:
                    yield rows(pack(np.array(owners), sets, buckets))
                    owners, sets, n = [], [], 0
        if owners:
            yield rows(pack(np.array(owners), sets, buckets))

    def rows(packed: Iterator[tuple]) -> pa.RecordBatch:
        kinds = (pa.int32(), *[pa.binary()] * 5)
        return pa.RecordBatch.from_arrays(
            [pa.array(x, k) for x, k in zip(zip(*packed), kinds)], ["bucket", "owners", "counts", "shared", "same", "keys"]
        )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, keys = [], [], []
        for batch in batches:
            for bucket, owners, n, shared, same_sets, part in zip(*map(values, batch.columns)):
                who, n = np.frombuffer(owners, np.int64), np.frombuffer(n, np.int64)
                if part is None:
                    yield homeward(who, n, np.frombuffer(shared, np.int64), np.frombuffer(same_sets, np.int64))
                    continue
                ids.append(who)
                counts.append(n)
                keys.append(np.frombuffer(part, np.uint32).astype(np.uint64) | np.uint64(bucket << 32))
        if keys:
            ids, counts, keys = map(np.concatenate, (ids, counts, keys))
            order = np.argsort(keys)
            same = np.diff(keys[order]) == 0
            twice = order[np.r_[False, same] | np.r_[same, False]]
            n = np.bincount(np.repeat(np.arange(len(ids)), counts)[twice], minlength=len(ids))
            found = (n > 0) & (ids != np.iinfo(np.int64).min)
            none = np.zeros(found.sum(), np.int64)
            yield homeward(ids[found], none, n[found], none)

    def homeward(*columns: np.ndarray) -> pa.RecordBatch:
        home = columns[0] % partitions
        order = np.argsort(home, kind="stable")
        starts = np.flatnonzero(np.diff(home[order], prepend=-1))
        packed = [[part.tobytes() for part in np.split(x[order], starts[1:])][: len(starts)] for x in columns]
        kinds = (pa.int32(), *[pa.binary()] * 4)
        return pa.RecordBatch.from_arrays(
            [pa.array(x, k) for x, k in zip((home[order][starts], *packed), kinds)], ["home", "owners", "sizes", "shared", "same"]
        )

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[np.frombuffer(x, np.int64) for x in row[1:]] for batch in batches for row in zip(*map(values, batch.columns))]
        if parts:
            ids, sizes, shared, same = map(np.concatenate, zip(*parts))
            ids, which = np.unique(ids, return_inverse=True)
            n_shingles, set_hash = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
            np.maximum.at(n_shingles, which, sizes)
            set_hash[which[same != 0]] = same[same != 0]
            columns = (ids, n_shingles, np.bincount(which, shared).astype(np.int64), set_hash)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "n_shingles", "shared", "same"])

    return (
        docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
        .mapInArrow(send, PACKED)
        .repartition(partitions, "bucket")
        .mapInArrow(meet, "home int, owners binary, sizes binary, shared binary, same binary")
        .repartition(partitions, "home")
        .mapInArrow(total, "doc_id long, n_shingles long, shared long, same long")
    )


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles) of at least the documents ``wanted`` (doc_id).

    A Bloom filter picks the documents where they are read, so no text is moved.  The few that
    slip through do no harm: a copy links with its like, others link with nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(collect_filter(wanted.select(F.xxhash64("doc_id").alias("key"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = batch.filter(pa.array(may_hold(shared.value, batch["key"].to_numpy().view(np.uint64))))
            sets = [shingles(text).view(np.int64) for text in values(picked["text"])]
            yield pa.RecordBatch.from_arrays([picked["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    keyed = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return keyed.withColumn("key", F.xxhash64("doc_id")).mapInArrow(run, "doc_id long, shingles array<long>")


def families(sets: DataFrame, percent: int) -> DataFrame:
    """(node, label): sets that may have a partner, labelled by family."""
    tokens = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("df"), F.min("doc_id").alias("first")).where("df > 1")
    shared = tokens.join(common, "token")
    ordered = shared.groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "token", "first"))).alias("t"))
    # The rarest shingles, which no other set has, come first in the order.
    alone = F.col("n") - F.size("t")
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    near = ordered.where(prefix > alone).select("doc_id", F.explode(F.slice("t", F.lit(1), (prefix - alone).cast("int"))).alias("t"))
    return connected_components(near.select(F.col("t.first").alias("src"), F.col("doc_id").alias("dst")).distinct())


class Node:
    """A run of shingles that the sets below share, also as ``bits`` of a number, and what is
    known of these sets: the ``least`` size and the ``most`` shingles down to a set's end."""

    __slots__ = ("run", "bits", "children", "least", "most", "ends")

    def __init__(self, run: np.ndarray, bits: int, least: int, most: int) -> None:
        self.run, self.bits, self.children, self.least, self.most, self.ends = run, bits, {}, least, most, []


class SetTree:
    """Prefix tree of some of ``sets``: small numbers in ascending order, also as ``bits``.

    ``sizes`` also count members that no other set has, which ``sets`` leave out.
    """

    def __init__(self, sets: list[np.ndarray], bits: list[int], sizes: list[int], percent: int) -> None:
        self.sets, self.bits, self.sizes, self.percent = sets, bits, sizes, percent
        self.root = Node(np.empty(0, np.int64), 0, 1 << 60, 0)

    def similar(self, k: int) -> Iterator[int]:
        """The sets in the tree that are similar to set ``k``."""
        own, size, percent = self.bits[k], self.sizes[k], self.percent
        stack = [(self.root, 0, 0)]
        while stack:
            node, depth, overlap = stack.pop()
            depth += len(node.run)
            overlap += (own & node.bits).bit_count()
            left = min((own >> node.bits.bit_length()).bit_count(), node.most - depth)
            if (100 + percent) * (overlap + left) < percent * (size + node.least):
                continue
            yield from (end for end in node.ends if (100 + percent) * overlap >= percent * (size + self.sizes[end]))
            stack += [(child, depth, overlap) for child in node.children.values()]

    def add(self, k: int) -> None:
        own, size, node, at = self.sets[k], self.sizes[k], self.root, 0
        while True:
            node.least, node.most = min(node.least, size), max(node.most, len(own))
            if at == len(own):
                node.ends.append(k)
                return
            first = int(own[at])
            child = node.children.get(first)
            if child is None:
                node.children[first] = leaf = Node(own[at:], self.bits[k] >> first << first, size, len(own))
                leaf.ends.append(k)
                return
            length = min(len(child.run), len(own) - at)
            differ = np.flatnonzero(child.run[:length] != own[at : at + length])
            same = int(differ[0]) if len(differ) else length
            if same < len(child.run):
                cut = int(child.run[same])
                upper = Node(child.run[:same], child.bits & ((1 << cut) - 1), child.least, child.most)
                child.run, child.bits = child.run[same:], child.bits >> cut << cut
                upper.children[cut] = child
                node.children[first] = child = upper
            node, at = child, at + same


def connecting_links(sets: list[np.ndarray], sizes: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets.

    One tree holds the sets that had no link when they came, and each group has one for the
    others.  A group's tree is left at the first link.
    """
    bits = [int.from_bytes(np.packbits(np.bincount(s).astype(bool), bitorder="little").tobytes(), "little") for s in sets]
    linked = list(range(len(sets)))

    def group(k: int) -> int:
        while linked[k] != k:
            linked[k] = linked[linked[k]]
            k = linked[k]
        return k

    new_tree = lambda: SetTree(sets, bits, sizes, percent)
    alone, trees = new_tree(), {}
    for k in np.argsort(sizes, kind="stable").tolist():
        # Too many shingles of its own leave a set without similar ones.
        if not 100 * len(sets[k]) >= percent * sizes[k] > 0:
            continue
        for other in alone.similar(k):
            if group(other) != group(k):
                linked[group(k)] = group(other)
                yield k, other
        for member, tree in trees.items():
            if group(member) != group(k) and (other := next(tree.similar(k), None)) is not None:
                linked[group(k)] = group(other)
                yield k, other
        if group(k) == k:
            alone.add(k)
        else:
            own = next((tree for member, tree in trees.items() if group(member) == group(k)), None)
            if own is None:
                trees[k] = own = new_tree()
            own.add(k)


def join_block(block: pa.Table, percent: int) -> pa.Table:
    """Links (src, dst) that connect all similar sets of a block (doc_id, shingles)."""
    ids = block["doc_id"].to_numpy()
    shingle_lists = block["shingles"].combine_chunks()
    sizes = shingle_lists.value_lengths().to_numpy()
    _, number, times = np.unique(shingle_lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
    # Shingles of a single set come last in the order.  They only count for its size.
    shared = np.count_nonzero(times > 1)
    sets = [np.sort(s[s < shared]) for s in np.split(rank[number], np.cumsum(sizes)[:-1])]
    a, b = np.array(list(connecting_links(sets, sizes.tolist(), percent)), np.int64).reshape(-1, 2).T
    return pa.table({"src": ids[a], "dst": ids[b]})


def similar_documents(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """Every document's ``n_shingles`` and ``component_id``.

    Two documents are linked if their shingle sets' intersection is at least ``percent`` % of
    the union; ``component_id`` is the smallest doc_id reachable over links.  Null and empty
    texts are linked with nothing.  Rows without a doc_id are ignored.
    """
    path, partitions = scratch_path(spark, "near-duplicates"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_shingles(docs, partitions).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    likely = counts.where((F.col("n_shingles") > 0) & (100 * F.col("shared") >= percent * F.col("n_shingles")))
    classes = likely.groupBy("same").agg(F.min("doc_id").alias("first"))
    shingle_sets(docs, classes.select(F.col("first").alias("doc_id"))).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets").where(F.size("shingles") > 0)

    family = families(sets, percent)
    blocks = family.groupBy("label").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    placed = (
        sets.join(family.withColumnRenamed("node", "doc_id"), "doc_id").join(blocks, "label")
        .select("label", "doc_id", "shingles", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    )
    pair = placed.select("label", "doc_id", "shingles", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    # A fixed number of tasks: pairs of blocks are small, but take long.
    links = pair.repartition(partitions, "label", "a", "b").groupBy("label", "a", "b").applyInArrow(
        lambda rows: join_block(rows, percent), "src long, dst long"
    )
    # Which links connect a group depends on the order its sets arrive in, so they are found once.
    links.write.parquet(f"{path}/links")
    joined = connected_components(spark.read.parquet(f"{path}/links")).select(F.col("node").alias("first"), "label")
    member = likely.select("doc_id", "same").join(classes, "same").join(joined, "first", "left")
    return counts.join(member.select("doc_id", F.coalesce("label", "first").alias("component")), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group, with all its columns as they were."""
    copies = similar_documents(spark, docs, percent).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
