"""Personal data: what patterns recognise, and terms that give it away.

Emails, IP addresses, card and phone numbers are protected as they stand.  A term in the same
documents can reveal them too, such as a customer's name that always comes with the same
number.  How strongly is a matter of information: over all documents, the pointwise mutual
information of term and protected value is compared with the value's own information content.
A share of 1 means that who knows the term knows the value.  Terms above one threshold are
generalised, those above a higher one are removed, wherever they stand: a name gives a number
away in a document without the number too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelpath.llm.arrow import struct_udf, values
from keelpath.llm.bloom import collect_filter, may_hold
from keelpath.llm.words import mix
from keelpath.sources.workspace import scratch_path, stored

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
#: Characters on either side of a protected value that tell copied passages from new ones, and how
#: many marks are taken of them.  Passages that share 70 % of their word pairs have a mark in common
#: with 98 % certainty, those that share 5 % with 1.5 %.
CONTEXT, MARKS = 200, 6
SEEDS = mix(np.arange(1, 2 * MARKS + 1, dtype=np.uint64))[:, None]
FOUND = "spans array<struct<kind: int, start: int, end: int>>, entities array<struct<entity: long, marks: array<long>>>"
#: Pairs of values and terms that a task hands on together.
PACKED_PAIRS = 500_000


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses; each ``@`` is looked at once, however long the text around it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether the digits end in the right check digit."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the protected values, by kind and start."""
    out = [(0, *span) for span in emails(text)]
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in found[0].split(".")):
            out.append((1, *found.span()))
    for found in CARD.finditer(text):
        digits = "".join(DIGIT.findall(found[0]))
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *found.span()))
    for found in PHONE.finditer(text):
        if 8 <= len(DIGIT.findall(found[0])) <= 15:
            out.append((3, *found.span()))
    return out


def term_key(term: str) -> int:
    return xxh3_64_intdigest(term.lower()) - (1 << 63)


def marks(passages: list[str]) -> list[int]:
    """Hashes that similar passages probably share: the least of their word pairs, in several orders."""
    pairs = {" ".join(pair) for words in (p.lower().split() for p in passages) for pair in zip(words, words[1:])}
    hashes = np.fromiter(map(xxh3_64_intdigest, pairs or {""}), np.uint64)
    least = mix(hashes ^ SEEDS).min(axis=1)
    return mix(least[::2] * np.uint64(31) + least[1::2]).view(np.int64).tolist()


def examine(text: str | None) -> tuple[list[dict], list[dict]]:
    """Where a text has protected values, and which, with marks of the passages around them."""
    text, around = text or "", {}
    spans = base_spans(text)
    for kind, start, end in spans:
        passages = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
        around.setdefault(term_key(f"{kind} {text[start:end]}"), []).extend(passages)
    entities = [{"entity": entity, "marks": marks(passages)} for entity, passages in around.items()]
    return [dict(zip(("kind", "start", "end"), x)) for x in spans], entities


def term_keys(text: str | None) -> np.ndarray:
    """The distinct terms of a text."""
    return np.unique(np.fromiter(map(term_key, set(TERM.findall(text or ""))), np.int64))


def free_terms(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """The terms of a text outside its protected values, in order."""
    taken, k = sorted((start, end) for _, start, end in spans), 0
    reach = 0
    for term in TERM.finditer(text):
        while k < len(taken) and taken[k][0] < term.end():
            reach = max(reach, taken[k][1])
            k += 1
        if term.start() >= reach:
            yield term


def document_counts(docs: DataFrame) -> DataFrame:
    """(term, df): in how many documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.empty(0, np.int64), *map(term_keys, values(batch["text"]))])
            term, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n)], ["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("df"))


def without_copies(held: DataFrame, rounds: int = 2) -> DataFrame:
    """(key, entity, origin) of ``held`` (key, entity, marks): texts that hold a value in passages
    copied from one another, reworked or not, have one ``origin``.

    Each round hands the smallest origin on to all texts that share a mark.
    """
    origins = held.withColumn("origin", F.col("key"))
    for _ in range(rounds):
        marked = origins.select("key", "entity", "marks", "origin", F.explode("marks").alias("mark"))
        least = marked.groupBy("entity", "mark").agg(F.min("origin").alias("least"))
        spread = marked.join(least, ["entity", "mark"]).groupBy("key", "entity").agg(F.first("marks").alias("marks"), F.min("least").alias("origin"))
        origins = stored(spread, "copied-passages")
    return origins.drop("marks")


def shared_documents(docs: DataFrame, holders: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows (entity, term, origin), one for each text that has both.

    ``holders`` (key, entities) says which values of which texts matter.  Filters pick these texts
    where they are read, and leave out most terms that are not among ``terms``; some may pass.
    """
    share = docs.sparkSession.sparkContext.broadcast
    wanted, known = share(collect_filter(holders.select("key"))), share(collect_filter(terms.select(F.col("term").alias("key"))))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted.value, batch["key"].to_numpy().view(np.uint64))))

    def packed(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        entity, origin, found = zip(*rows)
        times = [len(x) for x in found]
        columns = np.repeat(entity, times), np.concatenate(found), np.repeat(origin, times)
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["entity", "term", "origin"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n = [], 0
        for batch in batches:
            for text, entities in zip(values(batch["text"]), values(batch["entities"])):
                found = np.unique(np.fromiter(map(term_key, {t[0] for t in free_terms(text, base_spans(text))}), np.int64))
                found = found[may_hold(known.value, found.view(np.uint64))]
                for entity in entities:
                    rows.append((entity["entity"], entity["origin"], found))
                    n += len(found)
                    if n > PACKED_PAIRS:
                        yield packed(rows)
                        rows, n = [], 0
        if rows:
            yield packed(rows)

    texts = keyed(docs).select("key", "text").mapInArrow(pick, "key long, text string")
    return texts.join(holders, "key").select("text", "entities").mapInArrow(pair, "entity long, term long, origin long")


def disclosures(docs: DataFrame, found: DataFrame, path: str, min_contexts: int, threshold: float) -> DataFrame:
    """(term, share) of the terms that reveal a protected value, with the largest share.

    A pair needs ``min_contexts`` documents whose passages around the value are no copies of one
    another: neither copies nor repetition within a text is evidence.
    """
    n = max(2, found.count())
    held = without_copies(found.select("key", F.inline("entities")).dropDuplicates(["key", "entity"]))
    entities = (
        held.groupBy("entity", "origin").agg(F.count("*").alias("n"))
        .groupBy("entity").agg(F.count("*").alias("contexts"), F.sum("n").alias("entity_df"))
        .where(F.col("contexts") >= min_contexts).drop("contexts")
    )
    entities = stored(entities, "known-values")
    # A term in more documents than this cannot reach the threshold, even if it is in all of the value's.
    most = lambda df: F.pow(df, F.lit(threshold)) * F.pow(F.lit(float(n)), F.lit(1 - threshold)) * 1.000001
    limit = entities.agg(most(F.max("entity_df"))).first()[0] or 0.0
    document_counts(docs).where((F.col("df") >= min_contexts) & (F.col("df") <= limit)).write.parquet(f"{path}/terms")
    counts = docs.sparkSession.read.parquet(f"{path}/terms")
    holders = held.join(entities, "entity", "left_semi").groupBy("key").agg(F.collect_list(F.struct("entity", "origin")).alias("entities"))
    pairs = (
        shared_documents(docs, stored(holders, "value-holders"), counts)
        .groupBy("entity", "term", "origin").agg(F.count("*").alias("n"))
        .groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("n").alias("both"))
        .where(F.col("contexts") >= min_contexts)
    )
    information = F.log(n / F.col("entity_df"))
    mutual = F.log(n * F.least("both", "entity_df", "df") / (F.col("entity_df") * F.col("df")))
    return (
        pairs.join(entities, "entity").join(counts, "term")
        .select("term", F.when(information > 0, mutual / information).otherwise(0.0).alias("share"))
        .where(F.col("share") >= threshold)
        .groupBy("term").agg(F.max("share").alias("share"))
    )


def keyed(docs: DataFrame) -> DataFrame:
    """(key, doc_id, text): equal rows have one key, rows that only share a doc_id have not."""
    return docs.select("doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))


def occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(key, term, start, end): where ``terms`` (term) stand outside protected values.

    A filter picks the texts and terms, so a few others may be among them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(collect_filter(terms.select(F.col("term").alias("key"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for k, text in enumerate(values(batch["text"])):
                names = list(set(TERM.findall(text or "")))
                keys = np.fromiter(map(term_key, names), np.int64, len(names))
                hit = {names[i]: int(keys[i]) for i in np.flatnonzero(may_hold(shared.value, keys.view(np.uint64)))}
                if hit:
                    new = [(hit[t[0]], *t.span()) for t in free_terms(text, base_spans(text)) if t[0] in hit]
                    rows += new
                    at += [k] * len(new)
            if rows:
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32()))]
                yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(at)), *columns], ["key", "term", "start", "end"])

    return keyed(docs).select("key", "text").mapInArrow(search, "key long, term long, start int, end int")


def find_personal_data(
    spark: SparkSession, docs: DataFrame, min_contexts: int = 3, generalise_at: float = 0.6, remove_at: float = 0.9
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``spans``, the protected values and revealing terms in it,
    and ``key``, which only equal rows share.

    A span is (kind, start, end, remove) with ``kind`` an index of ``KINDS`` and positions in
    characters, ordered by kind and start; ``remove`` marks terms that reveal almost
    everything.  Null and empty texts have no spans; repeated rows have the same ones.
    """
    path = scratch_path(spark, "personal-data")
    examined = keyed(docs).select("doc_id", "key", struct_udf(FOUND, examine)("text").alias("f")).select("doc_id", "key", "f.*")
    examined.write.parquet(f"{path}/values")
    found = spark.read.parquet(f"{path}/values")
    disclosures(docs, found, path, min_contexts, generalise_at).write.parquet(f"{path}/revealing")
    revealing = spark.read.parquet(f"{path}/revealing")
    term = F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end", (F.col("share") >= remove_at).alias("remove"))
    terms = (
        occurrences(docs, revealing).join(revealing, "term")
        .groupBy("key").agg(F.sort_array(F.collect_set(term)).alias("terms"))
    )
    base = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(False).alias("remove")))
    return found.join(terms, "key", "left").select(
        "doc_id", "key", F.when(F.col("terms").isNull(), base).otherwise(F.concat(base, "terms")).alias("spans")
    )


def span_digest(found: DataFrame) -> DataFrame:
    """Per document the number of values of each kind, and all spans as ``kind:start:end``."""
    names = F.array(*map(F.lit, KINDS))
    text = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
    joined = lambda spans: F.array_join(F.transform(spans, text), ",")
    is_term = F.lit(KINDS.index("term"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:-1])),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < is_term)), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def sanitised(text: str | None, spans: list[dict] | None) -> tuple[str | None]:
    """The text with every span replaced by its kind, or removed."""
    if not spans or text is None:
        return (text,)
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += text[at : span["start"]], "" if span["remove"] else f"<{KINDS[span['kind']].upper()}>"
        at = max(at, span["end"])
    return ("".join(out) + text[at:],)


def sanitise(spark: SparkSession, docs: DataFrame, **limits) -> DataFrame:
    """The documents with personal data and revealing terms taken out of their text.

    All columns stay, and so do all rows, repeated ones too.  Texts without such data are as they were.
    """
    found = find_personal_data(spark, docs, **limits).where(F.size("spans") > 0).dropDuplicates(["key"])
    row = F.struct(*docs.columns).alias("row")
    joined = docs.select(row, F.xxhash64("doc_id", "text").alias("key")).join(found.select("key", "spans"), "key", "left")
    clean = struct_udf("text string", sanitised)("row.text", "spans").getField("text")
    return joined.withColumn("clean", clean).select(*[F.col("clean" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])
