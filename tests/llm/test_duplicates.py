"""Near duplicates and repeated strings against brute force."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from keelpath.llm.near_duplicates import connecting_links, keep_one_of_each, similar_documents
from keelpath.llm.repeats import COVER, PERIOD, remove_repeats
from tests.llm.conftest import prose


def shingle_set(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_all_pairs(spark, docs, texts):
    sets = {k: shingle_set(t) for k, t in texts.items()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low = min(group[a], group[b])
                group = {k: low if v in (group[a], group[b]) else v for k, v in group.items()}
    found = {r["doc_id"]: r for r in similar_documents(spark, docs).collect()}
    assert {k: r["component_id"] for k, r in found.items()} == group
    assert {k: r["n_shingles"] for k, r in found.items()} == {k: len(s) for k, s in sets.items()}
    assert group[1] == group[2] == 0 and group[6] == 6


def test_links_connect_the_groups_of_a_large_family():
    """Made-up sets: each lacks some members of one template, and has as many that it may share."""
    rng = np.random.default_rng(5)
    sets = []
    for _ in range(250):
        n = rng.integers(0, 30)
        sets.append(np.sort(np.r_[rng.permutation(150)[n:], 150 + rng.permutation(90)[:n]]))
    sizes = [len(s) + int(own) for s, own in zip(sets, rng.integers(0, 12, len(sets)))]
    overlap = np.array([[len(np.intersect1d(a, b, assume_unique=True)) for b in sets] for a in sets])
    similar = 100 * overlap >= 80 * (np.add.outer(sizes, sizes) - overlap)

    def groups(links) -> list[int]:
        label = list(range(len(sets)))
        for a, b in links:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
        return label

    found = list(connecting_links(sets, sizes, 80))
    assert all(similar[a, b] for a, b in found)
    assert groups(found) == groups(np.argwhere(np.triu(similar, 1)))
    # No link within a group that is connected already.
    assert len(found) == len(sets) - len(set(groups(found))) and 1 < len(set(groups(found))) < 200


def test_one_of_each_group_stays_with_its_columns(spark, docs, no_docs):
    kept = keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()}.isdisjoint({1, 2, 10})
    assert keep_one_of_each(spark, no_docs).count() == 0


def test_every_distance_is_covered():
    assert {(a - b) % PERIOD for a in COVER.tolist() for b in COVER.tolist()} == set(range(PERIOD))


@pytest.mark.parametrize("width", [400, 250])
def test_removed_bytes_equal_those_of_all_strings(spark, docs, texts, width):
    raw = {k: t.encode() for k, t in texts.items()}
    seen = Counter(t[i : i + width] for t in raw.values() for i in range(len(t) - width + 1))
    for row in remove_repeats(spark, docs, width).collect():
        text = raw[row["doc_id"]]
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if seen[text[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        kept = bytes(c for c, x in zip(text, gone) if not x)
        assert (row["n_bytes"], row["n_removed"]) == (len(text), sum(gone))
        assert row["n_spans"] == sum(x and not before for before, x in zip(b"\0" + bytes(gone), gone))
        assert row["kept_sha256"] == sha256(kept).hexdigest()


def test_no_documents_have_no_repeats(spark, no_docs):
    assert remove_repeats(spark, no_docs).count() == 0


def test_rows_may_share_an_id(spark):
    shared = prose(1, 120)
    rows = [(1, shared + prose(2, 90)), (1, shared + prose(2, 90)), (1, prose(3, 50) + shared), (2, prose(4, 50) + shared)]
    found = remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole, n = len(rows[0][1]), len(shared)
    assert sorted((r["doc_id"], r["n_removed"]) for r in found) == [(1, n), (1, whole), (1, whole), (2, n)]


@pytest.mark.parametrize(("length", "removed"), [(399, 0), (400, 400), (900, 900)])
def test_only_long_passages_are_removed(spark, length, removed):
    passage = "#" + prose(7, 300)[: length - 2] + "#"
    rows = [(k, f"{prose(10 + k, 150)}{chr(65 + k)}{passage}{chr(65 + k)}{prose(50 + k, 20 * k)}") for k in range(12)]
    found = remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r["n_removed"] for r in found} == {removed} and len(found) == 12
