"""Hard negatives against all scores, and the curve and bounds they rest on."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from keelpath.llm import hard_negatives
from keelpath.llm.hard_negatives import Anchors, hilbert_keys, mine_negatives, needed, usable, vector_blocks

SCHEMA = "vec_id long, label int, embedding array<float>"


def expected(rows: list[tuple]) -> list[tuple]:
    finite = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    whole = lambda v: np.floor(np.array([*v, *[0] * (8 - len(v))], np.float32).astype(float) * 256).astype(int)
    rows = [(i, label, tuple(whole(v).tolist())) for i, label, v in rows if i is not None and label is not None and finite(v)]
    rows, out = sorted(set(rows)), []
    for a, label, v in rows:
        if a % 100:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a)
        for p_score, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, -s) for s, n, other in scored if other != label and 80 * -p_score <= 100 * -s <= 100 * -p_score]
            out += [(a, p, rank, n, -p_score, s) for rank, (n, s) in enumerate(near[:5], 1)]
    return sorted(out)


def found(df) -> list[tuple]:
    columns = "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(k, k % 3, (centres[k % 6] + draw.normal(size=8) * 0.4).tolist()) for k in range(900)]
    rows += [(k, k % 2, centres[0].tolist()) for k in range(900, 1300)]  # one vector for a third of all rows
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 8, [1.0, 2.0], [nan] * 8, [inf] * 8, [None] * 8, [-1.0] * 8]
    rows += [(1300 + 50 * k, k % 2, v) for k, v in enumerate(odd)]
    return rows + [(None, 1, [1.0] * 8), (1800, None, [1.0] * 8), (1900, 7, [0.5] * 8), rows[100], rows[100], rows[7]]


@pytest.mark.parametrize("block_rows, components", [(1024, 4_000_000), (16, 40)])
def test_negatives_equal_those_of_all_scores(spark, rows, monkeypatch, block_rows, components):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "WAVE_COMPONENTS", components)
    assert found(mine_negatives(spark, spark.createDataFrame(rows, SCHEMA).repartition(3))) == expected(rows)


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_blocks_out_of_reach_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 8)
    draw = np.random.default_rng(4)
    side = [(k, 1, ([1.0, 0.0] if k % 2 else [0.0, 1.0]) + draw.random(2).round(2).tolist()) for k in range(400)]
    taken = usable(spark.createDataFrame(side, SCHEMA), 256)
    blocks = vector_blocks(taken).cache()
    anchors = Anchors(taken.where("vec_id = 1").toArrow())
    anchors.low[:] = 60_000
    read = blocks.where(needed(blocks, spark.sparkContext.broadcast(anchors)))
    assert 0 < read.count() < blocks.count()


def test_empty_tables_and_clashing_columns(spark):
    assert found(mine_negatives(spark, spark.createDataFrame([], SCHEMA))) == []
    clashing = SCHEMA + ", vector string, place int, block int, score int"
    rows = [(k, k % 2, [1.0, k / 8], "x", 0, 0, 0) for k in range(6)]
    assert found(mine_negatives(spark, spark.createDataFrame(rows, clashing))) == expected([r[:3] for r in rows])
