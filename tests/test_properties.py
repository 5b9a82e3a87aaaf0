"""Properties of the distributed operators against brute force on random input.

The random fixes are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from keelpath.operators.encounters import distance_mm
from keelpath.operators.groups import connected_components
from keelpath.operators.proximity import proximity_pairs
from keelpath.params import EARTH_RADIUS_KM, Area, Proximity

T0 = dt.datetime(2021, 12, 13, tzinfo=dt.timezone.utc)


def _haversine_m(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp = p2 - p1
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h))) * 1000


def _points(seed, centre, spread_deg, n=400):
    rng = random.Random(seed)
    pts = []
    for i in range(n):
        lat = max(-90.0, min(90.0, centre[0] + rng.uniform(-spread_deg, spread_deg)))
        lon = centre[1] + rng.uniform(-spread_deg, spread_deg) * 4
        lon = ((lon + 180.0) % 360.0) - 180.0
        pts.append((rng.randint(1, 40), T0 + dt.timedelta(seconds=rng.randint(0, 600)), lat, lon))
    return pts


SCENARIOS = [
    ("baltic", (55.225, 14.245), 0.01, Proximity()),
    ("antimeridian", (0.0, 179.9995), 0.005, Proximity(dist_tol_m=300.0, time_tol_s=45.0)),
    ("pole", (89.9985, 10.0), 0.002, Proximity(dist_tol_m=200.0)),
    ("tiny cells", (55.0, 14.0), 0.01, Proximity(bin_s=7, cell_deg=0.0007)),
    ("huge cells", (-33.9, 18.4), 0.01, Proximity(bin_s=3600, cell_deg=1.0)),
]


@pytest.mark.parametrize("name,centre,spread,prox", SCENARIOS, ids=[s[0] for s in SCENARIOS])
def test_bucketed_join_equals_brute_force(spark, name, centre, spread, prox):
    pts = _points(hash(name) % 1000, centre, spread)
    df = spark.createDataFrame(pts, "mmsi long, ts timestamp, lat double, lon double")
    got = {(r["mmsi_a"], r["ts_a"], r["lat_a"], r["lon_a"], r["mmsi_b"], r["ts_b"], r["lat_b"], r["lon_b"]) for r in proximity_pairs(df, prox, Area()).collect()}
    expected, near_edge = set(), set()
    for a in pts:
        for b in pts:
            if a[0] >= b[0] or abs((a[1] - b[1]).total_seconds()) > prox.time_tol_s:
                continue
            d = _haversine_m(a[2:], b[2:])
            key = (a[0], a[1].replace(tzinfo=None), a[2], a[3], b[0], b[1].replace(tzinfo=None), b[2], b[3])
            if abs(d - prox.dist_tol_m) < 1e-6:
                near_edge.add(key)
            elif d <= prox.dist_tol_m:
                expected.add(key)
    got = {(k[0], k[1].replace(tzinfo=None), *k[2:5], k[5].replace(tzinfo=None), *k[6:]) for k in got}
    assert expected, "scenario produced no pairs"
    assert got - near_edge == expected


def test_results_do_not_depend_on_partitioning(spark):
    pts = _points(3, (55.225, 14.245), 0.01)
    df = spark.createDataFrame(pts, "mmsi long, ts timestamp, lat double, lon double")
    one = proximity_pairs(df.repartition(1), Proximity(), Area()).select(distance_mm(F.col("dist_m"))).collect()
    many = proximity_pairs(df.repartition(7), Proximity(), Area()).select(distance_mm(F.col("dist_m"))).collect()
    assert sorted(one) == sorted(many)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a == b:
            continue
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent if any(x in e and e[0] != e[1] for e in edges)}


def test_components_of_long_chains_and_random_graphs(spark):
    rng = random.Random(7)
    # A 200-node chain numbered against its order, so labels travel the whole chain,
    # plus random sparse components, a self loop and a repeated edge.
    chain = [(1000 + 2 * i, 1000 + 2 * (i + 1)) for i in range(200)][::-1]
    scattered = [(rng.randrange(1, 300), rng.randrange(1, 300)) for _ in range(150)]
    edges = chain + scattered + [(5000, 5000), (6000, 6001), (6001, 6000)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_component_round_limit_raises_instead_of_stopping_early(spark):
    chain = [(i + 1, i) for i in range(64)]
    df = spark.createDataFrame(chain, "src long, dst long")
    with pytest.raises(RuntimeError):
        connected_components(df, max_rounds=1)
