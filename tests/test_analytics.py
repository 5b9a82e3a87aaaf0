"""Approximate and graph queries against exact answers computed another way."""

from __future__ import annotations

import os

from keelpath.plans import queries as q


def test_approx_vessels_within_five_percent(spark, sf001):
    exact = {(r["day"], r["grid_lat"], r["grid_lon"]): r["n_vessels"] for r in q.traffic_density_grid(spark, sf001).collect()}
    approx = {(r["day"], r["grid_lat"], r["grid_lon"]): r["n_vessels_est"] for r in q.approx_vessels_per_cell(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, sf001):
    moving = q.moving_filter(spark, sf001).select("ship_type", "sog").collect()
    groups: dict = {}
    for r in moving:
        groups.setdefault(r["ship_type"], []).append(r["sog"])
    for row in q.approx_speed_quantiles(spark, sf001).collect():
        values = sorted(groups[row["ship_type"]])
        n = len(values)
        assert row["n"] == n
        for p, est in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate is not a value of the group"
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_groups_equal_union_find(spark, sf001):
    events = [(r["mmsi_a"], r["mmsi_b"]) for r in q.located_events(spark, sf001).select("mmsi_a", "mmsi_b").collect()]
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in events:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict = {}
    for v in list(parent):
        members.setdefault(find(v), set()).add(v)
    got = {r["mmsi"]: r for r in q.encounter_groups(spark, sf001).collect()}
    assert set(got) == set(parent)
    for root, vessels in members.items():
        n_events = sum(1 for a, _ in events if find(a) == root)
        for v in vessels:
            assert got[v]["group_id"] == min(vessels)
            assert got[v]["group_size"] == len(vessels)
            assert got[v]["group_events"] == n_events
