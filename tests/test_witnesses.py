"""The vessels nearest to an incident, found without looking at all vessels of the time."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from keelpath.operators import witnesses

NOON = dt.datetime(2021, 12, 5, 12, tzinfo=dt.timezone.utc)


def made_up(spark, vessels: int):
    """Made-up vessels, spread evenly over two degrees across the antimeridian, and ten incidents there."""
    rng = random.Random(vessels)
    place = lambda: (55 + 2 * rng.random(), (179 + 2 * rng.random() + 180) % 360 - 180)
    fixes = [(m, NOON + dt.timedelta(seconds=m % 900), *place()) for m in range(vessels)]
    incidents = [(i, i, None, NOON + dt.timedelta(seconds=300), *place()) for i in range(10)]
    incidents = spark.createDataFrame(incidents, "incident_id long, mmsi_1 long, mmsi_2 long, reported_ts timestamp, lat double, lon double")
    return fixes, spark.createDataFrame(fixes, "mmsi long, ts timestamp, lat double, lon double"), incidents


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def test_nearest_of_all(spark):
    rows, fixes, incidents = made_up(spark, 2000)
    found = witnesses.nearest_vessels(incidents, fixes).orderBy("incident_id", "witness_no").collect()
    for i in incidents.collect():
        best = sorted((km((lat, lon), (i["lat"], i["lon"])), m) for m, _, lat, lon in rows if m != i["mmsi_1"])[:5]
        assert [r["mmsi"] for r in found if r["incident_id"] == i["incident_id"]] == [m for _, m in best]


def test_denser_traffic_is_searched_in_a_smaller_circle(spark):
    reach = {}
    for vessels in (300, 30000):
        _, fixes, incidents = made_up(spark, vessels)
        seen = witnesses._with_cells(fixes.withColumn("bin", witnesses._bin("ts", 900)))
        reach[vessels] = witnesses.surroundings(incidents, seen, 5, 900).agg(F.avg("reach_deg")).first()[0]
    assert reach[30000] < reach[300] / 3
