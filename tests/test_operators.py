"""Boundary cases of the operators on small tables built here.

All vessel ids, names, positions and times below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from keelpath.functions.geo import haversine_km
from keelpath.operators import quality
from keelpath.operators.encounters import closest_approach, top_events, with_danger_score
from keelpath.operators.motion import gps_jump_filter, with_implied_speed, with_motion_features
from keelpath.operators.proximity import proximity_join
from keelpath.operators.trajectories import event_trajectories, speed_band
from keelpath.params import Report
from keelpath.sources.reports import FIX_SCHEMA, parse_fields, select_fields

UTC = dt.timezone.utc
T0 = dt.datetime(2021, 12, 13, 2, 0, 0, tzinfo=UTC)


def fix(mmsi=219000001, ts=T0, lat=55.225, lon=14.245, sog=10.0, cog=90.0, name="VESSEL", mobile="Class A"):
    return (mobile, mmsi, lat, lon, "Under way using engine", sog, cog, "90", name, "Cargo", ts)


def fixes(spark, rows):
    return spark.createDataFrame(rows, FIX_SCHEMA)


def test_haversine_reference_values(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, 180.0), (0.0, 179.9995, 0.0, -179.9995), (55.225, 14.245, 55.235, 14.245), (None, 0.0, 1.0, 0.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111.195080, abs=1e-6)
    assert got[1] == pytest.approx(20015.114442, abs=1e-6)
    assert got[2] == pytest.approx(0.111195, abs=1e-6)
    assert got[3] == pytest.approx(1.111951, abs=1e-6)
    assert got[4] is None


def test_parse_fields_never_fails(spark):
    cols = "ts_raw string, mobile_type string, mmsi string, lat string, lon string, nav_status string, sog string, cog string, heading string, name string, ship_type string"
    rows = [
        ("13/12/2021 02:27:29", "Class A", "002190071", "55.2231", "14.2", "x", "8.6", "NaN", "511", " A ", "Cargo"),
        ("31/02/2021 00:00:00", None, "abc", "57,8794", "1d", None, "Infinity", " 12 ", None, None, None),
        ("junk", None, "", "", "14", None, "102.3", "360", None, None, None),
        ("13/12/2021 02:27", None, "99999999999999999999", "91", "181", None, None, None, None, None, None),
    ]
    out = parse_fields(spark.createDataFrame(rows, cols)).collect()
    assert out[0]["ts"] is not None and out[0]["mmsi"] == 2190071 and out[0]["cog"] is None and out[0]["name"] == " A "
    assert out[1]["ts"] is None and out[1]["mmsi"] is None and out[1]["lat"] is None and out[1]["lon"] is None
    assert out[1]["sog"] is None and out[1]["cog"] is None
    assert out[2]["ts"] is None and out[2]["sog"] == 102.3 and out[2]["cog"] == 360.0
    assert out[3]["ts"] is None and out[3]["mmsi"] is None and out[3]["lat"] == 91.0 and out[3]["lon"] == 181.0


def test_parsed_time_is_utc_in_any_session_zone(spark):
    prior = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        cols = "ts_raw string, mobile_type string, mmsi string, lat string, lon string, nav_status string, sog string, cog string, heading string, name string, ship_type string"
        df = parse_fields(spark.createDataFrame([("13/12/2021 02:27:29",) + (None,) * 10], cols))
        assert df.select(F.unix_seconds("ts")).first()[0] == 1639362449
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)


def test_select_fields_keeps_text(spark):
    from keelpath.sources.reports import REPORT_COLUMNS

    row = {c: f" {c} " for c in REPORT_COLUMNS}
    df = spark.createDataFrame([Row(**row)])
    out = select_fields(df).first()
    assert out["ts_raw"] == " report_time " and out["lat"] == " latitude " and len(out) == 11


def test_valid_positions_and_classes(spark):
    rows = [
        fix(lat=91.0, lon=181.0),
        fix(lat=0.0, lon=0.0),
        fix(mmsi=0),
        fix(mmsi=None),
        fix(ts=None),
        fix(lat=0.0, lon=14.0),
        fix(lat=90.0, lon=180.0),
    ]
    kept = quality.valid_positions(fixes(spark, rows)).collect()
    assert sorted((r["lat"], r["lon"]) for r in kept) == [(0.0, 14.0), (90.0, 180.0)]
    classes = [fix(mobile=m) for m in ("Class B", None, "Base Station", "class A")]
    kept = quality.mobile_class_filter(fixes(spark, classes)).collect()
    assert [r["mobile_type"] for r in kept] == ["Class B", None]


def test_time_range_edges(spark):
    times = [
        dt.datetime(2021, 11, 30, 23, 59, 59, tzinfo=UTC),
        dt.datetime(2021, 12, 1, 0, 0, 0, tzinfo=UTC),
        dt.datetime(2021, 12, 31, 23, 59, 59, tzinfo=UTC),
        dt.datetime(2022, 1, 1, 0, 0, 0, tzinfo=UTC),
    ]
    kept = quality.time_range_filter(fixes(spark, [fix(ts=t) for t in times])).select(F.unix_seconds("ts")).collect()
    assert [r[0] for r in kept] == [int(times[1].timestamp()), int(times[2].timestamp())]


def test_box_and_circle(spark):
    rows = [fix(lat=56.05, lon=14.245), fix(lat=56.0, lon=15.6), fix(lat=56.0573, lon=14.245)]
    boxed = quality.bbox_filter(fixes(spark, rows))
    assert sorted(r["lat"] for r in boxed.collect()) == [56.0, 56.05]
    circle = quality.radius_filter(boxed).collect()
    assert [r["lat"] for r in circle] == [56.05]
    assert circle[0]["dist_center_km"] == pytest.approx(91.74, abs=0.01)


def test_service_and_moving(spark):
    rows = [fix(name="Pilot 5"), fix(name="CAESAR"), fix(name=None), fix(name="Ærø Rescue"), fix(name="ALPHA")]
    kept = quality.service_vessel_filter(fixes(spark, rows)).collect()
    assert sorted(str(r["name"]) for r in kept) == ["ALPHA", "None"]
    speeds = [fix(sog=s) for s in (0.9, 1.0, 45.0, 45.1, None)]
    assert sorted(r["sog"] for r in quality.moving_filter(fixes(spark, speeds)).collect()) == [1.0, 45.0]


def _track(spark, lats, step_s=10, mmsi=219000001):
    return fixes(spark, [fix(mmsi=mmsi, ts=T0 + dt.timedelta(seconds=i * step_s), lat=lat) for i, lat in enumerate(lats)])


@pytest.mark.parametrize(
    "lats,kept",
    [
        ([55.225, 55.275, 55.2251, 55.2252], [55.225, 55.2252]),
        ([55.225, 55.275, 55.275, 55.2251], [55.225, 55.275]),
    ],
)
def test_gps_jumps_one_pass(spark, lats, kept):
    out = gps_jump_filter(_track(spark, lats)).orderBy("ts").collect()
    assert [r["lat"] for r in out] == kept


def test_implied_speed_limits(spark):
    one = fixes(spark, [fix(ts=T0, lat=55.0), fix(ts=T0 + dt.timedelta(seconds=1), lat=55.0003)])
    two = fixes(spark, [fix(ts=T0, lat=55.0), fix(ts=T0 + dt.timedelta(seconds=2), lat=55.0003)])
    k1 = with_implied_speed(one).orderBy("ts").collect()[1]["implied_kn"]
    k2 = with_implied_speed(two).orderBy("ts").collect()[1]["implied_kn"]
    assert k1 == pytest.approx(64.8, abs=0.05) and k2 == pytest.approx(32.4, abs=0.05)
    same_time = fixes(spark, [fix(ts=T0, lat=55.0), fix(ts=T0, lat=55.05)])
    assert gps_jump_filter(same_time).count() == 2


def test_motion_features(spark):
    single = with_motion_features(fixes(spark, [fix()])).first()
    assert single["delta_sog"] is None and single["delta_cog"] == 0.0
    assert single["report_interval_sec"] is None and single["is_last_signal"] == 1
    courses = [350.0, 10.0, 10.0, 190.0, None, 90.0]
    rows = [fix(ts=T0 + dt.timedelta(seconds=10 * i), cog=c) for i, c in enumerate(courses)]
    out = with_motion_features(fixes(spark, rows)).orderBy("ts").collect()
    assert [r["delta_cog"] for r in out] == [0.0, 20.0, 0.0, 180.0, 0.0, 0.0]
    assert [r["is_last_signal"] for r in out] == [0, 0, 0, 0, 0, 1]


def test_track_windows_cross_chunks(spark):
    # A track spread over many one-minute chunks, some empty, gives the same previous
    # fix as one window over the whole vessel.
    rows = [fix(ts=T0 + dt.timedelta(seconds=s), lat=55.0 + i * 1e-4) for i, s in enumerate([0, 5, 70, 250, 251, 900, 905])]
    out = with_motion_features(fixes(spark, rows), chunk_s=60).orderBy("ts").collect()
    assert [r["report_interval_sec"] for r in out] == [None, 5, 65, 180, 1, 649, 5]
    assert [r["is_last_signal"] for r in out] == [0, 0, 0, 0, 0, 0, 1]


def _featured(spark, rows):
    return with_motion_features(fixes(spark, rows))


def test_proximity_thresholds(spark):
    base = [fix(mmsi=1, lat=55.225), fix(mmsi=2, lat=55.2263), fix(mmsi=3, lat=55.2364)]
    pairs = proximity_join(_featured(spark, base)).collect()
    assert [(r["mmsi_a"], r["mmsi_b"]) for r in pairs] == [(1, 2)]
    assert pairs[0]["dist_m"] == pytest.approx(144.55, abs=0.01)
    far = [fix(mmsi=1, lat=55.225), fix(mmsi=2, lat=55.2264)]
    assert proximity_join(_featured(spark, far)).count() == 0
    edge = dt.datetime(2021, 12, 13, 2, 0, 50, tzinfo=UTC)
    across = [fix(mmsi=1, ts=edge), fix(mmsi=2, ts=edge + dt.timedelta(seconds=30)), fix(mmsi=3, ts=edge + dt.timedelta(seconds=61))]
    got = sorted((r["mmsi_a"], r["mmsi_b"]) for r in proximity_join(_featured(spark, across)).collect())
    assert got == [(1, 2)]
    same = [fix(mmsi=1), fix(mmsi=1, ts=T0 + dt.timedelta(seconds=5))]
    assert proximity_join(_featured(spark, same)).count() == 0


def _candidate(**kw):
    base = dict(
        mmsi_a=1, mmsi_b=2, ts_a=T0, ts_b=T0, lat_a=55.0, lon_a=14.0, lat_b=55.0, lon_b=14.0, dist_m=100.0, dt_sec=0,
        delta_sog_a=0.0, delta_sog_b=0.0, delta_cog_a=0.0, delta_cog_b=0.0, report_interval_a=10, is_last_a=0, is_last_b=0,
    )
    base.update(kw)
    return Row(**base)


def _scores(spark, cands, col):
    return [r[col] for r in with_danger_score(spark.createDataFrame(cands)).collect()]


def test_score_cut_points(spark):
    assert _scores(spark, [_candidate(dist_m=d) for d in (20.0, 20.01, 50.0, 50.01)], "score_distance") == [50, 30, 30, 10]
    assert _scores(spark, [_candidate(delta_cog_b=c) for c in (15.0, 15.01, 30.0, 30.01)], "score_course") == [0, 20, 20, 40]
    speed = [_candidate(delta_sog_a=-2.0, delta_sog_b=3.0), _candidate(delta_sog_a=0.0, delta_sog_b=2.0), _candidate(delta_sog_a=-1.99, delta_sog_b=None)]
    assert _scores(spark, speed, "score_speed") == [30, 15, 0]
    sparse = [_candidate(report_interval_a=120), _candidate(report_interval_a=121), _candidate(report_interval_a=None)]
    assert _scores(spark, sparse, "score_sparse") == [0, -30, 0]
    assert _scores(spark, [_candidate(is_last_a=1, is_last_b=1)], "score_last_signal") == [100]


def test_closest_approach_keeps_closest_not_worst(spark):
    near = _candidate(dist_m=5.0, ts_a=T0)
    worse = _candidate(dist_m=40.0, ts_a=T0 + dt.timedelta(seconds=20), delta_cog_a=45.0, is_last_a=1)
    events = closest_approach(with_danger_score(spark.createDataFrame([near, worse]))).collect()
    assert len(events) == 1 and events[0]["dist_m"] == 5.0 and events[0]["danger_score"] == 50


def test_top_events_empty(spark):
    empty = with_danger_score(spark.createDataFrame([_candidate()])).limit(0)
    assert top_events(empty, 5).count() == 0


def test_speed_band_and_window(spark):
    df = spark.createDataFrame([(s,) for s in (0.1, 1.0, 5.0, 12.0, 12.1, None)], "sog double")
    assert [r[0] for r in df.select(speed_band(F.col("sog"))).collect()] == ["darkblue", "red", "orange", "yellow", "green", "blue"]
    event = spark.createDataFrame([Row(rank=1, mmsi_a=1, mmsi_b=2, collision_ts=T0)])
    track = fixes(spark, [fix(mmsi=1, ts=T0 + dt.timedelta(seconds=s)) for s in (-601, -600, 0, 600, 601)])
    got = event_trajectories(event, track, Report()).select(F.unix_seconds("ts") - int(T0.timestamp())).collect()
    assert sorted(r[0] for r in got) == [-600, 0, 600]


def test_min_fix_filter(spark):
    from keelpath.plans.cleaning import min_fix_filter

    many = [fix(mmsi=1, ts=T0 + dt.timedelta(minutes=30 * i)) for i in range(10)]
    few = [fix(mmsi=2, ts=T0 + dt.timedelta(minutes=i)) for i in range(9)]
    kept = min_fix_filter(quality.radius_filter(fixes(spark, many + few)), 10, chunk_s=3600)
    assert {r["mmsi"] for r in kept.collect()} == {1} and kept.count() == 10
