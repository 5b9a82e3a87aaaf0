"""Brute-force DuckDB statements of the movement queries: no buckets, every pair in time."""

from __future__ import annotations

from keelpath.plans.reference_sql import _TRACK_ORDER, CLEANING_CTES, DETECTION_CTES, _haversine, _with


def _movements(fixes: str) -> str:
    """Straight movements (epoch seconds) that end at each distinct second of a vessel's fixes."""
    return f"""
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY {_TRACK_ORDER}) AS nth FROM {fixes}) WHERE nth = 1
),
linked AS (
  SELECT mmsi, epoch(ts) AS t1, lat AS lat1, lon AS lon1,
         lag(epoch(ts)) OVER w AS pt, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM firsts WINDOW w AS (PARTITION BY mmsi ORDER BY ts)
),
moves AS (
  SELECT mmsi, t1, lat1, lon1, CASE WHEN t1 - pt <= 120 THEN pt ELSE t1 END AS t0,
         CASE WHEN t1 - pt <= 120 THEN plat ELSE lat1 END AS lat0, CASE WHEN t1 - pt <= 120 THEN plon ELSE lon1 END AS lon0
  FROM linked
)"""


def _at(axis: str, side: str, t: str) -> str:
    first, last, t0, t1 = (f"{side}.{x}" for x in (f"{axis}0", f"{axis}1", "t0", "t1"))
    return f"({first} + ({last} - {first}) * CASE WHEN {t1} > {t0} THEN ({t} - {t0}) / ({t1} - {t0}) ELSE 0 END)"


_M = "6371008.8 * radians"

INTERPOLATED_CLOSEST_APPROACH_SQL = _with(
    DETECTION_CTES + "," + _movements("moving"),
    f""", met AS (
      SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, greatest(a.t0, b.t0) AS s, least(a.t1, b.t1) AS e,
             {_at('lat', 'a', 's')} AS as_lat, {_at('lon', 'a', 's')} AS as_lon, {_at('lat', 'b', 's')} AS bs_lat, {_at('lon', 'b', 's')} AS bs_lon,
             {_at('lat', 'a', 'e')} AS ae_lat, {_at('lon', 'a', 'e')} AS ae_lon, {_at('lat', 'b', 'e')} AS be_lat, {_at('lon', 'b', 'e')} AS be_lon
      FROM moves a JOIN moves b ON a.mmsi < b.mmsi AND a.t0 <= b.t1 AND b.t0 <= a.t1
    ),
    planes AS (
      SELECT *, {_M}(bs_lat - as_lat) AS n0, {_M}(be_lat - ae_lat) AS n1,
             {_M}(bs_lon - as_lon) * cos(radians((as_lat + bs_lat) / 2)) AS e0, {_M}(be_lon - ae_lon) * cos(radians((ae_lat + be_lat) / 2)) AS e1
      FROM met
    ),
    feet AS (
      SELECT *, greatest(0, least(1, coalesce(-(n0 * (n1 - n0) + e0 * (e1 - e0)) / nullif((n1 - n0) ** 2 + (e1 - e0) ** 2, 0), 0))) AS f FROM planes
    ),
    nearest AS (
      SELECT mmsi_a, mmsi_b, s + f * (e - s) AS t, as_lat + f * (ae_lat - as_lat) AS lat_a, as_lon + f * (ae_lon - as_lon) AS lon_a,
             bs_lat + f * (be_lat - bs_lat) AS lat_b, bs_lon + f * (be_lon - bs_lon) AS lon_b,
             1000 * {_haversine('lat_a', 'lon_a', 'lat_b', 'lon_b')} AS dist_m
      FROM feet
    )
    SELECT n.mmsi_a, n.mmsi_b, make_timestamp(CAST(round(arg_min(t, (n.dist_m, t)) * 1000000) AS BIGINT)) AS cpa_ts, min(n.dist_m) AS dist_m,
           arg_min((n.lat_a + n.lat_b) / 2, (n.dist_m, t)) AS cpa_lat, arg_min((n.lon_a + n.lon_b) / 2, (n.dist_m, t)) AS cpa_lon,
           any_value(c.dist_m) AS reported_dist_m
    FROM nearest n LEFT JOIN closest c ON c.mmsi_a = n.mmsi_a AND c.mmsi_b = n.mmsi_b
    WHERE n.dist_m <= 150 GROUP BY n.mmsi_a, n.mmsi_b""",
)

CORRUPTED_ID_OWNERS_SQL = _with(
    CLEANING_CTES
    + """,
sizes AS (SELECT mmsi, count(*) AS n FROM cleaned GROUP BY mmsi),
vessels AS (SELECT c.* FROM cleaned c JOIN sizes USING (mmsi) WHERE n >= 10),"""
    + _movements("vessels"),
    f""", asked AS (SELECT DISTINCT c.mmsi, epoch(c.ts) AS t, lat, lon FROM cleaned c JOIN sizes USING (mmsi) WHERE n < 10),
    near AS (
      SELECT DISTINCT r.mmsi, v.mmsi AS owner, r.t, r.lat, r.lon,
             1000 * {_haversine('r.lat', 'r.lon', _at('lat', 'v', 'r.t'), _at('lon', 'v', 'r.t'))} AS d
      FROM asked r JOIN moves v ON r.t BETWEEN v.t0 AND v.t1
    ),
    owners AS (
      SELECT mmsi, owner, max(d) AS d FROM (SELECT mmsi, owner, t, lat, lon, min(d) AS d FROM near WHERE d <= 150 GROUP BY ALL) n
      GROUP BY mmsi, owner HAVING count(*) = (SELECT count(*) FROM asked a WHERE a.mmsi = n.mmsi)
    )
    SELECT s.mmsi, s.n AS n_fixes, arg_min(owner, (floor(d * 1000 + 0.5), owner)) AS owner_mmsi,
           arg_min(d, (floor(d * 1000 + 0.5), owner)) AS max_dist_m
    FROM sizes s LEFT JOIN owners o ON o.mmsi = s.mmsi WHERE s.n < 10 GROUP BY s.mmsi, s.n""",
)

COLLISION_COURSE_WARNINGS_SQL = _with(
    DETECTION_CTES,
    f""", sailing AS (
      SELECT DISTINCT mmsi, epoch(ts) AS t, lat, lon, sog * 1852 / 3600 * cos(radians(cog)) AS vn, sog * 1852 / 3600 * sin(radians(cog)) AS ve
      FROM moving WHERE cog IS NOT NULL
    ),
    met AS (
      SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, greatest(a.t, b.t) AS t, b.vn - a.vn AS vn, b.ve - a.ve AS ve,
             {_M}(b.lat - a.lat) + b.vn * (greatest(a.t, b.t) - b.t) - a.vn * (greatest(a.t, b.t) - a.t) AS n,
             {_M}(b.lon - a.lon) * cos(radians((a.lat + b.lat) / 2)) + b.ve * (greatest(a.t, b.t) - b.t) - a.ve * (greatest(a.t, b.t) - a.t) AS e
      FROM sailing a JOIN sailing b ON a.mmsi < b.mmsi AND b.t BETWEEN a.t - 30 AND a.t + 30
    ),
    timed AS (SELECT *, greatest(0, least(600, coalesce(-(n * vn + e * ve) / nullif(vn ** 2 + ve ** 2, 0), 0))) AS s FROM met)
    SELECT mmsi_a, mmsi_b, CAST(make_timestamp(CAST(t * 1000000 AS BIGINT)) AS DATE) AS day,
           make_timestamp(CAST(min(t) * 1000000 AS BIGINT)) AS first_warning_ts, min(sqrt((n + s * vn) ** 2 + (e + s * ve) ** 2)) AS min_predicted_m
    FROM timed WHERE sqrt((n + s * vn) ** 2 + (e + s * ve) ** 2) <= 150 GROUP BY ALL""",
)


def _track(side: str) -> str:
    """The last fix at or before, and the first one from then on, of one vessel of the grid."""
    return f"""
      ASOF LEFT JOIN seconds p{side} ON p{side}.mmsi = g.mmsi_{side} AND g.t >= p{side}.t
      ASOF LEFT JOIN seconds n{side} ON n{side}.mmsi = g.mmsi_{side} AND g.t <= n{side}.t"""


def _state(side: str) -> str:
    p, n = f"p{side}", f"n{side}"
    known = f"({p}.t = g.t OR {n}.t - {p}.t <= 120)"
    place = lambda c: f"CASE WHEN {p}.t = g.t THEN {p}.{c} WHEN {known} THEN {p}.{c} + ({n}.{c} - {p}.{c}) * (g.t - {p}.t) / ({n}.t - {p}.t) END AS {c}_{side}"
    return ", ".join([place("lat"), place("lon"), *[f"CASE WHEN {known} THEN {p}.{c} END AS {c}_{side}" for c in ("sog", "cog")]])


ENCOUNTER_REPLAY_WINDOWS_SQL = _with(
    DETECTION_CTES,
    f""", seconds AS (
      SELECT mmsi, epoch(ts) AS t, lat, lon, sog, cog
      FROM (SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY {_TRACK_ORDER}) AS nth FROM cleaned) WHERE nth = 1
    ),
    grid AS (
      SELECT rank, mmsi_a, mmsi_b, CAST(o AS INTEGER) AS offset_s, epoch(collision_ts) + o AS t
      FROM ranked, range(-600, 601, 10) AS offsets(o)
    ),
    states AS (SELECT g.*, {_state('a')}, {_state('b')} FROM grid g {_track('a')} {_track('b')})
    SELECT * EXCLUDE (t), make_timestamp(CAST(t * 1000000 AS BIGINT)) AS ts, 1000 * {_haversine('lat_a', 'lon_a', 'lat_b', 'lon_b')} AS dist_m
    FROM states""",
)
