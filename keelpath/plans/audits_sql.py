"""Brute-force DuckDB statements of the audit queries."""

from __future__ import annotations

from keelpath.plans.reference_sql import _BOX, _TRACK_ORDER, CLEANING_CTES, DETECTION_CTES, PARSED_CTE, _haversine, _num, _with

_LINE = "src_file, report_time, mobile_type, mmsi, latitude, longitude"
_LINE_ORDER = ", ".join(f"line.{c} NULLS FIRST" for c in _LINE.split(", "))

REJECTED_REPORTS_SQL = _with(
    PARSED_CTE.replace("SELECT mobile_type,", f"SELECT struct_pack({', '.join(f'{c} := ais_reports.{c}' for c in _LINE.split(', '))}) AS line, mobile_type,", 1),
    f""", judged AS (
      SELECT *, CASE WHEN ts IS NULL THEN 'time' WHEN mmsi IS NULL OR mmsi <= 0 THEN 'id'
        WHEN NOT coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0), false) THEN 'position'
        WHEN mobile_type NOT IN ('Class A', 'Class B') THEN 'class'
        WHEN ts < TIMESTAMP '2021-12-01 00:00:00' OR ts > TIMESTAMP '2021-12-31 23:59:59' THEN 'period'
        WHEN NOT ({_BOX}) OR {_haversine('lat', 'lon', '55.225', '14.245')} > 92.6 THEN 'area' END AS reason
      FROM parsed
    ),
    tracks AS (
      SELECT *, lag(ts) OVER w AS p_ts, {_haversine('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')} AS km
      FROM judged WHERE reason IS NULL WINDOW w AS (PARTITION BY mmsi ORDER BY {_TRACK_ORDER}, {_LINE_ORDER})
    )
    SELECT reason, line.* FROM judged WHERE reason IS NOT NULL
    UNION ALL SELECT 'jump', line.* FROM tracks WHERE ts > p_ts AND (km / 1.852) / ((epoch(ts) - epoch(p_ts)) / 3600.0) > 60""",
)

FEED_REPORT_RECONCILIATION_SQL = _with(
    PARSED_CTE,
    f""", real AS (
      SELECT * FROM parsed WHERE ts IS NOT NULL AND mmsi > 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
        AND NOT (lat = 0 AND lon = 0) AND (mobile_type IS NULL OR mobile_type IN ('Class A', 'Class B'))
    ),
    fed AS (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY feed_offset) AS nth FROM report_feed
        WHERE ts IS NOT NULL AND mmsi > 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)) WHERE nth = 1
    ),
    keys AS (SELECT mmsi, CAST(ts AS TIMESTAMP) AS ts FROM fed UNION SELECT mmsi, ts FROM real),
    judged AS (
      SELECT k.mmsi, k.ts, f.mmsi IS NOT NULL AS in_feed,
             EXISTS (SELECT 1 FROM real r WHERE r.mmsi = k.mmsi AND r.ts = k.ts) AS in_reports,
             (SELECT min(1000 * {_haversine('f.lat', 'f.lon', 'r.lat', 'r.lon')}) FROM real r WHERE r.mmsi = k.mmsi AND r.ts = k.ts) AS d
      FROM keys k LEFT JOIN fed f ON f.mmsi = k.mmsi AND f.ts = k.ts
    )
    SELECT mmsi, CAST(ts AS DATE) AS day, count(*) FILTER (in_feed AND in_reports) AS n_both, count(*) FILTER (in_feed AND NOT in_reports) AS n_feed_only,
           count(*) FILTER (NOT in_feed) AS n_reports_only, max(d) FILTER (in_feed) AS max_diff_m
    FROM judged GROUP BY ALL""",
)

VESSEL_TRIPS_SQL = _with(
    CLEANING_CTES,
    f""", sailing AS (
      SELECT *, row_number() OVER w AS nth, epoch(ts) - epoch(lag(ts) OVER w) AS gap,
             {_haversine('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')} AS km
      FROM cleaned WHERE sog BETWEEN 1 AND 45 WINDOW w AS (PARTITION BY mmsi ORDER BY {_TRACK_ORDER})
    ),
    numbered AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 600) OVER (PARTITION BY mmsi ORDER BY nth) AS trip FROM sailing)
    SELECT mmsi, min(ts) AS trip_start, max(ts) AS trip_end, count(*) AS n_fixes, sum(CASE WHEN gap <= 600 THEN km ELSE 0 END) AS distance_km,
           arg_min(lat, nth) AS start_lat, arg_min(lon, nth) AS start_lon, arg_max(lat, nth) AS end_lat, arg_max(lon, nth) AS end_lon
    FROM numbered GROUP BY mmsi, trip HAVING min(ts) < max(ts)""",
)


def _most_frequent(value: str, name: str) -> str:
    return f"""(SELECT v FROM (SELECT {value} AS v FROM sent s WHERE s.mmsi = m.mmsi) WHERE v IS NOT NULL
      GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS {name}"""


_SIZES = {"length": "length_m", "width": "width_m", "size_a": "to_bow_m", "size_b": "to_stern_m", "size_c": "to_starboard_m", "size_d": "to_port_m"}

VESSEL_REGISTER_SQL = f"""WITH sent AS (
      SELECT * REPLACE (CASE WHEN regexp_matches(mmsi, '^[+-]?[0-9]+$') THEN TRY_CAST(mmsi AS BIGINT) END AS mmsi)
      FROM ais_reports WHERE mobile_type IS NULL OR mobile_type IN ('Class A', 'Class B')
    )
    SELECT mmsi, (SELECT count(*) FROM sent s WHERE s.mmsi = m.mmsi) AS n_reports,
      {", ".join(_most_frequent(f"CASE WHEN upper(trim({c}, ' ')) NOT IN ('', 'UNKNOWN', 'UNDEFINED') THEN upper(trim({c}, ' ')) END", c) for c in ("imo", "callsign", "ship_type"))},
      {", ".join(_most_frequent(f"CASE WHEN ({_num(c)}) >= 0 THEN {_num(c)} END", name) for c, name in _SIZES.items())}
    FROM (SELECT DISTINCT mmsi FROM sent WHERE mmsi > 0) m"""

INCIDENT_WITNESSES_SQL = _with(
    DETECTION_CTES,
    f""", placed AS (
      SELECT i.*, coalesce(i.lat BETWEEN -90 AND 90 AND i.lon BETWEEN -180 AND 180 AND NOT (i.lat = 0 AND i.lon = 0), false) AS given,
             CASE WHEN given THEN i.lat ELSE l.collision_lat END AS at_lat, CASE WHEN given THEN i.lon ELSE l.collision_lon END AS at_lon
      FROM incident_labels i LEFT JOIN located l
        ON i.mmsi_2 IS NOT NULL AND l.mmsi_a = least(i.mmsi_1, i.mmsi_2) AND l.mmsi_b = greatest(i.mmsi_1, i.mmsi_2)
       AND abs(epoch(l.collision_ts) - epoch(i.reported_ts)) <= 3600
    ),
    seen AS (
      SELECT p.incident_id, c.mmsi, c.ts AS seen_ts, {_haversine('c.lat', 'c.lon', 'p.at_lat', 'p.at_lon')} AS dist_km, floor(dist_km * 1e6 + 0.5) AS mm
      FROM placed p JOIN cleaned c ON abs(epoch(c.ts) - epoch(p.reported_ts)) <= 900
       AND c.mmsi IS DISTINCT FROM p.mmsi_1 AND c.mmsi IS DISTINCT FROM p.mmsi_2
      WHERE p.at_lat IS NOT NULL
    ),
    nearest AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY incident_id, mmsi ORDER BY mm, seen_ts, dist_km) = 1)
    SELECT incident_id, CAST(row_number() OVER (PARTITION BY incident_id ORDER BY mm, n.mmsi) AS INTEGER) AS witness_no,
           n.mmsi, vessel_name, seen_ts, dist_km
    FROM nearest n LEFT JOIN names USING (mmsi) QUALIFY witness_no <= 5""",
)
