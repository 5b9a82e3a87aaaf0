"""Brute-force DuckDB statements of what the batch queries return, used as test oracles.

They run over the raw tables registered as views under their own names (``ais_reports``,
``report_feed``, ``watch_areas``, ``incident_labels``).  They share no design with the
Spark plans: tracks are plain windows over the whole vessel, and the proximity join is a
band join on time with the distance as a filter, without any buckets.  Timestamps are
naive UTC; distances and thresholds use the same double arithmetic as the Spark code.
"""

from __future__ import annotations


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    root = (
        f"sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    # A CASE, not least(): DuckDB's least() skips NULL arguments.
    return f"(2 * 6371.0088 * asin(CASE WHEN {root} > 1.0 THEN 1.0 ELSE {root} END))"


_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, {_NUM}) AND isfinite(TRY_CAST({col} AS DOUBLE)) "
        f"THEN TRY_CAST({col} AS DOUBLE) END"
    )


_TRACK_ORDER = "ts ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST, sog ASC NULLS FIRST, cog ASC NULLS FIRST, name ASC NULLS FIRST"

# Typed fixes of the raw report rows.
PARSED_CTE = f"""
parsed AS (
  SELECT mobile_type,
         CASE WHEN regexp_matches(mmsi, '^[+-]?[0-9]+$') THEN TRY_CAST(mmsi AS BIGINT) END AS mmsi,
         {_num('latitude')} AS lat,
         {_num('longitude')} AS lon,
         nav_status,
         {_num('sog')} AS sog,
         {_num('cog')} AS cog,
         heading, name, ship_type,
         CASE WHEN regexp_matches(report_time, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
              THEN try_strptime(report_time, '%d/%m/%Y %H:%M:%S') END AS ts
  FROM ais_reports
)"""

_BOX = (
    "lat BETWEEN 55.225 - 92.6::DOUBLE / 111.32 AND 55.225 + 92.6::DOUBLE / 111.32 "
    "AND lon BETWEEN 14.245 - 92.6::DOUBLE / (111.32 * cos(radians(55.225))) "
    "AND 14.245 + 92.6::DOUBLE / (111.32 * cos(radians(55.225)))"
)

# Cleaning stages with the default parameters.
CLEANING_CTES = (
    PARSED_CTE
    + f""",
valid AS (
  SELECT * FROM parsed
  WHERE ts IS NOT NULL AND mmsi > 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND NOT (lat = 0 AND lon = 0)
    AND (mobile_type IS NULL OR mobile_type IN ('Class A', 'Class B'))
),
in_period AS (
  SELECT * FROM valid WHERE ts >= TIMESTAMP '2021-12-01 00:00:00' AND ts <= TIMESTAMP '2021-12-31 23:59:59'
),
in_box AS (SELECT * FROM in_period WHERE {_BOX}),
in_radius AS (
  SELECT * FROM (SELECT *, {_haversine('lat', 'lon', '55.225', '14.245')} AS dist_center_km FROM in_box)
  WHERE dist_center_km <= 92.6
),
with_prev AS (
  SELECT *,
         lag(ts) OVER w AS p_ts, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon
  FROM in_radius WINDOW w AS (PARTITION BY mmsi ORDER BY {_TRACK_ORDER})
),
implied AS (
  SELECT *,
         CAST(epoch(ts) - epoch(p_ts) AS BIGINT) AS dt_prev_s,
         {_haversine('p_lat', 'p_lon', 'lat', 'lon')} AS dist_prev_km
  FROM with_prev
),
implied_kn AS (
  SELECT *, CASE WHEN dt_prev_s IS NULL OR dt_prev_s = 0 THEN 0.0
                 ELSE (dist_prev_km / 1.852) / (dt_prev_s / 3600.0) END AS implied_kn
  FROM implied
),
cleaned AS (
  SELECT mobile_type, mmsi, lat, lon, nav_status, sog, cog, heading, name, ship_type, ts, dist_center_km
  FROM implied_kn WHERE implied_kn <= 60
)"""
)

# Detection stages on top of the cleaned fixes.
DETECTION_CTES = (
    CLEANING_CTES
    + f""",
not_service AS (
  SELECT * FROM cleaned
  WHERE name IS NULL OR NOT (upper(name) LIKE '%RESCUE%' OR upper(name) LIKE '%KBV%'
        OR upper(name) LIKE '%SVITZER%' OR upper(name) LIKE '%PILOT%' OR upper(name) LIKE '%SAR%')
),
moving AS (SELECT * FROM not_service WHERE sog BETWEEN 1.0 AND 45.0),
feat0 AS (
  SELECT *, lag(ts) OVER w AS p_ts, lag(sog) OVER w AS p_sog, lag(cog) OVER w AS p_cog,
         row_number() OVER (PARTITION BY mmsi ORDER BY {_TRACK_ORDER.replace('ASC NULLS FIRST', 'DESC NULLS LAST')}) AS rn_desc
  FROM moving WINDOW w AS (PARTITION BY mmsi ORDER BY {_TRACK_ORDER})
),
featured AS (
  SELECT mmsi, ts, lat, lon, sog, cog,
         round(sog - p_sog, 2) AS delta_sog,
         coalesce(round(CASE WHEN abs(cog - p_cog) > 180 THEN 360 - abs(cog - p_cog) ELSE abs(cog - p_cog) END, 2), 0.0) AS delta_cog,
         CAST(epoch(ts) - epoch(p_ts) AS BIGINT) AS report_interval_sec,
         CASE WHEN rn_desc = 1 THEN 1 ELSE 0 END AS is_last_signal
  FROM feat0
),
candidates AS (
  SELECT * FROM (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS ts_a, b.ts AS ts_b,
           a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
           1000 * {_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS dist_m,
           CAST(abs(epoch(a.ts) - epoch(b.ts)) AS BIGINT) AS dt_sec,
           a.delta_sog AS delta_sog_a, b.delta_sog AS delta_sog_b,
           a.delta_cog AS delta_cog_a, b.delta_cog AS delta_cog_b,
           a.report_interval_sec AS report_interval_a,
           a.is_last_signal AS is_last_a, b.is_last_signal AS is_last_b
    FROM featured a JOIN featured b
      ON a.mmsi < b.mmsi
     AND b.ts BETWEEN a.ts - INTERVAL 30 SECOND AND a.ts + INTERVAL 30 SECOND
  ) WHERE dist_m <= 150
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b, ts_a, ts_b ORDER BY
        dist_m ASC NULLS FIRST, lat_a ASC NULLS FIRST, lon_a ASC NULLS FIRST, lat_b ASC NULLS FIRST,
        lon_b ASC NULLS FIRST, delta_sog_a ASC NULLS FIRST, delta_sog_b ASC NULLS FIRST,
        delta_cog_a ASC NULLS FIRST, delta_cog_b ASC NULLS FIRST, report_interval_a ASC NULLS FIRST,
        is_last_a ASC NULLS FIRST, is_last_b ASC NULLS FIRST) AS rn
    FROM candidates) WHERE rn = 1
),
scored AS (
  SELECT *,
         CASE WHEN dist_m <= 20 THEN 50 WHEN dist_m <= 50 THEN 30 ELSE 10 END AS score_distance,
         CASE WHEN greatest(coalesce(delta_cog_a, 0), coalesce(delta_cog_b, 0)) > 30 THEN 40
              WHEN greatest(coalesce(delta_cog_a, 0), coalesce(delta_cog_b, 0)) > 15 THEN 20 ELSE 0 END AS score_course,
         CASE WHEN least(coalesce(delta_sog_a, 0), coalesce(delta_sog_b, 0)) <= -2 THEN 30
              WHEN greatest(coalesce(delta_sog_a, 0), coalesce(delta_sog_b, 0)) >= 2 THEN 15 ELSE 0 END AS score_speed,
         CASE WHEN report_interval_a > 120 THEN -30 ELSE 0 END AS score_sparse,
         CASE WHEN is_last_a = 1 OR is_last_b = 1 THEN 100 ELSE 0 END AS score_last_signal
  FROM deduped
),
scored2 AS (
  SELECT *, score_distance + score_course + score_speed + score_sparse + score_last_signal AS danger_score,
         CAST(floor(dist_m * 1000 + 0.5) AS BIGINT) AS mm
  FROM scored
),
closest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY mm, ts_a, ts_b) AS rn FROM scored2
  ) WHERE rn = 1
),
located AS (
  SELECT *, (lat_a + lat_b) / 2 AS collision_lat, (lon_a + lon_b) / 2 AS collision_lon,
         least(ts_a, ts_b) AS collision_ts
  FROM closest
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY danger_score DESC, mm, mmsi_a, mmsi_b) AS INTEGER) AS rank
  FROM located
),
names AS (
  SELECT mmsi, vessel_name FROM (
    SELECT mmsi, trim(name) AS vessel_name,
           row_number() OVER (PARTITION BY mmsi ORDER BY {_TRACK_ORDER}) AS rn
    FROM cleaned WHERE trim(name) <> ''
  ) WHERE rn = 1
)"""
)


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"


PARSE_FIELDS_SQL = _with(PARSED_CTE, "SELECT * FROM parsed")

CLEAN_FIXES_SQL = _with(CLEANING_CTES, "SELECT * FROM cleaned")

CLEANED_COUNT_SQL = _with(CLEANING_CTES, "SELECT count(*) AS n_cleaned FROM cleaned")

IMPLIED_SPEED_SQL = _with(CLEANING_CTES, "SELECT mmsi, ts, lat, lon, dt_prev_s, dist_prev_km, implied_kn FROM implied_kn")

MOVING_SQL = _with(DETECTION_CTES, "SELECT * FROM moving")

FEATURED_SQL = _with(DETECTION_CTES, "SELECT * FROM featured")

PROXIMITY_JOIN_SQL = _with(DETECTION_CTES, "SELECT * FROM candidates")

DEDUPE_CANDIDATES_SQL = _with(DETECTION_CTES, "SELECT * FROM deduped")

DANGER_SCORE_SQL = _with(
    DETECTION_CTES,
    "SELECT mmsi_a, mmsi_b, ts_a, ts_b, score_distance, score_course, score_speed, score_sparse, "
    "score_last_signal, danger_score FROM scored2",
)

CLOSEST_APPROACH_SQL = _with(DETECTION_CTES, "SELECT * EXCLUDE (mm) FROM closest")

DETECT_ENCOUNTERS_SQL = _with(
    DETECTION_CTES,
    "SELECT mmsi_a, mmsi_b, ts_a, ts_b, dist_m, dt_sec, score_distance, score_course, score_speed, "
    "score_sparse, score_last_signal, danger_score, collision_lat, collision_lon, collision_ts, rank FROM ranked",
)

RANK_EVENTS_SQL = _with(
    DETECTION_CTES,
    "SELECT rank, mmsi_a, mmsi_b, danger_score, dist_m, collision_ts, collision_lat, collision_lon FROM ranked",
)

TOP_EVENTS_SQL = _with(
    DETECTION_CTES,
    "SELECT rank, mmsi_a, mmsi_b, danger_score, dist_m, collision_ts, collision_lat, collision_lon "
    "FROM ranked WHERE rank <= 5",
)

RESOLVE_NAMES_SQL = _with(DETECTION_CTES, "SELECT * FROM names")

LABEL_EVENTS_SQL = _with(
    DETECTION_CTES,
    """SELECT r.rank, r.mmsi_a, r.mmsi_b, r.danger_score, r.dist_m, r.collision_ts, r.collision_lat,
           r.collision_lon, coalesce(na.vessel_name, 'UNKNOWN') AS name_a, coalesce(nb.vessel_name, 'UNKNOWN') AS name_b
    FROM ranked r LEFT JOIN names na ON na.mmsi = r.mmsi_a LEFT JOIN names nb ON nb.mmsi = r.mmsi_b
    WHERE r.rank <= 5""",
)

EVENT_TRAJECTORIES_SQL = _with(
    DETECTION_CTES,
    """SELECT r.rank, c.mmsi, c.ts, c.lat, c.lon, c.sog, c.cog
    FROM ranked r JOIN cleaned c ON c.mmsi IN (r.mmsi_a, r.mmsi_b)
     AND c.ts BETWEEN r.collision_ts - INTERVAL 600 SECOND AND r.collision_ts + INTERVAL 600 SECOND
    WHERE r.rank <= 5""",
)

_FIX_COLS = "mobile_type, mmsi, lat, lon, nav_status, sog, cog, heading, name, ship_type, ts"

SELECT_FIELDS_SQL = """SELECT report_time AS ts_raw, mobile_type, mmsi, latitude AS lat, longitude AS lon, nav_status,
       sog, cog, heading, name, ship_type FROM ais_reports
"""

VALID_POSITIONS_SQL = _with(
    PARSED_CTE,
    f"""SELECT {_FIX_COLS} FROM parsed WHERE ts IS NOT NULL AND mmsi > 0 AND lat BETWEEN -90 AND 90
    AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)""",
)

MOBILE_CLASS_FILTER_SQL = _with(
    PARSED_CTE, f"SELECT {_FIX_COLS} FROM parsed WHERE mobile_type IS NULL OR mobile_type IN ('Class A', 'Class B')"
)

TIME_RANGE_FILTER_SQL = _with(
    PARSED_CTE,
    f"SELECT {_FIX_COLS} FROM parsed WHERE ts >= TIMESTAMP '2021-12-01 00:00:00' AND ts <= TIMESTAMP '2021-12-31 23:59:59'",
)

BBOX_FILTER_SQL = _with(
    PARSED_CTE,
    f"""SELECT {_FIX_COLS} FROM parsed WHERE ts IS NOT NULL AND mmsi > 0 AND lat BETWEEN -90 AND 90
    AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0) AND {_BOX}""",
)

RADIUS_FILTER_SQL = _with(
    PARSED_CTE,
    f"""SELECT * FROM (
      SELECT {_FIX_COLS}, {_haversine('lat', 'lon', '55.225', '14.245')} AS dist_center_km FROM parsed
      WHERE ts IS NOT NULL AND mmsi > 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
        AND NOT (lat = 0 AND lon = 0) AND {_BOX}
    ) WHERE dist_center_km <= 92.6""",
)

HAVERSINE_DISTANCE_SQL = f"SELECT feed_offset, {_haversine('lat', 'lon', '55.225', '14.245')} AS dist_km FROM report_feed\n"

GPS_JUMP_FILTER_SQL = CLEAN_FIXES_SQL

MIN_FIX_FILTER_SQL = _with(
    CLEANING_CTES, "SELECT * FROM cleaned WHERE mmsi IN (SELECT mmsi FROM cleaned GROUP BY mmsi HAVING count(*) >= 10)"
)

SERVICE_VESSEL_FILTER_SQL = _with(DETECTION_CTES, "SELECT * FROM not_service")

MOVING_FILTER_SQL = MOVING_SQL

SPEED_CHANGE_SQL = _with(DETECTION_CTES, "SELECT mmsi, ts, lat, lon, sog, delta_sog FROM featured")
COURSE_CHANGE_SQL = _with(DETECTION_CTES, "SELECT mmsi, ts, lat, lon, cog, delta_cog FROM featured")
REPORT_INTERVAL_SQL = _with(DETECTION_CTES, "SELECT mmsi, ts, lat, lon, report_interval_sec FROM featured")
LAST_SIGNAL_SQL = _with(DETECTION_CTES, "SELECT mmsi, ts, lat, lon, is_last_signal FROM featured")

SPACE_TIME_BUCKETS_SQL = _with(
    DETECTION_CTES,
    """SELECT mmsi, ts, lat, lon, CAST(floor(epoch(ts) / 60) AS BIGINT) AS time_bin,
           CAST(floor((lat - 55.225) / 0.01) AS INTEGER) AS cell_lat, CAST(floor((lon - 14.245) / 0.01) AS INTEGER) AS cell_lon
    FROM moving""",
)

EVENT_LOCATION_SQL = _with(DETECTION_CTES, "SELECT mmsi_a, mmsi_b, collision_lat, collision_lon, collision_ts FROM located")

SPEED_BAND_SQL = _with(
    CLEANING_CTES,
    """SELECT mmsi, ts, sog, CASE WHEN sog IS NULL THEN 'blue' WHEN sog <= 0.1 THEN 'darkblue' WHEN sog <= 1 THEN 'red'
           WHEN sog <= 5 THEN 'orange' WHEN sog <= 12 THEN 'yellow' ELSE 'green' END AS band FROM cleaned""",
)

TRAFFIC_DENSITY_GRID_SQL = _with(
    DETECTION_CTES,
    """SELECT CAST(ts AS DATE) AS day, CAST(floor(lat / 0.1) AS INTEGER) AS grid_lat, CAST(floor(lon / 0.1) AS INTEGER) AS grid_lon,
           count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels FROM moving GROUP BY ALL""",
)

VESSEL_DAILY_STATS_SQL = _with(
    CLEANING_CTES,
    f""", d AS (
      SELECT *, CAST(ts AS DATE) AS day,
             lag(ts) OVER w AS q_ts, lag(lat) OVER w AS q_lat, lag(lon) OVER w AS q_lon
      FROM cleaned WINDOW w AS (PARTITION BY mmsi, CAST(ts AS DATE) ORDER BY {_TRACK_ORDER})
    )
    SELECT mmsi, day, count(*) AS n_fixes,
           sum(coalesce({_haversine('q_lat', 'q_lon', 'lat', 'lon')}, 0.0)) AS distance_km,
           avg(sog) AS mean_sog, max(sog) AS max_sog, max(CAST(epoch(ts) - epoch(q_ts) AS BIGINT)) AS max_gap_s,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM d GROUP BY mmsi, day""",
).replace("cleaned AS (", "cleaned AS (", 1).replace(")\n, d AS", "),\nd AS")

REPORTING_GAPS_SQL = _with(
    CLEANING_CTES,
    f""", g AS (
      SELECT *, lag(ts) OVER w AS q_ts, lag(lat) OVER w AS q_lat, lag(lon) OVER w AS q_lon
      FROM cleaned WINDOW w AS (PARTITION BY mmsi ORDER BY {_TRACK_ORDER})
    )
    SELECT mmsi, q_ts AS gap_start, ts AS gap_end, CAST(epoch(ts) - epoch(q_ts) AS BIGINT) AS gap_s,
           q_lat AS start_lat, q_lon AS start_lon, lat AS end_lat, lon AS end_lon,
           {_haversine('q_lat', 'q_lon', 'lat', 'lon')} AS gap_km
    FROM g WHERE epoch(ts) - epoch(q_ts) > 600""",
).replace(")\n, g AS", "),\ng AS")

PORT_STAYS_SQL = _with(
    CLEANING_CTES,
    f""", s0 AS (
      SELECT *, lag(ts) OVER w AS q_ts, lag(sog) OVER w AS q_sog
      FROM cleaned WHERE sog IS NOT NULL WINDOW w AS (PARTITION BY mmsi ORDER BY {_TRACK_ORDER})
    ),
    s1 AS (
      SELECT *, sog < 0.5 AS slow,
             CASE WHEN sog < 0.5 AND NOT (q_ts IS NOT NULL AND q_sog < 0.5 AND epoch(ts) - epoch(q_ts) <= 3600) THEN 1 ELSE 0 END AS start
      FROM s0
    ),
    s2 AS (SELECT *, sum(start) OVER (PARTITION BY mmsi ORDER BY {_TRACK_ORDER} ROWS UNBOUNDED PRECEDING) AS run FROM s1)
    SELECT mmsi, min(ts) AS stay_start, max(ts) AS stay_end, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_s,
           count(*) AS n_fixes, avg(lat) AS mean_lat, avg(lon) AS mean_lon
    FROM s2 WHERE slow GROUP BY mmsi, run HAVING epoch(max(ts)) - epoch(min(ts)) >= 1800""",
).replace(")\n, s0 AS", "),\ns0 AS")

DUPLICATE_REPORT_AUDIT_SQL = _with(
    PARSED_CTE,
    f"""SELECT mmsi, ts, count(*) AS n_rows, count(DISTINCT (lat, lon)) AS n_positions,
           count(*) - count(DISTINCT ({_FIX_COLS})) AS n_exact_repeats
    FROM parsed WHERE mmsi IS NOT NULL AND ts IS NOT NULL GROUP BY mmsi, ts HAVING count(*) > 1""",
)

NAME_HISTORY_SQL = _with(
    CLEANING_CTES,
    """SELECT mmsi, upper(trim(name)) AS name, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS n_fixes
    FROM cleaned WHERE trim(name) <> '' GROUP BY mmsi, upper(trim(name))""",
)

CLEANING_STAGE_COUNTS_SQL = _with(
    DETECTION_CTES,
    """SELECT * FROM (VALUES (1, 'parsed', (SELECT count(*) FROM parsed)), (2, 'valid', (SELECT count(*) FROM valid)),
        (3, 'in_period', (SELECT count(*) FROM in_period)), (4, 'in_box', (SELECT count(*) FROM in_box)),
        (5, 'in_radius', (SELECT count(*) FROM in_radius)), (6, 'cleaned', (SELECT count(*) FROM cleaned)),
        (7, 'not_service', (SELECT count(*) FROM not_service)), (8, 'moving', (SELECT count(*) FROM moving)),
        (9, 'candidates', (SELECT count(*) FROM deduped)), (10, 'events', (SELECT count(*) FROM closest)))
      AS t(stage_no, stage, n_rows)""",
)

ENCOUNTER_HOTSPOTS_SQL = _with(
    DETECTION_CTES,
    """SELECT CAST(floor(collision_lat / 0.1) AS INTEGER) AS grid_lat, CAST(floor(collision_lon / 0.1) AS INTEGER) AS grid_lon,
           count(*) AS n_events, max(danger_score) AS max_score, min(dist_m) AS min_dist_m, avg(danger_score) AS mean_score
    FROM located GROUP BY ALL""",
)

VESSEL_ENCOUNTER_SUMMARY_SQL = _with(
    DETECTION_CTES,
    """, sides AS (SELECT mmsi_a AS mmsi, danger_score, dist_m, collision_ts FROM located
                   UNION ALL SELECT mmsi_b, danger_score, dist_m, collision_ts FROM located)
    SELECT s.mmsi, count(*) AS n_events, max(danger_score) AS max_score, min(dist_m) AS min_dist_m,
           min(collision_ts) AS first_event_ts, any_value(n.vessel_name) AS vessel_name
    FROM sides s LEFT JOIN names n ON n.mmsi = s.mmsi GROUP BY s.mmsi""",
).replace(")\n, sides AS", "),\nsides AS")

SUSPECT_ID_EVENTS_SQL = _with(
    DETECTION_CTES,
    """, counts AS (SELECT mmsi, count(*) AS n FROM cleaned GROUP BY mmsi)
    SELECT l.mmsi_a, l.mmsi_b, l.dist_m, l.danger_score, l.collision_ts,
           coalesce(ca.n, 0) AS n_fixes_a, coalesce(cb.n, 0) AS n_fixes_b
    FROM located l LEFT JOIN counts ca ON ca.mmsi = l.mmsi_a LEFT JOIN counts cb ON cb.mmsi = l.mmsi_b
    WHERE coalesce(ca.n, 0) < 10 OR coalesce(cb.n, 0) < 10""",
).replace(")\n, counts AS", "),\ncounts AS")

ENCOUNTER_CONTACT_PERIODS_SQL = _with(
    DETECTION_CTES,
    """SELECT mmsi_a, mmsi_b, min(least(ts_a, ts_b)) AS first_contact, max(greatest(ts_a, ts_b)) AS last_contact,
           CAST(epoch(max(greatest(ts_a, ts_b))) - epoch(min(least(ts_a, ts_b))) AS BIGINT) AS contact_s,
           count(*) AS n_candidates, min(dist_m) AS min_dist_m
    FROM deduped GROUP BY mmsi_a, mmsi_b""",
)

INCIDENT_EVENT_MATCH_SQL = _with(
    DETECTION_CTES,
    """SELECT i.incident_id, l.mmsi_a IS NOT NULL AS event_found, l.dist_m, l.danger_score,
           CAST(epoch(l.collision_ts) - epoch(i.reported_ts) AS BIGINT) AS time_diff_s
    FROM incident_labels i LEFT JOIN located l
      ON i.mmsi_2 IS NOT NULL AND l.mmsi_a = least(i.mmsi_1, i.mmsi_2) AND l.mmsi_b = greatest(i.mmsi_1, i.mmsi_2)
     AND abs(epoch(l.collision_ts) - epoch(i.reported_ts)) <= 3600""",
)
