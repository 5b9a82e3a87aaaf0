"""DuckDB statements of what the streaming jobs hold once the whole feed has been read,
written as batch queries over the ``report_feed`` and ``watch_areas`` tables."""

from __future__ import annotations

from keelpath.plans.reference_sql import _haversine

FEED_FIXES_CTE = """
valid AS (
  SELECT * FROM report_feed
  WHERE ts IS NOT NULL AND mmsi > 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND NOT (lat = 0 AND lon = 0)
),
fixes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY feed_offset) AS rn FROM valid
  ) WHERE rn = 1
),
moving AS (SELECT * FROM fixes WHERE sog BETWEEN 1.0 AND 45.0)"""

STREAM_FEED_INGEST_SQL = f"""WITH {FEED_FIXES_CTE.strip()}
SELECT feed_offset, received_at, mmsi, ts, lat, lon, sog, cog, heading, nav_status, msg_type FROM fixes
"""

STREAM_MOTION_FEATURES_SQL = f"""WITH {FEED_FIXES_CTE.strip()},
w AS (
  SELECT *, lag(ts) OVER t AS p_ts, lag(sog) OVER t AS p_sog, lag(cog) OVER t AS p_cog,
         lag(lat) OVER t AS p_lat, lag(lon) OVER t AS p_lon
  FROM moving WINDOW t AS (PARTITION BY mmsi ORDER BY ts, feed_offset)
),
f AS (
  SELECT *, CAST(epoch(ts) - epoch(p_ts) AS BIGINT) AS dt,
         {_haversine('p_lat', 'p_lon', 'lat', 'lon')} AS km
  FROM w
)
SELECT feed_offset, mmsi, ts,
       round(sog - p_sog, 2) AS delta_sog,
       coalesce(round(CASE WHEN abs(cog - p_cog) > 180 THEN 360 - abs(cog - p_cog) ELSE abs(cog - p_cog) END, 2), 0.0) AS delta_cog,
       dt AS report_interval_sec,
       CASE WHEN dt IS NULL OR dt = 0 THEN 0.0 ELSE (km / 1.852) / (dt / 3600.0) END AS implied_kn
FROM f
"""

STREAM_PROXIMITY_ALERTS_SQL = f"""WITH {FEED_FIXES_CTE.strip()}
SELECT * FROM (
  SELECT a.feed_offset AS offset_a, b.feed_offset AS offset_b, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b,
         a.ts AS ts_a, b.ts AS ts_b, 1000 * {_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS dist_m
  FROM moving a JOIN moving b
    ON a.mmsi < b.mmsi AND b.ts BETWEEN a.ts - INTERVAL 30 SECOND AND a.ts + INTERVAL 30 SECOND
) WHERE dist_m <= 150
"""

STREAM_SILENCE_ALERTS_SQL = f"""WITH {FEED_FIXES_CTE.strip()},
times AS (SELECT DISTINCT mmsi, ts FROM fixes),
steps AS (SELECT mmsi, ts, lead(ts) OVER (PARTITION BY mmsi ORDER BY ts) AS nxt FROM times),
top AS (SELECT max(ts) AS max_ts FROM fixes)
SELECT mmsi, ts AS silent_from, nxt AS heard_again, CAST(epoch(nxt) - epoch(ts) AS BIGINT) AS gap_s
FROM steps WHERE nxt IS NOT NULL AND epoch(nxt) - epoch(ts) > 1800
UNION ALL
SELECT mmsi, ts AS silent_from, NULL AS heard_again, NULL AS gap_s
FROM steps, top WHERE nxt IS NULL AND epoch(top.max_ts) - epoch(ts) >= 1800
"""

STREAM_CELL_TRAFFIC_WINDOWS_SQL = f"""WITH {FEED_FIXES_CTE.strip()}
SELECT to_timestamp(floor(epoch(ts) / 600) * 600) AS window_start,
       CAST(floor(lat / 0.1) AS INTEGER) AS grid_lat, CAST(floor(lon / 0.1) AS INTEGER) AS grid_lon,
       count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels
FROM fixes GROUP BY ALL
"""

STREAM_AREA_ENTRIES_SQL = f"""WITH {FEED_FIXES_CTE.strip()},
marks AS (
  SELECT f.mmsi, f.ts, f.feed_offset, f.lat, f.lon, a.area_id,
         ({_haversine('f.lat', 'f.lon', 'a.center_lat', 'a.center_lon')} <= a.radius_km
          AND f.ts >= a.valid_from AND (a.valid_to IS NULL OR f.ts <= a.valid_to)) AS inside
  FROM fixes f CROSS JOIN watch_areas a
),
w AS (
  SELECT *, lag(inside) OVER (PARTITION BY area_id, mmsi ORDER BY ts, feed_offset) AS was_inside FROM marks
)
SELECT mmsi, area_id, ts AS entered_at, lat, lon, feed_offset
FROM w WHERE inside AND NOT coalesce(was_inside, false)
"""

STREAM_ENCOUNTER_RANKING_SQL = f"""WITH {FEED_FIXES_CTE.strip()},
w AS (
  SELECT *, lag(ts) OVER t AS p_ts, lag(sog) OVER t AS p_sog, lag(cog) OVER t AS p_cog,
         row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC, feed_offset DESC) AS rn_desc
  FROM moving WINDOW t AS (PARTITION BY mmsi ORDER BY ts, feed_offset)
),
feat AS (
  SELECT feed_offset, mmsi, ts, lat, lon, round(sog - p_sog, 2) AS delta_sog,
         coalesce(round(CASE WHEN abs(cog - p_cog) > 180 THEN 360 - abs(cog - p_cog) ELSE abs(cog - p_cog) END, 2), 0.0) AS delta_cog,
         CAST(epoch(ts) - epoch(p_ts) AS BIGINT) AS report_interval_sec,
         CASE WHEN rn_desc = 1 THEN 1 ELSE 0 END AS is_last
  FROM w
),
alerts AS (
  SELECT * FROM (
    SELECT a.feed_offset AS offset_a, b.feed_offset AS offset_b, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b,
           a.ts AS ts_a, b.ts AS ts_b, 1000 * {_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS dist_m
    FROM moving a JOIN moving b
      ON a.mmsi < b.mmsi AND b.ts BETWEEN a.ts - INTERVAL 30 SECOND AND a.ts + INTERVAL 30 SECOND
  ) WHERE dist_m <= 150
),
cands AS (
  SELECT al.mmsi_a, al.mmsi_b, al.ts_a, al.ts_b, fa.lat AS lat_a, fa.lon AS lon_a, fb.lat AS lat_b, fb.lon AS lon_b,
         al.dist_m, fa.delta_sog AS delta_sog_a, fb.delta_sog AS delta_sog_b, fa.delta_cog AS delta_cog_a,
         fb.delta_cog AS delta_cog_b, fa.report_interval_sec AS report_interval_a, fa.is_last AS is_last_a,
         fb.is_last AS is_last_b, CAST(floor(al.dist_m * 1000 + 0.5) AS BIGINT) AS mm
  FROM alerts al JOIN feat fa ON fa.feed_offset = al.offset_a JOIN feat fb ON fb.feed_offset = al.offset_b
),
closest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY mm, ts_a, ts_b) AS rn FROM cands
  ) WHERE rn = 1
),
scored AS (
  SELECT *,
    (CASE WHEN dist_m <= 20 THEN 50 WHEN dist_m <= 50 THEN 30 ELSE 10 END)
    + (CASE WHEN greatest(coalesce(delta_cog_a, 0), coalesce(delta_cog_b, 0)) > 30 THEN 40
            WHEN greatest(coalesce(delta_cog_a, 0), coalesce(delta_cog_b, 0)) > 15 THEN 20 ELSE 0 END)
    + (CASE WHEN least(coalesce(delta_sog_a, 0), coalesce(delta_sog_b, 0)) <= -2 THEN 30
            WHEN greatest(coalesce(delta_sog_a, 0), coalesce(delta_sog_b, 0)) >= 2 THEN 15 ELSE 0 END)
    + (CASE WHEN report_interval_a > 120 THEN -30 ELSE 0 END)
    + (CASE WHEN is_last_a = 1 OR is_last_b = 1 THEN 100 ELSE 0 END) AS danger_score
  FROM closest
)
SELECT mmsi_a, mmsi_b,
       CAST(row_number() OVER (ORDER BY danger_score DESC, mm, mmsi_a, mmsi_b) AS INTEGER) AS rank,
       danger_score, dist_m, least(ts_a, ts_b) AS collision_ts,
       (lat_a + lat_b) / 2 AS collision_lat, (lon_a + lon_b) / 2 AS collision_lon
FROM scored
"""
