"""Named queries over a data folder holding the report tables as Parquet.

Each function takes a session and the folder that holds ``ais_reports.parquet`` (raw
report lines), ``report_feed.parquet``, ``watch_areas.parquet`` and
``incident_labels.parquet``, and returns a lazy DataFrame.  Stage queries follow the job's
order: each stage works on the output of the stage before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelpath.functions.geo import haversine_km
from keelpath.operators import analytics, quality
from keelpath.operators.encounters import (
    RANKED_COLUMNS,
    SCORE_COLUMNS,
    closest_approach,
    label_events,
    rank_events,
    top_events,
    with_danger_score,
    with_event_location,
)
from keelpath.operators.groups import encounter_groups as _encounter_groups
from keelpath.operators.incidents import fit_collision_model, save_collision_model, score_collisions
from keelpath.operators.incidents import incident_event_match as _incident_event_match
from keelpath.operators.motion import course_change as _course_change
from keelpath.operators.motion import gps_jump_filter as _gps_jump_filter
from keelpath.operators.motion import implied_speed as _implied_speed
from keelpath.operators.motion import last_signal as _last_signal
from keelpath.operators.motion import report_interval as _report_interval
from keelpath.operators.motion import speed_change as _speed_change
from keelpath.operators.motion import with_motion_features
from keelpath.operators.proximity import CANDIDATE_COLUMNS
from keelpath.operators.proximity import dedupe_candidates as _dedupe_candidates
from keelpath.operators.proximity import neighbour_buckets as _neighbour_buckets
from keelpath.operators.proximity import proximity_join as _proximity_join
from keelpath.operators.proximity import space_time_buckets as _space_time_buckets
from keelpath.operators.trajectories import event_trajectories as _event_trajectories
from keelpath.operators.trajectories import speed_band as _speed_band
from keelpath.operators.trajectories import track_paths as _track_paths
from keelpath.params import JobParams
from keelpath.plans.cleaning import clean_fixes as _clean_fixes
from keelpath.plans.cleaning import cleaning_stages, min_fix_filter as _min_fix_filter
from keelpath.plans.detection import EVENT_COLUMNS, detection_stages, events_from_candidates
from keelpath.sources.reports import FIX_COLUMNS, parse_fields as _parse_fields, select_fields as _select_fields, with_day
from keelpath.sources.workspace import scratch_path, stored

P = JobParams()

# What tracks and encounters need of a fix; the other fields are not read for them.
TRACK_FIELDS = ("mobile_type", "mmsi", "lat", "lon", "sog", "cog", "name", "ts")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "ais_reports")


# Loading -------------------------------------------------------------------------------


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select_fields(reports(spark, data_dir))


def parse_fields(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = FIX_COLUMNS) -> DataFrame:
    return _parse_fields(select_fields(spark, data_dir), fields)


# Cleaning ------------------------------------------------------------------------------


def valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.valid_positions(parse_fields(spark, data_dir))


def mobile_class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.mobile_class_filter(parse_fields(spark, data_dir), P.cleaning)


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.time_range_filter(parse_fields(spark, data_dir), P.period)


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bbox_filter(valid_positions(spark, data_dir), P.area)


def radius_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.radius_filter(bbox_filter(spark, data_dir), P.area)


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = table(spark, data_dir, "report_feed")
    return feed.select("feed_offset", haversine_km("lat", "lon", P.area.center_lat, P.area.center_lon).alias("dist_km"))


def in_area_fixes(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = FIX_COLUMNS) -> DataFrame:
    """Valid, in-class, in-period fixes inside the circle: the input of jump removal,
    which reads them twice."""
    return stored(cleaning_stages(parse_fields(spark, data_dir, fields), P).in_radius, "in-area")


def implied_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _implied_speed(in_area_fixes(spark, data_dir, TRACK_FIELDS), P.track_chunk_s)


def gps_jump_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gps_jump_filter(in_area_fixes(spark, data_dir), P.cleaning, P.track_chunk_s)


def clean_fixes(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = FIX_COLUMNS) -> DataFrame:
    """The cleaned fixes, computed and stored once: detection, names and trajectories all
    read the stored table."""
    return stored(_clean_fixes(parse_fields(spark, data_dir, fields), P), "cleaned")


def cleaned_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``clean_fixes`` with only the fields that tracks and encounters need."""
    return clean_fixes(spark, data_dir, TRACK_FIELDS)


def moving_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``moving_filter`` with only the fields that tracks and encounters need."""
    return detection_stages(cleaned_tracks(spark, data_dir), P).moving


def cleaned_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_tracks(spark, data_dir).agg(F.count(F.lit(1)).alias("n_cleaned"))


def min_fix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _min_fix_filter(clean_fixes(spark, data_dir), P.cleaning.min_fixes, P.track_chunk_s)


def service_vessel_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.service_vessel_filter(clean_fixes(spark, data_dir), P.motion)


def moving_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.moving_filter(service_vessel_filter(spark, data_dir), P.motion)


# Motion features -----------------------------------------------------------------------


def speed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _speed_change(moving_tracks(spark, data_dir), P.track_chunk_s)


def course_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _course_change(moving_tracks(spark, data_dir), P.track_chunk_s)


def report_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_interval(moving_tracks(spark, data_dir), P.track_chunk_s)


def last_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _last_signal(moving_tracks(spark, data_dir), P.track_chunk_s)


# Proximity -----------------------------------------------------------------------------


def space_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _space_time_buckets(moving_filter(spark, data_dir), P.proximity, P.area)


def neighbour_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _neighbour_buckets(space_time_buckets(spark, data_dir))


def featured_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_motion_features(moving_tracks(spark, data_dir), P.track_chunk_s)


def proximity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _proximity_join(featured_fixes(spark, data_dir), P.proximity, P.area)


def dedupe_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedupe_candidates(proximity_join(spark, data_dir))


def _scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_danger_score(dedupe_candidates(spark, data_dir), P.scoring)


def _score_component(name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return _scored_candidates(spark, data_dir).select("mmsi_a", "mmsi_b", "ts_a", "ts_b", name)

    query.__name__ = name
    query.__doc__ = f"The {name.replace('_', ' ')} of every de-duplicated candidate."
    return query


score_distance = _score_component("score_distance")
score_course = _score_component("score_course")
score_speed = _score_component("score_speed")
score_sparse = _score_component("score_sparse")
score_last_signal = _score_component("score_last_signal")


def danger_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_candidates(spark, data_dir).select("mmsi_a", "mmsi_b", "ts_a", "ts_b", *SCORE_COLUMNS, "danger_score")


# Encounters ----------------------------------------------------------------------------


def closest_approach_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return closest_approach(_scored_candidates(spark, data_dir)).select(*CANDIDATE_COLUMNS, *SCORE_COLUMNS, "danger_score")


def event_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_location(closest_approach_events(spark, data_dir)).select(
        "mmsi_a", "mmsi_b", "collision_lat", "collision_lon", "collision_ts"
    )


def located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest approach per pair, scored and placed, unranked."""
    return events_of(cleaned_tracks(spark, data_dir))


def events_of(cleaned: DataFrame) -> DataFrame:
    return events_from_candidates(detection_stages(cleaned, P).candidates, P)


def top_of_run(cleaned: DataFrame, n: int = P.report.top_n) -> DataFrame:
    """The ``n`` most dangerous events, stored: labels and tracks look them up repeatedly."""
    return stored(top_events(events_of(cleaned), n), "top-events")


def rank_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_events(located_events(spark, data_dir)).select(*RANKED_COLUMNS)


def top_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_events(located_events(spark, data_dir), P.report.top_n).select(*RANKED_COLUMNS)


def event_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaned_tracks(spark, data_dir)
    return _event_trajectories(top_of_run(cleaned), cleaned, P.report)


def speed_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_tracks(spark, data_dir).select("mmsi", "ts", "sog", _speed_band(F.col("sog")).alias("band"))


def detect_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its rank, written as a table and read back."""
    return stored(rank_events(located_events(spark, data_dir)).select(*EVENT_COLUMNS), "ranked-events")


# Audits and analytics ------------------------------------------------------------------


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each stage.  The first five stages are counted while the fixes inside the
    area are stored, so the reports are read once; the others start from stored tables."""
    seen = {name: Observation(name) for name in ("parsed", "valid", "in_period", "in_box", "in_radius")}

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.observe(seen[name], F.count(F.lit(1)).alias("n"))

    valid = quality.mobile_class_filter(
        quality.valid_positions(counted("parsed", parse_fields(spark, data_dir, TRACK_FIELDS))), P.cleaning
    )
    in_period = quality.time_range_filter(counted("valid", valid), P.period)
    in_box = quality.bbox_filter(counted("in_period", in_period), P.area)
    in_radius = quality.radius_filter(counted("in_box", in_box), P.area)
    in_area = stored(counted("in_radius", in_radius), "in-area")
    cleaned = stored(_gps_jump_filter(in_area, P.cleaning, P.track_chunk_s), "cleaned")
    found = detection_stages(cleaned, P)
    candidates = stored(_dedupe_candidates(found.candidates), "candidates")
    counts = {name: seen[name].get["n"] for name in seen} | {
        "cleaned": cleaned.count(),
        "not_service": found.not_service.count(),
        "moving": found.moving.count(),
        "candidates": candidates.count(),
        "events": closest_approach(candidates).count(),
    }
    rows = [(number, name, n) for number, (name, n) in enumerate(counts.items(), start=1)]
    return spark.createDataFrame(rows, "stage_no int, stage string, n_rows bigint")


def vessel_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.vessel_daily_stats(cleaned_tracks(spark, data_dir), P.track_chunk_s)


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.traffic_density_grid(moving_tracks(spark, data_dir))


def approx_vessels_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_vessels_per_cell(moving_tracks(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_speed_quantiles(moving_filter(spark, data_dir))


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.encounter_hotspots(located_events(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.reporting_gaps(cleaned_tracks(spark, data_dir), 600, P.track_chunk_s)


def port_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.port_stays(cleaned_tracks(spark, data_dir), chunk_s=P.track_chunk_s)


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_report_audit(parse_fields(spark, data_dir))


def suspect_id_events(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaned_tracks(spark, data_dir)
    events = events_of(cleaned)
    return analytics.suspect_id_events(events, cleaned, P.cleaning.min_fixes)


def encounter_contact_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.encounter_contact_periods(dedupe_candidates(spark, data_dir))


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encounter_groups(stored(located_events(spark, data_dir).select("mmsi_a", "mmsi_b"), "event-pairs"))


def incident_event_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incident_event_match(table(spark, data_dir, "incident_labels"), located_events(spark, data_dir))


def incident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the collision model on matched incidents, store it with its training report
    below the checkpoint folder, and score every event."""
    events = stored(located_events(spark, data_dir), "events")
    fitted = fit_collision_model(table(spark, data_dir, "incident_labels"), events)
    save_collision_model(spark, fitted, scratch_path(spark, "collision-model"))
    return score_collisions(fitted, events)
