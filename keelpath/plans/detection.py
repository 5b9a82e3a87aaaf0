"""Detection plan: cleaned fixes to ranked encounter events.

service craft out -> moving fixes -> motion features (after those filters, so "previous"
and "last" refer to moving fixes) -> proximity join -> closest approach per pair ->
danger score -> event place and time -> rank.

Scoring runs after the closest approach: the score is per row and the reduction does not
read it, so only one row per pair is scored.  The closest-approach order extends the
candidate de-duplication order, so the join output needs no separate de-duplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from keelpath.operators import quality
from keelpath.operators.encounters import closest_approach, rank_events, with_danger_score, with_event_location
from keelpath.operators.motion import with_motion_features
from keelpath.operators.proximity import dedupe_candidates, proximity_join
from keelpath.params import JobParams

EVENT_COLUMNS: tuple[str, ...] = (
    "mmsi_a",
    "mmsi_b",
    "ts_a",
    "ts_b",
    "dist_m",
    "dt_sec",
    "score_distance",
    "score_course",
    "score_speed",
    "score_sparse",
    "score_last_signal",
    "danger_score",
    "collision_lat",
    "collision_lon",
    "collision_ts",
    "rank",
)


@dataclass(frozen=True)
class DetectionStages:
    not_service: DataFrame
    moving: DataFrame
    featured: DataFrame
    candidates: DataFrame


def detection_stages(cleaned: DataFrame, params: JobParams = JobParams()) -> DetectionStages:
    not_service = quality.service_vessel_filter(cleaned, params.motion)
    moving = quality.moving_filter(not_service, params.motion)
    featured = with_motion_features(moving, params.track_chunk_s)
    candidates = proximity_join(featured, params.proximity, params.area)
    return DetectionStages(not_service, moving, featured, candidates)


def events_from_candidates(candidates: DataFrame, params: JobParams = JobParams()) -> DataFrame:
    """Closest approach per pair, scored and placed (not yet ranked)."""
    return with_event_location(with_danger_score(closest_approach(candidates), params.scoring))


def detect_encounters(cleaned: DataFrame, params: JobParams = JobParams()) -> DataFrame:
    """Every vessel pair that came within tolerance, at its closest approach, scored,
    placed and ranked."""
    events = events_from_candidates(detection_stages(cleaned, params).candidates, params)
    return rank_events(events).select(*EVENT_COLUMNS)
