"""Cleaning plan: typed fixes to the cleaned fix table.

The order matters and is part of the definition: validity, transponder class, period,
rectangle, circle, then GPS-jump removal.  Jump removal therefore sees only in-area,
in-period fixes, stationary ones included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelpath.operators import quality
from keelpath.operators.motion import gps_jump_filter
from keelpath.params import JobParams
from keelpath.sources.workspace import stored


@dataclass(frozen=True)
class CleaningStages:
    """The intermediate tables of one cleaning run, for audits and per-stage counts."""

    parsed: DataFrame
    valid: DataFrame
    in_period: DataFrame
    in_box: DataFrame
    in_radius: DataFrame
    cleaned: DataFrame


def cleaning_stages(fixes: DataFrame, params: JobParams = JobParams()) -> CleaningStages:
    valid = quality.mobile_class_filter(quality.valid_positions(fixes), params.cleaning)
    in_period = quality.time_range_filter(valid, params.period)
    in_box = quality.bbox_filter(in_period, params.area)
    in_radius = quality.radius_filter(in_box, params.area)
    cleaned = gps_jump_filter(in_radius, params.cleaning, params.track_chunk_s)
    return CleaningStages(fixes, valid, in_period, in_box, in_radius, cleaned)


def clean_fixes(fixes: DataFrame, params: JobParams = JobParams()) -> DataFrame:
    """The cleaned fix table: the fix columns plus ``dist_center_km``.

    The fixes inside the area are stored before jump removal, which reads them twice."""
    in_area = stored(cleaning_stages(fixes, params).in_radius, "in-area")
    return gps_jump_filter(in_area, params.cleaning, params.track_chunk_s)


def min_fix_filter(cleaned: DataFrame, min_fixes: int = 10, chunk_s: int = 3600) -> DataFrame:
    """Keep every fix of vessels with at least ``min_fixes`` rows.

    Counts are taken per (vessel, time chunk) and summed per vessel on that small table,
    and the verdict is joined back on (vessel, chunk), so no single task holds all rows
    of one busy vessel."""
    chunk = F.floor(F.unix_seconds(F.col("ts")) / F.lit(chunk_s))
    staged = cleaned.withColumn("_chunk", chunk)
    per_chunk = staged.groupBy("mmsi", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_chunk.withColumn("_total", F.sum("_n").over(Window.partitionBy("mmsi"))).filter(
        F.col("_total") >= min_fixes
    )
    kept = staged.join(totals.select("mmsi", "_chunk"), ["mmsi", "_chunk"], "left_semi")
    return kept.select(*cleaned.columns)
