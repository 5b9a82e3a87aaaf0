"""Motion features from consecutive fixes of one vessel: implied speed, GPS-jump removal,
speed and course change, reporting interval and last signal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelpath.functions.geo import haversine_km
from keelpath.operators.tracks import IS_LAST, NEXT_CHUNK, PREV, TRACK_ORDER, with_neighbours
from keelpath.params import KM_PER_NM, Cleaning


def seconds_between(earlier: Column, later: Column) -> Column:
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def implied_knots(dist_km: Column, dt_s: Column) -> Column:
    """(km / 1.852) / (s / 3600); 0 when there is no previous fix or no time passed."""
    safe_dt = F.when(dt_s != 0, dt_s.cast("double"))
    speed = (dist_km / F.lit(KM_PER_NM)) / (safe_dt / F.lit(3600.0))
    return F.when(dt_s.isNull() | (dt_s == 0), F.lit(0.0)).otherwise(speed)


def with_implied_speed(
    fixes: DataFrame, chunk_s: int = 3600, key: str | tuple[str, ...] = "mmsi", order: tuple[str, ...] = TRACK_ORDER
) -> DataFrame:
    """Add ``dt_prev_s``, ``dist_prev_km`` and ``implied_kn`` against each fix's previous
    fix in track order; all input columns are kept.  ``key`` names the track."""
    df = with_neighbours(fixes, key=key, order=order, carry=("ts", "lat", "lon"), chunk_s=chunk_s)
    prev = F.col(PREV)
    dt = seconds_between(prev["ts"], F.col("ts"))
    dist = haversine_km(prev["lat"], prev["lon"], F.col("lat"), F.col("lon"))
    return (
        df.withColumn("dt_prev_s", dt)
        .withColumn("dist_prev_km", dist)
        .withColumn("implied_kn", implied_knots(F.col("dist_prev_km"), F.col("dt_prev_s")))
        .drop(PREV)
    )


def implied_speed(fixes: DataFrame, chunk_s: int = 3600) -> DataFrame:
    """Per fix: id, time, position and the speed implied by the previous fix."""
    return with_implied_speed(fixes, chunk_s).select("mmsi", "ts", "lat", "lon", "dt_prev_s", "dist_prev_km", "implied_kn")


def gps_jump_filter(
    fixes: DataFrame, cleaning: Cleaning = Cleaning(), chunk_s: int = 3600, key: str | tuple[str, ...] = "mmsi"
) -> DataFrame:
    """Drop each fix whose implied speed from the previous *input* fix exceeds the limit.

    One pass: the predecessor is never recomputed after dropping, so a lone spike removes
    itself and the next good fix, and a track's first fix always stays."""
    cols = fixes.columns
    return (
        with_implied_speed(fixes, chunk_s, key)
        .filter(F.col("implied_kn") <= cleaning.max_implied_kn)
        .select(*cols)
    )


def course_delta(cog: Column, prev_cog: Column) -> Column:
    """Smaller angle between two courses, to 2 decimals; 0 when either is NULL."""
    d = F.abs(cog - prev_cog)
    turn = F.when(d > 180.0, F.lit(360.0) - d).otherwise(d)
    return F.coalesce(F.round(turn, 2), F.lit(0.0))


def with_motion_features(moving: DataFrame, chunk_s: int = 3600, key: str | tuple[str, ...] = "mmsi") -> DataFrame:
    """Add ``delta_sog``, ``delta_cog``, ``report_interval_sec`` and ``is_last_signal``
    against each moving fix's previous moving fix; all input columns are kept.

    ``next_fix_day`` is the UTC day (since 1970) of the next moving fix, NULL on the last; time
    chunks must not cross midnight for it."""
    df = with_neighbours(moving, key=key, carry=("ts", "sog", "cog"), chunk_s=chunk_s, last=True)
    prev = F.col(PREV)
    return (
        df.withColumn("delta_sog", F.round(F.col("sog") - prev["sog"], 2))
        .withColumn("delta_cog", course_delta(F.col("cog"), prev["cog"]))
        .withColumn("report_interval_sec", seconds_between(prev["ts"], F.col("ts")))
        .withColumn("is_last_signal", F.col(IS_LAST).cast("int"))
        .withColumn("next_fix_day", F.floor(F.col(NEXT_CHUNK) * chunk_s / 86400).cast("int"))
        .drop(PREV, IS_LAST, NEXT_CHUNK)
    )


def speed_change(moving: DataFrame, chunk_s: int = 3600) -> DataFrame:
    df = with_neighbours(moving, carry=("sog",), chunk_s=chunk_s)
    return df.select("mmsi", "ts", "lat", "lon", "sog", F.round(F.col("sog") - F.col(PREV)["sog"], 2).alias("delta_sog"))


def course_change(moving: DataFrame, chunk_s: int = 3600) -> DataFrame:
    df = with_neighbours(moving, carry=("cog",), chunk_s=chunk_s)
    return df.select("mmsi", "ts", "lat", "lon", "cog", course_delta(F.col("cog"), F.col(PREV)["cog"]).alias("delta_cog"))


def report_interval(moving: DataFrame, chunk_s: int = 3600) -> DataFrame:
    df = with_neighbours(moving, carry=("ts",), chunk_s=chunk_s)
    return df.select(
        "mmsi", "ts", "lat", "lon", seconds_between(F.col(PREV)["ts"], F.col("ts")).alias("report_interval_sec")
    )


def last_signal(moving: DataFrame, chunk_s: int = 3600) -> DataFrame:
    df = with_neighbours(moving, chunk_s=chunk_s, previous=False, last=True)
    return df.select("mmsi", "ts", "lat", "lon", F.col(IS_LAST).cast("int").alias("is_last_signal"))


__all__ = [
    "TRACK_ORDER",
    "course_change",
    "course_delta",
    "gps_jump_filter",
    "implied_knots",
    "implied_speed",
    "last_signal",
    "report_interval",
    "speed_change",
    "with_implied_speed",
    "with_motion_features",
]
