"""Traffic and encounter analytics over cleaned fixes and detected events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelpath.functions.geo import haversine_km
from keelpath.functions.times import utc_date
from keelpath.operators.motion import seconds_between
from keelpath.operators.tracks import PREV, TRACK_ORDER, with_neighbours, with_running_sum
from keelpath.sources.reports import FIX_COLUMNS


def grid_cell(coord, size_deg: float = 0.1):
    """Index of a ``size_deg`` grid cell: ``floor(coord / size_deg)``."""
    return F.floor(coord / F.lit(size_deg)).cast("int")


def vessel_daily_stats(cleaned: DataFrame, chunk_s: int = 3600) -> DataFrame:
    """Per vessel and UTC day: fixes, distance sailed between consecutive fixes of that
    day, mean and top speed, longest silence, first and last report."""
    daily = cleaned.withColumn("day", utc_date(F.col("ts")))
    steps = with_neighbours(daily, key=["mmsi", "day"], carry=("ts", "lat", "lon"), chunk_s=chunk_s)
    prev = F.col(PREV)
    steps = steps.withColumns(
        {
            "_step_km": F.coalesce(haversine_km(prev["lat"], prev["lon"], F.col("lat"), F.col("lon")), F.lit(0.0)),
            "_gap_s": seconds_between(prev["ts"], F.col("ts")),
        }
    )
    return steps.groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.sum("_step_km").alias("distance_km"),
        F.avg("sog").alias("mean_sog"),
        F.max("sog").alias("max_sog"),
        F.max("_gap_s").alias("max_gap_s"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def traffic_density_grid(moving: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Per UTC day and grid cell: fixes and distinct vessels."""
    return (
        moving.withColumns(
            {"day": utc_date(F.col("ts")), "grid_lat": grid_cell(F.col("lat"), cell_deg), "grid_lon": grid_cell(F.col("lon"), cell_deg)}
        )
        .groupBy("day", "grid_lat", "grid_lon")
        .agg(F.count(F.lit(1)).alias("n_fixes"), F.countDistinct("mmsi").alias("n_vessels"))
    )


def approx_vessels_per_cell(moving: DataFrame, cell_deg: float = 0.1, log_size: int = 14) -> DataFrame:
    """Per UTC day and grid cell, a HyperLogLog sketch's estimate of the distinct vessels.

    Each task keeps one sketch of at most ``2**log_size`` entries per cell, so memory does
    not grow with the number of vessels; small counts are exact."""
    return (
        moving.withColumns(
            {"day": utc_date(F.col("ts")), "grid_lat": grid_cell(F.col("lat"), cell_deg), "grid_lon": grid_cell(F.col("lon"), cell_deg)}
        )
        .groupBy("day", "grid_lat", "grid_lon")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mmsi", log_size)).cast("double").alias("n_vessels_est"))
    )


def approx_speed_quantiles(moving: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ship type (NULL its own group): exact count and approximate speed quantiles at
    0.5, 0.9 and 0.99 from a mergeable quantile summary with rank error 1/accuracy."""
    q = F.percentile_approx("sog", [0.5, 0.9, 0.99], accuracy)
    return (
        moving.groupBy("ship_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("ship_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def reporting_gaps(cleaned: DataFrame, min_gap_s: int = 600, chunk_s: int = 3600) -> DataFrame:
    """Consecutive fixes of one vessel more than ``min_gap_s`` apart, with the positions
    either side and the distance between them."""
    steps = with_neighbours(cleaned, carry=("ts", "lat", "lon"), chunk_s=chunk_s)
    prev = F.col(PREV)
    gap = seconds_between(prev["ts"], F.col("ts"))
    return steps.filter(gap > min_gap_s).select(
        "mmsi",
        prev["ts"].alias("gap_start"),
        F.col("ts").alias("gap_end"),
        gap.alias("gap_s"),
        prev["lat"].alias("start_lat"),
        prev["lon"].alias("start_lon"),
        F.col("lat").alias("end_lat"),
        F.col("lon").alias("end_lon"),
        haversine_km(prev["lat"], prev["lon"], F.col("lat"), F.col("lon")).alias("gap_km"),
    )


def port_stays(
    cleaned: DataFrame,
    max_sog_kn: float = 0.5,
    max_gap_s: int = 3600,
    min_duration_s: int = 1800,
    chunk_s: int = 3600,
) -> DataFrame:
    """Stationary periods: maximal runs of consecutive slow fixes (NULL speeds ignored)
    with no long gap inside, lasting at least ``min_duration_s``.

    Gaps and islands: a slow fix starts a run unless its predecessor is slow and close
    in time; a run's id is the running count of starts, a parallel prefix sum over the
    track, so runs are then plain grouped aggregates."""
    with_speed = cleaned.filter(F.col("sog").isNotNull())
    steps = with_neighbours(with_speed, carry=("ts", "sog"), chunk_s=chunk_s)
    prev = F.col(PREV)
    slow = F.col("sog") < max_sog_kn
    continues = prev.isNotNull() & (prev["sog"] < max_sog_kn) & (seconds_between(prev["ts"], F.col("ts")) <= max_gap_s)
    flagged = steps.withColumns({"_slow": slow, "_start": (slow & ~continues).cast("long")}).drop(PREV)
    # Rows tied on the whole track order may be sorted differently by the two windows.
    # Only the first of such tied rows can start a run, so putting starts first among
    # ties makes the run ids independent of how ties were broken.
    flagged = flagged.withColumn("_tie", F.lit(1) - F.col("_start"))
    runs = with_running_sum(flagged, F.col("_start"), "_run", order=(*TRACK_ORDER, "_tie"), chunk_s=chunk_s)
    stays = (
        runs.filter(F.col("_slow"))
        .groupBy("mmsi", "_run")
        .agg(
            F.min("ts").alias("stay_start"),
            F.max("ts").alias("stay_end"),
            F.count(F.lit(1)).alias("n_fixes"),
            F.avg("lat").alias("mean_lat"),
            F.avg("lon").alias("mean_lon"),
        )
        .withColumn("duration_s", seconds_between(F.col("stay_start"), F.col("stay_end")))
    )
    return stays.filter(F.col("duration_s") >= min_duration_s).select(
        "mmsi", "stay_start", "stay_end", "duration_s", "n_fixes", "mean_lat", "mean_lon"
    )


def duplicate_report_audit(fixes: DataFrame) -> DataFrame:
    """Vessel-seconds held by more than one row: how many rows, how many distinct
    positions (NULL counted as a value) and how many exact repeats."""
    keyed = fixes.filter(F.col("mmsi").isNotNull() & F.col("ts").isNotNull())
    copies = keyed.groupBy(*FIX_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy("mmsi", "ts", "lat", "lon")
        .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_different"))
        .groupBy("mmsi", "ts")
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.count(F.lit(1)).alias("n_positions"),
            F.sum("_different").alias("_n_distinct"),
        )
        .filter(F.col("n_rows") > 1)
        .select("mmsi", "ts", "n_rows", "n_positions", (F.col("n_rows") - F.col("_n_distinct")).alias("n_exact_repeats"))
    )


def encounter_hotspots(events: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Events per grid cell of their location, with worst score and closest distance."""
    return (
        events.withColumns({"grid_lat": grid_cell(F.col("collision_lat"), cell_deg), "grid_lon": grid_cell(F.col("collision_lon"), cell_deg)})
        .groupBy("grid_lat", "grid_lon")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.max("danger_score").alias("max_score"),
            F.min("dist_m").alias("min_dist_m"),
            F.avg("danger_score").alias("mean_score"),
        )
    )


def vessel_encounter_summary(events: DataFrame, names: DataFrame) -> DataFrame:
    """Per vessel in any event: number of events, worst score, closest distance, first
    event time and resolved name."""
    sides = events.select(
        F.explode(F.array("mmsi_a", "mmsi_b")).alias("mmsi"), "danger_score", "dist_m", "collision_ts"
    )
    per_vessel = sides.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max("danger_score").alias("max_score"),
        F.min("dist_m").alias("min_dist_m"),
        F.min("collision_ts").alias("first_event_ts"),
    )
    return per_vessel.join(names, "mmsi", "left").select(
        "mmsi", "n_events", "max_score", "min_dist_m", "first_event_ts", "vessel_name"
    )


def suspect_id_events(events: DataFrame, cleaned: DataFrame, min_fixes: int = 10) -> DataFrame:
    """Events where either vessel has fewer than ``min_fixes`` cleaned fixes, the mark of a
    corrupted id meeting the vessel it was copied from."""
    counts = cleaned.groupBy("mmsi").agg(F.count(F.lit(1)).alias("n"))
    ca = counts.select(F.col("mmsi").alias("mmsi_a"), F.col("n").alias("n_fixes_a"))
    cb = counts.select(F.col("mmsi").alias("mmsi_b"), F.col("n").alias("n_fixes_b"))
    return (
        events.join(ca, "mmsi_a", "left")
        .join(cb, "mmsi_b", "left")
        .withColumns({"n_fixes_a": F.coalesce("n_fixes_a", F.lit(0)), "n_fixes_b": F.coalesce("n_fixes_b", F.lit(0))})
        .filter((F.col("n_fixes_a") < min_fixes) | (F.col("n_fixes_b") < min_fixes))
        .select("mmsi_a", "mmsi_b", "dist_m", "danger_score", "collision_ts", "n_fixes_a", "n_fixes_b")
    )


def encounter_contact_periods(candidates: DataFrame) -> DataFrame:
    """Per vessel pair in contact: first and last time within tolerance, the span, the
    number of candidate records and the smallest distance."""
    return (
        candidates.groupBy("mmsi_a", "mmsi_b")
        .agg(
            F.min(F.least("ts_a", "ts_b")).alias("first_contact"),
            F.max(F.greatest("ts_a", "ts_b")).alias("last_contact"),
            F.count(F.lit(1)).alias("n_candidates"),
            F.min("dist_m").alias("min_dist_m"),
        )
        .withColumn("contact_s", seconds_between(F.col("first_contact"), F.col("last_contact")))
        .select("mmsi_a", "mmsi_b", "first_contact", "last_contact", "contact_s", "n_candidates", "min_dist_m")
    )
