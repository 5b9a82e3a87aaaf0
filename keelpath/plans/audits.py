"""Named queries that account for reports: which were rejected and why, whether the live feed
agrees with them, the trips and vessels they describe, and who was near an incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelpath.functions.geo import haversine_km
from keelpath.functions.text import parse_long
from keelpath.functions.times import utc_date
from keelpath.operators import quality
from keelpath.operators.names import resolve_names
from keelpath.operators.motion import seconds_between, with_implied_speed
from keelpath.operators.tracks import PREV, TRACK_ORDER, with_neighbours, with_running_sum
from keelpath.operators.register import SIZES, TEXTS
from keelpath.operators.register import vessel_register as _vessel_register
from keelpath.operators.witnesses import nearest_vessels, place_incidents
from keelpath.params import JobParams
from keelpath.plans.queries import TRACK_FIELDS, P, cleaned_tracks, events_of, parse_fields, reports, table
from keelpath.sources.reports import parse_fields as typed
from keelpath.sources.reports import select_fields
from keelpath.sources.workspace import scratch_path, stored
from keelpath.streaming.feed import valid_fix

LINE = ("src_file", "report_time", "mobile_type", "mmsi", "latitude", "longitude")
KEPT = "none"


def rejected_lines(lines: DataFrame, params: JobParams = JobParams()) -> DataFrame:
    """Every raw report line that cleaning drops, as text, with the first rule that it fails.

    One pass over the lines files each under its reason; only those that pass all other rules go
    on to jump removal.  Rows that tie in track order are taken in the order of their text."""
    selected = select_fields(lines.withColumn("line", F.struct(*LINE)), keep=("line",))
    fixes = typed(selected, TRACK_FIELDS)
    near = quality.in_box(params.area) & (quality.center_distance_km(params.area) <= params.area.radius_km)
    rules = {
        "time": F.col("ts").isNotNull(),
        "id": F.col("mmsi") > 0,
        "position": quality.real_position(),
        "class": quality.vessel_class(params.cleaning),
        "period": quality.in_period(params.period),
        "area": near,
    }
    failed = F.coalesce(*[F.when(~F.coalesce(kept, F.lit(False)), F.lit(reason)) for reason, kept in rules.items()], F.lit(KEPT))
    path = scratch_path(lines.sparkSession, "report-audit")
    routed = fixes.withColumn("reason", failed)
    routed.write.partitionBy("reason").parquet(path)
    routed = lines.sparkSession.read.schema(routed.schema).parquet(path)
    speeds = with_implied_speed(routed.where(F.col("reason") == KEPT), params.track_chunk_s, order=(*TRACK_ORDER, "line"))
    jumps = speeds.where(F.col("implied_kn") > params.cleaning.max_implied_kn).select(F.lit("jump").alias("reason"), "line.*")
    return routed.where(F.col("reason") != KEPT).select("reason", "line.*").union(jumps)


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected report lines, stored apart from the cleaned fixes."""
    return stored(rejected_lines(reports(spark, data_dir), P), "rejected-reports")


def compare_fixes(feed: DataFrame, reported: DataFrame) -> DataFrame:
    """Per vessel and day, how many fixes (vessel and second) both sides hold or only one, and the
    largest distance from a position of ``feed`` to the nearest one ``reported`` for that fix.

    Of several deliveries in the feed the first counts."""
    first = feed.groupBy("mmsi", "ts").agg(F.min(F.struct("feed_offset", "lat", "lon")).alias("f"))
    known = reported.select("mmsi", "ts", F.struct("lat", "lon").alias("r")).distinct()
    diff = haversine_km(F.col("f.lat"), F.col("f.lon"), F.col("r.lat"), F.col("r.lon")) * 1000
    matched = first.join(known, ["mmsi", "ts"], "full").groupBy("mmsi", "ts").agg(
        F.count("f").alias("fed"), F.count("r").alias("reported"), F.min(diff).alias("diff_m")
    )
    number = lambda cond: F.count_if(cond)
    in_feed, in_reports = F.col("fed") > 0, F.col("reported") > 0
    return matched.groupBy("mmsi", utc_date(F.col("ts")).alias("day")).agg(
        number(in_feed & in_reports).alias("n_both"),
        number(in_feed & ~in_reports).alias("n_feed_only"),
        number(~in_feed & in_reports).alias("n_reports_only"),
        F.max("diff_m").alias("max_diff_m"),
    )


def feed_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the live feed and the daily files tell of the same fixes."""
    feed = table(spark, data_dir, "report_feed")
    fixes = parse_fields(spark, data_dir, ("mobile_type", "mmsi", "lat", "lon", "ts"))
    return compare_fixes(feed.where(valid_fix(feed)), quality.mobile_class_filter(quality.valid_positions(fixes), P.cleaning))


def trips(cleaned: DataFrame, max_gap_s: int = 600, params: JobParams = JobParams()) -> DataFrame:
    """Each vessel's runs of moving fixes without a pause of more than ``max_gap_s``.

    A trip spans more than one second.  A stop shows as a pause, as slow fixes don't count."""
    moving = quality.moving_filter(cleaned, params.motion)
    tracks = with_neighbours(moving, carry=("ts", "lat", "lon"), chunk_s=params.track_chunk_s)
    prev = F.col(PREV)
    on = F.coalesce(seconds_between(prev["ts"], F.col("ts")) <= max_gap_s, F.lit(False))
    km = F.when(on, haversine_km(prev["lat"], prev["lon"], F.col("lat"), F.col("lon"))).otherwise(0.0)
    steps = tracks.withColumn("km", km).withColumn("continues", on.cast("int")).drop(PREV)
    # Of equal fixes, the one that begins a trip comes first.
    numbered = with_running_sum(steps, 1 - F.col("continues"), "trip", order=(*TRACK_ORDER, "continues"), chunk_s=params.track_chunk_s)
    fix = F.struct(*TRACK_ORDER)
    found = numbered.groupBy("mmsi", "trip").agg(
        F.min(fix).alias("first"), F.max(fix).alias("last"), F.count("*").alias("n_fixes"), F.sum("km").alias("distance_km")
    )
    return found.where("first.ts < last.ts").select(
        "mmsi", F.col("first.ts").alias("trip_start"), F.col("last.ts").alias("trip_end"), "n_fixes", "distance_km",
        F.col("first.lat").alias("start_lat"), F.col("first.lon").alias("start_lon"),
        F.col("last.lat").alias("end_lat"), F.col("last.lon").alias("end_lon"),
    )


def vessel_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vessel's trips between stops and silences."""
    return trips(cleaned_tracks(spark, data_dir), params=P)


def vessel_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vessel's identity, type and size, from all its reports."""
    fields = {*TEXTS.values(), *SIZES.values()}
    lines = reports(spark, data_dir).select("mobile_type", parse_long(F.col("mmsi")).alias("mmsi"), *sorted(fields))
    return _vessel_register(quality.mobile_class_filter(lines.where("mmsi > 0"), P.cleaning))


def incident_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vessels nearest to every reported incident, with their names."""
    cleaned = cleaned_tracks(spark, data_dir)
    placed = stored(place_incidents(table(spark, data_dir, "incident_labels"), events_of(cleaned)), "placed-incidents")
    return nearest_vessels(placed, cleaned).join(resolve_names(cleaned), "mmsi", "left").select(
        "incident_id", "witness_no", "mmsi", "vessel_name", "seen_ts", "dist_km"
    )
