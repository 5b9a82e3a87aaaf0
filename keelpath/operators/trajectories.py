"""Track slices around events, map paths and speed colour bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelpath.operators.names import vessel_label
from keelpath.params import Report


def speed_band(sog: Column) -> Column:
    """Colour band of a reported speed in knots; NULL speed is ``blue``."""
    return (
        F.when(sog.isNull() | F.isnan(sog), F.lit("blue"))
        .when(sog <= 0.1, F.lit("darkblue"))
        .when(sog <= 1.0, F.lit("red"))
        .when(sog <= 5.0, F.lit("orange"))
        .when(sog <= 12.0, F.lit("yellow"))
        .otherwise(F.lit("green"))
    )


def event_trajectories(events: DataFrame, fixes: DataFrame, report: Report = Report()) -> DataFrame:
    """For each event (``rank``, ``mmsi_a``, ``mmsi_b``, ``collision_ts``), every fix of
    either vessel within ``half_window_s`` of the event time, both ends inclusive.

    Fixes are matched by id, with the time range as a further condition of the join."""
    half = F.expr(f"INTERVAL {int(report.half_window_s)} SECONDS")
    sides = events.select(
        "rank",
        F.explode(F.array(F.col("mmsi_a"), F.col("mmsi_b"))).alias("_mmsi"),
        (F.col("collision_ts") - half).alias("_lo"),
        (F.col("collision_ts") + half).alias("_hi"),
    )
    f = fixes.select("mmsi", "ts", "lat", "lon", "sog", "cog")
    cond = (f["mmsi"] == sides["_mmsi"]) & f["ts"].between(sides["_lo"], sides["_hi"])
    return f.join(sides, cond, "inner").select("rank", "mmsi", "ts", "lat", "lon", "sog", "cog")


def track_paths(slices: DataFrame, names: DataFrame) -> DataFrame:
    """Per (rank, mmsi) of a trajectory slice: the time-ordered point list, its length,
    the first point's position and the map label."""
    point = F.struct("ts", "lat", "lon", "sog", "cog")
    paths = slices.groupBy("rank", "mmsi").agg(F.sort_array(F.collect_list(point)).alias("points"))
    first = F.element_at(F.col("points"), 1)
    ids = slices.select("mmsi").distinct()
    wanted = names.join(ids, "mmsi", "left_semi")
    return (
        paths.join(wanted, "mmsi", "left")
        .select(
            "rank",
            "mmsi",
            "points",
            F.size("points").cast("int").alias("n_points"),
            first["lat"].alias("start_lat"),
            first["lon"].alias("start_lon"),
            vessel_label(F.col("vessel_name"), F.col("mmsi")).alias("label"),
        )
    )
