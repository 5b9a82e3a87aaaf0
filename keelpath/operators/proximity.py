"""Space-time proximity search: every pair of fixes of two vessels within a time and a
distance tolerance, found with an equi-join on space-time buckets instead of comparing
all pairs.

Each fix has one *home* bucket ``(time_bin, cell_lat, cell_lon)``.  The probing side of
the join is sent only to the buckets that its tolerance box overlaps (its *cover*); the
other side stays at home.  Two fixes within tolerance therefore meet in exactly one
bucket, whatever the bucket size, so no de-duplication of the join output is needed and
the fan-out is about 2.5 copies per fix instead of a fixed ring of 27.  Residual
predicates (vessel order, time, a cheap latitude band, then the haversine distance)
run inside the join, in generated code.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelpath.functions.geo import haversine_km
from keelpath.params import EARTH_RADIUS_KM, Area, Proximity

# Guard against rounding at the edge of a tolerance box, in degrees.
BOX_PAD_DEG = 1e-9

CANDIDATE_COLUMNS: tuple[str, ...] = (
    "mmsi_a",
    "mmsi_b",
    "ts_a",
    "ts_b",
    "lat_a",
    "lon_a",
    "lat_b",
    "lon_b",
    "dist_m",
    "dt_sec",
    "delta_sog_a",
    "delta_sog_b",
    "delta_cog_a",
    "delta_cog_b",
    "report_interval_a",
    "is_last_a",
    "is_last_b",
)

# Tie-break after the candidate key: smallest distance, then positions, then features.
DEDUPE_ORDER: tuple[str, ...] = (
    "dist_m",
    "lat_a",
    "lon_a",
    "lat_b",
    "lon_b",
    "delta_sog_a",
    "delta_sog_b",
    "delta_cog_a",
    "delta_cog_b",
    "report_interval_a",
    "is_last_a",
    "is_last_b",
)


def _cell(coord: Column, origin: float, cell_deg: float) -> Column:
    return F.floor((coord - F.lit(origin)) / F.lit(cell_deg)).cast("int")


def _time_bin(epoch: Column, bin_s: int) -> Column:
    return F.floor(epoch / F.lit(bin_s)).cast("bigint")


def home_bucket(df: DataFrame, prox: Proximity = Proximity(), origin: Area = Area()) -> DataFrame:
    """Add ``time_bin``, ``cell_lat`` and ``cell_lon``: the fix's own space-time bucket,
    cells counted from the origin, subtraction first, flooring towards minus infinity."""
    return df.withColumns(
        {
            "time_bin": _time_bin(F.unix_seconds(F.col("ts")), prox.bin_s),
            "cell_lat": _cell(F.col("lat"), origin.center_lat, prox.cell_deg),
            "cell_lon": _cell(F.col("lon"), origin.center_lon, prox.cell_deg),
        }
    )


def space_time_buckets(moving: DataFrame, prox: Proximity = Proximity(), origin: Area = Area()) -> DataFrame:
    return home_bucket(moving, prox, origin).select("mmsi", "ts", "lat", "lon", "time_bin", "cell_lat", "cell_lon")


def neighbour_buckets(bucketed: DataFrame) -> DataFrame:
    """One row per fix and bucket that touches its own in time or space, its own included:
    27 rows per fix."""
    shifts = [F.struct(*map(F.lit, shift)) for shift in product((-1, 0, 1), repeat=3)]
    near = F.inline(F.array(*shifts)).alias("d_time", "d_lat", "d_lon")
    return bucketed.select("*", near).selectExpr(
        "mmsi", "ts", "lat", "lon",
        "time_bin + d_time AS nb_time_bin", "cell_lat + d_lat AS nb_cell_lat", "cell_lon + d_lon AS nb_cell_lon",
    )


def _lon_cover(lon: Column, half_width: Column, origin_lon: float, cell_deg: float) -> Column:
    """Longitude cells overlapped by ``lon ± half_width``, wrapping at ±180.

    An interval that reaches ±180 is intersected with [-180, 180] as it is and shifted by
    ±360, so a box across the antimeridian covers cells on both sides for any cell size."""

    def cells(lo: Column, hi: Column) -> Column:
        return F.sequence(_cell(lo, origin_lon, cell_deg), _cell(hi, origin_lon, cell_deg))

    def shifted(shift: Column) -> Column:
        lo = F.greatest(lon - half_width + shift, F.lit(-180.0))
        hi = F.least(lon + half_width + shift, F.lit(180.0))
        return F.when(lo <= hi, cells(lo, hi)).otherwise(F.array().cast("array<int>"))

    wrapped = F.flatten(F.transform(F.array(*map(F.lit, (-360.0, 0.0, 360.0))), shifted))
    return (
        F.when(half_width.isNull() | (half_width >= 180.0), cells(F.lit(-180.0), F.lit(180.0)))
        .when((lon - half_width > -180.0) & (lon + half_width < 180.0), cells(lon - half_width, lon + half_width))
        .otherwise(F.array_distinct(wrapped))
    )


def _tolerances(prox: Proximity, tolerance_cols: tuple[str, str] | None) -> tuple[Column, Column]:
    """(distance tolerance in m, time tolerance in s) as columns: literals from ``prox``
    or, for keyed runs with their own tolerances, the named per-row columns."""
    if tolerance_cols is None:
        return F.lit(float(prox.dist_tol_m)), F.lit(float(prox.time_tol_s))
    return F.col(tolerance_cols[0]).cast("double"), F.col(tolerance_cols[1]).cast("double")


def tolerance_cover(
    df: DataFrame, prox: Proximity = Proximity(), origin: Area = Area(), tolerance_cols: tuple[str, str] | None = None
) -> DataFrame:
    """One row per fix and bucket overlapped by its tolerance box (``cov_*`` columns).

    The box is worked out once per fix, before the fix is repeated."""
    dist_m, time_s = _tolerances(prox, tolerance_cols)
    angle = dist_m / F.lit(1000.0 * EARTH_RADIUS_KM)
    dlat = F.degrees(angle) + F.lit(BOX_PAD_DEG)
    lat = F.col("lat")
    reaches_pole = (lat + dlat >= 90.0) | (lat - dlat <= -90.0)
    ratio = F.sin(angle) / F.cos(F.radians(lat))
    epoch = F.unix_seconds(F.col("ts")).cast("double")
    box = {
        "_half_width": F.when(~reaches_pole & (ratio < 1.0), F.degrees(F.asin(ratio)) + F.lit(BOX_PAD_DEG)),
        "_first_bin": _time_bin(epoch - time_s, prox.bin_s),
        "_last_bin": _time_bin(epoch + time_s, prox.bin_s),
        "_south": _cell(F.greatest(lat - dlat, F.lit(-90.0)), origin.center_lat, prox.cell_deg),
        "_north": _cell(F.least(lat + dlat, F.lit(90.0)), origin.center_lat, prox.cell_deg),
    }
    lon_cover = _lon_cover(F.col("lon"), F.col("_half_width"), origin.center_lon, prox.cell_deg)
    return (
        df.withColumns(box)
        .withColumn("cov_cell_lon", F.explode(lon_cover))
        .withColumn("cov_cell_lat", F.explode(F.sequence("_south", "_north")))
        .withColumn("cov_time_bin", F.explode(F.sequence("_first_bin", "_last_bin")))
        .drop(*box)
    )


def _side(df: DataFrame, suffix: str, fields: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(src).alias(f"{dst}_{suffix}") for dst, src in fields.items()])


def proximity_pairs(
    fixes: DataFrame,
    prox: Proximity = Proximity(),
    origin: Area = Area(),
    fields: dict[str, str] | None = None,
    id_col: str = "mmsi",
    streaming_time_bound: bool = False,
    group_cols: tuple[str, ...] = (),
    tolerance_cols: tuple[str, str] | None = None,
) -> DataFrame:
    """Every ordered pair (a, b) of rows with ``id_a < id_b``, time difference at most
    ``time_tol_s`` and great-circle distance at most ``dist_tol_m``.

    ``fields`` maps output names (suffixed ``_a``/``_b``) to input columns and must
    include ``mmsi``, ``ts``, ``lat`` and ``lon``.  Adds ``dist_m`` and ``dt_sec``.

    With ``streaming_time_bound`` the time tolerance is also stated as an interval on the
    event-time columns, which a stream-stream join needs to drop old state.

    ``group_cols`` are extra equality keys (pairs only form inside one group) and
    ``tolerance_cols`` name per-row distance and time tolerance columns; both are carried
    through unsuffixed."""
    fields = dict(fields or {"mmsi": id_col, "ts": "ts", "lat": "lat", "lon": "lon"})
    base = fixes.filter(F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    keyed = {f"_g{i}": g for i, g in enumerate(group_cols)}
    tols = {"_tol_d": tolerance_cols[0], "_tol_t": tolerance_cols[1]} if tolerance_cols else {}

    probe = tolerance_cover(base, prox, origin, tolerance_cols)
    probe = _side(probe, "a", fields | keyed | tols | {"_tb": "cov_time_bin", "_cla": "cov_cell_lat", "_clo": "cov_cell_lon"})
    home = _side(home_bucket(base, prox, origin), "b", fields | keyed | {"_tb": "time_bin", "_cla": "cell_lat", "_clo": "cell_lon"})

    if tolerance_cols:
        dist_tol, time_tol = F.col("_tol_d_a"), F.col("_tol_t_a")
    else:
        dist_tol, time_tol = F.lit(float(prox.dist_tol_m)), F.lit(float(prox.time_tol_s))
    dlat = F.degrees(dist_tol / F.lit(1000.0 * EARTH_RADIUS_KM)) + F.lit(BOX_PAD_DEG)
    dt = F.abs(F.unix_seconds(F.col("ts_a")) - F.unix_seconds(F.col("ts_b")))
    dist_m = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")) * F.lit(1000.0)
    cond = (F.col("_tb_a") == F.col("_tb_b")) & (F.col("_cla_a") == F.col("_cla_b")) & (F.col("_clo_a") == F.col("_clo_b"))
    for g in keyed:
        cond = cond & (F.col(f"{g}_a") == F.col(f"{g}_b"))
    cond = (
        cond
        & (F.col("mmsi_a") < F.col("mmsi_b"))
        & (dt <= time_tol)
        & (F.abs(F.col("lat_a") - F.col("lat_b")) <= dlat)
        & (dist_m <= dist_tol)
    )
    if streaming_time_bound:
        tol = F.expr(f"INTERVAL {float(prox.time_tol_s)} SECONDS")
        cond = cond & (F.col("ts_b") >= F.col("ts_a") - tol) & (F.col("ts_b") <= F.col("ts_a") + tol)
    joined = probe.join(home, cond, "inner")
    out = [f"{name}_{s}" for name in fields for s in ("a", "b")]
    groups = [F.col(f"{g}_a").alias(src) for g, src in keyed.items()]
    return joined.select(*groups, *out, dist_m.alias("dist_m"), dt.alias("dt_sec"))


# Featured-fix columns carried into a candidate: (candidate name, fix column).
CANDIDATE_FIELDS = {
    "mmsi": "mmsi",
    "ts": "ts",
    "lat": "lat",
    "lon": "lon",
    "delta_sog": "delta_sog",
    "delta_cog": "delta_cog",
    "report_interval": "report_interval_sec",
    "is_last": "is_last_signal",
}


def proximity_join(
    featured: DataFrame,
    prox: Proximity = Proximity(),
    origin: Area = Area(),
    group_cols: tuple[str, ...] = (),
    tolerance_cols: tuple[str, str] | None = None,
) -> DataFrame:
    """Candidates: pairs of featured moving fixes of two vessels within tolerance."""
    pairs = proximity_pairs(featured, prox, origin, fields=CANDIDATE_FIELDS, group_cols=group_cols, tolerance_cols=tolerance_cols)
    return pairs.select(*group_cols, *CANDIDATE_COLUMNS)


def dedupe_candidates(candidates: DataFrame) -> DataFrame:
    """One candidate per (mmsi_a, mmsi_b, ts_a, ts_b): the smallest by ``DEDUPE_ORDER``,
    NULLs first.  A grouped ``min`` over a struct, so it combines map-side."""
    key = ["mmsi_a", "mmsi_b", "ts_a", "ts_b"]
    best = F.min(F.struct(*[F.col(c) for c in DEDUPE_ORDER], F.col("dt_sec"))).alias("_best")
    return candidates.groupBy(*key).agg(best).select(
        *key, *[F.col("_best")[c].alias(c) for c in DEDUPE_ORDER], F.col("_best")["dt_sec"].alias("dt_sec")
    ).select(*CANDIDATE_COLUMNS)
