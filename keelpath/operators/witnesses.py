"""The vessels that were near a reported incident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelpath.functions.geo import haversine_km
from keelpath.operators.encounters import distance_mm
from keelpath.operators.quality import real_position
from keelpath.params import EARTH_RADIUS_KM
from keelpath.sources.workspace import stored


def place_incidents(incidents: DataFrame, events: DataFrame, max_dt_s: int = 3600) -> DataFrame:
    """The incidents with a place, ``lat`` and ``lon``: the reported one if it is real, else that of
    the event of the same two vessels within ``max_dt_s`` of the reported time."""
    pair = {"mmsi_a": F.least("mmsi_1", "mmsi_2"), "mmsi_b": F.greatest("mmsi_1", "mmsi_2")}
    both = F.col("mmsi_1").isNotNull() & F.col("mmsi_2").isNotNull()
    keyed = incidents.withColumns({c: F.when(both, x) for c, x in pair.items()})
    seen = events.select("mmsi_a", "mmsi_b", "collision_ts", "collision_lat", "collision_lon")
    close = F.abs(F.unix_seconds("collision_ts") - F.unix_seconds("reported_ts")) <= max_dt_s
    found = keyed.join(seen, ["mmsi_a", "mmsi_b"], "left")
    real = F.coalesce(real_position(), F.lit(False))
    place = {c: F.when(real, F.col(c)).when(close, F.col(f"collision_{c}")) for c in ("lat", "lon")}
    return found.select("incident_id", "mmsi_1", "mmsi_2", "reported_ts", *[x.alias(c) for c, x in place.items()]).dropna(subset=["lat", "lon"])


#: Finest cells a degree, and how often they are doubled for the coarser ones; the last is one cell for all.
CELLS_PER_DEG, DOUBLINGS, EVERYWHERE = 128, (0, 2, 4, 6, 8, 10), 31
CELL = ["bin", "doublings", "lat_cell", "lon_cell"]


def _cell(degrees: Column) -> Column:
    return F.floor(degrees * CELLS_PER_DEG).cast("int")


def _coarse(cell: str, doublings: str = "doublings") -> Column:
    return F.expr(f"shiftright({cell}, {doublings})")


def _with_cells(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    return df.withColumns({"lat_cell": _cell(F.col(lat) + 90), "lon_cell": F.pmod(_cell(F.col(lon) + 180), F.lit(360 * CELLS_PER_DEG))})


def _search_cells(sized: DataFrame) -> DataFrame:
    """Repeat each place for all cells within ``reach_deg`` of it, the farthest any point of its own cell lies.

    The way there leads along the place's parallel, then along a meridian."""
    size = F.pow(F.lit(2.0), F.col("doublings")) / CELLS_PER_DEG
    lat, lon = F.col("at_lat"), F.col("at_lon")
    off = lambda x, cell: F.greatest(x - _coarse(cell) * F.col("size"), (_coarse(cell) + 1) * F.col("size") - x)
    reach = off(lat + 90, "lat_cell") + off(F.pmod(lon + 180, F.lit(360.0)), "lon_cell") * F.cos(F.radians(lat)) + 1e-6
    everywhere = F.col("doublings") == EVERYWHERE
    known = sized.withColumn("size", size).withColumn("reach_deg", F.when(everywhere, 360.0).otherwise(reach))
    sine = F.sin(F.radians("reach_deg")) / F.cos(F.radians(lat))
    # A circle around a pole touches every longitude.
    wide = F.when(F.abs(lat) + F.col("reach_deg") < 90, F.degrees(F.asin(sine)) + 1e-6).otherwise(180.0)
    ends = {
        "south": _cell(F.greatest(lat + 90 - F.col("reach_deg"), F.lit(0.0))), "north": _cell(F.least(lat + 90 + F.col("reach_deg"), F.lit(180.0))),
        "west": _cell(lon + 180 - wide), "east": _cell(lon + 180 + wide),
    }
    around = F.expr(f"shiftright({360 * CELLS_PER_DEG}, doublings)")
    cells = lambda a, b: F.sequence(_coarse(a), _coarse(b))
    lons = F.array_distinct(F.transform(cells("west", "east"), lambda x: F.pmod(x, around)))
    found = known.withColumns(ends).withColumn("lat_cell", F.explode(F.when(everywhere, F.array(F.lit(0))).otherwise(cells("south", "north"))))
    return found.withColumn("lon_cell", F.explode(F.when(everywhere, F.array(F.lit(0))).otherwise(lons))).drop("size", *ends)


def _bin(ts: str, within_s: int) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(within_s))


def _coarsened() -> dict[str, Column]:
    return {c: _coarse(c) for c in CELL[2:]}


def surroundings(placed: DataFrame, seen: DataFrame, n: int, within_s: int) -> DataFrame:
    """Each incident with the bins of time and the cells that its ``n`` nearest vessels must be in.

    The smallest cell around the place that held enough vessels at the time bounds how far away
    they can be: ``reach_deg``, the smaller the denser the traffic."""
    # Each vessel counts in one cell a bin.  All times of the incident's own bin are near enough to it.
    vessels = seen.groupBy("bin", "mmsi").agg(F.min(F.struct("lat_cell", "lon_cell")).alias("at"))
    held = vessels.groupBy("bin", "at.lat_cell", "at.lon_cell").agg(F.count("*").alias("held"))
    sizes = F.explode(F.array(*map(F.lit, DOUBLINGS)))
    held = held.withColumn("doublings", sizes).withColumns(_coarsened()).groupBy(*CELL).agg(F.sum("held").alias("held"))

    places = placed.withColumnsRenamed({"lat": "at_lat", "lon": "at_lon"})
    here = _bin("reported_ts", within_s)
    asked = _with_cells(places, "at_lat", "at_lon").withColumns({"bin": here, "doublings": sizes}).withColumns(_coarsened())
    # Two of the vessels may be the involved ones.
    enough = asked.join(held.where(F.col("held") >= n + 2), CELL, "left")
    smallest = F.coalesce(F.min(F.when(F.col("held").isNotNull(), F.col("doublings"))), F.lit(EVERYWHERE))
    sized = _with_cells(enough.groupBy(*places.columns).agg(smallest.alias("doublings")), "at_lat", "at_lon")
    return _search_cells(sized).withColumn("bin", F.explode(F.array(here - 1, here, here + 1)))


def nearest_vessels(placed: DataFrame, fixes: DataFrame, n: int = 5, within_s: int = 900) -> DataFrame:
    """For each placed incident, the ``n`` other vessels nearest to it within ``within_s`` of its time.

    Each vessel counts with its nearest fix, the earliest if several are.  Incidents meet only the
    fixes of their surroundings; every task keeps one per incident and vessel before the shuffle."""
    seen = _with_cells(fixes.select("mmsi", "ts", "lat", "lon", _bin("ts", within_s).alias("bin")))
    wanted = stored(surroundings(placed, seen, n, within_s), "search-cells")
    used = wanted.select("bin", "doublings").distinct()
    # Both sides are dealt by cell, so a task holds only the incidents of one cell at a time.
    near = seen.join(used, "bin").withColumns(_coarsened()).join(wanted.hint("merge"), CELL)
    involved = (F.col("mmsi") == F.col("mmsi_1")) | (F.col("mmsi") == F.col("mmsi_2"))
    in_time = F.abs(F.unix_micros("ts") - F.unix_micros("reported_ts")) <= within_s * 1_000_000
    km = haversine_km("lat", "lon", "at_lat", "at_lon")
    measured = near.where(in_time & ~F.coalesce(involved, F.lit(False))).withColumn("dist_km", km)
    measured = measured.where(F.col("dist_km") <= F.radians("reach_deg") * EARTH_RADIUS_KM)
    fix = F.struct(distance_mm(F.col("dist_km") * 1000).alias("mm"), "ts", "dist_km")
    best = measured.groupBy("incident_id", "mmsi").agg(F.min(fix).alias("fix"))
    order = Window.partitionBy("incident_id").orderBy("fix.mm", "mmsi")
    return best.withColumn("witness_no", F.row_number().over(order)).where(F.col("witness_no") <= n).select(
        "incident_id", "witness_no", "mmsi", F.col("fix.ts").alias("seen_ts"), F.col("fix.dist_km").alias("dist_km")
    )
