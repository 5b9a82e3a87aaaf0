"""Row filters of the cleaning stage.  Each keeps rows unchanged and passes every column
through, so they chain with ``DataFrame.transform`` in any combination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelpath.functions.geo import box_bounds, haversine_km
from keelpath.functions.times import instant
from keelpath.params import Area, Cleaning, Motion, Period


def real_position() -> Column:
    """Latitude and longitude in [-90, 90] and [-180, 180]: the 91/181 "not available" markers
    fail by range, and exactly (0, 0) is rejected."""
    lat, lon = F.col("lat"), F.col("lon")
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0) & ~((lat == 0.0) & (lon == 0.0))


def valid_positions(fixes: DataFrame) -> DataFrame:
    """Keep fixes with a time, a positive id and a real position."""
    return fixes.filter(F.col("ts").isNotNull() & (F.col("mmsi") > 0) & real_position())


def vessel_class(cleaning: Cleaning = Cleaning()) -> Column:
    mobile = F.col("mobile_type")
    return mobile.isNull() | mobile.isin(*cleaning.mobile_classes)


def mobile_class_filter(fixes: DataFrame, cleaning: Cleaning = Cleaning()) -> DataFrame:
    """Keep vessel transponders of the listed classes (exact text) or of unknown class."""
    return fixes.filter(vessel_class(cleaning))


def in_period(period: Period = Period()) -> Column:
    cond = F.col("ts") >= instant(period.start)
    return cond if period.end is None else cond & (F.col("ts") <= instant(period.end))


def time_range_filter(fixes: DataFrame, period: Period = Period()) -> DataFrame:
    """Keep fixes whose ``ts`` lies in the period, both ends inclusive."""
    return fixes.filter(in_period(period))


def in_box(area: Area = Area()) -> Column:
    lat_min, lat_max, lon_min, lon_max = box_bounds(area)
    return F.col("lat").between(lat_min, lat_max) & F.col("lon").between(lon_min, lon_max)


def bbox_filter(fixes: DataFrame, area: Area = Area()) -> DataFrame:
    """Keep fixes inside the rectangle around the study circle (bounds inclusive).

    Literal bounds, so the filter is pushed into Parquet scans of typed fix tables."""
    return fixes.filter(in_box(area))


def center_distance_km(area: Area = Area()) -> Column:
    return haversine_km(F.col("lat"), F.col("lon"), area.center_lat, area.center_lon)


def radius_filter(fixes: DataFrame, area: Area = Area()) -> DataFrame:
    """Add ``dist_center_km`` and keep fixes within the radius of the centre."""
    return fixes.withColumn("dist_center_km", center_distance_km(area)).filter(F.col("dist_center_km") <= area.radius_km)


def area_filter(fixes: DataFrame, area: Area = Area()) -> DataFrame:
    """The cheap rectangle first, then the exact circle."""
    return radius_filter(bbox_filter(fixes, area), area)


def service_vessel_filter(fixes: DataFrame, motion: Motion = Motion()) -> DataFrame:
    """Drop rows whose upper-cased name contains a service keyword as a substring.

    The test is per row: rows with a NULL name are kept."""
    upper = F.upper(F.col("name"))
    hit = F.lit(False)
    for word in motion.service_keywords:
        hit = hit | upper.contains(word.upper())
    return fixes.filter(F.col("name").isNull() | ~hit)


def moving_filter(fixes: DataFrame, motion: Motion = Motion()) -> DataFrame:
    """Keep fixes whose reported speed lies in [min, max] knots; NULL speed is dropped."""
    return fixes.filter(F.col("sog").between(motion.min_sog_kn, motion.max_sog_kn))
