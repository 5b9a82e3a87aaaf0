"""The most dangerous encounters as they were known at the end of each day.

A list as of a day is what detection would report if the reports ended there.  All lists come
from one search of the whole period, because little depends on its end: which candidates there
are yet, and whether a fix is its vessel's last signal so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelpath.functions.times import instant, utc_date
from keelpath.operators.encounters import closest_approach, event_order, with_danger_score, with_event_location
from keelpath.operators.motion import with_motion_features
from keelpath.operators.proximity import CANDIDATE_COLUMNS, CANDIDATE_FIELDS, proximity_pairs
from keelpath.params import JobParams

PAIR = ["mmsi_a", "mmsi_b"]
NEVER = 1 << 30


def events_by_day(moving: DataFrame, params: JobParams = JobParams()) -> DataFrame:
    """Every pair's encounter as of each day (``as_of_day``) from its first candidate on.

    ``moving`` are the moving fixes of one period with an end.  Per pair and day only the closest
    candidate is kept; the best one so far is carried on to the days without a closer one."""
    featured = with_motion_features(moving, params.track_chunk_s).fillna({"next_fix_day": NEVER})
    # In place of "is the last signal", a candidate carries the day on which that ends.  Of equal
    # candidates the least is chosen either way.
    fields = CANDIDATE_FIELDS | {"is_last": "next_fix_day"}
    pairs = proximity_pairs(featured, params.proximity, params.area, fields=fields).select(*CANDIDATE_COLUMNS)
    day = F.unix_date(utc_date(F.greatest("ts_a", "ts_b")))
    daily = closest_approach(pairs.withColumn("day", day), group_cols=("day",))

    so_far = Window.partitionBy(*PAIR).orderBy("day")
    # The order of closest_approach, which its columns follow.
    found = [c for c in daily.columns if c not in ("day", *PAIR)]
    millimetres = F.floor(F.col("dist_m") * 1000 + 0.5)
    best = daily.select(
        *PAIR,
        "day",
        F.min(F.struct(millimetres.alias("mm"), *found)).over(so_far).alias("best"),
        F.lead("day").over(so_far).alias("next_day"),
    )
    last_day = F.unix_date(utc_date(instant(params.period.end)))
    until = F.coalesce(F.col("next_day") - 1, last_day)
    carried = best.withColumn("as_of", F.explode(F.sequence("day", until))).select(*PAIR, "as_of", *[F.col("best")[c].alias(c) for c in found])
    current = {c: (F.col(c) > F.col("as_of")).cast("int") for c in ("is_last_a", "is_last_b")}
    events = with_event_location(with_danger_score(carried.withColumns(current), params.scoring))
    return events.withColumn("as_of_day", F.date_from_unix_date("as_of")).drop("as_of")


def daily_danger_list(moving: DataFrame, params: JobParams = JobParams()) -> DataFrame:
    """The ``report.top_n`` most dangerous encounters as of each day, and whether each pair is new
    to the list since the day before."""
    by_day = Window.partitionBy("as_of_day").orderBy(*event_order())
    top = events_by_day(moving, params).withColumn("rank", F.row_number().over(by_day)).where(F.col("rank") <= params.report.top_n)
    before = F.lag("as_of_day").over(Window.partitionBy(*PAIR).orderBy("as_of_day"))
    return top.select(
        "as_of_day", "rank", *PAIR, "danger_score", "dist_m", "collision_ts",
        F.coalesce(before < F.date_sub("as_of_day", 1), F.lit(True)).alias("is_new"),
    )
