"""From candidates to ranked encounter events: danger score, closest approach per vessel
pair, event place and time, ranking, top-N and labelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelpath.operators.names import UNKNOWN_NAME
from keelpath.operators.proximity import CANDIDATE_COLUMNS, DEDUPE_ORDER
from keelpath.operators.ranking import global_row_number, top_n
from keelpath.params import Scoring

SCORE_COLUMNS: tuple[str, ...] = (
    "score_distance",
    "score_course",
    "score_speed",
    "score_sparse",
    "score_last_signal",
)

RANKED_COLUMNS: tuple[str, ...] = (
    "rank",
    "mmsi_a",
    "mmsi_b",
    "danger_score",
    "dist_m",
    "collision_ts",
    "collision_lat",
    "collision_lon",
)


def distance_mm(dist_m: Column) -> Column:
    """Distance in whole millimetres, used wherever distances are compared for order."""
    return F.floor(dist_m * F.lit(1000.0) + F.lit(0.5)).cast("bigint")


def score_distance(s: Scoring = Scoring()) -> Column:
    d = F.col("dist_m")
    return (
        F.when(d <= s.near_m, F.lit(s.near_points))
        .when(d <= s.close_m, F.lit(s.close_points))
        .otherwise(F.lit(s.far_points))
        .cast("int")
    )


def score_course(s: Scoring = Scoring()) -> Column:
    m = F.greatest(F.coalesce(F.col("delta_cog_a"), F.lit(0.0)), F.coalesce(F.col("delta_cog_b"), F.lit(0.0)))
    return (
        F.when(m > s.sharp_turn_deg, F.lit(s.sharp_turn_points))
        .when(m > s.turn_deg, F.lit(s.turn_points))
        .otherwise(F.lit(0))
        .cast("int")
    )


def score_speed(s: Scoring = Scoring()) -> Column:
    a = F.coalesce(F.col("delta_sog_a"), F.lit(0.0))
    b = F.coalesce(F.col("delta_sog_b"), F.lit(0.0))
    return (
        F.when(F.least(a, b) <= -s.speed_change_kn, F.lit(s.slowdown_points))
        .when(F.greatest(a, b) >= s.speed_change_kn, F.lit(s.speedup_points))
        .otherwise(F.lit(0))
        .cast("int")
    )


def score_sparse(s: Scoring = Scoring()) -> Column:
    """Only the lower-id vessel's reporting gap is penalised."""
    return F.when(F.col("report_interval_a") > s.sparse_gap_s, F.lit(s.sparse_points)).otherwise(F.lit(0)).cast("int")


def score_last_signal(s: Scoring = Scoring()) -> Column:
    last = (F.col("is_last_a") == 1) | (F.col("is_last_b") == 1)
    return F.when(last, F.lit(s.last_signal_points)).otherwise(F.lit(0)).cast("int")


def with_danger_score(candidates: DataFrame, s: Scoring = Scoring()) -> DataFrame:
    """Add the five components and ``danger_score``, their plain sum."""
    scored = candidates.withColumns(
        {
            "score_distance": score_distance(s),
            "score_course": score_course(s),
            "score_speed": score_speed(s),
            "score_sparse": score_sparse(s),
            "score_last_signal": score_last_signal(s),
        }
    )
    total = sum((F.col(c) for c in SCORE_COLUMNS[1:]), F.col(SCORE_COLUMNS[0]))
    return scored.withColumn("danger_score", total.cast("int"))


def closest_approach(candidates: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per vessel pair: its candidate with the smallest distance in whole
    millimetres, then earliest ``ts_a``, then earliest ``ts_b``, remaining ties broken by
    the candidate de-duplication order.

    A grouped ``min`` over a struct: it combines map-side, so a pair of vessels that stay
    together for hours reduces inside each task before anything is shuffled.  Because the
    order extends the de-duplication order, running it on raw or de-duplicated
    candidates gives the same rows.  Any extra columns (scores) are carried along."""
    key = [*group_cols, "mmsi_a", "mmsi_b"]
    lead = ["ts_a", "ts_b", *DEDUPE_ORDER]
    rest = [c for c in candidates.columns if c not in key and c not in lead]
    best = F.min(F.struct(distance_mm(F.col("dist_m")).alias("_mm"), *[F.col(c) for c in lead], *[F.col(c) for c in rest]))
    out = candidates.groupBy(*key).agg(best.alias("_best"))
    return out.select(*key, *[F.col("_best")[c].alias(c) for c in lead + rest])


def with_event_location(events: DataFrame) -> DataFrame:
    """Event place is the mean of the two fixes, its time the earlier timestamp."""
    return events.withColumns(
        {
            "collision_lat": (F.col("lat_a") + F.col("lat_b")) / F.lit(2.0),
            "collision_lon": (F.col("lon_a") + F.col("lon_b")) / F.lit(2.0),
            "collision_ts": F.least(F.col("ts_a"), F.col("ts_b")),
        }
    )


def event_order() -> list[Column]:
    """Most dangerous first; ties by distance in millimetres, then by the pair ids."""
    return [
        F.col("danger_score").desc(),
        distance_mm(F.col("dist_m")).asc(),
        F.col("mmsi_a").asc(),
        F.col("mmsi_b").asc(),
    ]


def rank_events(events: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rank`` 1..n over all events in ``event_order`` (per group, if given)."""
    return global_row_number(events, event_order(), "rank", group_cols=group_cols)


def top_events(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most dangerous events with their rank; empty when there is none."""
    return top_n(events, event_order(), n, "rank")


def label_events(top: DataFrame, names: DataFrame) -> DataFrame:
    """Attach ``name_a`` and ``name_b``; a vessel without a resolved name is UNKNOWN.

    ``top`` is a top-N list, so its ids bound the names that are looked up."""
    ids = top.select(F.col("mmsi_a").alias("mmsi")).union(top.select(F.col("mmsi_b").alias("mmsi"))).distinct()
    wanted = names.join(ids, "mmsi", "left_semi")
    na = wanted.select(F.col("mmsi").alias("mmsi_a"), F.col("vessel_name").alias("name_a"))
    nb = wanted.select(F.col("mmsi").alias("mmsi_b"), F.col("vessel_name").alias("name_b"))
    return (
        top.join(na, "mmsi_a", "left")
        .join(nb, "mmsi_b", "left")
        .withColumn("name_a", F.coalesce(F.col("name_a"), F.lit(UNKNOWN_NAME)))
        .withColumn("name_b", F.coalesce(F.col("name_b"), F.lit(UNKNOWN_NAME)))
    )


__all__ = [
    "CANDIDATE_COLUMNS",
    "RANKED_COLUMNS",
    "SCORE_COLUMNS",
    "closest_approach",
    "distance_mm",
    "event_order",
    "label_events",
    "rank_events",
    "top_events",
    "with_danger_score",
    "with_event_location",
]
