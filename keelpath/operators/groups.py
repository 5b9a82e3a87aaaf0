"""Connected components of the encounter graph: vessels linked by chains of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelpath.sources.workspace import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int | None = None) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Each round takes, for every node, the smallest label among itself and its neighbours
    (a grouped ``min`` that combines map-side), then replaces labels whose own node has a
    smaller one by that, which roughly halves the distance to the component minimum.  Labels
    are always ids of the same component and only decrease, so the fixpoint is the component
    minimum.  Rounds run until no label changes; ``max_rounds`` only guards against a
    runaway job and raises rather than return labels that have not settled.  Each round's
    labels are stored, so plans stay short.  Returns ``node, label``."""
    both = edges.select(F.col(src).alias("node"), F.col(dst).alias("other")).filter(F.col(src) != F.col(dst))
    back = both.select(F.col("other").alias("node"), F.col("node").alias("other"))
    own = both.union(back).select("node", F.col("node").alias("other"))
    links = stored(both.union(back).union(own).distinct(), "component-links")
    labels = links.where("node = other").select(F.col("node").alias("other"), F.col("node").alias("label"))
    round_no = 0
    while True:
        round_no += 1
        if max_rounds is not None and round_no > max_rounds:
            raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
        before = F.min(F.when(F.col("node") == F.col("other"), F.col("label"))).alias("before")
        spread = stored(links.join(labels, "other").groupBy("node").agg(F.min("label").alias("label"), before), "component-labels")
        if spread.where("label < before").isEmpty():
            return spread.select("node", "label")
        # Only labels that improve are looked up, so the common ones of large components are not.
        lower = spread.select(F.col("node").alias("label"), F.col("label").alias("lower")).where("lower < label")
        improved = stored(spread.select("label").distinct().join(lower, "label"), "component-shortcuts")
        labels = spread.join(improved, "label", "left").select(F.col("node").alias("other"), F.coalesce("lower", "label").alias("label"))


def encounter_groups(events: DataFrame) -> DataFrame:
    """Per vessel in any event: its group (smallest id in the component), the number of
    vessels in the group and the number of events inside it."""
    labels = connected_components(events, "mmsi_a", "mmsi_b")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    inside = (
        events.select(F.col("mmsi_a").alias("node"))
        .join(labels, "node")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("group_events"))
    )
    return (
        labels.join(sizes, "label")
        .join(inside, "label", "left")
        .select(
            F.col("node").alias("mmsi"),
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce(F.col("group_events"), F.lit(0)).cast("bigint").alias("group_events"),
        )
    )
