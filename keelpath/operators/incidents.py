"""Reported incidents against detected encounters: matching and a collision model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelpath.operators.ranking import global_row_number


def incident_event_match(incidents: DataFrame, events: DataFrame, max_dt_s: int = 3600) -> DataFrame:
    """For each incident report, the detected event of the same (unordered) vessel pair
    whose time is within ``max_dt_s`` of the reported time.

    Events hold one row per pair, so a report matches at most one event."""
    both = F.col("mmsi_2").isNotNull()
    reports = incidents.select(
        "incident_id",
        "reported_ts",
        F.when(both, F.least("mmsi_1", "mmsi_2")).alias("_pa"),
        F.when(both, F.greatest("mmsi_1", "mmsi_2")).alias("_pb"),
    )
    ev = events.select(
        F.col("mmsi_a").alias("_ea"), F.col("mmsi_b").alias("_eb"), "collision_ts", "dist_m", "danger_score"
    )
    diff = F.unix_seconds(F.col("collision_ts")) - F.unix_seconds(F.col("reported_ts"))
    cond = (F.col("_pa") == F.col("_ea")) & (F.col("_pb") == F.col("_eb")) & (F.abs(diff) <= max_dt_s)
    return reports.join(ev, cond, "left").select(
        "incident_id",
        F.col("_ea").isNotNull().alias("event_found"),
        "dist_m",
        "danger_score",
        F.when(F.col("_ea").isNotNull(), diff).alias("time_diff_s"),
    )


def _features(events: DataFrame) -> DataFrame:
    """Numeric features of an event from its own columns; NULL changes count as none."""
    return events.select(
        "mmsi_a",
        "mmsi_b",
        F.col("dist_m").cast("double").alias("f_dist_m"),
        F.col("dt_sec").cast("double").alias("f_dt_sec"),
        *[F.col(c).cast("double").alias(f"f_{c}") for c in ("score_distance", "score_course", "score_speed", "score_sparse", "score_last_signal")],
        F.coalesce(F.least("delta_sog_a", "delta_sog_b"), F.lit(0.0)).alias("f_min_dsog"),
        F.coalesce(F.greatest("delta_sog_a", "delta_sog_b"), F.lit(0.0)).alias("f_max_dsog"),
        F.coalesce(F.greatest("delta_cog_a", "delta_cog_b"), F.lit(0.0)).alias("f_max_dcog"),
    )


FEATURES = (
    "f_dist_m",
    "f_dt_sec",
    "f_score_distance",
    "f_score_course",
    "f_score_speed",
    "f_score_sparse",
    "f_score_last_signal",
    "f_min_dsog",
    "f_max_dsog",
    "f_max_dcog",
)


@dataclass(frozen=True)
class CollisionModel:
    """A fitted collision model, its training size and training-set ROC AUC."""

    model: PipelineModel | None
    n_train: int
    n_positive: int
    train_auc: float | None
    base_rate: float


def training_rows(incidents: DataFrame, events: DataFrame, max_dt_s: int = 3600) -> DataFrame:
    """Matched incidents with their event's features and the ``collided`` label."""
    matched = incident_event_match(incidents, events, max_dt_s).filter("event_found")
    keyed = incidents.select(
        "incident_id",
        F.least("mmsi_1", "mmsi_2").alias("mmsi_a"),
        F.greatest("mmsi_1", "mmsi_2").alias("mmsi_b"),
        F.col("collided").cast("double").alias("label"),
    )
    return matched.select("incident_id").join(keyed, "incident_id").join(_features(events), ["mmsi_a", "mmsi_b"])


def fit_collision_model(incidents: DataFrame, events: DataFrame, max_dt_s: int = 3600, reg: float = 0.1) -> CollisionModel:
    """Fit a standardised logistic regression of ``collided`` on the event features.

    With no labelled match, or only one class, there is nothing to separate and the model
    is the observed collision rate (0.5 with no data)."""
    train = training_rows(incidents, events, max_dt_s).cache()
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("pos")).first()
    n, pos = int(stats["n"]), int(stats["pos"])
    base = pos / n if n else 0.5
    if n == 0 or pos in (0, n):
        train.unpersist()
        return CollisionModel(None, n, pos, None, base)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    auc = roc_auc(train.withColumn("margin", _margin(model)), "margin")
    train.unpersist()
    return CollisionModel(model, n, pos, auc, base)


def save_collision_model(spark: SparkSession, fitted: CollisionModel, path: str) -> DataFrame:
    """Write the model below ``path``/model, if there is one, and its training report (rows,
    collisions, area under the ROC curve, base rate) below ``path``/report; returns the report."""
    if fitted.model is not None:
        fitted.model.write().save(f"{path}/model")
    row = (fitted.n_train, fitted.n_positive, fitted.train_auc, fitted.base_rate)
    report = spark.createDataFrame([row], "n_train long, n_positive long, train_auc double, base_rate double")
    report.write.parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/report")


def _margin(model: PipelineModel) -> Column:
    """The fitted log-odds as plain arithmetic on the features, so tasks need no model object."""
    _, scaler, regression = model.stages
    spread = scaler.std.toArray()
    weights = [c / d if d else 0.0 for c, d in zip(regression.coefficients.toArray().tolist(), spread.tolist())]
    offset = regression.intercept - sum(w * m for w, m in zip(weights, scaler.mean.toArray().tolist()))
    return sum((F.col(c) * w for c, w in zip(FEATURES, weights)), F.lit(float(offset)))


def score_collisions(fitted: CollisionModel, events: DataFrame) -> DataFrame:
    """``p_collision`` for every event; events with equal features get equal values."""
    feats = _features(events)
    if fitted.model is None:
        return feats.select("mmsi_a", "mmsi_b", F.lit(float(fitted.base_rate)).alias("p_collision"))
    return feats.select("mmsi_a", "mmsi_b", (1 / (1 + F.exp(-_margin(fitted.model)))).alias("p_collision"))


def roc_auc(scores: DataFrame, score_col: str = "p_collision", label_col: str = "label") -> float | None:
    """Area under the ROC curve of a score against a 0/1 label: the share of pairs of a 1 and
    a 0 in which the 1 scores higher, equal scores counting half.

    It follows from the ranks of the 1s, so no pairs are formed.  Rows without a score or a
    label do not count."""
    rows = scores.select(F.col(score_col).cast("double").alias("s"), F.col(label_col).cast("double").alias("y"))
    ranked = global_row_number(rows.dropna(), [F.col("s").asc()])
    tied = ranked.groupBy("s").agg(F.avg("rank").alias("rank"), F.sum("y").alias("ones"), F.sum(1 - F.col("y")).alias("zeros"))
    ones, zeros, ranks = tied.agg(F.sum("ones"), F.sum("zeros"), F.sum(F.col("rank") * F.col("ones"))).first()
    return (ranks - ones * (ones + 1) / 2) / (ones * zeros) if ones and zeros else None
