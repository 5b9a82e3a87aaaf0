"""The collision model on held-out incidents, and incident matching rules."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Row
from pyspark.sql import functions as F

from keelpath.operators.incidents import (
    CollisionModel,
    _features,
    fit_collision_model,
    incident_event_match,
    roc_auc,
    save_collision_model,
    score_collisions,
    training_rows,
)
from keelpath.plans import queries as q


def test_held_out_auc(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    events = q.located_events(spark, folder).cache()
    incidents = q.table(spark, folder, "incident_labels")
    fit_half = incidents.filter(F.col("incident_id") % 2 == 0)
    test_half = incidents.filter(F.col("incident_id") % 2 == 1)
    labels = training_rows(test_half, events).select("mmsi_a", "mmsi_b", "label")
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < 5:
        pytest.skip("too few held-out incidents of one label")
    fitted = fit_collision_model(fit_half, events)
    scored = score_collisions(fitted, events).join(labels, ["mmsi_a", "mmsi_b"])
    assert roc_auc(scored) >= 0.7
    report = save_collision_model(spark, fitted, str(tmp_path / "collisions")).first()
    assert report["train_auc"] == fitted.train_auc >= 0.7
    again = PipelineModel.load(str(tmp_path / "collisions" / "model"))
    assert again.stages[-1].coefficients == fitted.model.stages[-1].coefficients


def test_report_without_a_model(spark, tmp_path):
    report = save_collision_model(spark, CollisionModel(None, 0, 0, None, 0.5), str(tmp_path / "none"))
    assert [tuple(r) for r in report.collect()] == [(0, 0, None, 0.5)]


def test_match_ignores_order_and_missing_vessel(spark):
    # Made-up incidents and one made-up event.
    t = dt.datetime(2021, 12, 5, 12, 0, tzinfo=dt.timezone.utc)
    incidents = spark.createDataFrame(
        [
            Row(incident_id=1, mmsi_1=20, mmsi_2=10, reported_ts=t + dt.timedelta(minutes=30)),
            Row(incident_id=2, mmsi_1=10, mmsi_2=None, reported_ts=t),
            Row(incident_id=3, mmsi_1=10, mmsi_2=20, reported_ts=t + dt.timedelta(seconds=3601)),
        ],
        "incident_id long, mmsi_1 long, mmsi_2 long, reported_ts timestamp",
    )
    events = spark.createDataFrame([Row(mmsi_a=10, mmsi_b=20, collision_ts=t, dist_m=4.0, danger_score=150)])
    got = {r["incident_id"]: r for r in incident_event_match(incidents, events).collect()}
    assert got[1]["event_found"] and got[1]["time_diff_s"] == -1800 and got[1]["danger_score"] == 150
    assert not got[2]["event_found"] and got[2]["dist_m"] is None
    assert not got[3]["event_found"]


def test_scores_equal_those_of_the_fitted_model(spark, sf001):
    events = q.located_events(spark, sf001).cache()
    fitted = fit_collision_model(q.table(spark, sf001, "incident_labels"), events)
    assert fitted.model is not None
    own = {(r["mmsi_a"], r["mmsi_b"]): r["p_collision"] for r in score_collisions(fitted, events).collect()}
    for r in fitted.model.transform(_features(events)).collect():
        assert own[r["mmsi_a"], r["mmsi_b"]] == pytest.approx(r["probability"][1], abs=1e-9)


def test_no_model_object_enters_the_tasks(spark, sf001, monkeypatch):
    events = q.located_events(spark, sf001).cache()
    monkeypatch.setattr(PipelineModel, "transform", lambda *_: pytest.fail("the model would be sent to the tasks"))
    fitted = fit_collision_model(q.table(spark, sf001, "incident_labels"), events)
    assert fitted.model is not None and 0.5 <= fitted.train_auc <= 1


@pytest.mark.parametrize("distinct", [40, 1_000_000])
def test_area_under_the_curve_equals_that_of_all_pairs(spark, distinct):
    rng = np.random.default_rng(1)
    score = rng.integers(0, distinct, 3000)
    label = rng.random(3000) < 0.3 + 0.4 * score / distinct
    gap = score[label][:, None] - score[~label]
    rows = [*zip(score.astype(float).tolist(), label.astype(float).tolist()), (5.0, None), (None, 1.0)]
    scores = spark.createDataFrame(rows, "p_collision double, label double")
    assert roc_auc(scores) == pytest.approx(((gap > 0) + (gap == 0) / 2).mean(), abs=1e-12)
    assert roc_auc(scores.where("label = 1")) is None and roc_auc(scores.limit(0)) is None
