"""Plan shapes: no all-pairs joins or Python evaluation in the batch plans, pruning and
push-down into scans of typed fix tables."""

from __future__ import annotations

import os

import pytest

from keelpath.operators import quality
from keelpath.operators.proximity import tolerance_cover
from keelpath.plans import queries as q
from keelpath.plans.cleaning import cleaning_stages
from keelpath.sources.reports import typed_fixes, with_day


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [q.located_events, q.vessel_daily_stats, q.port_stays])
def test_no_nested_loops_or_python(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_tolerance_box_is_computed_once_per_fix(spark):
    """Its width must not be worked out again for every bucket and every bound."""
    fixes = spark.createDataFrame([], "mmsi long, ts timestamp, lat double, lon double")
    plan = tolerance_cover(fixes)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ASIN(") == 1


def test_filters_reach_typed_scan(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "ais_reports.parquet"))
    table = str(tmp_path / "fixes")
    with_day(typed_fixes(raw)).write.partitionBy("day").parquet(table)
    stored = spark.read.parquet(table)
    df = quality.bbox_filter(stored.filter("day = date'2021-12-13'")).select("mmsi", "lat")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon), GreaterThanOrEqual(lat," in plan
    assert "ReadSchema: struct<mmsi:bigint,lat:double,lon:double>" in plan


def test_top_list_is_bounded(spark, sf0001):
    plan = _plan(q.top_events_table(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_reports_are_read_once_with_the_needed_columns(spark, sf0001):
    """Cleaning stores what it reads from the reports: no later plan scans them again."""
    assert "ais_reports" not in _plan(q.clean_fixes(spark, sf0001))
    assert "ais_reports" not in _plan(q.traffic_density_grid(spark, sf0001))
    plan = _plan(cleaning_stages(q.parse_fields(spark, sf0001, q.TRACK_FIELDS)).in_radius)
    assert plan.count("FileScan") == 1
    for unused in ("nav_status", "heading", "ship_type"):
        assert unused not in plan
