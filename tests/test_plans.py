"""Plan properties: no Python UDFs or Cartesian products; filters reach the scan."""

from __future__ import annotations

import re

import pytest

from carbonframe import jobs

READ_ONLY_JOBS = [
    "period_emissions",
    "effective_dated_emissions",
    "emissions_rollup",
    "baseline_emissions",
    "target_leaderboard",
    "org_target_progress",
    "window_coverage",
    "emissions_with_fallback",
    "readings_in_period",
    "resolve_facility",
    "energy_intensity_ranking",
    "peak_demand_by_facility",
    "duplicate_reading_audit",
    "meter_gap_islands",
    "approx_distinct_meters_by_region",
    "weather_yoy",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def _pushed(plan: str) -> str:
    return " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))


def test_year_filter_reaches_the_scan(spark, sf001):
    pushed = _pushed(_plan(jobs.baseline_emissions(spark, sf001)))
    assert "GreaterThanOrEqual(reading_ts" in pushed and "LessThan(reading_ts" in pushed


def test_trailing_window_bound_reaches_the_scan(spark, sf001):
    assert "GreaterThan(reading_ts" in _pushed(_plan(jobs.trailing_emissions(spark, sf001)))
    assert "GreaterThan(reading_ts" in _pushed(_plan(jobs.org_target_progress(spark, sf001)))


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(jobs.monthly_energy(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("received_ts" not in s and "meter_id" not in s for s in schemas)


def test_factor_join_beyond_the_broadcast_bound_shuffles_and_agrees(spark, sf001):
    small = jobs.period_emissions(spark, sf001)
    assert "BroadcastExchange" in _plan(small)
    expected = sorted(small.collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = jobs.period_emissions(spark, sf001)
        assert "BroadcastExchange" not in _plan(large)
        assert sorted(large.collect()) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
