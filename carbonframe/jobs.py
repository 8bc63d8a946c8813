"""Runnable jobs: each loads the tables under ``location`` and runs one operator.

Every function takes ``(spark, location)`` and returns a DataFrame with the
operator's default parameters (the shipped data's reference time is
2026-06-14 18:00 UTC). Jobs that write stores use a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonframe.functions import json_export, sql
from carbonframe.functions.calendar import DEFAULT_AS_OF
from carbonframe.operators import annual, audit, demand, diagnose, lookup, measure, outlook, pricing, quality, site_series, targets, weather_model
from carbonframe.operators.fault_dates import fault_dates as _fault_dates
from carbonframe.plans import answers, findings, review
from carbonframe.session import work_dir
from carbonframe.sources import sinks
from carbonframe.sources.monthly_store import MonthlyEmissionsStore, refresh_by_arrival
from carbonframe.sources.tables import load_tables, table_row_counts as _row_counts, validate_tables


def _t(spark: SparkSession, location: str):
    return load_tables(spark, location)


# Sources and sinks ---------------------------------------------------------


def load_and_validate_tables(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    # Reading each source table applies its declared schema and fails on a
    # missing required column.
    for name in ("facilities", "energy_readings", "weather", "emission_factors", "targets"):
        getattr(t, name)
    return validate_tables(spark, location)


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    return _row_counts(spark, location)


def snapshot_write(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    base = work_dir(spark, "snapshot")
    sinks.write_snapshot(t.emission_factors, f"{base}/emission_factors")
    sinks.write_snapshot(t.targets, f"{base}/targets")
    # The facilities target first holds another table, to show that the
    # overwrite replaces rows and schema alike.
    sinks.write_snapshot(t.targets, f"{base}/facilities")
    return sinks.write_snapshot(t.facilities, f"{base}/facilities")


def hourly_feed_append(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    base = work_dir(spark, "feed")
    for _ in range(2):
        sinks.feed_append(f"{base}/energy_readings", f"{base}/weather", t.energy_readings, t.weather, DEFAULT_AS_OF)
    return spark.read.schema(t.energy_readings.schema).parquet(f"{base}/energy_readings")


def backfill_catch_up(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    store = f"{work_dir(spark, 'backfill')}/energy_readings"
    # Hourly steps grouped into commits of 31 days; each commit takes exactly
    # the rows its hourly steps would.
    sinks.backfill_catch_up(store, t.energy_readings, DEFAULT_AS_OF, steps_per_commit=24 * 31)
    return spark.read.schema(t.energy_readings.schema).parquet(store)


def readings_upsert_merge(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    store = work_dir(spark, "merge")
    r = t.energy_readings
    # Batches split by arrival time, merged in order, the last one twice.
    cuts = ["2024-01-01", "2025-01-01", "2026-01-01"]
    lo = None
    for cut in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_ts") >= F.to_timestamp(F.lit(lo)))
        if cut is not None:
            cond = cond & (F.col("received_ts") < F.to_timestamp(F.lit(cut)))
        sinks.upsert_merge(store, r.where(cond))
        lo = cut
    sinks.upsert_merge(store, r.where(F.col("received_ts") >= F.to_timestamp(F.lit(cuts[-1]))))
    return sinks.read_merge_store(spark, store, r.schema)


def monthly_emissions_refresh(spark: SparkSession, location: str) -> DataFrame:
    """A new store of monthly emissions, fed with the readings of one month of arrival after another."""
    t = _t(spark, location)
    store = MonthlyEmissionsStore(spark, work_dir(spark, "monthly-emissions"))
    return refresh_by_arrival(store, t.energy_readings, t.facilities, t.emission_factors)


def reading_quarantine(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    base = work_dir(spark, "quarantine")
    return sinks.quarantine(t.energy_readings, t.facilities, f"{base}/clean", f"{base}/quarantined")


def reading_dedup_latest(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    path = f"{work_dir(spark, 'dedup')}/energy_readings"
    return sinks.write_snapshot(quality.reading_dedup_latest(t.energy_readings), path)


def results_json_export(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return json_export.monthly_energy_json(t.energy_readings, t.facilities)


def sql_function_serving(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sql.portfolio_via_sql(spark, t)


# Lookups and measures ------------------------------------------------------


def list_facilities(spark: SparkSession, location: str) -> DataFrame:
    return measure.list_facilities(_t(spark, location).facilities)


def resolve_facility(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return lookup.resolve_facility(t.lookup_requests, t.facilities)


def resolve_period(spark: SparkSession, location: str) -> DataFrame:
    return lookup.resolve_period(_t(spark, location).lookup_requests, DEFAULT_AS_OF)


def readings_in_period(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return lookup.readings_in_period(t.window_requests, t.energy_readings)


def monthly_energy(spark: SparkSession, location: str) -> DataFrame:
    return measure.monthly_energy(_t(spark, location).energy_readings)


def degree_hours(spark: SparkSession, location: str) -> DataFrame:
    return measure.degree_hours(_t(spark, location).weather)


def monthly_weather(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return measure.monthly_weather(t.weather, t.facilities)


def city_monthly_weather(spark: SparkSession, location: str) -> DataFrame:
    return measure.city_monthly_weather(_t(spark, location).weather)


def reading_emissions(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return pricing.reading_emissions(t.energy_readings, t.facilities, t.emission_factors)


def period_emissions(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return measure.period_emissions(t.window_requests, t.energy_readings, t.facilities, t.emission_factors)


def effective_dated_emissions(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return measure.effective_dated_emissions(t.window_requests, t.energy_readings, t.facilities, t.emission_factors)


def emissions_rollup(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return measure.emissions_rollup(t.energy_readings, t.facilities, t.emission_factors)


def regional_monthly_emissions(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return measure.regional_monthly_emissions(t.energy_readings, t.facilities, t.emission_factors)


def baseline_emissions(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return measure.baseline_emissions(t.energy_readings, t.facilities, t.emission_factors)


def requested_site_series(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return site_series.requested_site_series(t.window_requests, t.energy_readings, t.weather, t.facilities)


# Annual reports and audit --------------------------------------------------


def annual_esg_report(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return annual.annual_esg_report(t.energy_readings, t.facilities, t.emission_factors)


def emissions_change_drivers(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return annual.emissions_change_drivers(t.energy_readings, t.facilities, t.emission_factors)


def audited_emissions_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Writes the audited readings, the rejected ones and the ledger; returns the ledger."""
    t = _t(spark, location)
    return audit.write_ledger(t.energy_readings, t.facilities, t.emission_factors, work_dir(spark, "ledger"))


def emissions_restatements(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return audit.emissions_restatements(t.energy_readings, t.facilities, t.emission_factors)


# Targets -------------------------------------------------------------------


def latest_reading(spark: SparkSession, location: str) -> DataFrame:
    return targets.latest_reading(_t(spark, location).energy_readings)


def trailing_emissions(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return targets.trailing_emissions(t.energy_readings, t.facilities, t.emission_factors)


def target_progress(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return targets.target_progress(t.energy_readings, t.facilities, t.emission_factors, t.targets)


def target_trajectory_monthly(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return targets.target_trajectory_monthly(t.energy_readings, t.facilities, t.emission_factors, t.targets)


def org_target_progress(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return targets.org_target_progress(t.energy_readings, t.facilities, t.emission_factors, t.targets)


def target_leaderboard(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return targets.target_leaderboard(t.energy_readings, t.facilities, t.emission_factors, t.targets)


def worst_offenders(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    board = targets.target_leaderboard(t.energy_readings, t.facilities, t.emission_factors, t.targets)
    return targets.worst_offenders(board)


def above_baseline_sites(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return targets.above_baseline_sites(
        targets.progress_detail(t.energy_readings, t.facilities, t.emission_factors, t.targets)
    )


def portfolio_summary(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    board = targets.leaderboard_detail(t.energy_readings, t.facilities, t.emission_factors, t.targets)
    return targets.portfolio_summary(board)


def energy_intensity_ranking(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return targets.energy_intensity_ranking(t.energy_readings, t.facilities)


def emissions_forecast(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return outlook.emissions_forecast(t.energy_readings, t.facilities, t.emission_factors, t.targets)


def weather_adjusted_baseline(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return outlook.weather_adjusted_baseline(t.energy_readings, t.weather, t.facilities, t.emission_factors, t.targets)


# Diagnosis -----------------------------------------------------------------


def energy_yoy(spark: SparkSession, location: str) -> DataFrame:
    return diagnose.energy_yoy(_t(spark, location).energy_readings)


def weather_yoy(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return diagnose.weather_yoy(t.weather, t.facilities)


def neighbour_break(spark: SparkSession, location: str) -> DataFrame:
    return diagnose.neighbour_break(diagnose.energy_yoy(_t(spark, location).energy_readings))


def flagged_months(spark: SparkSession, location: str) -> DataFrame:
    return findings.diagnosis(_t(spark, location))["flagged"]


def anomaly_episodes(spark: SparkSession, location: str) -> DataFrame:
    return findings.diagnosis(_t(spark, location))["episodes"]


def fault_dates(spark: SparkSession, location: str) -> DataFrame:
    readings = _t(spark, location).energy_readings
    return _fault_dates(readings, diagnose.anomaly_episodes(diagnose.energy_yoy(readings)))


def weather_check(spark: SparkSession, location: str) -> DataFrame:
    return findings.diagnosis(_t(spark, location))["checks"]


def diagnose_episodes(spark: SparkSession, location: str) -> DataFrame:
    return findings.diagnosis(_t(spark, location))["diagnose"]


def weather_normalized_use(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    paired = weather_model.paired_months(
        diagnose.energy_yoy(t.energy_readings), diagnose.weather_yoy_exact(t.weather, t.facilities)
    )
    return weather_model.weather_normalized_use(paired)


def weather_driven_share(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    paired = weather_model.paired_months(
        diagnose.energy_yoy(t.energy_readings), diagnose.weather_yoy_exact(t.weather, t.facilities)
    )
    return weather_model.weather_driven_share(paired)


# Data quality --------------------------------------------------------------


def result_gap_flags(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    pe = measure.period_emissions(t.window_requests, t.energy_readings, t.facilities, t.emission_factors)
    return quality.result_gap_flags(pe, DEFAULT_AS_OF)


def window_coverage(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return quality.window_coverage(t.window_requests, t.facilities, t.energy_readings, DEFAULT_AS_OF)


def stale_feeds(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return quality.stale_feeds(t.facilities, t.energy_readings, DEFAULT_AS_OF)


def latest_complete_period(spark: SparkSession, location: str) -> DataFrame:
    return quality.latest_complete_period(_t(spark, location).energy_readings)


def _answers(t):
    return quality.emissions_with_fallback(
        t.window_requests, t.facilities, t.energy_readings, t.emission_factors, DEFAULT_AS_OF
    )


def emissions_with_fallback(spark: SparkSession, location: str) -> DataFrame:
    a = _answers(_t(spark, location))
    return a.drop("_req_start", "_req_end")


def emissions_sanity_checks(spark: SparkSession, location: str) -> DataFrame:
    return quality.emissions_sanity_checks(_answers(_t(spark, location)))


def duplicate_reading_audit(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_reading_audit(_t(spark, location).energy_readings)


def late_arrival_profile(spark: SparkSession, location: str) -> DataFrame:
    return quality.late_arrival_profile(_t(spark, location).energy_readings)


def orphan_readings(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return quality.orphan_readings(t.energy_readings, t.facilities)


def unpriced_readings(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return quality.unpriced_readings(t.energy_readings, t.facilities, t.emission_factors)


def meter_gap_islands(spark: SparkSession, location: str) -> DataFrame:
    return quality.meter_gap_islands(_t(spark, location).energy_readings)


def weather_gap_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.weather_gap_report(_t(spark, location).weather)


def facilities_without_weather(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return quality.facilities_without_weather(t.facilities, t.weather, t.energy_readings)


def estimate_share_monthly(spark: SparkSession, location: str) -> DataFrame:
    return quality.estimate_share_monthly(_t(spark, location).energy_readings)


def factor_table_check(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return quality.factor_table_check(t.emission_factors, t.facilities)


def target_table_check(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return quality.target_table_check(t.targets, t.facilities)


# Demand --------------------------------------------------------------------


def peak_demand_by_facility(spark: SparkSession, location: str) -> DataFrame:
    return demand.peak_demand_by_facility(_t(spark, location).energy_readings)


def hourly_demand_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return demand.hourly_demand_percentiles(_t(spark, location).energy_readings)


def approx_distinct_meters_by_region(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return demand.approx_distinct_meters_by_region(t.energy_readings, t.facilities)


# Reports -------------------------------------------------------------------


def accountant_findings(spark: SparkSession, location: str) -> DataFrame:
    return findings.accountant_findings(_t(spark, location))


def analyst_findings(spark: SparkSession, location: str) -> DataFrame:
    return findings.analyst_findings(_t(spark, location))


def facility_report(spark: SparkSession, location: str) -> DataFrame:
    """One draft report per facility over the latest full calendar year."""
    t = _t(spark, location)
    year = annual.latest_full_year(t.energy_readings) or DEFAULT_AS_OF.year - 1
    window = dt.date(year, 1, 1), dt.date(year, 12, 31)
    return findings.facility_report(
        findings.accountant_findings(t, *window), findings.analyst_findings(t, *window), t.facilities
    )


def portfolio_review(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    rows, _ = review.portfolio_review(t, summary_path=f"{work_dir(spark, 'review')}/portfolio_summary")
    return rows


def emissions_question_answer(spark: SparkSession, location: str) -> DataFrame:
    return answers.emissions_question_answer(_t(spark, location))
