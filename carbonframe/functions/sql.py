"""Parameterised SQL table functions for analysts.

``register_sql_functions`` publishes the operators' lazy plans as temporary
views and defines five documented table functions over them: facility
listing, monthly energy, emissions for a window, target progress and monthly
weather. A function call filters a view by its arguments; Catalyst pushes the
filter into the view's plan, so SQL and DataFrame results agree by
construction. Calls compose with ``LATERAL`` for many sites at once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from carbonframe.operators import measure, targets
from carbonframe.operators.pricing import facility_days
from carbonframe.sources.tables import Tables

FUNCTIONS_SQL = [
    """
CREATE OR REPLACE TEMPORARY FUNCTION list_facilities()
RETURNS TABLE (facility_id STRING, name STRING, type STRING, city STRING, grid_region STRING, floor_area_sqm INT)
COMMENT 'Every facility with its type, city, grid region and floor area.'
RETURN SELECT facility_id, name, type, city, grid_region, floor_area_sqm FROM cf_facilities
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION query_energy(
  facility STRING COMMENT 'Facility id.',
  start_date DATE COMMENT 'Inclusive start date.',
  end_date DATE COMMENT 'Inclusive end date.')
RETURNS TABLE (month DATE, electricity_kwh DOUBLE, gas_kwh DOUBLE)
COMMENT 'Monthly electricity and gas kWh of one facility between two dates, clipped to the window.'
RETURN SELECT trunc(day, 'MM') AS month,
              CAST(round(sum(e), 1) AS DOUBLE) AS electricity_kwh,
              CAST(round(sum(g), 1) AS DOUBLE) AS gas_kwh
       FROM cf_facility_days
       WHERE facility_id = facility AND day >= start_date AND day <= end_date
       GROUP BY trunc(day, 'MM')
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION compute_emissions(
  facility STRING COMMENT 'Facility id.',
  start_date DATE COMMENT 'Inclusive start date.',
  end_date DATE COMMENT 'Inclusive end date.')
RETURNS TABLE (scope1_tco2e DOUBLE, scope2_tco2e DOUBLE, total_tco2e DOUBLE, electricity_kwh DOUBLE, gas_kwh DOUBLE)
COMMENT 'Scope 1, Scope 2 and total tCO2e and kWh of one facility between two dates; zeros without data.'
RETURN SELECT CAST(round(CAST(coalesce(sum(s1_kg), 0) AS DECIMAL(30,12)) * 0.001BD, 3) AS DOUBLE) AS scope1_tco2e,
              CAST(round(CAST(coalesce(sum(s2_kg), 0) AS DECIMAL(30,12)) * 0.001BD, 3) AS DOUBLE) AS scope2_tco2e,
              CAST(round(CAST(coalesce(sum(tot_kg), 0) AS DECIMAL(30,12)) * 0.001BD, 3) AS DOUBLE) AS total_tco2e,
              CAST(round(coalesce(sum(pe), 0), 1) AS DOUBLE) AS electricity_kwh,
              CAST(round(coalesce(sum(pg), 0), 1) AS DOUBLE) AS gas_kwh
       FROM cf_facility_days
       WHERE facility_id = facility AND day >= start_date AND day <= end_date AND priced
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION target_progress(facility STRING COMMENT 'Facility id.')
RETURNS TABLE (baseline_year INT, baseline_tco2e DOUBLE, target_year INT, target_reduction_pct DOUBLE,
               current_12mo_tco2e DOUBLE, pct_reduction_so_far DOUBLE, required_reduction_by_now_pct DOUBLE,
               on_track BOOLEAN)
COMMENT 'Trailing-year emissions of one facility against its baseline and linear target path.'
RETURN SELECT baseline_year, baseline_tco2e, target_year, target_reduction_pct, current_12mo_tco2e,
              pct_reduction_so_far, required_reduction_by_now_pct, on_track
       FROM cf_target_progress WHERE facility_id = facility
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION query_weather(
  facility STRING COMMENT 'Facility id; weather is that of its city.',
  start_date DATE COMMENT 'Inclusive start date.',
  end_date DATE COMMENT 'Inclusive end date.')
RETURNS TABLE (month DATE, avg_temp_c DOUBLE, heating_degree_hours DOUBLE, cooling_degree_hours DOUBLE)
COMMENT 'Monthly mean temperature and degree-hours of one facility''s city between two dates.'
RETURN SELECT trunc(CAST(w.weather_ts AS DATE), 'MM') AS month,
              CAST(round(sum(CAST(w.temp_c AS DECIMAL(18,6))) / count(w.temp_c), 1) AS DOUBLE) AS avg_temp_c,
              CAST(round(sum(CAST(w.heating_degree_hours AS DECIMAL(18,6))), 1) AS DOUBLE) AS heating_degree_hours,
              CAST(round(sum(CAST(w.cooling_degree_hours AS DECIMAL(18,6))), 1) AS DOUBLE) AS cooling_degree_hours
       FROM cf_weather w JOIN cf_facilities f ON f.city = w.city
       WHERE f.facility_id = facility
         AND w.weather_ts >= CAST(start_date AS TIMESTAMP)
         AND w.weather_ts < CAST(date_add(end_date, 1) AS TIMESTAMP)
       GROUP BY trunc(CAST(w.weather_ts AS DATE), 'MM')
""",
]


def register_sql_functions(spark: SparkSession, tables: Tables) -> list[str]:
    """Publish the views and define the five table functions; returns their names."""
    tables.facilities.createOrReplaceTempView("cf_facilities")
    tables.weather.createOrReplaceTempView("cf_weather")
    facility_days(tables.energy_readings, tables.facilities, tables.emission_factors).createOrReplaceTempView(
        "cf_facility_days"
    )
    targets.target_progress(
        tables.energy_readings, tables.facilities, tables.emission_factors, tables.targets
    ).createOrReplaceTempView("cf_target_progress")
    for stmt in FUNCTIONS_SQL:
        spark.sql(stmt)
    return ["list_facilities", "query_energy", "compute_emissions", "target_progress", "query_weather"]


def portfolio_via_sql(spark: SparkSession, tables: Tables, year: int = 2025):
    """Every facility's calendar-year emissions and target verdict through the SQL functions."""
    register_sql_functions(spark, tables)
    return spark.sql(
        f"""
        SELECT f.facility_id, f.name, e.scope1_tco2e, e.scope2_tco2e, e.total_tco2e,
               p.current_12mo_tco2e, p.on_track
        FROM list_facilities() f
        JOIN LATERAL compute_emissions(f.facility_id, DATE'{year}-01-01', DATE'{year}-12-31') e
        LEFT JOIN LATERAL target_progress(f.facility_id) p
        """
    ).orderBy(F.col("facility_id"))


__all__ = ["register_sql_functions", "portfolio_via_sql", "measure"]
