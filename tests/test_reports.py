"""Findings, reports, fallback answers and exports on a small portfolio made up for the tests.

Every site uses 24 kWh of electricity and 10 kWh of gas a day, priced at 0.5 and 0.2 kg per kWh: 14 kg a day.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from carbonframe import schemas
from carbonframe.functions import json_export, sql
from carbonframe.operators import demand, quality
from carbonframe.sources.tables import Tables

D, T = dt.date, dt.datetime
AS_OF = T(2026, 1, 1, 6)
#: facility: baseline year, baseline tonnes, target year, reduction in percent.
GOALS = {"ahead": (2024, 10.22, 2034, 50.0), "behind": (2024, 5.11, 2029, 40.0), "open": (2024, 10.22, 2030, None), "equal": (2024, 10.22, 2024, 10.0), "zero": (2024, 0.0, 2030, 10.0)}


@pytest.fixture(scope="module")
def tables(spark):
    sites = [(name, name.title(), "office", "Alpha", "R1", 100, None) for name in (*GOALS, "free", "late")]
    rates = [("R1", fuel, rate, D(2020, 1, 1), D(2099, 12, 31), "t") for fuel, rate in (("electricity", 0.5), ("gas", 0.2))]
    goals = [("facility", name, *goal) for name, goal in GOALS.items()] + [("org", None, 2024, 50.0, 2030, 10.0)]
    readings = []
    for number, (name, *_) in enumerate(sites):
        start, end = (T(2024, 1, 1), T(2026, 1, 1)) if name != "late" else (T(2025, 11, 1), T(2025, 12, 2))
        for i in range((end - start).days):
            # The last reading of a day closes it.
            ts = start + dt.timedelta(days=i, hours=23 if i else 0)
            readings.append((ts, name, 24.0, 10.0, "meter", number, ts))
    asked = [
        (1, "free", D(2025, 3, 1), D(2025, 3, 31)), (2, "free", D(2027, 1, 1), D(2027, 1, 31)), (3, "free", D(2025, 12, 1), D(2026, 1, 31)),
        (4, "nobody", D(2025, 3, 1), D(2025, 3, 31)), (5, "free", D(2025, 3, 31), D(2025, 3, 1)), (6, "late", D(2020, 1, 1), D(2020, 1, 31)),
    ]
    weather = [(T(2024, 1, 1) + dt.timedelta(days=i), "Alpha", 10.0, 8.0, 0.0) for i in range(731)]
    return Tables(
        facilities=spark.createDataFrame(sites, schemas.FACILITIES),
        energy_readings=spark.createDataFrame(readings, schemas.ENERGY_READINGS).repartition(4).checkpoint(),
        weather=spark.createDataFrame(weather, schemas.WEATHER),
        emission_factors=spark.createDataFrame(rates, schemas.EMISSION_FACTORS),
        targets=spark.createDataFrame(goals, schemas.TARGETS),
        window_requests=spark.createDataFrame(asked, schemas.WINDOW_REQUESTS),
    )


def by_site(frame):
    return {row["facility_id"]: row for row in frame.collect()}


def test_fallback_answers_and_their_checks(tables):
    answers = quality.emissions_with_fallback(tables.window_requests, tables.facilities, tables.energy_readings, tables.emission_factors, AS_OF)
    got = {row["request_id"]: row for row in answers.collect()}
    shown = {i: (r["coverage_status"], r["used_start"], r["total_tco2e"], r["fallback_start"], r["fallback_total_tco2e"]) for i, r in got.items()}
    december = D(2025, 12, 1)
    assert shown == {
        1: ("ok", D(2025, 3, 1), 0.434, None, None),
        2: ("future", december, 0.434, None, None),
        3: ("partial", december, 0.434, december, 0.434),
        4: ("unknown_facility", None, None, None, None),
        5: ("invalid_window", None, None, None, None),
        6: ("pre_history", D(2025, 11, 1), 0.42, None, None),
    }
    checks = {row["request_id"]: tuple(row)[1:] for row in quality.emissions_sanity_checks(answers).collect()}
    assert checks[1] == (True,) * 5 and checks[2] == (True, True, False, False, False) and checks[4] == (None, None, False, False, False)


def test_json_export(tables):
    got = {name: json.loads(row["json"]) for name, row in by_site(json_export.monthly_energy_json(tables.energy_readings.where("facility_id = 'late'"), tables.facilities)).items()}
    assert got["late"] == [{"month": "2025-11-01", "electricity_kwh": 720.0, "gas_kwh": 300.0}, {"month": "2025-12-01", "electricity_kwh": 24.0, "gas_kwh": 10.0}]
    assert got["free"] == []


def test_sql_functions(spark, tables):
    assert set(sql.register_sql_functions(spark, tables)) == {"list_facilities", "query_energy", "compute_emissions", "target_progress", "query_weather"}

    def ask(query):
        return [tuple(row) for row in spark.sql(query).collect()]

    assert ask("SELECT count(*) FROM list_facilities()") == [(7,)]
    assert ask("SELECT * FROM query_energy('free', DATE'2025-03-30', DATE'2025-04-01') ORDER BY month") == [(D(2025, 3, 1), 48.0, 20.0), (D(2025, 4, 1), 24.0, 10.0)]
    assert ask("SELECT * FROM compute_emissions('free', DATE'2025-03-01', DATE'2025-03-31')") == [(0.062, 0.372, 0.434, 744.0, 310.0)]
    assert ask("SELECT total_tco2e FROM compute_emissions('nobody', DATE'2025-03-01', DATE'2025-03-31')") == [(0.0,)]
    assert ask("SELECT on_track FROM target_progress('behind')") == [(False,)] and ask("SELECT * FROM target_progress('free')") == []
    assert ask("SELECT * FROM query_weather('free', DATE'2025-03-30', DATE'2025-04-01') ORDER BY month") == [(D(2025, 3, 1), 10.0, 16.0, 0.0), (D(2025, 4, 1), 10.0, 8.0, 0.0)]


def test_approximate_demand_and_meters(tables):
    load = by_site(demand.hourly_demand_percentiles(tables.energy_readings))["free"].asDict()
    assert {value for name, value in load.items() if name.startswith("p")} == {24.0}
    meters = demand.approx_distinct_meters_by_region(tables.energy_readings, tables.facilities).where("month = DATE'2025-11-01'").collect()
    assert len(meters) == 1 and 7 in tuple(meters[0])
