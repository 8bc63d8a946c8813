"""Edge cases of window bounds, pricing, rounding, NULLs and lookups.

All rows are small and made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from carbonframe import schemas
from carbonframe.operators import measure, pricing, quality, targets

D = dt.date
T = dt.datetime


def fac(spark, rows=None):
    rows = rows or [("S1", "North Office", "office", "Alpha", "R1", 1000, None)]
    return spark.createDataFrame(rows, schemas.FACILITIES)


def factors(spark, rows=None):
    rows = rows or [
        ("R1", "electricity", 0.2, D(2020, 1, 1), D(2099, 12, 31), "t"),
        ("R1", "gas", 0.18, D(2020, 1, 1), D(2099, 12, 31), "t"),
    ]
    return spark.createDataFrame(rows, schemas.EMISSION_FACTORS)


def readings(spark, rows):
    full = [(ts, f, e, g, s, m, ts + dt.timedelta(minutes=67)) for ts, f, e, g, s, m in rows]
    return spark.createDataFrame(full, schemas.ENERGY_READINGS)


def requests(spark, rows):
    return spark.createDataFrame(rows, schemas.WINDOW_REQUESTS)


def test_end_date_includes_its_whole_day(spark):
    r = readings(
        spark,
        [(T(2025, 3, 31, 23), "S1", 10.0, 1.0, "meter", 1), (T(2025, 4, 1, 0), "S1", 10.0, 1.0, "meter", 1)],
    )
    req = requests(spark, [(1, "S1", D(2025, 3, 1), D(2025, 3, 31))])
    got = measure.period_emissions(req, r, fac(spark), factors(spark)).first()
    assert got["n_readings"] == 1 and got["electricity_kwh"] == 10.0


def test_trailing_window_start_is_exclusive(spark):
    now = T(2025, 6, 1, 12)
    r = readings(
        spark,
        [(now, "S1", 1000.0, 0.0, "meter", 1), (now - dt.timedelta(days=365), "S1", 5000.0, 0.0, "meter", 1)],
    )
    got = targets.trailing_emissions(r, fac(spark), factors(spark)).first()
    assert got["n_readings"] == 1 and got["current_12mo_tco2e"] == 0.2


def test_overlapping_factor_versions_fail(spark):
    r = readings(spark, [(T(2025, 1, 1), "S1", 1.0, 1.0, "meter", 1)])
    bad = factors(
        spark,
        [
            ("R1", "electricity", 0.2, D(2020, 1, 1), D(2025, 6, 30), "t"),
            ("R1", "electricity", 0.3, D(2025, 6, 30), D(2099, 12, 31), "t"),
            ("R1", "gas", 0.18, D(2020, 1, 1), D(2099, 12, 31), "t"),
        ],
    )
    with pytest.raises(Exception, match="overlap"):
        pricing.reading_emissions(r, fac(spark), bad).collect()


@pytest.mark.parametrize("threshold", ["10g", "-1"])
def test_overlap_in_an_unused_region_still_fails(spark, threshold):
    """With the factors broadcast and, beyond the threshold, shuffled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    r = readings(spark, [(T(2025, 1, 1), "S1", 1.0, 1.0, "meter", 1)])
    bad = factors(
        spark,
        [
            ("R1", "electricity", 0.2, D(2020, 1, 1), D(2099, 12, 31), "t"),
            ("R1", "gas", 0.18, D(2020, 1, 1), D(2099, 12, 31), "t"),
            ("R2", "gas", 0.18, D(2020, 1, 1), D(2025, 6, 30), "t"),
            ("R2", "gas", 0.19, D(2025, 1, 1), D(2099, 12, 31), "t"),
        ],
    )
    try:
        with pytest.raises(Exception, match="overlap"):
            pricing.reading_emissions(r, fac(spark), bad).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_versions_price_each_reading_once(spark):
    r = readings(spark, [(T(2024, 12, 31, 23), "S1", 100.0, 0.0, "meter", 1), (T(2025, 1, 1, 0), "S1", 100.0, 0.0, "meter", 1)])
    two = factors(
        spark,
        [
            ("R1", "electricity", 0.2, D(2020, 1, 1), D(2024, 12, 31), "t"),
            ("R1", "electricity", 0.3, D(2025, 1, 1), D(2099, 12, 31), "t"),
            ("R1", "gas", 0.18, D(2020, 1, 1), D(2099, 12, 31), "t"),
        ],
    )
    req = requests(spark, [(1, "S1", D(2024, 12, 1), D(2025, 1, 31))])
    got = measure.effective_dated_emissions(req, r, fac(spark), two).first()
    assert got["n_priced"] == 2 and got["n_unpriced"] == 0
    assert got["scope2_tco2e"] == 0.05


def test_missing_gas_factor_gives_zeros_not_rows(spark):
    r = readings(spark, [(T(2025, 1, 1), "S1", 100.0, 10.0, "meter", 1)])
    no_gas = factors(spark, [("R1", "electricity", 0.2, D(2020, 1, 1), D(2099, 12, 31), "t")])
    req = requests(spark, [(1, "S1", D(2025, 1, 1), D(2025, 1, 31))])
    got = measure.effective_dated_emissions(req, r, fac(spark), no_gas).first()
    assert (got["total_tco2e"], got["n_priced"], got["n_unpriced"]) == (0.0, 0, 1)
    reasons = {x["reason"] for x in quality.unpriced_readings(r, fac(spark), no_gas).collect()}
    assert reasons == {"no_gas_factor"}


def test_null_gas_drops_row_from_total_only(spark):
    r = readings(spark, [(T(2025, 1, 1, 0), "S1", 100.0, None, "meter", 1), (T(2025, 1, 1, 1), "S1", 100.0, 100.0, "meter", 1)])
    req = requests(spark, [(1, "S1", D(2025, 1, 1), D(2025, 1, 1))])
    got = measure.period_emissions(req, r, fac(spark), factors(spark)).first()
    assert got["scope2_tco2e"] == 0.04 and got["scope1_tco2e"] == 0.018
    assert got["total_tco2e"] == 0.038


def test_scopes_round_separately(spark):
    # 2 kWh x 0.2 = 0.4 kg and 2.2222 kWh x 0.18 = 0.4 kg: scopes 0.000, total 0.001.
    r = readings(spark, [(T(2025, 1, 1), "S1", 2.0, 2.222, "meter", 1)])
    req = requests(spark, [(1, "S1", D(2025, 1, 1), D(2025, 1, 1))])
    got = measure.period_emissions(req, r, fac(spark), factors(spark)).first()
    assert (got["scope1_tco2e"], got["scope2_tco2e"], got["total_tco2e"]) == (0.0, 0.0, 0.001)


def test_unknown_and_future_windows_give_zeros_and_status(spark):
    r = readings(spark, [(T(2025, 1, 1), "S1", 1.0, 1.0, "meter", 1)])
    req = requests(spark, [(1, "NOPE", D(2025, 1, 1), D(2025, 1, 31)), (2, "S1", D(2027, 1, 1), D(2027, 1, 31))])
    pe = {x["request_id"]: x for x in measure.period_emissions(req, r, fac(spark), factors(spark)).collect()}
    assert pe[1]["total_tco2e"] == 0.0 and pe[2]["n_readings"] == 0
    cov = {x["request_id"]: x["status"] for x in quality.window_coverage(req, fac(spark), r, T(2025, 6, 1)).collect()}
    assert cov == {1: "unknown_facility", 2: "future"}
    flags = {
        x["request_id"]: x
        for x in quality.result_gap_flags(measure.period_emissions(req, r, fac(spark), factors(spark)), T(2025, 6, 1)).collect()
    }
    assert flags[1]["all_zero"] and flags[2]["future_window"]


def test_window_ending_today_is_partial_not_future(spark):
    r = readings(spark, [(T(2025, 5, 1) + dt.timedelta(hours=h), "S1", 1.0, 1.0, "meter", 1) for h in range(24 * 31 + 10)])
    req = requests(spark, [(1, "S1", D(2025, 6, 1), D(2025, 6, 1))])
    as_of = T(2025, 6, 1, 10)
    pe = measure.period_emissions(req, r, fac(spark), factors(spark))
    assert quality.result_gap_flags(pe, as_of).first()["future_window"] is False
    assert quality.window_coverage(req, fac(spark), r, as_of).first()["status"] == "partial"


def test_zero_baseline_and_equal_years_give_null_verdicts(spark):
    r = readings(spark, [(T(2025, 1, 1), "S1", 1.0, 1.0, "meter", 1), (T(2025, 1, 1), "S2", 1.0, 1.0, "meter", 2)])
    f = fac(spark, [("S1", "a", "office", "X", "R1", 1, None), ("S2", "b", "office", "X", "R1", 1, None)])
    t = spark.createDataFrame(
        [("facility", "S1", 2024, 0.0, 2030, 40.0), ("facility", "S2", 2024, 10.0, 2024, 40.0)], schemas.TARGETS
    )
    got = {x["facility_id"]: x for x in targets.target_progress(r, f, factors(spark), t).collect()}
    assert got["S1"]["pct_reduction_so_far"] is None and got["S1"]["on_track"] is None
    assert got["S2"]["required_reduction_by_now_pct"] is None and got["S2"]["on_track"] is None


def test_off_track_with_zero_gap(spark):
    # Trailing tonnes 84.04 against 100 baseline: achieved 15.96, required 16.0.
    r = readings(spark, [(T(2026, 3, 1), "S1", 420200.0, 0.0, "meter", 1), (T(2025, 1, 1), "S1", 0.0, 0.0, "meter", 1)])
    t = spark.createDataFrame([("facility", "S1", 2024, 100.0, 2030, 48.0)], schemas.TARGETS)
    board = targets.target_leaderboard(r, fac(spark), factors(spark), t, T(2026, 3, 1, 1)).first()
    assert board["gap_pp"] == 0.0 and board["on_track"] is False


def test_null_temperature_gives_null_degree_hours(spark):
    w = spark.createDataFrame([(T(2025, 1, 1), "Alpha", None, None, None), (T(2025, 1, 1, 1), "Alpha", 25.5, 0.0, 3.5)], schemas.WEATHER)
    got = {x["temp_c"]: x for x in measure.degree_hours(w).collect()}
    assert got[None]["heating_degree_hours"] is None and got[None]["cooling_degree_hours"] is None
    assert got[25.5]["cooling_degree_hours"] == 3.5 and got[25.5]["heating_degree_hours"] == 0.0


def test_adjacent_windows_add_up(spark):
    r = readings(spark, [(T(2025, 1, 1) + dt.timedelta(hours=7 * h), "S1", 1.234 * h, 0.5, "meter", 1) for h in range(400)])
    req = requests(
        spark,
        [(1, "S1", D(2025, 1, 1), D(2025, 2, 10)), (2, "S1", D(2025, 2, 11), D(2025, 4, 30)), (3, "S1", D(2025, 1, 1), D(2025, 4, 30))],
    )
    w = {x["request_id"]: x for x in measure.emission_windows(req, r, fac(spark), factors(spark)).collect()}
    assert w[1]["tot_kg"] + w[2]["tot_kg"] == w[3]["tot_kg"]
    assert w[1]["n_priced"] + w[2]["n_priced"] == w[3]["n_priced"]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from carbonframe.sources.tables import load_tables

    t = load_tables(spark, sf001)
    a = measure.monthly_energy(t.energy_readings).collect()
    b = measure.monthly_energy(t.energy_readings.repartition(13, "meter_id")).collect()
    assert sorted(a) == sorted(b)


def test_target_trajectory_counts_months_and_waits_for_a_full_year(spark):
    months = [D(2024, m, 15) for m in range(1, 13) if m != 6] + [D(2025, m, 15) for m in range(1, 8)]
    rows = [(T(d.year, d.month, d.day), "S1", 1000.0, 0.0, "meter", 1) for d in months]
    rows.append((T(2024, 11, 15), "S1", 1000.0, 0.0, "meter", 1))  # a repeated row counts twice
    rows.append((T(2024, 12, 16), "S1", 5000.0, None, "meter", 1))  # no gas: left out of the total
    r = readings(spark, rows)
    goal = ("facility", "S1", 2023, 3.0, 2030, 50.0)
    t = spark.createDataFrame([goal, goal], schemas.TARGETS)
    got = {
        row["month"]: row
        for row in targets.target_trajectory_monthly(r, fac(spark), factors(spark), t).collect()
    }
    assert D(2024, 6, 1) not in got
    may = got[D(2024, 5, 1)]
    assert may["months_covered"] == 5 and may["trailing_12mo_tco2e"] == 1.0 and may["on_track"] is None
    jan = got[D(2025, 1, 1)]
    assert jan["months_covered"] == 11 and jan["trailing_12mo_tco2e"] == 2.4 and jan["on_track"] is None
    assert jan["pct_reduction_so_far"] == 20.0 and jan["required_reduction_pct"] == 14.3
    june = got[D(2025, 6, 1)]
    assert june["months_covered"] == 12 and june["trailing_12mo_tco2e"] == 2.6
    assert june["on_track"] is False and june["gap_pp"] == pytest.approx(1.0)


def test_fine_readings_are_summed_before_rounding(spark):
    """A thousand readings of 0.4 Wh are 0.4 kWh, whatever the partitions."""
    r = readings(spark, [(T(2025, 3, 1) + dt.timedelta(hours=i % 700), "S1", 0.0004, 0.0004, "meter", i) for i in range(1000)])
    for parts in (1, 7):
        got = measure.monthly_energy(r.repartition(parts)).first()
        assert got["electricity_kwh"] == 0.4 and got["gas_kwh"] == 0.4


def test_monthly_series_between_two_dates(spark):
    """Edge months hold only the days inside the window."""
    hours = "explode(sequence(timestamp'2025-01-30', timestamp'2025-03-02 23:00:00', interval 1 hour))"
    readings = spark.sql(f"select 'a' facility_id, {hours} reading_ts, 1d electricity_kwh, 2d gas_kwh")
    got = measure.monthly_energy(readings, start="2025-01-31", end="2025-03-01").orderBy("month")
    assert [row["electricity_kwh"] for row in got.collect()] == [24.0, 28 * 24.0, 24.0]
    weather = spark.sql(f"select 'x' city, {hours} weather_ts, 10d temp_c, 8d heating_degree_hours, 0d cooling_degree_hours")
    sites = spark.sql("select 'a' facility_id, 'x' city")
    felt = measure.monthly_weather(weather, sites, start=dt.date(2025, 2, 28), end=dt.date(2025, 3, 1)).orderBy("month")
    assert [row["heating_degree_hours"] for row in felt.collect()] == [192.0, 192.0]
