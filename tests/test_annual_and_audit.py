"""Annual reports, the audit ledger, restatements, fault dates and the outlook on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carbonframe import schemas
from carbonframe.operators import annual, audit, outlook
from carbonframe.operators.fault_dates import fault_dates

D, T, H = dt.date, dt.datetime, dt.timedelta(hours=1)


def facilities(spark, *names, city="Alpha"):
    return spark.createDataFrame([(name, name, "office", city, "R1", 100, None) for name in names], schemas.FACILITIES)


@pytest.fixture(scope="module")
def factors(spark):
    """1 kg per kWh of electricity until 2024, half of it from 2025; half a kilogram per kWh of gas."""
    rows = [("R1", "electricity", 1.0, D(2020, 1, 1), D(2024, 12, 31), "t"), ("R1", "electricity", 0.5, D(2025, 1, 1), D(2099, 12, 31), "t"), ("R1", "gas", 0.5, D(2020, 1, 1), D(2099, 12, 31), "t")]
    return spark.createDataFrame(rows, schemas.EMISSION_FACTORS)


def readings(spark, rows):
    """Rows of (time, site, electricity, gas), with meter, arrival and source where they matter."""
    full = [(ts, site, e, g, *(more or (1, ts + H, "meter"))) for ts, site, e, g, *more in rows]
    return spark.createDataFrame([(ts, site, e, g, source, meter, came) for ts, site, e, g, meter, came, source in full], schemas.ENERGY_READINGS)


def daily(site, start, end, load, gas=0.0):
    """One reading a day, and one in the last hour, so that the whole span counts as covered."""
    days = [T(start.year, start.month, start.day) + dt.timedelta(days=i) for i in range((end - start).days)]
    return [(day, site, load(day) if callable(load) else load, gas) for day in days] + [(T(end.year, end.month, end.day) - H, site, 0.0, 0.0)]


def test_annual_report_compares_like_with_like(spark, factors):
    rows = daily("old", D(2024, 1, 1), D(2026, 2, 1), 1000.0) + daily("new", D(2024, 7, 1), D(2026, 2, 1), 1000.0)
    rows += [(T(2025, 3, 1, 5), "old", 0.0, 1000.0, 2, T(2025, 3, 2), "estimate"), (T(2025, 3, 1), "stray", 9e6, 9e6)]
    report = annual.annual_esg_report(readings(spark, rows), facilities(spark, "old", "new", "idle"), factors)
    got = {r["facility_id"]: r.asDict() for r in report.collect()}
    assert set(got) == {"old", "new", "idle", None} and {r["report_year"] for r in got.values()} == {2025}
    assert got["old"]["scope1_tco2e"] == 0.5 and got["old"]["scope2_tco2e"] == 182.5 and got["old"]["prior_total_tco2e"] == 366.0
    assert got["old"]["change_pct"] == pytest.approx(-50.0) and got["new"]["change_pct"] is None and got["new"]["n_complete"] == 1
    total = got[None]
    assert total["level"] == "org" and total["total_tco2e"] == 365.5 and total["prior_total_tco2e"] == 550.0
    assert total["change_pct"] == pytest.approx(-50.0) and (total["n_complete"], total["n_comparable"]) == (2, 1)
    assert total["estimated_share"] == pytest.approx(1 / (2 * 365 + 1))
    assert got["idle"]["total_tco2e"] is None and got["idle"]["estimated_share"] is None


def test_no_full_year_gives_no_report(spark, factors):
    half = readings(spark, daily("old", D(2025, 1, 2), D(2025, 12, 31), 1.0))
    assert annual.annual_esg_report(half, facilities(spark, "old"), factors).collect() == []
    assert annual.annual_esg_report(half.limit(0), facilities(spark, "old"), factors).collect() == []


def test_effects_add_up_to_the_change(spark, factors):
    rows = daily("old", D(2024, 1, 1), D(2026, 1, 1), lambda day: 1000.0 if day.year == 2024 else 1500.0, 100.0)
    rows += daily("gone", D(2024, 1, 1), D(2024, 5, 1), 10.0) + daily("gas", D(2024, 1, 1), D(2026, 1, 1), 0.0, 20.0)
    drivers = annual.emissions_change_drivers(readings(spark, rows), facilities(spark, "old", "gone", "gas", "idle"), factors)
    got = {r[0]: tuple(r)[1:] for r in drivers.collect()}
    e0, e1 = 366.0, 547.5
    electricity, factor = (e1 - e0) * 0.75, -0.5 * (e0 + e1) / 2
    assert got["old"] == pytest.approx((e1 / 2 - e0 - 0.05, electricity, -0.05, factor, 0.0))
    assert got["gone"] == pytest.approx((-1.21, 0, 0, 0, -1.21)) and got["gas"] == pytest.approx((-0.01, 0, -0.01, 0, 0)) and got["idle"] == (0, 0, 0, 0, 0)
    assert got[None] == pytest.approx(tuple(sum(values) for values in zip(*(got[name] for name in ("old", "gone", "gas", "idle")))))


def test_ledger_accounts_for_every_reading(spark, factors, scratch):
    start = T(2024, 1, 31, 20)
    rows = [(start + i * H, "old", 10.0, None, 1, start + i * H, "meter") for i in range(10) if i not in (2, 7)]
    rows += [rows[0], (start, "old", 20.0, None, 1, start + H, "meter")]  # a repeat, and a correction that comes later
    rows += [(start + 9 * H, "old", 5000.0, None, 1, start + 99 * H, "meter"), (start + 8 * H, "old", -1.0, None, 1, start + 99 * H, "sensor")]
    rows += [(start, "stray", 1.0, 1.0, 2, start, "meter"), (T(2024, 4, 1), "old", 1.0, 1.0, 3, start, "meter")]
    given = readings(spark, rows)
    ledger = {(r[0], r[1]): tuple(r)[2:] for r in audit.write_ledger(given, facilities(spark, "old"), factors, scratch).collect()}
    # January: 20:00 to 23:00 with one gap, used 20 + 10 + 10 kWh. February: 6 hours, a gap, two rejected.
    assert ledger["old", D(2024, 1, 1)] == pytest.approx((0.0, 0.04, 0.04 / 3, 3, 0, 1))
    assert ledger["old", D(2024, 2, 1)] == pytest.approx((0.0, 0.03, 0.03, 3, 2, 3))
    assert ledger["old", D(2024, 3, 1)] == (None, None, 0.0, 0, 0, 0) and ledger["old", D(2024, 4, 1)] == (0.0005, 0.001, 0.0, 1, 0, 0)
    assert ledger["stray", D(2024, 1, 1)] == (None, None, 0.0, 0, 1, 1)
    rejected = {(r["facility_id"], r["reading_ts"]): r["reasons"] for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    assert rejected == {("old", start + 9 * H): ["unit_error"], ("old", start + 8 * H): ["bad_source", "negative_energy"], ("stray", start): ["no_factor", "unknown_facility"]}
    assert sum(row[3] + row[4] for row in ledger.values()) == given.select("meter_id", "reading_ts").distinct().count()



def test_restatements_compare_closing_with_now(spark, factors):
    jan, closed = T(2024, 1, 5), T(2024, 2, 11)
    rows = [
        (jan, "old", 1000.0, 0.0, 1, jan, "meter"),
        (jan, "old", 3000.0, 0.0, 1, closed, "meter"),  # corrected after closing
        (jan + H, "old", 500.0, 0.0, 1, closed - H, "meter"),
        (jan + H, "old", 500.0, 0.0, 1, closed + H, "meter"),  # sent again, unchanged
        (jan, "old", 100.0, 0.0, 2, closed, "meter"),  # late
        (jan, "old", 7.0, 0.0, 3, jan, "meter"),
        (jan, "new", 7.0, 0.0, 3, closed, "meter"),  # turns out to be another site's
        (T(2024, 2, 1), "old", 1.0, 0.0, 1, T(2024, 3, 1), "meter"),  # still open
    ]
    sites = facilities(spark, "old", "new")
    got = sorted(map(tuple, audit.emissions_restatements(readings(spark, rows), sites, factors).collect()))
    assert got == [("new", D(2024, 1, 1), 0.0, 0.007, 0.007, 1, 0), ("old", D(2024, 1, 1), 1.507, 3.6, 2.093, 1, 1)]
    again = readings(spark, rows + rows[::-1]).repartition(3)
    assert sorted(map(tuple, audit.emissions_restatements(again, sites, factors).collect())) == got
    assert audit.emissions_restatements(again.limit(0), sites, factors).collect() == []


def longest_run(loads, month):
    """The best run by trying all: largest excess, then fewer days, then the earlier start."""
    start, last = month - dt.timedelta(days=1), (month + dt.timedelta(days=70)).replace(day=1) - dt.timedelta(days=1)
    start, end = start.replace(day=1), (month + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    days = [start + dt.timedelta(days=i) for i in range((last - start).days + 1)]
    pairs = [(loads.get(day), loads.get(day - dt.timedelta(days=364))) for day in days]
    excess = [0 if None in pair else 10 * pair[0] - 13 * pair[1] for pair in pairs]
    runs = [(-sum(excess[i : j + 1]), j - i, i) for i in range(len(days)) for j in range(i, len(days)) if days[i] <= end and days[j] >= month]
    worst, length, i = min(runs)
    if worst >= 0:
        return (None,) * 4
    known = [pair for pair in pairs[i : i + length + 1] if None not in pair]
    return days[i], days[i + length], length + 1, pytest.approx((sum(a for a, _ in known) / sum(b for _, b in known) - 1) * 100)


@pytest.mark.parametrize("seed", range(4))
def test_fault_dates_equal_a_search_of_all_runs(spark, seed):
    """Small whole loads, so that many runs tie; some days are missing."""
    rng, month = random.Random(seed), D(2025, 6, 1)
    sites = {f"S{i}": {D(2024, 5, 1) + dt.timedelta(days=k): rng.choice([1, 1, 1, 2, 3][: 5 - i % 5 or 1]) for k in range(450) if rng.random() < 0.9} for i in range(8)}
    rows = [(T(day.year, day.month, day.day, 3), site, float(load), None) for site, loads in sites.items() for day, load in loads.items()]
    episodes = spark.createDataFrame([(site, "electricity", month, month, "open_spike") for site in sites] + [("S0", "gas", month, month, "persistent_drift")], "facility_id string, fuel string, start_month date, end_month date, shape string")
    got = {r["facility_id"]: tuple(r)[3:] for r in fault_dates(readings(spark, rows), episodes).collect()}
    assert got == {site: longest_run(loads, month) for site, loads in sites.items()}


def goal(spark, site, baseline_year=2024, baseline=400.0, target_year=2027, pct=50.0):
    return spark.createDataFrame([("facility", site, baseline_year, baseline, target_year, pct), ("org", None, 2024, 1.0, 2030, 1.0)], schemas.TARGETS)


def test_forecast_follows_the_trend_of_yearly_totals(spark, factors):
    def falling(day):
        return 1000.0 if day.day == 1 else 0.0

    rows = daily("old", D(2022, 12, 1), D(2024, 3, 1), lambda day: falling(day) * (100 - (day.year * 12 + day.month - 24276)) / 100)
    got = outlook.emissions_forecast(readings(spark, rows), facilities(spark, "old"), factors, goal(spark, "old", baseline=10.0)).first()
    # Each month is 0.01 t below the one before, so a year's total falls by 0.12 t a month.
    slope = -0.12 * 12
    assert got["last_month"] == D(2024, 2, 1) and got["trend_tco2e_per_year"] == pytest.approx(slope)
    assert got["forecast_tco2e"] == pytest.approx(got["current_tco2e"] + slope * 46 / 12, abs=2e-3) and got["goal_tco2e"] == 5.0
    assert got["meets_goal"] is (got["gap_tco2e"] <= 0)
    short = outlook.emissions_forecast(readings(spark, daily("old", D(2023, 1, 1), D(2024, 2, 1), 1.0)), facilities(spark, "old"), factors, goal(spark, "old")).first()
    assert short["current_tco2e"] is not None and short["trend_tco2e_per_year"] is None and short["forecast_tco2e"] is None and short["meets_goal"] is None


def test_equal_weather_leaves_the_baseline_unchanged(spark, factors):
    def climate(warmer):
        rows = [(T(year, month, 1), "Alpha", 10.0, 1000.0 - 50 * month - (warmer if year == 2025 else 0), 10.0 * month) for year in (2024, 2025) for month in range(1, 13)]
        return spark.createDataFrame(rows, schemas.WEATHER)

    # Gas follows heating: 2 kWh for each degree-hour, whatever the length of the month.
    rows = [(T(year, month, 1), "old", 0.0, 2 * (1000.0 - 50 * month)) for year in (2024, 2025) for month in range(1, 13)] + [(T(2025, 12, 31, 23), "old", 0.0, 0.0)]
    given = readings(spark, rows), facilities(spark, "old"), factors, goal(spark, "old", baseline=10.0)
    for warmer, adjusted in ((0, 10.0), (100, 10.0 * (1 - 12 * 200 / sum(row[3] for row in rows[:12])))):
        got = outlook.weather_adjusted_baseline(given[0], climate(warmer), *given[1:]).first()
        assert (got["current_year"], got["baseline_tco2e"]) == (2025, 10.0) and got["adjusted_baseline_tco2e"] == pytest.approx(adjusted, abs=1e-3)
        assert got["reduction_pct"] == pytest.approx((1 - got["current_tco2e"] / 10) * 100, abs=0.05)
