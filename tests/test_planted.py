"""Planted answers: the figures of the noise-free portfolio in tests/planted.py."""

from __future__ import annotations

import datetime as dt

import pytest

from carbonframe.operators import measure, quality, targets
from tests import planted


@pytest.fixture(scope="module")
def t(spark):
    tb = planted.tables(spark)
    tb.energy_readings = tb.energy_readings.cache()
    tb.weather = tb.weather.cache()
    return tb


def _rows(df, key="facility_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_reading_counts(t):
    got = _rows(targets.latest_reading(t.energy_readings))
    assert got["STEADY"]["n_readings"] == 21162
    assert got["STALE"]["n_readings"] == 18528
    assert "EMPTY" not in got


def test_baseline_2024(t):
    got = _rows(measure.baseline_emissions(t.energy_readings, t.facilities, t.emission_factors, 2024))
    for site in ["STEADY", "FAULT", "CREEP", "COLD", "GOOD", "STALE"]:
        assert got[site]["baseline_tco2e"] == 254.736
    assert got["EMPTY"]["baseline_tco2e"] == 0.0
    assert got[None]["scope"] == "org" and got[None]["baseline_tco2e"] == pytest.approx(6 * 254.736, abs=1e-9)


def test_fault_march_2025(spark, t):
    req = spark.createDataFrame(
        [(1, "FAULT", dt.date(2025, 3, 1), dt.date(2025, 3, 31))], "request_id long, facility_id string, start_date date, end_date date"
    )
    r = measure.period_emissions(req, t.energy_readings, t.facilities, t.emission_factors).first()
    assert r["electricity_kwh"] == 122452.8
    assert r["gas_kwh"] == 37200.0
    assert (r["scope1_tco2e"], r["scope2_tco2e"], r["total_tco2e"]) == (6.696, 24.491, 31.187)


def test_progress_and_ranking(t):
    board = _rows(targets.target_leaderboard(t.energy_readings, t.facilities, t.emission_factors, t.targets, planted.AS_OF))
    progress = _rows(targets.target_progress(t.energy_readings, t.facilities, t.emission_factors, t.targets))
    expect = {
        "CREEP": (261.467, -2.6, 18.6, 1),
        "COLD": (246.613, 3.2, 12.8, 2),
        "FAULT": (246.613, 3.2, 12.8, 3),
        "STEADY": (246.613, 3.2, 12.8, 4),
        "GOOD": (167.336, 34.3, -18.3, 5),
        "STALE": (248.194, 2.6, 13.4, None),
    }
    for site, (cur, ach, gap, rank) in expect.items():
        assert progress[site]["current_12mo_tco2e"] == cur, site
        assert progress[site]["pct_reduction_so_far"] == ach, site
        assert progress[site]["required_reduction_by_now_pct"] == 16.0
        assert board[site]["gap_pp"] == pytest.approx(gap, abs=1e-9), site
        assert board[site]["rank"] == rank, site
    assert board["STALE"]["unranked_reason"] == "stale"
    assert "EMPTY" not in board
    assert progress["GOOD"]["on_track"] is True
    assert progress["STEADY"]["on_track"] is False


def test_above_baseline_and_summary(t):
    detail = targets.progress_detail(t.energy_readings, t.facilities, t.emission_factors, t.targets)
    above = [r["facility_id"] for r in targets.above_baseline_sites(detail).collect()]
    assert above == ["CREEP"]
    board = targets.leaderboard_detail(t.energy_readings, t.facilities, t.emission_factors, t.targets, planted.AS_OF)
    s = targets.portfolio_summary(board).first()
    assert (s["n_on_track"], s["n_behind"], s["n_unranked"]) == (1, 4, 1)
    assert s["direction"] == "down"
    worst = [r["facility_id"] for r in targets.worst_offenders(board, 2).collect()]
    assert worst == ["CREEP", "COLD"]


def test_latest_complete_period(t):
    got = _rows(quality.latest_complete_period(t.energy_readings))
    assert got["STEADY"]["complete_month_start"] == dt.date(2026, 4, 1)
    assert got["STALE"]["complete_month_start"] == dt.date(2026, 1, 1)
    assert got["STEADY"]["complete_year"] == 2025
