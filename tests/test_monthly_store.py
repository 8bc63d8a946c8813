"""The monthly emissions store: batches, corrections, restarts. All readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carbonframe import schemas
from carbonframe.sources import monthly_store
from carbonframe.reference_sql import reference_sql
from carbonframe.sources.monthly_store import MonthlyEmissionsStore
from carbonframe.sources.tables import load_tables
from tests.compare import assert_same_rows, duckdb_run

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def at(month: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, month, 10, hour)


@pytest.fixture()
def dimensions(spark):
    sites = [(name, name, "office", "Alpha", region, 100, None) for name, region in (("S1", "R1"), ("S2", "R1"), ("S3", None))]
    rates = [("R1", fuel, rate, dt.date(2020, 1, 1), dt.date(2099, 12, 31), "t") for fuel, rate in (("electricity", 0.5), ("gas", 0.25))]
    return spark.createDataFrame(sites, schemas.FACILITIES), spark.createDataFrame(rates, schemas.EMISSION_FACTORS)


def readings(spark, rows):
    """Rows of (time, site, electricity, gas, meter, time of arrival)."""
    return spark.createDataFrame([(ts, site, e, g, "meter", meter, came) for ts, site, e, g, meter, came in rows], schemas.ENERGY_READINGS)


def table(store):
    return {(r["facility_id"], r["month"]): tuple(r)[2:] for r in store.emissions().collect()}


FIRST = [
    (at(1), "S1", 1000.0, 400.0, 1, at(1, 1)),
    (at(1), "S2", 2000.0, None, 2, at(1, 1)),
    (at(2), "S1", 10.0, 0.0, 1, at(2, 1)),
    (at(2), "S3", 10.0, 0.0, 3, at(2, 1)),
]


def test_corrections_replace_and_only_their_months_are_written(spark, scratch, dimensions):
    store = MonthlyEmissionsStore(spark, f"{scratch}/store")
    assert table(store) == {}
    assert store.refresh(readings(spark, FIRST), *dimensions) == [JAN, FEB]
    january = (0.1, 0.5, 0.6, 1, at(1, 1))
    assert table(store) == {("S1", JAN): january, ("S2", JAN): (None, 1.0, None, 1, at(1, 1)), ("S1", FEB): (0.0, 0.005, 0.005, 1, at(2, 1))}
    before = dict(store.attempts)
    # The February hour of meter 1 turns out to be site S2's, with another value.
    moved = readings(spark, [(at(2), "S2", 40.0, 0.0, 1, at(3))])
    assert store.refresh(moved, *dimensions) == [FEB]
    assert store.attempts[JAN] == before[JAN] and store.attempts[FEB] != before[FEB]
    got = table(store)
    assert ("S1", FEB) not in got and got["S2", FEB] == (0.0, 0.02, 0.02, 1, at(3)) and got["S1", JAN] == january


def test_a_month_without_priced_readings_disappears(spark, scratch, dimensions):
    store = MonthlyEmissionsStore(spark, f"{scratch}/store")
    store.refresh(readings(spark, FIRST[2:3]), *dimensions)
    assert list(table(store)) == [("S1", FEB)]
    store.refresh(readings(spark, [(at(2), "S3", 1.0, 1.0, 1, at(3))]), *dimensions)
    assert table(store) == {}


@pytest.mark.parametrize("broken", ["monthly_emissions", "log"])
def test_a_stopped_batch_leaves_no_trace_and_can_run_again(spark, scratch, dimensions, monkeypatch, broken):
    path = f"{scratch}/store"
    MonthlyEmissionsStore(spark, path).refresh(readings(spark, FIRST[:2]), *dimensions)
    before = table(MonthlyEmissionsStore(spark, path))
    batch = readings(spark, [(at(1), "S1", 3000.0, 0.0, 1, at(2)), *FIRST[2:]])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if broken == "log":
            patch.setattr(MonthlyEmissionsStore, "_commit", stop)
        else:
            patch.setattr(monthly_store, "monthly_emissions", stop)
        with pytest.raises(KeyboardInterrupt):
            MonthlyEmissionsStore(spark, path).refresh(batch, *dimensions)
    assert table(MonthlyEmissionsStore(spark, path)) == before
    again = MonthlyEmissionsStore(spark, path)
    again.refresh(batch, *dimensions)
    after = table(again)
    assert after["S1", JAN] == (0.0, 1.5, 1.5, 1, at(2)) and len(after) == 3
    again.refresh(batch, *dimensions)
    assert table(MonthlyEmissionsStore(spark, path)) == after


def test_batches_may_be_cut_anywhere(spark, scratch, dimensions):
    rows = [(at(1 + i % 3, i % 7), f"S{1 + i % 2}", float(i), 0.0004, i % 4, at(4, i % 11)) for i in range(60)]
    whole, parts = (MonthlyEmissionsStore(spark, f"{scratch}/{name}") for name in ("whole", "parts"))
    whole.refresh(readings(spark, rows), *dimensions)
    for batch in (rows[40:], rows[:25], rows[20:45]):
        parts.refresh(readings(spark, batch), *dimensions)
    assert table(whole) == table(parts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, data_root, scratch, folder):
    location = os.path.join(data_root, folder)
    t = load_tables(spark, location)
    store = MonthlyEmissionsStore(spark, f"{scratch}/store")
    for part in range(2):
        store.refresh(t.energy_readings.where(F.year("received_ts") % 2 == part), t.facilities, t.emission_factors)
    got = store.emissions().toPandas()
    assert_same_rows(got, duckdb_run(location, reference_sql("monthly_emissions_refresh")), list(got.columns))
