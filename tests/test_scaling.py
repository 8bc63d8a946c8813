"""Plans and reads that keep a task's memory, disk and input small as the feed grows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carbonframe import schemas
from carbonframe.operators import quality
from carbonframe.sources import monthly_store


def _readings(spark, rows):
    made = [(dt.datetime(*ts), site, kwh, gas, "meter", meter, dt.datetime(*arrived)) for ts, site, kwh, gas, meter, arrived in rows]
    return spark.createDataFrame(made, schemas.ENERGY_READINGS)


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_duplicate_audit_holds_no_table_of_meter_hours(spark):
    hour, first, later = (2025, 1, 1, 0), (2025, 1, 2), (2025, 1, 3)
    rows = [
        (hour, "F1", 0.0, None, 1, first), (hour, "F1", -0.0, None, 1, first), (hour, "F1", 0.0, None, 1, later),
        (hour, "F1", None, None, 2, first), (hour, "F1", 5.0, None, 2, first), (hour, "F1", 5.0, None, 2, first), (hour, "F1", 6.0, None, 2, later),
        (hour, "F2", float("nan"), 1.0, 3, first), (hour, "F2", float("nan"), 1.0, 3, first),
    ]
    found = quality.duplicate_reading_audit(_readings(spark, rows))
    assert sorted(map(tuple, found.collect())) == [("F1", 7, 2, 2, 1), ("F2", 2, 1, 1, 0)]
    assert "HashAggregate(keys=[meter_id" not in _plan(found) and "HashAggregate(keys=[reading_ts" not in _plan(found)


def test_each_month_of_arrival_reads_its_own_rows(spark, scratch, monkeypatch):
    rows = [((2025, m, 1, h), "F1", 1.0, None, 1, (2025, m, 2)) for m in (1, 2, 3) for h in range(5)]
    _readings(spark, rows).write.parquet(f"{scratch}/feed")
    read = []
    monkeypatch.setattr(monthly_store.MonthlyEmissionsStore, "refresh", lambda store, batch, *_: read.append((batch.count(), set(batch.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]))))
    store = monthly_store.MonthlyEmissionsStore(spark, f"{scratch}/store")
    monthly_store.refresh_by_arrival(store, spark.read.schema(schemas.ENERGY_READINGS).parquet(f"{scratch}/feed"), None, None)
    assert [n for n, _ in read] == [5, 5, 5]
    assert len(set.union(*(files for _, files in read))) == sum(len(files) for _, files in read)
