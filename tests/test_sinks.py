"""Writes: snapshots, the feed append, backfill, upsert merge and quarantine."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from carbonframe import schemas
from carbonframe.operators import quality
from carbonframe.sources import sinks
from carbonframe.sources.tables import load_tables


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_replaces_rows_and_schema(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    target = f"{scratch}/facilities"
    sinks.write_snapshot(t.targets, target)
    back = sinks.write_snapshot(t.facilities, target)
    assert back.schema == t.facilities.schema
    assert _multiset(back) == _multiset(t.facilities)
    again = sinks.write_snapshot(t.facilities, target)
    assert _multiset(again) == _multiset(t.facilities)


def test_feed_append_takes_rows_before_the_hour_once(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    as_of = dt.datetime(2026, 1, 1, 12, 30)
    store, wstore = f"{scratch}/r", f"{scratch}/w"
    first, _ = sinks.feed_append(store, wstore, t.energy_readings, t.weather, as_of)
    n_first = first.count()
    second, second_w = sinks.feed_append(store, wstore, t.energy_readings, t.weather, as_of)
    assert second.count() == 0 and second_w.count() == 0
    want = t.energy_readings.where(F.col("reading_ts") < F.lit(dt.datetime(2026, 1, 1, 12)))
    assert n_first == want.count()
    assert _multiset(spark.read.parquet(store)) == _multiset(want)
    later, _ = sinks.feed_append(store, wstore, t.energy_readings, t.weather, dt.datetime(2026, 3, 1))
    assert later.where(F.col("reading_ts") < F.lit(dt.datetime(2026, 1, 1, 12))).count() == 0


def test_backfill_resumes_and_equals_one_append(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    r = t.energy_readings.where(F.col("reading_ts") < F.lit(dt.datetime(2023, 1, 4)))
    as_of = dt.datetime(2023, 1, 3, 20)
    store = f"{scratch}/backfill"
    made = sinks.backfill_catch_up(store, r, as_of, max_commits=10)
    assert made == 10
    sinks.backfill_catch_up(store, r, as_of)
    once = f"{scratch}/once"
    sinks.append_new_readings(once, r, as_of)
    assert _multiset(spark.read.parquet(store)) == _multiset(spark.read.parquet(once))


def test_upsert_merge_is_split_independent_and_idempotent(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    r = t.energy_readings
    cut = F.lit(dt.datetime(2025, 1, 1))
    a = f"{scratch}/a"
    sinks.upsert_merge(a, r.where(F.col("received_ts") < cut))
    sinks.upsert_merge(a, r.where(F.col("received_ts") >= cut))
    sinks.upsert_merge(a, r.where(F.col("received_ts") >= cut))
    b = f"{scratch}/b"
    sinks.upsert_merge(b, r)
    got_a = _multiset(sinks.read_merge_store(spark, a, r.schema))
    assert got_a == _multiset(sinks.read_merge_store(spark, b, r.schema))
    assert got_a == _multiset(quality.reading_dedup_latest(r))


def test_dedup_is_idempotent(spark, sf001):
    r = load_tables(spark, sf001).energy_readings
    once = quality.reading_dedup_latest(r)
    assert _multiset(quality.reading_dedup_latest(once)) == _multiset(once)


def test_quarantine_splits_without_loss(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    q = sinks.quarantine(t.energy_readings, t.facilities, f"{scratch}/clean", f"{scratch}/q")
    clean = spark.read.parquet(f"{scratch}/clean")
    assert q.count() + clean.count() == t.energy_readings.count()
    both = clean.unionByName(q.drop("reasons"))
    assert _multiset(both) == _multiset(t.energy_readings)
    assert q.where(F.size("reasons") == 0).count() == 0


def test_load_fails_on_missing_column(spark, scratch):
    import pytest

    from carbonframe.sources.tables import read_table

    spark.createDataFrame([("S1", "n")], "facility_id string, name string").write.parquet(f"{scratch}/facilities.parquet")
    with pytest.raises(ValueError, match="lacks required columns"):
        read_table(spark, scratch, "facilities")
    assert schemas.FACILITIES.fieldNames()[0] == "facility_id"


def test_failed_merge_leaves_no_trace(spark, scratch, monkeypatch):
    """A merge that stops before its commit, run again, still gives each key once and prunes months."""
    hours = "select timestamp'2025-01-31 22:00:00' + make_interval(0, 0, 0, 0, id) as reading_ts, id as meter_id from range(5)"
    rows = spark.sql(hours).selectExpr(
        "reading_ts", "'F' as facility_id", "1d as electricity_kwh", "2d as gas_kwh", "'meter' as source", "meter_id", "reading_ts as received_ts"
    )
    sinks.upsert_merge(f"{scratch}/store", rows)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_commit_merge", stop)
        with pytest.raises(RuntimeError):
            sinks.upsert_merge(f"{scratch}/store", rows)
    assert sinks.upsert_merge(f"{scratch}/store", rows) == 2
    assert sinks.read_merge_store(spark, f"{scratch}/store", rows.schema).count() == 5
    plan = sinks._current(spark, f"{scratch}/store", spark.read.parquet(f"{scratch}/store/log"), [dt.date(2025, 1, 1)])
    assert plan.count() == 2
    assert re.search(r"PartitionFilters: \[[^\]]*month", plan._jdf.queryExecution().toString())


def test_cursor_reads_only_files_written_since_it_was_noted(spark, scratch):
    store = f"{scratch}/store"
    hours = spark.range(10).select((F.lit(dt.datetime(2025, 1, 1)) + F.make_dt_interval(hours=F.col("id"))).alias("reading_ts"))
    sinks.append_new_readings(store, hours, dt.datetime(2025, 1, 1, 4))
    assert sinks.stored_cursor(spark, store, "reading_ts") == dt.datetime(2025, 1, 1, 3)
    assert sinks.stored_cursor(spark, store, "reading_ts") == dt.datetime(2025, 1, 1, 3)
    assert spark.read.parquet(f"{store}/_cursor").count() == 1
    sinks.append_new_readings(store, hours, dt.datetime(2025, 1, 1, 9))
    assert sinks.stored_cursor(spark, store, "reading_ts") == dt.datetime(2025, 1, 1, 8)
    assert spark.read.parquet(store).count() == 9
