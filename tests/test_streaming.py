"""Streams over landed files: restart from the checkpoint without loss or repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carbonframe import schemas
from carbonframe.operators import measure
from carbonframe.sources.tables import load_tables
from carbonframe.streaming import aggregates as agg
from carbonframe.streaming import ingest


def _land(df, path):
    df.write.mode("overwrite").parquet(path)


def _split(spark, sf001):
    r = load_tables(spark, sf001).energy_readings
    cut = F.lit(dt.datetime(2025, 1, 1))
    return r, r.where(F.col("received_ts") < cut), r.where(F.col("received_ts") >= cut)


def test_ingest_restart_keeps_each_key_once(spark, sf001, scratch):
    r, early, late = _split(spark, sf001)
    landing, sink, ck = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ck"
    _land(early, f"{landing}/b0")
    ingest.ingest_readings(spark, f"{landing}/*", sink, ck)
    _land(late, f"{landing}/b1")
    ingest.ingest_readings(spark, f"{landing}/*", sink, ck)
    ingest.ingest_readings(spark, f"{landing}/*", sink, ck)
    out = spark.read.schema(schemas.ENERGY_READINGS).parquet(sink)
    keys = out.groupBy("meter_id", "reading_ts").count()
    assert keys.where("count > 1").count() == 0
    assert keys.count() == r.select("meter_id", "reading_ts").distinct().count()
    # Every surviving row is a whole input row.
    assert out.exceptAll(r).count() == 0


def test_monthly_totals_stream_equals_batch(spark, sf001, scratch):
    r, early, late = _split(spark, sf001)
    landing, sink, ck = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ck"
    for i, part in enumerate([early, late]):
        _land(part, f"{landing}/b{i}")
        stream = ingest.read_stream(spark, f"{landing}/*", schemas.ENERGY_READINGS)
        agg.start_versioned(agg.monthly_energy_state(stream), sink, ck).awaitTermination()
    got = sorted((tuple(x) for x in agg.read_monthly_energy(spark, sink).collect()), key=repr)
    want = sorted((tuple(x) for x in measure.monthly_energy(r).collect()), key=repr)
    assert got == want


def test_days_are_appended_once_when_they_close(spark, sf001, scratch):
    r, early, late = _split(spark, sf001)
    landing, sink, ck = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ck"

    def run():
        days = agg.daily_load(ingest.read_stream(spark, f"{landing}/*", schemas.ENERGY_READINGS))
        agg.start_appending(days, sink, ck).awaitTermination()
        return sorted(spark.read.parquet(sink).collect())

    _land(early, f"{landing}/b0")
    first = run()
    newest = early.agg(F.max("reading_ts")).first()[0]
    assert max(row.day for row in first) == (newest - dt.timedelta(days=61)).date()
    _land(late, f"{landing}/b1")
    second = run()
    assert set(first) < set(second)
    agg.end_stream(spark, f"{landing}/end")
    last = run()
    assert set(second) < set(last) and run() == last
    batch = r.groupBy(F.to_date("reading_ts").alias("day")).agg(
        F.sum(F.col("electricity_kwh").cast("decimal(28,9)")).cast("double"), F.sum(F.col("gas_kwh").cast("decimal(28,9)")).cast("double"), F.count("*"), F.count_distinct("facility_id")
    )
    assert [tuple(row) for row in last] == sorted(tuple(row) for row in batch.collect())


def _readings(spark, *rows):
    """Made-up readings from (meter_id, day)."""
    at = [(meter, dt.datetime.fromisoformat(day)) for meter, day in rows]
    return spark.createDataFrame([(ts, "F1", 1.0, None, "meter", meter, ts) for meter, ts in at], schemas.ENERGY_READINGS)


def test_ingest_keeps_no_keys_in_memory_between_batches(spark, scratch):
    sink, landing = f"{scratch}/sink", f"{scratch}/landing"
    for k, day in enumerate(["2024-01-01", "2024-01-02"]):
        _land(_readings(spark, (1, "2024-01-01"), (1, day), (None, day), (None, day)), f"{landing}/b{k}")
        stream = ingest.read_stream(spark, f"{landing}/*", schemas.ENERGY_READINGS)
        query = ingest.start_ingest(stream, sink, f"{scratch}/ck", ingest.READING_KEYS, "reading_ts")
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] == 4 and not query.lastProgress["stateOperators"]
    got = [(row.meter_id, row.reading_ts.day) for row in spark.read.parquet(sink).collect()]
    assert sorted(got, key=repr) == [(1, 1), (1, 2), (None, 1), (None, 2)]


def test_ingest_completes_a_half_written_batch(spark, scratch):
    write = ingest._new_row_writer(f"{scratch}/sink", ingest.READING_KEYS, "reading_ts", "60 days")
    write(_readings(spark, (1, "2024-01-01")), 0)
    batch = [(1, "2023-10-01"), (1, "2023-12-01"), (1, "2024-01-01"), (1, "2024-06-01")]
    write(_readings(spark, batch[-1]), 1)
    write(_readings(spark, *batch), 1)
    days = [row.reading_ts.date().isoformat() for row in spark.read.parquet(f"{scratch}/sink").collect()]
    # The first is over 60 days older than the newest of the batch before.
    assert sorted(days) == ["2023-12-01", "2024-01-01", "2024-06-01"]
