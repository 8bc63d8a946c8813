"""Incremental aggregates over the arriving feed.

The daily portfolio load is appended once per day, when the watermark closes the day; ``end_stream`` closes
what is still open when a feed ends. Every other query keeps its groups in Spark's state store (checkpointed) and emits
the groups a micro-batch changed (``update`` mode). ``foreachBatch`` writes
them under ``<sink>/batch_id=<n>``, overwriting that folder, so a batch that
is replayed after a restart replaces its own output instead of adding to it.
Reading a sink takes, per key, the row of the newest batch: the current value
of every group, equal to the batch computation over the same rows whatever
the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carbonframe import schemas
from carbonframe.functions.calendar import hours_between, month_start
from carbonframe.functions.numeric import from_nano, nano, round_half_up


def _versioned_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def start_versioned(agg: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a versioned Parquet sink."""
    writer = agg.writeStream.outputMode("update").foreachBatch(_versioned_writer(sink)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_versioned(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current value per key: the row written by the newest batch."""
    df = spark.read.parquet(sink)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def site_day_state(stream: DataFrame, lateness: str = "60 days") -> DataFrame:
    """Exact sums and row counts per UTC day and facility.

    State holds the days of the last ``lateness`` only; rows that come later than that are dropped.
    """
    return (
        stream.withWatermark("reading_ts", lateness)
        .groupBy(F.window("reading_ts", "1 day").alias("w"), "facility_id")
        .agg(from_nano(F.sum(nano("electricity_kwh"))).alias("e"), from_nano(F.sum(nano("gas_kwh"))).alias("g"), F.count(F.lit(1)).alias("n"))
    )


def monthly_energy_state(stream: DataFrame, lateness: str = "60 days") -> DataFrame:
    """Running sums per facility and UTC day, which ``read_monthly_energy`` adds up to months.

    Days rather than months, because a watermark can only expire windows of equal length.
    """
    return site_day_state(stream, lateness).select(F.to_date("w.start").alias("day"), "facility_id", "e", "g", "n")


def read_monthly_energy(spark: SparkSession, sink: str) -> DataFrame:
    """Energy and readings per facility and UTC month, as far as the stream has come."""
    days = read_versioned(spark, sink, ["day", "facility_id"])
    return days.groupBy("facility_id", month_start(F.col("day")).alias("month")).agg(
        round_half_up(F.sum("e"), 1).alias("electricity_kwh"),
        round_half_up(F.sum("g"), 1).alias("gas_kwh"),
        F.sum("n").cast("bigint").alias("n_readings"),
    )


def feed_clock_state(stream: DataFrame) -> DataFrame:
    """Per facility: newest reading hour and newest arrival seen."""
    return stream.groupBy("facility_id").agg(
        F.max("reading_ts").alias("last_ts"), F.max("received_ts").alias("last_received")
    )


def read_stale_alerts(spark: SparkSession, sink: str, max_lag_hours: float = 48) -> DataFrame:
    """Lag of each facility behind the feed's own clock (newest arrival overall)."""
    cur = read_versioned(spark, sink, ["facility_id"])
    clock = cur.agg(F.max("last_received")).scalar()
    lag = hours_between(clock, F.col("last_ts"))
    return cur.select("facility_id", "last_ts", lag.alias("lag_hours"), (lag > max_lag_hours).alias("is_stale"))


def daily_load(stream: DataFrame, lateness: str = "60 days") -> DataFrame:
    """Per UTC day: energy, rows and facilities of the whole portfolio, for a sink in append mode.

    Rows are summed per facility first, so that a day's facilities are counted without keeping a list of them.
    """
    days = site_day_state(stream, lateness).groupBy(F.window(F.window_time("w"), "1 day").alias("w"))
    return days.agg(
        F.sum("e").cast("double").alias("electricity_kwh"),
        F.sum("g").cast("double").alias("gas_kwh"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_facilities"),
    ).select(F.to_date("w.start").alias("day"), "electricity_kwh", "gas_kwh", "n_rows", "n_facilities")


def start_appending(closed: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every window of a streaming aggregate to the Parquet folder ``sink`` once, when it closes."""
    writer = closed.writeStream.format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def end_stream(spark: SparkSession, folder: str) -> None:
    """Tell the streams over a landing area that no readings follow: their next run closes every open window.

    ``folder``, a new folder of the landing area, gets one row dated in the year 9999 and otherwise empty. It
    moves the watermark past all real days; its own window never closes, so it is never part of a result.
    Readings that land later are dropped as late.
    """
    last = F.lit("9999-01-01 00:00:00").cast("timestamp")
    columns = [(last if f.name == "reading_ts" else F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.ENERGY_READINGS]
    spark.range(1).select(*columns).write.parquet(folder)


def late_rows_state(stream: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, rows over 1 and 7 days late, largest delay."""
    delay = F.unix_micros("received_ts") - F.unix_micros("reading_ts")
    hour = 3_600_000_000
    return stream.groupBy(F.to_date("received_ts").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > 24 * hour).alias("n_late_1d"),
        F.count_if(delay > 7 * 24 * hour).alias("n_late_7d"),
        F.max(delay).alias("max_delay_us"),
    )


def read_late_rows(spark: SparkSession, sink: str) -> DataFrame:
    cur = read_versioned(spark, sink, ["arrival_day"])
    return cur.select(
        "arrival_day",
        F.col("n_rows").cast("bigint"),
        F.col("n_late_1d").cast("bigint"),
        F.col("n_late_7d").cast("bigint"),
        (F.col("max_delay_us") / 3.6e9).alias("max_delay_hours"),
    )
