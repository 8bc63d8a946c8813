"""Restartable ingestion of arriving readings and weather, once per key.

The landed feed is read as a file stream with the declared schema. Each
micro-batch appends to a Parquet sink the rows whose key is not stored there
yet. It compares them with the stored keys of the last ``lateness`` of event
time in one shuffle, which spills to disk, so no key is held in memory between
batches. The checkpoint and the stored keys make a stop and restart neither
lose nor repeat a key; ``availableNow`` runs consume what has landed and stop,
which is how a scheduled job drives the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carbonframe import schemas
from carbonframe.session import ensure_utc
from carbonframe.sources.sinks import read_or_none

READING_KEYS = ["meter_id", "reading_ts"]
WEATHER_KEYS = ["city", "weather_ts"]


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files landing under ``path``.

    A micro-batch takes all files that have landed, or at most ``max_files_per_trigger`` of them.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def new_rows(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """One row of ``batch`` for each key that ``stored`` lacks; missing key values count as equal."""
    known = stored.select(*keys, F.lit(True).alias("_stored"))
    rows = batch.withColumn("_stored", F.lit(False)).unionByName(known, allowMissingColumns=True).repartition(*keys)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("_stored")))
    return rows.withColumn("_place", place).where("_place = 1 AND NOT _stored").select(*batch.columns)


def _new_row_writer(sink: str, keys: list[str], event_col: str, lateness: str) -> Callable[[DataFrame, int], None]:
    """Writes a micro-batch's new keys to ``sink``.

    The newest event time seen up to each batch is noted under ``<sink>/_newest``. A batch takes the note of the
    one before it, so that a replay after a half-finished write drops no other rows as late than the first try.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_or_none(spark, sink, batch.schema)
        stored = batch.limit(0) if stored is None else stored
        before = spark.read.parquet(f"{sink}/_newest/{batch_id - 1}").first()["newest"] if batch_id else None
        seen = Observation()
        rows = batch.observe(seen, F.unix_micros(F.max(event_col)).alias("newest"))
        if before is not None:
            oldest = F.timestamp_micros(F.lit(before)) - F.lit(lateness).cast("interval")
            in_time = F.col(event_col).isNull() | (F.col(event_col) >= oldest)
            rows, stored = rows.where(in_time), stored.where(in_time)
        new_rows(rows, stored, keys).write.mode("append").parquet(sink)
        newest = max((t for t in (before, seen.get["newest"]) if t is not None), default=None)
        note = spark.range(1).select(F.lit(newest).cast("bigint").alias("newest"))
        note.write.mode("overwrite").parquet(f"{sink}/_newest/{batch_id}")

    return write


def start_ingest(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    keys: list[str],
    event_col: str,
    lateness: str = "60 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the deduplicating append of ``stream`` into the Parquet folder ``sink``.

    Rows more than ``lateness`` older than the newest of earlier batches are dropped. One stream writes a sink at a time.
    Start with a new folder and checkpoint where Spark's own file sink wrote before: its file log hides appended files.
    """
    writer = stream.writeStream.foreachBatch(_new_row_writer(sink, keys, event_col, lateness)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_readings(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, lateness: str = "60 days", max_files_per_trigger: int | None = None
) -> None:
    """Consume landed reading files into ``sink`` once per (meter_id, reading_ts), then stop."""
    stream = read_stream(spark, landing, schemas.ENERGY_READINGS, max_files_per_trigger)
    start_ingest(stream, sink, checkpoint, READING_KEYS, "reading_ts", lateness).awaitTermination()


def ingest_weather(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, lateness: str = "60 days", max_files_per_trigger: int | None = None
) -> None:
    """Consume landed weather files into ``sink`` once per (city, weather_ts), then stop."""
    stream = read_stream(spark, landing, schemas.WEATHER, max_files_per_trigger)
    start_ingest(stream, sink, checkpoint, WEATHER_KEYS, "weather_ts", lateness).awaitTermination()
