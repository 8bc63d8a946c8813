"""Table writes: snapshots, the hourly feed append, backfill, upsert merge, quarantine.

Stores are Parquet folders under a caller-given location. Jobs that a
scheduler reruns are idempotent: the feed append keeps a cursor (the newest
stored timestamp) and the merge store keeps one current row per key.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbonframe.functions.calendar import month_start, ts_lit
from carbonframe.operators.quality import reading_dedup_latest


def read_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The stored table, or None for a missing or empty folder."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_snapshot(df: DataFrame, target: str) -> DataFrame:
    """Replace a table, rows and schema, with ``df``; return the read-back.

    ``target`` is a folder path (Parquet) or a catalog table name. Writing the
    same input twice gives the same table.
    """
    spark = df.sparkSession
    if "/" in target:
        df.write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)
    df.write.mode("overwrite").format("parquet").saveAsTable(target)
    return spark.table(target)


def hour_floor(value: dt.datetime) -> dt.datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def stored_cursor(spark: SparkSession, store: str, ts_col: str) -> dt.datetime | None:
    """Newest stored timestamp, or None for an empty or missing store (one value).

    Each call notes its answer under ``<store>/_cursor``, with the write time of the newest file it has seen.
    The next call reads only files written since then, not the whole store. Losing the notes costs a full scan.
    """
    df = read_or_none(spark, store)
    if df is None:
        return None
    written = F.col("_metadata.file_modification_time")
    notes = read_or_none(spark, f"{store}/_cursor")
    noted = None if notes is None else notes.agg(F.max("cursor").alias("cursor"), F.max("written").alias("written")).first()
    if noted is not None and noted["written"] is not None:
        df = df.where(written >= F.timestamp_micros(F.lit(noted["written"])))
    found = df.agg(F.max(ts_col).alias("cursor"), F.unix_micros(F.max(written)).alias("written")).first()
    if found["cursor"] is None:
        return None if noted is None else noted["cursor"]
    cursor = max(row["cursor"] for row in (noted, found) if row is not None and row["cursor"] is not None)
    if noted is None or noted["written"] != found["written"]:
        note = spark.range(1).select(ts_lit(cursor).alias("cursor"), F.lit(found["written"]).alias("written"))
        note.write.mode("append").parquet(f"{store}/_cursor")
    return cursor


def rows_after_cursor(
    incoming: DataFrame, cursor: dt.datetime | None, as_of: dt.datetime, ts_col: str = "reading_ts"
) -> DataFrame:
    """Incoming rows in [cursor + 1 hour, hour of as_of); any before it for an empty store."""
    upper = ts_lit(hour_floor(as_of))
    cond = F.col(ts_col) < upper
    if cursor is not None:
        cond = cond & (F.col(ts_col) >= ts_lit(cursor + dt.timedelta(hours=1)))
    return incoming.where(cond)


def append_new_readings(
    store: str,
    incoming: DataFrame,
    as_of: dt.datetime,
    ts_col: str = "reading_ts",
    by: list[str] | None = None,
) -> DataFrame:
    """Append to ``store`` every incoming row after its cursor and before the as_of hour.

    Rows are copied unchanged, repeats included; rows at or before the cursor
    are never revisited. With ``by``, each key keeps its own cursor. Returns
    the rows appended by this run (a rerun with the same inputs returns none).
    Appends to one store must come from one writer at a time.
    """
    spark = incoming.sparkSession
    if by:
        existing = read_or_none(spark, store)
        upper = ts_lit(hour_floor(as_of))
        if existing is None:
            batch = incoming.where(F.col(ts_col) < upper)
        else:
            cursors = existing.groupBy(*by).agg(F.max(ts_col).alias("_cursor"))
            batch = (
                incoming.join(cursors, by, "left")
                .where(
                    (F.col(ts_col) < upper)
                    & (F.col("_cursor").isNull() | (F.col(ts_col) >= F.col("_cursor") + F.expr("INTERVAL 1 HOUR")))
                )
                .drop("_cursor")
            )
        batch.write.mode("append").parquet(store)
        return batch
    cursor = stored_cursor(spark, store, ts_col)
    batch = rows_after_cursor(incoming, cursor, as_of, ts_col)
    batch.write.mode("append").parquet(store)
    return batch


def _append_from(
    store: str, incoming: DataFrame, cursor: dt.datetime | None, as_of: dt.datetime, ts_col: str
) -> dt.datetime | None:
    """Append rows after a known cursor; return the new cursor.

    The new cursor is the newest appended timestamp, observed during the
    write, so neither the store nor the input is read for it.
    """
    seen = Observation()
    batch = rows_after_cursor(incoming, cursor, as_of, ts_col).observe(seen, F.unix_micros(F.max(ts_col)).alias("newest"))
    batch.write.mode("append").parquet(store)
    newest = seen.get.get("newest")
    return cursor if newest is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=newest)


def feed_append(
    readings_store: str,
    weather_store: str,
    incoming_readings: DataFrame,
    incoming_weather: DataFrame,
    as_of: dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """The hourly job: readings and weather appended, each with its own cursor.

    A stop between the two writes never duplicates either table, because the
    second run derives each cursor from its own store.
    """
    r = append_new_readings(readings_store, incoming_readings, as_of, "reading_ts")
    w = append_new_readings(weather_store, incoming_weather, as_of, "weather_ts")
    return r, w


def backfill_catch_up(
    store: str,
    incoming: DataFrame,
    as_of: dt.datetime,
    ts_col: str = "reading_ts",
    steps_per_commit: int = 1,
    max_commits: int | None = None,
) -> int:
    """Run the hourly append for every missed hour up to the as_of hour.

    Steps advance one hour at a time from the stored cursor (or the first
    incoming hour + 1 hour for an empty store). Consecutive steps may share a
    commit: an append with as_of at the last step of a group takes exactly
    the rows the group's single-hour appends would take, so the final store
    is the same. Stopping after any commit and calling again resumes from the
    stored cursor. Returns the number of commits made.
    """
    spark = incoming.sparkSession
    end = hour_floor(as_of)
    commits = 0
    # The stored cursor is read once; afterwards each step's cursor follows
    # from the rows it appended.
    cursor = stored_cursor(spark, store, ts_col)
    if cursor is None:
        first = incoming.agg(F.min(ts_col).alias("m")).first()["m"]
        if first is None:
            return 0
        step = hour_floor(first) + dt.timedelta(hours=1)
    else:
        step = hour_floor(cursor) + dt.timedelta(hours=1)
    while step <= end:
        last = min(step + dt.timedelta(hours=steps_per_commit - 1), end)
        cursor = _append_from(store, incoming, cursor, last, ts_col)
        commits += 1
        if max_commits is not None and commits >= max_commits:
            break
        step = last + dt.timedelta(hours=1)
    return commits


# Versioned merge store ----------------------------------------------------
#
# Layout: <store>/data/month=<first day>/attempt=<id>/ holds one current row per
# (meter_id, reading_ts) of that month as one merge left it, and <store>/log is an
# append-only table of (version, month, attempt) commits. A merge rewrites only the
# months its batch touches, under an attempt id of its own, and then appends to the
# log. Readers follow the log alone, so what a failed merge leaves is never read.


def _merge_log(spark: SparkSession, store: str) -> DataFrame | None:
    return read_or_none(spark, f"{store}/log")


def _current(spark: SparkSession, store: str, log: DataFrame, months: list[dt.date] | None = None) -> DataFrame:
    """The stored rows of each month's newest commit; ``months`` prunes the partitions that are read."""
    data = spark.read.parquet(f"{store}/data")
    if months is not None:
        data, log = data.where(F.col("month").isin(months)), log.where(F.col("month").isin(months))
    latest = log.groupBy("month").agg(F.max_by("attempt", "version").alias("attempt"))
    return data.join(latest, ["month", "attempt"], "left_semi")


def read_merge_store(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The current rows: per month, those of the newest commit."""
    log = _merge_log(spark, store)
    if log is None:
        return spark.createDataFrame([], schema)
    return _current(spark, store, log).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _commit_merge(store: str, months: DataFrame) -> None:
    months.write.mode("append").parquet(f"{store}/log")


def upsert_merge(store: str, incoming: DataFrame) -> int:
    """Merge a batch of readings into the store keyed by (meter_id, reading_ts).

    Per key the kept row is the one ``reading_dedup_latest`` picks among the
    stored row and all incoming rows, so merging is associative and a rerun
    of a batch changes nothing, also after a merge that failed halfway.
    Returns the new version number.
    """
    spark = incoming.sparkSession
    log = _merge_log(spark, store)
    version, attempt = 1, f"a-{uuid.uuid4().hex}"
    touched = incoming.select(month_start(F.col("reading_ts")).alias("month")).distinct()
    batch = incoming
    if log is not None:
        version = log.agg(F.max("version")).first()[0] + 1
        months = [r["month"] for r in touched.collect()]  # one row per calendar month
        old = _current(spark, store, log, months)
        batch = batch.unionByName(old.select(*[F.col(f.name).cast(f.dataType) for f in incoming.schema.fields]))
    merged = reading_dedup_latest(batch).withColumn("month", month_start(F.col("reading_ts")))
    merged.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("month", "attempt").parquet(
        f"{store}/data"
    )
    _commit_merge(store, touched.withColumns({"version": F.lit(version), "attempt": F.lit(attempt)}))
    return version


# Quarantine ---------------------------------------------------------------

VALID_SOURCES = ("meter", "estimate", "manual")


def quarantine_reasons(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Input rows plus ``reasons``, the sorted array of problems found (may be empty).

    Reasons: unknown_facility, no_energy (both kWh NULL), negative_energy,
    not_whole_hour and bad_source (not meter, estimate or manual).
    """
    known = facilities.select("facility_id").dropDuplicates(["facility_id"]).withColumn("_known", F.lit(True))
    j = readings.join(known, "facility_id", "left")
    e, g = F.col("electricity_kwh"), F.col("gas_kwh")
    reasons = F.array_sort(
        F.array_compact(
            F.array(
                F.when(F.col("_known").isNull(), F.lit("unknown_facility")),
                F.when(e.isNull() & g.isNull(), F.lit("no_energy")),
                F.when(F.coalesce(e < 0, F.lit(False)) | F.coalesce(g < 0, F.lit(False)), F.lit("negative_energy")),
                F.when(F.unix_micros("reading_ts") % 3_600_000_000 != 0, F.lit("not_whole_hour")),
                F.when(~F.coalesce(F.col("source").isin(*VALID_SOURCES), F.lit(False)), F.lit("bad_source")),
            )
        )
    )
    return j.select(*readings.columns, reasons.alias("reasons"))


def quarantine(readings: DataFrame, facilities: DataFrame, clean_store: str, quarantine_store: str) -> DataFrame:
    """Write clean rows and quarantined rows (with reasons) to two tables.

    Returns the quarantined rows as written. Clean plus quarantined rows equal
    the input, repeats included.
    """
    spark = readings.sparkSession
    tagged = quarantine_reasons(readings, facilities)
    tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_store)
    tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_store)
    return spark.read.parquet(quarantine_store)
