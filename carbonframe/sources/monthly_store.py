"""Monthly emissions kept current as batches of readings land.

A store is a folder with two tables and a log:

- ``readings/attempt=<id>/month=<first day>``: one current reading per meter and hour;
- ``emissions/attempt=<id>/month=<first day>``: the month's emissions per facility;
- ``log``: a small file per commit, which names the attempt that holds the current rows of each month it changed.

A batch rewrites only the months that its readings belong to, both tables under one new attempt id, and then
commits them by putting one file into the log. Readers follow the log alone, so a batch that stopped halfway was
never there and can be run again. Each month's readings are merged with the stored ones before its emissions are
computed anew, so a correction replaces the older reading, and a batch that comes twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from carbonframe import schemas
from carbonframe.functions.calendar import month_start
from carbonframe.functions.numeric import exact_tonnes
from carbonframe.operators.pricing import priced_sums
from carbonframe.operators.quality import reading_dedup_latest
from carbonframe.session import work_dir

LOG = "month date, attempt string, version long"
EMISSIONS = (
    "facility_id string, scope1_tco2e double, scope2_tco2e double, total_tco2e double, n_readings bigint, "
    "last_received_ts timestamp"
)


def monthly_emissions(current: DataFrame, facilities: DataFrame, emission_factors: DataFrame) -> DataFrame:
    """Unrounded tonnes per facility and UTC month of priced readings, with their number and newest arrival."""
    days = priced_sums(current, facilities, emission_factors, [], F.max("received_ts").alias("received_ts"))
    totals = days.groupBy("facility_id", month_start(F.col("day")).alias("month")).agg(
        *[F.sum(name).alias(name) for name in ("s1_kg", "s2_kg", "tot_kg", "n_priced")],
        F.max("received_ts").alias("last_received_ts"),
    )
    return totals.select(
        "facility_id",
        "month",
        exact_tonnes(F.col("s1_kg")).cast("double").alias("scope1_tco2e"),
        exact_tonnes(F.col("s2_kg")).cast("double").alias("scope2_tco2e"),
        exact_tonnes(F.col("tot_kg")).cast("double").alias("total_tco2e"),
        F.col("n_priced").cast("bigint").alias("n_readings"),
        "last_received_ts",
    )


class MonthlyEmissionsStore:
    """The store under ``path``, new or existing. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.version = 0
        # One row per calendar month and commit: bounded by the time span, not by the feed.
        self.attempts: dict[dt.date, str] = {}
        folder = self._path("log")
        self.files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if self.files.exists(folder):
            for row in spark.read.schema(LOG).json(f"{path}/log").orderBy("version").collect():
                self.attempts[row["month"]], self.version = row["attempt"], row["version"]

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _folders(self, table: str, months: list[dt.date]) -> list[str]:
        return [f"{self.path}/{table}/attempt={self.attempts[m]}/month={m}" for m in months if m in self.attempts]

    def refresh(self, batch: DataFrame, facilities: DataFrame, emission_factors: DataFrame) -> list[dt.date]:
        """Merge a batch of readings and restate the months it touches; returns these months."""
        readings = batch.select(*schemas.ENERGY_READINGS.fieldNames())
        month = month_start(F.col("reading_ts")).alias("month")
        months = sorted(row["month"] for row in readings.select(month).distinct().collect())
        if not months:
            return []
        attempt = f"a-{uuid.uuid4().hex}"
        stored = self._folders("readings", months)
        if stored:
            readings = readings.unionByName(self.spark.read.schema(schemas.ENERGY_READINGS).parquet(*stored))
        merged = f"{self.path}/readings/attempt={attempt}"
        reading_dedup_latest(readings).withColumn("month", month).write.partitionBy("month").parquet(merged)
        current = self.spark.read.schema(schemas.ENERGY_READINGS).parquet(*[f"{merged}/month={m}" for m in months])
        monthly_emissions(current, facilities, emission_factors).write.partitionBy("month").parquet(
            f"{self.path}/emissions/attempt={attempt}"
        )
        self._commit(months, attempt)
        return months

    def _commit(self, months: list[dt.date], attempt: str) -> None:
        """Put the commit's file into the log, whole or not at all (readers skip names with an underscore)."""
        lines = [json.dumps({"month": str(month), "attempt": attempt, "version": self.version + 1}) for month in months]
        draft = self._path(f"log/_{attempt}")
        out = self.files.create(draft, False)
        out.write("\n".join(lines).encode())
        out.close()
        if not self.files.rename(draft, self._path(f"log/{attempt}.json")):
            raise OSError(f"the commit {attempt} could not be written to {self.path}/log")
        self.version += 1
        self.attempts |= dict.fromkeys(months, attempt)

    def emissions(self) -> DataFrame:
        """The current table: facility_id, month, scope1_tco2e, scope2_tco2e, total_tco2e, n_readings, last_received_ts."""
        names = ["facility_id", "month", "scope1_tco2e", "scope2_tco2e", "total_tco2e", "n_readings", "last_received_ts"]
        if not self.attempts:
            return self.spark.createDataFrame([], f"{EMISSIONS}, month date").select(names)
        # Both columns are folders, so Spark lists and reads the current ones only.
        current = [f"{attempt}/{month}" for month, attempt in self.attempts.items()]
        table = self.spark.read.schema(f"{EMISSIONS}, attempt string, month date").parquet(f"{self.path}/emissions")
        return table.where(F.concat_ws("/", "attempt", F.col("month").cast("string")).isin(current)).select(names)


def refresh_by_arrival(store: MonthlyEmissionsStore, readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame) -> DataFrame:
    """Feed readings to the store in batches, one per UTC month of arrival, oldest first; returns its table.

    The readings are first written apart by month of arrival, so that each batch reads its own rows only.
    """
    arrivals, arrived = work_dir(store.spark, "arrivals"), month_start(F.col("received_ts"))
    columns = schemas.ENERGY_READINGS.fieldNames()
    dated = readings.where(F.col("received_ts").isNotNull()).select(*columns, arrived.alias("arrived"))
    dated.write.partitionBy("arrived").parquet(arrivals)
    landed = store.spark.read.schema(StructType([*schemas.ENERGY_READINGS, StructField("arrived", DateType())])).parquet(arrivals)
    for row in landed.select("arrived").distinct().orderBy("arrived").collect():
        store.refresh(landed.where(F.col("arrived") == F.lit(row["arrived"])), facilities, emission_factors)
    return store.emissions()
