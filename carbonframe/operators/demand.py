"""Demand: hourly load peaks, load percentiles and meter coverage sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonframe.functions.calendar import month_start
from carbonframe.functions.numeric import from_nano, nano


def hourly_load(readings: DataFrame) -> DataFrame:
    """Per facility and reading_ts: summed electricity over all meters and repeats.

    Hours whose values are all NULL are dropped.
    """
    return (
        readings.groupBy("facility_id", "reading_ts")
        .agg(from_nano(F.sum(nano("electricity_kwh"))).alias("load"))
        .where(F.col("load").isNotNull())
    )


def peak_demand_by_facility(readings: DataFrame) -> DataFrame:
    """Each facility's monthly peak hourly load and its hour (earliest on ties).

    The peak is a ``max`` over (load, -hour), an aggregate that combines
    map-side, so the largest site costs no more than any other.
    """
    h = hourly_load(readings)
    agg = h.groupBy("facility_id", month_start(F.col("reading_ts")).alias("month")).agg(
        F.max(F.struct(F.col("load"), (-F.unix_micros("reading_ts")).alias("neg"))).alias("_peak"),
        F.count(F.lit(1)).cast("bigint").alias("n_hours"),
        F.sum("load").alias("_sum"),
    )
    return agg.select(
        "facility_id",
        "month",
        F.col("_peak.load").cast("double").alias("peak_kwh"),
        F.timestamp_micros(-F.col("_peak.neg")).alias("peak_ts"),
        "n_hours",
        (F.col("_sum").cast("double") / F.col("n_hours")).alias("mean_kwh"),
    )


def hourly_demand_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of each facility's hourly load, exact count and max.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with a
    rank error of about 1/accuracy of the group's size.
    """
    h = hourly_load(readings).withColumn("load", F.col("load").cast("double"))
    agg = h.groupBy("facility_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_hours"),
        F.percentile_approx("load", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        F.max("load").alias("max_kwh"),
    )
    return agg.select(
        "facility_id",
        "n_hours",
        F.col("_p")[0].alias("p50_kwh"),
        F.col("_p")[1].alias("p95_kwh"),
        F.col("_p")[2].alias("p99_kwh"),
        "max_kwh",
    )


def approx_distinct_meters_by_region(readings: DataFrame, facilities: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct meters per grid region and month, with exact row counts.

    Readings are first reduced to one HyperLogLog sketch per facility and
    month; the sketches are joined to the facility table and merged per region.
    The fact table never meets the join. Unregistered ids and NULL regions
    form the NULL region.
    """
    per_site = readings.groupBy("facility_id", month_start(F.col("reading_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("meter_id", lg_config_k).alias("sketch")
    )
    sites = facilities.select("facility_id", "grid_region").dropDuplicates(["facility_id"])
    j = per_site.join(sites, "facility_id", "left")
    agg = j.groupBy("grid_region", "month").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    return agg.select(
        "grid_region", "month", "n_rows", F.hll_sketch_estimate("sketch").cast("double").alias("n_meters_approx")
    )
