"""Audit: which readings a reported figure rests on, and how it changed after the books were closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonframe.functions.calendar import month_start
from carbonframe.functions.numeric import KG, nano, tonnes
from carbonframe.operators.pricing import attach_factors, priced_sums
from carbonframe.operators.quality import pick_latest, reading_dedup_latest
from carbonframe.sources.sinks import quarantine_reasons

#: Microseconds in an hour.
HOUR = 3_600_000_000


def audited_readings(
    readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, max_ratio: float = 100.0
) -> DataFrame:
    """One current reading per meter and hour with ``reasons``, the sorted reasons not to use it (none: used).

    The reasons are those of the quarantine, no_factor (its site or region has no factor for a fuel on that day)
    and unit_error: a kWh value over ``max_ratio`` times the median of the positive values that the meter reported
    at this site for that fuel. Used readings have scope1_kg and scope2_kg; a missing kWh value counts as 0.
    """
    current = reading_dedup_latest(readings)
    usual = current.groupBy(F.col("meter_id").alias("_meter"), F.col("facility_id").alias("_site")).agg(
        *[F.median(F.when(F.col(kwh) > 0, F.col(kwh))).alias(f"_usual_{kwh}") for kwh in ("electricity_kwh", "gas_kwh")]
    )
    checked = quarantine_reasons(current, facilities)
    checked = checked.join(usual, (F.col("meter_id") == F.col("_meter")) & (F.col("facility_id") == F.col("_site")))
    priced = attach_factors(checked.withColumn("_day", F.to_date("reading_ts")), facilities, emission_factors, "_day")

    def too_large(kwh: str) -> Column:
        return F.coalesce(F.col(kwh) > max_ratio * F.col(f"_usual_{kwh}"), F.lit(False))

    more = F.array(
        F.when(F.col("elec_factor").isNull() | F.col("gas_factor").isNull(), "no_factor"),
        F.when(too_large("electricity_kwh") | too_large("gas_kwh"), "unit_error"),
    )
    reasons = F.array_sort(F.array_compact(F.concat("reasons", more)))

    def kg(kwh: str, factor: str) -> Column:
        return F.when(F.size(reasons) == 0, F.coalesce(F.col(kwh), F.lit(0.0)) * F.col(factor).cast("double"))

    return priced.select(
        *current.columns,
        reasons.alias("reasons"),
        kg("gas_kwh", "gas_factor").alias("scope1_kg"),
        kg("electricity_kwh", "elec_factor").alias("scope2_kg"),
    )


def _months(spans: DataFrame, *keys: str) -> DataFrame:
    """Every calendar month that each span of first to last touches."""
    months = F.sequence(month_start(F.col("first")), month_start(F.col("last")), F.expr("INTERVAL 1 MONTH"))
    return spans.select(*keys, "first", "last", F.explode(months).alias("month"))


def emissions_ledger(audited: DataFrame) -> DataFrame:
    """Monthly emissions per facility from ``audited_readings``, with missing hours estimated apart.

    A row for every month from a facility's first to its last current reading. n_missing counts the hours between
    each meter's first and last reading that lack a used one; estimated_tco2e gives them the meter's mean of
    that month, or nothing if the month has no used reading.
    """
    used = F.size("reasons") == 0
    meters = audited.groupBy("facility_id", "meter_id", month_start(F.col("reading_ts")).alias("month")).agg(
        F.count_if(used).alias("n_used"),
        F.count_if(~used).alias("n_rejected"),
        F.sum(nano("scope1_kg")).alias("s1"),
        F.sum(nano("scope2_kg")).alias("s2"),
        F.min("reading_ts").alias("first"),
        F.max("reading_ts").alias("last"),
    )
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    spans = meters.groupBy("facility_id", "meter_id").agg(*bounds)
    every = _months(spans, "facility_id", "meter_id").join(meters.drop("first", "last"), ["facility_id", "meter_id", "month"], "left")

    def hour(ts: Column) -> Column:
        return F.unix_micros(ts) / HOUR

    # A reading off the hour can begin or end a span: only whole hours inside it count.
    begins, ends = F.col("month").cast("timestamp"), F.add_months("month", 1).cast("timestamp")
    lowest = F.ceil(hour(F.greatest("first", begins)))
    highest = F.least(F.floor(hour(F.col("last"))), F.floor(hour(ends)) - 1)
    hours = F.greatest(highest - lowest + 1, F.lit(0))
    missing = hours - F.coalesce("n_used", F.lit(0))
    estimate = F.when(F.col("n_used") > 0, F.round(missing * (F.col("s1") + F.col("s2")) / F.col("n_used"))).cast("long")
    totals = every.withColumns({"missing": missing, "estimate": estimate}).groupBy("facility_id", "month").agg(
        *[F.sum(name).alias(name) for name in ("s1", "s2", "estimate", "n_used", "n_rejected", "missing")]
    )
    sites = _months(spans.groupBy("facility_id").agg(*bounds), "facility_id").select("facility_id", "month")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    return sites.join(totals, ["facility_id", "month"], "left").select(
        "facility_id",
        "month",
        (F.col("s1") / 1e12).alias("scope1_tco2e"),
        (F.col("s2") / 1e12).alias("scope2_tco2e"),
        (count("estimate") / 1e12).alias("estimated_tco2e"),
        count("n_used").alias("n_used"),
        count("n_rejected").alias("n_rejected"),
        count("missing").alias("n_missing"),
    )


def write_ledger(readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, location: str) -> DataFrame:
    """Write ``audited``, ``rejected`` (with all reasons) and ``ledger`` tables under ``location``; returns the ledger."""
    spark = readings.sparkSession
    audited_readings(readings, facilities, emission_factors).write.mode("overwrite").parquet(f"{location}/audited")
    audited = spark.read.parquet(f"{location}/audited")
    rejected = audited.where(F.size("reasons") > 0).drop("scope1_kg", "scope2_kg")
    rejected.write.mode("overwrite").parquet(f"{location}/rejected")
    emissions_ledger(audited).write.mode("overwrite").parquet(f"{location}/ledger")
    return spark.read.parquet(f"{location}/ledger")


def emissions_restatements(
    readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, close_days: int = 10
) -> DataFrame:
    """Monthly tonnes per facility as known when the month was closed and as known now.

    A month closes ``close_days`` days after its end; months still open when the newest row arrived are left out.
    n_late counts current readings that had no published one at that facility, n_corrected those whose kWh values
    changed. One pass over the feed picks both readings of each meter and hour.
    """
    newest = readings.agg(F.max("received_ts")).first()[0]
    if newest is None:
        newest = F.lit(None).cast("timestamp")
    closed_before = F.date_trunc("month", F.lit(newest) - F.make_dt_interval(F.lit(close_days)))
    closes = F.date_add(F.add_months(month_start(F.col("reading_ts")), 1), close_days).cast("timestamp")
    both = readings.where(F.col("reading_ts") < closed_before).groupBy("meter_id", "reading_ts").agg(
        pick_latest().alias("now"), pick_latest(F.col("received_ts") < closes).alias("then")
    )
    there = F.col("now.facility_id") == F.col("then.facility_id")
    changed = ~F.col("now.electricity_kwh").eqNullSafe(F.col("then.electricity_kwh")) | ~F.col("now.gas_kwh").eqNullSafe(F.col("then.gas_kwh"))
    late = ~F.coalesce(there, F.lit(False))

    def side(name: str, is_late: Column, is_changed: Column) -> Column:
        values = [F.col(f"{name}.{column}").alias(column) for column in ("facility_id", "electricity_kwh", "gas_kwh")]
        return F.struct(F.lit(name).alias("side"), *values, is_late.cast("int").alias("late"), is_changed.cast("int").alias("corrected"))

    sides = F.array(side("now", late, ~late & changed), side("then", F.lit(False), F.lit(False)))
    rows = both.select("reading_ts", F.explode(sides).alias("r")).select("reading_ts", "r.*").where("facility_id is not null")
    days = priced_sums(rows, facilities, emission_factors, ["side"], F.sum("late").alias("late"), F.sum("corrected").alias("corrected"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == name, F.col("tot_kg"))), F.lit(0).cast(KG))

    months = days.groupBy("facility_id", month_start(F.col("day")).alias("month")).agg(
        total("then").alias("published"), total("now").alias("current"), F.sum("late").alias("late"), F.sum("corrected").alias("corrected")
    )
    return months.select(
        "facility_id",
        "month",
        tonnes(F.col("published")).alias("published_tco2e"),
        tonnes(F.col("current")).alias("current_tco2e"),
        tonnes(F.col("current") - F.col("published")).alias("restated_tco2e"),
        F.col("late").cast("bigint").alias("n_late"),
        F.col("corrected").cast("bigint").alias("n_corrected"),
    )
