"""Emission factors and priced energy.

A reading is priced by the factor row of its facility's grid region and fuel
whose validity range, both ends inclusive, contains the reading's UTC date.
Because the factor depends only on region and date, readings are first summed
per facility and day (exact decimals) and priced at that grain: the join with
the factor table touches one row per site-day instead of one per reading, and
Scope 1 = gas x factor summed over readings equals factor x summed gas.

``facility_days`` is the shared building block. It holds, per facility and
day, counts and kWh of all rows together with the priced sums, so every
measure downstream aggregates a table that is about 24 x meters smaller than
the feed and bounded by the time span per site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from carbonframe.functions.numeric import FACTOR, KG, from_nano, nano

FUELS = ("electricity", "gas")
# Sums of kWh are narrowed to this type before pricing so that the product
# with a factor keeps all its decimals.
KWH_SUM = DecimalType(22, 9)


def factor_versions(emission_factors: DataFrame) -> DataFrame:
    """Factor rows with an exact decimal factor; fails if versions overlap.

    The check runs inside the plan: windows per region and fuel mark a group
    whose ranges share a day, and every factor value of that group is routed
    through ``raise_error``. A join builds its factor side from all rows, so
    any overlap fails the job, and no step needs the whole table in one task.
    """
    ordered = Window.partitionBy("grid_region", "fuel").orderBy("valid_from", "valid_to").rowsBetween(
        Window.unboundedPreceding, -1
    )
    marked = emission_factors.select(
        "grid_region",
        "fuel",
        "valid_from",
        "valid_to",
        "kgco2e_per_kwh",
        (F.max("valid_to").over(ordered) >= F.col("valid_from")).alias("_overlaps"),
    )
    flagged = marked.withColumn(
        "_any_overlap",
        F.max(F.coalesce(F.col("_overlaps"), F.lit(False)).cast("int")).over(Window.partitionBy("grid_region", "fuel")),
    )
    return flagged.select(
        "grid_region",
        "fuel",
        "valid_from",
        "valid_to",
        F.when(
            F.col("_any_overlap") == 1,
            F.raise_error(F.lit("emission factor validity ranges overlap for one grid region and fuel")),
        )
        .otherwise(F.col("kgco2e_per_kwh").cast(FACTOR))
        .cast(FACTOR)
        .alias("factor"),
    )


def attach_factors(df: DataFrame, facilities: DataFrame, emission_factors: DataFrame, day_col: str) -> DataFrame:
    """Left-join each row's registration, grid region and both fuel factors.

    Adds ``registered``, ``grid_region``, ``elec_factor`` and ``gas_factor``.
    The factor table holds a few versions per region and fuel, so Spark's size
    check broadcasts it, once for both fuels. A table too large for that is
    shuffled on region and fuel, and adaptive execution splits a hot region.
    """
    versions = factor_versions(emission_factors)
    ef, gf = versions.alias("ef"), versions.alias("gf")
    sites = facilities.select(
        F.col("facility_id").alias("_fid"), F.col("grid_region").alias("_region"), F.lit(True).alias("_registered")
    )
    base = df.alias("base")
    out = base.join(sites, F.col("base.facility_id") == F.col("_fid"), "left")
    day = F.col(f"base.{day_col}")

    def on(v: str, fuel: str):
        return (
            (F.col("_region") == F.col(f"{v}.grid_region"))
            & (F.col(f"{v}.fuel") == F.lit(fuel))
            & (day >= F.col(f"{v}.valid_from"))
            & (day <= F.col(f"{v}.valid_to"))
        )

    out = out.join(ef, on("ef", "electricity"), "left").join(gf, on("gf", "gas"), "left")
    return out.select(
        *[F.col(f"base.{c}") for c in df.columns],
        F.coalesce(F.col("_registered"), F.lit(False)).alias("registered"),
        F.col("_region").alias("grid_region"),
        F.col("ef.factor").alias("elec_factor"),
        F.col("gf.factor").alias("gas_factor"),
    )


def reading_emissions(readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame) -> DataFrame:
    """One row per priced reading with unrounded Scope 1, Scope 2 and total kg.

    A reading is priced when its facility is registered and both fuels have a
    factor on its date; other readings are absent. NULL kWh gives NULL kg.
    """
    base = readings.select(
        "reading_ts", "facility_id", "meter_id", "electricity_kwh", "gas_kwh", F.to_date("reading_ts").alias("_day")
    )
    priced = attach_factors(base, facilities, emission_factors, "_day").where(
        F.col("elec_factor").isNotNull() & F.col("gas_factor").isNotNull()
    )
    ef = F.col("elec_factor").cast("double")
    gf = F.col("gas_factor").cast("double")
    s1 = F.col("gas_kwh") * gf
    s2 = F.col("electricity_kwh") * ef
    return priced.select(
        "reading_ts",
        "facility_id",
        "meter_id",
        "electricity_kwh",
        "gas_kwh",
        ef.alias("elec_factor"),
        gf.alias("gas_factor"),
        s1.alias("scope1_kg"),
        s2.alias("scope2_kg"),
        (s1 + s2).alias("total_kg"),
    )


def energy_sums(readings: DataFrame, keys: list, *more: Column) -> DataFrame:
    """Exact kWh sums per key: all rows, and rows where both fuels are present.

    ``e_both`` and ``g_both`` feed the total, which is NULL for a reading with
    either kWh NULL and is then skipped by the sum. ``more`` are further aggregates.
    """
    e = nano("electricity_kwh")
    g = nano("gas_kwh")
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        from_nano(F.sum(e)).alias("e"),
        from_nano(F.sum(g)).alias("g"),
        from_nano(F.sum(F.when(F.col("gas_kwh").isNotNull(), e))).alias("e_both"),
        from_nano(F.sum(F.when(F.col("electricity_kwh").isNotNull(), g))).alias("g_both"),
        *more,
    )


def price_sums(sums: DataFrame) -> DataFrame:
    """Scope kilograms from kWh sums and the attached factors (exact decimals)."""
    priced = F.col("elec_factor").isNotNull() & F.col("gas_factor").isNotNull()
    ef = F.col("elec_factor")
    gf = F.col("gas_factor")

    def narrow(c: str):
        return F.col(c).cast(KWH_SUM)

    return sums.select(
        "*",
        priced.alias("priced"),
        F.when(priced, (narrow("g") * gf).cast(KG)).alias("s1_kg"),
        F.when(priced, (narrow("e") * ef).cast(KG)).alias("s2_kg"),
        F.when(priced, (narrow("e_both") * ef + narrow("g_both") * gf).cast(KG)).alias("tot_kg"),
        F.when(priced, F.col("n_rows")).otherwise(F.lit(0)).cast("bigint").alias("n_priced"),
    )


def facility_days(readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame) -> DataFrame:
    """Per facility_id (registered or not) and UTC day with readings.

    Columns: facility_id, day, n_rows, min_ts, max_ts, e, g (kWh over all rows, NULL when all NULL), registered,
    grid_region, priced, s1_kg, s2_kg, tot_kg (NULL when unpriced), pe, pg
    (kWh of priced rows) and n_priced.
    """
    e = nano("electricity_kwh")
    g = nano("gas_kwh")
    daily = readings.groupBy("facility_id", F.to_date("reading_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("reading_ts").alias("min_ts"),
        F.max("reading_ts").alias("max_ts"),
        from_nano(F.sum(e)).alias("e"),
        from_nano(F.sum(g)).alias("g"),
        from_nano(F.sum(F.when(F.col("gas_kwh").isNotNull(), e))).alias("e_both"),
        from_nano(F.sum(F.when(F.col("electricity_kwh").isNotNull(), g))).alias("g_both"),
    )
    priced = price_sums(attach_factors(daily, facilities, emission_factors, "day"))
    return priced.select(
        "facility_id",
        "day",
        "n_rows",
        "min_ts",
        "max_ts",
        "e",
        "g",
        "registered",
        "grid_region",
        "priced",
        "s1_kg",
        "s2_kg",
        "tot_kg",
        F.when(F.col("priced"), F.col("e")).alias("pe"),
        F.when(F.col("priced"), F.col("g")).alias("pg"),
        "n_priced",
    )


def priced_sums(
    readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, keys: list, *more: Column
) -> DataFrame:
    """Priced sums per facility, day and extra ``keys`` (priced rows only), with ``more`` aggregates."""
    sums = energy_sums(
        readings.withColumn("day", F.to_date("reading_ts")), ["facility_id", "day", *keys], *more
    )
    return price_sums(attach_factors(sums, facilities, emission_factors, "day")).where("priced")
