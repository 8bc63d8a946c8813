"""Measure: energy, weather and emissions by facility, period and region."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonframe.functions.calendar import month_start, period_start, within_days
from carbonframe.functions.numeric import micro, degrees, from_micro, from_nano, mean_1dp, nano, round_half_up, tonnes
from carbonframe.operators.pricing import facility_days, priced_sums
from carbonframe.operators.windows import day_prefix, window_totals

EMISSION_MEASURES = ["s1_kg", "s2_kg", "tot_kg", "pe", "pg", "n_priced"]


def list_facilities(facilities: DataFrame) -> DataFrame:
    """Every registered facility, values unchanged, ordered by id. Omits opened_on."""
    return facilities.select(
        "facility_id", "name", "type", "city", "grid_region", "floor_area_sqm"
    ).orderBy("facility_id")


def monthly_energy(
    readings: DataFrame, facility: str | None = None, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Electricity and gas per facility and UTC month, 1 dp; months without rows are absent.

    With ``start`` or ``end``, both inclusive, only those days are read, so the first and last month may be
    partial. Sums include repeated and negative rows and skip NULLs (NULL when all are
    NULL). Any facility_id in the feed counts, registered or not.
    """
    if facility is not None:
        readings = readings.where(F.col("facility_id") == facility)
    sums = within_days(readings, "reading_ts", start, end).groupBy("facility_id", month_start(F.col("reading_ts")).alias("month")).agg(
        from_nano(F.sum(nano("electricity_kwh"))).alias("e"),
        from_nano(F.sum(nano("gas_kwh"))).alias("g"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return sums.select(
        "facility_id",
        "month",
        round_half_up(F.col("e"), 1).alias("electricity_kwh"),
        round_half_up(F.col("g"), 1).alias("gas_kwh"),
        F.col("n_readings").cast("bigint"),
    )


def degree_hours(weather: DataFrame, heat_base: float = 18.0, cool_base: float = 22.0) -> DataFrame:
    """Heating max(0, heat_base - t) and cooling max(0, t - cool_base), 2 dp.

    A NULL temperature gives NULL for both (``greatest`` alone would give 0).
    """
    t = degrees("temp_c")
    hb = F.lit(heat_base).cast("decimal(10,4)")
    cb = F.lit(cool_base).cast("decimal(10,4)")
    zero = F.lit(0).cast("decimal(10,4)")
    heat = F.when(t.isNotNull(), F.greatest(zero, hb - t))
    cool = F.when(t.isNotNull(), F.greatest(zero, t - cb))
    return weather.select(
        "weather_ts",
        "city",
        "temp_c",
        round_half_up(heat, 2).alias("heating_degree_hours"),
        round_half_up(cool, 2).alias("cooling_degree_hours"),
    )


def city_month_weather(weather: DataFrame) -> DataFrame:
    """Exact monthly sums per city: temperature sum and count, degree-hour sums."""
    return weather.groupBy("city", month_start(F.col("weather_ts")).alias("month")).agg(
        from_micro(F.sum(micro("temp_c"))).alias("t_sum"),
        F.count("temp_c").alias("t_n"),
        from_micro(F.sum(micro("heating_degree_hours"))).alias("hdh"),
        from_micro(F.sum(micro("cooling_degree_hours"))).alias("cdh"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("weather_ts").alias("n_hours"),
    )


def city_monthly_weather(weather: DataFrame) -> DataFrame:
    """Monthly weather per city over the whole history, independent of facilities."""
    m = city_month_weather(weather)
    return m.select(
        "city",
        "month",
        mean_1dp(F.col("t_sum"), F.col("t_n")).alias("avg_temp_c"),
        round_half_up(F.col("hdh"), 1).alias("heating_degree_hours"),
        round_half_up(F.col("cdh"), 1).alias("cooling_degree_hours"),
        F.col("n_rows").cast("bigint"),
        F.col("n_hours").cast("bigint"),
    )


def monthly_weather(
    weather: DataFrame,
    facilities: DataFrame,
    facility: str | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Monthly weather of each facility's city, per facility and month.

    With ``start`` or ``end``, both inclusive, only those days are read.
    Weather is aggregated per city first and only then joined to facilities,
    so hourly rows are never multiplied by the number of sites in a city.
    """
    sites = facilities.where(F.col("city").isNotNull()).select("facility_id", "city")
    if facility is not None:
        sites = sites.where(F.col("facility_id") == facility)
    m = city_month_weather(within_days(weather, "weather_ts", start, end)).drop("n_hours")
    return sites.join(m, "city").select(
        "facility_id",
        "month",
        mean_1dp(F.col("t_sum"), F.col("t_n")).alias("avg_temp_c"),
        round_half_up(F.col("hdh"), 1).alias("heating_degree_hours"),
        round_half_up(F.col("cdh"), 1).alias("cooling_degree_hours"),
    )


def emission_windows(
    requests: DataFrame,
    readings: DataFrame,
    facilities: DataFrame,
    emission_factors: DataFrame,
    start_col: str = "start_date",
    end_col: str = "end_date",
    days: DataFrame | None = None,
) -> DataFrame:
    """Exact priced totals per request window (decimal kg and kWh, counts).

    Adds s1_kg, s2_kg, tot_kg, pe, pg, n_priced and n_unpriced, all 0 when the
    window holds nothing. ``days`` may pass a persisted ``facility_days``.
    """
    if days is None:
        days = facility_days(readings, facilities, emission_factors)
    d = days.select(
        "facility_id",
        "day",
        F.coalesce("s1_kg", F.lit(0)).alias("s1_kg"),
        F.coalesce("s2_kg", F.lit(0)).alias("s2_kg"),
        F.coalesce("tot_kg", F.lit(0)).alias("tot_kg"),
        F.coalesce("pe", F.lit(0)).alias("pe"),
        F.coalesce("pg", F.lit(0)).alias("pg"),
        "n_priced",
        (F.col("n_rows") - F.col("n_priced")).alias("n_unpriced"),
    )
    measures = EMISSION_MEASURES + ["n_unpriced"]
    return window_totals(requests, day_prefix(d, measures), measures, start_col, end_col)


def _emission_columns() -> list:
    return [
        tonnes(F.col("s1_kg")).alias("scope1_tco2e"),
        tonnes(F.col("s2_kg")).alias("scope2_tco2e"),
        tonnes(F.col("tot_kg")).alias("total_tco2e"),
        round_half_up(F.col("pe"), 1).alias("electricity_kwh"),
        round_half_up(F.col("pg"), 1).alias("gas_kwh"),
    ]


def period_emissions(
    requests: DataFrame,
    readings: DataFrame,
    facilities: DataFrame,
    emission_factors: DataFrame,
    days: DataFrame | None = None,
) -> DataFrame:
    """Scope 1, Scope 2 and total tCO2e (3 dp) and kWh (1 dp) per request.

    One row per request. Scopes and total are rounded separately, so they need
    not add up. No priced reading inside the window gives zeros, never NULL.
    """
    w = emission_windows(requests, readings, facilities, emission_factors, days=days)
    return w.select(
        "request_id",
        "facility_id",
        "start_date",
        "end_date",
        *_emission_columns(),
        F.col("n_priced").cast("bigint").alias("n_readings"),
    )


def effective_dated_emissions(
    requests: DataFrame,
    readings: DataFrame,
    facilities: DataFrame,
    emission_factors: DataFrame,
    days: DataFrame | None = None,
) -> DataFrame:
    """As ``period_emissions``, also counting in-window readings left unpriced.

    Each fuel is priced by the factor version valid on the reading's date;
    overlapping versions fail the job.
    """
    w = emission_windows(requests, readings, facilities, emission_factors, days=days)
    return w.select(
        "request_id",
        *_emission_columns(),
        F.col("n_priced").cast("bigint"),
        F.col("n_unpriced").cast("bigint"),
    )


def emissions_rollup(
    readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, grain: str = "month"
) -> DataFrame:
    """Scope totals per period for each facility and for the whole portfolio.

    ``level`` is facility or portfolio (NULL facility_id). Portfolio rows sum
    unrounded kg. One grouping-sets aggregate over per-site-day sums.
    """
    days = facility_days(readings, facilities, emission_factors).where("priced")
    p = days.select("facility_id", period_start(F.col("day"), grain).alias("period_start"), *EMISSION_MEASURES)
    agg = p.groupingSets(
        [["facility_id", "period_start"], ["period_start"]], "facility_id", "period_start"
    ).agg(
        F.sum("s1_kg").alias("s1_kg"),
        F.sum("s2_kg").alias("s2_kg"),
        F.sum("tot_kg").alias("tot_kg"),
        F.sum("n_priced").alias("n_priced"),
        F.grouping_id().alias("_gid"),
    )
    return agg.select(
        F.when(F.col("_gid") == 0, F.lit("facility")).otherwise(F.lit("portfolio")).alias("level"),
        F.when(F.col("_gid") == 0, F.col("facility_id")).alias("facility_id"),
        "period_start",
        tonnes(F.col("s1_kg")).alias("scope1_tco2e"),
        tonnes(F.col("s2_kg")).alias("scope2_tco2e"),
        tonnes(F.col("tot_kg")).alias("total_tco2e"),
        F.col("n_priced").cast("bigint").alias("n_readings"),
    )


def regional_monthly_emissions(
    readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame
) -> DataFrame:
    """Monthly scope totals per grid region with the number of contributing sites."""
    days = facility_days(readings, facilities, emission_factors).where("priced")
    agg = days.groupBy("grid_region", month_start(F.col("day")).alias("month")).agg(
        F.sum("s1_kg").alias("s1_kg"),
        F.sum("s2_kg").alias("s2_kg"),
        F.sum("tot_kg").alias("tot_kg"),
        F.count_distinct("facility_id").alias("n_facilities"),
        F.sum("n_priced").alias("n_priced"),
    )
    return agg.select(
        "grid_region",
        "month",
        tonnes(F.col("s1_kg")).alias("scope1_tco2e"),
        tonnes(F.col("s2_kg")).alias("scope2_tco2e"),
        tonnes(F.col("tot_kg")).alias("total_tco2e"),
        F.col("n_facilities").cast("bigint"),
        F.col("n_priced").cast("bigint").alias("n_readings"),
    )


def baseline_emissions(
    readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, year: int = 2024
) -> DataFrame:
    """Calendar-year tonnes per facility plus an org row (NULL facility_id).

    Every facility gets a row, 0 without priced readings. The org row sums the
    unrounded kg of all facilities. The year filter reaches the Parquet scan.
    """
    lo = F.to_timestamp(F.lit(f"{year}-01-01 00:00:00"))
    hi = F.to_timestamp(F.lit(f"{year + 1}-01-01 00:00:00"))
    in_year = readings.where((F.col("reading_ts") >= lo) & (F.col("reading_ts") < hi))
    per_site = priced_sums(in_year, facilities, emission_factors, []).groupBy("facility_id").agg(
        F.sum("tot_kg").alias("kg")
    )
    sites = facilities.select("facility_id").join(per_site, "facility_id", "left")
    rolled = sites.rollup("facility_id").agg(
        F.coalesce(F.sum("kg"), F.lit(0)).alias("kg"), F.grouping_id().alias("_gid")
    )
    return rolled.select(
        F.when(F.col("_gid") == 0, F.lit("facility")).otherwise(F.lit("org")).alias("scope"),
        F.when(F.col("_gid") == 0, F.col("facility_id")).alias("facility_id"),
        F.lit(year).cast("int").alias("baseline_year"),
        tonnes(F.coalesce(F.col("kg"), F.lit(0))).alias("baseline_tco2e"),
    )
