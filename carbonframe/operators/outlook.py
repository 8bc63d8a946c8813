"""Outlook: where a site's emissions are heading, and how much of its progress is weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonframe.functions.calendar import month_index, month_start
from carbonframe.functions.numeric import exact_tonnes
from carbonframe.operators.diagnose import complete_months, energy_yoy, weather_yoy_exact
from carbonframe.operators.pricing import factor_versions, priced_sums
from carbonframe.operators.quality import latest_complete_period
from carbonframe.operators.weather_model import paired_months

FUELS = ("electricity", "gas")


def _goals(targets: DataFrame) -> DataFrame:
    return targets.where(F.col("scope") == "facility").drop("scope")


def trailing_year_totals(readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame) -> DataFrame:
    """Tonnes over each month and the 11 before it, where all twelve are complete and priced."""
    monthly = priced_sums(readings, facilities, emission_factors, []).groupBy("facility_id", month_start(F.col("day")).alias("month")).agg(F.sum("tot_kg").alias("kg"))
    months = complete_months(readings).join(monthly.where("kg is not null"), ["facility_id", "month"]).withColumn("number", month_index(F.col("month")))
    year = Window.partitionBy("facility_id").orderBy("number").rangeBetween(-11, 0)
    return months.select("facility_id", "month", "number", F.count("kg").over(year).alias("n"), exact_tonnes(F.sum("kg").over(year)).cast("double").alias("tco2e")).where("n = 12")


def emissions_forecast(readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, targets: DataFrame) -> DataFrame:
    """Each target's site carried on along its trend to December of the target year, with the gap to the goal.

    The trend is the least-squares slope of all trailing-year totals; it takes three of them. Nothing falls
    below zero, and a target year that has passed leaves the current total as it is. A row whose site lacks an
    input stays, with NULLs.
    """
    totals = trailing_year_totals(readings, facilities, emission_factors).groupBy(F.col("facility_id").alias("_site")).agg(
        F.max(F.struct("number", "month", "tco2e")).alias("last"),
        F.when(F.count(F.lit(1)) >= 3, 12 * F.regr_slope("tco2e", "number")).alias("trend"),
    )
    ahead = F.greatest(F.col("target_year") * 12 + 11 - F.col("last.number"), F.lit(0))
    path = F.col("last.tco2e") + F.col("trend") * ahead / 12
    forecast = F.when(path.isNotNull(), F.greatest(path, F.lit(0.0)))
    goal = F.col("baseline_tco2e") * (1 - F.col("target_reduction_pct") / 100)
    rows = _goals(targets).join(totals, F.col("facility_id") == F.col("_site"), "left").withColumns({"forecast": forecast, "goal": goal})
    tonnes = {"current_tco2e": F.col("last.tco2e"), "trend_tco2e_per_year": F.col("trend"), "forecast_tco2e": F.col("forecast"), "goal_tco2e": F.col("goal"), "gap_tco2e": F.col("forecast") - F.col("goal")}
    return rows.select(
        "facility_id",
        "target_year",
        F.col("last.month").alias("last_month"),
        *[F.round(value, 3).alias(name) for name, value in tonnes.items()],
        (F.col("forecast") <= F.col("goal")).alias("meets_goal"),
    )


def weather_adjusted_baseline(
    readings: DataFrame, weather: DataFrame, facilities: DataFrame, emission_factors: DataFrame, targets: DataFrame, min_points: int = 3
) -> DataFrame:
    """Each site's baseline as it would have been in the weather of its latest full year, and progress against it.

    The baseline year's months fit use per day to degree-hours per day; the slope, applied to the difference in
    degree-hours of the same months, gives the kWh that the other weather would have added. Equal weather leaves
    the baseline as it is. Rows that lack an input, or have under ``min_points`` months for a fuel, keep NULLs.
    """
    sites = facilities.select("facility_id", F.col("grid_region").alias("_region"))
    years = latest_complete_period(readings).select("facility_id", F.col("complete_year").alias("current_year"))
    rows = _goals(targets).join(sites, "facility_id").join(years, "facility_id", "left").drop("target_year", "target_reduction_pct")

    paired = paired_months(energy_yoy(readings), weather_yoy_exact(weather, facilities)).select("facility_id", "fuel", "month", "days", "kwh", "dh", "kwh_per_day", "dh_per_day")
    then = paired.where("kwh_per_day is not null and dh_per_day is not null").join(rows.select("facility_id", "baseline_year", "current_year"), "facility_id").where(F.year("month") == F.col("baseline_year"))
    hours = weather_yoy_exact(weather, facilities).select("facility_id", F.col("month").alias("_month"), F.col("cooling_dh").cast("double").alias("electricity"), F.col("heating_dh").cast("double").alias("gas"))
    hours = hours.unpivot(["facility_id", "_month"], list(FUELS), "fuel", "_dh")
    same_month = F.make_date("current_year", F.month("month"), F.lit(1))
    compared = then.withColumn("_month", same_month).join(hours, ["facility_id", "fuel", "_month"], "left")
    fits = compared.groupBy("facility_id", "fuel").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.var_pop("dh_per_day") > 0, F.regr_slope("kwh_per_day", "dh_per_day")).otherwise(0.0).alias("slope"),
        # A month without weather in the current year makes the shift unknown.
        F.when(F.count("_dh") == F.count(F.lit(1)), F.sum(F.col("_dh") - F.col("dh"))).alias("more"),
        F.sum("kwh").alias("kwh"),
    )
    by_site = fits.where(F.col("n") >= min_points).groupBy("facility_id").pivot("fuel", list(FUELS)).agg(F.first(F.struct("slope", "more", "kwh")))

    last_day = F.make_date("baseline_year", F.lit(12), F.lit(31))
    rows = rows.join(by_site, "facility_id", "left").withColumn("_day", last_day)
    factors = factor_versions(emission_factors)
    for fuel in FUELS:
        valid = factors.where(F.col("fuel") == fuel).select(F.col("grid_region").alias("_r"), "valid_from", "valid_to", F.col("factor").cast("double").alias(f"_{fuel}"))
        inside = (F.col("_region") == F.col("_r")) & F.col("_day").between(F.col("valid_from"), F.col("valid_to"))
        rows = rows.join(valid, inside, "left").drop("_r", "valid_from", "valid_to")

    def over_fuels(value: str) -> Column:
        parts = [F.col(f"_{fuel}") * F.expr(value.replace("@", f"{fuel}.")) for fuel in FUELS]
        return parts[0] + parts[1]

    effect = F.try_divide(over_fuels("@slope * @more"), over_fuels("@kwh"))
    totals = priced_sums(readings, facilities, emission_factors, []).groupBy("facility_id", F.year("day").alias("current_year")).agg(exact_tonnes(F.sum("tot_kg")).cast("double").alias("current"))
    rows = rows.join(totals, ["facility_id", "current_year"], "left").withColumn("adjusted", F.col("baseline_tco2e") * (1 + effect))

    def cut(baseline: str) -> Column:
        return F.round(F.try_divide(F.col(baseline) - F.col("current"), F.col(baseline)) * 100, 1)

    return rows.select(
        "facility_id",
        "baseline_year",
        "current_year",
        F.round("baseline_tco2e", 3).alias("baseline_tco2e"),
        F.round("adjusted", 3).alias("adjusted_baseline_tco2e"),
        F.round("current", 3).alias("current_tco2e"),
        cut("baseline_tco2e").alias("reduction_pct"),
        cut("adjusted").alias("adjusted_reduction_pct"),
    )
