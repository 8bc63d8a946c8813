"""Weather normalisation: a per-site linear model of energy on degree-hours.

For each facility and fuel, complete months of a baseline year fit

    kwh_per_day = intercept + slope x dh_per_day

by ordinary least squares (Spark's ``regr_*`` aggregates), pairing electricity
with cooling and gas with heating degree-hours. Later months are then compared
with what the weather alone would predict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonframe.functions.calendar import days_in_month


def paired_months(yoy: DataFrame, weather_by_site: DataFrame) -> DataFrame:
    """energy_yoy rows with this and last year's paired degree-hours per day."""
    w = weather_by_site.select(
        "facility_id",
        "month",
        F.explode(
            F.array(
                F.struct(
                    F.lit("electricity").alias("fuel"),
                    F.col("cooling_dh").cast("double").alias("dh"),
                    F.col("prior_cooling_dh").cast("double").alias("pdh"),
                ),
                F.struct(
                    F.lit("gas").alias("fuel"),
                    F.col("heating_dh").cast("double").alias("dh"),
                    F.col("prior_heating_dh").cast("double").alias("pdh"),
                ),
            )
        ).alias("_w"),
    ).select("facility_id", "month", "_w.fuel", "_w.dh", "_w.pdh")
    j = yoy.join(w, ["facility_id", "fuel", "month"], "left")
    prior_days = days_in_month(F.add_months(F.col("month"), -12))
    return j.select(
        "*",
        (F.col("dh") / F.col("days")).alias("dh_per_day"),
        prior_days.alias("prior_days"),
        (F.col("pdh") / prior_days).alias("prior_dh_per_day"),
    )


def fit_weather_model(paired: DataFrame, base_year: int = 2024, min_points: int = 3) -> DataFrame:
    """Per facility and fuel: intercept, slope and n_train from the base year.

    Pairs with fewer than ``min_points`` months or no variance in degree-hours
    are not fitted.
    """
    train = paired.where(
        (F.year("month") == base_year) & F.col("kwh_per_day").isNotNull() & F.col("dh_per_day").isNotNull()
    )
    fit = train.groupBy("facility_id", "fuel").agg(
        F.regr_intercept("kwh_per_day", "dh_per_day").alias("intercept"),
        F.regr_slope("kwh_per_day", "dh_per_day").alias("slope"),
        F.count(F.lit(1)).cast("int").alias("n_train"),
        F.var_pop("dh_per_day").alias("_var"),
    )
    return fit.where((F.col("n_train") >= min_points) & (F.col("_var") > 0)).drop("_var")


def weather_normalized_use(paired: DataFrame, base_year: int = 2024) -> DataFrame:
    """Weather-expected against actual use for complete months after the base year."""
    model = fit_weather_model(paired, base_year)
    later = paired.where(
        (F.year("month") > base_year) & F.col("kwh").isNotNull() & F.col("dh_per_day").isNotNull()
    )
    j = later.join(model, ["facility_id", "fuel"])
    expected = F.col("days") * (F.col("intercept") + F.col("slope") * F.col("dh_per_day"))
    return j.select(
        "facility_id",
        "fuel",
        "month",
        F.col("kwh").alias("actual_kwh"),
        expected.alias("expected_kwh"),
        F.when(expected != 0, (F.col("kwh") - expected) / expected * 100.0).alias("deviation_pct"),
        "intercept",
        "slope",
        "n_train",
    )


def weather_driven_share(paired: DataFrame, base_year: int = 2024) -> DataFrame:
    """Year-on-year change in monthly energy split into a weather part and the rest."""
    model = fit_weather_model(paired, base_year)
    rows = paired.where(
        (F.year("month") > base_year)
        & F.col("prior_kwh").isNotNull()
        & F.col("dh_per_day").isNotNull()
        & F.col("prior_dh_per_day").isNotNull()
    )
    j = rows.join(model, ["facility_id", "fuel"])
    change = F.col("kwh") - F.col("days") * F.col("prior_kwh") / F.col("prior_days")
    weather = F.col("slope") * F.col("days") * (F.col("dh_per_day") - F.col("prior_dh_per_day"))
    return j.select(
        "facility_id",
        "fuel",
        "month",
        change.alias("change_kwh"),
        weather.alias("weather_kwh"),
        (change - weather).alias("other_kwh"),
    )
