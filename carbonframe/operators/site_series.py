"""Monthly energy and weather of requested sites and date windows, side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonframe.functions.calendar import month_start
from carbonframe.functions.numeric import from_micro, from_nano, mean_1dp, micro, nano, round_half_up
from carbonframe.operators.windows import day_prefix, window_totals


def _totals(months: DataFrame, days: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Each requested month with the sums of ``days`` inside it, by running sums per site or city."""
    renamed = days.withColumnRenamed(key, "facility_id")
    asked = months.select("request_id", "month", F.col(key).alias("facility_id"), "start_date", "end_date")
    return window_totals(asked, day_prefix(renamed, measures), measures).where("n_rows > 0").select("request_id", "month", *measures)


def requested_site_series(requests: DataFrame, readings: DataFrame, weather: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per request and calendar month inside its window: electricity, gas, mean temperature and degree-hours.

    Both dates are inclusive, so the first and last month may be partial. Months without readings and without
    weather are absent; a side without rows or values is NULL. Energy goes by facility_id, registered or not,
    weather by the registered site's city. Unknown ids and unusable windows give no rows.
    """

    def daily(rows: DataFrame, key: str, ts: str, sums: dict[str, str], exact) -> DataFrame:
        values = [exact(F.sum((nano if exact is from_nano else micro)(column))).alias(name) for name, column in sums.items()]
        counts = [F.count(column).alias(f"n_{name}") for name, column in sums.items()]
        return rows.where(F.col(key).isNotNull()).groupBy(key, F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("n_rows"), *values, *counts)

    energy = daily(readings, "facility_id", "reading_ts", {"e": "electricity_kwh", "g": "gas_kwh"}, from_nano)
    climate = daily(weather, "city", "weather_ts", {"t": "temp_c", "h": "heating_degree_hours", "c": "cooling_degree_hours"}, from_micro)

    # No window reaches beyond the data, so one of a thousand years has no more months than they have.
    bounds = energy.select("day").unionByName(climate.select("day")).agg(F.min("day"), F.max("day")).first()
    lo, hi = (F.lit(day).cast("date") for day in bounds)
    clipped = requests.select("request_id", "facility_id", F.greatest("start_date", lo).alias("_lo"), F.least("end_date", hi).alias("_hi"))
    usable = clipped.join(requests.where("start_date is not null and end_date is not null").select("request_id"), "request_id", "left_semi").where("_lo <= _hi")
    months = usable.select("*", F.explode(F.sequence(month_start(F.col("_lo")), month_start(F.col("_hi")), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    months = months.join(facilities.select("facility_id", "city"), "facility_id", "left").select(
        "request_id", "facility_id", "city", "month", F.greatest("_lo", "month").alias("start_date"), F.least("_hi", F.last_day("month")).alias("end_date")
    )
    used = _totals(months, energy, "facility_id", ["n_rows", "e", "g", "n_e", "n_g"]).drop("n_rows")
    felt = _totals(months, climate, "city", ["n_rows", "t", "h", "c", "n_t", "n_h", "n_c"]).drop("n_rows")

    def total(name: str) -> Column:
        return F.when(F.col(f"n_{name}") > 0, round_half_up(F.col(name), 1))

    return used.join(felt, ["request_id", "month"], "full").select(
        "request_id",
        "month",
        total("e").alias("electricity_kwh"),
        total("g").alias("gas_kwh"),
        mean_1dp(F.col("t"), F.col("n_t")).alias("avg_temp_c"),
        total("h").alias("heating_degree_hours"),
        total("c").alias("cooling_degree_hours"),
    )
