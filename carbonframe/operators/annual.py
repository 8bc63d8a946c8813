"""Annual reports: a year's emissions against the year before, like for like, and what drove the change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonframe.functions.calendar import ts_lit
from carbonframe.functions.numeric import exact_tonnes, from_nano, nano, round_half_up
from carbonframe.operators.pricing import attach_factors, energy_sums, price_sums


def latest_full_year(readings: DataFrame) -> int | None:
    """The newest UTC calendar year between the oldest and the newest reading, its last hour included."""
    first, last = readings.agg(F.min("reading_ts"), F.max("reading_ts")).first()
    if first is None:
        return None
    year = (last + dt.timedelta(hours=1)).year - 1
    return year if first <= dt.datetime(year, 1, 1) else None


def site_years(readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, year: int) -> DataFrame:
    """Every registered facility with its sums of ``year`` (suffix 1) and the year before (suffix 0).

    e and g: kWh of priced readings; s1, s2, tot: their kilograms; n and n_other: all rows of the year and those
    that no meter measured. complete and comparable: whether the facility's readings span the year, or both.
    """
    rows = readings.withColumn("day", F.to_date("reading_ts"))
    days = energy_sums(
        rows,
        ["facility_id", "day"],
        F.min("reading_ts").alias("first"),
        F.max("reading_ts").alias("last"),
        F.count_if(F.coalesce(F.col("source") != "meter", F.lit(True))).alias("n_other"),
    )
    priced = price_sums(attach_factors(days, facilities, emission_factors, "day"))
    sums: list[Column] = []
    for suffix, y in ((0, year - 1), (1, year)):
        here = F.year("day") == y
        sums += [F.sum(F.when(here & F.col("priced"), F.col(old))).alias(f"{new}{suffix}") for new, old in (("e", "e"), ("g", "g"), ("s1_", "s1_kg"), ("s2_", "s2_kg"), ("tot", "tot_kg"))]
        sums += [F.sum(F.when(here, F.col(old))).alias(f"{new}{suffix}") for new, old in (("n", "n_rows"), ("n_other", "n_other"))]
    totals = priced.groupBy("facility_id").agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums)

    def spans(since: int) -> Column:
        inside = (F.col("first") <= ts_lit(dt.datetime(since, 1, 1))) & (F.col("last") + F.expr("INTERVAL 1 HOUR") >= ts_lit(dt.datetime(year + 1, 1, 1)))
        return F.coalesce(inside, F.lit(False))

    sites = facilities.select("facility_id").join(totals, "facility_id", "left")
    return sites.withColumns({"complete": spans(year), "comparable": spans(year - 1)}).drop("first", "last")


def annual_esg_report(
    readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, year: int | None = None
) -> DataFrame:
    """A year's emissions by scope for every site and the organisation, with the change on the year before.

    ``year`` defaults to ``latest_full_year``. Totals cover all sites, the change only those whose readings span
    both years, so sites that opened or closed don't show as growth or savings. Unrounded; a site without priced
    readings has NULL, not 0. Without a full year the report is empty.
    """
    report_year = latest_full_year(readings) if year is None else year
    sites = site_years(readings, facilities, emission_factors, report_year or 1970).where(F.lit(report_year is not None))
    comparable = F.col("comparable")
    rows = sites.groupingSets([["facility_id"], []], "facility_id").agg(
        F.grouping("facility_id").alias("_all"),
        *[F.sum(name).alias(name) for name in ("s1_1", "s2_1", "tot1", "tot0", "n1", "n_other1")],
        F.sum(F.when(comparable, F.col("tot1"))).alias("like1"),
        F.sum(F.when(comparable, F.col("tot0"))).alias("like0"),
        F.count_if("complete").alias("n_complete"),
        F.count_if(comparable).alias("n_comparable"),
    )

    def t(name: str) -> Column:
        return exact_tonnes(F.col(name)).cast("double")

    return rows.select(
        F.when(F.col("_all") == 1, "org").otherwise("facility").alias("level"),
        "facility_id",
        F.lit(report_year).cast("int").alias("report_year"),
        t("s1_1").alias("scope1_tco2e"),
        t("s2_1").alias("scope2_tco2e"),
        t("tot1").alias("total_tco2e"),
        t("tot0").alias("prior_total_tco2e"),
        F.when(F.col("like0") != 0, (t("like1") - t("like0")) / t("like0") * 100).alias("change_pct"),
        F.col("n_complete").cast("bigint"),
        F.col("n_comparable").cast("bigint"),
        F.when(F.col("n1") > 0, F.col("n_other1") / F.col("n1")).alias("estimated_share"),
    )


def emissions_change_drivers(readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, year: int = 2025) -> DataFrame:
    """Each site's change in tonnes on the year before, split into effects that add up to it.

    A fuel's effect is its change in kWh at the mean of both years' factors, the factor effect the change in
    factors at the mean kWh. A fuel unused in one of the years has no factor there, so its whole change is its
    own effect. A site whose readings don't span both years has a coverage effect only. The row without
    facility_id sums all sites.
    """
    sites = site_years(readings, facilities, emission_factors, year)

    def value(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    effects = {"change": F.lit(0.0), "factor": F.lit(0.0)}
    for fuel, kwh, kg in (("electricity", "e", "s2_"), ("gas", "g", "s1_")):
        e0, e1, t0, t1 = value(f"{kwh}0"), value(f"{kwh}1"), value(f"{kg}0") / 1000, value(f"{kg}1") / 1000
        both, f0, f1 = (e0 != 0) & (e1 != 0), F.try_divide(t0, e0), F.try_divide(t1, e1)
        effects["change"] += t1 - t0
        effects[fuel] = F.when(both, (e1 - e0) * (f0 + f1) / 2).otherwise(t1 - t0)
        effects["factor"] += F.when(both, (f1 - f0) * (e0 + e1) / 2).otherwise(0.0)
    split = sites.select("facility_id", "comparable", *[effect.alias(name) for name, effect in effects.items()])
    shown = {name: F.when(F.col("comparable"), F.col(name)).otherwise(0.0) for name in ("electricity", "gas", "factor")}
    shown["coverage"] = F.when(F.col("comparable"), 0.0).otherwise(F.col("change"))
    # Whole billionths of a tonne, so that sums don't depend on the order of sites.
    effects = {"change_tco2e": F.col("change")} | {f"{name}_effect": effect for name, effect in shown.items()}
    sums = split.groupingSets([["facility_id"], []], "facility_id").agg(*[F.sum(nano(effect)).alias(name) for name, effect in effects.items()])
    return sums.select("facility_id", *[round_half_up(from_nano(F.col(name)), 3).alias(name) for name in effects])
