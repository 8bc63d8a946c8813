"""Track: trailing-year emissions against reduction targets, rankings and top-k.

Each facility's "now" is its own newest reading, never the wall clock:

    current  = total kg / 1000 over reading_ts > now - 365 days
    achieved = (baseline - current) / baseline x 100
    required = goal_pct x (year(now) - baseline_year) / (target_year - baseline_year)
    on_track = achieved >= required          (unrounded)
    gap_pp   = round(required, 1) - round(achieved, 1)

``required`` steps once a year and is not capped after the target year. Zero
divisors give NULL instead of an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonframe.functions.calendar import DEFAULT_AS_OF, hours_between, month_index, month_start, ts_lit
from carbonframe.functions.numeric import exact_tonnes, from_nano, nano, round_half_up, tonnes
from carbonframe.operators.pricing import facility_days, priced_sums
from carbonframe.operators.ranking import with_rank


def latest_reading(readings: DataFrame) -> DataFrame:
    """Per facility_id in the feed: first_ts, last_ts and the row count."""
    return readings.groupBy("facility_id").agg(
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
        F.count(F.lit(1)).cast("bigint").alias("n_readings"),
    )


def trailing_lower_bound(now: DataFrame, days: int) -> dt.datetime | None:
    """The earliest trailing-window start of any site: min(now) - days (one value).

    As a literal it reaches the Parquet scan, so row groups older than every
    site's window are skipped; a scalar subquery would only filter after the
    scan.
    """
    row = now.agg(F.min("now_ts").alias("m")).first()
    return None if row is None or row["m"] is None else row["m"] - dt.timedelta(days=days)


def _trailing_readings(readings: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Each facility's newest reading and its rows after now - days (exclusive).

    The per-site anchor has one row per site; Spark broadcasts it while it is
    small and otherwise shuffles, with adaptive skew handling for a hot site.
    """
    now = readings.groupBy("facility_id").agg(F.max("reading_ts").alias("now_ts"))
    bound = trailing_lower_bound(now, days)
    recent = readings if bound is None else readings.where(F.col("reading_ts") > ts_lit(bound))
    window = recent.join(now, "facility_id").where(
        F.col("reading_ts") > F.col("now_ts") - F.make_dt_interval(F.lit(days))
    )
    return now, window


def trailing_detail(
    readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, days: int = 365
) -> DataFrame:
    """Registered facilities with readings: now_ts, exact trailing kg and its readings."""
    now, window = _trailing_readings(readings, days)
    sums = (
        priced_sums(window.drop("now_ts"), facilities, emission_factors, [])
        .groupBy("facility_id")
        .agg(F.sum("tot_kg").alias("kg"), F.sum("n_priced").alias("n_priced"))
    )
    registered = facilities.select("facility_id").dropDuplicates(["facility_id"])
    return (
        now.join(registered, "facility_id")
        .join(sums, "facility_id", "left")
        .select(
            "facility_id",
            "now_ts",
            "kg",
            F.coalesce(F.col("n_priced"), F.lit(0)).cast("bigint").alias("n_priced"),
        )
    )


def trailing_emissions(
    readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, days: int = 365
) -> DataFrame:
    """Tonnes over the ``days`` up to each registered facility's newest reading (3 dp)."""
    d = trailing_detail(readings, facilities, emission_factors, days)
    return d.select(
        "facility_id",
        "now_ts",
        tonnes(F.col("kg")).alias("current_12mo_tco2e"),
        F.col("n_priced").alias("n_readings"),
    )


def facility_targets(targets: DataFrame) -> DataFrame:
    """Facility-scope targets, one per site (repeated rows are copies)."""
    return targets.where(F.col("scope") == "facility").dropDuplicates(["scope", "facility_id"])


def _progress_columns(baseline, current, goal, now_year, base_year, target_year):
    achieved = F.try_divide(baseline - current, baseline) * 100.0
    required = F.try_divide(goal * (now_year - base_year).cast("double"), (target_year - base_year).cast("double"))
    return achieved, required


def progress_detail(
    readings: DataFrame,
    facilities: DataFrame,
    emission_factors: DataFrame,
    targets: DataFrame,
    days: int = 365,
) -> DataFrame:
    """Target progress with unrounded ``_current``, ``_achieved`` and ``_required``."""
    trailing = trailing_detail(readings, facilities, emission_factors, days).where(F.col("n_priced") > 0)
    t = facility_targets(targets).select(
        "facility_id", "baseline_year", "baseline_tco2e", "target_year", "target_reduction_pct"
    )
    j = trailing.join(t, "facility_id")
    current = exact_tonnes(F.col("kg")).cast("double")
    achieved, required = _progress_columns(
        F.col("baseline_tco2e"),
        current,
        F.col("target_reduction_pct"),
        F.year("now_ts"),
        F.col("baseline_year"),
        F.col("target_year"),
    )
    return j.select(
        "facility_id",
        "now_ts",
        "baseline_year",
        "baseline_tco2e",
        "target_year",
        "target_reduction_pct",
        tonnes(F.col("kg")).alias("current_12mo_tco2e"),
        current.alias("_current"),
        achieved.alias("_achieved"),
        required.alias("_required"),
    )


def target_trajectory_monthly(
    readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame, targets: DataFrame
) -> DataFrame:
    """Month-by-month progress: trailing 12 calendar months against the target path.

    One row per facility with a facility target and month with priced
    readings. The trailing year is that month and the 11 before it;
    ``months_covered`` counts those with priced readings. Achieved and
    required reductions follow the target progress formulas with year(month)
    as the year of "now", so the path steps once a year. The verdict is NULL
    until all 12 months are covered, because a partial year reads as a cut.

    Monthly tonnes come from the shared priced site-day table; the window
    runs over one row per facility and month, so a busy site adds rows only
    through its span of months.
    """
    days = facility_days(readings, facilities, emission_factors).where("priced")
    monthly = days.groupBy("facility_id", month_start(F.col("day")).alias("month")).agg(
        F.sum("tot_kg").alias("kg")
    )
    t = facility_targets(targets).select(
        "facility_id", "baseline_year", "baseline_tco2e", "target_year", "target_reduction_pct"
    )
    year_frame = Window.partitionBy("facility_id").orderBy(month_index(F.col("month"))).rangeBetween(-11, 0)
    m = monthly.join(t, "facility_id").select(
        "*",
        F.sum("kg").over(year_frame).alias("_kg12"),
        F.count(F.lit(1)).over(year_frame).alias("months_covered"),
    )
    current = exact_tonnes(F.col("_kg12")).cast("double")
    achieved, required = _progress_columns(
        F.col("baseline_tco2e"),
        current,
        F.col("target_reduction_pct"),
        F.year("month"),
        F.col("baseline_year"),
        F.col("target_year"),
    )
    full = F.col("months_covered") == 12
    return m.select(
        "facility_id",
        "month",
        F.col("months_covered").cast("int").alias("months_covered"),
        tonnes(F.col("_kg12")).alias("trailing_12mo_tco2e"),
        "baseline_year",
        "baseline_tco2e",
        "target_year",
        "target_reduction_pct",
        F.round(achieved, 1).alias("pct_reduction_so_far"),
        F.round(required, 1).alias("required_reduction_pct"),
        F.when(full, achieved >= required).alias("on_track"),
        (F.round(required, 1) - F.round(achieved, 1)).alias("gap_pp"),
    )


def _public_progress(detail: DataFrame) -> DataFrame:
    return detail.select(
        "facility_id",
        "baseline_year",
        "baseline_tco2e",
        "target_year",
        "target_reduction_pct",
        "current_12mo_tco2e",
        F.round("_achieved", 1).alias("pct_reduction_so_far"),
        F.round("_required", 1).alias("required_reduction_by_now_pct"),
        (F.col("_achieved") >= F.col("_required")).alias("on_track"),
    )


def target_progress(
    readings: DataFrame,
    facilities: DataFrame,
    emission_factors: DataFrame,
    targets: DataFrame,
    days: int = 365,
) -> DataFrame:
    """Per facility with a target and priced trailing readings: progress and verdict."""
    return _public_progress(progress_detail(readings, facilities, emission_factors, targets, days))


def org_target_progress(
    readings: DataFrame,
    facilities: DataFrame,
    emission_factors: DataFrame,
    targets: DataFrame,
    days: int = 365,
) -> DataFrame:
    """The org target against all sites, anchored on the newest reading anywhere.

    The anchor is read first (one value) so the trailing filter is pushed to
    the scan; the totals are scalar subqueries, so the result is one row per
    org target row with no join of facts.
    """
    newest = readings.agg(F.max("reading_ts").alias("now_ts")).first()["now_ts"]
    if newest is None:
        return targets.where(F.lit(False)).select(
            F.lit(None).cast("timestamp").alias("now_ts"),
            "baseline_year",
            "baseline_tco2e",
            "target_year",
            "target_reduction_pct",
            F.lit(None).cast("double").alias("current_12mo_tco2e"),
            F.lit(None).cast("double").alias("pct_reduction_so_far"),
            F.lit(None).cast("double").alias("required_reduction_by_now_pct"),
            F.lit(None).cast("boolean").alias("on_track"),
            F.lit(None).cast("bigint").alias("n_sites"),
        )
    # The anchor is one value; as a literal the window filter reaches the scan.
    now_ts = ts_lit(newest)
    window = readings.where(F.col("reading_ts") > ts_lit(newest - dt.timedelta(days=days)))
    per_site = priced_sums(window, facilities, emission_factors, []).groupBy("facility_id").agg(
        F.sum("tot_kg").alias("kg"), F.sum("n_priced").alias("n")
    )
    kg = per_site.agg(F.sum("kg")).scalar()
    n_sites = per_site.where(F.col("n") > 0).agg(F.count(F.lit(1))).scalar()
    org = targets.where(F.col("scope") == "org").dropDuplicates(["scope", "facility_id"])
    current = exact_tonnes(kg).cast("double")
    achieved, required = _progress_columns(
        F.col("baseline_tco2e"),
        current,
        F.col("target_reduction_pct"),
        F.year(now_ts),
        F.col("baseline_year"),
        F.col("target_year"),
    )
    return org.select(
        now_ts.alias("now_ts"),
        "baseline_year",
        "baseline_tco2e",
        "target_year",
        "target_reduction_pct",
        tonnes(kg).alias("current_12mo_tco2e"),
        F.round(achieved, 1).alias("pct_reduction_so_far"),
        F.round(required, 1).alias("required_reduction_by_now_pct"),
        (achieved >= required).alias("on_track"),
        n_sites.cast("bigint").alias("n_sites"),
    )


def leaderboard_detail(
    readings: DataFrame,
    facilities: DataFrame,
    emission_factors: DataFrame,
    targets: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    max_lag_hours: float = 48,
    progress: DataFrame | None = None,
) -> DataFrame:
    """Leaderboard rows without ranks, with the unrounded progress columns kept."""
    if progress is None:
        progress = progress_detail(readings, facilities, emission_factors, targets)
    seen = latest_reading(readings).select("facility_id", "first_ts", "last_ts")
    j = progress.join(seen, "facility_id", "left")
    gap = F.round("_required", 1) - F.round("_achieved", 1)
    on_track = F.col("_achieved") >= F.col("_required")
    stale_before = ts_lit(as_of - dt.timedelta(hours=max_lag_hours))
    reason = (
        F.when(F.col("last_ts") < stale_before, F.lit("stale"))
        .when(F.col("last_ts") - F.col("first_ts") < F.make_dt_interval(F.lit(365)), F.lit("short_history"))
        .when(gap.isNull() | on_track.isNull(), F.lit("no_verdict"))
    )
    return j.select("*", gap.alias("gap_pp"), on_track.alias("on_track"), reason.alias("unranked_reason"))


def rank_sites(board: DataFrame) -> DataFrame:
    """``leaderboard_detail`` rows with ``rank``: 1 for the site furthest behind, NULL for unranked ones."""
    last = F.col("unranked_reason").isNotNull()
    ranked = with_rank(board, [last.asc(), F.col("gap_pp").desc(), F.col("facility_id").asc()])
    return ranked.withColumn("rank", F.when(~last, F.col("rank")))


def target_leaderboard(
    readings: DataFrame,
    facilities: DataFrame,
    emission_factors: DataFrame,
    targets: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    max_lag_hours: float = 48,
) -> DataFrame:
    """Sites ranked by gap to their target path, worst first; data gaps unranked."""
    d = rank_sites(leaderboard_detail(readings, facilities, emission_factors, targets, as_of, max_lag_hours))
    return d.select(
        "facility_id",
        F.round("_achieved", 1).alias("pct_reduction_so_far"),
        F.round("_required", 1).alias("required_reduction_by_now_pct"),
        "on_track",
        "gap_pp",
        "rank",
        "unranked_reason",
    )


def worst_offenders(leaderboard: DataFrame, k: int = 2) -> DataFrame:
    """The k ranked sites furthest behind; unranked sites never appear."""
    worst = [F.col("gap_pp").desc(), F.col("facility_id").asc()]
    few = leaderboard.where(F.col("unranked_reason").isNull()).orderBy(*worst).limit(k)
    # Only these k rows are numbered.
    return few.select("facility_id", F.row_number().over(Window.orderBy(*worst)).alias("rank"), "gap_pp", "on_track").orderBy("rank")


def above_baseline_sites(progress: DataFrame) -> DataFrame:
    """Sites whose unrounded reduction so far is negative."""
    return progress.where(F.col("_achieved") < 0).select(
        "facility_id",
        "baseline_tco2e",
        "current_12mo_tco2e",
        F.round("_achieved", 1).alias("pct_reduction_so_far"),
    )


def portfolio_summary(leaderboard: DataFrame) -> DataFrame:
    """One row: counts on track, behind and unranked, and the direction of travel.

    Direction compares summed current with summed baseline tonnes over ranked
    sites, unrounded.
    """
    ranked = F.col("unranked_reason").isNull()
    cur = F.sum(F.when(ranked, F.col("_current").cast("decimal(30,9)")))
    base = F.sum(F.when(ranked, F.col("baseline_tco2e").cast("decimal(30,9)")))
    agg = leaderboard.agg(
        F.count_if(ranked & F.col("on_track")).cast("bigint").alias("n_on_track"),
        F.count_if(ranked & ~F.col("on_track")).cast("bigint").alias("n_behind"),
        F.count_if(~ranked).cast("bigint").alias("n_unranked"),
        F.coalesce(cur, F.lit(0)).alias("_cur"),
        F.coalesce(base, F.lit(0)).alias("_base"),
    )
    return agg.select(
        "n_on_track",
        "n_behind",
        "n_unranked",
        round_half_up(F.col("_cur"), 3).alias("current_tco2e"),
        round_half_up(F.col("_base"), 3).alias("baseline_tco2e"),
        F.when(F.col("_cur") < F.col("_base"), F.lit("down"))
        .when(F.col("_cur") > F.col("_base"), F.lit("up"))
        .otherwise(F.lit("flat"))
        .alias("direction"),
    )


def energy_intensity_ranking(readings: DataFrame, facilities: DataFrame, days: int = 365) -> DataFrame:
    """Trailing-year kWh per square metre, ranked within building type (most intensive first)."""
    _, window = _trailing_readings(readings, days)
    sums = window.groupBy("facility_id").agg(
        from_nano(F.sum(nano("electricity_kwh"))).alias("e"), from_nano(F.sum(nano("gas_kwh"))).alias("g")
    )
    sites = facilities.where(F.col("floor_area_sqm") > 0).select("facility_id", "type", "floor_area_sqm")
    j = sites.join(sums, "facility_id")
    total = F.coalesce(F.col("e"), F.lit(0)) + F.coalesce(F.col("g"), F.lit(0))
    j = j.withColumn("_kps", total / F.col("floor_area_sqm"))
    ranked = with_rank(j, [F.col("_kps").desc(), F.col("facility_id").asc()], "rank_in_type", by="type")
    return ranked.select(
        "facility_id",
        "type",
        "floor_area_sqm",
        round_half_up(F.col("_kps"), 2).alias("kwh_per_sqm"),
        "rank_in_type",
    )


__all__ = [
    "latest_reading",
    "trailing_emissions",
    "target_progress",
    "org_target_progress",
    "target_leaderboard",
    "worst_offenders",
    "above_baseline_sites",
    "portfolio_summary",
    "energy_intensity_ranking",
    "hours_between",
]
