"""Data quality: coverage of requested windows, stale feeds, fallbacks, audits.

No check drops a row: each returns flags or reasons next to the data, so a
gap never reads as a zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonframe.functions.calendar import DEFAULT_AS_OF, as_date, date_lit, hours_between, month_start, ts_lit
from carbonframe.functions.numeric import tonnes
from carbonframe.operators.measure import EMISSION_MEASURES
from carbonframe.operators.pricing import attach_factors, facility_days
from carbonframe.operators.targets import latest_reading
from carbonframe.operators.windows import day_prefix, window_totals

SOURCE_RANK = {"meter": 3, "manual": 2, "estimate": 1}


def result_gap_flags(results: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Flags on emissions results: all_zero, empty_result and future_window.

    all_zero needs total and electricity both exactly 0; the window end (else
    its start) after as_of's date is future; a window ending on that date is
    not.
    """
    day = date_lit(as_date(as_of))
    edge = F.coalesce(F.col("end_date"), F.col("start_date"))
    return results.select(
        "request_id",
        ((F.col("total_tco2e") == 0) & (F.col("electricity_kwh") == 0)).alias("all_zero"),
        (F.col("n_readings") == 0).alias("empty_result"),
        (edge > day).alias("future_window"),
    )


def reading_days(readings: DataFrame) -> DataFrame:
    """Per facility_id and UTC day: rows, distinct hours, first and last reading."""
    return readings.groupBy("facility_id", F.to_date("reading_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("reading_ts").alias("n_hours"),
        F.min("reading_ts").alias("min_ts"),
        F.max("reading_ts").alias("max_ts"),
    )


def latest_from_days(days: DataFrame) -> DataFrame:
    """first_ts and last_ts per facility from a per-day table (no second fact scan)."""
    return days.groupBy("facility_id").agg(F.min("min_ts").alias("first_ts"), F.max("max_ts").alias("last_ts"))


def window_coverage(
    requests: DataFrame,
    facilities: DataFrame,
    readings: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    start_col: str = "start_date",
    end_col: str = "end_date",
    days: DataFrame | None = None,
) -> DataFrame:
    """Classify each request against its facility's reading history.

    Status, first that applies: unknown_facility, invalid_window, future,
    no_data (no readings at all), pre_history, no_data (none inside), partial,
    ok. Adds covered bounds, rows inside and the density of distinct hours.
    """
    if days is None:
        days = reading_days(readings)
    prefix = day_prefix(days, ["n_rows", "n_hours"], firsts=True)
    req = requests.select("request_id", "facility_id", F.col(start_col).alias("_s"), F.col(end_col).alias("_e"))
    w = window_totals(req, prefix, ["n_rows", "n_hours"], "_s", "_e", firsts=True)
    seen = latest_from_days(days)
    known = facilities.select("facility_id").dropDuplicates(["facility_id"]).withColumn("_known", F.lit(True))
    w = w.join(seen, "facility_id", "left").join(known, "facility_id", "left")
    start_ts = F.col("_s").cast("timestamp")
    end_ts = F.date_add(F.col("_e"), 1).cast("timestamp")
    valid = F.col("_s").isNotNull() & F.col("_e").isNotNull() & (F.col("_s") <= F.col("_e"))
    status = (
        F.when(F.col("facility_id").isNull() | F.col("_known").isNull(), F.lit("unknown_facility"))
        .when(~valid, F.lit("invalid_window"))
        .when(start_ts > ts_lit(as_of), F.lit("future"))
        .when(F.col("first_ts").isNull(), F.lit("no_data"))
        .when(end_ts <= F.col("first_ts"), F.lit("pre_history"))
        .when(F.col("n_rows") == 0, F.lit("no_data"))
        .when(
            (start_ts < F.col("first_ts")) | (end_ts > F.col("last_ts") + F.expr("INTERVAL 1 HOUR")),
            F.lit("partial"),
        )
        .otherwise(F.lit("ok"))
    )
    hours = (F.datediff(F.col("_e"), F.col("_s")) + 1) * 24
    return w.select(
        "request_id",
        status.alias("status"),
        "covered_start",
        "covered_end",
        F.col("n_rows").cast("bigint").alias("n_readings"),
        F.when(valid, F.col("n_hours") / hours).alias("density"),
    )


def stale_feeds(
    facilities: DataFrame, readings: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, max_lag_hours: float = 48
) -> DataFrame:
    """Lag of each registered site's newest reading behind as_of; late and never-seen feeds."""
    seen = latest_reading(readings).select("facility_id", "first_ts", "last_ts")
    j = facilities.select("facility_id").join(seen, "facility_id", "left")
    limit = ts_lit(as_of - dt.timedelta(hours=max_lag_hours))
    return j.select(
        "facility_id",
        "first_ts",
        "last_ts",
        hours_between(ts_lit(as_of), F.col("last_ts")).alias("lag_hours"),
        F.col("last_ts").isNull().alias("never_seen"),
        (F.col("last_ts").isNull() | (F.col("last_ts") < limit)).alias("is_stale"),
    )


def latest_complete_period(readings: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Each site's newest calendar month and year inside [first_ts, last_ts + 1 hour)."""
    seen = latest_reading(readings) if days is None else latest_from_days(days)
    after = F.col("last_ts") + F.expr("INTERVAL 1 HOUR")
    month = F.add_months(F.trunc(F.to_date(after), "month"), -1)
    year = F.year(after) - 1
    month_ok = month.cast("timestamp") >= F.col("first_ts")
    year_ok = F.make_date(year, F.lit(1), F.lit(1)).cast("timestamp") >= F.col("first_ts")
    return seen.select(
        "facility_id",
        F.when(month_ok, month).alias("complete_month_start"),
        F.when(month_ok, F.last_day(month)).alias("complete_month_end"),
        F.when(year_ok, year).cast("int").alias("complete_year"),
    )


def emissions_with_fallback(
    requests: DataFrame,
    facilities: DataFrame,
    readings: DataFrame,
    emission_factors: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: DataFrame | None = None,
    coverage: DataFrame | None = None,
) -> DataFrame:
    """Answer each request, substituting the last complete month for an empty window.

    ok or partial: the requested window is used; future, pre_history or
    no_data: the site's last complete month; unknown_facility or
    invalid_window: none. A partial answer also carries the last full month's
    total. All windows are priced in one pass of prefix sums.
    """
    hours = reading_days(readings)
    if coverage is None:
        coverage = window_coverage(requests, facilities, readings, as_of, days=hours)
    latest = latest_complete_period(readings, hours).select(
        "facility_id", F.col("complete_month_start").alias("_ms"), F.col("complete_month_end").alias("_me")
    )
    base = (
        requests.select("request_id", "facility_id", "start_date", "end_date")
        .join(coverage.select("request_id", F.col("status").alias("coverage_status")), "request_id")
        .join(latest, "facility_id", "left")
    )
    st = F.col("coverage_status")
    requested = st.isin("ok", "partial")
    substitute = st.isin("future", "pre_history", "no_data")
    base = base.select(
        "*",
        F.when(requested, F.col("start_date")).when(substitute, F.col("_ms")).alias("used_start"),
        F.when(requested, F.col("end_date")).when(substitute, F.col("_me")).alias("used_end"),
        F.when(st == "partial", F.col("_ms")).alias("fallback_start"),
        F.when(st == "partial", F.col("_me")).alias("fallback_end"),
    )
    # Each request asks for its used window and, when partial, its fallback
    # month. Both kinds are priced in one pass and folded back per request, so
    # the coverage plan above is evaluated once.
    keep = [c for c in base.columns]
    asks = base.select(*keep, F.lit(0).alias("_kind"), F.col("used_start").alias("_s"), F.col("used_end").alias("_e")).unionByName(
        base.where(F.col("fallback_start").isNotNull()).select(
            *keep, F.lit(1).alias("_kind"), F.col("fallback_start").alias("_s"), F.col("fallback_end").alias("_e")
        )
    )
    if days is None:
        days = facility_days(readings, facilities, emission_factors)
    d = days.select(
        "facility_id",
        "day",
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in EMISSION_MEASURES],
    )
    totals = window_totals(asks, day_prefix(d, EMISSION_MEASURES), EMISSION_MEASURES, "_s", "_e")
    has = F.col("_s").isNotNull() & F.col("_e").isNotNull()
    used = F.col("_kind") == 0
    folded = totals.groupBy("request_id").agg(
        *[F.first(c).alias(c) for c in keep if c != "request_id"],
        F.max(F.when(used & has, tonnes(F.col("s1_kg")))).alias("scope1_tco2e"),
        F.max(F.when(used & has, tonnes(F.col("s2_kg")))).alias("scope2_tco2e"),
        F.max(F.when(used & has, tonnes(F.col("tot_kg")))).alias("total_tco2e"),
        F.max(F.when(~used, tonnes(F.col("tot_kg")))).alias("fallback_total_tco2e"),
    )
    return folded.select(
        "request_id",
        "facility_id",
        "coverage_status",
        "used_start",
        "used_end",
        "scope1_tco2e",
        "scope2_tco2e",
        "total_tco2e",
        "fallback_start",
        "fallback_end",
        "fallback_total_tco2e",
        F.col("start_date").alias("_req_start"),
        F.col("end_date").alias("_req_end"),
    )


def sanity_columns() -> dict:
    """The sanity-check columns over an emissions answer row, by name, for inline use."""

    def d(c: str):
        return F.col(c).cast("decimal(20,3)")

    tonnages = F.col("total_tco2e").isNotNull() & F.col("scope1_tco2e").isNotNull() & F.col("scope2_tco2e").isNotNull()
    non_negative = F.when(tonnages, (d("scope1_tco2e") >= 0) & (d("scope2_tco2e") >= 0) & (d("total_tco2e") >= 0))
    adds_up = F.when(
        tonnages, F.abs(d("total_tco2e") - (d("scope1_tco2e") + d("scope2_tco2e"))) <= F.lit(0.002).cast("decimal(20,3)")
    )
    matches = F.coalesce(
        (F.col("used_start") == F.col("_req_start")) & (F.col("used_end") == F.col("_req_end")), F.lit(False)
    )
    covered = F.coalesce(F.col("coverage_status") == "ok", F.lit(False))
    all_ok = F.coalesce(non_negative, F.lit(False)) & F.coalesce(adds_up, F.lit(False)) & matches & covered
    return {
        "non_negative": non_negative,
        "adds_up": adds_up,
        "period_matches": matches,
        "covered": covered,
        "all_ok": all_ok,
    }


def emissions_sanity_checks(answers: DataFrame) -> DataFrame:
    """Per answer: non_negative, adds_up (within 0.002 t), period_matches, covered, all_ok.

    Tonnages carry three decimals, so the sum check runs on exact decimals.
    """
    return answers.select("request_id", *[c.alias(n) for n, c in sanity_columns().items()])


def source_rank(col: str = "source"):
    """meter before manual before estimate before anything else."""
    c = F.col(col)
    expr = F.lit(0)
    for name, rank in SOURCE_RANK.items():
        expr = F.when(c == name, F.lit(rank)).otherwise(expr)
    return expr


def pick_latest(among: Column | None = None) -> Column:
    """An aggregate that picks the row that counts of a meter's rows for one hour, ``among`` those it admits.

    It has the latest received_ts, then the best source, then larger electricity
    and gas (NULLs last); what still ties is identical. This is a ``max`` over a
    struct, so Spark combines map-side before shuffling on the key, and a hot
    site never lands in one task.
    """
    row = F.struct(
        F.col("received_ts").alias("received_ts"),
        source_rank().alias("_rank"),
        F.col("electricity_kwh").alias("electricity_kwh"),
        F.col("gas_kwh").alias("gas_kwh"),
        F.col("source").alias("source"),
        F.col("facility_id").alias("facility_id"),
    )
    return F.max(row if among is None else F.when(among, row))


def reading_dedup_latest(readings: DataFrame) -> DataFrame:
    """One current reading per meter and hour, by ``pick_latest``."""
    best = readings.groupBy("meter_id", "reading_ts").agg(pick_latest().alias("_best"))
    return best.select(
        "reading_ts",
        F.col("_best.facility_id").alias("facility_id"),
        F.col("_best.electricity_kwh").alias("electricity_kwh"),
        F.col("_best.gas_kwh").alias("gas_kwh"),
        F.col("_best.source").alias("source"),
        "meter_id",
        F.col("_best.received_ts").alias("received_ts"),
    )


def duplicate_reading_audit(readings: DataFrame) -> DataFrame:
    """Per facility: rows, keys, exact repeats and meter-hours with conflicting values.

    Each meter-hour's rows are sorted and compared with the row before, so a task keeps one sort, which spills,
    instead of tables of all its keys and rows.
    """
    values = ["electricity_kwh", "gas_kwh", "source"]
    hour = Window.partitionBy("meter_id", "reading_ts", "facility_id").orderBy(*values, "received_ts")
    by_values = Window.partitionBy("meter_id", "reading_ts", "facility_id").orderBy(*values)
    ranked = readings.select(
        "facility_id",
        F.row_number().over(hour).alias("row"),
        F.rank().over(hour).alias("whole"),
        F.rank().over(by_values).alias("value"),
        F.dense_rank().over(by_values).alias("nth_value"),
    )
    # Equal rows share a rank, which is the number of the first of them.
    return ranked.groupBy("facility_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("row") == 1).cast("bigint").alias("n_keys"),
        F.count_if(F.col("row") != F.col("whole")).cast("bigint").alias("n_exact_repeats"),
        F.count_if((F.col("nth_value") == 2) & (F.col("row") == F.col("value"))).cast("bigint").alias("n_conflicting_keys"),
    )


def late_arrival_profile(readings: DataFrame) -> DataFrame:
    """Per facility: how late rows land after the hour they measure."""
    delay = F.unix_micros("received_ts") - F.unix_micros("reading_ts")
    hour = 3_600_000_000
    return readings.groupBy("facility_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(delay > 24 * hour).cast("bigint").alias("n_late_1d"),
        F.count_if(delay > 7 * 24 * hour).cast("bigint").alias("n_late_7d"),
        (F.max(delay) / 3.6e9).alias("max_delay_hours"),
        F.count_if(delay < hour).cast("bigint").alias("n_before_hour"),
    )


def orphan_readings(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Feed ids with no facilities row; summarised first, then anti-joined."""
    per_id = readings.groupBy("facility_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("meter_id").cast("bigint").alias("n_meters"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
    )
    return per_id.join(facilities.select("facility_id"), "facility_id", "left_anti")


def unpriced_readings(readings: DataFrame, facilities: DataFrame, emission_factors: DataFrame) -> DataFrame:
    """Readings that emissions measures drop, per facility and reason.

    Reasons: unknown_facility, no_grid_region, no_electricity_factor,
    no_gas_factor (several may apply). Pricing depends only on site and date,
    so reasons are found per site-day.
    """
    days = readings.groupBy("facility_id", F.to_date("reading_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("reading_ts").alias("min_ts"), F.max("reading_ts").alias("max_ts")
    )
    j = attach_factors(days, facilities, emission_factors, "day")
    reg = F.col("registered")
    region = F.col("grid_region").isNotNull()
    reasons = F.array_compact(
        F.array(
            F.when(~reg, F.lit("unknown_facility")),
            F.when(reg & ~region, F.lit("no_grid_region")),
            F.when(reg & region & F.col("elec_factor").isNull(), F.lit("no_electricity_factor")),
            F.when(reg & region & F.col("gas_factor").isNull(), F.lit("no_gas_factor")),
        )
    )
    return (
        j.select("facility_id", "n_rows", "min_ts", "max_ts", F.explode(reasons).alias("reason"))
        .groupBy("facility_id", "reason")
        .agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.min("min_ts").alias("first_ts"),
            F.max("max_ts").alias("last_ts"),
        )
    )


def meter_gap_islands(readings: DataFrame, min_hours: int = 1) -> DataFrame:
    """Runs of missing whole hours inside each meter's reporting history.

    Works on distinct (meter, hour) pairs, whose count per meter is bounded by
    the hours in the time span; ``lead`` finds the next reported hour.
    """
    hour = 3_600_000_000
    whole = readings.where(F.unix_micros("reading_ts") % hour == 0)
    present = whole.groupBy("meter_id", "reading_ts").agg(F.min("facility_id").alias("_fid"))
    owner = readings.groupBy("meter_id").agg(F.min("facility_id").alias("facility_id"))
    nxt = F.lead("reading_ts").over(Window.partitionBy("meter_id").orderBy("reading_ts"))
    gaps = present.select("meter_id", "reading_ts", nxt.alias("_next")).where(F.col("_next").isNotNull())
    n = (F.unix_micros("_next") - F.unix_micros("reading_ts")) / hour - 1
    gaps = gaps.select(
        "meter_id",
        (F.col("reading_ts") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("_next") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        n.cast("bigint").alias("n_hours"),
    ).where(F.col("n_hours") >= F.lit(max(1, min_hours)))
    return gaps.join(owner, "meter_id").select("meter_id", "facility_id", "gap_start", "gap_end", "n_hours")


def weather_gap_report(weather: DataFrame) -> DataFrame:
    """Per city: span, rows, distinct hours, missing hours, NULL temperatures, repeats."""
    cols = ["weather_ts", "city", "temp_c", "heating_degree_hours", "cooling_degree_hours"]
    whole = weather.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    per_city = whole.groupBy("city").agg(
        F.min("weather_ts").alias("first_ts"),
        F.max("weather_ts").alias("last_ts"),
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count_distinct("weather_ts").cast("bigint").alias("n_hours"),
        F.count_distinct(F.when(F.unix_micros("weather_ts") % 3_600_000_000 == 0, F.col("weather_ts"))).alias("_whole"),
        F.sum(F.when(F.col("temp_c").isNull(), F.col("c")).otherwise(0)).cast("bigint").alias("n_null_temp"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    span = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 3_600_000_000) + 1
    return per_city.select(
        "city",
        "first_ts",
        "last_ts",
        "n_rows",
        "n_hours",
        (span - F.col("_whole")).cast("bigint").alias("n_missing_hours"),
        "n_null_temp",
        (F.col("n_rows") - F.col("_distinct_rows")).cast("bigint").alias("n_repeat_rows"),
    )


def facilities_without_weather(facilities: DataFrame, weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Per facility: whether its city has weather and how far weather trails its readings."""
    w = weather.groupBy("city").agg(F.max("weather_ts").alias("weather_last_ts"))
    r = readings.groupBy("facility_id").agg(F.max("reading_ts").alias("reading_last_ts"))
    j = facilities.select("facility_id", "city").join(w, "city", "left").join(r, "facility_id", "left")
    status = (
        F.when(F.col("city").isNull(), F.lit("null_city"))
        .when(F.col("weather_last_ts").isNull(), F.lit("no_weather"))
        .otherwise(F.lit("has_weather"))
    )
    return j.select(
        "facility_id",
        "city",
        status.alias("status"),
        "weather_last_ts",
        "reading_last_ts",
        hours_between(F.col("reading_last_ts"), F.col("weather_last_ts")).alias("weather_lag_hours"),
    )


def estimate_share_monthly(readings: DataFrame) -> DataFrame:
    """Share of estimated and manual readings per facility and month."""
    agg = readings.groupBy("facility_id", month_start(F.col("reading_ts")).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("source") == "estimate").cast("bigint").alias("n_estimate"),
        F.count_if(F.col("source") == "manual").cast("bigint").alias("n_manual"),
    )
    return agg.withColumn("estimate_share", F.col("n_estimate") / F.col("n_rows"))


def factor_table_check(emission_factors: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per grid region (in factors or facilities) and fuel: versions, overlaps, gaps, status."""
    regions = (
        emission_factors.select("grid_region")
        .unionByName(facilities.where(F.col("grid_region").isNotNull()).select("grid_region"))
        .distinct()
    )
    pairs = regions.select("grid_region", F.explode(F.array(F.lit("electricity"), F.lit("gas"))).alias("fuel"))
    prev = Window.partitionBy("grid_region", "fuel").orderBy("valid_from", "valid_to").rowsBetween(
        Window.unboundedPreceding, -1
    )
    v = emission_factors.select(
        "grid_region", "fuel", "valid_from", "valid_to", F.max("valid_to").over(prev).alias("_prev_to")
    )
    per = v.groupBy("grid_region", "fuel").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max(F.coalesce(F.col("_prev_to") >= F.col("valid_from"), F.lit(False))).alias("has_overlap"),
        F.min("valid_from").alias("covers_from"),
        F.max("valid_to").alias("covers_to"),
        F.sum(F.greatest(F.lit(0), F.coalesce(F.datediff("valid_from", "_prev_to") - 1, F.lit(0)))).alias("_gap_days"),
    )
    sites = facilities.where(F.col("grid_region").isNotNull()).groupBy("grid_region").agg(
        F.count(F.lit(1)).alias("n_facilities")
    )
    j = pairs.join(per, ["grid_region", "fuel"], "left").join(sites, "grid_region", "left")
    n_versions = F.coalesce(F.col("n_versions"), F.lit(0)).cast("bigint")
    status = (
        F.when(n_versions == 0, F.lit("missing"))
        .when(F.col("has_overlap"), F.lit("overlap"))
        .when(F.col("_gap_days") > 0, F.lit("gaps"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "grid_region",
        "fuel",
        n_versions.alias("n_versions"),
        F.when(n_versions > 0, F.col("has_overlap")).alias("has_overlap"),
        "covers_from",
        "covers_to",
        F.col("_gap_days").cast("bigint").alias("n_uncovered_days"),
        F.coalesce(F.col("n_facilities"), F.lit(0)).cast("bigint").alias("n_facilities"),
        status.alias("status"),
    )


def target_table_check(targets: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per problem in the targets: missing, unknown, duplicate or degenerate."""
    fac_t = targets.where(F.col("scope") == "facility")
    sites = facilities.select("facility_id").dropDuplicates(["facility_id"])

    def issue(df: DataFrame, name: str) -> DataFrame:
        return df.select("scope", "facility_id", F.lit(name).alias("issue"))

    missing_site = issue(
        sites.join(fac_t.select("facility_id"), "facility_id", "left_anti").withColumn("scope", F.lit("facility")),
        "missing_target",
    )
    org_count = targets.where(F.col("scope") == "org").agg(F.count(F.lit(1)).alias("n"))
    missing_org = org_count.where(F.col("n") == 0).select(
        F.lit("org").alias("scope"), F.lit(None).cast("string").alias("facility_id"), F.lit("missing_target").alias("issue")
    )
    unknown = issue(
        fac_t.join(sites.withColumn("_k", F.lit(True)), "facility_id", "left").where(F.col("_k").isNull()),
        "unknown_facility",
    )
    dup = issue(
        targets.groupBy("scope", "facility_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1),
        "duplicate",
    )
    zero = issue(targets.where(F.col("baseline_tco2e") <= 0), "zero_baseline")
    equal = issue(targets.where(F.col("target_year") == F.col("baseline_year")), "equal_years")
    null_goal = issue(targets.where(F.col("target_reduction_pct").isNull()), "null_goal")
    out = missing_site
    for part in (missing_org, unknown, dup, zero, equal, null_goal):
        out = out.unionByName(part)
    return out.distinct()

