"""Answer free-text emissions questions in one set-based plan.

mention -> site, label -> period, then coverage, fallback and sanity checks,
one answer per question. All questions of a batch share the same scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonframe.functions.calendar import DEFAULT_AS_OF
from carbonframe.operators.lookup import resolve_facility, resolve_period
from carbonframe.operators.quality import emissions_with_fallback, latest_complete_period, sanity_columns
from carbonframe.sources.tables import Tables


def emissions_question_answer(tables: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per lookup request: the resolved site and period and the checked answer.

    A resolved site without a period label is asked about its latest complete
    month. An unresolved site gives coverage_status unknown_facility; an
    unknown label gives unknown_period; their later columns stay NULL.
    """
    t = tables
    sites = resolve_facility(t.lookup_requests, t.facilities, candidates=False).select(
        "request_id", "facility_id", F.col("status").alias("resolve_status")
    )
    periods = resolve_period(t.lookup_requests, as_of).select(
        "request_id", "period_kind", F.col("start_date").alias("_ps"), F.col("end_date").alias("_pe")
    )
    latest = latest_complete_period(t.energy_readings).select(
        "facility_id", F.col("complete_month_start").alias("_ms"), F.col("complete_month_end").alias("_me")
    )
    q = sites.join(periods, "request_id").join(latest, "facility_id", "left")
    resolved = F.col("resolve_status") == "resolved"
    missing = F.col("period_kind") == "missing"
    q = q.select(
        "request_id",
        "facility_id",
        "resolve_status",
        "period_kind",
        F.when(resolved & missing, F.col("_ms")).otherwise(F.col("_ps")).alias("requested_start"),
        F.when(resolved & missing, F.col("_me")).otherwise(F.col("_pe")).alias("requested_end"),
    )
    # The resolved questions are few and feed two branches; a checkpoint in
    # the shared folder keeps the lookups from running twice.
    q = q.checkpoint()
    askable = resolved & (F.col("period_kind") != "unknown")
    asks = q.where(askable).select(
        "request_id", "facility_id", F.col("requested_start").alias("start_date"), F.col("requested_end").alias("end_date")
    )
    answers = emissions_with_fallback(asks, t.facilities, t.energy_readings, t.emission_factors, as_of)
    a = answers.select(
        "request_id",
        "coverage_status",
        "used_start",
        "used_end",
        "scope1_tco2e",
        "scope2_tco2e",
        "total_tco2e",
        sanity_columns()["all_ok"].alias("checks_ok"),
    )
    out = q.join(a, "request_id", "left")
    status = (
        F.when(~resolved, F.lit("unknown_facility"))
        .when(F.col("period_kind") == "unknown", F.lit("unknown_period"))
        .otherwise(F.col("coverage_status"))
    )
    return out.select(
        "request_id",
        "facility_id",
        "resolve_status",
        "period_kind",
        "requested_start",
        "requested_end",
        status.alias("coverage_status"),
        "used_start",
        "used_end",
        "scope1_tco2e",
        "scope2_tco2e",
        "total_tco2e",
        "checks_ok",
    )
