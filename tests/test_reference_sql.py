"""Every job with reference SQL returns the same rows as the SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from carbonframe import jobs
from carbonframe.reference_sql import all_reference_sql
from tests.compare import assert_same_rows, duckdb_run

STREAM_QUERIES = {
    "stream_monthly_energy_totals",
    "stream_late_row_counts",
    "stream_daily_portfolio_load",
    "stream_stale_feed_alerts",
}
# Compared in its own module, with fewer batches than the job's.
BATCHED = {"monthly_emissions_refresh"}
CASES = sorted(n for n in all_reference_sql() if n not in STREAM_QUERIES | BATCHED)


def job_for(name: str):
    return getattr(jobs, "diagnose_episodes" if name == "diagnose" else name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, folder, name):
    location = os.path.join(data_root, folder)
    result = job_for(name)(spark, location)
    got = result.toPandas()
    want = duckdb_run(location, all_reference_sql()[name])
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert_same_rows(got, want, list(got.columns))
