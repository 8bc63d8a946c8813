"""Ranks found range by range equal those of one sort."""

from __future__ import annotations

import random

import pytest

from carbonframe import jobs


@pytest.mark.parametrize("name", ["target_leaderboard", "energy_intensity_ranking", "worst_offenders", "portfolio_summary"])
def test_no_task_sorts_the_whole_portfolio(spark, sf001, name):
    """Only the few rows of a top-k may be numbered in one task."""
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    if name == "worst_offenders":
        assert "GlobalLimit 2" in plan[plan.index("Window [") :]
    elif name == "portfolio_summary":
        assert not any("gap_pp" in line for line in windows)
    else:
        assert windows and all("_range" in line for line in windows)
