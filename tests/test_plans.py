"""Plan shape: built-in expressions only, no all-pairs joins, range filters at the scan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from cadence.plans import accounts, activity, analysis

BATCH_JOBS = [
    activity.coding_sessions, activity.daily_summaries, activity.leaderboard, activity.user_rank,
    activity.language_stats, activity.coding_overview, activity.period_comparison, analysis.focus_report,
    analysis.focus_metrics, analysis.team_contributions, analysis.review_pairs, analysis.mentor_pairs,
    analysis.collaboration_opportunities, analysis.project_costs, accounts.meter_requests,
    accounts.concurrent_connections, accounts.subscription_state,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_or_all_pairs_operators(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in plan of {job.__name__}"


def test_range_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(activity.language_stats(spark, small_dir))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("time" in line for line in scan), scan


def test_sessions_shuffle_heartbeats_once(spark, small_dir):
    plan = _plan(activity.coding_sessions(spark, small_dir))
    details = [line for line in plan.splitlines() if line.startswith("(")]
    assert sum("Scan parquet" in line for line in details) == 1
    assert sum("Exchange" in line for line in details) == 2  # the rows once, then compact fragments
    assert plan.count("REPARTITION_BY_COL") == 1
