"""Pruned session reports, ranks, filters and small rules, each against a plain version."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rows import cleaned, heartbeat
from test_plans import _plan

from cadence.functions.time import TimeRange
from cadence.operators import leaderboards, sessions as ses
from cadence.plans import activity, analysis, common

RANGED = [activity.sessions_in_range, activity.summary_breakdown, activity.summary_totals, activity.language_share, activity.period_summary,
          activity.range_stats, activity.leaderboard, activity.language_leaderboard, activity.leaderboard_languages, activity.user_rank,
          activity.leaderboard_page, activity.rank_history, activity.custom_reports]


@pytest.mark.parametrize("job", RANGED, ids=[j.__name__ for j in RANGED])
def test_session_reports_read_their_range_only(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "time" in line]
    assert scans and all("GreaterThanOrEqual(time" in line for line in scans)
    assert "Window" not in plan or "windowspecdefinition(seconds" not in plan


def test_pruned_sessions_equal_all_sessions(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        for start in ("2024-03-10", "2024-05-02T13:07:11"):
            since = TimeRange.between(start, "2024-12-31").start
            every = common.sessions(spark, folder).where(F.col("start_time") >= F.lit(since))
            pruned = common.sessions(spark, folder, since)
            assert Counter(map(repr, pruned.collect())) == Counter(map(repr, every.collect()))


def test_ranks_over_many_blocks(spark):
    r = random.Random(6)
    rows = [(i, r.choice((0, 5, 32_767, 32_768, 32_769, r.randrange(10**6))), i % 3) for i in range(900)]
    totals = spark.createDataFrame(rows, "user_id long, seconds long, team int")
    got = {x.user_id: x["rank"] for x in leaderboards.competition_rank(totals).collect()}
    assert got == {i: 1 + sum(o > s for _, o, _ in rows) for i, s, _ in rows}
    got = {x.user_id: x["rank"] for x in leaderboards.competition_rank(totals, "seconds", ("team",)).collect()}
    assert got == {i: 1 + sum(o > s and u == t for _, o, u in rows) for i, s, t in rows}


def test_blocks_that_start_at_one_instant(spark):
    rows = [heartbeat(1, 0, project="a"), heartbeat(2, 0, project="b"), heartbeat(3, 60, project="b"), heartbeat(4, 60, project="a")]
    got = ses.activity_blocks(cleaned(spark, rows), "2024-03-01").collect()
    assert sorted((b.slice_value, b.heartbeats, b.duration) for b in got) == [("a", 1, 0), ("a", 1, 0), ("b", 2, 60)]


def test_filters(spark, small_dir):
    h = common.heartbeats_with_durations(spark, small_dir)
    project = h.where("project is not null").groupBy("project").count().orderBy(F.desc("count")).first().project
    own = h.where(F.col("project") == project)
    assert analysis.weekly_progress(spark, small_dir, project=project).agg(F.sum("seconds")).first()[0] == own.agg(F.sum("duration")).first()[0]
    ranks = activity.rank_history(spark, small_dir, language="Python")
    spent = activity.sessions_in_range(spark, small_dir).count()
    assert 0 < ranks.count() < activity.rank_history(spark, small_dir).count() <= spent
    assert {x.language for x in activity.leaderboard_languages(spark, small_dir, language="Python").collect()} == {"Python"}
    trailing = activity.activity_heatmap(spark, small_dir, year=None).agg(F.min("date"), F.max("date")).first()
    assert list(map(str, trailing)) == ["2023-07-01", "2024-07-01"]
