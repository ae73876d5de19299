"""Hand-computed cases on both sides of each threshold."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from rows import ORIGIN, cleaned, heartbeat

from cadence.functions.time import TimeRange, calendar_year
from cadence.operators import dashboard, forecasts, insights, leaderboards, stats, usage
from cadence.operators.sessions import coding_sessions, daily_summaries
from cadence.operators.timeline import with_durations


def _sessions(spark, rows):
    return sorted(coding_sessions(cleaned(spark, rows)).collect(), key=lambda r: r.start_time)


def test_gap_of_exactly_900_continues(spark):
    s = _sessions(spark, [heartbeat(1, 0), heartbeat(2, 900), heartbeat(3, 1800.001)])
    assert [r.duration for r in s] == [900, 0]


def test_subsecond_session_rounds_up_and_keeps_last_branch(spark):
    s = _sessions(spark, [heartbeat(1, 0, language=None, branch="main"),
                          heartbeat(2, 0.2, language="", branch=None)])
    assert len(s) == 1
    assert s[0].duration == 1 and s[0].languages == ["unknown"] and s[0].branch is None


def test_resent_copies_count_once_and_null_project_is_unknown(spark):
    rows = [heartbeat(1, 0, project=None), heartbeat(9, 0, project=None), heartbeat(2, 60, project=None)]
    s = _sessions(spark, rows)
    assert len(s) == 1 and s[0].heartbeats == 2 and s[0].project == "unknown"


def test_session_counts_on_start_day(spark):
    # 23:55 to 00:05 the next day
    rows = [heartbeat(1, -300), heartbeat(2, 300)]
    d = daily_summaries(coding_sessions(cleaned(spark, rows))).collect()
    assert [(r.summary_date, r.total_duration) for r in d] == [(date(2024, 2, 29), 600)]


def test_hot_key_spanning_many_hours_is_one_session(spark):
    rows = [heartbeat(i, i * 600) for i in range(40)]  # 6.5 hours, one heartbeat per 10 minutes
    s = _sessions(spark, rows)
    assert len(s) == 1 and s[0].duration == 39 * 600 and s[0].heartbeats == 40


def test_durations_follow_next_heartbeat(spark):
    rows = [heartbeat(1, 0.9), heartbeat(2, 10.1), heartbeat(3, 1000)]
    d = {r.heartbeat_id: r.duration for r in with_durations(cleaned(spark, rows)).collect()}
    assert d == {1: 10, 2: 0, 3: 0}


def test_summary_totals_text_forms(spark):
    rows = [heartbeat(1, 0), heartbeat(2, 900), heartbeat(3, 1800), heartbeat(4, 2700), heartbeat(5, 3600),
            heartbeat(6, 3725)]
    s = coding_sessions(cleaned(spark, rows))
    r = stats.summary_totals(s, 30).collect()[0]
    assert (r.seconds, r.text, r.digital, r.decimal_minutes) == (3725, "1 hours 2 minutes", "1:2:5", 62.08)


def test_language_share_counts_whole_session_per_language(spark):
    rows = [heartbeat(1, 0, language="Go"), heartbeat(2, 600, language="SQL")]
    r = sorted(stats.language_share(coding_sessions(cleaned(spark, rows))).collect())
    assert [(x.language, x.seconds, x.percent) for x in r] == [("Go", 600, 100.0), ("SQL", 600, 100.0)]


def test_heatmap_fills_the_year(spark):
    users = spark.createDataFrame([(1,)], "user_id long")
    daily = spark.createDataFrame([(1, date(2024, 3, 1), 50)], "user_id long, summary_date date, total_duration long")
    rows = stats.activity_heatmap(daily, users, calendar_year(2024)).collect()
    assert len(rows) == 366 and sum(r.seconds == 0 for r in rows) == 365


def test_streaks(spark):
    days = [1, 2, 3, 5, 6]
    rows = [heartbeat(i, (d - 1) * 86400.0 + 3600) for i, d in enumerate(days)]
    h = cleaned(spark, rows)
    streaks = stats.coding_streaks(h)
    r = stats.streak_summary(streaks, datetime(2024, 3, 7, tzinfo=timezone.utc)).collect()[0]
    assert (r.longest, r.current, r.active_days) == (3, 2, 5)


def test_levels(spark):
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id long")
    daily = spark.createDataFrame([(1, date(2024, 1, 1), 600 * 3600), (2, date(2024, 1, 1), 19000 * 3600),
                                   (3, date(2024, 1, 1), 25000 * 3600)],
                                  "user_id long, summary_date date, total_duration long")
    r = {x.user_id: x for x in stats.coding_levels(daily, users).collect()}
    assert (r[1].level, r[1].hours_to_go) == (2, 1200.0)
    assert (r[2].level, r[2].hours_to_go) == (10, 5000.0)
    assert (r[3].level, r[3].hours_to_go) == (10, -1000.0)
    assert (r[4].level, r[4].hours, r[4].next_threshold) == (1, 0.0, 600)


def test_goal_progress(spark):
    # day 1: 7200 s, day 2: 3600 s (one heartbeat per 600 s; the last one of a day adds 0)
    rows = [heartbeat(i, i * 600) for i in range(13)] + [heartbeat(100 + i, 86400 + i * 600) for i in range(7)]
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    r = {x.user_id: x for x in stats.goal_progress(with_durations(cleaned(spark, rows)), users).collect()}
    assert (r[1].days_met, r[1].status, r[1].progress) == (1, "pending", 75.0)
    assert (r[2].days_coded, r[2].progress, r[2].status) == (0, 0.0, "pending")


def test_leaderboard_ties_privacy_and_zero(spark):
    users = spark.createDataFrame([(1, "a", False), (2, "b", False), (3, "c", False), (4, "d", False),
                                   (5, "e", True)], "user_id long, username string, is_private boolean")
    daily = spark.createDataFrame([(1, date(2024, 6, 2), 100), (2, date(2024, 6, 2), 100),
                                   (3, date(2024, 6, 2), 50), (4, date(2024, 6, 2), 0), (5, date(2024, 6, 2), 500)],
                                  "user_id long, summary_date date, total_duration long")
    r = leaderboards.leaderboard(daily, users, TimeRange.dates("2024-06-01", "2024-06-30")).collect()
    got = sorted((x.user_id, x.rank, x.medal) for x in r)
    assert got == [(1, 1, "gold"), (2, 1, "gold"), (3, 3, "bronze")]
    ranks = {x.user_id: x.rank for x in leaderboards.user_rank(daily, None, TimeRange.dates("2024-06-01",
                                                                                              "2024-06-30")).collect()}
    assert ranks == {5: 1, 1: 2, 2: 2, 3: 4}


def test_file_review_churn_threshold(spark):
    def review(edits):
        # 6 days, 200 lines, ``edits`` heartbeats spread over the days
        rows = [heartbeat(i, (i % 6) * 86400.0 + (i // 6) * 5, lines=200) for i in range(edits)]
        r = insights.file_review(with_durations(cleaned(spark, rows))).collect()[0]
        return r.status

    assert review(125) == "normal"
    assert review(126) == "high_churn"


def test_forecast_and_burnout(spark):
    f = spark.createDataFrame([(1, date(2024, 1, 1), 10, 1, 700, 1, "work_hours"),
                               (1, date(2024, 1, 1), 11, 1, 700, 1, "work_hours")],
                              "user_id long, date date, hour int, heartbeats long, seconds long, files long, "
                              "category string")
    assert forecasts.productivity_forecast(f).collect()[0].expected_seconds == 200.0
    shares = spark.createDataFrame([(u, c, s) for u, parts in enumerate([(80, 20), (60, 40), (59, 41)])
                                    for c, s in zip(("work_hours", "evening"), parts)],
                                   "user_id long, category string, seconds long")
    risk = {r.user_id: r.risk for r in forecasts.burnout_risk(shares).collect()}
    assert risk == {0: "low", 1: "medium", 2: "high"}


def test_meter_requests_free_ai_quota(spark):
    users = spark.createDataFrame([(1, "FREE")], "user_id long, tier string")
    ts0 = datetime(2024, 5, 1, 9, tzinfo=timezone.utc)
    reqs = spark.createDataFrame(
        [(i, 1, ts0.replace(minute=i), " AIRequestsPerDay" if i == 3 else "aiRequestsPerDay") for i in range(11)]
        + [(99, 42, ts0, "apiRequestsPerDay"), (100, 1, ts0, "other")],
        "request_id long, user_id long, ts timestamp, limit_type string")
    r = {x.request_id: x for x in usage.meter_requests(reqs, users).collect()}
    assert sum(r[i].admitted for i in range(11)) == 10 and not r[10].admitted and r[10].n == 11
    assert r[99].limit == 1000 and r[99].admitted
    assert r[100].limit is None and r[100].admitted


def test_dashboard_percent_uses_all_time(spark):
    rows = [heartbeat(1, 0, language="Go"), heartbeat(2, 100, language=None), heartbeat(3, 300, language="Go")]
    r = dashboard.language_stats(with_durations(cleaned(spark, rows))).collect()[0]
    assert (r.language, r.seconds, r.percent) == ("Go", 100, 33)


def test_exact_rounding_avoids_binary_halves(spark):
    from cadence.functions.numbers import ratio_round

    df = spark.createDataFrame([(201, 200), (-5, 2)], "a long, b long")
    got = [r[0] for r in df.select(ratio_round(F.col("a"), F.col("b"), 2, scale=1)).collect()]
    assert got == [1.01, -2.5]
    assert ORIGIN > 0


def test_activity_blocks_split_on_gap_and_slice(spark):
    from cadence.operators.sessions import activity_blocks

    # 2024-03-01, crossing hour edges: p p q (gap 600) | gap 1000 | q q (null project counted as a value)
    rows = [heartbeat(1, 3000, project="p"), heartbeat(2, 3500, project="p"), heartbeat(3, 4100, project="q"),
            heartbeat(4, 5100, project="q"), heartbeat(5, 5200, project=None), heartbeat(6, 5300, project=None),
            heartbeat(7, 7000, project=None)]
    got = sorted(((r.duration, r.slice_value or "", r.heartbeats)
                  for r in activity_blocks(cleaned(spark, rows), "2024-03-01").collect()))
    assert got == [(0, "", 1), (0, "q", 1), (0, "q", 1), (100, "", 2), (500, "p", 2)]


def test_scan_table_prunes_and_filters(spark, small_dir):
    from cadence.sources.tables import scan_table

    df = scan_table(spark, small_dir, "projects", ["project_id", "name"], {"owner_id": 1})
    assert df.columns == ["project_id", "name"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "owner_id" in plan and "PushedFilters" in plan
