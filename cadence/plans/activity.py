"""Runnable jobs: heartbeat cleaning, sessions, statistics, leaderboards, dashboards.

Each job takes ``(spark, data_dir, **parameters)`` and returns a DataFrame;
``data_dir`` holds the input tables.  Range-limited jobs read only the slice of
heartbeats they need (see ``common.heartbeats_with_durations``); jobs over
sessions sessionize the whole table first so sessions are never cut at an edge.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cadence.functions.time import TimeRange, calendar_year, day_start, instant, named_range, trailing
from cadence.operators import couplings, dashboard, leaderboards, projects, sessions as ses, stats, timeline
from cadence.plans.common import AS_OF, JUNE, JUNE_DAYS, daily, heartbeats, heartbeats_with_durations, sessions
from cadence.session import run_dir
from cadence.sources import heartbeats as hb
from cadence.sources.tables import Tables

# ------------------------------------------------------------ heartbeats


def dedupe_stored_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored heartbeats with resent copies removed (lowest id kept)."""
    return hb.dedupe_stored_heartbeats(hb.clean_heartbeats(spark, data_dir))


def heartbeat_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each heartbeat accounts for (gap to the next one of its key, up to 15 min)."""
    return heartbeats_with_durations(spark, data_dir).select("heartbeat_id", "user_id", "ts", "duration")


def heartbeat_session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each heartbeat with the start of the session it belongs to."""
    return timeline.heartbeat_session_labels(hb.clean_heartbeats(spark, data_dir))


def resolve_heartbeat_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project id of each heartbeat from its project name."""
    t = Tables(spark, data_dir)
    return projects.resolve_heartbeat_projects(heartbeats(spark, data_dir), t.projects, t.project_members)


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project with its first and last heartbeat times."""
    t = Tables(spark, data_dir)
    return projects.project_catalog(heartbeats(spark, data_dir), t.projects, t.project_members)


def batch_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct languages and project@branch pairs."""
    return projects.batch_dimensions(heartbeats(spark, data_dir))


def heartbeats_in_range(spark: SparkSession, data_dir: str, range_name: str = "last_30_days",
                        as_of=AS_OF, start=None, end=None) -> DataFrame:
    """Heartbeats in a named range relative to ``as_of``, or in ``[start, end]``."""
    r = TimeRange.between(start, end) if start is not None or end is not None else named_range(range_name, as_of)
    t = Tables(spark, data_dir)
    return projects.heartbeats_in_range(heartbeats(spark, data_dir, None if r.from_signup else r), r, t.users)


def local_day_heartbeats(spark: SparkSession, data_dir: str, day: str = "2024-03-15") -> DataFrame:
    """Heartbeats on one calendar day in each user's own time zone."""
    t = Tables(spark, data_dir)
    h = heartbeats(spark, data_dir, projects.local_day_window(day))
    return projects.local_day_heartbeats(h, t.users, day, projects.known_zones(spark))


# ------------------------------------------------------------ sessions


def coding_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user and project, split by gaps over 15 minutes."""
    return sessions(spark, data_dir)


def daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session seconds per user and UTC start day."""
    return daily(spark, data_dir)


def sessions_in_range(spark: SparkSession, data_dir: str, start="2024-06-01", end="2024-07-01",
                      project: str | None = None, branches: list[str] | None = None) -> DataFrame:
    """Sessions starting in ``[start, end]``, optionally one project and some branches."""
    r = TimeRange.between(start, end)
    s = ses.sessions_in_range(sessions(spark, data_dir, r.start), r, project, branches)
    return s.select("user_id", "project", "start_time", "duration", "branch")


def activity_blocks(spark: SparkSession, data_dir: str, day: str = "2024-03-15", slice_by: str = "project",
                    writes_only: bool = False) -> DataFrame:
    """One day's activity blocks, split on gaps and on changes of ``slice_by``."""
    h = heartbeats(spark, data_dir, TimeRange.dates(day, day))
    return ses.activity_blocks(h, day, slice_by, writes_only)


def daily_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.daily_session_stats(sessions(spark, data_dir))


def recent_sessions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ses.recent_sessions(sessions(spark, data_dir), k)


def summary_breakdown(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE) -> DataFrame:
    """Per user seconds and share by category, project, language and branch."""
    return stats.summary_breakdown(ses.sessions_in_range(sessions(spark, data_dir, time_range.start), time_range))


def summary_totals(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE) -> DataFrame:
    return stats.summary_totals(ses.sessions_in_range(sessions(spark, data_dir, time_range.start), time_range),
                                time_range.whole_days())


def environment_breakdown(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE) -> DataFrame:
    return stats.environment_breakdown(heartbeats_with_durations(spark, data_dir, time_range))


def language_share(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE) -> DataFrame:
    return stats.language_share(ses.sessions_in_range(sessions(spark, data_dir, time_range.start), time_range))


def session_language_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds per user and language, sessions split evenly across their languages."""
    return stats.session_language_breakdown(sessions(spark, data_dir))


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a user's coding time is far above that of the 28 days before."""
    return stats.activity_anomalies(daily(spark, data_dir))


def files_edited_together(spark: SparkSession, data_dir: str, min_sessions: int = 3) -> DataFrame:
    """Pairs of files that are in the same session ``min_sessions`` times or more."""
    path = f"{run_dir(spark, 'couplings')}/session_files"                # read three times below
    couplings.session_files(hb.clean_heartbeats(spark, data_dir)).write.parquet(path)
    return couplings.files_edited_together(spark.read.parquet(path), min_sessions)


def custom_reports(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2024-07-01") -> DataFrame:
    """Activity report of every entitled user, no longer than the plan's reporting period."""
    r = TimeRange.between(start, end, end_inclusive=False)
    return stats.custom_reports(sessions(spark, data_dir, r.start), Tables(spark, data_dir).users, r)


def period_summary(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    s = sessions(spark, data_dir, day_start(instant(as_of) - timedelta(days=2 * days)))
    return stats.period_summary(ses.daily_summaries(s), s, Tables(spark, data_dir).users, as_of, days)


def activity_heatmap(spark: SparkSession, data_dir: str, year: int | None = 2024, as_of=AS_OF) -> DataFrame:
    """Seconds of every day of a calendar year, or without ``year`` of the year up to ``as_of``."""
    r = named_range("last_year", as_of) if year is None else calendar_year(year)
    return stats.activity_heatmap(daily(spark, data_dir, day_start(r.start)), Tables(spark, data_dir).users, r)


def range_stats(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE_DAYS) -> DataFrame:
    return stats.range_stats(daily(spark, data_dir, time_range.start), time_range)


def daily_activity(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return stats.daily_activity(heartbeats(spark, data_dir, time_range))


def coding_streaks(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return stats.coding_streaks(heartbeats(spark, data_dir, trailing(as_of, 365)))


def streak_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return stats.streak_summary(coding_streaks(spark, data_dir, as_of), as_of)


def coding_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.coding_levels(daily(spark, data_dir), Tables(spark, data_dir).users)


def goal_progress(spark: SparkSession, data_dir: str, target: int = 7200) -> DataFrame:
    return stats.goal_progress(heartbeats_with_durations(spark, data_dir), Tables(spark, data_dir).users, target)


def recent_goal_progress(spark: SparkSession, data_dir: str, as_of=AS_OF, target: int = 7200) -> DataFrame:
    hd = heartbeats_with_durations(spark, data_dir, trailing(as_of, 7))
    return stats.goal_progress(hd, Tables(spark, data_dir).users, target)


def goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.goal_attainment(Tables(spark, data_dir).goals, daily(spark, data_dir))


# ------------------------------------------------------------ leaderboards


def leaderboard(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE_DAYS, limit: int = 100) -> DataFrame:
    """Top public users by coding time with competition ranks and medals."""
    return leaderboards.leaderboard(daily(spark, data_dir, time_range.start), Tables(spark, data_dir).users, time_range, limit)


def language_leaderboard(spark: SparkSession, data_dir: str, language: str | None = "Python",
                         time_range: TimeRange = JUNE_DAYS, limit: int = 100) -> DataFrame:
    s = sessions(spark, data_dir, time_range.start)
    return leaderboards.language_leaderboard(ses.daily_summaries(s), s, Tables(spark, data_dir).users, time_range,
                                             language, limit)


def leaderboard_languages(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE_DAYS,
                          language: str | None = None) -> DataFrame:
    """Seconds per language of the users on the leaderboard, or on that of one ``language``."""
    s = sessions(spark, data_dir, time_range.start)
    board = leaderboards.language_leaderboard(ses.daily_summaries(s), s, Tables(spark, data_dir).users, time_range, language)
    return leaderboards.leaderboard_languages(board, s, time_range, language)


def user_rank(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE_DAYS,
              language: str | None = None) -> DataFrame:
    s = sessions(spark, data_dir, time_range.start)
    return leaderboards.user_rank(ses.daily_summaries(s), s, time_range, language)


def leaderboard_page(spark: SparkSession, data_dir: str, page: int = 1, limit: int = 10, viewer: int = 7,
                     time_range: TimeRange = JUNE_DAYS) -> DataFrame:
    return leaderboards.leaderboard_page(daily(spark, data_dir, time_range.start), Tables(spark, data_dir).users, time_range, viewer,
                                         page, limit)


def rank_history(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE_DAYS, language: str | None = None) -> DataFrame:
    """Ranks within every day, of all time or of time in sessions that used one ``language``."""
    s = leaderboards.in_language(sessions(spark, data_dir, time_range.start), language)
    return leaderboards.rank_history(ses.daily_summaries(s), time_range)


def available_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.available_languages(sessions(spark, data_dir))


# ------------------------------------------------------------ dashboard


def daily_breakdown(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE) -> DataFrame:
    return dashboard.daily_breakdown(heartbeats_with_durations(spark, data_dir, time_range))


def coding_overview(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE) -> DataFrame:
    return dashboard.coding_overview(daily_breakdown(spark, data_dir, time_range))


def language_stats(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE) -> DataFrame:
    return dashboard.language_stats(heartbeats_with_durations(spark, data_dir, time_range))


def editor_stats(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE) -> DataFrame:
    return dashboard.editor_stats(heartbeats_with_durations(spark, data_dir, time_range))


def project_stats(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE) -> DataFrame:
    t = Tables(spark, data_dir)
    hd = projects.resolve_projects(heartbeats_with_durations(spark, data_dir, time_range), t.projects,
                                   t.project_members)
    return dashboard.project_stats(hd, t.projects)


def activity_timeline(spark: SparkSession, data_dir: str, by: str = "language",
                      time_range: TimeRange = JUNE) -> DataFrame:
    return dashboard.activity_timeline(heartbeats_with_durations(spark, data_dir, time_range), by)


def weekly_line_trend(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return dashboard.weekly_line_trend(heartbeats(spark, data_dir, time_range))


def period_comparison(spark: SparkSession, data_dir: str, range_name: str = "last_30_days",
                      as_of=AS_OF) -> DataFrame | None:
    """Change against the preceding period; half-open ``[as_of - length, as_of)``."""
    if range_name == "today":
        raise ValueError("period comparison is not produced for 'today'")
    r = named_range(range_name, as_of).half_open()
    prev = r.previous()
    both = TimeRange(prev.start, r.end, False)
    return dashboard.period_comparison(heartbeats_with_durations(spark, data_dir, both), r, prev)


def project_language_stats(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return dashboard.project_language_stats(heartbeats_with_durations(spark, data_dir, time_range))


def activity_series(spark: SparkSession, data_dir: str, interval: str = "day",
                    time_range: TimeRange | None = None) -> DataFrame:
    return dashboard.activity_series(heartbeats_with_durations(spark, data_dir, time_range), interval)
