"""Runnable jobs: productivity insights, reports, forecasts, teams and collaboration."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.time import TimeRange, instant, trailing, ts_lit
from cadence.operators import forecasts, insights, projects, reports, teams
from cadence.plans.common import AS_OF, JUNE, heartbeats, heartbeats_with_durations
from cadence.sources.tables import Tables

PRESENCE_AS_OF = "2024-06-28T16:00:00"
COLLAB_AS_OF = "2024-06-28T18:00:00"


def _resolved(spark: SparkSession, data_dir: str, time_range: TimeRange | None) -> DataFrame:
    t = Tables(spark, data_dir)
    return projects.resolve_projects(heartbeats_with_durations(spark, data_dir, time_range), t.projects,
                                     t.project_members)


# ------------------------------------------------------------ insights


def hourly_productivity(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.hourly_productivity(heartbeats_with_durations(spark, data_dir, time_range))


def project_complexity(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.project_complexity(heartbeats_with_durations(spark, data_dir, time_range))


def language_proficiency(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.language_proficiency(heartbeats_with_durations(spark, data_dir, time_range))


def collaboration_hours(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.collaboration_hours(heartbeats(spark, data_dir, time_range))


def engagement_level(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return insights.engagement_level(heartbeats_with_durations(spark, data_dir, trailing(as_of, 30)))


def recommendations(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return insights.recommendations(engagement_level(spark, data_dir, as_of))


def coding_patterns(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.coding_patterns(heartbeats_with_durations(spark, data_dir, time_range))


def most_productive_hours(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.most_productive_hours(coding_patterns(spark, data_dir, time_range))


def focus_metrics(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.focus_metrics(heartbeats(spark, data_dir, time_range))


def complexity_trend(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.complexity_trend(heartbeats(spark, data_dir, time_range))


def proficiency_scores(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE) -> DataFrame:
    return insights.proficiency_scores(heartbeats_with_durations(spark, data_dir, time_range),
                                       time_range.whole_days())


def file_review(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return insights.file_review(heartbeats_with_durations(spark, data_dir, trailing(as_of, 7)))


def file_review_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return insights.file_review_summary(file_review(spark, data_dir, as_of))


def project_day_metrics(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.project_day_metrics(heartbeats_with_durations(spark, data_dir, time_range))


def daily_work_profile(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.daily_work_profile(project_day_metrics(spark, data_dir, time_range))


def project_profile(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.project_profile(project_day_metrics(spark, data_dir, time_range))


def work_profile_summary(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return insights.work_profile_summary(project_day_metrics(spark, data_dir, time_range))


# ------------------------------------------------------------ reports


def in_project(rows: DataFrame, project: str | None) -> DataFrame:
    """Rows of one project by name; all rows without one."""
    return rows if project is None else rows.where(F.col("project") == F.lit(project))


def team_performance(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE,
                     project: str | None = None) -> DataFrame:
    hd = in_project(heartbeats_with_durations(spark, data_dir, time_range), project)
    return reports.team_performance(hd, Tables(spark, data_dir).users, time_range.whole_days())


def team_performance_summary(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE, project: str | None = None) -> DataFrame:
    return reports.team_performance_summary(team_performance(spark, data_dir, time_range, project))


def weekly_progress(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None, project: str | None = None) -> DataFrame:
    return reports.weekly_progress(in_project(heartbeats_with_durations(spark, data_dir, time_range), project))


def progress_trend(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None, project: str | None = None) -> DataFrame:
    return reports.progress_trend(weekly_progress(spark, data_dir, time_range, project))


def code_quality(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None, project: str | None = None) -> DataFrame:
    return reports.code_quality(in_project(heartbeats_with_durations(spark, data_dir, time_range), project))


def daily_productivity(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return reports.daily_productivity(heartbeats_with_durations(spark, data_dir, time_range))


def productivity_summary(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return reports.productivity_summary(daily_productivity(spark, data_dir, time_range))


def focus_report(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return reports.focus_report(heartbeats_with_durations(spark, data_dir, time_range))


def skill_growth(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return reports.skill_growth(heartbeats_with_durations(spark, data_dir, time_range))


def project_costs(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None, rate: int = 50) -> DataFrame:
    return reports.project_costs(_resolved(spark, data_dir, time_range), Tables(spark, data_dir).projects, rate)


def cost_summary(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return reports.cost_summary(project_costs(spark, data_dir, time_range))


def resource_allocation(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return reports.resource_allocation(_resolved(spark, data_dir, time_range))


def platform_activity(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return reports.platform_activity(heartbeats_with_durations(spark, data_dir, time_range))


def approx_platform_activity(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    return reports.platform_activity(heartbeats_with_durations(spark, data_dir, time_range), approximate=True)


# ------------------------------------------------------------ forecasts


def hourly_features(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return forecasts.hourly_features(heartbeats_with_durations(spark, data_dir, trailing(as_of, 90)))


def optimal_coding_times(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return forecasts.optimal_coding_times(hourly_features(spark, data_dir, as_of))


def productivity_forecast(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return forecasts.productivity_forecast(hourly_features(spark, data_dir, as_of))


def burnout_risk(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return forecasts.burnout_risk(hourly_features(spark, data_dir, as_of))


def project_health(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return forecasts.project_health(_resolved(spark, data_dir, trailing(as_of, 30)))


def best_coding_hours(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return forecasts.best_coding_hours(heartbeats_with_durations(spark, data_dir, trailing(as_of, 30)))


def skill_trajectory(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    """Per user trajectory of monthly coding time plus complexity, team and success scores."""
    return forecasts.skill_trajectory(heartbeats_with_durations(spark, data_dir, time_range),
                                      Tables(spark, data_dir).users)


def timing_advice(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    hd = heartbeats_with_durations(spark, data_dir, trailing(as_of, 30))
    return forecasts.timing_advice(hd, forecasts.best_coding_hours(hd))


# ------------------------------------------------------------ teams


def _team_rows(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return teams.team_rows(heartbeats_with_durations(spark, data_dir, trailing(as_of, 30)),
                           Tables(spark, data_dir).users)


def team_contributions(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return teams.team_contributions(_team_rows(spark, data_dir, as_of))


def file_overlap(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return teams.file_overlap(_team_rows(spark, data_dir, as_of))


def review_pairs(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return teams.review_pairs(team_contributions(spark, data_dir, as_of))


def team_presence(spark: SparkSession, data_dir: str, as_of=PRESENCE_AS_OF) -> DataFrame:
    end = instant(as_of)
    h = heartbeats(spark, data_dir, TimeRange(None, end, True))
    return teams.team_presence(h, Tables(spark, data_dir).users, ts_lit(end), ts_lit(end - timedelta(minutes=15)))


def collaboration_opportunities(spark: SparkSession, data_dir: str, as_of=COLLAB_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return teams.collaboration_opportunities(_resolved(spark, data_dir, trailing(as_of, 1)), t.users,
                                             t.project_members, t.work_items)


def collaboration_scores(spark: SparkSession, data_dir: str, as_of=COLLAB_AS_OF) -> DataFrame:
    return teams.collaboration_scores(collaboration_opportunities(spark, data_dir, as_of), ts_lit(as_of))


def mentor_pairs(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return teams.mentor_pairs(heartbeats_with_durations(spark, data_dir, trailing(as_of, 30)),
                              Tables(spark, data_dir).users)


def team_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return teams.team_seats(t.teams, t.users)
