"""Dashboard measures over heartbeats with durations (one range, all users).

Inputs are H rows already restricted to the report range and carrying
``duration`` (see ``cadence.plans.common.heartbeats_with_durations``).
``lines`` is the touched file's size; its sum is reported as "lines", the
measure dashboards show under that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.numbers import pct_change, ratio_floor_half, ratio_round
from cadence.functions.text import or_unknown
from cadence.functions.time import utc_date, week_start
from cadence.operators.projects import RESOLVE_HEARTBEAT_PROJECTS_SQL
from cadence.operators.timeline import HEARTBEATS_WITH_DURATIONS_SQL
from cadence.sources.heartbeats import CLEAN_HEARTBEATS_SQL


def _long(c):
    return c.cast("long")


def daily_breakdown(hd: DataFrame) -> DataFrame:
    """Per user and UTC date: seconds, lines, distinct files, heartbeats, files written."""
    return hd.groupBy("user_id", utc_date(F.col("ts")).alias("date")).agg(
        _long(F.sum("duration")).alias("seconds"),
        _long(F.sum("lines")).alias("lines"),
        F.countDistinct("entity").alias("files"),
        F.count(F.lit(1)).alias("heartbeats"),
        F.countDistinct(F.when(F.col("is_write"), F.col("entity"))).alias("written_files"),
    )


def coding_overview(daily: DataFrame) -> DataFrame:
    """Per user overview over daily_breakdown rows: totals, daily means, line rates."""
    o = daily.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days"),
        _long(F.sum("seconds")).alias("seconds"),
        _long(F.sum("lines")).alias("lines"),
        _long(F.sum("files")).alias("files"),
        _long(F.sum("heartbeats")).alias("heartbeats"),
        _long(F.sum("written_files")).alias("written_files"),
        _long(F.max("lines")).alias("max_daily_lines"),
    )
    return o.select(
        "user_id", F.col("days").cast("long").alias("days"), "seconds", "lines", "files", "heartbeats",
        "written_files",
        ratio_round(F.col("lines"), F.col("days"), 2).alias("mean_daily_lines"),
        "max_daily_lines",
        ratio_round(F.col("seconds"), F.lit(3600), 2).alias("hours"),
        ratio_floor_half(F.col("lines") * F.lit(3600), F.col("seconds")).alias("lines_per_hour"),
        ratio_floor_half(F.col("lines"), F.col("heartbeats")).alias("lines_per_heartbeat"),
    )


def _share_stats(hd: DataFrame, dim: str) -> DataFrame:
    """Per (user, non-null ``dim``): days, seconds, lines, files, percent of all user time."""
    g = hd.groupBy("user_id", dim).agg(
        F.countDistinct(utc_date(F.col("ts"))).alias("days"),
        _long(F.sum("duration")).alias("seconds"),
        _long(F.sum("lines")).alias("lines"),
        F.countDistinct("entity").alias("files"),
    )
    total = F.sum("seconds").over(Window.partitionBy("user_id"))
    g = g.withColumn("_total", total).where(F.col(dim).isNotNull())
    return g.select("user_id", dim, "days", "seconds", "lines", "files",
                    ratio_floor_half(F.col("seconds"), F.col("_total"), 100).alias("percent"))


def language_stats(hd: DataFrame) -> DataFrame:
    return _share_stats(hd, "language")


def editor_stats(hd: DataFrame) -> DataFrame:
    return _share_stats(hd, "editor")


def project_stats(hd_resolved: DataFrame, projects: DataFrame) -> DataFrame:
    """Per user and resolved project id: name, days, seconds, lines, files, largest file."""
    g = (hd_resolved.where(F.col("project_id").isNotNull())
         .groupBy("user_id", "project_id").agg(
             F.countDistinct(utc_date(F.col("ts"))).alias("days"),
             _long(F.sum("duration")).alias("seconds"),
             _long(F.sum("lines")).alias("lines"),
             F.countDistinct("entity").alias("files"),
             _long(F.max("lines")).alias("max_lines")))
    return (g.join(projects.select("project_id", "name"), "project_id", "left")
            .select("user_id", "project_id", "name", "days", "seconds", "lines", "files", "max_lines"))


def activity_timeline(hd: DataFrame, by: str = "language") -> DataFrame:
    """Every heartbeat as a (date, lines, duration) point labelled by language or project."""
    if by not in ("language", "project"):
        raise ValueError("by must be 'language' or 'project'")
    return hd.select("heartbeat_id", "user_id", F.col(by).alias("label"), utc_date(F.col("ts")).alias("date"),
                     "lines", "duration")


def weekly_line_trend(h: DataFrame) -> DataFrame:
    """Per user and Monday week: lines, active days, growth over the previous active week.

    The lag runs over the compact weekly table (one row per user-week).
    """
    wk = h.groupBy("user_id", week_start(F.col("ts")).alias("week")).agg(
        _long(F.sum("lines")).alias("lines"),
        F.countDistinct(utc_date(F.col("ts"))).alias("days"))
    prev = F.lag("lines").over(Window.partitionBy("user_id").orderBy("week"))
    return wk.withColumn("_prev", prev).select(
        "user_id", "week", "lines", "days", pct_change(F.col("lines"), F.col("_prev")).alias("growth"))


def period_comparison(hd_both: DataFrame, current, previous) -> DataFrame:
    """Per user: percent change in lines, seconds and active days against ``previous``.

    ``hd_both`` covers both periods.  All changes are null unless the previous
    period has lines; a change over a zero base is null.
    """
    cur, prv = current.contains(F.col("ts")), previous.contains(F.col("ts"))
    d = utc_date(F.col("ts"))
    g = hd_both.groupBy("user_id").agg(
        _long(F.sum(F.when(cur, F.col("lines")))).alias("l1"),
        _long(F.sum(F.when(prv, F.col("lines")))).alias("l0"),
        _long(F.sum(F.when(cur, F.col("duration")))).alias("s1"),
        _long(F.sum(F.when(prv, F.col("duration")))).alias("s0"),
        F.countDistinct(F.when(cur, d)).alias("d1"),
        F.countDistinct(F.when(prv, d)).alias("d0"),
    )
    gate = F.coalesce(F.col("l0"), F.lit(0)) > 0

    def change(c1, c0):
        a, b = F.coalesce(F.col(c1), F.lit(0)), F.coalesce(F.col(c0), F.lit(0))
        return F.when(gate, ratio_floor_half(a - b, b, 100))

    return g.select("user_id", change("l1", "l0").alias("lines_change"),
                    change("s1", "s0").alias("seconds_change"),
                    change("d1", "d0").alias("days_change"))


def project_language_stats(hd: DataFrame) -> DataFrame:
    """Per user, project and language (nulls read as 'unknown'): heartbeats and seconds."""
    return hd.groupBy("user_id", or_unknown(F.col("project")).alias("project"),
                      or_unknown(F.col("language")).alias("language")).agg(
        F.count(F.lit(1)).alias("heartbeats"), _long(F.sum("duration")).alias("seconds"))


INTERVALS = ("hour", "day", "week", "month")


def activity_series(hd: DataFrame, interval: str = "day") -> DataFrame:
    """Per user and UTC bucket (hour, day, Monday week or month): seconds, heartbeats, lines."""
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {INTERVALS}")
    return hd.groupBy("user_id", F.date_trunc(interval, F.col("ts")).alias("bucket")).agg(
        _long(F.sum("duration")).alias("seconds"), F.count(F.lit(1)).alias("heartbeats"),
        _long(F.sum("lines")).alias("lines"))


# DuckDB statements of the dashboard measures for June 2024 (the default
# range), over the input tables; the tests compare the jobs with them.
_JUNE_HD = f"""
SELECT * FROM ({HEARTBEATS_WITH_DURATIONS_SQL})
WHERE ts >= TIMESTAMP '2024-06-01' AND ts < TIMESTAMP '2024-07-01'
"""

DAILY_BREAKDOWN_SQL = f"""
SELECT user_id, CAST(ts AS DATE) AS date, CAST(sum(duration) AS BIGINT) AS seconds,
       CAST(sum(lines) AS BIGINT) AS lines, count(DISTINCT entity) AS files, count(*) AS heartbeats,
       count(DISTINCT CASE WHEN is_write THEN entity END) AS written_files
FROM ({_JUNE_HD}) GROUP BY 1, 2
"""

CODING_OVERVIEW_SQL = f"""
SELECT user_id, count(*) AS days, CAST(sum(seconds) AS BIGINT) AS seconds, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(files) AS BIGINT) AS files, CAST(sum(heartbeats) AS BIGINT) AS heartbeats,
       CAST(sum(written_files) AS BIGINT) AS written_files,
       CAST((200 * sum(lines) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS mean_daily_lines,
       CAST(max(lines) AS BIGINT) AS max_daily_lines,
       CAST((200 * sum(seconds) + 3600) // 7200 AS DOUBLE) / 100 AS hours,
       CASE WHEN sum(seconds) > 0
            THEN CAST((2 * 3600 * sum(lines) + sum(seconds)) // (2 * sum(seconds)) AS BIGINT) END AS lines_per_hour,
       CAST((2 * sum(lines) + sum(heartbeats)) // (2 * sum(heartbeats)) AS BIGINT) AS lines_per_heartbeat
FROM ({DAILY_BREAKDOWN_SQL}) GROUP BY 1
"""

LANGUAGE_STATS_SQL = f"""
WITH g AS (
  SELECT user_id, language, count(DISTINCT CAST(ts AS DATE)) AS days, CAST(sum(duration) AS BIGINT) AS seconds,
         CAST(sum(lines) AS BIGINT) AS lines, count(DISTINCT entity) AS files
  FROM ({_JUNE_HD}) GROUP BY 1, 2),
t AS (SELECT *, sum(seconds) OVER (PARTITION BY user_id) AS total FROM g)
SELECT user_id, language, days, seconds, lines, files,
       CASE WHEN total > 0 THEN CAST((200 * seconds + total) // (2 * total) AS BIGINT) END AS percent
FROM t WHERE language IS NOT NULL
"""

WEEKLY_LINE_TREND_SQL = f"""
WITH w AS (
  SELECT user_id, CAST(date_trunc('week', ts) AS DATE) AS week, CAST(sum(lines) AS BIGINT) AS lines,
         count(DISTINCT CAST(ts AS DATE)) AS days
  FROM ({CLEAN_HEARTBEATS_SQL}) GROUP BY 1, 2),
p AS (SELECT *, lag(lines) OVER (PARTITION BY user_id ORDER BY week) AS prev FROM w)
SELECT user_id, week, lines, days,
       CASE WHEN prev > 0 THEN sign(lines - prev) * CAST((20000 * abs(lines - prev) + prev) // (2 * prev) AS DOUBLE) / 100
       END AS growth
FROM p
"""

PERIOD_COMPARISON_SQL = f"""
WITH r AS (
  SELECT *, ts >= TIMESTAMP '2024-06-01' AS cur FROM ({HEARTBEATS_WITH_DURATIONS_SQL})
  WHERE ts >= TIMESTAMP '2024-05-02' AND ts < TIMESTAMP '2024-07-01'),
g AS (
  SELECT user_id,
         coalesce(sum(lines) FILTER (WHERE cur), 0) AS l1, coalesce(sum(lines) FILTER (WHERE NOT cur), 0) AS l0,
         coalesce(sum(duration) FILTER (WHERE cur), 0) AS s1,
         coalesce(sum(duration) FILTER (WHERE NOT cur), 0) AS s0,
         count(DISTINCT CAST(ts AS DATE)) FILTER (WHERE cur) AS d1,
         count(DISTINCT CAST(ts AS DATE)) FILTER (WHERE NOT cur) AS d0
  FROM r GROUP BY 1)
SELECT user_id,
       CASE WHEN l0 > 0 THEN CAST(floor((200 * (l1 - l0) + l0) / (2 * l0)) AS BIGINT) END AS lines_change,
       CASE WHEN l0 > 0 AND s0 > 0 THEN CAST(floor((200 * (s1 - s0) + s0) / (2 * s0)) AS BIGINT) END
         AS seconds_change,
       CASE WHEN l0 > 0 AND d0 > 0 THEN CAST(floor((200 * (d1 - d0) + d0) / (2 * d0)) AS BIGINT) END AS days_change
FROM g
"""

EDITOR_STATS_SQL = LANGUAGE_STATS_SQL.replace("language", "editor")

PROJECT_STATS_SQL = f"""
WITH h AS ({_JUNE_HD}),
r AS ({RESOLVE_HEARTBEAT_PROJECTS_SQL}),
j AS (SELECT h.*, r.project_id FROM h JOIN r USING (heartbeat_id) WHERE r.project_id IS NOT NULL)
SELECT j.user_id, j.project_id, p.name, count(DISTINCT CAST(ts AS DATE)) AS days,
       CAST(sum(duration) AS BIGINT) AS seconds, CAST(sum(lines) AS BIGINT) AS lines,
       count(DISTINCT entity) AS files, CAST(max(lines) AS BIGINT) AS max_lines
FROM j LEFT JOIN projects p ON p.project_id = j.project_id GROUP BY 1, 2, 3
"""

PROJECT_LANGUAGE_STATS_SQL = f"""
SELECT user_id, coalesce(project, 'unknown') AS project, coalesce(language, 'unknown') AS language,
       count(*) AS heartbeats, CAST(sum(duration) AS BIGINT) AS seconds
FROM ({HEARTBEATS_WITH_DURATIONS_SQL}) GROUP BY 1, 2, 3
"""

ACTIVITY_SERIES_SQL = f"""
SELECT user_id, date_trunc('day', ts) AS bucket, CAST(sum(duration) AS BIGINT) AS seconds, count(*) AS heartbeats,
       CAST(sum(lines) AS BIGINT) AS lines
FROM ({HEARTBEATS_WITH_DURATIONS_SQL}) GROUP BY 1, 2
"""

ACTIVITY_TIMELINE_SQL = f"""
SELECT heartbeat_id, user_id, language AS label, CAST(ts AS DATE) AS date, lines, duration FROM ({_JUNE_HD})
"""
