"""Hourly features, timing advice, forecasts and project health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.numbers import exact_ratio
from cadence.functions.time import utc_date, utc_hour
from cadence.operators.projects import RESOLVE_HEARTBEAT_PROJECTS_SQL
from cadence.operators.timeline import HEARTBEATS_WITH_DURATIONS_SQL


def _long(c: Column) -> Column:
    return c.cast("long")


def hour_category(hour: Column) -> Column:
    return F.when(hour.between(9, 17), "work_hours").when(hour.between(18, 23), "evening").otherwise("early_morning")


def hourly_features(hd: DataFrame) -> DataFrame:
    """Per user, UTC date and hour: heartbeats, seconds, files, weekday (Sunday 0), category."""
    g = hd.groupBy("user_id", utc_date(F.col("ts")).alias("date"), utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("heartbeats"), _long(F.sum("duration")).alias("seconds"),
        F.countDistinct("entity").alias("files"))
    return g.select("user_id", "date", F.col("hour").cast("int").alias("hour"), "heartbeats", "seconds", "files",
                    (F.dayofweek("date") - 1).cast("int").alias("weekday"),
                    hour_category(F.col("hour")).alias("category"))


def optimal_coding_times(features: DataFrame) -> DataFrame:
    """Per user, weekday and category: mean heartbeats x mean files x mean seconds, ranked."""
    g = features.groupBy("user_id", "weekday", "category").agg(
        (F.avg("heartbeats") * F.avg("files") * F.avg("seconds")).alias("productivity"))
    w = Window.partitionBy("user_id").orderBy(F.col("productivity").desc(), "weekday", "category")
    return g.withColumn("rn", F.row_number().over(w).cast("int"))


def productivity_forecast(features: DataFrame, buckets: int = 7) -> DataFrame:
    """Per user: sums over the latest ``buckets`` (date, hour) rows, divided by ``buckets``."""
    w = Window.partitionBy("user_id").orderBy(F.col("date").desc(), F.col("hour").desc())
    last = features.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= buckets)
    return last.groupBy("user_id").agg(
        (F.sum("heartbeats") / F.lit(float(buckets))).alias("expected_heartbeats"),
        (F.sum("seconds") / F.lit(float(buckets))).alias("expected_seconds"),
        (F.sum("files") / F.lit(float(buckets))).alias("expected_files"))


def burnout_risk(features: DataFrame) -> DataFrame:
    """Share of seconds outside work hours and a risk level."""
    g = features.groupBy("user_id").agg(
        _long(F.sum(F.when(F.col("category") != "work_hours", F.col("seconds")).otherwise(0))).alias("_off"),
        _long(F.sum("seconds")).alias("_all"))
    share = exact_ratio(F.col("_off"), F.col("_all"))
    risk = F.when(share > F.lit(0.4), "high").when(share > F.lit(0.2), "medium").otherwise("low")
    return g.select("user_id", share.cast("double").alias("off_hours_share"), risk.alias("risk"))


def project_health(hd_resolved: DataFrame) -> DataFrame:
    """Per resolved project: size and activity measures; refactoring reasons in fixed order."""
    g = hd_resolved.where(F.col("project_id").isNotNull()).groupBy("project_id").agg(
        F.countDistinct("entity").alias("files"), F.countDistinct("branch").alias("branches"),
        F.countDistinct("language").alias("languages"), F.avg("lines").alias("mean_lines"),
        _long(F.max("lines")).alias("max_lines"), F.countDistinct("user_id").alias("contributors"),
        _long(F.sum("duration")).alias("seconds"), _long(F.sum("lines")).alias("_l"), F.count(F.lit(1)).alias("_n"))
    mean = exact_ratio(F.col("_l"), F.col("_n"))
    reasons = F.filter(F.array(F.when(F.col("files") > 100, F.lit("many_files")),
                               F.when(mean > 300, F.lit("large_mean")),
                               F.when(F.col("max_lines") > 1000, F.lit("huge_file"))), lambda r: r.isNotNull())
    return g.select("project_id", "files", "branches", "languages", "mean_lines", "max_lines", "contributors",
                    "seconds", (F.size(reasons) > 0).alias("needs_refactoring"), reasons.alias("reasons"))


def best_coding_hours(hd: DataFrame, window_days: int = 30, k: int = 3) -> DataFrame:
    """Per user the ``k`` hours of day with the highest mean daily seconds."""
    d = hd.groupBy("user_id", utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("hour")).agg(
        _long(F.sum("duration")).alias("s"))
    g = d.groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("days"), _long(F.sum("s")).alias("_s"))
    mean = exact_ratio(F.col("_s"), F.col("days"))
    w = Window.partitionBy("user_id").orderBy(mean.desc(), F.col("hour").asc())
    g = g.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    return g.select("user_id", F.col("rn").cast("int").alias("rn"), F.col("hour").cast("int").alias("hour"),
                    mean.cast("double").alias("mean_seconds"), "days",
                    exact_ratio(F.col("_s"), F.col("days") * F.col("days") * 3600).cast("double").alias("score"),
                    F.least(F.lit(1.0), F.col("days") / F.lit(float(window_days))).alias("confidence"))


def timing_advice(hd: DataFrame, best: DataFrame, window_days: int = 30) -> DataFrame:
    """Advice codes: 'consistency' when active (date, hour) cells per day are under 2;
    'timing' with the best hour for every user with activity."""
    cells = hd.select("user_id", utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h")).distinct()
    c = cells.groupBy("user_id").agg(F.count(F.lit(1)).alias("cells"))
    consistency = c.where(F.col("cells") < 2 * window_days).select(
        "user_id", F.lit("consistency").alias("code"), F.lit("high").alias("priority"),
        F.lit(None).cast("int").alias("hour"))
    timing = best.where(F.col("rn") == 1).select("user_id", F.lit("timing").alias("code"),
                                                 F.lit("medium").alias("priority"), F.col("hour").cast("int"))
    return consistency.unionByName(timing)


def skill_trajectory(hd: DataFrame, users: DataFrame, daily_goal: int = 7200) -> DataFrame:
    """Per user trajectory and scores for the AI insights panel.

    * ``trend_slope``: least-squares slope of monthly coding seconds over
      month index; ``trajectory`` is 'rising' / 'falling' when the slope moves
      the monthly mean by more than 10 % per month, else 'steady'.
    * ``complexity_score``: mean over active (project, day) cells of
      max lines / 100 + written files / files, the project-day complexity.
    * ``team_score``: percent of the user's time on projects (by name) that
      another user of the same team also worked on in the same month.
    * ``success_score``: percent of active days meeting ``daily_goal`` seconds.
    """
    month_idx = (F.year("ts") * 12 + F.month("ts")).alias("m")
    monthly = hd.groupBy("user_id", month_idx).agg(_long(F.sum("duration")).alias("s"))
    trend = monthly.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("months"), F.regr_slope(F.col("s").cast("double"), F.col("m").cast("double"))
        .alias("trend_slope"), F.avg("s").alias("_mean"))
    rel = F.try_divide("trend_slope", "_mean")                # null without any coding time
    trajectory = (F.when(F.col("trend_slope").isNull(), "steady").when(rel > 0.1, "rising")
                  .when(rel < -0.1, "falling").otherwise("steady"))

    cells = hd.groupBy("user_id", F.coalesce("project", F.lit("unknown")).alias("p"), utc_date(F.col("ts")).alias("d")
                       ).agg(_long(F.max("lines")).alias("mx"), F.countDistinct("entity").alias("f"),
                             F.countDistinct(F.when(F.col("is_write"), F.col("entity"))).alias("w"))
    complexity = cells.groupBy("user_id").agg(
        F.avg(exact_ratio(F.col("mx") * F.col("f") + F.col("w") * 100, F.col("f") * 100)).cast("double")
        .alias("complexity_score"))

    teamed = hd.where(F.col("project").isNotNull()).join(
        users.where(F.col("team_id").isNotNull()).select("user_id", "team_id"), "user_id", "left")
    shared = (teamed.where(F.col("team_id").isNotNull())
              .groupBy("team_id", "project", month_idx).agg(F.countDistinct("user_id").alias("_members"))
              .where(F.col("_members") > 1).drop("_members"))
    t = teamed.withColumn("m", F.year("ts") * 12 + F.month("ts")).join(
        shared, ["team_id", "project", "m"], "left_semi").groupBy("user_id").agg(
        _long(F.sum("duration")).alias("_team_s"))
    total = hd.groupBy("user_id").agg(_long(F.sum("duration")).alias("_all"))

    days = hd.groupBy("user_id", utc_date(F.col("ts")).alias("d")).agg(_long(F.sum("duration")).alias("s"))
    success = days.groupBy("user_id").agg(
        (F.count(F.when(F.col("s") >= daily_goal, 1)) * 100.0 / F.count(F.lit(1))).alias("success_score"))

    out = (trend.join(complexity, "user_id", "left").join(total, "user_id", "left").join(t, "user_id", "left")
           .join(success, "user_id", "left"))
    return out.select("user_id", F.col("months").cast("long").alias("months"), "trend_slope",
                      trajectory.alias("trajectory"), "complexity_score",
                      F.coalesce(exact_ratio(F.coalesce("_team_s", F.lit(0)) * 100, F.col("_all")), F.lit(0))
                      .cast("double").alias("team_score"), "success_score")


# DuckDB statement of the hourly features for the 90 days before 2024-07-01.
HOURLY_FEATURES_SQL = f"""
SELECT user_id, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS heartbeats,
       CAST(sum(duration) AS BIGINT) AS seconds, count(DISTINCT entity) AS files,
       CAST(min(dayofweek(CAST(ts AS DATE))) AS INTEGER) AS weekday,
       min(CASE WHEN hour(ts) BETWEEN 9 AND 17 THEN 'work_hours' WHEN hour(ts) BETWEEN 18 AND 23 THEN 'evening'
                ELSE 'early_morning' END) AS category
FROM ({HEARTBEATS_WITH_DURATIONS_SQL})
WHERE ts BETWEEN TIMESTAMP '2024-04-02' AND TIMESTAMP '2024-07-01'
GROUP BY 1, 2, 3
"""

BEST_CODING_HOURS_SQL = f"""
WITH d AS (SELECT user_id, CAST(ts AS DATE) AS d, CAST(hour(ts) AS INTEGER) AS hour, sum(duration) AS s
           FROM ({HEARTBEATS_WITH_DURATIONS_SQL})
           WHERE ts BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-07-01' GROUP BY 1, 2, 3),
g AS (SELECT user_id, hour, count(*) AS days, sum(s) AS s FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY CAST(s AS DOUBLE) / days DESC, hour) AS rn FROM g)
SELECT user_id, CAST(rn AS INTEGER) AS rn, hour, CAST(s AS DOUBLE) / days AS mean_seconds, days,
       CAST(s AS DOUBLE) / (days * days * 3600) AS score, least(1.0, days / 30.0) AS confidence
FROM r WHERE rn <= 3
"""

PROJECT_HEALTH_SQL = f"""
WITH h AS (SELECT * FROM ({HEARTBEATS_WITH_DURATIONS_SQL})
           WHERE ts BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-07-01'),
r AS ({RESOLVE_HEARTBEAT_PROJECTS_SQL}),
g AS (
  SELECT r.project_id, count(DISTINCT entity) AS files, count(DISTINCT branch) AS branches,
         count(DISTINCT language) AS languages, avg(lines) AS mean_lines, CAST(max(lines) AS BIGINT) AS max_lines,
         count(DISTINCT h.user_id) AS contributors, CAST(sum(duration) AS BIGINT) AS seconds,
         sum(lines) AS l, count(*) AS n
  FROM h JOIN r USING (heartbeat_id) WHERE r.project_id IS NOT NULL GROUP BY 1),
x AS (SELECT *, list_filter([CASE WHEN files > 100 THEN 'many_files' END,
                             CASE WHEN l > 300 * n THEN 'large_mean' END,
                             CASE WHEN max_lines > 1000 THEN 'huge_file' END], lambda z: z IS NOT NULL) AS reasons FROM g)
SELECT project_id, files, branches, languages, mean_lines, max_lines, contributors, seconds,
       len(reasons) > 0 AS needs_refactoring, reasons
FROM x
"""

BURNOUT_RISK_SQL = f"""
WITH g AS (SELECT user_id, sum(seconds) FILTER (WHERE category <> 'work_hours') AS off, sum(seconds) AS total
           FROM ({HOURLY_FEATURES_SQL}) GROUP BY 1)
SELECT user_id, CASE WHEN total > 0 THEN CAST(coalesce(off, 0) AS DOUBLE) / total END AS off_hours_share,
       CASE WHEN total > 0 AND coalesce(off, 0) * 10 > 4 * total THEN 'high'
            WHEN total > 0 AND coalesce(off, 0) * 10 > 2 * total THEN 'medium' ELSE 'low' END AS risk
FROM g
"""

PRODUCTIVITY_FORECAST_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, hour DESC) AS k
           FROM ({HOURLY_FEATURES_SQL}))
SELECT user_id, sum(heartbeats) / 7.0 AS expected_heartbeats, sum(seconds) / 7.0 AS expected_seconds,
       sum(files) / 7.0 AS expected_files
FROM r WHERE k <= 7 GROUP BY 1
"""

OPTIMAL_CODING_TIMES_SQL = f"""
WITH g AS (SELECT user_id, weekday, category, avg(heartbeats) * avg(files) * avg(seconds) AS productivity
           FROM ({HOURLY_FEATURES_SQL}) GROUP BY 1, 2, 3)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY productivity DESC, weekday, category) AS INTEGER) AS rn
FROM g
"""

TIMING_ADVICE_SQL = f"""
WITH h AS (SELECT * FROM ({HEARTBEATS_WITH_DURATIONS_SQL})
           WHERE ts BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-07-01'),
c AS (SELECT user_id, count(DISTINCT (CAST(ts AS DATE), hour(ts))) AS cells FROM h GROUP BY 1)
SELECT user_id, 'consistency' AS code, 'high' AS priority, CAST(NULL AS INTEGER) AS hour FROM c WHERE cells < 60
UNION ALL
SELECT user_id, 'timing', 'medium', hour FROM ({BEST_CODING_HOURS_SQL}) WHERE rn = 1
"""
