"""Productivity insights over heartbeats with durations.

Windows here run over compact per-user aggregates (hours of day, languages,
patterns), never over raw heartbeats, so they stay bounded per user.  Gap
measures use the two-level timeline keyed by user and day or by user alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.numbers import exact_ratio, ratio_floor_half, ratio_round
from cadence.functions.text import dependency_list, or_unknown
from cadence.functions.time import utc_date, utc_hour, week_start
from cadence.operators.timeline import HEARTBEATS_WITH_DURATIONS_SQL, close_neighbours
from cadence.sources.heartbeats import CLEAN_HEARTBEATS_SQL


def _long(c: Column) -> Column:
    return c.cast("long")


def hourly_productivity(hd: DataFrame, focus_min_heartbeats: int = 100) -> DataFrame:
    """Per user and UTC hour: mean duration and count, classed against the user's
    hourly means (mean +- sample stddev); focus = peak hour with many heartbeats."""
    g = hd.groupBy("user_id", utc_hour(F.col("ts")).alias("hour")).agg(
        F.avg("duration").alias("mean_duration"), F.count(F.lit(1)).alias("heartbeats"))
    w = Window.partitionBy("user_id")
    g = g.withColumn("_m", F.avg("mean_duration").over(w)).withColumn("_s", F.stddev_samp("mean_duration").over(w))
    cls = (F.when(F.col("_s").isNull() | F.isnan("_s"), "average")
           .when(F.col("mean_duration") > F.col("_m") + F.col("_s"), "peak")
           .when(F.col("mean_duration") < F.col("_m") - F.col("_s"), "low").otherwise("average"))
    g = g.withColumn("class", cls)
    return g.select("user_id", F.col("hour").cast("int").alias("hour"), "mean_duration", "heartbeats", "class",
                    ((F.col("class") == "peak") & (F.col("heartbeats") > focus_min_heartbeats)).alias("focus"))


def project_complexity(hd: DataFrame, min_files: int = 10) -> DataFrame:
    """Per user and named project with more than ``min_files`` files: size measures and a review reason."""
    g = hd.where(F.col("project").isNotNull()).groupBy("user_id", "project").agg(
        F.countDistinct("entity").alias("files"), F.countDistinct("language").alias("languages"),
        F.countDistinct(utc_date(F.col("ts"))).alias("days"), _long(F.sum("duration")).alias("seconds"),
        F.avg("lines").alias("mean_lines"))
    g = g.where(F.col("files") > min_files)
    reason = F.when(F.col("mean_lines") > 500, "large_files").when(F.col("languages") > 3, "many_languages")
    return g.select("user_id", "project", "files", "languages", "days", "seconds", "mean_lines",
                    reason.alias("reason"))


def language_proficiency(hd: DataFrame) -> DataFrame:
    """Per user and language (null kept): weekly activity summarised into a level."""
    wk = hd.groupBy("user_id", "language", week_start(F.col("ts")).alias("w")).agg(
        _long(F.sum("duration")).alias("s"), F.countDistinct("entity").alias("f"))
    g = wk.groupBy("user_id", "language").agg(
        F.count(F.lit(1)).alias("weeks"), _long(F.sum("s")).alias("_sum"), _long(F.sum("f")).alias("files"))
    mean = exact_ratio(F.col("_sum"), F.col("weeks"))
    level = (F.when((F.col("weeks") >= 4) & (mean > 3600), "expert")
             .when((F.col("weeks") >= 2) & (mean > 1800), "proficient").otherwise("learning"))
    suggested = F.ceil(exact_ratio(F.col("weeks") * 3600 - F.col("_sum"), F.col("weeks") * 3600))
    return g.select("user_id", "language", "weeks", mean.cast("double").alias("mean_weekly"), "files",
                    level.alias("level"),
                    F.when(level == "learning", suggested).cast("long").alias("suggested_hours"))


def collaboration_hours(h: DataFrame) -> DataFrame:
    """Per project name and UTC hour: blocks where more than one user worked on it."""
    g = h.where(F.col("project").isNotNull()).groupBy("project", F.date_trunc("hour", F.col("ts")).alias("hour")).agg(
        F.countDistinct("user_id").alias("users"), F.array_sort(F.collect_set("branch")).alias("branches"),
        F.countDistinct("entity").alias("files"))
    return g.where(F.col("users") > 1).select("project", "hour", "users", "branches", "files",
                                              (F.col("users") > 2).alias("peak"))


def engagement_level(hd: DataFrame) -> DataFrame:
    """Per user over the window: days, mean duration, breadth, level, goal, potential."""
    g = hd.groupBy("user_id").agg(
        F.countDistinct(utc_date(F.col("ts"))).alias("days"), _long(F.sum("duration")).alias("seconds"),
        F.count(F.lit(1)).alias("_n"), F.countDistinct("language").alias("languages"),
        F.countDistinct("project").alias("projects"))
    m = exact_ratio(F.col("seconds"), F.col("_n")).cast("double")
    level = F.when(F.col("days") < 5, "low").when(F.col("days") < 15, "moderate").otherwise("high")
    return g.select("user_id", "days", m.alias("mean_duration"), "languages", "projects", "seconds",
                    level.alias("level"), F.greatest(F.lit(7200.0), F.lit(1.2) * m).alias("goal"),
                    ratio_floor_half(F.col("_n") * 7200 - F.col("seconds"), F.col("_n") * 7200, 100)
                    .alias("potential"))


# Advice rules in output order: high priority first, then in rule order.
RECOMMENDATION_RULES = (
    ("increase_engagement", "high"),
    ("longer_sessions", "high"),
    ("diversify_languages", "medium"),
    ("diversify_projects", "medium"),
)


def recommendations(engagement: DataFrame) -> DataFrame:
    """Rule-based advice codes per user, ordered by priority (no window needed)."""
    fired = {
        "increase_engagement": F.col("level") == "low",
        "diversify_languages": F.col("languages") < 3,
        "diversify_projects": F.col("projects") < 2,
        "longer_sessions": F.col("mean_duration") < 1800,
    }
    rules = F.array(*[F.when(fired[code], F.struct(F.lit(code).alias("code"), F.lit(p).alias("priority")))
                      for code, p in RECOMMENDATION_RULES])
    rows = engagement.select("user_id", F.posexplode(F.filter(rules, lambda r: r.isNotNull())).alias("pos", "r"))
    return rows.select("user_id", (F.col("pos") + 1).cast("int").alias("rn"), F.col("r.code").alias("code"),
                       F.col("r.priority").alias("priority"))


def coding_patterns(hd: DataFrame, min_days: int = 3) -> DataFrame:
    """Per user, hour of day and language: mean seconds, edits and writes per
    (date, hour, language, file) cell; kept when seen on ``min_days`` days."""
    cells = hd.groupBy("user_id", utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("hour"),
                       "language", "entity").agg(
        _long(F.sum("duration")).alias("s"), F.count(F.lit(1)).alias("e"),
        F.count(F.when(F.col("is_write"), 1)).alias("w"))
    g = cells.groupBy("user_id", "hour", "language").agg(
        _long(F.sum("s")).alias("_s"), _long(F.sum("e")).alias("_e"), _long(F.sum("w")).alias("_w"),
        F.count(F.lit(1)).alias("_c"), F.countDistinct("d").alias("days"), F.countDistinct("entity").alias("files"))
    g = g.where(F.col("days") >= min_days)
    return g.select("user_id", F.col("hour").cast("int").alias("hour"), "language",
                    ratio_round(F.col("_s"), F.col("_c"), 2).alias("mean_seconds"),
                    ratio_round(F.col("_e"), F.col("_c"), 2).alias("mean_edits"),
                    ratio_round(F.col("_w"), F.col("_c"), 2).alias("mean_writes"), "days", "files")


def most_productive_hours(patterns: DataFrame, min_days: int = 5, k: int = 3) -> DataFrame:
    """Per user the top ``k`` hour-language patterns by mean seconds (seen on ``min_days`` days)."""
    w = Window.partitionBy("user_id").orderBy(F.col("mean_seconds").desc(), F.col("hour").asc(),
                                              F.col("language").asc_nulls_first())
    top = patterns.where(F.col("days") >= min_days).withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    score = F.floor(F.col("mean_seconds").cast("decimal(20,2)") * 100 / 3600 + F.lit(0.5).cast("decimal(2,1)"))
    return top.select("user_id", F.col("rn").cast("int").alias("rn"), "hour", "language",
                      (score.cast("double") / 100).alias("score"))


def focus_metrics(h: DataFrame, focus_seconds: int = 300) -> DataFrame:
    """Per user: share of gaps within a UTC day that are at most ``focus_seconds``.

    Every heartbeat but the first of its day has a gap; the short ones are found
    with the bucketed neighbour search keyed by (user, day).
    """
    t = close_neighbours(h.withColumn("_d", utc_date(F.col("ts"))), keys=("user_id", "_d"),
                         gap_seconds=focus_seconds)
    gap_us = F.unix_micros("ts") - F.unix_micros("prev_ts")
    g = t.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.countDistinct("_d").alias("_days"),
                                 F.count("prev_ts").alias("focused"), _long(F.sum(gap_us)).alias("_fs"))
    return g.select("user_id", (F.col("_n") - F.col("_days")).alias("gaps"), "focused",
                    ratio_round(F.col("_fs"), F.col("focused") * 1_000_000, 2).alias("mean_focused_gap"),
                    ratio_floor_half(F.col("focused"), F.col("_n") - F.col("_days"), 100).alias("focus_percent"))


def complexity_trend(h: DataFrame) -> DataFrame:
    """Per user and date: mean file size, languages and edits per file, with a flag."""
    f = h.groupBy("user_id", utc_date(F.col("ts")).alias("date"), "entity").agg(
        _long(F.max("lines")).alias("size"), F.countDistinct("language").alias("langs"),
        F.count(F.lit(1)).alias("edits"))
    g = f.groupBy("user_id", "date").agg(_long(F.sum("size")).alias("_s"), _long(F.sum("langs")).alias("_l"),
                                         _long(F.sum("edits")).alias("_e"), F.count(F.lit(1)).alias("files"))
    ms, ml = ratio_round(F.col("_s"), F.col("files"), 2), ratio_round(F.col("_l"), F.col("files"), 2)
    flag = F.when(ms > 500, "high_complexity").when(ml > 2, "multi_language")
    return g.select("user_id", "date", ms.alias("mean_size"), ml.alias("mean_languages"),
                    ratio_round(F.col("_e"), F.col("files"), 2).alias("mean_edits"), "files", flag.alias("flag"))


def proficiency_scores(hd: DataFrame, whole_days: int) -> DataFrame:
    """Per user and language a 0-100 score from days, time and files relative to
    the user's best language; practice hours below 50."""
    g = hd.where(F.col("language").isNotNull()).groupBy("user_id", "language").agg(
        F.countDistinct(utc_date(F.col("ts"))).alias("days"), _long(F.sum("duration")).alias("seconds"),
        F.countDistinct("entity").alias("files"))
    w = Window.partitionBy("user_id")
    g = g.withColumn("_ms", F.max("seconds").over(w)).withColumn("_mf", F.max("files").over(w))

    def term(weight: str, num: str, den: Column) -> Column:
        return F.coalesce(exact_ratio(F.col(num), den), F.lit(0)) * F.lit(weight).cast("decimal(3,2)")

    raw = (term("0.3", "days", F.lit(whole_days)) + term("0.4", "seconds", F.col("_ms"))
           + term("0.3", "files", F.col("_mf"))) * 100
    g = g.withColumn("score", F.round(raw, 2).cast("double")).withColumn("_raw2", F.round(raw, 2))
    practice = F.when(F.col("_raw2") < 50, F.ceil((F.lit(50) - F.col("_raw2")) / 5))
    return g.select("user_id", "language", F.col("days").cast("long").alias("days"), "seconds",
                    F.col("files").cast("long").alias("files"), "score", practice.cast("long").alias("practice_hours"))


def file_review(hd_file_window: DataFrame, min_size: int = 100) -> DataFrame:
    """Per user, file and language: larger files touched in the window with a review status."""
    g = hd_file_window.where(F.col("type") == "file").groupBy("user_id", "entity", "language").agg(
        _long(F.max("lines")).alias("size"), F.count(F.lit(1)).alias("edits"),
        F.countDistinct(utc_date(F.col("ts"))).alias("days"), _long(F.sum("duration")).alias("_s"))
    g = g.where(F.col("size") > min_size)
    status = (F.when((F.col("size") > 1000) & (F.col("edits") > 50), "high_complexity")
              .when((F.col("days") > 5) & (F.expr("edits div days") > 20), "high_churn")
              .when((F.col("size") > 500) & (F.col("days") == 1), "needs_review").otherwise("normal"))
    return g.select("user_id", "entity", "language", "size", "edits", "days",
                    ratio_floor_half(F.col("_s"), F.lit(60)).alias("minutes"), status.alias("status"))


REVIEW_STATUSES = ("high_complexity", "high_churn", "needs_review", "normal")


def file_review_summary(review: DataFrame) -> DataFrame:
    return review.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in REVIEW_STATUSES])


def project_day_metrics(hd: DataFrame) -> DataFrame:
    """Per user, date, project and language (nulls 'unknown'): time, files, size,
    machines, written files, dependencies and a complexity figure."""
    g = hd.groupBy("user_id", utc_date(F.col("ts")).alias("date"), or_unknown(F.col("project")).alias("project"),
                   or_unknown(F.col("language")).alias("language")).agg(
        _long(F.sum("duration")).alias("seconds"), F.countDistinct("entity").alias("files"),
        F.count(F.lit(1)).alias("heartbeats"), _long(F.max("lines")).alias("max_lines"),
        F.countDistinct("machine_name").alias("machines"),
        F.countDistinct(F.when(F.col("is_write"), F.col("entity"))).alias("written_files"),
        F.collect_set(dependency_list(F.col("dependencies"))).alias("_deps"))
    complexity = exact_ratio(F.col("max_lines") * F.col("files") + F.col("written_files") * 100,
                             F.col("files") * 100).cast("double")
    return g.select("user_id", "date", "project", "language", "seconds", "files", "heartbeats", "max_lines",
                    "machines", "written_files", F.array_sort(F.array_distinct(F.flatten("_deps"))).alias("dependencies"),
                    complexity.alias("complexity"))


def daily_work_profile(metrics: DataFrame) -> DataFrame:
    """Per user and date: total, seconds per language, seconds per project, summed complexity."""
    key = ["user_id", "date"]
    by_lang = metrics.groupBy(*key, "language").agg(F.sum("seconds").alias("s"))
    by_lang = by_lang.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("language", F.col("s").cast("long"))))
                                        .alias("languages"))
    by_proj = metrics.groupBy(*key, "project").agg(F.sum("seconds").alias("s"))
    by_proj = by_proj.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("project", F.col("s").cast("long"))))
                                        .alias("projects"))
    tot = metrics.groupBy(*key).agg(_long(F.sum("seconds")).alias("seconds"), F.sum("complexity").alias("complexity"))
    return tot.join(by_lang, key).join(by_proj, key).select(*key, "seconds", "languages", "projects", "complexity")


def project_profile(metrics: DataFrame) -> DataFrame:
    """Per user and project: time, languages, dependencies, peak complexity and flags."""
    g = metrics.groupBy("user_id", "project").agg(
        _long(F.sum("seconds")).alias("seconds"), F.array_sort(F.collect_set("language")).alias("languages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("dependencies")))).alias("dependencies"),
        F.max("complexity").alias("max_complexity"))
    return g.select("user_id", "project", "seconds", "languages", "dependencies", "max_complexity",
                    (F.col("max_complexity") > 5).alias("refactoring"),
                    (F.size("languages") > 3).alias("architecture"),
                    (F.size("dependencies") > 20).alias("heavy_dependencies"))


def work_profile_summary(metrics: DataFrame) -> DataFrame:
    """Per user: total time, distinct projects and languages, best date (earliest on ties)."""
    daily = metrics.groupBy("user_id", "date").agg(F.sum("seconds").alias("ds"))
    best = daily.groupBy("user_id").agg(
        F.max_by("date", F.struct(F.col("ds"), (-F.datediff("date", F.lit("1970-01-01").cast("date"))))).alias("best_date"))
    g = metrics.groupBy("user_id").agg(_long(F.sum("seconds")).alias("seconds"),
                                       F.countDistinct("project").alias("projects"),
                                       F.countDistinct("language").alias("languages"))
    return g.join(best, "user_id").select("user_id", "seconds", "projects", "languages", "best_date")


# DuckDB statement of the file review for the week before 2024-07-01.
FILE_REVIEW_SQL = f"""
WITH r AS (
  SELECT * FROM ({HEARTBEATS_WITH_DURATIONS_SQL})
  WHERE type = 'file' AND ts BETWEEN TIMESTAMP '2024-06-24' AND TIMESTAMP '2024-07-01'),
g AS (
  SELECT user_id, entity, language, CAST(max(lines) AS BIGINT) AS size, count(*) AS edits,
         count(DISTINCT CAST(ts AS DATE)) AS days, sum(duration) AS s
  FROM r GROUP BY 1, 2, 3 HAVING max(lines) > 100)
SELECT user_id, entity, language, size, edits, days, CAST((2 * s + 60) // 120 AS BIGINT) AS minutes,
       CASE WHEN size > 1000 AND edits > 50 THEN 'high_complexity'
            WHEN days > 5 AND edits // days > 20 THEN 'high_churn'
            WHEN size > 500 AND days = 1 THEN 'needs_review' ELSE 'normal' END AS status
FROM g
"""

FOCUS_METRICS_SQL = f"""
WITH g AS (
  SELECT user_id, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id, CAST(ts AS DATE)
                                                          ORDER BY ts, heartbeat_id)) AS gap
  FROM ({CLEAN_HEARTBEATS_SQL})),
a AS (SELECT user_id, count(gap) AS gaps, count(*) FILTER (WHERE gap <= 300000000) AS focused,
             sum(gap) FILTER (WHERE gap <= 300000000) AS fs FROM g GROUP BY 1)
SELECT user_id, gaps, focused,
       CASE WHEN focused > 0 THEN CAST((200 * fs + 1000000 * focused) // (2000000 * focused) AS DOUBLE) / 100
       END AS mean_focused_gap,
       CASE WHEN gaps > 0 THEN CAST((200 * focused + gaps) // (2 * gaps) AS BIGINT) END AS focus_percent
FROM a
"""

HOURLY_PRODUCTIVITY_SQL = f"""
WITH h AS (SELECT user_id, CAST(hour(ts) AS INTEGER) AS hour, avg(duration) AS mean_duration, count(*) AS heartbeats
           FROM ({HEARTBEATS_WITH_DURATIONS_SQL}) GROUP BY 1, 2),
s AS (SELECT *, avg(mean_duration) OVER (PARTITION BY user_id) AS m,
             stddev_samp(mean_duration) OVER (PARTITION BY user_id) AS sd FROM h)
SELECT user_id, hour, mean_duration, heartbeats,
       CASE WHEN sd IS NULL OR isnan(sd) THEN 'average' WHEN mean_duration > m + sd THEN 'peak'
            WHEN mean_duration < m - sd THEN 'low' ELSE 'average' END AS class,
       CASE WHEN sd IS NULL OR isnan(sd) THEN false ELSE mean_duration > m + sd AND heartbeats > 100 END AS focus
FROM s
"""

CODING_PATTERNS_SQL = f"""
WITH c AS (
  SELECT user_id, CAST(ts AS DATE) AS d, CAST(hour(ts) AS INTEGER) AS hour, language, entity,
         sum(duration) AS s, count(*) AS e, count(*) FILTER (WHERE is_write) AS w
  FROM ({HEARTBEATS_WITH_DURATIONS_SQL}) GROUP BY 1, 2, 3, 4, 5),
g AS (SELECT user_id, hour, language, sum(s) AS s, sum(e) AS e, sum(w) AS w, count(*) AS c,
             count(DISTINCT d) AS days, count(DISTINCT entity) AS files FROM c GROUP BY 1, 2, 3)
SELECT user_id, hour, language, CAST((200 * s + c) // (2 * c) AS DOUBLE) / 100 AS mean_seconds,
       CAST((200 * e + c) // (2 * c) AS DOUBLE) / 100 AS mean_edits,
       CAST((200 * w + c) // (2 * c) AS DOUBLE) / 100 AS mean_writes, days, files
FROM g WHERE days >= 3
"""

PROFICIENCY_SCORES_SQL = f"""
WITH g AS (
  SELECT user_id, language, count(DISTINCT CAST(ts AS DATE)) AS days, CAST(sum(duration) AS BIGINT) AS seconds,
         count(DISTINCT entity) AS files
  FROM ({HEARTBEATS_WITH_DURATIONS_SQL})
  WHERE ts >= TIMESTAMP '2024-06-01' AND ts < TIMESTAMP '2024-07-01' AND language IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, max(seconds) OVER (PARTITION BY user_id) AS ms, max(files) OVER (PARTITION BY user_id) AS mf FROM g),
s AS (
  SELECT *, round(100 * (CAST(0.3 AS DECIMAL(38, 18)) * days / 30
                         + CASE WHEN ms > 0 THEN CAST(0.4 AS DECIMAL(38, 18)) * seconds / ms ELSE 0 END
                         + CASE WHEN mf > 0 THEN CAST(0.3 AS DECIMAL(38, 18)) * files / mf ELSE 0 END), 2) AS sc
  FROM m)
SELECT user_id, language, days, seconds, files, CAST(sc AS DOUBLE) AS score,
       CASE WHEN sc < 50 THEN CAST(ceil((50 - sc) / 5) AS BIGINT) END AS practice_hours
FROM s
"""

ENGAGEMENT_LEVEL_SQL = f"""
WITH g AS (
  SELECT user_id, count(DISTINCT CAST(ts AS DATE)) AS days, sum(duration) AS s, count(*) AS n,
         count(DISTINCT language) AS languages, count(DISTINCT project) AS projects
  FROM ({HEARTBEATS_WITH_DURATIONS_SQL})
  WHERE ts BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-07-01' GROUP BY 1)
SELECT user_id, days, CAST(s AS DOUBLE) / n AS mean_duration, languages, projects, CAST(s AS BIGINT) AS seconds,
       CASE WHEN days < 5 THEN 'low' WHEN days < 15 THEN 'moderate' ELSE 'high' END AS level,
       greatest(7200.0, 1.2 * (CAST(s AS DOUBLE) / n)) AS goal,
       CAST(floor((2 * 100 * (7200 * n - s) + 7200 * n) / (2 * 7200 * n)) AS BIGINT) AS potential
FROM g
"""

COMPLEXITY_TREND_SQL = f"""
WITH f AS (SELECT user_id, CAST(ts AS DATE) AS date, entity, max(lines) AS size, count(DISTINCT language) AS langs,
                  count(*) AS edits FROM ({CLEAN_HEARTBEATS_SQL}) GROUP BY 1, 2, 3),
g AS (SELECT user_id, date, sum(size) AS s, sum(langs) AS l, sum(edits) AS e, count(*) AS files FROM f GROUP BY 1, 2)
SELECT user_id, date, CAST((200 * s + files) // (2 * files) AS DOUBLE) / 100 AS mean_size,
       CAST((200 * l + files) // (2 * files) AS DOUBLE) / 100 AS mean_languages,
       CAST((200 * e + files) // (2 * files) AS DOUBLE) / 100 AS mean_edits, files,
       CASE WHEN 1000 * s >= 500005 * files THEN 'high_complexity' WHEN 1000 * l >= 2005 * files THEN 'multi_language' END AS flag
FROM g
"""

LANGUAGE_PROFICIENCY_SQL = f"""
WITH w AS (SELECT user_id, language, date_trunc('week', ts) AS wk, sum(duration) AS s, count(DISTINCT entity) AS f
           FROM ({HEARTBEATS_WITH_DURATIONS_SQL}) GROUP BY 1, 2, 3),
g AS (SELECT user_id, language, count(*) AS weeks, sum(s) AS s, sum(f) AS files FROM w GROUP BY 1, 2),
l AS (SELECT *, CASE WHEN weeks >= 4 AND s > 3600 * weeks THEN 'expert'
                     WHEN weeks >= 2 AND s > 1800 * weeks THEN 'proficient' ELSE 'learning' END AS level FROM g)
SELECT user_id, language, weeks, CAST(s AS DOUBLE) / weeks AS mean_weekly, CAST(files AS BIGINT) AS files, level,
       CASE WHEN level = 'learning' THEN CAST(ceil((3600 * weeks - s) / (3600.0 * weeks)) AS BIGINT) END
         AS suggested_hours
FROM l
"""

PROJECT_DAY_METRICS_SQL = f"""
WITH h AS (
  SELECT *, list_filter(list_transform(
              CASE WHEN trim(dependencies) LIKE '[%' THEN
                     CASE WHEN json_valid(trim(dependencies)) THEN from_json(trim(dependencies), '["VARCHAR"]')
                          ELSE [] END
                   ELSE coalesce(string_split(trim(dependencies), ','), []) END,
              lambda x: trim(x)), lambda x: x IS NOT NULL AND length(x) > 0) AS deps
  FROM ({HEARTBEATS_WITH_DURATIONS_SQL})),
g AS (
  SELECT user_id, CAST(ts AS DATE) AS date, coalesce(project, 'unknown') AS project,
         coalesce(language, 'unknown') AS language, CAST(sum(duration) AS BIGINT) AS seconds,
         count(DISTINCT entity) AS files, count(*) AS heartbeats, CAST(max(lines) AS BIGINT) AS max_lines,
         count(DISTINCT machine_name) AS machines, count(DISTINCT CASE WHEN is_write THEN entity END) AS written_files,
         list_sort(list_distinct(flatten(list(deps)))) AS dependencies
  FROM h GROUP BY 1, 2, 3, 4)
SELECT *, CAST(max_lines AS DOUBLE) / 100 + CAST(written_files AS DOUBLE) / files AS complexity FROM g
"""

MOST_PRODUCTIVE_HOURS_SQL = f"""
WITH p AS (SELECT * FROM ({CODING_PATTERNS_SQL}) WHERE days >= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mean_seconds DESC, hour, language NULLS FIRST) AS rn
      FROM p)
SELECT user_id, CAST(rn AS INTEGER) AS rn, hour, language,
       CAST(floor(CAST(mean_seconds AS DECIMAL(20, 2)) * 100 / 3600 + 0.5) AS DOUBLE) / 100 AS score
FROM r WHERE rn <= 3
"""

PROJECT_COMPLEXITY_SQL = f"""
WITH g AS (
  SELECT user_id, project, count(DISTINCT entity) AS files, count(DISTINCT language) AS languages,
         count(DISTINCT CAST(ts AS DATE)) AS days, CAST(sum(duration) AS BIGINT) AS seconds, avg(lines) AS mean_lines
  FROM ({HEARTBEATS_WITH_DURATIONS_SQL}) WHERE project IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN mean_lines > 500 THEN 'large_files' WHEN languages > 3 THEN 'many_languages' END AS reason
FROM g WHERE files > 10
"""

COLLABORATION_HOURS_SQL = f"""
SELECT project, date_trunc('hour', ts) AS hour, count(DISTINCT user_id) AS users,
       list_sort(list_distinct(list(branch))) AS branches, count(DISTINCT entity) AS files,
       count(DISTINCT user_id) > 2 AS peak
FROM ({CLEAN_HEARTBEATS_SQL}) WHERE project IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT user_id) > 1
"""

RECOMMENDATIONS_SQL = f"""
WITH e AS ({ENGAGEMENT_LEVEL_SQL}),
r AS (
  SELECT user_id, 'increase_engagement' AS code, 'high' AS priority, 1 AS k FROM e WHERE level = 'low'
  UNION ALL SELECT user_id, 'longer_sessions', 'high', 2 FROM e WHERE mean_duration < 1800
  UNION ALL SELECT user_id, 'diversify_languages', 'medium', 3 FROM e WHERE languages < 3
  UNION ALL SELECT user_id, 'diversify_projects', 'medium', 4 FROM e WHERE projects < 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY k) AS INTEGER) AS rn, code, priority FROM r
"""

FILE_REVIEW_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS files, count(*) FILTER (WHERE status = 'high_complexity') AS high_complexity,
       count(*) FILTER (WHERE status = 'high_churn') AS high_churn,
       count(*) FILTER (WHERE status = 'needs_review') AS needs_review,
       count(*) FILTER (WHERE status = 'normal') AS normal
FROM ({FILE_REVIEW_SQL}) GROUP BY 1
"""

WORK_PROFILE_SUMMARY_SQL = f"""
WITH m AS ({PROJECT_DAY_METRICS_SQL}),
d AS (SELECT user_id, date, sum(seconds) AS s FROM m GROUP BY 1, 2),
b AS (SELECT DISTINCT ON (user_id) user_id, date AS best_date FROM d ORDER BY user_id, s DESC, date)
SELECT m.user_id, CAST(sum(seconds) AS BIGINT) AS seconds, count(DISTINCT project) AS projects,
       count(DISTINCT language) AS languages, any_value(b.best_date) AS best_date
FROM m JOIN b USING (user_id) GROUP BY 1
"""

PROJECT_PROFILE_SQL = f"""
WITH g AS (
  SELECT user_id, project, CAST(sum(seconds) AS BIGINT) AS seconds, list_sort(list_distinct(list(language))) AS languages,
         list_sort(list_distinct(flatten(list(dependencies)))) AS dependencies, max(complexity) AS max_complexity
  FROM ({PROJECT_DAY_METRICS_SQL}) GROUP BY 1, 2)
SELECT *, max_complexity > 5 AS refactoring, len(languages) > 3 AS architecture,
       len(dependencies) > 20 AS heavy_dependencies
FROM g
"""

DAILY_WORK_PROFILE_SQL = f"""
WITH m AS ({PROJECT_DAY_METRICS_SQL}),
l AS (SELECT user_id, date, language, sum(seconds) AS s FROM m GROUP BY 1, 2, 3),
p AS (SELECT user_id, date, project, sum(seconds) AS s FROM m GROUP BY 1, 2, 3),
lm AS (SELECT user_id, date, map(list(language), list(CAST(s AS BIGINT))) AS languages FROM l GROUP BY 1, 2),
pm AS (SELECT user_id, date, map(list(project), list(CAST(s AS BIGINT))) AS projects FROM p GROUP BY 1, 2),
t AS (SELECT user_id, date, CAST(sum(seconds) AS BIGINT) AS seconds, sum(complexity) AS complexity FROM m GROUP BY 1, 2)
SELECT t.user_id, t.date, t.seconds, lm.languages, pm.projects, t.complexity
FROM t JOIN lm USING (user_id, date) JOIN pm USING (user_id, date)
"""
