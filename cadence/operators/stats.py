"""Session summaries, statistics, streaks, levels and goals."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.numbers import exact_ratio, ratio_half_up, ratio_round
from cadence.functions.text import dependency_list, hms_unpadded
from cadence.functions.time import TimeRange, as_date, date_lit, instant, utc_date, week_start
from cadence.operators.sessions import CODING_SESSIONS_SQL, DAILY_SUMMARIES_SQL
from cadence.operators.timeline import HEARTBEATS_WITH_DURATIONS_SQL
from cadence.sources.heartbeats import CLEAN_HEARTBEATS_SQL


def _long(c: Column) -> Column:
    return c.cast("long")


# ---------------------------------------------------------------- summaries

def _hrs_mins(seconds: Column) -> Column:
    return F.format_string("%d hrs %d mins", F.floor(seconds / 3600), F.floor((seconds % 3600) / 60))


def _digital_hmm(seconds: Column) -> Column:
    return F.format_string("%d:%02d", F.floor(seconds / 3600), F.floor((seconds % 3600) / 60))


def summary_breakdown(sessions_in: DataFrame) -> DataFrame:
    """Per user: seconds and share by category ('Coding'), project, language and branch.

    Each language of a session gets the whole session; null branches are skipped.
    One pass: each session is exploded into its (dimension, name) pairs.
    """
    pairs = F.concat(
        F.array(F.struct(F.lit("category").alias("dimension"), F.lit("Coding").alias("name")),
                F.struct(F.lit("project").alias("dimension"), F.col("project").alias("name"))),
        F.transform("languages", lambda l: F.struct(F.lit("language").alias("dimension"), l.alias("name"))),
        F.array(F.struct(F.lit("branch").alias("dimension"), F.col("branch").alias("name"))),
    )
    total = sessions_in.groupBy("user_id").agg(_long(F.sum("duration")).alias("_total"))
    rows = (sessions_in.select("user_id", "duration", F.explode(pairs).alias("p"))
            .where(F.col("p.name").isNotNull())
            .groupBy("user_id", F.col("p.dimension").alias("dimension"), F.col("p.name").alias("name"))
            .agg(_long(F.sum("duration")).alias("seconds")))
    rows = rows.join(total, "user_id")
    return rows.select("user_id", "dimension", "name", "seconds",
                       exact_ratio(F.col("seconds") * 100, F.col("_total")).cast("double").alias("percent"),
                       _hrs_mins(F.col("seconds")).alias("text"), _digital_hmm(F.col("seconds")).alias("digital"))


def summary_totals(sessions_in: DataFrame, days_in_range: int) -> DataFrame:
    """Per user grand total with readable forms, averages and days without a session."""
    g = sessions_in.groupBy("user_id").agg(
        _long(F.sum("duration")).alias("seconds"), F.count(F.lit(1)).alias("_n"),
        F.countDistinct(utc_date(F.col("start_time"))).alias("_days"))
    s = F.col("seconds")
    return g.select(
        "user_id", "seconds",
        F.format_string("%d hours %d minutes", F.floor(s / 3600), F.floor((s % 3600) / 60)).alias("text"),
        hms_unpadded(s).alias("digital"),
        ratio_half_up(s, F.lit(60), 2).alias("decimal_minutes"),
        exact_ratio(s, F.col("_n")).cast("double").alias("avg_per_session"),
        exact_ratio(s, F.col("_days")).cast("double").alias("avg_per_active_day"),
        (F.lit(days_in_range) - F.col("_days")).cast("long").alias("holidays"))


def environment_breakdown(hd: DataFrame) -> DataFrame:
    """Per user: seconds and share by editor, OS, machine and dependency (each dependency
    gets the heartbeat's whole duration); null or empty names are skipped."""
    def one(dim, col):
        return F.array(F.struct(F.lit(dim).alias("dimension"), col.alias("name")))
    deps = F.transform(dependency_list(F.col("dependencies")),
                       lambda d: F.struct(F.lit("dependency").alias("dimension"), d.alias("name")))
    pairs = F.concat(one("editor", F.col("editor")), one("os", F.col("os")),
                     one("machine", F.col("machine_name")), deps)
    total = hd.groupBy("user_id").agg(_long(F.sum("duration")).alias("_total"))
    rows = (hd.select("user_id", "duration", F.explode(pairs).alias("p"))
            .where(F.col("p.name").isNotNull() & (F.length("p.name") > 0))
            .groupBy("user_id", F.col("p.dimension").alias("dimension"), F.col("p.name").alias("name"))
            .agg(_long(F.sum("duration")).alias("seconds")))
    return rows.join(total, "user_id").select(
        "user_id", "dimension", "name", "seconds",
        exact_ratio(F.col("seconds") * 100, F.col("_total")).cast("double").alias("percent"))


def language_share(sessions_in: DataFrame) -> DataFrame:
    """Per user and session language: sessions, seconds, percent of the user's total
    (taken before splitting by language, so percents may sum past 100)."""
    total = sessions_in.groupBy("user_id").agg(_long(F.sum("duration")).alias("_total"))
    g = (sessions_in.select("user_id", "duration", F.explode("languages").alias("language"))
         .groupBy("user_id", "language").agg(F.count(F.lit(1)).alias("sessions"),
                                             _long(F.sum("duration")).alias("seconds")))
    return g.join(total, "user_id").select(
        "user_id", "language", "sessions", "seconds",
        F.coalesce(ratio_round(F.col("seconds"), F.col("_total"), 2, scale=100), F.lit(0.0)).alias("percent"))


def session_language_breakdown(sessions: DataFrame) -> DataFrame:
    """Per user and language: coding seconds, each session's split evenly across its languages."""
    share = F.col("duration") / F.size("languages")
    return (sessions.select("user_id", F.explode("languages").alias("language"), share.alias("seconds"))
            .groupBy("user_id", "language").agg(F.sum("seconds").alias("seconds")))


HISTORY_DAYS, MIN_HISTORY, MAX_SPREADS = 28, 7, 3


def activity_anomalies(daily: DataFrame) -> DataFrame:
    """Per user and day: usual seconds and spread over the 28 days before, and whether the day is far above."""
    day = F.datediff("summary_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("user_id").orderBy(day).rangeBetween(-HISTORY_DAYS, -1)       # at most one row a day
    known = F.count("total_duration").over(w) >= MIN_HISTORY
    d = daily.select("user_id", "summary_date", F.col("total_duration").alias("seconds"),
                     F.when(known, F.avg("total_duration").over(w)).alias("usual_seconds"),
                     F.when(known, F.stddev_samp("total_duration").over(w)).alias("spread"))
    return d.withColumn("unusual", F.coalesce(F.col("seconds") > F.col("usual_seconds") + MAX_SPREADS * F.col("spread"), F.lit(False)))


def weekly_reports(sessions: DataFrame, documents: DataFrame, preferences: DataFrame, end: datetime) -> DataFrame:
    """The report of the week before ``end`` for every user who has not switched it off.

    ``documents`` and ``preferences`` are a user's stored and effective preferences.
    """
    week, before = (TimeRange(end - timedelta(days=n), end - timedelta(days=n - 7), False) for n in (7, 14))
    choice = F.try_variant_get(F.try_parse_json("notifications"), "$.weeklyReport", "variant")
    off = (F.schema_of_variant(choice) == "BOOLEAN") & (F.try_variant_get(F.try_parse_json("notifications"), "$.weeklyReport", "string") == "false")
    wanted = documents.where(~F.coalesce(off, F.lit(False))).select("user_id").join(preferences.select("user_id", "weekly_goal"), "user_id")

    start = F.col("start_time")
    totals = sessions.groupBy("user_id").agg(F.sum(F.when(week.contains(start), F.col("duration"))).alias("seconds"),
                                             F.sum(F.when(before.contains(start), F.col("duration"))).alias("previous_seconds"),
                                             F.countDistinct(F.when(week.contains(start), utc_date(start))).alias("active_days"))

    def top(name: Column, column: str) -> DataFrame:
        spent = sessions.where(week.contains(start)).select("user_id", name.alias("name"), "duration").groupBy("user_id", "name").agg(F.sum("duration").alias("s"))
        return spent.groupBy("user_id").agg(F.min(F.struct(-F.col("s"), "name")).getField("name").alias(column))

    reports = wanted.join(totals, "user_id", "left").join(top(F.col("project"), "top_project"), "user_id", "left").join(
        top(F.explode("languages"), "top_language"), "user_id", "left")
    number = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("seconds", "previous_seconds", "active_days")}
    return reports.select("user_id", *(v.alias(c) for c, v in number.items()), "top_project", "top_language",
                          (number["seconds"] >= F.col("weekly_goal")).alias("goal_met"))


REPORT_DAYS = {"PRO": 180, "TEAM": 365, "ENTERPRISE": None}      # longest reporting period of each plan with reports


def report_starts(users: DataFrame, time_range: TimeRange) -> DataFrame:
    """``(user_id, report_start)`` for every user whose plan has reports."""
    begin, end = F.lit(time_range.start), F.lit(time_range.end)
    start = F.lit(None).cast("timestamp")
    for plan, days in REPORT_DAYS.items():
        earliest = begin if days is None else F.greatest(begin, end - F.expr(f"INTERVAL {days} DAYS"))
        start = F.when(F.col("tier") == plan, earliest).otherwise(start)
    return users.select("user_id", start.alias("report_start")).where(F.col("report_start").isNotNull())


def custom_reports(sessions: DataFrame, users: DataFrame, time_range: TimeRange) -> DataFrame:
    """Seconds, lines and languages of each entitled user's sessions that start in the report's period."""
    reports = report_starts(users, time_range)
    inside = sessions.where((F.col("start_time") >= F.lit(time_range.start)) & (F.col("start_time") < F.lit(time_range.end)))
    # languages are few, so each user's rows are merged before the shuffle
    totals = (inside.join(reports, "user_id").where(F.col("start_time") >= F.col("report_start")).groupBy("user_id")
              .agg(F.sum("duration").alias("seconds"), F.sum("total_lines").alias("lines"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("languages")))).alias("languages")))
    return reports.join(totals, "user_id", "left").select(
        "user_id", "report_start", F.coalesce("seconds", F.lit(0)).cast("long").alias("seconds"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), F.coalesce("languages", F.array().cast("array<string>")).alias("languages"))


def period_summary(daily: DataFrame, sessions: DataFrame, users: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per user: total, yesterday's total, mean per active day and session count for the
    last ``days`` days before ``as_of`` and the change against the preceding period."""
    end = instant(as_of)
    cur = TimeRange(end - timedelta(days=days), end, False)
    prv = cur.previous()
    today = as_date(end - timedelta(days=1))
    prev_today = as_date(end - timedelta(days=days + 1))
    dd = F.col("summary_date")
    d = daily.groupBy("user_id").agg(
        _long(F.sum(F.when(cur.contains_date(dd), F.col("total_duration")))).alias("t1"),
        _long(F.sum(F.when(prv.contains_date(dd), F.col("total_duration")))).alias("t0"),
        _long(F.sum(F.when(dd == date_lit(today), F.col("total_duration")))).alias("y1"),
        _long(F.sum(F.when(dd == date_lit(prev_today), F.col("total_duration")))).alias("y0"),
        F.count(F.when(cur.contains_date(dd), 1)).alias("a1"),
        F.count(F.when(prv.contains_date(dd), 1)).alias("a0"))
    st = F.col("start_time")
    s = sessions.groupBy("user_id").agg(F.count(F.when(cur.contains(st), 1)).alias("n1"),
                                        F.count(F.when(prv.contains(st), 1)).alias("n0"))
    g = (d.join(s, "user_id", "full_outer").join(users.select("user_id"), "user_id", "left_semi"))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    g = g.where((z("t1") + z("t0") + z("n1") + z("n0") + z("a1") + z("a0")) > 0)

    def change(c1: Column, c0: Column) -> Column:
        return F.coalesce(ratio_round(c1 - c0, c0, 2, scale=100), F.lit(0.0))

    avg1 = F.coalesce(exact_ratio(z("t1"), z("a1")), F.lit(0)).cast("double")
    # change of averages t1/a1 vs t0/a0, exactly: 100 * (t1*a0 - t0*a1) / (t0*a1)
    avg_change = (F.when((z("t0") == 0) | (z("a0") == 0), F.lit(0.0))
                  .when(z("a1") == 0, F.lit(-100.0))
                  .otherwise(ratio_round(z("t1") * z("a0") - z("t0") * z("a1"), z("t0") * z("a1"), 2, scale=100)))
    return g.select(
        "user_id", z("t1").cast("long").alias("total"), change(z("t1"), z("t0")).alias("total_change"),
        z("y1").cast("long").alias("today"), change(z("y1"), z("y0")).alias("today_change"),
        avg1.alias("daily_average"), avg_change.alias("daily_average_change"),
        z("n1").cast("long").alias("sessions"), change(z("n1"), z("n0")).alias("sessions_change"))


def activity_heatmap(daily: DataFrame, users: DataFrame, time_range: TimeRange) -> DataFrame:
    """Every date of the range for every user, with that day's seconds (0 when idle).

    The date spine is generated per user with ``sequence`` (no cross join).
    """
    last = time_range.end if time_range.end_inclusive else time_range.end - timedelta(microseconds=1)
    days = F.sequence(date_lit(as_date(time_range.start)), date_lit(as_date(last)))
    spine = users.select("user_id", F.explode(days).alias("date"))
    d = daily.select("user_id", F.col("summary_date").alias("date"), "total_duration")
    return (spine.join(d, ["user_id", "date"], "left")
            .select("user_id", "date", F.coalesce("total_duration", F.lit(0)).cast("long").alias("seconds")))


def range_stats(daily: DataFrame, time_range: TimeRange) -> DataFrame:
    """Per user over daily summaries in range: total, days, daily mean, best day."""
    g = (daily.where(time_range.contains_date(F.col("summary_date")))
         .groupBy("user_id").agg(_long(F.sum("total_duration")).alias("total"), F.count(F.lit(1)).alias("days"),
                                 _long(F.max("total_duration")).alias("best_day_seconds")))
    return g.select("user_id", "total", "days", exact_ratio(F.col("total"), F.col("days")).cast("double")
                    .alias("daily_mean"), "best_day_seconds")


def daily_activity(h: DataFrame) -> DataFrame:
    """Per user and UTC date: heartbeat count and summed lines."""
    return h.groupBy("user_id", utc_date(F.col("ts")).alias("date")).agg(
        F.count(F.lit(1)).alias("heartbeats"), _long(F.sum("lines")).alias("lines"))


def coding_streaks(h_window: DataFrame) -> DataFrame:
    """Maximal runs of consecutive active UTC dates per user.

    Works on distinct (user, date) pairs -- at most one row per user per day --
    so the per-user window is bounded by the window length (365 days).
    """
    days = h_window.select("user_id", utc_date(F.col("ts")).alias("d")).distinct()
    rn = F.row_number().over(Window.partitionBy("user_id").orderBy("d"))
    g = days.withColumn("_grp", F.date_sub(F.col("d"), rn))
    return g.groupBy("user_id", "_grp").agg(F.min("d").alias("streak_start"), F.max("d").alias("streak_end"),
                                            F.count(F.lit(1)).cast("int").alias("length")).drop("_grp")


def streak_summary(streaks: DataFrame, as_of) -> DataFrame:
    """Longest streak, active days, and the current streak (a run ending on as_of's
    date or the day before, else 0)."""
    today = as_date(as_of)
    ends_now = F.col("streak_end").isin(F.lit(today), F.lit(today - timedelta(days=1)))
    return streaks.groupBy("user_id").agg(
        F.max("length").cast("int").alias("longest"), F.sum("length").cast("int").alias("active_days"),
        F.coalesce(F.max(F.when(ends_now, F.col("length"))), F.lit(0)).cast("int").alias("current"))


# Level thresholds in lifetime coding hours for levels 1..10, and the next
# threshold shown after level 10.
LEVEL_HOURS = (0, 600, 1800, 3200, 4800, 6600, 8600, 12000, 15000, 19000)
TOP_NEXT_HOURS = 24000


def coding_levels(daily: DataFrame, users: DataFrame) -> DataFrame:
    """Lifetime hours to a level, next threshold and hours to go, for every user."""
    life = daily.groupBy("user_id").agg(_long(F.sum("total_duration")).alias("_s"))
    g = users.select("user_id").join(life, "user_id", "left").withColumn("_s", F.coalesce("_s", F.lit(0)))
    level = F.lit(1)
    for i, hours in enumerate(LEVEL_HOURS[1:], start=2):
        level = F.when(F.col("_s") >= F.lit(hours * 3600), F.lit(i)).otherwise(level)
    nxt = F.lit(TOP_NEXT_HOURS)
    for i in range(len(LEVEL_HOURS), 0, -1):
        if i < len(LEVEL_HOURS):
            nxt = F.when(F.col("level") == i, F.lit(LEVEL_HOURS[i])).otherwise(nxt)
    g = g.withColumn("level", level.cast("int")).withColumn("next_threshold", nxt.cast("long"))
    return g.select("user_id", "level", ratio_half_up(F.col("_s"), F.lit(3600), 1).alias("hours"),
                    "next_threshold",
                    ratio_half_up(F.col("next_threshold") * 3600 - F.col("_s"), F.lit(3600), 1).alias("hours_to_go"))


def goal_progress(hd: DataFrame, users: DataFrame, target: int = 7200) -> DataFrame:
    """Mean daily seconds over active days against a daily target, for every user."""
    day = hd.groupBy("user_id", utc_date(F.col("ts")).alias("d")).agg(_long(F.sum("duration")).alias("s"))
    g = day.groupBy("user_id").agg(_long(F.sum("s")).alias("_sum"), F.count(F.lit(1)).alias("days_coded"),
                                   F.count(F.when(F.col("s") >= target, 1)).alias("days_met"))
    g = users.select("user_id").join(g, "user_id", "left")
    mean = F.coalesce(exact_ratio(F.col("_sum"), F.col("days_coded")), F.lit(0))
    progress = F.least(F.coalesce(exact_ratio(F.col("_sum") * 100, F.col("days_coded") * target), F.lit(0)),
                       F.lit(100))
    return g.select("user_id", mean.cast("double").alias("mean_daily"),
                    F.coalesce("days_coded", F.lit(0)).cast("long").alias("days_coded"),
                    F.coalesce("days_met", F.lit(0)).cast("long").alias("days_met"),
                    F.when(mean >= target, "success").otherwise("pending").alias("status"),
                    progress.cast("double").alias("progress"))


def _goal_period(period: Column) -> Column:
    p = F.lower(F.trim(period))
    return F.when(p.isin("day", "daily"), "day").when(p.isin("week", "weekly"), "week")


def goal_attainment(goals: DataFrame, daily: DataFrame, default_start="2024-01-01",
                    default_end="2024-06-30") -> DataFrame:
    """For each goal and each day or Monday week it covers: value, progress, remainder.

    Goal periods are generated per goal with ``sequence``; daily summaries are
    rolled up to the same (user, period start) key and equi-joined.
    """
    g = (goals.withColumn("_p", _goal_period(F.col("period")))
         .where(F.col("_p").isNotNull() & (F.col("target") > 0))
         .withColumn("_s", F.coalesce("start_date", F.lit(default_start).cast("date")))
         .withColumn("_e", F.coalesce("end_date", F.lit(default_end).cast("date"))))
    first = F.when(F.col("_p") == "day", F.col("_s")).otherwise(week_start(F.col("_s")))
    last = F.when(F.col("_p") == "day", F.col("_e")).otherwise(week_start(F.col("_e")))
    step = F.when(F.col("_p") == "day", F.expr("INTERVAL 1 DAY")).otherwise(F.expr("INTERVAL 7 DAYS"))
    periods = F.when(F.col("_s") <= F.col("_e"), F.sequence(first, last, step)).otherwise(
        F.array().cast("array<date>"))
    g = g.select("goal_id", "user_id", "_p", "unit", "target", F.explode(periods).alias("period_start"))

    dd = daily.select("user_id", "summary_date", "total_duration")
    by_day = dd.groupBy("user_id", F.lit("day").alias("_p"), F.col("summary_date").alias("period_start")).agg(
        _long(F.sum("total_duration")).alias("_secs"),
        F.count(F.when(F.col("total_duration") > 0, 1)).alias("_days"))
    by_week = dd.groupBy("user_id", F.lit("week").alias("_p"), week_start(F.col("summary_date"))
                         .alias("period_start")).agg(
        _long(F.sum("total_duration")).alias("_secs"),
        F.countDistinct(F.when(F.col("total_duration") > 0, F.col("summary_date"))).alias("_days"))
    roll = by_day.unionByName(by_week)
    j = g.join(roll, ["user_id", "_p", "period_start"], "left")
    value = F.when(F.col("unit") == "days", F.coalesce("_days", F.lit(0))).otherwise(F.coalesce("_secs", F.lit(0)))
    j = j.withColumn("value", value.cast("long"))
    return j.select("goal_id", "period_start", "user_id", "value",
                    F.least(F.lit(100.0), exact_ratio(F.col("value") * 100, F.col("target")).cast("double"))
                    .alias("progress"),
                    F.greatest(F.lit(0), F.col("target") - F.col("value")).cast("long").alias("remaining"),
                    (F.col("value") >= F.col("target")).alias("met"))


# DuckDB statements over the input tables for the default parameters; the
# tests compare the jobs with them.
GOAL_ATTAINMENT_SQL = f"""
WITH d AS ({DAILY_SUMMARIES_SQL}),
g AS (
  SELECT goal_id, user_id, unit, target,
         CASE WHEN lower(trim(period)) IN ('day', 'daily') THEN 'day'
              WHEN lower(trim(period)) IN ('week', 'weekly') THEN 'week' END AS p,
         coalesce(start_date, DATE '2024-01-01') AS s, coalesce(end_date, DATE '2024-06-30') AS e
  FROM goals),
periods AS (
  SELECT goal_id, user_id, unit, target, p, CAST(x AS DATE) AS period_start
  FROM g, LATERAL (SELECT unnest(generate_series(
           CASE WHEN p = 'day' THEN s ELSE CAST(date_trunc('week', s) AS DATE) END,
           CASE WHEN p = 'day' THEN e ELSE CAST(date_trunc('week', e) AS DATE) END,
           CASE WHEN p = 'day' THEN INTERVAL 1 DAY ELSE INTERVAL 7 DAY END)) AS x)
  WHERE p IS NOT NULL AND target > 0 AND s <= e),
v AS (
  SELECT q.goal_id, q.period_start, q.user_id, q.unit, q.target,
         coalesce(sum(d.total_duration), 0) AS secs, count(*) FILTER (WHERE d.total_duration > 0) AS days
  FROM periods q LEFT JOIN d ON d.user_id = q.user_id
       AND d.summary_date >= q.period_start
       AND d.summary_date < q.period_start + CASE WHEN q.p = 'day' THEN INTERVAL 1 DAY ELSE INTERVAL 7 DAY END
  GROUP BY 1, 2, 3, 4, 5)
SELECT goal_id, period_start, user_id, CAST(CASE WHEN unit = 'days' THEN days ELSE secs END AS BIGINT) AS value,
       least(100.0, 100.0 * CASE WHEN unit = 'days' THEN days ELSE secs END / target) AS progress,
       CAST(greatest(0, target - CASE WHEN unit = 'days' THEN days ELSE secs END) AS BIGINT) AS remaining,
       CASE WHEN unit = 'days' THEN days ELSE secs END >= target AS met
FROM v
"""

SUMMARY_BREAKDOWN_SQL = f"""
WITH s AS (
  SELECT * FROM ({CODING_SESSIONS_SQL})
  WHERE start_time >= TIMESTAMP '2024-06-01' AND start_time < TIMESTAMP '2024-07-01'),
t AS (SELECT user_id, sum(duration) AS total FROM s GROUP BY 1),
pairs AS (
  SELECT user_id, duration, 'category' AS dimension, 'Coding' AS name FROM s
  UNION ALL SELECT user_id, duration, 'project', project FROM s
  UNION ALL SELECT user_id, duration, 'language', unnest(languages) FROM s
  UNION ALL SELECT user_id, duration, 'branch', branch FROM s),
g AS (SELECT user_id, dimension, name, CAST(sum(duration) AS BIGINT) AS seconds
      FROM pairs WHERE name IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.user_id, dimension, name, seconds,
       CASE WHEN total > 0 THEN 100.0 * seconds / total END AS percent,
       format('{{}} hrs {{}} mins', seconds // 3600, (seconds % 3600) // 60) AS text,
       format('{{}}:{{:02d}}', seconds // 3600, (seconds % 3600) // 60) AS digital
FROM g JOIN t USING (user_id)
"""

LANGUAGE_SHARE_SQL = f"""
WITH s AS (
  SELECT * FROM ({CODING_SESSIONS_SQL})
  WHERE start_time >= TIMESTAMP '2024-06-01' AND start_time < TIMESTAMP '2024-07-01'),
t AS (SELECT user_id, sum(duration) AS total FROM s GROUP BY 1),
l AS (SELECT user_id, unnest(languages) AS language, duration FROM s)
SELECT l.user_id, language, count(*) AS sessions, CAST(sum(duration) AS BIGINT) AS seconds,
       CASE WHEN total > 0 THEN CAST((20000 * sum(duration) + total) // (2 * total) AS DOUBLE) / 100 ELSE 0.0 END
         AS percent
FROM l JOIN t USING (user_id) GROUP BY l.user_id, language, total
"""

CODING_LEVELS_SQL = f"""
WITH life AS (SELECT user_id, sum(total_duration) AS s FROM ({DAILY_SUMMARIES_SQL}) GROUP BY 1),
u AS (SELECT users.user_id, coalesce(life.s, 0) AS s FROM users LEFT JOIN life USING (user_id)),
lv AS (
  SELECT user_id, s,
         CASE WHEN s >= 19000 * 3600 THEN 10 WHEN s >= 15000 * 3600 THEN 9 WHEN s >= 12000 * 3600 THEN 8
              WHEN s >= 8600 * 3600 THEN 7 WHEN s >= 6600 * 3600 THEN 6 WHEN s >= 4800 * 3600 THEN 5
              WHEN s >= 3200 * 3600 THEN 4 WHEN s >= 1800 * 3600 THEN 3 WHEN s >= 600 * 3600 THEN 2 ELSE 1 END
           AS level
  FROM u),
n AS (
  SELECT *, CASE level WHEN 1 THEN 600 WHEN 2 THEN 1800 WHEN 3 THEN 3200 WHEN 4 THEN 4800 WHEN 5 THEN 6600
                 WHEN 6 THEN 8600 WHEN 7 THEN 12000 WHEN 8 THEN 15000 WHEN 9 THEN 19000 ELSE 24000 END AS nxt
  FROM lv)
SELECT user_id, CAST(level AS INTEGER) AS level, CAST(floor((20 * s + 3600) / 7200) AS DOUBLE) / 10 AS hours,
       CAST(nxt AS BIGINT) AS next_threshold,
       CAST(floor((20 * (nxt * 3600 - s) + 3600) / 7200) AS DOUBLE) / 10 AS hours_to_go
FROM n
"""

STREAK_SUMMARY_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM ({CLEAN_HEARTBEATS_SQL})
  WHERE ts BETWEEN TIMESTAMP '2023-07-02' AND TIMESTAMP '2024-07-01'),
r AS (SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp FROM d),
s AS (SELECT user_id, max(d) AS e, count(*) AS len FROM r GROUP BY user_id, grp)
SELECT user_id, CAST(max(len) AS INTEGER) AS longest, CAST(sum(len) AS INTEGER) AS active_days,
       CAST(coalesce(max(len) FILTER (WHERE e IN (DATE '2024-07-01', DATE '2024-06-30')), 0) AS INTEGER) AS current
FROM s GROUP BY 1
"""

GOAL_PROGRESS_SQL = f"""
WITH d AS (SELECT user_id, CAST(ts AS DATE) AS d, sum(duration) AS s
           FROM ({HEARTBEATS_WITH_DURATIONS_SQL}) GROUP BY 1, 2),
g AS (SELECT user_id, sum(s) AS total, count(*) AS days, count(*) FILTER (WHERE s >= 7200) AS met FROM d GROUP BY 1)
SELECT u.user_id, coalesce(CAST(total AS DOUBLE) / days, 0.0) AS mean_daily, coalesce(days, 0) AS days_coded,
       coalesce(met, 0) AS days_met,
       CASE WHEN coalesce(CAST(total AS DOUBLE) / days, 0) >= 7200 THEN 'success' ELSE 'pending' END AS status,
       least(coalesce(100.0 * total / (days * 7200), 0.0), 100.0) AS progress
FROM users u LEFT JOIN g USING (user_id)
"""

RANGE_STATS_SQL = f"""
SELECT user_id, CAST(sum(total_duration) AS BIGINT) AS total, count(*) AS days,
       CAST(sum(total_duration) AS DOUBLE) / count(*) AS daily_mean, CAST(max(total_duration) AS BIGINT) AS best_day_seconds
FROM ({DAILY_SUMMARIES_SQL}) WHERE summary_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY 1
"""

DAILY_ACTIVITY_SQL = f"""
SELECT user_id, CAST(ts AS DATE) AS date, count(*) AS heartbeats, CAST(sum(lines) AS BIGINT) AS lines
FROM ({CLEAN_HEARTBEATS_SQL}) GROUP BY 1, 2
"""

SUMMARY_TOTALS_SQL = f"""
WITH s AS (SELECT * FROM ({CODING_SESSIONS_SQL})
           WHERE start_time >= TIMESTAMP '2024-06-01' AND start_time < TIMESTAMP '2024-07-01'),
g AS (SELECT user_id, sum(duration) AS s, count(*) AS n, count(DISTINCT CAST(start_time AS DATE)) AS days
      FROM s GROUP BY 1)
SELECT user_id, CAST(s AS BIGINT) AS seconds,
       format('{{}} hours {{}} minutes', s // 3600, (s % 3600) // 60) AS text,
       format('{{}}:{{}}:{{}}', s // 3600, (s % 3600) // 60, s % 60) AS digital,
       CAST(floor((2 * 100 * s + 60) / 120) AS DOUBLE) / 100 AS decimal_minutes,
       CAST(s AS DOUBLE) / n AS avg_per_session, CAST(s AS DOUBLE) / days AS avg_per_active_day,
       CAST(30 - days AS BIGINT) AS holidays
FROM g
"""

# Dependency names from CSV or JSON-array text, trimmed, empties dropped.
_DEPENDENCY_LIST = """
list_filter(list_transform(
  CASE WHEN trim(dependencies) LIKE '[%' THEN
         CASE WHEN json_valid(trim(dependencies)) THEN from_json(trim(dependencies), '["VARCHAR"]') ELSE [] END
       ELSE coalesce(string_split(trim(dependencies), ','), []) END,
  lambda x: trim(x)), lambda x: x IS NOT NULL AND length(x) > 0)
"""

ENVIRONMENT_BREAKDOWN_SQL = f"""
WITH h AS (SELECT *, {_DEPENDENCY_LIST} AS deps FROM ({HEARTBEATS_WITH_DURATIONS_SQL})
           WHERE ts >= TIMESTAMP '2024-06-01' AND ts < TIMESTAMP '2024-07-01'),
t AS (SELECT user_id, sum(duration) AS total FROM h GROUP BY 1),
p AS (
  SELECT user_id, duration, 'editor' AS dimension, editor AS name FROM h
  UNION ALL SELECT user_id, duration, 'os', os FROM h
  UNION ALL SELECT user_id, duration, 'machine', machine_name FROM h
  UNION ALL SELECT user_id, duration, 'dependency', unnest(deps) FROM h),
g AS (SELECT user_id, dimension, name, CAST(sum(duration) AS BIGINT) AS seconds FROM p
      WHERE name IS NOT NULL AND length(name) > 0 GROUP BY 1, 2, 3)
SELECT g.user_id, dimension, name, seconds, CASE WHEN total > 0 THEN 100.0 * seconds / total END AS percent
FROM g JOIN t USING (user_id)
"""

ACTIVITY_HEATMAP_SQL = f"""
WITH spine AS (SELECT u.user_id, CAST(d AS DATE) AS date FROM users u,
               LATERAL (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS d))
SELECT s.user_id, s.date, CAST(coalesce(d.total_duration, 0) AS BIGINT) AS seconds
FROM spine s LEFT JOIN ({DAILY_SUMMARIES_SQL}) d ON d.user_id = s.user_id AND d.summary_date = s.date
"""

CODING_STREAKS_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM ({CLEAN_HEARTBEATS_SQL})
  WHERE ts BETWEEN TIMESTAMP '2023-07-02' AND TIMESTAMP '2024-07-01'),
r AS (SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp FROM d)
SELECT user_id, min(d) AS streak_start, max(d) AS streak_end, CAST(count(*) AS INTEGER) AS length
FROM r GROUP BY user_id, grp
"""

RECENT_GOAL_PROGRESS_SQL = GOAL_PROGRESS_SQL.replace(
    f"FROM ({HEARTBEATS_WITH_DURATIONS_SQL}) GROUP BY 1, 2",
    f"FROM ({HEARTBEATS_WITH_DURATIONS_SQL}) WHERE ts BETWEEN TIMESTAMP '2024-06-24' AND TIMESTAMP '2024-07-01' "
    "GROUP BY 1, 2")

PERIOD_SUMMARY_SQL = f"""
WITH d AS ({DAILY_SUMMARIES_SQL}),
s AS ({CODING_SESSIONS_SQL}),
a AS (
  SELECT user_id,
         coalesce(sum(total_duration) FILTER (WHERE summary_date >= DATE '2024-06-24' AND summary_date < DATE '2024-07-01'), 0) AS t1,
         coalesce(sum(total_duration) FILTER (WHERE summary_date >= DATE '2024-06-17' AND summary_date < DATE '2024-06-24'), 0) AS t0,
         coalesce(sum(total_duration) FILTER (WHERE summary_date = DATE '2024-06-30'), 0) AS y1,
         coalesce(sum(total_duration) FILTER (WHERE summary_date = DATE '2024-06-23'), 0) AS y0,
         count(*) FILTER (WHERE summary_date >= DATE '2024-06-24' AND summary_date < DATE '2024-07-01') AS a1,
         count(*) FILTER (WHERE summary_date >= DATE '2024-06-17' AND summary_date < DATE '2024-06-24') AS a0
  FROM d GROUP BY 1),
n AS (
  SELECT user_id,
         count(*) FILTER (WHERE start_time >= TIMESTAMP '2024-06-24' AND start_time < TIMESTAMP '2024-07-01') AS n1,
         count(*) FILTER (WHERE start_time >= TIMESTAMP '2024-06-17' AND start_time < TIMESTAMP '2024-06-24') AS n0
  FROM s GROUP BY 1),
j AS (
  SELECT u.user_id, coalesce(t1, 0) AS t1, coalesce(t0, 0) AS t0, coalesce(y1, 0) AS y1, coalesce(y0, 0) AS y0,
         coalesce(a1, 0) AS a1, coalesce(a0, 0) AS a0, coalesce(n1, 0) AS n1, coalesce(n0, 0) AS n0
  FROM users u LEFT JOIN a USING (user_id) LEFT JOIN n USING (user_id)
  WHERE a.user_id IS NOT NULL OR n.user_id IS NOT NULL)
SELECT user_id, CAST(t1 AS BIGINT) AS total,
       CASE WHEN t0 = 0 THEN 0.0 ELSE sign(t1 - t0) * CAST((20000 * abs(t1 - t0) + t0) // (2 * t0) AS DOUBLE) / 100 END
         AS total_change,
       CAST(y1 AS BIGINT) AS today,
       CASE WHEN y0 = 0 THEN 0.0 ELSE sign(y1 - y0) * CAST((20000 * abs(y1 - y0) + y0) // (2 * y0) AS DOUBLE) / 100 END
         AS today_change,
       CASE WHEN a1 > 0 THEN CAST(t1 AS DOUBLE) / a1 ELSE 0.0 END AS daily_average,
       CASE WHEN t0 = 0 OR a0 = 0 THEN 0.0 WHEN a1 = 0 THEN -100.0
            ELSE sign(t1 * a0 - t0 * a1) * CAST((20000 * abs(t1 * a0 - t0 * a1) + t0 * a1) // (2 * t0 * a1) AS DOUBLE) / 100
       END AS daily_average_change,
       CAST(n1 AS BIGINT) AS sessions,
       CASE WHEN n0 = 0 THEN 0.0 ELSE sign(n1 - n0) * CAST((20000 * abs(n1 - n0) + n0) // (2 * n0) AS DOUBLE) / 100 END
         AS sessions_change
FROM j WHERE t1 + t0 + n1 + n0 + a1 + a0 > 0
"""

SESSION_LANGUAGE_BREAKDOWN_SQL = f"""
SELECT user_id, language, sum(share) AS seconds
FROM (SELECT user_id, unnest(languages) AS language, duration / len(languages) AS share FROM ({CODING_SESSIONS_SQL}))
GROUP BY 1, 2
"""

CUSTOM_REPORTS_SQL = f"""
WITH r AS (SELECT user_id, CASE tier WHEN 'PRO' THEN TIMESTAMP '2024-01-03' ELSE TIMESTAMP '2024-01-01' END AS report_start
           FROM users WHERE tier IN ('PRO', 'TEAM', 'ENTERPRISE')),
s AS (SELECT s.* FROM ({CODING_SESSIONS_SQL}) s JOIN r USING (user_id) WHERE start_time >= report_start AND start_time < TIMESTAMP '2024-07-01'),
l AS (SELECT user_id, list_sort(list(DISTINCT language)) AS languages FROM (SELECT user_id, unnest(languages) AS language FROM s) GROUP BY 1),
t AS (SELECT user_id, sum(duration) AS seconds, sum(total_lines) AS lines FROM s GROUP BY 1)
SELECT user_id, report_start, CAST(coalesce(seconds, 0) AS BIGINT) AS seconds, CAST(coalesce(lines, 0) AS BIGINT) AS lines, coalesce(languages, []) AS languages
FROM r LEFT JOIN t USING (user_id) LEFT JOIN l USING (user_id)
"""

ACTIVITY_ANOMALIES_SQL = f"""
WITH d AS ({DAILY_SUMMARIES_SQL}),
h AS (SELECT d.user_id, d.summary_date, avg(p.total_duration) AS usual_seconds, stddev_samp(p.total_duration) AS spread
      FROM d JOIN d p ON p.user_id = d.user_id AND p.summary_date < d.summary_date AND p.summary_date >= d.summary_date - 28
      GROUP BY 1, 2 HAVING count(*) >= 7)
SELECT d.user_id, d.summary_date, d.total_duration AS seconds, usual_seconds, spread,
       coalesce(d.total_duration > usual_seconds + 3 * spread, false) AS unusual
FROM d LEFT JOIN h USING (user_id, summary_date)
"""
