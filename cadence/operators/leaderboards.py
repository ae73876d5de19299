"""Global leaderboards and ranks.

Ranks are "1 + number of users with strictly more seconds" (competition
rank).  A global ``rank()`` window would send every user to one task, so ranks
are computed from a histogram of distinct totals: seconds within a range are
bounded by the range length, so the histogram is bounded too, whatever the
number of users.  Its running count is windowed, then joined back on the total.
The top-100 board instead takes the first rows with a distributed top-k and
ranks only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import TimeRange, utc_date
from cadence.operators.sessions import CODING_SESSIONS_SQL, DAILY_SUMMARIES_SQL

MEDALS = {1: "gold", 2: "silver", 3: "bronze"}


BLOCK = 1 << 15      # values ranked together; totals in seconds make about a thousand blocks a year


def competition_rank(totals: DataFrame, value: str = "seconds", partition: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rank`` = 1 + rows (in the same partition) with a strictly greater ``value``.

    Distinct values are counted and cut into blocks.  A value's rank follows from the values
    above it in its block and the number of rows in higher blocks.
    """
    hist = totals.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_block", F.floor(F.col(value) / BLOCK))
    blocks = hist.groupBy(*partition, "_block").agg(F.sum("_n").alias("_n"))
    every = F.collect_list(F.struct("_block", "_n"))
    above = blocks.groupBy(*partition).agg(every.alias("_all")).select(*partition, "_all", F.explode("_all._block").alias("_block")).select(
        *partition, "_block", F.aggregate(F.filter("_all", lambda b: b["_block"] > F.col("_block")), F.lit(0).cast("long"), lambda n, b: n + b["_n"]).alias("_above"))
    w = Window.partitionBy(*partition, "_block").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    within = hist.withColumn("_within", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    ranks = within.join(above, [*partition, "_block"]).select(*partition, value, (1 + F.col("_within") + F.col("_above")).cast("long").alias("rank"))
    return totals.join(ranks, [*partition, value])


def totals_from_daily(daily: DataFrame, time_range: TimeRange) -> DataFrame:
    """Per user: seconds and days from daily summaries whose date is in range."""
    d = daily.where(time_range.contains_date(F.col("summary_date")))
    return d.groupBy("user_id").agg(F.sum("total_duration").cast("long").alias("seconds"), F.count(F.lit(1)).alias("days"))


def in_language(sessions: DataFrame, language: str | None) -> DataFrame:
    """Sessions that used ``language`` (none/''/'all': every session)."""
    return sessions if _no_language_filter(language) else sessions.where(F.array_contains("languages", F.lit(language)))


def totals_from_sessions(sessions: DataFrame, time_range: TimeRange, language: str | None) -> DataFrame:
    """Per user: seconds of sessions starting in range that used ``language``; days = start dates."""
    s = in_language(sessions.where(time_range.contains(F.col("start_time"))), language)
    return s.groupBy("user_id").agg(F.sum("duration").cast("long").alias("seconds"),
                                    F.countDistinct(utc_date(F.col("start_time"))).alias("days"))


def _no_language_filter(language: str | None) -> bool:
    return language is None or language == "" or language == "all"


def _board(totals: DataFrame, users: DataFrame, limit: int) -> DataFrame:
    public = users.where(~F.col("is_private")).select("user_id", "username")
    top = (totals.where(F.col("seconds") > 0).join(public, "user_id")
           .orderBy(F.col("seconds").desc(), F.col("user_id").asc()).limit(limit))
    ranked = competition_rank(top)
    medal = F.when(F.col("rank") == 1, MEDALS[1]).when(F.col("rank") == 2, MEDALS[2]).when(F.col("rank") == 3,
                                                                                            MEDALS[3])
    return ranked.select("user_id", "username", "seconds", F.col("days").cast("long").alias("days"),
                         F.col("rank").cast("int").alias("rank"), medal.alias("medal"))


def leaderboard(daily: DataFrame, users: DataFrame, time_range: TimeRange, limit: int = 100) -> DataFrame:
    """Top ``limit`` rows of public users by seconds (> 0), with competition rank and medals."""
    return _board(totals_from_daily(daily, time_range), users, limit)


def language_leaderboard(daily: DataFrame, sessions: DataFrame, users: DataFrame, time_range: TimeRange,
                         language: str | None = "Python", limit: int = 100) -> DataFrame:
    """The leaderboard over time in sessions that used ``language`` (none/''/'all': no filter)."""
    if _no_language_filter(language):
        return leaderboard(daily, users, time_range, limit)
    return _board(totals_from_sessions(sessions, time_range, language), users, limit)


def leaderboard_languages(board: DataFrame, sessions: DataFrame, time_range: TimeRange, language: str | None = None) -> DataFrame:
    """Seconds per session language for each leaderboard user (board holds at most 100 rows)."""
    s = (sessions.where(time_range.contains(F.col("start_time")))
         .join(F.broadcast(board.select("user_id")), "user_id", "left_semi"))
    spent = s.select("user_id", F.explode("languages").alias("language"), "duration")
    return ((spent if _no_language_filter(language) else spent.where(F.col("language") == F.lit(language)))
            .groupBy("user_id", "language").agg(F.sum("duration").cast("long").alias("seconds")))


def user_rank(daily: DataFrame, sessions: DataFrame, time_range: TimeRange,
              language: str | None = None) -> DataFrame:
    """Every user with seconds > 0 (private included) with a global competition rank."""
    totals = (totals_from_daily(daily, time_range) if _no_language_filter(language)
              else totals_from_sessions(sessions, time_range, language))
    totals = totals.where(F.col("seconds") > 0).select("user_id", "seconds",
                                                       F.col("days").cast("long").alias("days"))
    return competition_rank(totals).select("user_id", "seconds", "days", "rank")


def leaderboard_page(daily: DataFrame, users: DataFrame, time_range: TimeRange, viewer: int,
                     page: int = 1, limit: int = 10) -> DataFrame:
    """Ranks ``[(page-1)*limit+1, page*limit]`` plus the viewer's row; no privacy or zero filter."""
    totals = totals_from_daily(daily, time_range).select("user_id", "seconds")
    ranked = competition_rank(totals)
    lo, hi = (page - 1) * limit + 1, page * limit
    keep = ranked.where(F.col("rank").between(lo, hi) | (F.col("user_id") == F.lit(viewer)))
    return (keep.join(users.select("user_id", "username"), "user_id", "left")
            .select("user_id", "username", "seconds", "rank",
                    (F.col("user_id") == F.lit(viewer)).alias("is_viewer")))


def rank_history(daily: DataFrame, time_range: TimeRange) -> DataFrame:
    """Each user's competition rank within every date of the range (totals > 0)."""
    d = (daily.where(time_range.contains_date(F.col("summary_date")) & (F.col("total_duration") > 0))
         .select("summary_date", "user_id", F.col("total_duration").alias("seconds")))
    return competition_rank(d, "seconds", ("summary_date",)).select("summary_date", "user_id", "seconds", "rank")


def available_languages(sessions: DataFrame) -> DataFrame:
    """Distinct session languages ('unknown' included), sorted."""
    return sessions.select(F.explode("languages").alias("language")).distinct().orderBy("language")


# DuckDB statements of the June 2024 leaderboard and ranks (the default range),
# over the input tables; the tests compare the jobs with them.
LEADERBOARD_SQL = f"""
WITH t AS (
  SELECT d.user_id, u.username, CAST(sum(total_duration) AS BIGINT) AS seconds, count(*) AS days
  FROM ({DAILY_SUMMARIES_SQL}) d JOIN users u ON u.user_id = d.user_id AND NOT u.is_private
  WHERE summary_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
  GROUP BY 1, 2 HAVING sum(total_duration) > 0
  ORDER BY seconds DESC, user_id LIMIT 100)
SELECT user_id, username, seconds, days, CAST(rank() OVER (ORDER BY seconds DESC) AS INTEGER) AS rank,
       CASE rank() OVER (ORDER BY seconds DESC) WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' END
         AS medal
FROM t
"""

USER_RANK_SQL = f"""
WITH t AS (
  SELECT user_id, CAST(sum(total_duration) AS BIGINT) AS seconds, count(*) AS days
  FROM ({DAILY_SUMMARIES_SQL})
  WHERE summary_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
  GROUP BY 1 HAVING sum(total_duration) > 0)
SELECT user_id, seconds, days, rank() OVER (ORDER BY seconds DESC) AS rank FROM t
"""

RANK_HISTORY_SQL = f"""
SELECT summary_date, user_id, total_duration AS seconds,
       rank() OVER (PARTITION BY summary_date ORDER BY total_duration DESC) AS rank
FROM ({DAILY_SUMMARIES_SQL})
WHERE summary_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND total_duration > 0
"""

LEADERBOARD_PAGE_SQL = f"""
WITH t AS (
  SELECT user_id, CAST(sum(total_duration) AS BIGINT) AS seconds FROM ({DAILY_SUMMARIES_SQL})
  WHERE summary_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY seconds DESC) AS rank FROM t)
SELECT r.user_id, u.username, seconds, rank, r.user_id = 7 AS is_viewer
FROM r LEFT JOIN users u USING (user_id)
WHERE rank BETWEEN 1 AND 10 OR r.user_id = 7
"""

AVAILABLE_LANGUAGES_SQL = f"""
SELECT DISTINCT unnest(languages) AS language FROM ({CODING_SESSIONS_SQL})
"""

LANGUAGE_LEADERBOARD_SQL = f"""
WITH t AS (
  SELECT s.user_id, u.username, CAST(sum(duration) AS BIGINT) AS seconds, count(DISTINCT CAST(start_time AS DATE)) AS days
  FROM ({CODING_SESSIONS_SQL}) s JOIN users u ON u.user_id = s.user_id AND NOT u.is_private
  WHERE start_time >= TIMESTAMP '2024-06-01' AND start_time < TIMESTAMP '2024-07-01' AND list_contains(languages, 'Python')
  GROUP BY 1, 2 HAVING sum(duration) > 0 ORDER BY seconds DESC, user_id LIMIT 100)
SELECT user_id, username, seconds, days, CAST(rank() OVER (ORDER BY seconds DESC) AS INTEGER) AS rank,
       CASE rank() OVER (ORDER BY seconds DESC) WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' END
         AS medal
FROM t
"""

LEADERBOARD_LANGUAGES_SQL = f"""
WITH b AS ({LEADERBOARD_SQL}),
s AS (SELECT * FROM ({CODING_SESSIONS_SQL})
      WHERE start_time >= TIMESTAMP '2024-06-01' AND start_time < TIMESTAMP '2024-07-01')
SELECT s.user_id, l.language, CAST(sum(s.duration) AS BIGINT) AS seconds
FROM s JOIN b USING (user_id), LATERAL (SELECT unnest(s.languages) AS language) l
GROUP BY 1, 2
"""

_BOARD_FOR_RANGE_SQL = """
SELECT '{name}' AS range, * FROM (
  WITH t AS (
    SELECT d.user_id, u.username, CAST(sum(total_duration) AS BIGINT) AS seconds, count(*) AS days
    FROM ({daily}) d JOIN users u ON u.user_id = d.user_id AND NOT u.is_private
    WHERE CAST(summary_date AS TIMESTAMP) BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '2024-07-01'
    GROUP BY 1, 2 HAVING sum(total_duration) > 0 ORDER BY seconds DESC, user_id LIMIT 100)
  SELECT user_id, username, seconds, days, CAST(rank() OVER (ORDER BY seconds DESC) AS INTEGER) AS rank,
         CASE rank() OVER (ORDER BY seconds DESC) WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' END
           AS medal
  FROM t)
"""

LEADERBOARD_REFRESH_SQL = " UNION ALL ".join(
    _BOARD_FOR_RANGE_SQL.format(name=name, start=start, daily=DAILY_SUMMARIES_SQL)
    for name, start in (("last_7_days", "2024-06-24"), ("last_30_days", "2024-06-01"), ("last_year", "2023-07-01")))
