"""Coding sessions and the daily rollup.

A session is a run of one user's heartbeats on one project (null project read
as 'unknown') where consecutive heartbeats are at most 15 minutes apart.
Sessions are built over the whole cleaned heartbeat table and filtered
afterwards, so sessions at a range edge are never cut.

The per-session aggregate is partially aggregated before the shuffle, so a
day-long session of a very active account is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import TimeRange, ceil_seconds, micros_between, utc_date
from cadence.operators.timeline import (
    SESSION_GAP_SECONDS,
    close_neighbours,
    public_session_columns,
    session_parts,
    sessions_from_parts,
)
from cadence.sources.heartbeats import CLEAN_HEARTBEATS_SQL

def coding_sessions(h: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: start, end, duration (ceil of the span in seconds),
    sorted distinct non-empty languages (``['unknown']`` if none), the branch of
    the last heartbeat (even if null), summed lines and heartbeat count.

    Built from per-hour fragments merged per key (see ``cadence.operators.timeline``).
    """
    state = sessions_from_parts(session_parts(h, gap_seconds))
    return public_session_columns(state)


def daily_summaries(sessions: DataFrame) -> DataFrame:
    """Seconds per user and UTC day; a session counts wholly on its start day."""
    return (sessions.groupBy("user_id", utc_date(F.col("start_time")).alias("summary_date"))
            .agg(F.sum("duration").cast("long").alias("total_duration"),
                 F.count(F.lit(1)).cast("long").alias("sessions")))


def sessions_in_range(sessions: DataFrame, time_range: TimeRange, project: str | None = None,
                      branches: list[str] | None = None) -> DataFrame:
    """Sessions whose start lies in the range, optionally one project and a branch list."""
    out = sessions.where(time_range.contains(F.col("start_time")))
    if project is not None:
        out = out.where(F.col("project") == F.lit(project))
    if branches is not None:
        out = out.where(F.col("branch").isin(list(branches)))
    return out


def daily_session_stats(sessions: DataFrame) -> DataFrame:
    """Per user and start date: session seconds, session count, summed lines."""
    return (sessions.groupBy("user_id", utc_date(F.col("start_time")).alias("date"))
            .agg(F.sum("duration").cast("long").alias("seconds"),
                 F.count(F.lit(1)).cast("long").alias("sessions"),
                 F.sum("total_lines").cast("long").alias("lines")))


def recent_sessions(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` latest sessions (ties: project ascending); rn 1 is the latest.

    The rank filter is planned as a per-partition top-k before the shuffle.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("start_time").desc(), F.col("project").asc())
    return (sessions.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
            .select("user_id", "rn", "project", "start_time", "duration", "total_lines", "languages"))


SLICE_COLUMNS = ("project", "language", "entity", "branch", "category")


def activity_blocks(h: DataFrame, day, slice_by: str = "project", writes_only: bool = False,
                    gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One day's activity blocks per user, as in a durations timeline.

    Rows of H on the UTC ``day`` (only writes if ``writes_only``), per user in
    ``(ts, heartbeat_id)`` order; a block starts when the gap exceeds
    ``gap_seconds`` or the ``slice_by`` value changes (null-safe).  As for
    sessions, blocks are cut inside (user, hour) buckets -- each row knowing its
    previous close heartbeat and that one's slice value -- and the per-hour
    fragments are then joined up per user, so no user's day lands in one task.
    """
    if slice_by not in SLICE_COLUMNS:
        raise ValueError(f"slice_by must be one of {SLICE_COLUMNS}")
    d = TimeRange.dates(day, day)
    rows = h.where(d.contains(F.col("ts")))
    if writes_only:
        rows = rows.where(F.col("is_write"))
    rows = rows.withColumn("_slice", F.col(slice_by).cast("string")).select(
        "user_id", "heartbeat_id", "ts", "hour_bucket", "_slice")
    t = close_neighbours(rows, keys=("user_id",), gap_seconds=gap_seconds, carry=("_slice",))
    starts = F.col("prev_ts").isNull() | ~F.col("_slice").eqNullSafe(F.col("prev__slice"))
    w = Window.partitionBy("user_id", "hour_bucket").orderBy("ts", "heartbeat_id")
    t = t.withColumn("_local", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)))
    frags = t.groupBy("user_id", "hour_bucket", "_local").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"), F.count(F.lit(1)).alias("_n"),
        F.min_by("_slice", F.struct("ts", "heartbeat_id")).alias("_value"))
    # Fragment 0 of a bucket continues the block of the previous bucket.  Blocks are
    # numbered, as two may start at the same instant.
    opens = (F.col("_local") > 0).cast("int")
    fw = Window.partitionBy("user_id").orderBy("hour_bucket", "_local")
    frags = frags.withColumn("_block", F.sum(opens).over(fw.rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)))
    blocks = frags.groupBy("user_id", "_block").agg(
        F.min("_start").alias("start_time"), F.max("_end").alias("_end"), F.sum("_n").cast("long").alias("heartbeats"),
        F.min_by("_value", F.struct("hour_bucket", "_local")).alias("slice_value"))
    return blocks.select(
        "user_id", "start_time", ceil_seconds(micros_between(F.col("_end"), F.col("start_time"))).alias("duration"),
        "slice_value", "heartbeats")


# DuckDB statements of sessions and daily summaries over a ``heartbeats`` view,
# written as a plain per-key window; the tests compare the jobs with them.
CODING_SESSIONS_SQL = f"""
WITH h AS ({CLEAN_HEARTBEATS_SQL}),
t AS (
  SELECT *, coalesce(project, 'unknown') AS pk,
         lag(ts) OVER (PARTITION BY user_id, coalesce(project, 'unknown') ORDER BY ts, heartbeat_id) AS pv
  FROM h),
s AS (
  SELECT *, sum(CASE WHEN pv IS NULL OR epoch_us(ts) - epoch_us(pv) > 900000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id, pk ORDER BY ts, heartbeat_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM t)
SELECT user_id, pk AS project, min(ts) AS start_time, max(ts) AS end_time,
       CAST((epoch_us(max(ts)) - epoch_us(min(ts)) + 999999) // 1000000 AS BIGINT) AS duration,
       (list(branch ORDER BY ts DESC, heartbeat_id DESC))[1] AS branch,
       coalesce(nullif(list_sort(list_distinct(list(language) FILTER (WHERE language <> ''))), []),
                ['unknown']) AS languages,
       CAST(sum(lines) AS BIGINT) AS total_lines, count(*) AS heartbeats
FROM s GROUP BY user_id, pk, sid
"""

DAILY_SUMMARIES_SQL = f"""
SELECT user_id, CAST(start_time AS DATE) AS summary_date, CAST(sum(duration) AS BIGINT) AS total_duration,
       count(*) AS sessions
FROM ({CODING_SESSIONS_SQL}) GROUP BY 1, 2
"""

# DuckDB statement of the default activity blocks (2024-03-15, by project),
# written as a plain per-user window.
ACTIVITY_BLOCKS_SQL = f"""
WITH h AS (SELECT * FROM ({CLEAN_HEARTBEATS_SQL}) WHERE CAST(ts AS DATE) = DATE '2024-03-15'),
t AS (
  SELECT *, lag(ts) OVER w AS pv, lag(project) OVER w AS ps
  FROM h WINDOW w AS (PARTITION BY user_id ORDER BY ts, heartbeat_id)),
s AS (
  SELECT *, sum(CASE WHEN pv IS NULL OR epoch_us(ts) - epoch_us(pv) > 900000000
                          OR ps IS DISTINCT FROM project THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, heartbeat_id ROWS UNBOUNDED PRECEDING) AS b
  FROM t)
SELECT user_id, min(ts) AS start_time,
       CAST((epoch_us(max(ts)) - epoch_us(min(ts)) + 999999) // 1000000 AS BIGINT) AS duration,
       first(project ORDER BY ts) AS slice_value, count(*) AS heartbeats
FROM s GROUP BY user_id, b
"""

DAILY_SESSION_STATS_SQL = f"""
SELECT user_id, CAST(start_time AS DATE) AS date, CAST(sum(duration) AS BIGINT) AS seconds, count(*) AS sessions,
       CAST(sum(total_lines) AS BIGINT) AS lines
FROM ({CODING_SESSIONS_SQL}) GROUP BY 1, 2
"""

RECENT_SESSIONS_SQL = f"""
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, project) AS INTEGER) AS rn,
         project, start_time, duration, total_lines, languages
  FROM ({CODING_SESSIONS_SQL}))
WHERE rn <= 10
"""

SESSIONS_IN_RANGE_SQL = f"""
SELECT user_id, project, start_time, duration, branch FROM ({CODING_SESSIONS_SQL})
WHERE start_time BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-07-01'
"""
