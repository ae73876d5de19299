"""Per-key heartbeat timelines: neighbours, durations, sessions and session labels.

Everything time-ordered about heartbeats depends on each heartbeat's
neighbours within its key -- ``(user_id, project_key)`` for sessions and
durations -- in ``(ts, heartbeat_id)`` order.  A plain window over the key
would put all of one account's heartbeats into a single task, and one
automated account can hold a large share of all rows.  So all windows here
run inside ``(key, hour_bucket)``, and what crosses an hour edge is handled
without a second pass over the rows:

* **Neighbours within the gap.**  Durations and session starts only need the
  previous/next heartbeat when it is at most ``gap`` seconds away.  Rows within
  ``gap`` of an hour edge are also sent -- as narrow context rows -- to the
  neighbouring bucket, in the same shuffle as the rows themselves.  A window
  inside each bucket then sees every neighbour that is close enough to matter;
  a missing neighbour means "further than the gap".
* **Sessions.**  Each bucket is sessionized on its own into fragments, which
  are then merged per key as intervals: a fragment continues the session when
  it starts at most ``gap`` after the running maximum end of the earlier ones.
  The fragment table has about one row per session and active hour, so its
  per-key window is bounded by the time span, not by the number of rows.

Either way the heartbeat rows are shuffled once, on ``(key, hour_bucket)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import ceil_seconds, micros_between
from cadence.sources.heartbeats import BUCKET_SECONDS, CLEAN_HEARTBEATS_SQL, DEDUPE_KEY

SESSION_GAP_SECONDS = 900
KEY = ("user_id", "project_key")
_ROLE = "_context"


def _gap_over(later: Column, earlier: Column, gap_seconds: int) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) > F.lit(gap_seconds * 1_000_000)


def close_neighbours(rows: DataFrame, keys: tuple[str, ...] = KEY, gap_seconds: int = SESSION_GAP_SECONDS,
                     dedupe: bool = False, bucket: str = "hour_bucket",
                     bucket_seconds: int = BUCKET_SECONDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``prev_ts`` / ``next_ts``: the previous / next row of the same key in
    ``(ts, heartbeat_id)`` order when it is at most ``gap_seconds`` away, else null.
    For each column in ``carry`` also add ``prev_<column>``, its value on that
    previous row.

    With ``dedupe`` the rows are raw stored heartbeats and resent copies are
    removed (lowest id kept) in the same shuffle.  ``gap_seconds`` must not
    exceed ``bucket_seconds``.
    """
    if gap_seconds > bucket_seconds:
        raise ValueError("the gap must fit in one bucket")
    us = F.unix_micros("ts")
    start_us = F.col(bucket) * F.lit(bucket_seconds * 1_000_000)
    end_us = start_us + F.lit(bucket_seconds * 1_000_000)
    edge_us = F.lit(gap_seconds * 1_000_000)
    # Each row goes to its own bucket and, as a context row, to a neighbouring
    # bucket when it lies within the gap of that edge -- generated in the same
    # pass over the rows, so the input is read and shuffled once.
    targets = F.array(
        F.struct(F.col(bucket).alias("_b"), F.lit(False).alias("_ctx")),
        F.when(us - start_us <= edge_us, F.struct((F.col(bucket) - 1).alias("_b"), F.lit(True).alias("_ctx"))),
        F.when(end_us - us <= edge_us, F.struct((F.col(bucket) + 1).alias("_b"), F.lit(True).alias("_ctx"))))
    narrow = {*keys, "ts", "heartbeat_id", *carry}
    spread = rows.withColumn("_t", F.explode(F.filter(targets, lambda t: t.isNotNull())))
    everything = spread.select(
        *[F.col(c) if c in narrow else F.when(~F.col("_t._ctx"), F.col(c)).alias(c)
          for c in rows.columns if c != bucket],
        F.col("_t._b").alias(bucket), F.col("_t._ctx").alias(_ROLE))
    part = everything.repartition(*keys, bucket)
    if dedupe:
        w = Window.partitionBy(*keys, bucket, _ROLE, *DEDUPE_KEY).orderBy("heartbeat_id")
        part = part.withColumn("_copy", F.row_number().over(w)).where(
            F.col(_ROLE) | (F.col("_copy") == 1)).drop("_copy")
    w = Window.partitionBy(*keys, bucket).orderBy("ts", "heartbeat_id")
    prev_ts, next_ts = F.lag("ts").over(w), F.lead("ts").over(w)
    out = part.withColumn("prev_ts", prev_ts).withColumn("next_ts", next_ts)
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    out = out.where(~F.col(_ROLE)).drop(_ROLE)
    close_prev = ~_gap_over(F.col("ts"), F.col("prev_ts"), gap_seconds)
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(close_prev, F.col(f"prev_{c}")))
    return (out.withColumn("prev_ts", F.when(close_prev, F.col("prev_ts")))
               .withColumn("next_ts", F.when(~_gap_over(F.col("next_ts"), F.col("ts"), gap_seconds),
                                             F.col("next_ts"))))


def duration_expr() -> Column:
    """Seconds a heartbeat accounts for: whole-second difference to the next close
    heartbeat of its key, else 0."""
    return F.coalesce(F.unix_seconds("next_ts") - F.unix_seconds("ts"), F.lit(0)).cast("long")


def durations_from_stored(raw_keyed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Cleaned heartbeats with ``duration``, from stored rows in one shuffle."""
    return close_neighbours(raw_keyed, KEY, gap_seconds, dedupe=True).withColumn("duration", duration_expr())


def with_durations(h: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Cleaned heartbeats plus each one's ``duration``."""
    return close_neighbours(h, KEY, gap_seconds).withColumn("duration", duration_expr())


def heartbeat_durations(h: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per heartbeat: ``heartbeat_id, user_id, ts, duration``."""
    return with_durations(h, gap_seconds).select("heartbeat_id", "user_id", "ts", "duration")


# ---------------------------------------------------------------- sessions


def fragments(h: DataFrame, keys: tuple[str, ...] = KEY, gap_seconds: int = SESSION_GAP_SECONDS,
              bucket: str = "hour_bucket") -> DataFrame:
    """Sessions of each (key, bucket) on its own: start, end, last (ts, id, branch),
    real languages, lines, count, plus ``_frag`` (position within the bucket)."""
    w = Window.partitionBy(*keys, bucket).orderBy("ts", "heartbeat_id")
    prev = F.lag("ts").over(w)
    x = h.withColumn("_starts", (prev.isNull() | _gap_over(F.col("ts"), prev, gap_seconds)).cast("int"))
    x = x.withColumn("_frag", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    lang = F.col("language")
    return x.groupBy(*keys, bucket, "_frag").agg(
        F.min("ts").alias("start_time"), F.max("ts").alias("end_time"),
        F.max_by(F.struct(F.col("heartbeat_id").alias("id"), F.col("branch").alias("b")),
                 F.struct("ts", "heartbeat_id")).alias("_last"),
        F.collect_set(F.when(lang.isNotNull() & (F.length(lang) > 0), lang)).alias("real_languages"),
        F.sum("lines").cast("long").alias("total_lines"),
        F.count(F.lit(1)).cast("long").alias("heartbeats"))


def merge_intervals(parts: DataFrame, keys: tuple[str, ...], gap_seconds: int = SESSION_GAP_SECONDS,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_session``: the start of the merged session each interval belongs to.

    Intervals of a key merge when one starts at most ``gap_seconds`` after the
    running maximum end of the earlier ones (ordered by start, end).
    """
    w = Window.partitionBy(*keys).orderBy("start_time", "end_time", *carry)
    prev_end = F.max("end_time").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = prev_end.isNull() | _gap_over(F.col("start_time"), prev_end, gap_seconds)
    x = parts.withColumn("_new_start", F.when(starts, F.col("start_time")))
    return x.withColumn("_session", F.max("_new_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_new_start")


def session_parts(h: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Session fragments per (user, project, hour) labelled with their merged session start."""
    return merge_intervals(fragments(h, KEY, gap_seconds), KEY, gap_seconds, carry=("hour_bucket", "_frag"))


def heartbeat_session_labels(h: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per heartbeat with its session key and the session's start time, and ``columns`` of ``h``.

    Rows are matched to their fragment's merged session by an equi-join on the
    compact fragment table.
    """
    parts = session_parts(h, gap_seconds).select(*KEY, "hour_bucket", "_frag", "_session")
    w = Window.partitionBy(*KEY, "hour_bucket").orderBy("ts", "heartbeat_id")
    prev = F.lag("ts").over(w)
    x = h.withColumn("_starts", (prev.isNull() | _gap_over(F.col("ts"), prev, gap_seconds)).cast("int"))
    x = x.withColumn("_frag", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return x.join(parts, [*KEY, "hour_bucket", "_frag"]).select(
        "heartbeat_id", "user_id", F.col("project_key").alias("project"), F.col("_session").alias("session_start"), *columns)


def sessions_from_parts(parts: DataFrame, keys: tuple[str, ...] = KEY) -> DataFrame:
    """Combine labelled fragments into session state rows (mergeable form)."""
    s = parts.groupBy(*keys, "_session").agg(
        F.max("end_time").alias("end_time"),
        F.max_by(F.col("_last"), F.struct(F.col("end_time"), F.col("_last.id"))).alias("_last"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("real_languages")))).alias("real_languages"),
        F.sum("total_lines").cast("long").alias("total_lines"),
        F.sum("heartbeats").cast("long").alias("heartbeats"))
    return s.withColumnRenamed("_session", "start_time")


def public_session_columns(state: DataFrame, project_col: str = "project_key") -> DataFrame:
    return state.select(
        "user_id", F.col(project_col).alias("project"), "start_time", "end_time",
        ceil_seconds(micros_between(F.col("end_time"), F.col("start_time"))).alias("duration"),
        F.col("_last.b").alias("branch"),
        F.when(F.size("real_languages") > 0, F.col("real_languages")).otherwise(F.array(F.lit("unknown")))
        .alias("languages"), "total_lines", "heartbeats")


# DuckDB statement of heartbeat durations over a ``heartbeats`` view: a plain
# per-key window, the straightforward form the bucketed plan must equal.
HEARTBEAT_DURATIONS_SQL = """
WITH h AS ({clean}),
t AS (
  SELECT heartbeat_id, user_id, ts,
         lead(ts) OVER (PARTITION BY user_id, coalesce(project, 'unknown') ORDER BY ts, heartbeat_id) AS nx
  FROM h)
SELECT heartbeat_id, user_id, ts,
       CASE WHEN nx IS NOT NULL AND epoch_us(nx) - epoch_us(ts) <= 900000000
            THEN epoch_us(nx) // 1000000 - epoch_us(ts) // 1000000 ELSE 0 END AS duration
FROM t
""".replace("{clean}", CLEAN_HEARTBEATS_SQL)

HEARTBEAT_SESSION_LABELS_SQL = """
WITH h AS ({clean}),
t AS (
  SELECT heartbeat_id, user_id, coalesce(project, 'unknown') AS project, ts,
         lag(ts) OVER (PARTITION BY user_id, coalesce(project, 'unknown') ORDER BY ts, heartbeat_id) AS pv
  FROM h),
s AS (
  SELECT *, sum(CASE WHEN pv IS NULL OR epoch_us(ts) - epoch_us(pv) > 900000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id, project ORDER BY ts, heartbeat_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM t)
SELECT heartbeat_id, user_id, project, min(ts) OVER (PARTITION BY user_id, project, sid) AS session_start
FROM s
""".replace("{clean}", CLEAN_HEARTBEATS_SQL)

# Cleaned heartbeats with their durations, as a DuckDB statement (used by the
# statements of the reports built on durations).
HEARTBEATS_WITH_DURATIONS_SQL = """
WITH h AS ({clean})
SELECT *, CASE WHEN nx IS NOT NULL AND epoch_us(nx) - epoch_us(ts) <= 900000000
               THEN epoch_us(nx) // 1000000 - epoch_us(ts) // 1000000 ELSE 0 END AS duration
FROM (SELECT *, lead(ts) OVER (PARTITION BY user_id, coalesce(project, 'unknown') ORDER BY ts, heartbeat_id) AS nx
      FROM h)
""".replace("{clean}", CLEAN_HEARTBEATS_SQL)
