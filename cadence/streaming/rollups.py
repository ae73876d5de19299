"""Streaming sessions, daily summaries and live goal progress.

Stored heartbeats arrive as a stream.  Each micro-batch is de-duplicated
(within the batch and against copies applied earlier) and merged into a
``RollupStore``, which keeps sessions and daily summaries equal to a full
recomputation over everything received so far -- open sessions and late rows
included -- and replaces only the touched days.  Each micro-batch publishes all
its tables at once, so one that is stopped and run again neither loses nor
repeats anything.

``stream_sessions`` additionally emits each session once it is closed: with
a lateness bound ``L`` and the newest event time ``T`` seen, rows older than
``T - L`` are dropped (and counted), so a session whose end plus the gap lies
before ``T - L`` can no longer change and is appended to the output.
Closing the stream returns the sessions still open as well.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.time import utc_date
from cadence.operators.sessions import DAILY_SUMMARIES_SQL
from cadence.operators.timeline import SESSION_GAP_SECONDS
from cadence.operators.rollup import public_sessions
from cadence.plans.rollup_store import RollupStore
from cadence.sources.heartbeats import with_keys
from cadence.sources.tables import read_table
from cadence.streaming.common import run_until_caught_up, table_stream

# ---------------------------------------------------------------- daily summaries


def goal_targets(daily: DataFrame, goals: DataFrame, default_target: int = 7200) -> DataFrame:
    """Daily goal target per (user, date): the highest-id daily seconds goal covering
    the date, else ``default_target``."""
    p = F.lower(F.trim(F.col("period")))
    g = goals.where(p.isin("day", "daily") & (F.col("unit") == "seconds") & (F.col("target") > 0)).select(
        "user_id", "goal_id", "target", "start_date", "end_date")
    d = daily.select("user_id", "summary_date").distinct()
    cover = (d.join(g, "user_id")
             .where((F.col("start_date").isNull() | (F.col("summary_date") >= F.col("start_date")))
                    & (F.col("end_date").isNull() | (F.col("summary_date") <= F.col("end_date"))))
             .groupBy("user_id", "summary_date").agg(F.max_by("target", "goal_id").alias("target")))
    return d.join(cover, ["user_id", "summary_date"], "left").withColumn(
        "target", F.coalesce("target", F.lit(default_target)).cast("long"))


def goal_progress_rows(daily: DataFrame, goals: DataFrame) -> DataFrame:
    t = goal_targets(daily, goals)
    j = daily.join(t, ["user_id", "summary_date"])
    secs = F.col("total_duration")
    return j.select("user_id", F.col("summary_date").alias("date"), secs.alias("seconds"), "target",
                    F.least(F.lit(100.0), secs * F.lit(100.0) / F.col("target")).alias("progress"),
                    F.greatest(F.lit(0), F.col("target") - secs).cast("long").alias("remaining"))


GOAL_SCHEMA = "user_id long, date date, seconds long, target long, progress double, remaining long"


def stream_rollup(spark: SparkSession, heartbeats: DataFrame, root: str, checkpoint: str,
                  goals: DataFrame | None = None) -> RollupStore:
    """Keep sessions and daily summaries current from a heartbeat stream.

    With ``goals``, the store also holds ``goal_progress``, replaced on each touched day,
    so that a user's day that leaves the summaries leaves it too.
    """
    store = RollupStore(spark, root)
    by_day = {} if goals is None else {
        "goal_progress": lambda daily: goal_progress_rows(daily.withColumnRenamed("date", "summary_date"), goals)}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch_id, heartbeats=with_keys(batch), by_day=by_day)

    run_until_caught_up(heartbeats.writeStream.foreachBatch(per_batch), checkpoint, "rollup")
    return store


def stream_daily_summaries(spark: SparkSession, data_dir: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the heartbeat table into sessions and daily summaries; return the summaries."""
    stream = table_stream(spark, data_dir, "heartbeats", max_files_per_trigger)
    store = stream_rollup(spark, stream, f"{out_dir}/store", f"{out_dir}/checkpoint")
    return store.daily()


def stream_goal_progress(spark: SparkSession, data_dir: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Live per (user, day) coding seconds against the daily goal."""
    goals = read_table(spark, data_dir, "goals")
    stream = table_stream(spark, data_dir, "heartbeats", max_files_per_trigger)
    store = stream_rollup(spark, stream, f"{out_dir}/store", f"{out_dir}/checkpoint", goals)
    return store.tables.read("goal_progress", GOAL_SCHEMA).select("user_id", "date", "seconds", "target", "progress", "remaining")


# ---------------------------------------------------------------- closed sessions


EMITTED_SCHEMA = ("user_id long, project string, start_time timestamp, end_time timestamp, duration long, branch string, "
                  "languages array<string>, total_lines long, heartbeats long, date date")


def stream_closed_sessions(spark: SparkSession, heartbeats: DataFrame, root: str, checkpoint: str,
                           lateness: timedelta = timedelta(days=1),
                           gap_seconds: int = SESSION_GAP_SECONDS) -> RollupStore:
    """Merge the stream into a store and append each session once it has closed.

    The store's table ``emitted`` only grows.  Its notes hold ``newest_us``, the newest event
    time, and ``dropped``, the number of rows dropped as later than the lateness bound.
    """
    store = RollupStore(spark, root)
    bound_us = int(lateness.total_seconds() * 1_000_000)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if store.applied(batch_id):
            return
        before = store.tables.notes.get("newest_us")
        rows = with_keys(batch)
        on_time = F.lit(True) if before is None else F.unix_micros("ts") >= F.lit(before - bound_us)
        dropped, newest = rows.agg(F.count_if(~on_time), F.max(F.unix_micros("ts"))).first()
        newest = max((t for t in (before, newest) if t is not None), default=None)

        def emit(_: DataFrame | None) -> dict:
            if newest is not None:
                closes = F.unix_micros("end_time") + F.lit(gap_seconds * 1_000_000)
                state = store.tables.read("sessions", store.session_schema, pending=True)
                closed = public_sessions(state).where(closes < F.lit(newest - bound_us))
                if before is not None:
                    closed = closed.where(closes >= F.lit(before - bound_us))
                store.tables.write("emitted", closed.withColumn("date", utc_date(F.col("start_time"))))
            return {"newest_us": newest, "dropped": store.tables.notes.get("dropped", 0) + dropped}

        store.apply(batch_id, heartbeats=rows.where(on_time), more=emit)

    run_until_caught_up(heartbeats.writeStream.foreachBatch(per_batch), checkpoint, "closed_sessions")
    return store


def close_sessions(store: RollupStore, lateness: timedelta = timedelta(days=1),
                   gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Every emitted session and those still open.

    The open ones are not written, so the stream can go on later without repeating them.
    """
    still_open, newest = store.sessions(), store.tables.notes.get("newest_us")
    if newest is not None:
        bound_us = int(lateness.total_seconds() * 1_000_000)
        still_open = still_open.where(
            F.unix_micros("end_time") + F.lit(gap_seconds * 1_000_000) >= F.lit(newest - bound_us))
    return store.tables.read("emitted", EMITTED_SCHEMA).drop("date").unionByName(still_open)


def stream_sessions(spark: SparkSession, data_dir: str, out_dir: str,
                    lateness: timedelta = timedelta(days=1), max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the heartbeat table, emit sessions as they close, close the stream and
    return all sessions."""
    stream = table_stream(spark, data_dir, "heartbeats", max_files_per_trigger)
    store = stream_closed_sessions(spark, stream, f"{out_dir}/sessions", f"{out_dir}/checkpoint", lateness)
    return close_sessions(store, lateness)


def dropped_late_rows(spark: SparkSession, out_dir: str) -> int:
    """Rows dropped as later than the lateness bound, over all micro-batches."""
    return RollupStore(spark, f"{out_dir}/sessions").tables.notes.get("dropped", 0)


# DuckDB statement of the final live goal progress over the input tables.
STREAM_GOAL_PROGRESS_SQL = f"""
WITH d AS ({DAILY_SUMMARIES_SQL}),
g AS (SELECT * FROM goals WHERE lower(trim(period)) IN ('day', 'daily') AND unit = 'seconds' AND target > 0),
c AS (SELECT d.user_id, d.summary_date, arg_max(g.target, g.goal_id) AS target
      FROM d JOIN g ON g.user_id = d.user_id
        AND (g.start_date IS NULL OR d.summary_date >= g.start_date)
        AND (g.end_date IS NULL OR d.summary_date <= g.end_date)
      GROUP BY 1, 2),
t AS (SELECT d.user_id, d.summary_date, d.total_duration, CAST(coalesce(c.target, 7200) AS BIGINT) AS target
      FROM d LEFT JOIN c USING (user_id, summary_date))
SELECT user_id, summary_date AS date, total_duration AS seconds, target,
       least(100.0, total_duration * 100.0 / target) AS progress,
       CAST(greatest(0, target - total_duration) AS BIGINT) AS remaining
FROM t
"""
