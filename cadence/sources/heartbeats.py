"""Stored heartbeats: typed read, timestamp, and removal of resent copies.

Editors resend heartbeats; a resend equals the original in every field except
its id and arrival time.  Copies are rows equal in
``(user_id, ts, entity, type, category, project, branch, is_write)`` (nulls
equal, text exact); the lowest ``heartbeat_id`` is kept.  The cleaned table --
called H throughout -- feeds every heartbeat-level report.

Partitioning: the cleaned table is hash-partitioned on
``(user_id, project_key, hour_bucket)``.  That one shuffle serves both the
de-duplication (whose key determines all three columns) and the per-key
timeline windows downstream (``cadence.operators.timeline``), and it spreads a
single very active account over one task per hour of activity instead of one
task overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.text import or_unknown
from cadence.functions.time import TimeRange, ts_from_epoch_seconds
from cadence.sources.tables import read_table

DEDUPE_KEY = ("user_id", "ts", "entity", "type", "category", "project", "branch", "is_write")

# Columns of the cleaned heartbeat table as reports see it.
CLEAN_COLUMNS = (
    "heartbeat_id", "user_id", "ts", "entity", "type", "category", "project", "branch",
    "language", "dependencies", "is_write", "lines", "machine_name", "editor", "os", "created_at",
)

BUCKET_SECONDS = 3600


def hour_bucket(ts: Column, bucket_seconds: int = BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds)).cast("long")


def with_keys(df: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``ts`` (from epoch ``time`` if needed), ``project_key`` and ``hour_bucket``."""
    if "ts" not in df.columns:
        df = df.withColumn("ts", ts_from_epoch_seconds(F.col("time")))
    return (df.withColumn("project_key", or_unknown(F.col("project")))
              .withColumn("hour_bucket", hour_bucket(F.col("ts"), bucket_seconds)))


def prune_time(raw: DataFrame, time_range: TimeRange | None, after_seconds: float = 0.0) -> DataFrame:
    """Prune raw rows at the scan with loose bounds on the epoch ``time`` column.

    ``after_seconds`` widens the upper bound (e.g. by the session gap, so the
    heartbeat following the range's last one is still read).
    """
    if time_range is None or time_range.from_signup:
        return raw
    lo, hi = time_range.epoch_bounds()
    if lo is not None:
        raw = raw.where(F.col("time") >= F.lit(lo))
    if hi is not None:
        raw = raw.where(F.col("time") <= F.lit(hi + after_seconds))
    return raw


def dedupe_heartbeats(rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Keep one row per copy group: the lowest ``heartbeat_id``.

    ``rows`` needs the key columns, ``heartbeat_id``, ``project_key`` and
    ``hour_bucket`` (see ``with_keys``).  When ``existing`` (already stored,
    cleaned rows) is given, rows that copy a stored row are dropped too.
    """
    part = rows.repartition("user_id", "project_key", "hour_bucket")
    w = Window.partitionBy("user_id", "project_key", "hour_bucket", *DEDUPE_KEY).orderBy("heartbeat_id")
    kept = part.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")
    if existing is not None:
        cond = [kept[c].eqNullSafe(existing[c]) for c in DEDUPE_KEY]
        kept = kept.join(existing.select(*DEDUPE_KEY), on=cond, how="left_anti")
    return kept


def clean_heartbeats(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None,
                     after_seconds: float = 0.0, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """H: the de-duplicated stored heartbeats with ``ts``, ``project_key`` and ``hour_bucket``.

    With ``time_range`` the scan is pruned to rows that can matter (the range,
    widened by ``after_seconds`` at the end); the exact range filter is the
    caller's, since neighbours just outside a range affect durations.
    De-duplicating a pruned slice is exact because copies share ``ts``.
    """
    raw = prune_time(read_table(spark, data_dir, "heartbeats"), time_range, after_seconds)
    return dedupe_heartbeats(with_keys(raw, bucket_seconds))


def dedupe_stored_heartbeats(h: DataFrame) -> DataFrame:
    """The cleaned heartbeat table in its published column layout."""
    return h.select(*CLEAN_COLUMNS)


# DuckDB statement of the cleaned table over a ``heartbeats`` view, used by the
# tests as an independent statement of the de-duplication rule.
CLEAN_HEARTBEATS_SQL = """
SELECT * EXCLUDE (copy_rank) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY user_id, ts, entity, type, category, project, branch, is_write
           ORDER BY heartbeat_id) AS copy_rank
  FROM (SELECT *, make_timestamp(CAST(floor(round(time * 1000000) / 1000) AS BIGINT) * 1000) AS ts
        FROM heartbeats))
WHERE copy_rank = 1
"""

DEDUPE_STORED_HEARTBEATS_SQL = f"""
SELECT heartbeat_id, user_id, ts, entity, type, category, project, branch, language, dependencies,
       is_write, lines, machine_name, editor, os, created_at
FROM ({CLEAN_HEARTBEATS_SQL})
"""
