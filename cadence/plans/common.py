"""Shared inputs of the runnable jobs: cleaned heartbeats, durations, sessions.

Jobs take ``(spark, data_dir, **parameters)``; ``data_dir`` is a folder of
Parquet tables (see ``cadence.sources.tables``).  By default, reports end
at ``AS_OF`` and cover ``JUNE`` (the last month of the data).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.time import UTC, TimeRange
from cadence.operators.sessions import coding_sessions, daily_summaries
from cadence.operators.timeline import SESSION_GAP_SECONDS, durations_from_stored
from cadence.sources.heartbeats import clean_heartbeats, prune_time, with_keys
from cadence.sources.tables import read_table

AS_OF = datetime(2024, 7, 1, tzinfo=UTC)
JUNE = TimeRange.between("2024-06-01", "2024-07-01", end_inclusive=False)
JUNE_DAYS = TimeRange.dates("2024-06-01", "2024-06-30")


def heartbeats(spark: SparkSession, data_dir: str, time_range: TimeRange | None = None) -> DataFrame:
    """H restricted to ``time_range`` (all of it when None)."""
    h = clean_heartbeats(spark, data_dir, time_range)
    if time_range is not None:
        h = h.where(time_range.contains(F.col("ts")))
    return h


def heartbeats_with_durations(spark: SparkSession, data_dir: str,
                              time_range: TimeRange | None = None,
                              gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """H in range with each heartbeat's ``duration``.

    A heartbeat's duration depends only on the next heartbeat of its key, so
    the scan reads the range plus ``gap_seconds`` after it, not the whole table,
    and cleaning and durations share one shuffle.
    """
    raw = prune_time(read_table(spark, data_dir, "heartbeats"), time_range, after_seconds=gap_seconds)
    hd = durations_from_stored(with_keys(raw), gap_seconds)
    if time_range is not None:
        hd = hd.where(time_range.contains(F.col("ts")))
    return hd


def sessions(spark: SparkSession, data_dir: str, since: datetime | None = None,
             gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of the cleaned heartbeat table; with ``since``, those that start then or later.

    Whether a heartbeat starts a session depends on those at most ``gap_seconds`` before it,
    so the scan leaves out all older ones.  It has no upper bound, as sessions may go on.
    """
    if since is None:
        return coding_sessions(clean_heartbeats(spark, data_dir), gap_seconds)
    read = TimeRange(since - timedelta(seconds=gap_seconds), None)
    return coding_sessions(clean_heartbeats(spark, data_dir, read), gap_seconds).where(F.col("start_time") >= F.lit(since))


def daily(spark: SparkSession, data_dir: str, since: datetime | None = None) -> DataFrame:
    """Daily summaries of the cleaned heartbeat table; with ``since``, complete for days that begin then or later."""
    return daily_summaries(sessions(spark, data_dir, since))
