"""Runnable streaming jobs over the input tables read as file streams.

Each job runs its stream until it has caught up with the table, closes it and
returns the final result.  Output and checkpoint folders go under a fresh
folder in the shared ``spark.checkpoint.dir``; pass ``out_dir`` to resume an
earlier run from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.session import run_dir
from cadence.streaming import ingest, messages, metering, rollups


def stream_ingest_heartbeats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest.stream_ingest_heartbeats(spark, data_dir, out_dir or run_dir(spark, "stream_ingest"))


def stream_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return rollups.stream_sessions(spark, data_dir, out_dir or run_dir(spark, "stream_sessions"))


def stream_daily_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return rollups.stream_daily_summaries(spark, data_dir, out_dir or run_dir(spark, "stream_daily"))


def stream_goal_progress(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return rollups.stream_goal_progress(spark, data_dir, out_dir or run_dir(spark, "stream_goals"))


def stream_presence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return messages.stream_presence(spark, data_dir, out_dir or run_dir(spark, "stream_presence"))


def stream_activity_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return messages.stream_activity_log(spark, data_dir, out_dir or run_dir(spark, "stream_activity"))


def stream_usage_metering(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return metering.stream_usage_metering(spark, data_dir, out_dir or run_dir(spark, "stream_usage"))
