"""Table-writing jobs: ingest, the main sessionize job, incremental rollup,
the insights dashboard workload and the scheduled leaderboard refresh.

Outputs go under a folder in the shared ``spark.checkpoint.dir`` unless a path
is given.  Writes of whole tables use overwrite, so reruns replace rather
than add.  Tables that batches update are published together (see
``PublishedTables``): only the days a batch touches are written.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.time import TimeRange, instant, named_range, utc_date
from cadence.operators import accounts, dashboard, leaderboards, projects, rollup, stats, weekly_forecast
from cadence.operators.sessions import coding_sessions, daily_summaries
from cadence.plans.common import AS_OF, JUNE, heartbeats_with_durations, sessions
from cadence.plans.published import PublishedTables
from cadence.plans.rollup_store import RollupStore, partitioned_write
from cadence.session import run_dir
from cadence.sources import payloads as payload_source
from cadence.sources.heartbeats import clean_heartbeats, with_keys
from cadence.sources.tables import Tables


# ------------------------------------------------------------ ingest


def validate_payload_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every heartbeat object in the raw payloads with one reason code."""
    t = Tables(spark, data_dir)
    return payload_source.validate_payload_heartbeats(t.payloads, t.users)


def ingest_heartbeat_payloads(spark: SparkSession, data_dir: str, store_path: str | None = None,
                              quarantine_path: str | None = None) -> DataFrame:
    """Ingest raw payloads into a heartbeat store (partitioned by UTC date), rejects quarantined.

    Returns the heartbeats appended by this run; replaying the same payloads
    into the same store appends nothing.
    """
    base = run_dir(spark, "ingest")
    t = Tables(spark, data_dir)
    return payload_source.ingest_payloads(spark, t.payloads, t.users, store_path or f"{base}/heartbeats",
                                          quarantine_path or f"{base}/quarantine")


def ingest_and_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw request bodies to stored heartbeats, sessions and daily summaries in one job.

    All tables are published together under ``out_dir`` (``heartbeats``, ``rejected``,
    ``sessions`` and ``daily_summaries``, by UTC day).  Later runs add only requests not seen
    before; when there are none, nothing is written.  Returns the daily summaries.
    """
    t = Tables(spark, data_dir)
    store = RollupStore(spark, out_dir or run_dir(spark, "ingest_rollup"), id_type="struct<request_id:bigint,position:int>")
    tables = store.tables
    known = tables.read("requests", payload_source.REQUEST_SCHEMA)
    requests = payload_source.unique_requests(t.payloads).join(known, "request_id", "left_anti")
    rows = payload_source.explode_payloads(requests, t.users).withColumn("heartbeat_id", F.struct("request_id", "position"))

    def with_heartbeats(fresh: DataFrame) -> dict:
        tables.write("heartbeats", fresh.select(*payload_source.OUTPUT_COLUMNS, utc_date(F.col("ts")).alias("date")))
        tables.write("rejected", rows.where("reason is not null").select(
            "request_id", "position", "user_id", "reason", F.current_date().alias("date")))
        tables.write("requests", requests.select("request_id", utc_date(F.col("received_at")).alias("date")))
        return {}

    if not requests.isEmpty():
        batch = 0 if tables.batch is None else tables.batch + 1
        store.apply(batch, heartbeats=with_keys(rows.where("reason is null")), more=with_heartbeats)
    return store.daily()


# ------------------------------------------------------------ sessions and summaries


def sessionize_heartbeats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The main batch job: clean heartbeats, build sessions and daily summaries for all
    users, write both tables (daily summaries partitioned by date), return the sessions.

    Rerunning overwrites both tables, so the result is the same.
    """
    out = out_dir or run_dir(spark, "sessionize")
    s = coding_sessions(clean_heartbeats(spark, data_dir))
    s.write.mode("overwrite").parquet(f"{out}/sessions")
    stored = spark.read.parquet(f"{out}/sessions")
    partitioned_write(daily_summaries(stored), "summary_date").parquet(f"{out}/daily_summaries")
    return stored


def incremental_rollup(spark: SparkSession, data_dir: str, cutoff: str = "2024-04-01",
                       out_dir: str | None = None) -> DataFrame:
    """Fold late heartbeats into stored sessions and daily summaries, one UTC arrival
    day per batch, in order; returns the final daily summaries.

    The first batch holds the cleaned heartbeats that arrived before ``cutoff``.
    Every batch is sessionized on its own up front, in one pass; then each
    batch is merged into the store (see ``RollupStore.apply``), which reads and
    replaces only the touched days and publishes both tables at once.
    """
    out = out_dir or run_dir(spark, "incremental")
    store = RollupStore(spark, out)
    cut = F.lit(instant(cutoff))
    arrival = F.when(F.col("created_at") < cut, utc_date(cut - F.expr("INTERVAL 1 DAY"))).otherwise(utc_date(F.col("created_at")))
    h = clean_heartbeats(spark, data_dir).withColumn("arrival", arrival)
    partitioned_write(rollup.session_state(h, batch="arrival"), "arrival").parquet(f"{out}/batches")
    batches = spark.read.parquet(f"{out}/batches")
    days = [r[0] for r in batches.select("arrival").distinct().orderBy("arrival").collect()]
    for i, day in enumerate(days):
        store.apply(i, batch_state=batches.where(F.col("arrival") == F.lit(day)).drop("arrival"))
    return store.daily()


# ------------------------------------------------------------ workloads


def insights_dashboard(spark: SparkSession, data_dir: str, time_range: TimeRange = JUNE,
                       out_dir: str | None = None) -> DataFrame:
    """The whole insights dashboard for all users over one range, in one job.

    One cleaned, duration-annotated slice (the range plus the preceding period
    used for comparisons) is cached and shared by every output; the companion
    tables are written and the overview is returned.
    """
    out = out_dir or run_dir(spark, "insights_dashboard")
    t = Tables(spark, data_dir)
    r = time_range.half_open()
    prev = r.previous()
    both = TimeRange(prev.start, r.end, False)
    shared = heartbeats_with_durations(spark, data_dir, both).persist()
    hd = shared.where(r.contains(F.col("ts")))
    resolved = projects.resolve_projects(hd, t.projects, t.project_members)
    dashboard.language_stats(hd).write.mode("overwrite").parquet(f"{out}/language_stats")
    dashboard.project_stats(resolved, t.projects).write.mode("overwrite").parquet(f"{out}/project_stats")
    dashboard.editor_stats(hd).write.mode("overwrite").parquet(f"{out}/editor_stats")
    dashboard.weekly_line_trend(hd).write.mode("overwrite").parquet(f"{out}/weekly_line_trend")
    dashboard.period_comparison(shared, r, prev).write.mode("overwrite").parquet(f"{out}/period_comparison")
    overview = dashboard.coding_overview(dashboard.daily_breakdown(hd))
    overview.write.mode("overwrite").parquet(f"{out}/coding_overview")
    shared.unpersist()
    return spark.read.parquet(f"{out}/coding_overview")


WEEKLY_REPORT_SCHEMA = ("user_id long, seconds long, previous_seconds long, active_days long, top_project string, top_language string, "
                        "goal_met boolean, date date")


def weekly_reports(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Last week's report for every user who has not switched weekly reports off.

    With an ``out_dir``, a rerun replaces the week's reports there and keeps other weeks.
    """
    t, end = Tables(spark, data_dir), instant(as_of)
    documents = accounts.preference_documents(t.users, t.user_patches)
    reports = stats.weekly_reports(sessions(spark, data_dir, end - timedelta(days=14)), documents, accounts.effective_preferences(documents), end)
    week = (end - timedelta(days=7)).date()
    tables = PublishedTables(spark, out_dir or run_dir(spark, "weekly_reports"))
    tables.write("reports", reports.withColumn("date", F.lit(week)), [week])
    tables.publish(0 if tables.batch is None else tables.batch + 1)
    return tables.read("reports", WEEKLY_REPORT_SCHEMA, [week]).drop("date")


def activity_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2024-06-03", out_dir: str | None = None) -> DataFrame:
    """Every user's weekly coding seconds for the four weeks from ``cutoff``, a Monday.

    Writes the trained ``model`` and its ``error`` on the last four weeks before the cutoff,
    which it was not trained on, beside that of a plain recent mean.
    """
    out, end = f"{out_dir or run_dir(spark, 'forecast')}/{uuid.uuid4().hex}", instant(cutoff)
    h = clean_heartbeats(spark, data_dir, TimeRange(None, end, False)).where(F.col("ts") < F.lit(end))
    weekly_forecast.examples(daily_summaries(coding_sessions(h)), end.date()).write.parquet(f"{out}/examples")
    rows = spark.read.parquet(f"{out}/examples")
    weekly_forecast.held_out_error(rows, end.date()).write.parquet(f"{out}/error")
    model = weekly_forecast.train(rows)
    model.save(f"{out}/model")
    return weekly_forecast.forecast(model, rows.where(F.col("week") == F.lit(end.date()))).drop("seconds")


REFRESH_RANGES = ("last_7_days", "last_30_days", "last_year")


def leaderboard_refresh(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Scheduled refresh: rebuild sessions and daily summaries, then publish one
    leaderboard table per standard range; returns their union with a range column."""
    out = out_dir or run_dir(spark, "leaderboard_refresh")
    sessionize_heartbeats(spark, data_dir, f"{out}/rollup")
    daily = spark.read.parquet(f"{out}/rollup/daily_summaries")
    users = Tables(spark, data_dir).users
    boards = []
    for name in REFRESH_RANGES:
        board = leaderboards.leaderboard(daily, users, named_range(name, as_of))
        board.write.mode("overwrite").parquet(f"{out}/leaderboard_{name}")
        boards.append(spark.read.parquet(f"{out}/leaderboard_{name}").select(F.lit(name).alias("range"), "*"))
    result = boards[0]
    for b in boards[1:]:
        result = result.unionByName(b)
    return result
