"""Repair, audit, export, pseudonyms and latency on made-up rows and against DuckDB statements."""

from __future__ import annotations

import hashlib
import hmac
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F
from rows import cleaned, heartbeat, raw_heartbeats

from cadence.operators import usage
from cadence.operators.accounts import export_activity
from cadence.operators.billing import PLAN_HISTORY_SQL
from cadence.operators.constraints import CHECK_CONSTRAINTS_SQL
from cadence.operators.couplings import FILES_EDITED_TOGETHER_SQL
from cadence.operators.languages import REPAIR_LANGUAGES_SQL, repair_languages
from cadence.operators.pseudonyms import pseudonym
from cadence.operators.stats import ACTIVITY_ANOMALIES_SQL, CUSTOM_REPORTS_SQL, SESSION_LANGUAGE_BREAKDOWN_SQL
from cadence.plans import accounts, activity, jobs, records


@pytest.mark.parametrize("job, sql", [
    (records.repair_languages, REPAIR_LANGUAGES_SQL), (records.check_constraints, CHECK_CONSTRAINTS_SQL),
    (accounts.plan_history, PLAN_HISTORY_SQL), (activity.activity_anomalies, ACTIVITY_ANOMALIES_SQL),
    (activity.files_edited_together, FILES_EDITED_TOGETHER_SQL), (activity.session_language_breakdown, SESSION_LANGUAGE_BREAKDOWN_SQL), (activity.custom_reports, CUSTOM_REPORTS_SQL)])
def test_jobs_equal_their_statements(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same(job(spark, folder), duck(folder), sql)


def test_language_rules(spark):
    given = [("a.py", "python"), ("b.py", "Python "), ("c.py", "Python"), ("x/d.PY", None), ("e.py", "  "), ("v1.2/Makefile", None), ("f.", None),
             ("g.h", "C"), ("i.h", "B"), ("j.h", ""), ("k.zz", None)]
    rows = [heartbeat(i, i, entity=e, language=lang) for i, (e, lang) in enumerate(given)] + [heartbeat(99, 99, entity="m.py", language=None, type="app")]
    got = {r.heartbeat_id: (r.language, r.filled) for r in repair_languages(cleaned(spark, rows)).collect()}
    wanted = [("Python", False)] * 3 + [("Python", True)] * 2 + [(None, False)] * 2 + [("C", False), ("B", False), ("B", True), (None, False)]
    assert got == dict(enumerate(wanted)) | {99: (None, False)}


def test_pseudonyms(spark, small_dir):
    rows = spark.createDataFrame([("a",), ("a ",), ("é",), (None,)], "v string")
    for secret in (b"made up", b"x" * 100):
        got = {r.v: r.k for r in rows.select("v", pseudonym(F.col("v"), "file", secret).alias("k")).collect()}
        assert got == {v: v and hmac.new(secret, f"file:{v}".encode(), hashlib.sha256).hexdigest() for v in ("a", "a ", "é", None)}
    once, again, other = (records.anonymize_heartbeats(spark, small_dir, s) for s in (b"1", b"1", b"2"))
    assert once.exceptAll(again).isEmpty() and once.join(other, "user_key").isEmpty()
    per_file = Counter(r["count"] for r in activity.dedupe_stored_heartbeats(spark, small_dir).groupBy("user_id", "project", "entity").count().collect())
    assert Counter(r["count"] for r in once.groupBy("user_key", "project_key", "entity_key").count().collect()) == per_file


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_exports_read_back_equal(spark, scratch, fmt):
    base = tempfile.mkdtemp(dir=scratch)
    odd = [None, "", " ", "a,b", 'say "hi"', "two\nlines", "cr\rlf\r\n", "blank ", "\\", '\\"', "\\N", "null", '""', "é😀", "#x", "p/" * 900, "\t"]
    rows = [heartbeat(i, i + 0.123456, user=1 + i % 3, entity=text or "", branch=text, language=text, created_at=datetime(2024, 3, 1, 0, 0, 0, i)) for i, text in enumerate(odd)]
    raw_heartbeats(spark, rows).write.parquet(f"{base}/a/heartbeats.parquet")
    for n, free in enumerate((3, 2)):
        spark.createDataFrame([(u, "FREE" if u == free else "PRO") for u in (1, 2, 3)], "user_id long, tier string").write.parquet(f"{base}/u{n}/users.parquet")
        raw_heartbeats(spark, rows).write.parquet(f"{base}/u{n}/heartbeats.parquet")
        got = records.export_heartbeats(spark, f"{base}/u{n}", fmt, f"{base}/out")
        wanted = raw_heartbeats(spark, rows).where(f"user_id <> {free}")
        assert got.columns == wanted.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, wanted.collect()))


def test_export_writes_one_file_per_user(spark, scratch):
    path = f"{tempfile.mkdtemp(dir=scratch)}/export"
    daily = spark.range(60).select((F.col("id") % 3).alias("user_id"), F.date_add(F.lit("2024-05-01").cast("date"), F.col("id").cast("int")).alias("summary_date"),
                                   F.col("id").alias("total_duration")).repartition(6)
    users = spark.createDataFrame([(0, "PRO"), (1, "TEAM"), (2, "FREE")], "user_id long, tier string")
    got = export_activity(daily, users, path)
    written = spark.read.parquet(path)
    assert len(written.inputFiles()) == 2
    assert sorted(map(tuple, written.select(*got.columns).collect())) == sorted(map(tuple, got.collect())) and got.count() == 40


def test_request_latency(spark):
    r, start = random.Random(1), datetime(2024, 5, 1, 12)
    latencies = {"api": [r.choice((5, 5, 499, 500, r.randrange(10**6))) for _ in range(20_000)], "ai": [700], "few": [1, 2, 3, 4], "none": []}
    rows = [(start, start + timedelta(milliseconds=ms), f" {kind.upper()} ") for kind, own in latencies.items() for ms in own] + [(start, None, k) for k in latencies]
    got = usage.request_latency(spark.createDataFrame(rows, "ts timestamp, finished_at timestamp, limit_type string").repartition(20)).collect()
    assert len(got) == 4
    for row in got:
        own = sorted(latencies[row.type])
        assert (row.requests, row.dropped, row.slow) == (len(own) + 1, 1, sum(ms >= 500 for ms in own))
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            if not own:
                assert value is None
                continue
            slack = 1 + len(own) / 1000
            low, high = sum(ms < value for ms in own) + 1, sum(ms <= value for ms in own)
            assert low <= q * len(own) + slack and high >= q * len(own) - slack


def test_weekly_reports(spark, scratch):
    base, day = tempfile.mkdtemp(dir=scratch), 86_400
    spark.createDataFrame([(u, f"u{u}") for u in range(1, 6)], "user_id long, username string").write.parquet(f"{base}/users.parquet")
    edits = [(1, '{"weeklyReport": false}'), (2, '{"weeklyReport": "false"}'), (3, '{"weeklyReport": false}'), (3, '{"email": true}')]
    patches = [(i, u, "preferences", f'{{"notifications": {doc}}}') for i, (u, doc) in enumerate(edits)] + [(9, 2, "preferences", '{"goals": {"weekly": 600}}')]
    spark.createDataFrame(patches, "seq long, user_id long, kind string, patch string").write.parquet(f"{base}/user_patches.parquet")
    # times count from 2024-03-01; the report covers 2024-03-04 up to 2024-03-11
    rows = [heartbeat(1, 3 * day - 60, user=2), heartbeat(2, 3 * day + 60, user=2), heartbeat(3, 4 * day, user=2, project="b", language="Go"),
            heartbeat(4, 4 * day + 600, user=2, project="b", language=None), heartbeat(5, 5 * day, user=2, project="a"), heartbeat(6, 5 * day + 600, user=2, project="a")]
    raw_heartbeats(spark, rows).write.parquet(f"{base}/heartbeats.parquet")
    for _ in range(2):
        got = {r.user_id: tuple(r)[1:] for r in jobs.weekly_reports(spark, base, "2024-03-11", f"{base}/out").collect()}
        nothing = (0, 0, 0, None, None, False)
        assert got == {2: (1200, 120, 2, "a", "Go", True), 3: nothing, 4: nothing, 5: nothing}
    jobs.weekly_reports(spark, base, "2024-03-18", f"{base}/out")
    assert sorted(map(str, jobs.PublishedTables(spark, f"{base}/out").days("reports"))) == ["2024-03-04", "2024-03-11"]


def test_erasing_users(spark, odd_dir, scratch):
    import duckdb

    base = tempfile.mkdtemp(dir=scratch)
    counts = {r.table_name: (r.removed, r.kept) for r in records.erase_users(spark, odd_dir, (7, 12), base).collect()}
    assert len(counts) == 10
    theirs = f"SELECT project_id FROM '{odd_dir}/projects.parquet' WHERE owner_id IN (7, 12)"
    for name, (removed, kept) in counts.items():
        rule = {"projects": "owner_id IN (7, 12)", "work_items": f"project_id IN ({theirs})",
                "project_members": f"user_id IN (7, 12) OR project_id IN ({theirs})"}.get(name, "user_id IN (7, 12)")
        table = f"'{odd_dir}/{name}.parquet'"
        total, gone = duckdb.sql(f"SELECT count(*), count(*) FILTER (WHERE {rule}) FROM {table}").fetchall()[0]
        assert (removed, kept) == (gone, total - gone)


def test_forecast_beats_the_recent_mean(spark, mid_dir, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    got = jobs.activity_forecast(spark, mid_dir, out_dir=base)
    week = F.date_trunc("week", "summary_date").cast("date")
    actual = activity.daily_summaries(spark, mid_dir).groupBy("user_id", week.alias("week_start")).agg(F.sum("total_duration").alias("actual"))
    recent = actual.where("week_start >= '2024-05-06' and week_start < '2024-06-03'").groupBy("user_id").agg((F.sum("actual") / 4).alias("recent"))
    both = got.join(actual, ["user_id", "week_start"], "left").join(recent, "user_id", "left").na.fill(0)
    own, plain = both.agg(F.sqrt(F.avg((F.col("predicted_seconds") - F.col("actual")) ** 2)), F.sqrt(F.avg((F.col("recent") - F.col("actual")) ** 2))).first()
    assert own < plain and got.where("predicted_seconds is null or predicted_seconds < 0").isEmpty()
    assert got.count() == 4 * got.select("user_id").distinct().count() >= 100
    assert spark.read.parquet(f"{base}/*/error").count() == 2
