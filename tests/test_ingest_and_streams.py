"""Payload ingest, incremental merging and streams, each checked against the batch result."""

from __future__ import annotations

import json
import random
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from rows import ORIGIN, cleaned, heartbeat, raw_heartbeats

from cadence.operators import usage
from cadence.operators.sessions import coding_sessions, daily_summaries
from cadence.sources import payloads as payload_source
from cadence.streaming import ingest, messages, metering, rollups

T0 = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def _hb(**kw):
    base = {"time": ORIGIN + 10, "entity": "src/a.py", "type": "file", "category": "coding", "project": "p",
            "branch": "main", "language": "Go", "is_write": True, "lines": 10, "project_root_count": 1}
    base.update(kw)
    return base


def _payloads(spark):
    # Made-up request bodies for the test, covering every body form and reject reason.
    bodies = [
        (1, 1, json.dumps([_hb(), _hb(time=ORIGIN + 20, dependencies=["a", " b", ""])])),
        (2, 1, json.dumps(_hb(time=ORIGIN + 30, dependencies="x, y,,"))),
        (3, 1, json.dumps({"Heartbeats": [_hb(time="2024-03-01T00:01:00.123456Z")]})),
        (4, 1, "[]"),
        (5, 1, ""),
        (6, 1, '[{"time": 1709251200, "entity": "trunc'),
        (7, 99, json.dumps([_hb(time=ORIGIN + 40)])),
        (8, 1, json.dumps([{k: v for k, v in _hb().items() if k != "time"}, _hb(entity=""),
                           {k: v for k, v in _hb().items() if k != "lines"},
                           {k: v for k, v in _hb().items() if k != "project_root_count"},
                           _hb(time="not a time")])),
        (9, 1, json.dumps([_hb()])),
        (9, 1, json.dumps([_hb()])),
        (10, 1, "null"),
    ]
    rows = [(rid, uid, T0 + timedelta(minutes=i), body) for i, (rid, uid, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, user_id long, received_at timestamp, body string")


def _users(spark):
    return spark.createDataFrame([(1, "FREE")], "user_id long, tier string")


def test_validation_reasons(spark):
    v = payload_source.validate_payload_heartbeats(_payloads(spark), _users(spark)).collect()
    got = {(r.request_id, r.position): r.reason for r in v}
    assert got[(1, 0)] is None and got[(1, 1)] is None and got[(2, 0)] is None and got[(3, 0)] is None
    assert got[(4, None)] == got[(5, None)] == got[(6, None)] == got[(10, None)] == "empty_body"
    assert got[(7, 0)] == "unknown_user"
    assert [got[(8, i)] for i in range(5)] == ["missing_time", "missing_entity", "missing_lines",
                                               "missing_root_count", "missing_time"]
    assert sum(1 for r in v if r.request_id == 9) == 1


def test_normalized_rows_and_lowest_copy_kept(spark):
    accepted, _ = payload_source.accepted_heartbeats(_payloads(spark), _users(spark))
    rows = {(r.request_id, r.position): r for r in accepted.collect()}
    # request 9 repeats the first heartbeat of request 1, which has the lower id
    assert (9, 0) not in rows and (1, 0) in rows
    assert rows[(1, 1)].dependencies == ["a", "b"] and rows[(2, 0)].dependencies == ["x", "y"]
    assert rows[(3, 0)].ts == datetime(2024, 3, 1, 0, 1, 0, 123000)


def test_replay_appends_nothing(spark, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    first = payload_source.ingest_payloads(spark, _payloads(spark), _users(spark), f"{base}/hb", f"{base}/q")
    n1 = first.count()
    again = payload_source.ingest_payloads(spark, _payloads(spark), _users(spark), f"{base}/hb", f"{base}/q")
    assert n1 == 4 and again.count() == 0
    assert spark.read.parquet(f"{base}/hb").count() == 4
    assert spark.read.parquet(f"{base}/q").count() == 10


def test_stream_ingest_restart_equals_batch(spark, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    data = f"{base}/data"
    p = _payloads(spark)
    _users(spark).write.parquet(f"{data}/users.parquet")
    p.where("request_id <= 3").coalesce(1).write.parquet(f"{data}/payloads.parquet")
    out = f"{base}/out"
    ingest.stream_ingest_heartbeats(spark, data, out, max_files_per_trigger=1)
    p.where("request_id > 3").coalesce(1).write.mode("append").parquet(f"{data}/payloads.parquet")
    streamed = ingest.stream_ingest_heartbeats(spark, data, out, max_files_per_trigger=1)
    batch, _ = payload_source.accepted_heartbeats(p, _users(spark))
    cols = list(payload_source.OUTPUT_COLUMNS)
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


def _random_rows(seed: int, n: int = 60):
    rnd = random.Random(seed)
    rows, t = [], 0.0
    for i in range(n):
        t += rnd.choice([30, 300, 899.999, 900, 900.001, 4000, 20000])
        user = rnd.choice([1, 2])
        rows.append(heartbeat(i, t, user=user, project=rnd.choice(["p", None, "q"]),
                              language=rnd.choice(["Go", None, "", "go"]), branch=rnd.choice(["main", None])))
    return rows


def test_stream_rollup_restart_equals_batch(spark, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    data = f"{base}/data"
    rows = _random_rows(3) + [dict(heartbeat(1000, 30), heartbeat_id=1000)]  # a resent copy
    raw = raw_heartbeats(spark, rows)
    raw.where("heartbeat_id < 30").coalesce(1).write.parquet(f"{data}/heartbeats.parquet")
    raw.where("heartbeat_id >= 30 and heartbeat_id < 45").coalesce(1).write.mode("append") \
        .parquet(f"{data}/heartbeats.parquet")
    out = f"{base}/out"
    rollups.stream_daily_summaries(spark, data, out, max_files_per_trigger=1)
    raw.where("heartbeat_id >= 45").coalesce(1).write.mode("append").parquet(f"{data}/heartbeats.parquet")
    got = rollups.stream_daily_summaries(spark, data, out, max_files_per_trigger=1)
    want = daily_summaries(coding_sessions(cleaned(spark, rows)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_sessions_emit_each_session_once(spark, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    data = f"{base}/data"
    rows = _random_rows(4)
    raw = raw_heartbeats(spark, rows)
    for lo, hi in ((0, 20), (20, 40), (40, 60)):
        raw.where(f"heartbeat_id >= {lo} and heartbeat_id < {hi}").coalesce(1).write.mode("append") \
            .parquet(f"{data}/heartbeats.parquet")
    got = rollups.stream_sessions(spark, data, f"{base}/out", max_files_per_trigger=1)
    want = coding_sessions(cleaned(spark, rows))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_presence_stream_equals_window_statement(spark, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    data = f"{base}/data"
    # Made-up live-channel messages for the test.
    msgs = [(1, 0, '{"type": "activity", "entity": "a.py", "action": "save"}'),
            (1, 0, '{"type": "activity", "entity": "a.py", "action": "save"}'),
            (1, 120, '{"type": "ping"}'),
            (1, 2000, '{"type": "collaboration", "entity": "b.py"}'),
            (1, 2100, '{"type": "presence", "status": "idle"}'),
            (1, 2200, '{"type": "presence", "status": "away"}'),
            (1, 3000, 'not json'),
            (1, 3100, '{"type": "activity", "entity": "c.py"}'),
            (1, 3200, '{"type": "activity", "entity": "c.py"}'),
            (2, 50, '{"type": "presence", "status": "offline"}'),
            (2, 400, '{}')]
    df = spark.createDataFrame([(u, T0 + timedelta(seconds=s), b) for u, s, b in msgs],
                               "user_id long, ts timestamp, body string")
    df.coalesce(1).write.parquet(f"{data}/messages.parquet")
    got = messages.stream_presence(spark, data, f"{base}/out")
    want = messages.presence_changes(df)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    statuses = [r.status for r in sorted(want.where("user_id = 1").collect(), key=lambda r: r.ts)]
    assert statuses == ["active", "idle", "offline", "active", "idle", "active", "idle", "offline"]
    log = messages.stream_activity_log(spark, data, f"{base}/log")
    assert log.count() == 4


def test_stream_metering_equals_batch(spark, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    data = f"{base}/data"
    users = spark.createDataFrame([(1, "FREE"), (2, "ENTERPRISE")], "user_id long, tier string")
    users.write.parquet(f"{data}/users.parquet")
    reqs = spark.createDataFrame(
        [(i, 1 + i % 2, T0 + timedelta(minutes=i), "aiRequestsPerDay" if i % 3 else "apiRequestsPerDay", 10, 1)
         for i in range(40)],
        "request_id long, user_id long, ts timestamp, limit_type string, bytes long, ai_minutes long")
    for lo, hi in ((0, 15), (15, 40)):
        reqs.where(f"request_id >= {lo} and request_id < {hi}").coalesce(1).write.mode("append") \
            .parquet(f"{data}/requests.parquet")
    got = metering.stream_usage_metering(spark, data, f"{base}/out", max_files_per_trigger=1)
    want = usage.meter_requests(reqs, users)
    cols = ["request_id", "n", "limit", "admitted"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    assert got.where(F.col("admitted") == F.lit(False)).count() > 0
