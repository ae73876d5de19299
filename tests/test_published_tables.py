"""Tables that are published together: batches stopped anywhere and run again, retries, days that empty."""

from __future__ import annotations

import json
import random
import tempfile
from datetime import timedelta

import pytest
from rows import ORIGIN, heartbeat, raw_heartbeats
from test_ingest_and_streams import T0, _hb, _users

from cadence.operators.sessions import coding_sessions, daily_summaries
from cadence.sources import payloads as payload_source
from cadence.streaming import ingest, rollups


class Stopped(Exception):
    pass


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_a_day_that_empties_leaves_the_goals_too(spark, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    data, day = f"{base}/data", 86_400
    spark.createDataFrame([(1, 1, "day", "seconds", 60, None, None)],
                          "user_id long, goal_id long, period string, unit string, target long, start_date date, end_date date").write.parquet(f"{data}/goals.parquet")
    # a session just after midnight is found to have begun the day before
    for part in ([heartbeat(1, day + 300), heartbeat(2, day + 400)], [heartbeat(3, day - 300)]):
        raw_heartbeats(spark, part).coalesce(1).write.mode("append").parquet(f"{data}/heartbeats.parquet")
        got = rollups.stream_goal_progress(spark, data, f"{base}/out").collect()
        assert len(got) == 1
    assert (str(got[0].date), got[0].seconds, got[0].progress) == ("2024-03-01", 700, 100.0)


def test_retries_across_micro_batches(spark, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    data = f"{base}/data"
    # made-up request bodies: the retry of request 5 is longer, request 3 holds a copy with a lower id
    bodies = [(5, [_hb(), _hb(entity="")]), (6, [_hb(time=ORIGIN + 60)]), (5, [_hb(), _hb(entity=""), _hb(time=ORIGIN + 90)]), (3, [_hb(time=ORIGIN + 60), _hb(lines=None)])]
    sent = spark.createDataFrame([(r, 1, T0 + timedelta(hours=i), json.dumps(b)) for i, (r, b) in enumerate(bodies)],
                                 "request_id long, user_id long, received_at timestamp, body string")
    _users(spark).write.parquet(f"{data}/users.parquet")
    for i in range(4):
        sent.where(sent.received_at == T0 + timedelta(hours=i)).coalesce(1).write.mode("append").parquet(f"{data}/payloads.parquet")
        got = ingest.stream_ingest_heartbeats(spark, data, f"{base}/out")
    accepted, rejected = payload_source.accepted_heartbeats(sent, _users(spark))
    assert rows_of(got) == rows_of(accepted.select(*got.columns)) and got.count() == 2
    assert rows_of(ingest.rejected_heartbeats(spark, f"{base}/out")) == rows_of(rejected)
