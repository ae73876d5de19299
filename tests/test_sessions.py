"""Sessions, durations and the daily rollup against plain per-key DuckDB windows."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck

from cadence.operators.sessions import CODING_SESSIONS_SQL, DAILY_SUMMARIES_SQL, coding_sessions, daily_summaries
from cadence.operators.timeline import (
    HEARTBEAT_DURATIONS_SQL,
    HEARTBEAT_SESSION_LABELS_SQL,
    heartbeat_durations,
    heartbeat_session_labels,
)
from cadence.sources.heartbeats import DEDUPE_STORED_HEARTBEATS_SQL, clean_heartbeats, dedupe_stored_heartbeats


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_dedupe(spark, data_dir):
    h = clean_heartbeats(spark, data_dir)
    assert_same(dedupe_stored_heartbeats(h), duck(data_dir), DEDUPE_STORED_HEARTBEATS_SQL)


def test_durations(spark, data_dir):
    h = clean_heartbeats(spark, data_dir)
    assert_same(heartbeat_durations(h), duck(data_dir), HEARTBEAT_DURATIONS_SQL)


def test_session_labels(spark, data_dir):
    h = clean_heartbeats(spark, data_dir)
    assert_same(heartbeat_session_labels(h), duck(data_dir), HEARTBEAT_SESSION_LABELS_SQL)


def test_sessions_and_daily(spark, data_dir):
    s = coding_sessions(clean_heartbeats(spark, data_dir))
    con = duck(data_dir)
    assert_same(s, con, CODING_SESSIONS_SQL)
    assert_same(daily_summaries(s), con, DAILY_SUMMARIES_SQL)


def test_sessions_mid_scale(spark, mid_dir):
    s = coding_sessions(clean_heartbeats(spark, mid_dir))
    assert_same(s, duck(mid_dir), CODING_SESSIONS_SQL)
