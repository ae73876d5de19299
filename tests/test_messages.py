"""The activity log and presence over several micro-batches (all messages are made up)."""

from __future__ import annotations

import random
import tempfile
from datetime import timedelta

from test_ingest_and_streams import T0

from cadence.streaming import messages

BODIES = ['{"type": "activity", "entity": "a.py", "action": "save"}', '{"type": "collaboration", "entity": "b.py"}', '{"type": "ping"}',
          *(f'{{"type": "presence", "status": "{s}"}}' for s in ("active", "idle", "offline", "away")), "{}", "not json", ""]


def _messages(spark, rows):
    return spark.createDataFrame([(u, T0 + timedelta(seconds=s), b) for u, s, b in rows], "user_id long, ts timestamp, body string")


def plain_presence(rows):
    """Each user's changes of status, message by message."""
    rank = {b: i for i, b in enumerate([BODIES[5], BODIES[4], BODIES[3], BODIES[0], BODIES[1]])}
    out = []
    for user in {r[0] for r in rows}:
        chosen = {}
        for _, s, b in (r for r in rows if r[0] == user and r[2] in rank):
            chosen[s] = min(chosen.get(s, 9), rank[b])
        points, times = [], [*sorted(chosen), 10**9]
        for s, following in zip(times, times[1:]):
            points.append((s, ("offline", "idle", "active", "active", "active")[chosen[s]]))
            if chosen[s] > 2:
                points += [(s + after, name) for after, name in ((300, "idle"), (900, "offline")) if s + after < following]
        out += [(user, T0.replace(tzinfo=None) + timedelta(seconds=s), name) for i, (s, name) in enumerate(points) if not i or points[i - 1][1] != name]
    return sorted(out)


def test_presence_over_several_micro_batches(spark, scratch):
    r, base = random.Random(2), tempfile.mkdtemp(dir=scratch)
    rows = sorted((r.choice((1, 2, 3)), 150 * r.randrange(400), r.choice(BODIES)) for _ in range(300))
    assert sorted(map(tuple, messages.presence_changes(_messages(spark, rows)).collect())) == plain_presence(rows)
    for lo in range(0, 60_000, 20_000):
        _messages(spark, [x for x in rows if lo <= x[1] < lo + 20_000]).coalesce(1).write.mode("append").parquet(f"{base}/data/messages.parquet")
        got = messages.stream_presence(spark, f"{base}/data", f"{base}/out")
    assert sorted(map(tuple, got.collect())) == plain_presence(rows)


def test_a_message_two_days_late_is_logged_once(spark, scratch):
    base, day = tempfile.mkdtemp(dir=scratch), 86_400
    batches = [[(1, 5 * day, BODIES[0])], [(1, 3 * day, BODIES[0]), (1, 3 * day, BODIES[0]), (1, 5 * day, BODIES[0])], [(1, 3 * day, BODIES[0])]]
    for rows in batches:
        _messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{base}/data/messages.parquet")
        log = messages.stream_activity_log(spark, f"{base}/data", f"{base}/out")
    assert sorted((x.ts - T0.replace(tzinfo=None)).days for x in log.collect()) == [3, 5]
