"""Approximate platform counts against exact ones, and local days against Python time zones."""

from __future__ import annotations

import zoneinfo
from datetime import date, datetime, timezone

import duckdb
import pytest

from cadence.plans import activity, analysis


def test_approximate_counts_within_bounds(spark, mid_dir):
    approx = {r.date: r for r in analysis.approx_platform_activity(spark, mid_dir).collect()}
    exact = {r.date: r for r in analysis.platform_activity(spark, mid_dir).collect()}
    assert approx.keys() == exact.keys()
    for col in ("active_users", "projects", "languages"):
        errors = [abs(getattr(approx[d], col) - getattr(exact[d], col)) / max(getattr(exact[d], col), 1)
                  for d in exact]
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
        assert max(errors) <= 0.10
    assert all(approx[d].seconds == exact[d].seconds for d in exact)


@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_local_day_matches_python_zones(spark, mid_dir, odd_dir, scale):
    d = mid_dir if scale == "mid" else odd_dir
    day = date(2024, 3, 15)
    con = duckdb.connect()
    zones = dict(con.execute(f"SELECT user_id, timezone FROM '{d}/users.parquet'").fetchall())
    rows = con.execute(f"SELECT heartbeat_id, user_id, time FROM '{d}/heartbeats.parquet' "
                       f"WHERE time BETWEEN 1710400000 AND 1710640000").fetchall()
    known = zoneinfo.available_timezones()
    want = {}
    for hid, uid, t in rows:
        name = (zones.get(uid) or "").strip()
        zone = name if name in known else "UTC"
        ms = int(round(t * 1_000_000)) // 1000
        local = datetime.fromtimestamp(ms / 1000, tz=timezone.utc).astimezone(zoneinfo.ZoneInfo(zone)).date()
        if local == day:
            want[hid] = zone
    got = {r.heartbeat_id: r.zone for r in activity.local_day_heartbeats(spark, d, "2024-03-15").collect()}
    # resent copies are removed from the job's input; every kept row must agree
    assert got and all(want.get(h) == z for h, z in got.items())
    assert set(got) <= set(want)
