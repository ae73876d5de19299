"""Profile edits and preferences against a sequential replay in plain Python."""

from __future__ import annotations

import json

import duckdb
import pytest

from cadence.plans import accounts

KEYS = ("username", "app_name", "profile_url", "timezone", "is_private")
NULLABLE = ("profile_url", "timezone")


def _replay(data_dir: str):
    con = duckdb.connect()
    users = con.execute(f"SELECT user_id, username, app_name, profile_url, timezone, is_private "
                        f"FROM '{data_dir}/users.parquet'").fetchall()
    patches = con.execute(f"SELECT seq, user_id, patch FROM '{data_dir}/user_patches.parquet' "
                          f"WHERE kind = 'profile' ORDER BY seq").fetchall()
    state = {u[0]: dict(zip(KEYS, u[1:])) for u in users}
    counts = {u: [0, 0] for u in state}
    for _, uid, text in patches:
        if uid not in state:
            continue
        try:
            doc = json.loads(text)
        except ValueError:
            doc = None
        ok = isinstance(doc, dict)
        if ok and doc.get("app_name") is not None and doc["app_name"] not in ("X", "LinkedIn"):
            ok = False
        if ok and doc.get("username") is not None:
            taken = any(v != uid and s["username"] == doc["username"] for v, s in state.items())
            ok = not taken
        if not ok:
            counts[uid][1] += 1
            continue
        counts[uid][0] += 1
        for k in KEYS:
            if k in doc:
                if doc[k] is None and k not in NULLABLE:
                    continue
                value = doc[k]
                if k == "is_private":
                    value = value if isinstance(value, bool) else str(value).lower() == "true"
                elif value is not None and not isinstance(value, str):
                    value = json.dumps(value)
                state[uid][k] = value
    return {u: (s["username"], s["app_name"], s["profile_url"], s["timezone"], s["is_private"], *counts[u])
            for u, s in state.items()}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_profile_patches_match_sequential_replay(spark, scale):
    from conftest import data_root

    d = f"{data_root()}/{scale}"
    got = {r.user_id: (r.username, r.app_name, r.profile_url, r.timezone, r.is_private, r.patches_applied,
                       r.patches_rejected) for r in accounts.apply_profile_patches(spark, d).collect()}
    want = _replay(d)
    diff = {u: (got.get(u), want[u]) for u in want if got.get(u) != want[u]}
    assert not diff, list(diff.items())[:5]


def _preferences(data_dir: str):
    con = duckdb.connect()
    users = [r[0] for r in con.execute(f"SELECT user_id FROM '{data_dir}/users.parquet'").fetchall()]
    patches = con.execute(f"SELECT user_id, patch FROM '{data_dir}/user_patches.parquet' "
                          f"WHERE kind = 'preferences' ORDER BY seq").fetchall()
    docs = {u: {} for u in users}
    for uid, text in patches:
        if uid not in docs:
            continue
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for k in ("dashboard", "notifications", "appearance", "goals"):
            if k in doc:
                docs[uid][k] = doc[k]

    def get(d, *path):
        for p in path:
            if not isinstance(d, dict) or p not in d:
                return None
            d = d[p]
        return d

    out = {}
    for u, d in docs.items():
        email = get(d.get("notifications"), "email")
        out[u] = (get(d.get("dashboard"), "defaultRange") or "last_7_days",
                  get(d.get("dashboard"), "workingHours", "start") if get(d.get("dashboard"), "workingHours",
                                                                          "start") is not None else 9,
                  get(d.get("dashboard"), "workingHours", "end") if get(d.get("dashboard"), "workingHours",
                                                                        "end") is not None else 17,
                  get(d.get("goals"), "daily") if get(d.get("goals"), "daily") is not None else 7200,
                  get(d.get("goals"), "weekly") if get(d.get("goals"), "weekly") is not None else 36000,
                  get(d.get("appearance"), "theme"), email)
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_preferences_match_sequential_replay(spark, scale):
    from conftest import data_root

    d = f"{data_root()}/{scale}"
    got = {r.user_id: (r.default_range, r.work_start, r.work_end, r.daily_goal, r.weekly_goal, r.theme,
                       r.email_notifications) for r in accounts.effective_preferences(spark, d).collect()}
    want = _preferences(d)
    diff = {u: (got.get(u), want[u]) for u in want if got.get(u) != want[u]}
    assert not diff, list(diff.items())[:5]
