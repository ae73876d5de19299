"""Subscription plan limits as a small literal lookup.

There are four plans, so limits are attached as inline CASE expressions on the
plan column -- no join at all.  ``-1`` means unlimited.  Users unknown to the
users table are on the FREE plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNLIMITED = -1

# Plan limits: per plan, daily API requests, daily AI requests, monthly AI
# minutes, projects, history days, seats, concurrent connections, payload MiB,
# storage GiB, whether reports/export/insights are included, and whether team
# analytics are included.
PLAN_LIMITS = {
    "FREE":       dict(api_per_day=1000,  ai_per_day=10,  ai_minutes_per_month=10,  projects=3,  history_days=14,  seats=1,  connections=2,   payload_mib=1,   storage_gib=1,   reports=False, team_analytics=False),
    "PRO":        dict(api_per_day=10000, ai_per_day=100, ai_minutes_per_month=100, projects=-1, history_days=90,  seats=1,  connections=5,   payload_mib=5,   storage_gib=10,  reports=True,  team_analytics=False),
    "TEAM":       dict(api_per_day=50000, ai_per_day=500, ai_minutes_per_month=500, projects=-1, history_days=365, seats=5,  connections=20,  payload_mib=10,  storage_gib=100, reports=True,  team_analytics=True),
    "ENTERPRISE": dict(api_per_day=-1,    ai_per_day=-1,  ai_minutes_per_month=-1,  projects=-1, history_days=-1,  seats=-1, connections=100, payload_mib=100, storage_gib=-1,  reports=True,  team_analytics=True),
}

DEFAULT_PLAN = "FREE"


def limit_of(plan: Column, field: str) -> Column:
    """Inline lookup of one limit as a CASE expression (no join needed)."""
    expr = None
    for name, limits in PLAN_LIMITS.items():
        value = F.lit(limits[field])
        expr = F.when(plan == name, value) if expr is None else expr.when(plan == name, value)
    return expr.otherwise(F.lit(PLAN_LIMITS[DEFAULT_PLAN][field]))


def plan_or_default(plan: Column) -> Column:
    return F.coalesce(plan, F.lit(DEFAULT_PLAN))
