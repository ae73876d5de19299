"""Small hand-built inputs for tests (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cadence.sources.heartbeats import dedupe_heartbeats, with_keys

HEARTBEAT_SCHEMA = (
    "heartbeat_id long, user_id long, time double, entity string, type string, category string, "
    "project string, branch string, language string, dependencies string, is_write boolean, lines long, "
    "machine_name string, editor string, os string, created_at timestamp"
)

# 2024-03-01 00:00:00 UTC, an arbitrary origin for hand-written times.
ORIGIN = 1709251200.0
CREATED = datetime(2024, 3, 1, tzinfo=timezone.utc)


def heartbeat(i: int, t: float, user: int = 1, **kw) -> dict:
    row = dict(heartbeat_id=i, user_id=user, time=ORIGIN + t, entity="src/a.py", type="file", category="coding",
               project="p", branch="main", language="Python", dependencies=None, is_write=False, lines=100,
               machine_name="m1", editor="vim", os="linux", created_at=CREATED)
    row.update(kw)
    return row


def raw_heartbeats(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in HEARTBEAT_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], HEARTBEAT_SCHEMA)


def cleaned(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return dedupe_heartbeats(with_keys(raw_heartbeats(spark, rows)))
