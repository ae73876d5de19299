"""Files that are repeatedly worked on in the same coding session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.timeline import HEARTBEAT_SESSION_LABELS_SQL, heartbeat_session_labels
from cadence.sources.heartbeats import CLEAN_HEARTBEATS_SQL

SESSION = ["project", "user_id", "session_start"]


def session_files(h: DataFrame) -> DataFrame:
    """The distinct files of every session."""
    labels = heartbeat_session_labels(h, columns=("entity", "type"))
    return labels.where(F.col("type") == "file").select(*SESSION, "entity").distinct()


def files_edited_together(files: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Pairs of files with at least ``min_sessions`` common sessions in a project.

    Only files that are in that many sessions themselves can be in a pair, so the others
    leave before files of a session meet.
    """
    support = files.groupBy("project", "entity").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sessions)
    frequent = files.join(support, ["project", "entity"])
    a, b = (frequent.select(*SESSION, F.col("entity").alias(f"file_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = a.join(b, SESSION).where(F.col("file_a") < F.col("file_b"))
    # one row per user first, so a pair with many sessions is not gathered in one place
    each = pairs.groupBy("project", "file_a", "file_b", "n_a", "n_b", "user_id").agg(F.count(F.lit(1)).alias("s"))
    found = each.groupBy("project", "file_a", "file_b", "n_a", "n_b").agg(F.sum("s").alias("sessions"), F.count(F.lit(1)).alias("users"))
    overlap = F.col("sessions") / (F.col("n_a") + F.col("n_b") - F.col("sessions"))
    return found.where(F.col("sessions") >= min_sessions).select("project", "file_a", "file_b", "sessions", "users", overlap.alias("overlap"))


FILES_EDITED_TOGETHER_SQL = f"""
WITH f AS (SELECT DISTINCT l.project, l.user_id, l.session_start, h.entity
           FROM ({HEARTBEAT_SESSION_LABELS_SQL}) l JOIN ({CLEAN_HEARTBEATS_SQL}) h USING (heartbeat_id) WHERE h.type = 'file'),
n AS (SELECT project, entity, count(*) AS n FROM f GROUP BY 1, 2),
p AS (SELECT a.project, a.entity AS file_a, b.entity AS file_b, count(*) AS sessions, count(DISTINCT a.user_id) AS users
      FROM f a JOIN f b ON a.project = b.project AND a.user_id = b.user_id AND a.session_start = b.session_start AND a.entity < b.entity
      GROUP BY 1, 2, 3 HAVING count(*) >= 3)
SELECT p.*, sessions / (x.n + y.n - sessions) AS overlap
FROM p JOIN n x ON x.project = p.project AND x.entity = file_a JOIN n y ON y.project = p.project AND y.entity = file_b
"""
