"""Jobs on the stored records themselves: repair, audit, export and pseudonyms.

Each writes its tables under a fresh folder in the shared ``spark.checkpoint.dir``, or
under ``out_dir``, and returns its result.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import constraints, exports, languages, pseudonyms, usage
from cadence.plans.published import PublishedTables
from cadence.session import run_dir
from cadence.sources.heartbeats import clean_heartbeats
from cadence.sources.tables import Tables, read_table, table_path

_PROCESS_SECRET = secrets.token_bytes(32)


def anonymize_heartbeats(spark: SparkSession, data_dir: str, secret: bytes | None = None, out_dir: str | None = None) -> DataFrame:
    """The heartbeat history with pseudonyms for users, projects and files.

    The same ``secret`` gives the same pseudonyms on every run.  Without one, a random secret
    is used that lasts as long as this process.  It is part of the query plan: keep event
    logs of this job as safe as the secret.
    """
    path = f"{out_dir or run_dir(spark, 'anonymized')}/heartbeats-{uuid.uuid4().hex}"
    pseudonyms.anonymize_heartbeats(clean_heartbeats(spark, data_dir), secret or _PROCESS_SECRET).write.parquet(path)
    return spark.read.parquet(path)


def repair_languages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the heartbeat table with repaired languages; return which were filled."""
    out = f"{out_dir or run_dir(spark, 'repaired')}/{uuid.uuid4().hex}"
    stored = read_table(spark, data_dir, "heartbeats").columns
    clean_heartbeats(spark, data_dir).select(*stored).write.parquet(f"{out}/cleaned")      # read three times below
    languages.repair_languages(spark.read.parquet(f"{out}/cleaned")).write.parquet(f"{out}/heartbeats")
    return spark.read.parquet(f"{out}/heartbeats").select("heartbeat_id", "user_id", "language", "filled")


def check_constraints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the keys of all rows that break a rule; return their number for each rule."""
    path = f"{out_dir or run_dir(spark, 'constraints')}/offending-{uuid.uuid4().hex}"
    t = Tables(spark, data_dir)
    constraints.offending_rows({name: getattr(t, name) for name in constraints.KEYS}).write.parquet(path)
    return constraints.violations(spark.read.parquet(path))


def export_heartbeats(spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None) -> DataFrame:
    """Export all heartbeats of users whose plan allows it, as files per user; return what the files hold.

    A run with the same ``out_dir`` takes the place of the earlier export at once, when all
    its files are written; ``exported_heartbeats`` reads the current one.
    """
    out = out_dir or run_dir(spark, "heartbeat_export")
    rows = clean_heartbeats(spark, data_dir).select(*read_table(spark, data_dir, "heartbeats").columns)
    folder = f"{fmt}-{uuid.uuid4().hex}"
    exports.write_per_user(usage.entitled_rows(rows, Tables(spark, data_dir).users), f"{out}/{folder}", fmt)
    current = PublishedTables(spark, out)
    current.publish(0 if current.batch is None else current.batch + 1, {"folder": folder, "format": fmt, "schema": rows.schema.json()})
    return exported_heartbeats(spark, out)


def exported_heartbeats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current export in a folder."""
    notes = PublishedTables(spark, out_dir).notes
    return exports.read_per_user(spark, f"{out_dir}/{notes['folder']}", notes["format"], notes["schema"])


USER_TABLES = ("users", "heartbeats", "payloads", "requests", "messages", "goals", "user_patches")


def erase_users(spark: SparkSession, data_dir: str, user_ids: tuple[int, ...] = (7,), out_dir: str | None = None) -> DataFrame:
    """Write all tables that hold personal data anew without some users, and count what was removed.

    Their projects go too, with the members and work items of these.  The given tables stay
    as they are; exchange them for the new ones under ``out_dir`` when the job has ended.
    """
    out, t = f"{out_dir or run_dir(spark, 'erased')}/{uuid.uuid4().hex}", Tables(spark, data_dir)

    def theirs(column: str) -> Column:
        return F.coalesce(F.col(column).isin(*user_ids), F.lit(False))

    projects = t.projects.where(theirs("owner_id")).select("project_id").distinct()
    kept = {name: getattr(t, name).where(~theirs("user_id")) for name in USER_TABLES}
    kept["projects"] = t.projects.where(~theirs("owner_id"))
    kept["project_members"] = t.project_members.where(~theirs("user_id")).join(projects, "project_id", "left_anti")
    kept["work_items"] = t.work_items.join(projects, "project_id", "left_anti")
    counts = []
    for name, rows in kept.items():
        given = getattr(t, name)
        rows.select(*given.columns).write.parquet(table_path(out, name))
        left = read_table(spark, out, name).count()
        counts.append((name, given.count() - left, left))
    return spark.createDataFrame(counts, "table_name string, removed long, kept long")
