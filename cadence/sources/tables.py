"""Reading the input tables.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import use_utc

TABLES = (
    "heartbeats", "payloads", "users", "teams", "projects", "project_members",
    "work_items", "goals", "user_patches", "requests", "billing_events", "messages",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame (UTC session pinned)."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).users``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        use_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def scan_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               where: dict | None = None) -> DataFrame:
    """A typed scan with projection and an equality filter on key columns, e.g.
    ``scan_table(spark, d, "projects", ["project_id", "name"], {"owner_id": 42})``.

    The filter and the projection reach the Parquet scan (pushed filters and a
    pruned read schema).
    """
    df = read_table(spark, data_dir, name)
    for column, value in (where or {}).items():
        df = df.where(F.col(column).isNull() if value is None else F.col(column) == F.lit(value))
    return df.select(*columns) if columns else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder of Parquet files exists and has one."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:  # only a missing or empty folder is expected here
        text = str(err)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return False
        raise
