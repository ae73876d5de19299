"""Reading the text tables, and intermediate tables that cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.session import run_dir, session_settings
from cadence.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Workspace:
    """Tables of one run, written to the cluster's shared folder and read back.

    A written table survives the loss of any executor and is not computed twice, so the
    shuffle files behind it are removed at once.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_dir(spark, job)
        self.written = 0

    def table(self, df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
        self.written += 1
        path = f"{self.path}/{self.written:03d}-{name}"
        with session_settings(self.spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
            df.write.option("compression", codec).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
