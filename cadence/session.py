"""Session settings the jobs rely on, and the shared work folder.

Every day key, hour and week in this library is a UTC calendar value, so jobs
pin ``spark.sql.session.timeZone`` to UTC before building plans.

Jobs that write intermediate or published tables put them under the shared
folder named by ``spark.checkpoint.dir`` (a cluster-wide path such as HDFS or
an object store).  The setting is read from the session; the library never
invents a machine-local folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (day, hour and week keys are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (session conf or the SparkContext's
    checkpoint folder).  When neither is set, the session's table warehouse
    location is used (``spark.sql.warehouse.dir``, the cluster's configured
    storage for tables), never a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_cadence_work"
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a job, restoring the previous values."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# A job that re-reads a day-partitioned table once per batch lists its folders
# each time; listing them on the driver avoids a distributed listing job per read.
DRIVER_LISTING = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}
