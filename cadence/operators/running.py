"""Skew-safe running totals.

A running sum over a key in time order is inherently sequential per key; a
plain window puts a whole key in one task.  Here the key is split into time
buckets: a window inside each (key, bucket) gives the local running sum, and a
compact per-bucket table (one row per key and bucket) supplies the total of
all earlier buckets.  The compact table grows with the time span, not with the
number of rows, so one very busy account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: list[str], order: list[Column | str], value: Column, bucket: Column,
                out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` up to and including this
    one in ``order``.  ``bucket`` must be non-decreasing in ``order`` (e.g. the day of ``ts``)."""
    x = df.withColumn("_bucket", bucket).withColumn("_v", value)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    x = x.withColumn("_local", F.sum("_v").over(inner))
    b = x.groupBy(*keys, "_bucket").agg(F.sum("_v").alias("_bt"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_carry", F.sum("_bt").over(across)).drop("_bt")
    x = x.join(b, [*keys, "_bucket"])
    return x.withColumn(out, (F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))).cast("long")).drop(
        "_bucket", "_v", "_local", "_carry")
