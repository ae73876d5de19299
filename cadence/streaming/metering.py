"""Streaming usage metering.

Requests stream in (in time order).  For each micro-batch, every request's
position in its user's daily count of its type is the count already metered
for that (user, type, day) plus its position within the batch; it is admitted
while the position is within the plan's daily quota.  Metered rows are
written per (day, batch id) and the daily counters are recomputed from the
metered rows of the touched days, so replaying a micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.plans import UNLIMITED
from cadence.functions.time import utc_date
from cadence.operators.running import running_sum
from cadence.operators.usage import daily_limit, normalized_type, with_plan
from cadence.sources.tables import path_exists, read_table
from cadence.streaming.common import run_until_caught_up, table_stream


def _dynamic(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def meter_batch(spark: SparkSession, batch: DataFrame, users: DataFrame, root: str, batch_id: int) -> None:
    metered_path, counters_path = f"{root}/metered", f"{root}/counters"
    r = with_plan(batch.withColumn("limit_type", normalized_type(F.col("limit_type"))), users)
    r = r.withColumn("day", utc_date(F.col("ts")))
    done = path_exists(spark, metered_path) and spark.read.parquet(metered_path).where(
        F.col("batch") == batch_id).limit(1).count() > 0
    if not done:
        r = running_sum(r, ["user_id", "limit_type", "day"], ["ts", "request_id"], F.lit(1),
                        F.floor(F.unix_seconds("ts") / 3600), "_pos")
        if path_exists(spark, counters_path):
            prior = (spark.read.parquet(counters_path).where(F.col("batch_before") <= batch_id)
                     .groupBy("user_id", "limit_type", "day").agg(F.max("requests").alias("_prior")))
            r = r.join(prior, ["user_id", "limit_type", "day"], "left")
        else:
            r = r.withColumn("_prior", F.lit(None).cast("long"))
        n = (F.coalesce(F.col("_prior"), F.lit(0)) + F.col("_pos")).cast("long")
        lim = daily_limit(F.col("limit_type"), F.col("plan"))
        metered = r.select("request_id", "user_id", "limit_type", "day", n.alias("n"),
                           lim.cast("long").alias("limit"),
                           (lim.isNull() | (lim == UNLIMITED) | (n <= lim)).alias("admitted"),
                           F.lit(batch_id).alias("batch"))
        _dynamic(metered, metered_path, "day", "batch")
    days = r.select("day").distinct()
    counts = (spark.read.parquet(metered_path).join(days, "day", "left_semi").where(F.col("batch") <= batch_id)
              .groupBy("user_id", "limit_type", "day").agg(F.count(F.lit(1)).alias("requests"),
                                                           F.count(F.when(F.col("admitted"), 1)).alias("admitted"))
              .withColumn("batch_before", F.lit(batch_id + 1)))
    _dynamic(counts, counters_path, "day", "batch_before")


def stream_usage_metering(spark: SparkSession, data_dir: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Meter the request log read as a stream; returns one row per request."""
    users = read_table(spark, data_dir, "users")
    stream = table_stream(spark, data_dir, "requests", max_files_per_trigger)
    root = f"{out_dir}/usage"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        meter_batch(spark, batch, users, root, batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(per_batch), f"{out_dir}/checkpoint", "usage_metering")
    return spark.read.parquet(f"{root}/metered").select("request_id", "user_id", "limit_type", "day", "n", "limit",
                                                         "admitted")
