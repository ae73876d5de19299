"""Continuous payload ingest.

Payload requests stream in; each micro-batch is validated, normalized and
de-duplicated exactly as the batch ingest does.  The ids of ingested requests
are kept, so a retry counts once whichever micro-batch it comes in, and for
every copy key the lowest (request_id, position) wins.  Copies share their
timestamp, so only the days a micro-batch touches are read, and a day is
rewritten only if a stored row gives way to a lower one.

Heartbeats, rejected objects and request ids are published together (see
``PublishedTables``): a micro-batch that is stopped and run again neither loses
nor repeats rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.time import utc_date
from cadence.plans.published import PublishedTables
from cadence.sources import payloads as payload_source
from cadence.sources.tables import read_table
from cadence.streaming.common import run_until_caught_up, table_stream

HEARTBEAT_SCHEMA = ("request_id long, position int, user_id long, ts timestamp, entity string, type string, category string, "
                    "project string, branch string, language string, dependencies array<string>, is_write boolean, lines long, "
                    "project_root_count long, date date")
REJECTED_SCHEMA = "request_id long, position int, user_id long, reason string, date date"


def ingest_batch(tables: PublishedTables, batch: DataFrame, users: DataFrame, batch_id: int,
                 lateness: timedelta = timedelta(days=1)) -> None:
    """Ingest one micro-batch; one that was published before is left alone."""
    if tables.batch is not None and batch_id <= tables.batch:
        return
    tables.discard()
    received = utc_date(F.col("received_at"))
    first, last = batch.agg(F.min(received), F.max(received)).first()
    if first is None:
        return tables.publish(batch_id)
    recent = [d for d in tables.days("requests") if first - lateness <= d <= last]
    known = tables.read("requests", payload_source.REQUEST_SCHEMA, recent)
    requests = payload_source.unique_requests(batch).join(known, "request_id", "left_anti").persist()
    accepted, rejected = payload_source.accepted_heartbeats(requests, users)

    rows = accepted.select(*payload_source.OUTPUT_COLUMNS, utc_date(F.col("ts")).alias("date"), F.lit(False).alias("stored")).persist()
    days = [r[0] for r in rows.select("date").distinct().collect()]                      # one value a day
    stored = tables.read("heartbeats", HEARTBEAT_SCHEMA, days)
    kept = payload_source.dedupe_ingested(rows.unionByName(stored.withColumn("stored", F.lit(True)))).persist()
    before = dict(stored.groupBy("date").count().collect())
    left = dict(kept.where("stored").groupBy("date").count().collect())
    rewritten = [d for d, n in before.items() if left.get(d, 0) < n]
    tables.write("heartbeats", kept.where(~F.col("stored") | F.col("date").isin(rewritten)).drop("stored"), rewritten)
    tables.write("rejected", rejected.withColumn("date", F.lit(last)))
    tables.write("requests", requests.select("request_id", received.alias("date")))
    tables.publish(batch_id)
    for df in (requests, rows, kept):
        df.unpersist()


def stream_ingest_heartbeats(spark: SparkSession, data_dir: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the payloads table into heartbeat and reject tables under ``out_dir``; return the heartbeats."""
    users = read_table(spark, data_dir, "users")
    stream = table_stream(spark, data_dir, "payloads", max_files_per_trigger)
    tables = PublishedTables(spark, f"{out_dir}/store")
    run_until_caught_up(stream.writeStream.foreachBatch(lambda batch, n: ingest_batch(tables, batch, users, n)),
                        f"{out_dir}/checkpoint", "ingest_heartbeats")
    return tables.read("heartbeats", HEARTBEAT_SCHEMA).select(*payload_source.OUTPUT_COLUMNS)


def rejected_heartbeats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Objects set aside by the stream, with the reason."""
    return PublishedTables(spark, f"{out_dir}/store").read("rejected", REJECTED_SCHEMA).drop("date")
