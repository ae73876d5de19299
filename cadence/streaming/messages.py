"""Live-channel messages: the activity log and user presence.

Messages are JSON objects with a ``type``: ``presence`` (with ``status``),
``activity`` or ``collaboration`` (with ``entity`` and ``action``) or
``ping``.  The activity log drops exact repeats by the keys of the messages it
stored for the same day, so a late message is kept, however late.

Presence is a per-user state machine run by ``applyInPandasWithState`` with
event-time timeouts: an activity message makes the user active and arms two
timers (idle after 5 minutes, offline after 15); any later relevant message
cancels them; a presence message sets the announced status.  Only changes of
status are emitted.  Besides changes, each call also emits its pending timers
tagged with a per-user version, so that closing the stream can fire the
timers still pending at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadence.functions.time import utc_date
from cadence.plans.published import PublishedTables
from cadence.streaming.common import run_until_caught_up, table_stream

ACTIVITY_TYPES = ("activity", "collaboration")
ROUTED_ELSEWHERE = ("presence", "ping")
STATUSES = ("active", "idle", "offline")
IDLE_AFTER = timedelta(minutes=5)
OFFLINE_AFTER = timedelta(minutes=15)


def parsed(messages: DataFrame) -> DataFrame:
    """Messages with their JSON document (null when the body is not a JSON object)."""
    body = F.trim(F.col("body"))
    doc = F.when(body.startswith("{"), F.from_json(body, "map<string,string>"))
    return messages.withColumn("doc", doc).withColumn("mtype", F.col("doc")["type"])


def unique_messages(messages: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Drop exact repeats; streaming inputs keep only a watermark-bounded state."""
    if messages.isStreaming:
        return messages.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["user_id", "ts", "body"])
    return messages.dropDuplicates(["user_id", "ts", "body"])


MESSAGE_KEY_SCHEMA = "user_id long, ts timestamp, digest binary, date date"
ACTIVITY_SCHEMA = "user_id long, ts timestamp, type string, entity string, action string, date date"


def activity_rows(p: DataFrame) -> DataFrame:
    entity = F.col("doc")["entity"]
    return (p.where(F.col("mtype").isin(*ACTIVITY_TYPES) & entity.isNotNull() & (F.length(entity) > 0))
            .select("user_id", "ts", F.col("mtype").alias("type"), entity.alias("entity"),
                    F.col("doc")["action"].alias("action")))


def quarantined(p: DataFrame) -> DataFrame:
    bad = F.col("doc").isNull() | F.col("mtype").isNull() | ~F.col("mtype").isin(*ACTIVITY_TYPES, *ROUTED_ELSEWHERE)
    reason = (F.when(F.col("doc").isNull(), "not_json_object").when(F.col("mtype").isNull(), "missing_type")
              .otherwise("unknown_type"))
    return p.where(bad).select("user_id", "ts", "body", reason.alias("reason"))


def routed_elsewhere(p: DataFrame) -> DataFrame:
    return p.where(F.col("mtype").isin(*ROUTED_ELSEWHERE)).select("user_id", "ts", "mtype", "body")


def log_batch(tables: PublishedTables, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch of messages; one that was published before is left alone."""
    if tables.batch is not None and batch_id <= tables.batch:
        return
    tables.discard()
    date = utc_date(F.col("ts")).alias("date")
    keyed = batch.withColumn("digest", F.unhex(F.sha2("body", 256))).dropDuplicates(["user_id", "ts", "digest"])
    days = [r[0] for r in batch.select(date).distinct().collect()]                       # one value a day
    stored = tables.read("keys", MESSAGE_KEY_SCHEMA, days)
    new = keyed.join(stored, ["user_id", "ts", "digest"], "left_anti").persist()
    p = parsed(new)
    tables.write("activity", activity_rows(p).select("*", date))
    tables.write("routed", routed_elsewhere(p).select("*", date))
    tables.write("quarantine", quarantined(p).select("*", date))
    tables.write("keys", new.select("user_id", "ts", "digest", date))
    tables.publish(batch_id)
    new.unpersist()


def stream_activity_log(spark: SparkSession, data_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Route streamed messages: activity rows stored, presence/ping routed on, malformed
    ones quarantined (all published together).  Returns the stored rows."""
    stream = table_stream(spark, data_dir, "messages", max_files_per_trigger)
    tables = PublishedTables(spark, f"{out_dir}/store")
    run_until_caught_up(stream.writeStream.foreachBatch(lambda batch, n: log_batch(tables, batch, n)),
                        f"{out_dir}/checkpoint", "activity_log")
    return tables.read("activity", ACTIVITY_SCHEMA).drop("date")


# ---------------------------------------------------------------- presence

PRESENCE_OUT = "user_id long, ts timestamp, status string, kind string, version long"
PRESENCE_STATE = "status string, idle_due long, offline_due long, version long"


def presence_events(p: DataFrame) -> DataFrame:
    """Relevant events: activity (makes active) or an announced status.

    Of a user's events at one instant the one with the lowest ``priority`` counts.
    """
    status = F.col("doc")["status"]
    is_activity = F.col("mtype").isin(*ACTIVITY_TYPES)
    is_presence = (F.col("mtype") == "presence") & status.isin(*STATUSES)
    return p.where(is_activity | is_presence).select(
        "user_id", "ts", F.when(is_activity, F.lit("activity")).otherwise(F.lit("presence")).alias("event"),
        F.when(is_activity, F.lit("active")).otherwise(status).alias("status"),
        F.when(is_activity, 3).otherwise(F.array_position(F.array(*map(F.lit, ("offline", "idle", "active"))), status) - 1)
        .cast("int").alias("priority"))


def _micros(values: pd.Series) -> list[int]:
    return [int(pd.Timestamp(v).value // 1000) for v in values]


def presence_step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Advance one user's presence state machine over new events or a timeout."""
    user_id = int(key[0])
    status, idle_due, off_due, version = (None, None, None, 0)
    if state.exists:
        status, idle_due, off_due, version = state.get
        idle_due = None if pd.isna(idle_due) else int(idle_due)
        off_due = None if pd.isna(off_due) else int(off_due)
    changes: list[tuple[int, str]] = []

    def set_status(at_us: int, new: str) -> None:
        nonlocal status
        if new != status:
            changes.append((at_us, new))
            status = new

    def fire(before_us: int, inclusive: bool) -> None:
        nonlocal idle_due, off_due
        for name in ("idle", "offline"):
            due = idle_due if name == "idle" else off_due
            if due is not None and (due <= before_us if inclusive else due < before_us):
                set_status(due, name)
                if name == "idle":
                    idle_due = None
                else:
                    off_due = None

    if state.hasTimedOut:
        fire(state.getCurrentWatermarkMs() * 1000, inclusive=True)
    else:
        events = pd.concat(list(batches), ignore_index=True)
        events = events.assign(_us=_micros(events["ts"])).sort_values(["_us", "priority"]).drop_duplicates("_us")
        for at_us, event, new in zip(events["_us"], events["event"], events["status"]):
            fire(at_us, inclusive=False)
            idle_due = off_due = None
            set_status(at_us, new)
            if event == "activity":
                idle_due = at_us + int(IDLE_AFTER.total_seconds() * 1_000_000)
                off_due = at_us + int(OFFLINE_AFTER.total_seconds() * 1_000_000)
    version += 1
    state.update((status, idle_due, off_due, version))
    pending = [d for d in (idle_due, off_due) if d is not None]
    if pending:
        state.setTimeoutTimestamp(min(pending) // 1000 + 1)
    rows = [(user_id, us, st, "change", version) for us, st in changes]
    rows.append((user_id, None, status, "state", version))
    if idle_due is not None:
        rows.append((user_id, idle_due, "idle", "pending", version))
    if off_due is not None:
        rows.append((user_id, off_due, "offline", "pending", version))
    out = pd.DataFrame(rows, columns=["user_id", "us", "status", "kind", "version"])
    out["ts"] = pd.to_datetime(out["us"], unit="us")
    yield out[["user_id", "ts", "status", "kind", "version"]]


def presence_log(events: DataFrame) -> DataFrame:
    """Streaming presence rows (changes, state markers and pending timers) per user."""
    return (events.groupBy("user_id")
            .applyInPandasWithState(presence_step, PRESENCE_OUT, PRESENCE_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def close_presence(log: DataFrame) -> DataFrame:
    """Status changes, plus the timers still pending at each user's last version
    (closing the stream lets them fire)."""
    last = Window.partitionBy("user_id")
    latest = log.withColumn("_last", F.max("version").over(last))
    fired = latest.where((F.col("kind") == "pending") & (F.col("version") == F.col("_last")))
    changes = log.where(F.col("kind") == "change")
    return changes.select("user_id", "ts", "status").unionByName(fired.select("user_id", "ts", "status"))


def stream_presence(spark: SparkSession, data_dir: str, out_dir: str, lateness: str = "1 day",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Presence changes from the messages table read as a stream, closed at the end."""
    stream = unique_messages(table_stream(spark, data_dir, "messages", max_files_per_trigger), lateness)
    log = presence_log(presence_events(parsed(stream)))
    run_until_caught_up(log.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/log"),
                        f"{out_dir}/checkpoint", "presence")
    return close_presence(spark.read.parquet(f"{out_dir}/log"))


def presence_changes(messages: DataFrame) -> DataFrame:
    """Batch statement of the same state machine with windows, for checking the stream.

    Per user in time order: each relevant event sets its status; after an
    activity event, idle and offline fire at +5 and +15 minutes unless the next
    event comes first.  Consecutive equal statuses collapse to the first.
    """
    first = F.min_by(F.struct("event", "status"), "priority").alias("first")
    ev = presence_events(parsed(messages)).groupBy("user_id", "ts").agg(first).select("user_id", "ts", "first.*")
    w = Window.partitionBy("user_id").orderBy("ts")
    ev = ev.withColumn("_next", F.lead("ts").over(w))

    def timer(after: timedelta, name: str) -> Column:
        due = F.col("ts") + F.expr(f"INTERVAL {int(after.total_seconds())} SECONDS")
        fires = (F.col("event") == "activity") & (F.col("_next").isNull() | (F.col("_next") > due))
        return F.when(fires, F.struct(due.alias("ts"), F.lit(name).alias("status")))

    points = F.filter(F.array(F.struct(F.col("ts"), F.col("status")), timer(IDLE_AFTER, "idle"),
                              timer(OFFLINE_AFTER, "offline")), lambda x: x.isNotNull())
    seq = ev.select("user_id", F.explode(points).alias("p")).select(
        "user_id", F.col("p.ts").alias("ts"), F.col("p.status").alias("status"))
    w2 = Window.partitionBy("user_id").orderBy("ts")
    seq = seq.withColumn("_prev", F.lag("status").over(w2))
    return seq.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("status"))).select("user_id", "ts", "status")


# DuckDB statement of the stored activity rows over the messages table.
STREAM_ACTIVITY_LOG_SQL = """
WITH m AS (SELECT DISTINCT user_id, ts, body FROM messages),
j AS (SELECT *, CASE WHEN json_valid(trim(body)) AND json_type(trim(body)) = 'OBJECT' THEN trim(body) END AS doc
      FROM m)
SELECT user_id, ts, doc ->> 'type' AS type, doc ->> 'entity' AS entity, doc ->> 'action' AS action
FROM j
WHERE doc ->> 'type' IN ('activity', 'collaboration') AND doc ->> 'entity' IS NOT NULL
  AND length(doc ->> 'entity') > 0
"""
