"""Raw bulk heartbeat requests: parse, validate, normalize, de-duplicate, store.

A request body is a JSON array of heartbeat objects, a single object, or a
wrapper ``{"Heartbeats": [...]}``.  Every object is stamped with its sender's
user id and its position in the body.  Each object is accepted or rejected
with one reason code, so bad input is set aside instead of failing a request.

All parsing is built-in JSON functions on executors (no Python UDFs).  Object
fields are read as text first so that numbers, ISO text and arrays survive
for explicit, checked conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.text import dependency_list
from cadence.functions.time import ts_from_epoch_seconds, utc_date
from cadence.session import run_dir

# Fields read from each heartbeat object, all as text before conversion.
RAW_FIELDS = (
    "time", "entity", "type", "category", "project", "branch", "language", "dependencies", "is_write", "lines",
    "project_root_count", "line_additions", "line_deletions", "lineno", "cursorpos", "machine_name", "editor",
    "os", "user_agent", "lineDelta",
)
RAW_SCHEMA = "array<struct<" + ", ".join(f"`{f}`: string" for f in RAW_FIELDS) + ">>"
WRAPPER_SCHEMA = f"struct<Heartbeats: {RAW_SCHEMA}>"

DEDUPE_KEY = ("user_id", "ts", "entity", "type", "category", "project", "branch", "is_write")

OUTPUT_COLUMNS = ("request_id", "position", "user_id", "ts", "entity", "type", "category", "project", "branch",
                  "language", "dependencies", "is_write", "lines", "project_root_count")

REQUEST_SCHEMA = "request_id long, date date"        # ids of ingested requests by day received

REASONS = ("empty_body", "unknown_user", "missing_time", "missing_entity", "missing_lines", "missing_root_count")


def unique_requests(payloads: DataFrame) -> DataFrame:
    """One row per request id: the earliest received copy of a retried request."""
    w = Window.partitionBy("request_id").orderBy("received_at")
    return payloads.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def body_objects(body: Column) -> Column:
    """The heartbeat objects of a body as an array of text-field structs (null if none)."""
    text = F.trim(body)
    as_array = F.from_json(text, RAW_SCHEMA)
    as_wrapper = F.from_json(text, WRAPPER_SCHEMA)["Heartbeats"]
    is_wrapper = text.startswith("{") & F.get_json_object(text, "$.Heartbeats").isNotNull()
    objects = (F.when(text.startswith("["), as_array)
               .when(is_wrapper, as_wrapper)
               .when(text.startswith("{") & F.get_json_object(text, "$").isNotNull(), as_array))
    return F.when(F.size(objects) > 0, objects)


def parse_time(text: Column) -> Column:
    """Epoch seconds (number text) or ISO-8601 text to a UTC timestamp truncated to ms."""
    t = F.trim(text)
    numeric = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    from_epoch = ts_from_epoch_seconds(t.try_cast("double"))
    from_iso = F.date_trunc("millisecond", F.try_to_timestamp(t))
    return F.when(numeric, from_epoch).otherwise(from_iso)


def _long(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("long"))


def explode_payloads(payloads: DataFrame, users: DataFrame) -> DataFrame:
    """One row per heartbeat object (``position`` set) plus one row per request whose
    body holds none (``position`` null), with a ``reason`` (null when accepted)."""
    req = unique_requests(payloads).withColumn("_objs", body_objects(F.col("body")))
    known = users.select("user_id", F.lit(True).alias("_known"))
    req = req.join(known, "user_id", "left")
    objs = req.select("request_id", "user_id", "_known", F.posexplode_outer("_objs").alias("position", "h"))
    h = F.col("h")
    ts = parse_time(h["time"])
    lines, roots = _long(h["lines"]), _long(h["project_root_count"])
    reason = (F.when(F.col("position").isNull(), "empty_body")
              .when(F.col("_known").isNull(), "unknown_user")
              .when(ts.isNull(), "missing_time")
              .when(h["entity"].isNull() | (F.length(h["entity"]) == 0), "missing_entity")
              .when(lines.isNull(), "missing_lines")
              .when(roots.isNull(), "missing_root_count"))
    is_write = F.lower(F.trim(h["is_write"]))
    return objs.select(
        "request_id", F.col("position").cast("int").alias("position"), "user_id", reason.alias("reason"),
        ts.alias("ts"), h["entity"].alias("entity"),
        F.coalesce(h["type"], F.lit("file")).alias("type"),
        F.coalesce(h["category"], F.lit("coding")).alias("category"),
        h["project"].alias("project"), h["branch"].alias("branch"), h["language"].alias("language"),
        dependency_list(h["dependencies"]).alias("dependencies"),
        F.coalesce(is_write == "true", F.lit(False)).alias("is_write"),
        lines.alias("lines"), roots.alias("project_root_count"),
        _long(h["line_additions"]).alias("line_additions"), _long(h["line_deletions"]).alias("line_deletions"),
        _long(h["lineno"]).alias("lineno"), _long(h["cursorpos"]).alias("cursorpos"),
        h["machine_name"].alias("machine_name"), h["editor"].alias("editor"), h["os"].alias("os"))


def validate_payload_heartbeats(payloads: DataFrame, users: DataFrame) -> DataFrame:
    """Accept or reject every heartbeat object (and every empty request) with one reason."""
    rows = explode_payloads(payloads, users)
    return rows.select("request_id", "position", "user_id", F.col("reason").isNull().alias("accepted"), "reason")


def dedupe_ingested(rows: DataFrame) -> DataFrame:
    """Keep one heartbeat per copy key: the lowest (request_id, position)."""
    w = Window.partitionBy(*DEDUPE_KEY).orderBy("request_id", "position")
    return rows.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def accepted_heartbeats(payloads: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, de-duplicated heartbeats; rejected objects with their reason)."""
    rows = explode_payloads(payloads, users)
    accepted = dedupe_ingested(rows.where(F.col("reason").isNull()))
    accepted = accepted.withColumn("heartbeat_id", F.xxhash64("request_id", "position"))
    rejected = rows.where(F.col("reason").isNotNull()).select("request_id", "position", "user_id", "reason")
    return accepted, rejected


def stored_keys(spark: SparkSession, store_path: str) -> DataFrame | None:
    """Copy keys already in the heartbeat store, or None if it does not exist yet."""
    try:
        return spark.read.parquet(store_path).select(*DEDUPE_KEY)
    except Exception as err:  # a missing store is the only expected failure
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def stored_rejects(spark: SparkSession, quarantine_path: str) -> DataFrame | None:
    """Keys of rejects already quarantined, so a replay does not repeat them."""
    try:
        return spark.read.parquet(quarantine_path).select("request_id", "position")
    except Exception as err:  # a missing quarantine is the only expected failure
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def ingest_payloads(spark: SparkSession, payloads: DataFrame, users: DataFrame, store_path: str,
                    quarantine_path: str) -> DataFrame:
    """Validate, normalize and de-duplicate payload heartbeats (within the batch and
    against the store), append new ones to the store partitioned by UTC date, and
    append rejects to the quarantine.  Returns the rows appended by this run.

    Replaying the same payloads appends nothing.
    """
    accepted, rejected = accepted_heartbeats(payloads, users)
    existing = stored_keys(spark, store_path)
    if existing is not None:
        cond = [accepted[c].eqNullSafe(existing[c]) for c in DEDUPE_KEY]
        accepted = accepted.join(existing, cond, "left_anti")
    # Stage the batch first: once appended, recomputing it against the store would give nothing.
    staging = run_dir(spark, "ingest_staging")
    accepted.withColumn("date", utc_date(F.col("ts"))).write.parquet(f"{staging}/accepted")
    new = spark.read.parquet(f"{staging}/accepted")
    new.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(store_path)
    seen = stored_rejects(spark, quarantine_path)
    if seen is not None:
        rejected = rejected.join(seen, [rejected["request_id"] == seen["request_id"],
                                        rejected["position"].eqNullSafe(seen["position"])], "left_anti")
    rejected.write.parquet(f"{staging}/rejected")
    spark.read.parquet(f"{staging}/rejected").write.mode("append").parquet(quarantine_path)
    return new.select(*OUTPUT_COLUMNS)
