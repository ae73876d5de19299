"""Plan quotas as metering and audit jobs over the API request log.

Quota checks become table jobs: every logged request is metered against its
user's plan for its UTC day; usage, connections, storage and history windows
are audited the same way.  Plan limits come from ``cadence.functions.plans``
as inline CASE expressions (four plans), so no join is needed for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.plans import PLAN_LIMITS, UNLIMITED, limit_of, plan_or_default
from cadence.functions.time import as_date, month_key, ts_lit, utc_date
from cadence.operators.running import running_sum
from cadence.operators.sessions import DAILY_SUMMARIES_SQL

# Canonical names of the metered request types, keyed by their trimmed lower-case form.
METERED_TYPES = {"apirequestsperday": "apiRequestsPerDay", "airequestsperday": "aiRequestsPerDay"}


def normalized_type(limit_type: Column) -> Column:
    """Canonical request type; unmetered types keep their text."""
    key = F.lower(F.trim(limit_type))
    out = limit_type
    for k, name in METERED_TYPES.items():
        out = F.when(key == k, F.lit(name)).otherwise(out)
    return out


def with_plan(df: DataFrame, users: DataFrame) -> DataFrame:
    """Attach each row's plan (FREE for users unknown to the users table)."""
    plans = users.select("user_id", F.col("tier").alias("plan"))
    return df.join(plans, "user_id", "left").withColumn("plan", plan_or_default(F.col("plan")))


def daily_limit(kind: Column, plan: Column) -> Column:
    """Daily quota for a metered type; null for unmetered types; -1 unlimited."""
    return (F.when(kind == "apiRequestsPerDay", limit_of(plan, "api_per_day"))
            .when(kind == "aiRequestsPerDay", limit_of(plan, "ai_per_day")))


def meter_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per request: its position in the user's daily count of that type and whether the
    plan's daily quota admitted it (unlimited and unmetered types are admitted)."""
    r = with_plan(requests.withColumn("limit_type", normalized_type(F.col("limit_type"))), users)
    r = r.withColumn("day", utc_date(F.col("ts")))
    r = running_sum(r, ["user_id", "limit_type", "day"], ["ts", "request_id"], F.lit(1),
                    F.floor(F.unix_seconds("ts") / 3600), "n")
    lim = daily_limit(F.col("limit_type"), F.col("plan"))
    admitted = lim.isNull() | (lim == UNLIMITED) | (F.col("n") <= lim)
    return r.select("request_id", "user_id", "limit_type", "day", "n", lim.cast("long").alias("limit"),
                    admitted.alias("admitted"))


def daily_usage_counters(metered: DataFrame) -> DataFrame:
    """Per user, type and day: requests seen and admitted (the stored usage counters)."""
    return metered.groupBy("user_id", "limit_type", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("admitted"), 1)).alias("admitted"))


def plan_usage(requests: DataFrame, users: DataFrame, projects: DataFrame, as_of) -> DataFrame:
    """Per user and resource (api_calls, ai_calls, projects): used, limit, remaining, blocked."""
    day = as_date(as_of)
    r = (requests.withColumn("kind", normalized_type(F.col("limit_type")))
         .where(utc_date(F.col("ts")) == F.lit(day))
         .groupBy("user_id").agg(F.count(F.when(F.col("kind") == "apiRequestsPerDay", 1)).alias("api_calls"),
                                 F.count(F.when(F.col("kind") == "aiRequestsPerDay", 1)).alias("ai_calls")))
    p = projects.groupBy(F.col("owner_id").alias("user_id")).agg(F.count(F.lit(1)).alias("projects"))
    u = (users.select("user_id", plan_or_default(F.col("tier")).alias("plan"))
         .join(r, "user_id", "left").join(p, "user_id", "left"))
    rows = F.array(
        F.struct(F.lit("api_calls").alias("resource"), F.coalesce("api_calls", F.lit(0)).alias("used"),
                 limit_of(F.col("plan"), "api_per_day").alias("limit")),
        F.struct(F.lit("ai_calls").alias("resource"), F.coalesce("ai_calls", F.lit(0)).alias("used"),
                 limit_of(F.col("plan"), "ai_per_day").alias("limit")),
        F.struct(F.lit("projects").alias("resource"), F.coalesce("projects", F.lit(0)).alias("used"),
                 limit_of(F.col("plan"), "projects").alias("limit")))
    x = u.select("user_id", F.explode(rows).alias("r")).select("user_id", "r.*")
    unlimited = F.col("limit") == UNLIMITED
    return x.select("user_id", "resource", F.col("used").cast("long").alias("used"),
                    F.col("limit").cast("long").alias("limit"),
                    F.when(unlimited, F.lit(-1)).otherwise(F.greatest(F.lit(0), F.col("limit") - F.col("used")))
                    .cast("long").alias("remaining"),
                    (~unlimited & (F.col("used") >= F.col("limit"))).alias("blocked"))


def monthly_ai_minutes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per user and month: AI minutes against the plan's monthly allowance, and when the
    running total first passed it."""
    r = (requests.where(normalized_type(F.col("limit_type")) == "aiRequestsPerDay")
         .withColumn("month", month_key(F.col("ts"))).withColumn("m", F.coalesce("ai_minutes", F.lit(0))))
    r = with_plan(r, users)
    r = running_sum(r, ["user_id", "month"], ["ts", "request_id"], F.col("m"), utc_date(F.col("ts")), "_run")
    allowance = limit_of(F.col("plan"), "ai_minutes_per_month")
    r = r.withColumn("allowance", allowance)
    g = r.groupBy("user_id", "month", "allowance").agg(
        F.sum("m").cast("long").alias("minutes"),
        F.min(F.when((F.col("allowance") != UNLIMITED) & (F.col("_run") > F.col("allowance")), F.col("ts")))
        .alias("first_over_at"))
    return g.select("user_id", "month", "minutes", F.col("allowance").cast("long").alias("allowance"),
                    ((F.col("allowance") != UNLIMITED) & (F.col("minutes") > F.col("allowance"))).alias("over"),
                    "first_over_at")


def concurrent_connections(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per user and arrival day: peak simultaneously open requests and arrivals that found
    the plan's connection limit reached.  Requests are open on [ts, finished_at);
    at equal instants closings come first."""
    r = requests.where(F.col("finished_at").isNotNull() & (F.col("finished_at") > F.col("ts")))
    events = F.array(
        F.struct(F.col("ts").alias("at"), F.lit(1).alias("kind"), F.lit(1).alias("delta")),
        F.struct(F.col("finished_at").alias("at"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")))
    e = r.select("user_id", "request_id", F.explode(events).alias("e")).select("user_id", "request_id", "e.*")
    e = running_sum(e, ["user_id"], ["at", "kind", "request_id"], F.col("delta"), utc_date(F.col("at")), "open")
    arrivals = with_plan(e.where(F.col("kind") == 1), users)
    lim = limit_of(F.col("plan"), "connections")
    g = arrivals.withColumn("limit", lim).groupBy("user_id", utc_date(F.col("at")).alias("day"), "limit").agg(
        F.max("open").cast("long").alias("peak"),
        F.count(F.when(F.col("open") - 1 >= F.col("limit"), 1)).alias("at_limit"))
    return g.select("user_id", "day", "peak", F.col("limit").cast("long").alias("limit"), "at_limit")


def visible_history(daily: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Daily summaries whose age in whole days is within the plan's history window."""
    d = with_plan(daily, users)
    age = F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.to_timestamp("summary_date")))
                  / F.lit(86_400_000_000))
    hist = limit_of(F.col("plan"), "history_days")
    return d.where((hist == UNLIMITED) | (age <= hist)).select("user_id", "summary_date", "total_duration")


def storage_audit(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests over the plan's payload size, or at which cumulative bytes pass storage."""
    r = with_plan(requests, users)
    r = running_sum(r, ["user_id"], ["ts", "request_id"], F.col("bytes"), utc_date(F.col("ts")), "cumulative")
    payload = limit_of(F.col("plan"), "payload_mib").cast("long") * F.lit(1 << 20)
    storage_gib = limit_of(F.col("plan"), "storage_gib")
    oversize = F.col("bytes") > payload
    over = (storage_gib != UNLIMITED) & (F.col("cumulative") > storage_gib.cast("long") * F.lit(1 << 30))
    return (r.withColumn("oversize", oversize).withColumn("over_storage", over)
            .where(F.col("oversize") | F.col("over_storage"))
            .select("request_id", "user_id", "bytes", "cumulative", "oversize", "over_storage"))


REPORT_TIERS = tuple(plan for plan, limits in PLAN_LIMITS.items() if limits["reports"])
TEAM_ANALYTICS_TIERS = tuple(plan for plan, limits in PLAN_LIMITS.items() if limits["team_analytics"])


def entitled_rows(df: DataFrame, users: DataFrame, feature: str = "reports") -> DataFrame:
    """Rows of users whose plan includes ``feature`` ('reports' or 'team_analytics')."""
    tiers = {"reports": REPORT_TIERS, "team_analytics": TEAM_ANALYTICS_TIERS}[feature]
    allowed = users.where(F.col("tier").isin(list(tiers))).select("user_id")
    return df.join(allowed, "user_id", "left_semi")


QUANTILES = (0.5, 0.95, 0.99)
SLOW_MS = 500


def request_latency(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day and request type: requests, dropped and slow ones, and latency quantiles in ms.

    Each task summarizes its rows in a sketch, and only sketches are shuffled, so a day with
    most of the traffic costs no more than others.  A quantile's rank is off by at most
    one in ``accuracy`` of the group; the counts are exact.
    """
    latency = (F.unix_micros("finished_at") - F.unix_micros("ts")) / 1000
    r = requests.select(utc_date(F.col("ts")).alias("day"), F.lower(F.trim("limit_type")).alias("type"), latency.alias("ms"))
    found = r.groupBy("day", "type").agg(
        F.count("*").alias("requests"), F.count_if(F.col("ms").isNull()).alias("dropped"), F.count_if(F.col("ms") >= SLOW_MS).alias("slow"),
        F.percentile_approx("ms", list(QUANTILES), accuracy).alias("q"))
    return found.select("day", "type", "requests", "dropped", "slow", *(F.get("q", F.lit(i)).alias(f"p{round(100 * q)}") for i, q in enumerate(QUANTILES)))


# DuckDB statement of request metering over the input tables (plan limits as
# in PLAN_LIMITS); the tests compare the job with it.
METER_REQUESTS_SQL = """
WITH r AS (
  SELECT q.request_id, q.user_id, q.ts,
         CASE lower(trim(q.limit_type)) WHEN 'apirequestsperday' THEN 'apiRequestsPerDay'
              WHEN 'airequestsperday' THEN 'aiRequestsPerDay' ELSE q.limit_type END AS limit_type,
         coalesce(u.tier, 'FREE') AS plan
  FROM requests q LEFT JOIN users u ON u.user_id = q.user_id),
n AS (
  SELECT *, CAST(ts AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id, limit_type, CAST(ts AS DATE) ORDER BY ts, request_id) AS n
  FROM r),
l AS (
  SELECT *, CASE WHEN limit_type = 'apiRequestsPerDay' THEN
                   CASE plan WHEN 'PRO' THEN 10000 WHEN 'TEAM' THEN 50000 WHEN 'ENTERPRISE' THEN -1 ELSE 1000 END
                 WHEN limit_type = 'aiRequestsPerDay' THEN
                   CASE plan WHEN 'PRO' THEN 100 WHEN 'TEAM' THEN 500 WHEN 'ENTERPRISE' THEN -1 ELSE 10 END
            END AS lim
  FROM n)
SELECT request_id, user_id, limit_type, day, n, CAST(lim AS BIGINT) AS "limit",
       lim IS NULL OR lim = -1 OR n <= lim AS admitted
FROM l
"""

_PLAN_OF_REQUEST = """
SELECT q.*, coalesce(u.tier, 'FREE') AS plan FROM requests q LEFT JOIN users u ON u.user_id = q.user_id
"""

MONTHLY_AI_MINUTES_SQL = f"""
WITH r AS (
  SELECT *, strftime(ts, '%Y-%m') AS month, coalesce(ai_minutes, 0) AS m,
         CASE plan WHEN 'PRO' THEN 100 WHEN 'TEAM' THEN 500 WHEN 'ENTERPRISE' THEN -1 ELSE 10 END AS allowance
  FROM ({_PLAN_OF_REQUEST}) WHERE lower(trim(limit_type)) = 'airequestsperday'),
c AS (SELECT *, sum(m) OVER (PARTITION BY user_id, month ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS run
      FROM r)
SELECT user_id, month, CAST(sum(m) AS BIGINT) AS minutes, CAST(any_value(allowance) AS BIGINT) AS allowance,
       any_value(allowance) <> -1 AND sum(m) > any_value(allowance) AS over,
       min(ts) FILTER (WHERE allowance <> -1 AND run > allowance) AS first_over_at
FROM c GROUP BY 1, 2
"""

STORAGE_AUDIT_SQL = f"""
WITH c AS (
  SELECT *, sum(bytes) OVER (PARTITION BY user_id ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS cumulative,
         CASE plan WHEN 'PRO' THEN 5 WHEN 'TEAM' THEN 10 WHEN 'ENTERPRISE' THEN 100 ELSE 1 END * 1048576 AS payload,
         CASE plan WHEN 'PRO' THEN 10 WHEN 'TEAM' THEN 100 WHEN 'ENTERPRISE' THEN -1 ELSE 1 END AS storage_gib
  FROM ({_PLAN_OF_REQUEST}))
SELECT request_id, user_id, bytes, CAST(cumulative AS BIGINT) AS cumulative, bytes > payload AS oversize,
       storage_gib <> -1 AND cumulative > CAST(storage_gib AS BIGINT) * 1073741824 AS over_storage
FROM c WHERE bytes > payload OR (storage_gib <> -1 AND cumulative > CAST(storage_gib AS BIGINT) * 1073741824)
"""

CONCURRENT_CONNECTIONS_SQL = f"""
WITH r AS (SELECT * FROM ({_PLAN_OF_REQUEST}) WHERE finished_at IS NOT NULL AND finished_at > ts),
e AS (
  SELECT user_id, request_id, ts AS at_ts, 1 AS kind, 1 AS delta, plan FROM r
  UNION ALL SELECT user_id, request_id, finished_at, 0, -1, plan FROM r),
o AS (SELECT *, sum(delta) OVER (PARTITION BY user_id ORDER BY at_ts, kind, request_id ROWS UNBOUNDED PRECEDING) AS open
      FROM e),
a AS (SELECT *, CASE plan WHEN 'PRO' THEN 5 WHEN 'TEAM' THEN 20 WHEN 'ENTERPRISE' THEN 100 ELSE 2 END AS lim
      FROM o WHERE kind = 1)
SELECT user_id, CAST(at_ts AS DATE) AS day, CAST(max(open) AS BIGINT) AS peak, CAST(any_value(lim) AS BIGINT) AS "limit",
       count(*) FILTER (WHERE open - 1 >= lim) AS at_limit
FROM a GROUP BY 1, 2
"""

PLAN_USAGE_SQL = """
WITH r AS (
  SELECT user_id, count(*) FILTER (WHERE lower(trim(limit_type)) = 'apirequestsperday') AS api,
         count(*) FILTER (WHERE lower(trim(limit_type)) = 'airequestsperday') AS ai
  FROM requests WHERE CAST(ts AS DATE) = DATE '2024-06-28' GROUP BY 1),
p AS (SELECT owner_id AS user_id, count(*) AS n FROM projects GROUP BY 1),
u AS (
  SELECT users.user_id, coalesce(tier, 'FREE') AS plan, coalesce(api, 0) AS api, coalesce(ai, 0) AS ai,
         coalesce(n, 0) AS projects
  FROM users LEFT JOIN r USING (user_id) LEFT JOIN p USING (user_id)),
x AS (
  SELECT user_id, 'api_calls' AS resource, api AS used,
         CASE plan WHEN 'PRO' THEN 10000 WHEN 'TEAM' THEN 50000 WHEN 'ENTERPRISE' THEN -1 ELSE 1000 END AS lim FROM u
  UNION ALL SELECT user_id, 'ai_calls', ai,
         CASE plan WHEN 'PRO' THEN 100 WHEN 'TEAM' THEN 500 WHEN 'ENTERPRISE' THEN -1 ELSE 10 END FROM u
  UNION ALL SELECT user_id, 'projects', projects, CASE plan WHEN 'FREE' THEN 3 ELSE -1 END FROM u)
SELECT user_id, resource, CAST(used AS BIGINT) AS used, CAST(lim AS BIGINT) AS "limit",
       CAST(CASE WHEN lim = -1 THEN -1 ELSE greatest(0, lim - used) END AS BIGINT) AS remaining,
       lim <> -1 AND used >= lim AS blocked
FROM x
"""

VISIBLE_HISTORY_SQL = f"""
SELECT d.user_id, d.summary_date, d.total_duration
FROM ({DAILY_SUMMARIES_SQL}) d LEFT JOIN users u USING (user_id)
WHERE CASE coalesce(u.tier, 'FREE') WHEN 'ENTERPRISE' THEN true
           ELSE floor((epoch_us(TIMESTAMP '2024-07-01') - epoch_us(CAST(d.summary_date AS TIMESTAMP))) / 86400000000)
                <= CASE coalesce(u.tier, 'FREE') WHEN 'PRO' THEN 90 WHEN 'TEAM' THEN 365 ELSE 14 END END
"""

ENTITLED_REPORTS_SQL = f"""
SELECT d.user_id, d.summary_date, d.total_duration
FROM ({DAILY_SUMMARIES_SQL}) d JOIN users u USING (user_id) WHERE u.tier IN ('PRO', 'TEAM', 'ENTERPRISE')
"""
