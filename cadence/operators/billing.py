"""Subscription state and invoice ledger from payment webhooks.

Webhooks arrive in delivery order and some are delivered twice; state is
rebuilt in event-time order instead: the latest event per customer (by
``(ts, event_id)``) decides the tier and end, the latest create/update decides
start and interval.  Each is a per-customer ``max_by`` -- a partial aggregate,
no ordering of the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUB_CHANGE = ("customer.subscription.created", "customer.subscription.updated")
SUB_DELETED = "customer.subscription.deleted"
INVOICE_TYPES = ("invoice.paid", "invoice.payment_failed")


def unique_events(events: DataFrame) -> DataFrame:
    """Events with repeated deliveries removed (copies share their event_id)."""
    return events.dropDuplicates(["event_id"])


def tier_from_nickname(nickname: Column) -> Column:
    """First word of the trimmed price nickname, upper-cased ('team yearly ' -> 'TEAM')."""
    return F.upper(F.element_at(F.split(F.trim(nickname), r"\s+"), 1))


def interval_name(interval: Column) -> Column:
    return F.when(interval == "month", "MONTHLY").when(interval == "year", "ANNUAL")


def subscription_state(users: DataFrame, billing_events: DataFrame) -> DataFrame:
    """Every user's current tier, subscription start, end and billing interval."""
    ev = unique_events(billing_events).where(F.col("type").isin(*SUB_CHANGE, SUB_DELETED))
    order = F.struct("ts", "event_id")
    is_change = F.col("type").isin(*SUB_CHANGE)
    last_end = F.when(F.col("type") == SUB_DELETED, F.coalesce(F.timestamp_seconds("period_end"), F.col("ts"))) \
        .otherwise(F.timestamp_seconds("period_end"))
    per = ev.groupBy("customer_id").agg(
        F.max_by(F.struct(F.col("type").alias("t"), tier_from_nickname(F.col("nickname")).alias("tier"),
                          last_end.alias("end")), order).alias("last"),
        F.max_by(F.when(is_change, F.struct(F.timestamp_seconds("period_start").alias("start"),
                                            interval_name(F.col("interval")).alias("interval"))),
                 F.when(is_change, order)).alias("change"),
        F.count(F.when(is_change, 1)).alias("_changes"))
    u = users.join(per, "customer_id", "left")
    has = F.col("last").isNotNull()
    tier = F.when(~has, F.col("tier")).when(F.col("last.t") == SUB_DELETED, F.lit("FREE")).otherwise(
        F.col("last.tier"))
    start = F.when(F.col("_changes") > 0, F.col("change.start")).otherwise(F.col("subscription_start"))
    interval = F.when(F.col("_changes") > 0, F.col("change.interval")).otherwise(F.col("billing_interval"))
    end = F.when(has, F.col("last.end")).otherwise(F.col("subscription_end"))
    return u.select("user_id", tier.alias("tier"), start.alias("subscription_start"), end.alias("subscription_end"),
                    interval.alias("billing_interval"))


def plan_history(users: DataFrame, billing_events: DataFrame) -> DataFrame:
    """Every user's periods of one tier, as long as possible: ``user_id, tier, valid_from, valid_to``.

    The first period starts with null and the last ends with null.  Of several events at one
    instant the last by id decides.
    """
    ev = unique_events(billing_events).where(F.col("type").isin(*SUB_CHANGE, SUB_DELETED))
    tier = F.when(F.col("type") == SUB_DELETED, "FREE").otherwise(tier_from_nickname(F.col("nickname")))
    at = ev.groupBy("customer_id", F.col("ts").alias("valid_from")).agg(F.max_by(F.struct(tier.alias("tier")), "event_id").alias("after"))
    changes = users.select("user_id", "customer_id").join(at, "customer_id").select("user_id", "after.tier", "valid_from")
    stored = users.select("user_id", "tier", F.lit(None).cast("timestamp").alias("valid_from"))
    w = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("valid_from"))          # a user has few plan changes
    points = stored.unionByName(changes).withColumn("_new", F.col("valid_from").isNull() | ~F.col("tier").eqNullSafe(F.lag("tier").over(w)))
    return points.where("_new").select("user_id", "tier", "valid_from", F.lead("valid_from").over(w).alias("valid_to"))


def invoice_ledger(billing_events: DataFrame, users: DataFrame) -> DataFrame:
    """One row per invoice of a known customer: latest payment state, amount, dates."""
    ev = (unique_events(billing_events).where(F.col("type").isin(*INVOICE_TYPES) & F.col("invoice_id").isNotNull())
          .join(users.where(F.col("customer_id").isNotNull()).select("customer_id", "user_id"), "customer_id"))
    last = F.max_by(F.struct("type", "amount_paid", "amount_due", "currency", "ts", "user_id"),
                    F.struct("ts", "event_id"))
    g = ev.groupBy("invoice_id").agg(last.alias("l"), F.min("ts").alias("created_at"))
    paid = F.col("l.type") == "invoice.paid"
    cents = F.when(paid, F.col("l.amount_paid")).otherwise(F.col("l.amount_due"))
    return g.select("invoice_id", F.col("l.user_id").alias("user_id"),
                    F.when(paid, "paid").otherwise("failed").alias("status"),
                    (cents.cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("amount"),
                    F.coalesce(F.upper("l.currency"), F.lit("USD")).alias("currency"), "created_at",
                    F.when(paid, F.col("l.ts")).alias("paid_at"))


# DuckDB statement of the invoice ledger over the input tables; the tests
# compare the job with it.
INVOICE_LEDGER_SQL = """
WITH e AS (
  SELECT DISTINCT ON (event_id) * FROM billing_events ORDER BY event_id),
i AS (
  SELECT e.*, u.user_id FROM e JOIN users u ON u.customer_id = e.customer_id
  WHERE e.type IN ('invoice.paid', 'invoice.payment_failed') AND e.invoice_id IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY ts DESC, event_id DESC) AS k,
         min(ts) OVER (PARTITION BY invoice_id) AS first_ts
  FROM i)
SELECT invoice_id, user_id, CASE WHEN type = 'invoice.paid' THEN 'paid' ELSE 'failed' END AS status,
       CAST(CASE WHEN type = 'invoice.paid' THEN amount_paid ELSE amount_due END AS DECIMAL(12, 0)) / 100 AS amount,
       coalesce(upper(currency), 'USD') AS currency, first_ts AS created_at,
       CASE WHEN type = 'invoice.paid' THEN ts END AS paid_at
FROM r WHERE k = 1
"""

SUBSCRIPTION_STATE_SQL = """
WITH e AS (
  SELECT DISTINCT ON (event_id) * FROM billing_events ORDER BY event_id),
s AS (SELECT * FROM e WHERE type LIKE 'customer.subscription.%'),
last_any AS (
  SELECT DISTINCT ON (customer_id) customer_id, type,
         upper(split_part(trim(nickname), ' ', 1)) AS tier,
         CASE WHEN type = 'customer.subscription.deleted' THEN coalesce(to_timestamp(period_end), ts)
              ELSE to_timestamp(period_end) END AS end_at
  FROM s ORDER BY customer_id, ts DESC, event_id DESC),
last_change AS (
  SELECT DISTINCT ON (customer_id) customer_id, to_timestamp(period_start) AS start_at,
         CASE "interval" WHEN 'month' THEN 'MONTHLY' WHEN 'year' THEN 'ANNUAL' END AS interval_name
  FROM s WHERE type <> 'customer.subscription.deleted' ORDER BY customer_id, ts DESC, event_id DESC)
SELECT u.user_id,
       CASE WHEN a.customer_id IS NULL THEN u.tier WHEN a.type = 'customer.subscription.deleted' THEN 'FREE'
            ELSE a.tier END AS tier,
       CASE WHEN c.customer_id IS NULL THEN u.subscription_start ELSE c.start_at END AS subscription_start,
       CASE WHEN a.customer_id IS NULL THEN u.subscription_end ELSE a.end_at END AS subscription_end,
       CASE WHEN c.customer_id IS NULL THEN u.billing_interval ELSE c.interval_name END AS billing_interval
FROM users u LEFT JOIN last_any a ON a.customer_id = u.customer_id
LEFT JOIN last_change c ON c.customer_id = u.customer_id
"""

PLAN_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, type, customer_id, nickname FROM billing_events WHERE type LIKE 'customer.subscription.%'),
t AS (SELECT customer_id, ts, CASE WHEN type = 'customer.subscription.deleted' THEN 'FREE' ELSE upper(string_split(trim(nickname), ' ')[1]) END AS tier
      FROM e QUALIFY row_number() OVER (PARTITION BY customer_id, ts ORDER BY event_id DESC) = 1),
p AS (SELECT user_id, tier, NULL::TIMESTAMP AS valid_from FROM users
      UNION ALL SELECT user_id, t.tier, t.ts FROM users JOIN t USING (customer_id)),
s AS (SELECT * FROM p QUALIFY valid_from IS NULL OR tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST))
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM s
"""
