"""Runnable jobs: usage metering, plan audits, billing, profiles and preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import accounts, billing, usage
from cadence.plans.common import AS_OF, daily
from cadence.session import run_dir
from cadence.sources.tables import Tables

USAGE_DAY = "2024-06-28"


def meter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit or deny every logged request against its daily plan quota.

    Writes the decisions and the usage counters per user, type and day.
    """
    out, t = run_dir(spark, "metering"), Tables(spark, data_dir)
    usage.meter_requests(t.requests, t.users).write.parquet(f"{out}/requests")
    metered = spark.read.parquet(f"{out}/requests")
    usage.daily_usage_counters(metered).write.parquet(f"{out}/daily_counters")
    return metered


def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily response times and dropped connections by request type."""
    return usage.request_latency(Tables(spark, data_dir).requests)


def plan_usage(spark: SparkSession, data_dir: str, as_of=USAGE_DAY) -> DataFrame:
    t = Tables(spark, data_dir)
    return usage.plan_usage(t.requests, t.users, t.projects, as_of)


def monthly_ai_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return usage.monthly_ai_minutes(t.requests, t.users)


def concurrent_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return usage.concurrent_connections(t.requests, t.users)


def visible_history(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return usage.visible_history(daily(spark, data_dir), Tables(spark, data_dir).users, as_of)


def storage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return usage.storage_audit(t.requests, t.users)


def entitled_reports(spark: SparkSession, data_dir: str, feature: str = "reports") -> DataFrame:
    d = daily(spark, data_dir).select("user_id", "summary_date", "total_duration")
    return usage.entitled_rows(d, Tables(spark, data_dir).users, feature)


def subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's current subscription; a users table that holds it is written, the input stays as it is."""
    out, users = run_dir(spark, "subscriptions"), Tables(spark, data_dir).users
    state = billing.subscription_state(users, Tables(spark, data_dir).billing_events)
    kept = [c for c in users.columns if c == "user_id" or c not in state.columns]
    users.select(*kept).join(state, "user_id").select(*users.columns).write.parquet(f"{out}/users")
    return spark.read.parquet(f"{out}/users").select(*state.columns)


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's plan over time."""
    t = Tables(spark, data_dir)
    return billing.plan_history(t.users, t.billing_events)


def invoice_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return billing.invoice_ledger(t.billing_events, t.users)


def apply_profile_patches(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Apply profile edits in order; rejected edits are written with their reason."""
    t = Tables(spark, data_dir)
    final, rejected = accounts.apply_profile_patches(t.users, t.user_patches)
    rejected.write.mode("overwrite").parquet(rejects_path or f"{run_dir(spark, 'profile_patches')}/rejected")
    return final


def effective_preferences(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Effective preferences; the upserted preference documents are stored first."""
    t = Tables(spark, data_dir)
    docs = accounts.preference_documents(t.users, t.user_patches)
    path = store_path or f"{run_dir(spark, 'preferences')}/documents"
    docs.write.mode("overwrite").parquet(path)
    return accounts.effective_preferences(spark.read.parquet(path))


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return accounts.user_directory(t.users, t.projects)


def export_activity(spark: SparkSession, data_dir: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Export daily summaries of entitled users, partitioned by user, in ``fmt``."""
    work = run_dir(spark, "export")
    daily(spark, data_dir).write.parquet(f"{work}/daily")          # read for the files and for the returned rows
    return accounts.export_activity(spark.read.parquet(f"{work}/daily"), Tables(spark, data_dir).users, path or f"{work}/{fmt}", fmt)
