"""Checks of stored tables against rules that plain files do not enforce.

One scan checks all rules of a table: each row gives one item per rule, with the value
the rule is about.  Items are counted per value before anything is compared, so a value
that a third of all rows share is one row when it meets the values referred to.  A second
scan finds the rows with broken values.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    kind: str                         # unique, reference or allowed
    table: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()      # allowed ones, or table and column referred to

    @property
    def target(self) -> str:
        return f"{self.table}.{'+'.join(self.columns)}"


PLANS = ("FREE", "PRO", "TEAM", "ENTERPRISE")
RULES = (
    Rule("unique", "users", ("username",)), Rule("unique", "users", ("email",)), Rule("unique", "users", ("customer_id",)),
    Rule("unique", "teams", ("customer_id",)), Rule("unique", "projects", ("owner_id", "name")),
    Rule("reference", "heartbeats", ("user_id",), ("users", "user_id")), Rule("reference", "projects", ("owner_id",), ("users", "user_id")),
    Rule("reference", "requests", ("user_id",), ("users", "user_id")), Rule("reference", "users", ("team_id",), ("teams", "team_id")),
    Rule("allowed", "users", ("app_name",), ("X", "LinkedIn")), Rule("allowed", "users", ("tier",), PLANS),
    Rule("allowed", "teams", ("tier",), PLANS), Rule("allowed", "users", ("billing_interval",), ("MONTHLY", "ANNUAL")),
)
KEYS = {"users": "user_id", "teams": "team_id", "projects": "project_id", "heartbeats": "heartbeat_id", "requests": "request_id"}


def _item(rule: Rule) -> Column:
    """The rule's item for a row: null if a value is null, or is an allowed one."""
    values = [F.col(c) for c in rule.columns]
    checked = reduce(lambda a, b: a & b, (v.isNotNull() for v in values))
    if rule.kind == "allowed":
        checked &= ~values[0].isin(*rule.values)
    return F.when(checked, F.struct(F.lit(rule.kind).alias("rule"), F.lit(rule.target).alias("target"),
                                    F.to_json(F.struct(*values)).alias("value")))


def offending_rows(tables: dict[str, DataFrame], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(rule, target, key, value)`` of every row that breaks a rule; nulls never do."""
    found = []
    for table in dict.fromkeys(r.table for r in rules):
        own = [r for r in rules if r.table == table]
        items = tables[table].select(F.col(KEYS[table]).cast("long").alias("key"), F.explode(F.array_compact(F.array(*map(_item, own)))).alias("i")).select("key", "i.*")
        counted = items.groupBy("rule", "target", "value").agg(F.count("*").alias("n"))
        broken = counted.where((F.col("rule") == "allowed") | (F.col("rule") == "unique") & (F.col("n") > 1))
        for r in own:
            if r.kind == "reference":
                other, column = r.values
                known = tables[other].select(F.to_json(F.struct(F.col(column).alias(r.columns[0]))).alias("value")).distinct()
                broken = broken.unionByName(counted.where((F.col("rule") == r.kind) & (F.col("target") == r.target)).join(known, "value", "left_anti"))
        found.append(items.join(broken, ["rule", "target", "value"], "left_semi"))
    return reduce(DataFrame.unionByName, found).select("rule", "target", "key", "value")


def violations(offending: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Number of offending rows for each rule and target, zeros included."""
    every = offending.sparkSession.createDataFrame([(r.kind, r.target) for r in rules], "rule string, target string")
    counted = offending.groupBy("rule", "target").agg(F.count("*").alias("n"))
    return every.join(counted, ["rule", "target"], "left").select("rule", "target", F.coalesce("n", F.lit(0)).cast("long").alias("violations"))


def _rule_sql(r: Rule) -> str:
    column = ", ".join(r.columns)
    present = " AND ".join(f"{c} IS NOT NULL" for c in r.columns)
    if r.kind == "unique":
        count = f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {r.table} WHERE {present} GROUP BY {column}) WHERE n > 1"
    elif r.kind == "reference":
        count = f"SELECT count(*) FROM {r.table} WHERE {present} AND {column} NOT IN (SELECT {r.values[1]} FROM {r.values[0]} WHERE {r.values[1]} IS NOT NULL)"
    else:
        count = f"SELECT count(*) FROM {r.table} WHERE {column} NOT IN {r.values}"
    return f"SELECT '{r.kind}' AS rule, '{r.target}' AS target, CAST(({count}) AS BIGINT) AS violations"


# DuckDB statement that checks each rule on its own.
CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(map(_rule_sql, RULES))
