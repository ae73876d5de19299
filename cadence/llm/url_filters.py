"""URL filtering by host and path rules.

Each URL is expanded into all expressions a rule could have: every suffix of its
host with every leading part of its path.  The expressions meet the rules in an
equi-join on the first 32 bits of their digests, the full digests confirm a match,
and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

# host and path of each rule, and what it decides
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    marked = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*+", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)
    return F.when(marked, host).otherwise(""), F.when(marked, path).otherwise("")


def expressions(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Host suffixes of at most ``labels`` labels, each with the path cut after each of its
    first ``depth`` slashes; longer rules do not exist, so nothing is missed."""
    parts = F.split(host, r"\.")
    n = F.size(parts)
    hosts = F.transform(F.sequence(F.lit(1), F.least(n, F.lit(labels))),
                        lambda k: F.array_join(F.slice(parts, n - k + 1, k), "."))
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    paths = F.when(slashes > 0, F.transform(F.sequence(F.lit(1), F.least(slashes, F.lit(depth))),
                                            lambda k: F.concat(F.call_function("substring_index", path, F.lit("/"), k), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``url, host, path, rule, verdict`` for each distinct url of ``pages``.

    ``rules(rule, verdict)`` holds expressions like ``example.com/blog/``: a host, which
    includes its subdomains, and the start of a path that ends with a slash.  The
    longest matching rule decides, of equal ones ``allow``; without one the verdict is
    ``default`` and ``rule`` is null.  A null url is one of the distinct urls.
    """
    rules = rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("rule_verdict")).withColumn(
        "rule_digest", F.sha2("rule", 256))
    size = rules.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))),
                     F.max(F.length("rule") - F.length(F.replace("rule", F.lit("/"), F.lit(""))))).first()
    urls = pages.select("url").distinct()
    host, path = host_and_path(F.col("url"))
    parsed = urls.select("url", host.alias("host"), path.alias("path"))
    exploded = parsed.select("url", F.explode(expressions(F.col("host"), F.col("path"), size[0] or 1, size[1] or 1)).alias("expression"))
    digests = exploded.select("url", F.sha2("expression", 256).alias("digest"))
    short = F.substring("digest", 1, 8)
    matched = (digests.withColumn("short", short)
               .join(rules.withColumn("short", F.substring("rule_digest", 1, 8)), "short")
               .where("digest = rule_digest")
               .groupBy("url").agg(F.max(F.struct(F.length("rule").alias("length"), F.col("rule_verdict") == "allow",
                                                  "rule", "rule_verdict")).alias("best")))
    return parsed.join(matched, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used by their URLs: one row per page, with the rule that decided."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    judged = judge_urls(pages, rules)
    return (pages.join(judged.withColumnRenamed("url", "judged_url"), F.col("url").eqNullSafe(F.col("judged_url")), "left")
            .select("page_id", "host", "path", "rule", "verdict"))
