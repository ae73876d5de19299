"""User profiles, preferences, directory and exports.

Profile edits are applied in ``seq`` order.  Most fields are independent per
user ("latest accepted value wins", a per-user ``max_by``).  Only usernames
interact across users: an edit is rejected when the name is currently held by
someone else, which depends on earlier accepted edits.  That dependency only
points backwards in ``seq``, so acceptance is solved by a short fixpoint
iteration over the (small) set of username edits: each round re-derives every
edit's collision status from the previous round's decisions; after ``d``
rounds all edits with dependency depth below ``d`` are final.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.exports import per_user_writer
from cadence.operators.usage import entitled_rows
from cadence.session import run_dir

VALID_APPS = ("X", "LinkedIn")
PROFILE_KEYS = ("username", "app_name", "profile_url", "timezone", "is_private")
NULLABLE_KEYS = ("profile_url", "timezone")
PREFERENCE_DOCS = ("dashboard", "notifications", "appearance", "goals")


def _doc(patch: Column) -> Column:
    return F.from_json(patch, "map<string,string>")


def parsed_profile_patches(patches: DataFrame, users: DataFrame) -> DataFrame:
    """Profile patches of known users with their document and a pre-check reason."""
    p = (patches.where(F.col("kind") == "profile").join(users.select("user_id"), "user_id", "left_semi")
         .withColumn("doc", _doc(F.col("patch"))))
    app = F.col("doc")["app_name"]
    reason = (F.when(F.col("doc").isNull(), "malformed")
              .when(F.map_contains_key("doc", "app_name") & app.isNotNull() & ~app.isin(*VALID_APPS),
                    "invalid_app_name"))
    return p.withColumn("reason", reason).withColumn("new_name", F.col("doc")["username"])


def _username_decisions(cands: DataFrame, users: DataFrame) -> DataFrame:
    """Fixpoint over username edits: ``(seq, accepted)``.

    Each round settles at least the earliest open edit, so the loop ends.

    ``cands``: (seq, user_id, new_name) of edits that passed the pre-checks.
    """
    spark = cands.sparkSession
    work = run_dir(spark, "username_rounds")

    def materialize(df: DataFrame, i: int) -> DataFrame:
        # Each round's decisions are written to the shared folder, cutting the lineage.
        df.write.mode("overwrite").parquet(f"{work}/round={i}")
        return spark.read.parquet(f"{work}/round={i}")

    originals = users.select(F.col("user_id").alias("v"), F.col("username").alias("new_name"))
    status = materialize(cands.select("seq", F.lit(True).alias("accepted")), 0)
    for i in count(1):
        acc = cands.join(status.where("accepted"), "seq")
        by_user = Window.partitionBy("user_id").orderBy("seq")
        acc = acc.withColumn("next_seq", F.lead("seq").over(by_user))
        first_acc = acc.groupBy(F.col("user_id").alias("v")).agg(F.min("seq").alias("first_seq"))
        p = cands.alias("p")
        # Holders who still carry their original name at the edit's seq.
        orig_hit = (p.join(originals, "new_name").where(F.col("v") != F.col("p.user_id"))
                    .join(first_acc, "v", "left")
                    .where(F.col("first_seq").isNull() | (F.col("first_seq") > F.col("p.seq")))
                    .select(F.col("p.seq").alias("seq")))
        # Holders whose latest accepted edit before this seq set the same name.
        q = acc.select(F.col("user_id").alias("v"), F.col("new_name"), F.col("seq").alias("qseq"), "next_seq")
        edit_hit = (p.join(q, "new_name").where((F.col("v") != F.col("p.user_id")) & (F.col("qseq") < F.col("p.seq"))
                                                 & (F.col("next_seq").isNull() | (F.col("next_seq") > F.col("p.seq"))))
                    .select(F.col("p.seq").alias("seq")))
        taken = orig_hit.unionByName(edit_hit).distinct().withColumn("taken", F.lit(True))
        new = materialize(cands.select("seq").join(taken, "seq", "left")
                          .select("seq", F.col("taken").isNull().alias("accepted")), i)
        before = status.select("seq", F.col("accepted").alias("_before"))
        changed = new.join(before, "seq").where(F.col("accepted") != F.col("_before")).count()
        status = new
        if changed == 0:
            break
    return status


def apply_profile_patches(users: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply profile edits; returns (final users, rejected edits with a reason)."""
    p = parsed_profile_patches(patches, users)
    cands = p.where(F.col("reason").isNull() & F.col("new_name").isNotNull()).select("seq", "user_id", "new_name")
    decisions = _username_decisions(cands, users)
    p = (p.join(decisions, "seq", "left")
         .withColumn("reason", F.when(F.col("reason").isNull() & (F.col("accepted") == F.lit(False)), "username_taken")
                     .otherwise(F.col("reason"))))
    ok = p.where(F.col("reason").isNull())
    latest = []
    for key in PROFILE_KEYS:
        present = F.map_contains_key("doc", key)
        if key not in NULLABLE_KEYS:
            present = present & F.col("doc")[key].isNotNull()
        latest.append(F.max_by(F.when(present, F.struct(F.col("doc")[key].alias("v"))),
                               F.when(present, F.col("seq"))).alias(key))
    upd = ok.groupBy("user_id").agg(*latest)
    counts = p.groupBy("user_id").agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("patches_applied"),
                                      F.count(F.when(F.col("reason").isNotNull(), 1)).alias("patches_rejected"))
    u = users.join(upd.select("user_id", *[F.col(k).alias(f"_{k}") for k in PROFILE_KEYS]), "user_id", "left")
    u = u.join(counts, "user_id", "left")

    def pick(key: str, cast: str = "string") -> Column:
        newer = F.col(f"_{key}")
        valid = newer["v"].isNull() | newer["v"].try_cast(cast).isNotNull()
        return F.when(newer.isNotNull() & valid, newer["v"].try_cast(cast)).otherwise(F.col(key)).alias(key)

    final = u.select("user_id", pick("username"), pick("app_name"), pick("profile_url"), pick("timezone"),
                     pick("is_private", "boolean"),
                     F.coalesce("patches_applied", F.lit(0)).cast("long").alias("patches_applied"),
                     F.coalesce("patches_rejected", F.lit(0)).cast("long").alias("patches_rejected"))
    rejected = p.where(F.col("reason").isNotNull()).select("seq", "user_id", "ts", "patch", "reason")
    return final, rejected


def preference_documents(users: DataFrame, patches: DataFrame) -> DataFrame:
    """Per user the latest value of each preference document (upserted by later edits)."""
    p = patches.where(F.col("kind") == "preferences").withColumn("doc", _doc(F.col("patch"))).where(
        F.col("doc").isNotNull())
    docs = [F.max_by(F.when(F.map_contains_key("doc", k), F.struct(F.col("doc")[k].alias("v"))),
                     F.when(F.map_contains_key("doc", k), F.col("seq")))["v"].alias(k) for k in PREFERENCE_DOCS]
    latest = p.groupBy("user_id").agg(*docs)
    return users.select("user_id").join(latest, "user_id", "left")


def effective_preferences(documents: DataFrame) -> DataFrame:
    """Effective settings from the stored documents, defaults filling gaps."""
    def get(doc: str, path: str) -> Column:
        return F.get_json_object(F.col(doc), path)

    return documents.select(
        "user_id",
        F.coalesce(get("dashboard", "$.defaultRange"), F.lit("last_7_days")).alias("default_range"),
        F.coalesce(get("dashboard", "$.workingHours.start").try_cast("long"), F.lit(9)).cast("long").alias("work_start"),
        F.coalesce(get("dashboard", "$.workingHours.end").try_cast("long"), F.lit(17)).cast("long").alias("work_end"),
        F.coalesce(get("goals", "$.daily").try_cast("long"), F.lit(7200)).cast("long").alias("daily_goal"),
        F.coalesce(get("goals", "$.weekly").try_cast("long"), F.lit(36000)).cast("long").alias("weekly_goal"),
        get("appearance", "$.theme").alias("theme"),
        get("notifications", "$.email").try_cast("boolean").alias("email_notifications"))


def user_directory(users: DataFrame, projects: DataFrame) -> DataFrame:
    """Public profiles with their number of owned projects."""
    owned = projects.groupBy(F.col("owner_id").alias("user_id")).agg(F.count(F.lit(1)).alias("projects"))
    return (users.where(~F.col("is_private")).join(owned, "user_id", "left")
            .select("user_id", "username", "profile_url", "app_name", "timezone",
                    F.coalesce("projects", F.lit(0)).cast("long").alias("projects")))


EXPORT_FORMATS = ("json", "csv", "parquet")


def export_activity(daily: DataFrame, users: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write daily summaries of users whose plan allows export, partitioned by user.

    ``path`` must not exist yet; the written files hold exactly the returned rows.
    """
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"format must be one of {EXPORT_FORMATS}")
    rows = entitled_rows(daily, users, "reports").select("user_id", "summary_date", "total_duration")
    # Never replace an existing folder: exports go to a new location each time.
    writer = per_user_writer(rows).mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        getattr(writer, fmt)(path)
    return rows


# DuckDB statement of the public directory over the input tables.
USER_DIRECTORY_SQL = """
SELECT u.user_id, u.username, u.profile_url, u.app_name, u.timezone, count(p.project_id) AS projects
FROM users u LEFT JOIN projects p ON p.owner_id = u.user_id
WHERE NOT u.is_private GROUP BY 1, 2, 3, 4, 5
"""
