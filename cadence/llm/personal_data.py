"""Personal data in documents: format rules, and a classifier for what they leave open.

Formats that can be checked (e-mail and IP addresses, card and phone numbers) are
found by rule.  Generators with high recall propose further spans, numbers and long
tokens; boosted trees score them by their format and context, and those above a
threshold calibrated on held-out spans are added.  Everything is a DataFrame
expression or Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import tables
from cadence.llm.quality import let
from cadence.llm.tables import Workspace

TRAINING_SPANS = 4000        # distinct spans that the classifier is fitted on, at most; half for each label
STEPS = 10_000               # of scores, in the histogram that gives the threshold
MIN_PRECISION = 0.95         # on held-out spans

# Possessive repeats and starts only at the edge of a run keep every pattern linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TOKEN = r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+"
NUMBER = r"(?<![0-9])[0-9][ ().0-9-]{5,}[0-9]"
NAMED = r"(?i)(token|key|secret|password|passwd|credential)s?[\"']?\s*[=:]\s*[\"']?$"

FEATURES = {
    "length": lambda s: F.length(s),
    "digits": lambda s: F.length(F.regexp_replace(s, "[^0-9]", "")),
    "upper": lambda s: F.length(F.regexp_replace(s, "[^A-Z]", "")),
    "hex_letters": lambda s: F.length(F.regexp_replace(s, "[^a-fA-F]", "")),
    "other_letters": lambda s: F.length(F.regexp_replace(s, "[^g-zG-Z]", "")),
    "separators": lambda s: F.length(F.regexp_replace(s, "[A-Za-z0-9]", "")),
    "changes": lambda s: F.size(F.regexp_extract_all(s, F.lit("[0-9]+|[A-Za-z]+"), F.lit(0))),
}


def spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: structs of start, end (code points) and value."""
    def place(found: Column) -> Column:
        def located(gaps: Column) -> Column:
            start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

            def step(state: Column, k: Column) -> Column:
                begin = state.at + F.length(gaps[k])
                end = begin + F.length(found[k])
                return F.struct(end.alias("at"), F.concat(state.out, F.array(F.struct(
                    begin.alias("start"), end.alias("end"), found[k].alias("value")))).alias("out"))

            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda state: state.out)

        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), located)).otherwise(
            F.array().cast("array<struct<start:int,end:int,value:string>>"))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def checked_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind that its own check accepts."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
    size = lambda s: F.length(digits(s.value))
    numbers = text.rlike("[0-9]")
    return {
        "email": F.when(F.contains(text, F.lit("@")), spans(text, EMAIL)).otherwise(none),
        "ip": F.when(numbers, F.filter(spans(text, IP), lambda s: s.value.rlike(rf"^{part}\.{part}\.{part}\.{part}$"))).otherwise(none),
        "card": F.when(numbers, F.filter(spans(text, CARD), lambda s: F.when(
            size(s).between(13, 19), let(digits(s.value), passes_luhn)).otherwise(False))).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(spans(text, PHONE), lambda s: size(s).between(9, 15))).otherwise(none),
    }


def with_context(text: Column, found: Column) -> Column:
    return F.transform(found, lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), s.value.alias("value"),
        F.substring(text, F.greatest(s.start - 23, F.lit(1)), F.least(s.start, F.lit(24))).alias("before")))


def select_proposed(work: Workspace, proposed: DataFrame) -> DataFrame:
    """The proposed spans that the classifier accepts.

    It learns from spans whose kind is known: those that overlap a checked span, or that
    a name like ``token =`` introduces, against numbers that fail every check.  The
    threshold is the lowest that keeps the precision on all held-out spans.  Without enough
    distinct spans of both kinds nothing is accepted.
    """
    features = list(FEATURES) + ["quoted", "named"]
    rows = proposed.select("*", *(f(F.col("value")).cast("double").alias(n) for n, f in FEATURES.items()),
                           F.col("before").rlike("[\"'`]$").cast("double").alias("quoted"),
                           F.col("before").rlike(NAMED).cast("double").alias("named"))
    rows = work.table(VectorAssembler(inputCols=features, outputCol="features").transform(rows)
                      .withColumn("label", F.when(F.col("checked") | (F.col("named") == 1), 1.0).otherwise(0.0))
                      .withColumn("held_out", F.pmod(F.xxhash64("value"), F.lit(3)) == 0).drop(*FEATURES), "proposed")
    # these columns determine the features, so any copy will do
    distinct = rows.where("not held_out").dropDuplicates(["value", "quoted", "named", "label"])
    order = F.xxhash64("value", "quoted", "named"), "value", "quoted", "named"
    known, others = (distinct.where(F.col("label") == x).orderBy(*order).limit(TRAINING_SPANS // 2).select("features", "label") for x in (1.0, 0.0))
    sample = work.table(known.union(others), "training")
    sizes = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    if min(sizes.get(0.0, 0), sizes.get(1.0, 0)) < 5:
        return rows.where("false")
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=7).fit(sample)
    score = F.floor(vector_to_array("probability")[1] * STEPS).cast("int")
    scored = work.table(model.transform(rows).select("row", "start", "end", "checked", "held_out", "label", score.alias("score")), "scored")
    histogram = scored.where("held_out").groupBy("score").agg(F.sum("label"), F.count("*")).collect()   # a row for each step at most
    threshold, right, n = STEPS + 1, 0.0, 0
    for value, labels, count in sorted(histogram, reverse=True):
        right, n = right + labels, n + count
        if right / n >= MIN_PRECISION:
            threshold = value
    return scored.where(~F.col("checked") & (F.col("score") >= max(threshold, STEPS // 2)))


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, checked, spans`` for each row of ``docs``.

    ``checked`` and ``spans`` list ``kind:start:end`` (code points, end exclusive), by kind
    and start: the spans found by format alone, and all.  A null text is empty.  Every row
    is judged for itself, repeated ones and those without doc_id included.
    """
    work = Workspace(spark, "personal_data")
    text = F.coalesce("text", F.lit(""))
    found = F.struct(*(c.alias(k) for k, c in checked_spans(F.col("text")).items()))
    proposals = F.concat(*(with_context(F.col("text"), F.when(F.col("text").rlike("[0-9]"), spans(F.col("text"), p)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>"))) for p in (TOKEN, NUMBER)))
    scanned = work.table(docs.select("doc_id", text.alias("text")).select(
        "doc_id", found.alias("found"), F.filter(proposals, lambda s: s.value.rlike("[0-9]")).alias("proposed"))
        .withColumn("row", F.monotonically_increasing_id()), "scanned")
    known = F.concat("found.email", "found.ip", "found.card", "found.phone")
    proposed = scanned.withColumn("known", known).select("row", "known", F.explode("proposed").alias("p")).select(
        "row", "p.*", F.exists("known", lambda s: (s.start < F.col("p.end")) & (s.end > F.col("p.start"))).alias("checked"))
    added = select_proposed(work, proposed).groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("added"))

    def listed(kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.concat_ws(":", F.lit(kind), s.start, s.end))

    checked = F.concat(*(listed(k, F.col(f"found.{k}")) for k in ("email", "ip", "card", "phone")))
    every = F.concat(checked, F.coalesce(listed("other", F.col("added")), F.array().cast("array<string>")))
    return scanned.join(added, "row", "left").select(
        "doc_id", *(F.size(f"found.{k}").cast("long").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")),
        F.array_join(checked, ",").alias("checked"), F.array_join(every, ",").alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the spans found by format."""
    found = find_personal_data(spark, tables.documents(spark, data_dir))
    return found.withColumn("base_sha256", F.sha2("checked", 256)).drop("checked")
