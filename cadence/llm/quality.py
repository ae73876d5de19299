"""Document quality rules with verdicts on whole hosts.

Every document is measured by fixed rules.  Their failures are counted per host,
each host's failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to the hosts themselves, and the verdict on the host is joined back to its
documents: a distrusted host's documents must also pass stricter rules.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import tables
from cadence.llm.tables import Workspace

MIN_WORDS = 20             # fewer words fail
MAX_REPEATED = 30          # percent of words in repeated windows; more fails
WINDOW = 8                 # words
MAX_SYMBOLS = 0.3          # symbols per word; more fails
STRICT_SYMBOLS = 0.1       # the same for a distrusted host
STRICT_DUPLICATE_LINES = 3  # repeated lines allowed to a distrusted host
DISTRUSTED_RATE = 0.5      # shrunk failure rate from which a host is distrusted


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more in the text, each counted once."""
    def in_windows(hashes: Column) -> Column:
        def covered(places: Column) -> Column:
            # windows at ascending places cover their own words up to the next window
            steps = F.zip_with(F.slice(places, 2, F.size(places)), F.slice(places, 1, F.size(places) - 1),
                               lambda b, a: F.least(b - a, F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)

        def repeats(ordered: Column) -> Column:
            same = F.filter(ordered, lambda x, i: (x.h == F.get(ordered, i + 1).h) | (x.h == F.get(ordered, i - 1).h))
            return let(F.array_sort(F.transform(same, lambda x: x.i)), covered)

        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.array_sort(numbered), repeats))

    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda hs: F.zip_with(
            F.slice(hs, 1, F.size(hs) - step), F.slice(hs, step + 1, F.size(hs)), lambda a, b: F.xxhash64(a, b)))

    def windows(hashes: Column) -> Column:
        # pairs of words, then of pairs, then of fours: each value stands for eight words
        return let(joined(joined(joined(hashes, 1), 2), 4), in_windows)

    return F.when(F.size(words) <= WINDOW, 0).otherwise(windows(F.transform(words, lambda w: F.xxhash64(w))))


def measures(text: Column) -> Column:
    """Struct of a text's counts; null is an empty text."""
    spaces = r"[ \t-\r]+"
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def count(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"))

    words = let(F.array_remove(F.split(F.coalesce(text, F.lit("")), spaces), ""), count)
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    duplicates = let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))
    return let(words, lambda w: F.struct(
        w.n_words.alias("n_words"), w.word_chars.alias("word_chars"),
        F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(duplicates, F.lit(0)).cast("long").alias("n_dup_lines"),
        w.n_repeat_words.alias("n_repeat_words")))


def judge(measured: DataFrame) -> DataFrame:
    """Complete the counts in ``measured(host, quality, ...)`` by the verdicts."""
    q = {c: F.col(f"quality.{c}") for c in ("n_words", "n_symbols", "n_dup_lines", "n_repeat_words")}
    base_failed = (q["n_words"] < MIN_WORDS) | (q["n_repeat_words"] * 100 > q["n_words"] * MAX_REPEATED)
    failed = base_failed | (q["n_symbols"] > q["n_words"] * MAX_SYMBOLS)
    strict_failed = (q["n_symbols"] > q["n_words"] * STRICT_SYMBOLS) | (q["n_dup_lines"] > STRICT_DUPLICATE_LINES)
    rated = measured.groupBy(F.col("host").alias("rated_host")).agg(
        F.count("*").alias("n"), F.sum(failed.cast("double")).alias("failures"))
    # method of moments: the prior's strength follows from how much the hosts' rates differ
    prior = rated.agg((F.sum("failures") / F.sum("n")).alias("mean"),
                      F.coalesce(F.var_pop(F.col("failures") / F.col("n")), F.lit(0.0)).alias("spread"))
    strength = F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.col("mean") * (1 - F.col("mean")) / F.greatest("spread", F.lit(1e-9)) - 1))
    rates = rated.join(F.broadcast(prior)).select(                          # the prior is one row
        "rated_host", ((F.col("failures") + F.col("mean") * strength) / (F.col("n") + strength)).alias("rate"))
    kept = ~failed & ~((F.col("rate") >= DISTRUSTED_RATE) & strict_failed)
    return measured.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left").withColumn(
        "quality", F.struct("quality.*", base_failed.alias("base_failed"), F.col("rate").alias("host_failure_rate"), kept.alias("kept")))


def assess(spark: SparkSession, docs: DataFrame, columns: list[str], host: str = "source") -> DataFrame:
    """``doc``, a struct of the named columns, and ``quality`` for each row of ``docs``.

    ``quality`` holds the counts, ``base_failed`` (fewer than 20 words, or more than 30 %
    of them in repeated windows), the host's shrunk ``host_failure_rate`` and ``kept``,
    which also needs few symbols, and the stricter limits if the host is distrusted.
    A null text is empty.  Repeated rows are judged each; rows without a host form one.
    """
    measured = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("doc"), F.col(host).alias("host"),
                           measures(F.col("text")).alias("quality"))
    return judge(Workspace(spark, "quality").table(measured, "measured")).select("doc", "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return assess(spark, tables.documents(spark, data_dir), ["doc_id"]).select("doc.*", "quality.*")


def of_good_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, unchanged."""
    return assess(spark, docs, docs.columns).where("quality.kept").select("doc.*")
