"""Fill-in-the-middle training texts: a text is cut twice and its middle moved to the end.

A text counts n units, each a run of Latin letters or any other single character.  Two
places are drawn from a hash of the document's id, and one pattern made for the row,
with that many units in each of its groups, takes prefix, middle and suffix in one match.
The groups are possessive: the regular-expression engine neither backtracks nor recurses,
so a text may have any length.  The original text can be rebuilt from a result alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import tables

UNIT = "[A-Za-z]++|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RATE = 90          # percent of the texts that are cut
SUFFIX_FIRST = 20  # percent of those that start with their suffix


def draws(doc_id: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the id alone (a null id counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))


def restore(output: Column, form: Column) -> Column:
    """The original text of an output."""
    def parts(first: str, second: str) -> Column:
        return F.split(F.substr(output, F.lit(len(first) + 1)), f"{second}|{MIDDLE}")

    psm, spm = parts(PREFIX, SUFFIX), parts(SUFFIX, PREFIX)
    return (F.when(form == "psm", F.concat(psm[0], psm[2], psm[1]))
            .when(form == "spm", F.concat(spm[1], spm[2], spm[0])).otherwise(output))


def fill_in_middle(docs: DataFrame, columns: list[str], doc_id: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """``doc``, a struct of the named columns, and ``fim`` for each row of ``docs``.

    ``fim`` holds ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.
    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it is, with null lengths.  Plain are texts not drawn, empty and
    null ones, and those that contain a marker.  Any part may be empty.  Rows that repeat
    an id and text give the same result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("doc"), whole.alias("text"),
                          F.regexp_count(whole, F.lit(UNIT)).cast("long").alias("n"), draws(F.col(doc_id), seed).alias("h"))
    h, n = F.col("h"), F.col("n")
    one, other = h[0] % (n + 1), h[1] % (n + 1)
    plain = (F.col("text") == "") | F.col("text").rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (h[2] % 100 >= RATE)
    formed = counted.select("doc", "text", "n", F.least(one, other).alias("a"), F.greatest(one, other).alias("b"),
                            F.when(plain, "plain").when(h[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm").alias("form"))
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\z", F.col("a"), F.col("b") - F.col("a"))
    # no marker is in the text, and none can arise where a part meets one, so the cuts are found again
    parts = F.split(F.regexp_replace("text", pattern, F.lit(f"$1{MIDDLE}$2{MIDDLE}$3")), MIDDLE)
    cut = formed.select("doc", "text", "n", "form", F.when(F.col("form") != "plain", parts).alias("parts"))
    prefix, middle, suffix = (F.col("parts")[k] for k in range(3))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    return cut.select("doc", F.struct("n", "form", F.length(prefix).cast("long").alias("prefix_chars"),
                                      F.length(middle).cast("long").alias("middle_chars"), output.alias("output")).alias("fim"))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, part lengths and checksums of every document's training text."""
    made = fill_in_middle(tables.documents(spark, data_dir), ["doc_id"])
    return made.select("doc.doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                       F.sha2(F.col("fim.output"), 256).alias("output_sha256"),
                       F.sha2(restore(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"))
