"""A training mix that gives every source its share of the words.

Sources get shares of all words by weight, but none more than a few times what it has;
the excess goes to the others.  A source's documents are first taken whole as often as
the target holds all of them.  The rest of the target is drawn without replacement by
the method of Efraimidis and Spirakis: each document gets an exponentially distributed
key, divided by its quality, and the documents with the smallest keys are taken until
their words reach the target.

Where that point lies is found from a histogram of the keys, so no task sorts a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm import tables
from cadence.llm.tables import Workspace

MAX_EPOCHS = 3           # a source's target is at most this many times its words
BINS_PER_OCTAVE = 1024   # of the keys; a bin holds at most about one document in 4,000 of a source


def text_quality(text: Column) -> Column:
    """Quality of a text above 0 and up to 1: lower the more symbols it has for its words."""
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    return F.coalesce(1 / (1 + 10 * symbols / F.greatest(F.lit(1), word_count(text))), F.lit(1.0))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``: all words, shared by weight.

    A target above ``max_epochs`` times the source's size stops there, and the excess is
    shared again among the others until none is above.  A null weight is 0.  If the
    weighted sources can't take all words, each gets its most.
    """
    most, weight = F.col("source_size") * max_epochs, F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    total, level, capped_before = None, 0.0, -1
    while True:
        capped = F.lit(level) * weight > most
        if total is None:
            total = sources.agg(F.sum("source_size")).first()[0] or 0
        row = sources.agg(F.count_if(capped).alias("n"), F.sum(F.when(capped, most).otherwise(0)).alias("fixed"),
                          F.sum(F.when(capped, 0.0).otherwise(weight)).alias("open")).first()
        if row.n == capped_before or not row.open:
            target = F.when(capped | F.lit(not row.open) & (weight > 0), most).otherwise(weight * F.lit(level))
            return sources.withColumn("target", target.cast("double"))
        capped_before, level = row.n, (total - row.fixed) / row.open


def mix(spark: SparkSession, docs: DataFrame, weights: DataFrame, columns: list[str], doc_id: str = "doc_id",
        source: str = "source", text: str = "text", quality: Column | None = None, seed: int = 1) -> DataFrame:
    """How often the mix takes each row of ``docs``, given ``weights(source, weight)``.

    Returns ``doc``, a struct of the named columns, ``size`` in words, ``source_size``,
    the source's ``target`` and ``copies``, from 0 to ``MAX_EPOCHS``.  A source's taken words
    miss the target by at most half a document.  ``quality`` is a positive number, by default
    ``text_quality``.  Reruns agree: the keys follow from seed and id, and equal keys are
    ordered by id and size.  A null text has no words; rows without a source form one source;
    sources without a weight are left out; repeated rows are taken each on its own.
    """
    work = Workspace(spark, "source_mix")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / (text_quality(F.col(text)) if quality is None else quality)
    sized = work.table(docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("doc"), F.col(doc_id).alias("id"),
                                   F.col(source).alias("source"), word_count(F.col(text)).alias("size"), key.alias("key")), "sized")
    sized = sized.withColumn("bin", F.floor(F.log2("key") * BINS_PER_OCTAVE))
    bins = work.table(sized.groupBy("source", "bin").agg(F.sum("size").alias("size")), "bins")

    sizes = bins.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("weighted"), "weight")
    sources = work.table(sizes.join(given, F.col("source").eqNullSafe(F.col("weighted")), "left").drop("weighted"), "sources")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    planned = source_targets(sources).withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    # the bin in which a source's rest is reached, and the words before it
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    reached = bins.select(F.col("source").alias("s"), "bin", "size", so_far.alias("so_far")).join(
        planned.select("source", "rest"), F.col("s").eqNullSafe(F.col("source"))).where(F.col("so_far") >= F.col("rest"))
    edges = reached.groupBy("s").agg(F.min("bin").alias("edge"), F.min(F.struct("bin", (F.col("so_far") - F.col("size")).alias("words"))).alias("before"))
    plan = work.table(planned.join(edges, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("planned"), "source_size", "target", "epochs", "rest", "edge", F.col("before.words").alias("before")), "plan")

    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("planned")))
    clear = placed.where(~F.col("bin").eqNullSafe(F.col("edge"))).withColumn(
        "drawn", F.coalesce(F.col("bin") < F.col("edge"), F.lit(True)))
    up_to = F.sum("size").over(Window.partitionBy("source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0))
    at_edge = placed.where(F.col("bin") == F.col("edge")).withColumn("drawn", (F.col("rest") > 0) & (F.col("before") + up_to - F.col("size") / 2 <= F.col("rest")))
    return clear.unionByName(at_edge).select("doc", "size", "source_size", "target", (F.col("epochs") + F.col("drawn").cast("int")).alias("copies"))


def mixed_documents(spark: SparkSession, docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with ``epoch`` counted from 1.

    Sorted by epoch, every complete pass over a source comes before the partial one.
    """
    epoch = tables.free_name(docs, "epoch")
    taken = mix(spark, docs, weights, docs.columns).where("copies > 0")
    return taken.select("doc.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(epoch))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document; the sources weigh 5, 2, 1, 5, ... in their order."""
    docs = tables.documents(spark, data_dir)
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))      # one row per source
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (order - 1) % 3 + 1).alias("weight"))
    return mix(spark, docs, weights, ["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
