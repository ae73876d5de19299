"""Phrases of two or three words that occur together more often than their parts suggest.

Every position of a text starts a suffix, cut after three words.  The suffixes of a
corpus form a tree whose node counts are phrase frequencies, and the tree is built in
independent parts, as the ERA method does: suffixes are grouped by their first word so
that a group fits a memory budget, a first word with too many suffixes is extended by the
words after it, and each group's subtree is built on its own.  Counts come from the leaf totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm import tables
from cadence.llm.tables import Workspace
from cadence.llm.words import chunks

STOPS = b".,;:!?\n\x0b\x0c\r"
GROUP_SUFFIXES = 500_000   # suffixes a group's subtree is planned for; a group may hold half as many more
MIN_COUNT = 10
MIN_SHARE = 50               # percent of a phrase's occurrences inside a longer one, from which the longer replaces it
TOP = 2000

_STOP_TABLE = bytes.maketrans(STOPS, b"." * len(STOPS))
_BITS = 21                                   # of a word's number while suffixes are counted; 0 is the end of a piece
_FLUSH_SUFFIXES = 1 << 21
_SLICE_BYTES = 1 << 21                       # holds fewer new words than numbers are left after a flush
_COUNTS = "lang string, phrase string, n long"


class _SuffixCounter:
    """First words of suffixes (depth 1), or suffixes of two words and more cut after three (depth 3), counted in memory."""

    def __init__(self, depth: int):
        self.depth = depth
        self.clear()

    def clear(self) -> None:
        self.words, self.suffixes, self.held = {b".": 0}, {}, 0

    def add(self, lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        data = b".".join(texts).lower().translate(_STOP_TABLE).replace(b".", b" . ") + b" . ."
        at, tokens = 0, []
        while at < len(data):
            cut = data.find(b" ", at + _SLICE_BYTES)
            end = cut if cut >= 0 else len(data)
            tokens = tokens[-2:] + data[at:end].split()
            at = end
            if len(self.words) > 1 << (_BITS - 1) or self.held > _FLUSH_SUFFIXES:
                yield from self.flush()
            number = self.words
            ids = np.fromiter((number.setdefault(w, len(number)) for w in tokens), np.int64, len(tokens))
            first, second, third = ids[:-2], ids[1:-1], ids[2:]
            if self.depth == 1:
                keys = first[first > 0]
            else:
                keys = (first << (2 * _BITS) | second << _BITS | third)[(first > 0) & (second > 0)]
            self.suffixes.setdefault(lang, []).append(keys)
            self.held += len(keys)

    def flush(self) -> Iterator[pa.RecordBatch]:
        words = pa.array([None, *list(self.words)[1:]], pa.binary()).cast(pa.string())
        for lang, parts in self.suffixes.items():
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            for i in range(0, len(keys), 1 << 16):
                part = keys[i:i + (1 << 16)]
                own = [words.take(pa.array(part >> (_BITS * k) & ((1 << _BITS) - 1))) for k in reversed(range(self.depth))]
                phrases = pc.binary_join_element_wise(*own, " ", null_handling="skip")
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part), pa.string()), phrases, pa.array(counts[i:i + (1 << 16)])],
                                                 ["lang", "phrase", "n"])
        self.clear()


def suffix_counts(texts: DataFrame, depth: int) -> DataFrame:
    """``(lang, phrase, n)``: the suffixes of ``texts(lang, text)``, counted by each task for itself."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _SuffixCounter(depth)
        for part, own in chunks(batches):
            of_lang = {}
            for lang, text in zip(part.column("lang").to_pylist(), own):
                of_lang.setdefault(lang, []).append(text)
            for lang, own_texts in of_lang.items():
                yield from counter.add(lang, own_texts)
        yield from counter.flush()

    return texts.mapInArrow(count, _COUNTS)


def subtree(rows: pa.Table, min_count: int) -> pa.Table:
    """Frequent phrases of two and three words in a group of suffixes, from a tree that is grown one word at a time.

    A ``split`` row's first two words have suffixes in other groups too; their phrase's
    count is this group's share, and is kept however small.
    """
    words = pc.split_pattern(rows["phrase"].combine_chunks(), " ")
    start, length = words.offsets.to_numpy()[:-1], np.diff(words.offsets.to_numpy())
    coded = words.values.dictionary_encode()
    code, vocabulary = coded.indices.to_numpy(), coded.dictionary
    node = rows["lang"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    levels, word = [], []
    for k in range(3):
        word.append(np.where(length > k, code[np.minimum(start + k, len(code) - 1)] + 1, 0))     # 0: the suffix has ended
        _, first_row, node = np.unique(node * (len(vocabulary) + 1) + word[k], return_index=True, return_inverse=True)
        levels.append((first_row, node))
    leaf_rows, leaf = levels[-1]
    totals = np.bincount(leaf, rows["n"].to_numpy())                       # exact below 2**53
    split, found = rows["split"].to_numpy(), []
    for depth in (2, 3):
        first_row, node = levels[depth - 1]
        counts = np.bincount(node[leaf_rows], totals).astype(np.int64)
        wanted = np.flatnonzero(((counts >= min_count) | (depth == 2) & split[first_row]) & (word[depth - 1][first_row] > 0))
        at = first_row[wanted]
        phrases = pc.binary_join_element_wise(*(vocabulary.take(pa.array(word[k][at] - 1)) for k in range(depth)), " ")
        found.append(pa.table([rows["lang"].take(pa.array(at)), phrases, pa.array(counts[wanted])], ["lang", "phrase", "n"]))
    return pa.concat_tables(found)


def phrase_counts(spark: SparkSession, docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT,
                  group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """``(lang, words, phrase, count)`` of all phrases of up to three words that occur
    ``min_count`` times or more, and ``(lang, n)``, the number of all words of a language."""
    work = Workspace(spark, "phrases")
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))

    firsts = work.table(suffix_counts(texts, 1).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "first-words")
    # words with more suffixes than a group may have: few, as each stands for that many
    long = work.table(firsts.where(F.col("n") > group_suffixes).select("lang", "phrase"), "long-first-words")
    total = firsts.agg(F.sum("n")).first()[0] or 0

    suffixes = suffix_counts(texts, 3).withColumn("w", F.split("phrase", " "))
    for k, name in enumerate(("first", "second")):
        known = long.select(F.col("lang").alias("l"), F.col("phrase").alias(name))
        suffixes = suffixes.join(known, (F.col("lang") == F.col("l")) & (F.col("w")[k] == F.col(name)), "left").drop("l")
    # a long word's suffixes are grouped by their next word too; a pair is long only if both its words are
    split = F.col("first").isNotNull() & F.col("second").isNotNull()
    prefix = F.when(split, F.col("phrase")).when(F.col("first").isNotNull(), F.substring_index("phrase", " ", 2)).otherwise(F.col("w")[0])
    group = F.pmod(F.xxhash64("lang", prefix), F.lit(max(1, -(-2 * total // group_suffixes)))).cast("int")
    grown = suffixes.select(group.alias("group"), "lang", "phrase", "n", split.alias("split")).groupBy("group").applyInArrow(
        lambda rows: subtree(rows, min_count), _COUNTS)
    longer = grown.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counts = longer.unionByName(firsts).where(F.col("n") >= min_count)
    words = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1
    return (work.table(counts.select("lang", words.alias("words"), "phrase", F.col("n").alias("count")), "phrases"),
            firsts.groupBy("lang").agg(F.sum("n").alias("n")))


def score(together: Column, left: Column, right: Column) -> Column:
    """Millionths of ``together ** 2 / (left * right)``, rounded down; exact for counts below 10**16."""
    return F.call_function("div", together.cast("decimal(38,0)") * together * 1_000_000, left.cast("decimal(38,0)") * right)


def find_collocations(spark: SparkSession, docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT,
                      group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Phrases of two or three words with their scores, for each language.

    Returns ``lang, phrase, a, l, r, n, score``: the phrase's count, those of its two parts,
    and all words of the language.  Of the ways to cut a phrase in two, the one with the
    lowest score counts, then the earliest.  A phrase that occurs in one longer phrase half
    of the time or more is left out.  Letters A to Z count as lower case; phrases don't run
    over stops or line ends.  A null language is ``und``, a null text is empty, and every
    repeated row counts.
    """
    counts, totals = phrase_counts(spark, docs, lang, text, min_count, group_suffixes)
    phrases = counts.where("words > 1").withColumn("w", F.split("phrase", " "))

    def joined(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("w", start, length), " ")

    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("w")).alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        known = counts.select(F.col("lang").alias("known_lang"), F.col("phrase").alias("known"), F.col("count").alias(count))
        cuts = cuts.join(known, (F.col("lang") == F.col("known_lang")) & (F.col(part) == F.col("known"))).drop("known_lang", "known")
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "a", "l", "r")).alias("best"))

    inside = phrases.where("words > 2").select(F.col("lang").alias("in_lang"), F.explode(F.array_distinct(F.array(joined(1, 2), joined(2, 2)))).alias("inner"), "count")
    longest = inside.groupBy("in_lang", "inner").agg(F.max("count").alias("longer"))
    kept = best.join(longest, (F.col("lang") == F.col("in_lang")) & (F.col("phrase") == F.col("inner")), "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("best.a") * MIN_SHARE, F.lit(True)))
    return kept.join(totals, "lang").select("lang", "phrase", "best.a", "best.l", "best.r", "n", "best.score")


def top_phrases(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """Each language's first phrases by score, count and text, with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # first within slices of a language, so that no task sorts all phrases of a common one
    slices = phrases.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(32)))
    first = slices.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return top_phrases(find_collocations(spark, tables.documents(spark, data_dir)))
