"""Benchmark items that occur in training documents.

The questions form an inverted index of their word pairs with BM25 weights, scaled so
that a question scores 1 against itself; pairs are rarer than words, so that few
passages of ordinary text come near the threshold.  Answers are not needed to find an
item, except after questions so short that they occur in ordinary text: those are
indexed together with their answer.  Every document is cut into overlapping passages
that query the index; block-max WAND returns all items above the threshold, and an item
counts as leaked if its question, or most of both its question and its answer, is found
word for word; a short question always needs its answer.  Items of a single word are not searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import tables
from cadence.llm.words import chunks, hash_words, plain, shingles
from cadence.sources.tables import read_table

INDEX_BYTES = 16 << 20       # benchmark text in one index; larger benchmarks take several
MIN_SCORE = 0.5
WHOLE, MOST = 0.8, 0.6       # share of a question's or answer's word runs found in the passage
WIDTH = 5                    # words in a run
MIN_QUESTION = 8             # words of a question that is searched without its answer
PAIR = 2                     # words in a term of the index
BLOCK = 16                   # postings in a block
MIN_PASSAGE = 64             # words; longer if an item is longer than half of it
K1, B = 1.2, 0.75


class Postings:
    def __init__(self, items: np.ndarray, weights: np.ndarray):
        self.items, self.weights = items.tolist(), weights.tolist()
        self.top = max(self.weights)
        self.block_top = [max(self.weights[i:i + BLOCK]) for i in range(0, len(self.weights), BLOCK)]


class ItemIndex:
    """An inverted index of benchmark items, given as (item_id, text)."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids, self.parts, self.alone, words, missing, longest = [], [], [], [], [], 0
        for item_id, text in items:
            question, answer = question_and_answer(text or "")
            if not len(question):
                question, answer = answer, question
            if len(question):
                alone = len(question) >= MIN_QUESTION or not len(answer)
                self.ids.append(item_id)
                self.parts.append((question, answer))
                self.alone.append(alone)
                words.append(shingles(question if alone else np.concatenate([question, answer]), PAIR))
                missing.append(most_missing(question) if alone else most_missing(question) + most_missing(answer) + 1)
                longest = max(longest, len(question) + len(answer))
        lengths = np.array([len(w) for w in words] or [1])
        self.passage = max(MIN_PASSAGE, 2 * longest)
        pairs = [np.unique(w, return_counts=True) for w in words]
        term = np.concatenate([t for t, _ in pairs]) if pairs else np.empty(0, np.uint64)
        often = np.concatenate([n for _, n in pairs]) if pairs else np.empty(0)
        item = np.repeat(np.arange(len(pairs)), [len(t) for t, _ in pairs])
        self.terms, place, spread = np.unique(term, return_inverse=True, return_counts=True)
        rarity = np.log(1 + (len(pairs) - spread + 0.5) / (spread + 0.5))
        weight = rarity[place] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[item] / lengths.mean()))
        weight = weight / np.bincount(item, weight, len(pairs) or 1)[item]
        # an item that is found without its heaviest pairs must still reach the threshold
        ends = np.cumsum([0] + [len(t) for t, _ in pairs])
        least = np.array([np.sort(weight[a:b])[:max(1, b - a - n)].sum() for a, b, n in zip(ends, ends[1:], missing)])
        self.scale = np.maximum(1, (MIN_SCORE + 1e-9) / least)
        weight = weight * self.scale[item]
        order = np.argsort(place, kind="stable")
        cuts = np.concatenate([[0], np.cumsum(spread)])
        self.postings = [Postings(item[order[a:b]], weight[order[a:b]]) for a, b in zip(cuts, cuts[1:])]
        self.tops = np.array([p.top for p in self.postings])
        self.seen = np.zeros(1 << 20, bool)                     # which leading hash bits occur at all
        self.seen[(self.terms >> np.uint64(44)).astype(np.int64)] = True

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that score at least MIN_SCORE against distinct terms (block-max WAND)."""
        lists, found = [[self.postings[t], 0] for t in terms], []
        while lists:
            lists.sort(key=lambda x: x[0].items[x[1]])
            total, pivot = 0.0, None
            for n, (postings, _) in enumerate(lists):
                total += postings.top
                if total >= MIN_SCORE:
                    pivot = lists[n][0].items[lists[n][1]]
                    break
            if pivot is None:
                break
            ahead = [x for x in lists if x[0].items[x[1]] <= pivot]
            bound, ends = 0.0, []
            for postings, at in ahead:
                block = at // BLOCK
                while (end := min((block + 1) * BLOCK, len(postings.items)) - 1) < len(postings.items) - 1 and postings.items[end] < pivot:
                    block += 1
                bound += postings.block_top[block]
                ends.append(postings.items[end])
            if bound >= MIN_SCORE:
                score = 0.0
                for x in ahead:
                    move(x, pivot)
                    if x[1] < len(x[0].items) and x[0].items[x[1]] == pivot:
                        score += x[0].weights[x[1]]
                        x[1] += 1
                if score >= MIN_SCORE:
                    found.append((pivot, score))
            else:                                               # no item up to the first block's end can reach it
                later = [x[0].items[x[1]] for x in lists if x[0].items[x[1]] > pivot]
                target = min([max(min(ends), pivot) + 1, *later])
                for x in ahead:
                    move(x, target)
            lists = [x for x in lists if x[1] < len(x[0].items)]
        return found

    def leaks(self, text: bytes) -> list[tuple[int | None, float, float, float | None, int]]:
        """``(item_id, score, question overlap, answer overlap, first word)`` of each item in a text."""
        hashes = hash_words(plain(text)).hashes
        pairs = shingles(hashes, PAIR)
        known = np.flatnonzero(self.seen[(pairs >> np.uint64(44)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.terms, pairs[known]), max(0, len(self.terms) - 1))
        same = self.terms[term] == pairs[known] if len(self.terms) else np.zeros(0, bool)
        known, term = known[same], term[same]
        if not len(known):
            return []
        sums = np.concatenate([[0.0], np.cumsum(self.tops[term])])
        begins = np.arange(0, max(1, len(hashes) - self.passage // 2), self.passage // 2)
        first, last = np.searchsorted(known, begins), np.searchsorted(known, begins + self.passage)
        best: dict[int, tuple] = {}
        for i in np.flatnonzero(sums[last] - sums[first] >= MIN_SCORE - 1e-9):   # the others can't reach it
            own = np.unique(term[first[i]:last[i]])
            if self.tops[own].sum() < MIN_SCORE:
                continue
            passage = hashes[begins[i]:begins[i] + self.passage]
            for item, score in self.search(own):
                question, answer = (overlap(part, passage) for part in self.parts[item])
                if question >= WHOLE and self.alone[item] or question >= MOST and (answer or 0) >= MOST:
                    if item not in best or best[item][0] < score / self.scale[item]:
                        best[item] = (score / self.scale[item], question, answer, int(begins[i]))
        return [(self.ids[item], *row) for item, row in sorted(best.items())]


def move(cursor: list, item: int) -> None:
    """Advance a postings cursor to the first entry at or after an item."""
    items = cursor[0].items
    while cursor[1] < len(items) and items[cursor[1]] < item:
        cursor[1] += 1


def question_and_answer(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of an item's question and answer: its last sentence answers, if it has several."""
    sentences = text.strip().replace("\n", " ").rstrip(".?! ")
    cut = max(sentences.rfind(mark) for mark in (". ", "? ", "! ")) + 1
    question, answer = (sentences[:cut], sentences[cut:]) if cut else (sentences, "")
    return hash_words(plain(question.encode())).hashes, hash_words(plain(answer.encode())).hashes


def most_missing(part: np.ndarray) -> int:
    """How many word pairs of a part can be absent where MOST of its word runs are found."""
    return int(max(1, len(part) - WIDTH + 1) * (1 - MOST) + 1e-9)


def overlap(part: np.ndarray, passage: np.ndarray) -> float | None:
    """Share of a part's word runs that occur in a passage; null for a part without words."""
    width = min(WIDTH, len(part))
    return float(np.isin(shingles(part, width), shingles(passage, width)).mean()) if width else None


def indexes(spark: SparkSession, benchmark: DataFrame) -> Iterator:
    """Broadcast item indexes, each of a bounded part of the benchmark."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select("item_id", "text").collect()
        yield spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows]))


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap, passage_start`` of each item
    found in each row of ``docs``.

    Texts are searched whole; null or empty ones, and such items, give nothing.  Repeated
    rows each give their own.  ``passage_start`` counts words.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, passage_start long"
    found = None
    for index in indexes(spark, benchmark):
        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part, texts in chunks(batches):
                rows = [(doc, *leak) for doc, text in zip(part.column("doc_id").to_pylist(), texts) for leak in index.value.leaks(text)]
                columns = zip(*rows) if rows else [[]] * 6
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "passage_start"])

        own = docs.select(F.col("doc_id").cast("long"), F.encode("text", "UTF-8").alias("text")).mapInArrow(search, schema)
        found = own if found is None else found.union(own)
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(spark, tables.documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, unchanged."""
    names, utf8 = docs.columns, tables.free_name(docs, "utf8")
    for index in indexes(spark, benchmark):
        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part, texts in chunks(batches, utf8):
                yield part.filter(pa.array([not index.value.leaks(t) for t in texts], pa.bool_())).select(names)

        docs = docs.withColumn(utf8, F.encode("text", "UTF-8")).mapInArrow(clean, docs.schema)
    return docs
