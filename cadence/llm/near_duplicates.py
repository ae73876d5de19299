"""Near-duplicate documents by one-permutation MinHash.

Each distinct shingle set gets one signature: a single hash of every shingle,
split into bins by its high bits, the smallest value kept per bin; empty bins
borrow from a full bin that each visits in its own random order (optimal
densification).  Bands of the signature are bucket keys, and bucket mates that no
other link joins are compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import tables
from cadence.llm.groups import group_by_buckets
from cadence.llm.tables import Workspace
from cadence.llm.words import distinct, lists, mix, shingles, texts_with_words

BANDS, ROWS = 42, 6          # two sets of similarity 0.8 share no band in 3 of a million cases
BINS = BANDS * ROWS
FIRST_BANDS = 6              # settled before the others; they join most groups
_U = np.uint64


def _visits() -> np.ndarray:
    """When each bin, if empty, visits each other bin."""
    order = mix(np.arange(BINS * BINS, dtype=_U) + _U(1)).reshape(BINS, BINS)
    return order.argsort(axis=1).argsort(axis=1).astype(np.int16)


VISITS = _visits()


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Bucket keys of sets of distinct 64-bit hashes, each ascending and not empty; a row for each set."""
    signatures = np.empty((len(sets), BINS), _U)
    for signature, values in zip(signatures, sets):
        bins = (((values >> _U(32)) * _U(BINS)) >> _U(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
        full = bins[first]
        signature[full] = values[first]
        if len(full) < BINS:
            empty = np.ones(BINS, bool)
            empty[full] = False
            signature[empty] = values[first][VISITS[empty][:, full].argmin(axis=1)]
    keys = np.tile(np.arange(1, BANDS + 1, dtype=_U), (len(sets), 1))
    for row in range(ROWS):
        keys = mix(keys * _U(0x9E3779B97F4A7C15) + signatures[:, row::ROWS])
    return keys.view(np.int64)


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity
    of ``percent`` or more, directly or through others.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``; only
    ``doc_id`` and ``text`` are read.  ``component_id`` is the smallest doc_id of the
    group and ``kept`` marks its document.  A shorter text is one shingle; a text
    without words, or null, links with nothing.  Rows that repeat a doc_id are one
    document, linked if one of its texts is.  A row without doc_id gets the group of
    its text and is kept only if that group has no doc_id.
    """
    work = Workspace(spark, "near_duplicates")
    docs = docs.select("doc_id", F.encode(F.col("text"), "UTF-8").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, words in texts_with_words(batches, lower=True):
            sets = [distinct(shingles(w.hashes, width)) for w in words]
            keys = iter(band_keys([s for s in sets if len(s)]))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                lists([next(keys) if len(s) else s for s in sets], pa.int64()),
            ], ["doc_id", "n_shingles", "content", "keys"])

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, words in texts_with_words(batches, lower=True):
            sets = [distinct(shingles(w.hashes, width)).view(np.int64) for w in words]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists(sets, pa.int64())], ["id", "shingles"])

    signed = work.table(docs.mapInArrow(sign, "doc_id long, n_shingles long, content binary, keys array<long>"), "signed")
    alike = signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("id"))
    alike = work.table(alike, "texts")                                     # one row per distinct shingle set
    buckets = (signed.join(alike.select("content", F.col("id").alias("doc_id")), ["content", "doc_id"])
               .select(F.posexplode("keys").alias("band", "key"), F.col("doc_id").alias("id")).distinct())
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    buckets = work.table(buckets.join(shared, "key"), "buckets")
    wanted = buckets.select(F.col("id").alias("doc_id")).distinct()
    sets = work.table(docs.join(wanted, "doc_id", "left_semi").mapInArrow(collect_sets, "id long, shingles array<long>"), "sets")

    def similar(a: pa.Array, b: pa.Array) -> np.ndarray:
        found = np.zeros(len(a), bool)
        for i, (x, y) in enumerate(zip(a, b)):
            both = np.sort(np.concatenate([x.values.to_numpy(), y.values.to_numpy()]))
            common = np.count_nonzero(both[1:] == both[:-1])
            found[i] = common * 100 >= (len(both) - common) * percent
        return found

    items = sets.select("id", F.size("shingles").alias("size"), F.col("shingles").alias("content")).dropDuplicates(["id"])
    groups = group_by_buckets(work, buckets, items, similar, percent / 100 - 1e-9, FIRST_BANDS)
    texts = alike.join(groups, "id", "left").select("content", F.coalesce("group", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(texts, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates and whether it is the one to keep."""
    return near_duplicates(spark, tables.documents(spark, data_dir))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates."""
    dropped = near_duplicates(spark, docs, width).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
