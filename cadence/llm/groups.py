"""Groups of linked items: connected components, and links found inside shared buckets.

Both work on tables of ids alone; every step is a join or an aggregation with
map-side combining, and every round is written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import Workspace

PART = 1000                  # members of a large bucket that are compared in one place
PAIRS_AT_ONCE = 4096


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """``(id, group)`` for every id of ``links(a, b)``; the group is its smallest id.

    Alternates the large-star and small-star steps: each id's larger, then smaller,
    neighbours are attached to its smallest one, until only stars are left.  The
    number of rounds grows with the logarithm of the longest chain of links.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = work.table(edges, "edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = (small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", "least")).distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).union(
        edges.select(F.col("b"), F.col("b")).distinct())


def merge_groups(work: Workspace, groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups(id, group)`` after ``links(a, b)`` join further ids; only the linked groups are grouped anew."""
    for end in "ab":
        known = groups.select(F.col("id").alias(end), F.col("group").alias("known"))
        links = links.join(known, end, "left").withColumn(end, F.coalesce("known", end)).drop("known")
    merged = work.table(connected_components(work, links), "merged")
    moved = groups.join(merged.select(F.col("id").alias("group"), F.col("group").alias("moved")), "group", "left")
    return work.table(moved.select("id", F.coalesce("moved", "group").alias("group"))
                      .union(merged.join(groups, "id", "left_anti").select("id", "group")), "groups")


def group_by_buckets(work: Workspace, buckets: DataFrame, items: DataFrame, alike: Callable[[pa.Array, pa.Array], np.ndarray],
                     least_share: float, first_bands: int) -> DataFrame:
    """``(id, group)`` of the items joined by links between bucket mates.

    ``buckets(band, key, id)`` says which items may be alike: an item has one key in each
    band.  ``items(id, size, content)`` holds each item once; ``alike`` tells which pairs of
    contents are, and never is one whose size is under ``least_share`` of the other's.

    The members of a bucket are first compared with one of them, unless both are in one
    group already, and the first few bands are settled before the others.  That joins most
    copies.  In the buckets that still hold several groups, all members of different groups
    are then compared, so no link between bucket mates is lost.
    """
    groups = work.spark.createDataFrame([], "id long, group long")

    def opened(members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Members with their groups, and the buckets that hold several of these."""
        members = members.join(groups, "id", "left").select("key", "id", F.coalesce("group", "id").alias("group"))
        found = members.groupBy("key").agg(F.min(F.struct("id", "group")).alias("centre"), F.count("*").alias("n"),
                                           F.min("group").alias("least"), F.max("group").alias("most"))
        return members, found.where("least < most").select("key", "centre", "n")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(alike(batch.column("of_a"), batch.column("of_b")), pa.bool_()))

    for bands in (F.col("band") < first_bands, F.col("band") >= first_bands):
        members, several = opened(buckets.where(bands))
        pairs = members.join(several, "key").where("group <> centre.group")
        pairs = work.table(pairs.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct(), "pairs")
        a, b = (items.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("content").alias(f"of_{x}")) for x in "ab")
        near = pairs.join(b, "b").join(a, "a").where(F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * least_share)
        groups = merge_groups(work, groups, work.table(near.select("a", "b", "of_a", "of_b").mapInArrow(confirm, "a long, b long"), "links"))

    # a large bucket is dealt into parts, and every two parts meet in a block of their own
    members, several = opened(buckets)
    parts = F.ceil(F.col("n") / PART)
    dealt = members.join(several.select("key", parts.alias("parts")), "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = dealt.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "group")
    block = ["key", "low", "high"]
    blocks = blocks.join(items, "id").repartition(*block).sortWithinPartitions(*block, "size", "id")
    links = blocks.mapInArrow(lambda batches: links_in_blocks(batches, alike, least_share), "a long, b long")
    return merge_groups(work, groups, work.table(links, "links"))


def links_in_blocks(batches: Iterator[pa.RecordBatch], alike: Callable, least_share: float) -> Iterator[pa.RecordBatch]:
    """Links between members of different groups, of rows sorted by block and size.

    Links that follow from those found before in the same rows are left out.
    """
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        starts = _starts(rows)
        yield _links(rows.slice(0, starts[-1]), alike, least_share)            # the last block may go on
        rest = rows.slice(starts[-1])
    if rest is not None:
        yield _links(rest, alike, least_share)


def _starts(rows: pa.Table) -> np.ndarray:
    """Where the blocks begin."""
    changes = np.zeros(len(rows), bool)
    changes[:1] = True
    for name in ("key", "low", "high"):
        values = rows[name].to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def _links(rows: pa.Table, alike: Callable, least_share: float) -> pa.RecordBatch:
    block = np.zeros(len(rows), np.int64)
    block[_starts(rows)] = 1
    block = np.cumsum(block)
    ids, part, size, group = (rows[c].to_numpy() for c in ("id", "part", "size", "group"))
    within = rows["low"].to_numpy() == rows["high"].to_numpy()
    group, content = np.unique(group, return_inverse=True)[1], rows["content"].combine_chunks()
    found, waiting, a, step = [], [], np.arange(len(rows)), 0
    while len(a) or waiting:
        step += 1
        a = a[a + step < len(rows)]
        a = a[(block[a] == block[a + step]) & (size[a] >= size[a + step] * least_share)]      # sizes ascend in a block
        new = a[(group[a] != group[a + step]) & (within[a] | (part[a] != part[a + step]))]
        waiting.append(np.stack([new, new + step]))
        if len(a) and sum(w.shape[1] for w in waiting) < PAIRS_AT_ONCE:
            continue
        pairs, waiting = np.concatenate(waiting, axis=1), []
        for first in range(0, pairs.shape[1], PAIRS_AT_ONCE):
            x, y = pairs[:, first:first + PAIRS_AT_ONCE]
            x, y = x[group[x] != group[y]], y[group[x] != group[y]]
            near = alike(content.take(pa.array(x)), content.take(pa.array(y))) if len(x) else np.zeros(0, bool)
            for i, j in zip(x[near], y[near]):
                if group[i] != group[j]:
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
