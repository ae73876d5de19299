"""Token files: a corpus as token ids in canonical, length-limited Huffman code.

Texts are tokenized once, ids are counted over the whole corpus, and one code is
made from the counts.  A file's rows are blocks that decode on their own: the ids of
a run of documents in ascending doc_id order, each document starting on a byte, with
the bit offset of every 256th id, so that a block is decoded at many places at once.

Layout of a token file (a folder of Parquet parts)::

    blocks/  part int, block int          order of the blocks
             doc_ids array<long>, n_tokens array<int>
             checkpoints array<int>       bit offset of ids 0, 256, 512, ... of each document
             payload binary               code words, most significant bit first
    code/    id int, bits int             code word lengths; the words are canonical
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm import tables
from cadence.llm.tables import Workspace
from cadence.llm.words import chunks, lists

MAX_BITS = 18
STEP = 256                   # ids between checkpoints
BLOCK_TOKENS = 1 << 20
CACHED_PIECES = 1_000_000

# White space as the tokenizer's split pattern has it.  A text is always split before a
# white-space run and before the last blank of one, so these pieces encode on their own.
_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"      # some of the pattern's letters; a word of these ends before a stop
_PIECE = re.compile(f" ?[{_LETTERS}]+(?![^{_SPACE}.,])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class PieceEncoder:
    """A byte-level BPE tokenizer that remembers the ids of the pieces it has seen."""

    _of_process: dict[int, PieceEncoder] = {}

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)) if special else None
        # a token has one character for each of its bytes
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> PieceEncoder:
        """The process's encoder for a definition; it outlives a task."""
        key = zlib.crc32(definition.encode())
        if key not in cls._of_process:
            cls._of_process[key] = cls(definition)
        return cls._of_process[key]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [[t] if t and self.special and self.special.search(t) else _PIECE.findall(t) for t in texts]
        if len(self.known) > CACHED_PIECES // 2:              # pieces not seen since the last exchange are forgotten
            self.known, self.older = {}, self.known
        new = [p for p in set().union(*pieces) if p not in self.known]
        for piece in new:
            if piece in self.older:
                self.known[piece] = self.older[piece]
        new = [p for p in new if p not in self.known]
        # after a word, a blank before a word always starts a token: such pieces are encoded in one string
        together = [p for p in new if len(p) > 1 and p[0] == " " and not (self.special and self.special.search(p))]
        if together:
            ids = np.array(self.tokenizer.encode("".join(together), add_special_tokens=False).ids, np.uint32)
            cuts = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(p.encode()) for p in together])) + 1
            data, start = ids.tobytes(), 0
            for piece, end in zip(together, (cuts * 4).tolist()):
                self.known[piece] = data[start:end]
                start = end
        rest = [p for p in new if p not in self.known]
        for piece, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, np.uint32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.uint32) for p in pieces]


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code word lengths of at most ``limit`` bits (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = merged = counts[order].astype(np.float64)
    singles = [np.ones(len(weights), bool)]              # which items of a level are ids, not packages
    for _ in range(limit - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        place = np.argsort(both, kind="stable")
        singles.append(place < len(weights))
        merged = both[place]
    take, own = 2 * len(used) - 2, np.zeros(len(order), np.int64)
    for single in reversed(singles):
        n = int(single[:take].sum())
        own[:n] += 1
        take = 2 * (take - n)
    lengths[order] = own
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """Canonical code words: ascending by length, then id."""
    words, word, before = np.zeros(len(lengths), np.uint64), 0, 0
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    for bits in np.unique(lengths[ids]):
        own = ids[lengths[ids] == bits]
        word <<= int(bits) - before
        words[own] = np.arange(word, word + len(own), dtype=np.uint64)
        word, before = word + len(own), int(bits)
    return words


def pack(ids: list[np.ndarray], lengths: np.ndarray, words: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """Each document's code words as bytes, and its checkpoints."""
    flat = np.concatenate(ids)
    bits = lengths[flat]
    ends = np.cumsum(bits)
    stops = np.cumsum([len(x) for x in ids])
    begins = np.concatenate([[0], stops[:-1]])
    size = ends[stops - 1] - np.concatenate([[0], ends[stops[:-1] - 1]])
    first = np.concatenate([[0], np.cumsum((size + 7) // 8)])           # each document's first byte
    shift = first[:-1] * 8 - (ends[stops - 1] - size)
    at = ends - bits + np.repeat(shift, [len(x) for x in ids])
    value = words[flat] << (64 - bits - (at & 31)).astype(np.uint64)
    cell = at >> 5
    group = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    cells = np.zeros(int(cell[-1]) + 2, np.uint64)
    cells[cell[group]] |= np.bitwise_or.reduceat(value >> np.uint64(32), group)
    cells[cell[group] + 1] |= np.bitwise_or.reduceat(value & np.uint64(0xFFFFFFFF), group)
    data = cells.astype(">u4").tobytes()
    return ([data[a:b] for a, b in zip(first, first[1:])],
            [at[a:b:STEP] - f * 8 for a, b, f in zip(begins, stops, first)])


class Decoder:
    """Table-driven decoding: the next bits of every checkpoint's run are looked up together."""

    def __init__(self, lengths: np.ndarray):
        self.bits = max(1, int(lengths.max()))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        self.ids = np.repeat(ids, 1 << (self.bits - lengths[ids])).astype(np.uint32)
        self.ids = np.concatenate([self.ids, np.zeros((1 << self.bits) - len(self.ids), np.uint32)])
        self.lengths = lengths[self.ids]

    def decode(self, payload: bytes, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of runs that start at bit ``offsets`` and hold ``sizes`` ids each."""
        cells = np.frombuffer(payload + bytes(8 + -len(payload) % 4), ">u4").astype(np.uint64)
        pairs = (cells[:-1] << np.uint64(32)) | cells[1:]
        out = np.empty(int(sizes.sum()), np.uint32)
        order = np.argsort(-sizes, kind="stable")
        place, at = (np.cumsum(sizes) - sizes)[order], offsets[order].astype(np.int64)
        open_runs = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(int(sizes.max(initial=0))), "right")
        for step, n in enumerate(open_runs):
            now = at[:n]
            look = ((pairs[now >> 5] << (now & 31).astype(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)
            out[place[:n] + step] = self.ids[look]
            at[:n] += self.lengths[look]
        return out


def write_token_file(spark: SparkSession, docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Tokenize ``docs(doc_id, text)`` and write them to the new folder ``path``.

    ``tokenizer`` is the definition file of a byte-level BPE tokenizer.  ``end_id`` ends
    every document; a null text is empty.  Rows that repeat a doc_id are all written;
    those without one come first.
    """
    work = Workspace(spark, "token_files")
    with open(tokenizer, encoding="utf-8") as file:
        definition: Broadcast = spark.sparkContext.broadcast(file.read())   # a vocabulary, not data

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(definition.value)
        for part, texts in chunks(batches):
            ids = encoder.encode([t.decode() for t in texts])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([np.append(x, np.uint32(end_id)).astype("<u4").tobytes() for x in ids], pa.binary())],
                ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["id", "n"])

    docs = docs.select(F.col("doc_id").cast("long"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    tokens = work.table(docs.mapInArrow(tokenize, "doc_id long, ids binary"), "tokens")
    counted = tokens.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n")).collect()   # at most the vocabulary
    counts = np.zeros(max([end_id, *(r[0] for r in counted)]) + 1, np.int64)
    for id_, n in counted:
        counts[id_] = n
    lengths = code_lengths(counts)
    words = code_words(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, bits int").coalesce(1).write.parquet(f"{path}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids in chunks(batches, "ids"):
            ids = [np.frombuffer(x, "<u4") for x in ids]
            payloads, checkpoints = pack(ids, lengths, words)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) for x in ids], pa.int32()), lists(checkpoints, pa.int32()), pa.array(payloads, pa.binary())],
                ["doc_id", "n_tokens", "checkpoints", "payload"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, held, size = TaskContext.get().partitionId(), 0, [], 0

        def made() -> pa.RecordBatch:
            first = np.cumsum([0, *(len(r["payload"]) * 8 for r in held)])
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "doc_ids": [r["doc_id"] for r in held], "n_tokens": [r["n_tokens"] for r in held],
                "checkpoints": np.concatenate([np.array(r["checkpoints"], np.int64) + f for r, f in zip(held, first)]),
                "payload": b"".join(r["payload"] for r in held)}], schema)

        for batch in batches:
            for row in batch.to_pylist():
                held.append(row)
                size += row["n_tokens"]
                if size >= BLOCK_TOKENS:
                    yield made()
                    block, held, size = block + 1, [], 0
        if held:
            yield made()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())),
                        ("checkpoints", pa.list_(pa.int64())), ("payload", pa.binary())])
    (tokens.mapInArrow(encode, "doc_id long, n_tokens int, checkpoints array<int>, payload binary")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "payload")
     .mapInArrow(blocks, "part int, block int, doc_ids array<long>, n_tokens array<int>, checkpoints array<long>, payload binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of each document of a token file.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    code = spark.read.parquet(f"{path}/code").collect()                      # at most the vocabulary
    lengths = np.zeros(max([0, *(r.id for r in code)]) + 1, np.int64)
    for row in code:
        lengths[row.id] = row.bits

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                n = np.array(row["n_tokens"], np.int64)
                runs = (n + STEP - 1) // STEP
                sizes = np.full(int(runs.sum()), STEP)
                sizes[np.cumsum(runs) - 1] = n - (runs - 1) * STEP
                ids = decoder.decode(row["payload"], np.array(row["checkpoints"]), sizes)
                ends = np.cumsum(n)
                own = [ids[a:b].tobytes() for a, b in zip(ends - n, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(n), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(ends - n + row["before"]),
                     pa.array(n), pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own, pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.select("part", "block", size.alias("size"))
    before = sizes.select("part", "block", (F.sum("size").over(Window.partitionBy("part").orderBy("block")) - F.col("size")).alias("in_part"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))            # a row for each file
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("of_part"))
    starts = before.join(parts, "part").select("part", "block", (F.col("in_part") + F.col("of_part")).alias("before"))
    return blocks.join(starts, ["part", "block"]).mapInArrow(
        decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary").drop("part")


def document_token_file(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents as a token file, read it back, and return where each document lies in it."""
    path = Workspace(spark, "token_files").path
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_file(spark, tables.documents(spark, data_dir), path, tokenizer)
    return read_token_file(spark, path).drop("ids")
