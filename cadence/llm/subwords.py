"""SentencePiece encoding and decoding as a weighted finite-state transducer.

A model is compiled into three parts: a normaliser that rewrites characters (blanks
become a visible mark, one is put in front), the pieces as a trie whose arcs read
characters and write ids, and byte arcs for characters without a piece.  Composed
with an input it gives a lattice, and the ids are those of its shortest path in the
tropical semiring (weights add along a path, the smallest total wins).

Models of merges define their result by the order of merges, not by a sum of scores.
For them the pieces are also composed with an acceptor of allowed neighbours: two
pieces may follow each other only if merging their joint text gives the same two
pieces.  That leaves one path, the one the merges lead to.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import tables
from cadence.llm.words import chunks, lists

MARK = "▁"                   # stands for a blank
CACHED_WORDS = 1_000_000
_WORD = re.compile(f"{MARK}*[^{MARK}]*")


class Transducer:
    """A compiled model; made from the model file's bytes."""

    _of_process: dict[int, Transducer] = {}

    def __init__(self, model: bytes):
        import sentencepiece

        spec = sentencepiece.SentencePieceProcessor(model_proto=model)
        normaliser = _normaliser(model)
        if normaliser["charsmap"] or normaliser["squeeze"]:
            raise ValueError("only models that keep their text's characters and blanks can be compiled")
        self.prefix = MARK if normaliser["prefix"] else ""
        self.merges = normaliser["merges"]
        self.unknown = spec.unk_id()
        self.pieces, self.bytes_of, self.byte_ids = {}, {}, {}
        for i in range(spec.get_piece_size()):
            piece = spec.id_to_piece(i)
            if spec.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (spec.is_control(i) or spec.is_unknown(i) or spec.is_unused(i)):
                self.pieces[piece] = (i, -spec.get_score(i))
                self.bytes_of[i] = piece.replace(MARK, " ").encode()
        self.text_of = {i: p for p, (i, _) in self.pieces.items()}
        self.unknown_weight = max([w for _, w in self.pieces.values()], default=0.0) + 10
        self.arcs = {p[:n]: None for p in self.pieces for n in range(1, len(p))} | self.pieces    # the trie, by path
        self.allowed: dict[tuple[int, int], bool] = {}
        self.known: dict[str, np.ndarray] = {}

    @classmethod
    def of(cls, model: bytes) -> Transducer:
        """The process's transducer for a model; it outlives a task."""
        key = hash(model)
        if key not in cls._of_process:
            cls._of_process[key] = cls(model)
        return cls._of_process[key]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two pieces gives the same two pieces."""
        if (left, right) not in self.allowed:
            a, b = self.text_of[left], self.text_of[right]
            parts = list(a + b)
            while True:
                ranks = [(self.pieces[x + y][1], i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in self.pieces]
                if not ranks:
                    break
                i = min(ranks)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.allowed[left, right] = parts == [a, b]
        return self.allowed[left, right]

    def shortest_path(self, text: str) -> list[int]:
        """Ids of the best path through the lattice of a normalised text."""
        arcs, merges, allowed = self.arcs, self.merges, self.allowed
        # for each position the best arc into it: its start, its ids, the path's weight, its piece
        best: list[tuple | None] = [(0, (), 0.0, None), *[None] * len(text)]
        for start in range(len(text)):
            if (before := best[start]) is None:
                continue
            weight, left = before[2:]
            for end in range(start + 1, len(text) + 1):
                arc = arcs.get(text[start:end], ())
                if not arc:
                    if arc is None:
                        continue
                    break
                right = arc[0]
                if merges:
                    if best[end] is None and (left is None or (ok := allowed.get((left, right))) or ok is None and self.may_follow(left, right)):
                        best[end] = (start, (right,), 0.0, right)
                elif best[end] is None or weight + arc[1] < best[end][2]:
                    best[end] = (start, (right,), weight + arc[1], right)
            if text[start] not in self.pieces and (best[start + 1] is None or weight + self.unknown_weight < best[start + 1][2]):
                ids = tuple(self.byte_ids[b] for b in text[start].encode()) if self.byte_ids else (self.unknown,)
                best[start + 1] = (start, ids, weight + self.unknown_weight, None)
        out, at = [], len(text)
        while at:
            at, ids = best[at][:2]
            out.extend(reversed(ids))
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        if not text:
            return np.empty(0, np.int32)
        normal = self.prefix + text.replace(" ", MARK)
        if not self.merges:
            return np.array(self.shortest_path(normal), np.int32)
        # no piece has a mark after another character, so no arc crosses the start of a word
        words = _WORD.findall(normal)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known
        for word in words:
            if word not in known:
                known[word] = np.array(self.shortest_path(word), np.int32).tobytes()
        return np.frombuffer(b"".join([known[w] for w in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        text = b"".join([self.bytes_of.get(i, b"") for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = number(at)
        if key & 7 == 0:
            value, at = number(at)
        else:
            size, at = number(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


def _normaliser(model: bytes) -> dict:
    """What a model file says about normalisation and its kind (2: merges)."""
    top = {k: v for k, v in _fields(model) if k in (2, 3)}
    trainer, normaliser = dict(_fields(top.get(2, b""))), dict(_fields(top.get(3, b"")))
    return {"merges": trainer.get(3, 1) == 2, "charsmap": normaliser.get(2, b""),
            "prefix": bool(normaliser.get(3, 1)), "squeeze": bool(normaliser.get(4, 1))}


def encode_documents(spark: SparkSession, docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with two more columns: ``piece_ids``, and ``restored``, whether decoding
    them gives back the text exactly.  Columns that have these names already are replaced.

    ``model`` is the path of a SentencePiece model file.  A null or empty text has no
    ids; all other columns and rows stay as they are.
    """
    with open(model, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())               # a vocabulary, not data
    docs = docs.drop("piece_ids", "restored")
    names, utf8 = docs.columns, tables.free_name(docs, "utf8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer.of(definition.value)
        for part, texts in chunks(batches, utf8):
            texts = [t.decode() for t in texts]
            ids = [transducer.encode(t) for t in texts]
            restored = [transducer.decode(i) == t for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in names), lists(ids, pa.int32()), pa.array(restored, pa.bool_())],
                [*names, "piece_ids", "restored"])

    schema = docs.select("*", F.lit(None).cast("array<int>").alias("piece_ids"), F.lit(None).cast("boolean").alias("restored")).schema
    return docs.withColumn(utf8, F.encode("text", "UTF-8")).mapInArrow(encode, schema)


def subword_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Subword ids of every document, checked by decoding them again."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(spark, tables.documents(spark, data_dir).select("doc_id", "text"), model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "restored")


def as_subwords(spark: SparkSession, docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with their subword ids."""
    return encode_documents(spark, docs, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
