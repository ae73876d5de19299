"""Words of whole texts and their 64-bit hashes, computed with numpy on UTF-8 bytes.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Hashes depend on the word's bytes alone, so they
agree between tasks, machines and runs.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 16     # bytes hashed at once, so that the arrays stay in the CPU's cache
CHUNK_BYTES = 1 << 20     # texts handled together

_SPACE = re.compile(b"[ \t-\r]")
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95                        # odd, so it has an inverse modulo 2**64
_POWERS = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, kept for ordinary slices."""
    size = max(n, SLICE_BYTES + 4096)
    if size not in _POWERS:
        made = tuple(np.concatenate([[_U(1)], np.cumprod(np.full(size - 1, b, _U))])
                     for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        if size > SLICE_BYTES + 4096:
            return made
        _POWERS[size] = made
    return _POWERS[size]


class Words(NamedTuple):
    starts: np.ndarray    # byte offsets in the text
    ends: np.ndarray
    hashes: np.ndarray


def hash_words(text: bytes) -> Words:
    """All words of a text with byte offsets and hashes."""
    parts, at = [], 0
    while at < len(text):
        cut = _SPACE.search(text, min(at + SLICE_BYTES, len(text)))
        end = cut.start() + 1 if cut else len(text)
        data = np.frombuffer(text, np.uint8, end - at, at)
        edge = np.flatnonzero(np.diff(np.concatenate([[True], _IS_SPACE[data], [True]])))
        starts, ends = edge[::2], edge[1::2]
        power, inverse = _powers(len(data))
        sums = np.concatenate([[_U(0)], np.cumsum(_BYTE[data] * power[:len(data)], dtype=_U)])
        parts.append((starts + at, ends + at, mix((sums[ends] - sums[starts]) * inverse[starts])))
        at = end
    if not parts:
        return Words(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, _U))
    return Words(*(np.concatenate(x) for x in zip(*parts)))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; of the whole text when it is shorter."""
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - width + 1)
    total = np.full(n, _U(min(width, len(hashes))))
    for k in range(min(width, len(hashes))):
        total = mix(total * _U(0x9E3779B97F4A7C15) + hashes[k:k + n])
    return total


def plain(text: bytes) -> bytes:
    """Lower-case text without punctuation, so that reformatted copies are still found."""
    return text.decode().lower().encode().translate(None, string.punctuation.encode())


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches so that the texts of each part take a few megabytes."""
    for batch in batches:
        column = batch.column(text)
        sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            base = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, base + CHUNK_BYTES, "right")))
            part = batch.slice(start, end - start)
            yield part, [x or b"" for x in part.column(text).to_pylist()]
            start = end


def texts_with_words(batches: Iterable[pa.RecordBatch], text: str = "text", lower: bool = False
                     ) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[Words]]]:
    """Parts of record batches with their texts (null: empty) and each text's words."""
    for part, texts in chunks(batches, text):
        joined = b"\n".join(texts)
        words = hash_words(joined.lower() if lower else joined)
        first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        cut = np.searchsorted(words.starts, first)
        yield part, texts, [Words(words.starts[a:b] - f, words.ends[a:b] - f, words.hashes[a:b])
                            for a, b, f in zip(cut, cut[1:], first)]


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """Numpy arrays as one Arrow list column."""
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(kind.to_pandas_dtype(), copy=False), kind))
