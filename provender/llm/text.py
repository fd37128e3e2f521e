"""Words of whole text columns, found and fingerprinted with numpy over Arrow buffers.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
Fingerprints are 64-bit and the same in every process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WHITE_SPACE = " \t\n\v\f\r"
SLICE_BYTES = 4 << 20
BLOCK = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[list(WHITE_SPACE.encode())] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(BLOCK, BASE), np.full(BLOCK, INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@cache
def _letters(lower: bool) -> np.ndarray:
    codes = np.arange(256)
    if lower:
        codes[65:91] += 32
    codes = mix((codes + 1).astype(np.uint64))
    codes[SPACE] = 0
    return codes


class Words(NamedTuple):
    """Words of a text column: those of text i are ``codes[first[i]:first[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of every text in them; null texts are empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


def find_words(column: pa.Array, lower: bool = False) -> Words:
    """All words with their fingerprints; ``lower`` reads A-Z as a-z."""
    data, offsets = utf8(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[inside[offsets] & inside[offsets + 1]]
    opens[edges] = closes[edges] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), _fingerprints(data, starts, ends, lower))


def _fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    up, down = _powers()
    letters = _letters(lower)
    codes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + BLOCK, "right"))
        if j <= i:  # one word longer than a block
            word = data[starts[i]:ends[i]].tobytes()
            codes[i] = int.from_bytes(hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest(), "little")
            i += 1
            continue
        part = letters[data[starts[i]:ends[j - 1]]]
        part *= up[:len(part)]
        at = starts[i:j] - starts[i]
        codes[i:j] = np.add.reduceat(part, at) * down[at]
        i = j
    return mix(codes)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``n`` words from every word on, and which of them stay inside one text."""
    size = len(words.codes)
    out = np.zeros(size, np.uint64)
    for k in range(min(n, size)):
        out[:size - k] = mix(out[:size - k] + words.codes[k:]) * BASE
    whole = np.ones(size, bool)
    ends = words.first[1:][np.diff(words.first) > 0]
    for k in range(1, n):
        whole[np.maximum(ends - k, 0)] = False
    short = np.diff(words.first) < n
    for a, b in zip(words.first[:-1][short], words.first[1:][short], strict=True):
        whole[a:b] = False
    return out, whole


def total(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive bounds; empty ranges give 0."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches where their texts pass ``limit`` bytes, so that working arrays stay small."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def keep_rows(docs: DataFrame, judge: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text ``judge`` accepts, with all their columns as they were."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = pa.record_batch([batch.column(place)], ["text"])
            kept = np.concatenate([judge(part.column(0)) for part in slices(iter([plain]))] or [np.zeros(0, bool)])
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
