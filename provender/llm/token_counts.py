"""Token counts of whole texts under a SentencePiece vocabulary, without encoding them.

The distinct words of a batch are put into a trie, which is built level by level
from their sorted list. The forward state of a prefix (the piece that ends there
and the number of pieces so far) is computed once for all words that share it,
and the count is stored where a word ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from provender.llm import text as tx
from provender.llm.pieces import KNOWN_BYTES, LONG_UNIT, SPACE, Vocabulary, cut, memory

BASE = np.uint64(0x9E3779B97F4A7C15)


def _hashes(texts: list[str]) -> np.ndarray:
    """Polynomial hashes of short texts over their characters."""
    out = np.zeros(len(texts), np.uint64)
    width = max(map(len, texts))
    codes = np.frombuffer("".join(x.ljust(width, "\0") for x in texts).encode("utf-32-le"), np.uint32).reshape(-1, width)
    for column in codes.T:
        out = np.where(column > 0, out * BASE + tx.mix(column.astype(np.uint64)), out)
    return out


class Counter:
    """Counts pieces; remembers words within ``KNOWN_BYTES``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        hashes, ids = _hashes(list(vocabulary.rank)), np.array([vocabulary.ids[x] for x in vocabulary.rank])
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order]
        self.powers = np.multiply.accumulate(np.full(vocabulary.longest, BASE))
        self.words: dict[str, int] = {}
        self.held = 0

    def units(self, new: list[str]) -> dict[str, int]:
        """Pieces of every unit of a sorted list."""
        short, long = [x for x in new if len(x) <= LONG_UNIT], [x for x in new if len(x) > LONG_UNIT]
        out = np.zeros(len(short), np.int64)
        sizes = np.array([len(x) for x in short])
        for depth, (active, nodes, _, count) in enumerate(self._levels(short), 1):
            done = active[sizes[active] == depth]
            out[done] = count[nodes[done]]
        return dict(zip(short, out.tolist(), strict=True)) | {x: len(found) for x, found in self.vocabulary.encode_long(long, self._last_pieces)}

    def _last_pieces(self, new: list[str]) -> list[np.ndarray]:
        found = np.full((len(new), max(map(len, new))), -1)
        for depth, (active, nodes, last, _) in enumerate(self._levels(new)):
            found[active, depth] = last[nodes[active]]
        return [row[:len(x)] for x, row in zip(new, found, strict=True)]

    def _levels(self, new: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """A walk through the levels of the trie of a sorted list: the units that reach each level, their nodes, and the nodes' states."""
        sizes = np.array([len(x) for x in new])
        codes = np.frombuffer("".join(new).encode("utf-32-le"), np.uint32)
        starts = np.cumsum(sizes) - sizes
        active = np.arange(len(new))
        # Per level: the node of every unit; per node: hash of the prefix, last piece (-1 at the root) and pieces so far.
        levels = [(np.zeros(len(new), np.int64), np.zeros(1, np.uint64), np.full(1, -1), np.zeros(1, np.int64))]
        depth = 0
        while len(active):
            node_of, hashes, _, _ = levels[-1]
            parents, letters = node_of[active], codes[starts[active] + depth]
            opens = np.ones(len(active), bool)
            opens[1:] = (parents[1:] != parents[:-1]) | (letters[1:] != letters[:-1])
            nodes = np.empty(len(new), np.int64)
            nodes[active] = np.cumsum(opens) - 1
            first = active[opens]
            hashes = hashes[parents[opens]] * BASE + tx.mix(letters[opens].astype(np.uint64))
            depth += 1
            last, count = self._extend(levels, first, letters[opens], hashes)
            levels = [*levels, (nodes, hashes, last, count)][-self.vocabulary.longest:]
            yield active, nodes, last, count
            active = active[sizes[active] > depth]

    def _extend(self, levels: list, first: np.ndarray, letters: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last piece and count of new nodes: the one piece that may follow the state where it starts."""
        last, count = np.full(len(first), -1), np.zeros(len(first), np.int64)
        open_ = np.arange(len(first))
        for power, (node_of, above, before, so_far) in zip(self.powers, reversed(levels), strict=False):
            start = node_of[first[open_]]
            piece = hashes[open_] - above[start] * power
            at = np.minimum(np.searchsorted(self.hashes, piece), len(self.hashes) - 1)
            token = np.where(self.hashes[at] == piece, self.ids[at], -1)
            cost = np.ones(len(open_), np.int64)
            if node_of is levels[-1][0]:  # a single character that no piece holds is spelt in bytes
                lone = token < 0
                token[lone] = self.vocabulary.unknown
                code = letters[open_]
                cost[lone] = (1 + (code > 0x7F).astype(int) + (code > 0x7FF) + (code > 0xFFFF))[lone]
            fits = token >= 0
            inner = np.flatnonzero(fits & (before[start] >= 0))
            fits[inner] = self.vocabulary.follows(before[start[inner]], token[inner])
            last[open_[fits]] = token[fits]
            count[open_[fits]] = so_far[start[fits]] + cost[fits]
            open_ = open_[~fits]
            if not len(open_):
                break
        return last, count

    def count(self, texts: list[str | None]) -> list[int | None]:
        """Pieces of every text."""
        if self.held > KNOWN_BYTES:
            self.words.clear()
            self.held = 0
        marked = [None if x is None else f" {x}".replace(SPACE, " ") if x else "" for x in texts]
        # Texts with runs of spaces are cut into units, kept with a space in front to tell them from words.
        split = [[f" {u}" for u in cut(x.replace(" ", SPACE))] if "  " in (x or "") else x[1:].split(" ") if x else [] for x in marked]
        new = {x: [x[1:]] if x[:1] == " " else cut(SPACE + x) for x in set().union(*split).difference(self.words)}
        if new:
            sizes = self.units(sorted(set().union(*new.values())))
            self.held += memory(new)
            self.words.update((x, sum(map(sizes.__getitem__, parts))) for x, parts in new.items())
        return [None if x is None else sum(map(self.words.__getitem__, words)) for x, words in zip(texts, split, strict=True)]


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``n_tokens`` for every row of ``docs``; null for null texts, 0 for empty ones. Repeated rows each come back."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    docs = docs.select(key, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary.value)
        for part in tx.slices(batches):
            yield pa.record_batch([part.column(0), pa.array(counter.count(part.column("text").to_pylist()), pa.int64())], [key, "n_tokens"])

    return docs.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_tokens long")
