"""SentencePiece encoding and decoding of whole texts.

The distinct units of a batch are joined into one text and indexed by a suffix
array. A binary search for every piece gives the range of all its occurrences;
these edges are sorted by position and relaxed from left to right, where an edge
counts if its piece may follow the one that ends where it starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from provender.llm import text as tx
from provender.llm.pieces import KNOWN_BYTES, LONG_UNIT, SPACE, Vocabulary, cut, memory, units


def _as_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _keys(codes: np.ndarray, bits: int, per_key: int, n_keys: int) -> list[np.ndarray]:
    """The characters from every position on, packed into ``n_keys`` integers."""
    codes = np.concatenate([codes, np.zeros(per_key * n_keys, np.uint64)])
    size = len(codes) - per_key * n_keys
    first = np.zeros(len(codes) - per_key + 1, np.uint64)
    for k in range(per_key):
        first = first << np.uint64(bits) | codes[k:k + len(first)]
    return [first[k * per_key:k * per_key + size] for k in range(n_keys)]


class SuffixIndex:
    """A suffix array over ``text``, ordered as far as the longest piece reaches."""

    def __init__(self, text: str, pieces: list[str]):
        codes = _as_codes(text)
        longest = max(map(len, pieces))
        letters = np.intersect1d(codes, _as_codes("".join(pieces)))
        bits = max(1, int(len(letters)).bit_length())
        per_key = 64 // bits
        n_keys = -(-longest // per_key)
        table = np.zeros(int(max(codes.max(), letters.max(initial=0))) + 1, np.uint64)
        table[letters] = np.arange(1, len(letters) + 1)
        keys = _keys(table[codes], bits, per_key, n_keys)
        self.suffixes = np.lexsort(keys[::-1])

        padded = _as_codes("".join(x.ljust(longest, "\0") for x in pieces)).reshape(-1, longest)
        coded = np.zeros((len(pieces), n_keys * per_key), np.uint64)
        coded[:, :longest] = np.where(padded < len(table), table[np.minimum(padded, len(table) - 1)], 0)
        inside = np.arange(coded.shape[1]) < np.array([len(x) for x in pieces])[:, None]
        possible = ((coded > 0) | ~inside).all(1)
        bounds = []
        for pad in (0, (1 << bits) - 1):
            filled = np.where(inside, coded, np.uint64(pad)).reshape(len(pieces), n_keys, per_key)
            bounds.append((filled << (np.uint64(bits) * np.arange(per_key - 1, -1, -1, dtype=np.uint64))).sum(2, dtype=np.uint64))
        low, high = bounds
        ordered = keys[0][self.suffixes]
        self.first = np.where(possible, np.searchsorted(ordered, low[:, 0]), 0)
        self.last = np.where(possible, np.searchsorted(ordered, high[:, 0], "right"), 0)
        for k in range(1, n_keys):  # longer pieces are looked up further inside their range
            ordered = keys[k][self.suffixes]
            for i in np.flatnonzero(inside[:, k * per_key] & (self.last > self.first)):
                a, part = self.first[i], ordered[self.first[i]:self.last[i]]
                self.first[i], self.last[i] = a + np.searchsorted(part, low[i, k]), a + np.searchsorted(part, high[i, k], "right")

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Position and piece number of every occurrence, by position."""
        counts = self.last - self.first
        piece = np.repeat(np.arange(len(counts)), counts)
        at = self.suffixes[np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts - self.first, counts)]
        by_place = np.argsort(at, kind="stable")
        return at[by_place], piece[by_place]


class Encoder:
    """Encodes texts; remembers units, and words between single spaces, within ``KNOWN_BYTES``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = list(vocabulary.rank)
        self.ids = np.array([vocabulary.ids[x] for x in self.pieces])
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.held = 0

    def learn(self, new: list[str]) -> None:
        """Encode units and remember them."""
        if short := [x for x in new if len(x) <= LONG_UNIT]:
            self._learn_short(short)
        for unit, found in self.vocabulary.encode_long([x for x in new if len(x) > LONG_UNIT], self._last_pieces):
            self.known[unit] = np.array(found, np.int32).tobytes()

    def _last_pieces(self, new: list[str]) -> list[np.ndarray]:
        last, starts, sizes = self._relax(new)
        return [last[a + 1:a + size + 1] for a, size in zip(starts, sizes, strict=True)]

    def _relax(self, new: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The piece that ends at each place of the joined units, and where these start; edges are relaxed for all units side by side."""
        vocabulary, joined = self.vocabulary, "\0".join(new) + "\0"
        at, piece = SuffixIndex(joined, self.pieces).edges()
        token = self.ids[piece]
        sizes = np.array([len(x) for x in new])
        starts = np.cumsum(sizes + 1) - sizes - 1
        lone = np.ones(len(joined), bool)  # characters that no piece holds are edges of their own
        lone[at[vocabulary.sizes[token] == 1]] = False
        lone[starts + sizes] = False
        lone = np.flatnonzero(lone)
        at, token = np.concatenate([at, lone]), np.concatenate([token, np.full(len(lone), vocabulary.unknown)])
        offset = at - np.repeat(starts, sizes + 1)[at]
        order = np.argsort(offset, kind="stable")
        at, token = at[order], token[order]
        cuts = np.searchsorted(offset[order], np.arange(int(sizes.max()) + 1))

        last = np.full(len(joined) + 1, -1)  # the piece that ends at each place
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            here, next_token = at[a:b], token[a:b]
            if k:
                before = last[here]
                reached = np.flatnonzero(before >= 0)
                reached = reached[vocabulary.follows(before[reached], next_token[reached])]
                here, next_token = here[reached], next_token[reached]
            last[here + vocabulary.sizes[next_token]] = next_token
        return last, starts, sizes

    def _learn_short(self, new: list[str]) -> None:
        vocabulary = self.vocabulary
        last, starts, sizes = self._relax(new)
        chosen = np.zeros(len(last), bool)
        ends, floor = starts + sizes, starts
        while len(ends):
            chosen[ends] = True
            ends = ends - vocabulary.sizes[last[ends]]
            more = ends > floor
            ends, floor = ends[more], floor[more]
        places = np.flatnonzero(chosen)
        ids = last[places].astype(np.int32)
        bounds = np.searchsorted(places, starts, "right").tolist() + [len(places)]
        raw = ids.tobytes()
        self.known.update((unit, raw[4 * a:4 * b]) for unit, a, b in zip(new, bounds, bounds[1:], strict=False))
        for i in np.unique(np.searchsorted(bounds, np.flatnonzero(ids == vocabulary.unknown), "right") - 1):
            self.known[new[i]] = np.array(vocabulary.spell(new[i], ids[bounds[i]:bounds[i + 1]].tolist()), np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """Per text its piece ids as 32-bit integers."""
        if self.held > KNOWN_BYTES:
            self.known.clear()
            self.words.clear()
            self.held = 0
        plain = [bool(x) and SPACE not in x and "  " not in f" {x}" for x in texts]
        split = [x.split(" ") if ok else [] for x, ok in zip(texts, plain, strict=True)]
        words = {x: cut(SPACE + x) for x in set().union(*split).difference(self.words)}
        spaced = [units(x) if x and not ok else [] for x, ok in zip(texts, plain, strict=True)]
        if new := sorted(set().union(*words.values(), *spaced).difference(self.known)):
            self.learn(new)
        self.held += memory(new) + memory(words)
        known = self.known.__getitem__
        self.words.update((x, b"".join(map(known, parts))) for x, parts in words.items())
        whole = self.words.__getitem__
        return [None if x is None else b"".join(map(whole, a) if a else map(known, b)) for x, a, b in zip(texts, split, spaced, strict=True)]


def decode(ids: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """The texts of piece ids that lie between successive bounds, without the space that encoding puts first."""
    sizes = vocabulary.byte_sizes[ids]
    to = np.concatenate([[0], np.cumsum(sizes)])
    raw = vocabulary.pool[np.arange(to[-1]) + np.repeat(vocabulary.byte_starts[ids] - to[:-1], sizes)].tobytes()
    cuts = to[bounds].tolist()
    return [raw[a + (raw[a:a + 1] == b" "):b].decode(errors="replace") for a, b in zip(cuts, cuts[1:], strict=False)]


def encode_documents(docs: DataFrame, model_file: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``piece_ids``, ``n_pieces`` and ``round_trip`` for every row of ``docs``.

    The ids are those of the SentencePiece library. ``round_trip`` tells whether
    decoding them gives the text again, which only a text that already holds the
    space mark U+2581 fails. Null texts give nulls, empty ones no ids.
    Repeated rows each come back.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    docs = docs.select(key, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for part in tx.slices(batches, limit=2 << 20):
            texts = part.column("text").to_pylist()
            found = encoder.encode(texts)
            sizes = np.array([len(x or b"") // 4 for x in found])
            ids = np.frombuffer(b"".join(x or b"" for x in found), np.int32)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            same = [None if x is None else x == y for x, y in zip(texts, decode(ids, bounds, vocabulary.value), strict=True)]
            missing = np.array([x is None for x in found], bool)
            held = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids), mask=pa.array(missing))
            yield pa.record_batch([part.column(0), held, pa.array(sizes, pa.int64(), mask=missing), pa.array(same, pa.bool_())], [key, "piece_ids", "n_pieces", "round_trip"])

    return docs.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, piece_ids array<int>, n_pieces long, round_trip boolean")


def decode_documents(encoded: DataFrame, model_file: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``text`` for every row of ``encoded`` (``key``, ``piece_ids``)."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    encoded = encoded.select(key, "piece_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("piece_ids")
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            texts = decode(lists.flatten().to_numpy(zero_copy_only=False), bounds, vocabulary.value)
            texts = [x if ok else None for x, ok in zip(texts, lists.is_valid().to_pylist(), strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    return encoded.mapInArrow(run, f"`{key}` {encoded.schema[key].dataType.simpleString()}, text string")
