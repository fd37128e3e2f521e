"""A byte-pair SentencePiece vocabulary, and which of its pieces may stand side by side.

Byte-pair encoding joins the best-scored neighbours first. Its result for a text
is the only row of pieces in which every two neighbours would also be the result
for the two of them alone. So a text can be encoded from left to right, by asking
for each piece only whether it may follow the one before it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import sentencepiece

SPACE = "▁"
MEMO_BITS = 20
#: Longer units are encoded in chunks of CHUNK characters, each read OVERLAP characters into the next.
#: Chunks of a repeated pattern start at the same place in it, as most short lengths divide CHUNK.
LONG_UNIT = 4096
CHUNK = 1680
OVERLAP = 128
#: What a worker may remember, and what an entry takes besides its characters.
KNOWN_BYTES = 96 << 20
ENTRY_BYTES = 120
#: No piece crosses these units: white space starts one, and a line feed stands alone.
RUN = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: In texts without "_" and "²", none crosses the border of a word either; shorter units repeat more often.
WORD = re.compile(f"{SPACE}*\\w+|{SPACE}*[^\\w{SPACE}\n]+|{SPACE}+|\n")


def cut(marked: str) -> list[str]:
    """A text in the vocabulary's marking, cut where no piece crosses."""
    return (RUN if "_" in marked or "²" in marked else WORD).findall(marked)


class Vocabulary:
    """Pieces with their ids, ranks (0 joins first) and the two halves each was last joined from."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError("the vocabulary lacks byte pieces for characters it doesn't know")
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        if odd := [x for x in self.ids if len(cut(x)) != 1]:
            raise ValueError(f"pieces may not cross words: {odd[:3]}")
        self.bytes = [b""] * size
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        order = {s: k for k, s in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        self.rank = {x: order[model.get_score(i)] if len(x) > 1 else -1 for x, i in self.ids.items()}
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in sorted(self.ids, key=len):
            if len(piece) > 1:
                parts, last = self.join(piece)
                if len(parts) > 1:
                    del self.rank[piece]  # other joins always come first
                else:
                    self.halves[piece] = last
        self.longest = max(map(len, self.rank))
        self._number()

    def _number(self) -> None:
        """The same facts by piece id, for whole arrays; ``unknown`` stands for a character that no piece holds."""
        self.unknown = len(self.bytes)
        self.ranks, self.lefts, self.rights = (np.full(self.unknown + 1, -1, np.int64) for _ in range(3))
        self.sizes = np.ones(self.unknown + 1, np.int64)
        self.runs, self.spaced = np.zeros(self.unknown + 1, bool), np.zeros(self.unknown + 1, bool)
        joins = []
        for piece, rank in self.rank.items():
            i = self.ids[piece]
            self.ranks[i], self.sizes[i] = rank, len(piece)
            self.runs[i], self.spaced[i] = not piece.strip(SPACE), piece[0] == SPACE
            if len(piece) > 1:
                self.lefts[i], self.rights[i] = (self.ids[x] for x in self.halves[piece])
            joins += [(self.ids[piece[:k]] << 32 | self.ids[piece[k:]], rank) for k in range(1, len(piece)) if piece[:k] in self.rank and piece[k:] in self.rank]
        self.join_keys, self.join_ranks = np.array(sorted(joins), np.int64).reshape(-1, 2).T.copy()
        self.byte_sizes = np.array([len(x) for x in self.bytes])
        self.byte_starts = np.cumsum(self.byte_sizes) - self.byte_sizes
        self.pool = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.names = {i: x for x, i in self.ids.items()}
        self.asked, self.answers = np.full(1 << MEMO_BITS, -1, np.int64), np.zeros(1 << MEMO_BITS, bool)

    def join(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """Byte-pair encoding, join by join, of a short text; also the two parts joined last."""
        parts, last = list(text), ("", "")
        while True:
            ranks = [(self.rank[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.rank]
            if not ranks:
                return parts, last
            _, k = min(ranks)
            last = parts[k], parts[k + 1]
            parts[k:k + 2] = ["".join(last)]

    def follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each piece of ``b`` may stand right after that of ``a``; the latest answers are remembered."""
        pairs = a << 32 | b
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - MEMO_BITS)).astype(np.int64)
        found = self.answers[slots]
        new = np.flatnonzero(self.asked[slots] != pairs)
        if len(new):
            found[new] = self._follows(a[new], b[new])
            # pairs that share a slot: the last one written keeps it, with its own answer
            self.asked[slots[new]] = pairs[new]
            kept = new[self.asked[slots[new]] == pairs[new]]
            self.answers[slots[kept]] = found[kept]
        return found

    def _follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the joins of both pieces, latest first, and look for an earlier join across their border."""
        found = np.ones(len(a), bool)
        # runs of spaces share one rank, so their joins have no order to undo
        tied = self.runs[a] & ((self.sizes[a] > 1) | self.spaced[b]) & (b != self.unknown)
        for i in np.flatnonzero(tied):
            pair = [self.names[int(a[i])], self.names[int(b[i])]]
            found[i] = self.join("".join(pair))[0] == pair
        at = np.flatnonzero(~tied)
        a, b, limit = a[at], b[at], np.full(len(at), len(self.rank))
        while len(at):
            key = a << 32 | b
            place = np.minimum(np.searchsorted(self.join_keys, key), len(self.join_keys) - 1)
            crossed = (self.join_keys[place] == key) & (self.join_ranks[place] < limit)
            found[at[crossed]] = False
            of_a, of_b = self.ranks[a], self.ranks[b]
            going = ~crossed & ((of_a >= 0) | (of_b >= 0))
            at, a, b, of_a, of_b = (x[going] for x in (at, a, b, of_a, of_b))
            first = of_a > of_b
            limit = np.where(first, of_a, of_b + 1)  # of equal joins the left one comes first
            a, b = np.where(first, self.rights[a], a), np.where(first, b, self.lefts[b])
        return found

    def spell(self, unit: str, found: list[int]) -> list[int]:
        """The pieces of a unit, with the bytes of its characters that no piece holds."""
        out, place = [], 0
        for x in found:
            out += [self.byte_ids[b] for b in unit[place].replace(SPACE, " ").encode()] if x == self.unknown else [x]
            place += int(self.sizes[x])
        return out

    def encode_long(self, new: list[str], last_pieces: Callable[[list[str]], list[np.ndarray]]) -> Iterator[tuple[str, list[int]]]:
        """Long units with their pieces, from chunks that are encoded side by side.

        ``last_pieces`` gives for every chunk the piece that ends behind each of
        its characters. Neighbouring chunks that agree on a piece are joined
        there, which leaves every piece next to one that it may follow. Where
        they never agree, as in a run of one letter, the unit is tried again with
        chunks that start at the end of a piece, and then with larger ones.
        """
        size, aligned, first = CHUNK, False, dict.fromkeys(new, CHUNK)
        while first:
            starts = {x: [0, *range(at, len(x) - OVERLAP, size)] for x, at in first.items()}
            chunks = {x: [x[a:b + OVERLAP] for a, b in zip(at, [*at[1:], len(x)], strict=True)] for x, at in starts.items()}
            every = sorted(set().union(*chunks.values()))
            last = dict(zip(every, (x.tolist() for x in last_pieces(every)), strict=True))
            failed = {}
            for unit, parts in chunks.items():
                found = self._join_chunks([last[x] for x in parts], starts[unit])
                if found is None:
                    failed[unit] = self._border(last[parts[0]], size)
                else:
                    yield unit, self.spell(unit, found)
            if aligned:
                size *= 8
            first = dict.fromkeys(failed, size) if aligned else failed
            aligned = not aligned

    def _border(self, last: list[int], most: int) -> int:
        """The last place up to ``most`` where a piece of a chunk ends."""
        end = len(last)
        while end > most:
            end -= int(self.sizes[last[end - 1]])
        return end

    def _join_chunks(self, last: list[list[int]], starts: list[int]) -> list[int] | None:
        """Pieces of a unit, read from its end; None if two neighbouring chunks have no piece in common."""
        sizes = self.sizes.tolist()
        k, end, found = len(last) - 1, len(last[-1]), []
        while end:
            piece = last[k][end - 1]
            back = end + starts[k] - starts[k - 1] if k else 0
            if k and back <= len(last[k - 1]) and last[k - 1][back - 1] == piece:
                k, end = k - 1, back
            found.append(piece)
            end -= sizes[piece]
        return None if k else found[::-1]


def units(text: str) -> list[str]:
    """The text, marked as the vocabulary's pieces are, cut where no piece crosses."""
    return cut(SPACE + text.replace(" ", SPACE)) if text else []


def memory(entries: Iterable[str]) -> int:
    """About how many bytes it takes to remember these texts and their pieces."""
    return sum(ENTRY_BYTES + 4 * len(x) for x in entries)
