"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A dynamic program reads a conversation turn by turn and keeps, for each state of
the role order, the cheapest edits so far. Edits are nodes that point to the one
before, so that the states share what they have in common. Nodes carry a rolling
hash and ancestors at binary distances; equally cheap edits are told apart by a
search for the end of their common prefix. Each state also carries the running
SHA-256 of its repaired text, so that no text is held.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.llm.text import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with
PRIME, BASE = (1 << 61) - 1, 1_000_003
PRUNE_NODES = 1 << 16
FAULTS = ("blank", "duplicate", "truncated")
RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edits:
    """Strings of edits that share their prefixes; a string is known by its last node."""

    def __init__(self) -> None:
        self.settled: list[str] = []
        self._clear()

    def _clear(self) -> None:
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [[0]]

    def add(self, node: int, letter: str) -> int:
        """The string of ``node`` with one more edit."""
        new, up = len(self.letter), [node]
        while up[-1] and len(up) <= len(self.up[up[-1]]):
            up.append(self.up[up[-1]][len(up) - 1])
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * BASE + ord(letter)) % PRIME)
        self.up.append(up)
        return new

    def at_depth(self, node: int, depth: int) -> int:
        """The prefix of ``depth`` edits."""
        while (rest := self.depth[node] - depth) > 0:
            node = self.up[node][min(rest.bit_length(), len(self.up[node])) - 1]
        return node

    def fork(self, a: int, b: int) -> tuple[int, int]:
        """The first nodes at which two strings differ, or the ends of both if one starts with the other."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.at_depth(a, depth), self.at_depth(b, depth)
        if self._same(x, y):
            return a, b
        for k in range(len(self.up[x]) - 1, -1, -1):
            if k < len(self.up[x]) and not self._same(self.up[x][k], self.up[y][k]):
                x, y = self.up[x][k], self.up[y][k]
        return x, y

    def _same(self, a: int, b: int) -> bool:
        """Whether two strings of equal length are equal; equal hashes are verified letter by letter."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` sorts before ``b``."""
        x, y = self.fork(a, b)
        return self.letter[x] < self.letter[y] if self.depth[x] == self.depth[y] else self.depth[a] < self.depth[b]

    def spell(self, node: int) -> str:
        """The edits since the last pruning."""
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def prune(self, ends: list[int]) -> list[int]:
        """Settle what all ``ends`` share and forget every other string; returns the new ends."""
        strings = [self.spell(end) for end in ends]
        shared = len(os.path.commonprefix(strings))
        self.settled.append(strings[0][:shared])
        self._clear()
        before, path, new = "", [0], {}
        for letters in sorted(s[shared:] for s in strings):  # neighbours share the most
            same = len(os.path.commonprefix([letters, before]))
            path = path[:same + 1]
            for letter in letters[same:]:
                path.append(self.add(path[-1], letter))
            before, new[letters] = letters, path[-1]
        return [new[s[shared:]] for s in strings]


@dataclass
class Repair:
    """The cheapest edits that bring a conversation into one state."""

    cost: int
    node: int
    digest: Any


class Conversation:
    """Faults and cheapest repair of one conversation, fed with its turns in order."""

    def __init__(self) -> None:
        self.edits = Edits()
        self.states: dict[int, Repair] = {EMPTY: Repair(0, 0, hashlib.sha256())}
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = self.turns = 0
        self.first = self.last = self.role = None
        self.limit = PRUNE_NODES
        self._insert()

    def _offer(self, states: dict, to: int, by: int, cost: int, letter: str, text: Callable[[], bytes] | None, source: dict) -> None:
        """Enter state ``to`` from ``by`` with one more edit, if that is the cheapest way, or an equally cheap one that sorts first."""
        cost += source[by].cost
        old = states.get(to)
        if old is not None and old.cost < cost:
            return
        node = self.edits.add(source[by].node, letter)
        if old is None or cost < old.cost or self.edits.less(node, old.node):
            states[to] = Repair(cost, node, (source[by].digest, by, text))

    def _settle(self, states: dict) -> None:
        """Bring the digests of newly entered states up to date."""
        for to, repair in states.items():
            if isinstance(repair.digest, tuple):
                digest, by, text = repair.digest
                if text is not None:
                    digest = digest.copy()
                    digest.update((b"\n" if by != EMPTY else b"") + text())
                states[to] = replace(repair, digest=digest)

    def _insert(self) -> None:
        """Missing turns may be put in after any turn; a second one of the same role never pays."""
        for sources, to, text in (((EMPTY, SYSTEM, ASSISTANT), USER, b"user:"), ((USER,), ASSISTANT, b"assistant:")):
            for by in sources:
                if by in self.states:
                    self._offer(self.states, to, by, INSERT_COST, INSERT, lambda text=text: text, self.states)
            self._settle(self.states)

    def add(self, turn: int | None, role: str, text: bytes, fault: str | None) -> None:
        """Read one turn; ``fault`` is blank, duplicate, truncated or None."""
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        initial = role[:1]
        if self.role is not None and self.role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = initial
        extra = 0
        if fault:
            self.faults[fault] += 1
            extra = TRUNCATED_COST if fault == "truncated" else 0
        old, new = self.states, {}
        for by in old:
            self._offer(new, by, by, DELETE_COST, DELETE, None, old)
            if fault in ("blank", "duplicate"):
                continue
            due, name = (ASSISTANT, b"assistant:") if by == USER else (USER, b"user:")
            self._offer(new, due, by, REROLE_COST + extra, REROLE, lambda name=name: name + text, old)
            to = {"s": SYSTEM if by == EMPTY else None, "u": USER if due == USER else None, "a": ASSISTANT if due == ASSISTANT else None}.get(initial)
            if to is not None:
                self._offer(new, to, by, extra, KEEP, lambda: role.encode() + b":" + text, old)
        self._settle(new)
        self.states = new
        self._insert()
        if len(self.edits.letter) > self.limit:
            ends = self.edits.prune([r.node for r in self.states.values()])
            self.states = {to: replace(r, node=end) for (to, r), end in zip(self.states.items(), ends, strict=True)}
            self.limit = max(PRUNE_NODES, 4 * len(self.edits.letter))

    def result(self) -> tuple:
        """Counts of faults, cost, edits and digest, in the order of the result's columns."""
        ends = [self.states[to] for to in (EMPTY, ASSISTANT) if to in self.states]
        best = ends[0]
        for other in ends[1:]:
            if other.cost < best.cost or (other.cost == best.cost and self.edits.less(other.node, best.node)):
                best = other
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, *self.faults.values(), self.illegal, best.cost, "".join(self.edits.settled) + self.edits.spell(best.node), best.digest.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose turns follow one another; a conversation may span batches."""
    key, current, done = None, None, []
    schema = None

    def results() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema)

    for part in batches:
        if schema is None:
            names = [column.split()[0] for column in RESULT.split(", ")]
            schema = pa.schema([part.schema.field("conv_id"), *[(c, pa.int64()) for c in names[:-2]], *[(c, pa.string()) for c in names[-2:]]])
        for conv, turn, role, text, fault in zip(*[part.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")], strict=True):
            if current is None or conv != key:
                if current is not None:
                    done.append((key, *current.result()))
                key, current = conv, Conversation()
            current.add(turn, role, text, fault)
        yield results()
        done = []
    if current is not None:
        done.append((key, *current.result()))
        yield results()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A repaired conversation is empty, or an optional system turn and then pairs
    of a user and an assistant turn. Turns are read by ``turn`` (null first), then
    role and text. ``audit`` spells the edits: K keeps a turn, R gives it the role
    that is due, D deletes it and I puts in an empty turn. Blank turns, and those
    that repeat an earlier role and text, have to go. Of equally cheap repairs the
    one whose audit sorts first is taken. ``repaired_sha256`` is that of the
    repaired turns as ``role:text`` lines.

    ``gaps`` counts the turn numbers missing between the first and the last, and
    ``illegal`` the neighbours whose roles may not follow one another. A null role or
    text counts as one blank, and turns without a ``conv_id`` form one conversation.
    The task that has a conversation reads its turns one by one; it holds the edits
    that are still open, but no texts.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(earlier, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    marked = rows.withColumn("fault", fault).withColumn("text", F.col("text").cast("binary"))
    copies_last = F.coalesce("fault", F.lit("")) == "duplicate"
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", copies_last)
    return ordered.mapInArrow(_repair, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {RESULT}")
