"""Conversation repair against a search from the end; all turns are made up for the tests."""

import functools
import hashlib
import random
import re

import pytest

from provender.llm import conversation_repair
from provender.llm.conversation_repair import Conversation, Edits, repair_conversations


def faults(rows):
    """The first fault of each turn."""
    seen, found = set(), []
    for _, role, text in rows:
        stripped = text.rstrip(" \t\n\v\f\r")
        found.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def plain(rows):
    """Result of one conversation: least cost to go from every place, then always the first letter that reaches it."""
    fault = faults(rows)

    def moves(i, end):
        due = "assistant" if end == "u" else "user"
        yield "I", 3, i, due[0], f"{due}:"
        if i == len(rows):
            return
        _, role, text = rows[i]
        yield "D", 4, i + 1, end, None
        if fault[i] not in ("blank", "duplicate"):
            extra = 3 if fault[i] else 0
            yield "R", 3 + extra, i + 1, due[0], f"{due}:{text}"
            if role[:1] == due[0] or (role[:1] == "s" and end == ""):
                yield "K", extra, i + 1, role[0], f"{role}:{text}"

    @functools.cache
    def to_go(i, end, inserts=2):
        done = [0] if i == len(rows) and end in ("", "a") else []
        return min(done + [c + to_go(j, e, inserts - 1 if j == i else 2) for _, c, j, e, _ in moves(i, end) if j > i or inserts], default=10**9)

    for i in reversed(range(len(rows))):  # fills the cache without deep recursion
        for end in ("", "s", "u", "a"):
            to_go(i, end)
    i, end, audit, out = 0, "", "", []
    while i < len(rows) or to_go(i, end):
        letter, _, i, end, text = min(m for m in moves(i, end) if m[1] + to_go(m[2], m[3]) == to_go(i, end))
        audit += letter
        out += [] if text is None else [text]
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[fault.count(f) for f in ("blank", "duplicate", "truncated")], illegal,
            to_go(0, ""), audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def conversation(seed, turns):
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", "", "user", "assistant"]
    return [(i + rng.choice([0, 0, 5]) if rng.random() < 0.9 else None, rng.choice(roles), rng.choice(["Yes.", "No?", " \n", "", "cut of", f"Turn {i}!", f"Turn {i}, "])) for i in range(turns)]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))


def test_repairs_are_the_cheapest_and_sort_first(spark):
    talks = {i: conversation(i, i % 13 + 1) for i in range(300)} | {None: conversation(-1, 6), 1000: [(2, "user", "Same.")] * 5}
    turns = spark.createDataFrame([(k, *row, "x", 1) for k, rows in talks.items() for row in rows], "conv_id long, turn long, role string, text string, fault string, cost int")
    found = {row[0]: tuple(row)[1:] for row in repair_conversations(turns).collect()}
    assert found == {k: plain(in_order(rows)) for k, rows in talks.items()}


def test_null_texts_and_roles_are_blank_and_no_turns_give_no_rows(spark):
    turns = spark.createDataFrame([(1, 1, None, "Hi."), (1, 2, "user", None)], "conv_id int, turn int, role string, text string")
    row = repair_conversations(turns).first()
    assert (row.blank, row.audit, row.cost, row.illegal) == (1, "DD", 8, 1)
    assert repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("roles", ["u", "ua", "aau", "suaa"])
def test_long_conversations_keep_few_edits_open(monkeypatch, roles):
    monkeypatch.setattr(conversation_repair, "PRUNE_NODES", 500)
    names = {"u": "user", "a": "assistant", "s": "system"}
    rows = [(i, names[roles[i % len(roles)]], f"Turn {i}.") for i in range(900)]
    talk = Conversation()
    for row in rows:
        talk.add(row[0], row[1], row[2].encode(), None)
    assert talk.result() == plain(rows)
    assert len(talk.edits.letter) < 10_000


def test_equal_hashes_do_not_hide_a_difference(monkeypatch):
    monkeypatch.setattr(conversation_repair, "PRIME", 1)  # every string gets the same hash
    edits, rng = Edits(), random.Random(3)
    strings = {0: ""}
    for _ in range(300):
        node, letter = rng.choice(list(strings)), rng.choice("DIKR")
        strings[edits.add(node, letter)] = strings[node] + letter
    pairs = [(rng.choice(list(strings)), rng.choice(list(strings))) for _ in range(2000)]
    assert all(edits.less(a, b) == (strings[a] < strings[b]) for a, b in pairs)
    assert all(re.fullmatch("[DIKR]*", edits.spell(n)) and edits.spell(n) == s for n, s in strings.items())
