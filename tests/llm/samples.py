"""Small tables with odd rows, made up for the tests, and plain versions of what the operators compute."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "en": ["th", "the", "ing", "and", "er", "on", "wh"],
    "fr": ["eau", "é", "que", "oi", "ç", "è", "les"],
    "de": ["sch", "ung", "ü", "ö", "ge", "ch", "ei"],
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Made-up prose in the manner of a language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Keys and texts: nulls, empty and blank texts, repeated rows and keys, one word, one long text, near copies."""
    base = prose(1, 120)
    rows = [(1, base), (2, base), (3, base.replace(" ", "\n", 3)), (4, base + " tail"), (5, prose(2, 80)), (5, prose(3, 80)), (6, None), (7, ""), (8, " \n\t"), (None, "Lone"), (9, "lone")]
    rows += [(10, prose(4, 30_000)), (11, "x" * 5000), (12, "a　b  c   d"), (13, "one two\none two\nTHREE four five " * 4)]
    return rows + [(5, prose(2, 80)), (None, None)]


def documents(spark, rows):
    """The rows with further columns whose names the operators use for their own."""
    return spark.createDataFrame([(k, t, "x", 1.0, "y") for k, t in rows], "doc_id long, text string, node string, score double, block string")


def lower(text: str | None) -> str:
    """A-Z in lower case, all else as it is."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
