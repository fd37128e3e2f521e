"""Quality rules on whole texts: base counts, and how well a text compresses.

Repetitive text compresses far better than prose, and random or encoded data
hardly at all. A text is kept if its zstandard ratio (bytes over compressed
bytes) is usual for texts of its script and length, and if most of its chunks
are usual for theirs, so that a long text is not saved by its average.

What is usual is learned from the table: the median ratio of the texts that
pass the base rule, and their spread around it. Where there are too few of
them, wide general bands hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.llm import text as tx

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: Groups of scripts by the first byte of a letter: Latin is 1, bytes that tell nothing are 0.
SCRIPTS = np.zeros(256, np.uint8)
SCRIPTS[[*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)]] = 1
for _group, _first in enumerate((0xCA, 0xD0, 0xD4, 0xE0, 0xE1, 0xE3, 0xE4, 0xEA, 0xEE), 2):
    SCRIPTS[_first:] = _group


class Band(NamedTuple):
    """Lowest and highest ratio allowed for texts shorter than ``below`` bytes."""

    below: float
    low: float
    high: float


#: For kinds of text that are rare in a table. Short ones carry the frame's overhead and little context; long ones compress better.
BANDS = (
    Band(100, 0.7, 1.6),
    Band(400, 0.85, 2.4),
    Band(2_000, 1.1, 3.0),
    Band(10_000, 1.3, 3.6),
    Band(float("inf"), 1.4, 4.5),
)
LEAST_TEXTS = 30  # of a kind, to learn limits from
MAX_SPREADS = 4.5  # from the median, in standard deviations as the median deviation gives them
LEAST_SPREAD = 0.01
LEVELS = 1000  # steps of the ratio's natural logarithm
CHUNK_BYTES = 4096
MAX_ODD_CHUNKS = 0.5
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2
WINDOW = 5

Limits = dict[int, tuple[float, float]]

FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, ratio double, odd_chunks double, kept boolean"


def repeated_words(words: tx.Words, n: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in an ``n``-word window found at least twice in that text."""
    codes, whole = tx.windows(words, n)
    owner = np.repeat(np.arange(len(words.first) - 1, dtype=np.uint64), np.diff(words.first))
    codes = tx.mix(codes + owner * tx.BASE)
    ranked = np.sort(codes[whole])
    again = ranked[1:][ranked[1:] == ranked[:-1]]
    covered = np.zeros(len(codes), bool)
    if len(again):
        place = np.minimum(np.searchsorted(again, codes), len(again) - 1)
        starts = np.flatnonzero(whole & (again[place] == codes))
        for k in range(n):
            covered[starts + k] = True
    return tx.total(covered, words.first)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [x for x in (text or "").split("\n") if x.strip(tx.WHITE_SPACE)]
    return len(lines) - len(set(lines))


def in_band(n_bytes: int, ratio: float) -> bool:
    band = next(b for b in BANDS if n_bytes < b.below)
    return band.low <= ratio <= band.high


def kind(raw: np.ndarray) -> int:
    """Texts are compared with those of their main script and of their length, in half doublings."""
    script = int(np.bincount(SCRIPTS[raw], minlength=2)[1:].argmax())
    return 100 * script + int(2 * np.log2(len(raw)))


def is_usual(raw: np.ndarray, ratio: float, limits: Limits) -> bool:
    found = limits.get(kind(raw))
    return found[0] <= ratio <= found[1] if found else in_band(len(raw), ratio)


def base_rule(words: tx.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its words, those in repeated windows, and whether it has too few or too many of them."""
    n_words, repeats = np.diff(words.first), repeated_words(words)
    return n_words, repeats, (n_words < MIN_WORDS) | (repeats > MAX_REPEATED_SHARE * n_words)


def middle(values: np.ndarray, counts: np.ndarray) -> float:
    """Median of values that occur ``counts`` times."""
    order = np.argsort(values)
    sums = np.cumsum(counts[order])
    return float(values[order][np.searchsorted(sums, sums[-1] / 2)])


def limits_from(kinds: np.ndarray, levels: np.ndarray, counts: np.ndarray) -> Limits:
    """Lowest and highest usual ratio of every kind with enough texts.

    Median and spread are the middle ones of three neighbouring lengths, so that
    many near copies of one text do not set the limits for their length.
    """
    found = {}
    for k in np.unique(kinds).tolist():
        at, n = levels[kinds == k] / LEVELS, counts[kinds == k]
        if n.sum() >= LEAST_TEXTS:
            centre = middle(at, n)
            found[k] = centre, max(LEAST_SPREAD, 1.4826 * middle(abs(at - centre), n))
    limits = {}
    for k, own in found.items():
        centre, spread = np.median([found.get(k - 1, own), own, found.get(k + 1, own)], axis=0)
        limits[k] = float(np.exp(centre - MAX_SPREADS * spread)), float(np.exp(centre + MAX_SPREADS * spread))
    return limits


def learn_limits(docs: DataFrame) -> Limits:
    """Usual ratios over all texts of ``docs`` that pass the base rule; copies count once. Only counts reach this process."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for part in tx.slices(batches):
            words = tx.find_words(part.column("text"))
            good = np.flatnonzero(~base_rule(words)[2])
            texts = [words.data[words.offsets[i]:words.offsets[i + 1]] for i in good]
            levels = [round(LEVELS * float(np.log(len(x) / len(pack.compress(x))))) for x in texts]
            yield pa.record_batch([part.column("print").take(pa.array(good)), pa.array([kind(x) for x in texts], pa.int32()), pa.array(levels, pa.int32())], ["print", "kind", "level"])

    texts = docs.select(F.xxhash64("text").alias("print"), "text").mapInArrow(run, "print long, kind int, level int").distinct()
    rows = texts.groupBy("kind", "level").agg(F.count("*").alias("n")).collect()
    return limits_from(*(np.array([r[k] for r in rows], np.int64) for k in range(3)))


def measure(column: pa.Array, limits: Limits | None = None) -> pa.RecordBatch:
    """One row of ``FIELDS`` per text."""
    limits = limits or {}
    words = tx.find_words(column)
    data, offsets = words.data, words.offsets
    n_words, repeats, failed = base_rule(words)
    characters = ((data & 0xC0) != 0x80) & ~tx.SPACE[data]
    pack = zstandard.ZstdCompressor(level=3)
    ratios, odd, usual = np.ones(len(column)), np.zeros(len(column)), np.zeros(len(column), bool)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if a == b:
            continue
        whole = data[a:b]
        ratios[i] = (b - a) / len(pack.compress(whole))
        usual[i] = is_usual(whole, ratios[i], limits)
        if b - a > CHUNK_BYTES:
            chunks = np.array_split(whole, -(-(b - a) // CHUNK_BYTES))
            odd[i] = np.mean([not is_usual(c, len(c) / len(pack.compress(c)), limits) for c in chunks])
    lines = [repeated_lines(x) for x in column.to_pylist()]
    kept = ~failed & usual & (odd <= MAX_ODD_CHUNKS)
    return pa.record_batch(
        [pa.array(n_words, pa.int64()), pa.array(tx.total(characters, offsets)), pa.array(tx.total(SYMBOLS[data], offsets)),
         pa.array(lines, pa.int64()), pa.array(repeats, pa.int64()), pa.array(failed), pa.array(ratios), pa.array(odd), pa.array(kept)],
        [x.split()[0] for x in FIELDS.split(", ")])


def quality_verdicts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts, compression ratio and verdict for every row of ``docs``.

    Null and empty texts have no words and fail. Rows that repeat are judged
    one by one, so each comes back. Other columns are not read.
    """
    docs = docs.select(key, "text")
    limits = learn_limits(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            found = measure(part.column("text"), limits)
            yield pa.record_batch([part.column(0), *found.columns], [key, *found.schema.names])

    return docs.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, {FIELDS}")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules."""
    limits = learn_limits(docs)
    return tx.keep_rows(docs, lambda column: measure(column, limits).column("kept").to_numpy(zero_copy_only=False))
