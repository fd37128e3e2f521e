"""Finds benchmark items in documents, also where a copy was slightly edited.

Both sides are compared in lower case with single spaces. An item may differ
from its copy by a share of its length in inserted, deleted or changed
characters. With an error budget of k, an item is split into k + 1 pieces; as k
errors touch at most k pieces, every such copy holds one piece unchanged. An
automaton finds all pieces in one pass over a text, and the places they point to
are verified with Myers' bit-parallel edit distance.

Short items are searched for as they are, from one word border to another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.llm import text as tx

ERROR_SHARE = 0.05
SHORT_ITEM_CHARS = 40
MIN_SHORT_WORDS = 3
BLOCK_CHARS = 2_000_000


#: Thai to Burmese, Khmer, kana and Chinese characters: scripts without spaces between words.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
WORDS = re.compile(f"[{UNSPACED}]{{2}}|[^\\W{UNSPACED}]+")
INSIDE_WORD = re.compile(f"[^\\W{UNSPACED}]{{2}}")


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """The item cut into ``errors + 1`` pieces of near equal length, with their places."""
    cuts = [round(k * len(item) / (errors + 1)) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def is_telling(item: str) -> bool:
    """Whether a copy of the item is hardly there by chance; two characters count as a word in scripts without spaces."""
    return len(item) >= SHORT_ITEM_CHARS or len(WORDS.findall(item)) >= MIN_SHORT_WORDS


def at_word_borders(text: str, start: int, end: int) -> bool:
    return not any(INSIDE_WORD.match(text, k - 1) for k in (start, end) if k > 0)


def letter_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def best_distance(masks: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """Smallest edit distance between the item and any part of ``text``, and where that part ends."""
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best, end = size, 0
    for i, c in enumerate(text):
        eq = masks.get(c, 0)
        x = eq | down
        same = (((x & up) + up) ^ up) | x
        rise, fall = (down | ~(same | up)) & full, up & same
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = (fall | ~(x | rise)) & full, rise & x
        if score < best:
            best, end = score, i + 1
    return best, end


class Matcher:
    """Searches texts for a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.items = [(key, item, int(len(item) * error_share) if len(item) >= SHORT_ITEM_CHARS else 0, letter_masks(item)) for key, item in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, item, errors, _) in enumerate(self.items):
            for at, piece in pieces(item, errors):
                places.setdefault(piece, []).append((i, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """Item key, edit distance and place of the best copy of every item in the text."""
        text = plain(text)
        tried: dict[int, set[int]] = {}
        found: dict[int, tuple[int, int]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for i, at in places:
                start = end + 1 - size - at
                _, item, errors, masks = self.items[i]
                if found.get(i, (1,))[0] == 0:
                    continue
                if len(item) < SHORT_ITEM_CHARS and not at_word_borders(text, start, end + 1):
                    continue
                if text.startswith(item, max(start, 0)):
                    found[i] = (0, start)
                    continue
                near = tried.setdefault(i, set())
                if start in near:
                    continue
                low = max(0, start - errors)
                distance, to = best_distance(masks, len(item), text[low:start + len(item) + errors])
                near.add(start)
                if distance <= errors and (distance, low + to) < found.get(i, (errors + 1, 0)):
                    found[i] = (distance, max(0, low + to - len(item)))
        return [(self.items[i][0], distance, start) for i, (distance, start) in sorted(found.items())]


def item_blocks(benchmark: DataFrame, key: str = "item_id") -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of at most ``BLOCK_CHARS`` characters (or one item), so that what is sent to executors is bounded."""
    block, size = [], 0
    rows = benchmark.groupBy("text").agg(F.min(key).alias(key)).orderBy(key, "text")
    for row in rows.toLocalIterator():
        item = plain(row.text)
        if not is_telling(item):
            continue
        if block and size + len(item) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row[key], item))
        size += len(item)
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", error_share: float = ERROR_SHARE) -> DataFrame:
    """``key``, ``item_id``, ``distance`` and ``start`` for every benchmark item found in a row of ``docs``.

    ``start`` counts characters of the lower-cased text with single spaces.
    Items of fewer than ``SHORT_ITEM_CHARS`` characters must occur unchanged and
    as whole words. Those of them with fewer than ``MIN_SHORT_WORDS`` words, null
    and empty ones included, occur in clean text by chance and are not searched
    for. Of equal items the smallest id is reported. Null and empty texts hold nothing, and
    repeated rows are each reported.
    """
    spark, docs = docs.sparkSession, docs.select(key, "text")
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, item_id long, distance int, start long"
    found = spark.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        held = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(held.value, error_share)
            for part in tx.slices(batches):
                hits = [(i, *hit) for i, text in enumerate(part.column("text").to_pylist()) for hit in matcher.search(text)]
                row, item, distance, start = (np.array(x, np.int64) for x in (zip(*hits, strict=True) if hits else [[]] * 4))
                yield pa.record_batch([part.column(0).take(pa.array(row)), pa.array(item), pa.array(distance, pa.int32()), pa.array(start)], [key, "item_id", "distance", "start"])

        found = found.union(docs.mapInArrow(run, schema))
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    for items in item_blocks(benchmark):
        held = docs.sparkSession.sparkContext.broadcast(items)
        matchers: list[Matcher] = []

        def judge(column: pa.Array, held=held, matchers=matchers) -> np.ndarray:
            if not matchers:
                matchers.append(Matcher(held.value, error_share))
            return np.array([not matchers[0].search(x) for x in column.to_pylist()], bool)

        docs = tx.keep_rows(docs, judge)
    return docs
