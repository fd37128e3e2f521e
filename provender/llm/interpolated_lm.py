"""Word-pair language model with deleted interpolation.

The probability of a word mixes three maximum-likelihood estimates: given the
word before it, on its own, and uniform. The weights depend on how often the
context occurs. They are learned by expectation-maximisation on held-out
counts: each training token is scored with itself taken out of the counts.

Counts of all training text are larger than any one machine. Documents are dealt
into blocks; a block asks for the counts of its distinct words and pairs, the
questions meet by fingerprint range, and the answers go back to the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.llm import text as tx

BLOCK_BYTES = 8 << 20
END = tx.mix(np.array([1], np.uint64))[0]
ONE = np.uint64(1)
CONTEXTS = 64  # context-frequency classes, one for each power of two
STEPS = 2  # histogram bins for each power of two


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers as compressed byte planes, the high and mostly empty ones apart."""
    planes = np.ascontiguousarray(values.astype(np.uint64)).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def distinct(values: np.ndarray) -> np.ndarray:
    ranked = np.sort(values)
    return ranked[np.concatenate([[True], ranked[1:] != ranked[:-1]])] if len(ranked) else ranked


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (even fingerprints) and pairs (odd ones) of all texts, each text closed by an end token, and their bounds.

    The word before a text's first one is the end token, too.
    """
    words = tx.find_words(column, lower=True)
    bounds = words.first + np.arange(len(words.first))
    tokens = np.insert(words.codes, words.first[1:], END)
    before = np.concatenate([[END], tokens[:-1]])
    return tokens & ~ONE, tx.mix(tx.mix(before) + tokens) | ONE, bounds


def _ask(n_ranges: int):
    """A block's distinct grams with their training counts, cut into ranges of fingerprints."""
    edges = np.array([(k << 64) // n_ranges for k in range(1, n_ranges)], np.uint64)

    def run(block: pa.Table) -> pa.Table:
        learned = block.filter(pa.compute.invert(block["held_out"]))
        asked = distinct(np.concatenate(grams(_text(block))[:2]))
        known = np.sort(np.concatenate(grams(_text(learned))[:2]))
        counts = np.searchsorted(known, asked, "right") - np.searchsorted(known, asked)
        cuts = [0, *np.searchsorted(asked, edges), len(asked)]
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        return pa.table({
            "range": pa.array([k for k, _, _ in parts], pa.int64()),
            "block": pa.array([block["block"][0].as_py()] * len(parts), pa.int64()),
            "grams": pa.array([pack(np.diff(asked[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
            "counts": pa.array([pack(counts[a:b]) for _, a, b in parts], pa.binary())})

    return run


def _answer(questions: pa.Table) -> pa.Table:
    """Total counts of a range's grams, for each block in the order in which it asked."""
    asked = [np.cumsum(unpack(x), dtype=np.uint64) for x in questions["grams"].to_pylist()]
    every = distinct(np.concatenate(asked))
    totals = np.zeros(len(every), np.uint64)
    places = [np.searchsorted(every, x) for x in asked]
    for at, counts in zip(places, questions["counts"].to_pylist(), strict=True):
        totals[at] += unpack(counts)
    return pa.table({"block": questions["block"], "range": questions["range"], "counts": pa.array([pack(totals[at]) for at in places], pa.binary())})


def _look_up(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Per text: the training counts of its words and pairs, and its share of the training vocabulary."""
    words, pairs, bounds = grams(_text(block))
    asked = distinct(np.concatenate([words, pairs]))
    counts = np.concatenate([unpack(x) for x in answers.sort_by("range")["counts"].to_pylist()])
    of_words, of_pairs = (counts[np.searchsorted(asked, x)] for x in (words, pairs))
    # A word that occurs c times adds 1/c each time, which makes 1 for each distinct word.
    types = tx.total(1 / np.maximum(of_words, 1).astype(np.float64), bounds)
    spans = list(zip(bounds, bounds[1:], strict=False))
    return pa.table({
        "key": block["key"], "held_out": block["held_out"], "n_tokens": pa.array(np.diff(bounds)), "types": pa.array(types),
        "words": pa.array([pack(of_words[a:b]) for a, b in spans], pa.binary()), "pairs": pa.array([pack(of_pairs[a:b]) for a, b in spans], pa.binary())})


def _text(table: pa.Table) -> pa.Array:
    column = table["text"].combine_chunks()
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)


class Model(NamedTuple):
    """Size of the training text and the weights (context class, estimate: pair, word, uniform)."""

    tokens: int
    types: int
    weights: np.ndarray


def context_class(counts: np.ndarray) -> np.ndarray:
    """0 for contexts that never occur, else 1 more than the whole part of the base-2 logarithm."""
    return np.frexp(counts.astype(np.float64))[1]


def estimates(words: np.ndarray, pairs: np.ndarray, end: int, tokens: int, types: int, taken: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Context class and the three estimates for every token, with ``taken`` occurrences left out of the counts."""
    context = np.concatenate([[end], words[:-1]]).astype(np.float64) - taken
    given = (pairs.astype(np.float64) - taken) / np.maximum(context, 1)
    alone = (words.astype(np.float64) - taken) / max(tokens - taken, 1)
    return context_class(context), np.stack([given, alone, np.full(len(words), 1 / (types + 1))], 1)


def learn_weights(classes: np.ndarray, shares: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Mixture weights per context class by expectation-maximisation; classes without counts get equal weights."""
    weights = np.full((CONTEXTS, 3), 1 / 3)
    for k in np.unique(classes):
        p, n = shares[classes == k], counts[classes == k]
        for _ in range(rounds):
            parts = weights[k] * p
            weights[k] = (n[:, None] * parts / parts.sum(1, keepdims=True)).sum(0) / n.sum()
    return weights


def _bins(end: int, tokens: int, types: int):
    """Training tokens by context class and by how far both estimates lie above the uniform one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for words, pairs in zip(batch["words"].to_pylist(), batch["pairs"].to_pylist(), strict=True):
                classes, p = estimates(unpack(words), unpack(pairs), end, tokens, types, taken=1)
                with np.errstate(divide="ignore"):
                    levels = np.maximum(np.rint(STEPS * np.log2(p[:, :2] / p[:, 2:])), -500).astype(np.int64) + 500
                codes.append((classes * 1000 + levels[:, 0]) * 1000 + levels[:, 1])
            found, counts = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(counts)], ["bin", "n"])

    return run


def count_grams(docs: DataFrame, held_out: Column, key: str) -> DataFrame:
    """Per row of ``docs``: training counts of its words and pairs, from all rows that aren't held out."""
    rows = docs.select(F.col(key).alias("key"), held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + F.lit(1))).first()[0] or 0
    n_blocks = 1 + int(size) // BLOCK_BYTES
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(n_blocks)))
    questions = rows.groupBy("block").applyInArrow(_ask(n_blocks), "range long, block long, grams binary, counts binary")
    answers = questions.groupBy("range").applyInArrow(_answer, "block long, range long, counts binary")
    kind = rows.schema["key"].dataType.simpleString()
    looked_up = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _look_up, f"key {kind}, held_out boolean, n_tokens long, types double, words binary, pairs binary")
    return looked_up.checkpoint()


def fit(counted: DataFrame) -> tuple[Model, int]:
    """The model, and how often the end token occurs in the training text; only sums reach this process."""
    learned = counted.where("NOT held_out")
    end, tokens, types = learned.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0.0))).first()
    types = round(types)
    bins = learned.select("words", "pairs").mapInArrow(_bins(end, tokens, types), "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect()
    codes, counts = (np.array([r[k] for r in bins], np.int64) for k in ("bin", "n"))
    levels = np.stack([codes // 1000 % 1000, codes % 1000], 1) - 500
    shares = np.where(levels > -500, 2.0 ** (levels / STEPS), 0)
    return Model(tokens, types, learn_weights(codes // 1_000_000, np.concatenate([shares, np.ones((len(codes), 1))], 1), counts)), end


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id") -> DataFrame:
    """Score every row of ``docs`` with a model of those rows that ``held_out`` leaves.

    Words are read with A-Z in lower case. ``score`` is the base-10 logarithm of
    the text's probability, its end included; ``base_score`` that of single words
    with half a count added to each. ``n_known`` counts tokens that the training
    text holds. Null and empty texts consist of their end only. Repeated rows
    are each counted and scored.
    """
    counted = count_grams(docs, held_out, key)
    model, end = fit(counted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, base, scores = [], [], []
            for raw_words, raw_pairs in zip(batch["words"].to_pylist(), batch["pairs"].to_pylist(), strict=True):
                words = unpack(raw_words)
                classes, p = estimates(words, unpack(raw_pairs), end, model.tokens, model.types)
                known.append(int((words > 0).sum()))
                base.append(float(np.log10((words + 0.5) / (model.tokens + 0.5 * (model.types + 1))).sum()))
                scores.append(float(np.log10((model.weights[classes] * p).sum(1)).sum()))
            yield pa.record_batch(
                [batch["key"], batch["held_out"], batch["n_tokens"], pa.array(known, pa.int64()), pa.array([model.tokens] * len(known), pa.int64()), pa.array(base, pa.float64()), pa.array(scores, pa.float64())],
                [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return counted.mapInArrow(run, f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
