"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads one word at a time, from both ends, with a space on either
side, and gives every byte position a probability for each language. A text's
probabilities are the mean over all its positions. As its state starts anew at
white space, each distinct word of a batch is read once and counted as often
as it occurs; the result is that of reading the whole text.

Training is back-propagation through time in numpy, on a bounded sample of
words from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.llm import text as tx

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
PIECE = 32  # longer words are read in pieces of so many bytes
KNOWN_WORDS = 1_500_000


class Network(NamedTuple):
    """Weights per direction (0 reads forwards, 1 backwards) and the label layer."""

    labels: list[str]
    weights: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def start_weights(n_labels: int, hidden: int, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    w = {"out": rng.normal(0, 0.3, (2 * hidden, n_labels)), "bias": np.zeros(n_labels)}
    for d in "01":
        w |= {f"wx{d}": rng.normal(0, 0.3, (256, 3 * hidden)), f"u{d}": rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)), f"b{d}": np.zeros(3 * hidden)}
    return {k: v.astype(np.float32) for k, v in w.items()}


def read(w: dict[str, np.ndarray], codes: np.ndarray, mask: np.ndarray, d: str, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after every step in one direction and, with ``keep``, what the backward pass needs.

    ``codes`` and ``mask`` are (steps, words); the state rests where the mask is 0.
    """
    u, inputs = w["u" + d], w["wx" + d] + w["b" + d]
    n = len(u)
    steps = range(len(codes)) if d == "0" else range(len(codes) - 1, -1, -1)
    h = np.zeros((codes.shape[1], n), inputs.dtype)
    states, kept = np.empty((*codes.shape, n), inputs.dtype), []
    for t in steps:
        x, y = inputs.take(codes[t], 0), h @ u
        zr = _sigmoid(x[:, :2 * n] + y[:, :2 * n])
        z, r = zr[:, :n], zr[:, n:]
        c = np.tanh(x[:, 2 * n:] + r * y[:, 2 * n:])
        new = h + mask[t][:, None] * z * (c - h)
        if keep:
            kept.append((t, h, z, r, c, y[:, 2 * n:]))
        states[t] = h = new
    return states, kept


def label(w: dict[str, np.ndarray], forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Probabilities of the labels at every position."""
    n = forward.shape[-1]
    x = forward @ w["out"][:n] + backward @ w["out"][n:] + w["bias"]
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def gradients(w: dict[str, np.ndarray], codes: np.ndarray, mask: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over the positions, and its gradient by back-propagation through time."""
    passes = {d: read(w, codes, mask, d, keep=True) for d in "01"}
    p = label(w, passes["0"][0], passes["1"][0])
    at = np.broadcast_to(target, codes.shape)
    chosen = np.take_along_axis(p, at[..., None], -1)[..., 0]
    size = mask.sum()
    loss = float(-(np.log(chosen + 1e-12) * mask).sum() / size)
    error = p.copy()
    np.put_along_axis(error, at[..., None], chosen[..., None] - 1, -1)
    error *= (mask / size)[..., None]
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["bias"] = error.sum((0, 1))
    n = len(w["u0"])
    for d in "01":
        states, kept = passes[d]
        half = slice(0, n) if d == "0" else slice(n, 2 * n)
        g["out"][half] = np.tensordot(states, error, ((0, 1), (0, 1)))
        from_labels = error @ w["out"][half].T
        u, carried = w["u" + d], np.zeros((codes.shape[1], n), p.dtype)
        for t, h, z, r, c, y in reversed(kept):
            dh = carried + from_labels[t]
            moved = dh * mask[t][:, None]
            dc = moved * z * (1 - c * c)
            dz = moved * (c - h) * z * (1 - z)
            dr = dc * y * r * (1 - r)
            dx, dy = np.concatenate([dz, dr, dc], 1), np.concatenate([dz, dr, dc * r], 1)
            carried = dh - moved * z + dy @ u.T
            g["u" + d] += h.T @ dy
            g["b" + d] += dx.sum(0)
            np.add.at(g["wx" + d], codes[t], dx)
    return loss, g


def as_steps(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and mask, (steps, words), of the words that lie in ``data``, with a space on either side."""
    at = np.arange(-1, int(sizes.max(initial=0)) + 1)[:, None]
    inside = (at >= 0) & (at < sizes)
    codes = np.where(inside, data.take(starts + at, mode="clip"), np.uint8(32))
    return codes, (at <= sizes).astype(np.float32)


def train(words: list[bytes], langs: list[str], hidden: int = 8, epochs: int = 4, batch: int = 256, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network to labelled words with Adam; the same input gives the same weights."""
    labels = sorted(set(langs))
    target = np.searchsorted(labels, langs)
    data, sizes = np.frombuffer(b"".join(words) + b" ", np.uint8), np.array([len(x) for x in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    w = start_weights(len(labels), hidden, seed)
    m, v = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
    groups = np.array_split(np.argsort(sizes, kind="stable"), max(1, len(words) // batch)) if words else []
    rng, step = np.random.default_rng(seed), 0
    for epoch in range(epochs):
        for k in rng.permutation(len(groups)):
            codes, mask = as_steps(data, starts[groups[k]], sizes[groups[k]])
            _, g = gradients(w, codes, mask, target[groups[k]])
            step += 1
            pace = rate * 0.5**epoch * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name in w:
                m[name] += 0.1 * (g[name] - m[name])
                v[name] += 0.001 * (g[name]**2 - v[name])
                w[name] -= pace * m[name] / (np.sqrt(v[name]) + 1e-8)
    return Network(labels, w)


class Reader:
    """Pools the network's labels over whole texts; remembers the sums of a bounded number of words."""

    def __init__(self, net: Network):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(1, np.uint64)
        self.table = np.zeros((1, len(self.net.labels) + 1), np.float32)

    def sums(self, words: tx.Words, which: np.ndarray) -> np.ndarray:
        """Per word, the sum of its positions' probabilities, and their number."""
        starts, ends = words.starts[which], words.ends[which]
        pieces = -(-(ends - starts) // PIECE)
        owner = np.repeat(np.arange(len(which)), pieces)
        starts = starts[owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        sizes = np.minimum(ends[owner] - starts, PIECE)
        found, order = np.empty((len(owner), self.table.shape[1])), np.argsort(sizes, kind="stable")
        for k in range(0, len(order), 4096):
            part = order[k:k + 4096]
            codes, mask = as_steps(words.data, starts[part], sizes[part])
            p = label(self.net.weights, *(read(self.net.weights, codes, mask, d)[0] for d in "01"))
            found[part, :-1] = (p * mask[..., None]).sum(0)
            found[part, -1] = mask.sum(0)
        return np.add.reduceat(found, np.cumsum(pieces) - pieces)

    def pool(self, column: pa.Array) -> np.ndarray:
        """Per text, the sums over all its positions."""
        words = tx.find_words(column)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, words.codes), len(self.known) - 1)
        missing = np.flatnonzero(self.known[at] != words.codes)
        if len(missing):
            codes, first = np.unique(words.codes[missing], return_index=True)
            place = np.searchsorted(self.known, codes)
            self.table = np.insert(self.table, place, self.sums(words, missing[first]), 0)
            self.known = np.insert(self.known, place, codes)
            at = np.searchsorted(self.known, words.codes)
        return np.stack([tx.total(self.table[at, k], words.first) for k in range(self.table.shape[1])], 1)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its pooled probability; texts without a letter get ``und`` and 0."""
        lettered = np.array([bool(x and LETTER.search(x)) for x in column.to_pylist()], bool)
        if not self.net.labels or not lettered.any():
            return [UNKNOWN] * len(column), np.zeros(len(column))
        pooled = self.pool(column)
        best = pooled[:, :-1].argmax(1)
        scores = np.clip(pooled[np.arange(len(best)), best] / np.maximum(pooled[:, -1], 1), 0, 1)
        return [self.net.labels[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)], np.where(lettered, scores, 0.0)


def fit(labelled: DataFrame, texts_per_language: int = 400, max_words: int = 40_000) -> Network:
    """Train on words of labelled texts (columns text and lang; rows without either are left out).

    About ``texts_per_language`` texts are drawn for each language by a hash
    of the text's content, and at most ``max_words`` of their words reach the
    driver, each cut after ``PIECE`` characters.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return Network([], {})
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    words = labelled.where(chance < share[F.col("lang")]).select("lang", F.posexplode(F.split("text", r"\s+")).alias("place", "word"))
    words = words.where("word != ''").select("lang", F.substring("word", 1, PIECE).alias("word"), F.xxhash64("word", "place", "lang").alias("draw"))
    # Thin the words out first, as every task sends its share of the limit to this process.
    share = min(1.0, 1.2 * max_words / max(1, words.count()))
    words = words.where(F.pmod(F.xxhash64("draw"), F.lit(1_000_003)) / 1_000_003 < share)
    rows = words.orderBy("draw", "word", "lang").limit(max_words).collect()
    return train([r.word.encode()[:PIECE] for r in rows], [r.lang for r in rows])


def detect_languages(docs: DataFrame, net: Network, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` for every row; only the text is read."""
    docs = docs.select(key, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(net)
        for part in tx.slices(batches):
            langs, scores = reader.predict(part.column("text"))
            yield pa.record_batch([part.column(0), pa.array(langs, pa.string()), pa.array(scores)], [key, "lang_pred", "score"])

    return docs.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, lang_pred string, score double")


def documents_with_language(docs: DataFrame, net: Network, least: float = 0.35) -> DataFrame:
    """The rows whose text has a language that the network is sure enough of."""
    reader = Reader(net)
    return tx.keep_rows(docs, lambda column: reader.predict(column)[1] >= least)
