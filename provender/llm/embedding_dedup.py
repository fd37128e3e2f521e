"""Near duplicates among embeddings: links by cosine similarity and the groups that they form.

Vectors are dealt out to shards, and each shard gets a small-world graph. Every
pair of shards is one task that searches one shard's graph for the other's
vectors, with beams as wide as an audit of the graph asks for, and verifies what
it finds in double precision. Number and size of the shards both grow with the
square root of the table, so that a task stays small.

Vectors very close to one another share a leader, and only leaders are nodes.
Angles on a sphere obey the triangle inequality: leaders much closer than the
limit link all their followers, leaders far beyond it none, and only those in
between have their followers compared. So a large group of copies costs neither a
comparison nor a row for each of its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.llm.components import connected_components
from provender.llm.small_world import LINKS, STEP, SmallWorld, audited_width, build

THRESHOLD = 0.9
RECALL = 0.99
PER_SHARD = 1000
PAIRS_AT_ONCE = 1 << 19
MARGIN = 1e-6  # single-precision searches and angles look this much further


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, each scaled to length 1."""
    flat = pa.concat_arrays(column.chunks).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _index(threshold: float, recall: float):
    """Adds to one shard's vectors their leader's number, for leaders also their links on all levels, and the width of beams."""
    def run(table: pa.Table) -> pa.Table:
        graph, leader = build(_unit(table["embedding"]).astype(np.float32), math.cos(math.acos(threshold) / 3))
        heads = np.unique(leader, return_index=True)[1]
        links = [[] for _ in leader]
        for level, ahead in enumerate(graph.links):
            for row, nodes in zip(heads[::STEP**level], ahead.tolist(), strict=True):
                links[row] += nodes
        width = np.full(len(leader), audited_width(graph, threshold, recall), np.int32)
        columns = {"leader": pa.array(leader), "links": pa.array(links, pa.list_(pa.int32())), "width": pa.array(width)}
        return pa.table({c: table[c] for c in table.column_names} | columns)

    return run


class _Shard:
    """A shard's vectors in groups by leader, which comes first, with each group's size and widest angle."""

    def __init__(self, table: pa.Table) -> None:
        leader = table["leader"].to_numpy()
        links = pa.concat_arrays(table["links"].chunks)
        order = np.lexsort((links.value_lengths().to_numpy() == 0, leader))
        self.row, self.leader, self.vectors = table["row"].to_numpy()[order], leader[order], _unit(table["embedding"])[order]
        self.first = np.flatnonzero(np.diff(self.leader, prepend=-1))
        self.size = np.diff(self.first, append=len(order))
        self.heads = self.vectors[self.first]
        aside = np.arccos(np.clip(np.einsum("nd,nd->n", self.vectors, self.heads[self.leader]), -1, 1))
        self.radius = np.where(self.size > 1, np.maximum.reduceat(aside, self.first), 0)
        self.links = links.take(pa.array(order[self.first]))
        self.by_group, self.by_row = np.zeros(len(self.size), np.int64), np.zeros(len(order), np.int64)

    def graph(self) -> SmallWorld:
        flat, at = self.links.flatten().to_numpy().astype(np.int64), self.links.offsets.to_numpy() - self.links.offsets[0].as_py()
        wide = 2 * LINKS
        levels = range((at[1] - at[0]) // wide)
        return SmallWorld(self.heads.astype(np.float32), [flat[at[:-1:STEP**k, None] + k * wide + np.arange(wide)] for k in levels])

    def links_per_row(self) -> np.ndarray:
        return self.by_row + self.by_group[self.leader]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of linked members; each member's ``root`` is the smallest of its set."""
    while (apart := root[a] != root[b]).any():
        x, y = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (nearer := root[root]).tobytes() != root.tobytes():
            root[:] = nearer


def _compare(threshold: float):
    """Links between two shards, or within one: per linked vector, how many it has and one member of its group."""
    limit = math.acos(threshold)

    def run(table: pa.Table) -> pa.Table:
        i, j = table["left"][0].as_py(), table["right"][0].as_py()
        mine = table["shard"].to_numpy() == i
        if not mine.any() or (i != j and mine.all()):
            return pa.table({c: pa.array([], pa.int64()) for c in ("row", "near", "links")})
        left = _Shard(table.filter(pa.array(mine)))
        right, shift = (left, 0) if i == j else (_Shard(table.filter(pa.array(~mine))), len(left.row))
        rows = left.row if i == j else np.concatenate([left.row, right.row])
        root, graph, width = np.arange(len(rows)), left.graph(), table.filter(pa.array(mine))["width"][0].as_py()
        if i == j:
            left.by_group += left.size - 1
            _unite(root, np.arange(len(rows)), left.first[left.leader])
        least = np.cos(np.minimum(limit + right.radius + left.radius.max() + MARGIN, math.pi)).astype(np.float32) - np.float32(MARGIN)
        heads, block = right.heads.astype(np.float32), max(16, min(1024, 8 * PAIRS_AT_ONCE // len(left.size)))
        for start in range(0, len(heads), block):
            group, node = graph.within(heads[start:start + block], least[start:start + block], width)
            group += start
            if i == j:
                group, node = group[node < group], node[node < group]
            angle = np.arccos(np.clip(np.einsum("nd,nd->n", right.heads[group], left.heads[node]), -1, 1))
            spread = right.radius[group] + left.radius[node]
            whole = (angle + spread <= limit - MARGIN)
            np.add.at(right.by_group, group[whole], left.size[node[whole]])
            np.add.at(left.by_group, node[whole], right.size[group[whole]])
            _unite(root, right.first[group[whole]] + shift, left.first[node[whole]])
            some = ~whole & (angle - spread <= limit + MARGIN)
            for a, b in _members(right, group[some], left, node[some]):
                linked = np.einsum("nd,nd->n", right.vectors[a], left.vectors[b]) >= threshold
                np.add.at(right.by_row, a[linked], 1)
                np.add.at(left.by_row, b[linked], 1)
                _unite(root, a[linked] + shift, b[linked])
        links = left.links_per_row() if i == j else np.concatenate([left.links_per_row(), right.links_per_row()])
        found = links > 0
        return pa.table({"row": rows[found], "near": rows[root[found]], "links": links[found]})

    return run


def _members(right: _Shard, group: np.ndarray, left: _Shard, node: np.ndarray):
    """All pairs of members of the paired groups, a bounded number at a time."""
    ends = np.cumsum(right.size[group] * left.size[node])
    for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
        pair = np.arange(start, min(start + PAIRS_AT_ONCE, ends[-1]))
        k = np.searchsorted(ends, pair, "right")
        place = pair - ends[k] + right.size[group[k]] * left.size[node[k]]
        yield right.first[group[k]] + place // left.size[node[k]], left.first[node[k]] + place % left.size[node[k]]


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Per vector its number of links, its group's smallest key and whether it is kept.

    Returns ``key``, ``n_links``, ``component_id`` and ``kept`` for every row. Two
    vectors are linked if their cosine is at least ``threshold`` (and more than 0);
    no link is reported below it, and searches are audited to find a share of
    ``recall`` of links at the threshold. Vectors that are null, empty, zero or hold null or
    non-finite components have no links, and vectors of different lengths don't link.
    Repeated rows are vectors of their own that link to each other. A row without a
    key can join a group, whose smallest known key then names it.
    """
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(column).alias("embedding")).checkpoint()
    usable = rows.where(_usable("embedding")).select("row", "embedding", F.size("embedding").alias("length"))
    shards = max(1, math.ceil(math.sqrt(usable.count() / PER_SHARD)))
    kind = rows.schema["embedding"].dataType.simpleString()
    dealt = usable.select("row", "embedding", "length", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"))
    schema = f"row long, embedding {kind}, length int, shard int, leader long, links array<int>, width int"
    index = dealt.groupBy("length", "shard").applyInArrow(_index(threshold, recall), schema).checkpoint()
    searched = index.select("*", F.col("shard").alias("left"), F.explode(F.sequence(F.col("shard"), F.lit(shards - 1))).alias("right"))
    asking = index.where("shard > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("shard") - 1)).alias("left"), F.col("shard").alias("right"))
    links = searched.union(asking).groupBy("length", "left", "right").applyInArrow(_compare(threshold), "row long, near long, links long").checkpoint()

    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected_components(links.select("row", "near")).withColumnRenamed("node", "row")
    known = rows.select("row", "key").join(counts, "row", "left").join(groups, "row", "left").select("key", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "row").alias("root"))
    names = known.where("n_links > 0").groupBy("root").agg(F.min("key").alias("least"))
    named = known.join(names, "root", "left").select("key", "n_links", F.coalesce("least", "key").alias("component_id"))
    return named.select(F.col("key").alias(key), "n_links", "component_id", F.coalesce(F.col("key") == F.col("component_id"), F.lit(False)).alias("kept"))
