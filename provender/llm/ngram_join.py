"""Similarity join of documents on the Jaccard index of their word n-grams.

MinHash signatures are cut into bands, with band and row counts chosen for a
target recall at the threshold. Documents that agree on a band are shuffled
together by its hash and hooked to one of them, which gives groups of
candidates. Inside these groups every pair is verified on the full n-gram sets.

Documents with equal sets are one class and are compared once. A large group is
cut into blocks along its bands, and a document goes only to blocks that hold one
with a band in common, so a long chain of documents costs no more than its length.
A task reports counts and a spanning forest of the links it finds: neither a
popular text nor a large family of near copies meets in one task or is written
out pair by pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.llm import text as tx
from provender.llm.components import connected_components

N_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
BLOCK_TEXTS = 256
BLOCK_GRAMS = 1 << 18
TASK_GRAMS = 1 << 20


def banding(threshold: float = THRESHOLD, recall: float = RECALL, most: int = 150) -> tuple[int, int]:
    """Bands and rows: the most selective split of at most ``most`` hashes that finds a pair at the threshold with the given chance."""
    for rows in range(most, 0, -1):
        if rows * (bands := math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))) <= most:
            return bands, rows
    raise ValueError(f"{most} hashes cannot reach a recall of {recall}")


def gram_sets(column: pa.Array, n: int = N_WORDS) -> list[np.ndarray]:
    """Per text, its distinct n-grams as sorted fingerprints; A-Z count as a-z.

    A text of fewer than ``n`` words has one gram of all its words. Texts
    without words, null included, share one gram of their own.
    """
    words = tx.find_words(column, lower=True)
    codes, whole = tx.windows(words, n)
    sizes = np.diff(words.first)
    sets = []
    for a, b, size in zip(words.first[:-1], words.first[1:], sizes, strict=True):
        if size >= n:
            ranked = np.sort(codes[a:b - n + 1])
            sets.append(ranked[np.concatenate([[True], ranked[1:] != ranked[:-1]])])
            continue
        short = np.zeros(1, np.uint64)
        for k in range(a, b):
            short = tx.mix(short + words.codes[k]) * tx.BASE
        sets.append(short)
    return sets


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per row: the fingerprint of its set (``node``), the set's size and a hash for each band."""
    seeds = tx.mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches):
        for part in tx.slices(batches):
            sets = gram_sets(part.column("text"), n)
            sizes = np.array([len(x) for x in sets])
            grams, first = np.concatenate(sets), np.cumsum(sizes) - sizes
            nodes = tx.mix(np.add.reduceat(tx.mix(grams + tx.BASE), first) + sizes.astype(np.uint64))
            hashes = np.empty((len(sets), bands), np.uint64)
            for band in range(bands):
                code = np.full(len(sets), band, np.uint64)
                for seed in seeds[band * rows:(band + 1) * rows]:
                    code = tx.mix(code + np.minimum.reduceat(grams * seed, first)) * tx.BASE
                hashes[:, band] = code
            held = pa.ListArray.from_arrays(pa.array(np.arange(0, hashes.size + 1, bands), pa.int32()), pa.array(hashes.ravel().view(np.int64)))
            yield pa.record_batch([*part.columns[:2], pa.array(nodes.view(np.int64)), pa.array(sizes), held], ["key", "content", "node", "grams", "bands"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "content", "text").mapInArrow(run, f"key {kind}, content long, node long, grams long, bands array<long>")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common grams of every left and right set, as products of 0/1 matrices."""
    a, b = np.concatenate(left), np.concatenate(right)
    rows_a, rows_b = (np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right))
    common = np.intersect1d(np.unique_values(a) if left is not right else _repeated(a), b)
    found = np.zeros((len(left), len(right)), np.float32)
    if not len(common):
        return found
    at_a, at_b = (np.minimum(np.searchsorted(common, x), len(common) - 1) for x in (a, b))
    width = max(64, (4 << 20) // (len(left) + len(right)))
    for k in range(0, len(common), width):
        sides = []
        for x, at, rows, size in ((a, at_a, rows_a, len(left)), (b, at_b, rows_b, len(right))):
            use = (at >= k) & (at < k + width) & (common[at] == x)
            side = np.zeros((size, min(width, len(common) - k)), np.float32)
            side[rows[use], at[use] - k] = 1
            sides.append(side)
        found += sides[0] @ sides[1].T
    return found


def _repeated(x: np.ndarray) -> np.ndarray:
    ranked = np.sort(x)
    return ranked[1:][ranked[1:] == ranked[:-1]]


def _forest(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric link matrix is connected to."""
    labels = np.arange(len(linked))
    while True:
        new = np.minimum(labels, np.where(linked, labels, len(labels)).min(1, initial=len(labels)))
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _verify(n: int, threshold: float):
    """Verify all pairs of one or more pairs of blocks: counts of linked documents, and a forest of links."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("low", "high", "node")]).combine_chunks()
        group = np.stack([table.column(c).to_numpy() for c in ("low", "high")], 1)
        node, block, copies = (table.column(c).to_numpy() for c in ("node", "block", "copies"))
        cuts = np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1
        out: dict[str, list] = {"node": [], "near": [], "links": []}
        for a, b in zip([0, *cuts], [*cuts, len(node)], strict=True):
            sets = gram_sets(table.column("text").slice(a, b - a).combine_chunks(), n)
            sizes, weight, low, high = np.array([len(x) for x in sets]), copies[a:b], *group[a]
            one = np.flatnonzero(block[a:b] == low)
            two = one if low == high else np.flatnonzero(block[a:b] == high)
            if not len(one) or not len(two):
                continue
            left = [sets[i] for i in one]
            shared = overlaps(left, left if low == high else [sets[i] for i in two]).astype(np.float64)
            close = shared >= threshold * (sizes[one][:, None] + sizes[two] - shared) - 1e-9
            linked = np.zeros((b - a, b - a), bool)
            linked[np.ix_(one, two)] = close
            linked |= linked.T
            np.fill_diagonal(linked, False)
            root = _forest(linked)
            out["node"].append(node[a:b])
            out["near"].append(node[a:b][root])
            out["links"].append(linked @ weight)
        return pa.table({k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in out.items()})

    return run


def _same(key: str, other: str) -> Column:
    return F.col(key).eqNullSafe(F.col(other))


def _hooks(banded: DataFrame) -> DataFrame:
    """Edges that connect the nodes (``node``, ``hub``) as their bands' hubs do: one per node, and some between hubs.

    A node in many bands is hooked to the smallest of its hubs, and so are the
    others of these hubs, which its near copies have in common with it.
    """
    hubs = banded.groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    return hubs.select(F.explode(F.array_append("hubs", F.col("node"))).alias("node"), F.array_min("hubs").alias("hub")).distinct()


def _meetings(members: DataFrame, banded: DataFrame) -> DataFrame:
    """Per node: its ``block``, and all blocks (``others``, its own included) with nodes to compare it with.

    ``members`` (node, grams, component) are candidates and ``banded`` (node,
    band, n) their bands with the number of nodes that share each. A component
    that fits into one block stays whole. In others the nodes of a band stay
    together as far as they can: each goes with its most common band.
    """
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("grams") / BLOCK_GRAMS)).alias("parts")
    members = members.join(members.groupBy("component").agg(parts), "component")
    whole = members.where("parts = 1").select("node", F.col("component").alias("block"), F.array("component").alias("others"))

    banded = banded.join(members.where("parts > 1").select("node", "grams"), "node")
    homes = banded.groupBy("node", "grams").agg(F.max(F.struct("n", "band")).alias("home"), F.collect_list("band").alias("bands"))
    homes = homes.join(homes.groupBy("home").agg(parts), "home")
    placed = homes.select("node", F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts")).alias("block"), F.explode("bands").alias("band"))
    present = placed.groupBy("band", F.col("block").alias("other")).agg(F.count("*").alias("here"))
    met = placed.join(present, "band").where("block != other OR here > 1")
    return whole.union(met.groupBy("node", "block").agg(F.collect_set("other").alias("others")))


def _classes(docs: DataFrame, n: int, threshold: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """The signature rows of ``docs`` (key, text), and per class its group, its links and its first row."""
    docs = docs.withColumn("content", F.xxhash64("text"))
    rows = _signatures(docs, n, *banding(threshold, recall)).checkpoint()
    classes = rows.groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "content")).alias("first"), F.min("key").alias("least"), F.max("grams").alias("grams"), F.max("bands").alias("bands"))
    banded = classes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    banded = banded.join(hubs, "band").checkpoint()
    candidates = connected_components(_hooks(banded)).withColumnRenamed("root", "component")

    members = classes.select("node", "copies", "grams", "first.*").join(candidates, "node").checkpoint()
    members = members.join(_meetings(members, banded), "node").checkpoint()
    tasks = 1 + int(members.agg(F.sum(F.col("grams") * F.size("others"))).first()[0] or 0) // TASK_GRAMS
    firsts = members.withColumnsRenamed({"key": "first_key", "content": "first_content"})
    texts = docs.join(firsts, _same("key", "first_key") & _same("content", "first_content")).dropDuplicates(["node"])
    dealt = texts.withColumn("other", F.explode("others")).select(
        "node", "copies", "block", "text", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("low", "high"), F.lit(tasks))).groupBy("task")
    found = dealt.applyInArrow(_verify(n, threshold), "node long, near long, links long").checkpoint()

    groups = connected_components(found.select("node", "near"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = classes.select("node", "copies", "first", "least").join(groups, "node", "left").join(links, "node", "left")
    return rows, joined.select(
        "node", "first", "least", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def similar_documents(docs: DataFrame, key: str = "doc_id", n: int = N_WORDS, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """For every row: the class of documents it is linked to, and how many other rows it is similar to.

    ``class_id`` is the smallest key among all documents connected by links;
    ``n_links`` counts the other rows whose n-grams have a Jaccard index of at
    least ``threshold`` with this one's, exact copies included. Null and empty
    texts have equal, empty sets and so are copies of one another. Repeated rows
    and repeated or null keys each come back once per row.
    """
    rows, classes = _classes(docs.select(F.col(key).alias("key"), "text"), n, threshold, recall)
    classes = classes.checkpoint()
    named = classes.groupBy("root").agg(F.min("least").alias("class_id"))
    return rows.select("key", "node").join(classes.join(named, "root").select("node", "class_id", "n_links"), "node").select(
        F.col("key").alias(key), "class_id", "n_links")


def one_of_each(docs: DataFrame, key: str = "doc_id", n: int = N_WORDS, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``docs`` with one row of each group of similar documents: the one with the smallest key."""
    _, classes = _classes(docs.select(F.col(key).alias("key"), "text"), n, threshold, recall)
    kept = classes.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.key").alias("first_key"), F.col("first.content").alias("first_content"))
    held = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64("text").alias("content"))
    held = held.join(kept, _same("key", "first_key") & _same("content", "first_content")).dropDuplicates(["key", "content"])
    return held.select("row.*")
