"""Near duplicates among embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from provender.llm import embedding_dedup
from provender.llm.embedding_dedup import near_duplicates
from provender.llm.small_world import audited_width, build


def made_up_vectors(seed, spread, size=16):
    """Lone vectors and families that spread around a centre, the largest a third of all."""
    rng = np.random.default_rng(seed)
    families = [rng.normal(size=size) + spread * rng.normal(size=(n, size)) for n in (400, 60, 20, 5, 2)]
    return np.concatenate([rng.normal(size=(700, size)), *families]) * rng.uniform(0.01, 100, (1187, 1))


def plain(vectors):
    """Links and smallest member of each vector's group."""
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in vectors]
    n, group = np.zeros(len(vectors), int), np.arange(len(vectors))
    for size in {len(v) for v, good in zip(vectors, usable, strict=True) if good}:
        at = np.array([i for i, v in enumerate(vectors) if usable[i] and len(v) == size])
        unit = np.array([vectors[i] for i in at], float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        linked = unit @ unit.T >= 0.9
        np.fill_diagonal(linked, False)
        n[at] = linked.sum(1)
        a, b = (at[side] for side in np.nonzero(linked))
        for _ in range(len(at)):
            old = group.copy()
            np.minimum.at(group, a, group[b])
            if (old == group).all():
                break
    return n, group


@pytest.mark.parametrize("spread", [0.02, 0.2, 0.33])
@pytest.mark.parametrize("kind", ["float", "double"])
def test_links_and_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, spread, kind):
    monkeypatch.setattr(embedding_dedup, "PER_SHARD", 100)
    vectors = made_up_vectors(7, spread).astype(np.float32).tolist()
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [3.0], vectors[5], vectors[5], vectors[-1]]
    n, group = plain(vectors)
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], f"vec_id long, embedding array<{kind}>, row string, shard int")
    found = sorted(near_duplicates(rows.repartition(5)).collect())
    assert [r.vec_id for r in found] == list(range(len(vectors)))
    links = np.array([r.n_links for r in found])
    assert (links <= n).all() and links.sum() >= 0.99 * n.sum() > 0
    assert np.mean([r.component_id == g for r, g in zip(found, group, strict=True)]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_rows_without_key_and_no_rows(spark):
    rows = spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.01]), (4, [1.0, 0.02]), (None, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = sorted(near_duplicates(rows).collect(), key=str)
    assert sorted((r.n_links, str(r.component_id), r.kept) for r in found) == [(0, "None", False), (2, "4", False), (2, "4", True), (2, "4", True)]
    assert near_duplicates(rows.limit(0)).count() == 0


def test_graph_finds_the_nearest_node():
    points = np.random.default_rng(1).normal(size=(6000, 24)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph, leader = build(points, 0.999)
    assert graph.size == 6000 and (leader == np.arange(6000)).all()
    width = audited_width(graph, 0.9, 0.99)
    moved = points + 0.05 * np.random.default_rng(2).normal(size=points.shape).astype(np.float32)
    moved /= np.linalg.norm(moved, axis=1, keepdims=True)
    assert (graph.search(moved, width)[1][:, 0] == np.arange(6000)).mean() > 0.98
