"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches with numpy."""

from __future__ import annotations

import numpy as np

LINKS = 12  # links a new node chooses on each level; it may later hold twice as many
STEP = 16  # one node in this many also stands on the next level
BUILD_WIDTH = 48
UPPER_WIDTH = 8
AT_ONCE = 4  # nodes of a beam that are expanded together
BATCH = 1024
SEEN_BYTES = 1 << 26


def _top(near: np.ndarray, width: int) -> np.ndarray:
    """Places of each row's ``width`` largest values, largest first."""
    if near.shape[1] > width:
        best = np.argpartition(-near, width - 1, axis=1)[:, :width]
        return np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1), 1)
    return np.argsort(-near, axis=1)


class SmallWorld:
    """Nodes are numbered in the order in which they came; node k stands on level l if ``STEP**l`` divides it."""

    def __init__(self, points: np.ndarray, links: list[np.ndarray]) -> None:
        self.points, self.links = points, links

    @property
    def size(self) -> int:
        return len(self.points)

    def search(self, queries: np.ndarray, width: int, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and numbers of up to ``width`` near nodes per query, nearest first; unused places hold -1 in both."""
        near, found = [np.empty((0, width), np.float32)], [np.empty((0, width), np.int64)]
        rows = max(16, min(BATCH, SEEN_BYTES // max(1, self.size)))
        for i in range(0, len(queries), rows):
            part = queries[i:i + rows]
            beam = np.zeros((len(part), 1), np.int64)
            for at in reversed(range(level, max(len(self.links), level + 1))):
                cosines, beam = self._explore(part, beam, width if at == level else UPPER_WIDTH, at)
            near.append(cosines)
            found.append(beam)
        return np.concatenate(near), np.concatenate(found)

    def _explore(self, queries: np.ndarray, start: np.ndarray, width: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from ``start`` until no member of a beam is left to expand."""
        near = np.full((len(queries), width), -1, np.float32)
        beam = np.full((len(queries), width), -1, np.int64)
        if level >= len(self.links) or not len(self.links[level]):
            return near, beam
        step, links = STEP**level, self.links[level]
        held = min(width, start.shape[1])
        beam[:, :held] = start[:, :held]
        near[:, :held] = np.where(beam[:, :held] < 0, -1, np.einsum("bkd,bd->bk", self.points[beam[:, :held]], queries))
        waiting = beam >= 0
        seen = np.zeros((len(queries), len(links)), bool)
        seen[np.nonzero(waiting)[0], beam[waiting] // step] = True
        rows = np.arange(len(queries))
        while len(rows):
            pick = _top(np.where(waiting[rows], near[rows], -2), min(AT_ONCE, width))
            chosen = np.take_along_axis(waiting[rows], pick, 1)
            waiting[rows[:, None], pick] = False
            nodes = np.take_along_axis(beam[rows], pick, 1) // step
            ahead = np.where(chosen[:, :, None], links[nodes], -1).reshape(len(rows), -1)
            row, place = np.nonzero(ahead >= 0)
            _, once = np.unique(row * np.int64(len(links)) + ahead[row, place] // step, return_index=True)
            row, place = row[once], place[once]
            new = ~seen[rows[row], ahead[row, place] // step]
            row, place = row[new], place[new]
            seen[rows[row], ahead[row, place] // step] = True
            cosines = np.full(ahead.shape, -2, np.float32)
            cosines[row, place] = np.einsum("nd,nd->n", self.points[ahead[row, place]], queries[rows[row]])
            everything = np.concatenate([near[rows], cosines], 1)
            best = _top(everything, width)
            near[rows] = np.take_along_axis(everything, best, 1)
            beam[rows] = np.take_along_axis(np.concatenate([beam[rows], ahead], 1), best, 1)
            waiting[rows] = np.take_along_axis(np.concatenate([waiting[rows], cosines > -2], 1), best, 1)
            rows = rows[waiting[rows].any(1)]
        beam[near < -1] = -1
        return np.maximum(near, -1), beam

    def within(self, queries: np.ndarray, least: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a node whose cosine reaches the query's ``least``.

        A beam that holds nothing else is searched again at twice the width; once
        that nears the size of the graph, the query is compared with every node.
        """
        left, right = [], []
        todo = np.arange(len(queries))
        while len(todo) and width * 8 < self.size:
            near, found = self.search(queries[todo], width)
            full = near[:, -1] >= least[todo]
            row, place = np.nonzero((near >= least[todo][:, None]) & (found >= 0) & ~full[:, None])
            left.append(todo[row])
            right.append(found[row, place])
            todo, width = todo[full], width * 2
        for i in range(0, len(todo), rows := max(1, SEEN_BYTES // 8 // max(1, self.size))):
            part = todo[i:i + rows]
            row, node = np.nonzero(queries[part] @ self.points.T >= least[part][:, None])
            left.append(part[row])
            right.append(node)
        return np.concatenate([np.empty(0, np.int64), *left]), np.concatenate([np.empty(0, np.int64), *right])

    def add(self, new: np.ndarray, near: np.ndarray, found: np.ndarray) -> None:
        """Add nodes whose near nodes on the lowest level are known."""
        first = self.size
        self.points = np.concatenate([self.points, new])
        level = 0
        while len(new) and (level == 0 or STEP**level < self.size):
            if level == len(self.links):
                self.links.append(np.empty((0, 2 * LINKS), np.int64))
            numbers = np.arange(len(self.links[level]) * STEP**level, self.size, STEP**level)
            if not len(numbers):
                break
            new = self.points[numbers]
            if level:
                near, found = SmallWorld(self.points[:first], self.links).search(new, BUILD_WIDTH, level)
            mates = new @ new.T
            np.fill_diagonal(mates, -2)
            best = _top(mates, BUILD_WIDTH)
            near = np.concatenate([near, np.take_along_axis(mates, best, 1)], 1)
            found = np.concatenate([found, np.where(np.take_along_axis(mates, best, 1) < -1, -1, numbers[best])], 1)
            own = self._choose(near, found, LINKS)
            self.links[level] = np.concatenate([self.links[level], np.pad(own, ((0, 0), (0, LINKS)), constant_values=-1)])
            self._link_back(level, numbers, own)
            level += 1

    def _choose(self, near: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` links per row, first to nodes that are closer to the row's own than to a link before them."""
        near = np.where(found < 0, -2, near)
        best = _top(near, BUILD_WIDTH)
        near, found = np.take_along_axis(near, best, 1), np.take_along_axis(found, best, 1)
        points = self.points[found]
        mutual = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            chosen[:, k] = (found[:, k] >= 0) & ~((mutual[:, k] > near[:, k, None]) & chosen).any(1)
        order = np.argsort(np.where(found < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :most]
        links = np.take_along_axis(found, order, 1)
        return np.pad(links, ((0, 0), (0, most - links.shape[1])), constant_values=-1)

    def _link_back(self, level: int, numbers: np.ndarray, own: np.ndarray) -> None:
        """Let the chosen nodes link to the new ones too; those with too many links choose again."""
        row, place = np.nonzero(own >= 0)
        to, new = own[row, place], numbers[row]
        order = np.argsort(to, kind="stable")
        to, new = to[order], new[order]
        nodes, at, count = np.unique(to, return_index=True, return_counts=True)
        wide = 2 * LINKS
        more = np.full((len(nodes), wide), -1, np.int64)
        rank = np.arange(len(to)) - np.repeat(at, count)
        kept = rank < wide
        more[np.repeat(np.arange(len(nodes)), count)[kept], rank[kept]] = new[kept]
        held = np.concatenate([self.links[level][nodes // STEP**level], more], 1)
        held = np.take_along_axis(held, np.argsort(held < 0, axis=1, kind="stable"), 1)
        full = held[:, wide] >= 0
        links = held[:, :wide].copy()
        for i in range(0, full.sum(), BATCH):
            part = np.flatnonzero(full)[i:i + BATCH]
            near = np.einsum("bkd,bd->bk", self.points[held[part]], self.points[nodes[part]])
            links[part] = self._choose(near, held[part], wide)
        self.links[level][nodes // STEP**level] = links


def build(vectors: np.ndarray, close: float) -> tuple[SmallWorld, np.ndarray]:
    """A graph over leaders, and each vector's leader: a node whose cosine to it is ``close`` or more, often itself."""
    graph, leader, at = SmallWorld(vectors[:0], []), np.empty(len(vectors), np.int64), 0
    while at < len(vectors):
        new = vectors[at:at + min(BATCH, max(64, graph.size))]
        near, found = graph.search(new, BUILD_WIDTH)
        joins = near[:, 0] >= close
        leader[at:at + len(new)] = found[:, 0]
        rest = np.flatnonzero(~joins)
        alike = new[rest] @ new[rest].T >= close
        np.fill_diagonal(alike, True)
        heads = np.arange(len(rest))
        for i in np.flatnonzero(alike.sum(1) > 1):
            if heads[i] == i:
                followers = np.flatnonzero(alike[i] & (heads == np.arange(len(rest))))
                heads[followers[followers > i]] = i
        first = heads == np.arange(len(rest))
        leader[at + rest] = graph.size + (np.cumsum(first) - 1)[heads]
        graph.add(new[rest[first]], near[rest[first]], found[rest[first]])
        at += len(new)
    return graph, leader


def audited_width(graph: SmallWorld, least: float, recall: float, probes: int = 512) -> int:
    """The beam width at which searches find enough of the nodes that lie just at cosine ``least``.

    The audit moves evenly spaced nodes by that much in a random direction and looks for them.
    """
    width = 16
    asked = np.unique(np.linspace(0, graph.size - 1, min(probes, graph.size)).astype(np.int64))
    origin = graph.points[asked]
    aside = np.random.default_rng(len(asked)).normal(size=origin.shape).astype(np.float32)
    aside -= np.einsum("nd,nd->n", aside, origin)[:, None] * origin
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    moved = least * origin + np.float32(np.sqrt(1 - least**2)) * aside
    while width * 8 < graph.size and (graph.search(moved, width)[1] == asked[:, None]).any(1).mean() < recall:
        width *= 2
    return width
