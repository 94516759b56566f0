"""Hierarchical navigable small-world (HNSW) graph for inner product search on one shard (Malkov and Yashunin).

Nodes are expected in random order. Each layer holds a prefix of them, stored as a neighbour matrix padded with -1.
Inserts and queries are batched so that each traversal step takes only a few vectorized operations.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from reelpick.llm.arrays import group_starts, lengths_to_offsets

# (node ids, scores), each with one row per query.
ScoredNodes = tuple[np.ndarray, np.ndarray]

NO_NODE = -1
BATCH_SIZE = 256
EXPANDED_PER_STEP = 8


@dataclass(frozen=True)
class Graph:
    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, max_degree: int, neighbours: np.ndarray | None = None
    ) -> Self:
        """Create a graph from a flattened `neighbours` array, or a graph with no edges if it is omitted.

        Nodes have up to `max_degree` neighbours in the upper layers and twice as many in the base layer.
        """
        shapes = [(len(vectors), 2 * max_degree)]
        while shapes[-1][0] > max_degree:
            shapes.append((shapes[-1][0] // max_degree, max_degree))
        offsets = lengths_to_offsets(
            [num_nodes * degree for num_nodes, degree in shapes]
        )
        flat = (
            np.full(offsets[-1], NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        layers = [
            layer.reshape(shape)
            for layer, shape in zip(np.split(flat, offsets[1:-1]), shapes)
        ]
        return cls((vectors / np.abs(vectors).max()).astype(np.float32), layers)

    @classmethod
    def build(cls, vectors: np.ndarray, max_degree: int, beam_width: int) -> Self:
        graph = cls.from_flat(vectors, max_degree)
        start = 1
        while start < len(vectors):
            stop = min(2 * start, start + BATCH_SIZE, len(vectors))
            graph._insert(np.arange(start, stop), max_degree, beam_width)
            start = stop
        return graph

    def flat(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` approximate nearest neighbours of each unit-length query, highest score first."""
        queries, entry_points = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int32
        )
        for layer in self.layers[:0:-1]:
            entry_points, _ = self._walk(layer, queries, entry_points, 1)
        # Start with a full beam so that a search confined to a small component still returns enough nodes.
        extra_nodes = np.arange(min(beam_width, len(self.vectors)), dtype=np.int32)
        entry_points = np.hstack(
            [entry_points, np.where(extra_nodes == entry_points, NO_NODE, extra_nodes)]
        )
        return _best(
            *self._walk(self.layers[0], queries, entry_points, beam_width), beam_width
        )[0]

    def _insert(self, nodes: np.ndarray, max_degree: int, beam_width: int) -> None:
        vectors = self.vectors[nodes]
        nearest = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = nodes[nodes < len(layer)]
            nearest, scores = self._walk(
                layer, vectors, nearest, beam_width if len(new_nodes) else 1
            )
            if count := len(new_nodes):
                # Earlier nodes in this batch aren't reachable in the graph yet, so add them as candidates directly.
                is_earlier = new_nodes < new_nodes[:, None]
                candidates = np.hstack(
                    [nearest[:count], np.where(is_earlier, new_nodes, NO_NODE)]
                )
                scores = np.hstack(
                    [
                        scores[:count],
                        np.where(
                            is_earlier, vectors[:count] @ vectors[:count].T, -np.inf
                        ),
                    ]
                )
                layer[new_nodes, :max_degree] = self._diverse(
                    *_best(candidates, scores, beam_width), max_degree
                )
                self._link_back(layer, new_nodes)

    def _walk(
        self, layer: np.ndarray, queries: np.ndarray, beam: np.ndarray, beam_width: int
    ) -> ScoredNodes:
        """Run a best-first search from the nodes in `beam` until the top `beam_width` visited nodes are expanded."""
        rows = np.arange(len(queries))[:, None]
        beam = np.pad(
            beam,
            ((0, 0), (0, max(beam_width - beam.shape[1], 0))),
            constant_values=NO_NODE,
        )
        visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
        visited[rows, beam] = visited[:, NO_NODE] = expanded[:, NO_NODE] = True
        beam, scores = _best(beam, self._scores(queries, beam), beam_width)
        while len(rows := rows[~expanded[rows, beam[rows[:, 0]]].all(axis=1)]):
            active = rows[:, 0]
            to_expand = np.argsort(expanded[rows, beam[active]], axis=1, kind="stable")[
                :, :EXPANDED_PER_STEP
            ]
            discovered = []
            for nodes in beam[rows, to_expand].T:
                neighbours = np.where(
                    expanded[active, nodes][:, None], NO_NODE, layer[nodes]
                )
                discovered.append(
                    np.where(visited[rows, neighbours], NO_NODE, neighbours)
                )
                visited[rows, neighbours] = expanded[active, nodes] = True
            discovered = np.sort(np.hstack(discovered), axis=1)
            discovered = discovered[:, (discovered != NO_NODE).any(axis=0)]
            candidate_scores = np.hstack(
                [scores[active], self._scores(queries[active], discovered)]
            )
            beam[active], scores[active] = _best(
                np.hstack([beam[active], discovered]), candidate_scores, beam_width
            )
        return beam, scores

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.empty(nodes.shape, np.float32)
        for start in range(0, len(nodes), 16):
            batch = slice(start, start + 16)
            scores[batch] = (
                self.vectors.take(nodes[batch], axis=0) @ queries[batch, :, None]
            )[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, scores)

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Select `k` neighbours from each row of sorted candidates using the HNSW diversity heuristic.

        Candidates that are closer to the row's node than to any already selected neighbour come first.
        """
        rows = np.arange(len(candidates))
        vectors = self.vectors.take(candidates, axis=0)
        closer_to_node = vectors @ vectors.transpose(0, 2, 1) <= scores[:, None, :]
        eligible = candidates != NO_NODE
        selected = np.zeros(candidates.shape, bool)
        for _ in range(k):
            best = eligible.argmax(axis=1)
            selected[rows, best] |= eligible[rows, best]
            eligible &= closer_to_node[rows, best]
            eligible[rows, best] = False
        return np.take_along_axis(
            candidates, np.argsort(~selected, axis=1, kind="stable")[:, :k], axis=1
        )

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges to `nodes` from their neighbours, pruning lists that exceed the layer's maximum degree."""
        degree, (rows, columns) = layer.shape[1], np.nonzero(layer[nodes] != NO_NODE)
        sources = nodes[rows]
        targets = layer[nodes[rows], columns]
        order = np.lexsort(
            (-np.vecdot(self.vectors[sources], self.vectors[targets]), targets)
        )
        sources = sources[order]
        starts = group_starts(targets[order])
        targets = targets[order][starts]
        counts = np.diff(starts, append=len(order))
        for batch in np.array_split(np.argsort(counts), len(targets) // BATCH_SIZE + 1):
            positions = np.arange(min(counts[batch].max(), degree))
            incoming = sources.take(starts[batch, None] + positions, mode="clip")
            incoming[positions >= counts[batch, None]] = NO_NODE
            candidates = np.hstack([layer[targets[batch]], incoming])
            scores = self._scores(self.vectors[targets[batch]], candidates)
            layer[targets[batch]] = self._diverse(
                *_best(candidates, scores, candidates.shape[1]), degree
            )


def _best(nodes: np.ndarray, scores: np.ndarray, k: int) -> ScoredNodes:
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )
