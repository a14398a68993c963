"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Nodes are inserted in batches, and searches advance in lockstep, so each traversal step is one
vectorized operation. Nodes are numbered from the top layer down, so layer k holds the first
``len(layers[k])`` nodes. Each layer is a dense adjacency array in which -1 marks an empty slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tantiem.llm.arrays import segment_ids, concat_ranges

_BATCH_SIZE = 256
# Number of nodes a search expands per step.
_STRIDE = 4
_MAX_DISTANCE = np.finfo(np.float32).max


@dataclass(frozen=True)
class SmallWorldIndex:
    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> SmallWorldIndex:
        """Build an index from vectors, which must be distinct and in random order.

        One in every ``degree`` nodes is promoted to the next layer. A node keeps up to ``degree``
        neighbours on the upper layers and twice as many on the base layer.
        """
        layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        size = len(vectors)
        while size := size // degree:
            layers.append(np.full((size, degree), -1, np.int32))
        graph, num_inserted = cls(vectors, layers), 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(num_inserted + min(num_inserted, _BATCH_SIZE), len(vectors)),
            )
            graph._insert(batch, degree, beam)
            num_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest nodes per query, nearest first, padded with -1."""
        results = np.empty((len(queries), beam), np.int32)
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(self.layers):
                beam_width = beam if layer is self.layers[0] else _STRIDE
                nodes, _ = self._walk(layer, batch, nodes, beam_width)
            results[start : start + _BATCH_SIZE] = nodes
        return results

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            beam_width = beam if len(new_nodes) else _STRIDE
            entry_points, distances = self._walk(
                layer, self.vectors[batch], entry_points[:, :_STRIDE], beam_width
            )
            if count := len(new_nodes):
                # Earlier nodes of this batch are not in the graph yet, so add them as candidates.
                earlier_nodes = np.where(new_nodes < new_nodes[:, None], new_nodes, -1)
                candidates = np.hstack([entry_points[:count], earlier_nodes])
                earlier_distances = self._distances(
                    self.vectors[new_nodes], earlier_nodes
                )
                nearest = _select_nearest(
                    candidates, np.hstack([distances[:count], earlier_distances]), beam
                )
                layer[new_nodes, :degree] = self._select(*nearest, degree)
                self._link_back(layer, new_nodes, degree)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search on a layer until every node in each query's beam is expanded."""
        query_ids = np.arange(len(queries))[:, None]
        nodes = np.pad(entry_points, ((0, 0), (0, beam)), constant_values=-1)
        nodes, distances = _select_nearest(nodes, self._distances(queries, nodes), beam)
        # The last column is a sentinel for -1, so padding always counts as visited and expanded.
        visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
        visited[query_ids, entry_points] = visited[:, -1] = expanded[:, -1] = True
        while len(
            active := np.flatnonzero(
                (pending := ~expanded[query_ids, nodes]).any(axis=1)
            )
        ):
            to_expand = np.argsort(~pending[active], axis=1, kind="stable")[:, :_STRIDE]
            discovered = []
            for node in np.take_along_axis(nodes[active], to_expand, axis=1).T:
                neighbours = np.where(expanded[active, node][:, None], -1, layer[node])
                discovered.append(
                    np.where(visited[query_ids[active], neighbours], -1, neighbours)
                )
                expanded[active, node] = visited[query_ids[active], neighbours] = True
            discovered = np.hstack(discovered)
            merged_distances = np.hstack(
                [distances[active], self._distances(queries[active], discovered)]
            )
            nodes[active], distances[active] = _select_nearest(
                np.hstack([nodes[active], discovered]), merged_distances, beam
            )
        return nodes, distances

    def _select(
        self, candidates: np.ndarray, distances: np.ndarray, count: int
    ) -> np.ndarray:
        """Select diverse neighbours from candidates sorted nearest first.

        A candidate is pruned if it is closer to a selected neighbour than to the node itself.
        Remaining slots are filled with the nearest pruned candidates.
        """
        points = self.vectors[candidates] - self.vectors[candidates[:, :1]]
        dot_products = points @ points.transpose(0, 2, 1)
        squared_norms = np.einsum("nii->ni", dot_products)
        pruned = candidates < 0
        for i in range(candidates.shape[1] - 1):
            later = slice(i + 1, None)
            pair_distances = (
                squared_norms[:, i, None]
                + squared_norms[:, later]
                - 2 * dot_products[:, i, later]
            )
            pruned[:, later] |= ~pruned[:, i, None] & (
                pair_distances < distances[:, later]
            )
        order = np.argsort(pruned, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, order, axis=1)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
        """Add reverse edges to the new nodes, and prune adjacency lists that overflow."""
        neighbours = layer[new_nodes, :degree].ravel()
        order = np.argsort(neighbours, kind="stable")[
            np.count_nonzero(neighbours < 0) :
        ]
        targets, num_added = np.unique(neighbours[order], return_counts=True)
        num_existing = (layer[targets] >= 0).sum(axis=1)
        max_degree = layer.shape[1]
        adjacency = np.pad(
            layer[targets], ((0, 0), (0, num_added.max())), constant_values=-1
        )
        adjacency[segment_ids(num_added), concat_ranges(num_existing, num_added)] = (
            new_nodes[order // degree]
        )
        layer[targets] = adjacency[:, :max_degree]
        for length in np.unique(
            (num_existing + num_added)[num_existing + num_added > max_degree]
        ):
            overflowing = num_existing + num_added == length
            distances = self._distances(
                self.vectors[targets[overflowing]], adjacency[overflowing, :length]
            )
            nearest = _select_nearest(
                adjacency[overflowing, :length], distances, length
            )
            layer[targets[overflowing]] = self._select(*nearest, max_degree)

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances from each query to its row of nodes, infinite only for -1."""
        distances = np.full(nodes.size, np.inf, np.float32)
        valid_indices = np.flatnonzero(nodes >= 0)
        chunk_size = 2**16 // queries.shape[1] + 1
        for start in range(0, len(valid_indices), chunk_size):
            chunk = valid_indices[start : start + chunk_size]
            differences = self.vectors.take(nodes.take(chunk), axis=0)
            differences -= queries.take(chunk // nodes.shape[1], axis=0)
            distances[chunk] = np.fmin(
                np.einsum("ij,ij->i", differences, differences), _MAX_DISTANCE
            )
        return distances.reshape(nodes.shape)


def _select_nearest(
    nodes: np.ndarray, distances: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` nearest nodes of each row and their distances.

    Non-negative floats sort like their bit patterns, so each pair is packed into one int64 key.
    """
    packed = np.sort(
        distances.view(np.int32).astype(np.int64) << 32 | nodes + 1, axis=1
    )[:, :count]
    return packed.astype(np.int32) - 1, (packed >> 32).astype(np.int32).view(np.float32)
