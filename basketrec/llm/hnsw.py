"""Per-shard hierarchical navigable small-world (HNSW) graph for inner product search (Malkov and Yashunin 2018).

Nodes are numbered in descending level order, so each layer is a prefix of the nodes and node 0 is the entry point. A
layer is a matrix with one adjacency list per row. Insertions and searches run in vectorized batches.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_BATCH_SIZE = 256
# Number of top-scoring open nodes expanded in each search step.
_EXPANDED_PER_STEP = 4
# Maximum number of new reverse links a node evaluates against its existing links per round.
_ARRIVALS = 4
# Number of vector components gathered per chunk.
_GATHER_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True, eq=False)
class Graph:
    """An HNSW graph. ``layers`` starts with the base layer, which contains all nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, layers: list[np.ndarray]) -> "Graph":
        return cls(_scale_to_float32(vectors), layers)

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, links: int, beam: int
    ) -> "Graph":
        """Build each layer by copying the one above and inserting its new nodes. ``levels`` must be descending."""
        graph = cls.of(vectors, [])
        for level in range(levels[0], -1, -1):
            layer = np.full(
                (np.count_nonzero(levels >= level), 2 * links), NO_NODE, np.int32
            )
            n_inserted = len(graph.layers[0]) if graph.layers else 0
            layer[:n_inserted] = graph.layers[0] if n_inserted else NO_NODE
            graph.layers.insert(0, layer)
            for start in range(n_inserted, len(layer), _BATCH_SIZE):
                graph._insert(
                    np.arange(start, min(start + _BATCH_SIZE, len(layer))), links, beam
                )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found for each query, unordered and padded with ``NO_NODE``."""
        batches = np.split(
            _scale_to_float32(queries, axis=1),
            range(_BATCH_SIZE, len(queries), _BATCH_SIZE),
        )
        return np.vstack([self._descend(batch, beam)[0] for batch in batches])

    def recall(self, queries: np.ndarray, beam: int, k: int) -> float:
        """Return the mean recall@k of ``search`` against brute force, counting tied scores as hits."""
        scores = _scale_to_float32(queries, axis=1) @ self.vectors.T
        k = min(k, len(self.vectors))
        retrieved = self.search(queries, beam)
        is_hit = (
            np.take_along_axis(scores, retrieved, axis=1)
            >= np.partition(scores, -k, axis=1)[:, [-k]]
        )
        return np.minimum((is_hit & (retrieved != NO_NODE)).sum(axis=1), k).mean() / k

    def _descend(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes, _ = self._search_layer(
                layer, queries, nodes, min(beam, _EXPANDED_PER_STEP)
            )
        return self._search_layer(self.layers[0], queries, nodes, beam)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ):
        """Run best-first search until each query has expanded all of its top ``beam`` visited nodes."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points
        scores = self._scores(queries, nodes)
        is_open = nodes != NO_NODE
        # One row of visited flags per query. NO_NODE indexes the previous row's trailing sentinel, which is always set.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        visited = visited.ravel()
        row_starts = np.arange(len(queries))[:, None] * (len(layer) + 1)
        visited[row_starts + entry_points] = True
        n_expand = min(beam, _EXPANDED_PER_STEP)
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = np.argpartition(
                np.where(is_open[active], -scores[active], np.inf), n_expand - 1, axis=1
            )[:, :n_expand]
            discovered = []
            for pos in best.T:
                neighbours = np.where(
                    is_open[active, pos, None], layer[nodes[active, pos]], NO_NODE
                )
                flat_indices = row_starts[active] + neighbours
                discovered.append(np.where(visited[flat_indices], NO_NODE, neighbours))
                visited[flat_indices], is_open[active, pos] = True, False
            candidates = np.hstack(discovered)
            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], candidates)]
            )
            top_indices = np.argpartition(-merged_scores, beam - 1, axis=1)[:, :beam]
            top_indices = (
                top_indices + np.arange(len(active))[:, None] * merged_scores.shape[1]
            )
            scores[active] = merged_scores.take(top_indices)
            nodes[active] = np.hstack([nodes[active], candidates]).take(top_indices)
            is_open[active] = np.hstack([is_open[active], candidates != NO_NODE]).take(
                top_indices
            )
        return nodes, scores

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's inner product with the nodes in its row, skipping padding (most of the entries)."""
        scores = np.full(nodes.size, -np.inf, np.float32)
        valid_indices = np.flatnonzero(nodes != NO_NODE)
        chunk_size = max(1, _GATHER_CHUNK_SIZE // queries.shape[1])
        for chunk in np.split(
            valid_indices, range(chunk_size, len(valid_indices), chunk_size)
        ):
            chunk_queries = queries.take(chunk // nodes.shape[1], axis=0)
            scores[chunk] = np.einsum(
                "ij,ij->i", self.vectors.take(nodes.take(chunk), axis=0), chunk_queries
            )
        return scores.reshape(nodes.shape)

    def _portions(self, nodes: np.ndarray) -> list[slice]:
        chunk_size = max(
            1,
            _GATHER_CHUNK_SIZE
            // (nodes.shape[1] * max(nodes.shape[1], self.vectors.shape[1])),
        )
        return [
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ]

    def _insert(self, new_nodes: np.ndarray, links: int, beam: int) -> None:
        """Link new nodes in the lowest layer to existing nodes and to each other, then add the reverse links."""
        layer = self.layers[0]
        vectors = self.vectors[new_nodes]
        nodes = np.tile(new_nodes, (len(new_nodes), 1))
        scores = vectors @ vectors.T
        np.fill_diagonal(nodes, NO_NODE)
        np.fill_diagonal(scores, -np.inf)
        if new_nodes[0]:
            nodes, scores = map(
                np.hstack, zip((nodes, scores), self._descend(vectors, beam))
            )
        nearest = np.take_along_axis(
            nodes, np.argsort(-scores, axis=1)[:, :beam], axis=1
        )
        neighbours = self._select(new_nodes, nearest, links)
        layer[new_nodes, : neighbours.shape[1]] = neighbours

        sources = np.repeat(new_nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        needs_reverse_link = (targets != NO_NODE) & (
            layer[targets] != sources[:, None]
        ).all(axis=1)
        self._link_back(sources[needs_reverse_link], targets[needs_reverse_link])

    def _link_back(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add reverse links a few per target at a time, pruning any target that exceeds the maximum degree."""
        layer = self.layers[0]
        order = np.argsort(targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        max_degree = layer.shape[1]
        round_ids, offsets = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets), _ARRIVALS
        )
        for round_id in np.unique(round_ids):
            in_round = round_ids == round_id
            round_targets, rows = np.unique(targets[in_round], return_inverse=True)
            candidates = np.pad(
                layer[round_targets], [(0, 0), (0, _ARRIVALS)], constant_values=NO_NODE
            )
            candidates[
                rows, (candidates != NO_NODE).sum(axis=1)[rows] + offsets[in_round]
            ] = sources[in_round]
            overflow = candidates[:, max_degree] != NO_NODE
            candidates[overflow, :max_degree] = self._select(
                round_targets[overflow], candidates[overflow], max_degree
            )
            layer[round_targets] = candidates[:, :max_degree]

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select each node's nearest candidates, ranking last any closer to a selected neighbour than to the node."""
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, axis=1)
        scores = np.take_along_axis(scores, order, axis=1)
        occludes = np.empty((*candidates.shape, candidates.shape[1]), bool)
        for rows in self._portions(candidates):
            vectors = self.vectors.take(candidates[rows], axis=0)
            occludes[rows] = (
                vectors @ vectors.transpose(0, 2, 1) > scores[rows, None, :]
            )
        is_occluded = np.zeros(candidates.shape, bool)
        for i in range(candidates.shape[1]):
            is_occluded[:, i + 1 :] |= (
                occludes[:, i, i + 1 :] & ~is_occluded[:, i, None]
            )
        selection_order = np.argsort(
            np.where(candidates == NO_NODE, 2, is_occluded), axis=1, kind="stable"
        )
        return np.take_along_axis(
            candidates, selection_order[:, :max_neighbours], axis=1
        )


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Apply max-abs scaling, globally or along ``axis``, so that float32 inner products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
