"""A hierarchical navigable small-world (HNSW) graph for inner product search.

Follows Malkov and Yashunin (2018). Nodes are assumed to be in random order, so layer `l` can simply
hold the first `n / links**l` of them. Each layer is a dense adjacency array with a fixed number of
neighbours per node, padded with -1. Inserts and queries traverse the graph in vectorised batches.
"""

from dataclasses import dataclass

import numpy as np

from shoptally.llm.arrays import group_indices, ranges, run_bounds

_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 8
_DOT_PRODUCT_BATCH_SIZE = 1024
_MAX_BATCH_CELLS = 1 << 19

# A beam entry packs a score, a node ID and an expanded flag so that the highest score sorts first.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """An HNSW graph whose base layer, `layers[0]`, contains all nodes.

    The last column of the base layer completes a ring, which guarantees every node is reachable.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> "Graph":
        """Build the graph, linking each node to `links` of its top `beam` candidates per layer."""
        n_nodes = len(vectors)
        layers = [np.full((n_nodes, 2 * links + 1), -1, np.int32)]
        while len(layers[-1]) > links:
            layers.append(np.full((len(layers[-1]) // links, links), -1, np.int32))
        partial_graph = cls(vectors, [layers[0][:, :-1], *layers[1:]])
        n_inserted = 1
        while n_inserted < n_nodes:
            new_nodes = np.arange(
                n_inserted, min(n_nodes, n_inserted + min(n_inserted, _BATCH_SIZE))
            )
            partial_graph._insert(new_nodes, links, beam)
            n_inserted += len(new_nodes)
        ring = np.roll(np.arange(n_nodes), -1)
        layers[0][:, -1] = np.where((layers[0] == ring[:, None]).any(axis=1), -1, ring)
        return cls(vectors, layers)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top `beam` nodes found for each query, by descending score, padded with -1."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                entry_points = self._search_layer(
                    layer, batch, entry_points, _EXPANSIONS_PER_STEP
                )
            results.append(
                self._search_layer(self.layers[0], batch, entry_points, beam)
            )
        return np.vstack(results)

    def _insert(self, new_nodes: np.ndarray, links: int, beam: int) -> None:
        queries = self.vectors[new_nodes]
        entry_points = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(self.layers):
            layer_nodes = new_nodes[new_nodes < len(layer)]
            beam_width = beam if len(layer_nodes) else _EXPANSIONS_PER_STEP
            entry_points = self._search_layer(layer, queries, entry_points, beam_width)
            if len(layer_nodes):
                candidates = np.hstack(
                    [entry_points[: len(layer_nodes)], self._peers(layer_nodes, links)]
                )
                neighbours = self._select(layer_nodes, candidates, beam, links)
                layer[layer_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, layer_nodes, neighbours)

    def _peers(self, batch: np.ndarray, n_neighbours: int) -> np.ndarray:
        """Return each node's nearest neighbours within its batch, which is not yet in the graph."""
        scores = self.vectors[batch] @ self.vectors[batch].T
        nearest = batch[np.argsort(-scores, axis=1)[:, : n_neighbours + 1]]
        return np.where(nearest == batch[:, None], -1, nearest)

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse links and prune the neighbours of nodes that exceed the maximum degree."""
        has_reverse_link = (layer[neighbours] == sources[:, None, None]).any(axis=2)
        rows, columns = np.nonzero((neighbours >= 0) & ~has_reverse_link)
        if not len(rows):
            return
        sources = sources[rows]
        targets = neighbours[rows, columns]
        max_degree = layer.shape[1]
        order = np.lexsort(
            [-np.vecdot(self.vectors[sources], self.vectors[targets]), targets]
        )
        bounds = run_bounds(targets[order])
        targets = targets[order[bounds[:-1]]]
        counts = np.minimum(np.diff(bounds), max_degree)
        candidates = np.pad(
            layer[targets], ((0, 0), (0, counts.max())), constant_values=-1
        )
        degrees = (candidates >= 0).sum(axis=1)
        new_neighbours = sources[order[ranges(bounds[:-1], counts)]]
        candidates[group_indices(counts), ranges(degrees, counts)] = new_neighbours
        layer[targets] = candidates[:, :max_degree]
        new_degrees = degrees + counts
        for degree in np.unique(new_degrees[new_degrees > max_degree]):
            mask = new_degrees == degree
            selected = self._select(
                targets[mask], candidates[mask, :degree], degree, max_degree
            )
            layer[targets[mask]] = selected

    def _select(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        n_candidates: int,
        n_neighbours: int,
    ):
        """Select `n_neighbours` of the top `n_candidates` using the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour are preferred, which
        spreads the links across directions. The nearest pruned candidates fill any remaining slots.
        """
        batch_size = max(
            1, _MAX_BATCH_CELLS // (candidates.shape[1] * self.vectors.shape[1])
        )
        if len(nodes) > batch_size:
            slices = [
                slice(start, start + batch_size)
                for start in range(0, len(nodes), batch_size)
            ]
            return np.vstack(
                [
                    self._select(nodes[s], candidates[s], n_candidates, n_neighbours)
                    for s in slices
                ]
            )
        scores = (self.vectors[candidates] @ self.vectors[nodes, :, None])[:, :, 0]
        scores[candidates < 0] = -np.inf
        order = np.argsort(-scores, axis=1)[:, :n_candidates]
        candidates, scores = (
            np.take_along_axis(array, order, 1) for array in (candidates, scores)
        )
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
            > scores[:, None, :]
        )
        is_pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        order = np.argsort(is_pruned, axis=1, kind="stable")[:, :n_neighbours]
        return np.take_along_axis(candidates, order, 1)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search until every query has expanded its top `beam_width` nodes."""
        stride = len(layer) + 1
        visited = np.zeros(len(queries) * stride, bool)
        visited[::stride] = True
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        active = np.arange(len(queries))
        frontier = entry_points[:, None, :]
        while len(active):
            unvisited = np.empty(frontier.shape, bool)
            for source in range(frontier.shape[1]):
                flat_indices = frontier[:, source] + (active * stride + 1)[:, None]
                unvisited[:, source] = ~visited.take(flat_indices)
                visited[flat_indices] = True
            positions = np.flatnonzero(unvisited)
            counts = np.diff(
                np.searchsorted(
                    positions, np.arange(len(active) + 1) * unvisited[0].size
                )
            )
            nodes = frontier.take(positions)
            scores = self._products(nodes, queries, np.repeat(active, counts))
            candidates = np.full((len(active), beam_width + counts.max()), _EMPTY_ENTRY)
            candidates[:, :beam_width] = beams[active]
            insert_mask = np.arange(counts.max()) < counts[:, None]
            candidates[:, beam_width:][insert_mask] = _encode_beam_entries(
                scores, nodes
            )
            candidates.sort()
            candidates = candidates[:, :beam_width]

            unexpanded = candidates & 1 == 0
            ranks = unexpanded.cumsum(axis=1, dtype=np.int32)
            rows, columns = np.divmod(
                np.flatnonzero(unexpanded & (ranks <= _EXPANSIONS_PER_STEP)), beam_width
            )
            frontier = np.full(
                (len(active), _EXPANSIONS_PER_STEP, layer.shape[1]), -1, np.int32
            )
            frontier[rows, ranks[rows, columns] - 1] = layer[
                _decode_beam_nodes(candidates[rows, columns])
            ]
            candidates[rows, columns] |= 1
            beams[active] = candidates
            active = active[ranks[:, -1] > 0]
            frontier = frontier[ranks[:, -1] > 0]
        return _decode_beam_nodes(beams)

    def _products(
        self, nodes: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Compute each node's dot product with its query, in batches that fit in the CPU cache."""
        scores = np.empty(len(nodes), np.float32)
        for start in range(0, len(nodes), _DOT_PRODUCT_BATCH_SIZE):
            batch = slice(start, start + _DOT_PRODUCT_BATCH_SIZE)
            node_vectors = self.vectors.take(nodes[batch], 0)
            query_vectors = queries.take(query_indices[batch], 0)
            scores[batch] = np.vecdot(node_vectors, query_vectors)
        return scores


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _decode_beam_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
