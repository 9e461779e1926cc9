"""A hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Search is vectorized over batches of hundreds of queries, so each traversal step takes only a few
array operations. Nodes are inserted in batches for the same reason.
"""

from collections.abc import Iterator

import numpy as np

from market_lake.llm.batches import concat_ranges

_BATCH_SIZE = 512
# Upper bound on the rounding error of a float32 cosine similarity.
_ROUNDING_TOLERANCE = 1e-4


class SmallWorld:
    """An HNSW graph over randomly ordered unit vectors, with one neighbour matrix per layer.

    Layers are stored top first, and each holds a prefix of the nodes in the layer below. Unused
    neighbour slots are padded with the node's own id.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "SmallWorld":
        """Build the graph, connecting each new node to ``degree`` neighbours by beam search.

        Reverse edges from later insertions can raise a node's degree to ``2 * degree``.
        """
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > degree:
            layer_sizes.insert(0, layer_sizes[0] // degree)
        graph, num_inserted = cls(vectors, []), 1
        for size in layer_sizes:
            layer = np.arange(size, dtype=np.int32).repeat(2 * degree).reshape(size, -1)
            if graph.layers:
                layer[:num_inserted] = graph.layers[-1]
            graph.layers.append(layer)
            while num_inserted < size:
                new_nodes = np.arange(
                    num_inserted,
                    min(size, 2 * num_inserted, num_inserted + _BATCH_SIZE),
                )
                graph._insert(new_nodes, degree, beam_width)
                num_inserted += len(new_nodes)
        return graph

    def within(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> Iterator[tuple]:
        """Run a range search, yielding arrays of query indices and their matching nodes.

        A node matches if its cosine similarity is at least ``threshold``, within rounding error.
        The search expands from each match to its neighbours, so it can return more than
        ``beam_width`` matches. It is exhaustive if ``beam_width`` is at least the number of nodes.
        """
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE].astype(np.float32)
            visited = np.zeros((len(batch), len(self.vectors)), bool)
            if beam_width >= len(self.vectors):
                frontier = [
                    np.nonzero(
                        batch @ self.vectors.T >= threshold - _ROUNDING_TOLERANCE
                    )
                ]
            else:
                nodes, similarities = self._nearest(batch, beam_width)
                is_match = similarities >= threshold - _ROUNDING_TOLERANCE
                frontier = [(is_match.nonzero()[0], nodes[is_match])]
            visited[frontier[0]] = True
            while frontier:
                rows, nodes = frontier.pop()
                if len(rows) > 2 * _BATCH_SIZE:
                    frontier += zip(np.array_split(rows, 2), np.array_split(nodes, 2))
                elif len(rows):
                    yield start + rows, nodes
                    flat_indices = (
                        rows[:, None] * len(self.vectors) + self.layers[-1][nodes]
                    ).ravel()
                    rows, nodes = np.divmod(
                        np.unique(flat_indices[~visited.flat[flat_indices]]),
                        len(self.vectors),
                    )
                    visited[rows, nodes] = True
                    is_match = (
                        np.vecdot(batch[rows], self.vectors[nodes])
                        >= threshold - _ROUNDING_TOLERANCE
                    )
                    frontier.append((rows[is_match], nodes[is_match]))

    def _nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend the upper layers greedily from node 0, then beam search the bottom layer."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:-1]:
            nodes, _ = self._search(layer, queries, nodes[:, 0], 1)
        return self._search(self.layers[-1], queries, nodes[:, 0], beam_width)

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ):
        """Return each query's nearest nodes and similarities, unsorted. Empty slots score -inf."""
        nodes = entry_points.repeat(beam_width).reshape(-1, beam_width)
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        similarities[:, 0] = np.vecdot(queries, self.vectors[entry_points])
        unexplored = similarities.copy()
        visited = np.zeros((len(queries), len(layer)), bool)
        visited[np.arange(len(queries)), entry_points] = True
        while len(rows := np.flatnonzero(unexplored.max(axis=1) > -np.inf)):
            best = unexplored[rows].argmax(axis=1)
            unexplored[rows, best] = -np.inf
            neighbours = layer[nodes[rows, best]]
            new_similarities = np.where(
                visited[rows[:, None], neighbours],
                -np.inf,
                self._cosines(queries[rows], neighbours),
            )
            visited[rows[:, None], neighbours] = True
            merged = np.hstack([similarities[rows], new_similarities])
            top_k = np.argpartition(merged, -beam_width, axis=1)[:, -beam_width:]
            top_k += np.arange(len(rows))[:, None] * merged.shape[1]
            similarities[rows] = merged.take(top_k)
            nodes[rows] = np.hstack([nodes[rows], neighbours]).take(top_k)
            unexplored[rows] = np.hstack([unexplored[rows], new_similarities]).take(
                top_k
            )
        return nodes, similarities

    def _insert(self, new_nodes: np.ndarray, degree: int, beam_width: int) -> None:
        """Connect a batch of nodes to the graph and to each other, then add the reverse edges."""
        layer = self.layers[-1]
        vectors = self.vectors[new_nodes]
        batch_neighbours = new_nodes[
            np.argsort(-vectors @ vectors.T, axis=1)[:, :degree]
        ]
        neighbours = self._diverse(
            new_nodes,
            np.hstack([self._nearest(vectors, beam_width)[0], batch_neighbours]),
            degree,
        )
        layer[new_nodes, : neighbours.shape[1]] = neighbours

        rows, slots = np.nonzero(neighbours != new_nodes[:, None])
        order = np.lexsort((slots, neighbours[rows, slots]))
        targets, counts = np.unique_counts(neighbours[rows, slots])
        ranks = concat_ranges(np.zeros_like(counts), counts)
        reverse_edges = targets.repeat(degree + 1).reshape(-1, degree + 1)
        reverse_edges[
            np.arange(len(targets)).repeat(counts), ranks.clip(max=degree)
        ] = new_nodes[rows[order]]
        for start in range(0, len(targets), _BATCH_SIZE):
            nodes = targets[start : start + _BATCH_SIZE]
            candidates = _deduplicate_neighbours(
                nodes,
                np.hstack([layer[nodes], reverse_edges[start : start + _BATCH_SIZE]]),
            )
            is_padding = candidates == nodes[:, None]
            candidates = np.take_along_axis(
                candidates, is_padding.argsort(axis=1, kind="stable"), axis=1
            )
            layer[nodes], num_candidates = candidates[:, : 2 * degree], (
                ~is_padding
            ).sum(axis=1)
            if (needs_pruning := num_candidates > 2 * degree).any():
                layer[nodes[needs_pruning]] = self._diverse(
                    nodes[needs_pruning],
                    candidates[needs_pruning, : num_candidates.max()],
                    2 * degree,
                )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select up to ``max_neighbours`` nearest candidates using the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour take priority.
        """
        candidates = _deduplicate_neighbours(nodes, candidates)
        similarities = self._cosines(self.vectors[nodes], candidates)
        similarities[candidates == nodes[:, None]] = -np.inf
        order = np.argsort(-similarities, axis=1)
        candidates, similarities = (
            np.take_along_axis(arr, order, axis=1) for arr in (candidates, similarities)
        )
        vectors = self.vectors[candidates]
        is_diverse = (
            vectors @ vectors.transpose(0, 2, 1).copy() <= similarities[:, None, :]
        )
        selected = similarities > -np.inf
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= is_diverse[:, i, i + 1 :] | ~selected[:, [i]]
        return np.take_along_axis(
            candidates,
            np.argsort(~selected, axis=1, kind="stable")[:, :max_neighbours],
            1,
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _deduplicate_neighbours(nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Replace duplicate neighbours with padding so that a search doesn't return them twice."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:] = np.where(
        np.diff(candidates) == 0, nodes[:, None], candidates[:, 1:]
    )
    return candidates
