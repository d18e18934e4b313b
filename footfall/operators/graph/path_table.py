"""Shortest paths from a subset of a component's roots, updated incrementally as edges are removed.

Paths are stored only within each block (biconnected component). A vertex has one *node* in each of
its blocks, weighted by the number of vertices that enter the block through it. Removing an edge
inside a block affects only the pairs in that block with a shortest path through the edge, usually a
tiny fraction. Their old flows are subtracted, their distances recomputed, and their new flows
added. Removing a bridge changes only weights, not distances.
"""

import math
from collections.abc import Iterator

import numpy as np

from footfall.operators.graph.traversal import (
    Subgraph,
    label_biconnected_components,
    label_components,
)
from footfall.operators.ranking import SCORE_DECIMALS

# Upper bound on a running score's accumulated rounding error, as a fraction of its peak value.
DRIFT = 1e-12
# A tie is reliable if the peak scores are at most this multiple of the current ones, plus 100.
_TRUSTED_FALL = 16
# Approximate maximum number of edge traversals per batch of updated rows.
_STEPS_AT_ONCE = 1 << 25


class ConnectedComponents:
    """Connected components under edge removal, each labelled by its smallest vertex."""

    def __init__(self, src: np.ndarray, dst: np.ndarray, n_vertices: int):
        self.ends = np.stack([src, dst])
        self.is_alive = np.ones(len(src), bool)
        self._graph = Subgraph(src, dst, n_vertices)
        self.degree = self._graph.degree.copy()
        self._relabel()

    def cut(self, link: int) -> bool:
        """Remove an edge and return whether it was a bridge."""
        endpoints = self.ends[:, link]
        self.is_alive[link] = False
        self.degree[endpoints] -= 1
        self.n_links[self.label[endpoints[0]]] -= 1
        _, neighbours, links = self._graph.arcs_of(endpoints)
        neighbours = neighbours[self.is_alive[links]]
        if len(np.unique(neighbours)) == len(neighbours):
            self._relabel()
        return self.label[endpoints[0]] != self.label[endpoints[1]]

    def _relabel(self) -> None:
        (src, dst), n = self.ends[:, self.is_alive], len(self.degree)
        self.label = label_components(src, dst, n)
        self.size = np.bincount(self.label, minlength=n)
        self.n_links = np.bincount(self.label[src], minlength=n)


class IncrementalBetweenness:
    """Edge betweenness scores, maintained as an initial full computation plus later deltas."""

    def __init__(self, scores: np.ndarray):
        self._scores = scores.copy()
        self._peaks = scores.copy()

    def __getitem__(self, link: int) -> float:
        return self._scores[link]

    def add(self, change: np.ndarray) -> None:
        self._scores += change
        np.maximum(self._peaks, self._scores, out=self._peaks)

    def top(
        self, links: np.ndarray, bonus: np.ndarray | float = 0.0
    ) -> tuple[int, bool]:
        """Return the first index in `links` with the top rounded score, and whether it is reliable.

        The result is unreliable if any tied score was once much higher, in which case the scores
        must be recomputed. `bonus` is added to the scores for this comparison only.
        """
        scores = self._scores[links] + bonus
        peaks = self._peaks[links]
        lower_bound = (scores - DRIFT * peaks).max().round(SCORE_DECIMALS)
        tied = np.flatnonzero(
            (scores + DRIFT * peaks).round(SCORE_DECIMALS) >= lower_bound
        )
        peak_limit = (
            _TRUSTED_FALL * np.maximum(lower_bound, self._scores[links[tied]]) + 100
        )
        return tied[0], len(tied) == 1 or (peaks[tied] <= peak_limit).all()


class PathTable:
    """Distances and shortest path counts from a shard's roots to the nodes of their blocks.

    Scores and score deltas are partial results: sum them over all shards to get the totals.
    """

    def __init__(self, src: np.ndarray, dst: np.ndarray):
        n = max(src.max(), dst.max()) + 1
        self._parts = ConnectedComponents(src, dst, n)
        block, n_attached = label_biconnected_components(src, dst, n)
        nodes, endpoints = np.unique(block * n + self._parts.ends, return_inverse=True)
        self._ends, (self._block, self._vertex) = endpoints.reshape(2, -1), np.divmod(
            nodes, n
        )
        self._weight = np.zeros(len(nodes))
        self._weight[self._ends] = n_attached + 1
        self._graph = Subgraph(*self._ends, len(nodes))
        self._codes, self._link_of_code = np.unique(
            self._code(*self._ends), return_index=True
        )
        self._scores: IncrementalBetweenness | None = None

    def extent(self) -> tuple[float, float]:
        """Return the number of pairs in the full table and of edge traversals needed to fill it."""
        block_sizes = np.bincount(self._graph.piece).astype(float)
        return (
            block_sizes @ block_sizes,
            block_sizes[self._graph.piece[self._ends[0]]].sum(),
        )

    def search(self, shard: int = 0, n_shards: int = 1) -> np.ndarray:
        """Fill the table for every `n_shards`-th root and return the scores of all edges."""
        self._is_first_shard = shard == 0
        self._roots = np.arange(shard, len(self._vertex), n_shards)
        block_start = self._graph.piece[self._roots]
        row_lengths = np.bincount(self._graph.piece)[block_start]
        self._row_ends = np.cumsum(row_lengths)
        # The cell (flat array index) of a (root, node) pair is `_origin[root] + node`.
        self._origin = np.zeros(len(self._vertex), np.int64)
        self._origin[self._roots] = self._row_ends - row_lengths - block_start
        self._far = row_lengths.max(initial=1)
        self._distance = np.zeros(row_lengths.sum(), np.min_scalar_type(-self._far - 2))
        self._n_paths = np.ones(row_lengths.sum())

        active_links = np.flatnonzero(self._parts.is_alive)
        graph = Subgraph(*self._ends[:, active_links], len(self._vertex))
        flows = np.zeros(len(active_links))
        for levels in graph.searches(self._roots):
            graph.add_flows(flows, levels, self._weight)
            for distance, level in enumerate(levels, start=1):
                cells = self._origin[level.root] + level.vertex
                self._distance[cells], self._n_paths[cells] = distance, level.n_paths
        return np.bincount(active_links, flows / 2, self._graph.n_links)

    def top(self, links: np.ndarray, bonus: np.ndarray | float = 0.0) -> int:
        """Return the index in `links` with the top score plus `bonus`. Requires a single shard."""
        if self._scores is None or not (result := self._scores.top(links, bonus))[1]:
            self._scores = IncrementalBetweenness(self.search())
            result = self._scores.top(links, bonus)
        return result[0]

    def cut_scored(self, link: int) -> float:
        """Remove an edge, update the scores used by `top`, and return the edge's score."""
        score, delta = self.cut(link)
        self._scores.add(delta)
        return score

    def cut_top(self, links: np.ndarray) -> tuple[int, float]:
        """Remove the highest-scoring edge in `links` and return its index and score."""
        index = self.top(links)
        return index, self.cut_scored(links[index])

    def score(self, link: int) -> float:
        """Recompute an edge's score from the table."""
        tail, head = sorted(self._ends[:, link], key=self._graph.degree.__getitem__)
        contributions = []
        for roots in self._affected_roots(tail, head):
            cells, n_through = self._through(roots, tail, head)
            contributions += (
                self._loads(cells) * n_through / self._n_paths[cells]
            ).tolist()
        return math.fsum(contributions)

    def cut(self, link: int, with_flows: bool = True) -> tuple[float, np.ndarray]:
        """Remove an edge and return its recomputed score and the other edges' score deltas."""
        if self._parts.cut(link):
            return self._cut_bridge(link)
        is_alive = self._parts.is_alive
        delta = np.zeros(self._graph.n_links)
        contributions = []
        # Each pair's paths are recomputed in both directions, but its flow is counted in only one.
        tail, head = sorted(self._ends[:, link], key=self._graph.degree.__getitem__)
        for tail, head, update_flows in ((tail, head, with_flows), (head, tail, False)):
            for roots in self._affected_roots(tail, head):
                cells, n_through = self._through(roots, tail, head)
                if update_flows:
                    loads = self._loads(cells)
                    contributions += (loads * n_through / self._n_paths[cells]).tolist()
                    is_alive[link] = True
                    delta -= self._flows(cells, loads)
                    is_alive[link] = False
                self._mend(cells)
                if update_flows:
                    delta += self._flows(cells, loads)
        return math.fsum(contributions), delta

    def _cut_bridge(self, link: int) -> tuple[float, np.ndarray]:
        """Update weights and compute score deltas after a bridge is removed.

        Each side loses the other side's vertices, which all entered through its end of the bridge.
        """
        components = self._parts
        delta = np.zeros(self._graph.n_links)
        endpoints = components.ends[:, link]
        active_links = np.flatnonzero(components.is_alive)
        sizes = components.size[components.label[endpoints]]
        graph = Subgraph(*components.ends[:, active_links], len(components.label))
        in_other_block = self._block != self._block[self._ends[0, link]]
        for endpoint, n_disconnected in zip(endpoints, sizes[::-1]):
            (levels,) = graph.searches(np.array([endpoint]))
            flows = np.zeros(len(active_links))
            graph.add_flows(flows, levels, None)
            delta[active_links] -= n_disconnected * flows

            depth = np.where(np.arange(len(components.label)) == endpoint, 0, -1)
            for distance, level in enumerate(levels, start=1):
                depth[level.vertex] = distance
            depth = depth[self._vertex]
            nodes = np.flatnonzero((depth >= 0) & in_other_block)
            nodes = nodes[np.argsort(depth[nodes], kind="stable")]
            self._weight[
                nodes[np.unique(self._block[nodes], return_index=True)[1]]
            ] -= n_disconnected
        return float(self._is_first_shard * sizes.prod()), self._is_first_shard * delta

    def _affected_roots(self, tail: int, head: int) -> Iterator[np.ndarray]:
        """Yield batches of the roots with a shortest path along the arc from `tail` to `head`."""
        roots, component = self._roots, self._parts.label[self._vertex]
        roots = roots[
            (self._block[roots] == self._block[tail])
            & (component[roots] == component[tail])
        ]
        offsets = self._origin[roots]
        roots = roots[self._distance[offsets + tail] < self._distance[offsets + head]]
        batch_size = max(1, _STEPS_AT_ONCE // (2 * self._graph.n_links))
        return (
            roots[start : start + batch_size]
            for start in range(0, len(roots), batch_size)
        )

    def _through(
        self, roots: np.ndarray, tail: int, head: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the roots' cells with shortest paths along the arc, and those paths' counts."""
        cells, results = self._origin[roots] + head, []
        n_through = self._n_paths[self._origin[roots] + tail]
        while len(cells):
            results.append((cells, n_through))
            source_idx, neighbours, _ = self._steps(cells)
            successor_idx = np.flatnonzero(
                self._distance[neighbours] > self._distance[cells][source_idx]
            )
            cells, inverse = np.unique(neighbours[successor_idx], return_inverse=True)
            n_through = np.bincount(inverse, n_through[source_idx[successor_idx]])
        return tuple(map(np.concatenate, zip(*results)))

    def _flows(self, cells: np.ndarray, loads: np.ndarray) -> np.ndarray:
        """Return the flow on each edge when the given pairs route `loads` along shortest paths."""
        depths = self._distance[cells]
        flows = np.zeros(self._graph.n_links)
        frontier, frontier_loads = cells[:0], loads[:0]
        for depth in range(depths.max(), 0, -1):
            at_depth = depths == depth
            frontier, inverse = np.unique(
                np.append(frontier, cells[at_depth]), return_inverse=True
            )
            frontier_loads = np.bincount(
                inverse, np.append(frontier_loads, loads[at_depth])
            )
            if depth == 1:
                codes = self._code(*self._pairs(frontier))
                links = self._link_of_code[np.searchsorted(self._codes, codes)]
            else:
                load_per_path = frontier_loads / self._n_paths[frontier]
                source_idx, neighbours, links = self._steps(frontier)
                predecessor_idx = np.flatnonzero(self._distance[neighbours] < depth)
                frontier = neighbours[predecessor_idx]
                links = links[predecessor_idx]
                frontier_loads = (
                    load_per_path[source_idx[predecessor_idx]] * self._n_paths[frontier]
                )
            np.add.at(flows, links, frontier_loads)
        return flows

    def _mend(self, cells: np.ndarray) -> None:
        """Recompute the distances and path counts of the given cells, nearest first."""
        distance, n_paths = self._distance, self._n_paths
        distance[cells] = self._far
        source_idx, neighbours, _ = self._steps(cells)
        min_neighbour_depth = np.full(len(cells), self._far, distance.dtype)
        np.minimum.at(min_neighbour_depth, source_idx, distance[neighbours])
        distance[cells] = min_neighbour_depth + 1
        while len(cells):
            depth = (depths := distance[cells]).min()
            settled = cells[depths == depth]
            cells = cells[depths > depth]
            source_idx, neighbours, _ = self._steps(settled)
            predecessor_idx = np.flatnonzero(
                (neighbour_depths := distance[neighbours]) < depth
            )
            n_paths[settled] = np.bincount(
                source_idx[predecessor_idx], n_paths[neighbours[predecessor_idx]]
            )
            distance[neighbours[neighbour_depths > depth + 1]] = depth + 1

    def _loads(self, cells: np.ndarray) -> np.ndarray:
        return self._weight[np.stack(self._pairs(cells))].prod(axis=0)

    def _pairs(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        roots = self._roots[np.searchsorted(self._row_ends, cells, side="right")]
        return roots, cells - self._origin[roots]

    def _steps(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand each cell's node by one hop, returning (index in `cells`, new cell, edge)."""
        nodes = self._pairs(cells)[1]
        source_idx, head, link = self._graph.arcs_of(nodes)
        active_idx = np.flatnonzero(self._parts.is_alive[link])
        source_idx = source_idx[active_idx]
        return (
            source_idx,
            (cells - nodes)[source_idx] + head[active_idx],
            link[active_idx],
        )

    def _code(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.minimum(first, second) * len(self._vertex) + np.maximum(first, second)
