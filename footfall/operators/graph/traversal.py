"""Vectorised traversal of subgraphs within a single Spark task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# BFS roots are batched so that each batch covers about this many (root, vertex) cells.
_CELLS_PER_SEARCH = 1 << 18
# When sizing batches for a dense component, this many edge traversals count as one cell.
_STEPS_PER_CELL = 8


def sort_edges(edges: pa.Table) -> pa.Table:
    return edges.sort_by([("src", "ascending"), ("dst", "ascending")])


def index_vertices(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted vertex ids and the indices of each edge's `src` and `dst` into them."""
    ids = pc.unique(pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)).sort()
    src, dst = (
        pc.index_in(edges[end], ids).to_numpy().astype(np.intp)
        for end in ("src", "dst")
    )
    return ids, src, dst


def get_vertex_attribute(
    edges: pa.Table, name: str, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Build a per-vertex array from the edge columns `{name}_src` and `{name}_dst`."""
    values = np.zeros(max(src.max(), dst.max()) + 1, dtype=np.int64)
    values[src], values[dst] = (
        edges[f"{name}_src"].to_numpy(),
        edges[f"{name}_dst"].to_numpy(),
    )
    return values


def label_components(src: np.ndarray, dst: np.ndarray, n_vertices: int) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component."""
    labels = np.arange(n_vertices)
    while (labels[src] != labels[dst]).any():
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


class BfsLevel(NamedTuple):
    """The (root, vertex) cells at one BFS depth, and the edges into them from the previous level."""

    root: np.ndarray
    vertex: np.ndarray
    n_paths: np.ndarray
    step_from: np.ndarray
    step_to: np.ndarray
    step_link: np.ndarray


class Subgraph:
    """An undirected, possibly disconnected graph on the vertices 0 to `n_vertices - 1`.

    A vertex may represent several `copies` with identical neighbours; a path may use any of them.
    """

    def __init__(
        self,
        src: np.ndarray,
        dst: np.ndarray,
        n_vertices: int,
        copies: np.ndarray | None = None,
    ):
        self.n_links = len(src)
        self._copies = copies
        self.piece = label_components(src, dst, n_vertices)
        arc_sources = np.concatenate([src, dst])
        arc_order = np.argsort(arc_sources, kind="stable")
        self.degree = np.bincount(arc_sources, minlength=n_vertices)
        self._first_arc = _start_offsets(self.degree)
        self._arc_head = np.concatenate([dst, src])[arc_order]
        self._arc_link = np.tile(np.arange(self.n_links), 2)[arc_order]

        # A root only needs one cell per vertex in its own connected component.
        sizes = np.bincount(self.piece, minlength=n_vertices)
        by_component = np.argsort(self.piece, kind="stable")
        self._reach = sizes[self.piece]
        self._cell = np.empty(n_vertices, dtype=np.intp)
        self._cell[by_component] = (
            np.arange(n_vertices) - _start_offsets(sizes)[self.piece[by_component]]
        )
        self._arc_cell = self._cell[self._arc_head]
        n_arcs = np.bincount(self.piece[arc_sources], minlength=n_vertices)[self.piece]
        self._burden = np.maximum(self._reach, n_arcs // _STEPS_PER_CELL)

    def arcs_of(
        self, vertices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into `vertices`, the neighbour and the edge index of each outgoing arc."""
        source_idx, arc = self._arcs(vertices)
        return source_idx, self._arc_head[arc], self._arc_link[arc]

    def searches(self, roots: np.ndarray) -> Iterator[list[BfsLevel]]:
        """Yield the BFS levels, starting at depth 1, for each batch of roots."""
        batch_ids = np.cumsum(self._burden[roots]) // _CELLS_PER_SEARCH
        for batch in np.split(roots, np.flatnonzero(np.diff(batch_ids)) + 1):
            yield list(self._levels(batch))

    def distances(self, root: int) -> np.ndarray:
        """Return each vertex's distance from `root`, or -1 if it is unreachable."""
        distances = np.full(len(self.degree), -1)
        distances[root] = 0
        for distance, level in enumerate(self._levels(np.array([root])), start=1):
            distances[level.vertex] = distance
        return distances

    def link_flows(
        self, roots: np.ndarray, mass: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each edge's share of the shortest paths from `roots` to all vertices (Brandes 2001).

        Each vertex pair has weight 1, or the product of its endpoints' `mass` if given.
        """
        flows = np.zeros(self.n_links)
        for levels in self.searches(roots):
            self.add_flows(flows, levels, mass)
        return flows

    def add_flows(
        self, flows: np.ndarray, levels: list[BfsLevel], mass: np.ndarray | None
    ) -> None:
        """Accumulate the `link_flows` of one batch from `searches` into `flows`, in place."""
        dependency = 0.0
        for depth in reversed(range(len(levels))):
            level = levels[depth]
            pair_weight = 1 if mass is None else mass[level.root] * mass[level.vertex]
            flow = (pair_weight + dependency) / level.n_paths
            if self._copies is not None:
                flow *= self._copies[level.vertex]
            flow = flow[level.step_to]
            if depth > 0:
                n_paths = levels[depth - 1].n_paths
                flow *= n_paths[level.step_from]
                dependency = np.bincount(level.step_from, flow, minlength=len(n_paths))
            np.add.at(flows, level.step_link, flow)

    def _arcs(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        degrees = self.degree[vertices]
        source_idx = np.repeat(np.arange(len(vertices)), degrees)
        offsets = self._first_arc[vertices] - _start_offsets(degrees)
        return source_idx, np.arange(len(source_idx)) + offsets[source_idx]

    def _levels(self, roots: np.ndarray) -> Iterator[BfsLevel]:
        base = _start_offsets(self._reach[roots])
        unvisited = np.ones(self._reach[roots].sum(), dtype=bool)
        slot = np.empty(len(unvisited), dtype=np.intp)
        unvisited[base + self._cell[roots]] = False
        root = roots
        vertex = roots
        n_paths = np.ones(len(roots))
        while True:
            step_from, arc = self._arcs(vertex)
            cell = base[step_from] + self._arc_cell[arc]
            forward_idx = np.flatnonzero(unvisited[cell])
            if len(forward_idx) == 0:
                return
            step_from = step_from[forward_idx]
            arc = arc[forward_idx]
            cell = cell[forward_idx]
            unvisited[cell] = False

            # Deduplicate cells reached by several arcs: the last write to each slot wins.
            step_idx = np.arange(len(cell))
            slot[cell] = step_idx
            unique_idx = np.flatnonzero(slot[cell] == step_idx)
            slot[cell[unique_idx]] = step_idx[: len(unique_idx)]
            step_to = slot[cell]

            n_paths = np.bincount(step_to, n_paths[step_from])
            parent = step_from[unique_idx]
            root = root[parent]
            base = base[parent]
            vertex = self._arc_head[arc[unique_idx]]
            if self._copies is not None:
                n_paths *= self._copies[vertex]
            yield BfsLevel(
                root, vertex, n_paths, step_from, step_to, self._arc_link[arc]
            )


def label_biconnected_components(
    src: np.ndarray, dst: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's block and the number of outside vertices attached via its `src` and `dst`.

    In the DFS tree, a vertex starts a new block and becomes its label if no back edge from its
    subtree reaches above its parent (Hopcroft and Tarjan 1973).
    """
    graph = Subgraph(src, dst, n)
    arc_src, arc_dst, _ = graph.arcs_of(np.arange(n))
    neighbours = np.split(arc_dst, _start_offsets(graph.degree)[1:])
    discovery, parent, order = np.full(n, -1), np.arange(n), []
    stack = list(range(n))
    while stack:
        if discovery[vertex := stack.pop()] < 0:
            discovery[vertex] = len(order)
            order.append(vertex)
            unvisited = neighbours[vertex][discovery[neighbours[vertex]] < 0]
            parent[unvisited] = vertex
            stack += unvisited.tolist()

    low = discovery.copy()
    subtree_size = np.ones(n, np.int64)
    np.minimum.at(low, arc_src, discovery[arc_dst])
    order = [vertex for vertex in order if parent[vertex] != vertex]
    for vertex in reversed(order):
        low[parent[vertex]] = min(low[parent[vertex]], low[vertex])
        subtree_size[parent[vertex]] += subtree_size[vertex]
    block = np.arange(n)
    n_in_child_blocks = np.zeros(n, np.int64)
    for vertex in order:
        if low[vertex] < discovery[parent[vertex]]:
            block[vertex] = block[parent[vertex]]
        else:
            n_in_child_blocks[parent[vertex]] += subtree_size[vertex]

    block = block[np.where(discovery[src] > discovery[dst], src, dst)]
    n_outside_subtree = (
        np.bincount(graph.piece)[graph.piece[src]] - 1 - subtree_size[block]
    )
    endpoints = np.stack([src, dst])
    return block, np.where(
        endpoints == parent[block], n_outside_subtree, n_in_child_blocks[endpoints]
    )


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths
