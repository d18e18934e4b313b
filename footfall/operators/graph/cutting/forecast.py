"""Estimate how cuts will change betweenness scores by searching from a sample of roots per cut.

If a cut changes a vertex pair's shortest paths, one vertex of the pair is closer to each endpoint
of the cut edge. Roots are sampled from the smaller of those two sides, most densely near the edge,
where they depend on it most. The sampled delta is then scaled so that the edge loses exactly its
known score.
"""

import math

import numpy as np

from footfall.operators.graph.cutting.pieces import PieceLimits
from footfall.operators.graph.path_table import ConnectedComponents
from footfall.operators.graph.traversal import Subgraph

# Offsets at which a side's vertices, sorted by distance from the edge, are split into sampling bands.
BANDS = (12, 60, 300, 1500)
ROOTS_PER_BAND = 32


class Forecast:
    """A copy of a component used to simulate cuts without modifying the original."""

    def __init__(self, components: ConnectedComponents):
        self._ends = components.ends
        self._n_vertices = len(components.label)
        self._keep(np.flatnonzero(components.is_alive))

    def cut(self, edge: int, score: float) -> np.ndarray:
        """Simulate cutting `edge` and return the estimated change in every score.

        The estimate is exact if the smaller side fits within one band.
        """
        distances = [
            self._graph.distances(endpoint) for endpoint in self._ends[:, edge]
        ]
        sides = (
            np.flatnonzero(near < far) for near, far in (distances, distances[::-1])
        )
        smaller_side = min(sides, key=len)
        smaller_side = smaller_side[
            np.argsort(distances[0][smaller_side], kind="stable")
        ]
        bands = [band for band in np.split(smaller_side, BANDS) if len(band)]

        flows_before = self._flows(bands)
        self._keep(self._alive[self._alive != edge])
        return (self._flows(bands) - flows_before) * score / flows_before[edge]

    def is_beyond(self, limits: PieceLimits) -> np.ndarray:
        """Return a mask of the edges whose component would still exceed `limits`."""
        component = self._graph.piece[self._ends[0]]
        n_edges = np.bincount(component[self._alive], minlength=self._n_vertices)
        return ~limits.hold(
            np.bincount(self._graph.piece)[component], n_edges[component]
        )

    def _keep(self, active_edges: np.ndarray) -> None:
        self._alive, self._graph = active_edges, Subgraph(
            *self._ends[:, active_edges], self._n_vertices
        )

    def _flows(self, bands: list[np.ndarray]) -> np.ndarray:
        flows = np.zeros(self._ends.shape[1])
        for band in bands:
            roots = band[:: math.ceil(len(band) / ROOTS_PER_BAND)]
            flows[self._alive] += self._graph.link_flows(roots) * len(band) / len(roots)
        return flows
