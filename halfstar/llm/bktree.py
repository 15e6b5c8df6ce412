"""A Burkhard-Keller tree (BK-tree) over 64-bit fingerprints, with vectorized level-by-level build and search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from halfstar.llm.texts import expand_ranges

_N_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKTree:
    """Distinct fingerprints in breadth-first order, with each child keyed by its Hamming distance to its parent.

    ``edges[i]`` is ``65 * parent + distance`` for node ``i + 1``. The edges are sorted, so a
    node's children within a distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from a non-empty array. If fingerprints collide on a new edge, the first becomes the child."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(fingerprints) - 1, np.int64)
        while len(pending):
            edge_keys = parents * _N_DISTANCES + hamming_distance(
                pending, nodes[parents]
            )
            new_edges, inserted_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_idx, inserted_idx)
            nodes = np.append(nodes, pending[inserted_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, inserted_idx)
        return cls(nodes, edges)

    def search(
        self, queries: np.ndarray, radius: int, step: int = 256
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield aligned arrays of queries and nodes within ``radius`` of each other, in batches of ``step`` queries.

        By the triangle inequality, a query at distance ``d`` from a node only needs to
        follow the edges keyed ``d - radius`` to ``d + radius``.
        """
        first_child = (
            np.searchsorted(self.edges, np.arange(len(self.nodes) * _N_DISTANCES + 1))
            + 1
        )
        for start in range(0, len(queries), step):
            active = queries[start : start + step]
            matches = []
            node_idx = np.zeros(len(active), np.int64)
            while len(active):
                distance = hamming_distance(active, self.nodes[node_idx])
                matches.append(
                    (
                        active[distance <= radius],
                        self.nodes[node_idx[distance <= radius]],
                    )
                )
                low = first_child[
                    node_idx * _N_DISTANCES + np.maximum(distance - radius, 0)
                ]
                high = first_child[
                    node_idx * _N_DISTANCES
                    + np.minimum(distance + radius + 1, _N_DISTANCES)
                ]
                active = np.repeat(active, high - low)
                node_idx = expand_ranges(low, high)
            yield tuple(map(np.concatenate, zip(*matches)))
