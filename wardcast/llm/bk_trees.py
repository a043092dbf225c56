"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, built and searched in bulk, level by level."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardcast.llm.arrays import concat_ranges, splitmix64

# Hamming distances range from 0 to 64.
_NUM_DISTANCES = 65
_NODE_VISIT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Forest:
    """One BK-tree per shard. The edge key parent * 65 + d maps to the child at Hamming distance d from its parent."""

    shards: np.ndarray
    roots: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, shards: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build the trees from signed fingerprints and their shard IDs."""
        order = np.argsort(splitmix64(fingerprints.view(np.uint64)))
        fingerprints = fingerprints[order]
        shards, roots, tree_indices = np.unique(
            shards[order], return_index=True, return_inverse=True
        )
        edges = [np.empty(0, np.int64)]
        children = [np.empty(0, np.int64)]
        nodes = np.arange(len(order))
        parents = roots[tree_indices]
        while (pending := nodes != parents).any():
            nodes, parents = nodes[pending], parents[pending]
            edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
                fingerprints[nodes], fingerprints[parents]
            )
            # The first node with each edge key becomes the child, and the rest descend into its subtree.
            new_edges, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(nodes[first_indices])
            parents = nodes[first_indices][inverse]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(shards, roots, fingerprints, edges[order], children[order])

    def search(
        self, shards: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield same-shard (probe, fingerprint) pairs within `radius`. Each probe's shard must be in the forest."""
        stack = [(probes, self.roots[np.searchsorted(self.shards, shards)])]
        while stack:
            probes, nodes = stack.pop()
            distance = _hamming_distance(probes, self.fingerprints[nodes])
            is_match = distance <= radius
            yield probes[is_match], self.fingerprints[nodes[is_match]]
            # By the triangle inequality, only edges in [distance - radius, distance + radius] can lead to a match.
            edge_starts = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            edge_ends = np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            probes = np.repeat(probes, edge_ends - edge_starts)
            nodes = self.children[concat_ranges(edge_starts, edge_ends - edge_starts)]
            for start in range(0, len(nodes), _NODE_VISIT_BATCH_SIZE):
                stack.append(
                    (
                        probes[start : start + _NODE_VISIT_BATCH_SIZE],
                        nodes[start : start + _NODE_VISIT_BATCH_SIZE],
                    )
                )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
