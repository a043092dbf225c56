"""Locality-sensitive hashing with p-stable projections (Datar et al., 2004) and multi-probing (Lv et al., 2007)."""

from bisect import bisect_left
from dataclasses import dataclass, replace

import numpy as np

# Candidate slot widths, as multiples of the distance from a query to its k-th nearest neighbor.
WIDTHS_PER_DISTANCE = (2.5, 1.6, 4.0)


@dataclass(frozen=True)
class StableHashes:
    """LSH tables that each quantize a few Gaussian projections into slots. A bucket is one slot per projection.

    `directions` has shape (tables, projections, dimensions) and is scaled so that slots have width 1. A bucket key is
    the table index plus the dot product of the slots and `strides`, so adjacent slots differ by one stride.
    """

    directions: np.ndarray
    shifts: np.ndarray
    strides: np.ndarray
    n_probes: int

    @classmethod
    def draw(
        cls, dimension: int, n_tables: int, n_projections: int, width: float, seed: int
    ) -> "StableHashes":
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_projections)
        directions = rng.standard_normal((*shape, dimension)) / width
        return cls(
            directions,
            rng.random(shape),
            rng.integers(-(1 << 63), 1 << 63, shape),
            n_tables,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every table."""
        return self._locate(vectors)[0]

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the `n_probes` lowest-cost bucket keys across all tables for each query, best first.

        A bucket's cost is the sum of squared distances from the query to the slot boundaries crossed to reach it. The
        lower the cost, the more likely the bucket contains a neighbor. Costs never decrease, so pruning to the best
        candidates after each projection still gives the exact result.
        """
        keys, slot_offsets = self._locate(queries)
        costs, tables = np.zeros(keys.shape), np.broadcast_to(
            np.arange(keys.shape[1]), keys.shape
        )
        for projection in range(self.strides.shape[1]):
            offset = np.take_along_axis(slot_offsets[:, :, projection], tables, 1)
            stride = self.strides[tables, projection]
            costs = np.hstack([costs, costs + offset**2, costs + (1 - offset) ** 2])
            keys, tables = np.hstack([keys, keys - stride, keys + stride]), np.tile(
                tables, 3
            )
            top_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            costs, keys, tables = (
                np.take_along_axis(values, top_indices, 1)
                for values in (costs, keys, tables)
            )
        return keys[:, : self.n_probes]

    def share_met(self, queries: np.ndarray, vectors: np.ndarray) -> float:
        """Return the mean fraction of `vectors` that are candidates for a query."""
        buckets = self.buckets(vectors)
        return np.mean(
            [
                np.isin(buckets, probes).any(axis=1).mean()
                for probes in self.probes(queries)
            ]
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projected = (
            np.einsum("vd,tpd->vtp", vectors, self.directions) + self.shifts
        ).clip(-1e18, 1e18)
        slots = np.floor(projected)
        return (slots.astype(np.int64) * self.strides).sum(axis=2) + np.arange(
            len(self.strides)
        ), projected - slots


def select_most_selective_hashes(
    queries: np.ndarray,
    neighbors: np.ndarray,
    sample_vectors: np.ndarray,
    recall: float,
    n_tables: int,
    max_probes: int,
    seed: int,
) -> StableHashes:
    """Tune hashes for each slot width and return those that yield the fewest candidates among `sample_vectors`."""
    tuned_hashes = (
        tune_hashes(queries, neighbors, recall, n_tables, max_probes, seed, width)
        for width in WIDTHS_PER_DISTANCE
    )
    return min(
        tuned_hashes,
        key=lambda hashes: hashes.share_met(np.unique(queries, axis=0), sample_vectors),
    )


def tune_hashes(
    queries: np.ndarray,
    neighbors: np.ndarray,
    recall: float,
    n_tables: int,
    max_probes: int,
    seed: int,
    width_per_distance: float = WIDTHS_PER_DISTANCE[0],
) -> StableHashes:
    """Return the hashes with the most projections, then the fewest probes, that reach `recall` on the given pairs.

    Row i of `neighbors` is a true neighbor of row i of `queries`. With zero projections, recall is always 1.
    """
    distances = np.linalg.norm(queries - neighbors, axis=1)
    width = width_per_distance * np.quantile(distances, recall) or 1.0
    queries, query_indices = np.unique(queries, axis=0, return_inverse=True)

    def tune_probes(n_projections: int) -> StableHashes | None:
        hashes = replace(
            StableHashes.draw(queries.shape[1], n_tables, n_projections, width, seed),
            n_probes=max_probes,
        )
        hits = (
            hashes.probes(queries)[query_indices][:, :, None]
            == hashes.buckets(neighbors)[:, None]
        ).any(axis=2)
        feasible_indices = np.flatnonzero(
            np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
        )
        return (
            replace(hashes, n_probes=max(int(feasible_indices[0]) + 1, n_tables))
            if len(feasible_indices)
            else None
        )

    first_infeasible = bisect_left(
        range(33), True, lo=1, key=lambda n_projections: not tune_probes(n_projections)
    )
    return tune_probes(first_infeasible - 1)
