"""Exact Shapley values of a tree model's output, for a batch of rows (Lundberg et al. 2020).

At a split on a feature outside the coalition, both children are weighted by their cover. A leaf's contribution
to a coalition's value is then its score times the cover fractions of the excluded features, provided that the
row is within the leaf's bounds on all included ones. A row therefore affects a leaf only through one bit per
feature: in or out of bounds. For seven features, each leaf's Shapley values are precomputed for all 128 bit
patterns (as in Fast TreeSHAP; Yang 2021). Other feature counts use slower integration with no lookup table.
"""

import math
from functools import cache

import numpy as np

from wardcast.models.ensemble import N_CLASSES, Ensemble
from wardcast.schema import FEATURES

N_FEATURES = len(FEATURES)
_N_COALITIONS = 2**N_FEATURES
_LEAVES_PER_CHUNK = 64
_ROWS_PER_CHUNK = 512
# NumPy copies blocks of four doubles much faster than blocks of seven, so features are split into two padded halves.
_FEATURES_PER_HALF = 4


def compute_shapley_values(ensemble: Ensemble, rows: np.ndarray) -> np.ndarray:
    """Return feature contributions to the summed leaf scores, as a (rows, classes, features) array."""
    return (
        _shapley_by_lookup(ensemble, rows)
        if len(ensemble.names) == N_FEATURES
        else _shapley_by_integration(ensemble, rows)
    )


def _shapley_by_integration(ensemble: Ensemble, rows: np.ndarray) -> np.ndarray:
    """Integrate each feature's marginal contribution as the other features' inclusion probability goes from 0 to 1.

    The integrand is a polynomial in that probability (Owen 1972), so Gauss-Legendre quadrature is exact.
    """
    leaves = ensemble.boxes()
    result = np.zeros((len(rows), N_CLASSES, rows.shape[1]))
    points, weights = np.polynomial.legendre.leggauss(rows.shape[1] // 2 + 1)
    for leaf_start in range(0, len(leaves.node), _LEAVES_PER_CHUNK):
        node, _, low, high, cover_fraction = (
            arr[leaf_start : leaf_start + _LEAVES_PER_CHUNK] for arr in leaves
        )
        for row_start in range(0, len(rows), _ROWS_PER_CHUNK):
            values = np.nan_to_num(
                rows[row_start : row_start + _ROWS_PER_CHUNK, None], nan=np.inf
            )
            in_bounds = (low < values) & (values <= high)
            integral = 0
            for probability, weight in zip((points + 1) / 2, weights / 2):
                factors = probability * in_bounds + (1 - probability) * cover_fraction
                integral += weight * factors.prod(axis=2, keepdims=True) / factors
            result[row_start : row_start + _ROWS_PER_CHUNK] += ensemble.scores[
                node
            ].T @ (integral * (in_bounds - cover_fraction))
    return result


def _shapley_by_lookup(ensemble: Ensemble, rows: np.ndarray) -> np.ndarray:
    leaves = ensemble.boxes()
    unique_by_feature = [np.unique(values, return_inverse=True) for values in rows.T]
    result = np.zeros((2, N_CLASSES, len(rows) * _FEATURES_PER_HALF))
    for leaf_start in range(0, len(leaves.node), _LEAVES_PER_CHUNK):
        node, _, low, high, cover_fraction = (
            arr[leaf_start : leaf_start + _LEAVES_PER_CHUNK] for arr in leaves
        )
        patterns = np.zeros((len(rows), len(node)), np.uint8)
        for feature, (values, inverse_indices) in enumerate(unique_by_feature):
            in_bounds = (low[:, feature] < values[:, None]) & (
                values[:, None] <= high[:, feature]
            )
            patterns |= (in_bounds.view(np.uint8) << feature).take(
                inverse_indices, axis=0
            )
        tables = _build_lookup_tables(
            cover_fraction, np.isfinite(low) | np.isfinite(high)
        )
        scores = ensemble.scores[node].T.copy()
        offsets = np.arange(len(node))[:, None] * _N_COALITIONS
        for row_start in range(0, len(rows), _ROWS_PER_CHUNK):
            table_indices = (
                patterns[row_start : row_start + _ROWS_PER_CHUNK].T.copy() + offsets
            )
            output_slice = slice(
                row_start * _FEATURES_PER_HALF,
                (row_start + _ROWS_PER_CHUNK) * _FEATURES_PER_HALF,
            )
            for total, table in zip(result, tables):
                total[:, output_slice] += scores @ table.take(
                    table_indices, axis=0
                ).reshape(len(node), -1)
    by_row = result.reshape(2, N_CLASSES, len(rows), _FEATURES_PER_HALF).transpose(
        2, 1, 0, 3
    )
    return by_row.reshape(len(rows), N_CLASSES, 2 * _FEATURES_PER_HALF)[
        :, :, :N_FEATURES
    ]


def _build_lookup_tables(
    cover_fraction: np.ndarray, on_path: np.ndarray
) -> list[np.ndarray]:
    """Build a table of Shapley values for a unit score for each half of the features, one row per leaf and pattern."""
    coalition_values = np.ones((len(cover_fraction), 1))
    for feature in range(N_FEATURES):
        coalition_values = np.hstack(
            [coalition_values * cover_fraction[:, feature, None], coalition_values]
        )
    # Mask features that are not on a leaf's path so they get exactly 0 rather than floating-point cancellation error.
    path_mask = np.pad(
        on_path, ((0, 0), (0, 2 * _FEATURES_PER_HALF - N_FEATURES))
    ).reshape(-1, 2, _FEATURES_PER_HALF)
    return [
        (
            (coalition_values @ weights) * np.tile(path_mask[:, half], _N_COALITIONS)
        ).reshape(-1, _FEATURES_PER_HALF)
        for half, weights in enumerate(_compute_coalition_weights())
    ]


@cache
def _compute_coalition_weights() -> list[np.ndarray]:
    """Return each coalition's signed Shapley weight per pattern and feature, split into the two feature halves."""
    coalitions = np.arange(_N_COALITIONS)
    is_member = (coalitions[:, None] >> np.arange(2 * _FEATURES_PER_HALF)) & 1 == 1
    size = is_member.sum(axis=1)
    weight_by_size = np.array(
        [
            1 / (N_FEATURES * math.comb(N_FEATURES - 1, n_others))
            for n_others in range(N_FEATURES)
        ]
        + [0]
    )
    signed_weights = np.where(
        is_member, weight_by_size[size - 1, None], -weight_by_size[size, None]
    )
    is_pattern_subset = coalitions[:, None] & coalitions[None, :] == coalitions[:, None]
    weights = is_pattern_subset[:, :, None] * signed_weights[:, None, :]
    return [
        half.reshape(_N_COALITIONS, -1).copy() for half in np.split(weights, 2, axis=2)
    ]
