"""PCA whitening: project embeddings onto their leading principal components, decorrelated and with unit variance.

The covariance is computed in two passes so that a large common offset does not cause precision loss: the first sums the
vectors, and the second sums the outer products of the centered vectors. Tasks emit only partial sums, so vectors are
never shuffled. The size of the data that is collected, decomposed and broadcast depends only on the dimensionality.

A vector is valid unless it is null or contains a null or non-finite element. Invalid vectors are excluded from fitting.
Vectors shorter than the longest one are padded with the mean of each missing dimension.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import sizes_to_bounds, chunks
from wardcast.llm.eigen import leading_eigenpairs
from wardcast.session import ship_package

# Maximum number of elements that a task holds in a single matrix.
_MAX_CHUNK_ENTRIES = 1 << 22


@dataclass(frozen=True)
class Moments:
    """The per-dimension sums and means of n vectors, and their population covariance (divisor n)."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """The leading covariance eigenvalues in descending order, with unit eigenvectors as the columns of `components`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()


def is_finite_vector(column: str) -> Column:
    """Return whether the vector is non-null and all of its elements are non-null and finite."""
    vector = F.col(column)
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    # Spark sorts NaN above infinity.
    max_abs = F.coalesce(
        F.greatest(F.array_max(vector), -F.array_min(vector).cast("double")), F.lit(0)
    )
    return vector.isNotNull() & has_no_nulls & (max_abs < float("inf"))


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """The moments of all vectors that take part. Repeated rows count again; no vectors have no dimensions."""
    ship_package(df.sparkSession)
    vectors_df = df.select(F.col(column).cast("array<double>"))

    def compute_counts_and_sums(vectors: pa.ListArray) -> np.ndarray:
        lengths = pc.list_value_length(vectors).to_numpy()
        counts_by_min_length = np.bincount(lengths)[::-1].cumsum()[::-1]
        return np.array(
            [
                counts_by_min_length,
                np.append(
                    0, _to_padded_matrix(vectors, np.zeros(lengths.max())).sum(axis=0)
                ),
            ]
        )

    # Column j holds the number of vectors with at least j elements, and the sum of their j-th elements.
    totals = _sum_chunk_matrices(vectors_df, compute_counts_and_sums)
    if totals.shape[1] <= 1:
        return Moments(int(totals.sum()), np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    n, (counts, sums) = int(totals[0, 0]), totals[:, 1:]
    mean = sums / counts

    def compute_scatter(vectors: pa.ListArray) -> np.ndarray:
        centered = _to_padded_matrix(vectors, mean) - mean
        return np.vstack([centered.T @ centered, centered.sum(axis=0)])

    *scatter, mean_correction = _sum_chunk_matrices(vectors_df, compute_scatter) / n
    # Correct for rounding error in the mean: in exact arithmetic the centered vectors would sum to zero.
    return Moments(
        n,
        sums,
        mean + mean_correction,
        np.array(scatter) - np.outer(mean_correction, mean_correction),
    )


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit the leading principal components of all valid vectors. Repeated eigenvalues get an arbitrary eigenbasis.

    Zero-variance directions cannot be scaled to unit variance and are dropped. The model therefore has fewer than
    `n_components` components if the vectors span fewer dimensions, and none without at least two distinct vectors.
    Raises ValueError if the squared elements overflow.
    """
    moments = compute_moments(df, column)
    if not np.isfinite(moments.covariance).all():
        raise ValueError(
            "The vectors are too large for their covariance to be held in doubles"
        )
    variances, components = leading_eigenpairs(moments.covariance, n_components)
    precision = 4 * np.finfo(float).eps
    noise_floor = (
        len(moments.mean) * precision * variances.max(initial=0)
        + ((precision * moments.mean) ** 2).sum()
    )
    return WhiteningModel(
        moments,
        variances[variances > noise_floor],
        components[:, variances > noise_floor],
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace `whitened`: the centered vector's projection on each component, divided by its standard deviation.

    The result is null for invalid vectors. Elements beyond the model's dimensions are ignored. All rows and other
    columns are preserved, and no shuffle is needed.
    """
    ship_package(df.sparkSession)
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, model.components / np.sqrt(model.variances))
    )

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        (mean, projection), vectors = broadcast_params.value, _nullify_non_finite(
            vectors
        )
        whitened = np.concatenate(
            [
                (_to_padded_matrix(chunk, mean) - mean) @ projection
                for chunk in _iter_chunks(vectors, len(mean))
            ]
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=vectors.is_null()
        )

    return df.withColumn("whitened", project(F.col(column).cast("array<double>")))


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity; 0 if it is empty."""
    covariance = compute_moments(whitened_df, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _sum_chunk_matrices(
    vectors_df: DataFrame, summarize: Callable[[pa.ListArray], np.ndarray]
) -> np.ndarray:
    """Apply `summarize` to each chunk of valid vectors and sum the resulting matrices, zero-padding narrower ones."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 0))
        valid_batches = (
            _nullify_non_finite(batch.column(0)).drop_null() for batch in batches
        )
        for chunk_matrix in (
            summarize(chunk)
            for vectors in valid_batches
            for chunk in _iter_chunks(vectors)
        ):
            narrower, total = sorted((total, chunk_matrix), key=np.size)
            total[:, : narrower.shape[1]] += narrower
        offsets = np.arange(len(total) + 1, dtype=np.int32) * total.shape[1]
        yield pa.record_batch(
            {
                "i": np.arange(len(total)),
                "row": pa.ListArray.from_arrays(offsets, total.ravel()),
            }
        )

    entries = vectors_df.mapInArrow(
        sum_partition, "i bigint, row array<double>"
    ).selectExpr("i", "posexplode(row) AS (j, value)")
    i, j, value = (
        column.to_numpy()
        for column in entries.groupBy("i", "j").sum("value").toArrow().columns
    )
    matrix = np.zeros((i.max(initial=-1) + 1, j.max(initial=-1) + 1))
    matrix[i, j] = value
    return matrix


def _nullify_non_finite(vectors: pa.ListArray) -> pa.ListArray:
    """Replace each vector that contains a null or non-finite element with null.

    This check runs in Python because Spark would recompute a derived column for every condition in `is_finite_vector`.
    """
    non_finite_indices = np.flatnonzero(
        ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    )
    if not len(non_finite_indices):
        return vectors
    bounds = sizes_to_bounds(pc.list_value_length(vectors).fill_null(0).to_numpy())
    return vectors.take(
        pa.array(
            np.arange(len(vectors)),
            mask=np.diff(non_finite_indices.searchsorted(bounds)) > 0,
        )
    )


def _iter_chunks(
    vectors: pa.ListArray, n_dimensions: int = 0
) -> Iterator[pa.ListArray]:
    width = max(pc.max(pc.list_value_length(vectors)).as_py() or 0, n_dimensions)
    return (
        vectors[chunk_slice]
        for chunk_slice in chunks(np.full(len(vectors), width), _MAX_CHUNK_ENTRIES)
    )


def _to_padded_matrix(vectors: pa.ListArray, fill_values: np.ndarray) -> np.ndarray:
    """Stack vectors into a matrix as wide as `fill_values`, which pads short or null vectors. Longer ones are truncated."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    if (lengths == len(fill_values)).all():
        return vectors.flatten().to_numpy().reshape(len(vectors), len(fill_values))
    matrix = np.tile(fill_values, (len(vectors), 1))
    if len(fill_values):
        matrix[np.arange(len(fill_values)) < lengths[:, None]] = (
            pc.list_slice(vectors, 0, len(fill_values)).flatten().to_numpy()
        )
    return matrix
