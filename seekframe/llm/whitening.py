"""PCA whitening of embeddings: rotate them to decorrelate their coordinates, then scale each to unit variance.

Fitting makes two passes over all vectors and shuffles only partial sums. The first computes the mean and the second
the scatter matrix of the centred vectors, so a large common offset causes no loss of precision. Only that matrix,
whose size depends on the dimension rather than the row count, is collected to the driver for eigendecomposition.
Saved ``Moments`` allow a growing table to be refitted incrementally with one pass over its new rows.

A vector is *valid* if it has the model's dimension and only finite, non-null elements.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.columns import quoted
from seekframe.functions.arrays import as_matrix
from seekframe.llm.batches import Columns, with_computed_columns
from seekframe.llm.eigenvectors import compute_eigenpairs
from seekframe.llm.ragged import Ragged

# A dimension is treated as linearly dependent if the others explain all but this fraction of its scatter.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a fit: the vector ``count``, ``mean`` and ``scatter`` matrix about the mean."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of vectors (Chan, Golub and LeVeque, 1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.mean) != len(other.mean):
            raise ValueError(
                f"moments of {len(self.mean)} and of {len(other.mean)} dimensions cannot be added"
            )
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + correction,
        )


@dataclass(frozen=True)
class Whitening:
    """A model fitted on ``count`` vectors: their ``mean``, and unit ``components`` as columns by descending variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def accepts(self, column: str) -> Column:
        """Return a predicate that is true where ``column`` holds a valid vector."""
        return F.array_size(_finite(column)).eqNullSafe(len(self.mean))


def _finite(column: str) -> Column:
    """Cast the vector to doubles, returning null if it is empty or has a null or non-finite element."""
    vector = F.col(quoted(column)).cast("array<double>")
    # array_max treats NaN as the largest value, and array_contains returns null for a null element.
    return F.when(
        (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf), vector
    )


def _sum_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().fill_null(0).to_numpy()
        for length in np.unique(lengths[lengths > 0]).tolist():
            matrix = as_matrix(batch["vector"].filter(lengths == length), length)
            yield pa.record_batch(
                {
                    "length": [length],
                    "count": [len(matrix)],
                    "sums": [matrix.sum(axis=0)],
                }
            )


def _mean_for_modal_length(vectors: DataFrame) -> np.ndarray:
    partial_sums = vectors.mapInArrow(
        _sum_by_length, "length long, count long, sums array<double>"
    )
    exploded = partial_sums.select(
        "length", "count", F.posexplode("sums").alias("place", "sum")
    )
    count = F.sum("count")
    means = exploded.groupBy("length", "place").agg(
        count.alias("count"), (F.sum("sum") / count).alias("mean")
    )
    by_length = means.groupBy("count", "length").agg(
        F.sort_array(F.collect_list(F.struct("place", "mean")))["mean"]
    )
    modal_row = by_length.orderBy(F.desc("count"), F.desc("length")).first()
    return np.array(modal_row[2] if modal_row else [])


def _sum_products(
    centre: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((len(centre) + 1,) * 2)
    for batch in batches:
        augmented = np.column_stack(
            [as_matrix(batch["vector"], len(centre)) - centre, np.ones(len(batch))]
        )
        sums += augmented.T @ augmented
    flat_indices = np.flatnonzero(np.triu(sums))
    yield pa.record_batch({"cell": flat_indices, "sum": sums.ravel()[flat_indices]})


def _compute_centred_moments(vectors: DataFrame, centre: np.ndarray) -> Moments:
    """Compute the moments of the vectors with the same dimension as ``centre``, which must be close to their mean."""
    valid_vectors = vectors.where(F.size("vector") == len(centre))
    sums = np.zeros((len(centre) + 1,) * 2)
    partial_sums = valid_vectors.mapInArrow(
        partial(_sum_products, centre), "cell long, sum double"
    )
    flat_indices, totals = partial_sums.groupBy("cell").sum("sum").toArrow().columns
    sums.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
    sums += np.triu(sums, 1).T
    count = int(sums[-1, -1])
    mean_offset = sums[-1, :-1] / max(count, 1)
    return Moments(
        count,
        centre + mean_offset,
        sums[:-1, :-1] - count * np.outer(mean_offset, mean_offset),
    )


def compute_moments(
    rows: DataFrame, column: str = "embedding", earlier: Moments | None = None
) -> Moments:
    """Compute the moments of all valid vectors, merged with ``earlier`` if given. Rows are not deduplicated.

    The dimension comes from ``earlier``. If that is missing or empty, it is the most common length among the finite
    vectors, with ties going to the greater length.
    """
    vectors = rows.select(_finite(column).alias("vector"))
    if earlier is not None and earlier.count:
        return earlier + _compute_centred_moments(vectors, earlier.mean)
    return _compute_centred_moments(vectors, _mean_for_modal_length(vectors))


def fit_whitening(
    rows: DataFrame, column: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit a whitening model on all valid vectors; see ``compute_moments`` and ``whitening_from_moments``."""
    return whitening_from_moments(compute_moments(rows, column), components)


def whitening_from_moments(
    moments: Moments, components: int | None = None
) -> Whitening:
    """Build a model from the top ``components`` (all by default) of the population covariance matrix.

    Zero-variance directions are dropped, so fewer than two distinct vectors yield no components. Components with equal
    variance form an arbitrary orthonormal basis of their eigenspace.
    """
    count = moments.count
    mean = moments.mean
    scatter = moments.scatter
    if not np.isfinite(scatter).all():
        raise OverflowError(
            "the squares of the vectors are too large for double precision"
        )
    rounding_error = count * np.spacing(mean) ** 2
    eigvals, eigvecs = compute_eigenpairs(
        scatter, np.maximum(RANK_TOLERANCE * scatter.diagonal(), rounding_error)
    )
    divisor = max(count, 1)
    return Whitening(
        count,
        mean,
        eigvecs[:, :components],
        eigvals[:components] / divisor,
        scatter.trace() / divisor,
    )


def _project(model: Whitening, vectors: Ragged) -> Columns:
    is_valid = (vectors.lengths == len(model.mean)) & (vectors.lengths > 0)
    matrix = vectors.take(np.flatnonzero(is_valid)).values.reshape(
        is_valid.sum(), len(model.mean)
    )
    whitened = (matrix - model.mean) @ model.components / np.sqrt(model.variances)
    offsets = np.append(0, np.cumsum(is_valid) * len(model.variances)).astype(np.int32)
    return {
        "whitened": pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=pa.array(~is_valid)
        )
    }


def whiten(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``: each vector centred, projected onto the components and scaled to unit variance.

    The result is null for invalid vectors. Other columns pass through, and an existing ``whitened`` column is
    replaced. No shuffle is needed.
    """
    return with_computed_columns(
        rows,
        _finite(column),
        "whitened array<double>",
        lambda: partial(_project, model),
    )


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the covariance of ``whiten`` output and the identity matrix.

    This measures rounding error on the training vectors, and drift from the model on new ones.
    """
    num_components = len(model.variances)
    if not num_components:
        return 0.0
    moments = _compute_centred_moments(
        whitened.select(F.col("whitened").alias("vector")), np.zeros(num_components)
    )
    return float(
        abs(moments.scatter / max(moments.count, 1) - np.eye(num_components)).max()
    )
