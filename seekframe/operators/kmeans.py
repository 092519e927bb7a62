"""K-means over multiple subspaces at once, so that all codebooks of an index share each pass over the data.

Centroids are initialized with scalable k-means++ (Bahmani et al., 2012): a few passes over all vectors sample and
weight candidates, and k-means++ selects among them. Lloyd's iterations then run over all vectors until convergence.
Each task computes partial sums, and only those sums are shuffled.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from seekframe.functions.arrays import (
    to_binary_array,
    to_byte_matrix,
    as_matrix,
    iter_vector_slices,
    mark_run_starts,
)
from seekframe.session import cached

logger = logging.getLogger(__name__)

SEED_PASSES = 2
# Divided among the subspaces, with a minimum of one per subspace per pass.
CANDIDATES_PER_CENTROID = 8
_SEED_DRAWS = 256
_SEED_ITERATIONS = 6
_CELLS_PER_BATCH = 1 << 17
_SUMS_PER_ROW = 32


@dataclass(frozen=True)
class Clustering:
    """Centroids indexed by subspace and cluster, with each cluster's size and sum of squared distances.

    ``totals`` holds the total squared distance (inertia) at each iteration.
    """

    centroids: np.ndarray
    counts: np.ndarray
    distances: np.ndarray
    totals: list[float]


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index.

    Near ties are resolved with exact distances, so a point's assignment never depends on its batch.
    """
    unique_indices = np.unique(
        to_binary_array(centroids + 0.0).dictionary_encode().indices, return_index=True
    )[1]
    unique_centroids = centroids[unique_indices]
    weights = -2 * unique_centroids.T
    squared_norms = np.einsum("ij,ij->i", unique_centroids, unique_centroids)
    labels = np.empty(len(points), np.int64)
    chunk_size = max(64, _CELLS_PER_BATCH // len(unique_centroids))
    for start in range(0, len(points), chunk_size):
        chunk = points[start : start + chunk_size]
        scores = chunk @ weights
        scores += squared_norms
        best = scores.argmin(axis=1)
        tolerance = 1e-11 * (np.einsum("ij,ij->i", chunk, chunk) + squared_norms[best])
        near_ties = scores <= (scores[np.arange(len(chunk)), best] + tolerance)[:, None]
        if np.count_nonzero(near_ties) > len(chunk):
            point_idx, centroid_idx = np.nonzero(near_ties)
            order = np.lexsort(
                (
                    np.square(chunk[point_idx] - unique_centroids[centroid_idx]).sum(
                        axis=1
                    ),
                    point_idx,
                )
            )
            best = centroid_idx[order][mark_run_starts(point_idx[order])]
        labels[start : start + chunk_size] = unique_indices[best]
    return labels


def _sums_by_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return one row per centroid: the sum of its points' residuals, their count and their total squared distance."""
    labels = nearest_centroid(points, centroids)
    order = np.argsort(labels)
    labels, residuals = labels[order], points[order]
    residuals -= centroids[labels]
    starts = np.flatnonzero(mark_run_starts(labels))
    sums = np.zeros((len(centroids), points.shape[1] + 2))
    sums[labels[starts], :-2] = np.add.reduceat(residuals, starts)
    sums[:, -2] = np.bincount(labels, minlength=len(centroids))
    sums[:, -1] = np.bincount(
        labels, np.einsum("ij,ij->i", residuals, residuals), len(centroids)
    )
    return sums


def _update_centroids(sums: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return centroids + sums[..., :-2] / np.maximum(sums[..., -2:-1], 1)


def _init_centroids(candidates: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means++ and a few Lloyd's iterations on candidates that each represent ``weights`` vectors."""
    rng = np.random.default_rng(0)
    candidates = candidates[weights > 0]
    weights = weights[weights > 0]
    squared_norms = np.einsum("ij,ij->i", candidates, candidates)
    min_sq_distances = np.full(len(candidates), np.inf)
    selected = []
    sampled = [weights.argmax()]
    while len(selected) < k:
        selected.extend(sampled)
        partial_distances = (
            squared_norms[sampled, None] - 2 * candidates[sampled] @ candidates.T
        )
        min_sq_distances = np.minimum(
            min_sq_distances,
            np.maximum(partial_distances.min(axis=0) + squared_norms, 0),
        )
        cumulative_weights = np.cumsum(min_sq_distances * weights)
        sampled = np.searchsorted(
            cumulative_weights,
            rng.random(math.ceil(k / _SEED_DRAWS)) * cumulative_weights[-1],
        )
    centroids = candidates[selected[:k]]
    for _ in range(_SEED_ITERATIONS):
        labels = nearest_centroid(candidates, centroids)
        residual_sums = np.zeros_like(centroids)
        np.add.at(
            residual_sums, labels, (candidates - centroids[labels]) * weights[:, None]
        )
        centroids = (
            centroids
            + residual_sums / np.maximum(np.bincount(labels, weights, k), 1)[:, None]
        )
    return centroids


def cluster_locally(points: np.ndarray, k: int) -> Clustering:
    """Fit up to ``k`` centroids to a bounded, non-empty sample of points. Empty clusters are dropped."""
    centroids = _init_centroids(points, np.ones(len(points)), k)
    sums = _sums_by_centroid(points, centroids)
    used = sums[:, -2] > 0
    return Clustering(
        centroids[None, used],
        sums[None, used, -2],
        sums[None, used, -1],
        [float(sums[:, -1].sum())],
    )


def _split_subspaces(points: np.ndarray, num_subspaces: int) -> np.ndarray:
    """Reshape vectors to (subspaces, vectors, subspace dimension)."""
    return points.reshape(
        len(points), num_subspaces, points.shape[1] // num_subspaces
    ).transpose(1, 0, 2)


def _weighted_sampling_keys(
    points: np.ndarray, candidates: np.ndarray, seed: int
) -> np.ndarray:
    """Return exponentially distributed keys for weighted sampling.

    Taking the smallest keys samples points in proportion to their squared distance from the nearest candidate.
    The randomness comes from a hash of each point, so the sample does not depend on how the vectors are partitioned.
    """
    words = np.ascontiguousarray(points).view(np.uint32)
    hashes = words.astype(np.uint64) @ np.random.default_rng(seed).integers(
        2**64, size=words.shape[1], dtype=np.uint64
    )
    keys = -np.log(((hashes >> 12) + 0.5) / 2**52)
    if not len(candidates):
        return keys
    with np.errstate(divide="ignore", over="ignore"):
        return keys / np.square(
            points - candidates[nearest_centroid(points, candidates)]
        ).sum(axis=1)


def unpack_points(
    packed: pa.Array, dimension: int, number_type: type = np.float32
) -> np.ndarray:
    """Decode the packed vectors of a ``TrainingSet`` into a matrix with one row per vector."""
    return to_byte_matrix(packed, dimension * np.dtype(number_type).itemsize).view(
        number_type
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training vectors packed as binary values, which pass between the JVM and Python without conversion.

    There is one vector per row, so Spark's batch size limit also limits how many vectors a task holds in memory.
    ``rows`` stores the vector in the ``point`` column, alongside any columns retained for use after training.
    """

    rows: DataFrame
    count: int
    dimension: int
    view: Callable[[np.ndarray], np.ndarray] = np.asarray
    number_type: type = np.float32

    @property
    def packed(self) -> DataFrame:
        """The vector column alone, which is all that a training pass reads."""
        return self.rows.select("point")

    def viewed(self, transform: Callable[[np.ndarray], np.ndarray]) -> TrainingSet:
        """Return a copy that applies a cheap ``transform`` to each matrix of the original vectors on every read."""
        return replace(self, view=transform)

    @contextmanager
    def transformed(
        self, transform: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[TrainingSet]:
        """Apply an expensive ``transform`` once and cache the result for the duration of a ``with`` block."""
        read_matrices = self.viewed(transform)._reader()

        def transform_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"point": to_binary_array(points)})
                for points in read_matrices(batches)
            )

        with cached(
            self.packed.mapInArrow(transform_partition, "point binary")
        ) as packed:
            yield TrainingSet(
                packed, self.count, self.dimension, number_type=np.float64
            )

    def cluster(
        self, k: int, num_subspaces: int = 1, tolerance: float = 0.005
    ) -> Clustering:
        """Fit ``k`` centroids in each of ``num_subspaces`` equal-width slices of the vectors.

        Stops when updating the centroids would reduce the total squared distance by a fraction of at most
        ``tolerance``. Every earlier iteration reduces it by more than that, so the loop always terminates.
        """
        if not self.count:
            return Clustering(
                np.empty((num_subspaces, 0, self.dimension // num_subspaces)),
                *np.empty((2, num_subspaces, 0)),
                [],
            )
        next_centroids = self._seed(k, num_subspaces)
        totals = []
        while True:
            centroids = next_centroids
            sums = self._sum_up(centroids)
            counts, distances = sums[..., -2], sums[..., -1]
            totals.append(float(distances.sum()))
            logger.info(
                "k-means iteration %d: total squared distance %g",
                len(totals),
                totals[-1],
            )
            next_centroids = _update_centroids(sums, centroids)
            improvement = (
                counts * np.square(next_centroids - centroids).sum(axis=2)
            ).sum()
            rounding_error = (
                np.finfo(np.float64).eps
                * (counts * np.square(centroids).sum(axis=2)).sum()
            )
            if improvement <= tolerance * totals[-1] + rounding_error:
                return Clustering(centroids, counts, distances, totals)

    def _reader(self) -> Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]:
        """Return an executor-side reader that yields each size-limited slice of a batch as a matrix."""
        dimension = self.dimension
        transform = self.view
        number_type = self.number_type

        def read_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                for packed in iter_vector_slices(batch["point"], dimension):
                    yield transform(
                        unpack_points(packed, dimension, number_type).astype(np.float64)
                    )

        return read_matrices

    def _seed(self, k: int, num_subspaces: int) -> np.ndarray:
        candidates = np.empty((0, self.dimension))
        sample_size = max(k, 16) * math.ceil(
            CANDIDATES_PER_CENTROID / num_subspaces / SEED_PASSES
        )
        for pass_index in range(SEED_PASSES):
            candidates = np.concatenate(
                [candidates, self._draw(sample_size, candidates, pass_index)]
            )
        candidates = _split_subspaces(candidates, num_subspaces)
        sums = self._sum_up(candidates)
        return np.stack(
            [
                _init_centroids(*weighted, k)
                for weighted in zip(_update_centroids(sums, candidates), sums[..., -2])
            ]
        )

    def _draw(self, sample_size: int, candidates: np.ndarray, seed: int) -> np.ndarray:
        """Sample up to ``sample_size`` distinct vectors, taking those with the smallest ``_weighted_sampling_keys``."""
        read_matrices = self._reader()
        dimension = self.dimension

        def sample_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys = np.empty(0)
            sampled = np.empty((0, dimension))
            for points in read_matrices(batches):
                keys, indices = np.unique(
                    np.append(keys, _weighted_sampling_keys(points, candidates, seed)),
                    return_index=True,
                )
                keys = keys[:sample_size]
                sampled = np.concatenate([sampled, points])[indices[:sample_size]]
            yield pa.record_batch({"lot": keys, "point": to_binary_array(sampled)})

        partition_samples = self.packed.mapInArrow(
            sample_partition, "lot double, point binary"
        )
        sample = (
            partition_samples.distinct()
            .orderBy("lot", "point")
            .limit(sample_size)
            .toArrow()
        )
        return np.frombuffer(b"".join(sample["point"].to_pylist())).reshape(
            -1, dimension
        )

    def _sum_up(self, centroids: np.ndarray) -> np.ndarray:
        num_subspaces, k, subspace_dim = centroids.shape
        read_matrices = self._reader()
        size = num_subspaces * k * (subspace_dim + 2)
        sum_cols = [f"sum_{i}" for i in range(_SUMS_PER_ROW)]

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_subspaces, k, subspace_dim + 2))
            for points in read_matrices(batches):
                sums += list(
                    map(
                        _sums_by_centroid,
                        _split_subspaces(points, num_subspaces),
                        centroids,
                    )
                )
            columns = np.pad(sums.ravel(), (0, -size % len(sum_cols))).reshape(
                len(sum_cols), -1
            )
            yield pa.record_batch(
                [np.arange(columns.shape[1]), *columns], ["line", *sum_cols]
            )

        partial_sums = self.packed.mapInArrow(
            sum_partition,
            ", ".join(["line bigint", *(f"{name} double" for name in sum_cols)]),
        )
        total_sums = (
            partial_sums.groupBy("line").sum(*sum_cols).toArrow().sort_by("line")
        )
        return np.concatenate(total_sums.columns[1:])[:size].reshape(
            num_subspaces, k, subspace_dim + 2
        )


@contextmanager
def training_set(vectors: DataFrame, dimension: int) -> Iterator[TrainingSet]:
    """Pack and cache ``vectors`` on the executors during training. The first column must contain valid vectors."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_vector_slices(batch, dimension):
                yield chunk.set_column(
                    0,
                    "point",
                    to_binary_array(as_matrix(chunk[0], dimension).astype(np.float32)),
                )

    schema = StructType([StructField("point", BinaryType()), *vectors.schema[1:]])
    with cached(vectors.mapInArrow(pack_partition, schema)) as rows:
        yield TrainingSet(rows, rows.count(), dimension)
