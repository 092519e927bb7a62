"""Training, encoding and probing for the model of an IVF-PQ index (Jegou, Douze and Schmid, 2011).

Coarse centroids split the vectors into partitions. Each residual (a vector minus its centroid) is
split into sub-vectors, and each sub-vector is stored as the one-byte index of its nearest codeword.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar, Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.columns import ROW_ID, quoted
from seekframe.functions.arrays import (
    to_binary_array,
    to_byte_matrix,
    to_list_array,
    as_matrix,
    iter_vector_slices,
)
from seekframe.functions.vectors import Metric
from seekframe.operators.kmeans import (
    Clustering,
    TrainingSet,
    nearest_centroid,
    training_set,
    unpack_points,
)
from seekframe.operators.knn import VectorSpace
from seekframe.session import repartition_if_small

PARTITION = "partition_id"
CODES = "codes"

DEFAULT_PARTITIONS = 256
CODEWORDS = 256
CODEBOOK_TOLERANCE = 0.02

_QUERY_BATCH_SIZE = 512

PartitionCount = int | Literal["two_level"] | None


def default_sub_vectors(dimension: int) -> int:
    """Return the smallest number of equal-width sub-vectors with at most 16 elements each."""
    return dimension // max(width for width in range(1, 17) if dimension % width == 0)


def as_points(vectors: np.ndarray, metric: Metric) -> np.ndarray:
    """Convert vectors to float64 for clustering and encoding, L2-normalizing for cosine since it ignores magnitude."""
    points = vectors.astype(np.float64)
    return (
        points / np.sqrt(np.square(points).sum(axis=1, keepdims=True))
        if metric == "cosine"
        else points
    )


def _smallest_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest scores in each row, in ascending order of score."""
    indices = np.argpartition(scores, k - 1, axis=1)[:, :k]
    order = np.argsort(np.take_along_axis(scores, indices, axis=1), axis=1)
    return np.take_along_axis(indices, order, axis=1).astype(np.int32)


@dataclass(frozen=True)
class ProbeStrategy:
    """Selects the centroids to probe. ``reach`` can raise a query's probe count by at most a factor of ``widening``."""

    TYPE: ClassVar[str] = "struct<distance: double, number: int>"

    metric: Metric
    reach: float = 1.0
    widening: float = math.inf

    def best(
        self,
        points: np.ndarray,
        centroids: np.ndarray,
        min_probes: np.ndarray,
        lower_bounds: np.ndarray,
        id_offset: int = 0,
    ) -> pa.Array:
        """Return the centroids to probe for each point, as a list of ``TYPE`` structs.

        Selects all centroids closer than the point's lower bound plus ``min_probes`` more, or all centroids within
        ``reach`` if that set is larger.
        """
        probe_counts = min_probes.astype(np.int64)
        centroid_ids = [np.empty(0, np.int32)]
        distances = [np.empty(0)]
        for start in range(0, len(points), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            distance_matrix = self.distances(points[batch], centroids)
            ranking, mask = self.choose(
                distance_matrix,
                probe_counts[batch],
                lower_bounds[batch],
                len(centroids),
            )
            probe_counts[batch] = mask.sum(axis=1)
            centroid_ids.append(ranking[mask] + id_offset)
            distances.append(np.take_along_axis(distance_matrix, ranking, axis=1)[mask])
        probes = pa.StructArray.from_arrays(
            [np.concatenate(distances), np.concatenate(centroid_ids)],
            ["distance", "number"],
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(probe_counts)).astype(np.int32), probes
        )

    def choose(
        self,
        distances: np.ndarray,
        min_probes: np.ndarray,
        lower_bounds: np.ndarray,
        max_probes: int | np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of each row's smallest ``distances``, and a mask of those that ``best`` selects."""
        num_in_reach = (
            distances < self.reach * np.maximum(distances.min(axis=1, keepdims=True), 0)
        ).sum(axis=1)
        num_in_reach = np.minimum(
            num_in_reach * (self.metric != "dot"),
            self.widening * np.maximum(min_probes, 1),
        )
        probe_counts = np.clip(
            min_probes + (distances < lower_bounds[:, None]).sum(axis=1),
            num_in_reach,
            max_probes,
        ).astype(np.int64)
        ranking = _smallest_k_indices(distances, probe_counts.max())
        return ranking, np.arange(ranking.shape[1]) < probe_counts[:, None]

    def distances(self, points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Compute the point-to-centroid distance matrix in the units of the metric.

        For unit vectors, cosine distance is half the squared Euclidean distance.
        """
        dot_products = points @ centroids.T
        if self.metric == "dot":
            return 1 - dot_products
        squared_l2 = (
            np.square(centroids).sum(axis=1)
            - 2 * dot_products
            + np.square(points).sum(axis=1, keepdims=True)
        )
        return squared_l2 / 2 if self.metric == "cosine" else squared_l2


@dataclass(frozen=True)
class Quantizer:
    """A trained model, sent to every task. Without ``codebooks`` it partitions vectors but does not compress them.

    If ``leaves_per_cell`` is greater than 1, each centroid represents a cell that owns that many partition IDs; see
    ``seekframe.operators.partitioning``.
    """

    metric: Metric
    coarse: Clustering
    codebooks: Clustering | None = None
    leaves_per_cell: int = 1

    @property
    def centroids(self) -> np.ndarray:
        """The coarse centroids, one row per partition."""
        return self.coarse.centroids[0]

    @property
    def dimension(self) -> int:
        """The number of elements per vector."""
        return self.centroids.shape[1]

    @property
    def sub_vectors(self) -> int:
        """The number of bytes per encoded vector, or 0 if vectors are stored uncompressed."""
        return 0 if self.codebooks is None else len(self.codebooks.centroids)

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's partition ID and its residual from that partition's centroid."""
        points = as_points(vectors, self.metric)
        partitions = nearest_centroid(points, self.centroids)
        return partitions, points - self.centroids[partitions]

    def encode(self, vector_col: str) -> Column:
        """Encode valid vectors, or packed ones from a ``TrainingSet``, as structs of ``partition_id`` and ``codes``."""

        def encode_slice(vectors: pa.Array) -> pa.Array:
            is_packed = vectors.type in (pa.binary(), pa.large_binary())
            partitions, residuals = self.split(
                (unpack_points if is_packed else as_matrix)(vectors, self.dimension)
            )
            codes = pa.nulls(len(vectors), pa.binary())
            if self.codebooks is not None:
                codeword_ids = map(
                    nearest_centroid,
                    np.hsplit(residuals, self.sub_vectors),
                    self.codebooks.centroids,
                )
                codes = to_binary_array(
                    np.column_stack(list(codeword_ids)).astype(np.uint8)
                )
            return pa.StructArray.from_arrays(
                [pa.array(partitions, pa.int32()), codes], [PARTITION, CODES]
            )

        def encode_batch(vectors: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    encode_slice(chunk)
                    for chunk in iter_vector_slices(vectors, self.dimension)
                ]
            )

        return F.arrow_udf(encode_batch, f"{PARTITION} int, {CODES} binary")(
            quoted(vector_col)
        )

    def cells_of(self, partitions: pa.Array) -> np.ndarray:
        """Map partition IDs to the indices of the centroids that their codes are relative to."""
        return partitions.to_numpy() // self.leaves_per_cell

    def reconstruct(self, partitions: pa.Array, codes: pa.Array) -> np.ndarray:
        """Reconstruct approximate vectors from index entries as centroid plus codewords."""
        codewords = self.codebooks.centroids[
            np.arange(self.sub_vectors), to_byte_matrix(codes, self.sub_vectors)
        ]
        return self.centroids[self.cells_of(partitions)] + codewords.reshape(
            -1, self.dimension
        )

    def decode(self, partition_col: str = PARTITION, codes_col: str = CODES) -> Column:
        """Return a column of float vectors decoded with ``reconstruct``."""

        def decode_batch(partition_ids: pa.Array, code_bytes: pa.Array) -> pa.Array:
            return to_list_array(
                self.reconstruct(partition_ids, code_bytes).astype(np.float32)
            )

        return F.arrow_udf(decode_batch, "array<float>")(partition_col, codes_col)

    def code_numbers(self, codes_col: str = CODES) -> Column:
        """Convert binary codes to an array of integers from 0 to 255."""
        byte_exprs = (
            f"int(conv(hex(substring({codes_col}, {i + 1}, 1)), 16, 10))"
            for i in range(self.sub_vectors)
        )
        return F.expr(f"if({codes_col} IS NULL, NULL, array({', '.join(byte_exprs)}))")

    def probe(
        self,
        vector_col: str,
        num_probes: Column,
        reach: float = 1.0,
        beyond: Column | None = None,
    ) -> Column:
        """Return the partitions to probe for a valid query vector, nearest first.

        Selects at least ``num_probes`` partitions, including all whose centroid is less than ``reach`` times as far as
        the nearest, so a query between many clusters probes more of them. A query for rows ``beyond`` a distance gets
        ``num_probes`` partitions in addition to all whose centroid is within ``reach`` times that distance.
        """

        def probe_batch(
            vectors: pa.Array, min_probes: pa.Array, lower_bounds: pa.Array
        ) -> pa.Array:
            points = as_points(as_matrix(vectors, self.dimension), self.metric)
            lower_bounds = lower_bounds.to_numpy(zero_copy_only=False)
            probes = strategy.best(
                points,
                self.centroids,
                min_probes.to_numpy(),
                np.maximum(lower_bounds, reach * lower_bounds),
            )
            return pa.ListArray.from_arrays(
                probes.offsets, probes.values.field("number")
            )

        strategy = ProbeStrategy(self.metric, reach)
        lower_bound = (F.lit(None) if beyond is None else beyond).cast("double")
        return F.arrow_udf(probe_batch, "array<int>")(
            quoted(vector_col), num_probes, lower_bound
        )


def train_quantizer(
    rows: DataFrame | TrainingSet,
    space: VectorSpace,
    partitions: int | None = None,
    sub_vectors: int | None = None,
) -> Quantizer:
    """Train a single-level quantizer on all valid vectors.

    ``partitions`` defaults to the square root of the vector count, capped at 256.
    """
    if partitions is not None and partitions < 1:
        raise ValueError(f"partitions must be positive, not {partitions}")
    with (
        nullcontext(rows)
        if isinstance(rows, TrainingSet)
        else _training_set(rows, space, sub_vectors)
    ) as training:
        num_partitions = partitions or min(
            DEFAULT_PARTITIONS, math.isqrt(training.count)
        )
        coarse = training.viewed(partial(as_points, metric=space.metric)).cluster(
            num_partitions
        )
        return _with_codebooks(Quantizer(space.metric, coarse), training, sub_vectors)


def train_codebooks(
    model: Quantizer, rows: DataFrame, space: VectorSpace, sub_vectors: int | None
) -> Quantizer:
    """Return ``model`` with codebooks trained on its residuals, or unchanged if ``sub_vectors`` is ``None``."""
    if sub_vectors is None:
        return model
    with _training_set(rows, space, sub_vectors) as training:
        return _with_codebooks(model, training, sub_vectors)


def cached_training_set(
    rows: DataFrame, space: VectorSpace, sub_vectors: int | None
) -> AbstractContextManager[TrainingSet]:
    """Cache the valid vectors with their row IDs, so that training and encoding share a single read."""
    return _training_set(rows, space, sub_vectors, ROW_ID)


def _training_set(
    rows: DataFrame, space: VectorSpace, sub_vectors: int | None, *extra_cols: str
) -> AbstractContextManager[TrainingSet]:
    if space.metric == "hamming":
        raise ValueError(
            "binary codes have no centroids; they are indexed by their substrings"
        )
    if sub_vectors is not None and (sub_vectors <= 0 or space.dimension % sub_vectors):
        raise ValueError(
            f"{sub_vectors} sub-vectors do not divide a vector of {space.dimension} elements"
        )
    vectors_df = repartition_if_small(
        rows.where(space.usable()).select(ROW_ID, quoted(space.column)), ROW_ID
    )
    return training_set(
        vectors_df.select(quoted(space.column), *extra_cols), space.dimension
    )


def _with_codebooks(
    model: Quantizer, training: TrainingSet, sub_vectors: int | None
) -> Quantizer:
    if sub_vectors is None:
        return model
    with training.transformed(lambda block: model.split(block)[1]) as residuals:
        codebooks = residuals.cluster(
            min(CODEWORDS, training.count), sub_vectors, CODEBOOK_TOLERANCE
        )
    return replace(model, codebooks=codebooks)
