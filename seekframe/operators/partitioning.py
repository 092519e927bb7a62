"""Assign vectors to partitions and route queries to them, using one or two levels of centroids.

With one level, every task holds all centroids and compares each vector with them, which scales to a few thousand.
With two, tasks hold only the centroids of the top-level *cells*. Each cell has its own partitions, called *leaves*,
whose centroids are stored in a table and cogrouped with the cell's vectors. Ten billion vectors then give about 2,200
cells of 2,200 leaves of 2,200 vectors, so a vector is compared with 4,400 of the 4.6 million centroids. If the leaf
table is small enough, it is broadcast instead, which avoids shuffling the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seekframe.columns import ROW_ID, quoted
from seekframe.functions.arrays import as_matrix, position_in_run, mark_run_starts
from seekframe.operators.kmeans import cluster_locally, nearest_centroid
from seekframe.operators.knn import VectorSpace
from seekframe.operators.quantizer import (
    PARTITION,
    ProbeStrategy,
    Quantizer,
    as_points,
    train_codebooks,
    train_quantizer,
)
from seekframe.operators.queries import QueryBatch
from seekframe.operators.skew import SALT, salt_join_inputs
from seekframe.session import fits_broadcast, materialize, repartition_if_small

# Approximate number of training vectors per centroid, sampled by a hash of the row id.
SAMPLE_PER_CENTROID = 64
# Smaller leaves cost more in query shuffling than they save in distance computations.
LEAF_VECTORS = 128
# A skewed cell gets up to this multiple of the average leaf count; beyond that, its leaves grow larger.
MAX_LEAF_SHARES = 4
# Extra cells a query searches, on top of those needed to hold twice its probe count.
SPARE_CELLS = 8
# Maximum factor by which ``reach`` can multiply a query's probe count.
MAX_WIDENING = 16
_DISTANCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Partitioner:
    """Single-level partitioner that uses the partitions of the ``quantizer`` and needs no shuffle."""

    quantizer: Quantizer

    @cached_property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.quantizer.centroids)

    @property
    def span(self) -> int | None:
        """Partitions with the same ``partition_id // span`` are spatially close; ``None`` if no locality is known."""
        return (
            self.quantizer.leaves_per_cell
            if self.quantizer.leaves_per_cell > 1
            else None
        )

    def assign(self, rows: DataFrame, vector: str) -> DataFrame:
        """Add ``partition_id`` and ``codes`` to rows with a ``row_id`` and a valid ``vector``."""
        return (
            rows.withColumn("_entry", self.quantizer.encode(vector))
            .select("*", "_entry.*")
            .drop("_entry")
        )

    def route(
        self,
        queries: QueryBatch,
        num_probes: Column,
        reach: float = 1.0,
        beyond: Column | None = None,
    ) -> DataFrame:
        """Add the list of partitions to probe to valid queries, as ``partition_id``; see ``Quantizer.probe``."""
        return queries.frame.withColumn(
            PARTITION, self.quantizer.probe(queries.vector, num_probes, reach, beyond)
        )


@dataclass(frozen=True)
class TwoLevelPartitioner(Partitioner):
    """Partitioner that subdivides each cell of the ``quantizer`` into leaves.

    Codes are relative to the cell's centroid. ``leaves`` has one row per cell.
    """

    leaves: DataFrame

    @cached_property
    def partitions(self) -> int:
        """The total number of leaves."""
        return self.leaves.selectExpr("sum(leaves)").first()[0]

    @cached_property
    def _shipped(self) -> Broadcast[_LeafCentroids] | None:
        if not fits_broadcast(self.leaves):
            return None
        return self.leaves.sparkSession.sparkContext.broadcast(
            _LeafCentroids.of(self.quantizer, self.leaves.toArrow())
        )

    def assign(self, rows: DataFrame, vector: str) -> DataFrame:
        """See ``Partitioner``."""
        if broadcast_leaves := self._shipped:

            def find_leaves(vectors: pa.Array, cells: pa.Array) -> pa.Array:
                return broadcast_leaves.value.nearest(vectors, cells.to_numpy())

            leaf_id = F.arrow_udf(find_leaves, "int")(quoted(vector), PARTITION)
            return super().assign(rows, vector).withColumn(PARTITION, leaf_id)
        assigned_df = materialize(super().assign(rows, vector))
        return self._per_cell(
            assigned_df,
            [ROW_ID],
            partial(_assign_leaf_partitions, self.quantizer, vector),
            assigned_df.schema,
        )

    def route(
        self,
        queries: QueryBatch,
        num_probes: Column,
        reach: float = 1.0,
        beyond: Column | None = None,
    ) -> DataFrame:
        """See ``Partitioner``. Take candidate leaves from each of a query's nearest cells and keep the closest overall."""
        keys = list(queries.keys)
        null_double = F.lit(None).cast("double")
        min_distance = (
            null_double
            if beyond is None
            else F.nanvl(beyond.cast("double"), null_double)
        )
        probe_args = num_probes.cast("long"), F.greatest(
            min_distance, reach * min_distance
        )
        cells_per_probe = 2 * len(self.quantizer.centroids) / self.partitions
        probing = ProbeStrategy(self.quantizer.metric, reach, MAX_WIDENING)
        if broadcast_leaves := self._shipped:

            def find_leaves(
                vectors: pa.Array, probe_counts: pa.Array, min_distances: pa.Array
            ) -> pa.Array:
                probe_counts = probe_counts.to_numpy()
                min_distances = min_distances.to_numpy(zero_copy_only=False)
                cells = SPARE_CELLS + np.floor(probe_counts * cells_per_probe)
                return broadcast_leaves.value.best(
                    vectors, probing, cells, probe_counts, min_distances
                )

            leaf_ids = F.arrow_udf(find_leaves, "array<int>")(
                quoted(queries.vector), *probe_args
            )
            return materialize(queries.frame.withColumn(PARTITION, leaf_ids))

        queries_df = queries.frame.select(
            *keys, quoted(queries.vector), *probe_args
        ).toDF(*keys, "_vector", "_count", "_floor")
        cells = SPARE_CELLS + F.floor(F.col("_count") * cells_per_probe)
        nearest_cells = self.quantizer.probe("_vector", cells, beyond=F.col("_floor"))
        cell_probes_df = materialize(queries_df.withColumn(PARTITION, nearest_cells))

        shown = [*keys, "_count", "_floor"]
        schema = cell_probes_df.select(
            *shown, F.lit(None).cast(f"array<{ProbeStrategy.TYPE}>").alias("_near")
        ).schema
        select_leaves = partial(_select_nearest_leaves, self.quantizer, probing, shown)
        candidates_df = self._per_cell(
            cell_probes_df.withColumn(PARTITION, F.explode(PARTITION)),
            keys,
            select_leaves,
            schema,
        )
        ranked_df = candidates_df.groupBy(*shown).agg(
            F.expr("sort_array(flatten(collect_list(_near))) AS _near")
        )
        within_reach_sql = (
            "0"
            if self.quantizer.metric == "dot"
            else _count_nearer_sql(f"{reach!r}D * _near[0].distance")
        )
        limit_sql = f"greatest(_count + {_count_nearer_sql('_floor')}, least({within_reach_sql}, {MAX_WIDENING} * _count))"
        selected_df = ranked_df.selectExpr(
            *keys,
            f"slice(_near.number, 1, int(least({limit_sql}, size(_near)))) AS {PARTITION}",
        )
        return materialize(queries.frame.drop(PARTITION).join(selected_df, keys))

    def _per_cell(
        self,
        rows: DataFrame,
        salt_columns: Sequence[str],
        func: Callable[[pa.Table, int, np.ndarray], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Call ``func`` with each cell's rows, id and leaf centroids. Skewed cells are split by salting."""
        empty_table = to_arrow_schema(schema).empty_table()
        dimension = self.quantizer.dimension

        def apply_to_cell(cell_rows: pa.Table, cell: pa.Table) -> pa.Table:
            centroids = np.frombuffer(cell["centroids"][0].as_py()).reshape(
                -1, dimension
            )
            return (
                func(cell_rows.combine_chunks(), cell[PARTITION][0].as_py(), centroids)
                if len(cell_rows)
                else empty_table
            )

        salted_dfs = salt_join_inputs(rows, self.leaves, [PARTITION], salt_columns)
        grouped_rows, grouped_leaves = (
            df.toDF(*df.columns).groupBy(PARTITION, SALT) for df in salted_dfs
        )
        return grouped_rows.cogroup(grouped_leaves).applyInArrow(apply_to_cell, schema)


@dataclass(frozen=True)
class _LeafCentroids:
    """In-memory leaf ``centroids`` of each cell, for use on executors."""

    quantizer: Quantizer
    centroids: list[np.ndarray]

    @classmethod
    def of(cls, quantizer: Quantizer, leaves: pa.Table) -> _LeafCentroids:
        bytes_by_cell = dict(
            zip(leaves[PARTITION].to_pylist(), leaves["centroids"].to_pylist())
        )
        cells = (
            np.frombuffer(bytes_by_cell.get(cell, b""))
            for cell in range(len(quantizer.centroids))
        )
        return cls(
            quantizer, [values.reshape(-1, quantizer.dimension) for values in cells]
        )

    def nearest(self, vectors: pa.Array, cells: np.ndarray) -> pa.Array:
        """Return the id of the nearest leaf within each vector's cell."""
        points = _vectors_to_points(self.quantizer, pa.chunked_array([vectors]))
        leaf_ids = cells * self.quantizer.leaves_per_cell
        for cell, indices in _group_indices_by_value(cells):
            leaf_ids[indices] += nearest_centroid(points[indices], self.centroids[cell])
        return pa.array(leaf_ids, pa.int32())

    def best(
        self,
        vectors: pa.Array,
        probing: ProbeStrategy,
        cells: np.ndarray,
        probe_counts: np.ndarray,
        min_distances: np.ndarray,
    ) -> pa.Array:
        """Return the leaves that ``probing`` selects for each vector. ``cells`` is the number of nearest cells to search."""
        points = _vectors_to_points(self.quantizer, pa.chunked_array([vectors]))
        cell_probes = ProbeStrategy(probing.metric).best(
            points, self.quantizer.centroids, cells, min_distances
        )
        leaf_counts = np.array(
            [len(cell_centroids) for cell_centroids in self.centroids]
        )
        candidate_counts = np.add.reduceat(
            leaf_counts[cell_probes.values.field("number")], cell_probes.offsets[:-1]
        )
        pending = order = np.argsort(-candidate_counts, kind="stable")
        chunks = [pa.array([], pa.list_(pa.int32()))]
        while len(pending):
            batch, pending = np.split(
                pending, [max(1, _DISTANCES_PER_BATCH // candidate_counts[pending[0]])]
            )
            distances, leaf_ids = self._measure(
                points[batch], probing, cell_probes.take(batch), leaf_counts
            )
            ranking, selected = probing.choose(
                distances,
                probe_counts[batch],
                min_distances[batch],
                candidate_counts[batch],
            )
            offsets = np.append(0, np.cumsum(selected.sum(axis=1))).astype(np.int32)
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets, np.take_along_axis(leaf_ids, ranking, axis=1)[selected]
                )
            )
        return pa.concat_arrays(chunks).take(np.argsort(order))

    def _measure(
        self,
        points: np.ndarray,
        probing: ProbeStrategy,
        cell_probes: pa.Array,
        leaf_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distance and leaf id matrices, with one row per point covering the leaves of its probed cells."""
        point_indices = cell_probes.value_parent_indices().to_numpy()
        cells = cell_probes.flatten().field("number").to_numpy()
        offsets = np.cumsum(leaf_counts[cells]) - leaf_counts[cells]
        starts = (
            offsets - offsets[np.arange(len(cells)) - position_in_run(point_indices)]
        )
        distances = np.full((len(points), (starts + leaf_counts[cells]).max()), np.inf)
        leaf_ids = np.zeros(distances.shape, np.int32)
        for cell, indices in _group_indices_by_value(cells):
            leaf_indices = np.arange(leaf_counts[cell])
            positions = (
                point_indices[indices, None],
                starts[indices, None] + leaf_indices,
            )
            distances[positions] = probing.distances(
                points[point_indices[indices]], self.centroids[cell]
            )
            leaf_ids[positions] = cell * self.quantizer.leaves_per_cell + leaf_indices
        return distances, leaf_ids


def _group_indices_by_value(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    return [
        (values[indices[0]], indices)
        for indices in np.split(order, np.flatnonzero(mark_run_starts(values[order])))[
            1:
        ]
    ]


def _count_nearer_sql(bound: str) -> str:
    return f"size(filter(_near, each -> each.distance < {bound}))"


def _vectors_to_points(quantizer: Quantizer, vectors: pa.ChunkedArray) -> np.ndarray:
    return as_points(
        as_matrix(vectors.combine_chunks(), quantizer.dimension), quantizer.metric
    )


def _assign_leaf_partitions(
    quantizer: Quantizer, vector: str, rows: pa.Table, cell: int, centroids: np.ndarray
) -> pa.Table:
    leaf_ids = cell * quantizer.leaves_per_cell + nearest_centroid(
        _vectors_to_points(quantizer, rows[vector]), centroids
    )
    column_index = rows.column_names.index(PARTITION)
    return rows.set_column(
        column_index, PARTITION, pa.array(leaf_ids, pa.int32())
    ).drop_columns(SALT)


def _select_nearest_leaves(
    quantizer: Quantizer,
    probing: ProbeStrategy,
    shown: Sequence[str],
    queries: pa.Table,
    cell: int,
    centroids: np.ndarray,
) -> pa.Table:
    probe_counts = queries["_count"].to_numpy()
    min_distances = queries["_floor"].to_numpy()
    points = _vectors_to_points(quantizer, queries["_vector"])
    first_leaf = cell * quantizer.leaves_per_cell
    return queries.select(shown).append_column(
        "_near",
        probing.best(points, centroids, probe_counts, min_distances, first_leaf),
    )


def _with_sample_key(
    rows: DataFrame, space: VectorSpace, num_vectors: int
) -> DataFrame:
    """Return the valid vectors with a sampling key, ``_lot``, uniformly distributed over ``[0, num_vectors)``."""
    sample_key_sql = f"pmod(xxhash64({ROW_ID}, 'lot'), {num_vectors}) AS _lot"
    return rows.where(space.usable()).selectExpr(
        ROW_ID, quoted(space.column), sample_key_sql
    )


def train_sampled_quantizer(
    rows: DataFrame, space: VectorSpace, num_vectors: int, centroids: int
) -> Quantizer:
    """Train up to a few thousand ``centroids`` on the driver, from a sample of the ``num_vectors`` valid vectors."""
    sample = (
        _with_sample_key(rows, space, num_vectors)
        .where(f"_lot < {SAMPLE_PER_CENTROID * centroids}")
        .toArrow()
        .sort_by(ROW_ID)
    )
    points = as_points(
        as_matrix(sample[space.column].combine_chunks(), space.dimension), space.metric
    )
    return Quantizer(space.metric, cluster_locally(points, centroids))


def train_two_level_partitioner(
    rows: DataFrame, space: VectorSpace, sub_vectors: int | None = None
) -> Partitioner:
    """Train the cells on a sample of the valid vectors, then each cell's leaves in parallel on a larger sample."""
    num_vectors = rows.where(space.usable()).count()
    if not num_vectors:
        return Partitioner(train_quantizer(rows, space, sub_vectors=sub_vectors))
    num_leaves = math.ceil(
        num_vectors
        / max(math.cbrt(num_vectors), min(math.sqrt(num_vectors), LEAF_VECTORS))
    )
    num_cells = math.isqrt(num_leaves)
    sample_size = min(num_vectors, SAMPLE_PER_CENTROID * num_leaves)
    sample_df = materialize(
        repartition_if_small(
            _with_sample_key(rows, space, num_vectors).where(f"_lot < {sample_size}"),
            ROW_ID,
            source=rows,
        )
    )
    quantizer = replace(
        train_sampled_quantizer(sample_df, space, num_vectors, num_cells),
        leaves_per_cell=MAX_LEAF_SHARES * num_cells,
    )

    def train_cell(cell_rows: pa.Table) -> pa.Table:
        target_leaves = max(
            1,
            min(len(cell_rows) * num_leaves // sample_size, quantizer.leaves_per_cell),
        )
        (centroids,) = cluster_locally(
            _vectors_to_points(quantizer, cell_rows.sort_by(ROW_ID)[space.column]),
            target_leaves,
        ).centroids
        return pa.table(
            {
                PARTITION: cell_rows[PARTITION][:1],
                "leaves": [len(centroids)],
                "centroids": [centroids.tobytes()],
            }
        )

    assigned_df = Partitioner(quantizer).assign(sample_df, space.column)
    with_sizes_df = assigned_df.join(
        F.broadcast(assigned_df.groupBy(PARTITION).agg(F.count("*").alias("_size"))),
        PARTITION,
    )
    capped_df = with_sizes_df.where(
        f"_lot / {sample_size} * _size <= {quantizer.leaves_per_cell * sample_size // num_leaves}"
    )
    leaves_df = capped_df.groupBy(PARTITION).applyInArrow(
        train_cell, f"{PARTITION} int, leaves long, centroids binary"
    )
    return TwoLevelPartitioner(
        train_codebooks(quantizer, sample_df, space, sub_vectors),
        materialize(leaves_df),
    )
