"""Exact k-NN join of many queries with many rows, using geometric bounds to prune distance computations.

Rows are partitioned into cells around centroids. An initial search of a query's nearest cells gives an upper bound on
the distance to its neighbours, unless its distance range already provides one. Only cells within that bound are then
searched. By the triangle inequality, no row of a cell is closer than the distance to its centroid minus its radius. Nor
is it closer than the hyperplane bisecting that centroid and the query's nearest centroid, a bound unaffected by outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.columns import DISTANCE, RANK, ROW_ID, quoted
from seekframe.functions.arrays import as_matrix
from seekframe.operators.ann import restrict_to_partitions
from seekframe.operators.knn import VectorSpace, get_distance_range, nearest_neighbours
from seekframe.operators.partitioning import Partitioner, train_sampled_quantizer
from seekframe.operators.quantizer import PARTITION, Quantizer, as_points
from seekframe.operators.queries import QueryBatch
from seekframe.operators.skew import filter_by_keys
from seekframe.session import estimated_bytes, materialize

# Below this size, a brute-force search is faster than partitioning the rows into cells.
PRUNE_ABOVE_BYTES = 32 * 1024 * 1024
MIN_CELLS, MAX_CELLS = 8, 2048
# The cell count is chosen so that each cell gets this many rows and queries from a typical group.
ROWS_PER_CELL, QUERIES_PER_CELL = 1024, 4
# Use brute force for groups with fewer rows per cell, and for queries that need more than this fraction of the rows.
MIN_ROWS_PER_CELL = 64
MAX_SHARE = 0.6

_QUERIES_AT_ONCE = 512
# Tolerance well above the relative rounding error of any bound.
_SLACK = 1e-10


@dataclass(frozen=True)
class PairCountingFilter:
    """A filter that accepts every query-row pair and counts the evaluated pairs in an accumulator."""

    tally: Accumulator
    row_columns: Sequence[str] = ()
    query_columns: Sequence[str] = ()

    def admits(self, queries: pa.RecordBatch, rows: pa.RecordBatch) -> np.ndarray:
        """Count the pairs and return an all-true mask."""
        self.tally.add(len(queries) * len(rows))
        return np.ones((len(queries), len(rows)), bool)


def _squared_distance_bounds(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the squared distances, each of shape (points, centroids)."""
    squared_norms = np.square(points).sum(axis=1, keepdims=True) + np.square(
        centroids
    ).sum(axis=1)
    squared_distances = squared_norms - 2 * points @ centroids.T
    return (
        np.maximum(squared_distances - _SLACK * squared_norms, 0),
        squared_distances + _SLACK * squared_norms,
    )


@dataclass(frozen=True)
class Cells:
    """Cell centroids, with each cell's radius (Euclidean distance to its farthest row) and fraction of all rows."""

    quantizer: Quantizer
    radii: np.ndarray
    shares: np.ndarray

    def touching(
        self, points: np.ndarray, inner_radius: np.ndarray, outer_radius: np.ndarray
    ) -> np.ndarray:
        """Return a (points, cells) mask of cells that may hold a row between two Euclidean radii, given as column vectors."""
        centroids = self.quantizer.centroids
        inner_radius = inner_radius * (1 - _SLACK)
        outer_radius = outer_radius * (1 + _SLACK)
        lower_sq, upper_sq = _squared_distance_bounds(points, centroids)
        centroid_distances = np.sqrt(
            _squared_distance_bounds(centroids[upper_sq.argmin(axis=1)], centroids)[1]
        )
        with np.errstate(invalid="ignore", over="ignore"):
            beyond_plane = lower_sq - upper_sq.min(
                axis=1, keepdims=True
            ) > outer_radius * (2 * centroid_distances + _SLACK * outer_radius)
        return ~(
            beyond_plane
            | (np.sqrt(lower_sq) - self.radii > outer_radius)
            | (np.sqrt(upper_sq) + self.radii < inner_radius)
        )

    def needed(self, vector: str, low: Column, high: Column, margin: float) -> Column:
        """Return the cells that may hold a row at distance ``low`` to ``high``, within ``margin``; null if too many do."""
        metric_scale = 2 if self.quantizer.metric == "cosine" else 1

        def to_euclidean(distances: np.ndarray) -> np.ndarray:
            return np.sqrt(metric_scale) * np.sqrt(np.maximum(distances, 0))[:, None]

        def route(vectors: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
            points = as_points(
                as_matrix(vectors, self.quantizer.dimension), self.quantizer.metric
            )
            inner_radius = to_euclidean(lows.to_numpy() - margin)
            outer_radius = to_euclidean(highs.to_numpy() + margin)
            chunks = [pa.array([], pa.list_(pa.int32()))]
            for start in range(0, len(points), _QUERIES_AT_ONCE):
                cell_mask = self.touching(
                    *(
                        array[start : start + _QUERIES_AT_ONCE]
                        for array in (points, inner_radius, outer_radius)
                    )
                )
                cell_mask[needs_full_scan := cell_mask @ self.shares > MAX_SHARE] = (
                    False
                )
                offsets = np.append(0, np.cumsum(cell_mask.sum(axis=1)))
                cells = np.nonzero(cell_mask)[1].astype(np.int32)
                chunks.append(
                    pa.ListArray.from_arrays(
                        offsets.astype(np.int32), cells, mask=pa.array(needs_full_scan)
                    )
                )
            return pa.concat_arrays(chunks)

        return F.arrow_udf(route, "array<int>")(quoted(vector), low, high)


def pruned_neighbours(
    rows: DataFrame, queries: QueryBatch, space: VectorSpace, cells: int | None = None
) -> DataFrame:
    """Return exactly the result of ``nearest_neighbours``, at a fraction of the cost when the vectors are clustered.

    By default the number of ``cells`` is derived from the sizes of both inputs. Falls back to brute force if either
    input is small or the metric is neither ``l2`` nor ``cosine``.
    """
    if space.metric not in ("l2", "cosine") or (
        cells is None and estimated_bytes(rows) < PRUNE_ABOVE_BYTES
    ):
        return nearest_neighbours(rows, queries, space)
    rows = rows.where(space.usable())
    queries = queries.where(space.usable(queries.vector))
    sizes_df = _group_sizes(rows, queries)
    cells = cells or _choose_cell_count(sizes_df)
    large_groups_df = sizes_df.where(f"_rows >= {cells * MIN_ROWS_PER_CELL}")
    num_rows = cells and large_groups_df.selectExpr("sum(_rows)").first()[0]
    if not num_rows:
        return nearest_neighbours(rows, queries, space)

    eligible_rows = rows
    eligible_queries = queries.frame
    if queries.within:
        group_keys_df = large_groups_df.selectExpr(
            f"_group AS {quoted(queries.within)}"
        )
        eligible_rows = filter_by_keys(eligible_rows, group_keys_df, "left_semi")
        eligible_queries = filter_by_keys(
            eligible_queries, group_keys_df, "left_semi", queries.keys
        )
    assigned_df, cell_stats = _assign_cells(
        eligible_rows,
        queries,
        space,
        train_sampled_quantizer(eligible_rows, space, num_rows, cells),
    )
    routed_df = _route_queries(
        assigned_df, cell_stats, replace(queries, frame=eligible_queries), space
    )
    unrouted_df = materialize(
        queries.frame.join(routed_df, list(queries.keys), "left_anti")
    )
    pruned_df = nearest_neighbours(
        *restrict_to_partitions(assigned_df, replace(queries, frame=routed_df)), space
    )
    return pruned_df.unionByName(
        nearest_neighbours(
            rows, replace(queries, frame=unrouted_df, large=False), space
        )
    )


def _group_sizes(rows: DataFrame, queries: QueryBatch) -> DataFrame:
    """Count the ``_rows`` and ``_queries`` of each ``_group`` that has both."""
    group_sql = f"{quoted(queries.within) if queries.within else 0} AS _group"
    combined_df = (
        rows.selectExpr(group_sql, "true AS is_row")
        .union(queries.frame.selectExpr(group_sql, "false"))
        .dropna()
    )
    counts = F.expr("count_if(is_row) AS _rows"), F.expr(
        "count_if(NOT is_row) AS _queries"
    )
    return materialize(
        combined_df.groupBy("_group").agg(*counts).where("_rows > 0 AND _queries > 0")
    )


def _choose_cell_count(sizes_df: DataFrame) -> int:
    """Return the mean target cell count per group, weighted by query-row pairs; 0 if that is too few for pruning."""
    target_cells_sql = f"least(_rows / {ROWS_PER_CELL}, _queries / {QUERIES_PER_CELL})"
    pair_count_sql = "double(_rows) * _queries"
    cells = int(
        sizes_df.selectExpr(
            f"sum({target_cells_sql} * {pair_count_sql}) / sum({pair_count_sql})"
        ).first()[0]
        or 0
    )
    return min(cells, MAX_CELLS) if cells >= MIN_CELLS else 0


def _assign_cells(
    rows: DataFrame, queries: QueryBatch, space: VectorSpace, quantizer: Quantizer
) -> tuple[DataFrame, Cells]:
    """Materialize each row's cell with the columns the queries need, and compute cell statistics over all rows."""

    def assign_cell(vectors: pa.Array) -> pa.Array:
        cells, residuals = quantizer.split(as_matrix(vectors, space.dimension))
        residual_norms = np.linalg.norm(residuals, axis=1)
        return pa.StructArray.from_arrays(
            [cells.astype(np.int32), residual_norms], [PARTITION, "_off"]
        )

    required_columns = map(
        quoted, dict.fromkeys([ROW_ID, space.column, *queries.row_columns])
    )
    assignment = F.arrow_udf(assign_cell, f"{PARTITION} int, _off double")(
        quoted(space.column)
    )
    assigned_df = materialize(
        rows.withColumn("_place", assignment)
        .select(*required_columns, "_place.*")
        .sortWithinPartitions(PARTITION)
    )
    radii, counts = np.zeros((2, len(quantizer.centroids)))
    for cell, radius, count in (
        assigned_df.groupBy(PARTITION).agg(F.max("_off"), F.count("*")).collect()
    ):
        radii[cell], counts[cell] = radius * (1 + _SLACK), count
    return assigned_df, Cells(quantizer, radii, counts / counts.sum())


def _route_queries(
    assigned_df: DataFrame, cells: Cells, queries: QueryBatch, space: VectorSpace
) -> DataFrame:
    """Return the queries that benefit from pruning, each with the list of cells that may hold its neighbours."""
    distance_range = get_distance_range(queries)
    queries_df = queries.frame
    low, high = (
        distance_range.bounds() if distance_range else (F.lit(-np.inf), F.lit(np.inf))
    )
    if queries.limit is not None:
        initial_probes_df = Partitioner(cells.quantizer).route(
            queries, 1 + F.ceil(queries.limits() / MIN_ROWS_PER_CELL)
        )
        initial_hits_df = nearest_neighbours(
            *restrict_to_partitions(
                assigned_df, replace(queries, frame=materialize(initial_probes_df))
            ),
            space,
        )
        upper_bounds_df = initial_hits_df.select(
            *queries.keys, F.col(RANK).alias("_last"), F.col(DISTANCE).alias("_reach")
        )
        queries_df = queries_df.withColumn("_last", queries.limits()).join(
            upper_bounds_df, [*queries.keys, "_last"], "left"
        )
        high = F.least(high, "_reach")
    margin = _SLACK * (space.metric == "cosine") + (
        0 if space.decimals is None else 10.0**-space.decimals
    )
    routed_df = queries_df.withColumn(
        PARTITION, cells.needed(queries.vector, low, high, margin)
    ).drop("_last", "_reach")
    return materialize(routed_df).where(f"{PARTITION} IS NOT NULL")
