"""Exact nearest neighbour search for a single query or a batch of queries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.columns import DISTANCE, ROW_ID, quoted
from seekframe.functions.arrays import as_matrix
from seekframe.functions.vectors import Metric, is_valid_vector, resolve_metric
from seekframe.operators.block_join import find_best_matches
from seekframe.operators.block_search import COST, Pairs, ScoringBlock
from seekframe.operators.distances import HammingBlock, VectorBlock
from seekframe.operators.queries import QueryBatch

NEAREST_FIRST = (DISTANCE, ROW_ID)


@dataclass(frozen=True)
class VectorSpace:
    """A vector column and the distance metric used to search it.

    Attributes:
        column: The column to search: a numeric array, or binary for ``hamming``.
        dimension: Elements per vector, or bytes for ``hamming``.
        metric: See ``seekframe.functions.vectors.distance``.
        decimals: If set, distances are rounded to this many decimals before they are ranked.
    """

    column: str
    dimension: int
    metric: Metric = "l2"
    decimals: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "metric", resolve_metric(self.metric))

    def usable(self, column: str | None = None) -> Column:
        """Return a predicate that is true where ``column`` (default: the search column) holds a valid vector."""
        return is_valid_vector(column or self.column, self.dimension, self.metric)


def nearest_neighbours(
    rows: DataFrame,
    queries: QueryBatch,
    space: VectorSpace,
    tie_break: Sequence[str] = (ROW_ID,),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find the nearest rows for each query.

    The result has the query keys, the ``tie_break`` and ``carry`` columns, ``_distance`` and ``rank``.
    Rows and queries without a valid vector are excluded. Filters are applied before the limit.
    """
    valid_rows = rows.where(space.usable())
    valid_queries = queries.where(space.usable(queries.vector))
    hits = find_best_matches(
        valid_rows, valid_queries, VectorScorer(space, queries.vector), tie_break, carry
    )
    return hits.withColumnRenamed(COST, DISTANCE)


def nearest_by_own_metric(
    rows: DataFrame,
    queries: QueryBatch,
    spaces: Sequence[VectorSpace],
    metric_column: str,
) -> DataFrame:
    """Like ``nearest_neighbours``, but each query selects its metric from ``spaces``. Uses a single scan.

    All spaces must refer to the same numeric vector column.
    """
    scorer = _PerQueryMetricScorer(spaces, queries.vector, metric_column)
    is_valid_query = F.coalesce(
        *(
            F.when(F.col(metric_column) == s.metric, s.usable(queries.vector))
            for s in spaces
        )
    )
    valid_rows = rows.where(is_valid_vector(spaces[0].column, spaces[0].dimension))
    hits = find_best_matches(valid_rows, queries.where(is_valid_query), scorer)
    return hits.withColumnRenamed(COST, DISTANCE)


@dataclass(frozen=True)
class VectorScorer:
    """Scores query-row pairs by the distance between the row's vector and the vector in ``query_column``."""

    space: VectorSpace
    query_column: str

    @property
    def row_columns(self) -> list[str]:
        """The vector column to search."""
        return [self.space.column]

    @property
    def query_columns(self) -> list[str]:
        """The query vector column."""
        return [self.query_column]

    def prepare(self, rows: pa.RecordBatch) -> VectorBlock | HammingBlock:
        """Build a scoring block from the rows' vectors, which must all be valid."""
        space = self.space
        vectors = rows[self.space.column]
        if space.metric == "hamming":
            return HammingBlock(vectors, self.query_column, space.dimension)
        return VectorBlock(
            as_matrix(vectors, space.dimension),
            self.query_column,
            space.metric,
            space.decimals,
        )


@dataclass(frozen=True)
class _PerQueryMetricScorer:
    """Scores each query with the metric named in its ``choice`` column."""

    spaces: Sequence[VectorSpace]
    query_column: str
    choice: str

    @property
    def row_columns(self) -> list[str]:
        return [space.column for space in self.spaces]

    @property
    def query_columns(self) -> list[str]:
        return [self.query_column, self.choice]

    def prepare(self, rows: pa.RecordBatch) -> ScoringBlock:
        blocks = {
            space.metric: VectorScorer(space, self.query_column).prepare(rows)
            for space in self.spaces
        }
        return _PerQueryMetricBlock(self.choice, blocks, len(rows))


@dataclass(frozen=True)
class _PerQueryMetricBlock:
    choice: str
    blocks: Mapping[str, ScoringBlock]
    rows: int

    def estimate(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        costs = np.empty((len(queries), self.rows))
        error = np.empty(len(queries))
        for block, query_mask in self._split(queries):
            costs[query_mask], error[query_mask] = block.estimate(
                queries.filter(query_mask)
            )
        return costs, error

    def settle(
        self, queries: pa.RecordBatch, pairs: Pairs, costs: np.ndarray
    ) -> np.ndarray:
        query_idx, row_idx = pairs
        exact_costs = np.empty(len(costs))
        for block, query_mask in self._split(queries):
            pair_mask = query_mask[query_idx]
            exact_costs[pair_mask] = block.settle(
                queries, (query_idx[pair_mask], row_idx[pair_mask]), costs[pair_mask]
            )
        return exact_costs

    def _split(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[ScoringBlock, np.ndarray]]:
        for metric, block in self.blocks.items():
            yield block, pc.equal(queries[self.choice], metric).to_numpy(
                zero_copy_only=False
            )


@dataclass(frozen=True)
class WithinDistance:
    """Matches rows whose distance from the query is in the range ``[low, high)``.

    A null or NaN bound means unbounded. A row without a valid vector matches only if both ends are unbounded.
    The query vectors must be valid.
    """

    space: VectorSpace
    query_column: str = "query_vector"
    low: str = "min_distance"
    high: str = "max_distance"

    @property
    def row_columns(self) -> list[str]:
        """The vector column to search."""
        return [self.space.column]

    @property
    def query_columns(self) -> list[str]:
        """The query vector column and both bound columns."""
        return [self.query_column, self.low, self.high]

    def bounds(self) -> tuple[Column, Column]:
        """Return the queries' lower and upper bounds, replacing null or NaN with negative or positive infinity."""
        defaults = (self.low, F.lit(-np.inf)), (self.high, F.lit(np.inf))
        return tuple(
            F.coalesce(F.nanvl(F.col(quoted(name)).cast("double"), default), default)
            for name, default in defaults
        )

    def admits(self, queries: pa.RecordBatch, rows: pa.RecordBatch) -> np.ndarray:
        """Return a boolean match mask of shape (queries, rows). Distances near a bound are computed exactly."""
        low, high = (
            queries[name].to_numpy(zero_copy_only=False)
            for name in (self.low, self.high)
        )
        valid_mask = _usable_vector_mask(rows[self.space.column], self.space)
        block = VectorScorer(self.space, self.query_column).prepare(
            rows.select(self.row_columns).filter(valid_mask)
        )
        distances, error = block.estimate(queries)

        def is_out_of_range(margin: np.ndarray) -> np.ndarray:
            return (distances < (low - margin)[:, None]) | (
                distances >= (high + margin)[:, None]
            )

        rejected = is_out_of_range(error)
        query_idx, row_idx = borderline = np.nonzero(
            is_out_of_range(-error) & ~rejected
        )
        exact_distances = block.settle(
            queries, (query_idx, row_idx), distances[borderline]
        )
        rejected[borderline] = (exact_distances < low[query_idx]) | (
            exact_distances >= high[query_idx]
        )

        matches = np.repeat(
            (np.isnan(low) & np.isnan(high))[:, None], len(rows), axis=1
        )
        matches[:, valid_mask] = ~rejected
        return matches

    def admits_pairs(
        self, queries: pa.RecordBatch, rows: pa.RecordBatch, pairs: Pairs
    ) -> np.ndarray:
        """Return a boolean match mask for ``pairs``. Distances are computed only for queries that have a bound."""
        query_idx, row_idx = pairs
        low, high = (
            queries[name].to_numpy(zero_copy_only=False)[query_idx]
            for name in (self.low, self.high)
        )
        matches = np.isnan(low) & np.isnan(high)
        valid_mask = _usable_vector_mask(rows[self.space.column], self.space)
        to_check = np.flatnonzero(~matches & valid_mask[row_idx])
        block = VectorScorer(self.space, self.query_column).prepare(
            rows.select(self.row_columns).filter(valid_mask)
        )
        distances = block.measure(
            queries, (query_idx[to_check], np.cumsum(valid_mask)[row_idx[to_check]] - 1)
        )
        matches[to_check] = ~(
            (distances < low[to_check]) | (distances >= high[to_check])
        )
        return matches


def get_distance_range(queries: QueryBatch) -> WithinDistance | None:
    """Return the queries' distance range condition, if any."""
    return next(
        (
            condition
            for condition in queries.conditions
            if isinstance(condition, WithinDistance)
        ),
        None,
    )


def _usable_vector_mask(vectors: pa.Array, space: VectorSpace) -> np.ndarray:
    """Return a mask of valid vectors; the executor-side equivalent of ``VectorSpace.usable``."""
    lengths = (
        pc.binary_length(vectors)
        if space.metric == "hamming"
        else pc.list_value_length(vectors)
    )
    valid_mask = lengths.fill_null(-1).to_numpy() == space.dimension
    if space.metric != "hamming":
        matrix = as_matrix(vectors.filter(valid_mask), space.dimension)
        has_valid_norm = space.metric != "cosine" or matrix.any(axis=1)
        valid_mask[np.flatnonzero(valid_mask)] = (
            np.isfinite(matrix).all(axis=1) & has_valid_norm
        )
    return valid_mask
