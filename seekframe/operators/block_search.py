"""Per-task logic of ``block_join``: top-k search over a stream of rows for a bounded set of queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seekframe.functions.arrays import position_in_run

COST = "_cost"
LIMIT = "_limit"
NO_LIMIT = np.iinfo(np.int64).max

# Parallel arrays of query indices and row indices.
Pairs = tuple[np.ndarray, np.ndarray]

# A tile is the part of a block that is scored as one matrix.
TILE_PAIRS = 1 << 20
# Approximate maximum size of a prepared block, regardless of row width.
BLOCK_BYTES = 10 * 1024 * 1024
TRIM_AFTER_HITS = 100_000


class PairReader(Protocol):
    """Declares the columns needed to evaluate query-row pairs."""

    @property
    def row_columns(self) -> Sequence[str]:
        """Columns required from the rows."""

    @property
    def query_columns(self) -> Sequence[str]:
        """Columns required from the queries."""


class PairCondition(PairReader, Protocol):
    """A filter on the rows a query may return, applied before the limit."""

    def admits(self, queries: pa.RecordBatch, rows: pa.RecordBatch) -> np.ndarray:
        """Return a boolean mask of shape (queries, rows)."""

    def admits_pairs(
        self, queries: pa.RecordBatch, rows: pa.RecordBatch, pairs: Pairs
    ) -> np.ndarray:
        """Return a boolean mask for the given ``pairs`` only. Required for text search."""


class ScoringBlock(Protocol):
    """A block of rows prepared for scoring against any queries. Lower cost is better; infinity means no match."""

    def estimate(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return an approximate cost matrix of shape (queries, rows) and an error bound for each query."""

    def settle(
        self, queries: pa.RecordBatch, pairs: Pairs, costs: np.ndarray
    ) -> np.ndarray:
        """Return the exact costs of a small set of ``pairs``, given their estimated ``costs``."""


@runtime_checkable
class SparseBlock(Protocol):
    """A block in which each query matches only some rows, so no dense cost matrix is built."""

    def matches(
        self,
        queries: pa.RecordBatch,
        cutoffs: np.ndarray | None = None,
        limits: np.ndarray | None = None,
    ) -> Iterator[tuple[Pairs, np.ndarray]]:
        """Yield matching pairs and their exact costs in chunks of whole queries, each sorted by query and then row.

        A pair may be omitted if its cost exceeds the query's cutoff, or if at least ``limit`` of its pairs cost less.
        """


class Scorer(PairReader, Protocol):
    """Computes the cost of query-row pairs."""

    def prepare(self, rows: pa.RecordBatch) -> ScoringBlock | SparseBlock:
        """Preprocess ``rows`` once for all queries."""


@dataclass(frozen=True)
class BlockSearch:
    """A top-k search, including the query and row columns to return with each hit."""

    scorer: Scorer
    conditions: Sequence[PairCondition]
    within: str | None
    query_columns: Sequence[str]
    row_columns: Sequence[str]
    tie_break: Sequence[str]

    def run(
        self, query_table: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top-k rows from ``batches``, with their ``_cost``."""
        if not len(query_table):
            return
        queries = query_table.combine_chunks().to_batches()[0]
        top_k = _TopKAccumulator(queries[LIMIT].to_numpy(), self.tie_break)
        for query_ids, rows in self._blocks(queries, batches):
            block = self.scorer.prepare(rows)
            find_candidates = (
                self._sparse_contenders
                if isinstance(block, SparseBlock)
                else self._dense_contenders
            )
            for hits in find_candidates(
                queries.take(query_ids), query_ids, rows, block, top_k
            ):
                top_k.add(hits)
                if top_k.is_unlimited:
                    yield from self._describe(queries, top_k.drain())
        yield from self._describe(queries, top_k.drain())

    def _blocks(
        self, queries: pa.RecordBatch, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        """For each batch and group, yield the group's query indices and its rows in tie-break order."""
        query_groups = self._groups_of(queries)
        query_ids = np.arange(len(queries))
        if pa.types.is_list(query_groups.type):
            query_groups, query_ids = (
                query_groups.flatten(),
                pc.list_parent_indices(query_groups).to_numpy(),
            )
        queries_by_group = pa.table(
            {"group": query_groups, "number": query_ids}
        ).drop_null()
        queries_by_group = queries_by_group.group_by(
            "group", use_threads=False
        ).aggregate([("number", "list")])
        for batch in batches:
            group_ids = pc.index_in(
                self._groups_of(batch), value_set=queries_by_group["group"]
            )
            sort_keys = batch.select(self.tie_break).add_column(0, "_group", group_ids)
            # Rows whose group has no queries get a null group index, which sorts last.
            order = pc.sort_indices(
                sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
            )
            order = order[: len(batch) - group_ids.null_count]
            block_size = max(1, BLOCK_BYTES * len(batch) // max(batch.nbytes, 1))
            for indices in (
                order.slice(offset, block_size)
                for offset in range(0, len(order), block_size)
            ):
                rows = batch.take(indices)
                for group_id, start, size in zip(
                    *np.unique(
                        group_ids.take(indices), return_index=True, return_counts=True
                    )
                ):
                    yield queries_by_group["number_list"][
                        group_id
                    ].values.to_numpy(), rows.slice(start, size)

    def _groups_of(self, batch: pa.RecordBatch) -> pa.Array:
        return batch[self.within] if self.within else pa.repeat(0, len(batch))

    def _sparse_contenders(
        self,
        queries: pa.RecordBatch,
        query_ids: np.ndarray,
        rows: pa.RecordBatch,
        block: SparseBlock,
        top_k: _TopKAccumulator,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top-k candidates from a sparse block."""
        limits = None if self.conditions else top_k.limits[query_ids]
        for (query_idx, row_idx), costs in block.matches(
            queries, top_k.cutoffs[query_ids], limits
        ):
            selected = np.flatnonzero(costs <= top_k.cutoffs[query_ids[query_idx]])
            for condition in self.conditions:
                selected = selected[
                    condition.admits_pairs(
                        queries, rows, (query_idx[selected], row_idx[selected])
                    )
                ]
            selected = selected[np.lexsort((costs[selected], query_idx[selected]))]
            selected = selected[
                position_in_run(query_idx[selected])
                < top_k.limits[query_ids[query_idx[selected]]]
            ]
            yield self._as_hits(
                rows, row_idx[selected], costs[selected], query_ids[query_idx[selected]]
            )

    def _dense_contenders(
        self,
        queries: pa.RecordBatch,
        query_ids: np.ndarray,
        rows: pa.RecordBatch,
        block: ScoringBlock,
        top_k: _TopKAccumulator,
    ) -> Iterator[pa.RecordBatch]:
        step = max(1, TILE_PAIRS // len(rows))
        for start in range(0, len(query_ids), step):
            yield self._best_of_tile(
                queries.slice(start, step),
                query_ids[start : start + step],
                rows,
                block,
                top_k,
            )

    def _best_of_tile(
        self,
        queries: pa.RecordBatch,
        query_ids: np.ndarray,
        rows: pa.RecordBatch,
        block: ScoringBlock,
        top_k: _TopKAccumulator,
    ) -> pa.RecordBatch:
        """Return the top-k candidates from one tile, with their exact costs."""
        costs, error_bound = block.estimate(queries)
        if self.conditions:
            filter_mask = np.logical_and.reduce(
                [condition.admits(queries, rows) for condition in self.conditions]
            )
            costs = np.where(filter_mask, costs, np.inf)
        limits = top_k.limits[query_ids]
        cutoffs = top_k.cutoffs[query_ids]
        kth = limits.max() - 1
        if kth < len(rows):
            top_k.cutoffs[query_ids] = cutoffs = np.minimum(
                cutoffs, np.partition(costs, kth, axis=1)[:, kth] + error_bound
            )
        cutoffs = np.minimum(cutoffs + error_bound, np.finfo(costs.dtype).max).astype(
            costs.dtype
        )
        flat_idx = np.flatnonzero(costs <= cutoffs[:, None])
        query_idx = flat_idx // len(rows)
        row_idx = flat_idx - query_idx * len(rows)
        exact_costs = block.settle(
            queries, (query_idx, row_idx), costs.ravel()[flat_idx]
        )
        # Among duplicates with equal cost, only the first k in tie-break order can reach the top k.
        selected = np.flatnonzero(position_in_run(query_idx, exact_costs) <= kth)
        return self._as_hits(
            rows,
            row_idx[selected],
            exact_costs[selected],
            query_ids[query_idx[selected]],
        )

    def _as_hits(
        self,
        rows: pa.RecordBatch,
        row_idx: np.ndarray,
        costs: np.ndarray,
        query: np.ndarray,
    ) -> pa.RecordBatch:
        hits = (
            rows.select(self.row_columns)
            .take(row_idx)
            .append_column(COST, pa.array(costs))
        )
        return hits.append_column("_query", pa.array(query))

    def _describe(
        self, queries: pa.RecordBatch, hit_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for hits in hit_batches:
            query_data = queries.select(self.query_columns).take(hits["_query"])
            row_data = hits.drop_columns("_query")
            yield pa.RecordBatch.from_arrays(
                query_data.columns + row_data.columns,
                query_data.schema.names + row_data.schema.names,
            )


class _TopKAccumulator:
    """Tracks each query's top-k hits within one task, and the cost cutoff that new candidates must meet."""

    def __init__(self, limits: np.ndarray, tie_break: Sequence[str]):
        self.limits = limits
        self.cutoffs = np.full(len(limits), np.inf)
        self.is_unlimited = limits.min() == NO_LIMIT
        self._order = [(name, "ascending") for name in ("_query", COST, *tie_break)]
        self._hits: list[pa.RecordBatch] = []
        self._room = TRIM_AFTER_HITS

    def add(self, hits: pa.RecordBatch) -> None:
        """Buffer candidate hits, trimming to the top k per query whenever the buffer fills up."""
        if len(hits):
            self._hits.append(hits)
            self._room -= len(hits)
        if self._room <= 0:
            self._hits = self.drain()
            self._room = max(TRIM_AFTER_HITS, sum(map(len, self._hits)))

    def drain(self) -> list[pa.RecordBatch]:
        """Return the top-k hits per query, update the cutoffs and clear the buffer."""
        if not self._hits:
            return []
        hits, self._hits = pa.concat_batches(self._hits).sort_by(self._order), []
        query_ids = hits["_query"].to_numpy()
        remaining_slots = self.limits[query_ids] - position_in_run(query_ids)
        self.cutoffs[query_ids[remaining_slots == 1]] = hits[COST].to_numpy()[
            remaining_slots == 1
        ]
        return [hits.filter(remaining_slots > 0)]
