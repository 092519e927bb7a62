"""Fluent API for searching a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import RANK, ROW_ID, quoted, require_columns
from seekframe.errors import NotFoundError, SchemaError
from seekframe.functions.arrays import to_list_array
from seekframe.functions.vectors import resolve_metric
from seekframe.indexes.catalog import IndexCatalog
from seekframe.indexes.hamming import HammingIndex
from seekframe.indexes.text import TextIndex
from seekframe.indexes.vector import INDEXED, VectorIndex
from seekframe.operators.ann import DEFAULT_PROBES
from seekframe.operators.bm25 import phrase_search, text_search
from seekframe.operators.hybrid import fuse_rankings
from seekframe.operators.knn import VectorSpace, WithinDistance, nearest_neighbours
from seekframe.operators.lookup import with_columns
from seekframe.operators.postings import ScannedText, TextSource
from seekframe.operators.queries import DEFAULT_LIMIT, QueryBatch
from seekframe.operators.ranking import split_into_batches, with_batch_columns
from seekframe.operators.rerank import Reranker
from seekframe.plans.indexed_filters import filter_rows
from seekframe.sources.schema import vector_dimensions
from seekframe.sources.snapshot import Snapshot
from seekframe.sources.store import RowStore

QueryType = Literal["auto", "vector", "fts", "hybrid"]
QueryVectors = (
    Sequence[float]
    | Sequence[Sequence[float]]
    | np.ndarray
    | pa.Array
    | pa.ChunkedArray
    | bytes
)

# The leading underscores avoid collisions with the table's own columns.
QUERY_INDEX = "_query_index"
HIT_RANK = "_rank"
# The selected columns of a row as one struct, or null if the row fails a post-filter.
_OUTPUT_STRUCT = "_shown"


@dataclass(frozen=True)
class Search:
    """An immutable search builder. Each builder method returns an updated copy, and ``to_df`` runs the search.

    With neither vector nor text it is a scan. With both it is a hybrid search, unless its type is
    ``vector``. Hits always include ``_rank`` and their ``_distance``, ``_score`` or
    ``_relevance_score``, regardless of the selected columns.
    """

    store: RowStore
    query_type: QueryType = "auto"
    _columns: Sequence[str] | None = None
    _with_row_id: bool = False
    _where: str | None = None
    _prefilter: bool = True
    _limit: int = 0
    _vectors: np.ndarray | bytes | None = None
    _vector_column: str | None = None
    _metric: str | None = None
    _decimals: int | None = None
    _range: tuple[float | None, float | None] | None = None
    _use_index: bool = True
    _probes: int = 0
    _refine_factor: int = 0
    _text: str | None = None
    _text_columns: Sequence[str] | None = None
    _phrase: bool = False
    _reranker: Reranker | None = None

    def __post_init__(self) -> None:
        if self.query_type not in get_args(QueryType):
            raise ValueError(
                f"query_type must be one of {get_args(QueryType)}, not {self.query_type!r}"
            )
        if self.query_type == "fts" and self._vectors is not None:
            raise ValueError("a full-text search takes no vector")

    def select(self, columns: Sequence[str]) -> Search:
        """Select the output columns, in the given order."""
        require_columns(columns, self.store.snapshot().row_schema.names)
        return replace(self, _columns=list(columns))

    def with_row_id(self, enabled: bool = True) -> Search:
        """Include ``row_id`` in the output."""
        return replace(self, _with_row_id=enabled)

    def where(self, predicate: str, prefilter: bool = True) -> Search:
        """Filter rows by an SQL predicate, before top-k selection if ``prefilter`` is true and after it otherwise."""
        return replace(self, _where=predicate, _prefilter=prefilter)

    def limit(self, rows: int) -> Search:
        """Return at most this many rows. 0 means no limit for a scan and 10 for a search."""
        if rows < 0:
            raise ValueError(f"a limit may not be negative, as {rows} is")
        return replace(self, _limit=rows)

    def vector(self, vectors: QueryVectors, column: str | None = None) -> Search:
        """Search ``column`` for nearest neighbours. Defaults to the only vector column with the query's dimension.

        A matrix runs one query per row, identified by ``_query_index``. ``bytes`` are treated as a
        binary code and compared by Hamming distance.
        """
        schema = self.store.snapshot().schema
        if isinstance(vectors, bytes):
            require_columns([column], schema.names)
            return replace(
                self, _vectors=vectors, _vector_column=column, _metric="hamming"
            )
        values = np.asarray(
            vectors.to_pylist()
            if isinstance(vectors, pa.Array | pa.ChunkedArray)
            else vectors
        )
        if (
            values.ndim not in (1, 2)
            or values.dtype.kind not in "fiu"
            or not np.isfinite(values).all()
        ):
            raise SchemaError("a query must be a vector or a matrix of finite numbers")
        dimensions = vector_dimensions(schema)
        matching_columns = [
            name
            for name, length in dimensions.items()
            if length == values.shape[-1] and column in (None, name)
        ]
        if len(matching_columns) != 1:
            raise SchemaError(
                f"a query of {values.shape[-1]} elements must fit exactly one of {dimensions}"
            )
        return replace(
            self, _vectors=values.astype(np.float32), _vector_column=matching_columns[0]
        )

    def metric(self, name: str | None, decimals: int | None = None) -> Search:
        """Override the distance metric (by default the index's, or ``l2``), optionally rounding to ``decimals``."""
        return replace(self, _metric=resolve_metric(name), _decimals=decimals)

    def distance_range(
        self, low: float | None = None, high: float | None = None
    ) -> Search:
        """Keep rows with low <= distance < high, using exact distances. ``None`` or NaN means unbounded."""
        return replace(self, _range=(low, high))

    def probes(self, num_partitions: int) -> Search:
        """Set the number of vector index partitions to probe; 0 uses the default of 20."""
        return replace(self, _probes=num_partitions)

    def refine_factor(self, factor: int) -> Search:
        """Fetch ``factor`` times the limit from the vector index and rerank these candidates by exact distance."""
        return replace(self, _refine_factor=factor)

    def exact(self) -> Search:
        """Use brute-force search, even if the column has a vector index."""
        return replace(self, _use_index=False)

    def text(
        self, query: str, columns: Sequence[str] | None = None, phrase: bool = False
    ) -> Search:
        """Rank rows by BM25, matching any token of ``query``, or all of them as a ``phrase``.

        By default the table's only text index is searched. ``columns`` without an index are scanned.
        """
        return replace(
            self, _text=query, _text_columns=columns and list(columns), _phrase=phrase
        )

    def rerank(self, reranker: Reranker) -> Search:
        """Order the hits with ``reranker``. Hybrid searches default to reciprocal rank fusion."""
        return replace(self, _reranker=reranker)

    def to_df(self) -> DataFrame:
        """Return the result from the table's latest version. A scan with a limit returns the lowest row ids."""
        snapshot = self.store.snapshot()
        if self._is_scan():
            return self._scan(snapshot).select(*self._shown(snapshot))
        return self._described_hits(snapshot).orderBy(*self._order())

    def to_batches(self, batch_size: int) -> DataFrame:
        """Return the result with ``batch_no`` and ``batch_pos``, batched by rank or, for a scan, by row id."""
        snapshot = self.store.snapshot()
        if self._is_scan():
            output_columns = self._shown(snapshot)
            rows = self._scan(snapshot).select(
                *dict.fromkeys([*output_columns, quoted(ROW_ID)])
            )
            return split_into_batches(rows, batch_size, [ROW_ID]).select(
                *output_columns, "batch_no", "batch_pos"
            )
        hits = self._described_hits(snapshot)
        if self._order() == [HIT_RANK] and self._prefilter:
            return with_batch_columns(hits, batch_size, HIT_RANK)
        return split_into_batches(hits, batch_size, self._order())

    def hits(self) -> DataFrame:
        """Return only ``_query_index``, ``row_id``, ``rank`` and the scores, before any post-filter is applied."""
        return self._hits(self.store.snapshot())

    def explain(self, verbose: bool = False) -> None:
        """Print the Spark query plan for the result."""
        self.to_df().explain("extended" if verbose else "formatted")

    def _is_scan(self) -> bool:
        return (
            self.query_type == "auto" and self._vectors is None and self._text is None
        )

    def _query_count(self) -> int:
        return len(self._vectors) if np.ndim(self._vectors) == 2 else 1

    def _order(self) -> list[str]:
        return [QUERY_INDEX, HIT_RANK] if np.ndim(self._vectors) == 2 else [HIT_RANK]

    def _shown(self, snapshot: Snapshot) -> list[str]:
        names = snapshot.schema.names if self._columns is None else self._columns
        return list(
            map(quoted, dict.fromkeys([*names, ROW_ID] if self._with_row_id else names))
        )

    def _scan(self, snapshot: Snapshot) -> DataFrame:
        rows = filter_rows(self.store, snapshot, self._where)
        return rows.orderBy(ROW_ID).limit(self._limit) if self._limit else rows

    def _described_hits(self, snapshot: Snapshot) -> DataFrame:
        def add_output_struct(rows: DataFrame) -> DataFrame:
            post_filter = self._where if self._where and not self._prefilter else "true"
            return rows.withColumn(
                _OUTPUT_STRUCT,
                F.when(
                    F.expr(post_filter), F.struct(*self._shown(snapshot) or [ROW_ID])
                ),
            )

        hits = self._hits(snapshot, add_output_struct).withColumnRenamed(RANK, HIT_RANK)
        if _OUTPUT_STRUCT not in hits.columns:
            hits = with_columns(
                hits,
                lambda row_ids: add_output_struct(
                    self.store.rows_near(snapshot, row_ids)
                ),
                [_OUTPUT_STRUCT],
            )
        score_columns = [
            name
            for name in hits.columns
            if name not in (QUERY_INDEX, ROW_ID, HIT_RANK, _OUTPUT_STRUCT)
        ]
        output_columns = [f"{_OUTPUT_STRUCT}.{name}" for name in self._shown(snapshot)]
        return hits.where(f"{_OUTPUT_STRUCT} IS NOT NULL").select(
            *output_columns, *score_columns, *self._order()
        )

    def _hits(
        self,
        snapshot: Snapshot,
        add_output_struct: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the hits. A plain exact search reads every row anyway, so it also carries the output struct."""
        use_vector = self._vectors is not None
        use_text = self._text is not None and self.query_type != "vector"
        has_inputs = {
            "auto": use_vector or use_text,
            "vector": use_vector,
            "fts": use_text,
            "hybrid": use_vector and use_text,
        }
        if not has_inputs[self.query_type]:
            raise ValueError(
                f"this {self.query_type} search lacks its vector or its text"
            )
        where = self._where if self._prefilter else None
        rows = filter_rows(self.store, snapshot, where)
        queries = QueryBatch(
            self._query_frame(), [QUERY_INDEX], self._limit or DEFAULT_LIMIT
        )

        vector_hits, text_hits = [], None
        if use_vector:
            index, space = self._vector_source(snapshot)
            if self._range:
                queries = replace(queries, conditions=[WithinDistance(space)])
            if index is None and add_output_struct and not (use_text or self._reranker):
                return nearest_neighbours(
                    add_output_struct(rows), queries, space, carry=[_OUTPUT_STRUCT]
                )
            if index is None:
                vector_hits = [nearest_neighbours(rows, queries, space)]
            elif isinstance(index, HammingIndex):
                vector_hits = [index.search(queries, rows if where else None)]
            else:
                probes = self._probes or DEFAULT_PROBES
                ann_hits = index.search(
                    queries,
                    probes,
                    self._refine_factor,
                    where,
                    self._decimals,
                    attributes=rows,
                )
                vector_hits = [ann_hits.drop(INDEXED)]
        if use_text:
            search_fn = phrase_search if self._phrase else text_search
            text_hits = search_fn(
                self._text_source(snapshot),
                queries,
                rows if where or queries.is_filtered else None,
            )

        if self._reranker or (use_vector and use_text):
            return fuse_rankings(
                queries,
                vector_hits,
                text_hits,
                self._reranker,
                partial(self.store.rows_near, snapshot),
            )
        return vector_hits[0] if use_vector else text_hits

    def _query_frame(self) -> DataFrame:
        count = self._query_count()
        low, high = self._range or (None, None)
        columns = {
            QUERY_INDEX: np.arange(count, dtype=np.int32),
            "query_text": pa.array([self._text] * count, pa.string()),
            "min_distance": pa.array([low] * count, pa.float64()),
            "max_distance": pa.array([high] * count, pa.float64()),
        }
        if isinstance(self._vectors, bytes):
            columns["query_vector"] = [self._vectors]
        elif self._vectors is not None:
            columns["query_vector"] = to_list_array(np.atleast_2d(self._vectors))
        return self.store.spark.createDataFrame(pa.table(columns))

    def _vector_source(
        self, snapshot: Snapshot
    ) -> tuple[VectorIndex | HammingIndex | None, VectorSpace]:
        """Return the index to use, or ``None`` if none applies, and the vector space to search."""
        indexes = (
            i
            for i in IndexCatalog(self.store).all(snapshot)
            if isinstance(i, VectorIndex | HammingIndex)
        )
        index = next(
            (index for index in indexes if index.space.column == self._vector_column),
            None,
        )
        metric = self._metric or (index.space.metric if index else "l2")
        dimension = (
            len(self._vectors)
            if isinstance(self._vectors, bytes)
            else self._vectors.shape[-1]
        )
        if (metric == "hamming") != isinstance(self._vectors, bytes):
            raise ValueError(
                "Hamming distance is for binary codes, and the only metric for them"
            )
        can_use_index = (
            index
            and (index.space.metric, index.space.dimension) == (metric, dimension)
            and self._use_index
        )
        return index if can_use_index else None, VectorSpace(
            self._vector_column, dimension, metric, self._decimals
        )

    def _text_source(self, snapshot: Snapshot) -> TextSource:
        indexes = [
            index
            for index in IndexCatalog(self.store).all(snapshot)
            if isinstance(index, TextIndex)
        ]
        matching_indexes = [
            index
            for index in indexes
            if self._text_columns in (None, index.record.columns)
        ]
        if len(matching_indexes) == 1:
            return matching_indexes[0]
        if not self._text_columns:
            raise NotFoundError(
                f"the table has {len(indexes)} text indexes; name the columns to search"
            )
        require_columns(self._text_columns, snapshot.schema.names)
        return ScannedText(self.store.rows(snapshot), self._text_columns)
