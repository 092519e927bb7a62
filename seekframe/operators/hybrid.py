"""Hybrid search: vector and full-text results for each query, fused by a reranker."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.columns import RANK, ROW_ID
from seekframe.operators.bm25 import text_search
from seekframe.operators.concat import concatenate
from seekframe.operators.knn import VectorSpace, nearest_neighbours
from seekframe.operators.lookup import Fetchable, with_columns
from seekframe.operators.postings import TextSource
from seekframe.operators.queries import QueryBatch
from seekframe.operators.rerank import (
    LIST_NO,
    POSITION,
    QUERY_TEXT,
    RankedLists,
    ReciprocalRankFusion,
    Reranker,
)
from seekframe.session import run_concurrently


def hybrid_query_error(queries: QueryBatch, space: VectorSpace) -> Column:
    """Return the reason a query is invalid for hybrid search, or null if it is valid."""
    return F.when(F.isnull(queries.text), "missing_text").when(
        ~space.usable(queries.vector), "unusable_vector"
    )


def hybrid_search(
    rows: DataFrame,
    queries: QueryBatch,
    space: VectorSpace,
    text_source: TextSource,
    reranker: Reranker | None = None,
) -> DataFrame:
    """Fuse each query's exact nearest neighbours with its top full-text matches.

    The query's limit and filters apply to both searches. Queries with a ``hybrid_query_error``
    return no rows. See ``fuse_rankings`` for the output schema.
    """
    valid_queries = queries.where(hybrid_query_error(queries, space).isNull())
    vector_hits, text_hits = run_concurrently(
        rows.sparkSession,
        lambda: nearest_neighbours(rows, valid_queries, space),
        lambda: text_search(
            text_source, valid_queries, rows if queries.is_filtered else None
        ),
    )
    return fuse_rankings(valid_queries, [vector_hits], text_hits, reranker, rows)


def fuse_rankings(
    queries: QueryBatch,
    vector_hits: Sequence[DataFrame] = (),
    text_hits: DataFrame | None = None,
    reranker: Reranker | None = None,
    rows: Fetchable | None = None,
) -> DataFrame:
    """Return one ranking per query, truncated to its limit: keys, ``row_id``, ``_relevance_score`` and ``rank``.

    The default reranker is reciprocal rank fusion. Any columns the reranker requires are fetched from ``rows``.
    """
    reranker = reranker or ReciprocalRankFusion()
    ranked_lists = RankedLists.from_hits(queries.keys, vector_hits, text_hits)
    if queries.text in queries.frame.columns:
        ranked_lists = replace(
            ranked_lists,
            queries=queries.frame.select(
                *queries.keys, F.col(queries.text).alias(QUERY_TEXT)
            ),
        )
    if reranker.columns:
        if rows is None:
            raise ValueError(
                f"the reranker needs rows to take {list(reranker.columns)} from"
            )
        ranked_lists = replace(
            ranked_lists,
            entries=with_columns(ranked_lists.entries, rows, reranker.columns),
        )
    return queries.cut_to_limits(reranker.rerank(ranked_lists, queries.largest_limit()))


def merge_results(results: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Concatenate ranked results in order, ignoring scores, and deduplicate by keeping each row's first hit."""
    ranked_dfs = [
        hits.selectExpr(
            *keys, f"{list_no} AS {LIST_NO}", f"{RANK} - 1 AS {POSITION}", ROW_ID
        )
        for list_no, hits in enumerate(results, 1)
    ]
    return (
        RankedLists(concatenate(ranked_dfs), keys).merged().select(*keys, RANK, ROW_ID)
    )
