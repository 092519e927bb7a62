"""Validate and execute a mixed batch of vector, text and hybrid search requests.

A request has ``query_type``, ``query_vector``, ``query_text``, ``metric`` and ``top_k``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import DISTANCE, RANK, REASON, RELEVANCE, ROW_ID, SCORE
from seekframe.functions.vectors import is_valid_vector
from seekframe.operators.bm25 import text_search
from seekframe.operators.hybrid import fuse_rankings
from seekframe.operators.knn import VectorSpace, nearest_by_own_metric
from seekframe.operators.postings import TextSource
from seekframe.operators.queries import QueryBatch
from seekframe.operators.rerank import ReciprocalRankFusion

COSINE_DECIMALS = 6


def validate_requests(requests: DataFrame, dimension: int) -> DataFrame:
    """Add each request's ``resolved_type`` and its ``verdict``: ``ok``, or the first validation error."""
    type_expr = """CASE WHEN coalesce(query_type, 'auto') IN ('auto', 'vector') THEN 'vector'
                       WHEN query_type IN ('fts', 'hybrid') THEN query_type END"""
    verdict_expr = f"""CASE WHEN resolved_type IS NULL THEN 'unknown_type'
                       WHEN resolved_type = 'fts' AND query_vector IS NOT NULL THEN 'fts_with_vector'
                       WHEN resolved_type <> 'vector' AND query_text IS NULL THEN 'missing_text'
                       WHEN resolved_type = 'fts' THEN 'ok'
                       WHEN query_vector IS NULL THEN 'missing_vector'
                       WHEN array_size(query_vector) <> {dimension} THEN 'wrong_length'
                       WHEN NOT _finite THEN 'not_finite'
                       WHEN metric NOT IN ('l2', 'cosine', 'dot') THEN 'unknown_metric'
                       ELSE 'ok' END"""
    typed_requests = requests.withColumns(
        {
            "resolved_type": F.expr(type_expr),
            "_finite": is_valid_vector("query_vector", dimension),
        }
    )
    return typed_requests.withColumn("verdict", F.expr(verdict_expr)).drop("_finite")


def split_requests(requests: DataFrame, dimension: int) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid ones for ``execute_requests`` and rejected ones with a ``reason``.

    In addition to the ``validate_requests`` checks, reject cosine searches for the zero vector, whose
    cosine distance is undefined.
    """
    uses_cosine = F.expr("resolved_type <> 'fts' AND metric = 'cosine'")
    is_zero_vector = uses_cosine & ~is_valid_vector("query_vector", dimension, "cosine")
    reason = F.coalesce(
        F.expr("nullif(verdict, 'ok')"), F.when(is_zero_vector, "zero_vector")
    )
    validated = (
        validate_requests(requests, dimension)
        .withColumn(REASON, reason)
        .drop("verdict")
    )
    return validated.where(f"{REASON} IS NULL").drop(REASON), validated.where(
        f"{REASON} IS NOT NULL"
    )


def execute_requests(
    rows: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    column: str,
    dimension: int,
    text_source: TextSource,
) -> DataFrame:
    """Run validated requests and return their hits with ``keys``, ``rank``, ``row_id`` and ``measure``.

    The measure is a distance, a BM25 score or a fused score, depending on the request type. The
    vectors and the text are each scanned once, regardless of the mix of types and metrics.
    """
    requests_with_metric = requests.withColumn(
        "metric", F.expr("coalesce(metric, 'l2')")
    )
    queries = QueryBatch(requests_with_metric, [*keys, "resolved_type"], limit="top_k")
    spaces = [
        VectorSpace(column, dimension, "l2"),
        VectorSpace(column, dimension, "dot"),
        VectorSpace(column, dimension, "cosine", COSINE_DECIMALS),
    ]
    vector_hits = nearest_by_own_metric(
        rows, queries.where("resolved_type <> 'fts'"), spaces, "metric"
    )
    text_hits = text_search(text_source, queries.where("resolved_type <> 'vector'"))
    # Fusing a single ranking preserves its order, so all three request types share one code path.
    fused = fuse_rankings(
        queries, [vector_hits], text_hits, ReciprocalRankFusion(all_scores=True)
    )
    measure = f"CASE resolved_type WHEN 'vector' THEN {DISTANCE} WHEN 'fts' THEN {SCORE} ELSE {RELEVANCE} END"
    return fused.selectExpr(*keys, RANK, ROW_ID, f"{measure} AS measure")
