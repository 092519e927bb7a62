"""Hybrid search jobs that fuse vector and full-text results, and the entry point for mixed request types."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from seekframe.database import Database
from seekframe.indexes.catalog import IndexSpec
from seekframe.jobs.datasets import (
    BODY_VECTORS,
    PASSAGES_SCHEMA,
    SAME_STATUS,
    SAME_TENANT,
    SEARCH_SUB_VECTORS,
    TITLE_VECTORS,
)
from seekframe.jobs.workspace import Workspace
from seekframe.operators import hybrid
from seekframe.operators.bm25 import text_search
from seekframe.operators.knn import WithinDistance, nearest_neighbours
from seekframe.operators.lookup import with_columns
from seekframe.operators.postings import ScannedText
from seekframe.operators.queries import QueryBatch
from seekframe.operators.ranking import with_batch_columns
from seekframe.operators.rerank import (
    FieldMatchReranker,
    RankedLists,
    ReciprocalRankFusion,
    Reranker,
    WeightedScoreReranker,
)
from seekframe.plans.requests import execute_requests, validate_requests, split_requests
from seekframe.plans.search import QUERY_INDEX
from seekframe.session import run_concurrently

HIT_COLUMNS = ["request_id", "rank", "row_id", "_relevance_score"]


def _run_hybrid_search(
    work: Workspace, queries: QueryBatch, reranker: Reranker | None = None
) -> DataFrame:
    passages = work.read("passages")
    return hybrid.hybrid_search(
        passages, queries, BODY_VECTORS, ScannedText(passages, ["body"]), reranker
    )


def _search_with_titles(
    work: Workspace, queries: QueryBatch, reranker: Reranker | None = None
) -> DataFrame:
    return with_columns(
        _run_hybrid_search(work, queries, reranker), work.read("passages"), ["title"]
    )


def hybrid_search(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Combine each request's vector and text results by reciprocal rank fusion, quarantining incomplete requests."""
    work = Workspace(spark, data_dir, database_dir)
    requests = work.requests(limit="top_k")
    errors = requests.frame.select(
        "request_id", hybrid.hybrid_query_error(requests, BODY_VECTORS).alias("reason")
    )
    work.save("refused_requests", errors.where("reason IS NOT NULL"))
    hits = with_columns(
        _run_hybrid_search(work, requests), work.read("passages"), ["id"]
    )
    return hits.select("request_id", "rank", "row_id", "id", "_relevance_score")


def hybrid_all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a hybrid search and return each hit's vector distance and text score alongside the fused score."""
    work = Workspace(spark, data_dir)
    hits = _run_hybrid_search(
        work, work.requests(), ReciprocalRankFusion(all_scores=True)
    )
    return hits.select(*HIT_COLUMNS, "_distance", "_score")


def hybrid_search_blended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a hybrid search that ranks by weighted normalised distance and text score instead of by rank fusion."""
    work = Workspace(spark, data_dir)
    return _run_hybrid_search(work, work.requests(), WeightedScoreReranker()).select(
        *HIT_COLUMNS
    )


def hybrid_rerank_by_title(
    spark: SparkSession, data_dir: str, reranker: Reranker = FieldMatchReranker("title")
) -> DataFrame:
    """Run a hybrid search with a reranker that uses the query and row contents. The default boosts title matches."""
    work = Workspace(spark, data_dir)
    hits = _search_with_titles(work, work.requests(), reranker)
    return hits.select("request_id", "rank", "row_id", "title", "_relevance_score")


def hybrid_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a hybrid search with tenant, status and distance range filters applied to both vector and text results."""
    work = Workspace(spark, data_dir)
    requests = work.requests(
        conditions=[SAME_TENANT, SAME_STATUS, WithinDistance(BODY_VECTORS)]
    )
    return _run_hybrid_search(work, requests).select(*HIT_COLUMNS)


def hybrid_query_log(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Run a hybrid search for each logged query within its tenant, and save the hits with their titles."""
    work = Workspace(spark, data_dir, database_dir)
    hits = work.answer_log(
        ["query_text", "query_vector"],
        partial(_search_with_titles, work),
        within="tenant",
    )
    return work.save(
        "hits", hits.select("query_id", "rank", "row_id", "title", "_relevance_score")
    )


def hybrid_indexed(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Return each request's top 7 hybrid hits in batches of 3, using a dot-product index and a full-text index."""
    work = Workspace(spark, data_dir, database_dir)
    vector_index, text_index = work.stored_passages().indexes.ensure(
        IndexSpec.vector("vector", "dot", sub_vectors=SEARCH_SUB_VECTORS),
        IndexSpec.text("body", with_positions=False),
    )
    requests = work.requests(limit=7)
    requests = requests.where(
        hybrid.hybrid_query_error(requests, BODY_VECTORS).isNull()
    )
    vector_hits, text_hits = run_concurrently(
        spark,
        lambda: vector_index.search(requests, refine_factor=10),
        lambda: text_search(text_index, requests),
    )
    hits = with_batch_columns(
        hybrid.fuse_rankings(
            requests, [vector_hits], text_hits, ReciprocalRankFusion(all_scores=True)
        ),
        3,
    )
    return hits.select(
        "request_id",
        "rank",
        "batch_no",
        "row_id",
        "vector_pos",
        "text_pos",
        "_relevance_score",
    )


def multi_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the body and title embeddings, and fuse both result lists without truncation."""
    work = Workspace(spark, data_dir)
    passages = work.read("passages")
    requests = work.requests().where(
        BODY_VECTORS.usable("query_vector") & TITLE_VECTORS.usable("title_vector")
    )
    body_hits = nearest_neighbours(passages, requests, BODY_VECTORS)
    title_hits = nearest_neighbours(
        passages, replace(requests, vector="title_vector"), TITLE_VECTORS
    )
    return (
        ReciprocalRankFusion()
        .rerank(RankedLists.from_hits(requests.keys, [body_hits, title_hits]))
        .select(*HIT_COLUMNS)
    )


def validate_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each search request and return its resolved type and either ``ok`` or the rejection reason."""
    requests = Workspace(spark, data_dir).read("search_requests")
    return validate_requests(requests, BODY_VECTORS.dimension).select(
        "request_id", "resolved_type", "verdict"
    )


def serve_search_requests(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Execute each search request with its own query type, metric and limit, quarantining invalid requests."""
    work = Workspace(spark, data_dir, database_dir)
    passages = work.stored_passages()
    dimension = BODY_VECTORS.dimension
    (text_index,) = passages.indexes.ensure(
        IndexSpec.text("body", with_positions=False)
    )
    accepted, rejected = split_requests(work.read("search_requests"), dimension)
    work.save("refused_requests", rejected)
    results = execute_requests(
        passages.read(), accepted, ["request_id"], "vector", dimension, text_index
    )
    return work.save("answers", results)


def load_index_search(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Run the full table lifecycle: create, load, index and optimise, then count, search, merge and fuse results."""
    work = Workspace(spark, data_dir, database_dir)
    target_table = work.table("passages", PASSAGES_SCHEMA)
    work.report("before_loading", {"rows": target_table.count_rows()})
    target_table.load(work.path("passages"), on_bad_vectors="keep")
    target_table.indexes.ensure(IndexSpec.text("body", with_positions=False))
    work.report("optimize", target_table.optimize())

    table = Database(spark, work.database.folder).open_table("passages")
    vector_search = table.search([12 + i / 8 for i in range(8)], "title_vector")
    searches = [
        table.search().text("12"),
        table.search().text("7"),
        vector_search.metric("cosine", decimals=6).limit(4),
        vector_search.text("12").limit(2),
    ]
    text_hits_12, text_hits_7, vector_hits, hybrid_hits = run_concurrently(
        spark, *(search.hits for search in searches)
    )
    stages = {
        "count": table.read().selectExpr(
            "1 AS rank", "bigint(NULL) AS row_id", "count(*) AS measure"
        ),
        "text": text_hits_12.withColumnRenamed("_score", "measure"),
        "vector": vector_hits.withColumnRenamed("_distance", "measure"),
        "merged": hybrid.merge_results(
            [text_hits_12, text_hits_7], [QUERY_INDEX]
        ).selectExpr("*", "NULL AS measure"),
        "hybrid": hybrid_hits.withColumnRenamed("_relevance_score", "measure"),
    }
    columns = ["rank", "row_id", "double(measure) AS measure"]
    stage_dfs = [
        df.selectExpr(f"'{name}' AS stage", *columns) for name, df in stages.items()
    ]
    return reduce(DataFrame.union, stage_dfs)
