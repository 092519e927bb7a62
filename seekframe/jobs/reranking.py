"""Jobs that rerank result lists from external retrievers and evaluate ranking quality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from seekframe.jobs.datasets import BODY_VECTORS, PASSAGES_SCHEMA
from seekframe.jobs.workspace import Workspace
from seekframe.operators.evaluation import RelevanceJudgements
from seekframe.operators.learned_rerank import (
    CandidateFeatures,
    LearnedReranker,
    compute_pairwise_quality,
)
from seekframe.operators.rerank import (
    RankedLists,
    ReciprocalRankFusion,
    Reranker,
    WeightedScoreReranker,
)
from seekframe.session import materialize

FUSION = ReciprocalRankFusion(decimals=9)
HIT_COLUMNS = ["rank", "row_id", "_relevance_score"]
HYBRID_LISTS = "list_no IN (0, 1)"


def _read_ranked_lists(workspace: Workspace, list_filter: str = "true") -> RankedLists:
    return RankedLists.from_candidates(
        workspace.read("candidate_hits").where(list_filter), ["query_id"], "hit_pos"
    )


def rerank_rrf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each query's vector and text results with reciprocal rank fusion (RRF)."""
    return FUSION.rerank(
        _read_ranked_lists(Workspace(spark, data_dir), HYBRID_LISTS)
    ).select("query_id", *HIT_COLUMNS)


def rerank_merge_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each query's vector and text results, in that order, keeping the first occurrence of each row."""
    merged_df = _read_ranked_lists(Workspace(spark, data_dir), HYBRID_LISTS).merged()
    return merged_df.select("query_id", "rank", "row_id", "list_no", "hit_pos")


def rerank_multi_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate and rerank each query's vector result lists, with and without deduplication."""
    ranked_lists = _read_ranked_lists(Workspace(spark, data_dir), "list_no >= 1")

    def rerank_concatenated(deduplicate: bool) -> DataFrame:
        hits_df = FUSION.rerank(ranked_lists.concatenated(deduplicate))
        return hits_df.selectExpr(
            "query_id", f"{deduplicate} AS deduplicated", *HIT_COLUMNS
        )

    return rerank_concatenated(False).union(rerank_concatenated(True))


def rerank_single_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each list separately by reciprocal rank, so its scores are comparable with fused results."""
    return FUSION.rerank(
        _read_ranked_lists(Workspace(spark, data_dir)).separately()
    ).select("query_id", "list_no", *HIT_COLUMNS)


def rerank_custom_scorer(
    spark: SparkSession, data_dir: str, reranker: Reranker | None = None
) -> DataFrame:
    """Return the top 10 hits per query using a custom reranker, by default a weighted sum of normalized scores."""
    scorer = reranker or WeightedScoreReranker(vector_weight=0.7, text_weight=0.3)
    return scorer.rerank(
        _read_ranked_lists(Workspace(spark, data_dir), HYBRID_LISTS), limit=10
    ).select("query_id", *HIT_COLUMNS)


def rescore_candidates(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Rescore all retrievers' candidates against the current vectors and save the 10 nearest per logged query.

    Retriever scores are approximate and not comparable across lists. The vectors are stored sorted by row id in
    small pages, so a rerun loads only new files and, for a large table, reads only the pages containing candidates.
    """
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.table(
        "passage_vectors",
        [PASSAGES_SCHEMA["row_id"], PASSAGES_SCHEMA[BODY_VECTORS.column]],
    )
    table.load(workspace.path("passages"), on_bad_vectors="keep")
    hits_df = table.rescore(
        workspace.read("candidate_hits"), workspace.logged_queries(), BODY_VECTORS
    )
    return workspace.save(
        "rescored", hits_df.select("query_id", "rank", "row_id", "_distance")
    )


def rerank_learned(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Train a reranker on earlier queries' relevance grades, rank all candidates, and report held-out quality."""
    workspace = Workspace(spark, data_dir, database_dir)
    features = CandidateFeatures(
        workspace.logged_queries(),
        workspace.read("passages"),
        BODY_VECTORS,
        group="tenant",
    )
    ranked_lists = features.describe(_read_ranked_lists(workspace))
    grades_df = workspace.read("relevance_grades")
    train_filter = "asked_at < TIMESTAMP_NTZ '2025-07-21 00:00:00'"
    train_queries_df = (
        workspace.read("query_log").where(train_filter).select("query_id").distinct()
    )

    model_dir = workspace.output_path("models", "reranker")
    LearnedReranker.train(
        features,
        ranked_lists,
        grades_df.join(train_queries_df, "query_id", "left_semi"),
    ).save(model_dir)
    reranked_df = LearnedReranker.load(features, model_dir).rerank(ranked_lists)
    saved_df = workspace.save(
        "reranked", reranked_df.select("query_id", "row_id", "rank", "_relevance_score")
    )
    held_out_df = grades_df.join(train_queries_df, "query_id", "left_anti")
    workspace.report(
        "held_out_quality",
        compute_pairwise_quality(saved_df, held_out_df, ["query_id"])._asdict(),
    )
    return saved_df


def evaluate_rankings(
    spark: SparkSession, data_dir: str, constants: Sequence[int] = (1, 10, 60, 100)
) -> DataFrame:
    """Compute mean NDCG@10 for text results, vector results and their RRF fusion for each k in ``constants``.

    Shows whether fusion outperforms either list alone on the relevance judgements, and which k works best.
    """
    workspace = Workspace(spark, data_dir)
    judgements = RelevanceJudgements(workspace.read("relevance_grades"), ["query_id"])
    ranked_lists = _read_ranked_lists(workspace, HYBRID_LISTS)
    entries_df = materialize(ranked_lists.entries)

    def evaluate(method: str, list_filter: str, k: int) -> DataFrame:
        ranking_df = replace(FUSION, k=k).rerank(
            replace(ranked_lists, entries=entries_df.where(list_filter)),
            judgements.depth,
        )
        return judgements.summary(ranking_df).selectExpr(
            f"'{method}' AS method", f"{k} AS k", "*"
        )

    baselines = [
        evaluate("text", "list_no = 0", FUSION.k),
        evaluate("vector", "list_no = 1", FUSION.k),
    ]
    return reduce(
        DataFrame.union,
        [
            *baselines,
            *(evaluate("fused", HYBRID_LISTS, k) for k in dict.fromkeys(constants)),
        ],
    )
