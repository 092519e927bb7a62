"""A learning-to-rank reranker trained on relevance grades from raters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import RELEVANCE, ROW_ID
from seekframe.functions.vectors import distance
from seekframe.operators.knn import VectorSpace
from seekframe.operators.queries import QueryBatch
from seekframe.operators.ranking import number_rows
from seekframe.operators.rerank import (
    LIST_NO,
    POSITION,
    RAW_SCORE,
    TEXT_LIST,
    RankedLists,
    Reranker,
)
from seekframe.operators.skew import has_hot_key, salted_join
from seekframe.session import materialize

GRADE = "grade"
RIDGE_PENALTY = 0.02

_SCORE_IS_FINITE = f"abs({RAW_SCORE}) < double('inf')"
# Candidate features derived from the ranked lists. asinh compresses raw scores, which can have any scale.
_LIST_SIGNALS = {
    "fused_rank": f"sum(60D / (60 + {POSITION}))",
    "vector_rank": f"max(1D / (1 + {POSITION})) FILTER (WHERE {LIST_NO} <> {TEXT_LIST})",
    "text_rank": f"max(1D / (1 + {POSITION})) FILTER (WHERE {LIST_NO} = {TEXT_LIST})",
    "vector_score": f"asinh(min({RAW_SCORE}) FILTER (WHERE {LIST_NO} <> {TEXT_LIST} AND {_SCORE_IS_FINITE}))",
    "text_score": f"asinh(max({RAW_SCORE}) FILTER (WHERE {LIST_NO} = {TEXT_LIST} AND {_SCORE_IS_FINITE}))",
}
_SIGNALS = [*_LIST_SIGNALS, "true_distance", "same_group"]
FEATURES = [*_SIGNALS, *(f"{signal}_missing" for signal in _SIGNALS)]


@dataclass(frozen=True)
class CandidateFeatures:
    """Extracts features from a candidate's list entries, exact distance and whether it shares the query's ``group``."""

    queries: QueryBatch
    rows: DataFrame
    space: VectorSpace
    group: str

    def describe(self, ranked_lists: RankedLists) -> RankedLists:
        """Return one entry per query and row id with finite ``FEATURES``, even for an unknown query or row.

        The result is materialized, so it can be used for both training and reranking without recomputing features.
        """
        if set(FEATURES) <= set(ranked_lists.entries.columns):
            return ranked_lists
        keys = list(ranked_lists.keys)
        space = self.space
        queries = self.queries

        def select_feature_inputs(
            df: DataFrame, key_cols: Sequence[str], vector_col: str, alias: str
        ) -> DataFrame:
            valid_vector = F.when(space.usable(vector_col), F.col(vector_col))
            return df.select(
                *key_cols,
                valid_vector.alias(alias),
                F.col(self.group).alias(f"{alias}_in"),
            )

        list_aggs = [
            F.expr(f"{expr} AS {name}") for name, expr in _LIST_SIGNALS.items()
        ]
        pairs = materialize(ranked_lists.entries.groupBy(*keys, ROW_ID).agg(*list_aggs))
        pairs = salted_join(
            pairs,
            select_feature_inputs(queries.frame, keys, queries.vector, "_asked"),
            keys,
            [ROW_ID],
            "left",
        )
        pairs = salted_join(
            pairs,
            select_feature_inputs(self.rows, [ROW_ID], space.column, "_held"),
            [ROW_ID],
            keys,
            "left",
        )
        true_distance = F.asinh(distance("_asked", "_held", space.metric)).alias(
            "true_distance"
        )
        signals = pairs.select(
            "*", true_distance, F.expr("double(_asked_in = _held_in) AS same_group")
        )
        finite_checks = {
            signal: f"(abs({signal}) < double('inf')) <=> true" for signal in _SIGNALS
        }
        imputed = [
            f"if({is_finite}, {signal}, 0D) AS {signal}"
            for signal, is_finite in finite_checks.items()
        ]
        missing_flags = [
            f"if({is_finite}, 0D, 1D) AS {signal}_missing"
            for signal, is_finite in finite_checks.items()
        ]
        return replace(
            ranked_lists,
            entries=materialize(
                signals.selectExpr(*keys, ROW_ID, *imputed, *missing_flags)
            ),
        )


@dataclass(frozen=True)
class LearnedReranker(Reranker):
    """Scores each candidate with the grade predicted by a ridge regression model."""

    features: CandidateFeatures
    model: PipelineModel

    @classmethod
    def train(
        cls, features: CandidateFeatures, ranked_lists: RankedLists, grades: DataFrame
    ) -> LearnedReranker:
        """Fit the model to each graded candidate's mean ``grade``. Fall back to fused rank if none are graded."""
        examples = features.describe(ranked_lists).entries.join(
            compute_mean_grades(grades, ranked_lists.keys), [*ranked_lists.keys, ROW_ID]
        )
        examples = materialize(examples)
        if examples.isEmpty():
            fused_rank_fallback = SQLTransformer(
                statement=f"SELECT *, fused_rank AS {RELEVANCE} FROM __THIS__"
            )
            return cls(features, PipelineModel([fused_rank_fallback]))
        regression = LinearRegression(
            labelCol=GRADE,
            predictionCol=RELEVANCE,
            regParam=RIDGE_PENALTY,
            solver="normal",
        )
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        return cls(features, Pipeline(stages=[assembler, regression]).fit(examples))

    @classmethod
    def load(cls, features: CandidateFeatures, path: str) -> LearnedReranker:
        """Load a reranker written by ``save``."""
        return cls(features, PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.model.save(path)

    def score(self, ranked_lists: RankedLists) -> DataFrame:
        """See ``Reranker``."""
        return self.model.transform(
            self.features.describe(ranked_lists).entries
        ).select(*ranked_lists.keys, ROW_ID, RELEVANCE)


class PairwiseQuality(NamedTuple):
    """The number of same-query candidate pairs with different grades, and the fraction ordered correctly."""

    pairs: int
    accuracy: float | None


def compute_mean_grades(grades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average the non-null grades for each query and row."""
    return (
        grades.where(f"{GRADE} IS NOT NULL")
        .groupBy(*keys, ROW_ID)
        .agg(F.expr(f"avg({GRADE}) AS {GRADE}"))
    )


def compute_pairwise_quality(
    scored_df: DataFrame, grades: DataFrame, keys: Sequence[str]
) -> PairwiseQuality:
    """Compute how often the higher-graded of two candidates scores higher, counting ties as half.

    Candidate pairs are never enumerated. For each pair of grade levels within a query, the number of correctly
    ordered pairs is derived from the rank sum of the higher level (the Mann-Whitney U statistic).
    """
    keys = list(keys)
    with_grades = scored_df.join(compute_mean_grades(grades, keys), [*keys, ROW_ID])
    graded = materialize(with_grades.select(*keys, ROW_ID, GRADE, RELEVANCE))
    grade_levels = graded.selectExpr(*keys, f"{GRADE} AS rival").distinct()
    grade_pair_keys = [*keys, "worse", "better"]
    with_grade_pairs = (
        salted_join(graded, grade_levels, keys, [ROW_ID])
        .where(f"{GRADE} <> rival")
        .selectExpr(
            "*",
            f"least({GRADE}, rival) AS worse",
            f"greatest({GRADE}, rival) AS better",
        )
    )
    ranked = number_rows(
        with_grade_pairs,
        grade_pair_keys,
        [RELEVANCE, ROW_ID],
        "place",
        has_hot_key(graded, keys),
    )
    tie_groups = ranked.groupBy(*grade_pair_keys, RELEVANCE).agg(
        F.expr("avg(place) AS place"),
        F.expr(f"count_if({GRADE} = better) AS good"),
        F.expr(f"count_if({GRADE} = worse) AS bad"),
    )
    grade_pair_stats = tie_groups.groupBy(*grade_pair_keys).agg(
        F.expr("sum(good) * sum(bad) AS pairs"),
        F.expr("sum(good * place) - sum(good) * (sum(good) + 1) / 2 AS won"),
    )
    return PairwiseQuality(
        *grade_pair_stats.selectExpr(
            "coalesce(sum(pairs), 0)", "sum(won) / sum(pairs)"
        ).first()
    )
