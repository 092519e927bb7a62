"""Ranking evaluation with normalized discounted cumulative gain, or NDCG (Jarvelin and Kekalainen, 2002)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import RANK, ROW_ID
from seekframe.operators.ranking import top_k
from seekframe.session import materialize

_DISCOUNTED_GAIN = f"_gain / log2({RANK} + 1)"


class RelevanceJudgements:
    """Relevance grades for query-row pairs, prepared once to evaluate any number of rankings at a cutoff ``depth``.

    A pair's gain is the mean of its grades between 0 and ``max_grade``, or 0 if it has none. A query is evaluated if
    at least one row has a positive gain for it, whether or not the ranking contains that row.
    """

    def __init__(
        self,
        grades: DataFrame,
        keys: Sequence[str],
        depth: int = 10,
        max_grade: int = 3,
    ):
        self.keys, self.depth = list(keys), depth
        valid_df = grades.dropna(subset=[*keys, ROW_ID]).where(
            F.col("grade").between(0, max_grade)
        )
        self._gains = materialize(
            valid_df.groupBy(*keys, ROW_ID)
            .agg(F.avg("grade").alias("_gain"))
            .where("_gain > 0")
        )
        ideal_ranking = top_k(self._gains, keys, [F.desc("_gain")], depth)
        self._ideals = materialize(
            ideal_ranking.groupBy(*keys).agg(
                F.expr(f"sum({_DISCOUNTED_GAIN}) AS _ideal")
            )
        )

    def per_query(self, ranking: DataFrame) -> DataFrame:
        """Return each evaluated query's ``ndcg`` (0 to 1), given query keys, ``row_id`` and a 1-based ``rank``."""
        graded_df = ranking.where(f"{RANK} <= {self.depth}").join(
            self._gains, [*self.keys, ROW_ID]
        )
        dcg_df = graded_df.groupBy(*self.keys).agg(
            F.expr(f"sum({_DISCOUNTED_GAIN}) AS _gained")
        )
        joined_df = self._ideals.join(dcg_df, self.keys, "left")
        return joined_df.selectExpr(*self.keys, "coalesce(_gained, 0) / _ideal AS ndcg")

    def summary(self, ranking: DataFrame) -> DataFrame:
        """Return one row with the number of evaluated ``queries`` and their mean ``ndcg`` (null if there are none)."""
        return self.per_query(ranking).selectExpr(
            "count(*) AS queries", "avg(ndcg) AS ndcg"
        )
