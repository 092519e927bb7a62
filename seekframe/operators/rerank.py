"""Fusion and reranking of result lists for batches of queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import DISTANCE, RANK, RELEVANCE, ROW_ID, SCORE, require_columns
from seekframe.functions.text import tokenize
from seekframe.operators.ranking import Order, first_per_key, number_rows, top_k
from seekframe.operators.skew import has_hot_key, salted_join

LIST_NO = "list_no"
POSITION = "position"
RAW_SCORE = "raw_score"
QUERY_TEXT = "query_text"

# List 0 is the text search, where a higher raw score is better. Lists 1 and above are vector
# searches, where the raw score is a distance.
TEXT_LIST = 0
FIRST_VECTOR_LIST = 1


@dataclass(frozen=True)
class RankedLists:
    """The ranked result lists for a batch of queries.

    Attributes:
        entries: The ``keys``, ``list_no``, ``position`` (0-based, without gaps), ``row_id`` and ``raw_score``,
            plus any ``columns`` of the searched table that the reranker requires.
        keys: Columns that identify a query.
        hot: Whether a query may have too many entries to sort in a single task.
        queries: The ``keys`` and ``query_text`` of each query, if the search provides them.
    """

    entries: DataFrame
    keys: Sequence[str]
    hot: bool = False
    queries: DataFrame | None = None

    @classmethod
    def from_hits(
        cls,
        keys: Sequence[str],
        vector_hits: Sequence[DataFrame] = (),
        text_hits: DataFrame | None = None,
    ) -> RankedLists:
        """Union the ranked results of this library's vector and text searches."""
        sources = [
            (list_no, hits, DISTANCE)
            for list_no, hits in enumerate(vector_hits, FIRST_VECTOR_LIST)
        ]
        if text_hits is not None:
            sources.append((TEXT_LIST, text_hits, SCORE))
        if not sources:
            raise ValueError("there are no result lists")
        list_dfs = []
        for list_no, hits, score_col in sources:
            require_columns([*keys, RANK, ROW_ID, score_col], hits.columns)
            columns = [
                f"{list_no} AS {LIST_NO}",
                f"{RANK} - 1 AS {POSITION}",
                ROW_ID,
                f"{score_col} AS {RAW_SCORE}",
            ]
            list_dfs.append(hits.selectExpr(*keys, *columns))
        return cls(reduce(DataFrame.union, list_dfs), keys)

    @classmethod
    def from_candidates(
        cls, candidates: DataFrame, keys: Sequence[str], order_col: str
    ) -> RankedLists:
        """Build ranked lists from external retrievers' candidate lists of any length.

        Entries with a null row ID are dropped, and the rest are deduplicated on query, list and ``order_col``.
        """
        require_columns([*keys, LIST_NO, order_col, ROW_ID], candidates.columns)
        valid_df = candidates.where(f"{ROW_ID} IS NOT NULL")
        lists = cls(
            valid_df.dropDuplicates([*keys, LIST_NO, order_col]),
            keys,
            has_hot_key(valid_df, keys),
        )
        return lists._positioned(lists.entries, [*keys, LIST_NO], [order_col])

    def joined(self, other: DataFrame, on: Sequence[str]) -> DataFrame:
        """Join the entries with ``other``, which has one row per query or list. Hot keys are salted."""
        return (
            salted_join(self.entries, other, on, [ROW_ID])
            if self.hot
            else self.entries.join(other, list(on))
        )

    def separately(self) -> RankedLists:
        """Treat each list as a separate query."""
        return replace(self, keys=[*self.keys, LIST_NO])

    def concatenated(self, deduplicate: bool = False) -> RankedLists:
        """Renumber positions consecutively across each query's lists, vector lists first.

        With ``deduplicate``, only the first entry for each row is kept, except in queries with a single list.
        """
        entries = self.entries
        if deduplicate:
            single_list_flags_df = entries.groupBy(*self.keys).agg(
                F.expr(f"min({LIST_NO}) = max({LIST_NO}) AS _lone")
            )
            flagged_df = self.joined(single_list_flags_df, self.keys).selectExpr(
                "*", f"if(_lone, {POSITION}, NULL) AS _own"
            )
            entries = first_per_key(
                flagged_df, [*self.keys, ROW_ID, "_own"], _candidate_order()
            ).drop("_lone", "_own")
        return self._positioned(entries, self.keys, _candidate_order())

    def merged(self) -> DataFrame:
        """Return the first entry for each row, vector lists first, with a 1-based ``rank``. Scores are ignored."""
        deduped_df = first_per_key(
            self.entries, [*self.keys, ROW_ID], _candidate_order()
        )
        return number_rows(
            deduped_df, self.keys, _candidate_order(), RANK, self.hot
        ).withColumn(RANK, F.expr(f"int({RANK})"))

    def _positioned(
        self, entries: DataFrame, keys: Sequence[str], order: Order
    ) -> RankedLists:
        numbered_df = number_rows(entries, keys, order, "_place", self.hot)
        return replace(
            self,
            entries=numbered_df.withColumn(POSITION, F.expr("_place - 1")).drop(
                "_place"
            ),
        )


def _candidate_order() -> Order:
    return [F.expr(f"{LIST_NO} = {TEXT_LIST}"), LIST_NO, POSITION]


class Reranker(ABC):
    """Base class for ranking fused results. Implement ``score`` and pass an instance to any hybrid search.

    The search provides the query texts and adds the reranker's ``columns`` to each entry.
    """

    columns: Sequence[str] = ()

    @abstractmethod
    def score(self, lists: RankedLists) -> DataFrame:
        """Return one row per query and row ID, with a ``_relevance_score`` where higher is better."""

    def rerank(self, lists: RankedLists, limit: int = 0) -> DataFrame:
        """Return the scored rows with their ``rank``, at most ``limit`` per query (0 keeps all).

        Supports hybrid results, multiple vector lists and single lists. Ties are broken by ascending row ID.
        """
        scored_df = self.score(lists)
        order = [F.desc(RELEVANCE), ROW_ID]
        if limit > 0:
            return top_k(scored_df, lists.keys, order, limit)
        return number_rows(scored_df, lists.keys, order, RANK, lists.hot).withColumn(
            RANK, F.expr(f"int({RANK})")
        )


@dataclass(frozen=True)
class ReciprocalRankFusion(Reranker):
    """Scores a row by the sum of ``1 / (k + position)`` over its entries (Cormack et al., 2009).

    Attributes:
        k: Smoothing constant that reduces the advantage of the top positions.
        all_scores: Also return ``_distance``, ``_score``, ``vector_pos`` and ``text_pos``, each null
            if the row is not in a list of that type.
        decimals: If set, scores are rounded before ranking. This keeps ties stable when a row has
            three or more entries, where the floating-point sum depends on their order.
    """

    k: int = 60
    all_scores: bool = False
    decimals: int | None = None

    def score(self, lists: RankedLists) -> DataFrame:
        """See ``Reranker``."""
        rrf_score = f"sum(1D / ({self.k} + {POSITION}))"
        agg_exprs = {
            RELEVANCE: (
                rrf_score
                if self.decimals is None
                else f"round({rrf_score}, {self.decimals})"
            )
        }
        if self.all_scores:
            vector_filter, text_filter = (
                f"FILTER (WHERE {LIST_NO} {op} {TEXT_LIST})" for op in ("<>", "=")
            )
            agg_exprs |= {
                DISTANCE: f"min({RAW_SCORE}) {vector_filter}",
                SCORE: f"max({RAW_SCORE}) {text_filter}",
                "vector_pos": f"min({POSITION}) {vector_filter}",
                "text_pos": f"min({POSITION}) {text_filter}",
            }
        aggregates = [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
        return lists.entries.groupBy(*lists.keys, ROW_ID).agg(*aggregates)


@dataclass(frozen=True)
class WeightedScoreReranker(Reranker):
    """Scores a row by a weighted sum of its vector and text scores, each min-max normalized within its list.

    Entries without a finite raw score are ignored. If all scores in a list are equal, each normalizes to 1.
    """

    vector_weight: float = 0.7
    text_weight: float = 0.3
    decimals: int = 9

    def score(self, lists: RankedLists) -> DataFrame:
        """See ``Reranker``."""
        list_keys = list(dict.fromkeys([*lists.keys, LIST_NO]))
        entries = lists.entries.where(f"abs({RAW_SCORE}) < double('inf')")
        ranges_df = entries.groupBy(*list_keys).agg(
            F.expr(f"min({RAW_SCORE}) AS low"), F.expr(f"max({RAW_SCORE}) AS high")
        )

        def max_normalized_sql(numerator: str, op: str) -> str:
            normalized = f"if(high = low, 1, ({numerator}) / (high - low))"
            return f"coalesce(max({normalized}) FILTER (WHERE {LIST_NO} {op} {TEXT_LIST}), 0)"

        vector_score = (
            f"{self.vector_weight}D * {max_normalized_sql(f'high - {RAW_SCORE}', '<>')}"
        )
        text_score = (
            f"{self.text_weight}D * {max_normalized_sql(f'{RAW_SCORE} - low', '=')}"
        )
        relevance = F.expr(
            f"round({vector_score} + {text_score}, {self.decimals}) AS {RELEVANCE}"
        )
        return (
            replace(lists, entries=entries)
            .joined(ranges_df, list_keys)
            .groupBy(*lists.keys, ROW_ID)
            .agg(relevance)
        )


@dataclass(frozen=True)
class FieldMatchReranker(Reranker):
    """Scores a row by reciprocal rank fusion plus the fraction of distinct query tokens found in its ``column``."""

    column: str
    k: int = 60
    decimals: int = 9

    @property
    def columns(self) -> list[str]:
        """The column to match the query against."""
        return [self.column]

    def score(self, lists: RankedLists) -> DataFrame:
        """See ``Reranker``."""
        query_tokens = F.array_distinct(tokenize(QUERY_TEXT))
        match_ratio = F.try_divide(
            F.size(F.array_intersect(query_tokens, tokenize(self.column))),
            F.size(query_tokens),
        )
        relevance = F.coalesce(F.max(match_ratio), F.lit(0.0)) + F.expr(
            f"sum(1D / ({self.k} + {POSITION}))"
        )
        entries = lists.joined(lists.queries, lists.keys)
        return entries.groupBy(*lists.keys, ROW_ID).agg(
            F.round(relevance, self.decimals).alias(RELEVANCE)
        )
