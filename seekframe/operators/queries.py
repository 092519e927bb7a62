"""Query batches and retriever-independent post-processing of their hits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.columns import RANK, quoted
from seekframe.functions.filters import Compare, build_filter_condition
from seekframe.operators.block_search import LIMIT, NO_LIMIT, PairCondition
from seekframe.operators.ranking import Order, top_k

DEFAULT_LIMIT = 10


@dataclass(frozen=True)
class QueryBatch:
    """A DataFrame with one query per row.

    Attributes:
        frame: The query DataFrame.
        keys: Columns that identify a query. They are included in its hits.
        limit: Maximum hits per query: a number, a column name (non-positive values default to 10), or
            ``None`` for all matches, unranked.
        vector: Name of the query vector column.
        text: Name of the query text column.
        within: An equi-join column present on both sides, such as a tenant ID. Nulls never
            match. A query may hold an array of distinct values to search several groups.
        conditions: Additional filters on each query-row pair.
        large: Skip the broadcast attempt, for queries known to be as numerous as the rows.
        span: Locality hint for arrays of group IDs: IDs with the same quotient when divided by this value tend to
            occur together. It only affects how the work is partitioned.
    """

    frame: DataFrame
    keys: Sequence[str]
    limit: int | str | None = DEFAULT_LIMIT
    vector: str = "query_vector"
    text: str = "query_text"
    within: str | None = None
    conditions: Sequence[PairCondition] = ()
    large: bool = False
    span: int | None = None

    def __post_init__(self) -> None:
        if isinstance(self.limit, int) and self.limit <= 0:
            raise ValueError(
                f"limit must be positive, a column name or None, not {self.limit}"
            )

    def where(self, condition: Column | str) -> QueryBatch:
        """Return a copy of the batch with only the queries that match ``condition``."""
        return replace(self, frame=self.frame.where(condition))

    def limits(self) -> Column:
        """Return a column with each query's hit limit."""
        if isinstance(self.limit, str):
            return F.expr(
                f"CAST(if({quoted(self.limit)} > 0, {quoted(self.limit)}, {DEFAULT_LIMIT}) AS BIGINT)"
            )
        return F.expr(f"{NO_LIMIT if self.limit is None else self.limit}L")

    def largest_limit(self) -> int:
        """Return the maximum limit across all queries, or 0 if there is no limit."""
        if not isinstance(self.limit, str):
            return self.limit or 0
        return self.frame.agg(F.max(self.limits())).first()[0] or DEFAULT_LIMIT

    def cut_to_limits(self, hits: DataFrame) -> DataFrame:
        """Apply each query's own limit to hits already ranked up to ``largest_limit``."""
        if not isinstance(self.limit, str):
            return hits
        limits_df = self.frame.select(*self.keys, self.limits().alias(LIMIT))
        return (
            hits.join(limits_df, list(self.keys))
            .where(f"{RANK} <= {LIMIT}")
            .drop(LIMIT)
        )

    def best_of(self, hits: DataFrame, order: Order) -> DataFrame:
        """Rerank each query's hits by ``order`` and apply its limit."""
        if self.limit is None:
            return hits
        return self.cut_to_limits(top_k(hits, self.keys, order, self.largest_limit()))

    def post_filter(self, hits: DataFrame, filters: Sequence[Compare]) -> DataFrame:
        """Keep the hits that pass their query's ``filters``. Ranks are not recomputed, so they may have gaps."""
        key_conditions = [
            F.expr(f"hit.{quoted(key)} = query.{quoted(key)}") for key in self.keys
        ]
        filter_condition = build_filter_condition(filters, "hit", "query")
        return hits.alias("hit").join(
            self.frame.alias("query"), [*key_conditions, filter_condition], "left_semi"
        )

    @property
    def row_columns(self) -> list[str]:
        """The columns of the searched table that the queries filter on."""
        names = [
            self.within,
            *(name for condition in self.conditions for name in condition.row_columns),
        ]
        return list(dict.fromkeys(filter(None, names)))

    @property
    def is_filtered(self) -> bool:
        """Whether the queries filter on columns other than the search column."""
        return bool(self.within or self.conditions)
