"""Filters parameterized by per-query values."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from seekframe.columns import quoted

_COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class Compare:
    """A filter that compares each row's ``row_column`` with the query's ``query_column``.

    A null query value disables the filter. A null row value fails an enabled filter.
    """

    row_column: str
    comparison: Literal["=", "<", "<=", ">", ">="]
    query_column: str

    def sql(self, row_alias: str, query_alias: str) -> str:
        """Render the filter as a SQL condition over a join of two aliased DataFrames."""
        query_value = f"{query_alias}.{quoted(self.query_column)}"
        return f"({query_value} IS NULL OR {row_alias}.{quoted(self.row_column)} {self.comparison} {query_value})"

    @property
    def row_columns(self) -> list[str]:
        """The row columns required by ``admits``."""
        return [self.row_column]

    @property
    def query_columns(self) -> list[str]:
        """The query columns required by ``admits``."""
        return [self.query_column]

    def admits(self, queries: pa.RecordBatch, rows: pa.RecordBatch) -> np.ndarray:
        """Evaluate the filter for every pair, returning a boolean mask of shape (queries, rows)."""
        return self.admits_pairs(queries, rows, np.ogrid[: len(queries), : len(rows)])

    def admits_pairs(
        self, queries: pa.RecordBatch, rows: pa.RecordBatch, pairs: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Evaluate the filter for ``pairs``, given as broadcastable arrays of query indices and row indices."""
        operands = queries[self.query_column], rows[self.row_column]
        values = pa.concat_tables(
            [pa.table({"value": col}) for col in operands], promote_options="permissive"
        )["value"]
        # Dense ranks preserve the ordering of the values and are integers regardless of the column type.
        ranks = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int32)
        is_null = values.is_null().to_numpy()
        query_idx = pairs[0]
        row_idx = pairs[1] + len(queries)
        return (
            _COMPARISONS[self.comparison](ranks[row_idx], ranks[query_idx])
            & ~is_null[row_idx]
            | is_null[query_idx]
        )


def build_filter_condition(
    filters: Sequence[Compare], row_alias: str, query_alias: str
) -> Column:
    """Combine ``filters`` with AND into a condition over the DataFrames aliased ``row_alias`` and ``query_alias``."""
    return F.expr(
        " AND ".join(f.sql(row_alias, query_alias) for f in filters) or "true"
    )
