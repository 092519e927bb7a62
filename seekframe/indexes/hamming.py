"""An index on binary codes, for exact search by Hamming distance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seekframe.indexes.base import BUCKET, Index
from seekframe.operators.knn import VectorSpace
from seekframe.operators.lookup import LookupValues
from seekframe.operators.multi_index import SUBSTRING, MultiIndexHashing
from seekframe.operators.queries import QueryBatch


class HammingIndex(Index):
    """Multi-index hash that keys each valid code by each of its substrings; see ``seekframe.operators.multi_index``."""

    kind = "MultiIndexHash"
    key = SUBSTRING

    @property
    def space(self) -> VectorSpace:
        """The indexed column and its code length."""
        return VectorSpace(
            self.record.columns[0], self.record.options["dimension"], "hamming"
        )

    @property
    def substrings(self) -> MultiIndexHashing:
        """The hashing scheme that splits codes into substrings."""
        return MultiIndexHashing(self.space, self.record.options["sub_vectors"])

    def derive(self, rows: DataFrame) -> DataFrame:
        """Return entries with ``substring``, ``row_id`` and the full code, so searches need not read the table."""
        return self.substrings.entries(rows)

    def search(self, queries: QueryBatch, rows: DataFrame | None = None) -> DataFrame:
        """Return the exact nearest live rows for each query, optionally within ``rows``; see ``nearest_neighbours``.

        Queries may specify a distance range, comparisons and a group, all of which are applied before the limit.
        """

        def lookup_entries(substrings: DataFrame) -> DataFrame:
            return self.entries(LookupValues(substrings, exactly=False)).drop(BUCKET)

        return self.substrings.search(
            lookup_entries,
            queries,
            self.table_rows if rows is None else rows,
            rows is not None,
        )
