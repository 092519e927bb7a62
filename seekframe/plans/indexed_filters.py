"""Evaluate SQL filters using a table's available scalar indexes.

Each filter is split into conjuncts. A conjunct on a single indexed column is evaluated on that index's entries, which
are sorted by value, so Parquet skips most of them. The matching bitmaps are intersected, and rows are then fetched from
the pages that contain their ids. Multiple filters share one scan of each index.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.columns import ROW_ID
from seekframe.functions.predicates import split_conjuncts
from seekframe.indexes.catalog import IndexCatalog
from seekframe.indexes.scalar import LabelListIndex, ScalarIndex, bitmaps_to_row_ids
from seekframe.operators.counting import ROW_COUNT
from seekframe.operators.lookup import LookupValues
from seekframe.session import fits_broadcast, materialize
from seekframe.sources.snapshot import Snapshot
from seekframe.sources.store import RowStore

FILTER_NO = "_filter_no"


def _match_conditions(rows: DataFrame, conditions: Mapping[int, Column]) -> DataFrame:
    """Return each row once per condition it satisfies, with that condition's number as ``_filter_no``."""
    disjuncts = list(conditions.values())
    while len(disjuncts) > 1:
        disjuncts = [
            reduce(operator.or_, disjuncts[start : start + 2])
            for start in range(0, len(disjuncts), 2)
        ]
    if len(conditions) == 1:
        return rows.where(disjuncts[0]).withColumn(FILTER_NO, F.lit(*conditions))
    filter_nos = F.array(
        *(F.when(condition, filter_no) for filter_no, condition in conditions.items())
    )
    return (
        rows.where(disjuncts[0])
        .withColumn(FILTER_NO, F.explode(filter_nos))
        .where(f"{FILTER_NO} IS NOT NULL")
    )


class IndexedFilters:
    """Evaluates one or more SQL predicates against one table snapshot, with the same results as a full scan."""

    def __init__(self, store: RowStore, snapshot: Snapshot, predicates: Sequence[str]):
        self._store, self._snapshot = store, snapshot
        self._predicates = dict(enumerate(map(F.expr, predicates)))
        self._by_index: dict[ScalarIndex, dict[int, Column]] = defaultdict(dict)
        self._answered_in_full: set[int] = set()
        indexes = [
            index
            for index in IndexCatalog(store).all(snapshot)
            if isinstance(index, ScalarIndex)
        ]
        if (
            indexes
            and store.rows(snapshot)
            .selectExpr(*predicates)
            ._jdf.queryExecution()
            .analyzed()
            .deterministic()
        ):
            for filter_no, predicate in enumerate(predicates):
                self._assign(filter_no, predicate, indexes)

    def _assign(
        self, filter_no: int, predicate: str, indexes: Sequence[ScalarIndex]
    ) -> None:
        self._answered_in_full.add(filter_no)
        for conjunct in split_conjuncts(self._store.spark, predicate):
            index = next((index for index in indexes if index.answers(conjunct)), None)
            # An index entry holds only one label, so a second condition on the same list must be checked on the rows.
            if index is None or (
                isinstance(index, LabelListIndex) and filter_no in self._by_index[index]
            ):
                self._answered_in_full.discard(filter_no)
            elif filter_no in self._by_index[index]:
                self._by_index[index][filter_no] &= conjunct.condition
            else:
                self._by_index[index][filter_no] = conjunct.condition

    @cached_property
    def _indexes_used(self) -> list[int]:
        return [
            sum(filter_no in conditions for conditions in self._by_index.values())
            for filter_no in self._predicates
        ]

    @cached_property
    def _bitmaps(self) -> DataFrame:
        """The row id bitmap (``bits`` per ``word``) of each filter that uses an index, intersected across its indexes."""
        index_bitmaps = [
            _match_conditions(index.as_bitmaps(), conditions).selectExpr(
                FILTER_NO, "word", "bits", f"{index_no} AS _index"
            )
            for index_no, (index, conditions) in enumerate(self._by_index.items())
        ]
        bits_per_index = [
            f"bit_or(bits) FILTER (WHERE _index = {index_no})"
            for index_no in range(len(index_bitmaps))
        ]
        words = (
            reduce(DataFrame.union, index_bitmaps)
            .groupBy(FILTER_NO, "word")
            .agg(
                F.expr(
                    " & ".join(f"coalesce({bits}, -1L)" for bits in bits_per_index)
                ).alias("bits"),
                F.expr(
                    " + ".join(f"int({bits} IS NOT NULL)" for bits in bits_per_index)
                ).alias("_indexes"),
            )
        )
        matches_all_indexes = (
            f"_indexes = array({', '.join(map(str, self._indexes_used))})[{FILTER_NO}]"
        )
        return materialize(
            words.where(f"bits <> 0 AND {matches_all_indexes}").drop("_indexes")
        )

    def rows(self) -> DataFrame:
        """Return each table row once per filter it matches, with that filter's position as ``_filter_no``."""
        return self._rows_for(list(self._predicates))

    def counts(self) -> DataFrame:
        """Return the ``row_count`` per ``_filter_no``. A filter fully covered by indexes reads no indexed row."""
        filter_range = self._store.spark.range(len(self._predicates), numPartitions=1)
        partial_counts = [
            filter_range.selectExpr(f"int(id) AS {FILTER_NO}", "0L AS rows")
        ]
        if self._answered_in_full:
            bitmaps = self._bitmaps.where(
                F.col(FILTER_NO).isin(*self._answered_in_full)
            )
            partial_counts.append(bitmaps.selectExpr(FILTER_NO, "bit_count(bits)"))
        if uncovered_filters := [
            filter_no
            for filter_no in self._predicates
            if filter_no not in self._answered_in_full
        ]:
            partial_counts.append(
                self._rows_for(uncovered_filters).selectExpr(FILTER_NO, "1L")
            )
        return (
            reduce(DataFrame.union, partial_counts)
            .groupBy(FILTER_NO)
            .agg(F.sum("rows").alias(ROW_COUNT))
        )

    def _rows_for(self, filter_nos: list[int]) -> DataFrame:
        return _match_conditions(
            self._candidates(filter_nos),
            {filter_no: self._predicates[filter_no] for filter_no in filter_nos},
        )

    def _candidates(self, filter_nos: list[int]) -> DataFrame:
        """Return the rows selected by the indexes, or all rows if a filter has no index or a full scan is cheaper."""
        if all(self._indexes_used[filter_no] for filter_no in filter_nos):
            words = self._bitmaps.where(F.col(FILTER_NO).isin(filter_nos)).groupBy(
                "word"
            )
            row_ids = materialize(
                bitmaps_to_row_ids(words.agg(F.expr("bit_or(bits) AS bits")), [])
            )
            if fits_broadcast(row_ids):
                pruned_rows = self._store.rows_near(self._snapshot, row_ids)
                id_filter = LookupValues(row_ids).as_filter(ROW_ID)
                return (
                    pruned_rows.where(id_filter)
                    if id_filter
                    else pruned_rows.join(F.broadcast(row_ids), ROW_ID, "left_semi")
                )
        return self._store.rows(self._snapshot)


def filter_rows(
    store: RowStore, snapshot: Snapshot, predicate: str | None
) -> DataFrame:
    """Return the rows that match an SQL predicate, or all rows if it is ``None``."""
    return (
        IndexedFilters(store, snapshot, [predicate]).rows().drop(FILTER_NO)
        if predicate
        else store.rows(snapshot)
    )
