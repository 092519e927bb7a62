"""Evaluate a DataFrame of filters by joining it with a table's scalar indexes.

The filters share one SQL predicate that references their values as ``wanted.<column>``. Each condition that compares an
indexed column with such a value is a *lookup*. The indexes are first used to estimate each lookup's row count per
filter. Only a filter's most selective lookup is expanded into candidates, so a common status adds no candidates when
combined with a rare tenant. The candidates are then checked against the other indexes' entries, and only those that
pass are fetched from the table. Filters with identical values are deduplicated and evaluated once.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.columns import ROW_ID, quoted, require_columns
from seekframe.errors import SchemaError
from seekframe.functions.predicates import Conjunct, split_conjuncts
from seekframe.indexes.base import BUCKET
from seekframe.indexes.catalog import IndexCatalog
from seekframe.indexes.scalar import VALUE, BTreeIndex, LabelListIndex, ScalarIndex
from seekframe.operators.counting import ROW_COUNT
from seekframe.operators.lookup import LookupValues, fetch
from seekframe.operators.skew import filter_by_keys, salted_join
from seekframe.session import fits_broadcast, materialize
from seekframe.sources.snapshot import Snapshot
from seekframe.sources.store import RowStore

FILTER_STRUCT = "wanted"

_KEYS = "_filter_keys"
_FLIPPED_OPERATORS = {"<": ">", "<=": ">=", ">": "<", ">=": "<="}


def _join_with_filters(rows: DataFrame, filters: DataFrame, key: str) -> DataFrame:
    """Join rows with filters on a possibly skewed ``key``. Broadcast the filters if they fit, otherwise salt the join."""
    if fits_broadcast(filters):
        return rows.join(F.broadcast(filters), key)
    return salted_join(rows, filters, [key], [ROW_ID])


class _IndexLookup(ABC):
    """A lookup on one index, for the filters that supply a non-null value. Each filter is a struct named ``wanted``.

    ``entries`` holds the ``value`` and ``row_id`` of a superset of the index entries that match any filter.
    """

    entries: DataFrame

    def __init__(self, index: ScalarIndex, filters: DataFrame, values: Iterable[str]):
        self.index = index
        self.column = index.record.columns[0]
        self.is_on = " OR ".join(f"{value} IS NOT NULL" for value in values)
        self._filters = filters.where(self.is_on)

    @abstractmethod
    def sizes(self) -> DataFrame:
        """Return one or more counts per filter, which sum to its estimated number of candidates."""

    @abstractmethod
    def candidates(self, filters: DataFrame) -> DataFrame:
        """Return one row per given filter and ``row_id`` that may match this lookup."""

    def gathered(self) -> Column:
        """Return the aggregate expression that rebuilds a row's column value from its index entries."""
        return F.max(quoted(self.column)).alias(self.column)


class _EqualityLookup(_IndexLookup):
    """Finds the rows whose indexed column equals a filter's value."""

    def __init__(self, index: ScalarIndex, filters: DataFrame, value: str):
        super().__init__(index, filters, [value])
        self._value = value
        self.entries = index.holders(
            LookupValues(self._probes(self._filters).select(VALUE))
        )

    def _probes(self, filters: DataFrame) -> DataFrame:
        return filters.selectExpr(FILTER_STRUCT, f"{self._value} AS {VALUE}")

    def sizes(self) -> DataFrame:
        counts = self.entries.groupBy(VALUE).count()
        probe_counts = salted_join(
            self._probes(self._filters), counts, [VALUE], [FILTER_STRUCT], "left"
        )
        return probe_counts.selectExpr(FILTER_STRUCT, "coalesce(count, 0)")

    def candidates(self, filters: DataFrame) -> DataFrame:
        return _join_with_filters(self.entries, self._probes(filters), VALUE).select(
            FILTER_STRUCT, ROW_ID
        )


class _AnyLabelLookup(_EqualityLookup):
    """Finds the rows that contain any of a filter's labels."""

    def _probes(self, filters: DataFrame) -> DataFrame:
        return filters.selectExpr(
            FILTER_STRUCT, f"explode_outer(array_distinct({self._value})) AS {VALUE}"
        )

    def candidates(self, filters: DataFrame) -> DataFrame:
        return super().candidates(filters).distinct()

    def gathered(self) -> Column:
        return F.collect_set(quoted(self.column)).alias(self.column)


class _RangeLookup(_IndexLookup):
    """Finds the rows between a filter's lower and upper bounds, inclusive."""

    index: BTreeIndex

    def __init__(
        self,
        index: BTreeIndex,
        filters: DataFrame,
        start: str = "NULL",
        end: str = "NULL",
    ):
        super().__init__(index, filters, [start, end])
        value_type = index.snapshot.schema[self.column].dataType.simpleString()
        self._bounds = (
            f"CAST({start} AS {value_type}) AS _low",
            f"CAST({end} AS {value_type}) AS _high",
        )
        self._reached = index.buckets_for(*self._ranges(self._filters), closed=True)
        self.entries = index.entries_in(self._reached)

    def _ranges(self, filters: DataFrame) -> tuple[DataFrame, list[str], str, str]:
        return (
            filters.selectExpr(FILTER_STRUCT, *self._bounds),
            [FILTER_STRUCT],
            "_low",
            "_high",
        )

    def sizes(self) -> DataFrame:
        counts = self.entries.groupBy(BUCKET).count()
        return salted_join(
            self._reached, counts, [BUCKET], [FILTER_STRUCT], "left"
        ).selectExpr(FILTER_STRUCT, "coalesce(count, 0)")

    def candidates(self, filters: DataFrame) -> DataFrame:
        return self.index.between(*self._ranges(filters), closed=True).select(
            FILTER_STRUCT, ROW_ID
        )


def _referenced_filter_columns(conjunct: Conjunct) -> list[str]:
    """Return the filter columns that a conjunct references."""
    return sorted(
        name.removeprefix(f"{FILTER_STRUCT}.")
        for name in conjunct.columns
        if name.startswith(f"{FILTER_STRUCT}.")
    )


def _combine_conditions(conditions: Iterable[Conjunct]) -> Column:
    def to_optional_condition(conjunct: Conjunct) -> Column:
        null_checks = (
            F.col(FILTER_STRUCT)[name].isNull()
            for name in _referenced_filter_columns(conjunct)
        )
        return reduce(operator.or_, null_checks, conjunct.condition)

    return reduce(operator.and_, map(to_optional_condition, conditions), F.lit(True))


class FilterJoin:
    """Evaluates any number of ``filters``, identified by their ``keys``, against one table snapshot.

    ``predicate`` is SQL such as ``tenant = wanted.tenant AND rating >= wanted.least``. A conjunct is skipped for a
    filter if any filter value it references is null. Indexes support ``=``, ``<``, ``<=``, ``>``, ``>=`` and
    ``arrays_overlap`` between the indexed column and a value of the same type; other conditions are evaluated on fetched
    rows. A filter that cannot use any index would have to be compared with every row, so it raises ``ValueError``.
    """

    def __init__(
        self,
        store: RowStore,
        snapshot: Snapshot,
        filters: DataFrame,
        keys: Sequence[str],
        predicate: str,
    ):
        require_columns(keys, filters.columns)
        if FILTER_STRUCT in map(str.lower, snapshot.schema.names):
            raise SchemaError(
                f"the column {FILTER_STRUCT} would hide the values of the filters"
            )
        self._store, self._snapshot = store, snapshot
        self._keys = [F.col(_KEYS)[name].alias(name) for name in keys]
        conditions = split_conjuncts(store.spark, predicate)
        filter_columns = sorted(
            {
                name
                for conjunct in conditions
                for name in _referenced_filter_columns(conjunct)
            }
        )
        if not filter_columns:
            raise ValueError(
                f"the predicate names no column of the filters as {FILTER_STRUCT}.<column>"
            )
        structs = F.struct(*map(quoted, keys)).alias(_KEYS), F.struct(
            *map(quoted, filter_columns)
        ).alias(FILTER_STRUCT)
        self._asked = materialize(filters.select(*structs))
        self._filters = materialize(self._asked.select(FILTER_STRUCT).distinct())
        self._lookups: list[_IndexLookup] = []
        self._on_entries: list[Conjunct] = []
        self._on_rows: list[Conjunct] = []
        self._assign(conditions)
        uses_index = " OR ".join(lookup.is_on for lookup in self._lookups) or "false"
        if (
            unindexed_filter := self._asked.where(f"NOT ({uses_index})")
            .select(self._keys)
            .first()
        ):
            raise ValueError(
                f"no index serves any condition of the filter {unindexed_filter.asDict()}"
            )

    def rows(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return each filter's keys with the ``row_id`` and ``columns`` of every matching row."""
        require_columns(columns, self._snapshot.schema.names)
        matches = _join_with_filters(self._matches(columns), self._asked, FILTER_STRUCT)
        return matches.select(*self._keys, ROW_ID, *map(quoted, columns))

    def counts(self) -> DataFrame:
        """Return each filter's keys and ``row_count``. No indexed row is read if the indexes cover all conditions."""
        partial_counts = (
            self._matches([])
            .selectExpr(FILTER_STRUCT, "1L AS rows")
            .union(self._filters.selectExpr(FILTER_STRUCT, "0L"))
        )
        counts = partial_counts.groupBy(FILTER_STRUCT).agg(
            F.sum("rows").alias(ROW_COUNT)
        )
        return salted_join(self._asked, counts, [FILTER_STRUCT], [_KEYS]).select(
            *self._keys, ROW_COUNT
        )

    def _assign(self, conditions: Sequence[Conjunct]) -> None:
        scalar_indexes = (
            index
            for index in IndexCatalog(self._store).all(self._snapshot)
            if isinstance(index, ScalarIndex)
        )
        index_by_column = {
            index.record.columns[0].lower(): index for index in scalar_indexes
        }
        bounds: dict[BTreeIndex, dict[str, str]] = defaultdict(dict)
        for conjunct in conditions:
            column, op, value = self._as_comparison(conjunct) or ("", "", "")
            index, side = index_by_column.get(column), (
                "start" if op.startswith(">") else "end"
            )
            if isinstance(index, LabelListIndex) and op == "arrays_overlap":
                self._lookups.append(_AnyLabelLookup(index, self._filters, value))
            elif index and not isinstance(index, LabelListIndex) and op == "=":
                self._lookups.append(_EqualityLookup(index, self._filters, value))
            elif (
                isinstance(index, BTreeIndex)
                and op in _FLIPPED_OPERATORS
                and side not in bounds[index]
            ):
                bounds[index][side] = value
            else:
                self._on_rows.append(conjunct)
                continue
            self._on_entries.append(conjunct)
        self._lookups += [
            _RangeLookup(index, self._filters, **index_bounds)
            for index, index_bounds in bounds.items()
        ]

    def _as_comparison(self, conjunct: Conjunct) -> tuple[str, str, str] | None:
        """Return (column, operator, value SQL) if the conjunct compares a column with a filter value of the same type."""
        if (
            conjunct.comparison is None
            or len(names := _referenced_filter_columns(conjunct)) != 1
        ):
            return None
        column, op, other = conjunct.comparison
        if column.startswith(f"{FILTER_STRUCT}."):
            column, op = other, _FLIPPED_OPERATORS.get(op, op)
        column_types = {
            field.name.lower(): field.dataType.simpleString()
            for field in self._snapshot.schema
        }
        value = f"{FILTER_STRUCT}.{quoted(names[0])}"
        return (
            (column, op, value)
            if column_types.get(column) == self._filters.selectExpr(value).dtypes[0][1]
            else None
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Each distinct filter, as ``wanted``, paired with every ``row_id`` from its most selective lookup."""
        sizes = (
            lookup.sizes().select("*", F.lit(lookup_id))
            for lookup_id, lookup in enumerate(self._lookups)
        )
        sizes_by_lookup = (
            reduce(DataFrame.union, sizes)
            .toDF(FILTER_STRUCT, "size", "lookup")
            .groupBy(FILTER_STRUCT, "lookup")
        )
        totals_by_filter = sizes_by_lookup.agg(F.sum("size").alias("size")).groupBy(
            FILTER_STRUCT
        )
        best_lookups = materialize(
            totals_by_filter.agg(
                F.min(F.struct("size", "lookup"))["lookup"].alias("lookup")
            )
        )
        candidate_dfs = (
            lookup.candidates(best_lookups.where(f"lookup = {lookup_id}"))
            for lookup_id, lookup in enumerate(self._lookups)
        )
        return materialize(reduce(DataFrame.union, candidate_dfs))

    @cached_property
    def _passing_entries(self) -> DataFrame:
        """The candidates that satisfy all indexed conditions. A value that no filter looks up is read as null."""
        if not self._lookups:
            return self._filters.withColumn(ROW_ID, F.lit(0).cast("long"))
        entries = (
            lookup.entries.select(ROW_ID, F.col(VALUE).alias(lookup.column))
            for lookup in self._lookups
        )
        all_entries = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), entries
        )
        aggregates = {lookup.column: lookup.gathered() for lookup in self._lookups}
        entries_by_row = filter_by_keys(
            all_entries, self.candidates.select(ROW_ID), "left_semi"
        ).groupBy(ROW_ID)
        candidate_values = fetch(
            self.candidates, entries_by_row.agg(*aggregates.values()), list(aggregates)
        )
        return materialize(
            candidate_values.where(_combine_conditions(self._on_entries)).select(
                FILTER_STRUCT, ROW_ID
            )
        )

    def _matches(self, columns: Sequence[str]) -> DataFrame:
        residual_columns = set().union(
            *(conjunct.columns for conjunct in self._on_rows)
        )
        root_columns = {name.partition(".")[0] for name in residual_columns} | {
            name.strip("`") for name in residual_columns
        }
        required_columns = [
            name
            for name in self._snapshot.schema.names
            if name in columns or name.lower() in root_columns
        ]
        matches = self._passing_entries
        if required_columns := [name for name in required_columns if name != ROW_ID]:
            matches = fetch(
                matches,
                partial(self._store.rows_near, self._snapshot),
                required_columns,
            )
        return matches.where(_combine_conditions(self._on_rows))
