"""Scalar indexes: B-tree for ordered values, bitmap for low-cardinality columns, and label list for arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType

from seekframe.columns import ROW_ID, sql_in_list, quoted
from seekframe.errors import SchemaError
from seekframe.functions.predicates import Conjunct
from seekframe.indexes.base import BUCKET, Index
from seekframe.indexes.zones import GREATEST, LEAST, ZoneTrees, build_zone_tree
from seekframe.operators.lookup import LookupValues
from seekframe.session import estimated_bytes
from seekframe.sources.snapshot import IndexRecord
from seekframe.sources.store import INDEX_FOLDER

VALUE = "value"
# Sentinel bucket id that range lookups use to join rows written after the index was last updated.
UNINDEXED = -1
# Approximate size of each bucket of new entries written by an incremental refresh of a B-tree index.
INCREMENTAL_BUCKET_BYTES = 8 * 1024 * 1024

_WORD = f"shiftright({ROW_ID}, 6) AS word"
_BIT = f"shiftleft(1L, int({ROW_ID} & 63))"


class ScalarIndex(Index):
    """An index that maps the values of one column to the rows containing them."""

    key = VALUE

    def answers(self, conjunct: Conjunct) -> bool:
        """Return whether evaluating ``conjunct`` on ``as_bitmaps`` selects the same rows as on the table."""
        return conjunct.columns == {self.record.columns[0].lower()}

    def as_bitmaps(self) -> DataFrame:
        """Return the current entries as the indexed column, a ``word`` (block of 64 row ids) and its ``bits`` mask."""
        return self.entries().selectExpr(
            f"{VALUE} AS {quoted(self.record.columns[0])}", _WORD, f"{_BIT} AS bits"
        )

    def holders(self, lookup: LookupValues) -> DataFrame:
        """Return ``value`` and ``row_id`` for each row that matches a lookup value."""
        return self.entries(lookup).select(VALUE, ROW_ID)

    def _values(
        self, rows: DataFrame, expected_type: type[DataType] = AtomicType
    ) -> DataFrame:
        (column,) = self.record.columns
        if not isinstance(rows.schema[column].dataType, expected_type):
            raise SchemaError(
                f"a {self.kind} index does not suit {rows.schema[column].simpleString()}"
            )
        return rows.selectExpr(f"{quoted(column)} AS {VALUE}", ROW_ID)


class BTreeIndex(ScalarIndex):
    """An index sorted by value, for range queries and high-cardinality columns.

    Each bucket covers a value range whose bounds are stored in a zone tree. Entries are range-partitioned by
    value and row id, so a skewed value spans several normal-sized buckets.
    """

    kind = "BTree"

    def derive(self, rows: DataFrame) -> DataFrame:
        """Return entries with ``value`` and ``row_id``."""
        return self._values(rows)

    def row_ids(self, values: DataFrame) -> DataFrame:
        """Return the ids of rows that match any value in the single-column DataFrame ``values``."""
        return self.entries(LookupValues(values)).select(ROW_ID)

    def between(
        self,
        ranges: DataFrame,
        keys: Sequence[str],
        start: str,
        end: str,
        closed: bool = False,
    ) -> DataFrame:
        """Return each range's ``keys`` with the ``row_id`` and ``value`` of every row where start <= value < end.

        A null bound means unbounded, and ``closed`` makes the end inclusive. Each range is joined only with the
        buckets it overlaps, and buckets that no range overlaps are not read.
        """
        probes = self.buckets_for(ranges, keys, start, end, closed)
        candidates = self.entries_in(probes).join(probes, BUCKET)
        return candidates.where(_overlaps(VALUE, VALUE, closed)).select(
            *keys, ROW_ID, VALUE
        )

    def buckets_for(
        self,
        ranges: DataFrame,
        keys: Sequence[str],
        start: str,
        end: str,
        closed: bool = False,
    ) -> DataFrame:
        """Return each range's ``keys`` and bounds with every ``bucket`` that may contain matches; see ``between``."""
        bounds = ranges.selectExpr(
            *keys, f"{quoted(start)} AS _start", f"{quoted(end)} AS _end"
        )
        indexed_buckets = self._zones.descend(
            bounds, _overlaps(LEAST, GREATEST, closed)
        )
        return indexed_buckets.union(bounds.selectExpr("*", str(UNINDEXED)))

    def entries_in(self, buckets: DataFrame) -> DataFrame:
        """Return the entries with non-null values in each ``bucket`` returned by ``buckets_for``."""
        entries = (
            self.entries().fillna({BUCKET: UNINDEXED}).where(f"{VALUE} IS NOT NULL")
        )
        return LookupValues(buckets.select(BUCKET)).keep(entries, BUCKET)

    def _near(self, entries: DataFrame, lookup: LookupValues) -> DataFrame:
        """Prune buckets whose range contains no lookup value, regardless of the number of lookup values."""
        matches = self._zones.descend(
            lookup.values, f"{VALUE} >= {LEAST} AND {VALUE} <= {GREATEST}"
        )
        bucket_rows = matches.select(BUCKET).distinct().collect()
        return entries.where(
            sql_in_list(BUCKET, sorted(bucket_id for (bucket_id,) in bucket_rows))
        )

    @cached_property
    def _zones(self) -> ZoneTrees:
        value_type = self.snapshot.schema[
            self.record.columns[0]
        ].dataType.simpleString()
        schema = f"_level int, _parent int, _zone int, {LEAST} {value_type}, {GREATEST} {value_type}"
        parts = self.record.parts.values()
        zones = self.store.spark.read.schema(schema).parquet(
            *(self.store.path(part["zones"]) for part in parts)
        )
        return ZoneTrees(
            zones, [part["first_bucket"] for part in parts], self.record.buckets
        )

    def _bucketed(self, entries: DataFrame, record: IndexRecord) -> DataFrame:
        num_buckets = (
            math.ceil(estimated_bytes(entries) / INCREMENTAL_BUCKET_BYTES)
            if record.parts
            else record.buckets
        )
        partitioned = entries.repartitionByRange(
            max(1, min(num_buckets, record.buckets)), VALUE, ROW_ID
        )
        return partitioned.selectExpr(
            "*", f"{_next_bucket_id(record)} + spark_partition_id() AS {BUCKET}"
        )

    def _save(
        self, bucketed: DataFrame, folder: str, record: IndexRecord
    ) -> dict[str, Any]:
        super()._save(bucketed, folder, record)
        written = self.store.spark.read.schema(bucketed.schema).parquet(folder)
        zones_folder = self.store.new_folder(INDEX_FOLDER, "zones-")
        first_bucket = _next_bucket_id(record)
        build_zone_tree(written, VALUE, first_bucket, record.buckets).write.parquet(
            self.store.path(zones_folder)
        )
        return {"zones": zones_folder, "first_bucket": first_bucket}


def _overlaps(min_col: str, max_col: str, closed: bool) -> str:
    return f"(_start IS NULL OR {max_col} >= _start) AND (_end IS NULL OR {min_col} {'<=' if closed else '<'} _end)"


def _next_bucket_id(record: IndexRecord) -> int:
    """Where the buckets of the next part of an ordered index start."""
    return record.buckets * len(record.parts)


class BitmapIndex(ScalarIndex):
    """An index that stores a bitmap of rows per value, for low-cardinality columns.

    An entry covers 64 consecutive row ids, so filters on several columns are combined 64 rows at a time.
    """

    kind = "Bitmap"

    def derive(self, rows: DataFrame) -> DataFrame:
        """Return entries with ``value``, a ``word`` (block of 64 row ids) and its ``bits`` mask."""
        return _build_bitmaps(self._values(rows), VALUE)

    def matching(
        self, filters: DataFrame, keys: Sequence[str], also: Sequence[BitmapIndex] = ()
    ) -> DataFrame:
        """Return each filter's ``keys`` with the ``row_id`` of every row that matches it on the indexed column.

        Rows must also match on the columns of the ``also`` indexes, except where the filter value is null.
        """
        (indexed_column,) = self.record.columns
        filters = filters.where(f"{quoted(indexed_column)} IS NOT NULL")
        bitmaps = filters.join(self._bitmaps_for(filters), indexed_column)
        for index in also:
            (column,) = index.record.columns
            other_bitmaps = index._bitmaps_for(filters).withColumnRenamed(
                "bits", "_also"
            )
            joined = bitmaps.join(other_bitmaps, [column, "word"], "left")
            intersection_expr = (
                f"if({quoted(column)} IS NULL, bits, bits & coalesce(_also, 0))"
            )
            bitmaps = (
                joined.withColumn("bits", F.expr(intersection_expr))
                .drop("_also")
                .where("bits <> 0")
            )
        return bitmaps_to_row_ids(bitmaps, keys)

    def as_bitmaps(self) -> DataFrame:
        """See ``ScalarIndex``."""
        return self.entries().selectExpr(
            f"{VALUE} AS {quoted(self.record.columns[0])}", "word", "bits"
        )

    def holders(self, lookup: LookupValues) -> DataFrame:
        """See ``ScalarIndex``."""
        return bitmaps_to_row_ids(self.entries(lookup), [VALUE])

    def column_values(self) -> DataFrame:
        """Return the indexed column and ``row_id`` of every row, without reading indexed rows from the table."""
        return bitmaps_to_row_ids(self.as_bitmaps(), self.record.columns)

    def _bitmaps_for(self, filters: DataFrame) -> DataFrame:
        column = quoted(self.record.columns[0])
        return self.entries(LookupValues(filters.select(column))).selectExpr(
            f"{VALUE} AS {column}", "word", "bits"
        )

    def _holding(self, entries: DataFrame, row_ids: DataFrame) -> DataFrame:
        return entries.join(
            _build_bitmaps(row_ids).withColumnRenamed("bits", "_gone"), "word"
        ).where("bits & _gone <> 0")

    def _without(self, entries: DataFrame, row_ids: DataFrame) -> DataFrame:
        deleted = _build_bitmaps(row_ids).withColumnRenamed("bits", "_gone")
        cleared = entries.join(deleted, "word", "left").withColumn(
            "bits", F.expr("bits & ~coalesce(_gone, 0)")
        )
        return cleared.drop("_gone").where("bits <> 0")


def _build_bitmaps(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, F.expr(_WORD)).agg(F.expr(f"bit_or({_BIT}) AS bits"))


def bitmaps_to_row_ids(bitmaps: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode bitmaps into one row per set bit, with the given ``columns`` and the ``row_id``."""
    quoted_cols = list(map(quoted, columns))
    exploded = bitmaps.selectExpr(
        *quoted_cols, "word", "bits", "explode(sequence(0, 63)) AS _bit"
    )
    return exploded.where("getbit(bits, _bit) = 1").selectExpr(
        *quoted_cols, f"shiftleft(word, 6) + _bit AS {ROW_ID}"
    )


class LabelListIndex(ScalarIndex):
    """An inverted index from each label in an array column to the rows containing it."""

    kind = "LabelList"

    def derive(self, rows: DataFrame) -> DataFrame:
        """Return one entry with ``value`` and ``row_id`` for each distinct non-null label of a row."""
        return self._values(rows, ArrayType).selectExpr(
            f"explode({distinct_labels(VALUE)}) AS {VALUE}", ROW_ID
        )

    def answers(self, conjunct: Conjunct) -> bool:
        """See ``ScalarIndex``. Both supported functions match an array if and only if they match one of its labels."""
        return super().answers(conjunct) and conjunct.function in (
            "array_contains",
            "arrays_overlap",
        )

    def as_bitmaps(self) -> DataFrame:
        """See ``ScalarIndex``. Each label is wrapped in a single-element array."""
        (column,) = self.record.columns
        return super().as_bitmaps().withColumn(column, F.array(quoted(column)))

    def holding(
        self, filters: DataFrame, keys: Sequence[str], labels_col: str
    ) -> DataFrame:
        """Return each filter's ``keys`` with the ``row_id`` of every row containing any label in ``labels_col``.

        ``matched_labels`` is the number of distinct filter labels that the row contains, and ``has_all``
        indicates whether it contains all of them.
        """
        filter_labels = filters.selectExpr(
            *keys, f"{distinct_labels(labels_col)} AS _labels"
        ).selectExpr(*keys, "size(_labels) AS _wanted", f"explode(_labels) AS {VALUE}")
        # Repartitioning the entries by row id before the join is cheaper than shuffling the matches after it.
        entries = self.entries(LookupValues(filter_labels.select(VALUE))).repartition(
            ROW_ID
        )
        matches = entries.join(filter_labels, VALUE).groupBy(*keys, "_wanted", ROW_ID)
        match_counts = matches.agg(F.expr("int(count(*)) AS matched_labels"))
        return match_counts.selectExpr(
            *keys, ROW_ID, "matched_labels", "matched_labels = _wanted AS has_all"
        )


def distinct_labels(column: str) -> str:
    """Return a SQL expression for the distinct non-null elements of an array column."""
    return f"array_distinct(array_compact({quoted(column)}))"
