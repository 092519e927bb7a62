"""The table API: the entry point for writes, indexing, search and maintenance."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import batched
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seekframe.columns import CHANGE, INSERTED, ROW_ID, VERSION, quoted, require_columns
from seekframe.indexes.base import Index
from seekframe.indexes.catalog import IndexCatalog, IndexSpec
from seekframe.operators.changes import (
    MergeRules,
    deletions,
    build_merge_changes,
    deduplicate_source,
    build_update_changes,
)
from seekframe.operators.knn import VectorSpace
from seekframe.operators.lookup import with_columns
from seekframe.operators.queries import QueryBatch
from seekframe.operators.refine import rescore
from seekframe.plans.filter_joins import FilterJoin
from seekframe.plans.indexed_filters import IndexedFilters, filter_rows
from seekframe.plans.key_lookup import lookup_rows_by_keys
from seekframe.plans.search import QueryType, QueryVectors, Search
from seekframe.sources import upkeep
from seekframe.sources.files import read_files
from seekframe.sources.schema import (
    BadVectorMode,
    RowInput,
    to_dataframe,
    conform_to_schema,
    handle_bad_vectors,
    enforce_not_null,
)
from seekframe.sources.snapshot import Batch
from seekframe.sources.store import BATCH, FILE, RowStore, WriteResult

UNCHANGED = "kept"
BATCHES_PER_PASS = 256


@dataclass(frozen=True)
class OptimizeReport:
    """The results of each stage of ``Table.optimize``."""

    compaction: upkeep.CompactionReport
    prune: upkeep.PruneReport
    refreshed_indexes: list[str]


class Table:
    """A stateless handle to the table stored in ``folder``. Every call sees the latest version.

    Each write is a single atomic commit. A write that specifies a ``batch`` is skipped if that
    batch has already been committed, which makes reruns and replays idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.name = name
        self.store = RowStore(spark, folder)
        self.indexes = IndexCatalog(self.store)

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        return self.store.snapshot().schema

    @property
    def version(self) -> int:
        """The latest version number."""
        return self.store.snapshot().version

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``row_id`` and the declared columns at the latest version, or at an earlier retained ``version``."""
        return self.store.rows(self.store.snapshot(version))

    def read_with_outcome(self, since: int) -> DataFrame:
        """Read the current rows with an added ``outcome`` column.

        The outcome is the row's latest change after version ``since`` (``inserted`` or ``updated``), or else ``kept``.
        """
        outcome_expr = f"if({VERSION} > {since}, {CHANGE}, '{UNCHANGED}') AS outcome"
        return (
            self.store.live_records(self.store.snapshot())
            .selectExpr("*", outcome_expr)
            .drop(CHANGE, VERSION, FILE)
        )

    def count_rows(self, where: str | None = None) -> int:
        """Count all rows, or only those matching a SQL predicate."""
        return (
            self.filters([where]).counts().first().row_count
            if where
            else self.read().count()
        )

    def filters(self, predicates: Sequence[str]) -> IndexedFilters:
        """Get rows and counts for several SQL predicates at once. Like all predicates, they use the scalar indexes."""
        return IndexedFilters(self.store, self.store.snapshot(), predicates)

    def join_filters(
        self, filters: DataFrame, keys: Sequence[str], predicate: str
    ) -> FilterJoin:
        """Get rows and counts for a DataFrame of filters. ``predicate`` refers to its columns as ``wanted.<column>``."""
        return FilterJoin(self.store, self.store.snapshot(), filters, keys, predicate)

    def fetch(self, hits: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join the table's ``columns`` onto ``hits`` by ``row_id``, replacing columns with the same names.

        Hits with no matching row are dropped. A small set of hits reads only the pages that contain them; a large
        set triggers a scan that shuffles little more than the matching rows.
        """
        snapshot = self.store.snapshot()
        fetch_columns = [name for name in dict.fromkeys(columns) if name != ROW_ID]
        require_columns(fetch_columns, snapshot.row_schema.names)
        return with_columns(
            hits.drop(*fetch_columns),
            partial(self.store.rows_near, snapshot),
            fetch_columns,
        )

    def rescore(
        self, candidates: DataFrame, queries: QueryBatch, space: VectorSpace
    ) -> DataFrame:
        """Rerank another retriever's candidates by exact distance, at the cost of a ``fetch``; see ``rescore``."""
        return rescore(
            candidates,
            partial(self.store.rows_near, self.store.snapshot()),
            queries,
            space,
        )

    def search(
        self,
        vector: QueryVectors | None = None,
        column: str | None = None,
        query_type: QueryType = "auto",
    ) -> Search:
        """Start a scan, or a vector, text or hybrid search; see ``Search``."""
        search = Search(self.store, query_type)
        return search if vector is None else search.vector(vector, column)

    def add(
        self,
        data: RowInput,
        mode: Literal["append", "overwrite"] = "append",
        on_bad_vectors: BadVectorMode = "error",
        fill_value: float = 0.0,
        batch: Batch | None = None,
    ) -> WriteResult:
        """Append rows, or overwrite all rows and drop their indexes.

        A supplied ``row_id`` is preserved and must be unique and not already in the table; rows without
        one are assigned a new id. See ``handle_bad_vectors`` for vectors of the wrong length.
        """
        if mode not in ("append", "overwrite"):
            raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
        snapshot = self.store.snapshot()
        if snapshot.has_committed(batch):
            return WriteResult(snapshot.version)
        rows = conform_to_schema(
            to_dataframe(self.spark, data, snapshot.row_schema), snapshot.row_schema
        )
        rows = handle_bad_vectors(rows, snapshot.row_schema, on_bad_vectors, fill_value)
        return self.store.apply(
            snapshot, _as_inserts(rows), mode, batch, mode == "overwrite"
        )

    def load(
        self,
        path: str,
        on_bad_vectors: BadVectorMode = "error",
        fill_value: float = 0.0,
    ) -> WriteResult:
        """Incrementally append the new Parquet files at ``path``, reading only the table's columns.

        The rows and their source files are recorded in the same commit, so an interruption cannot lose or duplicate
        rows, and deleted rows are never reloaded. Loaded files may be removed from ``path`` but must not be modified.
        """
        snapshot, new_files = self.store.take_new_files(self.store.snapshot(), path)
        if not new_files:
            return WriteResult(snapshot.version)
        schema = snapshot.row_schema
        rows = read_files(self.spark.read.schema(schema), path, new_files).select(
            *map(quoted, schema.names)
        )
        rows = handle_bad_vectors(
            conform_to_schema(rows, schema), schema, on_bad_vectors, fill_value
        )
        return self.store.apply(snapshot, _as_inserts(rows), "load")

    def adopt(self, path: str) -> WriteResult:
        """Like ``load``, but register the new files in place, without copying or validating them.

        Their ``row_id``s must be non-null, unique and new to the table. The table never modifies or deletes these files.
        """
        return self.store.adopt(self.store.snapshot(), path)

    def add_in_batches(
        self,
        rows: DataFrame,
        column: str,
        writer: str,
        on_bad_vectors: BadVectorMode = "error",
    ) -> None:
        """Append rows in one commit per batch number in ``column``, in ascending order.

        Batches that ``writer`` has already committed are skipped. Multiple batches are written in one pass over
        ``rows``. ``column`` is stored only if the table declares it. ``writer`` must identify this exact input:
        late-arriving rows of an already committed batch need a different writer name.
        """
        batch_numbers_df = (
            rows.select(quoted(column)).distinct().orderBy(quoted(column))
        )
        for chunk in batched(
            (number for (number,) in batch_numbers_df.toLocalIterator()),
            BATCHES_PER_PASS,
        ):
            snapshot = self.store.snapshot()
            pending = [
                number
                for number in chunk
                if not snapshot.has_committed(Batch(writer, number))
            ]
            if not pending:
                continue
            pending_df = rows.where(
                f"{quoted(column)} BETWEEN {pending[0]} AND {pending[-1]}"
            )
            batched_df = pending_df.withColumn(BATCH, F.expr(quoted(column)))
            schema = StructType([*snapshot.row_schema, StructField(BATCH, LongType())])
            conformed_df = conform_to_schema(
                batched_df if column in schema.names else batched_df.drop(column),
                schema,
            )
            inserts_df = _as_inserts(
                handle_bad_vectors(conformed_df, schema, on_bad_vectors)
            )
            self.store.append_batches(snapshot, inserts_df, writer, pending)

    def change(
        self,
        changes: Callable[[DataFrame], DataFrame],
        operation: str,
        batch: Batch | None = None,
        where: str | None = None,
    ) -> WriteResult:
        """Commit the change records that ``changes`` derives from the current rows, optionally filtered by ``where``.

        See ``seekframe.operators.changes`` for functions that build change records.
        """
        snapshot = self.store.snapshot()
        if snapshot.has_committed(batch):
            return WriteResult(snapshot.version)
        return self.store.apply(
            snapshot,
            changes(filter_rows(self.store, snapshot, where)),
            operation,
            batch,
        )

    def update(
        self,
        values: Mapping[str, Any],
        where: str | None = None,
        batch: Batch | None = None,
    ) -> WriteResult:
        """Set columns to literal values in the rows matching a SQL predicate, or in all rows by default."""
        return self._update(
            {name: F.lit(value) for name, value in values.items()}, where, batch
        )

    def update_sql(
        self,
        expressions: Mapping[str, str],
        where: str | None = None,
        batch: Batch | None = None,
    ) -> WriteResult:
        """Set columns to SQL expressions. The expressions and the predicate are evaluated on the pre-update row."""
        return self._update(
            {name: F.expr(expr) for name, expr in expressions.items()}, where, batch
        )

    def _update(
        self, assignments: Mapping[str, Column], where: str | None, batch: Batch | None
    ) -> WriteResult:
        update_schema = StructType(
            [field for field in self.schema if field.name in assignments]
        )

        def build_validated_updates(rows: DataFrame) -> DataFrame:
            return handle_bad_vectors(
                enforce_not_null(
                    build_update_changes(rows, assignments), update_schema
                ),
                update_schema,
            )

        return self.change(build_validated_updates, "update", batch, where)

    def delete(self, where: str, batch: Batch | None = None) -> WriteResult:
        """Delete the rows matching a SQL predicate. Rows for which it evaluates to null are kept."""
        if not where:
            raise ValueError(
                "a delete needs a predicate; use 'true' to delete all rows"
            )
        return self.change(deletions, "delete", batch, where)

    def merge(
        self,
        data: RowInput,
        rules: MergeRules,
        on_bad_vectors: BadVectorMode = "error",
        fill_value: float = 0.0,
        batch: Batch | None = None,
    ) -> WriteResult:
        """Merge ``data`` into the table in a single commit, according to ``rules``.

        Unless ``rules.delete_missing`` is set, a large table is read only where the merge keys can match;
        see ``lookup_rows_by_keys``.
        """
        snapshot = self.store.snapshot()
        if snapshot.has_committed(batch):
            return WriteResult(snapshot.version)
        schema = snapshot.row_schema
        source_df = deduplicate_source(to_dataframe(self.spark, data, schema), rules)
        source_df = source_df.drop(
            *(name for name in rules.sequence if name not in schema.names)
        )
        source_columns = source_df.columns
        merge_schema = StructType(
            [
                f
                for f in schema
                if f.name in source_columns
                or (rules.insert_unmatched and not f.nullable)
            ]
        )
        validated_df = handle_bad_vectors(
            conform_to_schema(source_df, merge_schema),
            merge_schema,
            on_bad_vectors,
            fill_value,
        )
        keys_df = validated_df.select(*map(quoted, rules.on))
        target_df = (
            self.store.rows(snapshot)
            if rules.delete_missing
            else lookup_rows_by_keys(self.store, snapshot, keys_df)
        )
        return self.store.apply(
            snapshot,
            build_merge_changes(target_df, validated_df, rules),
            "merge",
            batch,
        )

    def create_index(self, spec: IndexSpec, replace: bool = False) -> Index:
        """Build an index over all rows; see ``IndexCatalog.create``."""
        return self.indexes.create(spec, replace=replace)[0]

    def footprint(self) -> upkeep.StorageStats:
        """Return the table's file count, version count and size in bytes."""
        return upkeep.footprint(self.store)

    def compact(self, target_file_bytes: int | None = None) -> upkeep.CompactionReport:
        """Rewrite small and outdated files into fewer, larger ones without changing the data."""
        return upkeep.compact(self.store, target_file_bytes)

    def prune(
        self,
        older_than: timedelta = upkeep.DEFAULT_RETENTION,
        delete_unverified: bool = False,
    ) -> upkeep.PruneReport:
        """Expire old versions and free their storage; see ``seekframe.sources.upkeep.prune``."""
        return upkeep.prune(self.store, older_than, delete_unverified)

    def optimize(
        self,
        older_than: timedelta = upkeep.DEFAULT_RETENTION,
        delete_unverified: bool = False,
        target_file_bytes: int | None = None,
    ) -> OptimizeReport:
        """Compact, then prune, then refresh the indexes.

        Each stage commits separately, so an interrupted run leaves the table readable and a rerun finishes the work.
        """
        compaction_report = self.compact(target_file_bytes)
        prune_report = self.prune(older_than, delete_unverified)
        version_before_refresh = self.version
        refreshed_indexes = self.indexes.refresh(consolidate=True)
        if self.version > version_before_refresh:
            # The refresh committed a new version, so the previous one may now be eligible for pruning.
            prune_report = prune_report.followed_by(
                self.prune(older_than, delete_unverified)
            )
        return OptimizeReport(compaction_report, prune_report, refreshed_indexes)


def _as_inserts(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", f"'{INSERTED}' AS {CHANGE}")
