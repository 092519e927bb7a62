"""Sinks that commit each batch exactly once.

All state is stored in their tables, so no watermark is needed and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seekframe.columns import ROW_ID, quoted
from seekframe.operators.changes import MergeRules, anti_join_stored, deletions
from seekframe.operators.knn import NEAREST_FIRST, VectorSpace, nearest_neighbours
from seekframe.operators.lookup import filter_to_value_range
from seekframe.operators.queries import QueryBatch
from seekframe.operators.ranking import first_per_key
from seekframe.session import run_concurrently
from seekframe.sources.schema import BadVectorMode, split_rejects
from seekframe.sources.snapshot import Batch
from seekframe.sources.upkeep import DEFAULT_RETENTION
from seekframe.streaming.feeds import Sink
from seekframe.table import Table

# The id of the matched row in a search results table, where ``row_id`` identifies the result row itself.
HIT_ROW_ID = "hit_row_id"


def read_hits(table: Table) -> DataFrame:
    """Read the hits stored by ``search_results_sink`` or ``nearest_neighbours_sink`` in their original schema."""
    return table.read().drop(ROW_ID).withColumnRenamed(HIT_ROW_ID, ROW_ID)


def unseen(rows: DataFrame, table: Table, keys: Sequence[str]) -> DataFrame:
    """Return one row per key that is not yet in ``table``. Rows with equal keys are treated as duplicates.

    If keys increase over time, as is typical for a stream, only the table's recent files are read.
    """
    existing_df = filter_to_value_range(table.read(), rows, keys[0])
    return first_per_key(anti_join_stored(rows, existing_df, keys), keys, keys)


def append_sink(
    table: Table, once_per: Sequence[str] = (), on_bad_vectors: BadVectorMode = "error"
) -> Sink:
    """Create a sink that appends each batch, deduplicating redelivered rows on the ``once_per`` keys if given."""

    def sink(rows: DataFrame, batch: Batch) -> None:
        table.add(
            unseen(rows, table, once_per) if once_per else rows,
            on_bad_vectors=on_bad_vectors,
            batch=batch,
        )

    return sink


def merge_sink(table: Table, rules: MergeRules) -> Sink:
    """Create a sink that merges each batch into ``table``."""
    return lambda rows, batch: table.merge(rows, rules, batch=batch)


def upsert_latest_sink(
    table: Table, on: Sequence[str], sequence: Sequence[str]
) -> Sink:
    """Create a sink that upserts the latest change per key by ``sequence``, regardless of arrival order.

    The table stores the ``sequence`` columns to track each key's latest change. The last of these columns
    must be non-null in every change, and null in rows that have never been changed.
    """
    source, target = (
        ", ".join(f"{alias}.{quoted(name)}" for name in sequence)
        for alias in ("source", "target")
    )
    is_newer = (
        f"target.{quoted(sequence[-1])} IS NULL OR struct({source}) > struct({target})"
    )
    return merge_sink(table, MergeRules(on, update_matched=is_newer, sequence=sequence))


def delete_sink(
    table: Table, select_rows: Callable[[DataFrame, DataFrame], DataFrame]
) -> Sink:
    """Create a sink that deletes the rows returned by ``select_rows``, given the table's rows and the batch."""
    return lambda requests, batch: table.change(
        lambda rows: deletions(select_rows(rows, requests)), "delete", batch
    )


def search_results_sink(
    results: Table, keys: Sequence[str], search: Callable[[DataFrame], DataFrame]
) -> Sink:
    """Create a sink that runs ``search`` on the queries not yet in ``results`` and appends the hits."""

    def sink(queries: DataFrame, batch: Batch) -> None:
        results.add(
            search(unseen(queries, results, keys)).withColumnRenamed(
                ROW_ID, HIT_ROW_ID
            ),
            batch=batch,
        )

    return sink


def nearest_neighbours_sink(
    results: Table, queries: QueryBatch, space: VectorSpace
) -> Sink:
    """Maintain each saved query's nearest neighbours in ``results``, ranking new rows only against the stored hits."""

    def sink(rows: DataFrame, batch: Batch) -> None:
        top_k = queries.best_of(
            nearest_neighbours(rows, queries, space).unionByName(read_hits(results)),
            NEAREST_FIRST,
        )
        results.add(
            top_k.withColumnRenamed(ROW_ID, HIT_ROW_ID), mode="overwrite", batch=batch
        )

    return sink


def with_validation(
    sink: Sink, schema: StructType, reject_sink: Sink, required: Sequence[str] = ()
) -> Sink:
    """Route rows that conform to ``schema`` to ``sink``, and invalid rows with a ``reason`` to ``reject_sink``."""

    def wrapped_sink(rows: DataFrame, batch: Batch) -> None:
        valid_df, rejected_df = split_rejects(rows, schema, required)
        run_concurrently(
            rows.sparkSession,
            lambda: sink(valid_df, batch),
            lambda: reject_sink(rejected_df, batch),
        )

    return wrapped_sink


def with_index_refresh(sink: Sink, table: Table) -> Sink:
    """Refresh the indexes of ``table`` after each batch. New rows are searchable even before the refresh."""

    def wrapped_sink(rows: DataFrame, batch: Batch) -> None:
        sink(rows, batch)
        table.indexes.refresh()

    return wrapped_sink


def with_maintenance(
    sink: Sink,
    table: Table,
    every: int = 100,
    older_than: timedelta = DEFAULT_RETENTION,
) -> Sink:
    """Optimise ``table`` once per ``every`` batches. Tables are single-writer, so the stream runs the maintenance."""

    def wrapped_sink(rows: DataFrame, batch: Batch) -> None:
        sink(rows, batch)
        if (batch.number + 1) % every == 0:
            table.optimize(older_than)

    return wrapped_sink
