"""Table maintenance jobs: catalog operations, compaction, version pruning and the combined optimize job."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.database import Database
from seekframe.indexes.catalog import IndexSpec
from seekframe.jobs.datasets import (
    CONTENT_FIELDS,
    IS_EXPIRED,
    LONG,
    PASSAGES_SCHEMA,
    SCHEMAS,
    OUTPUT_COLUMNS,
    fields,
)
from seekframe.jobs.loads import append_changes
from seekframe.jobs.workspace import Workspace
from seekframe.jobs.writes import make_merge_sink
from seekframe.operators.changes import anti_join_stored
from seekframe.session import run_concurrently, materialize
from seekframe.sources.deliveries import InputSnapshot
from seekframe.sources.upkeep import DEFAULT_RETENTION
from seekframe.streaming.feeds import split_by_batch
from seekframe.table import Table


def _append_by_load(
    table: Table, snapshot: InputSnapshot, load_filter: str = "true"
) -> None:
    """Append the passages that match ``load_filter`` and are not yet in the table, with one commit per load."""
    passages_df = snapshot.fresh.where(load_filter)
    passages_df = (
        passages_df
        if snapshot.is_first
        else anti_join_stored(passages_df, table.read(), ["row_id"])
    )
    table.add_in_batches(
        passages_df, "load_no", snapshot.batch.as_writer, on_bad_vectors="keep"
    )


def compact_small_files(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Append the passages one load at a time, then compact the resulting small files."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.table("passages", PASSAGES_SCHEMA)
    with workspace.delivery("passages") as snapshot:
        _append_by_load(table, snapshot)
    workspace.report("compaction", table.compact())
    return table.read().select("row_id", *OUTPUT_COLUMNS)


def upsert_batches_optimize(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into a new table batch by batch, then compact the table and prune old versions."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.table("passages", CONTENT_FIELDS, keys=["id"])
    workspace.deliver(
        "passage_changes", split_by_batch(make_merge_sink(workspace, table), "batch_no")
    )
    footprint_before = table.footprint()
    optimize_stats = table.optimize(older_than=timedelta(0))
    workspace.report(
        "optimize",
        {
            "before": footprint_before,
            "done": optimize_stats,
            "after": table.footprint(),
        },
    )
    return table.read().select(*OUTPUT_COLUMNS)


def optimize_table(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Compare metrics before and after optimizing a table with small files, deleted rows and stale indexes."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.table("passages", PASSAGES_SCHEMA)
    with workspace.delivery("passages") as snapshot:
        _append_by_load(table, snapshot, f"load_no < {workspace.latest_load}")
        table.indexes.ensure(IndexSpec.scalar("id"), IndexSpec.text("body"))
        _append_by_load(table, snapshot, f"load_no >= {workspace.latest_load}")
        table.delete(IS_EXPIRED, snapshot.batch)

    def compute_metrics(phase: str) -> DataFrame:
        footprint = table.footprint()
        counts_df = table.read().selectExpr(
            "count(*) AS row_count", "count(DISTINCT id) AS distinct_ids"
        )
        metrics_df = counts_df.unionByName(
            table.indexes.statistics().select("unindexed_rows"),
            allowMissingColumns=True,
        )
        return metrics_df.selectExpr(
            f"'{phase}' AS phase",
            *(f"max({name}) AS {name}" for name in metrics_df.columns),
            f"{footprint.data_files}L AS data_files",
            f"{footprint.kept_versions}L AS kept_versions",
        )

    # Materialize now, because optimize() deletes the files this DataFrame reads.
    before_df = materialize(compute_metrics("before"))
    workspace.report("optimize", table.optimize(older_than=timedelta(0)))
    return before_df.union(compute_metrics("after"))


def prune_old_versions(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Append and compact the change feed, then report the space freed by pruning with default and zero retention.

    Files written by an earlier process are expired but not deleted from storage. The result counts them, and the
    report lists their paths.
    """
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.table("changes", [*fields(change_id=LONG), *CONTENT_FIELDS])
    append_changes(workspace, table)
    table.compact()

    def prune_and_report(retention: timedelta, delete_unverified: bool) -> DataFrame:
        prune_stats = table.prune(retention, delete_unverified)
        footprint = table.footprint()
        workspace.report("prune", prune_stats)
        return table.read().selectExpr(
            f"{int(retention.total_seconds())}L AS retention_seconds",
            f"{delete_unverified} AS delete_unverified",
            f"{prune_stats.versions_removed}L AS versions_removed",
            f"{prune_stats.bytes_removed}L AS bytes_removed",
            f"{sum(workspace.database.files.usage(path).files for path in prune_stats.left_behind)}L AS files_left_behind",
            f"{sum(prune_stats.left_behind.values())}L AS bytes_left_behind",
            f"{footprint.kept_versions}L AS kept_versions",
            f"{footprint.stored_bytes}L AS stored_bytes",
            "count(*) AS row_count",
        )

    return prune_and_report(DEFAULT_RETENTION, False).union(
        prune_and_report(timedelta(0), True)
    )


def _list_tables(database: Database, phase: str) -> DataFrame:
    def describe_table(table: Table) -> DataFrame:
        metadata = {
            "phase": phase,
            "table_name": table.name,
            "column_names": table.schema.names,
        }
        metadata_columns = [
            F.lit(value).alias(name) for name, value in metadata.items()
        ]
        return table.read().agg(*metadata_columns, F.expr("count(*) AS row_count"))

    return reduce(
        DataFrame.union,
        (describe_table(database.open_table(name)) for name in database.table_names()),
    )


def database_table_lifecycle(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Create and load tables, then list them before and after dropping one and reopening the database."""
    workspace = Workspace(spark, data_dir, database_dir)
    live_table = workspace.table("live", PASSAGES_SCHEMA)
    archive_table = workspace.table("old", SCHEMAS["passage_archive"])
    workspace.table("spare", PASSAGES_SCHEMA)
    run_concurrently(
        spark,
        lambda: live_table.load(workspace.path("passages"), on_bad_vectors="keep"),
        lambda: archive_table.load(workspace.path("passage_archive")),
    )
    # Materialize now, because dropping a table deletes files this DataFrame reads.
    before_drop_df = materialize(_list_tables(workspace.database, "loaded"))
    workspace.database.drop_table("old")
    return before_drop_df.union(
        _list_tables(Database(spark, workspace.database.folder), "dropped")
    )
