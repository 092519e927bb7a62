"""Ingestion jobs: JSON uploads, batch appends and full overwrites."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from seekframe.jobs.datasets import (
    ATTRIBUTE_FIELDS,
    BOOLEAN,
    LONG,
    PASSAGES_SCHEMA,
    OUTPUT_COLUMNS,
    UPLOAD_FIELDS,
    fields,
)
from seekframe.jobs.workspace import Workspace, run_once
from seekframe.operators.changes import anti_join_stored
from seekframe.plans.ingest import ingest_lines, ingest_valid_uploads
from seekframe.sources.deliveries import InputSnapshot
from seekframe.sources.snapshot import Batch
from seekframe.streaming.sinks import unseen
from seekframe.table import Table


def get_uploads_table(work: Workspace) -> Table:
    """Return the uploads table, which records each row's line id, upload id and a bad-vector flag."""
    return work.table(
        "uploads",
        [
            *fields(line_id=LONG, upload_id=LONG),
            *UPLOAD_FIELDS,
            *fields(bad_vector=BOOLEAN),
        ],
    )


def ingest_uploads_strict(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Ingest each upload atomically and report its validation errors. The saved report also includes the reason."""
    work = Workspace(spark, data_dir, database_dir)
    table = get_uploads_table(work)
    with work.delivery("upload_lines") as snapshot:
        report = ingest_valid_uploads(
            snapshot.rows, UPLOAD_FIELDS, table, "upload_id", "line_id", snapshot.batch
        )
    return work.save("upload_report", report).drop("reason")


def _filter_new_lines(
    snapshot: InputSnapshot, table: Table, quarantine: Table
) -> DataFrame:
    """Return the input lines that earlier runs have not already ingested or quarantined."""
    if snapshot.is_first:
        return snapshot.rows
    processed_ids = (
        table.read().select("line_id").union(quarantine.read().select("line_id"))
    )
    return anti_join_stored(snapshot.fresh, processed_ids, ["line_id"])


def _ingest_uploads(
    work: Workspace, on_bad_vectors: Literal["drop", "fill"], fill_value: float = 0.0
) -> DataFrame:
    table = get_uploads_table(work)
    quarantine = work.quarantine("upload_lines")
    with work.delivery("upload_lines") as snapshot:
        lines = _filter_new_lines(snapshot, table, quarantine)
        counts = ingest_lines(
            lines,
            UPLOAD_FIELDS,
            table,
            quarantine,
            on_bad_vectors,
            fill_value,
            snapshot.batch,
        )
    work.report("ingest", counts)
    return table.read()


def ingest_uploads_drop(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Ingest the well-formed upload lines, dropping those with a vector of the wrong dimension."""
    return _ingest_uploads(Workspace(spark, data_dir, database_dir), "drop").select(
        "line_id", *UPLOAD_FIELDS.names
    )


def ingest_uploads_fill(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    fill_value: float = 0.0,
) -> DataFrame:
    """Ingest the well-formed upload lines, replacing wrong-dimension vectors with vectors of ``fill_value``."""
    ingested = _ingest_uploads(
        Workspace(spark, data_dir, database_dir), "fill", fill_value
    )
    return ingested.selectExpr("line_id", *UPLOAD_FIELDS.names, "bad_vector AS filled")


def ingest_typed_rows(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Ingest JSON rows of unsigned integers, doubles, booleans, dates and timestamps without loss or coercion."""
    work = Workspace(spark, data_dir, database_dir)
    table = work.table("attributes", [*fields(line_id=LONG), *ATTRIBUTE_FIELDS])
    quarantine = work.quarantine("attribute_lines")
    with work.delivery("attribute_lines") as snapshot:
        lines = _filter_new_lines(snapshot, table, quarantine)
        work.report(
            "ingest",
            ingest_lines(
                lines, ATTRIBUTE_FIELDS, table, quarantine, batch=snapshot.batch
            ),
        )
    return table.search().to_df()


def append_changes(work: Workspace, table: Table) -> None:
    """Append valid changes to a table, deduplicated by its ``change_id`` column, with one commit per feed batch.

    Late-arriving changes for an already appended batch are written in a separate commit.
    """

    def append(changes: DataFrame, batch: Batch) -> None:
        table.add_in_batches(
            unseen(changes.drop("arrived_at"), table, ["change_id"]),
            "batch_no",
            batch.as_writer,
        )

    work.deliver("passage_changes", append, per="change_id")


def append_batches(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Append the change feed to the passages table and return every row with its origin."""
    work = Workspace(spark, data_dir, database_dir)
    table = work.stored_passages(*fields(change_id=LONG))
    append_changes(work, table)
    origin_exprs = [
        "if(change_id IS NULL, 'stored', 'appended') AS origin",
        "coalesce(change_id, row_id) AS origin_id",
    ]
    return table.read().selectExpr(*origin_exprs, "row_id", *OUTPUT_COLUMNS)


def overwrite_table(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Overwrite the passages table with the valid rows of the tenant export in a single commit."""
    work = Workspace(spark, data_dir, database_dir)
    table = work.table("passages", [*PASSAGES_SCHEMA, *fields(export_line=LONG)])
    table.add(work.read("passages"), on_bad_vectors="keep", batch=run_once("load"))

    def overwrite(lines: DataFrame, batch: Batch) -> None:
        work.report("overwrite", table.add(lines, mode="overwrite", batch=batch))

    work.deliver("tenant_export", overwrite, per=None)
    return table.read().select("export_line", *OUTPUT_COLUMNS)
