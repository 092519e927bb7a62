"""Streaming jobs that read an input table as a file stream.

Each run processes all available files. Rerun a job with the same ``database_dir`` to
resume from its checkpoint or to pick up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.functions.text import inverse_document_frequency
from seekframe.indexes.catalog import IndexSpec
from seekframe.jobs.approximate_search import read_decoded_entries
from seekframe.jobs.datasets import (
    BODY_VECTORS,
    DOUBLE,
    INT,
    LONG,
    PASSAGES_SCHEMA,
    SAME_TENANT,
    SCHEMAS,
    OUTPUT_COLUMNS,
    TIME,
    UPLOAD_FIELDS,
    fields,
)
from seekframe.jobs.loads import get_uploads_table
from seekframe.jobs.workspace import Workspace
from seekframe.operators.bm25 import text_search
from seekframe.operators.edit_log import requested_for_deletion
from seekframe.operators.postings import term_statistics
from seekframe.operators.quantizer import train_quantizer
from seekframe.operators.queries import QueryBatch
from seekframe.operators.repeated import search_deduplicated
from seekframe.plans.ingest import ingest_lines
from seekframe.sources.snapshot import Batch
from seekframe.streaming import sinks


def stream_append(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Append the change feed to a new table, deduplicating redelivered changes by ``change_id``."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.table("changes", SCHEMAS["passage_changes"])
    sink = sinks.append_sink(table, once_per=["change_id"])
    workspace.stream(
        "passage_changes", workspace.guarded("passage_changes", sink), table
    )
    return table.read().select("change_id", *OUTPUT_COLUMNS)


def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Ingest upload lines, filling invalid vectors and quarantining malformed lines. Return counts per upload."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = get_uploads_table(workspace)
    quarantine = workspace.quarantine("upload_lines")

    def ingest_batch(lines: DataFrame, batch: Batch) -> None:
        workspace.report(
            "ingest",
            ingest_lines(lines, UPLOAD_FIELDS, table, quarantine, "fill", batch=batch),
        )

    workspace.stream("upload_lines", ingest_batch, table)
    lines = (
        table.read()
        .select("upload_id", "bad_vector")
        .union(quarantine.read().selectExpr("upload_id", "NULL"))
    )
    return lines.groupBy("upload_id").agg(
        F.expr("count(bad_vector) AS rows_written"),
        F.expr("count_if(bad_vector) AS rows_filled"),
        F.expr("count_if(bad_vector IS NULL) AS lines_quarantined"),
    )


def stream_upsert(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the passages, keeping the latest change per id regardless of arrival order.

    Large tables first get a scalar index on ``id``, so each batch reads only the affected rows instead of all keys.
    """
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages(
        *fields(change_id=LONG, batch_no=INT, arrived_at=TIME)
    )
    if table.store.snapshot().is_large:
        table.indexes.ensure(IndexSpec.scalar("id"))
    sink = sinks.upsert_latest_sink(table, ["id"], sequence=["updated_at", "change_id"])
    workspace.stream(
        "passage_changes", workspace.guarded("passage_changes", sink), table
    )
    return table.read().selectExpr(
        "if(load_no IS NULL, NULL, row_id) AS old_row_id", "change_id", *OUTPUT_COLUMNS
    )


def stream_delete_ids(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Apply delete requests from the edit log as they arrive."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages()
    workspace.stream(
        "passage_edits", sinks.delete_sink(table, requested_for_deletion), table
    )
    return table.read().select("row_id", "id", "tenant", "status")


def stream_fts_index(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Build a full-text index incrementally from streamed passages and return its term statistics."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.table(
        "bodies", [PASSAGES_SCHEMA["row_id"], PASSAGES_SCHEMA["body"]]
    )
    table.indexes.ensure(IndexSpec.text("body"))

    def append_batch(passages: DataFrame, batch: Batch) -> None:
        table.add(passages.select("row_id", "body"), batch=batch)

    workspace.stream("passages", sinks.with_index_refresh(append_batch, table), table)
    index = table.indexes["body_idx"]
    (doc_count,) = index.totals().documents
    idf = inverse_document_frequency("df", str(doc_count)).alias("idf")
    return term_statistics(index.stored()).select("term", "df", "total_tf", idf)


def stream_vector_index(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Train a quantizer on the passages, then encode and index change feed vectors as they arrive."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.table(
        "vectors", [PASSAGES_SCHEMA["row_id"], PASSAGES_SCHEMA["vector"]]
    )
    if not table.indexes.all():
        model = train_quantizer(workspace.read("passages"), BODY_VECTORS, sub_vectors=8)
        table.create_index(IndexSpec.from_model("vector", model))

    def append_batch(changes: DataFrame, batch: Batch) -> None:
        vectors = changes.where(BODY_VECTORS.usable()).selectExpr(
            "change_id AS row_id", "vector"
        )
        table.add(sinks.unseen(vectors, table, ["row_id"]), batch=batch)

    workspace.stream(
        "passage_changes", sinks.with_index_refresh(append_batch, table), table
    )
    return read_decoded_entries(table.indexes["vector_idx"]).withColumnRenamed(
        "row_id", "change_id"
    )


def stream_search_queries(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Run logged text queries as they arrive, deduplicated by ``query_id`` and scoped to their tenant."""
    workspace = Workspace(spark, data_dir, database_dir)
    passages = workspace.stored_passages()
    (index,) = passages.indexes.ensure(IndexSpec.text("body", with_positions=False))
    results_table = workspace.table(
        "answers", fields(query_id=LONG, rank=INT, hit_row_id=LONG, _score=DOUBLE)
    )

    def search(queries: DataFrame) -> DataFrame:
        query_batch = QueryBatch(queries, ["query_id"], within="tenant")
        return search_deduplicated(
            query_batch,
            ["query_text"],
            lambda distinct: text_search(index, distinct, passages.read()),
        )

    workspace.stream(
        "query_log",
        sinks.search_results_sink(results_table, ["query_id"], search),
        results_table,
    )
    return sinks.read_hits(results_table)


def stream_standing_searches(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain the 10 nearest neighbours of each saved search as passages arrive."""
    workspace = Workspace(spark, data_dir, database_dir)
    results_table = workspace.table(
        "nearest", fields(request_id=LONG, rank=INT, hit_row_id=LONG, _distance=DOUBLE)
    )
    requests = workspace.requests(conditions=[SAME_TENANT])
    workspace.stream(
        "passages",
        sinks.nearest_neighbours_sink(results_table, requests, BODY_VECTORS),
        results_table,
    )
    return sinks.read_hits(results_table)
