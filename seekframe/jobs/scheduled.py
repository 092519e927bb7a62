"""Scheduled job that incrementally loads files from a landing directory into a searchable table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seekframe.indexes.catalog import IndexSpec
from seekframe.jobs.datasets import IS_EXPIRED, PASSAGES_SCHEMA, SAME_TENANT
from seekframe.jobs.workspace import Workspace
from seekframe.operators.bm25 import text_search

INDEXES = [
    IndexSpec.text("body", with_positions=False),
    IndexSpec.scalar("tenant", "Bitmap"),
]


def scheduled_load_search(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load new files, delete expired rows, optimize the table and its indexes, and run the saved searches.

    Files are read from ``landing_dir``, which defaults to the ``passages`` input table. Each search returns its top 10
    passages by BM25 on the body, filtered by tenant if specified, with the table's row count as ``table_rows``. Each
    step commits separately and processes only pending work, so the next run resumes after an interruption at any point.
    """
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.table("passages", PASSAGES_SCHEMA)
    loaded_count = table.load(
        landing_dir or workspace.path("passages"), on_bad_vectors="keep"
    ).inserted
    deleted_count = table.delete(IS_EXPIRED).deleted
    optimize_stats = table.optimize()
    body_index, tenant_index = table.indexes.ensure(*INDEXES)

    index_stats = [row.asDict() for row in table.indexes.statistics().collect()]
    workspace.report(
        "run",
        {
            "loaded_rows": loaded_count,
            "deleted_rows": deleted_count,
            "upkeep": optimize_stats,
            "indexes": index_stats,
        },
    )
    row_count = index_stats[0]["indexed_rows"] + index_stats[0]["unindexed_rows"]
    hits_df = text_search(
        body_index,
        workspace.requests(conditions=[SAME_TENANT]),
        tenant_index.column_values(),
    )
    return workspace.save(
        "hits",
        hits_df.selectExpr(
            "request_id", "rank", "row_id", "_score", f"{row_count}L AS table_rows"
        ),
    )
