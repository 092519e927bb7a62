"""Jobs for scalar index lookups, index listing and index coverage statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seekframe.errors import AlreadyExistsError
from seekframe.indexes.catalog import IndexSpec
from seekframe.jobs.datasets import IS_EXPIRED, PASSAGES_SCHEMA
from seekframe.jobs.workspace import Workspace
from seekframe.jobs.writes import make_merge_sink
from seekframe.operators.lookup import with_columns

ALL_INDEX_SPECS = [
    IndexSpec.scalar("id", "BTree"),
    IndexSpec.scalar("status", "Bitmap"),
    IndexSpec.scalar("label_list", "LabelList"),
    IndexSpec.text("body"),
    IndexSpec.vector("vector"),
]
BITMAP_INDEXES = [
    IndexSpec.scalar("status", "Bitmap"),
    IndexSpec.scalar("tenant", "Bitmap"),
]
FILTER_COLUMNS = ["tenant", "status", "updated_from", "updated_to", "label_list"]
SAVED_FILTER = """tenant = wanted.tenant AND status = wanted.status
    AND updated_at >= wanted.updated_from AND updated_at < wanted.updated_to
    AND arrays_overlap(label_list, wanted.label_list)"""


def btree_id_lookup(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Fetch the passages that the edit log names, through an ordered index on id."""
    workspace = Workspace(spark, data_dir, database_dir)
    (index,) = workspace.stored_passages().indexes.ensure(IndexSpec.scalar("id"))
    row_ids_df = index.row_ids(workspace.read("passage_edits").select("id"))
    return with_columns(row_ids_df, index.table_rows, ["id", "tenant", "title"])


def btree_range_lookup(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """The passages updated in each saved search's period, from an ordered index on the time."""
    workspace = Workspace(spark, data_dir, database_dir)
    (index,) = workspace.stored_passages().indexes.ensure(
        IndexSpec.scalar("updated_at")
    )
    ranges_df = workspace.read("search_requests").where(
        "updated_from IS NOT NULL OR updated_to IS NOT NULL"
    )
    return index.between(
        ranges_df, ["request_id"], "updated_from", "updated_to"
    ).withColumnRenamed("value", "updated_at")


def bitmap_lookup(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Look up the passages matching each saved search's status and optional tenant by intersecting bitmaps."""
    workspace = Workspace(spark, data_dir, database_dir)
    status_index, tenant_index = workspace.stored_passages().indexes.ensure(
        *BITMAP_INDEXES
    )
    return status_index.matching(
        workspace.read("search_requests"), ["request_id"], also=[tenant_index]
    )


def bitmap_lookup_unindexed_rows(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Show that bitmap lookups stay correct after an append, two updates and a delete, without an index refresh."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.indexed_before_latest_load(
        ["row_id", "tenant", "status", "view_count", "updated_at"], *BITMAP_INDEXES
    )
    table.update({"status": "retired"}, "status = 'published' AND view_count < 10")
    table.update({"tenant": "velmoqa"}, "tenant IS NULL")
    table.delete(
        "status IN ('draft', 'retired') AND updated_at < TIMESTAMP_NTZ '2025-03-01 00:00:00'"
    )

    status_index = table.indexes["status_idx"]
    tenant_index = table.indexes["tenant_idx"]
    matches_df = status_index.matching(
        workspace.read("search_requests"), ["request_id"], also=[tenant_index]
    )
    coverage_df = table.read_with_outcome(status_index.record.version).selectExpr(
        "*", "outcome = 'kept' AS indexed"
    )
    return with_columns(matches_df, coverage_df, ["tenant", "indexed"]).select(
        "request_id", "row_id", "tenant", "indexed"
    )


def scan_indexed_filters(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Return the passages matching each saved search's SQL filter, evaluated against the scalar indexes.

    Also saves the row count for each filter, computed from the indexes alone.
    """
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages()
    table.indexes.ensure(
        *BITMAP_INDEXES,
        IndexSpec.scalar("updated_at"),
        IndexSpec.scalar("label_list", "LabelList"),
    )
    requests_df = workspace.read("search_requests").dropna("all", subset=FILTER_COLUMNS)
    filters = table.join_filters(requests_df, ["request_id"], SAVED_FILTER)
    workspace.save("row_counts", filters.counts())
    return filters.rows(["id", "title"])


def edit_impact_counts(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Count the passages each edit would affect, to catch no-op or overly broad edits before applying the log.

    An edit matches rows on id and, if specified, status. Each count is computed against the current table state using
    only the indexes. Redelivered edits are deduplicated, and an edit with a null id matches no rows.
    """
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages()
    table.indexes.ensure(IndexSpec.scalar("id"), IndexSpec.scalar("status", "Bitmap"))
    edits_df = (
        workspace.read("passage_edits")
        .select("edit_id", "id", "only_status")
        .distinct()
    )
    match_condition = "id = wanted.id AND status = wanted.only_status"
    counts_df = table.join_filters(
        edits_df.where("id IS NOT NULL"), ["edit_id"], match_condition
    ).counts()
    return counts_df.union(edits_df.where("id IS NULL").selectExpr("edit_id", "0L"))


def label_lookup(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Look up the passages with any of each saved search's labels, flagging those that have all of them."""
    workspace = Workspace(spark, data_dir, database_dir)
    (index,) = workspace.stored_passages().indexes.ensure(
        IndexSpec.scalar("label_list", "LabelList")
    )
    return index.holding(
        workspace.read("search_requests"), ["request_id"], "label_list"
    )


def label_index_refresh(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed, refresh the label index, and count the rows per label in the stored index."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages()
    table.indexes.ensure(IndexSpec.scalar("label_list", "LabelList"))
    workspace.deliver("passage_changes", make_merge_sink(workspace, table))
    table.indexes.refresh()
    return (
        table.indexes["label_list_idx"]
        .stored()
        .groupBy("value")
        .count()
        .toDF("label", "row_count")
    )


def index_list(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Build one index of each type, replace one, report the error from creating a duplicate, and list the indexes."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages()
    table.indexes.ensure(*ALL_INDEX_SPECS)
    table.create_index(IndexSpec.scalar("status", "BTree"), replace=True)
    try:
        table.create_index(IndexSpec.scalar("id", "Bitmap"), replace=False)
    except AlreadyExistsError as error:
        workspace.report("refused_index", str(error))
    return workspace.database.open_table(table.name).indexes.describe()


def index_statistics(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Return the indexed and unindexed row counts of each index after a subsequent append and delete."""
    table = Workspace(spark, data_dir, database_dir).indexed_before_latest_load(
        PASSAGES_SCHEMA.names, *ALL_INDEX_SPECS
    )
    table.delete(IS_EXPIRED)
    return table.indexes.statistics(
        [*(spec.name for spec in ALL_INDEX_SPECS), "missing_idx"]
    )
