"""Jobs that scan the passages: filters, limits, counts, sorting and batch export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seekframe.jobs.workspace import Workspace
from seekframe.operators.concat import concatenate
from seekframe.operators.counting import TimeRange, count_matching
from seekframe.operators.ranking import sort_by

IS_PUBLISHED = "status = 'published'"


def scan_filter_select(
    spark: SparkSession,
    data_dir: str,
    where: str = "tenant = 'velmoqa' AND (status <> 'draft' OR view_count >= 100)",
    columns: Sequence[str] = ("title", "id", "view_count"),
) -> DataFrame:
    """Select ``columns`` and the row id of matching passages; by default one tenant's, excluding low-view drafts."""
    return (
        Workspace(spark, data_dir)
        .stored_passages()
        .search()
        .where(where)
        .select(columns)
        .with_row_id()
        .to_df()
    )


def scan_limit(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Preview the first ``limit`` published passages by row id, or all of them if ``limit`` is 0."""
    scan = (
        Workspace(spark, data_dir)
        .stored_passages()
        .search()
        .select(["row_id", "id", "tenant", "title"])
    )
    return scan.where(IS_PUBLISHED).limit(limit).to_df()


def count_rows_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passages matching each saved search's tenant, status and time range filters."""
    workspace = Workspace(spark, data_dir)
    time_range = TimeRange("updated_at", "updated_from", "updated_to")
    passages_df = workspace.read("passages")
    requests_df = workspace.read("search_requests")
    return count_matching(
        passages_df, requests_df, ["request_id"], ["tenant", "status"], time_range
    )


def export_result_batches(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    batch_size: int = 128,
) -> DataFrame:
    """Export the published passages in row id order as numbered batches."""
    workspace = Workspace(spark, data_dir, database_dir)
    scan = (
        workspace.stored_passages()
        .search()
        .where(IS_PUBLISHED)
        .select(["row_id", "id", "title"])
    )
    batches_df = scan.to_batches(batch_size)
    return workspace.save(
        "published_batches",
        batches_df.select("batch_no", "batch_pos", "row_id", "id", "title"),
    )


def concat_common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union live and archived passages on their common columns, keeping the live row for duplicate row ids."""
    workspace = Workspace(spark, data_dir)
    return concatenate(
        [workspace.read("passages"), workspace.read("passage_archive")],
        deduplicate=True,
    )


def sort_by_limit(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top and bottom ``limit`` passages by rating."""
    passages_df = (
        Workspace(spark, data_dir).read("passages").select("row_id", "id", "rating")
    )

    def rank_by_rating(direction: str) -> DataFrame:
        ranked_df = sort_by(passages_df, "rating", direction == "desc", limit)
        return ranked_df.selectExpr(
            f"'{direction}' AS direction", "rank", "row_id", "id", "rating"
        )

    return rank_by_rating("desc").union(rank_by_rating("asc"))
