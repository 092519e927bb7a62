"""Jobs that modify stored passages: merges, updates, deletes and edit log replay."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.errors import DuplicateKeyError
from seekframe.jobs.datasets import (
    BOOLEAN,
    CONTENT_COLUMNS,
    LONG,
    OUTPUT_COLUMNS,
    fields,
)
from seekframe.jobs.workspace import Workspace
from seekframe.operators.changes import (
    MergeRules,
    mirror_changes,
    deduplicate_source,
    find_duplicate_keys,
)
from seekframe.operators.edit_log import build_edit_changes, split_unknown_edits
from seekframe.operators.ranking import first_per_key
from seekframe.operators.skew import filter_by_keys
from seekframe.session import run_concurrently
from seekframe.sources.snapshot import Batch
from seekframe.streaming.feeds import Sink
from seekframe.table import Table

UPSERT = MergeRules(["id"], sequence=["change_id"])
# The table version that contains the original, unmodified passages.
INITIAL_VERSION = 1
IS_EXPIRED_OR_STALE = "status = 'expired' OR (updated_at < TIMESTAMP_NTZ '2025-02-01 00:00:00' AND view_count < 10)"


def make_merge_sink(
    workspace: Workspace, table: Table, rules: MergeRules = UPSERT
) -> Sink:
    """Return a sink that merges change feed rows into ``table`` and reports the row counts."""

    def merge_batch(changes: DataFrame, batch: Batch) -> None:
        workspace.report(
            "merge",
            table.merge(
                changes.select("change_id", *CONTENT_COLUMNS), rules, batch=batch
            ),
        )

    return merge_batch


def _merge_change_feed(workspace: Workspace, rules: MergeRules) -> DataFrame:
    table = workspace.stored_passages()
    workspace.deliver(
        "passage_changes",
        make_merge_sink(workspace, table, rules),
        per=None if rules.delete_missing else "id",
    )
    return _read_merge_outcomes(table)


def _read_merge_outcomes(table: Table) -> DataFrame:
    """Return each row with its merge outcome.

    Only original passages have a ``load_no``, so a row without one was inserted, even if a later merge updated it.
    """
    outcome = "CASE WHEN load_no IS NULL THEN 'inserted' WHEN outcome = 'updated' THEN outcome ELSE 'kept' END"
    audit_columns = [
        "if(load_no IS NULL, NULL, row_id) AS old_row_id",
        f"{outcome} AS outcome",
    ]
    return table.read_with_outcome(INITIAL_VERSION).selectExpr(
        *audit_columns, *OUTPUT_COLUMNS
    )


def merge_upsert(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Upsert the last change per id and return every row with its merge outcome."""
    return _merge_change_feed(Workspace(spark, data_dir, database_dir), UPSERT)


def merge_update_if_newer(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Upsert the latest change per id, updating a target row only if the change is strictly newer."""
    rules = MergeRules(
        ["id"],
        "source.updated_at > target.updated_at",
        sequence=["updated_at", "change_id"],
    )
    return _merge_change_feed(Workspace(spark, data_dir, database_dir), rules)


def merge_update_composite_key(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Update passages that match a change on the composite key ``(tenant, id)``, without inserting any rows."""
    rules = MergeRules(["tenant", "id"], insert_unmatched=False, sequence=["change_id"])
    return _merge_change_feed(
        Workspace(spark, data_dir, database_dir), rules
    ).withColumnRenamed("old_row_id", "row_id")


def merge_insert_if_absent(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Insert the first change for each id that is not in the table, leaving existing rows unchanged."""
    rules = MergeRules(
        ["id"], update_matched=False, sequence=["change_id"], keep="first"
    )
    return _merge_change_feed(Workspace(spark, data_dir, database_dir), rules)


def merge_sync_export(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Sync each exported tenant's passages to its export. A passage is not deleted if its line was rejected."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages()
    rules = MergeRules(["tenant", "id"], sequence=["export_line"])

    def sync_batch(lines: DataFrame, batch: Batch) -> None:
        latest = deduplicate_source(lines, rules).drop("export_line")
        all_lines = workspace.read("tenant_export")
        build_changes = partial(
            mirror_changes,
            source=latest,
            on=rules.on,
            scope=["tenant"],
            spared=all_lines,
        )
        result = table.change(build_changes, "merge", batch)
        workspace.report("merge", result)

    workspace.deliver("tenant_export", sync_batch, required=["tenant"], per=None)
    return _read_merge_outcomes(table)


def merge_delete_missing(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed and, in the same merge, delete drafts that are not matched by the source."""
    rules = MergeRules(
        ["id"], delete_missing="status = 'draft'", sequence=["change_id"]
    )
    return _merge_change_feed(Workspace(spark, data_dir, database_dir), rules)


def merge_key_conflicts(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Return ids with multiple changes in one batch, and report the error from a strict merge of the first such batch."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages()
    changes = workspace.read("passage_changes")
    conflicts = find_duplicate_keys(changes, ["batch_no", "id"], identity="change_id")
    (first_batch_no,) = conflicts.selectExpr("min(batch_no)").first()
    if first_batch_no is not None:
        batch_df = first_per_key(
            changes.where(f"batch_no = {first_batch_no}"), ["change_id"], ["change_id"]
        )
        try:
            table.merge(batch_df.select(*CONTENT_COLUMNS), MergeRules(["id"]))
        except DuplicateKeyError as exc:
            workspace.report(
                "refused_merge",
                {
                    "batch_no": first_batch_no,
                    "reason": str(exc),
                    "version": table.version,
                },
            )
    target_rows = filter_by_keys(table.read(), conflicts.select("id"), "left_semi")
    row_counts = target_rows.groupBy("id").agg(F.expr("count(*) AS holders"))
    return conflicts.join(row_counts, "id", "left").selectExpr(
        *conflicts.columns, "coalesce(holders, 0) AS target_rows"
    )


def _read_with_updated_flag(table: Table, *columns: str) -> DataFrame:
    return table.read_with_outcome(INITIAL_VERSION).selectExpr(
        "row_id", "id", *columns, "outcome = 'updated' AS updated"
    )


def update_literal_values(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Mark drafts with fewer than 100 views for owner review and reset their rating."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages()
    values = {"status": "owner's review", "rating": 0}
    workspace.report(
        "update", table.update(values, "status = 'draft' AND view_count < 100")
    )
    return _read_with_updated_flag(table, "status", "rating", "view_count")


def update_sql_expressions(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Halve high view counts, mark the most viewed passages as popular, and append the previous status to the title.

    Updated rows are flagged as ``halved``, so a rerun affects only passages that have arrived since.
    """
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages(*fields(halved=BOOLEAN))
    expressions = {
        "halved": "true",
        "view_count": "view_count DIV 2",
        "status": "if(view_count >= 1000, 'popular', status)",
        "title": "title || ' [status=' || status || ']'",
    }
    update_condition = "view_count >= 100 AND status <> 'archived' AND halved IS NULL"
    workspace.report("update", table.update_sql(expressions, update_condition))
    return _read_with_updated_flag(table, "title", "status", "view_count")


def delete_where(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    where: str = IS_EXPIRED_OR_STALE,
) -> DataFrame:
    """Enforce retention by deleting passages that match ``where``: by default, expired ones or old ones with few views."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages()
    workspace.report("delete", table.delete(where))
    return table.read().select("row_id", "id", "status", "view_count", "updated_at")


def replay_edit_log(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Replay the edit log as if each edit were applied sequentially. The table must have no other writers.

    Edits may arrive late, so a rerun replays all edits for the ids in new files, starting from their original state.
    """
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages(*fields(edits_applied=LONG))
    quarantine = workspace.quarantine("passage_edits")
    with workspace.delivery("passage_edits") as snapshot:
        known_edits, unknown_edits = split_unknown_edits(snapshot.rows)

        def build_changes(target: DataFrame) -> DataFrame:
            if snapshot.is_first:
                return build_edit_changes(target, known_edits)
            edited_ids = snapshot.fresh.select("id")
            original = workspace.read("passages").selectExpr("*", "0L AS edits_applied")
            edits_to_replay = filter_by_keys(
                known_edits, edited_ids, "left_semi", ["edit_id"]
            )
            return build_edit_changes(
                filter_by_keys(original, edited_ids, "left_semi"),
                edits_to_replay,
                with_unchanged=True,
            )

        write_rejects = partial(
            workspace.set_aside, quarantine, unknown_edits, snapshot
        )
        result, _ = run_concurrently(
            spark,
            partial(table.change, build_changes, "edit", snapshot.batch),
            write_rejects,
        )
    workspace.report("edits", result)
    edits_applied_expr = "coalesce(edits_applied, 0) AS edits_applied"
    return table.read().selectExpr(
        "row_id", "id", "status", "view_count", edits_applied_expr
    )
