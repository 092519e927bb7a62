"""DuckDB reference queries for the merge, update and delete jobs."""

from seekframe.jobs.sql_parts import (
    OUTPUT_COLUMNS_SQL,
    IS_VALID_ROW,
    merged,
    deduplicate_by_key,
)

_SAME_TENANT_AND_ID = "t.tenant = s.tenant AND t.id = s.id"
_ACCEPTED_LINES = f"(FROM tenant_export WHERE tenant IS NOT NULL AND {IS_VALID_ROW})"

LATEST_CHANGES = deduplicate_by_key(order="updated_at DESC NULLS LAST, change_id DESC")

MERGE_UPSERT = f"FROM {merged(deduplicate_by_key())}"

MERGE_UPDATE_IF_NEWER = (
    f"FROM {merged(LATEST_CHANGES, updates='s.updated_at > t.updated_at')}"
)

MERGE_UPDATE_COMPOSITE_KEY = f"""
    SELECT old_row_id AS row_id, outcome, {OUTPUT_COLUMNS_SQL}
    FROM {merged(deduplicate_by_key("tenant, id"), _SAME_TENANT_AND_ID, join="LEFT")}"""

MERGE_INSERT_IF_ABSENT = (
    f"FROM {merged(deduplicate_by_key(order='change_id'), updates='false')}"
)

MERGE_SYNC_EXPORT = f"""
    FROM {merged(deduplicate_by_key("tenant, id", "export_line DESC", _ACCEPTED_LINES), _SAME_TENANT_AND_ID)} m
    WHERE NOT EXISTS (FROM {_ACCEPTED_LINES} a WHERE a.tenant = m.tenant)
       OR EXISTS (FROM tenant_export e WHERE e.tenant = m.tenant AND e.id = m.id)"""

MERGE_DELETE_MISSING = (
    f"{MERGE_UPSERT} WHERE outcome <> 'kept' OR status IS DISTINCT FROM 'draft'"
)

MERGE_KEY_CONFLICTS = """
    SELECT batch_no, id, count(DISTINCT change_id) AS source_rows,
           min(change_id) AS first_change_id, max(change_id) AS last_change_id, count(DISTINCT row_id) AS target_rows
    FROM passage_changes LEFT JOIN passages USING (id)
    WHERE id IS NOT NULL GROUP BY batch_no, id HAVING source_rows > 1"""

UPDATE_LITERAL_VALUES = """
    SELECT row_id, id, if(updated, 'owner''s review', status) AS status, if(updated, 0, rating) AS rating,
           view_count, updated
    FROM (SELECT *, coalesce(status = 'draft' AND view_count < 100, false) AS updated FROM passages)"""

UPDATE_SQL_EXPRESSIONS = """
    SELECT row_id, id, if(updated, p.title || ' [status=' || p.status || ']', p.title) AS title,
           if(updated AND p.view_count >= 1000, 'popular', p.status) AS status,
           if(updated, p.view_count // 2, p.view_count) AS view_count, updated
    FROM (SELECT *, coalesce(view_count >= 100 AND status <> 'archived', false) AS updated FROM passages) p"""

DELETE_WHERE = """
    SELECT row_id, id, status, view_count, updated_at FROM passages
    WHERE (status = 'expired' OR (updated_at < TIMESTAMP '2025-02-01' AND view_count < 10)) IS NOT TRUE"""

REPLAY_EDIT_LOG = """
    WITH RECURSIVE edits AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY edit_id) AS step
        FROM (SELECT DISTINCT * FROM passage_edits WHERE edit_kind IN ('set_status', 'add_views', 'delete'))),
    states AS (
        SELECT row_id, id, 0::BIGINT AS step, status, view_count, 0::BIGINT AS edits_applied FROM passages
        UNION ALL
        SELECT row_id, id, step + 1, if(kind = 'set_status', new_status, status),
               if(kind = 'add_views', coalesce(view_count, 0) + coalesce(view_delta, 0), view_count),
               edits_applied + (kind <> 'skipped')::INT
        FROM (SELECT s.*, new_status, view_delta,
                     if(only_status IS NULL OR only_status = status, edit_kind, 'skipped') AS kind
              FROM states s JOIN edits e ON e.id = s.id AND e.step = s.step + 1)
        WHERE kind <> 'delete')
    SELECT row_id, id, status, view_count, edits_applied
    FROM states s WHERE step = (SELECT count(*) FROM edits e WHERE e.id = s.id)"""
