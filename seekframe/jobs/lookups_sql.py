"""DuckDB reference SQL for the scalar index jobs."""

from seekframe.jobs.sql_parts import (
    IN_PERIOD,
    PASSES_FILTERS,
    SAME_TENANT_AND_STATUS,
    merged,
    deduplicate_by_key,
)

BTREE_ID_LOOKUP = (
    "SELECT row_id, id, tenant, title FROM passages SEMI JOIN passage_edits USING (id)"
)

BTREE_RANGE_LOOKUP = f"""
    SELECT request_id, row_id, updated_at FROM search_requests q JOIN passages p ON {IN_PERIOD}
    WHERE updated_from IS NOT NULL OR updated_to IS NOT NULL"""

BITMAP_LOOKUP = f"""
    SELECT request_id, row_id
    FROM search_requests q JOIN passages p ON p.status = q.status AND {SAME_TENANT_AND_STATUS}"""

BITMAP_LOOKUP_UNINDEXED_ROWS = f"""
    WITH marked AS (SELECT *, coalesce(status = 'published' AND view_count < 10, false) AS retires FROM passages),
    changed AS (
        SELECT row_id, coalesce(m.tenant, 'velmoqa') AS tenant, if(retires, 'retired', m.status) AS status, updated_at,
               NOT retires AND m.tenant IS NOT NULL AND load_no < (SELECT max(load_no) FROM passages) AS indexed
        FROM marked m)
    SELECT request_id, row_id, p.tenant, indexed
    FROM search_requests q JOIN changed p ON p.status = q.status AND {SAME_TENANT_AND_STATUS}
    WHERE NOT coalesce(p.status IN ('draft', 'retired') AND updated_at < '2025-03-01', false)"""

SCAN_INDEXED_FILTERS = f"""
    SELECT request_id, row_id, id, title
    FROM search_requests q JOIN passages p
      ON {PASSES_FILTERS} AND (q.label_list IS NULL OR list_has_any(q.label_list, p.label_list))
    WHERE q.tenant IS NOT NULL OR q.status IS NOT NULL OR q.label_list IS NOT NULL
       OR updated_from IS NOT NULL OR updated_to IS NOT NULL"""

EDIT_IMPACT_COUNTS = """
    SELECT edit_id, count(row_id) AS row_count
    FROM (SELECT DISTINCT edit_id, id, only_status FROM passage_edits) e
    LEFT JOIN passages p ON p.id = e.id AND (only_status IS NULL OR status = only_status)
    GROUP BY edit_id"""

LABEL_LOOKUP = """
    SELECT request_id, row_id, len(list_intersect(list_distinct(q.label_list), p.label_list))::INT AS matched_labels,
           matched_labels = len(list_distinct(q.label_list)) AS has_all
    FROM search_requests q JOIN passages p ON list_has_any(q.label_list, p.label_list)"""

LABEL_INDEX_REFRESH = f"""
    SELECT label, count(*) AS row_count
    FROM (SELECT unnest(list_distinct(label_list)) AS label FROM {merged(deduplicate_by_key(), columns="label_list")})
    GROUP BY label"""

INDEX_LIST = """
    SELECT name || '_idx' AS index_name, index_type, [name] AS column_names
    FROM (VALUES ('id', 'BTree'), ('status', 'BTree'), ('label_list', 'LabelList'),
                 ('body', 'Fts'), ('vector', 'IvfPq'))
        built(name, index_type)"""

INDEX_STATISTICS = """
    SELECT unnest(['id_idx', 'status_idx', 'label_list_idx', 'body_idx', 'vector_idx']) AS index_name,
           unnest(['BTree', 'Bitmap', 'LabelList', 'Fts', 'IvfPq']) AS index_type,
           unnest([NULL, NULL, NULL, NULL, 'L2']) AS metric,
           count(*) FILTER (NOT is_new) AS indexed_rows, count(*) FILTER (is_new) AS unindexed_rows, 1 AS num_indices
    FROM (SELECT load_no = (SELECT max(load_no) FROM passages) AS is_new
          FROM passages WHERE status IS DISTINCT FROM 'expired')
    UNION ALL SELECT 'missing_idx', NULL, NULL, 0, 0, 0"""
