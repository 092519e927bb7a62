"""DuckDB reference SQL for the scan jobs."""

from seekframe.jobs.sql_parts import PASSES_FILTERS

SCAN_FILTER_SELECT = """
    SELECT title, id, view_count, row_id FROM passages
    WHERE tenant = 'velmoqa' AND (status <> 'draft' OR view_count >= 100)"""

SCAN_LIMIT = "SELECT row_id, id, tenant, title FROM passages WHERE status = 'published' ORDER BY row_id LIMIT 100"

COUNT_ROWS_FILTERED = f"""
    SELECT request_id, count(row_id) AS row_count
    FROM search_requests q LEFT JOIN passages p ON {PASSES_FILTERS} GROUP BY request_id"""

EXPORT_RESULT_BATCHES = """
    SELECT place // 128 AS batch_no, (place % 128)::INT AS batch_pos, row_id, id, title
    FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS place FROM passages WHERE status = 'published')"""

CONCAT_COMMON_COLUMNS = """
    SELECT row_id, id, tenant, title FROM passages
    UNION ALL
    SELECT row_id, id, tenant, title FROM passage_archive ANTI JOIN passages USING (row_id)"""

SORT_BY_LIMIT = " UNION ALL ".join(
    f"""(SELECT '{direction}' AS direction,
                row_number() OVER (ORDER BY number {direction} NULLS LAST, row_id)::INT AS rank,
                row_id, id, rating
         FROM (SELECT *, if(isnan(rating), NULL, rating) AS number FROM passages) QUALIFY rank <= 100)"""
    for direction in ("desc", "asc")
)
