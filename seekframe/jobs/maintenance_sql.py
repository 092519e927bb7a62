"""DuckDB reference SQL for the maintenance jobs whose results do not depend on the file layout."""

from seekframe.jobs.sql_parts import OUTPUT_COLUMNS_SQL, deduplicate_by_key

COMPACT_SMALL_FILES = f"SELECT row_id, {OUTPUT_COLUMNS_SQL} FROM passages"

UPSERT_BATCHES_OPTIMIZE = f"SELECT {OUTPUT_COLUMNS_SQL} FROM {deduplicate_by_key(order='batch_no DESC, change_id DESC')}"

DATABASE_TABLE_LIFECYCLE = """
    WITH listed(table_name, column_names, row_count) AS (
        SELECT 'live', (SELECT list(column_name) FROM (DESCRIBE passages)), count(*) FROM passages
        UNION ALL SELECT 'spare', (SELECT list(column_name) FROM (DESCRIBE passages)), 0
        UNION ALL SELECT 'old', (SELECT list(column_name) FROM (DESCRIBE passage_archive)), count(*)
                  FROM passage_archive)
    SELECT 'loaded' AS phase, * FROM listed UNION ALL SELECT 'dropped', * FROM listed WHERE table_name <> 'old'"""
