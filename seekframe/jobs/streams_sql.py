"""DuckDB reference queries for the final state of each streaming job."""

from seekframe.jobs.loads_sql import VALIDATED_UPLOADS
from seekframe.jobs.sql_parts import (
    ACCEPTED_CHANGES,
    LOGGED_QUERIES,
    PASSAGES_AFTER_DELETES,
    OUTPUT_COLUMNS_SQL,
    SIMPLE_TOKENS,
    bm25_top_k,
    merged,
    nearest,
    term_counts,
)
from seekframe.jobs.writes_sql import LATEST_CHANGES

STREAM_APPEND = f"SELECT change_id, {OUTPUT_COLUMNS_SQL} FROM {ACCEPTED_CHANGES}"

STREAM_INGEST_UPLOADS = f"""
    SELECT upload_id, count(*) FILTER (sound) AS rows_written, count(*) FILTER (bad_vector) AS rows_filled,
           count(*) FILTER (NOT sound) AS lines_quarantined
    FROM {VALIDATED_UPLOADS} GROUP BY upload_id"""

STREAM_UPSERT = f"SELECT * EXCLUDE (outcome) FROM {merged(LATEST_CHANGES, columns=f'change_id, {OUTPUT_COLUMNS_SQL}')}"

STREAM_DELETE_IDS = f"SELECT row_id, id, tenant, status FROM {PASSAGES_AFTER_DELETES}"

_DOCUMENT_COUNT = (
    f"(SELECT count(*) FROM passages WHERE len({SIMPLE_TOKENS.format('body')}) > 0)"
)

STREAM_FTS_INDEX = f"SELECT *, ln(1 + ({_DOCUMENT_COUNT} - df + 0.5) / (df + 0.5)) AS idf FROM {term_counts('passages')}"

STREAM_SEARCH_QUERIES = (
    f"FROM {bm25_top_k('p.tenant = q.tenant', queries=LOGGED_QUERIES, key='query_id')}"
)

STREAM_STANDING_SEARCHES = (
    f"FROM {nearest(where='q.tenant IS NULL OR p.tenant = q.tenant')}"
)
