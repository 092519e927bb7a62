"""DuckDB reference SQL for the load jobs."""

from seekframe.jobs.sql_parts import OUTPUT_COLUMNS_SQL, IS_VALID_ROW

_INTEGER_TYPES = "'UBIGINT', 'BIGINT'"
_NUMERIC_TYPES = f"{_INTEGER_TYPES}, 'DOUBLE'"


def _is_singleton_array(field: str, types: str) -> str:
    return f"json_array_length(line, '$.{field}') = 1 AND json_type(line, '$.{field}[0]') IN ({types})"


def _is_numeric_array(field: str) -> str:
    return f"json_type(line, '$.{field}') = 'ARRAY' AND list_has_all([{_NUMERIC_TYPES}], json_type(line, '$.{field}[*]'))"


VALIDATED_UPLOADS = f"""(
    SELECT line_id, upload_id, line ->> '$.id[0]' AS id, line ->> '$.title[0]' AS title,
           TRY_CAST(line -> '$.vector' AS FLOAT[]) AS vector,
           TRY_CAST(line -> '$.title_vector' AS FLOAT[]) AS title_vector,
           coalesce(list_sort(json_keys(line)) = ['id', 'title', 'title_vector', 'vector']
                    AND {_is_singleton_array("id", "'VARCHAR'")} AND {_is_singleton_array("title", "'VARCHAR'")}
                    AND {_is_numeric_array("vector")} AND {_is_numeric_array("title_vector")}, false) AS sound,
           sound AND (len(vector) <> 128 OR len(title_vector) <> 8) AS bad_vector
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS line FROM upload_lines))"""

INGEST_UPLOADS_STRICT = f"""
    SELECT upload_id, count(*) AS line_count, count(*) FILTER (NOT sound) AS malformed_lines,
           count(*) FILTER (bad_vector) AS bad_vector_lines,
           min(line_id) FILTER (NOT sound OR bad_vector) AS first_faulty_line,
           if(first_faulty_line IS NULL, line_count, 0) AS rows_written
    FROM {VALIDATED_UPLOADS} GROUP BY upload_id"""

INGEST_UPLOADS_DROP = f"""
    SELECT line_id, id, title, vector, title_vector FROM {VALIDATED_UPLOADS} WHERE sound AND NOT bad_vector"""

INGEST_UPLOADS_FILL = f"""
    SELECT line_id, id, title, if(len(vector) = 128, vector, repeat([0::FLOAT], 128)) AS vector,
           if(len(title_vector) = 8, title_vector, repeat([0::FLOAT], 8)) AS title_vector, bad_vector AS filled
    FROM {VALIDATED_UPLOADS} WHERE sound"""

INGEST_TYPED_ROWS = f"""
    SELECT line_id, line ->> '$.id[0]' AS id,
           TRY_CAST(line ->> '$.priority[0]' AS UTINYINT)::SMALLINT AS priority,
           TRY_CAST(line ->> '$.checksum[0]' AS UBIGINT)::DECIMAL(20, 0) AS checksum,
           TRY_CAST(line ->> '$.rating[0]' AS DOUBLE) AS rating,
           TRY_CAST(line ->> '$.active[0]' AS BOOLEAN) AS active,
           TRY_CAST(line ->> '$.published[0]' AS DATE) AS published,
           TRY_CAST(line ->> '$.seen_at[0]' AS TIMESTAMP) AS seen_at
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS line FROM attribute_lines)
    WHERE list_sort(json_keys(line)) = ['active', 'checksum', 'id', 'priority', 'published', 'rating', 'seen_at']
      AND {_is_singleton_array("id", "'VARCHAR'")} AND {_is_singleton_array("active", "'BOOLEAN', 'NULL'")}
      AND {_is_singleton_array("priority", _INTEGER_TYPES + ", 'NULL'")} AND {_is_singleton_array("checksum", _INTEGER_TYPES + ", 'NULL'")}
      AND {_is_singleton_array("rating", _NUMERIC_TYPES + ", 'NULL'")}
      AND {_is_singleton_array("published", "'VARCHAR', 'NULL'")} AND {_is_singleton_array("seen_at", "'VARCHAR', 'NULL'")}
      AND priority::VARCHAR IS NOT DISTINCT FROM (line ->> '$.priority[0]')
      AND checksum::VARCHAR IS NOT DISTINCT FROM (line ->> '$.checksum[0]')
      AND strftime(published, '%Y-%m-%d') IS NOT DISTINCT FROM (line ->> '$.published[0]')
      AND strftime(seen_at, '%Y-%m-%dT%H:%M:%S') IS NOT DISTINCT FROM (line ->> '$.seen_at[0]')"""

OVERWRITE_TABLE = (
    f"SELECT export_line, {OUTPUT_COLUMNS_SQL} FROM tenant_export WHERE {IS_VALID_ROW}"
)
