"""DuckDB reference queries for the exact hybrid search jobs."""

from seekframe.jobs.sql_parts import (
    LOGGED_QUERIES,
    REQUEST_LIMIT,
    SAME_TENANT_AND_STATUS,
    SIMPLE_TOKENS,
    bm25_top_k,
    blend_scores,
    cosine,
    fused,
    in_distance_range,
    l2,
    nearest,
    dot_product,
    usable,
)

_IS_VALID_REQUEST = f"query_text IS NOT NULL AND {usable('query_vector')}"
VALID_REQUESTS = f"(FROM search_requests WHERE {_IS_VALID_REQUEST})"

HYBRID_SEARCH = f"""
    SELECT request_id, rank, row_id, id, _relevance_score
    FROM {fused(nearest(limit=REQUEST_LIMIT), bm25_top_k(limit=REQUEST_LIMIT), REQUEST_LIMIT, VALID_REQUESTS)}
    JOIN passages USING (row_id)"""

HYBRID_ALL_SCORES = f"""
    WITH by_vector AS {nearest()}, by_text AS {bm25_top_k()}
    SELECT f.*, _distance, _score FROM {fused("by_vector", "by_text", queries=VALID_REQUESTS)} f
    LEFT JOIN by_vector USING (request_id, row_id) LEFT JOIN by_text USING (request_id, row_id)"""

_HYBRID_CANDIDATES = f"""(
    SELECT request_id, row_id, 1 AS list_no, _distance AS raw_score FROM {nearest(queries=VALID_REQUESTS)}
    UNION ALL SELECT request_id, row_id, 0, _score FROM {bm25_top_k(queries=VALID_REQUESTS)})"""

HYBRID_SEARCH_BLENDED = blend_scores(_HYBRID_CANDIDATES, "request_id")

_QUERY_TOKENS = f"list_distinct({SIMPLE_TOKENS.format('query_text')})"
_TITLE_MATCHES = f"list_intersect({_QUERY_TOKENS}, {SIMPLE_TOKENS.format('title')})"
_TITLE_MATCH_RATIO = (
    f"coalesce(len({_TITLE_MATCHES}) / nullif(len({_QUERY_TOKENS}), 0), 0)"
)

HYBRID_RERANK_BY_TITLE = f"""
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY _relevance_score DESC, row_id)::INT AS rank,
           row_id, title, _relevance_score
    FROM (SELECT request_id, row_id, title, round({_TITLE_MATCH_RATIO} + f._relevance_score, 9) AS _relevance_score
          FROM {fused(nearest(), bm25_top_k(), "20", VALID_REQUESTS)} f
          JOIN passages USING (row_id) JOIN search_requests USING (request_id))
    QUALIFY rank <= 10"""

_NULLABLE_DISTANCE = f"if({usable('p.vector')}, {l2()}, NULL)"
_IS_ELIGIBLE = f"{SAME_TENANT_AND_STATUS} AND {in_distance_range(_NULLABLE_DISTANCE)}"

HYBRID_FILTERED = f"FROM {fused(nearest(where=_IS_ELIGIBLE), bm25_top_k(_IS_ELIGIBLE), queries=VALID_REQUESTS)}"

_QUERY_LOG_ARGS = {
    "queries": f"(FROM {LOGGED_QUERIES} WHERE {_IS_VALID_REQUEST})",
    "key": "query_id",
}

HYBRID_QUERY_LOG = f"""
    SELECT query_id, rank, row_id, title, _relevance_score
    FROM {fused(nearest(where="p.tenant = q.tenant", **_QUERY_LOG_ARGS), bm25_top_k("p.tenant = q.tenant", **_QUERY_LOG_ARGS), **_QUERY_LOG_ARGS)}
    JOIN passages USING (row_id)"""

_TITLE_VECTOR_HITS = nearest(
    l2("q.title_vector", "p.title_vector"),
    takes_part=f"{usable('q.title_vector', 8)} AND {usable('p.title_vector', 8)}",
)
_MULTI_VECTOR_REQUESTS = f"(FROM search_requests WHERE {usable('query_vector')} AND {usable('title_vector', 8)})"

MULTI_VECTOR_SEARCH = (
    f"FROM {fused(nearest(), _TITLE_VECTOR_HITS, '20', _MULTI_VECTOR_REQUESTS)}"
)

VALIDATE_SEARCH_REQUESTS = f"""
    SELECT request_id,
           CASE WHEN query_type IS NULL OR query_type = 'auto' THEN 'vector'
                WHEN query_type IN ('vector', 'fts', 'hybrid') THEN query_type END AS resolved_type,
           CASE WHEN resolved_type IS NULL THEN 'unknown_type'
                WHEN resolved_type = 'fts' AND query_vector IS NOT NULL THEN 'fts_with_vector'
                WHEN resolved_type IN ('fts', 'hybrid') AND query_text IS NULL THEN 'missing_text'
                WHEN resolved_type = 'fts' THEN 'ok'
                WHEN query_vector IS NULL THEN 'missing_vector'
                WHEN len(query_vector) <> 128 THEN 'wrong_length'
                WHEN NOT {usable("query_vector")} THEN 'not_finite'
                WHEN metric NOT IN ('l2', 'cosine', 'dot') THEN 'unknown_metric'
                ELSE 'ok' END AS verdict
    FROM search_requests"""

_DISTANCE_BY_METRIC = f"CASE q.metric WHEN 'cosine' THEN {cosine()} WHEN 'dot' THEN 1 - {dot_product()} ELSE {l2()} END"

SERVE_SEARCH_REQUESTS = f"""
    WITH accepted AS (FROM search_requests JOIN ({VALIDATE_SEARCH_REQUESTS}) USING (request_id) WHERE verdict = 'ok'),
    by_vector AS {nearest(_DISTANCE_BY_METRIC, limit=REQUEST_LIMIT, queries="accepted")},
    by_text AS {bm25_top_k(limit=REQUEST_LIMIT, queries="accepted")},
    hybrids AS (FROM accepted SEMI JOIN by_vector USING (request_id) WHERE resolved_type = 'hybrid')
    SELECT request_id, rank, row_id, _distance AS measure
    FROM by_vector JOIN accepted USING (request_id) WHERE resolved_type = 'vector'
    UNION ALL SELECT by_text.* FROM by_text JOIN accepted USING (request_id) WHERE resolved_type = 'fts'
    UNION ALL FROM {fused("by_vector", "by_text", REQUEST_LIMIT, "hybrids")}"""

_TITLE_SEARCH_ARGS = {"queries": "asking", "takes_part": usable("p.title_vector", 8)}

LOAD_INDEX_SEARCH = f"""
    WITH asking(request_id, query_text, v) AS (
        SELECT unnest([1, 2]), unnest(['12', '7']), list_transform(range(8), lambda place: 12 + place / 8)),
    by_text AS {bm25_top_k(queries="asking")},
    by_cosine AS {nearest(cosine("q.v", "p.title_vector"), limit="4", **_TITLE_SEARCH_ARGS)},
    by_l2 AS {nearest(l2("q.v", "p.title_vector"), limit="2", **_TITLE_SEARCH_ARGS)}
    SELECT 'count' AS stage, 1 AS rank, NULL::BIGINT AS row_id, count(*)::DOUBLE AS measure FROM passages
    UNION ALL SELECT 'text', rank, row_id, _score FROM by_text WHERE request_id = 1
    UNION ALL SELECT 'vector', rank, row_id, _distance FROM by_cosine WHERE request_id = 1
    UNION ALL SELECT 'merged', row_number() OVER (ORDER BY min((request_id, rank)))::INT, row_id, NULL
              FROM by_text GROUP BY row_id
    UNION ALL SELECT 'hybrid', rank, row_id, _relevance_score
              FROM {fused("by_l2", "(FROM by_text WHERE rank <= 2)", "2", "asking")} WHERE request_id = 1"""
