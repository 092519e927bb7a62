"""DuckDB reference SQL for the reranking jobs."""

from seekframe.jobs.sql_parts import LOGGED_QUERIES, blend_scores, nearest

_DISTINCT_CANDIDATES = (
    "(SELECT DISTINCT * FROM candidate_hits WHERE row_id IS NOT NULL)"
)


def _rrf_sql(candidates: str, list_keys: str, rank_keys: str) -> str:
    return f"""
        SELECT {rank_keys},
               row_number() OVER (PARTITION BY {rank_keys} ORDER BY _relevance_score DESC, row_id)::INT AS rank,
               row_id, _relevance_score
        FROM (SELECT {rank_keys}, row_id, round(sum(1 / (60 + place)), 9) AS _relevance_score
              FROM (SELECT *, row_number() OVER (PARTITION BY {list_keys} ORDER BY list_no, hit_pos) - 1 AS place
                    FROM {candidates})
              GROUP BY ALL)"""


RERANK_RRF = _rrf_sql(
    f"{_DISTINCT_CANDIDATES} WHERE list_no IN (0, 1)", "query_id, list_no", "query_id"
)

RERANK_SINGLE_LIST = _rrf_sql(
    _DISTINCT_CANDIDATES, "query_id, list_no", "query_id, list_no"
)

_ENTRIES_BY_DEDUP_MODE = f"""(
    SELECT *, false AS deduplicated FROM {_DISTINCT_CANDIDATES} WHERE list_no >= 1
    UNION ALL
    SELECT *, true FROM {_DISTINCT_CANDIDATES} WHERE list_no >= 1
    QUALIFY row_number() OVER (PARTITION BY query_id, row_id ORDER BY list_no, hit_pos) = 1
         OR count(DISTINCT list_no) OVER (PARTITION BY query_id) = 1)"""

RERANK_MULTI_VECTOR = _rrf_sql(
    _ENTRIES_BY_DEDUP_MODE, "query_id, deduplicated", "query_id, deduplicated"
)

RERANK_MERGE_RESULTS = f"""
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY list_no DESC, hit_pos)::INT AS rank,
           row_id, list_no, hit_pos
    FROM (FROM {_DISTINCT_CANDIDATES} WHERE list_no IN (0, 1)
          QUALIFY row_number() OVER (PARTITION BY query_id, row_id ORDER BY list_no DESC, hit_pos) = 1)"""

RERANK_CUSTOM_SCORER = blend_scores(_DISTINCT_CANDIDATES, "query_id")

_CANDIDATE_VECTORS = """(
    SELECT query_id, row_id, vector
    FROM (SELECT DISTINCT query_id, row_id FROM candidate_hits) JOIN passages USING (row_id))"""

RESCORE_CANDIDATES = "FROM " + nearest(
    where="p.query_id = q.query_id",
    queries=LOGGED_QUERIES,
    key="query_id",
    rows=_CANDIDATE_VECTORS,
)

EVALUATE_RANKINGS = f"""
    WITH methods(method, k, lists) AS (
        VALUES ('text', 60, [0]), ('vector', 60, [1]) UNION ALL SELECT 'fused', unnest([1, 10, 60, 100]), [0, 1]),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY query_id, list_no ORDER BY hit_pos) - 1 AS place FROM {_DISTINCT_CANDIDATES}),
    scored AS (
        SELECT method, k, query_id, row_id, round(sum(1 / (k + place)), 9) AS score
        FROM placed JOIN methods ON list_contains(lists, list_no) GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY method, k, query_id ORDER BY score DESC, row_id) AS rank FROM scored),
    gains AS (
        SELECT query_id, row_id, avg(grade) AS gain,
               row_number() OVER (PARTITION BY query_id ORDER BY gain DESC) AS best
        FROM relevance_grades WHERE grade BETWEEN 0 AND 3 GROUP BY query_id, row_id),
    ideals AS (
        SELECT query_id, sum(gain / log2(best + 1)) AS ideal FROM gains WHERE best <= 10 AND gain > 0 GROUP BY 1),
    gained AS (
        SELECT method, k, sum(gain / log2(rank + 1) / ideal) AS total
        FROM ranked JOIN gains USING (query_id, row_id) JOIN ideals USING (query_id) WHERE rank <= 10 GROUP BY ALL)
    SELECT method, k, queries, coalesce(total, 0) / nullif(queries, 0) AS ndcg
    FROM methods LEFT JOIN gained USING (method, k), (SELECT count(*) AS queries FROM ideals)"""
