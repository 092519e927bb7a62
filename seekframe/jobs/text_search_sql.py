"""DuckDB reference queries for the full-text search jobs."""

from seekframe.jobs.sql_parts import (
    LOGGED_QUERIES,
    PASSAGES_AFTER_DELETES,
    REQUEST_LIMIT,
    PASSES_FILTERS,
    RAW_TOKENS,
    SIMPLE_TOKENS,
    WHITESPACE_TOKENS,
    bm25_top_k,
    merged,
    term_counts,
    deduplicate_by_key,
)

FTS_TOKENIZER_TERMS = " UNION ALL ".join(
    f"SELECT '{name}' AS tokenizer, * FROM {term_counts('passages', 'title', tokens)}"
    for name, tokens in {
        "simple": SIMPLE_TOKENS,
        "whitespace": WHITESPACE_TOKENS,
        "raw": RAW_TOKENS,
    }.items()
)

_TOKENIZED_PASSAGES = (
    f"(SELECT *, {SIMPLE_TOKENS.format('body')} AS words FROM passages)"
)

FTS_INDEX_BUILD = f"""
    SELECT term, row_id, count(*)::INT AS tf, list(place::INT ORDER BY place) AS positions, doc_length,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT row_id, len(words)::INT AS doc_length, unnest(words) AS term, unnest(range(len(words))) AS place
          FROM {_TOKENIZED_PASSAGES})
    GROUP BY term, row_id, doc_length"""

FTS_INDEX_REFRESH = f"FROM {term_counts(merged(deduplicate_by_key(), columns='body'))}"

FTS_SEARCH = f"FROM {bm25_top_k()}"

FTS_SEARCH_WHITESPACE = f"FROM {bm25_top_k(tokens=WHITESPACE_TOKENS)}"

FTS_SEARCH_RAW = f"FROM {bm25_top_k(columns=('title',), tokens=RAW_TOKENS)}"

FTS_MULTI_COLUMN = f"FROM {bm25_top_k(columns=('title', 'body'))}"

_PHRASE_QUERIES = (
    f"(SELECT *, {SIMPLE_TOKENS.format('query_text')} AS phrase FROM search_requests)"
)
_OCCURRENCES = "len(list_filter(range(len(words)), lambda start: words[start + 1 : start + len(phrase)] = phrase))"
_CONTAINS_PHRASE = f"if(list_has_all(words, phrase), {_OCCURRENCES}, 0) > 0"


def _phrase_top_k(where: str = "true", limit: str = "10") -> str:
    return f"""
        SELECT request_id, rank, row_id, _score, {_OCCURRENCES}::INT AS occurrences
        FROM {bm25_top_k(f"{where} AND {_CONTAINS_PHRASE}", limit, _PHRASE_QUERIES, rows=_TOKENIZED_PASSAGES)}
        JOIN {_PHRASE_QUERIES} USING (request_id) JOIN {_TOKENIZED_PASSAGES} USING (row_id)"""


FTS_PHRASE_SEARCH = _phrase_top_k()

FTS_PHRASE_FILTERED = _phrase_top_k(PASSES_FILTERS, REQUEST_LIMIT)

FTS_SEARCH_FILTERED = f"""
    SELECT request_id, rank, row_id, id, title, _score
    FROM {bm25_top_k(PASSES_FILTERS, REQUEST_LIMIT)} JOIN passages USING (row_id)"""

FTS_POSTFILTER = f"""
    SELECT request_id, rank, row_id, _score
    FROM {bm25_top_k()} JOIN passages p USING (row_id) JOIN search_requests q USING (request_id)
    WHERE {PASSES_FILTERS}"""

FTS_SEARCH_UNINDEXED_ROWS = f"""
    SELECT request_id, rank, row_id, _score, load_no < (SELECT max(load_no) FROM passages) AS indexed
    FROM {bm25_top_k()} JOIN passages USING (row_id)"""

FTS_QUERY_LOG = "FROM " + bm25_top_k(
    "p.tenant = q.tenant", queries=LOGGED_QUERIES, key="query_id"
)

FTS_LONG_QUERIES = "SELECT item_id, rank, row_id AS doc_id, _score FROM " + bm25_top_k(
    queries="(SELECT item_id, text AS query_text FROM benchmark)",
    key="item_id",
    rows="(SELECT doc_id AS row_id, text AS body FROM documents)",
)

SEARCH_AFTER_DELETE = f"FROM {bm25_top_k(rows=PASSAGES_AFTER_DELETES)}"
