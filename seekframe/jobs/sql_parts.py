"""DuckDB SQL fragments that the ``*_sql`` modules use to compute the jobs' expected results by brute force."""

SIMPLE_TOKENS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{N}}]+')"
WHITESPACE_TOKENS = r"regexp_extract_all({}, '[^ \t\n\r\f]+')"
RAW_TOKENS = "list_filter([{}], lambda token: token <> '')"

SAME_TENANT_AND_STATUS = "(q.tenant IS NULL OR p.tenant = q.tenant) AND (q.status IS NULL OR p.status = q.status)"
IN_PERIOD = """(q.updated_from IS NULL OR p.updated_at >= q.updated_from)
    AND (q.updated_to IS NULL OR p.updated_at < q.updated_to)"""
PASSES_FILTERS = f"{SAME_TENANT_AND_STATUS} AND {IN_PERIOD}"
REQUEST_LIMIT = "if(q.top_k > 0, q.top_k, 10)"

OUTPUT_COLUMNS_SQL = "id, tenant, title, status, updated_at, vector"
IS_VALID_ROW = "id IS NOT NULL AND coalesce(len(vector), 128) = 128 AND coalesce(len(title_vector), 8) = 8"
ACCEPTED_CHANGES = (
    f"(SELECT DISTINCT ON (change_id) * FROM passage_changes WHERE {IS_VALID_ROW})"
)
LOGGED_QUERIES = "(SELECT DISTINCT ON (query_id) * FROM query_log)"
PASSAGES_AFTER_DELETES = """(
    SELECT * FROM passages p WHERE NOT EXISTS (
        SELECT 1 FROM passage_edits e
        WHERE e.edit_kind = 'delete' AND e.id = p.id AND (e.only_status IS NULL OR e.only_status = p.status)))"""


def deduplicate_by_key(
    key: str = "id", order: str = "change_id DESC", source: str = ACCEPTED_CHANGES
) -> str:
    """Return a subquery that keeps the first row per ``key``, sorted by ``order``."""
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


def merged(
    source: str,
    join_condition: str = "t.id = s.id",
    updates: str = "true",
    join: str = "FULL",
    columns: str = OUTPUT_COLUMNS_SQL,
) -> str:
    """Return a subquery that merges source ``s`` into passages ``t``: ``old_row_id``, ``outcome`` and ``columns``."""
    use_source = f"s.id IS NOT NULL AND (t.row_id IS NULL OR {updates})"
    column_exprs = ", ".join(
        f"if({use_source}, s.{name}, t.{name}) AS {name}"
        for name in columns.split(", ")
    )
    return f"""(
        SELECT t.row_id AS old_row_id,
               CASE WHEN t.row_id IS NULL THEN 'inserted' WHEN {use_source} THEN 'updated' ELSE 'kept' END AS outcome,
               {column_exprs}
        FROM (SELECT *, NULL::BIGINT AS change_id FROM passages) t {join} JOIN {source} s ON {join_condition})"""


def usable(vector: str, dimension: int = 128) -> str:
    """Return a predicate that checks that a vector has exactly ``dimension`` elements, all finite."""
    return f"(len({vector}) = {dimension} AND len(list_filter({vector}, lambda x: isfinite(x))) = {dimension})"


def _elementwise_sum(a: str, b: str, term: str) -> str:
    return f"list_sum(list_transform(list_zip({a}::DOUBLE[], {b}::DOUBLE[]), lambda z: {term}))"


def l2(a: str = "q.query_vector", b: str = "p.vector") -> str:
    """Return an expression for the squared Euclidean distance."""
    return _elementwise_sum(a, b, "(z[1] - z[2]) * (z[1] - z[2])")


def dot_product(a: str = "q.query_vector", b: str = "p.vector") -> str:
    """Return an expression for the dot product."""
    return _elementwise_sum(a, b, "z[1] * z[2]")


def cosine(a: str = "q.query_vector", b: str = "p.vector") -> str:
    """Return an expression for the cosine distance, rounded to six decimals and null for a zero vector."""
    return f"round(1 - {dot_product(a, b)} / nullif(sqrt({dot_product(a, a)}) * sqrt({dot_product(b, b)}), 0), 6)"


def in_distance_range(distance: str) -> str:
    """Return a predicate that checks that ``distance`` is within the distance range of request ``q``."""
    return f"""(q.min_distance IS NULL OR isnan(q.min_distance) OR {distance} >= q.min_distance)
        AND (q.max_distance IS NULL OR isnan(q.max_distance) OR {distance} < q.max_distance)"""


def nearest(
    distance: str = l2(),
    where: str = "true",
    limit: str = "10",
    queries: str = "search_requests",
    key: str = "request_id",
    rows: str = "passages",
    takes_part: str = f"{usable('q.query_vector')} AND {usable('p.vector')}",
    row_key: str = "row_id",
) -> str:
    """Return a subquery for the nearest rows ``p`` per query ``q``: ``key``, ``rank``, ``row_key``, ``_distance``."""
    return f"""(
        SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY _distance, {row_key})::INT AS rank,
               {row_key}, _distance
        FROM (SELECT q.{key}, {limit} AS wanted, p.{row_key}, {distance} AS _distance
              FROM {queries} q JOIN {rows} p ON {takes_part} WHERE {where})
        WHERE _distance IS NOT NULL
        QUALIFY rank <= wanted)"""


def bm25_top_k(
    where: str = "true",
    limit: str = "10",
    queries: str = "search_requests",
    key: str = "request_id",
    rows: str = "passages",
    columns: tuple[str, ...] = ("body",),
    tokens: str = SIMPLE_TOKENS,
) -> str:
    """Return a subquery for the top rows ``p`` per query ``q`` by BM25: ``key``, ``rank``, ``row_id``, ``_score``."""
    tokenized_fields = " UNION ALL ".join(
        f"SELECT '{column}' AS field, row_id, {tokens.format(column)} AS tokens FROM {rows}"
        for column in columns
    )
    return f"""(
        WITH texts AS (SELECT *, len(tokens) AS length FROM ({tokenized_fields}) WHERE len(tokens) > 0),
        totals AS (SELECT field, count(*) AS n, avg(length) AS mean_length FROM texts GROUP BY field),
        postings AS (
            SELECT field, row_id, length, term, count(*)::DOUBLE AS tf
            FROM (SELECT field, row_id, length, unnest(tokens) AS term FROM texts) GROUP BY ALL),
        terms AS (SELECT field, term, count(*)::DOUBLE AS df FROM postings GROUP BY ALL),
        asked AS (SELECT DISTINCT {key}, unnest({tokens.format("query_text")}) AS term FROM {queries}),
        scores AS (
            SELECT {key}, row_id, round(sum(
                ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))
            ), 6) AS _score
            FROM asked JOIN postings USING (term) JOIN terms USING (field, term) JOIN totals USING (field)
            GROUP BY ALL)
        SELECT s.{key}, row_number() OVER (PARTITION BY s.{key} ORDER BY _score DESC, s.row_id)::INT AS rank,
               s.row_id, _score
        FROM scores s JOIN {queries} q ON q.{key} = s.{key} JOIN {rows} p ON p.row_id = s.row_id
        WHERE {where}
        QUALIFY rank <= {limit})"""


def fused(
    first: str,
    second: str,
    limit: str = "10",
    queries: str = "search_requests",
    key: str = "request_id",
) -> str:
    """Return a subquery that fuses two ranked lists with RRF: ``key``, ``rank``, ``row_id``, ``_relevance_score``."""
    return f"""(
        SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY _relevance_score DESC, row_id)::INT AS rank,
               row_id, _relevance_score
        FROM (SELECT {key}, row_id, sum(1 / (60 + rank - 1)) AS _relevance_score
              FROM (FROM {first} UNION ALL BY NAME FROM {second}) GROUP BY ALL)
        JOIN {queries} q USING ({key})
        QUALIFY rank <= {limit})"""


def blend_scores(candidates: str, key: str) -> str:
    """Return SQL for the top 10 rows per query by a weighted sum of min-max normalized scores.

    List 1 contains distances, so lower is better, and has weight 0.7. List 0 has weight 0.3.
    """
    return f"""
        WITH spans AS (
            SELECT *, min(raw_score) OVER one_list AS lo, max(raw_score) OVER one_list AS hi
            FROM {candidates} WHERE list_no IN (0, 1) AND isfinite(raw_score)
            WINDOW one_list AS (PARTITION BY {key}, list_no)),
        worths AS (
            SELECT *, if(hi = lo, 1, if(list_no = 1, hi - raw_score, raw_score - lo) / (hi - lo)) AS worth FROM spans),
        blends AS (
            SELECT {key}, row_id,
                   round(0.7 * max(if(list_no = 1, worth, 0)) + 0.3 * max(if(list_no = 0, worth, 0)), 9) AS blend
            FROM worths GROUP BY ALL)
        SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY blend DESC, row_id)::INT AS rank,
               row_id, blend AS _relevance_score
        FROM blends QUALIFY rank <= 10"""


def term_counts(rows: str, column: str = "body", tokens: str = SIMPLE_TOKENS) -> str:
    """Return a subquery for each ``term`` in a column, with its document frequency ``df`` and count ``total_tf``."""
    return f"""(
        SELECT term, count(DISTINCT place) AS df, count(*) AS total_tf
        FROM (SELECT place, unnest({tokens.format(column)}) AS term
              FROM (SELECT row_number() OVER () AS place, {column} FROM {rows}))
        GROUP BY term)"""
