"""DuckDB reference queries for the exact vector search jobs."""

from seekframe.jobs.sql_parts import (
    ACCEPTED_CHANGES,
    LOGGED_QUERIES,
    REQUEST_LIMIT,
    PASSES_FILTERS,
    cosine,
    in_distance_range,
    l2,
    merged,
    nearest,
    dot_product,
    usable,
    deduplicate_by_key,
)


def _nearest_to_constant(element: int, limit: int) -> str:
    return f"""(
        SELECT *, row_number() OVER (ORDER BY _distance, row_id)::INT AS rank
        FROM (SELECT *, {l2(f"repeat([{element}], 128)")} AS _distance FROM passages p WHERE {usable("vector")})
        QUALIFY rank <= {limit})"""


KNN_SINGLE_VECTOR = (
    f"SELECT rank, row_id, id, title, _distance FROM {_nearest_to_constant(1, 10)}"
)

BULK_LOAD_NEAREST_EXPORT = f"""
    SELECT rank, (rank - 1) // 2 AS batch_no, row_id, id, _distance FROM {_nearest_to_constant(0, 8192)}"""

KNN_BATCH_L2 = f"FROM {nearest(limit=REQUEST_LIMIT)}"

KNN_BATCH_COSINE = f"FROM {nearest(cosine())}"

KNN_BATCH_DOT = f"FROM {nearest(f'1 - {dot_product()}')}"

KNN_BATCH_HAMMING = "FROM " + nearest(
    "bit_count(xor(q.bit_code::BIT, p.bit_code::BIT))::INT",
    takes_part="octet_length(q.bit_code) = 16 AND octet_length(p.bit_code) = 16",
)

HAMMING_INDEX_SEARCH = KNN_BATCH_HAMMING

KNN_PREFILTER = f"""
    SELECT request_id, rank, row_id, id, _distance FROM {nearest(where=PASSES_FILTERS)} JOIN passages USING (row_id)"""

KNN_POSTFILTER = f"""
    SELECT request_id, rank, row_id, _distance
    FROM {nearest()} JOIN passages p USING (row_id) JOIN search_requests q USING (request_id) WHERE {PASSES_FILTERS}"""

KNN_DISTANCE_RANGE = f"FROM {nearest(where=in_distance_range('_distance'))}"

KNN_RADIUS_JOIN = f"""
    SELECT request_id, row_id, {l2()} AS _distance
    FROM search_requests q JOIN passages p ON {usable("q.query_vector")} AND {usable("p.vector")}
    WHERE isfinite(max_distance) AND {in_distance_range("_distance")}"""

# Decode packed IEEE 754 vectors. Each format lists its width in bytes, exponent bits and fraction bits.
_UNPACKED_REQUESTS = """(
    WITH formats(packed_type, width, exponent_bits, fraction_bits) AS (
        VALUES ('half', 2, 5, 10), ('float', 4, 8, 23), ('double', 8, 11, 52)),
    elements AS (
        SELECT *, unnest(range(128)) AS place FROM search_requests JOIN formats USING (packed_type)
        WHERE octet_length(packed_vector) = 128 * width),
    parts AS (
        SELECT *, ('0x' || array_to_string(list_transform(
                      range(width - 1, -1, -1),
                      lambda byte: substr(hex(packed_vector), 2 * (place * width + byte) + 1, 2)
                  ), ''))::UBIGINT::HUGEINT AS bits,
               (bits >> fraction_bits) % (1 << exponent_bits) AS exponent,
               bits % (1::HUGEINT << fraction_bits) / pow(2, fraction_bits) AS fraction
        FROM elements)
    SELECT request_id, list(
        if(exponent = (1 << exponent_bits) - 1, NULL, TRY_CAST(
            pow(-1, bits >> (8 * width - 1)) * (fraction + sign(exponent))
            * pow(2, greatest(exponent, 1) - (1 << (exponent_bits - 1)) + 1) AS FLOAT))
        ORDER BY place) AS query_vector
    FROM parts GROUP BY request_id)"""

KNN_TYPED_VECTORS = f"FROM {nearest(f'round({l2()}, 6)', queries=_UNPACKED_REQUESTS)}"

KNN_QUERY_LOG = f"FROM {nearest(where='p.tenant = q.tenant', queries=LOGGED_QUERIES, key='query_id')}"

KNN_LABEL_FILTERED = f"FROM {nearest(where='list_has_any(p.label_list, q.label_list)')}"

SEARCH_AFTER_UPSERT = f"FROM {nearest(rows=merged(deduplicate_by_key()), row_key='id')}"

_TABLE_PER_QUERY = f"""(
    WITH arrived AS (
        SELECT query_id, c.id, c.tenant, c.vector
        FROM {LOGGED_QUERIES} JOIN {ACCEPTED_CHANGES} c ON arrived_at <= asked_at
        QUALIFY row_number() OVER (PARTITION BY query_id, c.id ORDER BY arrived_at DESC, change_id DESC) = 1)
    SELECT a.* FROM arrived a LEFT JOIN passages USING (id)
    UNION ALL
    SELECT query_id, id, tenant, vector FROM {LOGGED_QUERIES} JOIN passages USING (tenant)
    ANTI JOIN arrived USING (query_id, id) WHERE asked_at IS NOT NULL)"""

SEARCH_SEES_LATEST_WRITES = "FROM " + nearest(
    where="p.query_id = q.query_id AND p.tenant = q.tenant",
    queries=LOGGED_QUERIES,
    key="query_id",
    rows=_TABLE_PER_QUERY,
    row_key="id",
)
