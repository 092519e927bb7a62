"""Invariant checks for jobs whose expected result cannot be expressed in SQL. Each check is named after its job.

A check receives a DuckDB connection with the input tables and the job's ``result`` registered.
"""

import math

import numpy as np
import pytest

from seekframe.jobs import sql_parts as sql
from seekframe.jobs.hybrid_search_sql import VALID_REQUESTS
from seekframe.jobs.registry import all_jobs
from tests.support import as_multiset, connect_duckdb

IS_LATEST = "load_no = (SELECT max(load_no) FROM passages)"
UNEXPIRED = "(FROM passages WHERE status IS DISTINCT FROM 'expired')"


def check_result(name, result_df, data_dir):
    """Compare a job's result with its reference SQL or, if it has none, run the check named after the job."""
    actual = result_df.toArrow()
    reference_sql = all_jobs()[name].sql
    with connect_duckdb(data_dir) as db:
        if reference_sql is None:
            db.register("result", actual)
            globals()[name](db)
            return
        expected = db.execute(reference_sql)
        assert actual.schema.names == [column[0] for column in expected.description]
        assert as_multiset(row.values() for row in actual.to_pylist()) == as_multiset(
            expected.fetchall()
        )


def rows(db, query):
    return db.execute(query).fetchall()


def value(db, query):
    return rows(db, query)[0][0]


def query_matrix(db, query, width=128):
    return np.array([row[0] for row in rows(db, query)], dtype=float).reshape(-1, width)


def stored_vectors(db):
    return query_matrix(db, f"SELECT vector FROM passages WHERE {sql.usable('vector')}")


def squared_distances(points, centroids):
    return np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1
    )


def scatter(points, reference_points):
    return np.square(points - reference_points.mean(axis=0)).sum()


def create_ground_truth(db, exact, key="request_id"):
    """Create the ``truth`` table with each query's count of ``exact`` hits and their maximum distance."""
    truth_sql = f"SELECT {key}, count(*) AS hits, max(_distance) AS reach FROM {exact} GROUP BY 1"
    db.execute(f"CREATE TEMP TABLE truth AS {truth_sql}")


def check_ranked_hits(db, exact, min_recall, key="request_id", result="result"):
    """Assert that hit lists are complete, correctly ranked and duplicate-free, and reach ``min_recall`` by distance."""
    create_ground_truth(db, exact, key)
    hit_counts = rows(
        db, f"SELECT {key}, count(DISTINCT row_id), count(*) FROM {result} GROUP BY 1"
    )
    assert sorted(hit_counts) == sorted(
        rows(db, f"SELECT {key}, hits, hits FROM truth")
    )
    expected_rank = f"row_number() OVER (PARTITION BY {key} ORDER BY _distance, row_id)"
    assert not rows(db, f"FROM {result} QUALIFY rank <> {expected_rank}")
    recall_expr = "coalesce(avg((actual <= reach)::INT), 1)"
    assert (
        value(db, f"SELECT {recall_expr} FROM measured JOIN truth USING ({key})")
        >= min_recall
    )


def measure(
    db,
    distance=sql.l2(),
    queries="search_requests",
    key="request_id",
    result="result",
    exact=True,
):
    """Create the ``measured`` table of hits with their ``actual`` distance. If ``exact``, ``_distance`` must match it."""
    db.execute(
        f"""CREATE TEMP TABLE measured AS SELECT r.*, {distance} AS actual
            FROM {result} r JOIN {queries} q ON q.{key} = r.{key} JOIN passages p ON p.row_id = r.row_id"""
    )
    assert value(db, "SELECT count(actual) FROM measured") == value(
        db, "SELECT count(*) FROM result"
    )
    assert not exact or not rows(
        db, "FROM measured WHERE abs(actual - _distance) > 1e-12"
    )


def ann_search(db):
    measure(db, exact=False)
    check_ranked_hits(db, sql.nearest(), 0.4)
    assert (
        value(
            db,
            "SELECT coalesce(sum(abs(actual - _distance)) / sum(actual), 0) FROM measured",
        )
        <= 0.4
    )


def ann_search_refined(db):
    measure(db)
    check_ranked_hits(db, sql.nearest(), 0.9)


def ann_cosine_prefiltered(db):
    measure(db, f"if({sql.SAME_TENANT_AND_STATUS}, {sql.cosine()}, NULL)")
    check_ranked_hits(db, sql.nearest(sql.cosine(), sql.SAME_TENANT_AND_STATUS), 0.9)


def ann_search_unindexed_rows(db):
    measure(
        db,
        f"if(p.status IS DISTINCT FROM 'expired' AND indexed <> ({IS_LATEST}), {sql.l2()}, NULL)",
    )
    db.execute(f"CREATE TEMP TABLE exact AS {sql.nearest(rows=UNEXPIRED)}")
    check_ranked_hits(db, "exact", 0.9)
    missed_hits = (
        "exact JOIN passages USING (row_id) ANTI JOIN result USING (request_id, row_id)"
    )
    assert not rows(db, f"FROM {missed_hits} WHERE {IS_LATEST}")


def ann_query_log(db):
    measure(db, queries=sql.LOGGED_QUERIES, key="query_id")
    check_ranked_hits(
        db, sql.nearest(queries=sql.LOGGED_QUERIES, key="query_id"), 0.9, "query_id"
    )


def ann_query_log_by_tenant(db):
    measure(
        db, f"if(p.tenant = q.tenant, {sql.l2()}, NULL)", sql.LOGGED_QUERIES, "query_id"
    )
    exact = sql.nearest(
        where="p.tenant = q.tenant", queries=sql.LOGGED_QUERIES, key="query_id"
    )
    check_ranked_hits(db, exact, 0.9, "query_id")


def ann_distance_range(db, predicate="true"):
    measure(
        db,
        f"if({sql.in_distance_range('_distance')} AND {predicate}, {sql.l2()}, NULL)",
    )
    expected_rank = (
        "dense_rank() OVER (PARTITION BY request_id ORDER BY _distance, row_id)"
    )
    assert not rows(db, f"FROM result QUALIFY rank <> {expected_rank}")
    assert not rows(
        db,
        "SELECT request_id FROM result GROUP BY 1 HAVING count(*) <> max(rank) OR count(*) > 10",
    )
    create_ground_truth(
        db, sql.nearest(where=f"{sql.in_distance_range(sql.l2())} AND {predicate}")
    )
    check_range_recall(db)


def check_range_recall(db, request_filter="true"):
    truth = (
        f"(FROM truth JOIN search_requests USING (request_id) WHERE {request_filter})"
    )
    true_positives = value(
        db,
        f"SELECT count(*) FROM result JOIN {truth} USING (request_id) WHERE _distance <= reach",
    )
    assert true_positives >= 0.9 * value(
        db, f"SELECT coalesce(sum(hits), 0) FROM {truth}"
    )


def ann_filtered_distance_range(db):
    ann_distance_range(db, "(q.tenant IS NULL OR p.tenant = q.tenant)")
    check_range_recall(
        db,
        "tenant IS NOT NULL AND (NOT isnan(min_distance) OR NOT isnan(max_distance))",
    )


def upsert_optimize_search(db):
    merged = sql.merged(sql.deduplicate_by_key(), columns="id, tenant, status, vector")
    db.execute(
        f"CREATE TEMP TABLE remaining AS FROM {merged} WHERE status IS DISTINCT FROM 'expired'"
    )
    same_tenant = "(q.tenant IS NULL OR p.tenant = q.tenant)"
    exact = sql.nearest(where=same_tenant, rows="remaining", row_key="id")
    create_ground_truth(db, exact)
    for phase in ("before", "after"):
        valid_hits = f"""result r JOIN search_requests q USING (request_id) JOIN truth USING (request_id)
                        JOIN remaining p ON p.id = r.id AND p.old_row_id IS NOT DISTINCT FROM r.old_row_id
                        WHERE phase = '{phase}' AND {same_tenant} AND abs({sql.l2()} - _distance) <= 1e-12"""
        select_list = "request_id, count(DISTINCT (r.id, r.old_row_id)), max(rank)"
        hit_counts = rows(db, f"SELECT {select_list} FROM {valid_hits} GROUP BY 1")
        assert sorted(hit_counts) == sorted(
            rows(db, "SELECT request_id, hits, hits FROM truth")
        )
        assert (
            value(
                db,
                f"SELECT coalesce(avg((_distance <= reach)::INT), 1) FROM {valid_hits}",
            )
            >= 0.9
        )
    assert value(db, "SELECT count(*) FROM result") == 2 * value(
        db, "SELECT coalesce(sum(hits), 0) FROM truth"
    )


def ann_related_passages(db):
    queries = "(SELECT row_id AS asker, vector AS query_vector FROM passages)"
    hits = "(SELECT row_id AS asker, rank, neighbor_row_id AS row_id, _distance FROM result)"
    measure(db, f"if(q.asker <> p.row_id, {sql.l2()}, NULL)", queries, "asker", hits)
    points = f"(SELECT row_id, vector::DOUBLE[128] AS point FROM passages WHERE {sql.usable('vector')})"
    exact = f"""(SELECT q.row_id AS asker, pow(array_distance(q.point, p.point), 2) + 1e-12 AS _distance
                 FROM {points} q JOIN {points} p ON q.row_id <> p.row_id
                 QUALIFY row_number() OVER (PARTITION BY asker ORDER BY _distance) <= 10)"""
    check_ranked_hits(db, exact, 0.9, "asker", hits)


def ann_recall_sweep(db):
    report = rows(
        db,
        "SELECT probes, refine_factor, wanted, found, recall, scanned_rows FROM result ORDER BY 1, 2",
    )
    assert [row[:2] for row in report] == [
        (probes, factor) for probes in (1, 10, 20) for factor in (1, 10, 50)
    ]
    num_requests = value(
        db, f"SELECT count(*) FROM search_requests WHERE {sql.usable('query_vector')}"
    )
    num_vectors = len(stored_vectors(db))
    expected_hits = num_requests * min(10, num_vectors)
    assert all(
        row[2] == expected_hits
        and row[4] == (row[3] / expected_hits if expected_hits else None)
        for row in report
    )
    found, scanned = (
        np.array([row[column] for row in report]).reshape(3, 3) for column in (3, 5)
    )
    assert (np.diff(found, axis=1) >= 0).all() and (np.diff(scanned, axis=0) >= 0).all()
    assert 0.9 * expected_hits <= found[-1, -1] <= expected_hits
    assert (found <= scanned).all() and scanned.max() <= num_requests * num_vectors


def hybrid_indexed(db):
    db.execute(f"CREATE TEMP TABLE by_text AS {sql.bm25_top_k(limit='7')}")
    vector_hits = sql.nearest(f"1 - {sql.dot_product()}", limit="7")
    db.execute(
        f"CREATE TEMP TABLE exact AS {sql.fused(vector_hits, 'by_text', '7', VALID_REQUESTS)}"
    )
    num_hits = value(db, "SELECT count(*) FROM result")
    assert num_hits == value(db, "SELECT count(*) FROM exact")
    assert (
        value(
            db, "SELECT count(*) FROM result SEMI JOIN exact USING (request_id, row_id)"
        )
        >= 0.85 * num_hits
    )
    assert not rows(
        db,
        """FROM result r LEFT JOIN by_text t USING (request_id, row_id)
            WHERE text_pos IS DISTINCT FROM t.rank - 1 OR batch_no <> (r.rank - 1) // 3
               OR _relevance_score <> coalesce(1 / (60 + vector_pos), 0) + coalesce(1 / (60 + text_pos), 0)""",
    )


def ivf_train_centroids(db):
    points = stored_vectors(db)
    centroids = query_matrix(db, "SELECT centroid FROM result ORDER BY partition_id")
    partition_ids = list(range(min(256, math.isqrt(len(points)))))
    report = rows(
        db, "SELECT partition_id, row_count, sum_distance FROM result ORDER BY 1"
    )
    assert [row[0] for row in report] == partition_ids
    if not partition_ids:
        return
    distances = squared_distances(points, centroids)
    nearest = distances.argmin(axis=1)
    inertia = distances.min(axis=1).sum()
    assert report == [
        (n, (nearest == n).sum(), pytest.approx(distances[nearest == n, n].sum()))
        for n in partition_ids
    ]
    assert (
        sum(scatter(points[nearest == n], points[nearest == n]) for n in set(nearest))
        >= 0.98 * inertia
    )
    rng = np.random.default_rng(0)
    random_centroids = [
        rng.choice(points, len(partition_ids), replace=False) for _ in range(5)
    ]
    baseline_inertias = [
        squared_distances(points, sample).min(axis=1).sum()
        for sample in random_centroids
    ]
    assert inertia <= 0.8 * np.mean(baseline_inertias)


def ivfpq_train_codebooks(db):
    points = stored_vectors(db)
    entries = [
        ("centroid", -1, entry_no)
        for entry_no in range(min(256, math.isqrt(len(points))))
    ]
    entries += [
        ("codeword", subspace, entry_no)
        for subspace in range(8)
        for entry_no in range(min(256, len(points)))
    ]
    assert (
        rows(db, "SELECT kind, sub_vector, entry_no FROM result ORDER BY ALL")
        == entries
    )
    if not entries:
        return
    centroids = query_matrix(db, "SELECT elements FROM result WHERE sub_vector = -1")
    residuals = points - centroids[squared_distances(points, centroids).argmin(axis=1)]
    codebooks = [
        query_matrix(
            db, f"SELECT elements FROM result WHERE sub_vector = {subspace}", 16
        )
        for subspace in range(8)
    ]
    loss = sum(
        squared_distances(*pair).min(axis=1).sum()
        for pair in zip(np.hsplit(residuals, 8), codebooks)
    )
    assert (
        loss <= 0.6 * np.square(residuals).sum() <= 0.6 * 0.6 * scatter(points, points)
    )


def check_index_entries(db, source, key):
    """Assert that each valid vector has one index entry with eight PQ codes, and equal vectors encode identically."""
    expected_keys = rows(
        db,
        f"SELECT DISTINCT {key} FROM {source} WHERE {sql.usable('vector')} ORDER BY 1",
    )
    assert rows(db, f"SELECT {key} FROM result ORDER BY 1") == expected_keys
    db.execute(
        f"CREATE TEMP TABLE coded AS SELECT DISTINCT ON ({key}) * FROM result JOIN {source} USING ({key})"
    )
    assert not rows(
        db,
        "FROM coded WHERE len(codes) <> 8 OR list_min(codes) < 0 OR list_max(codes) > 255",
    )
    assert not rows(
        db,
        "SELECT vector FROM coded GROUP BY 1 HAVING count(DISTINCT (partition_id, codes, decoded)) > 1",
    )


def check_quantization_loss(db, max_loss_ratio, where="true"):
    points = query_matrix(db, f"SELECT vector FROM coded WHERE {where}")
    loss = value(
        db, f"SELECT sum({sql.l2('vector', 'decoded')}) FROM coded WHERE {where}"
    )
    assert loss is None or loss <= max_loss_ratio * scatter(points, stored_vectors(db))


def ivfpq_index_build(db):
    check_index_entries(db, "passages", "row_id")
    check_quantization_loss(db, 0.15)


def ivfpq_index_refresh(db):
    check_index_entries(db, "passages", "row_id")
    check_quantization_loss(db, 0.7, "added")
    assert not rows(
        db,
        f"""FROM coded WHERE added <> ({IS_LATEST}) OR codes_before IS DISTINCT FROM if(added, NULL, codes)
            OR partition_before IS DISTINCT FROM if(added, NULL, partition_id)""",
    )


def stream_vector_index(db):
    check_index_entries(db, "passage_changes", "change_id")
    check_quantization_loss(db, 0.7)


def rerank_learned(db):
    candidates = rows(
        db,
        "SELECT DISTINCT query_id, row_id FROM candidate_hits WHERE row_id IS NOT NULL ORDER BY ALL",
    )
    assert (
        rows(
            db,
            "SELECT query_id, row_id FROM result WHERE isfinite(_relevance_score) ORDER BY ALL",
        )
        == candidates
    )
    expected_rank = "row_number() OVER (PARTITION BY query_id ORDER BY _relevance_score DESC, row_id)"
    assert not rows(db, f"FROM result QUALIFY rank <> {expected_rank}")


def append_batches(db):
    expected = f"""SELECT 'stored', row_id, {sql.OUTPUT_COLUMNS_SQL} FROM passages
                   UNION ALL SELECT 'appended', change_id, {sql.OUTPUT_COLUMNS_SQL} FROM {sql.ACCEPTED_CHANGES}"""
    assert as_multiset(
        rows(db, "SELECT * EXCLUDE (row_id) FROM result")
    ) == as_multiset(rows(db, expected))
    assert value(db, "SELECT count(*) - count(DISTINCT row_id) FROM result") == 0


def optimize_table(db):
    before, after = rows(db, "SELECT * EXCLUDE (phase) FROM result ORDER BY phase DESC")
    (expected,) = rows(
        db,
        f"SELECT count(*), count(DISTINCT id), count(*) FILTER ({IS_LATEST}) FROM {UNEXPIRED}",
    )
    assert before[:3] == expected
    assert after[:3] == (*expected[:2], 0)
    assert after[3:] == (min(1, before[3]), 1)


def prune_old_versions(db):
    select_list = (
        "versions_removed, bytes_removed, kept_versions, stored_bytes, row_count"
    )
    long_retention, short_retention = rows(
        db, f"SELECT {select_list} FROM result ORDER BY retention_seconds DESC"
    )
    num_accepted = value(db, f"SELECT count(*) FROM {sql.ACCEPTED_CHANGES}")
    assert long_retention[:2] == (0, 0)
    assert (short_retention[0], short_retention[2]) == (long_retention[2] - 1, 1)
    assert (
        (short_retention[1] > 0)
        == (short_retention[3] < long_retention[3])
        == (num_accepted > 0)
    )
    assert long_retention[4] == short_retention[4] == num_accepted
