"""Operator tests on small inputs with hand-computed expected results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from seekframe import Compare, QueryBatch, RankedLists
from seekframe.operators import block_join
from seekframe.operators.bm25 import _SparseDotProductScorer, phrase_search
from seekframe.operators.changes import MergeRules, build_merge_changes, mirror_changes
from seekframe.operators.counting import TimeRange, count_matching
from seekframe.operators.history import build_upsert_history
from seekframe.operators.hybrid import fuse_rankings
from seekframe.operators.postings import ScannedText
from seekframe.operators.repeated import search_deduplicated
from seekframe.operators.rerank import FieldMatchReranker, WeightedScoreReranker
from tests.support import as_multiset, values


@pytest.fixture
def rows_of(spark):
    return lambda columns, rows: spark.sql(
        f"SELECT * FROM VALUES {rows} AS t({columns})"
    )


def test_counts_rows_matching_each_filter(rows_of):
    def to_ts(day_and_hour):
        return f"TIMESTAMP_NTZ '2025-01-0{day_and_hour}:00'"

    df = rows_of(
        "owner, seen",
        f"('a', {to_ts('1 08')}), ('a', {to_ts('1 12')}), ('a', {to_ts('2 00')}), ('b', {to_ts('3 09')}), (NULL, NULL)",
    )
    filters_df = rows_of(
        "q, owner, since, until",
        f"""(1, NULL, NULL, NULL), (2, 'a', {to_ts("1 12")}, NULL), (3, NULL, {to_ts("1 09")}, {to_ts("3 09")}),
            (4, 'c', NULL, NULL), (5, NULL, {to_ts("3 00")}, {to_ts("1 00")})""",
    )
    counts_df = count_matching(
        df, filters_df, ["q"], ["owner"], TimeRange("seen", "since", "until")
    )
    assert dict(values(counts_df)) == {1: 5, 2: 2, 3: 2, 4: 0, 5: 0}


def test_upsert_history_tracks_validity_intervals(rows_of):
    existing_df = rows_of(
        "row_id, id, content", "(1L, 'a', 'a0'), (2L, 'a', 'a0 too'), (3L, 'b', 'b0')"
    )
    changes_df = rows_of(
        "id, content, at, place",
        "('a', 'lost', 10, 1), ('a', 'a1', 10, 2), ('a', 'a2', 30, 3), ('c', 'c1', 20, 4)",
    )
    assert as_multiset(
        build_upsert_history(
            existing_df, changes_df, "id", ["content"], "at", "place"
        ).collect()
    ) == as_multiset(
        [
            ("a", "a0", 1, None, 10, 1),
            ("a", "a0 too", 2, None, 10, 1),
            ("b", "b0", 3, None, None, 1),
            ("a", "a1", None, 10, 30, 2),
            ("a", "a2", None, 30, None, 2),
            ("c", "c1", None, 20, None, 1),
        ]
    )


def test_mirror_changes_syncs_only_owners_in_source(rows_of):
    target_df = rows_of(
        "row_id, owner, id, n",
        "(1L, 'x', 'a', 0), (2L, 'x', 'b', 0), (3L, 'x', 'c', 0), (4L, 'y', 'b', 0)",
    )
    source_df = rows_of("owner, id, n", "('x', 'a', 1), ('x', 'd', 2)")
    protected_keys_df = rows_of("owner, id", "('x', 'c')")
    assert as_multiset(
        mirror_changes(
            target_df, source_df, ["owner", "id"], ["owner"], protected_keys_df
        ).collect()
    ) == as_multiset(
        [
            (1, "x", "a", 1, "updated"),
            (None, "x", "d", 2, "inserted"),
            (2, None, None, None, "deleted"),
        ]
    )


def test_merge_scans_target_once(spark, rows_of):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    target_df = spark.range(30).selectExpr("id AS row_id", "id % 10 AS id", "0 AS n")
    source_df = rows_of("id, n", "(1, 5), (77, 6)")
    changes_df = build_merge_changes(
        target_df.mapInArrow(count_rows_read, target_df.schema),
        source_df,
        MergeRules(["id"]),
    )
    assert sorted(values(changes_df, "id", "_change")) == [(1, "updated")] * 3 + [
        (77, "inserted")
    ]
    assert rows_read.value == 30


def test_weighted_reranker_combines_normalized_scores(rows_of):
    entries_df = rows_of(
        "q, list_no, row_id, raw_score",
        "(1, 1, 10, 2D), (1, 1, 11, 3D), (1, 1, 12, 6D), (1, 0, 12, 5D), (1, 0, 13, double('NaN'))",
    )
    ranked_df = (
        WeightedScoreReranker(0.8, 0.2)
        .rerank(RankedLists(entries_df, ["q"]))
        .orderBy("rank")
    )
    assert values(ranked_df, "row_id", "_relevance_score") == [
        (10, 0.8),
        (11, 0.6),
        (12, 0.2),
    ]


def test_reranker_can_access_query_and_document_columns(rows_of):
    queries = QueryBatch(rows_of("q, query_text", "(1, 'Red fox, red!')"), ["q"])
    documents_df = rows_of(
        "row_id, title", "(10, NULL), (11, 'the RED kite'), (12, 'fox red')"
    )
    vector_hits_df = rows_of(
        "q, rank, row_id, _distance", "(1, 1, 10, 0D), (1, 2, 11, 1D)"
    )
    text_hits_df = rows_of("q, rank, row_id, _score", "(1, 1, 11, 1D), (1, 2, 12, 0D)")
    ranked_df = fuse_rankings(
        queries,
        [vector_hits_df],
        text_hits_df,
        FieldMatchReranker("title"),
        documents_df,
    ).orderBy("rank")
    assert values(ranked_df, "row_id") == [12, 11, 10]
    assert values(ranked_df, "_relevance_score") == pytest.approx(
        [1 + 1 / 61, 0.5 + 1 / 61 + 1 / 60, 1 / 60]
    )


def test_phrase_search_applies_per_query_filters(rows_of):
    documents_df = rows_of(
        "row_id, owner, body",
        "(1L, 'x', 'red fox'), (2L, 'y', 'red fox'), (3L, NULL, 'red fox'), (4L, 'x', 'fox red')",
    )
    queries_df = rows_of(
        "q, owner, query_text",
        "(1, 'x', 'red fox'), (2, NULL, 'red fox'), (3, 'z', 'red fox')",
    )
    queries = QueryBatch(queries_df, ["q"], conditions=[Compare("owner", "=", "owner")])
    hits_df = phrase_search(ScannedText(documents_df, ["body"]), queries, documents_df)
    score = round(2 * math.log(1 + 0.5 / 4.5), 6)
    assert sorted(values(hits_df, "q", "row_id", "_score")) == [
        (1, 1, score),
        (2, 1, score),
        (2, 2, score),
        (2, 3, score),
    ]


def test_sparse_scorer_emits_only_matching_query_document_pairs():
    def make_features(*term_lists):
        weighted_terms = [
            [{"name": term, "weight": 2.0} for term in terms] for terms in term_lists
        ]
        return pa.record_batch({"_features": weighted_terms})

    block = _SparseDotProductScorer().prepare(make_features([1, 2], [2], *[[3]] * 5000))
    [((query_indices, row_indices), costs)] = block.matches(
        make_features([1, 2], [3], [4])
    )
    assert np.bincount(query_indices).tolist() == [2, 5000]
    assert (row_indices[:2].tolist(), costs[:2].tolist()) == ([0, 1], [-8, -4])


def test_duplicate_queries_are_executed_once(rows_of):
    query_log_df = rows_of(
        "q, owner, query_text",
        "(1, 'x', 'a'), (1, 'x', 'a'), (2, 'x', 'a'), (3, 'a', NULL), (4, NULL, 'a')",
    )

    def search(distinct_queries):
        assert distinct_queries.frame.count() == 3
        return distinct_queries.frame

    results_df = search_deduplicated(
        QueryBatch(query_log_df, ["q"], within="owner"), ["query_text"], search
    )
    assert sorted(values(results_df, *query_log_df.columns)) == sorted(
        set(values(query_log_df))
    )


def test_checks_size_of_wide_queries_before_collecting(spark, monkeypatch):
    monkeypatch.setattr(block_join, "MAX_BROADCAST_BYTES", 1_000_000)
    collected = []
    original_to_arrow = type(spark.range(0)).toArrow
    monkeypatch.setattr(
        type(spark.range(0)),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    wide_df = spark.range(1000).selectExpr(
        "id", "array_repeat(float(id), 3072) AS query_vector"
    )
    assert block_join._collect_if_small(wide_df) is None
    assert sum(table.nbytes for table in collected) < 50_000
    assert (
        len(block_join._collect_if_small(wide_df.where("id < 50"))["query_vector"][49])
        == 3072
    )
