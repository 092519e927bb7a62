"""Tests for score-bound pruning of large text query batches: applied within each block, skipped before the shuffle."""

import numpy as np
import pyarrow as pa
import pytest

from seekframe import QueryBatch
from seekframe.operators import bm25
from seekframe.operators.postings import ScannedText
from tests.support import values


def features(rng, num_rows, max_terms):
    term_lists = (
        np.unique(rng.zipf(1.3, rng.integers(1, max_terms + 1)) % 300)
        for _ in range(num_rows)
    )
    weighted_terms = [
        [{"name": term, "weight": rng.integers(1, 60) / 7} for term in terms]
        for terms in term_lists
    ]
    return pa.record_batch({"_features": weighted_terms})


def ranked_hits(matches, num_queries):
    hits_by_query = [[] for _ in range(num_queries)]
    for pairs, costs in matches:
        for query_idx, row_idx, cost in zip(*pairs, costs):
            hits_by_query[query_idx].append((cost, row_idx))
    return [sorted(hits) for hits in hits_by_query]


@pytest.mark.parametrize("terms", [1, 3, 25])
def test_bounds_prune_most_block_matches_and_preserve_top_k(monkeypatch, terms):
    monkeypatch.setattr(bm25, "POSTINGS_AT_ONCE", 2000)
    rng = np.random.default_rng(terms)
    block = bm25._SparseDotProductScorer().prepare(features(rng, 3000, 12))
    queries = features(rng, 100, terms)
    all_hits = ranked_hits(block.matches(queries), 100)
    limits = rng.integers(1, 12, 100)
    expected = [hits[:limit] for hits, limit in zip(all_hits, limits)]
    cutoffs = np.array([hits[-1][0] if hits else np.inf for hits in expected])
    for bounds in ((None, limits), (cutoffs, None), (cutoffs, limits)):
        remaining_hits = ranked_hits(block.matches(queries, *bounds), 100)
        assert [hits[:limit] for hits, limit in zip(remaining_hits, limits)] == expected
        assert sum(map(len, remaining_hits)) < 0.3 * sum(map(len, all_hits))


def test_skips_pruning_pass_when_queries_request_most_documents(spark, monkeypatch):
    monkeypatch.setattr(bm25, "PRUNE_ABOVE_DOCUMENTS", 10)
    monkeypatch.setattr(
        bm25,
        "champions",
        lambda *_: pytest.fail("no threshold can rule a document out"),
    )
    documents_df = spark.range(40).selectExpr(
        "id AS row_id", "concat('word w', id % 4) AS body"
    )
    queries = QueryBatch(
        spark.range(4).selectExpr("id AS q", "concat('w', id) AS query_text"), ["q"]
    )
    hits_df = bm25.text_search(ScannedText(documents_df, ["body"]), queries)
    assert sorted(values(hits_df, "row_id", "q")) == [
        (row_id, row_id % 4) for row_id in range(40)
    ]
