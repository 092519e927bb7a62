"""Tests for the fluent search API: table scans and vector, full-text and hybrid search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from seekframe import Database, IndexSpec, ReciprocalRankFusion, Reranker
from seekframe.errors import NotFoundError, SchemaError
from tests.support import (
    DIMENSION,
    ID_AND_VECTOR,
    physical_plan,
    sequential_rows,
    values,
)

FOURS = [4.0] * DIMENSION
NOTES = ["red fox", "red, red fox", "fox red", "blue", None, "", "Red", "fox fox fox"]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    schema = StructType(
        [*ID_AND_VECTOR, *StructType.fromDDL("note string, code binary")]
    )
    table = Database(spark, str(tmp_path_factory.mktemp("search"))).create_table(
        "t", schema
    )
    table.add(
        [
            row | {"note": note, "code": bytes([0, int(row["id"]), 0])}
            for row, note in zip(sequential_rows(8), NOTES)
        ]
    )
    table.create_index(IndexSpec.text("id"))
    return table


def ids(search):
    return "".join(values(search.to_df(), "id"))


def test_scan_with_filter_columns_limit_and_row_id(table):
    assert table.search().to_df().columns == ["id", "vector", "note", "code"]
    assert table.search().limit(0).to_df().count() == 8
    scan = (
        table.search().where("id > '2'").select(["note", "id"]).with_row_id().limit(2)
    )
    assert scan.to_df().columns == ["note", "id", "row_id"]
    assert ids(scan) == "34"
    assert "GreaterThan(id,2)" in physical_plan(scan.to_df())
    with pytest.raises(SchemaError):
        table.search().select(["ID"])


def test_l2_distance_is_squared_and_always_returned(table):
    hits_df = table.search(FOURS).select(["id"]).limit(3).to_df()
    assert values(hits_df) == [("4", 0.0, 1), ("3", 128.0, 2), ("5", 128.0, 3)]
    assert hits_df.columns == ["id", "_distance", "_rank"]


def test_exact_search_scans_table_once(table):
    assert (
        physical_plan(
            table.search(FOURS).where("id > '2'", prefilter=False).to_df()
        ).count("ReadSchema")
        == 1
    )


@pytest.mark.parametrize(
    ("low", "high", "count"),
    [(0, 1, 1), (math.nan, math.nan, 8), (None, 1520, 7), (128, 512, 2), (5, 1, 0)],
)
def test_distance_range_includes_lower_and_excludes_upper_bound(
    table, low, high, count
):
    assert table.search(FOURS).distance_range(low, high).to_df().count() == count


def test_prefilter_applies_before_limit_and_postfilter_after(table):
    search = table.search(FOURS).limit(2)
    assert ids(search.where("id <> '4'")) == "35"
    assert values(
        search.where("id <> '4'", prefilter=False).to_df(), "id", "_rank"
    ) == [("3", 2)]


def test_dot_cosine_and_hamming_metrics(table):
    dot_hits_df = table.search(FOURS).metric("dot").limit(1).to_df()
    assert values(dot_hits_df, "id", "_distance") == [("7", 1 - 28.0 * DIMENSION)]
    assert ids(table.search(FOURS).metric("cosine", decimals=6)) == "1234567"
    assert values(
        table.search(bytes([1, 7, 0]), "code").limit(2).to_df(), "id", "_distance"
    ) == [("7", 1), ("3", 2)]


@pytest.mark.parametrize(
    "vector",
    [
        np.array(FOURS, np.float16),
        pa.array(FOURS),
        pa.chunked_array([FOURS[:9], FOURS[9:]]),
    ],
)
def test_accepts_numpy_and_arrow_query_vectors(table, vector):
    assert ids(table.search(vector, "vector").limit(1)) == "4"


def test_query_matrix_runs_one_search_per_row(table):
    search = table.search([FOURS, [9.0] * DIMENSION]).limit(2)
    assert values(search.to_df(), "_query_index", "id") == [
        (0, "4"),
        (0, "3"),
        (1, "7"),
        (1, "6"),
    ]
    assert sorted(values(search.to_batches(3), "batch_no", "batch_pos", "id"))[-1] == (
        1,
        0,
        "6",
    )


@pytest.mark.parametrize(
    "vector",
    [FOURS[1:], [math.nan] * DIMENSION, ["4"] * DIMENSION, [None] * DIMENSION, []],
)
def test_rejects_invalid_query_vectors(table, vector):
    with pytest.raises(SchemaError):
        table.search(vector)


def test_validates_inputs_for_query_type(table):
    with pytest.raises(ValueError, match="takes no vector"):
        table.search(FOURS, query_type="fts")
    for search in (
        table.search(FOURS, query_type="hybrid"),
        table.search(query_type="fts"),
    ):
        with pytest.raises(ValueError, match="lacks"):
            search.to_df()


def test_to_batches_includes_final_partial_batch(table):
    for search in (table.search(), table.search([0.0] * DIMENSION)):
        batches = values(search.to_batches(3), "id", "batch_no", "batch_pos")
        assert sorted(batches) == [(str(n), *divmod(n, 3)) for n in range(8)]


def test_text_search_ignores_quotes(table):
    assert values(table.search().text("'1'").to_df(), "id", "_score") == [
        ("1", round(math.log(1 + 7.5 / 1.5), 6))
    ]
    assert ids(table.search().text("1 2 3").where("id <> '1'").limit(1)) == "2"
    assert ids(table.search().text("?!")) == ids(table.search().text("unknown")) == ""


def test_phrase_search_respects_term_order_and_ignores_punctuation(table):
    assert sorted(ids(table.search().text("RED fox", ["note"], phrase=True))) == [
        "0",
        "1",
    ]
    assert ids(table.search().text("red red", ["id", "note"], phrase=True)) == "1"
    assert values(
        table.search().text("fox fox", ["note"], phrase=True).to_df(),
        "id",
        "occurrences",
    ) == [("7", 2)]
    assert (
        ids(table.search().text("red fox", ["note"], phrase=True).where("id > '0'"))
        == "1"
    )


def test_text_search_requires_index_or_columns(database):
    with pytest.raises(NotFoundError):
        database.create_table("bare", ID_AND_VECTOR).search().text("1").to_df()


def test_hybrid_search_uses_reciprocal_rank_fusion_with_zero_based_ranks(table):
    search = table.search(FOURS, query_type="hybrid").text("3").select(["id"]).limit(2)
    assert values(search.to_df()) == [("3", 1 / 60 + 1 / 61, 1), ("4", 1 / 60, 2)]
    scores_df = search.rerank(ReciprocalRankFusion(k=1, all_scores=True)).to_df()
    assert values(scores_df, "_relevance_score", "_distance", "text_pos") == [
        (1.5, 128.0, 0),
        (1.0, 0.0, None),
    ]


def test_hybrid_search_applies_filter_and_distance_range_to_vector_and_text_results(
    table,
):
    search = table.search(FOURS).text("0 3 5").where("id <> '3'").distance_range(1, 200)
    assert ids(search) == "5"


def test_custom_reranker_reorders_results(table):
    class ReverseOrderReranker(Reranker):
        def score(self, lists):
            return lists.entries.selectExpr(
                *lists.keys, "row_id", "double(position) AS _relevance_score"
            )

    assert ids(table.search(FOURS).limit(3).rerank(ReverseOrderReranker())) == "534"
