"""Index lookups return the same results as a full scan, even after the table is modified."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from seekframe import (
    Compare,
    IndexSpec,
    QueryBatch,
    VectorSpace,
    nearest_neighbours,
    vector_field,
)
from seekframe.errors import AlreadyExistsError, NotFoundError, SchemaError
from seekframe.jobs.datasets import INT, LABELS, TEXT, fields
from seekframe.operators.bm25 import phrase_search, text_search
from seekframe.operators.lookup import LookupValues, with_columns
from seekframe.operators.postings import ScannedText
from seekframe.sources import store
from tests.support import physical_plan, values

SCHEMA = StructType(
    [*fields(number=INT, colour=TEXT, tags=LABELS, body=TEXT), vector_field("v", 8)]
)
SPACE = VectorSpace("v", 8)
SPECS = [
    IndexSpec.scalar("number"),
    IndexSpec.scalar("colour", "Bitmap"),
    IndexSpec.scalar("tags", "LabelList"),
    IndexSpec.text("body"),
    IndexSpec.vector("v", sub_vectors=2),
]


def make_rows(numbers):
    vectors = np.random.default_rng(numbers[0]).normal(size=(len(numbers), 8))
    return [
        {
            "number": n,
            "colour": ["red", "blue", None][n % 3],
            "tags": [f"t{n % 4}", "all", None],
            "body": f"a w{n % 7} a w{n % 5}",
            "v": v,
        }
        for n, v in zip(numbers, vectors)
    ]


@pytest.fixture
def table(database):
    table = database.create_table("t", SCHEMA)
    table.add(make_rows(range(400)))
    return table


@pytest.fixture(scope="module")
def asked(spark):
    rows = [
        (1, 10, 500, "red", ["t1", "all"], "a w3", [1.0] * 8, 3),
        (2, None, 5, "green", ["new"], "fresh", [-1.0] * 8, None),
    ]
    schema = """q int, low int, high int, colour string, tags array<string>,
                query_text string, query_vector array<float>, k int"""
    return spark.createDataFrame(rows, schema).coalesce(1).cache()


def assert_indexes_agree_with_scans(table, query_df):
    table_df = table.read()
    indexes = table.indexes
    queries = QueryBatch(query_df, ["q"], limit="k")
    table_rows = table_df.collect()
    query_rows = query_df.collect()

    def find_matches(predicate):
        return sorted(
            (query.q, row.row_id)
            for query in query_rows
            for row in table_rows
            if predicate(query, row)
        )

    def assert_rows_equal(actual, expected):
        assert sorted(values(actual, *expected.columns)) == sorted(values(expected))

    range_matches = indexes["number_idx"].between(query_df, ["q"], "low", "high")
    assert sorted(values(range_matches, "q", "row_id")) == find_matches(
        lambda q, row: (q.low or -999) <= row.number < q.high
    )
    assert sorted(
        values(indexes["colour_idx"].matching(query_df, ["q"]))
    ) == find_matches(lambda q, row: q.colour == row.colour)
    label_matches = (
        indexes["tags_idx"].holding(query_df, ["q"], "tags").where("has_all")
    )
    assert sorted(values(label_matches, "q", "row_id")) == find_matches(
        lambda q, row: set(q.tags) <= set(row.tags)
    )
    assert_rows_equal(
        text_search(indexes["body_idx"], queries),
        text_search(ScannedText(table_df, ["body"]), queries),
    )
    assert_rows_equal(
        indexes["v_idx"].search(queries, probes=20, refine_factor=50),
        nearest_neighbours(table_df, queries, SPACE),
    )


def test_indexes_remain_correct_after_writes_compaction_and_refresh(table, asked):
    table.indexes.create(*SPECS)
    table.add(make_rows(range(400, 450)))
    assert len(table.indexes.refresh()) == 5
    table.add(make_rows(range(450, 480)))
    updates = {
        "number": -1,
        "colour": "green",
        "tags": ["new"],
        "body": "fresh",
        "v": [-1.0] * 8,
    }
    table.update(updates, "number % 50 = 13")
    table.delete("number % 10 = 0")
    coverage_columns = ["indexed_rows", "unindexed_rows", "num_indices"]
    assert values(table.indexes.statistics(), *coverage_columns) == [(396, 36, 2)] * 5

    table.compact()
    table.prune(timedelta(0))
    assert_indexes_agree_with_scans(table, asked)

    assert len(table.indexes.refresh()) == 5
    assert table.indexes.refresh() == []
    assert values(table.indexes.statistics(), *coverage_columns[:2]) == [(432, 0)] * 5
    assert_indexes_agree_with_scans(table, asked)
    table.indexes.refresh(consolidate=True)
    assert values(table.indexes.statistics(), *coverage_columns) == [(432, 0, 1)] * 5
    assert_indexes_agree_with_scans(table, asked)
    queries = QueryBatch(asked, ["q"], limit=None)
    index_hits = phrase_search(table.indexes["body_idx"], queries)
    scan_hits = phrase_search(ScannedText(table.read(), ["body"]), queries)
    assert sorted(values(index_hits)) == sorted(values(scan_hits))


def test_indexes_created_on_empty_table_cover_appended_rows(database, asked):
    table = database.create_table("t", SCHEMA)
    assert table.indexes.statistics().count() == table.indexes.describe().count() == 0
    table.indexes.create(*SPECS)
    table.add(make_rows(range(30)))
    table.indexes.refresh()
    assert_indexes_agree_with_scans(table, asked)
    table.optimize()
    assert table.indexes["v_idx"].stored().count() == 30


def test_replacing_index_requires_replace_flag_and_successful_build(table):
    table.create_index(IndexSpec.scalar("colour", "Bitmap"))
    with pytest.raises(AlreadyExistsError):
        table.create_index(IndexSpec.scalar("colour"))
    with pytest.raises(SchemaError):
        table.create_index(IndexSpec.scalar("colour", "LabelList"), replace=True)
    assert values(table.indexes.describe()) == [("colour_idx", "Bitmap", ["colour"])]
    table.create_index(IndexSpec.scalar("colour"), replace=True)
    assert values(table.indexes.describe(), "index_type") == ["BTree"]
    table.add([], mode="overwrite")
    with pytest.raises(NotFoundError):
        table.indexes["colour_idx"]


@pytest.mark.parametrize(
    "spec",
    [
        IndexSpec.scalar("missing"),
        IndexSpec.text("number"),
        IndexSpec.vector("tags"),
        IndexSpec.vector("v", sub_vectors=3),
    ],
)
def test_rejects_invalid_index_specs(database, spec):
    table = database.create_table("t", SCHEMA)
    with pytest.raises(ValueError):
        table.create_index(spec)
    assert table.indexes.all() == []


def test_phrase_search_requires_positions(table, asked):
    index = table.create_index(IndexSpec.text("body", with_positions=False))
    with pytest.raises(ValueError, match="positions"):
        phrase_search(index, QueryBatch(asked, ["q"]))


def test_lookups_prune_index_partitions(spark, table):
    text_index, btree_index = table.indexes.create(
        IndexSpec.text("body"), IndexSpec.scalar("number")
    )
    plan = physical_plan(text_index.entries(LookupValues(spark.sql("SELECT 'w3'"))))
    assert "EqualTo(term,w3)" in plan and "PartitionFilters: [isnotnull(bucket" in plan

    range_matches = btree_index.between(
        spark.sql("SELECT 1 AS q, 7 AS low, 9 AS high"), ["q"], "low", "high"
    )
    assert sorted(values(range_matches, "value")) == [7, 8]
    (partition_filter,) = {
        line
        for line in physical_plan(range_matches).splitlines()
        if line.startswith("PartitionFilters")
    }
    assert "IN (-1,0)" in partition_filter


def test_lookup_accepts_values_of_wider_type(spark, table):
    index = table.create_index(IndexSpec.scalar("number", "Bitmap"))
    assert (
        index.matching(
            spark.range(3).selectExpr("id AS q", "id AS number"), ["q"]
        ).count()
        == 3
    )


def test_large_lookup_lists_still_prune_buckets(spark, table, tight_limits):
    text_index, btree_index = table.indexes.create(
        IndexSpec.text("body"), IndexSpec.scalar("number")
    )
    terms = spark.range(3).selectExpr("'w' || id")
    numbers = spark.range(20)
    for entries in (
        text_index.entries(LookupValues(terms)),
        btree_index.entries(LookupValues(numbers)),
    ):
        assert any(
            line.startswith("PartitionFilters")
            for line in physical_plan(entries).splitlines()
        )
    assert btree_index.row_ids(numbers).count() == 20


def test_sql_filters_use_scalar_indexes(table):
    table.indexes.create(*SPECS[:3])
    table.add([{"number": 7}, {"number": None}])
    table.delete("number = 8")

    def get_count_and_index_usage(predicate):
        result = table.search().where(predicate).to_df()
        return result.count(), "In(row_id" in physical_plan(result)

    assert get_count_and_index_usage("number BETWEEN 7 AND 9") == (3, True)
    assert get_count_and_index_usage("coalesce(number, 7) = 7") == (3, True)
    assert get_count_and_index_usage("number = 7 OR colour = 'red'") == (136, False)
    assert get_count_and_index_usage("number = -1") == (0, False)
    assert get_count_and_index_usage(
        "colour = 'red' AND number < 100 AND array_contains(tags, 't1') AND body LIKE '%w4'"
    ) == (2, True)

    predicates = [
        "COLOUR IS NULL AND number >= 390",
        "arrays_overlap(tags, array('t1', 't2')) AND array_contains(tags, 'all') AND colour <> 'red'",
        "NOT array_contains(tags, 't1') AND number < 9",
        "size(tags) = 3",
        "body = 'a w0 a w0'",
        "number > 5 AND number < 3",
    ]
    filters = table.filters(predicates)
    scan_results = [values(table.read().where(sql), "row_id") for sql in predicates]
    assert sorted(values(filters.counts())) == list(enumerate(map(len, scan_results)))
    expected = sorted(
        (filter_no, row_id)
        for filter_no, row_ids in enumerate(scan_results)
        for row_id in row_ids
    )
    assert sorted(values(filters.rows(), "_filter_no", "row_id")) == expected


def test_fetches_open_only_files_containing_requested_rows(
    spark, database, monkeypatch
):
    monkeypatch.setattr(store, "RANGED_SEGMENT_BYTES", 0)
    table = database.create_table("many_files", SCHEMA)
    table.add(
        spark.range(0, 800, numPartitions=8).selectExpr(
            "int(id) AS number", "array_repeat(float(id), 8) AS v"
        )
    )
    btree_index, _ = table.indexes.create(SPECS[0], SPECS[-1])
    # All files but one are deliberately corrupted, so opening any of them would fail.
    for path in Path(table.store.location(table.store.snapshot().segments[0])).glob(
        "*.parquet"
    ):
        if 350 not in pq.read_table(path)["number"].to_pylist():
            path.write_bytes(bytes(path.stat().st_size))

    fetched_df = with_columns(
        btree_index.row_ids(spark.range(350, 351)), btree_index.table_rows, ["number"]
    )
    assert values(fetched_df, "number") == [350]
    assert values(
        table.search([350.0] * 8).limit(1).refine_factor(5).to_df(),
        "number",
        "_distance",
    ) == [(350, 0)]
    assert table.count_rows("number < 500") == 500
    assert (
        table.update(
            {"colour": "red"}, "number BETWEEN 310 AND 319 AND colour IS NULL"
        ).updated
        == 10
    )


@pytest.mark.parametrize("compressed", [True, False])
def test_distance_range_search_uses_index(table, compressed):
    index = table.create_index(
        IndexSpec.vector("v", compressed=compressed, sub_vectors=4)
    )
    search = (
        table.search([0.5] * 8)
        .distance_range(9, 12)
        .select(["number"])
        .probes(5)
        .refine_factor(5)
    )
    approx = values(search.to_df(), "number", "_distance")
    exact = values(search.exact().to_df(), "number", "_distance")
    assert all(9 <= distance < 12 for _, distance in approx)
    assert len(set(approx) & set(exact)) >= 9
    assert len(index.quantizer.centroids) == 20


def test_large_groups_are_probed_and_small_groups_searched_exhaustively(spark, table):
    table.update({"colour": "green"}, "number < 4")
    index = table.create_index(
        IndexSpec.vector("v", compressed=False, include=["colour"])
    )
    query_df = (
        table.read()
        .where("number < 60")
        .selectExpr("number AS q", "colour", "reverse(v) AS query_vector")
    )
    queries = QueryBatch(query_df, ["q"], limit=2, within="colour")
    approx = set(values(index.search(queries, probes=1), "q", "row_id"))
    exact = set(values(nearest_neighbours(table.read(), queries, SPACE), "q", "row_id"))
    assert sorted(q for q, _ in approx) == sorted(q for q, _ in exact)
    assert {hit for hit in exact if hit[0] < 4} <= approx
    assert len(approx & exact) >= 0.9 * len(exact)


@pytest.mark.parametrize("compressed", [True, False])
def test_ann_search_returns_full_top_k_with_selective_filters(table, asked, compressed):
    index = table.create_index(IndexSpec.vector("v", compressed=compressed))
    queries = QueryBatch(
        asked, ["q"], within="colour", conditions=[Compare("number", ">=", "low")]
    )
    approx = index.search(queries, probes=1, refine_factor=2, where="number < 46")
    exact = nearest_neighbours(table.read().where("number < 46"), queries, SPACE)
    assert exact.count() == 10
    assert sorted(values(approx, *exact.columns)) == sorted(values(exact))


def test_explicit_partition_count_is_respected(table):
    index = table.create_index(IndexSpec.vector("v", partitions=32))
    assert len(index.quantizer.centroids) == 32
    assert index.quantizer.coarse.counts.sum() == index.stored().count() == 400


def test_search_uses_vector_index_with_matching_metric(table):
    table.create_index(IndexSpec.vector("v", "cosine", sub_vectors=1))
    search = table.search([1.0] * 8).select(["number"])
    exact = values(search.exact().to_df())
    assert values(search.to_df()) != exact
    assert values(search.probes(20).refine_factor(20).to_df()) == exact
    assert values(search.metric("l2").to_df()) == values(
        search.metric("l2").exact().to_df()
    )
