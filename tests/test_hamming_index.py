"""Hamming index searches match a brute-force scan while comparing only a small fraction of the codes."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from seekframe import (
    Compare,
    Database,
    IndexSpec,
    QueryBatch,
    VectorSpace,
    WithinDistance,
    nearest_neighbours,
)
from seekframe.jobs.datasets import BYTES, LONG, fields
from seekframe.operators import multi_index
from seekframe.operators.multi_index import MultiIndexHashing
from tests.support import values

SPACE = VectorSpace("code", 8, "hamming")
SCHEMA = StructType(fields(number=LONG, code=BYTES))
ROW_COUNT = 4000


def noisy_codes(count, seed):
    """Generate codes that each differ from one of 100 centroids by about two bits."""
    centroids = np.random.default_rng(0).random((100, 64)) < 0.5
    rng = np.random.default_rng(seed)
    return list(
        map(
            bytes,
            np.packbits(
                centroids[np.arange(count) % 100] ^ (rng.random((count, 64)) < 0.03),
                axis=1,
            ),
        )
    )


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Create a table with duplicate and invalid codes, and modify it after building its index."""
    table = Database(spark, str(tmp_path_factory.mktemp("database"))).create_table(
        "t", SCHEMA
    )
    codes = [
        *noisy_codes(ROW_COUNT, 1),
        *[bytes(8)] * 500,
        None,
        b"",
        b"short",
        bytes(9),
    ]
    rows = pa.table({"number": range(len(codes)), "code": codes})
    table.add(rows[100:])
    table.create_index(IndexSpec.vector("code", "hamming", code_bytes=8))
    table.add(rows[:100])
    table.delete("number % 17 = 0")
    return table


def asking(spark, codes, **settings):
    rows = [
        (q, code, q % 12, q * 100, [None, 3.0, np.nan][q % 3], [6.0, 40.0][q % 2])
        for q, code in enumerate(codes)
    ]
    schema = "q int, query_vector binary, k int, number long, min_distance double, max_distance double"
    return QueryBatch(
        spark.createDataFrame(rows, schema).coalesce(1).cache(), ["q"], **settings
    )


def assert_matches_scan(table, queries):
    expected = nearest_neighbours(table.read(), queries, SPACE)
    assert sorted(
        values(table.indexes["code_idx"].search(queries), *expected.columns)
    ) == sorted(values(expected))


def test_nearby_queries_compare_few_candidates_without_full_scan(
    spark, table, monkeypatch
):
    candidate_dfs = []
    original_pairs = MultiIndexHashing.pairs

    def record_pairs(*args):
        candidate_dfs.append(original_pairs(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(MultiIndexHashing, "pairs", record_pairs)
    monkeypatch.delattr(multi_index, "nearest_neighbours")
    assert_matches_scan(table, asking(spark, noisy_codes(50, 2)))
    assert sum(df.count() for df in candidate_dfs) < 0.02 * 50 * ROW_COUNT


@pytest.mark.parametrize(
    "settings",
    [
        {"limit": "k"},
        {"conditions": [Compare("number", "<", "number"), WithinDistance(SPACE)]},
        {"limit": None, "conditions": [WithinDistance(SPACE)]},
    ],
)
def test_distant_tied_invalid_and_filtered_queries_match_scan(
    spark, table, request, settings
):
    if "conditions" not in settings:
        request.getfixturevalue("tight_limits")
    assert_matches_scan(
        table,
        asking(
            spark,
            [*noisy_codes(20, 3), bytes(8), b"far away", None, b"abc"],
            **settings
        ),
    )


def test_table_reports_index_statistics_and_searches_with_index(table):
    stats_columns = ["index_name", "metric", "indexed_rows", "unindexed_rows"]
    assert values(table.indexes.statistics(), *stats_columns) == [
        ("code_idx", "Hamming", 4145, 94)
    ]
    search = (
        table.search(noisy_codes(1, 4)[0], "code")
        .where("number > 1000")
        .select(["number"])
    )
    assert values(search.to_df()) == values(search.exact().to_df())


@pytest.mark.parametrize(
    "column, sub_vectors", [("number", None), ("code", 3), ("code", 1)]
)
def test_rejects_invalid_columns_and_sub_vector_counts(database, column, sub_vectors):
    with pytest.raises(ValueError):
        spec = IndexSpec.vector(
            column, "hamming", sub_vectors=sub_vectors, code_bytes=8
        )
        database.create_table("t", SCHEMA).create_index(spec)
