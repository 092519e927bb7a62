"""The pruned join equals the exhaustive one, and prices a fraction of the pairs where vectors are clustered."""

from dataclasses import replace

import numpy as np
import pytest

from seekframe import QueryBatch, VectorSpace, WithinDistance, nearest_neighbours
from seekframe.jobs.registry import all_jobs
from seekframe.operators import pruned_knn
from seekframe.operators.kmeans import cluster_locally
from seekframe.operators.pruned_knn import Cells, PairCountingFilter, pruned_neighbours
from seekframe.operators.quantizer import Quantizer
from tests.expectations import check_result
from tests.support import clustered_vectors, values, vector_rows
from tests.test_knn import ill_conditioned_vectors


@pytest.mark.parametrize("shape", ["plain", "offset", "huge", "tiny"])
def test_a_cell_is_never_ruled_out_at_the_very_distance_of_one_of_its_rows(shape):
    points = ill_conditioned_vectors(shape)[:, :2].astype(float)
    quantizer = Quantizer("l2", cluster_locally(points, 12))
    homes, offsets = quantizer.split(points)
    radii = np.zeros(len(quantizer.centroids))
    np.maximum.at(radii, homes, np.linalg.norm(offsets, axis=1))
    for row in range(0, len(points), 7):
        distances = np.linalg.norm(points - points[row], axis=1, keepdims=True)
        assert (
            Cells(quantizer, radii, radii)
            .touching(points, distances, distances)[:, homes[row]]
            .all()
        )


def fraction_of_pairs_scored(rows, queries, space, cells):
    """The pairs that the pruned join prices, as a share of those that the plain one does with the same result."""
    tallies = [rows.sparkSession.sparkContext.accumulator(0) for _ in range(2)]
    some, all_ = (
        replace(queries, conditions=[*queries.conditions, PairCountingFilter(tally)])
        for tally in tallies
    )
    expected = sorted(values(nearest_neighbours(rows, all_, space)))
    assert (
        sorted(values(pruned_neighbours(rows, some, space, cells))) == expected
        and expected
    )
    return tallies[0].value / tallies[1].value


def make_rows_and_queries(spark, vectors):
    """Rows of two large groups, a tiny one and none, with copies and an outlier, and every tenth as a query."""
    vectors[:40], vectors[50] = vectors[0], 1e6
    group = "CASE WHEN row_id BETWEEN 100 AND 105 THEN 2 WHEN row_id <> 110 THEN row_id % 3 % 2 END AS team"
    rows = vector_rows(spark, vectors).selectExpr("*", group)
    bounds = "nullif(row_id % 4 * 3D, 0) AS min_distance", "20D AS max_distance"
    return rows, rows.where("row_id % 10 = 0").selectExpr(
        "row_id AS q", "team", "v AS query_vector", *bounds
    )


@pytest.mark.parametrize(
    "space", [VectorSpace("v", 16), VectorSpace("v", 16, "cosine", decimals=3)]
)
def test_nearest_rows_within_groups(spark, space):
    rows, asked = make_rows_and_queries(spark, clustered_vectors(20_000))
    assert (
        fraction_of_pairs_scored(
            rows, QueryBatch(asked, ["q"], within="team"), space, cells=80
        )
        < 0.15
    )


def test_all_rows_within_a_band_with_as_many_cells_as_suit_the_sizes(
    spark, monkeypatch
):
    monkeypatch.setattr(pruned_knn, "PRUNE_ABOVE_BYTES", 0)
    monkeypatch.setattr(pruned_knn, "ROWS_PER_CELL", 100)
    (rows, asked), space = make_rows_and_queries(
        spark, clustered_vectors(8000)
    ), VectorSpace("v", 16)
    assert (
        fraction_of_pairs_scored(
            rows,
            QueryBatch(asked, ["q"], None, conditions=[WithinDistance(space)]),
            space,
            None,
        )
        < 0.1
    )


def test_vectors_without_clusters_cost_little_more_than_all_pairs(spark):
    rows, asked = make_rows_and_queries(
        spark, np.random.default_rng(1).normal(size=(3000, 48))
    )
    assert (
        fraction_of_pairs_scored(
            rows, QueryBatch(asked, ["q"]), VectorSpace("v", 48), cells=32
        )
        < 1.15
    )


@pytest.mark.parametrize("name", ["knn_query_log", "knn_radius_join"])
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_the_jobs_equal_their_sql_when_they_prune(
    spark, request, monkeypatch, tables, name
):
    monkeypatch.setattr(pruned_knn, "MIN_ROWS_PER_CELL", 2)
    monkeypatch.setattr(pruned_knn, "MAX_SHARE", 0.95)
    if tables == "awkward":
        request.getfixturevalue("tight_limits")
    data_dir = request.getfixturevalue(f"{tables}_dir")
    check_result(name, all_jobs()[name].run(spark, data_dir, cells=16), data_dir)
