"""Two levels of partitions, and distances from lookup tables."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seekframe import (
    IndexSpec,
    QueryBatch,
    VectorSpace,
    nearest_neighbours,
    vector_field,
)
from seekframe.functions.arrays import to_binary_array, to_list_array
from seekframe.operators.code_tables import CodeScorer
from seekframe.operators.distances import VectorBlock
from seekframe.operators.kmeans import Clustering, nearest_centroid
from seekframe.operators.partitioning import SPARE_CELLS, train_two_level_partitioner
from seekframe.operators.quantizer import Quantizer
from tests.support import clustered_vectors, values, vector_rows

SPACE = VectorSpace("v", 16)


def test_vectors_reach_the_nearest_leaf_of_their_nearest_cell(spark, tight_limits):
    vectors = clustered_vectors(3000)
    vectors[:1000] = vectors[0]
    rows = vector_rows(spark, vectors)
    partitioner = train_two_level_partitioner(rows, SPACE)
    top = partitioner.quantizer
    leaves = {
        cell: np.frombuffer(packed).reshape(-1, 16)
        for cell, _, packed in partitioner.leaves.collect()
    }
    assert (
        len(top.centroids) + max(map(len, leaves.values()))
        < 0.7 * partitioner.partitions
    )

    cells = nearest_centroid(vectors.astype(float), top.centroids)
    within = [
        nearest_centroid(vector[None].astype(float), leaves[cell])[0]
        for vector, cell in zip(vectors, cells)
    ]
    expected = (cells * top.leaves_per_cell + within).tolist()
    assert sorted(
        values(partitioner.assign(rows, "v"), "row_id", "partition_id")
    ) == list(enumerate(expected))
    routed = partitioner.route(
        QueryBatch(rows.where("row_id % 50 = 0"), ["row_id"], vector="v"), F.lit(5)
    )
    assert sorted(
        (row_id, len(set(probed)), probed[0]) for row_id, _, probed in routed.collect()
    ) == [(row_id, 5, expected[row_id]) for row_id in range(0, 3000, 50)]


@pytest.mark.parametrize("compressed", [True, False])
def test_an_index_of_two_levels_keeps_its_recall_through_a_refresh(
    spark, database, compressed
):
    rows = vector_rows(spark, clustered_vectors(30_000))
    table = database.create_table("t", StructType([vector_field("v", 16)]))
    table.add(rows.where("row_id BETWEEN 100 AND 28000"))
    table.create_index(
        IndexSpec.vector(
            "v", partitions="two_level", sub_vectors=8, compressed=compressed
        )
    )
    table.add(rows.where("row_id > 28000"))
    table.optimize(timedelta(0), delete_unverified=True)

    index = table.indexes["v_idx"]
    assert index.stored().count() == 29_900
    assert (
        SPARE_CELLS < len(index.quantizer.centroids) < index.partitioner.partitions / 10
    )
    queries = QueryBatch(rows.where("row_id < 100").toDF("q", "query_vector"), ["q"])
    found = set(
        values(index.search(queries, probes=10, refine_factor=5), "q", "row_id")
    )
    assert (
        len(
            found
            & set(
                values(nearest_neighbours(table.read(), queries, SPACE), "q", "row_id")
            )
        )
        >= 950
    )


@pytest.mark.parametrize("metric", ["l2", "cosine", "dot"])
@pytest.mark.parametrize("leaves_per_cell", [1, 3])
def test_lookup_tables_give_the_distances_to_the_decoded_vectors(
    metric, leaves_per_cell
):
    dice = np.random.default_rng(1)
    coarse, codebooks = (
        Clustering(dice.normal(size=shape), None, None, [])
        for shape in ((1, 9, 16), (4, 256, 4))
    )
    model = Quantizer(metric, coarse, codebooks, leaves_per_cell)
    codes = to_binary_array(dice.integers(256, size=(500, 4), dtype=np.uint8))
    entries = pa.record_batch(
        {"partition_id": dice.integers(2, 9 * leaves_per_cell, 500), "codes": codes}
    )
    queries = pa.record_batch(
        {"q": to_list_array(dice.normal(size=(7, 16)).astype(np.float32))}
    )
    scorer = CodeScorer(VectorSpace("v", 16, metric), "q", model)

    settled = exact_score_matrix(scorer, entries, queries)
    decoded = VectorBlock(
        model.reconstruct(entries["partition_id"], codes), "q", metric, None
    )
    assert settled.ravel() == pytest.approx(
        decoded.measure(queries, np.nonzero(np.ones((7, 500)))), abs=1e-12
    )
    assert (
        exact_score_matrix(scorer, entries[100:103], queries[2:3])
        == settled[2:3, 100:103]
    ).all()
    assert (
        scorer.prepare(entries).estimate(queries)[1] < 0.01 * settled.std(axis=1)
    ).all()


def exact_score_matrix(scorer, entries, queries):
    unknown = np.ones((len(queries), len(entries)))
    return (
        scorer.prepare(entries)
        .settle(queries, np.nonzero(unknown), unknown.ravel())
        .reshape(unknown.shape)
    )


@pytest.mark.parametrize("metric", ["l2", "cosine", "dot"])
@pytest.mark.parametrize(
    "scale, offset, decimals",
    [(1, 0, None), (1e-20, 0, None), (1e15, 0, 6), (1, 1e4, 2)],
)
def test_rounded_tables_stay_within_their_stated_error(metric, scale, offset, decimals):
    dice = np.random.default_rng(2)
    centroids = offset + scale * dice.normal(size=(1, 9, 16))
    codewords = scale * dice.normal(size=(8, 256, 2))
    partitions = dice.integers(9, size=3000)
    codes = dice.integers(256, size=(3000, 8), dtype=np.uint8)
    centroids[:, 0] = codewords[:, 0] = partitions[0] = codes[0] = 0
    model = Quantizer(
        metric, *(Clustering(each, None, None, []) for each in (centroids, codewords))
    )
    entries = pa.record_batch(
        {"partition_id": partitions, "codes": to_binary_array(codes)}
    )
    queries = pa.record_batch(
        {
            "q": to_list_array(
                (offset + scale * dice.normal(size=(70, 16))).astype(np.float32)
            )
        }
    )
    scorer = CodeScorer(VectorSpace("v", 16, metric, decimals), "q", model)

    (estimates, errors), settled = scorer.prepare(entries).estimate(
        queries
    ), exact_score_matrix(scorer, entries, queries)
    assert (
        (estimates - errors[:, None] <= settled)
        & (settled <= estimates + errors[:, None])
    ).all()
