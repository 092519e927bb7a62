"""K-means and the model of the vector index."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from seekframe import VectorSpace
from seekframe.functions.arrays import to_list_array
from seekframe.indexes.model_file import load_model, save_model
from seekframe.operators import kmeans
from seekframe.operators.ann import find_related_rows
from seekframe.operators.quantizer import Quantizer, train_quantizer
from tests.support import values, vector_rows

SPACE = VectorSpace("v", 4)


def frame(spark, vectors):
    table = pa.table(
        {
            "row_id": np.arange(len(vectors)),
            "v": to_list_array(vectors.astype(np.float32)),
        }
    )
    return spark.createDataFrame(table).repartition(3)


def test_ties_go_to_the_lesser_centroid():
    centroids = np.array([[5.0, 5.0], [1.0, 0.0], [-1.0, 0.0], [1.0, 0.0]])
    assert kmeans.nearest_centroid(
        np.array([[0.0, 3.0], [1.0, 0.0], [-1e-9, 0.0]]), centroids
    ).tolist() == [1, 1, 2]


def test_seeding_finds_a_lone_outlier_however_the_vectors_are_split(spark):
    vectors = np.random.default_rng(3).normal(size=(20_000, 4))
    vectors[12_345] = 10_000
    first, second = (
        train_quantizer(frame(spark, order), SPACE, 3).coarse
        for order in (vectors, vectors[::-1])
    )
    assert first.counts.min() == 1
    assert first.centroids == pytest.approx(second.centroids)


def test_iterations_cover_all_vectors(spark):
    corners = 50 * np.eye(4)
    vectors = np.repeat(corners, 500, axis=0) + np.random.default_rng(0).normal(
        size=(2000, 4)
    )
    coarse = train_quantizer(frame(spark, vectors), SPACE, partitions=4).coarse
    assert coarse.counts.tolist() == [[500] * 4]
    assert coarse.totals == sorted(coarse.totals, reverse=True)
    found = coarse.centroids[0][np.argsort(coarse.centroids[0].argmax(axis=1))]
    assert found == pytest.approx(vectors.reshape(4, 500, 4).mean(axis=1), abs=1e-4)


@pytest.mark.parametrize("distinct", [1, 60])
def test_few_distinct_vectors_are_coded_without_loss_by_the_reloaded_model(
    spark, tmp_path, distinct
):
    vectors = np.tile(
        np.random.default_rng(1).normal(size=(distinct, 4)), (120 // distinct, 1)
    )
    rows = frame(spark, vectors)
    save_model(spark, train_quantizer(rows, SPACE, sub_vectors=2), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert (len(model.centroids), model.sub_vectors, model.metric) == (10, 2, "l2")

    entries = (
        rows.withColumn("entry", model.encode("v"))
        .select("row_id", "entry.*")
        .orderBy("row_id")
    )
    assert np.array(
        values(entries.select(model.decode().alias("decoded")))
    ) == pytest.approx(vectors, abs=1e-6)


def test_related_rows_probe_as_widely_as_unclustered_vectors_need(spark):
    vectors = np.random.default_rng(4).normal(size=(900, 32)).astype(np.float32)
    distances = np.square(vectors[:, None] - vectors).sum(axis=2)
    true_pairs = {
        (row, other)
        for row, order in enumerate(np.argsort(distances, axis=1))
        for other in order[1:11]
    }
    found = values(
        find_related_rows(frame(spark, vectors), VectorSpace("v", 32)),
        "row_id",
        "neighbor_row_id",
    )
    assert len(found) == 9000
    assert 0.94 <= len(true_pairs.intersection(found)) / 9000 < 1


def test_probing_starts_at_a_vectors_own_partition(spark):
    rows = frame(spark, np.random.default_rng(2).normal(size=(50, 4)))
    model = train_quantizer(rows, SPACE)
    probed = rows.select(
        model.encode("v")["partition_id"].alias("own"),
        model.probe("v", F.lit(99)).alias("all"),
    )
    assert all(
        order[0] == own and sorted(order) == list(range(7))
        for own, order in values(probed)
    )


def test_training_hands_a_task_one_bounded_batch_of_vectors_at_a_time(spark):
    def batch_bytes(training):
        def measure(batches):
            return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

        return values(training.packed.mapInArrow(measure, "bytes long"))

    vectors = (
        frame(spark, np.random.default_rng(4).normal(size=(60_000, 4)))
        .select("v")
        .coalesce(1)
    )
    with kmeans.training_set(vectors, 4) as training, training.transformed(
        np.negative
    ) as transformed:
        assert training.count == 60_000
        for sizes in map(batch_bytes, (training, transformed)):
            assert max(sizes) < sum(sizes) / 5


def test_wide_vectors_are_trained_on_and_encoded_in_bounded_slices(spark):
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def watched(points):
        sizes.add([points.size])
        return points

    class Watched(Quantizer):
        def split(self, vectors):
            return Quantizer.split(self, watched(vectors))

    vectors = np.random.default_rng(5).normal(size=(3000, 512)).astype(np.float32)
    rows = vector_rows(spark, vectors).coalesce(1)
    with kmeans.training_set(rows.select("v"), 512) as training:
        coarse = training.viewed(watched).cluster(3)
    encoded = rows.select(
        "row_id", Watched("l2", coarse).encode("v")["partition_id"].alias("own")
    )
    nearest = kmeans.nearest_centroid(vectors.astype(np.float64), coarse.centroids[0])
    assert sorted(values(encoded)) == list(enumerate(nearest))
    assert coarse.counts[0].tolist() == np.bincount(nearest, minlength=3).tolist()
    assert max(sizes.value) < vectors.size / 5
