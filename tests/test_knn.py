"""Exact nearest neighbours against a plain Python search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from seekframe import QueryBatch, VectorSpace, WithinDistance, nearest_neighbours
from seekframe.functions.arrays import to_list_array
from seekframe.functions.vectors import distance, is_valid_vector
from seekframe.operators import block_join
from seekframe.operators.distances import VectorBlock
from tests.support import physical_plan, values


def reference_distance(a, b, metric):
    def total(terms):
        result = 0.0
        for term in terms:
            result += term
        return result

    if metric == "l2":
        return total((x - y) * (x - y) for x, y in zip(a, b))
    product = total(x * y for x, y in zip(a, b))
    lengths = math.sqrt(total(x * x for x in a)) * math.sqrt(total(y * y for y in b))
    return 1 - (product if metric == "dot" else product / lengths)


def ill_conditioned_vectors(shape):
    """Vectors that are hard on a matrix product: crowded far from the origin, huge, or tiny."""
    noise = np.random.default_rng(3).normal(size=(300, 24))
    vectors = {
        "plain": noise,
        "offset": 1000 + noise / 100,
        "huge": noise * 1e30,
        "tiny": noise * 1e-30,
    }[shape]
    vectors[100:200] = vectors[0]
    return vectors.astype(np.float32)


def make_rows_and_queries(spark, vectors):
    numbers = np.arange(len(vectors))
    rows = spark.createDataFrame(
        pa.table(
            {"row_id": -numbers, "group": numbers % 3 // 2, "v": to_list_array(vectors)}
        )
    )
    return rows.repartition(3), rows.where("row_id > -20").selectExpr(
        "-row_id AS q", "group", "v AS query_vector"
    )


def brute_force_search(vectors, metric, limit, same_group=False):
    points, hits = vectors.tolist(), []
    for q in range(20):
        eligible = [
            n for n in range(len(points)) if not same_group or n % 3 // 2 == q % 3 // 2
        ]
        ranked = sorted(
            (reference_distance(points[q], points[n], metric), -n) for n in eligible
        )[:limit]
        hits += [
            (q, rank, row_id, found) for rank, (found, row_id) in enumerate(ranked, 1)
        ]
    return hits


@pytest.mark.parametrize("shape", ["plain", "offset", "huge", "tiny"])
@pytest.mark.parametrize("metric", ["l2", "cosine", "dot"])
def test_results_are_exact_to_the_last_bit(spark, metric, shape):
    vectors = ill_conditioned_vectors(shape)
    rows, queries = make_rows_and_queries(spark, vectors)
    hits = nearest_neighbours(
        rows, QueryBatch(queries, ["q"], limit=7), VectorSpace("v", 24, metric)
    )
    assert sorted(
        values(hits, "q", "rank", "row_id", "_distance")
    ) == brute_force_search(vectors, metric, 7)


@pytest.mark.parametrize("shape", ["plain", "offset", "huge", "tiny"])
@pytest.mark.parametrize("metric", ["l2", "cosine", "dot"])
def test_estimates_stay_within_their_stated_error(metric, shape):
    block = VectorBlock(ill_conditioned_vectors(shape), "q", metric, None)
    asked = np.vstack(
        [ill_conditioned_vectors(shape)[:10], ill_conditioned_vectors("plain")[:10]]
    )
    queries = pa.record_batch({"q": to_list_array(asked)})
    estimates, error = block.estimate(queries)
    pairs = np.nonzero(np.ones(estimates.shape))
    assert (
        abs(block.settle(queries, pairs, estimates[pairs]) - estimates[pairs])
        <= error[pairs[0]]
    ).all()


@pytest.mark.parametrize("within", [None, "group"])
def test_the_grid_gives_the_same_hits(spark, tight_limits, within):
    rows, queries = make_rows_and_queries(spark, ill_conditioned_vectors("plain"))
    hits = nearest_neighbours(
        rows, QueryBatch(queries, ["q"], within=within), VectorSpace("v", 24)
    )
    assert "FlatMapCoGroupsInArrow" in physical_plan(hits)
    expected = brute_force_search(
        ill_conditioned_vectors("plain"), "l2", 10, same_group=bool(within)
    )
    assert sorted(values(hits, "q", "rank", "row_id", "_distance")) == expected


def test_hits_are_recomputed_alike_after_shuffle_output_is_lost(spark, tight_limits):
    rows, queries = make_rows_and_queries(spark, ill_conditioned_vectors("plain"))
    hits = nearest_neighbours(
        rows, QueryBatch(queries, ["q"], within="group"), VectorSpace("v", 24)
    )
    before = sorted(hits.collect())
    # Forget the first map output of every shuffle, as Spark does for those of a lost executor.
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = environment.mapOutputTracker()
    location = environment.blockManager().shuffleServerId()
    for shuffle in tracker.shuffleStatuses().keys().mkString(" ").split():
        if tracker.getNumAvailableOutputs(int(shuffle)):
            tracker.unregisterMapOutput(int(shuffle), 0, location)
    assert sorted(hits.collect()) == before


def test_rows_without_a_distance_pass_only_an_open_range():
    band = WithinDistance(VectorSpace("v", 2))
    bounds = {
        "min_distance": [None, math.nan, 0.0],
        "max_distance": [math.nan, math.inf, None],
    }
    queries = pa.record_batch({"query_vector": [[1.0, 1.0]] * 3, **bounds})
    rows = pa.record_batch({"v": [None, [1.0], [1.0, None], [1.0, math.inf]]})
    assert band.admits(queries, rows).tolist() == [[True] * 4, [False] * 4, [False] * 4]


def test_queries_are_broadcast_only_within_the_byte_bound(spark, monkeypatch):
    rows, queries = make_rows_and_queries(spark, ill_conditioned_vectors("plain"))
    assert "CoGroups" not in physical_plan(
        nearest_neighbours(rows, QueryBatch(queries, ["q"]), VectorSpace("v", 24))
    )
    monkeypatch.setattr(block_join, "MAX_BROADCAST_BYTES", 1000)
    assert "CoGroups" in physical_plan(
        nearest_neighbours(rows, QueryBatch(queries, ["q"]), VectorSpace("v", 24))
    )


def test_the_distance_expression_agrees_with_the_search(spark):
    a, b = ill_conditioned_vectors("plain")[:2].tolist()
    schema = "a array<float>, b array<float>, x binary, y binary"
    pair = spark.createDataFrame([(a, b, b"\xff\x01", b"\x0f\x03")], schema)
    metrics = ["l2", "cosine", "dot"]
    measured = pair.select(
        *(distance("a", "b", metric) for metric in metrics),
        distance("x", "y", "hamming")
    )
    assert list(measured.first()) == [
        *(reference_distance(a, b, metric) for metric in metrics),
        5,
    ]


def test_only_finite_vectors_of_full_length_are_usable(spark):
    vectors = [[1.0, -2.0], [0.0, -0.0], None, [], [1.0]]
    vectors += [[1.0, element] for element in (None, math.nan, math.inf, -math.inf)]
    frame = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    verdicts = frame.select(
        is_valid_vector("v", 2).alias("l2"),
        is_valid_vector("v", 2, "cosine").alias("cosine"),
    )
    assert values(verdicts) == [(True, True), (True, False)] + [(False, False)] * 7
