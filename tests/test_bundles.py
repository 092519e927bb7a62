"""Batched multi-partition searches avoid duplicating each query per partition."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seekframe import (
    IndexSpec,
    QueryBatch,
    VectorSpace,
    nearest_neighbours,
    session,
    vector_field,
)
from seekframe.operators import lookup
from seekframe.operators.ann import restrict_to_partitions
from seekframe.operators.partitioning import (
    TwoLevelPartitioner,
    train_two_level_partitioner,
)
from tests.support import (
    clustered_vectors,
    shuffled_bytes,
    lower_size_limits,
    values,
    vector_rows,
)

SPACE = VectorSpace("v", 16)
HIT_COLUMNS = "q", "rank", "row_id", "_distance"


@pytest.mark.parametrize("span", [None, 50])
def test_query_is_shuffled_once_per_bundle_of_groups(spark, monkeypatch, span):
    rows = vector_rows(spark, clustered_vectors(3000)).selectExpr(
        "*", "if(row_id < 1200, 7, nullif(row_id % 200, 9)) AS g"
    )
    groups_sql = "CASE row_id WHEN 0 THEN NULL WHEN 1 THEN array(NULL) ELSE sequence(row_id % 100, row_id % 100 + 79) END"
    query_df = rows.where("row_id < 400").selectExpr(
        "row_id AS q", "v AS query_vector", f"{groups_sql} AS g"
    )

    def search(**options):
        return sorted(
            values(
                nearest_neighbours(
                    rows, QueryBatch(query_df, ["q"], within="g", **options), SPACE
                ),
                *HIT_COLUMNS,
            )
        )

    expected, actual = search(), []
    assert (
        shuffled_bytes(spark, lambda: actual.extend(search(large=True, span=span)))
        < 800_000
    )
    assert actual == expected and len(actual) == 3980
    lower_size_limits(monkeypatch)
    assert search(span=span) == expected


@pytest.mark.parametrize("metric", ["l2", "cosine", "dot"])
def test_broadcast_leaves_match_shuffled_leaves_without_shuffling_vectors(
    spark, monkeypatch, metric
):
    rows = vector_rows(spark, clustered_vectors(15_000))
    trained = train_two_level_partitioner(rows, VectorSpace("v", 16, metric))
    queries = QueryBatch(rows.where("row_id % 10 = 0"), ["row_id"], vector="v")

    def assign_and_route(partitioner):
        routed_df = partitioner.route(
            queries,
            F.expr("1 + row_id % 7"),
            1.65,
            F.expr("nullif(row_id % 3, 0) * 0.2"),
        )
        return [
            sorted(values(df, "row_id", "partition_id"))
            for df in (partitioner.assign(rows, "v"), routed_df)
        ]

    actual = []
    assert (
        shuffled_bytes(spark, lambda: actual.extend(assign_and_route(trained))) < 10_000
    )
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 0)
    assert actual == assign_and_route(
        TwoLevelPartitioner(trained.quantizer, trained.leaves)
    )


def test_adjacent_partitions_of_a_tenant_are_shuffled_together(spark):
    group_exprs = "int(row_id % 200) AS partition_id", "string(row_id % 3) AS tenant"
    rows = vector_rows(spark, clustered_vectors(3000)).selectExpr("*", *group_exprs)
    query_df = rows.where("row_id < 300").toDF(
        "q", "query_vector", "partition_id", "tenant"
    )
    routed_df = query_df.withColumn("partition_id", F.expr("sequence(50, 149)"))
    entries, queries = restrict_to_partitions(
        rows, QueryBatch(routed_df, ["q"], within="tenant", large=True, span=50)
    )
    bundle_count_sql = f"size(array_distinct(transform({queries.within}, each -> each DIV {queries.span})))"
    assert set(values(queries.frame.selectExpr(f"{bundle_count_sql} AS families"))) == {
        2
    }

    actual = []
    probed_df = rows.where("partition_id BETWEEN 50 AND 149")
    assert (
        shuffled_bytes(
            spark,
            lambda: actual.extend(
                values(nearest_neighbours(entries, queries, SPACE), *HIT_COLUMNS)
            ),
        )
        < 8e5
    )
    expected = nearest_neighbours(
        probed_df, QueryBatch(query_df, ["q"], within="tenant"), SPACE
    )
    assert sorted(actual) == sorted(values(expected, *HIT_COLUMNS))


def test_index_search_shuffle_size_grows_sublinearly_with_probes(spark, database):
    rows = vector_rows(spark, clustered_vectors(3000))
    table = database.create_table("t", StructType([vector_field("v", 16)]))
    table.add(rows)
    index = table.create_index(
        IndexSpec.vector("v", partitions="two_level", compressed=False)
    )
    queries = QueryBatch(
        rows.where("row_id < 1000").toDF("q", "query_vector"), ["q"], large=True
    )

    def measure_shuffle(probes):
        return shuffled_bytes(spark, lambda: index.search(queries, probes).count())

    assert measure_shuffle(45) < 1.7 * measure_shuffle(15)


def test_probing_partitions_beyond_pushdown_limit_does_not_shuffle_index(
    spark, database, monkeypatch
):
    rows = vector_rows(spark, clustered_vectors(20_000))
    table = database.create_table("t", StructType([vector_field("v", 16)]))
    table.add(rows)
    index = table.create_index(
        IndexSpec.vector("v", partitions="two_level", compressed=False)
    )
    queries = QueryBatch(rows.where("row_id < 50").toDF("q", "query_vector"), ["q"])
    expected = sorted(values(index.search(queries), *HIT_COLUMNS))
    actual = []

    monkeypatch.setattr(lookup, "MAX_PUSHED_VALUES", 2)
    # Simulate a large query log, where Spark estimates the probed partition list as too large to auto-broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert (
            shuffled_bytes(
                spark,
                lambda: actual.extend(values(index.search(queries), *HIT_COLUMNS)),
            )
            < 300_000
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(actual) == expected


def test_large_table_vectors_are_sampled_and_assigned_without_repartitioning(
    spark, database, monkeypatch
):
    text_fields = [StructField(name, StringType()) for name in "abcdef"]
    table = database.create_table(
        "t", StructType([vector_field("v", 16), *text_fields])
    )
    table.add(
        vector_rows(spark, clustered_vectors(20_000)).withColumns(
            {field.name: F.lit("text") for field in text_fields}
        )
    )
    spec = IndexSpec.vector("v", partitions="two_level", compressed=False)
    assignments = []
    monkeypatch.setattr(session, "SPREAD_ABOVE_BYTES", 0)

    def build_index():
        assignments.append(
            sorted(
                values(
                    table.create_index(spec, replace=True).stored(),
                    "row_id",
                    "partition_id",
                )
            )
        )

    baseline_bytes = shuffled_bytes(spark, build_index)
    half_table_bytes = session.estimated_bytes(table.read()) // 2
    monkeypatch.setattr(
        session,
        "SPREAD_BELOW_BYTES_PER_CORE",
        half_table_bytes // spark.sparkContext.defaultParallelism,
    )
    assert shuffled_bytes(spark, build_index) < 0.6 * baseline_bytes
    assert assignments[0] == assignments[1] and len(assignments[0]) == 20_000
