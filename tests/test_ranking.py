"""Top-k, numbering, batching and concatenation, with one group holding most rows."""

import pytest
from pyspark.sql import functions as F

from seekframe.errors import SchemaError
from seekframe.operators.concat import concatenate
from seekframe.operators.ranking import (
    split_into_batches,
    number_rows,
    sort_by,
    top_k,
    with_next_value,
)
from seekframe.operators.skew import (
    filter_by_keys,
    has_hot_key,
    salt_join_inputs,
    salted_join,
)
from tests.support import as_multiset, physical_plan, values


@pytest.fixture(scope="module")
def skewed(spark):
    key = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 2 = 0 THEN string(id % 50) END AS key"
    return spark.range(0, 3000, numPartitions=4).selectExpr(
        key, "id * 7919 % 3001 AS value"
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_sliced_numbering_equals_a_plain_window(skewed, keys):
    sliced, plain = (
        number_rows(skewed, keys, [F.desc("value")], "n", hot) for hot in (True, False)
    )
    assert set(values(sliced)) == set(values(plain))
    assert sliced.count() == 3000


def test_sliced_successors_equal_a_plain_window(skewed):
    sliced, plain = (
        with_next_value(skewed.dropna(), ["key"], "value", "next", hot)
        for hot in (True, False)
    )
    assert sorted(values(sliced)) == sorted(values(plain))


def test_a_hot_group_is_noticed(skewed, tight_limits):
    assert has_hot_key(skewed, ["key"])
    assert not has_hot_key(skewed, ["value"])


@pytest.fixture
def shuffled_joins(spark, tight_limits):
    """Have Spark join as it would if neither side were small."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_every_one_of_a_hundred_hot_keys_is_split(spark, tight_limits):
    rows = spark.range(10_000).selectExpr("id % 100 AS key", "id")
    many, _ = salt_join_inputs(rows, spark.range(100).toDF("key"), ["key"], ["id"])
    assert (
        min(
            values(
                many.groupBy("key").agg(F.count_distinct("_salt").alias("shares")),
                "shares",
            )
        )
        > 8
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filtering_by_many_keys_spreads_the_hot_one(spark, skewed, shuffled_joins, how):
    listed = "'hot'" if how == "left_semi" else "NULL"
    keys = spark.sql(f"SELECT explode(array({listed}, '4', '4', '6', 'none')) AS key")
    kept = filter_by_keys(skewed, keys, how, ["value"])
    assert as_multiset(kept.collect()) == as_multiset(
        skewed.join(keys, "key", how).collect()
    )
    assert (
        len(
            set(
                values(
                    kept.where("key = 'hot'").selectExpr("spark_partition_id() AS task")
                )
            )
        )
        > 4
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_salted_join_spreads_the_hot_key_and_loses_nothing(
    spark, skewed, shuffled_joins, how
):
    labels = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('hot', 2), ('4', 3), (NULL, 4), ('none', 5) AS t(key, label)"
    )
    joined = salted_join(skewed, labels, ["key"], ["value"], how)
    assert as_multiset(joined.collect()) == as_multiset(
        skewed.join(labels, "key", how).collect()
    )
    assert (
        len(
            set(
                values(
                    joined.where("key = 'hot'").selectExpr(
                        "spark_partition_id() AS task"
                    )
                )
            )
        )
        > 4
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_k_keeps_the_first_of_each_group(skewed, limit):
    expected = number_rows(skewed, ["key"], ["value"], "rank", hot=False).where(
        f"rank <= {limit}"
    )
    assert set(values(top_k(skewed, ["key"], ["value"], limit))) == set(
        values(expected)
    )


def test_top_k_trims_ahead_of_the_shuffle(skewed):
    assert "row_number(), 3, Partial" in physical_plan(
        top_k(skewed, ["key"], ["value"], 3)
    )


def test_batches_are_full_but_for_the_last(skewed):
    sizes = dict(
        values(split_into_batches(skewed, 128, ["value"]).groupBy("batch_no").count())
    )
    assert sizes == dict.fromkeys(range(23), 128) | {23: 56}


@pytest.mark.parametrize(
    ("descending", "row_ids"), [(False, [4, 2, 5, 1, 3]), (True, [2, 5, 4, 1, 3])]
)
def test_missing_values_sort_last_in_both_directions(spark, descending, row_ids):
    rows = spark.sql(
        "SELECT * FROM VALUES (1, double('nan')), (2, 7), (3, NULL), (4, -1), (5, 7) AS t(row_id, x)"
    )
    assert values(sort_by(rows, "x", descending).orderBy("rank"), "row_id") == row_ids


def test_concatenation_matches_columns_by_name(spark):
    first = spark.sql(
        "SELECT * FROM VALUES (1, 'b', 0), (1, 'a', 0) AS t(row_id, name, extra)"
    )
    second = spark.sql("SELECT * FROM VALUES ('0', 1), ('c', 2) AS t(name, row_id)")
    assert concatenate([first, second]).count() == 4
    assert sorted(
        values(concatenate([first, second], deduplicate=True, order=["name"]))
    ) == [(1, "a"), (2, "c")]
    assert concatenate([first], deduplicate=True) is first
    with pytest.raises(SchemaError):
        concatenate([first, second.drop("row_id")], deduplicate=True)
    with pytest.raises(ValueError, match="no tables"):
        concatenate([])
