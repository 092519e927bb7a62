"""Tests that zone tree lookups find the same buckets as a full scan of all zones, with far fewer comparisons."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from seekframe.indexes.zones import ZoneTrees, build_zone_tree
from seekframe.session import materialize
from tests.support import values

IN_ZONE_PREDICATE = "value BETWEEN _least AND _greatest"


def make_zone_tree(spark, num_buckets, first=0):
    """Build a zone tree in which bucket ``first + n`` covers the range ``[10 * n, 10 * n + 7]``."""
    bounds_expr = "explode(array(10 * id, 10 * id + 7)) AS v"
    entries_df = spark.range(num_buckets).selectExpr(
        f"int(id + {first}) AS bucket", bounds_expr
    )
    return materialize(build_zone_tree(entries_df, "v", first, num_buckets))


def test_point_lookup_prunes_most_of_100k_zones(spark, monkeypatch):
    observations = []
    original_with_children = ZoneTrees._with_children

    def observed_with_children(*args):
        observations.append(Observation())
        return original_with_children(*args).observe(
            observations[-1], F.count("*").alias("pairs")
        )

    monkeypatch.setattr(ZoneTrees, "_with_children", observed_with_children)
    probe_values = range(-5, 1_000_100, 19)
    probes_df = spark.range(
        probe_values.start, probe_values.stop, probe_values.step
    ).toDF("value")
    result_df = ZoneTrees(make_zone_tree(spark, 100_000), [0], 100_000).descend(
        probes_df, IN_ZONE_PREDICATE
    )
    assert sorted(values(result_df)) == [
        (n, n // 10) for n in probe_values if 0 <= n < 1_000_000 and n % 10 <= 7
    ]
    assert sum(observation.get["pairs"] for observation in observations) <= 160 * len(
        probe_values
    )


@pytest.mark.parametrize("limits", ["usual", "tight_limits"])
def test_range_lookup_finds_all_overlapping_buckets_in_every_tree(
    spark, request, limits
):
    if limits != "usual":
        request.getfixturevalue(limits)
    trees = ZoneTrees(
        make_zone_tree(spark, 200).union(make_zone_tree(spark, 200, first=200)),
        [0, 200],
        200,
    )
    ranges_df = spark.createDataFrame(
        [(1, 625, 1290), (2, 8, 9), (3, 1997, 5000)], "q int, low long, high long"
    )
    result_df = trees.descend(ranges_df, "_greatest >= low AND _least <= high")
    expected = [(1, bucket) for bucket in range(62, 130)] + [(3, 199)]
    assert sorted(values(result_df, "q", "bucket")) == sorted(
        expected + [(q, bucket + 200) for q, bucket in expected]
    )
