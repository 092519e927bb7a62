"""Measure recall and scan cost across probe counts and refine factors to tune a vector index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import DISTANCE, RANK, ROW_ID
from seekframe.indexes.vector import VectorIndex
from seekframe.operators.knn import nearest_neighbours
from seekframe.operators.quantizer import PARTITION
from seekframe.operators.queries import QueryBatch
from seekframe.operators.refine import with_exact_distance
from seekframe.session import run_concurrently, materialize


def recall_sweep(
    index: VectorIndex,
    queries: QueryBatch,
    probes: Sequence[int],
    refine_factors: Sequence[int],
) -> DataFrame:
    """Compute recall against exact search for each combination of ``probes`` and ``refine_factor``.

    ``wanted`` counts the ground-truth hits, ``found`` the returned hits that are no farther than their
    query's farthest ground-truth hit, and ``scanned_rows`` the entries in the probed partitions. One search
    covers all combinations, since a lower refine factor uses a prefix of the same candidates.
    """
    queries = queries.where(index.space.usable(queries.vector))
    sweep_queries = replace(
        queries,
        frame=_explode_values(queries.frame, "probes", probes),
        keys=[*queries.keys, "probes"],
        limit=queries.largest_limit() * max(refine_factors),
    )
    ground_truth, candidates = run_concurrently(
        index.store.spark,
        lambda: materialize(_compute_ground_truth(index, queries)),
        lambda: materialize(index.partitioned().probe(sweep_queries, F.col("probes"))),
    )
    expected = _explode_values(
        ground_truth.agg(F.expr("sum(wanted) AS wanted")), "probes", probes
    )
    probe_stats = expected.unionByName(
        _probed_partition_sizes(index, sweep_queries), allowMissingColumns=True
    )
    found = _count_recalled_hits(
        index, queries, candidates, ground_truth, refine_factors
    )
    metrics = _explode_values(probe_stats, "refine_factor", refine_factors).unionByName(
        found, allowMissingColumns=True
    )

    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("wanted", "found", "scanned_rows")
    )
    report = metrics.groupBy("probes", "refine_factor").agg(*totals)
    recall_expr = "try_divide(found, wanted) AS recall"
    return report.selectExpr(
        "probes", "refine_factor", "wanted", "found", recall_expr, "scanned_rows"
    )


def _explode_values(rows: DataFrame, name: str, values: Sequence[int]) -> DataFrame:
    return rows.withColumn(name, F.explode(F.lit(list(values))))


def _compute_ground_truth(index: VectorIndex, queries: QueryBatch) -> DataFrame:
    """Return each query's exact hit count (``wanted``) and maximum hit distance (``reach``)."""
    hits = nearest_neighbours(index.table_rows(), queries, index.space)
    return hits.groupBy(*queries.keys).agg(
        F.expr("count(*) AS wanted"), F.expr(f"max({DISTANCE}) AS reach")
    )


def _count_recalled_hits(
    index: VectorIndex,
    queries: QueryBatch,
    candidates: DataFrame,
    truth: DataFrame,
    refine_factors: Sequence[int],
) -> DataFrame:
    """Count, per query and setting, the hits kept by refinement that are within the maximum ground-truth distance."""
    keys = list(queries.keys)
    pairs = candidates.select(*keys, ROW_ID).distinct()
    distances = with_exact_distance(pairs, index.table_rows, queries, index.space)
    true_positives = (
        distances.join(truth, keys)
        .where(f"{DISTANCE} <= reach")
        .select(*keys, ROW_ID, "wanted")
    )
    return (
        _explode_values(
            candidates.join(true_positives, [*keys, ROW_ID]),
            "refine_factor",
            refine_factors,
        )
        .where(f"{RANK} <= wanted * refine_factor")
        .groupBy(*keys, "probes", "refine_factor")
        .agg(F.expr("least(count(*), max(wanted)) AS found"))
    )


def _probed_partition_sizes(index: VectorIndex, queries: QueryBatch) -> DataFrame:
    """Return the row count of each partition that a query probes at each probe count."""
    sizes = (
        index.entries(with_unindexed=False)
        .groupBy(PARTITION)
        .agg(F.expr("count(*) AS scanned_rows"))
    )
    probed = queries.frame.withColumn(
        PARTITION, F.explode(index.quantizer.probe(queries.vector, F.col("probes")))
    )
    return probed.join(sizes, PARTITION).select("probes", "scanned_rows")
