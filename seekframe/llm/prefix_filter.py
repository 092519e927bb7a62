"""Exact candidate generation for set similarity joins, using prefix and positional filtering (Xiao et al., 2008).

Shingles are sorted by frequency, rarest first. If two sets have a similarity of at least t, their first shared shingle
comes early in both: the suffix starting there covers at least 2t / (1 + t) of the smaller set, and t of the larger.
The smaller set therefore only *probes* with its first few shingles, and is guaranteed to find the larger one. Texts
that share only a template probe with their own distinctive words, which few other texts contain.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seekframe.llm.batches import Columns, store, text_bytes, with_computed_columns
from seekframe.llm.minhash import MinHash
from seekframe.llm.ragged import Ragged
from seekframe.operators.skew import salted_join


def _compute_shingles(hashing: MinHash, texts: Ragged) -> Columns:
    sets = hashing.shingle_sets(texts)
    return {"shingles": sets.with_values(sets.values.view(np.int64)).to_lists()}


def build_prefix_buckets(
    nodes: DataFrame, hashing: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Build prefix buckets for nodes with ``text`` and ``n_shingles``. Return the bucket members and the covered nodes.

    A node is covered if it needs fewer comparisons than its ``budget``. Every similar node of equal or greater size is
    then in a ``bucket`` that the covered node probes, as flagged by ``asks``.
    """
    threshold = hashing.threshold_percent
    schema = "shingles array<long>"
    shingled = with_computed_columns(
        nodes, text_bytes(), schema, lambda: partial(_compute_shingles, hashing)
    )
    shingled = store(shingled.select("node", "n_shingles", "budget", "shingles"))
    postings = shingled.select(
        "node", "n_shingles", F.explode("shingles").alias("bucket")
    )
    shared_postings = salted_join(
        postings,
        postings.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
        ["node"],
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "bucket"))
        .cast("long")
    )
    prefixes = shared_postings.withColumn("remaining", suffix_length).where(
        f"100 * remaining >= {threshold} * n_shingles"
    )
    prefixes = store(
        prefixes.withColumn(
            "asks",
            F.expr(f"{100 + threshold} * remaining >= {2 * threshold} * n_shingles"),
        )
    )

    costs = prefixes.where("asks").groupBy("node").agg(F.expr("sum(count - 1) AS cost"))
    covered_nodes = store(
        shingled.join(costs, "node", "left")
        .where("coalesce(cost, 0) < budget")
        .select("node")
    )
    flagged = prefixes.join(
        covered_nodes.withColumn("served", F.lit(True)), "node", "left"
    )
    flagged = store(flagged.withColumn("asks", F.expr("asks AND served IS NOT NULL")))
    min_probe_sizes = (
        flagged.where("asks")
        .groupBy("bucket")
        .agg(F.min("n_shingles").alias("smallest"))
    )
    members = salted_join(flagged, min_probe_sizes, ["bucket"], ["node"])
    positional_filter = (
        f"{100 + threshold} * remaining >= {threshold} * (n_shingles + smallest)"
    )
    return (
        members.where(positional_filter).select("node", "bucket", "asks"),
        covered_nodes,
    )
