"""Near-duplicate clustering with MinHash LSH, without enumerating all pairs of a large cluster.

1. Documents with identical shingle sets collapse into one *node*. Nodes that match in a signature band share a *bucket*.
2. Each node is compared with the *hub* of each of its buckets: the member with the most bucket collisions. This
   linear step connects a cluster of true near duplicates, regardless of its size.
3. Buckets that still span several components are searched exhaustively in size-bounded *cells*, skipping the pairs
   within the largest component. Bucket sizes are never capped, so no candidate found by LSH is dropped.
4. Before that search, nodes in oversized buckets can look up candidates by their rarest shingles instead; see
   ``seekframe.llm.prefix_filter``. This keeps the cost linear for texts generated from the same template.

In every step a pair must first pass the parity and signature filters, and is then verified by exact Jaccard similarity.
Tasks return only a spanning forest of their matches, and connected components use the large-star/small-star algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekframe.functions.arrays import mark_run_starts
from seekframe.llm.batches import (
    store,
    materialize_result,
    text_bytes,
    temp_column_name,
    with_computed_columns,
)
from seekframe.llm.components import connected_components
from seekframe.llm.minhash import MinHash
from seekframe.llm.prefix_filter import build_prefix_buckets
from seekframe.llm.ragged import Ragged, factorize_keys
from seekframe.operators.skew import salted_join
from seekframe.session import broadcast_if_small

# Approximate number of nodes per tile. A cell holds the signatures of two tiles.
TILE_NODES = 512
# Similar nodes are partitioned into pods of about this many shingles, or TILE_NODES nodes. Exact verification runs per
# pair of pods, so a text is shuffled once per pod that it has candidates in, rather than once per candidate.
POD_SHINGLES = 1 << 18
# A bucket is oversized if more than this many nodes are outside its largest component.
CROWD_NODES = 64

_BUCKET = ["band", "bucket"]


def _row_key() -> Column:
    """Return the key that identifies a row. It sorts by ``doc_id``, with nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64(text_bytes()).alias("text_hash"),
    )


def _find_shared_buckets(nodes: DataFrame, hashing: MinHash) -> DataFrame:
    """Return ``node``, ``band``, ``bucket`` and the ``hub`` (weight, node) for buckets with more than one node."""
    band_width = 4 * hashing.rows
    keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_width + 1, band_width)
        )
        for band in range(hashing.bands)
    ]
    bands = nodes.select("node", F.posexplode(F.array(*keys)).alias(*_BUCKET))
    collisions = salted_join(
        bands, bands.groupBy(*_BUCKET).count().where("count > 1"), _BUCKET, ["node"]
    )
    members = store(
        collisions.withColumn(
            "weight", F.sum("count").over(Window.partitionBy("node"))
        ).drop("count")
    )
    hubs = members.groupBy(*_BUCKET).agg(F.max(F.struct("weight", "node")).alias("hub"))
    return store(salted_join(members.drop("weight"), hubs, _BUCKET, ["node"]))


def _build_node_profiles(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``n_shingles``, ``parity``, ``signature``, ``pod`` and ``text`` for each node that shares a bucket."""
    nodes_with_hub = store(
        nodes.join(
            members.groupBy("node").agg(F.max("hub")["node"].alias("home")), "node"
        )
    )
    load = F.sum(F.greatest("n_shingles", F.lit(POD_SHINGLES // TILE_NODES)))
    pod_counts = nodes_with_hub.groupBy("home").agg(
        F.ceil(load / POD_SHINGLES).alias("pods")
    )
    pod = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("pods")))
    row_keys = broadcast_if_small(nodes_with_hub.select("row"), nodes_with_hub.count())
    texts = docs.select(_row_key().alias("row"), text_bytes().alias("text")).join(
        row_keys, "row", "left_semi"
    )
    profiles = salted_join(nodes_with_hub, pod_counts, ["home"], ["node"]).join(
        texts.dropDuplicates(["row"]), "row"
    )
    return store(
        profiles.select(
            "node", "n_shingles", "parity", "signature", pod.alias("pod"), "text"
        )
    )


def _build_hub_cells(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one cell per hub and pod, which pairs the hub with the members of its buckets in that pod."""
    hub_edges = members.select("node", F.col("hub.node").alias("hub")).where(
        "node != hub"
    )
    hub_edges = hub_edges.join(profiles.select("node", "pod"), "node")
    endpoints = hub_edges.selectExpr(
        "xxhash64(hub, pod) AS cell", "posexplode(array(hub, node)) AS (end, node)"
    )
    return endpoints.distinct().selectExpr(
        "cell", "2 * end - 1 AS side", "node", "node AS component", "0 AS band"
    )


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, each with its ``component``.

    ``settled`` flags members of the bucket's largest component. ``size`` counts all members, ``loose`` the unflagged ones.
    """
    labelled = members.join(components, "node", "left")
    labelled = store(labelled.withColumn("component", F.coalesce("component", "node")))
    sizes = labelled.groupBy(*_BUCKET, "component").count().groupBy(*_BUCKET)
    sizes = sizes.agg(
        F.max(F.struct("count", "component")).alias("largest"),
        F.sum("count").alias("size"),
    )
    unresolved = salted_join(
        labelled, sizes.where("largest.count < size"), _BUCKET, ["node"]
    )
    stat_exprs = (
        "component = largest.component AS settled",
        "size",
        "size - largest.count AS loose",
    )
    return store(unresolved.selectExpr(*labelled.columns, *stat_exprs))


def _get_remaining_search_members(
    members: DataFrame, components: DataFrame, profiles: DataFrame, hashing: MinHash
) -> DataFrame:
    """Return the members of unresolved LSH and prefix buckets. ``asks`` flags those that probe the bucket for matches."""
    band_members = _get_unresolved_members(
        members.drop("hub").withColumn("asks", F.lit(True)), components
    )
    oversized = band_members.where(f"loose > {CROWD_NODES}")
    if oversized.isEmpty():
        return band_members
    budgets = oversized.groupBy("node").agg(F.expr("max(size) AS budget"))
    prefix_members, covered_nodes = build_prefix_buckets(
        budgets.join(profiles, "node"), hashing
    )
    flagged = band_members.join(
        covered_nodes.withColumn("served", F.lit(True)), "node", "left"
    )
    flagged = flagged.withColumn("asks", F.isnull("served")).drop("served")
    return store(
        flagged.unionByName(
            _get_unresolved_members(
                prefix_members.withColumn("band", F.lit(0)), components
            )
        )
    )


def _build_exhaustive_cells(members: DataFrame) -> DataFrame:
    """Build cells covering all pairs in a bucket, except those where both are ``settled`` or neither has ``asks`` set."""
    # ``kind`` is a bitmask: 1 for ``settled``, 2 for not ``asks``. Two kinds are paired only if they share no bit.
    classified = members.selectExpr(
        *_BUCKET, "node", "component", "int(settled) + 2 * int(NOT asks) AS kind"
    )
    tile_counts = (
        F.ceil(F.count_if(F.col("kind") == kind) / TILE_NODES) for kind in range(4)
    )
    tiled = salted_join(
        classified,
        classified.groupBy(*_BUCKET).agg(F.array(*tile_counts).alias("tiles")),
        _BUCKET,
        ["node"],
    )
    tile_expr = "4 * pmod(xxhash64(node), tiles[kind]) + kind AS tile"
    kind_pairs = tiled.selectExpr(
        "*", tile_expr, "posexplode(tiles) AS (other_kind, other_tiles)"
    )
    tile_pairs = kind_pairs.where(
        "kind & other_kind = 0 AND other_tiles > 0"
    ).selectExpr(
        "*", "explode(sequence(bigint(other_kind), 4 * other_tiles - 1, 4L)) AS met"
    )
    cell_expr = "xxhash64(band, bucket, least(tile, met), greatest(tile, met)) AS cell"
    return tile_pairs.selectExpr(
        cell_expr, "int(sign(tile - met)) AS side", "node", "component", "band"
    )


def _group_pairs_by_pod(
    node_ids: np.ndarray, pod_ids: np.ndarray, pairs: np.ndarray
) -> pa.RecordBatch:
    """Group index ``pairs`` into one row per pair of pods, with its distinct ``nodes`` and its flattened node pairs."""
    low_pod, high_pod = np.sort(pod_ids[pairs], axis=1).T
    order = np.lexsort([high_pod, low_pod])
    group_starts = np.flatnonzero(mark_run_starts(low_pod[order], high_pod[order]))
    endpoints = Ragged(pairs[order].ravel(), 2 * np.append(group_starts, len(order)))
    is_first = np.zeros(len(endpoints.values), bool)
    is_first[
        factorize_keys(
            endpoints.owners() * len(node_ids)
            + factorize_keys(node_ids)[0][endpoints.values]
        )[1]
    ] = True
    endpoints = endpoints.with_values(node_ids[endpoints.values])
    pod_columns = {
        "low_pod": low_pod[order[group_starts]],
        "high_pod": high_pod[order[group_starts]],
    }
    return pa.record_batch(
        {
            **pod_columns,
            "nodes": endpoints.where(is_first).to_lists(),
            "pairs": endpoints.to_lists(),
        }
    )


def _verify_sketches(
    hashing: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the sketch filters to each cell and yield the candidate pairs, grouped by pair of pods."""
    for batch in batches:
        node_ids, pod_ids = (
            batch["members"].flatten().field(name).to_numpy()
            for name in ("node", "pod")
        )
        buffer, count = [], 0
        for pairs in map(np.column_stack, hashing.verified_pairs(batch["members"])):
            buffer.append(pairs)
            if (count := count + len(pairs)) > TILE_NODES**2:
                yield _group_pairs_by_pod(node_ids, pod_ids, np.concatenate(buffer))
                buffer, count = [], 0
        if count:
            yield _group_pairs_by_pod(node_ids, pod_ids, np.concatenate(buffer))


def _spanning_links(pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Reduce pairs to a spanning forest with union-find. Each edge links a node to the smallest in its component."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for left, right in pairs:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        if min_root != max_root:
            parents[max_root] = min_root
    return [(node, find_root(node)) for node in parents]


def _verify_exact_jaccard(
    hashing: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify the candidates of each pair of pods by exact Jaccard similarity, and yield edges spanning the matches."""
    for batch in batches:
        edges = []
        for texts, pairs in zip(batch["texts"], batch["pairs"], strict=True):
            nodes, (left, right) = (
                texts.values.field("node").to_numpy(),
                pairs.values.to_numpy().reshape(-1, 2).T,
            )
            sets = hashing.shingle_sets(Ragged.of_bytes(texts.values.field("text")))
            is_similar = hashing.are_similar(
                sets, np.searchsorted(nodes, left), np.searchsorted(nodes, right)
            )
            edges += _spanning_links(
                zip(left[is_similar].tolist(), right[is_similar].tolist(), strict=True)
            )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "component"]
        )


def _links(cells: DataFrame, profiles: DataFrame, hashing: MinHash) -> DataFrame:
    """Return the verified edges between cell members. ``cells`` has the columns cell, side, node, component and band."""
    member = F.struct(
        "side", "node", "component", "band", "n_shingles", "pod", "parity", "signature"
    )
    cell_members = (
        cells.join(profiles, "node")
        .groupBy("cell")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
    )
    schema = "low_pod long, high_pod long, nodes array<long>, pairs array<long>"
    pod_keys = ["low_pod", "high_pod"]
    candidates = store(
        cell_members.mapInArrow(partial(_verify_sketches, hashing), schema)
    )

    candidate_nodes = candidates.select(
        *pod_keys, F.explode("nodes").alias("node")
    ).distinct()
    texts = F.sort_array(F.collect_list(F.struct("node", "text"))).alias("texts")
    candidate_pairs = candidates.groupBy(*pod_keys).agg(
        F.flatten(F.collect_list("pairs")).alias("pairs")
    )
    pairs_with_texts = (
        candidate_nodes.join(profiles, "node")
        .groupBy(*pod_keys)
        .agg(texts)
        .join(candidate_pairs, pod_keys)
    )
    return pairs_with_texts.mapInArrow(
        partial(_verify_exact_jaccard, hashing), "node long, component long"
    )


def _assign_representatives(docs: DataFrame, hashing: MinHash) -> DataFrame:
    """Return each input row's key ``row``, its ``n_shingles``, and ``leader``: the smallest row key in its cluster."""
    schema = "n_shingles long, digest binary, parity binary, signature binary"
    keyed = docs.select(_row_key().alias("row"), "text")
    sketches = store(
        with_computed_columns(keyed, text_bytes(), schema, lambda: hashing.sketch).drop(
            "text"
        )
    )
    non_empty = sketches.where("n_shingles > 0")
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "parity", "signature")
    ]
    nodes = non_empty.groupBy("digest").agg(F.min("row").alias("row"), *sketch_aggs)
    nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()))

    members = _find_shared_buckets(nodes, hashing)
    profiles = _build_node_profiles(docs, nodes, members)
    hub_components = connected_components(
        _links(_build_hub_cells(members, profiles), profiles, hashing)
    )
    cells = _build_exhaustive_cells(
        _get_remaining_search_members(members, hub_components, profiles, hashing)
    )
    remaining_edges = _links(cells, profiles, hashing)
    components = connected_components(hub_components.union(remaining_edges))

    labelled = nodes.join(components, "node", "left")
    labelled = store(
        labelled.select(
            "digest", "row", F.coalesce("component", "node").alias("component")
        )
    )
    assignments = salted_join(
        labelled,
        labelled.groupBy("component").agg(F.min("row").alias("leader")),
        ["component"],
        ["digest"],
    )
    clustered = salted_join(
        non_empty, assignments.select("digest", "leader"), ["digest"], ["row"]
    )
    empty_docs = sketches.where("n_shingles = 0").withColumn("leader", F.col("row"))
    return clustered.unionByName(empty_docs).select("row", "n_shingles", "leader")


def group_near_duplicates(docs: DataFrame, hashing: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true if it is the row's own.
    Texts are split on ASCII whitespace and A-Z is lowercased; a text with no words matches nothing. Rows that share an
    id are each compared by their own text, and null ids sort last.
    """
    return materialize_result(
        docs.sparkSession, partial(_assign_representatives, docs, hashing)
    ).select(
        "row.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("row.doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, hashing: MinHash = MinHash()) -> DataFrame:
    """Deduplicate to one row with the smallest id per ``group_near_duplicates`` cluster, preserving all columns."""
    key_col = temp_column_name()

    def find_duplicate_keys() -> DataFrame:
        key_counts = (
            _assign_representatives(docs, hashing)
            .groupBy(F.col("row").alias(key_col), F.expr("row = leader AS leads"))
            .count()
        )
        return key_counts.where("NOT leads OR count > 1")

    duplicate_keys = materialize_result(docs.sparkSession, find_duplicate_keys)
    keyed = docs.withColumn(key_col, _row_key())
    repeated_representatives = duplicate_keys.where("leads")
    deduped = keyed.join(
        broadcast_if_small(duplicate_keys, duplicate_keys.count()), key_col, "left_anti"
    )
    if count := repeated_representatives.count():
        deduped = deduped.union(
            keyed.join(
                broadcast_if_small(repeated_representatives, count),
                key_col,
                "left_semi",
            ).dropDuplicates([key_col])
        )
    return deduped.drop(key_col)
