"""Approximate nearest neighbours: search only the partitions near each query, then refine."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.columns import DISTANCE, RANK, ROW_ID, quoted
from seekframe.functions.filters import Compare
from seekframe.operators.block_join import find_best_matches
from seekframe.operators.block_search import COST
from seekframe.operators.code_tables import CodeScorer
from seekframe.operators.knn import VectorScorer, VectorSpace, get_distance_range
from seekframe.operators.lookup import LookupValues
from seekframe.operators.partitioning import Partitioner, train_two_level_partitioner
from seekframe.operators.quantizer import PARTITION
from seekframe.operators.queries import QueryBatch
from seekframe.operators.ranking import top_k
from seekframe.operators.repeated import FINGERPRINT_COLUMNS, with_fingerprint
from seekframe.operators.skew import salted_join
from seekframe.session import materialize

DEFAULT_PROBES = 20
# This ``reach`` value widens the search enough to give about 95% recall on weakly clustered data.
WIDE_PROBE_RATIO = 1.65
# A search within a group probes enough partitions to scan about this many of the group's rows per requested hit.
GROUP_ROWS_PER_HIT = 40
NEIGHBOR = "neighbor_row_id"
_PARTITION_ID_RANGE = 1 << 31


@dataclass(frozen=True)
class PartitionedVectors:
    """Vectors that a ``Partitioner`` has assigned to partitions.

    ``entries`` returns ``row_id``, ``partition_id``, either the codes or the vector, and the columns that queries
    filter on, for at least the requested partitions (``None`` requests all). See ``Quantizer.probe`` for ``reach``.
    """

    partitioner: Partitioner
    space: VectorSpace
    entries: Callable[[LookupValues | None], DataFrame]
    reach: float = 1.0

    def probe(
        self, queries: QueryBatch, probes: Column, beyond: Column | None = None
    ) -> DataFrame:
        """Return each query's nearest entries in its top ``probes`` partitions, in ``nearest_neighbours`` format.

        Hits also include their ``partition_id``. If ``estimates`` is true, ``_distance`` is approximate.
        """
        routed = self.partitioner.route(
            queries.where(self.space.usable(queries.vector)), probes, self.reach, beyond
        )
        probed = LookupValues(
            routed.select(F.explode_outer(PARTITION)),
            at_most=self.partitioner.partitions,
        )
        entries = self.entries(None if queries.large else probed)
        return self._nearest(
            *restrict_to_partitions(
                entries, replace(queries, frame=routed, span=self.partitioner.span)
            )
        )

    def search(self, queries: QueryBatch, probes: int = DEFAULT_PROBES) -> DataFrame:
        """Like ``probe``, but retry queries that return too few hits against all partitions.

        Selective filters, deleted rows and small partitions therefore never truncate a result. A query ``within`` a
        group probes more partitions the smaller its group is, and the smallest groups are searched exhaustively. A
        query with a distance range probes past its lower bound, and is retried only up to its upper bound.
        """
        distance_range = get_distance_range(queries)
        queries, keys = queries.where(self.space.usable(queries.vector)), list(
            queries.keys
        )
        hits = materialize(
            self.probe(
                *self._with_probes(queries, probes),
                distance_range and F.col(distance_range.low),
            )
        )
        if probes >= self.partitioner.partitions and not queries.within:
            return hits
        expected_ranks = queries.frame.select(*keys, queries.limits().alias(RANK))
        incomplete = expected_ranks.join(hits, [*keys, RANK], "left_anti").select(*keys)
        if incomplete.isEmpty():
            return hits
        retry_batch = replace(
            queries,
            frame=materialize(queries.frame.join(incomplete, keys, "left_semi")),
            large=False,
        )
        if distance_range is None or queries.within:
            retry_hits = self._nearest(self.entries(None), retry_batch)
        else:
            retry_hits = self.probe(
                retry_batch, F.lit(probes), distance_range.bounds()[1]
            )
        return hits.join(retry_batch.frame, keys, "left_anti").unionByName(
            materialize(retry_hits)
        )

    def _with_probes(
        self, queries: QueryBatch, probes: int
    ) -> tuple[QueryBatch, Column]:
        """Return the queries that benefit from probing and the number of partitions each should probe."""
        if not queries.within:
            return queries, F.lit(probes)
        num_partitions = self.partitioner.partitions
        group_sizes = (
            self.entries(None)
            .groupBy(quoted(queries.within))
            .agg(F.expr("count(*) AS _group_rows"))
        )
        sized_queries = salted_join(
            queries.frame, group_sizes, [queries.within], queries.keys
        )
        required_probes = F.ceil(
            queries.limits()
            / F.col("_group_rows")
            * num_partitions
            * GROUP_ROWS_PER_HIT
        )
        sized_queries = sized_queries.withColumn(
            "_probes", F.greatest(F.lit(probes), required_probes)
        )
        eligible_queries = sized_queries.where(
            f"_probes < least({num_partitions}, _group_rows)"
        )
        return replace(queries, frame=materialize(eligible_queries)), F.col("_probes")

    def estimates(self, queries: QueryBatch) -> bool:
        """Return whether distances are estimated from codes. They are not if a filter needs the raw vectors anyway."""
        return (
            self.partitioner.quantizer.sub_vectors > 0
            and self.space.column not in queries.row_columns
        )

    def _nearest(self, entries: DataFrame, queries: QueryBatch) -> DataFrame:
        if self.estimates(queries):
            scorer = CodeScorer(self.space, queries.vector, self.partitioner.quantizer)
        else:
            scorer = VectorScorer(self.space, queries.vector)
        return find_best_matches(
            entries, queries, scorer, carry=[PARTITION]
        ).withColumnRenamed(COST, DISTANCE)


def restrict_to_partitions(
    entries: DataFrame, routed: QueryBatch
) -> tuple[DataFrame, QueryBatch]:
    """Key both sides of a search so that a query matches only its own group's entries in its routed partitions."""
    if not routed.within:
        return entries, replace(routed, within=PARTITION)
    group_expr = f"CAST({quoted(routed.within)} AS {entries.schema[routed.within].dataType.simpleString()})"
    # Offset each group's partition ids by a multiple of the span, so that co-located partitions stay co-located.
    span = routed.span or _PARTITION_ID_RANGE
    offset_expr = f"shiftrightunsigned(xxhash64({group_expr}), 33) * {span * math.ceil(_PARTITION_ID_RANGE / span)}L"
    keyed_queries = routed.frame.selectExpr(
        "*", f"transform({PARTITION}, each -> {offset_expr} + each) AS _share"
    )
    conditions = [*routed.conditions, Compare(routed.within, "=", routed.within)]
    entries = entries.selectExpr("*", f"{offset_expr} + {PARTITION} AS _share")
    return entries, replace(
        routed, frame=keyed_queries, within="_share", conditions=conditions, span=span
    )


def find_related_rows(
    rows: DataFrame,
    space: VectorSpace,
    limit: int = 10,
    probes: int = 4,
    reach: float = WIDE_PROBE_RATIO,
) -> DataFrame:
    """Return each row's approximate nearest neighbours: ``row_id``, ``rank``, ``neighbor_row_id`` and ``_distance``.

    Identical vectors are deduplicated into one query, and only as many copies as fit in one result list are kept as
    candidates, so duplicates cost no more than a single vector. With two-level partitioning, the work per row grows
    as the cube root of the table size. See ``Quantizer.probe`` for ``probes`` and ``reach``.
    """
    vectors = with_fingerprint(
        rows.where(space.usable()).select(ROW_ID, quoted(space.column)), [space.column]
    )
    candidates = materialize(top_k(vectors, FINGERPRINT_COLUMNS, [ROW_ID], limit + 1))
    partitioner = train_two_level_partitioner(candidates, space)
    entries = materialize(partitioner.assign(candidates, space.column))
    partitioned = PartitionedVectors(
        partitioner, space, lambda partition_ids: entries, reach
    )

    representatives = entries.where(f"{RANK} = 1").withColumnRenamed(ROW_ID, "_leader")
    queries = QueryBatch(
        representatives, ["_leader"], limit + 1, vector=space.column, large=True
    )
    hits = partitioned.search(queries, probes)

    hit_lists = hits.groupBy("_leader").agg(
        F.expr(f"sort_array(collect_list(struct({DISTANCE}, {ROW_ID}))) AS near")
    )
    neighbors_expr = (
        f"slice(filter(near, other -> other.{ROW_ID} <> {ROW_ID}), 1, {limit})"
    )
    return (
        salted_join(
            vectors,
            representatives.join(hit_lists, "_leader"),
            FINGERPRINT_COLUMNS,
            [ROW_ID],
        )
        .selectExpr(ROW_ID, f"posexplode({neighbors_expr}) AS (place, other)")
        .selectExpr(
            ROW_ID,
            f"place + 1 AS {RANK}",
            f"other.{ROW_ID} AS {NEIGHBOR}",
            f"other.{DISTANCE}",
        )
    )
