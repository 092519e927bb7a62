"""Partitioned (IVF) vector indexes for approximate nearest neighbour search."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import DISTANCE, ROW_ID, quoted
from seekframe.indexes.base import BUCKET, Index
from seekframe.indexes.model_file import load_model, save_model
from seekframe.operators.ann import DEFAULT_PROBES, PartitionedVectors
from seekframe.operators.kmeans import TrainingSet
from seekframe.operators.knn import (
    NEAREST_FIRST,
    VectorSpace,
    get_distance_range,
    nearest_neighbours,
)
from seekframe.operators.lookup import LookupValues
from seekframe.operators.partitioning import (
    Partitioner,
    TwoLevelPartitioner,
    train_two_level_partitioner,
)
from seekframe.operators.quantizer import (
    CODES,
    PARTITION,
    Quantizer,
    cached_training_set,
    train_quantizer,
)
from seekframe.operators.queries import QueryBatch
from seekframe.operators.refine import with_exact_distance
from seekframe.session import materialize, repartition_if_small
from seekframe.sources.snapshot import IndexRecord
from seekframe.sources.store import INDEX_FOLDER

INDEXED = "indexed"


class VectorIndex(Index):
    """An IVF-PQ index that stores each valid vector as a partition id and a few bytes of PQ codes."""

    kind = "IvfPq"
    key = PARTITION

    @property
    def space(self) -> VectorSpace:
        """The indexed column and its distance metric."""
        return VectorSpace(
            self.record.columns[0],
            self.record.options["dimension"],
            self.record.options["metric"],
        )

    @cached_property
    def quantizer(self) -> Quantizer:
        """The saved quantizer model."""
        return load_model(self.store.spark, self.store.path(self.record.model))

    @cached_property
    def partitioner(self) -> Partitioner:
        """The partitioner for the model, including the saved leaves of a two-level model."""
        if self.quantizer.leaves_per_cell == 1:
            return Partitioner(self.quantizer)
        return TwoLevelPartitioner(
            self.quantizer, self.store.spark.read.parquet(self._leaves_folder)
        )

    @property
    def _leaves_folder(self) -> str:
        return f"{self.store.path(self.record.model)}/leaves"

    def build(self, quantizer: Quantizer | None = None) -> IndexRecord:
        """Train a model unless one is given, save it, and encode all rows. Refreshes reuse the model."""
        self.record = replace(
            self.record, model=self.store.new_folder(INDEX_FOLDER, "model-")
        )
        with (
            self._rows_to_train_on()
            if quantizer is None
            else nullcontext(self.table_rows())
        ) as rows:
            self.partitioner = (
                self._train(rows) if quantizer is None else Partitioner(quantizer)
            )
            self.quantizer = self.partitioner.quantizer
            save_model(
                self.store.spark, self.quantizer, self.store.path(self.record.model)
            )
            return super().build(entries=self.derive(rows))

    def _rows_to_train_on(self) -> AbstractContextManager[DataFrame | TrainingSet]:
        """Return a context manager for the training data.

        A single-level model is trained on all vectors. If the entries need no other data, the cached training set is
        reused for encoding.
        """
        options = self.record.options
        if (
            options["partitions"] == "two_level"
            or options["sub_vectors"] is None
            or options["include"]
        ):
            return nullcontext(self.table_rows())
        return cached_training_set(
            self.table_rows(), self.space, options["sub_vectors"]
        )

    def _train(self, rows: DataFrame | TrainingSet) -> Partitioner:
        partitions = self.record.options["partitions"]
        sub_vectors = self.record.options["sub_vectors"]
        if partitions != "two_level":
            return Partitioner(
                train_quantizer(rows, self.space, partitions, sub_vectors)
            )
        partitioner = train_two_level_partitioner(rows, self.space, sub_vectors)
        if isinstance(partitioner, TwoLevelPartitioner):
            return replace(
                partitioner, leaves=materialize(partitioner.leaves, self._leaves_folder)
            )
        return partitioner

    def refresh(self, consolidate: bool = False) -> IndexRecord:
        """See ``Index.refresh``. An index that was built without vectors is trained when it is consolidated."""
        return (
            self.build()
            if consolidate and not len(self.quantizer.centroids)
            else super().refresh(consolidate)
        )

    def derive(self, rows: DataFrame | TrainingSet) -> DataFrame:
        """Return ``row_id``, ``partition_id``, ``codes`` and included columns. An empty model yields no entries."""
        return self._encoded(rows).select(ROW_ID, PARTITION, CODES, *self._included)

    @property
    def _included(self) -> list[str]:
        return list(map(quoted, self.record.options["include"]))

    def _encoded(self, rows: DataFrame | TrainingSet) -> DataFrame:
        if isinstance(rows, TrainingSet):
            return self.partitioner.assign(rows.rows, "point")
        valid_rows = rows.where(
            self.space.usable() if len(self.quantizer.centroids) else "false"
        )
        vectors = valid_rows.select(
            *dict.fromkeys([ROW_ID, quoted(self.space.column), *self._included])
        )
        return self.partitioner.assign(
            repartition_if_small(vectors, ROW_ID, source=rows), self.space.column
        )

    def partitioned(
        self,
        eligible_rows: DataFrame | None = None,
        decimals: int | None = None,
        reach: float = 1.0,
    ) -> PartitionedVectors:
        """Return the stored entries of live rows, inner-joined with ``eligible_rows`` if given."""

        def lookup_entries(lookup: LookupValues | None) -> DataFrame:
            entries = self.entries(lookup, with_unindexed=False).drop(BUCKET)
            if eligible_rows is None:
                return entries
            # Sort after the join: it scatters each partition's entries, and scoring is fastest when they are contiguous.
            return entries.join(
                eligible_rows.drop(*set(entries.columns) - {ROW_ID}), ROW_ID
            ).sortWithinPartitions(PARTITION)

        return PartitionedVectors(
            self.partitioner,
            replace(self.space, decimals=decimals),
            lookup_entries,
            reach,
        )

    def search(
        self,
        queries: QueryBatch,
        probes: int = DEFAULT_PROBES,
        refine_factor: int | None = None,
        where: str | None = None,
        decimals: int | None = None,
        reach: float = 1.0,
        attributes: DataFrame | None = None,
    ) -> DataFrame:
        """Return each query's approximate nearest rows: keys, ``row_id``, ``_distance``, ``rank`` and ``indexed``.

        Rows newer than the index are searched exactly, and rows deleted since indexing are never returned.

        Args:
            queries: The query batch. Its filters, such as a distance range, are applied before the limit.
            probes: The number of partitions to probe per query.
            refine_factor: If set, fetch this many times the limit by approximate distance, then
                rerank by exact distance. Otherwise distances computed from PQ codes are approximate.
            where: A SQL predicate that rows must satisfy, applied before the limit.
            decimals: If set, distances are rounded to this many decimals before ranking.
            reach: If above 1, each query also probes all partitions within this multiple of the distance to its
                nearest partition.
            attributes: ``row_id`` and the queries' filter columns for the rows that satisfy ``where``. Pass this
                when a cheaper source than the table is available.
        """
        space = replace(self.space, decimals=decimals)
        predicate = where or "true"
        rows = self.table_rows().where(predicate)
        if queries.limit is None or not len(self.quantizer.centroids):
            return nearest_neighbours(rows, queries, space).withColumn(
                INDEXED, F.lit(False)
            )

        stored_columns = {field["name"] for field in self.record.entry_schema["fields"]}

        def search_index(batch: QueryBatch, factor: int | None) -> DataFrame:
            needs_join = where or not stored_columns.issuperset(batch.row_columns)
            vectors = self.partitioned(
                (attributes or rows) if needs_join else None, decimals, reach
            )
            if not (factor and vectors.estimates(batch)):
                return vectors.search(batch, probes).drop(PARTITION)
            return self._refined(
                vectors.search(_scale_query_limits(batch, factor), probes), batch, space
            )

        if get_distance_range(queries) and self.quantizer.sub_vectors:
            refine_factor = refine_factor or 1
            hits = _search_distance_range(
                queries, space, lambda batch: search_index(batch, refine_factor)
            )
        else:
            hits = search_index(queries, refine_factor)
        hits = hits.withColumn(INDEXED, F.lit(True))
        unindexed_rows = self.store.rows_written_after(
            self.snapshot, self.record.version
        )
        if unindexed_rows is not None:
            exact_hits = nearest_neighbours(
                unindexed_rows.where(predicate), queries, space
            )
            hits = hits.unionByName(exact_hits.withColumn(INDEXED, F.lit(False)))
        return (
            queries.best_of(hits, NEAREST_FIRST)
            if refine_factor or unindexed_rows is not None
            else hits
        )

    def _refined(
        self, candidates: DataFrame, queries: QueryBatch, space: VectorSpace
    ) -> DataFrame:
        """Compute exact distances, reading vectors from the candidates' partitions if included, else from the table."""
        vectors = self.table_rows
        if space.column in self.record.options["include"]:
            lookup = LookupValues(
                candidates.select(PARTITION), at_most=self.partitioner.partitions
            )
            vectors = self.entries(lookup, with_unindexed=False)
        return with_exact_distance(candidates.drop(PARTITION), vectors, queries, space)


class FlatVectorIndex(VectorIndex):
    """An IVF-Flat index that stores each valid vector uncompressed in its partition.

    It is as large as the indexed column but gives exact distances without reading the table, which
    is worthwhile for large query batches.
    """

    kind = "IvfFlat"

    def derive(self, rows: DataFrame) -> DataFrame:
        """Return ``row_id``, ``partition_id``, the vector and included columns."""
        return self._encoded(rows).drop(CODES)


def _scale_query_limits(queries: QueryBatch, factor: int) -> QueryBatch:
    """Return the queries with their limits multiplied by ``factor``."""
    if isinstance(queries.limit, int):
        return replace(queries, limit=queries.limit * factor)
    frame = queries.frame.withColumn("_candidates", queries.limits() * factor)
    return replace(queries, frame=frame, limit="_candidates")


def _search_distance_range(
    queries: QueryBatch,
    space: VectorSpace,
    search_fn: Callable[[QueryBatch], DataFrame],
) -> DataFrame:
    """Return unranked hits from a compressed index whose exact distance is within each query's distance range.

    An upper bound only truncates the results, so queries with no effective lower bound are searched by PQ codes,
    refined, and then filtered. Approximate distances cannot identify the rows just above a lower bound, so the
    remaining queries read the full vectors of the probed partitions.
    """
    distance_range = get_distance_range(queries)
    results = []
    low, high = distance_range.bounds()
    excludes_nearest = (
        low > (-math.inf if space.metric == "dot" else 0)
        if distance_range.space == space
        else F.lit(True)
    )
    if not (lower_bounded := queries.where(excludes_nearest)).frame.isEmpty():
        results.append(search_fn(lower_bounded))
    upper_only = replace(
        queries.where(~excludes_nearest),
        conditions=[c for c in queries.conditions if c is not distance_range],
    )
    if not (results and upper_only.frame.isEmpty()):
        bounds = upper_only.frame.select(
            *queries.keys, low.alias("_low"), high.alias("_high")
        )
        hits_with_bounds = search_fn(upper_only).join(bounds, list(queries.keys))
        results.append(
            hits_with_bounds.where(f"{DISTANCE} >= _low AND {DISTANCE} < _high").drop(
                "_low", "_high"
            )
        )
    return reduce(DataFrame.unionByName, results)
