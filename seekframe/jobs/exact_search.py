"""Exact k-nearest-neighbour (kNN) search jobs over the passages table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seekframe.functions.vectors import get_packing_error, unpack_vector
from seekframe.indexes.catalog import IndexSpec
from seekframe.jobs.datasets import (
    BIT_CODES,
    BODY_VECTORS,
    PASSAGES_SCHEMA,
    REQUEST_FILTERS,
)
from seekframe.jobs.workspace import Workspace
from seekframe.jobs.writes import make_merge_sink
from seekframe.operators.history import build_upsert_history
from seekframe.operators.knn import VectorSpace, WithinDistance, nearest_neighbours
from seekframe.operators.pruned_knn import pruned_neighbours
from seekframe.operators.queries import QueryBatch
from seekframe.plans.filtered import nearest_as_of, nearest_with_any_label
from seekframe.sources.schema import split_rejects

ONES_VECTOR = (1.0,) * BODY_VECTORS.dimension
ZERO_VECTOR = (0.0,) * BODY_VECTORS.dimension


def _nearest(
    work: Workspace, queries: QueryBatch, space: VectorSpace = BODY_VECTORS
) -> DataFrame:
    hits = nearest_neighbours(work.read("passages"), queries, space)
    return hits.select(*queries.keys, "rank", "row_id", "_distance")


def knn_single_vector(
    spark: SparkSession,
    data_dir: str,
    vector: Sequence[float] = ONES_VECTOR,
    column: str = "vector",
) -> DataFrame:
    """Return the 10 passages nearest to a single query vector."""
    search = (
        Workspace(spark, data_dir)
        .stored_passages()
        .search(vector, column)
        .select(["id", "title"])
        .with_row_id()
    )
    return search.to_df().selectExpr(
        "_rank AS rank", "row_id", "id", "title", "_distance"
    )


def bulk_load_nearest_export(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    limit: int = 8192,
    batch_size: int = 2,
) -> DataFrame:
    """Load the vectors into a new table and export those nearest to the origin in numbered batches."""
    work = Workspace(spark, data_dir, database_dir)
    table = work.table(
        "vectors", [PASSAGES_SCHEMA[name] for name in ("row_id", "id", "vector")]
    )
    table.load(work.path("passages"), on_bad_vectors="keep")
    batches = (
        table.search(ZERO_VECTOR)
        .select(["row_id", "id"])
        .limit(limit)
        .to_batches(batch_size)
    )
    return work.save(
        "nearest",
        batches.selectExpr("_rank AS rank", "batch_no", "row_id", "id", "_distance"),
    )


def knn_batch_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's ``top_k`` nearest passages by squared Euclidean distance."""
    work = Workspace(spark, data_dir)
    return _nearest(work, work.requests(limit="top_k"))


def knn_batch_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's 10 nearest passages by cosine distance, rounded to six decimal places."""
    work = Workspace(spark, data_dir)
    return _nearest(
        work, work.requests(), replace(BODY_VECTORS, metric="cosine", decimals=6)
    )


def knn_batch_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top 10 passages by maximum inner product."""
    work = Workspace(spark, data_dir)
    return _nearest(work, work.requests(), replace(BODY_VECTORS, metric="dot"))


def knn_batch_hamming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's 10 nearest passages by Hamming distance between binary codes."""
    work = Workspace(spark, data_dir)
    hits = _nearest(work, work.requests(vector="bit_code"), BIT_CODES)
    return hits.selectExpr(
        "request_id", "rank", "row_id", "int(_distance) AS _distance"
    )


def hamming_index_search(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Return each request's exact top 10 by Hamming distance, using an index to skip most comparisons."""
    work = Workspace(spark, data_dir, database_dir)
    table = work.stored_passages()
    (index,) = table.indexes.ensure(
        IndexSpec.vector(BIT_CODES.column, "hamming", code_bytes=BIT_CODES.dimension)
    )
    work.save("index_statistics", table.indexes.statistics())
    hits = index.search(work.requests(vector="bit_code"))
    return hits.selectExpr(
        "request_id", "rank", "row_id", "int(_distance) AS _distance"
    )


def knn_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each request's filters, then return the 10 nearest matching passages."""
    work = Workspace(spark, data_dir)
    requests = work.requests(conditions=REQUEST_FILTERS)
    hits = nearest_neighbours(
        work.read("passages"), requests, BODY_VECTORS, carry=["id"]
    )
    return hits.select("request_id", "rank", "row_id", "id", "_distance")


def knn_postfilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's 10 nearest passages, then keep those that match its filters."""
    work = Workspace(spark, data_dir)
    requests = work.requests()
    filter_columns = [condition.row_column for condition in REQUEST_FILTERS]
    hits = nearest_neighbours(
        work.read("passages"), requests, BODY_VECTORS, carry=filter_columns
    )
    return requests.post_filter(hits, REQUEST_FILTERS).select(
        "request_id", "rank", "row_id", "_distance"
    )


def knn_distance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest passages within each request's distance range."""
    work = Workspace(spark, data_dir)
    return _nearest(work, work.requests(conditions=[WithinDistance(BODY_VECTORS)]))


def knn_radius_join(
    spark: SparkSession, data_dir: str, cells: int | None = None
) -> DataFrame:
    """Return all passages within the distance range of each request that has a finite upper bound.

    See ``pruned_neighbours`` for ``cells``.
    """
    work = Workspace(spark, data_dir)
    requests = work.requests(limit=None, conditions=[WithinDistance(BODY_VECTORS)])
    bounded_requests = requests.where("abs(max_distance) < double('inf')")
    return pruned_neighbours(
        work.read("passages"), bounded_requests, BODY_VECTORS, cells
    )


def knn_typed_vectors(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Search with vectors packed as half, single or double precision bytes, quarantining malformed requests."""
    work = Workspace(spark, data_dir, database_dir)
    packed = work.read("search_requests").select(
        "request_id", "packed_type", "packed_vector"
    )
    validated = packed.withColumn(
        "reason",
        get_packing_error("packed_vector", "packed_type", BODY_VECTORS.dimension),
    )
    work.save("refused_requests", validated.where("reason IS NOT NULL"))
    unpacked = validated.where("reason IS NULL").withColumn(
        "query_vector", unpack_vector("packed_vector", "packed_type")
    )
    return _nearest(
        work, QueryBatch(unpacked, ["request_id"]), replace(BODY_VECTORS, decimals=6)
    )


def knn_query_log(
    spark: SparkSession, data_dir: str, cells: int | None = None
) -> DataFrame:
    """Return the 10 nearest passages within each logged query's tenant.

    Large tenants are partitioned into ``cells`` so that a query can prune most of them; see ``pruned_neighbours``.
    """
    work = Workspace(spark, data_dir)
    search = partial(
        pruned_neighbours, work.read("passages"), space=BODY_VECTORS, cells=cells
    )
    return work.answer_log(["query_vector"], search, within="tenant").select(
        "query_id", "rank", "row_id", "_distance"
    )


def knn_label_filtered(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Return each request's 10 nearest passages that match any of its labels, using a label index."""
    work = Workspace(spark, data_dir, database_dir)
    (index,) = work.stored_passages().indexes.ensure(
        IndexSpec.scalar("label_list", "LabelList")
    )
    hits = nearest_with_any_label(index, work.requests(), "label_list", BODY_VECTORS)
    return hits.select("request_id", "rank", "row_id", "_distance")


def search_after_upsert(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed, then search the new vectors through a table handle opened before the upsert."""
    work = Workspace(spark, data_dir, database_dir)
    reader = work.stored_passages()
    work.deliver(
        "passage_changes", make_merge_sink(work, work.database.open_table(reader.name))
    )
    hits = nearest_neighbours(
        reader.read(), work.requests(), BODY_VECTORS, tie_break=["id", "row_id"]
    )
    return hits.select("request_id", "rank", "id", "_distance")


def search_sees_latest_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged query within its tenant against the table state as of the query's timestamp."""
    work = Workspace(spark, data_dir)
    accepted, _ = split_rejects(work.read("passage_changes"), PASSAGES_SCHEMA)
    history = build_upsert_history(
        work.read("passages"),
        accepted,
        "id",
        ["tenant", "vector"],
        "arrived_at",
        "change_id",
    )
    hits = nearest_as_of(
        history, work.logged_queries(within="tenant"), "asked_at", "id", BODY_VECTORS
    )
    return hits.select("query_id", "rank", "id", "_distance")
