"""Jobs that train, build, tune and search approximate nearest-neighbour (ANN) vector indexes.

Results depend on a trained model, so the tests check error bounds against exact search.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from seekframe.functions.filters import Compare
from seekframe.indexes.catalog import IndexSpec
from seekframe.indexes.model_file import read_model, save_model
from seekframe.indexes.vector import VectorIndex
from seekframe.jobs.datasets import (
    BODY_VECTORS,
    IS_EXPIRED,
    SAME_STATUS,
    SAME_TENANT,
    SEARCH_SUB_VECTORS,
)
from seekframe.jobs.workspace import Workspace
from seekframe.jobs.writes import make_merge_sink
from seekframe.operators.ann import DEFAULT_PROBES, WIDE_PROBE_RATIO, find_related_rows
from seekframe.operators.knn import WithinDistance
from seekframe.operators.lookup import with_columns
from seekframe.operators.quantizer import PartitionCount, train_quantizer
from seekframe.plans.tuning import recall_sweep
from seekframe.session import materialize

HIT_COLUMNS = ["request_id", "rank", "row_id", "_distance"]
QUERY_LOG_PROBES = 10
REFINED_PROBES = 10
SEARCH_INDEX = IndexSpec.vector("vector", sub_vectors=SEARCH_SUB_VECTORS)
FLAT_VECTOR_INDEX = IndexSpec.vector("vector", partitions="two_level", compressed=False)


def _train(work: Workspace, sub_vectors: int | None) -> DataFrame:
    model = train_quantizer(
        work.read("passages"), BODY_VECTORS, sub_vectors=sub_vectors
    )
    model_path = work.output_path("models", "quantizer")
    save_model(work.spark, model, model_path)
    work.report(
        "training",
        {"model": model_path, "total_distance_by_iteration": model.coarse.totals},
    )
    return read_model(work.spark, model_path)


def ivf_train_centroids(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Train and save the IVF centroids, and return each partition's centroid, row count and total distance."""
    model = _train(Workspace(spark, data_dir, database_dir), sub_vectors=None)
    return model.selectExpr(
        "entry_no AS partition_id", "elements AS centroid", "row_count", "sum_distance"
    )


def ivfpq_train_codebooks(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    sub_vectors: int = 8,
) -> DataFrame:
    """Train and save a full IVF-PQ model: the centroids and one codebook per sub-vector."""
    model = _train(Workspace(spark, data_dir, database_dir), sub_vectors)
    return model.select("kind", "sub_vector", "entry_no", "elements")


def _decoded_columns(index: VectorIndex) -> list[Column | str]:
    quantizer = index.quantizer
    return [
        "partition_id",
        quantizer.code_numbers().alias("codes"),
        quantizer.decode().alias("decoded"),
    ]


def read_decoded_entries(index: VectorIndex) -> DataFrame:
    """Return the stored index entries with their numeric PQ codes and reconstructed vectors."""
    return index.stored().select("row_id", *_decoded_columns(index))


def ivfpq_index_build(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    metric: str = "l2",
    partitions: PartitionCount = None,
    sub_vectors: int = 8,
) -> DataFrame:
    """Build an IVF-PQ index on all vectors, replacing any existing index."""
    table = Workspace(spark, data_dir, database_dir).stored_passages()
    spec = IndexSpec.vector("vector", metric, partitions, sub_vectors)
    return read_decoded_entries(table.create_index(spec, replace=True))


def ivfpq_index_refresh(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Add the latest load to a vector index without retraining, and return the entries before and after."""
    work = Workspace(spark, data_dir, database_dir)
    table = work.indexed_before_latest_load(
        ["row_id", "load_no", "vector"], IndexSpec.vector("vector")
    )
    before = read_decoded_entries(table.indexes["vector_idx"])
    before = before.selectExpr(
        "row_id",
        "false AS added",
        "partition_id AS partition_before",
        "codes AS codes_before",
    )
    table.indexes.refresh()
    index = table.indexes["vector_idx"]
    added_flags = table.read().selectExpr(
        "row_id", f"load_no = {work.latest_load} AS added"
    )
    # Each side has one row per vector even if its files look small, so force sort-merge joins and decode vectors last.
    after = added_flags.join(index.stored().hint("merge"), "row_id")
    joined = before.hint("merge").join(after, ["row_id", "added"], "right")
    return joined.select(*before.columns, *_decoded_columns(index))


def _index(work: Workspace, spec: IndexSpec) -> VectorIndex:
    return work.stored_passages().indexes.ensure(spec)[0]


def ann_search(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Return the approximate top 10 passages using only the index, with estimated distances."""
    work = Workspace(spark, data_dir, database_dir)
    return _index(work, SEARCH_INDEX).search(work.requests()).select(*HIT_COLUMNS)


def ann_search_refined(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    probes: int = REFINED_PROBES,
    refine_factor: int = 10,
    sub_vectors: int = 8,
) -> DataFrame:
    """Return the approximate top 10 passages, reranking the index candidates by exact distance.

    For large tables, only pages containing candidates are read. Use ``ann_recall_sweep`` to tune the settings.
    """
    work = Workspace(spark, data_dir, database_dir)
    index = _index(work, IndexSpec.vector("vector", sub_vectors=sub_vectors))
    return index.search(work.requests(), probes, refine_factor).select(*HIT_COLUMNS)


def ann_cosine_prefiltered(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Run a cosine ANN search prefiltered by tenant and status, returning a full top k even for selective filters."""
    work = Workspace(spark, data_dir, database_dir)
    index = _index(
        work, IndexSpec.vector("vector", "cosine", sub_vectors=SEARCH_SUB_VECTORS)
    )
    requests = work.requests(conditions=[SAME_TENANT, SAME_STATUS])
    return index.search(requests, refine_factor=10, decimals=6).select(*HIT_COLUMNS)


def ann_search_unindexed_rows(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Run an ANN search that includes rows appended and excludes rows deleted since the index was built."""
    work = Workspace(spark, data_dir, database_dir)
    table = work.indexed_before_latest_load(
        ["row_id", "status", "vector"], SEARCH_INDEX
    )
    table.delete(IS_EXPIRED)
    return (
        table.indexes["vector_idx"]
        .search(work.requests(), refine_factor=10)
        .select(*HIT_COLUMNS, "indexed")
    )


def ann_recall_sweep(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Measure recall and rows scanned for the search requests over a grid of probe counts and refine factors."""
    work = Workspace(spark, data_dir, database_dir)
    return recall_sweep(
        _index(work, IndexSpec.vector("vector")),
        work.requests(),
        (1, 10, 20),
        (1, 10, 50),
    )


def ann_query_log(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Save the approximate top 10 passages across all tenants for each logged query.

    The index stores uncompressed vectors, which avoids a refinement join with the table at this query volume.
    """
    return _search_query_log(
        Workspace(spark, data_dir, database_dir), FLAT_VECTOR_INDEX
    )


def ann_query_log_by_tenant(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Save the approximate top 10 passages within each logged query's tenant, or all passages for smaller tenants.

    The index stores the tenant with each vector, so the table is not read.
    """
    spec = IndexSpec.vector(
        "vector", partitions="two_level", compressed=False, include=["tenant"]
    )
    return _search_query_log(
        Workspace(spark, data_dir, database_dir), spec, within="tenant"
    )


def _search_query_log(
    work: Workspace, spec: IndexSpec, within: str | None = None
) -> DataFrame:
    search = partial(
        _index(work, spec).search, probes=QUERY_LOG_PROBES, reach=WIDE_PROBE_RATIO
    )
    hits = work.answer_log(["query_vector"], search, within=within)
    return work.save("hits", hits.select("query_id", "rank", "row_id", "_distance"))


def ann_distance_range(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    probes: int = DEFAULT_PROBES,
    refine_factor: int | None = None,
    spec: IndexSpec = FLAT_VECTOR_INDEX,
) -> DataFrame:
    """Return the approximate top 10 passages within each request's distance range, using the vector index.

    The table is not read if the index is uncompressed. Set ``refine_factor`` when using a compressed ``spec``.
    """
    work = Workspace(spark, data_dir, database_dir)
    requests = work.requests(conditions=[WithinDistance(BODY_VECTORS)])
    return (
        _index(work, spec)
        .search(requests, probes, refine_factor, reach=WIDE_PROBE_RATIO)
        .select(*HIT_COLUMNS)
    )


def ann_filtered_distance_range(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    filters: Sequence[Compare] = (SAME_TENANT,),
    distance_range: WithinDistance = WithinDistance(BODY_VECTORS),
    probes: int = DEFAULT_PROBES,
    refine_factor: int = 10,
) -> DataFrame:
    """Return the approximate top 10 passages within each request's tenant and distance range, using one IVF-PQ index.

    The index stores the filter columns and raw vectors alongside the PQ codes, so the table is not read. Raw vectors
    are read only to refine candidates and for requests with a lower distance bound.
    """
    work = Workspace(spark, data_dir, database_dir)
    include = list(
        dict.fromkeys([*(condition.row_column for condition in filters), "vector"])
    )
    index = _index(
        work,
        IndexSpec.vector("vector", sub_vectors=SEARCH_SUB_VECTORS, include=include),
    )
    requests = work.requests(conditions=[*filters, distance_range])
    return index.search(requests, probes, refine_factor, reach=WIDE_PROBE_RATIO).select(
        *HIT_COLUMNS
    )


def upsert_optimize_search(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Upsert changes, delete expired rows, then run an indexed search before and after optimising the table."""
    work = Workspace(spark, data_dir, database_dir)
    table = work.stored_passages()
    table.indexes.ensure(SEARCH_INDEX, IndexSpec.scalar("tenant", "Bitmap"))
    work.deliver("passage_changes", make_merge_sink(work, table))
    work.report("delete", table.delete(IS_EXPIRED))

    def search(phase: str) -> DataFrame:
        index = table.indexes["vector_idx"]
        tenants = table.indexes["tenant_idx"].column_values()
        requests = work.requests(conditions=[SAME_TENANT])
        hits = index.search(
            requests, refine_factor=10, reach=WIDE_PROBE_RATIO, attributes=tenants
        )
        enriched = with_columns(hits, index.table_rows, ["id", "load_no"])
        old_row_id = "if(load_no IS NULL, NULL, row_id) AS old_row_id"
        return enriched.selectExpr(
            f"'{phase}' AS phase", "request_id", "rank", old_row_id, "id", "_distance"
        )

    # Materialize now, because optimize() deletes the files this query reads.
    before = materialize(search("before"))
    work.report("optimize", table.optimize(older_than=timedelta(0)))
    return before.union(search("after"))


def ann_related_passages(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Save the approximate 10 nearest neighbours of each passage, excluding the passage itself."""
    work = Workspace(spark, data_dir, database_dir)
    return work.save(
        "related_passages", find_related_rows(work.read("passages"), BODY_VECTORS)
    )
