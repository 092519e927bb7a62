"""Helpers for Spark sessions, shared scratch storage, materialization, caching, broadcasts and partitioning."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seekframe.columns import estimated_size_sql
from seekframe.errors import SeekframeError
from seekframe.sources.files import Files, allocate_path

# A Parquet row group is read by one task. Input below the upper threshold has too few row groups to
# use all cores; input below the lower threshold is not worth a shuffle.
SPREAD_ABOVE_BYTES = 256 * 1024
SPREAD_BELOW_BYTES_PER_CORE = 32 * 1024 * 1024

# Several partitions per core make it unlikely that two expensive groups land in the same task.
COSTLY_PARTITIONS_PER_CORE = 4
MAX_CONCURRENT_JOBS = 8
# Limits for broadcasting a narrow DataFrame of ids and numbers to avoid shuffling a wide table.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Scratch folders created in this thread's innermost ``temporary_scratch`` block.
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Get or create a local-mode session for experiments and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("seekframe")
        .config("spark.sql.shuffle.partitions", shuffle_partitions)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder that every executor can reach, below ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise SeekframeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seekframe-"))
        root = sc.getCheckpointDir()
    folder = allocate_path(root, f"{purpose}-")
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the ``with`` block."""
    created_folders: list[str] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            Files(spark, folder).release(folder)


def materialize(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``frame`` to a new folder (a scratch folder by default) and read it back.

    The result survives executor loss, is computed only once, and has accurate size
    statistics, so Spark broadcasts it in joins only when it really is small.
    """
    spark = frame.sparkSession
    folder = folder or create_scratch_folder(spark, "stage")
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows during the write."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, F.count("*").alias("rows"))
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def can_broadcast(df: DataFrame, rows: int) -> bool:
    """Return whether a DataFrame with fixed-width columns and row count ``rows`` is within the broadcast limits."""
    return (
        rows <= MAX_BROADCAST_ROWS
        and rows * _row_bytes(df.schema) <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame with fixed-width columns if it passes ``can_broadcast``."""
    return df.hint("broadcast") if can_broadcast(df, rows) else df


def _row_bytes(schema: StructType) -> int:
    return 8 + sum(
        8 + (_row_bytes(f.dataType) if isinstance(f.dataType, StructType) else 0)
        for f in schema
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether ``frame`` is within the broadcast limits. Runs a Spark job to measure its rows and bytes."""
    agg_exprs = "count(*)", f"sum({estimated_size_sql('whole', frame.schema)})"
    row_count, size_bytes = (
        frame.selectExpr("struct(*) AS whole").selectExpr(*agg_exprs).first()
    )
    return row_count <= MAX_BROADCAST_ROWS and (size_bytes or 0) <= MAX_BROADCAST_BYTES


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame`` without reading any data."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(
    frame: DataFrame, *keys: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before CPU-heavy work. Large input is never shuffled.

    Spark assumes one element per array, so it greatly underestimates a projection of vector columns. If the
    ``source`` of the projection is given, the input also counts as large when the source is large.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(frame)
    max_size = size if source is None else max(size, estimated_bytes(source))
    if size > SPREAD_ABOVE_BYTES and max_size < cores * SPREAD_BELOW_BYTES_PER_CORE:
        return frame.repartition(cores, *keys)
    return frame


def cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count for work that is far more expensive than its input size suggests."""
    min_partitions = COSTLY_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), min_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
