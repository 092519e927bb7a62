"""Shared test helpers."""

import math
import uuid
from collections import Counter
from collections.abc import Callable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from seekframe import session, vector_field
from seekframe.functions.arrays import to_list_array
from seekframe.jobs.datasets import SCHEMAS
from seekframe.operators import block_join, block_search, bm25, changes, lookup, skew
from seekframe.sources import row_ranges, store

_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"
DIMENSION = 128
ID_AND_VECTOR = StructType(
    [StructField("id", StringType(), nullable=False), vector_field("vector", DIMENSION)]
)


def sequential_rows(count: int, start: int = 0) -> list[dict]:
    """Build rows with sequential ids, each with a vector filled with the id's numeric value."""
    return [
        {"id": str(i), "vector": [float(i)] * DIMENSION}
        for i in range(start, start + count)
    ]


def clustered_vectors(count: int) -> np.ndarray:
    """Generate 16-dimensional vectors around 40 well-separated centroids."""
    rng = np.random.default_rng(count)
    return (
        rng.choice(rng.normal(0, 6, (40, 16)), count) + rng.normal(size=(count, 16))
    ).astype(np.float32)


def vector_rows(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    """Create a DataFrame with a zero-based ``row_id`` and the vectors in column ``v``."""
    table = pa.table(
        {
            "row_id": np.arange(len(vectors)),
            "v": to_list_array(vectors.astype(np.float32)),
        }
    )
    return session.materialize(spark.createDataFrame(table).repartition(3))


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars, or several as tuples, preserving row order."""
    rows = df.select(*(columns or df.columns)).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def lower_size_limits(monkeypatch) -> None:
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(block_join, "MAX_BROADCAST_QUERIES", 4)
    monkeypatch.setattr(block_join, "CELL_ROWS", 64)
    monkeypatch.setattr(block_join, "CELL_QUERIES", 16)
    monkeypatch.setattr(session, "COSTLY_PARTITIONS_PER_CORE", 1)
    monkeypatch.setattr(block_search, "TILE_PAIRS", 256)
    monkeypatch.setattr(block_search, "TRIM_AFTER_HITS", 50)
    monkeypatch.setattr(changes, "FEW_KEYS_BYTES", 0)
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(lookup, "MAX_PUSHED_VALUES", 2)
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 20)
    monkeypatch.setattr(skew, "HARMLESS_BYTES", 0)
    monkeypatch.setattr(bm25, "POSTINGS_AT_ONCE", 200)
    monkeypatch.setattr(store, "RANGED_SEGMENT_BYTES", 0)
    monkeypatch.setattr(row_ranges, "PAGE_ROWS", 2)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def as_multiset(rows) -> Counter:
    """Normalize rows for order-insensitive comparison, treating NaNs as equal and rounding floats to 11 decimals."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else round(value, 11)
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(normalize(tuple(row)) for row in rows)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes Spark reads from files while ``action`` runs."""
    filesystem = spark._jvm.org.apache.hadoop.fs.FileSystem
    original_setting = spark.conf.get(_VECTORED_READS, "true")

    def total_bytes_read() -> int:
        return sum(stats.getBytesRead() for stats in filesystem.getAllStatistics())

    # Disable vectored reads, which Hadoop's filesystem statistics do not count.
    spark.conf.set(_VECTORED_READS, "false")
    try:
        start = total_bytes_read()
        action()
        return total_bytes_read() - start
    finally:
        spark.conf.set(_VECTORED_READS, original_setting)


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of input records Spark reads while ``action`` runs. A cached batch counts as one record."""
    context = spark.sparkContext._jsc.sc()
    job_group = f"rows-read-{uuid.uuid4().hex}"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes Spark writes while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()

    def total_shuffle_write() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    start = total_shuffle_write()
    action()
    return total_shuffle_write() - start
