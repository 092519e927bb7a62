"""Spark helpers for the operators: computing columns from text slices with NumPy, and materializing results."""

import gc
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seekframe.llm.ragged import Ragged
from seekframe.session import materialize, create_scratch_folder, temporary_scratch

SLICE_SIZE = 1 << 20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_ENABLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Number of in-flight ``store`` calls per session that rely on the temporary shuffle cleanup override.
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()

Columns = Mapping[str, np.ndarray | pa.Array]
# Returns the columns for all rows of a slice, either at once or in consecutive chunks if the output could be large.
SliceFunction = Callable[[Ragged], Columns | Iterator[Columns]]


def text_bytes(column: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 2 MB, unless the user has already configured a size.

    Spark holds several copies of a batch in transit, and default batches of text reach tens of megabytes. The
    setting persists for the session, so it is meant to be called by jobs; operators never call it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "2m")


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def to_arrow_struct(columns: Columns, struct_type: pa.StructType) -> pa.StructArray:
    """Build a struct array by selecting and casting the fields of ``struct_type`` from ``columns``."""
    arrays = [pa.array(columns[field.name]).cast(field.type) for field in struct_type]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def release_memory() -> None:
    """Return unused memory to the OS after a task. Reused Python workers would otherwise stay at peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    init_task: Callable[[], SliceFunction],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema``, computed from a binary or list column in slices of about ``slice_size`` values.

    ``init_task`` runs once per task and returns the function to apply to each slice. Only ``source`` is sent to Python.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_func = init_task()
        for batch in batches:
            rows = (
                Ragged.of_lists(batch)
                if pa.types.is_list(batch.type)
                else Ragged.of_bytes(batch)
            )
            for result in map(slice_func, rows.slices(slice_size)):
                for columns in [result] if isinstance(result, Mapping) else result:
                    yield to_arrow_struct(columns, arrow_type)
        del slice_func
        release_memory()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return with_struct_fields(
        df, F.arrow_udf(compute, result_type).asNondeterministic()(source)
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup while any thread is in this context, unless the user has configured it."""
    with _shuffle_cleanup_lock:
        if (
            is_managed := spark in _shuffle_cleanup_refcounts
            or spark.conf.get(_SHUFFLE_CLEANUP_ENABLED, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_ENABLED, "true")
            _shuffle_cleanup_refcounts[spark] += 1
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if is_managed and _shuffle_cleanup_refcounts[spark] > 1:
                _shuffle_cleanup_refcounts[spark] -= 1
            elif is_managed:
                del _shuffle_cleanup_refcounts[spark]
                spark.conf.unset(_SHUFFLE_CLEANUP_ENABLED)


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` in the shared folder and have Spark clean up its upstream shuffle files immediately."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df, folder)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete any intermediate results that it stored."""
    folder = create_scratch_folder(spark, "stage")
    with temporary_scratch(spark):
        return store(compute(), folder)
