"""Skew-tolerant top-k, row numbering and batching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from seekframe.columns import RANK, ROW_ID, quoted, require_columns
from seekframe.session import materialize

Order = Sequence[str | Column]

# Spark applies per-group limits before a window's shuffle up to this value (windowGroupLimitThreshold).
GROUP_LIMIT_THRESHOLD = 1000
# Larger limits are applied in salted stages with these bucket counts, so that no task merges more than 32 lists.
SALT_BUCKET_COUNTS = (1024, 32)


def _row_number(keys: Order, order: Order) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def top_k(rows: DataFrame, keys: Sequence[str], order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    The limit is applied within each partition before the final shuffle, so a hot group shuffles at
    most ``limit`` rows per task.
    """
    if limit > GROUP_LIMIT_THRESHOLD:
        # Integer and string columns are deterministic across task retries; float sums and arrays may not be.
        stable_cols = [
            quoted(field.name)
            for field in rows.schema
            if isinstance(field.dataType, IntegralType | StringType)
        ]
        for num_buckets in SALT_BUCKET_COUNTS:
            salt = F.pmod(F.xxhash64(F.lit(0), *stable_cols), F.lit(num_buckets))
            ranked_df = rows.withColumn("_place", _row_number([*keys, salt], order))
            rows = ranked_df.where(f"_place <= {limit}").drop("_place")
    return rows.withColumn(RANK, _row_number(keys, order)).where(f"{RANK} <= {limit}")


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group. As in ``top_k``, the limit applies both before and after the shuffle."""
    return (
        rows.withColumn("_place", _row_number(list(map(quoted, keys)), order))
        .where("_place = 1")
        .drop("_place")
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    hot: bool = True,
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole input if ``keys`` is empty.

    The rows are range-partitioned by group and order, which splits large groups into consecutive,
    evenly sized slices. Each slice is numbered locally and offset by the row count of the preceding slices.
    Pass ``hot=False`` to use a plain window function if every group is known to fit in one task.
    """
    if not hot:
        return rows.withColumn(output_col, _row_number(keys, order).cast("long"))
    # Materialize because range boundaries are sampled, and both uses below must see the same boundaries.
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    ).withColumn("_piece", F.struct(*keys, "_slice"))
    slice_stats_df = partitioned_df.groupBy("_piece").agg(
        F.expr("count(*) AS _rows"), F.expr("max(_serial) AS _last")
    )
    cumulative_window = Window.partitionBy(
        *(f"_piece.{quoted(key)}" for key in keys)
    ).orderBy("_piece._slice")
    offsets_df = slice_stats_df.select(
        "_piece",
        (F.sum("_rows").over(cumulative_window) - F.col("_last")).alias("_shift"),
    )
    # Without keys there is only one offset per shuffle partition, so the offsets are safe to broadcast.
    joined_df = partitioned_df.join(
        offsets_df if keys else F.broadcast(offsets_df), "_piece"
    )
    return joined_df.withColumn(output_col, F.expr("_serial + _shift")).drop(
        "_piece", "_slice", "_serial", "_shift"
    )


def with_next_value(
    rows: DataFrame, keys: Sequence[str], column: str, output_col: str, hot: bool = True
) -> DataFrame:
    """Add the next greater value of ``column`` within the row's group, or null for the greatest.

    ``keys`` must not be null, and ``column`` must be unique within a group.
    """
    if not hot:
        return rows.withColumn(
            output_col, F.lead(column).over(Window.partitionBy(*keys).orderBy(column))
        )
    numbered_df = number_rows(rows.select(*keys, column), keys, [column], "_place")
    next_values_df = numbered_df.select(
        *keys, F.expr("_place - 1 AS _place"), F.col(column).alias(output_col)
    )
    return rows.join(
        numbered_df.join(next_values_df, [*keys, "_place"]).drop("_place"),
        [*keys, column],
        "left",
    )


def with_batch_columns(
    rows: DataFrame, batch_size: int, rank_col: str = RANK
) -> DataFrame:
    """Add 0-based ``batch_no`` and ``batch_pos`` columns derived from the 1-based ``rank_col``.

    Every batch but the last is full, and a partial last batch is kept.
    """
    if batch_size <= 0:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    batch_no = f"CAST(({rank_col} - 1) DIV {batch_size} AS {rows.schema[rank_col].dataType.simpleString()})"
    return rows.selectExpr(
        "*",
        f"{batch_no} AS batch_no",
        f"int(({rank_col} - 1) % {batch_size}) AS batch_pos",
    )


def split_into_batches(rows: DataFrame, batch_size: int, order: Order) -> DataFrame:
    """Split a result of any size into consecutive batches; see ``with_batch_columns``."""
    return with_batch_columns(
        number_rows(rows, [], order, "_place"), batch_size, "_place"
    ).drop("_place")


def sort_by(
    rows: DataFrame, column: str, descending: bool = False, limit: int = 0
) -> DataFrame:
    """Rank rows by one column and keep the first ``limit`` (0 keeps all).

    Nulls and NaN sort last in both directions, and ties are broken by ascending row ID.
    """
    require_columns([column, ROW_ID], rows.columns)
    sort_key = F.expr(quoted(column))
    if isinstance(rows.schema[column].dataType, FloatType | DoubleType):
        sort_key = F.nanvl(sort_key, F.lit(None))
    order = [
        sort_key.desc_nulls_last() if descending else sort_key.asc_nulls_last(),
        ROW_ID,
    ]
    return (
        top_k(rows, [], order, limit)
        if limit > 0
        else number_rows(rows, [], order, RANK)
    )
