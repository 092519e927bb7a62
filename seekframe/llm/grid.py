"""Quantize embeddings to an integer grid, so that sums are exact and reproducible on any cluster."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.functions.arrays import as_matrix
from seekframe.llm.batches import Columns, with_computed_columns
from seekframe.llm.ragged import Ragged

# Quantization scale (steps per unit) and zero point.
GRID_STEPS, GRID_ZERO = 1024, 100_000
# Upper bound on an entry's magnitude in steps, so that the difference of any two fits in a long.
_MAX_STEPS = 2.0**62


def _quantize_vectors(vectors: Ragged) -> Columns:
    in_range = abs(vectors.values) < _MAX_STEPS / GRID_STEPS
    quantized = np.floor(
        GRID_STEPS * np.where(in_range, vectors.values, 0).astype(np.float64)
    ).astype(np.int64)
    is_valid = np.repeat(vectors.sums(~in_range) == 0, vectors.lengths)
    return {
        "point": Ragged(quantized + GRID_ZERO, vectors.offsets)
        .where(is_valid)
        .to_lists()
    }


def with_grid_point(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Add the quantized vector as ``point``.

    The point is empty if the vector is null or has a null, non-finite or out-of-range entry.
    """
    return with_computed_columns(
        rows, F.col(column), "point array<long>", lambda: _quantize_vectors
    )


def _sum_32bit_halves(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-dimension sums for each batch, summing the upper and lower 32 bits separately to avoid overflow."""
    for batch in batches:
        points = as_matrix(batch["point"], width)
        partial_sums = {
            "upper": (points >> 32).sum(axis=0),
            "lower": (points & 0xFFFFFFFF).sum(axis=0),
        }
        yield pa.record_batch({"place": np.arange(width), **partial_sums})


def compute_exact_sums(points: DataFrame, width: int) -> list[int]:
    """Return the exact per-dimension sums of the ``point`` column. Every point must have ``width`` dimensions."""
    if not width:
        return []
    partials_df = points.select("point").mapInArrow(
        partial(_sum_32bit_halves, width), "place long, upper long, lower long"
    )
    sums_df = partials_df.groupBy("place").agg(
        F.expr(f"sum(CAST(upper AS DECIMAL(19, 0)) * {1 << 32}BD + lower)")
    )
    return [int(total) for _, total in sorted(sums_df.collect())]


def _compute_deviations(count: int, sums: list[int], points: Ragged) -> Columns:
    means, remainders = (
        np.array([divmod(total, count) for total in sums], np.int64).reshape(-1, 2).T
    )
    centered = points.values.reshape(len(points), len(sums)) - means
    # Integer arithmetic is exact modulo 2 ** 64; the floating-point estimate detects overflow.
    wrapped = (
        np.square((count * centered - remainders).view(np.uint64))
        .sum(axis=1)
        .view(np.int64)
    )
    estimate = np.square(float(count) * centered - remainders).sum(axis=1)
    return {
        "deviation": pa.array(wrapped, mask=(estimate > 1.5 * 2**63) | (wrapped < 0))
    }


def with_deviation(points: DataFrame, count: int, sums: list[int]) -> DataFrame:
    """Add ``deviation``, the exact sum of ``(count * point - sums) ** 2`` over dimensions, or null on long overflow."""
    return with_computed_columns(
        points,
        F.col("point"),
        "deviation long",
        lambda: partial(_compute_deviations, count, sums),
    )
