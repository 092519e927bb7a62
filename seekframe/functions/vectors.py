"""Vector validation, distances and decoding as column expressions."""

from __future__ import annotations

from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from seekframe.columns import quoted

Metric = Literal["l2", "cosine", "dot", "hamming"]

# Bytes per element for each little-endian IEEE 754 format supported for packed query vectors.
PACKED_WIDTHS = {"half": 2, "float": 4, "double": 8}


def resolve_metric(metric: str | None) -> Metric:
    """Validate and normalize a metric name. ``None`` defaults to ``l2``."""
    name = "l2" if metric is None else metric.lower()
    if name not in get_args(Metric):
        raise ValueError(f"metric must be one of {get_args(Metric)}, not {metric!r}")
    return name


def is_valid_vector(column: str, dimension: int, metric: Metric = "l2") -> Column:
    """Return a non-null boolean column indicating whether the vector is valid for ``metric``.

    A valid vector has ``dimension`` finite, non-null elements, and must be nonzero for ``cosine``. For
    ``hamming`` it must be a binary value of ``dimension`` bytes.
    """
    vector = quoted(column)
    if metric == "hamming":
        return F.expr(f"octet_length({vector}) <=> {dimension}")
    # Unlike higher-order functions, these checks support codegen. array_max treats NaN as the largest value, and
    # array_contains returns null if there is no match and an element is null.
    checks = [
        f"array_size({vector}) = {dimension}",
        f"array_max({vector}) < float('inf')",
        f"NOT array_contains({vector}, float('-inf'))",
    ]
    if metric == "cosine":
        checks.append(f"(array_max({vector}) > 0 OR array_min({vector}) < 0)")
    return F.expr(f"({' AND '.join(checks)}) <=> true")


def distance(left: str, right: str, metric: Metric = "l2") -> Column:
    """Compute the row-wise distance between two vector columns in double precision. Smaller is closer.

    ``l2`` is the squared Euclidean distance, ``dot`` 1 minus the dot product, ``cosine`` 1 minus
    the cosine similarity (null for a zero vector) and ``hamming`` the number of differing bits.
    """
    a, b = quoted(left), quoted(right)

    def sum_sql(term: str) -> str:
        return f"aggregate(zip_with({a}, {b}, (x, y) -> {term}), 0D, (so_far, part) -> so_far + part)"

    def byte_at_sql(column: str) -> str:
        return f"CAST(conv(hex(substring({column}, place, 1)), 16, 10) AS INT)"

    dot_product = sum_sql("double(x) * y")
    differing_bits = f"bit_count({byte_at_sql(a)} ^ {byte_at_sql(b)})"
    formulas = {
        "l2": sum_sql("(double(x) - y) * (double(x) - y)"),
        "dot": f"1 - {dot_product}",
        "cosine": f"1 - try_divide({dot_product}, sqrt({sum_sql('double(x) * x')}) * sqrt({sum_sql('double(y) * y')}))",
        "hamming": f"aggregate(sequence(1, octet_length({a})), 0D, (so_far, place) -> so_far + {differing_bits})",
    }
    return F.expr(formulas[resolve_metric(metric)])


def get_packing_error(packed: str, number_type: str, dimension: int) -> Column:
    """Return an error code if ``packed`` does not contain ``dimension`` values of ``number_type``, otherwise null."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {width}" for name, width in PACKED_WIDTHS.items()
    )
    width = f"CASE {quoted(number_type)} {when_clauses} END"
    return F.expr(
        f"""CASE WHEN {width} IS NULL THEN 'unsupported_type'
                 WHEN {quoted(packed)} IS NULL THEN 'missing_vector'
                 WHEN octet_length({quoted(packed)}) <> {dimension} * {width} THEN 'wrong_length' END"""
    )


def unpack_vector(packed: str, number_type: str) -> Column:
    """Decode a packed vector to the nearest float32 values. Return null for an unknown type or a truncated element."""
    return F.arrow_udf(_unpack_batch, ArrayType(FloatType()))(packed, number_type)


def _unpack_batch(packed: pa.Array, number_types: pa.Array) -> pa.Array:
    sizes = pc.binary_length(packed).fill_null(1).to_numpy()
    chunks = [pa.nulls(1, pa.list_(pa.float32()))]
    take_indices = np.zeros(len(packed), np.int64)
    for name, width in PACKED_WIDTHS.items():
        row_indices = np.flatnonzero(
            np.asarray(pc.equal(number_types, name).fill_null(False))
            & (sizes % width == 0)
        )
        offsets = np.append(0, np.cumsum(sizes[row_indices] // width)).astype(np.int32)
        with np.errstate(over="ignore", invalid="ignore"):
            values = np.frombuffer(
                packed.take(row_indices).buffers()[2], f"<f{width}", offsets[-1]
            ).astype(np.float32)
        take_indices[row_indices] = sum(map(len, chunks)) + np.arange(len(row_indices))
        chunks.append(pa.ListArray.from_arrays(offsets, values))
    return pa.concat_arrays(chunks).take(take_indices)
