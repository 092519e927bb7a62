"""Declared schemas with fixed-length vectors, and validation of incoming rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, Literal, get_args

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from seekframe.columns import REASON, quoted, require_columns
from seekframe.errors import SchemaError

BadVectorMode = Literal["error", "drop", "fill", "keep"]
RowInput = (
    DataFrame
    | pa.Table
    | pa.RecordBatch
    | Sequence[pa.RecordBatch]
    | Sequence[Mapping[str, Any]]
)

# Types for which value equality matches byte equality, so they are safe to use in Bloom filters and as literals.
KEY_TYPES = StringType | IntegralType

_DIMENSION_KEY = "dimension"


def vector_field(name: str, dimension: int, nullable: bool = True) -> StructField:
    """Create a float vector field. Spark has no fixed-length array type, so the dimension is stored as metadata."""
    return StructField(
        name, ArrayType(FloatType()), nullable, {_DIMENSION_KEY: dimension}
    )


def vector_dimensions(schema: StructType) -> dict[str, int]:
    """Return the declared dimension of each vector column."""
    return {
        field.name: field.metadata[_DIMENSION_KEY]
        for field in schema
        if _DIMENSION_KEY in field.metadata
    }


def _has_wrong_length(name: str, dimension: int) -> Column:
    return F.expr(f"coalesce(array_size({quoted(name)}) <> {dimension}, false)")


def has_bad_vector(schema: StructType) -> Column:
    """Return a predicate matching rows where any vector has the wrong length. Null vectors are considered valid."""
    checks = [
        _has_wrong_length(name, dimension)
        for name, dimension in vector_dimensions(schema).items()
    ]
    return F.array_contains(F.array(F.lit(False), *checks), True)


def handle_bad_vectors(
    rows: DataFrame,
    schema: StructType,
    mode: BadVectorMode = "error",
    fill_value: float = 0.0,
) -> DataFrame:
    """Handle vectors of the wrong length according to ``mode``.

    ``error`` fails the job, ``drop`` removes the row, ``fill`` replaces the whole vector with
    ``fill_value`` repeated, and ``keep`` leaves it unchanged, for copying a table as is.
    """
    if mode not in get_args(BadVectorMode):
        raise ValueError(
            f"on_bad_vectors must be one of {get_args(BadVectorMode)}, not {mode!r}"
        )
    if mode == "keep":
        return rows
    if mode == "drop":
        return rows.where(~has_bad_vector(schema))
    vector_exprs = {}
    for name, dimension in vector_dimensions(schema).items():
        if mode == "fill":
            fallback = F.array_repeat(F.lit(fill_value).cast("float"), dimension)
        else:
            fallback = F.raise_error(f"{name} must have {dimension} elements")
        vector_exprs[name] = F.when(
            _has_wrong_length(name, dimension), fallback
        ).otherwise(F.expr(quoted(name)))
    return rows.withColumns(vector_exprs) if vector_exprs else rows


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of ``rows`` to match ``schema``.

    Unknown columns and missing required columns raise immediately. Missing optional columns are
    filled with nulls, and a null in a required column fails the job.
    """
    input_columns = rows.columns
    require_columns(input_columns, schema.names)
    require_columns(
        [field.name for field in schema if not field.nullable], input_columns
    )
    null_exprs = [
        f"NULL AS {quoted(name)}" for name in schema.names if name not in input_columns
    ]
    return enforce_not_null(
        rows.selectExpr("*", *null_exprs).selectExpr(*schema_cast_exprs(schema)), schema
    )


def schema_cast_exprs(schema: StructType) -> list[str]:
    """Return SQL expressions that cast each column of ``schema`` to its declared type."""
    return [
        f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
        for f in schema
    ]


def enforce_not_null(rows: DataFrame, schema: StructType) -> DataFrame:
    """Fail the job if a non-nullable column of ``schema`` contains a null."""
    required = [field.name for field in schema if not field.nullable]
    null_checks = {
        name: F.coalesce(quoted(name), F.raise_error(f"{name} may not be null"))
        for name in required
    }
    return rows.withColumns(null_checks) if null_checks else rows


def split_rejects(
    rows: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into rows that are valid for ``schema`` and rejected rows with a ``reason`` column.

    ``required`` lists additional columns that must be non-null even though the schema allows nulls.
    """
    non_nullable = [
        field.name
        for field in schema
        if not field.nullable and field.name in rows.columns
    ]
    reject_reasons = [
        F.when(F.isnull(quoted(name)), f"{name} is null")
        for name in [*non_nullable, *required]
    ]
    reject_reasons += [
        F.when(
            _has_wrong_length(name, dimension),
            f"{name} does not have {dimension} elements",
        )
        for name, dimension in vector_dimensions(schema).items()
    ]
    flagged_df = rows.withColumn(
        REASON, F.coalesce(*reject_reasons, F.expr("CAST(NULL AS STRING)"))
    )
    return flagged_df.where(f"{REASON} IS NULL").drop(REASON), flagged_df.where(
        f"{REASON} IS NOT NULL"
    )


def to_dataframe(spark: SparkSession, data: RowInput, schema: StructType) -> DataFrame:
    """Convert an Arrow table, Arrow record batches or row dictionaries to a DataFrame. A DataFrame is returned as is.

    Arrow types that Spark does not support, such as unsigned integers, are cast to the declared types. In a row
    dictionary, a scalar may be wrapped in a single-element list.
    """
    if isinstance(data, DataFrame):
        return data
    if isinstance(data, pa.Table | pa.RecordBatch):
        table = pa.table(data)
    elif data and isinstance(data[0], pa.RecordBatch):
        table = pa.Table.from_batches(data)
    else:
        row_schema = _nullable_subschema(
            schema, sorted({name for row in data for name in row}) or schema.names
        )
        rows = [
            {name: _unwrap(value, schema[name]) for name, value in row.items()}
            for row in data
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(row_schema))
    input_schema = _nullable_subschema(schema, table.column_names)
    return spark.createDataFrame(
        table.cast(to_arrow_schema(input_schema)), input_schema
    )


def _nullable_subschema(schema: StructType, names: Sequence[str]) -> StructType:
    require_columns(names, schema.names)
    return StructType([schema[name] for name in names]).toNullable()


def _unwrap(value: Any, field: StructField) -> Any:
    if isinstance(field.dataType, ArrayType) or not isinstance(value, list):
        return value
    if len(value) != 1:
        raise SchemaError(f"{field.name} takes one value, not {len(value)}")
    return value[0]
