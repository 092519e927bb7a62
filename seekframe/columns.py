"""Names of the columns added by the library, and helpers for rendering identifiers and values as SQL."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from seekframe.errors import SchemaError

ROW_ID = "row_id"
RANK = "rank"
DISTANCE = "_distance"
SCORE = "_score"
RELEVANCE = "_relevance_score"
REASON = "reason"

# Every stored record includes the version of the commit that wrote it and the change type.
VERSION = "_version"
CHANGE = "_change"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(encoded: bytes, data_type: DataType) -> str:
    """Build a Spark SQL literal of ``data_type`` from encoded text. Hex encoding makes any text safe to embed."""
    return f"CAST(CAST(X'{encoded.hex()}' AS STRING) AS {data_type.simpleString()})"


def sql_in_list(column: str, literals: Sequence[str] | Sequence[int]) -> str:
    """Build an ``IN`` predicate on ``column`` from a possibly empty list of SQL literals."""
    return (
        f"{quoted(column)} IN ({', '.join(map(str, literals))})"
        if literals
        else "false"
    )


def estimated_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates the in-memory size of the SQL expression ``expr``, in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        return f"({' + '.join(['8L', *(estimated_size_sql(f'{expr}.{quoted(f.name)}', f.dataType) for f in data_type)])})"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return estimated_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if not isinstance(data_type, ArrayType):
        return "8L"
    if isinstance(data_type.elementType, NumericType):
        element_bytes = 4 if data_type.elementType == FloatType() else 8
        return f"(16L + {element_bytes}L * coalesce(array_size({expr}), 0))"
    item_size_sql = estimated_size_sql("item", data_type.elementType)
    return f"coalesce(aggregate({expr}, 16L, (so_far, item) -> so_far + {item_size_sql}), 8L)"


def require_columns(required: Iterable[str], available: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any required column is missing. Matching is case-sensitive."""
    columns = list(available)
    missing = [name for name in required if name not in columns]
    if missing:
        raise SchemaError(f"no such columns: {missing}; the columns are {columns}")
