"""Strict parsing of JSON row dictionaries, in which every value is a list, including scalars.

An example row is ``{"id": ["a"], "vector": [0.5, 1]}``. Spark's JSON reader is lenient: it coerces
numbers to strings, skips unknown fields and ignores trailing content. This module adds the missing
validation using built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from seekframe.columns import REASON, quoted
from seekframe.errors import SchemaError

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_VALUE_KEY = "maximum"

# The smallest Spark type that can hold an unsigned integer of each bit width.
_UNSIGNED_TYPES = {
    8: ShortType(),
    16: IntegerType(),
    32: LongType(),
    64: DecimalType(20, 0),
}

# Matches a single object whose values are all flat lists, with no trailing content. The JSON reader checks the rest.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_MEMBER = (
    rf'{_SPACE}{_STRING}{_SPACE}:{_SPACE}\[(?:[^"\[\]{{}}]++|{_STRING})*+\]{_SPACE}'
)
_OBJECT_OF_LISTS = rf"\A{_SPACE}\{{(?:{_MEMBER},?)*+{_SPACE}\}}{_SPACE}\z"

# The required JSON literal format for each type.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_INTEGER = r"-?\d++"
_NUMBER = r"-?\d[\d.eE+-]*+"


def unsigned_field(name: str, bits: int, nullable: bool = True) -> StructField:
    """Build an unsigned integer field. Spark has no such type, so use a wider one with the maximum as metadata."""
    return StructField(
        name, _UNSIGNED_TYPES[bits], nullable, {_MAX_VALUE_KEY: str(2**bits - 1)}
    )


def parse_row_dictionaries(
    df: DataFrame, payload_col: str, schema: StructType
) -> DataFrame:
    """Parse ``payload_col`` into the fields of ``schema`` and add a ``reason`` column, which is null for valid rows.

    A valid payload is a single JSON object with exactly the schema's fields, each once and in any order.
    A scalar is a one-element list containing a value of its type, or null if the field is nullable. A
    vector is a list of numbers of any length. No type coercion is applied.
    """
    # Parse vectors directly. Keep scalars as the raw JSON text of their list so that the format can be validated.
    raw_schema = StructType(
        [
            StructField(
                f.name,
                f.dataType if isinstance(f.dataType, ArrayType) else StringType(),
            )
            for f in schema
        ]
    )
    parsed_df = df.select(
        "*",
        F.regexp_like(payload_col, F.lit(_OBJECT_OF_LISTS)).alias("_flat"),
        F.json_object_keys(payload_col).alias("_names"),
        F.lit(schema.names).alias("_declared"),
        F.from_json(payload_col, raw_schema, _STRICT_JSON_OPTIONS).alias("_fields"),
    )
    typed_df = parsed_df.withColumns({field.name: _value(field) for field in schema})
    structure_error = F.expr(
        f"""CASE WHEN {quoted(payload_col)} IS NULL THEN 'no payload'
                 WHEN _names IS NULL THEN 'not a JSON object'
                 WHEN size(array_except(_names, _declared)) > 0
                     THEN concat('unknown field ', array_except(_names, _declared)[0])
                 WHEN size(array_except(_declared, _names)) > 0
                     THEN concat('missing field ', array_except(_declared, _names)[0])
                 WHEN size(_names) > size(_declared) THEN 'repeated field'
                 WHEN NOT _flat THEN 'not a single object of lists' END"""
    )
    value_errors = [
        F.when(~F.coalesce(_is_valid_field(f), F.lit(False)), f"bad value in {f.name}")
        for f in schema
    ]
    validated_df = typed_df.withColumn(
        REASON, F.coalesce(structure_error, *value_errors)
    )
    return validated_df.drop("_flat", "_names", "_declared", "_fields")


def _get_value_pattern(data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            return _STRING
        case BooleanType():
            return "true|false"
        case IntegralType() | DecimalType(scale=0):
            return _INTEGER
        case FractionalType():
            return _NUMBER
        case DateType():
            return f'"{_DATE}"'
        case TimestampNTZType() | TimestampType():
            return f'"{_DATE}T{_TIME}"'
    raise SchemaError(f"row dictionaries cannot hold {data_type.simpleString()}")


def _is_list_of(text: Column, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(rf"\A\[{_SPACE}(?:{pattern}){_SPACE}\]\z"))


def _value(field: StructField) -> Column:
    """Return the field's parsed value, or null if the input is null or invalid for the field's type."""
    raw = F.expr(f"_fields.{quoted(field.name)}")
    if isinstance(field.dataType, ArrayType):
        return raw
    text = F.get(F.from_json(raw, "array<string>", _STRICT_JSON_OPTIONS), 0)
    is_binary = field.dataType == BinaryType()
    value = (
        F.try_to_binary(text, F.lit("base64"))
        if is_binary
        else text.try_cast(field.dataType)
    )
    return F.when(_is_list_of(raw, _get_value_pattern(field.dataType)), value)


def _is_valid_field(field: StructField) -> Column:
    name = quoted(field.name)
    if isinstance(field.dataType, ArrayType):
        return F.expr(f"forall({name}, element -> element IS NOT NULL)")
    if _MAX_VALUE_KEY in field.metadata:
        has_valid_value = F.expr(
            f"{name} BETWEEN 0 AND {field.metadata[_MAX_VALUE_KEY]}"
        )
    else:
        has_valid_value = F.expr(f"{name} IS NOT NULL")
    return (
        has_valid_value | _is_list_of(F.expr(f"_fields.{name}"), "null")
        if field.nullable
        else has_valid_value
    )
