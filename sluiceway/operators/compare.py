"""Row comparison, including map and variant columns that Spark cannot compare natively."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from sluiceway.functions.sql import sql_lambda, quote, struct


def to_comparable(value: str, data_type: DataType) -> str:
    """Convert ``value`` to an expression that supports equality, ordering and grouping. Map entry order is ignored."""
    if _is_comparable(data_type):
        return value
    if isinstance(data_type, VariantType):
        return f"to_json({value})"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, {sql_lambda(lambda element: to_comparable(element, data_type.elementType))})"
    if isinstance(data_type, MapType):
        convert = sql_lambda(
            lambda _, map_value: to_comparable(map_value, data_type.valueType), 2
        )
        return f"sort_array(map_entries(transform_values({value}, {convert})))"
    return f"CASE WHEN {value} IS NOT NULL THEN {to_comparable_struct(data_type, f'{value}.')} END"


def to_comparable_struct(fields: Iterable[StructField], prefix: str = "") -> str:
    """Combine columns into one comparable struct, in which null equals null and NaN equals NaN."""
    return struct(
        {
            field.name: to_comparable(prefix + quote(field.name), field.dataType)
            for field in fields
        }
    )


def hash_columns(fields: Iterable[StructField]) -> str:
    """Build SQL that hashes column names and values, independent of column order."""
    row = to_comparable_struct(sorted(fields, key=lambda field: field.name))
    timestamp_options = "map('timestampFormat', 'y-M-d H:m:s.SSSSSS', 'timestampNTZFormat', 'y-M-d H:m:s.SSSSSS')"
    return f"xxhash64(to_json({row}, {timestamp_options}))"


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, regardless of column types."""
    if _is_comparable(rows.schema):
        return rows.distinct()
    with_dedup_key = rows.selectExpr(
        "*", f"{to_comparable_struct(rows.schema)} AS _content"
    )
    return with_dedup_key.dropDuplicates(["_content"]).drop("_content")


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
