"""Native Spark expressions for estimating the in-memory size of decoded rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    size,
    unwrap_udt,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from foldwise.functions.sql_text import quote_identifier

# Each field and array element uses one slot; variable-length values also add their content size.
_SLOT_BYTES = 8
_VARIABLE_LENGTH_TYPES = (
    StringType,
    BinaryType,
    ArrayType,
    MapType,
    StructType,
    UserDefinedType,
)


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate each row's byte size in Spark's in-memory format, ignoring on-disk compression."""
    return _estimate_fields_bytes(
        [(col(quote_identifier(field.name)), field.dataType) for field in schema]
    )


def _estimate_fields_bytes(fields: list[tuple[Column, DataType]]) -> Column:
    total = lit(_SLOT_BYTES * len(fields)).cast("long")
    for value, dtype in fields:
        if isinstance(dtype, _VARIABLE_LENGTH_TYPES):
            total += when(value.isNull(), 0).otherwise(
                _estimate_content_bytes(value, dtype)
            )
    return total


def _estimate_content_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        return _estimate_fields_bytes(
            [(value[field.name], field.dataType) for field in dtype]
        )
    if isinstance(dtype, MapType):
        keys = (map_keys(value), ArrayType(dtype.keyType))
        return _estimate_fields_bytes(
            [keys, (map_values(value), ArrayType(dtype.valueType))]
        )
    if isinstance(dtype, UserDefinedType):
        return _estimate_content_bytes(unwrap_udt(value), dtype.sqlType())
    if not isinstance(dtype, ArrayType):
        return octet_length(value)
    if not isinstance(dtype.elementType, _VARIABLE_LENGTH_TYPES):
        return size(value).cast("long") * _SLOT_BYTES
    return aggregate(
        value,
        lit(0).cast("long"),
        lambda acc, element: acc
        + _estimate_fields_bytes([(element, dtype.elementType)]),
    )
