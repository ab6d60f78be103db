"""Typed access to the JSON row images of change events.

Images encode datetimes as epoch microseconds, dates as epoch days and
decimals as text; every other value is a plain JSON number or string.  Given
the Spark schema of the source table, ``typed_image`` parses an image once
with ``from_json`` and converts each field back to the table's column type,
so images can be compared with, or merged into, the table's own rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIME_TYPES = (T.TimestampType, T.TimestampNTZType)


def _carrier_type(dtype: T.DataType) -> T.DataType:
    """JSON-side type of a column: how its value is written in an image."""
    if isinstance(dtype, _TIME_TYPES):
        return T.LongType()
    if isinstance(dtype, T.DateType):
        return T.IntegerType()
    if isinstance(dtype, T.DecimalType):
        return T.StringType()
    return dtype


def image_schema(table_schema: T.StructType, columns: Iterable[str] | None = None) -> T.StructType:
    """Schema to parse an image with, for the chosen columns of a table."""
    wanted = None if columns is None else set(columns)
    return T.StructType(
        [
            T.StructField(f.name, _carrier_type(f.dataType))
            for f in table_schema.fields
            if wanted is None or f.name in wanted
        ]
    )


def _convert(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(value)
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_micros(value).cast(T.TimestampNTZType())
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(value)
    if isinstance(dtype, T.DecimalType):
        return value.try_cast(dtype)
    return value


def typed_image(
    text: Column | str, table_schema: T.StructType, columns: Iterable[str] | None = None
) -> Column:
    """Struct of the table's columns read from a JSON image.

    Missing fields and fields of the wrong JSON type are NULL; fields that the
    table lacks are ignored.  A NULL or malformed image gives a NULL struct.
    """
    col = F.col(text) if isinstance(text, str) else text
    schema = image_schema(table_schema, columns)
    types = {f.name: f.dataType for f in table_schema.fields}
    parsed = F.from_json(col, schema)
    fields = [_convert(parsed[f.name], types[f.name]).alias(f.name) for f in schema.fields]
    return F.when(parsed.isNotNull(), F.struct(*fields))


def image_fields(text: Column | str) -> Column:
    """Top-level field names of a JSON object image, NULL if it is not one."""
    col = F.col(text) if isinstance(text, str) else text
    return F.json_object_keys(col)


def image_values(text: Column | str) -> Column:
    """Map from field name to the field's JSON value text.

    Strings come back unquoted and nested values as JSON text; a JSON null is
    a NULL map value, distinct from a missing field.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, "map<string,string>")
