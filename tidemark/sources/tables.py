"""File-backed source tables and the raw change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.functions.changelog import ENVELOPE_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet dataset per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_change_log(spark: SparkSession, folder: str, name: str = "change_log") -> DataFrame:
    """Raw change rows read with the fixed envelope schema.

    Giving the schema rather than inferring it pins the column types, so a
    file written by another connector version cannot change them unnoticed.
    """
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(folder, name))
