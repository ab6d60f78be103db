"""Lasting numbers in place of personal values, so that copies without them can still be joined.

A dictionary table gives every distinct value of a kind its number, once and for
good.  New values are numbered in random order, so a number tells nothing about its
value; only the dictionary, which has to be guarded like the values, leads back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import running_within_keys
from tidemark.session import ensure_checkpoint_dir
from tidemark.sinks.warehouse import Warehouse

DICTIONARY = "kind string, value string, number bigint, first_run int"


def add_values(values: DataFrame, warehouse: Warehouse, table: str, run: int) -> None:
    """Number the values (kind, value) that the dictionary doesn't know yet.

    Values are compared exactly.  NULLs get no number, and an empty text is a value
    like others.  Known values keep their numbers, so a repeated run adds nothing.
    """
    spark = warehouse.spark
    ensure_checkpoint_dir(spark)
    warehouse.create_if_absent(table, spark.createDataFrame([], DICTIONARY))
    known = warehouse.read(table)
    new = values.where("value IS NOT NULL").select("kind", "value").distinct().join(known, ["kind", "value"], "left_anti")
    # The random order has to be fixed before rows are counted in it.
    new = new.withColumns({"place": F.rand(), "one": F.lit(1).cast("long")}).checkpoint()
    counted = running_within_keys(new, ["kind"], ["place", "value"], {"before": ("sum", "one")})
    highest = known.groupBy("kind").agg(F.max("number").alias("highest"))  # one row a kind
    number = F.coalesce("highest", F.lit(0)) + F.coalesce("before", F.lit(0)) + 1
    numbered = counted.join(F.broadcast(highest), "kind", "left").withColumns({"number": number, "first_run": F.lit(run)})
    warehouse.append(table, numbered.checkpoint())


def with_numbers(rows: DataFrame, warehouse: Warehouse, table: str, kinds: Mapping[str, str]) -> DataFrame:
    """Replace columns by their values' numbers; ``kinds`` maps each column to its kind.  NULLs stay."""
    out = rows
    for column, kind in kinds.items():
        numbers = warehouse.read(table).where(F.col("kind") == kind).select(F.col("value").alias("_value"), F.col("number").alias("_number"))
        out = out.join(numbers, out[column] == F.col("_value"), "left").withColumn(column, F.col("_number")).drop("_value", "_number")
    return out
