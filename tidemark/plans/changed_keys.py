"""Approximate numbers of changed records over any days, from small daily summaries.

A summary is a HyperLogLog sketch of the record ids that changed on one day in one
source table.  Sketches of several days can be merged, and a record that changed on
more than one of them counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.changelog import utc_day, valid_changes
from tidemark.sinks.warehouse import Warehouse

#: Sketches have two to this power registers, for a standard error of 0.7 %.
PRECISION = 14
SUMMARIES = "source_table string, sketch binary, day date"


def add_summaries(changes: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Add the changes to the summaries of their days; the other days aren't touched.

    A late change is merged into its day's summary, and one that is in it already
    changes nothing.
    """
    warehouse.create_if_absent(table, warehouse.spark.createDataFrame([], SUMMARIES), ["day"])
    valid = valid_changes(changes, require_commit_time=True)
    new = valid.groupBy("source_table", utc_day("source_ts_ms").alias("day")).agg(F.hll_sketch_agg("id", F.lit(PRECISION)).alias("sketch")).checkpoint()
    stored = warehouse.read(table).join(new.select("day").distinct(), "day", "left_semi")
    both = new.unionByName(stored).groupBy("source_table", "day").agg(F.hll_union_agg("sketch").alias("sketch"))
    warehouse.overwrite_partitions(table, both)


def changed_records(warehouse: Warehouse, table: str, periods: Sequence[int] = (7, 30)) -> DataFrame:
    """For each source table and day with changes, the records changed in the last days up to it, as ``records_<n>d``."""
    summaries = warehouse.read(table)
    back = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
    counted = summaries.select("source_table", F.col("day").alias("_day"), "sketch", back.alias("_back"))
    counted = counted.withColumn("day", F.date_add("_day", F.col("_back"))).join(summaries.select("source_table", "day"), ["source_table", "day"], "left_semi")
    merged = lambda days: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_back") < days, F.col("sketch")))).alias(f"records_{days}d")
    return counted.groupBy("source_table", "day").agg(*[merged(days) for days in periods])
