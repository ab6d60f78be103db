"""Upkeep of day-partitioned change tables: retention and compaction of files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.changelog import EVENT_KEY, with_event_columns
from tidemark.plans.changelog_tables import INGEST_DAY, in_days
from tidemark.sinks.warehouse import Warehouse

#: A partition may have one file for each whole unit of this size, and one more.
FILE_BYTES = 128 << 20


def drop_old_days(warehouse: Warehouse, names: Sequence[str], run_day: dt.date, retention_days: int) -> DataFrame:
    """Drop the partitions of days more than ``retention_days`` before ``run_day``.

    Whole partitions go, and no kept one is read or written.  A partition without a
    day stays.  Returns, for each table that had partitions: changelog_table,
    days_kept, days_dropped, events_kept and oldest_day.
    """
    spark = warehouse.spark
    first_kept = run_day - dt.timedelta(days=retention_days)
    out = spark.createDataFrame([], "changelog_table string, days_kept bigint, days_dropped bigint, events_kept bigint, oldest_day date")
    for name in names:
        before = warehouse.partitions(name)
        old = [p for p in before if p[INGEST_DAY] is not None and dt.date.fromisoformat(p[INGEST_DAY]) < first_kept]
        warehouse.drop_partitions(name, old)
        if before:
            days = warehouse.read(name).groupBy(INGEST_DAY).agg(F.count(F.lit(1)).alias("events"))
            out = out.unionByName(days.agg(
                F.lit(name).alias("changelog_table"),
                F.count(F.lit(1)).alias("days_kept"),
                F.lit(len(old)).cast("long").alias("days_dropped"),
                F.coalesce(F.sum("events"), F.lit(0)).alias("events_kept"),
                F.min(INGEST_DAY).alias("oldest_day"),
            ))
    return out


def files_per_day(warehouse: Warehouse, name: str) -> DataFrame:
    """(ingest_day, events, files, bytes) of a change table's partitions."""
    files = warehouse.read(name).groupBy(INGEST_DAY, "_metadata.file_path").agg(F.count(F.lit(1)).alias("events"), F.first("_metadata.file_size").alias("bytes"))
    return files.groupBy(INGEST_DAY).agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def compact_files(warehouse: Warehouse, name: str) -> list[dt.date | None]:
    """Rewrite the days of a change table that have too many files; those days.

    The new files are written next to the table and complete before the catalog
    is told to read a day from them, one day at a time.  So readers see each event
    once, and a stop midway leaves every day either as it was or compacted.  The
    files read before stay where they were, for readers that still use them.
    """
    many = files_per_day(warehouse, name).where(F.col("files") > F.floor(F.col("bytes") / FILE_BYTES) + 1).collect()  # bounded by the calendar
    if not many:
        return []
    days = [r[INGEST_DAY] for r in many]
    # Files of twice the unit, since larger files also compress better and so get smaller.
    parts = {str(r[INGEST_DAY]): max(1, r["bytes"] // (2 * FILE_BYTES)) for r in many}
    wanted = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.coalesce(F.col(INGEST_DAY).cast("string"), F.lit("None"))]
    rows = in_days(warehouse.read(name), INGEST_DAY, days)
    part = F.pmod(F.xxhash64(*[F.col(c) for c in EVENT_KEY]), wanted)
    dealt = with_event_columns(rows).withColumn("_part", part).repartition(sum(parts.values()), INGEST_DAY, "_part").select(*rows.columns)
    warehouse.move_partitions(name, dealt, INGEST_DAY, days)
    return days
