"""Snapshot copies of source tables.

``load_snapshot`` is one table's snapshot frame: a (split) read, the excluded
columns removed and the zero log position appended; it is a single narrow
stage with no shuffle.  ``snapshot_tables`` copies every enabled table in run
order, replacing each destination whole, and records each finished copy in a
journal so that a rerun with the same run id resumes after the last finished
table instead of starting over.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.changelog import utc_day
from tidemark.operators.projection import exclude_columns, stamp_snapshot_position
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.settings import TableSettings

log = logging.getLogger(__name__)

JOURNAL = "snapshot_journal"
JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def load_snapshot(source, settings: TableSettings, with_split_id: bool = False) -> DataFrame:
    """One table's snapshot rows.

    With a split column and count the table is read in that many key ranges;
    every row is returned once, NULL keys included.  The split column may
    itself be excluded.
    """
    if settings.split:
        df = source.scan(settings.split_column, settings.split_count, with_split_id=with_split_id, min_width=settings.min_split_width)
    else:
        df = source.scan(with_split_id=with_split_id)
    df = exclude_columns(df, settings.exclude_columns)
    return stamp_snapshot_position(df)


def partition_column(schema: T.StructType, settings: TableSettings) -> str | None:
    """Column whose UTC day partitions the destination, if any.

    An explicit partition key wins; otherwise a date or timestamp column named
    exactly ``created`` that survived exclusion.
    """
    if settings.partition_key:
        names = {f.name.lower(): f.name for f in schema.fields}
        name = names.get(settings.partition_key.lower())
        if name is None:
            raise KeyError(f"partition key {settings.partition_key!r} is not a column of {settings.table_name}")
        return name
    for f in schema.fields:
        if f.name == "created" and isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            return f.name
    return None


def day_of(df: DataFrame, column: str) -> F.Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return F.col(column)
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(F.col(column))
    return utc_day(column)


def with_partition_day(df: DataFrame, settings: TableSettings) -> tuple[DataFrame, str | None, str | None]:
    """Add the day column that partitions the destination.

    Rows are rebalanced on the day so each day is written as a few files,
    while adaptive execution still splits a day that holds many rows.
    """
    column = partition_column(df.schema, settings)
    if column is None:
        return df, None, None
    day = f"{column}_day"
    return df.withColumn(day, day_of(df, column)).hint("rebalance", day), column, day


class Journal:
    """Which destinations a run has finished, kept as a catalog table."""

    def __init__(self, warehouse: Warehouse, table: str = JOURNAL):
        self.warehouse = warehouse
        self.table = table
        spark = warehouse.spark
        warehouse.create_if_absent(table, spark.createDataFrame([], JOURNAL_SCHEMA))

    def finished(self, run_id: str) -> set[str]:
        rows = self.warehouse.read(self.table).where(F.col("run_id") == run_id).select("destination").collect()
        return {r[0] for r in rows}

    def mark(self, run_id: str, destination: str) -> None:
        spark = self.warehouse.spark
        row = spark.createDataFrame([(run_id, destination, dt.datetime.now(dt.timezone.utc))], JOURNAL_SCHEMA)
        self.warehouse.append(self.table, row)


def snapshot_tables(
    settings: Sequence[TableSettings],
    source_for: Callable[[str], object],
    warehouse: Warehouse,
    run_id: str | None = None,
) -> list[dict]:
    """Copy every enabled table, in run order, to ``<table><suffix>``.

    Each destination is replaced whole, so a rerun adds no duplicates.  The
    first failure stops the run: earlier destinations stay replaced, later
    ones are untouched, and the failing one keeps its previous rows.  With a
    ``run_id``, destinations already finished under that id are skipped.
    """
    journal = Journal(warehouse) if run_id else None
    done = journal.finished(run_id) if journal else set()
    copied = []
    for s in sorted((s for s in settings if s.enabled), key=lambda s: s.run_order):
        if s.destination in done:
            log.info("skipping %s: already copied in run %s", s.destination, run_id)
        else:
            df = load_snapshot(source_for(s.table_name), s)
            df, column, day = with_partition_day(df, s)
            warehouse.replace(s.destination, df, [day] if day else None)
            if journal:
                journal.mark(run_id, s.destination)
        copied.append({"destination": s.destination, "settings": s})
    return copied


def copy_with_report(settings: Sequence[TableSettings], source_for: Callable[[str], object], warehouse: Warehouse) -> DataFrame:
    """Run ``snapshot_tables`` and report each enabled table instead of raising.

    Columns: table_name, status (``replaced``; ``failed`` for the table that stopped
    the run; ``untouched`` after it), rows and id_sum of the destination as it
    is now (NULL without one), and the error of the failed table.
    """
    spark, run_id, error = warehouse.spark, uuid.uuid4().hex, None
    try:
        snapshot_tables(settings, source_for, warehouse, run_id=run_id)
    except Exception as e:
        log.exception("snapshot copy stopped")
        error = str(e).splitlines()[0] if str(e) else type(e).__name__
    done = Journal(warehouse).finished(run_id)
    out, failed = None, False
    for s in sorted((s for s in settings if s.enabled), key=lambda s: s.run_order):
        status = "replaced" if s.destination in done else "untouched" if failed else "failed"
        message = f"{s.table_name}: {error}" if status == "failed" else None
        failed = failed or status == "failed"
        if warehouse.exists(s.destination):
            id_sum = F.sum(F.col("id").cast("decimal(38,0)")).cast("decimal(38,0)")
            found = warehouse.read(s.destination).agg(F.count(F.lit(1)).alias("rows"), id_sum.alias("id_sum"))
        else:
            found = spark.range(1).select(F.lit(None).cast("long").alias("rows"), F.lit(None).cast("decimal(38,0)").alias("id_sum"))
        row = found.select(F.lit(s.table_name).alias("table_name"), F.lit(status).alias("status"), "rows", "id_sum", F.lit(message).cast("string").alias("error"))
        out = row if out is None else out.unionByName(row)
    return out


def export_snapshots(settings: Sequence[TableSettings], source_for: Callable[[str], object], warehouse: Warehouse) -> DataFrame:
    """Write each enabled table's snapshot as plain files and compare them with it.

    The warehouse's format and writer options apply, and each destination is
    replaced whole.  Columns: destination, rows and id_sum of the files as read
    back, and changed_rows, the snapshot rows that they don't hold with every
    value equal (0 if the format keeps all values).
    """
    out = None
    for s in sorted((s for s in settings if s.enabled), key=lambda s: s.run_order):
        snapshot = load_snapshot(source_for(s.table_name), s)
        warehouse.replace(s.destination, snapshot)
        stored = warehouse.read(s.destination)
        id_sum = F.sum(F.col("id").cast("decimal(38,0)")).cast("decimal(38,0)")
        found = stored.agg(F.count(F.lit(1)).alias("rows"), id_sum.alias("id_sum"))
        changed = snapshot.exceptAll(stored.select(*snapshot.columns)).agg(F.count(F.lit(1)).alias("changed_rows"))
        row = found.crossJoin(changed).select(F.lit(s.destination).alias("destination"), "rows", "id_sum", "changed_rows")
        out = row if out is None else out.unionByName(row)
    return out


def destination_summary(warehouse: Warehouse, settings: Sequence[TableSettings]) -> DataFrame:
    """Rows, stored columns, exact id sum and partition column per destination."""
    frames = []
    for s in sorted((s for s in settings if s.enabled), key=lambda s: s.run_order):
        df = warehouse.read(s.destination)
        column = partition_column(df.schema, s)
        day = f"{column}_day" if column else None
        columns = len([c for c in df.columns if c != day])
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum(F.col("id").cast("decimal(38,0)")).cast("decimal(38,0)").alias("id_sum"),
            ).select(
                F.lit(s.destination).alias("destination"),
                "rows",
                F.lit(columns).cast("int").alias("columns"),
                "id_sum",
                F.lit(column).cast("string").alias("partition_column"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
