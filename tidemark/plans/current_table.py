"""Current tables kept up to date from the change log, one batch after the other.

A table holds, besides its own columns, the log position of the last change
applied to each record, and a record's deletion stays in it as a row without
values.  So a change that arrives late, or twice, is recognised as old and
changes nothing.  The high-water mark says up to which arrival time changes
have been applied.

Records are dealt by a hash of their id to slices, the table's partitions, and
within a slice to buckets.  A batch reads only the slices of its own records and
rewrites only those in which a record changes.  Joins on the id use the buckets,
so the table's rows are never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.changelog import LOG_POSITION
from tidemark.functions.images import typed_image
from tidemark.operators.state import last_placed_changes
from tidemark.sinks.warehouse import Warehouse

DELETED = "deleted"
SLICE = "slice"
#: Slices and buckets of a new table; a file holds about rows / SLICES / BUCKETS records.
SLICES, BUCKETS = 16, 4
_BOOKKEEPING = "source_file string, source_pos bigint, source_row bigint, deleted boolean"


def _mark_table(table: str) -> str:
    return f"{table}__mark"


def _slice(slices: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")


def without_changes(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with the bookkeeping columns of a record that has no change yet."""
    types = dict(x.split() for x in _BOOKKEEPING.split(", "))
    return snapshot.withColumns({name: F.lit(False if name == DELETED else None).cast(kind) for name, kind in types.items()})


def later_changes(current: DataFrame, last: DataFrame) -> DataFrame:
    """The changes in ``last`` (see ``last_placed_changes``) that come after the one applied to their record before.

    Columns: id, ``new``, the record's row as it is afterwards, and ``old``, its row
    in ``current`` (NULL if there is none); both with bookkeeping columns.
    """
    names = [c for c in current.columns if c not in (SLICE, *LOG_POSITION, DELETED)]
    image = typed_image("after", current.select(*names).schema)
    deleted = F.col("op") == "d"
    values = [(F.col("id") if c == "id" else F.when(~deleted, image[c])).alias(c) for c in names]
    new = last.select("id", F.struct(*values, *LOG_POSITION, deleted.alias(DELETED)).alias("new"))
    old = current.select(F.col("id").alias("_id"), F.struct(*names, *LOG_POSITION, DELETED).alias("old"))
    at = lambda row: F.struct(*[F.col(f"{row}.{c}").alias(c) for c in LOG_POSITION])
    joined = new.join(old, new["id"] == old["_id"], "left").drop("_id")
    return joined.where(F.col("old").isNull() | (at("new") > at("old")))  # NULLs come first, so any change is after none


def with_changes(current: DataFrame, later: DataFrame) -> DataFrame:
    """Rows of ``current`` after the later changes."""
    new = later.select(F.col("id").alias("_id"), "new")
    joined = current.join(new, current["id"] == new["_id"], "full_outer")
    return joined.select(*[F.when(F.col("_id").isNotNull(), F.col("new")[c]).otherwise(F.col(c)).alias(c) for c in current.columns if c != SLICE])


def start_current_table(
    snapshot: DataFrame, changes: DataFrame, source_table: str, warehouse: Warehouse, table: str, mark: dt.datetime, slices: int = SLICES, buckets: int = BUCKETS
) -> None:
    """Create the current table from a snapshot and the changes that arrived up to the mark."""
    rows = without_changes(snapshot)
    last = last_placed_changes(changes.where(F.col("ts_ms") <= F.lit(mark)), source_table)
    placed = with_changes(rows, later_changes(rows, last)).withColumn(SLICE, _slice(slices))
    # One task, and so one file, for each bucket of a slice.
    dealt = placed.repartition(slices * buckets, SLICE, F.pmod(F.hash("id"), F.lit(buckets)))
    warehouse.replace(table, dealt, [SLICE], (buckets, "id"))
    _keep_mark(warehouse, table, mark, slices)


def _keep_mark(warehouse: Warehouse, table: str, mark: dt.datetime, slices: int) -> None:
    warehouse.replace(_mark_table(table), warehouse.spark.createDataFrame([(mark, slices)], "mark timestamp, slices int"))


def merge_since_mark(changes: DataFrame, source_table: str, warehouse: Warehouse, table: str, mark: dt.datetime | None = None) -> DataFrame:
    """Apply the changes that arrived after the mark; returns one row of inserted, updated and deleted records.

    Without a ``mark``, the one kept by the run before counts.  The next one is the
    latest arrival in ``changes``.  It is stored after the table, so a run that stops
    in between is repeated from the old mark, which changes nothing.
    """
    kept = warehouse.read(_mark_table(table)).first()
    since = mark or kept["mark"]
    last = last_placed_changes(changes.where(F.col("ts_ms") > F.lit(since)), source_table).checkpoint()
    later = later_changes(_slices(warehouse, table, last, kept["slices"]), last).checkpoint()
    if not later.isEmpty():
        merged = with_changes(_slices(warehouse, table, later, kept["slices"]), later)
        warehouse.overwrite_partitions(table, merged.withColumn(SLICE, _slice(kept["slices"])))
    latest = changes.agg(F.max("ts_ms")).first()[0]
    _keep_mark(warehouse, table, max(since, latest.astimezone(dt.timezone.utc) if since.tzinfo else latest) if latest else since, kept["slices"])
    return change_counts(later)


def _slices(warehouse: Warehouse, table: str, records: DataFrame, slices: int) -> DataFrame:
    """The table's slices that can hold the records; at most all their numbers reach the driver."""
    wanted = [r[0] for r in records.select(_slice(slices)).distinct().collect()]
    return warehouse.read(table).where(F.col(SLICE).isin(wanted))


def change_counts(later: DataFrame) -> DataFrame:
    """(inserted, updated, deleted) of later changes; an update counts if a column of the table's own differs."""
    before, after = F.coalesce(~F.col(f"old.{DELETED}"), F.lit(False)), ~F.col(f"new.{DELETED}")
    values = lambda row: F.col(row).dropFields(*LOG_POSITION, DELETED)
    differs = ~values("old").eqNullSafe(values("new"))
    return later.agg(F.count_if(after & ~before).alias("inserted"), F.count_if(after & before & differs).alias("updated"), F.count_if(before & ~after).alias("deleted"))


def current_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """The records that exist, each with the log position of the last change applied to it."""
    return warehouse.read(table).where(~F.col(DELETED)).drop(DELETED, SLICE)


def next_mark(warehouse: Warehouse, table: str) -> DataFrame:
    """The mark from which the next run goes on, as one row."""
    return warehouse.read(_mark_table(table)).select(F.col("mark").alias("next_mark"))
