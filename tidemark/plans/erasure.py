"""Erasing the personal data of records that were deleted at the source.

The history is a table of change rows partitioned by arrival day, and only days
that still hold data of an erased record are rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.changelog import ENVELOPE_COLUMNS, LOG_POSITION, record_id, utc_day
from tidemark.operators.state import state_changes
from tidemark.plans.changelog_tables import ARRIVAL_DAY, in_days
from tidemark.sinks.warehouse import Warehouse


def deleted_ids(changes: DataFrame, table: str) -> DataFrame:
    """Ids of the table whose last change in log order is a delete."""
    rows = state_changes(changes, table).where("source_file IS NOT NULL AND source_pos IS NOT NULL")
    # Of several rows in last place, any delete suffices, as true comes after false.
    last = F.max(F.struct(*LOG_POSITION, (F.col("op") == "d").alias("gone")))
    return rows.groupBy("id").agg(last.alias("last")).where("last.gone").select("id")


def store_history(changes: DataFrame, warehouse: Warehouse, table: str) -> None:
    warehouse.replace(table, changes.select(*ENVELOPE_COLUMNS, utc_day("ts_ms").alias(ARRIVAL_DAY)).hint("rebalance", ARRIVAL_DAY), [ARRIVAL_DAY])


def erase_deleted(warehouse: Warehouse, history: str, table: str, copy: str) -> None:
    """Erase deleted records of ``table`` from the change history and from its copy.

    Their images become ``{"id":N}`` and their statements NULL, in every row with
    their key, valid or not; all else stays.  Running it again rewrites nothing
    in the history.  Overwritten files are deleted, so no earlier version remains.
    """
    log = warehouse.read(history)
    erased = deleted_ids(log, table).select(F.col("id").alias("_erased")).checkpoint()
    stub = F.concat(F.lit('{"id":'), F.col("_erased").cast("string"), F.lit("}"))
    named = (F.col("source.table") == table) & record_id("key").isNotNull()
    concerned = log.where(named).join(erased, record_id("key") == F.col("_erased"))
    holds = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) != stub, F.lit(False)) for c in ("before", "after")], F.col("source.query").isNotNull())
    days = [r[0] for r in concerned.where(holds).select(ARRIVAL_DAY).distinct().collect()]  # bounded by the calendar
    if days:
        part = in_days(log, ARRIVAL_DAY, days)
        own = part.where(named).join(erased, record_id("key") == F.col("_erased"), "left")
        gone = F.col("_erased").isNotNull()
        image = lambda c: F.when(gone & F.col(c).isNotNull(), stub).otherwise(F.col(c))
        source = F.when(gone, F.col("source").withField("query", F.lit(None).cast("string"))).otherwise(F.col("source"))
        own = own.withColumns({"before": image("before"), "after": image("after"), "source": source}).drop("_erased")
        rest = part.where(~F.coalesce(named, F.lit(False)))
        warehouse.overwrite_partitions(history, own.unionByName(rest).hint("rebalance", ARRIVAL_DAY))
    rows = warehouse.read(copy)
    warehouse.replace(copy, rows.join(erased, rows["id"] == erased["_erased"], "left_anti"))
