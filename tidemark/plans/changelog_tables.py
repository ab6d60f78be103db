"""Per-table change tables: provisioning, batch ingestion and backfills.

A change table holds the envelope columns of one source table's events,
partitioned by ``ingest_day`` (the UTC date of the commit time, so every copy
of an event lands on the same day).  Ingestion validates rows, stores each
event once, sends schema changes to a history table and everything else to
a quarantine table with the reason it failed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.changelog import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    EVENT_KEY,
    reject_reason,
    utc_day,
    valid_changes,
    with_event_columns,
)
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.settings import TableSettings

INGEST_DAY = "ingest_day"
CHANGE_TABLE_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField(INGEST_DAY, T.DateType())])
SCHEMA_HISTORY = "schema_history"
QUARANTINE = "change_quarantine"
ARRIVAL_DAY = "arrival_day"
QUARANTINE_SCHEMA = T.StructType(
    ENVELOPE_SCHEMA.fields + [T.StructField("reason", T.StringType()), T.StructField(ARRIVAL_DAY, T.DateType())]
)


def changelog_targets(settings: Sequence[TableSettings], enabled_only: bool = False) -> dict[str, str]:
    """Source table to change table.

    A disabled row still says where its table's events belong: only creating
    tables ahead of any event is limited to enabled rows."""
    return {s.table_name: s.changelog_table for s in settings if (s.enabled or not enabled_only) and s.changelog_table}


def provision_changelog_tables(
    spark: SparkSession, settings: Sequence[TableSettings], warehouse: Warehouse, parallelism: int = 8, enabled_only: bool = True
) -> list[str]:
    """Create each enabled table's change table, empty, unless it exists.

    Creation only touches the catalog and writes no rows, so the tables are
    created concurrently from a small pool of driver threads.
    """
    names = sorted(set(changelog_targets(settings, enabled_only).values()))
    empty = spark.createDataFrame([], CHANGE_TABLE_SCHEMA)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(names)))) as pool:
        list(pool.map(lambda n: warehouse.create_if_absent(n, empty, [INGEST_DAY]), names))
    return names


def change_table_summary(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    spark = warehouse.spark
    frames = [
        warehouse.read(n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), "rows", F.lit(len(warehouse.read(n).columns)).alias("fields")
        )
        for n in names
    ]
    if not frames:
        return spark.createDataFrame([], "table_name string, rows bigint, fields int")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _target_of(targets: dict[str, str]) -> Column:
    """Change table of each row's source table (NULL for unknown tables)."""
    if not targets:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in sorted(targets.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[F.col("source_table")]


def stored_events(changes: DataFrame, targets: dict[str, str]) -> DataFrame:
    """One stored copy (the earliest arrival) of every valid event, with its
    change table and ingest day."""
    valid = valid_changes(changes)
    first = F.min(F.struct(*[F.col(c) for c in ["ts_ms"] + [c for c in ENVELOPE_COLUMNS if c != "ts_ms"]]))
    ev = valid.groupBy(*EVENT_KEY).agg(first.alias("_e"))
    ev = ev.select(*EVENT_KEY, *[F.col("_e." + c).alias(c) for c in ENVELOPE_COLUMNS])
    return ev.withColumns(
        {"changelog_table": _target_of(targets), INGEST_DAY: utc_day(F.col("source.ts_ms"))}
    ).where(F.col("changelog_table").isNotNull())


def _event_key_of_stored(df: DataFrame) -> DataFrame:
    return with_event_columns(df).select(*EVENT_KEY)


def _new_only(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Events not yet stored, compared on the event key (null-safe)."""
    keys = _event_key_of_stored(existing).withColumnsRenamed({k: "_x_" + k for k in EVENT_KEY})
    cond = [events[k].eqNullSafe(keys["_x_" + k]) for k in EVENT_KEY]
    return events.join(keys, cond, "left_anti")


def ingest_change_events(
    changes: DataFrame, settings: Sequence[TableSettings], warehouse: Warehouse
) -> list[str]:
    """Append new events to their change tables; route the other rows.

    The validated, de-duplicated batch is checkpointed once to shared
    storage, so each per-table append reads it instead of recomputing it; so
    are the rows for the schema history and the quarantine.
    Events already stored (same key) are skipped, so rerunning over the same
    input stores nothing new.  Returns the change tables.
    """
    spark = changes.sparkSession
    targets = changelog_targets(settings)
    names = provision_changelog_tables(spark, settings, warehouse, enabled_only=False)
    batch = stored_events(changes, targets).checkpoint()
    others = _other_rows(changes, targets).checkpoint()
    days = [r[0] for r in batch.select(INGEST_DAY).distinct().collect()]

    def append_new(name: str) -> None:
        mine = batch.where(F.col("changelog_table") == name).drop("changelog_table")
        existing = in_days(warehouse.read(name), INGEST_DAY, days)
        warehouse.append(name, _new_only(mine, existing).hint("rebalance", INGEST_DAY))

    # The per-table appends, the schema history and the quarantine write
    # different tables, so they run as concurrent Spark jobs.
    _run_concurrently(
        [lambda n=n: append_new(n) for n in names]
        + [lambda: _record_schema_changes(others, warehouse), lambda: _quarantine(others, warehouse)]
    )
    return names


def _run_concurrently(steps, parallelism: int = 8) -> None:
    """Run independent write steps as concurrent Spark jobs from a small pool
    of driver threads; the first failure is raised once all have ended."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(steps)))) as pool:
        futures = [pool.submit(step) for step in steps]
    for f in futures:
        f.result()


def _other_rows(changes: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Schema changes, and the rows to quarantine with the first reason they fail;
    valid events of a table without a change table have the reason ``no_target``."""
    no_target = F.when(F.col("ddl").isNull() & _target_of(targets).isNull(), F.lit("no_target"))
    rows = with_event_columns(changes).withColumn("reason", F.coalesce(reject_reason(), no_target))
    rows = rows.where(F.col("ddl").isNotNull() | F.col("reason").isNotNull())
    return rows.select(*ENVELOPE_COLUMNS, "reason", utc_day("ts_ms").alias(ARRIVAL_DAY))


def _record_schema_changes(others: DataFrame, warehouse: Warehouse) -> None:
    ddl = others.where(F.col("ddl").isNotNull()).select(*ENVELOPE_COLUMNS).distinct()
    warehouse.create_if_absent(SCHEMA_HISTORY, others.sparkSession.createDataFrame([], ENVELOPE_SCHEMA))
    known = warehouse.read(SCHEMA_HISTORY)
    cond = [ddl[c].eqNullSafe(known[c]) for c in ENVELOPE_COLUMNS]
    warehouse.append(SCHEMA_HISTORY, ddl.join(known, cond, "left_anti"))


def _quarantine(others: DataFrame, warehouse: Warehouse) -> None:
    """Store the rows that have a reason, otherwise unchanged.

    The quarantine is partitioned by arrival day (UTC date of ``ts_ms``), so
    a batch is compared only with the days it touches.  Rows already
    quarantined with the same content are not added again, while repeats
    within one input are each kept, so rerunning an input adds nothing.
    """
    bad = others.where(F.col("reason").isNotNull())
    warehouse.create_if_absent(QUARANTINE, others.sparkSession.createDataFrame([], QUARANTINE_SCHEMA), [ARRIVAL_DAY])
    days = [r[0] for r in bad.select(ARRIVAL_DAY).distinct().collect()]
    if not days:
        return
    known = in_days(warehouse.read(QUARANTINE), ARRIVAL_DAY, days).select(*ENVELOPE_COLUMNS).distinct()
    cond = [bad[c].eqNullSafe(known[c]) for c in ENVELOPE_COLUMNS]
    warehouse.append(QUARANTINE, bad.join(known, cond, "left_anti"))


def in_days(df: DataFrame, column: str, days: list) -> DataFrame:
    """Rows of the listed days (a list bounded by the calendar, so the filter
    prunes partitions statically)."""
    non_null = [d for d in days if d is not None]
    cond = F.col(column).isin(non_null) if non_null else F.lit(False)
    if None in days:
        cond = cond | F.col(column).isNull()
    return df.where(cond)


def ingested_summary(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Events stored per change table and ingest day."""
    spark = warehouse.spark
    frames = [
        warehouse.read(n).groupBy(INGEST_DAY).agg(F.count(F.lit(1)).alias("events")).select(
            F.lit(n).alias("changelog_table"), INGEST_DAY, "events"
        )
        for n in names
    ]
    if not frames:
        return spark.createDataFrame([], "changelog_table string, ingest_day date, events bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def backfill_change_days(
    changes: DataFrame,
    settings: Sequence[TableSettings],
    warehouse: Warehouse,
    first_day: dt.date,
    last_day: dt.date,
) -> list[str]:
    """Rebuild the ``ingest_day`` partitions from ``first_day`` to
    ``last_day`` of every change table from raw events.

    Only partitions in the range are replaced (dynamic partition overwrite);
    a day in the range with no events is emptied; other days are untouched.
    Repeating the backfill gives the same tables.
    """
    spark = changes.sparkSession
    targets = changelog_targets(settings)
    names = provision_changelog_tables(spark, settings, warehouse, enabled_only=False)
    in_range = (F.col(INGEST_DAY) >= F.lit(first_day)) & (F.col(INGEST_DAY) <= F.lit(last_day))
    # Copies of an event share its commit time, so other days are left out before
    # the copies are compared, and the filter reaches the scan.
    start = dt.datetime.combine(first_day, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    committed = (F.col("source.ts_ms") >= F.lit(start)) & (F.col("source.ts_ms") < F.lit(end))
    batch = stored_events(changes.where(committed), targets).where(in_range).checkpoint()
    present = {
        (r[0], r[1]) for r in batch.select("changelog_table", INGEST_DAY).distinct().collect()
    }
    all_days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]

    def rebuild(name: str) -> None:
        mine = batch.where(F.col("changelog_table") == name).drop("changelog_table")
        warehouse.overwrite_partitions(name, mine.hint("rebalance", INGEST_DAY))
        # A day in the range without events is emptied by overwriting its
        # partition with no rows (typed NULLs that the filter removes).
        fields = [f for f in warehouse.read(name).schema.fields if f.name != INGEST_DAY]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        for day in all_days:
            if (name, day) not in present:
                spark.sql(
                    f"INSERT OVERWRITE TABLE {warehouse.fq(name)} PARTITION ({INGEST_DAY} = DATE '{day}') "
                    f"SELECT {nothing} WHERE false"
                )

    _run_concurrently([lambda n=n: rebuild(n) for n in names])
    return names
