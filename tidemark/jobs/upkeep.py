"""Jobs that keep copied tables current and in order, over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.changelog import ENVELOPE_COLUMNS
from tidemark.functions import ranges as R
from tidemark.operators.projection import exclude_columns
from tidemark.plans import changelog_tables as CT
from tidemark.plans import changed_keys, current_table, erasure, pseudonyms, seller_sales, upkeep
from tidemark.plans.sample import Reference, consistent_sample
from tidemark.plans.snapshot import export_snapshots
from tidemark.session import ensure_checkpoint_dir, run_warehouse
from tidemark.sources.scan import FileSource
from tidemark.sources.settings import read_settings
from tidemark.sources.tables import read_change_log, read_table, table_path

UTC = dt.timezone.utc
#: References between the source tables.
MARKETPLACE = [
    Reference("listings", "seller_id", "members"),
    Reference("trades", "buyer_id", "members"),
    Reference("trades", "seller_id", "members"),
    Reference("trades", "listing_id", "listings"),
]
#: JSON keeps all values only if its times have microseconds.
JSON_LINES = {"compression": "gzip", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def merge_listings_since_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Listings kept current: those of 2025-03-30 00:00:00 UTC, then the changes that arrived since."""
    ensure_checkpoint_dir(spark)
    wh, log = run_warehouse(spark, "current"), read_change_log(spark, folder)
    mark = dt.datetime(2025, 3, 30, tzinfo=UTC)
    current_table.start_current_table(read_table(spark, folder, "listings"), log, "listings", wh, "listings_current", mark)
    current_table.merge_since_mark(log, "listings", wh, "listings_current")
    mark = current_table.next_mark(wh, "listings_current")
    return current_table.current_rows(wh, "listings_current").crossJoin(F.broadcast(mark))  # one row


def refresh_current_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly refresh of all enabled tables' current copies, from 2025-03-30 00:00:00 UTC on: rows and changes of each."""
    ensure_checkpoint_dir(spark)
    wh, log, mark = run_warehouse(spark, "refresh"), read_change_log(spark, folder), dt.datetime(2025, 3, 30, tzinfo=UTC)
    out = spark.createDataFrame([], "table_name string, rows bigint, inserted bigint, updated bigint, deleted bigint, next_mark timestamp")
    for s in (s for s in read_settings(spark, folder) if s.enabled):
        name = f"{s.table_name}_current"
        copied = exclude_columns(read_table(spark, folder, s.table_name), s.exclude_columns)
        current_table.start_current_table(copied, log, s.table_name, wh, name, mark)
        changed = current_table.merge_since_mark(log, s.table_name, wh, name)
        rows = current_table.current_rows(wh, name).agg(F.count(F.lit(1)).alias("rows"))
        one = rows.crossJoin(changed).crossJoin(current_table.next_mark(wh, name))  # one row each
        out = out.unionByName(one.withColumn("table_name", F.lit(s.table_name)))
    return out


def refresh_seller_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales totals per seller of the copied trades, corrected from the change log."""
    ensure_checkpoint_dir(spark)
    wh, trades = run_warehouse(spark, "sales"), read_table(spark, folder, "trades")
    seller_sales.store_totals(trades, wh, "seller_sales")
    seller_sales.refresh_totals(trades, read_change_log(spark, folder), wh, "seller_sales")
    return seller_sales.read_totals(wh, "seller_sales")


def erase_deleted_members(spark: SparkSession, folder: str) -> DataFrame:
    """The stored change history without personal data of members deleted at the source."""
    ensure_checkpoint_dir(spark)
    wh = run_warehouse(spark, "erasure")
    erasure.store_history(read_change_log(spark, folder), wh, "change_history")
    wh.replace("members", read_table(spark, folder, "members"))
    erasure.erase_deleted(wh, "change_history", "members", "members")
    return wh.read("change_history").select(*ENVELOPE_COLUMNS)


def changed_records_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of records changed in the 7 and 30 days up to each day, from stored daily summaries."""
    ensure_checkpoint_dir(spark)
    wh = run_warehouse(spark, "changed_keys")
    changed_keys.add_summaries(read_change_log(spark, folder), wh, "changed_keys")
    return changed_keys.changed_records(wh, "changed_keys")


def sample_marketplace(spark: SparkSession, folder: str) -> DataFrame:
    """A written sample of members (ids ending in 07) with their listings and trades and all these refer to; its rows' ids."""
    ensure_checkpoint_dir(spark)
    wh, excluded = run_warehouse(spark, "sample"), {s.table_name: s.exclude_columns for s in read_settings(spark, folder)}
    tables = {name: read_table(spark, folder, name) for name in ("members", "listings", "trades")}
    included = consistent_sample(tables, MARKETPLACE, "members", F.pmod("id", F.lit(100)) == 7)
    for name, rows in tables.items():
        own = included.where(F.col("table_name") == name).select("id")
        wh.replace(name, exclude_columns(rows.join(own, "id", "left_semi"), excluded.get(name)))
    return included


def pseudonymise_members(spark: SparkSession, folder: str) -> DataFrame:
    """members written with numbers for e-mails and phones, by a dictionary of two runs; the dictionary.

    The first run numbers the values of members, the second those in its change images.
    ``first_number`` is a value's number as it was after the first run.
    """
    ensure_checkpoint_dir(spark)
    wh, members = run_warehouse(spark, "pseudonyms"), read_table(spark, folder, "members")
    kinds = {"email": "email", "phone": "phone"}
    values = lambda rows: rows.select(F.stack(F.lit(len(kinds)), *[x for c in kinds for x in (F.lit(c), F.col(c))]).alias("kind", "value"))
    pseudonyms.add_values(values(members), wh, "dictionary", run=1)
    first = wh.read("dictionary").select("kind", "value", F.col("number").alias("first_number")).checkpoint()
    wh.replace("members", pseudonyms.with_numbers(members, wh, "dictionary", kinds))
    images = read_change_log(spark, folder).where(F.col("source.table") == "members").select(F.explode(F.array("before", "after")).alias("image"))
    pseudonyms.add_values(values(images.select(F.from_json("image", "email STRING, phone STRING").alias("i")).select("i.*")), wh, "dictionary", run=2)
    found = wh.read("dictionary").join(first, ["kind", "value"], "left")
    return found.select("kind", "value", "first_run", "first_number", "number")


def keep_recent_change_days(spark: SparkSession, folder: str) -> DataFrame:
    """Change tables on 2025-04-01 with 30 days of retention: days and events kept."""
    ensure_checkpoint_dir(spark)
    wh, settings = run_warehouse(spark, "retention"), read_settings(spark, folder)
    names = CT.ingest_change_events(read_change_log(spark, folder), settings, wh)
    return upkeep.drop_old_days(wh, names, dt.date(2025, 4, 1), 30)


def export_snapshots_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every enabled table's snapshot as compressed JSON lines, compared with the table."""
    wh = run_warehouse(spark, "export", fmt="json", options=JSON_LINES)
    return export_snapshots(read_settings(spark, folder), lambda name: FileSource(spark, table_path(folder, name)), wh)


def closed_range_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each enabled table that a split read with closed outer ranges leaves out."""
    out = spark.createDataFrame([], "table_name string, rows bigint, covered bigint, null_keys bigint, outside bigint")
    for s in read_settings(spark, folder):
        if s.enabled and s.split:
            source = FileSource(spark, table_path(folder, s.table_name))
            plan = source.plan(s.split_column, s.split_count)
            key = R.key_units(F.col(s.split_column), source.schema[s.split_column].dataType)
            covered = R.in_closed_ranges(plan, key) if plan else F.lit(False)
            count = lambda condition, name: F.count_if(condition).cast("long").alias(name)
            out = out.unionByName(source.read().agg(
                F.lit(s.table_name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                count(covered, "covered"),
                count(F.col(s.split_column).isNull(), "null_keys"),
                count(F.col(s.split_column).isNotNull() & ~covered, "outside"),
            ))
    return out
