"""Snapshot-copy jobs over a folder of source tables.

Each function takes a Spark session and the folder holding the source tables
(one Parquet dataset per table) and returns a DataFrame.  Jobs that write
create a fresh destination namespace under the session's shared folder and
return what they read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.changelog import utc_day
from tidemark.operators.projection import exclude_columns, stamp_snapshot_position
from tidemark.plans import changelog_tables as CT
from tidemark.plans.snapshot import destination_summary, load_snapshot, snapshot_tables
from tidemark.session import run_warehouse
from tidemark.sources.scan import SPLIT_ID, FileSource
from tidemark.sources.settings import TableSettings, read_settings, settings_for
from tidemark.sources.tables import read_table, table_path


def source(spark: SparkSession, folder: str, name: str) -> FileSource:
    return FileSource(spark, table_path(folder, name))


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All rows and columns of members, as stored."""
    return source(spark, folder, "members").scan()


def _split(spark: SparkSession, folder: str, table: str, column: str, count: int) -> DataFrame:
    return source(spark, folder, table).scan(column, count, with_split_id=True)


def split_scan_integer(spark: SparkSession, folder: str) -> DataFrame:
    """members read in 4 equal-width ranges of its integer id."""
    return _split(spark, folder, "members", "id", 4)


def split_scan_float(spark: SparkSession, folder: str) -> DataFrame:
    """listings read in 16 ranges of its price, edges rounded to 6 decimals."""
    return _split(spark, folder, "listings", "price", 16)


def split_scan_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """trades read in 24 equal-duration ranges of created, whole-second edges."""
    return _split(spark, folder, "trades", "created", 24)


def split_scan_date(spark: SparkSession, folder: str) -> DataFrame:
    """members read in 4 ranges of birth_date; NULL dates go to range 0."""
    return _split(spark, folder, "members", "birth_date", 4)


def _enabled(spark: SparkSession, folder: str) -> list[TableSettings]:
    return [s for s in read_settings(spark, folder) if s.enabled]


def key_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Split-key bounds of each enabled table, in the units ranges are cut in."""
    rows = []
    for s in _enabled(spark, folder):
        if not s.split_column:
            continue
        b = source(spark, folder, s.table_name).key_bounds(s.split_column)
        rows.append((s.table_name, s.split_column, _f(b.max_value), _f(b.min_value)))
    schema = "table_name string, split_column string, max_value double, min_value double"
    return spark.createDataFrame(rows, schema)


def _f(v):
    return None if v is None else float(v)


def split_scan_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Every range of every enabled table's split read, with rows per range.

    The strategy follows the key's type; the ranges come from one bounds
    aggregate per table, and the rows per range from one grouped count.
    """
    frames = []
    for s in _enabled(spark, folder):
        if not s.split:
            continue
        src = source(spark, folder, s.table_name)
        plan = src.plan(s.split_column, s.split_count)
        if plan is None:
            edges = [(0, None, None)]
        else:
            edges = [(i, float(plan.edges[i]), float(plan.edges[i + 1])) for i in range(plan.count)]
        ranges = spark.createDataFrame(edges, "split_id int, lo double, hi double")
        counts = src.scan(s.split_column, s.split_count, with_split_id=True, plan=plan).groupBy(SPLIT_ID).agg(
            F.count(F.lit(1)).alias("rows")
        )
        frames.append(
            ranges.join(counts, SPLIT_ID, "left").select(
                F.lit(s.table_name).alias("table_name"),
                F.col(SPLIT_ID).cast("int").alias(SPLIT_ID),
                "lo",
                "hi",
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def exclude_member_columns(spark: SparkSession, folder: str) -> DataFrame:
    """members without the columns its settings row excludes."""
    s = settings_for(read_settings(spark, folder), "members")
    return exclude_columns(read_table(spark, folder, "members"), s.exclude_columns if s else None)


def stamp_trades(spark: SparkSession, folder: str) -> DataFrame:
    """trades with the zero change-log position appended."""
    return stamp_snapshot_position(read_table(spark, folder, "trades"))


def load_member_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """members' snapshot rows, read in its configured split ranges."""
    s = settings_for(read_settings(spark, folder), "members")
    return load_snapshot(source(spark, folder, "members"), s)


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write members to members__snapshot__, replace it with only the active
    members, and read back what remains."""
    wh = run_warehouse(spark, "overwrite")
    members = read_table(spark, folder, "members")
    dest = "members__snapshot__"
    wh.replace(dest, members)
    wh.replace(dest, members.where(F.col("status") == "active"))
    return wh.read(dest)


def write_day_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Store trades partitioned by the UTC day of created; rows per day."""
    wh = run_warehouse(spark, "day_partitioned")
    trades = read_table(spark, folder, "trades")
    df = trades.withColumn("created_day", utc_day("created")).hint("rebalance", "created_day")
    wh.replace("trades__snapshot__", df, ["created_day"])
    return wh.read("trades__snapshot__").groupBy("created_day").agg(F.count(F.lit(1)).alias("rows"))


# The ingest day the if-absent job stamps on its rows.
IF_ABSENT_DAY = dt.date(2025, 1, 1)


def write_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Create an ingest-day table from the on_sale listings, then try to
    create it again from all other listings, which must change nothing."""
    wh = run_warehouse(spark, "if_absent")
    listings = read_table(spark, folder, "listings").withColumn("ingest_day", F.lit(IF_ABSENT_DAY))
    on_sale = F.col("status") == "on_sale"
    wh.create_if_absent("listings_by_ingest_day", listings.where(on_sale), ["ingest_day"])
    wh.create_if_absent("listings_by_ingest_day", listings.where(~on_sale | F.col("status").isNull()), ["ingest_day"])
    return wh.read("listings_by_ingest_day")


def copy_snapshot_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every enabled table to its snapshot destination; summary per
    destination (rows, stored columns, id sum, partition column)."""
    wh = run_warehouse(spark, "snapshot")
    settings = read_settings(spark, folder)
    snapshot_tables(settings, lambda name: source(spark, folder, name), wh)
    return destination_summary(wh, settings)


def provision_changelog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create every enabled table's change table (twice, to show that an
    existing table is left alone); rows and fields per change table."""
    wh = run_warehouse(spark, "provision")
    settings = read_settings(spark, folder)
    CT.provision_changelog_tables(spark, settings, wh)
    names = CT.provision_changelog_tables(spark, settings, wh)
    return CT.change_table_summary(wh, names).select(
        "table_name", F.col("rows").cast("long").alias("rows"), F.col("fields").cast("int").alias("fields")
    )
