"""Checks on source tables and read-range planning, over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.changelog import utc_day
from tidemark.operators import quality as Q
from tidemark.operators import splits as SP
from tidemark.plans.snapshot import snapshot_tables
from tidemark.session import ensure_checkpoint_dir, run_warehouse
from tidemark.sources.scan import FileSource
from tidemark.sources.settings import read_settings, settings_for
from tidemark.sources.tables import read_table, table_path

UTC = dt.timezone.utc
# Default high-water mark of the incremental jobs: 2024-12-01 00:00:00 UTC.
HIGH_WATER_MARK = dt.datetime(2024, 12, 1, tzinfo=UTC)


def _micros(moment: dt.datetime) -> int:
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every source column."""
    return Q.column_profile({t: read_table(spark, folder, t) for t in ("members", "listings", "trades")})


def duplicate_member_emails(spark: SparkSession, folder: str) -> DataFrame:
    """E-mails shared by several accounts, ignoring case and outer spaces."""
    return Q.duplicate_emails(read_table(spark, folder, "members"))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """References from listings and trades to missing members or listings."""
    members = read_table(spark, folder, "members")
    listings = read_table(spark, folder, "listings")
    trades = read_table(spark, folder, "trades")
    return Q.orphan_references(
        [
            ("listings", listings, "seller_id", members),
            ("trades", trades, "listing_id", listings),
            ("trades", trades, "buyer_id", members),
            ("trades", trades, "seller_id", members),
        ]
    )


def trade_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Trades whose buyer is the seller or that precede their listing."""
    return Q.trade_quality_flags(read_table(spark, folder, "trades"), read_table(spark, folder, "listings"))


def range_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact sums of trades per integer id range (4 ranges)."""
    out = SP.range_checksums(
        read_table(spark, folder, "trades"),
        "id",
        4,
        {"id_sum": ("id", "decimal(38,0)"), "amount_sum": ("amount", "decimal(38,2)")},
    )
    return out.select("split_id", "rows", "id_sum", "amount_sum", "min_id", "max_id")


def balanced_split_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """16 listings.price ranges of about equal row counts."""
    return SP.balanced_ranges(read_table(spark, folder, "listings"), "price", 16)


def adaptive_split_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """trades id ranges halved until none holds more than 5000 rows."""
    ensure_checkpoint_dir(spark)
    return SP.adaptive_ranges(read_table(spark, folder, "trades"), "id", 5000)


def split_members_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """members rows tagged with one of 16 ranges of e-mail addresses of about equal row counts."""
    return SP.with_text_split(read_table(spark, folder, "members"), "email", 16)


def incremental_extract_by_updated(spark: SparkSession, folder: str) -> DataFrame:
    """trades rows updated after the high-water mark, with the next mark."""
    return Q.incremental_extract(read_table(spark, folder, "trades"), _micros(HIGH_WATER_MARK))


def overwrite_changed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Copy trades partitioned by created day, then rewrite only the days
    holding rows updated after the high-water mark; rows, id sum and
    whether it was rewritten, per day."""
    wh = run_warehouse(spark, "changed_days")
    trades = read_table(spark, folder, "trades").withColumn("created_day", utc_day("created"))
    wh.replace("trades__snapshot__", trades.hint("rebalance", "created_day"), ["created_day"])
    mark = F.timestamp_micros(F.lit(_micros(HIGH_WATER_MARK)))
    # The changed days: one row per calendar day, a set bounded by the
    # table's time span rather than its row count.
    days = trades.where(F.col("updated") > mark).select(F.col("created_day").alias("_day")).distinct()
    changed = trades.join(days, trades["created_day"].eqNullSafe(days["_day"]), "left_semi")
    wh.overwrite_partitions("trades__snapshot__", changed.hint("rebalance", "created_day"))
    out = wh.read("trades__snapshot__").groupBy("created_day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("id").cast("decimal(38,0)")).cast("decimal(38,0)").alias("id_sum")
    )
    return out.join(days.withColumn("rewritten", F.lit(True)), out["created_day"].eqNullSafe(days["_day"]), "left").select(
        "created_day", "rows", "id_sum", F.coalesce("rewritten", F.lit(False)).alias("rewritten")
    )


def copy_range_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Copy trades to its snapshot destination, then compare source and copy
    per id range (4 ranges): rows and exact sums of id and amount, and
    whether the range matches."""
    wh = run_warehouse(spark, "reconcile_copy")
    settings = settings_for(read_settings(spark, folder), "trades")
    snapshot_tables([settings], lambda name: FileSource(spark, table_path(folder, name)), wh)
    sums = {"id_sum": ("id", "decimal(38,0)"), "amount_sum": ("amount", "decimal(38,2)")}
    return SP.reconcile_ranges(read_table(spark, folder, "trades"), wh.read(settings.destination), "id", 4, sums)
