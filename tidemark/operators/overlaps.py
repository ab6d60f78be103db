"""Periods in which the states of two related records held together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.images import typed_image
from tidemark.operators.sequence import running_within_keys
from tidemark.operators.state import state_changes


def versions(rows: DataFrame, changes: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(id, valid_from, valid_to, columns) of each period between two changes in which a record exists.

    Changes count from their commit time on.  Of several at one moment the last in log
    order decides.  Before its first change a record is its table row, if it has one.
    """
    image = typed_image("after", rows.schema, columns)
    last = F.max(F.struct("source_file", "source_pos", "source_row", "op", "after")).alias("last")
    events = state_changes(changes, table).where("source_ts_ms IS NOT NULL").groupBy("id", F.col("source_ts_ms").alias("valid_from")).agg(last)
    events = events.select("id", "valid_from", F.col("last.op").alias("op"), F.col("last.after").alias("after"))
    events = events.select("id", "valid_from", (F.col("op") != "d").alias("exists"), *[image[c].alias(c) for c in columns])
    before = rows.select("id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("exists"), *columns)
    ended = running_within_keys(before.unionByName(events), ["id"], ["valid_from"], {"valid_to": ("last", "valid_from")}, descending=True)
    return ended.where("exists").select("id", "valid_from", "valid_to", *columns)


def merge_periods(periods: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Join periods of a key that follow each other without a gap and have equal values."""
    packed = periods.withColumn("now", F.struct("valid_to", *values))
    lagged = running_within_keys(packed, [key], ["valid_from"], {"before": ("last", "now")})
    goes_on = F.col("before.valid_to") == F.col("valid_from")
    for value in values:
        goes_on &= F.col(f"before.{value}").eqNullSafe(F.col(value))
    flagged = lagged.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).drop("now", "before")
    numbered = running_within_keys(flagged, [key], ["valid_from"], {"earlier": ("sum", "starts")})
    group = (F.coalesce("earlier", F.lit(0)) + F.col("starts")).alias("number")
    return numbered.groupBy(key, *values, group).agg(
        F.max(F.when(F.col("starts") == 1, F.col("valid_from"))).alias("valid_from"),
        F.when(F.count_if(F.col("valid_to").isNull()) == 0, F.max("valid_to")).alias("valid_to"),
    ).drop("number")


def listing_member_overlaps(listings: DataFrame, members: DataFrame, changes: DataFrame) -> DataFrame:
    """Longest periods in which a listing's seller and price and that seller's account status stayed the same.

    A NULL start or end means that the period has none.  Both records exist throughout.
    """
    offers = versions(listings, changes, "listings", ["seller_id", "price"]).withColumnsRenamed({"id": "listing_id", "valid_from": "offer_from", "valid_to": "offer_to"})
    accounts = versions(members, changes, "members", ["status"]).withColumnRenamed("status", "seller_status")
    both = offers.join(accounts, offers["seller_id"] == accounts["id"])
    # NULL ends lie beyond all others, and greatest and least pass over them.
    both = both.withColumns({"valid_from": F.greatest("offer_from", "valid_from"), "valid_to": F.least("offer_to", "valid_to")})
    both = both.where("valid_from IS NULL OR valid_to IS NULL OR valid_from < valid_to")
    periods = both.select("listing_id", "valid_from", "valid_to", "seller_id", "price", "seller_status")
    return merge_periods(periods, "listing_id", ["seller_id", "price", "seller_status"]).select(periods.columns)
