"""Trades made soon after their listing's price changed, found as both arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.changelog import with_event_columns
from tidemark.sinks.warehouse import Warehouse
from tidemark.streaming.changes import BATCH, start_on_disk_state

FOUND = "trade_id bigint, listing_id bigint, trade_ts timestamp, change_ts timestamp, old_price double, new_price double"
HOUR = 3_600_000_000


def _hour(moment: Column) -> Column:
    return F.floor(F.unix_micros(moment) / HOUR)


def trades_after_price_change(feed: DataFrame, delay: str | None = None) -> DataFrame:
    """Each trade with every price change of its listing in the hour up to the trade, both ends included.

    Rows are joined on listing and hour, so that a listing with very many changes is
    spread over many tasks: a change counts for the trades of its own and of the next
    hour.  Repeated deliveries are removed before the join.

    Without a ``delay`` no row is ever too late, and all rows stay in the on-disk
    state.  With one, watermarks on both sides let rows go that are so much older than
    the newest, and rows that arrive later than that are dropped.
    """
    rows = with_event_columns(feed).where("id IS NOT NULL AND source_ts_ms IS NOT NULL")
    rows = rows.withWatermark("source_ts_ms", delay) if delay else rows
    price = lambda image: F.from_json(image, "price DOUBLE")["price"]
    trades = (
        rows.where("source_table = 'trades' AND op = 'c'")
        .select(F.col("id").alias("trade_id"), F.from_json("after", "listing_id BIGINT")["listing_id"].alias("listing_id"), F.col("source_ts_ms").alias("trade_ts"))
        .where("listing_id IS NOT NULL")
        .dropDuplicates()
        .withColumn("trade_hour", _hour(F.col("trade_ts")))
    )
    changes = (
        rows.where("source_table = 'listings' AND op = 'u'")
        .select(F.col("id").alias("changed_id"), F.col("source_ts_ms").alias("change_ts"), price("before").alias("old_price"), price("after").alias("new_price"))
        .where("old_price <> new_price")
        .dropDuplicates()
        .withColumn("change_hour", F.explode(F.array(_hour(F.col("change_ts")), _hour(F.col("change_ts")) + 1)))
    )
    soon = (F.col("trade_ts") >= F.col("change_ts")) & (F.col("trade_ts") <= F.col("change_ts") + F.expr("INTERVAL 1 HOUR"))
    joined = trades.join(changes, (F.col("listing_id") == F.col("changed_id")) & (F.col("trade_hour") == F.col("change_hour")) & soon)
    return joined.select(*[c.split()[0] for c in FOUND.split(", ")])


def price_change_trade_stream(
    feed: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, delay: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` current with the trades after price changes; a replayed batch overwrites its own rows."""
    warehouse.create_if_absent(table, feed.sparkSession.createDataFrame([], f"{FOUND}, {BATCH} bigint"), [BATCH])

    def batch(df: DataFrame, batch_id: int) -> None:
        warehouse.overwrite_partitions(table, df.withColumn(BATCH, F.lit(batch_id).cast("long")))

    return start_on_disk_state(trades_after_price_change(feed, delay), batch, checkpoint, "price_change_trade_stream", available_now, "append")
