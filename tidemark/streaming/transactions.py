"""Source transactions held back from readers until all their changes have arrived.

The stream stores the changes of all transactions as they arrive.  A transaction is
released when it has as many changes as its highest order number says and then stays
quiet for a while, by the clock of the arrival times.  Readers see released
transactions whole, and changes that are held back can be looked at separately.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.changelog import CHANGE_OPS, LOG_POSITION, with_event_columns
from tidemark.sinks.warehouse import Warehouse
from tidemark.streaming.changes import BATCH, start_on_disk_state

QUIET = dt.timedelta(hours=24)
_PAYLOAD = ["source_table", "key", "op", "before", "after"]
#: ``at`` is the time of arrival in microseconds since 1970.
STORED = (
    "transaction_id string, source_file string, source_pos bigint, source_row bigint, at bigint, total_order bigint, "
    "source_table string, key string, op string, before string, after string"
)
#: What makes one delivery of a change.
_DELIVERY = ["transaction_id", *LOG_POSITION, "at", "total_order"]


def _micros(time: dt.timedelta) -> int:
    return time // dt.timedelta(microseconds=1)


def transaction_changes(feed: DataFrame) -> DataFrame:
    """Rows of the feed that belong to a transaction: that named in their JSON, else by their GTID."""
    named = F.from_json("transaction", "id STRING, total_order BIGINT")
    rows = with_event_columns(feed).where(F.col("op").isin(*CHANGE_OPS))
    rows = rows.withColumn("transaction_id", F.coalesce(named["id"], F.col("source.gtid"))).where("transaction_id IS NOT NULL")
    return rows.select("transaction_id", *LOG_POSITION, F.unix_micros("ts_ms").alias("at"), named["total_order"].alias("total_order"), *_PAYLOAD)


def hold_back_transactions(
    feed: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Store the feed's transactions in ``table``; ``released_changes`` and the other readers tell what may be seen.

    Exact repeats are removed however far apart they arrive, with their keys in the
    checkpoint's on-disk state.  A change that is delivered again at another time is
    stored again, and readers go by its earliest arrival, so files may come in any
    order.  Each batch overwrites its own partition, so a replayed batch stores
    nothing twice.
    """
    warehouse.create_if_absent(table, feed.sparkSession.createDataFrame([], f"{STORED}, {BATCH} bigint"), [BATCH])
    deliveries = transaction_changes(feed).dropDuplicates(_DELIVERY)

    def batch(df: DataFrame, batch_id: int) -> None:
        warehouse.overwrite_partitions(table, df.withColumn(BATCH, F.lit(batch_id).cast("long")))

    return start_on_disk_state(deliveries, batch, checkpoint, "hold_back_transactions", available_now, "append")


def _first_arrivals(warehouse: Warehouse, table: str) -> DataFrame:
    """Each change once, as it first arrived, with all changes of a transaction in one partition."""
    copies = Window.partitionBy("transaction_id", *LOG_POSITION).orderBy("at", F.desc_nulls_last("total_order"))
    stored = warehouse.read(table).drop(BATCH).repartition("transaction_id")
    return stored.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def transactions(warehouse: Warehouse, table: str, quiet: dt.timedelta = QUIET, ended: bool = False) -> DataFrame:
    """(transaction_id, released, completed_ts, withheld): changes released and held back, and when the last of the former arrived.

    A complete transaction counts as released once the clock, the latest arrival of
    all, has passed its quiet time; after the end of the feed, at once.
    """
    arrival = Window.partitionBy("transaction_id").orderBy("at", *LOG_POSITION)
    placed = _first_arrivals(warehouse, table).select(
        "transaction_id",
        "at",
        F.row_number().over(arrival).alias("place"),
        F.max("total_order").over(arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("highest"),
        F.lead("at").over(arrival).alias("next_at"),
    )
    if ended:
        calm = F.col("next_at").isNull() | (F.col("next_at") > F.col("at") + _micros(quiet))
    else:
        placed = placed.crossJoin(F.broadcast(warehouse.read(table).agg(F.max("at").alias("clock"))))  # one row
        calm = F.coalesce("next_at", "clock") > F.col("at") + _micros(quiet)
    complete = (F.col("place") >= F.coalesce("highest", F.lit(0))) & calm
    found = placed.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("arrived"),
        F.coalesce(F.min(F.when(complete, F.col("place"))), F.lit(0)).cast("long").alias("released"),
        F.min(F.when(complete, F.col("at"))).alias("completed_at"),
    )
    return found.select("transaction_id", "released", F.timestamp_micros("completed_at").alias("completed_ts"), (F.col("arrived") - F.col("released")).alias("withheld"))


def _by_release(warehouse: Warehouse, table: str, visible: bool, quiet: dt.timedelta, ended: bool) -> DataFrame:
    found = transactions(warehouse, table, quiet, ended).select("transaction_id", F.unix_micros("completed_ts").alias("_completed"))
    shown = F.coalesce(F.col("at") <= F.col("_completed"), F.lit(False))
    return _first_arrivals(warehouse, table).join(found, "transaction_id").where(shown if visible else ~shown).drop("_completed")


def released_changes(warehouse: Warehouse, table: str, quiet: dt.timedelta = QUIET, ended: bool = False) -> DataFrame:
    """The changes of all released transactions, each transaction whole."""
    return _by_release(warehouse, table, True, quiet, ended)


def withheld_changes(warehouse: Warehouse, table: str, quiet: dt.timedelta = QUIET, ended: bool = False) -> DataFrame:
    """Changes of transactions that aren't complete, and those that came after their transaction's release."""
    return _by_release(warehouse, table, False, quiet, ended)
