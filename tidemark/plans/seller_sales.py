"""Daily sales totals per seller, corrected from the change log.

A refresh finds the seller days that changed trades belong to, before or after
their change, and counts only these anew.  Counting anew (instead of adding
differences) makes a repeated refresh change nothing.  The totals are
partitioned by month of sale, and only months with a corrected total are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.changelog import utc_day
from tidemark.operators.state import apply_last_changes, last_placed_changes
from tidemark.sinks.warehouse import Warehouse

GROUP = ["seller_id", "sale_day"]
MONTH = "sale_month"
COMPLETED = "completed"


def _with_day(trades: DataFrame) -> DataFrame:
    return trades.withColumn("sale_day", utc_day("created"))


def sales_totals(trades: DataFrame) -> DataFrame:
    """Number, amount and fee of completed trades per seller and UTC day; NULLs are groups, too."""
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,2)")).cast("decimal(38,2)").alias(c)
    return _with_day(trades).where(F.col("status") == COMPLETED).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("sales"), exact("amount"), exact("fee"))


def _by_month(totals: DataFrame) -> DataFrame:
    return totals.withColumn(MONTH, F.trunc("sale_day", "month")).hint("rebalance", MONTH)


def store_totals(trades: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Replace the totals by those of all given trades."""
    warehouse.replace(table, _by_month(sales_totals(trades)), [MONTH])


def refresh_totals(trades: DataFrame, changes: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Correct the stored totals of ``trades`` after ``changes`` of the trades table.

    A seller day that has lost its last sale stays as a total of 0 sales, which
    ``read_totals`` leaves out.
    """
    last = last_placed_changes(changes, "trades").checkpoint()
    now = apply_last_changes(trades, last)
    ids = last.select("id")
    touched = _with_day(trades.join(ids, "id", "left_semi")).select(*GROUP).unionByName(_with_day(now.join(ids, "id", "left_semi")).select(*GROUP))
    touched = touched.distinct().select(*[F.col(c).alias("_" + c) for c in GROUP]).checkpoint()
    same = F.col("seller_id").eqNullSafe(F.col("_seller_id")) & F.col("sale_day").eqNullSafe(F.col("_sale_day"))
    # Trades are summed before they meet the touched groups, so a large seller is one row a day there.
    counted = touched.join(sales_totals(now), same, "left").select(
        F.col("_seller_id").alias("seller_id"), F.col("_sale_day").alias("sale_day"), F.coalesce("sales", F.lit(0)).alias("sales"), "amount", "fee"
    )
    stored = warehouse.read(table)
    months = touched.select(F.trunc("_sale_day", "month").alias("_month")).distinct()
    others = stored.join(months, stored[MONTH].eqNullSafe(months["_month"]), "left_semi").join(touched, same, "left_anti").drop(MONTH)
    warehouse.overwrite_partitions(table, _by_month(others.unionByName(counted)))


def read_totals(warehouse: Warehouse, table: str) -> DataFrame:
    """The totals of all seller days with at least one sale."""
    return warehouse.read(table).where("sales > 0").drop(MONTH)
