"""Hot-key-safe running aggregates equal plain per-key windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import running_within_keys
from tidemark.operators.splits import number_rows


def _rows(seed: int, n: int = 3000):
    # Fewer rows than partitions leaves many partitions empty.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about a third of all rows.
        key = 7 if rnd.random() < 0.34 else rnd.randint(0, 200)
        value = None if rnd.random() < 0.2 else rnd.randint(-1000, 1000)
        rows.append((key, rnd.choice(["a", "b", None]), i, value))
    return rows


@pytest.mark.parametrize("partitions", [3, 7, 16, 200])
@pytest.mark.parametrize("descending", [False, True])
def test_matches_plain_window(spark, partitions, descending):
    df = spark.createDataFrame(_rows(partitions), "k long, g string, seq long, v long")
    aggs = {"mx": ("max", "v"), "mn": ("min", "v"), "sm": ("sum", "v"), "lst": ("last", "v")}
    got = running_within_keys(df, ["k", "g"], ["seq"], aggs, descending=descending, partitions=partitions)
    order = F.col("seq").desc() if descending else F.col("seq").asc()
    w = Window.partitionBy("k", "g").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "k", "g", "seq", "v",
        F.max("v").over(w).alias("mx"),
        F.min("v").over(w).alias("mn"),
        F.sum("v").over(w).alias("sm"),
        F.last("v", ignorenulls=True).over(w).alias("lst"),
    )
    cols = ["k", "g", "seq", "v", "mx", "mn", "sm", "lst"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_hot_key_is_spread_over_partitions(spark):
    df = spark.createDataFrame(_rows(1), "k long, g string, seq long, v long").where("k = 7")
    parts = (
        df.repartitionByRange(8, "k", "g", "seq").select(F.spark_partition_id().alias("p")).distinct().count()
    )
    assert parts > 1


def test_number_rows_is_dense(spark):
    df = spark.range(0, 500).select((F.col("id") * 3).alias("lo"))
    got = sorted(tuple(r) for r in number_rows(df, ["lo"]).select("lo", "row_index").collect())
    assert got == [(i * 3, i) for i in range(500)]
