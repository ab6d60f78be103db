"""Running aggregates over each key's rows in order, safe for hot keys.

A plain window ``partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a record that receives a third of all changes would be handled
by a single task.  ``running_within_keys`` instead range-partitions on
``(key, order)``: a hot key is cut into consecutive slices spread over many
partitions.  Each partition computes the running aggregates of its slices
locally, and the value carried in from earlier slices of the same key is
computed from one summary row per partition (so the carry table is bounded
by the partition count, not by the data) and broadcast back.  The
range-partitioned rows are checkpointed once so that every branch sees the
same slices.

Supported aggregates over the rows strictly before each row of its key:
``max``, ``min``, ``sum`` and ``last`` (the last non-NULL value).  A lag is a
``last`` over a never-NULL column; a lead is a ``last`` in reversed order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

KINDS = ("max", "min", "sum", "last")


def _agg(kind: str, col: Column) -> Column:
    if kind == "max":
        return F.max(col)
    if kind == "min":
        return F.min(col)
    if kind == "sum":
        return F.sum(col)
    if kind == "last":
        return F.last(col, ignorenulls=True)
    raise ValueError(f"unknown running aggregate {kind!r}; use one of {KINDS}")


def _combine(kind: str, earlier: Column, later: Column) -> Column:
    if kind == "max":
        return F.greatest(earlier, later)
    if kind == "min":
        return F.least(earlier, later)
    if kind == "sum":
        return F.when(earlier.isNull(), later).when(later.isNull(), earlier).otherwise(earlier + later)
    return F.coalesce(later, earlier)


def running_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, tuple[str, str]],
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add one column per ``aggs`` entry ``name: (kind, column)``: the
    aggregate of ``column`` over the rows of the same key that come strictly
    before the row in the order of the ``order`` columns (ascending with
    NULLs first, or the exact reverse when ``descending``).  The order should
    be total within a key (add tie-breakers), otherwise ties are ordered
    arbitrarily.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(*[F.col(k) for k in keys])
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]

    # The partition id is read by several branches of the plan, and a
    # recomputed range exchange may sample different boundaries, so the
    # partitioned rows are materialised once with a reliable checkpoint in
    # the shared checkpoint folder; every branch, and any recomputation after
    # a lost executor, then sees the same slices.
    ensure_checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(n, *[F.col(k) for k in keys], *sort)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    # Running aggregates inside each partition's slice of a key.
    before = Window.partitionBy("_part", *keys).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({name: _agg(kind, F.col(c)).over(before) for name, (kind, c) in aggs.items()})

    # One row per non-empty partition: its first and last key.
    edges = ranged.groupBy("_part").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))

    # The whole-slice aggregate of each partition's last key.
    order_struct = F.struct(*[F.col(c) for c in order])
    last_by = F.min_by if descending else F.max_by
    tail_aggs = []
    for name, (kind, c) in aggs.items():
        if kind == "last":
            ordered = F.when(F.col(c).isNotNull(), order_struct)
            tail_aggs.append(last_by(F.col(c), ordered).alias(name))
        else:
            tail_aggs.append(_agg(kind, F.col(c)).alias(name))
    # The edges table has one row per partition, a bound set by the
    # partition count, so broadcasting it is safe at any data size.
    tails = (
        ranged.join(F.broadcast(edges), "_part")
        .where(key == F.col("_last"))
        .groupBy("_part", "_first", "_last")
        .agg(*tail_aggs)
    )

    # Inclusive running combine of slices of the same key, then hand each
    # partition the combine of the previous non-empty partition if that
    # partition ended with this partition's first key.
    by_key = Window.partitionBy("_last").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    running = tails.select(
        "_part", "_first", "_last", *[_agg(kind, F.col(name)).over(by_key).alias(name) for name, (kind, _) in aggs.items()]
    )
    prev = Window.orderBy("_part")
    carry = running.select(
        "_part",
        "_first",
        F.lag("_last").over(prev).alias("_prev_last"),
        *[F.lag(name).over(prev).alias("_carry_" + name) for name in aggs],
    ).where(F.col("_prev_last") == F.col("_first")).drop("_prev_last")

    joined = local.join(F.broadcast(carry), "_part", "left")
    starts = F.coalesce(key == F.col("_first"), F.lit(False))
    out = joined.withColumns(
        {
            name: F.when(starts, _combine(kind, F.col("_carry_" + name), F.col(name))).otherwise(F.col(name))
            for name, (kind, _) in aggs.items()
        }
    )
    return out.drop("_part", "_first", *["_carry_" + name for name in aggs])
