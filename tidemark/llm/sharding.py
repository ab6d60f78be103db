"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a key's hash.  A bucket that holds
too many bytes splits on its next bit, and only such buckets split, so new data
moves few rows.  Each shard is one range of hashes, named by its bits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import running_within_keys
from tidemark.session import ensure_checkpoint_dir

SHARD_BYTES = 64 << 20
#: Cells are this many bits finer than shards would be if all were full.
_FINER = 6
_DEEPEST = 64


def directory(keys: DataFrame, max_bytes: int) -> DataFrame:
    """(depth, prefix, bytes) of every bucket, from rows of (hash, bytes).

    Buckets that no number of bits can split, as all their rows have one hash,
    are returned at the depth of 64 bits with more than max_bytes.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    depth, base = min(_DEEPEST, _FINER + max(0, math.ceil(math.log2(max(total, 1) / max_bytes)))), 0
    buckets, rows = None, keys
    while True:
        cells = rows.groupBy(_prefix("hash", depth).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        levels = cells.select(F.explode(F.sequence(F.lit(base), F.lit(depth))).alias("depth"), "cell", "bytes")
        sums = levels.groupBy("depth", _prefix("cell", F.col("depth") + (_DEEPEST - depth)).alias("prefix")).agg(F.sum("bytes").alias("bytes")).checkpoint()
        split = sums.where(F.col("bytes") > max_bytes)
        above = split.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        reached = sums.withColumn("parent", F.shiftrightunsigned("prefix", 1)).join(above, ["depth", "parent"], "left_semi").drop("parent")
        reached = reached if base else reached.unionByName(sums.where("depth = 0"))
        done = reached.where((F.col("bytes") <= max_bytes) | (F.col("depth") == _DEEPEST))
        buckets = done if buckets is None else buckets.unionByName(done)
        left = split.where(F.col("depth") == depth).select(F.col("prefix").alias("open"))
        if depth == _DEEPEST or left.isEmpty():
            return buckets
        rows = rows.join(left, _prefix("hash", depth) == F.col("open"), "left_semi")
        base, depth = depth, min(_DEEPEST, depth + 16)


def _prefix(value: str, bits: int | Column) -> Column:
    """The leading bits of a 64-bit number whose lower bits are left out already, as far as they are."""
    if isinstance(bits, Column):
        return F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", F.col(value), (F.lit(_DEEPEST) - bits).cast("int")))
    return F.lit(0).cast("long") if bits == 0 else F.shiftrightunsigned(value, _DEEPEST - bits)


def shard(docs: DataFrame, keys: Sequence[str], row_bytes: Column, max_bytes: int = SHARD_BYTES, shard_column: str = "shard") -> DataFrame:
    """The rows of docs with the name of their shard, none of which exceeds max_bytes.

    Rows with equal keys stay together while they fit.  If a single key holds more,
    its rows are dealt out in order over overflow pages, named like `0110-3`.  Its rows
    of more than half of max_bytes get a page each, like `0110-x3`; only one that is
    larger than max_bytes by itself makes a larger shard.  Null keys are keys like
    others, a null size counts as 0, and an empty table gives no rows.  A column of
    docs with the new one's name is replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kept = [c for c in docs.columns if c != shard_column]
    hashed = docs.select(F.struct(*kept).alias("row"), F.xxhash64(*keys).alias("hash"), F.coalesce(row_bytes, F.lit(0)).cast("long").alias("bytes"))
    # One row for each shard: its number is at most a small multiple of all bytes / max_bytes.
    found = directory(hashed.select("hash", "bytes").checkpoint(), max_bytes).toPandas().astype({"depth": int})
    buckets = sorted(((p % (1 << _DEEPEST)) << (_DEEPEST - d), d, size) for d, p, size in found[["depth", "prefix", "bytes"]].itertuples(index=False, name=None))
    names = np.array([format(start >> (_DEEPEST - d), f"0{d}b") if d else "all" for start, d, _ in buckets], object)
    full = np.array([size > max_bytes for _, _, size in buckets], bool)
    known = spark.sparkContext.broadcast((np.array([start for start, _, _ in buckets], np.uint64), names))

    @F.pandas_udf("string")
    def name(hashes: pd.Series) -> pd.Series:
        starts, names = known.value
        return pd.Series(names[np.searchsorted(starts, hashes.to_numpy().astype(np.int64).view(np.uint64), "right") - 1])

    named = hashed.withColumn("shard", name("hash"))
    if full.any():
        overflowing = F.broadcast(spark.createDataFrame([(x,) for x in names[full]], "shard string"))
        named = named.join(overflowing, "shard", "left_anti").select("row", "shard").unionByName(_pages(named.join(overflowing, "shard", "left_semi"), max_bytes))
    return named.select("row.*", F.col("shard").alias(shard_column))


def _pages(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Deal the rows of each overflowing shard out over pages.

    A page takes the rows that begin in its half of max_bytes, and as none of them is
    longer than that half, it stays within the whole.
    """
    half = max(max_bytes // 2, 1)
    large = F.col("bytes") > half
    sized = rows.withColumns({"small": F.when(large, 0).otherwise(F.col("bytes")), "large": large.cast("long")})
    placed = running_within_keys(sized, ["shard"], ["hash", "bytes"], {"before": ("sum", "small"), "larger": ("sum", "large")})
    number = lambda c: F.coalesce(c, F.lit(0)).cast("string")
    page = F.when(F.col("large") == 1, F.concat(F.lit("x"), number("larger"))).otherwise(number(F.floor(F.col("before") / half)))
    return placed.select("row", F.concat_ws("-", "shard", page).alias("shard"))


def write_shards(sharded: DataFrame, path: str, shard_column: str = "shard") -> DataFrame:
    """Write each shard as one Parquet file in a folder of its name under a new path; the rows as read back from there."""
    sharded.repartition(F.col(shard_column)).write.partitionBy(shard_column).parquet(path)
    # With its schema given, a name of digits stays a text.
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
