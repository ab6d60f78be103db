"""Find and mend the rows in which a stored copy differs from its source.

The copy is partitioned by ranges of its key.  Both sides are first reduced to one
hash per range, so that only ranges whose hashes differ are read row by row, and
only those are written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.state import differing_columns
from tidemark.sinks.warehouse import Warehouse

RANGE = "key_range"
#: Keys in a range.
WIDTH = 1_000_000


def _range(key: str, width: int) -> Column:
    """Number of the key's range, negative keys included."""
    return F.expr(f"(`{key}` - pmod(`{key}`, {width})) div {width}")


def store_by_range(rows: DataFrame, warehouse: Warehouse, table: str, key: str = "id", width: int = WIDTH) -> None:
    """Replace the copy, laid out by ranges of its key; rows without a key have a range of their own."""
    warehouse.replace(table, rows.withColumn(RANGE, _range(key, width)).hint("rebalance", RANGE), [RANGE])


def range_hashes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(key_range, n, digest) over the named columns: equal for equal rows in any order, repeats included."""
    # Spark's hashes leave NULLs out, so where they stand is hashed as well.
    values = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    digest = F.struct(F.bit_xor(F.xxhash64(*values)), F.sum(F.hash(*values).cast("long")))
    return rows.groupBy(RANGE).agg(F.count(F.lit(1)).alias("n"), digest.alias("digest"))


def differing_ranges(source: DataFrame, copy: DataFrame, columns: Sequence[str]) -> list[int | None]:
    """Ranges whose rows differ; no more numbers than the copy has, or should have, partitions."""
    a, b = range_hashes(source, columns).alias("a"), range_hashes(copy, columns).alias("b")
    same_range = F.col(f"a.{RANGE}").eqNullSafe(F.col(f"b.{RANGE}"))
    differs = ~F.col("a.n").eqNullSafe(F.col("b.n")) | ~F.col("a.digest").eqNullSafe(F.col("b.digest"))
    found = a.join(b, same_range, "full_outer").where(differs)
    return [r[0] for r in found.select(F.coalesce(f"a.{RANGE}", f"b.{RANGE}")).collect()]


def in_ranges(ranges: Sequence[int | None]) -> Column:
    return F.when(F.col(RANGE).isNull(), F.lit(None in ranges)).otherwise(F.col(RANGE).isin([r for r in ranges if r is not None]))


def compare_rows(source: DataFrame, copy: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row (id, difference, columns) per key whose rows differ.

    The difference is `missing` (only in the source), `extra` (only in the copy),
    `repeated` (several times in the copy) or `changed`, which names the columns.
    Values are compared exactly; NULL equals NULL.
    """
    values = F.struct(*columns)
    a = source.select(F.col(key).alias("a_id"), values.alias("a"))
    b = copy.groupBy(F.col(key).alias("b_id")).agg(F.count(F.lit(1)).alias("n"), F.first(values).alias("b"))
    names = differing_columns("a", "b", columns)
    kind = F.when(F.col("n").isNull(), "missing").when(F.col("a").isNull(), "extra").when(F.col("n") > 1, "repeated").when(F.size(names) > 0, "changed")
    found = a.join(b, F.col("a_id").eqNullSafe(F.col("b_id")), "full_outer").withColumn("difference", kind).where("difference IS NOT NULL")
    none = F.array().cast("array<string>")
    return found.select(F.coalesce("a_id", "b_id").alias("id"), "difference", F.when(F.col("difference") == "changed", names).otherwise(none).alias("columns"))


def differing_rows(source: DataFrame, warehouse: Warehouse, table: str, key: str = "id", width: int = WIDTH) -> DataFrame:
    """Rows in which the stored copy differs from its source, over the copy's columns."""
    copy, source = warehouse.read(table), source.withColumn(RANGE, _range(key, width))
    columns = [c for c in copy.columns if c != RANGE]
    ranges = differing_ranges(source, copy, columns)
    return compare_rows(source.where(in_ranges(ranges)), copy.where(in_ranges(ranges)), key, columns)


def mend_copy(source: DataFrame, warehouse: Warehouse, table: str, key: str = "id", width: int = WIDTH) -> DataFrame:
    """Make the copy equal to its source again; returns the differences found.

    Ranges with a differing row are written anew from the source, each one whole, and
    a range that the source no longer has is dropped.  A run that stops midway
    leaves every range either as it was or mended, and is simply repeated.
    """
    found = differing_rows(source, warehouse, table, key, width).checkpoint()
    ranges = [r[0] for r in found.select(_range("id", width)).distinct().collect()]  # at most all partitions
    if ranges:
        rows = source.withColumn(RANGE, _range(key, width)).where(in_ranges(ranges))
        left = {r[0] for r in rows.select(RANGE).distinct().collect()}
        warehouse.overwrite_partitions(table, rows.hint("rebalance", RANGE))
        warehouse.drop_partitions(table, [{RANGE: None if r is None else str(r)} for r in ranges if r not in left])
    return found
