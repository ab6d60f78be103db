"""Planning read ranges from the data: balanced, adaptive and checksummed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ranges as R
from tidemark.operators.sequence import running_within_keys


def number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row_index`` (0, 1, ...) in ``order`` without moving all rows to
    one task: a running count over range partitions."""
    counted = running_within_keys(
        df.withColumn("_all", F.lit(0)).withColumn("_one", F.lit(1)), ["_all"], order, {"row_index": ("sum", "_one")}
    )
    return counted.withColumn("row_index", F.coalesce("row_index", F.lit(0))).drop("_all", "_one")


def balanced_ranges(df: DataFrame, column: str, count: int, accuracy: int = 10_000) -> DataFrame:
    """``count`` ranges of about equal row counts from approximate quantiles.

    The quantile sketch is merged from per-partition sketches; only the
    ``count - 1`` edges reach the driver.  Range 0 is open below and also
    holds NULL keys, the last range is open above, and ``rows`` is the exact
    count per range for the edges produced.
    """
    R._check_count(count)
    spark = df.sparkSession
    probs = [i / count for i in range(1, count)]
    edges = []
    if probs:
        edges = df.agg(F.percentile_approx(F.col(column).cast("double"), probs, accuracy)).first()[0] or []
    key = F.col(column).cast("double")
    sid = F.lit(0)
    for e in edges:
        sid = sid + F.when(key >= F.lit(e), 1).otherwise(0)
    sid = F.coalesce(sid, F.lit(0)) if edges else F.lit(0)
    counts = df.groupBy(sid.cast("int").alias("split_id")).agg(F.count(F.lit(1)).alias("rows"))
    bounds = [None] + [float(e) for e in edges] + [None]
    if not edges:
        bounds = [None] * (count + 1)
    table = spark.createDataFrame(
        [(i, bounds[i], bounds[i + 1]) for i in range(count)], "split_id int, lo double, hi double"
    )
    return table.join(counts, "split_id", "left").select(
        "split_id", "lo", "hi", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


#: Halvings that one pass counts beyond those that evenly spread keys would need.
_DEEPER = 4


def _halved(cell: Column, key: Column) -> Column:
    """The half of the range ``cell`` (a, b) that holds the key; one value stays whole."""
    # Exact integer midpoint: the width is non-negative, so a shift is div 2.
    mid = cell["a"] + F.shiftright(cell["b"] - cell["a"], 1)
    below, above = F.struct(cell["a"].alias("a"), mid.alias("b")), F.struct(mid.alias("a"), cell["b"].alias("b"))
    return F.when(cell["b"] - cell["a"] <= 1, cell).when(key < mid, below).otherwise(above)


def adaptive_ranges(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Halve ``[min, max + 1)`` of an integer key until no range holds more
    than ``limit`` rows (or spans a single value).

    One pass counts the rows in small cells, several halvings down, and adds the
    counts up to those of all larger ranges.  Only rows of cells that still hold
    too many (where keys are crowded) are read in a further pass.
    """
    spark = df.sparkSession
    keys = df.where(F.col(column).isNotNull()).select(F.col(column).cast("long").alias("k"))
    total = keys.agg(F.min("k").alias("lo"), F.max("k").alias("hi"), F.count("k").alias("rows")).first()
    if total["lo"] is None:
        return spark.createDataFrame([], "split_id int, lo bigint, hi bigint, rows bigint")
    steps = F.sequence(F.lit(1), F.lit(max(total["rows"] // max(limit, 1), 1).bit_length() + _DEEPER))
    whole = F.struct(F.lit(total["lo"]).cast("long").alias("a"), F.lit(total["hi"] + 1).cast("long").alias("b"))
    rows, done = keys.withColumn("top", whole), None
    while True:
        leaf = F.aggregate(steps, F.col("top"), lambda cell, _: _halved(cell, F.col("k")))
        cells = rows.withColumn("leaf", leaf)
        counts = cells.groupBy("top", "leaf").agg(F.count(F.lit(1)).alias("rows"))
        # All keys of a cell lie in the same larger ranges, so its first value stands for them.
        path = F.aggregate(steps, F.array("top"), lambda found, _: F.concat(found, F.array(_halved(F.element_at(found, -1), F.col("leaf")["a"]))))
        inside = counts.select("rows", "leaf", "top", F.explode(F.array_distinct(path)).alias("cell"))
        sums = inside.groupBy("cell").agg(
            F.sum("rows").alias("rows"), F.max(F.col("cell") == F.col("leaf")).alias("is_leaf"), F.max(F.col("cell") == F.col("top")).alias("is_top")
        ).checkpoint()
        crowded = (F.col("rows") > limit) & (F.col("cell.b") - F.col("cell.a") > 1)
        mid = F.col("cell.a") + F.shiftright(F.col("cell.b") - F.col("cell.a"), 1)
        halves = F.array(F.struct(F.col("cell.a").alias("a"), mid.alias("b")), F.struct(mid.alias("a"), F.col("cell.b").alias("b")))
        # Both halves of a split range count, also one without rows.
        parts = sums.where(crowded & ~F.col("is_leaf")).select(F.explode(halves).alias("cell")).join(sums.select("cell", "rows"), "cell", "left")
        if done is None:
            parts = parts.unionByName(sums.where("is_top").select("cell", "rows"))
        ended = parts.withColumn("rows", F.coalesce("rows", F.lit(0))).where(~crowded)
        done = ended if done is None else done.unionByName(ended)
        still = sums.where(crowded & F.col("is_leaf")).select(F.col("cell").alias("leaf"))
        if still.isEmpty():
            break
        rows = cells.join(still, "leaf").select("k", F.col("leaf").alias("top")).checkpoint()
    numbered = number_rows(done.select(F.col("cell.a").alias("lo"), F.col("cell.b").alias("hi"), "rows"), ["lo"])
    return numbered.select(F.col("row_index").cast("int").alias("split_id"), "lo", "hi", "rows")


def integer_plan(df: DataFrame, column: str, count: int) -> R.SplitPlan | None:
    """Integer split plan from the key bounds of ``df`` (None if no key)."""
    b = df.agg(F.min(column), F.max(column)).first()
    return None if b[0] is None else R.plan_integer(b[0], b[1], count)


def range_checksums(
    df: DataFrame, column: str, count: int, sums: dict[str, str], plan: R.SplitPlan | None = None
) -> DataFrame:
    """Rows, exact sums and key range per integer split range, empty ranges
    included; NULL keys count in range 0.  Pass the same ``plan`` to compare
    two tables range by range."""
    spark = df.sparkSession
    if plan is None:
        plan = integer_plan(df, column, count)
    if plan is None:
        sid = F.lit(0)
        n = 1
    else:
        sid = R.split_id(plan, F.col(column))
        n = plan.count
    aggs = [F.count(F.lit(1)).alias("rows")]
    for out, (col, dtype) in sums.items():
        aggs.append(F.sum(F.col(col).cast(dtype)).cast(dtype).alias(out))
    aggs += [F.min(column).alias("min_id"), F.max(column).alias("max_id")]
    counts = df.groupBy(sid.cast("int").alias("split_id")).agg(*aggs)
    ids = spark.createDataFrame([(i,) for i in range(n)], "split_id int")
    out = ids.join(counts, "split_id", "left")
    return out.withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))


def reconcile_ranges(source: DataFrame, copy: DataFrame, column: str, count: int, sums: dict[str, str]) -> DataFrame:
    """Compare a table with its copy range by range.

    Both sides are cut with the source's plan and reduced to one row per
    range (a map-side-combined aggregate), so only ``count`` rows per side
    are joined.  ``matches`` is true when rows and every sum agree.
    """
    plan = integer_plan(source, column, count)
    a = range_checksums(source, column, count, sums, plan)
    b = range_checksums(copy, column, count, sums, plan)
    names = ["rows", *sums]
    a = a.select("split_id", *[F.col(c).alias("source_" + c) for c in names])
    b = b.select("split_id", *[F.col(c).alias("copy_" + c) for c in names])
    j = a.join(b, "split_id", "full_outer")
    same = F.lit(True)
    for c in names:
        same = same & F.col("source_" + c).eqNullSafe(F.col("copy_" + c))
    return j.select(
        "split_id", *[F.col(p + c) for c in names for p in ("source_", "copy_")], same.alias("matches")
    )


#: Keys that the edges of text ranges are taken from; each range then holds its share of rows to within about 0.5 %.
SAMPLED_KEYS = 100_000


def text_edges(df: DataFrame, column: str, count: int, sample: int = SAMPLED_KEYS) -> list[str]:
    """Lower edges of all ranges but the first, which cut a text key into ranges of about equal row counts.

    They come from a random sample of bounded size, or from all keys if there are no
    more.  Texts sort by code point, as stored.
    """
    if count < 1:
        raise ValueError("the number of ranges must be at least 1")
    keys = df.select(F.col(column).alias("key")).where("key IS NOT NULL")
    rows = keys.count()
    if rows > sample:
        keys = keys.sample(sample / rows, seed=1)
    placed = keys.withColumn("place", F.row_number().over(Window.orderBy("key")) - 1).withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy()))
    part = F.floor(F.col("place") * count / F.col("rows"))
    # The first key of each part; equal keys that reach into it belong to it as a whole.
    firsts = placed.groupBy(part.alias("part")).agg(F.min("key").alias("edge")).where("part > 0").orderBy("part")
    return [r["edge"] for r in firsts.collect()]


def with_text_split(df: DataFrame, column: str, count: int) -> DataFrame:
    """Add ``split_id``, from 0 to ``count`` - 1: the range of a text key that the row lies in.

    Equal keys share a range, and every key of a lower range sorts before those of a
    higher one.  NULL keys are in the first range.
    """
    edges = F.array(*[F.lit(edge) for edge in text_edges(df, column, count)]).cast("array<string>")
    return df.withColumn("split_id", F.coalesce(F.size(F.filter(edges, lambda edge: edge <= F.col(column))), F.lit(0)).cast("int"))
