"""Range arithmetic for parallel split reads.

A split read cuts the key space between the smallest and largest key into
``n`` ranges of equal width.  The bounds are one aggregated row; everything
else is computed here in Python integers (so the largest 64-bit key cannot
overflow) and turned into either SQL predicates for a JDBC source or a
``split_id`` column expression for a file source.

Rules, by key kind, with ``end = hi + pad`` and ``width = (end - lo) / n``:

* integer keys: pad 1, integer division;
* floating keys: pad 1.0, real division, edges rounded half up to
  six decimals;
* date and timestamp keys: epoch seconds in UTC (dates at midnight),
  pad 1000, integer division.

A width of ``min_width`` (1000) or less gives a single range ``[lo, end)``.
Otherwise there are exactly ``n`` ranges; range ``i`` starts at
``lo + i * width`` and the last one ends at ``end``.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WIDTH = 1000

INTEGER = "integer"
FLOAT = "float"
TIME = "time"

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOAT_TYPES = (T.FloatType, T.DoubleType)
_TIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def key_kind(dtype: T.DataType) -> str:
    """How a key of this type is split; raises for types that cannot be."""
    if isinstance(dtype, _INTEGER_TYPES):
        return INTEGER
    if isinstance(dtype, T.DecimalType):
        return INTEGER if dtype.scale == 0 else FLOAT
    if isinstance(dtype, _FLOAT_TYPES):
        return FLOAT
    if isinstance(dtype, _TIME_TYPES):
        return TIME
    raise TypeError(f"cannot split a read on a key of type {dtype.simpleString()}")


def key_units(column: Column, dtype: T.DataType) -> Column:
    """The key in the units ranges are cut in: its value, or UTC epoch seconds."""
    if isinstance(dtype, T.DateType):
        return F.unix_date(column).cast("long") * F.lit(86400)
    if isinstance(dtype, T.TimestampType):
        return F.unix_seconds(column)
    if isinstance(dtype, T.TimestampNTZType):
        # A wall-clock time, read as UTC whatever the session time zone.
        return F.unix_seconds(F.from_utc_timestamp(column.cast(T.TimestampType()), F.current_timezone()))
    if isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        return column
    if isinstance(dtype, T.DecimalType):
        return column.cast("double")
    return column


def round6(value: float) -> float:
    """Round half up to six decimals, the same for every locale."""
    return float(Decimal(repr(value)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


@dataclass(frozen=True)
class SplitPlan:
    """Ranges of one split read.

    ``edges`` has ``count + 1`` entries: ``lo``, the interior edges, ``end``.
    Range ``i`` is ``[edges[i], edges[i + 1])``.
    """

    kind: str
    lo: int | float
    end: int | float
    count: int
    width: int | float
    edges: tuple

    @property
    def interior(self) -> tuple:
        return self.edges[1:-1]


def _check_count(count: int) -> None:
    if count is None or int(count) < 1:
        raise ValueError(f"split count must be at least 1, got {count!r}")


def plan_integer(lo: int, hi: int, count: int, min_width: int = MIN_WIDTH) -> SplitPlan:
    _check_count(count)
    lo, end = int(lo), int(hi) + 1
    width = (end - lo) // count
    if width <= min_width:
        return SplitPlan(INTEGER, lo, end, 1, width, (lo, end))
    edges = tuple(lo + i * width for i in range(count)) + (end,)
    return SplitPlan(INTEGER, lo, end, count, width, edges)


def plan_time(lo_seconds: int, hi_seconds: int, count: int, min_width: int = MIN_WIDTH) -> SplitPlan:
    _check_count(count)
    lo, end = int(lo_seconds), int(hi_seconds) + 1000
    width = (end - lo) // count
    if width <= min_width:
        return SplitPlan(TIME, lo, end, 1, width, (lo, end))
    edges = tuple(lo + i * width for i in range(count)) + (end,)
    return SplitPlan(TIME, lo, end, count, width, edges)


def plan_float(lo: float, hi: float, count: int, min_width: int = MIN_WIDTH) -> SplitPlan:
    _check_count(count)
    lo, end = float(lo), float(hi) + 1.0
    width = (end - lo) / count
    if width <= min_width:
        return SplitPlan(FLOAT, lo, end, 1, width, (lo, end))
    edges = tuple(round6(lo + i * width) for i in range(count)) + (round6(end),)
    return SplitPlan(FLOAT, lo, end, count, width, edges)


def plan_for(kind: str, lo, hi, count: int, min_width: int = MIN_WIDTH) -> SplitPlan:
    if kind == INTEGER:
        return plan_integer(lo, hi, count, min_width)
    if kind == FLOAT:
        return plan_float(lo, hi, count, min_width)
    return plan_time(lo, hi, count, min_width)


def split_id(plan: SplitPlan, key: Column) -> Column:
    """Range number of a key (in key units), with open outer ranges.

    Keys below ``lo`` and NULL keys go to range 0, keys at or past ``end`` to
    the last range, so every row lands in exactly one range.
    """
    if plan.count == 1:
        return F.lit(0)
    if plan.kind == FLOAT:
        # The range is the number of (rounded) interior edges at or below the
        # key.  Widths exceed min_width and rounding moves an edge by at most
        # 5e-7, so the unrounded bucket is off by at most one: compute it and
        # correct it against the neighbouring rounded edges.
        edges = F.array(*[F.lit(float(e)) for e in plan.edges[:-1]])
        raw = F.floor((key.cast("double") - F.lit(plan.lo)) / F.lit(plan.width))
        b = F.least(F.greatest(raw, F.lit(0)), F.lit(plan.count - 1)).cast("int")
        lower = F.element_at(edges, b + 1)
        upper = F.element_at(edges, F.least(b + 2, F.lit(plan.count)))
        b = F.when((b > 0) & (key < lower), b - 1).when((b < plan.count - 1) & (key >= upper), b + 1).otherwise(b)
        return F.coalesce(b, F.lit(0)).cast("int")
    # Exact integral division in 38-digit decimals, so keys near the 64-bit
    # limits cannot overflow; negative offsets (keys below lo) clamp to 0.
    offset = key.cast("decimal(38,0)") - F.lit(plan.lo).cast("decimal(38,0)")
    bucket = F.call_function("div", offset, F.lit(plan.width).cast("decimal(38,0)"))
    bucket = F.least(F.greatest(bucket, F.lit(0)), F.lit(plan.count - 1))
    return F.coalesce(bucket, F.lit(0)).cast("int")


def closed_bounds(plan: SplitPlan) -> tuple[int | float, int | float]:
    """Where closed ranges start and end: ``[lo, end)``, for floats at rounded edges."""
    return (round6(plan.lo), round6(plan.end)) if plan.kind == FLOAT else (plan.lo, plan.end)


def in_closed_ranges(plan: SplitPlan, key: Column) -> Column:
    """Whether closed ranges return a row with this key (in key units); never for NULL."""
    lo, end = closed_bounds(plan)
    return F.coalesce((key >= F.lit(lo)) & (key < F.lit(end)), F.lit(False))


def range_predicates(plan: SplitPlan, key_sql: str, literal, closed: bool = False) -> list[str]:
    """One SQL predicate per range, for ``DataFrameReader.jdbc(predicates=...)``.

    ``key_sql`` is the quoted key column and ``literal`` renders an edge as a
    SQL literal in the key's units.  The outer ranges are open and the first
    one also takes NULL keys, so the ranges together return every row once.
    With ``closed`` the outer ranges end at the bounds, and NULL keys and keys
    outside the bounds are in no range.
    """
    if closed:
        lo, end = closed_bounds(plan)
        edges = (lo, *plan.interior, end)
        return [f"{key_sql} >= {literal(a)} AND {key_sql} < {literal(b)}" for a, b in zip(edges[:-1], edges[1:])]
    if plan.count == 1:
        return ["1=1"]
    preds = []
    for i in range(plan.count):
        parts = []
        if i > 0:
            parts.append(f"{key_sql} >= {literal(plan.edges[i])}")
        if i < plan.count - 1:
            parts.append(f"{key_sql} < {literal(plan.edges[i + 1])}")
        pred = " AND ".join(parts)
        if i == 0:
            pred = f"({pred} OR {key_sql} IS NULL)"
        preds.append(pred)
    return preds
