"""Whole-table and split reads of a source table.

Two sources share one interface:

* ``FileSource`` reads a Parquet (or other file-format) table.  Spark already
  reads files in parallel splits, so a split read is one scan that tags each
  row with its range (an expression over the key, no shuffle).
* ``JdbcSource`` reads a database table.  The key bounds are fetched with one
  aggregate query run in the database, and a split read passes one predicate
  per range, so each range becomes one Spark partition and one query.

Both return the rows unchanged; ``split_id`` is added only on request.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import ranges as R

SPLIT_ID = "split_id"


@dataclass(frozen=True)
class KeyBounds:
    """Largest and smallest non-NULL key, in key units; both None if no key."""

    max_value: float | int | None
    min_value: float | int | None

    @property
    def empty(self) -> bool:
        return self.max_value is None or self.min_value is None


def _field(schema: T.StructType, column: str) -> T.StructField:
    for f in schema.fields:
        if f.name == column:
            return f
    for f in schema.fields:
        if f.name.lower() == column.lower():
            return f
    raise KeyError(f"no column {column!r} in {schema.simpleString()}")


class FileSource:
    """A table stored as files, read with ``spark.read``."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self.options = dict(options or {})

    def read(self) -> DataFrame:
        return self.spark.read.format(self.fmt).options(**self.options).load(self.path)

    @property
    def schema(self) -> T.StructType:
        return self.read().schema

    def key_bounds(self, column: str) -> KeyBounds:
        """Bounds of the raw column, converted to key units afterwards.

        Aggregating the plain column (not an expression of it) lets Spark
        answer from Parquet footers when aggregate pushdown is enabled
        (``spark.sql.parquet.aggregatePushdown``); the conversion is monotonic,
        so converting the bounds gives the bounds of the units.
        """
        df = self.read()
        f = _field(df.schema, column)
        raw = df.agg(F.max(f.name).alias("hi"), F.min(f.name).alias("lo"))
        row = raw.select(
            R.key_units(F.col("hi"), f.dataType).alias("max_value"),
            R.key_units(F.col("lo"), f.dataType).alias("min_value"),
        ).first()
        return KeyBounds(row["max_value"], row["min_value"])

    def plan(self, column: str, count: int, min_width: int = R.MIN_WIDTH) -> R.SplitPlan | None:
        f = _field(self.schema, column)
        kind = R.key_kind(f.dataType)
        R._check_count(count)
        bounds = self.key_bounds(f.name)
        if bounds.empty:
            return None
        return R.plan_for(kind, bounds.min_value, bounds.max_value, count, min_width)

    def scan(
        self,
        split_column: str | None = None,
        split_count: int | None = None,
        with_split_id: bool = False,
        min_width: int = R.MIN_WIDTH,
        plan: R.SplitPlan | None = None,
        closed: bool = False,
    ) -> DataFrame:
        """All rows; with a split column and count, tagged by key range.

        A table with no non-NULL key is read unsplit (range 0).  A ``plan``
        computed earlier (by ``plan``) saves a second bounds query.  With
        ``closed`` a split read returns only rows with a key inside the bounds.
        """
        df = self.read()
        if not split_column or split_count is None:
            return df.withColumn(SPLIT_ID, F.lit(0)) if with_split_id else df
        f = _field(df.schema, split_column)
        R.key_kind(f.dataType)
        R._check_count(split_count)
        if closed:
            plan = plan or self.plan(f.name, split_count, min_width)
            df = df.where(R.in_closed_ranges(plan, R.key_units(F.col(f.name), f.dataType)) if plan else F.lit(False))
        if not with_split_id:
            # Files are already read in parallel splits; without a range tag
            # there is nothing to compute from the key.
            return df
        if plan is None:
            plan = self.plan(f.name, split_count, min_width)
        if plan is None:
            return df.withColumn(SPLIT_ID, F.lit(0))
        return df.withColumn(SPLIT_ID, R.split_id(plan, R.key_units(F.col(f.name), f.dataType)))


#: Seconds without an answer after which a connection counts as dead.
TIMEOUT = 120


def _timeouts_for(url: str) -> dict[str, str]:
    """Connect and socket timeouts, in the unit that the database's driver takes."""
    if url.startswith(("jdbc:mysql", "jdbc:mariadb")):
        value = str(TIMEOUT * 1000)
    elif url.startswith("jdbc:postgresql"):
        value = str(TIMEOUT)
    else:
        return {}
    return {"connectTimeout": value, "socketTimeout": value}


def _quote_for(url: str) -> str:
    return "`" if url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'


@dataclass
class JdbcSource:
    """A database table read over JDBC.

    ``options`` are passed to every read and override the defaults (a fetch
    size of 500 rows, and timeouts, so that a dead connection fails instead of
    hanging); the credentials are kept out of ``repr``.
    """

    spark: SparkSession
    url: str
    table: str
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    options: dict = field(default_factory=dict)
    quote: str | None = None

    DEFAULTS = {"fetchsize": "500"}

    def _q(self, name: str) -> str:
        q = self.quote or _quote_for(self.url)
        return f"{q}{name}{q}"

    def properties(self) -> dict:
        props = self.DEFAULTS | _timeouts_for(self.url)
        props.update({k: str(v) for k, v in self.options.items()})
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self._table_sql(), properties=self.properties())

    def _table_sql(self) -> str:
        return ".".join(self._q(p) for p in self.table.split("."))

    @property
    def schema(self) -> T.StructType:
        return self.read().schema

    def key_bounds(self, column: str) -> KeyBounds:
        """Bounds computed in the database: one aggregate query, one row back."""
        f = _field(self.schema, column)
        col = self._q(f.name)
        query = (
            f"SELECT MAX({col}) AS {self._q('max_value')}, MIN({col}) AS {self._q('min_value')} "
            f"FROM {self._table_sql()}"
        )
        props = self.properties()
        reader = self.spark.read.format("jdbc").option("url", self.url).option("query", query)
        for k, v in props.items():
            reader = reader.option(k, v)
        row = reader.load().first()
        hi, lo = row[0], row[1]
        return KeyBounds(_to_units(hi, f.dataType), _to_units(lo, f.dataType))

    def plan(self, column: str, count: int, min_width: int = R.MIN_WIDTH) -> R.SplitPlan | None:
        f = _field(self.schema, column)
        kind = R.key_kind(f.dataType)
        R._check_count(count)
        bounds = self.key_bounds(f.name)
        if bounds.empty:
            return None
        return R.plan_for(kind, bounds.min_value, bounds.max_value, count, min_width)

    def predicates(self, column: str, plan: R.SplitPlan, closed: bool = False) -> list[str]:
        f = _field(self.schema, column)
        return R.range_predicates(plan, self._q(f.name), _literal_for(f.dataType), closed)

    def scan(
        self,
        split_column: str | None = None,
        split_count: int | None = None,
        with_split_id: bool = False,
        min_width: int = R.MIN_WIDTH,
        plan: R.SplitPlan | None = None,
        closed: bool = False,
    ) -> DataFrame:
        """All rows; with a split column and count, one partition per range.

        Range ``i`` is partition ``i``, so ``split_id`` is the partition id
        taken directly above the scan.  With ``closed`` a split read returns
        only rows with a key inside the bounds.
        """
        if not split_column or split_count is None:
            df = self.read()
            return df.withColumn(SPLIT_ID, F.lit(0)) if with_split_id else df
        if plan is None:
            plan = self.plan(split_column, split_count, min_width)
        if plan is None:
            df = self.read().where(F.lit(not closed))
            return df.withColumn(SPLIT_ID, F.lit(0)) if with_split_id else df
        preds = self.predicates(split_column, plan, closed)
        df = self.spark.read.jdbc(self.url, self._table_sql(), predicates=preds, properties=self.properties())
        return df.withColumn(SPLIT_ID, F.spark_partition_id()) if with_split_id else df


def _to_units(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.DateType):
        return (value - dt.date(1970, 1, 1)).days * 86400
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return math.floor(value.timestamp())
    if isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        return int(value)
    if isinstance(dtype, (T.DecimalType, T.FloatType, T.DoubleType)):
        return float(value)
    return int(value)


def _literal_for(dtype: T.DataType):
    """Render an edge in key units as a SQL literal of the key's type."""
    if isinstance(dtype, T.DateType):

        def date_literal(seconds: int) -> str:
            # A date belongs to the range that holds its midnight, so round
            # the edge up to the next midnight.
            days = -(-int(seconds) // 86400)
            return "{d '" + (dt.date(1970, 1, 1) + dt.timedelta(days=days)).isoformat() + "'}"

        return date_literal
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):

        def ts_literal(seconds: int) -> str:
            t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(seconds))
            return "{ts '" + t.strftime("%Y-%m-%d %H:%M:%S") + "'}"

        return ts_literal
    if isinstance(dtype, (T.FloatType, T.DoubleType)) or (isinstance(dtype, T.DecimalType) and dtype.scale > 0):
        return lambda v: f"{float(v):.6f}" if math.isfinite(float(v)) else repr(float(v))
    return lambda v: str(int(v))
