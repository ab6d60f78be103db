"""JDBC split reads: bounds, predicates and options, without a database.

The schema and bounds normally come from the database; here they are set
directly so the range planning and SQL rendering can be checked alone.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from tidemark.plans.snapshot import load_snapshot
from tidemark.sources.settings import TableSettings
from tidemark.sources.scan import JdbcSource, KeyBounds, _to_units

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("email", T.StringType()),
    ]
)


class OfflineSource(JdbcSource):
    """A JDBC source whose schema and key bounds are given, not queried."""

    bounds: dict = {}

    @property
    def schema(self):
        return SCHEMA

    def key_bounds(self, column):
        return self.bounds[column]


def _source(spark, url="jdbc:mysql://db.example.test/market", **kw):
    # Host, user and password are made up for the test; nothing connects.
    src = OfflineSource(spark, url, "members", user="copier", password="not-a-real-password", **kw)
    src.bounds = {
        "id": KeyBounds(4003, 0),
        "price": KeyBounds(4999.0, 0.0),
        "created": KeyBounds(1706660032 - 1000, 1704067207),
        "birth_date": KeyBounds(996624000 - 1000 + 1000, 788918400),
    }
    return src


def test_integer_predicates_are_quoted_for_the_dialect(spark):
    src = _source(spark)
    preds = src.predicates("id", src.plan("id", 4))
    assert preds == [
        "(`id` < 1001 OR `id` IS NULL)",
        "`id` >= 1001 AND `id` < 2002",
        "`id` >= 2002 AND `id` < 3003",
        "`id` >= 3003",
    ]
    ansi = _source(spark, url="jdbc:postgresql://db.example.test/market")
    assert ansi.predicates("id", ansi.plan("id", 4))[1] == '"id" >= 1001 AND "id" < 2002'


def test_time_and_date_predicates_use_escape_literals(spark):
    src = _source(spark)
    ts = src.predicates("created", src.plan("created", 4))
    assert ts[1].startswith("`created` >= {ts '2024-01-08 ")
    dates = src.predicates("birth_date", src.plan("birth_date", 4))
    assert dates[1] == "`birth_date` >= {d '1996-08-25'} AND `birth_date` < {d '1998-04-18'}"


def test_float_edges_have_six_decimals(spark):
    src = _source(spark)
    preds = src.predicates("price", src.plan("price", 4))
    assert preds[1] == "`price` >= 1250.000000 AND `price` < 2500.000000"


def test_string_keys_are_rejected(spark):
    with pytest.raises(TypeError, match="string"):
        _source(spark).plan("email", 4)


def test_options_override_defaults_and_hide_credentials(spark):
    src = _source(spark, options={"fetchsize": 1000, "sessionInitStatement": "SET time_zone='+00:00'"})
    props = src.properties()
    assert props["fetchsize"] == "1000" and props["user"] == "copier"
    assert "not-a-real-password" not in repr(src)


def test_bounds_units():
    assert _to_units(dt.date(1970, 1, 2), T.DateType()) == 86400
    assert _to_units(dt.datetime(1970, 1, 1, 0, 0, 1, 900000), T.TimestampType()) == 1
    assert _to_units(dt.datetime(1969, 12, 31, 23, 59, 59, 500000), T.TimestampType()) == -1


@pytest.mark.parametrize(("url", "timeout"), [("jdbc:mysql://db.example.test/m", "120000"), ("jdbc:postgresql://db.example.test/m", "120")])
def test_dead_connections_time_out(spark, url, timeout):
    assert _source(spark, url).properties()["socketTimeout"] == timeout
    assert _source(spark, url, options={"socketTimeout": 5}).properties()["socketTimeout"] == "5"


class RecordingSession:
    """Stands in for a session: notes what would be read from the database, and returns made-up rows."""

    def __init__(self, spark):
        self.spark, self.read, self.asked = spark, self, []

    def jdbc(self, url, table, predicates=None, properties=None):
        self.asked.append(predicates)
        return self.spark.range(2).selectExpr("id", "'x' AS email")


@pytest.mark.parametrize(("width", "ranges"), [(1000, 4), (1001, 1), (10, 4)])
def test_snapshot_reads_one_range_per_query(spark, width, ranges):
    session = RecordingSession(spark)
    settings = TableSettings("members", "id", 4, min_split_width=width, exclude_columns=("email",))
    rows = load_snapshot(_source(session), settings)
    assert rows.columns == ["id", "binlog_ts_ms", "binlog_pos", "binlog_row"]
    assert [len(predicates) for predicates in session.asked] == [ranges]


def test_snapshot_without_split_is_one_query(spark):
    session = RecordingSession(spark)
    load_snapshot(_source(session), TableSettings("members"))
    assert session.asked == [None]
