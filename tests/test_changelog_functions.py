"""Parsing and validation of change rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from tidemark.functions.changelog import (
    ENVELOPE_SCHEMA,
    record_id,
    reject_reason,
    utc_day,
    valid_change,
    with_event_columns,
)
from tidemark.functions.images import typed_image
from tidemark.operators.history import redact_images

UTC = dt.timezone.utc


def _src(table="members", file="mysql-bin.000001", pos=4, row=0, ts=dt.datetime(2025, 1, 1, tzinfo=UTC)):
    return (None, None, None, ts, None, "market", table, 1, None, file, pos, row, None, None)


def _row(key, op, before=None, after=None, ddl=None, source=None):
    return (key, before, after, op, dt.datetime(2025, 1, 1, 0, 0, 1, tzinfo=UTC), None, None, ddl, source)


# Change rows made up for the test, one per rule they exercise.
ROWS = [
    (_row('{"id":7}', "c", after='{"id":7}', source=_src()), None),
    (_row('{"id": 7}', "u", before='{"id":7}', after='{"id":7,"x":1}', source=_src(pos=5)), None),
    (_row('{"id":7}', None, source=_src()), "tombstone"),
    (_row('{"id":7}', "C", after='{"id":7}', source=_src()), "bad_op"),
    (_row('{"id":"7"}', "c", after='{"id":7}', source=_src()), "bad_key"),
    (_row('{"id":7.5}', "c", after='{"id":7}', source=_src()), "bad_key"),
    (_row("[7]", "c", after='{"id":7}', source=_src()), "bad_key"),
    (_row('{"id":7}', "c", after='{"id":7}', source=None), "no_source"),
    (_row('{"id":7}', "c", after='{"id":7}', source=_src(file=None)), "no_source"),
    (_row('{"id":7}', "c", after='{"id":7,"email":"trunc', source=_src()), "bad_after"),
    (_row('{"id":7}', "d", before="[1]", source=_src()), "bad_before"),
    (_row(None, None, ddl="ALTER TABLE members ADD COLUMN x int", source=_src()), None),
]


def test_reject_reasons_and_validity(spark):
    df = spark.createDataFrame([r for r, _ in ROWS], ENVELOPE_SCHEMA)
    got = with_event_columns(df).select(reject_reason().alias("r"), valid_change().alias("v")).collect()
    assert [g.r for g in got] == [reason for _, reason in ROWS]
    assert [g.v for g in got] == [True, True] + [False] * 10


def test_record_id_ignores_white_space(spark):
    df = spark.createDataFrame([('{"id":7}',), ('{ "id" : 7 }',), ('{"id":99999999999999999999}',)], "key string")
    assert [r[0] for r in df.select(record_id("key")).collect()] == [7, 7, None]


def test_typed_image_converts_encodings(spark):
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("amount", T.DecimalType(12, 2)),
            T.StructField("paid_on", T.DateType()),
            T.StructField("created", T.TimestampType()),
            T.StructField("price", T.DoubleType()),
        ]
    )
    img = '{"id":3,"amount":"1750.00","paid_on":19000,"created":1454837396762900,"price":1200,"extra":"x"}'
    r = spark.createDataFrame([(img,)], "a string").select(typed_image("a", schema).alias("t")).first().t
    assert r.id == 3 and r.amount == Decimal("1750.00") and r.price == 1200.0
    assert r.paid_on == dt.date(2022, 1, 8)
    assert r.created.replace(tzinfo=UTC) == dt.datetime(2016, 2, 7, 9, 29, 56, 762900, tzinfo=UTC)


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30, tzinfo=UTC),)], "t timestamp")
        assert df.select(utc_day("t")).first()[0] == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_redaction_removes_fields_in_any_case(spark):
    # Made-up secrets for the test.
    rows = [
        _row('{"id":1}', "u", before='{"id":1,"Password_Hash":"x1","n":1200.0}', after='{"id":1,"password_hash":"x2"}', source=_src()),
        _row('{"id":1}', "c", after="not json", source=_src()),
        _row('{"id":1}', "c", after='{"id":1,"password_hash":"x3"}', source=_src(table="listings")),
        _row('{"id":1}', "u", before='{"id":1, "n":1200.0}', after='{"id":1,"n":7}', source=_src()),
    ]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    out = redact_images(df, {"members": [" PASSWORD_HASH "]}).collect()
    assert out[0].before == '{"id":1,"n":1200}' and out[0].after == '{"id":1}'
    assert out[1].after is None
    assert out[2].after == '{"id":1,"password_hash":"x3"}'
    assert out[3].before == '{"id":1, "n":1200.0}' and out[3].after == '{"id":1,"n":7}'
    assert len(out) == 4
