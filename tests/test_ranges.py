"""Range arithmetic of split reads: worked examples and properties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import ranges as R
from tidemark.sources.scan import FileSource, _literal_for


# One range per key type over the three-row split-key table: the ranges a
# one-range read of each key gives ([lo, end) with the key's pad).
@pytest.mark.parametrize(
    "plan, edges",
    [
        (R.plan_integer(1, 3, 1), (1, 4)),
        (R.plan_float(0.1, 0.3, 1), (0.1, 1.3)),
        (R.plan_time(1609459201, 1609459203, 1), (1609459201, 1609460203)),
        (R.plan_time(1609459200, 1609632000, 1), (1609459200, 1609633000)),
    ],
)
def test_single_range_examples(plan, edges):
    assert plan.count == 1
    assert plan.edges[0] == pytest.approx(edges[0])
    assert plan.edges[-1] == pytest.approx(edges[1])


def test_width_threshold_collapses_to_one_range():
    assert R.plan_integer(0, 4002, 4).count == 1
    assert R.plan_integer(0, 4003, 4).edges == (0, 1001, 2002, 3003, 4004)
    assert R.plan_integer(-5000, 5000, 3).edges == (-5000, -1667, 1666, 5001)


def test_largest_key_does_not_overflow():
    plan = R.plan_integer(0, 2**63 - 1, 4)
    assert plan.end == 2**63 and plan.count == 4


def test_counts_below_one_are_rejected():
    with pytest.raises(ValueError):
        R.plan_integer(0, 10_000, 0)


def test_key_kinds():
    assert R.key_kind(T.DecimalType(20, 0)) == R.INTEGER
    assert R.key_kind(T.DecimalType(12, 2)) == R.FLOAT
    assert R.key_kind(T.ShortType()) == R.INTEGER
    assert R.key_kind(T.TimestampNTZType()) == R.TIME
    with pytest.raises(TypeError, match="string"):
        R.key_kind(T.StringType())


def test_float_edges_round_half_up_locale_free():
    assert R.round6(0.0078125) == 0.007813
    plan = R.plan_float(0.0, 4999.0, 4)
    assert all(round(e, 6) == e for e in plan.interior)


def test_predicates_open_outer_ranges_and_take_nulls():
    plan = R.plan_integer(0, 4003, 4)
    preds = R.range_predicates(plan, '"k"', str)
    assert preds[0] == '("k" < 1001 OR "k" IS NULL)'
    assert preds[1] == '"k" >= 1001 AND "k" < 2002'
    assert preds[-1] == '"k" >= 3003'


def test_jdbc_literals():
    date_lit = _literal_for(T.DateType())
    # 1996-08-24 12:04:10 UTC rounds up to the next midnight.
    assert date_lit(840845050) == "{d '1996-08-25'}"
    assert date_lit(788918400) == "{d '1995-01-01'}"
    assert _literal_for(T.TimestampType())(1704067207) == "{ts '2024-01-01 00:00:07'}"
    assert _literal_for(T.DoubleType())(125755.1725) == "125755.172500"


@settings(max_examples=60, deadline=None)
@given(
    lo=st.integers(-(2**62), 2**62),
    span=st.integers(0, 2**40),
    n=st.integers(1, 50),
)
def test_ranges_are_contiguous_and_cover(lo, span, n):
    plan = R.plan_integer(lo, lo + span, n)
    assert plan.count in (1, n)
    assert plan.edges[0] == lo and plan.edges[-1] == lo + span + 1
    assert all(a < b for a, b in zip(plan.edges, plan.edges[1:]))


def _brute_split(plan, key):
    if key is None or plan.count == 1:
        return 0
    i = 0
    for e in plan.interior:
        if key >= e:
            i += 1
    return i


@settings(max_examples=15, deadline=None)
@given(keys=st.lists(st.one_of(st.none(), st.integers(-(2**40), 2**40)), min_size=1, max_size=40), n=st.integers(1, 9))
def test_every_key_lands_in_exactly_its_range(spark, keys, n):
    present = [k for k in keys if k is not None]
    if not present:
        return
    plan = R.plan_integer(min(present), max(present), n, min_width=0)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r[0] for r in df.select(R.split_id(plan, F.col("k"))).collect()]
    assert got == [_brute_split(plan, k) for k in keys]


def test_file_split_scan_keeps_every_row(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else i * 1000) for i in range(200)]
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, "id long, k long").write.parquet(path)
    src = FileSource(spark, path)
    split = src.scan("k", 8, with_split_id=True)
    assert split.count() == 200
    assert split.drop("split_id").exceptAll(src.scan()).count() == 0
    assert split.where("k is null and split_id <> 0").count() == 0
    assert {r[0] for r in split.select("split_id").distinct().collect()} == set(range(8))


def test_time_key_units_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc),)], "t timestamp")
        secs = df.select(R.key_units(F.col("t"), T.TimestampType())).first()[0]
        assert secs == 1609459201
        ntz = spark.sql("SELECT TIMESTAMP_NTZ '2021-01-01 00:00:01' AS t")
        assert ntz.select(R.key_units(F.col("t"), T.TimestampNTZType())).first()[0] == 1609459201
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_scale_zero_decimal_key_splits_as_integer(spark, tmp_path):
    path = str(tmp_path / "d")
    spark.createDataFrame([(Decimal(i * 5000),) for i in range(10)], "k decimal(20,0)").write.parquet(path)
    plan = FileSource(spark, path).plan("k", 4)
    assert plan.kind == R.INTEGER and plan.count == 4


@settings(max_examples=10, deadline=None)
@given(
    keys=st.lists(st.one_of(st.none(), st.floats(-1e9, 1e9, allow_nan=False)), min_size=2, max_size=40),
    n=st.integers(1, 30),
)
def test_float_keys_land_by_rounded_edges(spark, keys, n):
    present = [k for k in keys if k is not None]
    if len(present) < 1:
        return
    plan = R.plan_float(min(present), max(present), n)
    df = spark.createDataFrame([(k,) for k in keys], "k double")
    got = [r[0] for r in df.select(R.split_id(plan, F.col("k"))).collect()]
    assert got == [_brute_split(plan, k) for k in keys]


def test_float_key_on_a_rounded_edge(spark):
    # 0.1234567 rounds up to 0.123457: a key between the raw and the rounded
    # edge belongs to the lower range.
    plan = R.plan_float(0.0, 4999.0, 4)
    edge = plan.interior[0]
    keys = (edge, edge - 1e-7, edge + 1e-7, 1e300, -1e300)
    df = spark.createDataFrame([(k,) for k in keys], "k double")
    got = [r[0] for r in df.select(R.split_id(plan, F.col("k"))).collect()]
    assert got == [_brute_split(plan, k) for k in keys]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_empty_or_null_keys_fall_back_to_one_range(spark, tmp_path, rows):
    path = str(tmp_path / "e")
    spark.createDataFrame(rows, "id long, k long").write.parquet(path)
    src = FileSource(spark, path)
    assert src.plan("k", 4) is None
    split = src.scan("k", 4, with_split_id=True)
    assert split.count() == len(rows)
    assert split.where("split_id <> 0").count() == 0


def test_unknown_exclusions_change_nothing_but_are_logged(caplog):
    from tidemark.sources.settings import resolve_exclusions

    cols = ["id", "email", "password_hash", "Phone"]
    with caplog.at_level("WARNING"):
        dropped = resolve_exclusions(cols, [" PASSWORD_HASH ", "phone", "phone", "secret_answer", None, ""])
    assert dropped == ["password_hash", "Phone"]
    assert "secret_answer" in caplog.text
