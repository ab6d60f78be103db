"""Approximate jobs stay within their error bounds (checked against exact
DuckDB answers), and range planners keep their laws."""

from __future__ import annotations

import pytest

from compare import rows_of_duckdb
from tidemark.jobs import changes, changes_sql, quality, upkeep
from tidemark.operators import splits
from tidemark.sources.tables import read_table


def _close(approx, exact, rel=0.05, small=40, slack=2):
    return abs(approx - exact) <= (slack if exact < small else rel * exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_column_profile(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {(r.table_name, r.column_name): r for r in quality.column_profile(spark, path).collect()}
    for table in ("members", "listings", "trades"):
        cols = [r[0] for r in rows_of_duckdb(path, f"DESCRIBE {table}")]
        for c in cols:
            rows, nulls, distinct = rows_of_duckdb(
                path, f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM {table}'
            )[0]
            r = got[(table, c)]
            assert (r.rows, r.nulls) == (rows, nulls)
            assert _close(r.distinct_values, distinct), (table, c, r.distinct_values, distinct)


def test_change_lag_percentiles(spark, sf001):
    got = {r.source_table: r for r in changes.change_lag_percentiles(spark, sf001).collect()}
    sql = "WITH" + changes_sql._EVENTS + """
    SELECT source_table, (epoch_us(first_ts_ms) - epoch_us(source_ts_ms)) / 1e6 AS lag
    FROM events WHERE source_ts_ms IS NOT NULL"""
    lags: dict[str, list[float]] = {}
    for table, lag in rows_of_duckdb(sf001, sql):
        lags.setdefault(table, []).append(lag)
    for table, values in lags.items():
        values.sort()
        n = len(values)
        r = got[table]
        assert r.events == n and r.max_lag == pytest.approx(values[-1])
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (table, q)


def test_approx_distinct_changed_keys(spark, sf001):
    sql = "WITH" + changes_sql._ROWS + """
    SELECT source_table, CAST(timezone('UTC', source_ts_ms) AS DATE) AS d, count(DISTINCT id), count(*)
    FROM valid WHERE source_ts_ms IS NOT NULL GROUP BY 1, 2"""
    exact = {(t, str(d)): (k, n) for t, d, k, n in rows_of_duckdb(sf001, sql)}
    got = changes.approx_distinct_changed_keys(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        k, n = exact[(r.source_table, r.change_day.isoformat())]
        assert r.events_rows == n and _close(r.records, k)


def test_balanced_split_ranges(spark, sf001):
    got = sorted(quality.balanced_split_ranges(spark, sf001).collect(), key=lambda r: r.split_id)
    prices = sorted(r[0] for r in rows_of_duckdb(sf001, "SELECT price FROM listings WHERE price IS NOT NULL"))
    total = rows_of_duckdb(sf001, "SELECT count(*) FROM listings")[0][0]
    n, count = len(prices), len(got)
    assert [r.split_id for r in got] == list(range(count)) and count == 16
    assert got[0].lo is None and got[-1].hi is None
    assert sum(r.rows for r in got) == total
    for i in range(1, count):
        edge = got[i].lo
        assert got[i - 1].hi == edge
        below = sum(1 for p in prices if p < edge)
        spans = sum(1 for p in prices if p == edge) > 0.01 * n
        assert spans or abs(below - i * n / count) <= 0.01 * n + 1


def test_adaptive_split_ranges(spark, sf001):
    got = sorted(quality.adaptive_split_ranges(spark, sf001).collect(), key=lambda r: r.split_id)
    ids = sorted(r[0] for r in rows_of_duckdb(sf001, "SELECT id FROM trades WHERE id IS NOT NULL"))
    assert got[0].lo == ids[0] and got[-1].hi == ids[-1] + 1
    for a, b in zip(got, got[1:]):
        assert a.hi == b.lo
    assert sum(r.rows for r in got) == len(ids)
    for r in got:
        assert r.rows == sum(1 for i in ids if r.lo <= i < r.hi)
        assert r.rows <= 5000 or r.hi - r.lo <= 1


def test_adaptive_ranges_split_when_over_limit(spark):
    from tidemark.operators.splits import adaptive_ranges

    # Made-up keys: a dense block that must be halved several times.
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    got = sorted(adaptive_ranges(df, "k", 100).collect(), key=lambda r: r.split_id)
    assert all(r.rows <= 100 for r in got) and sum(r.rows for r in got) == 1000
    assert [r.split_id for r in got] == list(range(len(got)))


def test_adaptive_ranges_are_those_of_plain_halving(spark):
    from tidemark.operators.splits import adaptive_ranges

    # Made-up keys: crowds far apart, one value repeated beyond the limit, and a null.
    keys = [*range(-7, 40), *[1_000_003] * 9, *range(10**12, 10**12 + 11), 10**15 + 1]

    def halves(lo, hi):
        inside = sum(lo <= k < hi for k in keys)
        mid = lo + (hi - lo) // 2
        return [(lo, hi, inside)] if inside <= 4 or hi - lo == 1 else halves(lo, mid) + halves(mid, hi)

    found = adaptive_ranges(spark.createDataFrame([(k,) for k in [*keys, None]], "k long"), "k", 4).orderBy("split_id").collect()
    assert [tuple(r)[1:] for r in found] == halves(min(keys), max(keys) + 1)
    assert [r.split_id for r in found] == list(range(len(found)))


def test_changed_records_over_several_days(spark, sf001):
    sql = "WITH" + changes_sql._ROWS + """,
    days AS (SELECT DISTINCT source_table, id, CAST(timezone('UTC', source_ts_ms) AS DATE) AS d FROM valid WHERE source_ts_ms IS NOT NULL)
    SELECT a.source_table, a.d, count(DISTINCT b.id) FILTER (b.d > a.d - 7), count(DISTINCT b.id)
    FROM (SELECT DISTINCT source_table, d FROM days) a JOIN days b ON a.source_table = b.source_table AND b.d BETWEEN a.d - 29 AND a.d GROUP BY ALL"""
    exact = {(t, str(d)): (week, month) for t, d, week, month in rows_of_duckdb(sf001, sql)}
    got = upkeep.changed_records_by_day(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        week, month = exact[r.source_table, r.day.isoformat()]
        assert _close(r.records_7d, week) and _close(r.records_30d, month)


@pytest.mark.parametrize("sample", [100_000, 300])
def test_text_ranges_hold_equal_shares(spark, sf001, sample):
    members = read_table(spark, sf001, "members")
    edges = splits.text_edges(members, "email", 16, sample)
    emails = sorted(r.email for r in members.select("email").collect())
    allowed = 0.01 if sample > len(emails) else 0.1
    assert edges == sorted(edges) and len(edges) == 15
    for i, edge in enumerate(edges, 1):
        assert abs(sum(e < edge for e in emails) / len(emails) - i / 16) <= allowed


def test_text_ranges_of_odd_keys(spark):
    keys = ["b", "b", "b", "b", "b", "B", " b", "", None, "é", "e\u0301", "\U0001f600", "\uffff", "z"]
    rows = splits.with_text_split(spark.createDataFrame([(k,) for k in keys], "email string"), "email", 4).collect()
    assert sorted(map(str, keys)) == sorted(str(r.email) for r in rows)
    order = [r.split_id for r in sorted((r for r in rows if r.email is not None), key=lambda r: r.email)]
    assert order == sorted(order) and {r.split_id for r in rows if r.email is None} == {0} and len({r.split_id for r in rows if r.email == "b"}) == 1
    assert splits.with_text_split(spark.createDataFrame([], "email string"), "email", 4).count() == 0
