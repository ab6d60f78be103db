"""Tables kept current and in order, on a few rows written by hand (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from test_corrections import NOON, log, row, settings
from tidemark.functions import ranges
from tidemark.operators import overlaps
from tidemark.plans import changelog_tables as CT
from tidemark.plans import changed_keys, copy_repair, current_table, erasure, pseudonyms, seller_sales, upkeep
from tidemark.plans.sample import Reference, consistent_sample
from tidemark.plans.snapshot import copy_with_report, export_snapshots
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.scan import FileSource
from tidemark.sources.settings import TableSettings

LATER = NOON + dt.timedelta(days=1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, "upkeep_" + tmp_path.name.replace("-", "_"), str(tmp_path / "tables"))


def test_late_changes_neither_revive_nor_undo(spark, warehouse):
    snapshot = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, title string")
    early = row("listings", 1, "d", pos=9), row("listings", 2, "u", after='{"id":2,"title":"new"}', pos=8)
    late = (
        row("listings", 1, "u", after='{"id":1,"title":"old"}', pos=5, ts_ms=LATER),
        row("listings", 2, "u", after='{"id":2,"title":"old"}', pos=8, line=None, ts_ms=LATER),
        row("listings", 4, "c", after='{"id":4,"title":"d"}', pos=10, ts_ms=LATER),
    )
    changes = log(spark, *early, *late)
    current_table.start_current_table(snapshot, changes, "listings", warehouse, "now", NOON)
    want = [(2, "new", 8), (3, "c", None), (4, "d", 10)]
    for mark in (None, NOON, None):  # the kept mark, the same one again, and the next one
        current_table.merge_since_mark(changes, "listings", warehouse, "now", mark)
        found = current_table.current_rows(warehouse, "now")
        assert sorted((r.id, r.title, r.source_pos) for r in found.collect()) == want
        assert current_table.next_mark(warehouse, "now").where(F.col("next_mark") != F.lit(LATER)).isEmpty()


def test_merge_rewrites_only_slices_with_changes_and_never_shuffles_the_table(spark, warehouse):
    snapshot = spark.range(200).selectExpr("id", "'old' AS title")
    late = [row("listings", 7, "u", after='{"title":"new"}', pos=3, ts_ms=LATER), row("listings", 8, "u", after='{"title":"old"}', pos=4, ts_ms=LATER)]
    late += [row("listings", 9, "d", pos=5, ts_ms=LATER), row("listings", 500, "c", after='{"title":"x"}', pos=6, ts_ms=LATER), row("listings", 501, "d", pos=7, ts_ms=LATER)]
    current_table.start_current_table(snapshot, log(spark), "listings", warehouse, "now", NOON, slices=32, buckets=2)
    files = lambda: {r[0] for r in warehouse.read("now").select("_metadata.file_path").distinct().collect()}
    before = files()
    assert tuple(current_table.merge_since_mark(log(spark, *late), "listings", warehouse, "now").first()) == (1, 1, 1)
    slices = {r[0] for r in spark.createDataFrame([(i,) for i in (7, 8, 9, 500, 501)], "id long").select(current_table._slice(32)).collect()}
    assert {int(name.split("slice=")[1].split("/")[0]) for name in files() - before} == slices
    assert tuple(current_table.merge_since_mark(log(spark, *late), "listings", warehouse, "now", NOON).first()) == (0, 0, 0)
    assert current_table.current_rows(warehouse, "now").count() == 200

    later = spark.range(5).selectExpr("id", "named_struct('id', id, 'title', 'x', 'source_file', 'f', 'source_pos', 1L, 'source_row', 1L, 'deleted', false) AS new")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = current_table.with_changes(warehouse.read("now"), later)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1, plan


def test_totals_follow_trades_that_move(spark, warehouse):
    day = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(1, 7, "completed", day, 10.0), (2, 7, "completed", day, 5.0), (3, 8, "completed", day, 1.0), (4, None, "completed", None, 2.0)]
    trades = spark.createDataFrame(rows, "id long, seller_id long, status string, created timestamp, amount double").selectExpr("*", "amount AS fee")
    trades = trades.withColumns({c: F.col(c).cast("decimal(12,2)") for c in ("amount", "fee")})
    image = f'"status":"completed","created":{int(day.timestamp() * 1e6)},"amount":"4.50"'
    changes = log(spark, row("trades", 2, "u", after=f'{{"seller_id":9,{image}}}'), row("trades", 3, "d"), row("trades", 4, "u", after='{"status":"cancelled"}'))
    seller_sales.store_totals(trades, warehouse, "totals")
    for _ in range(2):
        seller_sales.refresh_totals(trades, changes, warehouse, "totals")
        found = seller_sales.read_totals(warehouse, "totals").collect()
        assert sorted((r.seller_id, r.sales, float(r.amount), r.fee and float(r.fee)) for r in found) == [(7, 1, 10.0, 10.0), (9, 1, 4.5, None)]


def test_erased_members_leave_only_their_id(spark, warehouse):
    changes = log(
        spark,
        row("members", 1, "c", after='{"id":1,"email":"x"}', pos=1),
        row("members", 1, None, after='{"email":"cut off', pos=None),
        row("members", 1, "d", before='{"id":1,"email":"x"}', pos=3),
        row("members", 2, "d", before='{"id":2,"email":"y"}', pos=4),
        row("members", 2, "c", after='{"id":2,"email":"y"}', pos=5),
        row("listings", 1, "c", after='{"id":1,"title":"x"}', pos=6),
        row("members", None, None, pos=7),
    )
    erasure.store_history(changes, warehouse, "history")
    warehouse.replace("members", spark.range(1, 4))
    for _ in range(2):
        erasure.erase_deleted(warehouse, "history", "members", "members")
        rows = warehouse.read("history").collect()
        stub = '{"id":1}'
        assert sorted((r.source.pos or 0, r.before, r.after) for r in rows) == [
            (0, None, stub), (1, None, stub), (3, stub, None), (4, '{"id":2,"email":"y"}', None),
            (5, None, '{"id":2,"email":"y"}'), (6, None, '{"id":1,"title":"x"}'), (7, None, None),
        ]
        assert sorted(r.id for r in warehouse.read("members").collect()) == [2, 3]


def _events(spark, *days):
    at = [dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc) if day else None for day in days]
    changes = log(spark, *[row("members", i, "c", after="{}", pos=i) for i in range(len(days))])
    times = F.array(*[F.lit(x).cast("timestamp") for x in at])[F.col("source.pos").cast("int")]
    return changes.withColumn("source", F.col("source").withField("ts_ms", times))


def test_old_days_are_dropped_once(spark, warehouse):
    names = CT.ingest_change_events(_events(spark, 1, 2, 2, 3, None), [settings("members", "m")], warehouse)
    assert [tuple(r)[1:] for r in upkeep.drop_old_days(warehouse, names, dt.date(2025, 1, 4), 2).collect()] == [(3, 1, 4, dt.date(2025, 1, 2))]
    assert [tuple(r)[1:] for r in upkeep.drop_old_days(warehouse, names, dt.date(2025, 1, 4), 2).collect()] == [(3, 0, 4, dt.date(2025, 1, 2))]


def test_small_files_become_one_and_stay_usable(spark, warehouse):
    rows = _events(spark, 1, 1, 2, None, None)
    for number in range(5):
        CT.ingest_change_events(rows.where(F.col("source.pos") == number), [settings("members", "m")], warehouse)
    before = warehouse.read("m").collect()
    assert set(upkeep.compact_files(warehouse, "m")) == {dt.date(2025, 1, 1), None}
    assert upkeep.compact_files(warehouse, "m") == []
    assert sorted(map(repr, warehouse.read("m").collect())) == sorted(map(repr, before))
    assert {r.files for r in upkeep.files_per_day(warehouse, "m").collect()} == {1}
    # Later appends, backfills and drops go on from the moved files.
    CT.ingest_change_events(_events(spark, 1, 1, 2, None, None, 1), [settings("members", "m")], warehouse)
    assert warehouse.read("m").count() == 6
    CT.backfill_change_days(rows, [settings("members", "m")], warehouse, dt.date(2025, 1, 1), dt.date(2025, 1, 1))
    assert warehouse.read("m").count() == 5


def test_dropped_days_stay_dropped_after_compaction(spark, warehouse):
    rows = _events(spark, 1, 1, 1, None, None, 9)
    for number in range(6):
        CT.ingest_change_events(rows.where(F.col("source.pos") == number), [settings("members", "m")], warehouse)
    upkeep.compact_files(warehouse, "m")
    warehouse.drop_partitions("m", [{CT.INGEST_DAY: None}])
    upkeep.drop_old_days(warehouse, ["m"], dt.date(2025, 1, 10), 5)
    late = _events(spark, 9, 9, 9, 9, 9, 9, 1, None).where(F.col("source.pos") > 5)
    CT.ingest_change_events(late, [settings("members", "m")], warehouse)
    assert sorted(r.source.pos for r in warehouse.read("m").collect()) == [5, 6, 7]


def test_failed_copy_is_reported_and_export_keeps_values(spark, tmp_path, warehouse):
    path = str(tmp_path / "source")
    spark.sql("SELECT 1L AS id, ' a\né' AS t, '' AS e, timestamp_micros(1234567) AS at, 1.10BD AS d, CAST(NULL AS INT) AS n").write.parquet(path)
    tables = [TableSettings("first", run_order=1), TableSettings("gone", run_order=2), TableSettings("last", run_order=3)]
    source = lambda name: FileSource(spark, path + "-missing" if name == "gone" else path)
    found = copy_with_report(tables, source, warehouse).collect()
    assert [(r.table_name, r.status, r.rows) for r in found] == [("first", "replaced", 1), ("gone", "failed", None), ("last", "untouched", None)]
    assert found[1].error.startswith("gone: ") and found[0].error is None
    lines = Warehouse(spark, warehouse.database + "_json", str(tmp_path / "json"), fmt="json", options={"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    assert [(r.rows, r.changed_rows) for r in export_snapshots(tables[:1], source, lines).collect()] == [(1, 0)]


def test_closed_ranges_leave_out_keys_beyond_the_bounds(spark):
    plan = ranges.plan_float(0.1234567, 5000.0, 2)
    assert ranges.range_predicates(plan, "k", str, closed=True) == ["k >= 0.123457 AND k < 2500.561728", "k >= 2500.561728 AND k < 5001.0"]
    keys = spark.createDataFrame([(0.1234567,), (0.2,), (5000.0,), (None,)], "k double")
    assert [r[0] for r in keys.select(ranges.in_closed_ranges(plan, F.col("k"))).collect()] == [False, True, True, False]


def test_copy_is_mended_only_where_it_differs(spark, warehouse):
    at = "timestamp_micros(id * 1000001)"
    source = spark.range(-20, 60).selectExpr("id", "IF(id = 3, NULL, 'é') AS a", "IF(id = 3, 'é', NULL) AS b", f"{at} AS at", "'secret' AS hidden")
    copy = source.drop("hidden").where("id NOT IN (-7, 41)").withColumns({
        # Decomposed letters and cut microseconds look the same but are not.
        "a": F.when(F.col("id") == 3, "é").when(F.col("id") == 4, "e\u0301").otherwise(F.col("a")),
        "b": F.when(F.col("id") != 3, F.col("b")),
        "at": F.when(F.col("id") == 5, F.date_trunc("second", "at")).otherwise(F.col("at")),
    })
    more = spark.range(90, 92).selectExpr("id", "'x' AS a", "'x' AS b", f"{at} AS at")
    copy_repair.store_by_range(copy.unionByName(copy.where("id IN (4, 8)")).unionByName(more), warehouse, "copied", width=10)
    files = lambda: {r[0] for r in warehouse.read("copied").select("_metadata.file_path").distinct().collect()}
    before = files()
    found = copy_repair.mend_copy(source, warehouse, "copied", width=10)
    want = {-7: ("missing", []), 41: ("missing", []), 3: ("changed", ["a", "b"]), 4: ("repeated", []), 5: ("changed", ["at"]), 8: ("repeated", []), 90: ("extra", []), 91: ("extra", [])}
    assert {r.id: (r.difference, r.columns) for r in found.collect()} == want
    assert copy_repair.differing_rows(source, warehouse, "copied", width=10).isEmpty()
    assert copy_repair.mend_copy(source, warehouse, "copied", width=10).isEmpty()
    assert len(before & files()) == 5 and warehouse.read("copied").count() == 80


def test_rows_without_key_are_compared_too(spark, warehouse):
    rows = spark.createDataFrame([(None, "a"), (1, "b")], "id long, a string")
    copy_repair.store_by_range(rows.where("id = 1"), warehouse, "copied")
    assert [tuple(r) for r in copy_repair.mend_copy(rows, warehouse, "copied").collect()] == [(None, "missing", [])]
    copy_repair.mend_copy(rows.where("id = 1"), warehouse, "copied")
    assert [tuple(r)[:2] for r in warehouse.read("copied").collect()] == [(1, "b")]


def test_sample_follows_references_until_none_is_open(spark):
    """A chain of managers, to which neither the sample nor its owned rows lead directly."""
    people = spark.createDataFrame([(1, None), (2, 3), (3, 4), (4, 5), (5, 99), (6, 2), (7, 7)], "id long, manager long")
    pets = spark.createDataFrame([(10, 1, 6), (11, 7, 1), (12, None, None), (13, 1, 1)], "id long, owner long, friend long")
    references = [Reference("people", "manager", "people"), Reference("pets", "owner", "people"), Reference("pets", "friend", "people")]
    found = consistent_sample({"people": people, "pets": pets}, references, "people", F.col("id") == 1)
    assert {(r.table_name, r.id): r.reason for r in found.collect()} == {
        ("people", 1): "sampled", ("pets", 10): "owned", ("pets", 11): "owned", ("pets", 13): "owned",
        **{("people", i): "referenced" for i in (2, 3, 4, 5, 6, 7)},
    }
    assert consistent_sample({"people": people, "pets": pets}, references, "people", F.lit(False)).isEmpty()


def test_summaries_take_late_changes_once(spark, warehouse):
    changed_keys.add_summaries(_events(spark, 1, 1, 8), warehouse, "keys")
    files = {r[0] for r in warehouse.read("keys").where("day = '2025-01-08'").select("_metadata.file_path").collect()}
    for _ in range(2):
        changed_keys.add_summaries(_events(spark, 9, 1, 9, 1, None), warehouse, "keys")
    found = {(r.day.day): (r.records_7d, r.records_30d) for r in changed_keys.changed_records(warehouse, "keys").collect()}
    assert found == {1: (3, 3), 8: (1, 4), 9: (2, 4)}
    assert files == {r[0] for r in warehouse.read("keys").where("day = '2025-01-08'").select("_metadata.file_path").collect()}


def test_periods_end_where_either_record_changes(spark):
    """Seller 1 is suspended for an hour, and seller 2 has no account before a late start."""
    listings = spark.createDataFrame([(5, 1, 10.0), (6, 3, 1.0)], "id long, seller_id long, price double")
    members = spark.createDataFrame([(1, "active")], "id long, status string")
    status = lambda key, at, value, op="u": row("members", key, op, after=f'{{"status":"{value}"}}', pos=at, minutes=at)
    offer = lambda at, seller, price: row("listings", 5, "u", after=f'{{"seller_id":{seller},"price":{price}}}', pos=at, minutes=at)
    changes = log(
        spark, status(1, 60, "suspended"), status(1, 120, "active"), status(2, 200, "active", "c"), status(1, 60, "suspended"),
        offer(30, 1, 10), offer(90, 1, 20), offer(150, 1, 30), offer(180, 2, 30), offer(240, 2, 30), row("members", 2, "d", pos=300, minutes=300),
    )
    minute = lambda at: None if at is None else round((at.astimezone(dt.timezone.utc) - NOON).total_seconds() / 60)
    found = overlaps.listing_member_overlaps(listings, members, changes).collect()
    assert sorted(((minute(r.valid_from) or 0), minute(r.valid_to), r.seller_id, r.price, r.seller_status) for r in found) == [
        (0, 60, 1, 10.0, "active"), (60, 90, 1, 10.0, "suspended"), (90, 120, 1, 20.0, "suspended"), (120, 150, 1, 20.0, "active"), (150, 180, 1, 30.0, "active"), (200, 300, 2, 30.0, "active"),
    ]


def test_numbers_last_and_tell_nothing(spark, warehouse):
    """Addresses made up for the test."""
    values = lambda *rows: spark.createDataFrame(list(rows), "kind string, value string")
    first = [("email", f"{i:03}@a.test") for i in range(200)] + [("email", ""), ("phone", "001@a.test"), ("email", None)]
    pseudonyms.add_values(values(*first, first[0]), warehouse, "d", run=1)
    before = {(r.kind, r.value): r.number for r in warehouse.read("d").collect()}
    assert set(before) == set(first[:-1]) and sorted(n for (kind, _), n in before.items() if kind == "email") == list(range(1, 202))
    assert [before[x] for x in first[:200]] != sorted(before[x] for x in first[:200])
    for _ in range(2):
        pseudonyms.add_values(values(first[5], ("email", "005@A.test"), ("phone", "7")), warehouse, "d", run=2)
    after = {(r.kind, r.value): (r.number, r.first_run) for r in warehouse.read("d").collect()}
    assert after == {k: (n, 1) for k, n in before.items()} | {("email", "005@A.test"): (202, 2), ("phone", "7"): (2, 2)}
    rows = spark.createDataFrame([(1, "005@A.test", None), (2, "", "7")], "id long, email string, phone string")
    found = pseudonyms.with_numbers(rows, warehouse, "d", {"email": "email", "phone": "phone"})
    assert sorted(map(tuple, found.collect())) == [(1, 202, None), (2, before["email", ""], 2)]
