"""Streaming jobs give the batch results, and restarts add nothing."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows_of_duckdb, rows_of_spark
from test_corrections import log, row
from tidemark import session
from tidemark.functions.changelog import ENVELOPE_SCHEMA
from tidemark.operators.events import distinct_events, latest_images
from tidemark.plans import changelog_tables as CT
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.settings import read_settings
from tidemark.sources.tables import read_change_log
from tidemark.streaming import changes as S
from tidemark.streaming import price_changes, reference_sql
from tidemark.streaming import transactions as X


@pytest.fixture()
def feed(spark, sf0001, tmp_path):
    """The small change log written as three files in arrival order."""
    changes = read_change_log(spark, sf0001)
    micros = F.unix_micros("ts_ms")
    lo, hi = changes.agg(F.min(micros), F.max(micros)).first()
    step = (hi - lo) // 3 + 1
    folder = str(tmp_path / "feed")
    for i in range(3):
        changes.where((micros >= lo + i * step) & (micros < lo + (i + 1) * step)).coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, "s_" + uuid.uuid4().hex[:10], str(tmp_path / "wh"))


def _run_twice(start):
    for _ in range(2):
        start().awaitTermination()


def test_ingest_stream_equals_batch(spark, sf0001, feed, wh, tmp_path):
    settings = read_settings(spark, sf0001)
    names = sorted(set(CT.changelog_targets(settings).values()))
    ckpt = str(tmp_path / "ckpt")
    _run_twice(lambda: S.ingest_change_stream(S.read_change_feed(spark, feed, 1), settings, wh, ckpt))
    streamed = CT.ingested_summary(wh, names)
    batch_wh = Warehouse(spark, "b_" + uuid.uuid4().hex[:10], str(tmp_path / "bwh"))
    CT.ingest_change_events(read_change_log(spark, sf0001), settings, batch_wh)
    assert_same(rows_of_spark(streamed), rows_of_spark(CT.ingested_summary(batch_wh, names)), "ingest")


def test_latest_state_stream_equals_batch(spark, sf0001, feed, wh, tmp_path):
    ckpt = str(tmp_path / "ckpt")
    _run_twice(lambda: S.latest_state_stream(S.read_change_feed(spark, feed, 1), wh, "state", ckpt, compact_every=2))
    want = latest_images(read_change_log(spark, sf0001))
    assert_same(rows_of_spark(S.current_state(wh, "state")), rows_of_spark(want), "latest state")


def test_count_stream_equals_batch(spark, sf0001, feed, wh, tmp_path):
    ckpt = str(tmp_path / "ckpt")
    _run_twice(lambda: S.change_count_stream(S.read_change_feed(spark, feed, 1), wh, "counts", ckpt))
    ev = distinct_events(read_change_log(spark, sf0001), require_commit_time=True)
    want = ev.groupBy("source_table", F.window("source_ts_ms", "5 minutes").alias("w")).count().select(
        "source_table", "w.start", "w.end", "count"
    )
    assert_same(rows_of_spark(wh.read("counts")), rows_of_spark(want), "counts")


def test_hot_key_stream_within_bounds(spark, sf0001, feed, wh, tmp_path):
    ckpt = str(tmp_path / "ckpt")
    _run_twice(lambda: S.hot_key_stream(S.read_change_feed(spark, feed, 1), wh, "sketch", ckpt, counters=50, buckets=4))
    exact = distinct_events(read_change_log(spark, sf0001), payload=()).groupBy("source_table", "id").count()
    totals = {r[0]: r[1] for r in exact.groupBy("source_table").agg(F.sum("count")).collect()}
    counts = {(r[0], r[1]): r[2] for r in exact.collect()}
    found = {(r.source_table, r.id): r.est_events for r in S.hot_keys(wh, "sketch").collect()}
    for (table, rid), n in counts.items():
        if n > 0.01 * totals[table]:
            assert (table, rid) in found
    for key, est in found.items():
        assert counts[key] >= 0.008 * totals[key[0]]
        # Each bucket keeps 50 counters, so an estimate is short by at most
        # the bucket's events / 50, which is below the table's events / 50.
        assert counts[key] - totals[key[0]] / 50 <= est <= counts[key]


def _replay_last_batch(checkpoint):
    """Make a finished query forget that its last batch was committed, as a stop just before does."""
    commits = Path(checkpoint) / "commits"
    last = max(int(x.name) for x in commits.iterdir() if x.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def test_replayed_batch_counts_no_event_twice(spark, feed, wh, tmp_path):
    ckpt = str(tmp_path / "ckpt")
    start = lambda: S.hot_key_stream(S.read_change_feed(spark, feed, 1), wh, "sketch", ckpt, buckets=4)
    start().awaitTermination()
    before = rows_of_spark(S.hot_keys(wh, "sketch", share=0))
    _replay_last_batch(ckpt)
    start().awaitTermination()
    assert before
    assert_same(rows_of_spark(S.hot_keys(wh, "sketch", share=0)), before, "hot keys")


def test_replayed_batch_appends_no_window_twice(spark, feed, wh, tmp_path):
    ckpt = str(tmp_path / "ckpt")
    start = lambda: S.late_drop_count_stream(S.read_change_feed(spark, feed, 1), wh, "late", ckpt)
    start().awaitTermination()
    before = rows_of_spark(S.closed_windows(wh, "late"))
    _replay_last_batch(ckpt)
    start().awaitTermination()
    assert before
    assert_same(rows_of_spark(S.closed_windows(wh, "late")), before, "late counts")


def test_late_rows_are_counted_over_all_batches(spark, tmp_path):
    """Made-up events: 30 of the first hour arrive after the watermark has passed it."""
    feed, arrived, checkpoint = str(tmp_path / "feed"), S.ArrivedRows(), str(tmp_path / "checkpoint")
    for number, (minutes, rows) in enumerate([(0, 2), (120, 1), (121, 1), (5, 30), (240, 3)]):  # a watermark applies from the next batch but one
        events = [row("members", number, "c", after="{}", pos=pos, minutes=minutes) for pos in range(rows)]
        log(spark, *events).coalesce(1).write.mode("append").parquet(feed)
    warehouse = Warehouse(spark, "late_rows", str(tmp_path / "late_rows"))
    spark.streams.addListener(arrived)
    for _ in range(2):
        query = S.late_drop_count_stream(S.read_change_feed(spark, feed, 1), warehouse, "t", checkpoint)
        query.awaitTermination()
        assert S.late_rows(arrived.total(query), warehouse, "t", checkpoint) == 30
    spark.streams.removeListener(arrived)


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session._refuse_local_folder("file:/home/me/spark-warehouse", "spark://host:7077")
    session._refuse_local_folder("file:/home/me/spark-warehouse", "local[8]")
    session._refuse_local_folder("s3a://bucket/warehouse", "yarn")


def test_transactions_are_released_whole(spark, tmp_path):
    """Changes made up for the test, fed one file at a time in order of arrival."""
    feed = str(tmp_path / "feed")

    def change(name, pos, order, hours, **more):
        found = row("trades", pos, "c", after="{}", pos=pos, transaction=f'{{"id":"{name}","total_order":{order}}}', **more)
        at = found[4] + dt.timedelta(hours=hours)
        return (*found[:4], at, *found[5:])

    files = [
        [change("whole", 1, 2, 0), change("part", 3, 3, 0), change("late", 5, 1, 0), change("early", 7, 1, 0)],
        [change("whole", 1, 2, 1), change("whole", 2, 1, 20), change("whole", 2, 1, 19), change("early", 8, 2, 23)],
        [change("late", 6, 2, 25), change("part", 3, 3, 30), change("late", 5, 1, 31), change("open", 9, 1, 40)],
    ]
    wh = Warehouse(spark, "whole_" + uuid.uuid4().hex[:8], str(tmp_path / "tables"))
    for number, rows in enumerate(files):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        for _ in range(2 if number == 1 else 1):
            X.hold_back_transactions(S.read_change_feed(spark, feed), wh, "held", str(tmp_path / "checkpoint")).awaitTermination()
    found = {r.transaction_id: (r.released, r.withheld) for r in X.transactions(wh, "held").collect()}
    assert found == {"whole": (0, 2), "part": (0, 1), "late": (1, 1), "early": (0, 2), "open": (0, 1)}
    found = {r.transaction_id: (r.released, r.withheld) for r in X.transactions(wh, "held", ended=True).collect()}
    assert found == {"whole": (2, 0), "part": (0, 1), "late": (1, 1), "early": (2, 0), "open": (1, 0)}
    seen = lambda rows: sorted((r.transaction_id, r.source_pos) for r in rows.collect())
    assert seen(X.released_changes(wh, "held")) == [("late", 5)]
    assert seen(X.withheld_changes(wh, "held", ended=True)) == [("late", 6), ("part", 3)]


def test_transactions_are_settled_by_arrival_times_not_by_batches(spark, tmp_path):
    """Changes made up for the test; the file with the latest one is read first, and copies come in other files."""
    feed = str(tmp_path / "feed")
    change = lambda pos, hours, order=1: row("trades", pos, "c", after="{}", pos=pos, minutes=60 * hours, transaction=f'{{"id":"t","total_order":{order}}}')
    wh = Warehouse(spark, "settled_" + uuid.uuid4().hex[:8], str(tmp_path / "tables"))
    for rows in ([change(3, 60), change(2, 40)], [change(1, 0), change(2, 10, 2)], [change(1, 0), change(3, 50), change(1, 30)]):
        log(spark, *rows).coalesce(1).write.mode("append").parquet(feed)
        query = X.hold_back_transactions(S.read_change_feed(spark, feed), wh, "held", str(tmp_path / "checkpoint"))
        query.awaitTermination()
    found = [(r.released, r.withheld, r.completed_ts.astimezone(dt.timezone.utc)) for r in X.transactions(wh, "held").collect()]
    assert found == [(2, 1, change(2, 10)[4])]
    seen = lambda rows: sorted((r.source_pos, r.total_order) for r in rows.collect())
    assert seen(X.released_changes(wh, "held")) == [(1, 1), (2, 2)]
    assert seen(X.withheld_changes(wh, "held")) == [(3, 1)]


def test_no_transaction_passes_through_python(spark, feed, wh, tmp_path, capsys):
    query = X.hold_back_transactions(S.read_change_feed(spark, feed, 1), wh, "held", str(tmp_path / "checkpoint"))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan
    assert "Python" not in plan and "PySpark" not in plan


@pytest.mark.parametrize("delay", [None, "3 hours"])
def test_trades_meet_price_changes_of_the_hour_before(spark, tmp_path, delay):
    """Events made up for the test; the trades arrive before and after the price changes."""
    feed, checkpoint = str(tmp_path / "feed"), str(tmp_path / "checkpoint")
    trade = lambda key, minutes, listing=5: row("trades", key, "c", after=f'{{"listing_id":{listing}}}', pos=key, minutes=minutes)
    price = lambda minutes, old, new, listing=5: row("listings", listing, "u", f'{{"price":{old}}}', f'{{"price":{new}}}', pos=minutes, minutes=minutes)
    files = [
        [trade(1, 70), trade(2, 60), trade(3, 61), trade(4, 30, "null"), trade(5, 9)],
        [price(0, 10, 12.5), price(10, 12.5, 9), price(20, 9, 9.0), price(25, "null", 3), price(0, 1, 2, listing=6)],
        [price(0, 10, 12.5), trade(1, 70), trade(6, 10)],
    ]
    warehouse = Warehouse(spark, "prices_" + uuid.uuid4().hex[:8], str(tmp_path / "tables"))
    for rows in files:
        log(spark, *rows).coalesce(1).write.mode("append").parquet(feed)
        price_changes.price_change_trade_stream(S.read_change_feed(spark, feed), warehouse, "found", checkpoint, delay).awaitTermination()
    found = sorted((r.trade_id, r.old_price, r.new_price) for r in warehouse.read("found").collect())
    assert found == [(1, 12.5, 9.0), (2, 10.0, 12.5), (2, 12.5, 9.0), (3, 12.5, 9.0), (5, 10.0, 12.5), (6, 10.0, 12.5), (6, 12.5, 9.0)]


def test_both_sides_of_a_join_share_one_store(spark, tmp_path):
    feed, checkpoint = str(tmp_path / "feed"), tmp_path / "checkpoint"
    log(spark, row("trades", 1, "c", after='{"listing_id":5}')).write.parquet(feed)
    warehouse = Warehouse(spark, "stores_" + uuid.uuid4().hex[:8], str(tmp_path / "tables"))
    price_changes.price_change_trade_stream(S.read_change_feed(spark, feed), warehouse, "found", str(checkpoint)).awaitTermination()
    stores = {str(p.parent.relative_to(checkpoint / "state")) for p in checkpoint.glob("state/*/0/**/*.changelog")}
    assert len(stores) == 3, stores  # the join and the two removals of repeats


def test_transactions_and_trades_match_reference_sql(spark, sf0001, feed, wh, tmp_path):
    for number in range(2):  # the second run goes on from the first one's end
        X.hold_back_transactions(S.read_change_feed(spark, feed, 1), wh, "held", str(tmp_path / "held")).awaitTermination()
        price_changes.price_change_trade_stream(S.read_change_feed(spark, feed, 1), wh, "trades", str(tmp_path / "trades")).awaitTermination()
    assert_same(rows_of_spark(X.transactions(wh, "held", ended=True)), rows_of_duckdb(sf0001, reference_sql.WHOLE_TRANSACTIONS), "transactions")
    assert_same(rows_of_spark(wh.read("trades").drop(S.BATCH)), rows_of_duckdb(sf0001, reference_sql.TRADES_AFTER_PRICE_CHANGE), "trades")
