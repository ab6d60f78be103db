"""Change-log answers on a few rows written by hand (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import ranges
from tidemark.functions.changelog import ENVELOPE_SCHEMA
from tidemark.operators import events, history, state
from tidemark.plans import changelog_tables as plans
from tidemark.sinks.warehouse import ASIDE, Warehouse
from tidemark.sources.settings import TableSettings

UTC = dt.timezone.utc
NOON = dt.datetime(2025, 1, 5, 12, tzinfo=UTC)


def row(table, key, op, before=None, after=None, pos=1, line=0, minutes=0, file="log.1", **more):
    at = NOON + dt.timedelta(minutes=minutes)
    source = {"ts_ms": at, "table": table, "file": file, "pos": pos, "row": line}
    values = {"key": f'{{"id":{key}}}', "before": before, "after": after, "op": op, "ts_ms": at, "source": source} | more
    source = tuple(values["source"].get(f.name) for f in ENVELOPE_SCHEMA["source"].dataType.fields)
    return tuple(source if f.name == "source" else values.get(f.name) for f in ENVELOPE_SCHEMA.fields)


def log(spark, *rows):
    return spark.createDataFrame(list(rows), ENVELOPE_SCHEMA)


def test_trade_keeps_its_row_without_listing_and_deletes_need_no_before_image(spark):
    micros = int((NOON + dt.timedelta(minutes=9)).timestamp() * 1e6)
    changes = log(
        spark,
        row("listings", 5, "d", pos=2, minutes=1),
        row("trades", 1, "c", after=f'{{"listing_id":5,"created":{micros}}}', pos=3, minutes=9),
        row("trades", 2, "c", after=f'{{"listing_id":null,"created":{micros}}}', pos=4, minutes=9),
        row("trades", 3, "c", after=f'{{"listing_id":6,"created":{micros}}}', pos=5, minutes=9),
    )
    listings = spark.createDataFrame([(5, 10.0), (6, 20.0)], "id long, price double")
    found = history.asof_listing_price(listings, changes).collect()
    assert sorted((r.trade_id, r.listing_id, r.listing_price) for r in found) == [(1, 5, None), (2, None, None), (3, 6, 20.0)]


def test_compaction_keeps_old_events_without_a_row_number(spark):
    changes = log(spark, row("members", 1, "c", after='{"id":1}', line=None), row("members", 2, "c", after='{"id":2}', pos=2))
    assert history.compact_events(changes, NOON + dt.timedelta(days=1)).count() == 2


def test_numbers_beyond_doubles_count_as_changed(spark):
    changes = log(
        spark,
        row("members", 1, "u", '{"a":9007199254740993,"b":1200}', '{"a":9007199254740992,"b":1200.0}'),
    )
    assert [r.field for r in history.column_change_frequency(changes).collect()] == ["a"]


def test_value_in_another_column_is_no_exact_repeat(spark):
    moved = row("members", 1, "c", after='{"id":1}', transaction="x"), row("members", 1, "c", after='{"id":1}', database_name="x")
    found = events.duplicate_delivery_summary(log(spark, *moved)).first()
    assert (found.exact_repeats, found.redeliveries) == (0, 1)


def test_float_ranges_start_at_a_rounded_edge():
    assert ranges.plan_float(1.0638147, 90000.0, 4).edges[0] == 1.063815


def settings(table, change_table, enabled=True):
    values = {"table_name": table, "changelog_table": change_table, "enabled": enabled}
    return TableSettings(**{name: values.get(name) for name in TableSettings.__dataclass_fields__})


def test_events_without_a_change_table_are_quarantined(spark, tmp_path):
    warehouse = Warehouse(spark, "no_target", str(tmp_path / "no_target"))
    changes = log(spark, row("members", 1, "c", after='{"id":1}'), row("orders", 1, "c", after='{"id":1}'), row("coupons", 1, "c", after='{"id":1}'))
    plans.ingest_change_events(changes, [settings("members", "m"), settings("coupons", "c", enabled=False)], warehouse)
    assert warehouse.read("m").count() == warehouse.read("c").count() == 1
    assert [(r.source.table, r.reason) for r in warehouse.read(plans.QUARANTINE).collect()] == [("orders", "no_target")]


@pytest.mark.parametrize("stop_at", [1, 2])
def test_stop_during_a_swap_keeps_the_rows(spark, tmp_path, monkeypatch, stop_at):
    warehouse = Warehouse(spark, f"swap_{stop_at}", str(tmp_path / f"swap_{stop_at}"))
    warehouse.replace("t", spark.range(3))
    rename, calls = Warehouse._rename, []

    def stopping(self, table, to):
        calls.append(to)
        if len(calls) == stop_at:
            raise KeyboardInterrupt
        rename(self, table, to)

    monkeypatch.setattr(Warehouse, "_rename", stopping)
    with pytest.raises(KeyboardInterrupt):
        warehouse.replace("t", spark.range(5))
    monkeypatch.undo()
    assert not warehouse.create_if_absent("t", spark.range(0))
    assert warehouse.read("t").count() == 3
    warehouse.replace("t", spark.range(5))
    assert warehouse.read("t").count() == 5 and not warehouse._present("t" + ASIDE)


def test_copy_without_transaction_id_stays_out_of_a_cut_with_its_transaction(spark):
    named = {"transaction": '{"id":"t1"}'}
    changes = log(
        spark,
        row("members", 1, "c", after='{"id":1}', pos=1, line=None, minutes=0, **named),
        row("members", 1, "c", after='{"id":1}', pos=1, line=None, minutes=0),
        row("members", 2, "c", after='{"id":2}', pos=2, minutes=9, **named),
        row("members", 3, "c", after='{"id":3}', pos=3, minutes=1),
    )
    kept = state.transaction_complete_by(changes, F.lit(NOON + dt.timedelta(minutes=5)))
    assert [r.key for r in kept.collect()] == ['{"id":3}']


def test_writer_options_reach_the_files(spark, tmp_path):
    warehouse = Warehouse(spark, "options_" + tmp_path.name.replace("-", "_"), str(tmp_path), options={"compression": "gzip"})
    warehouse.replace("numbers", spark.range(3))
    assert all(".gz." in name for name in warehouse.read("numbers").inputFiles())
