"""Change rows on their way into change tables, history and quarantine (all made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from test_corrections import log, row, settings
from tidemark.functions.changelog import ENVELOPE_SCHEMA
from tidemark.plans import changelog_tables as CT
from tidemark.plans import upkeep
from tidemark.sinks.warehouse import Warehouse

TABLES = [settings("members", "m"), settings("listings", "l")]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, "ingestion_" + tmp_path.name.replace("-", "_"), str(tmp_path / "tables"))


def test_input_is_read_once_for_events_and_once_for_all_other_rows(spark, warehouse):
    rows = [row("members", 1, "c", after='{"id":1}'), row("members", 2, "x"), row("members", 3, None, ddl="ALTER TABLE members ADD x int")]
    read = spark.sparkContext.accumulator(0)

    def counted(found):
        read.add(1)
        return found

    changes = spark.createDataFrame(log(spark, *rows).rdd.map(counted), ENVELOPE_SCHEMA)
    CT.ingest_change_events(changes, TABLES, warehouse)
    assert read.value == 2 * len(rows)


def test_each_row_goes_where_it_belongs_and_reruns_add_nothing(spark, warehouse):
    event = row("members", 1, "c", after='{"id":1}', line=None)
    with_statement = row("members", 2, "c", after='{"id":2}', pos=2, ddl="ALTER TABLE members ADD x int")
    statement = row("members", "null", None, pos=3, ddl="DROP TABLE old")
    bad = row("members", 4, "c", after='{"id":4,"email":"cut off', pos=4)
    empty = row("members", "null", None, source={})
    unknown = row("orders", 6, "c", after='{"id":6}', pos=6)
    changes = log(spark, event, event, with_statement, statement, statement, bad, bad, empty, unknown)
    for _ in range(2):
        CT.ingest_change_events(changes, TABLES, warehouse)
        assert sorted(r.key for r in warehouse.read("m").collect()) == ['{"id":1}', '{"id":2}']
        assert warehouse.read("l").isEmpty()
        assert sorted(r.ddl for r in warehouse.read(CT.SCHEMA_HISTORY).collect()) == ["ALTER TABLE members ADD x int", "DROP TABLE old"]
        assert sorted(r.reason for r in warehouse.read(CT.QUARANTINE).collect()) == ["bad_after", "bad_after", "no_target", "tombstone"]


def test_no_rows_leave_all_tables_empty(spark, warehouse):
    CT.ingest_change_events(log(spark), TABLES, warehouse)
    assert all(warehouse.read(name).isEmpty() for name in ("m", "l", CT.SCHEMA_HISTORY, CT.QUARANTINE))


def test_small_appends_scan_the_log_twice_each_and_compaction_never(spark, warehouse):
    rows = [row("members", i, "c", after="{}", pos=i, line=None) for i in range(4)] + [row("members", 9, "x", pos=1)]
    read = spark.sparkContext.accumulator(0)

    def counted(found):
        read.add(1)
        return found

    changes = spark.createDataFrame(log(spark, *rows, rows[0]).rdd.map(counted), ENVELOPE_SCHEMA)
    for number in range(2):
        CT.ingest_change_events(changes.where(F.col("source.pos") % 2 == number), TABLES, warehouse)
    assert len(upkeep.compact_files(warehouse, "m")) == 1
    assert [(r.events, r.files) for r in upkeep.files_per_day(warehouse, "m").collect()] == [(4, 1)]
    assert read.value == 2 * 2 * 6
