"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from tidemark.jobs import changes, snapshot
from tidemark.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_snapshot_load_is_one_narrow_stage_with_pruned_columns(spark, sf001):
    plan = _plan(snapshot.load_member_snapshot(spark, sf001))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "password_hash" not in read_schema and "phone" not in read_schema


def test_file_split_scan_does_not_shuffle(spark, sf001):
    assert "Exchange" not in _plan(snapshot.split_scan_integer(spark, sf001))


def test_last_change_per_record_is_combined_before_the_shuffle(spark, sf001):
    plan = _plan(changes.latest_image_per_key(spark, sf001))
    assert "partial_max" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "transaction" not in read_schema and "ddl" not in read_schema


def test_pushed_filters_reach_the_scan(spark, sf001):
    plan = _plan(read_table(spark, sf001, "members").where("status = 'active'"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in plan


def test_ordered_record_questions_slice_hot_records(spark, sf001):
    # The per-record sequence is range-partitioned on (record, order) and
    # checkpointed; the windows then run per (slice, record), so a record's
    # rows can span several tasks.
    plan = _plan(changes.change_bursts(spark, sf001)).replace(" ", "")
    assert "hashpartitioning(_part#" in plan and "Window" in plan
