"""Laws of jobs whose result is a property rather than a fixed table."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from compare import assert_same, rows_of_duckdb, rows_of_spark
from tidemark.jobs import changes, changes_sql, quality, snapshot, snapshot_sql
from tidemark.operators.state import transaction_complete_by
from tidemark.sources.settings import read_settings
from tidemark.sources.tables import read_change_log


def test_redaction_law(spark, sf001):
    settings = {s.table_name: {e.strip().lower() for e in s.exclude_columns} for s in read_settings(spark, sf001)}
    out = changes.redact_change_images(spark, sf001)
    assert out.count() == read_change_log(spark, sf001).count()
    for r in out.select("source.table", "before", "after").collect():
        banned = settings.get(r.table, set())
        for image in (r.before, r.after):
            if image is not None and banned:
                assert not {k.lower() for k in json.loads(image)} & banned


def test_consistent_cut_never_splits_a_transaction(spark, sf001):
    cut_at = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)
    log = read_change_log(spark, sf001).withColumn("_tx", F.get_json_object("transaction", "$.id"))
    kept = transaction_complete_by(log, F.lit(cut_at)).withColumn("_tx", F.get_json_object("transaction", "$.id"))
    kept_tx = {r[0] for r in kept.where("_tx is not null").select("_tx").distinct().collect()}
    for tx, last in log.where("_tx is not null").groupBy("_tx").agg(F.max("source.ts_ms")).collect():
        # A transaction is applied exactly when all of it is committed by the cut.
        assert (tx in kept_tx) == (last.replace(tzinfo=dt.timezone.utc) <= cut_at)
    whole = log.where(F.col("source.ts_ms") <= F.lit(cut_at)).where(F.col("_tx").isNull()).count()
    assert kept.where("_tx is null").count() == whole
    rows = changes.transaction_consistent_cut(spark, sf001)
    assert rows.select("table_name", "id").distinct().count() == rows.count()


def test_partitioned_copies_match_reference_sql(spark, sf0001):
    for job, sql in [
        (snapshot.write_day_partitioned, snapshot_sql.WRITE_DAY_PARTITIONED),
        (snapshot.copy_snapshot_tables, snapshot_sql.SNAPSHOT_TABLES),
        (quality.overwrite_changed_days, snapshot_sql.OVERWRITE_CHANGED_DAYS),
        (quality.copy_range_reconciliation, snapshot_sql.COPY_RANGE_RECONCILIATION),
    ]:
        assert_same(rows_of_spark(job(spark, sf0001)), rows_of_duckdb(sf0001, sql), job.__name__)


def test_reconciliation_flags_a_changed_range(spark, tmp_path):
    from pyspark.sql import functions as F

    from tidemark.operators.splits import reconcile_ranges

    # Rows made up for the test: a copy that lost one row and changed another.
    source = spark.range(0, 20000).select(F.col("id"), (F.col("id") % 7).cast("decimal(12,2)").alias("amount"))
    copy = source.where("id <> 10").withColumn("amount", F.when(F.col("id") == 19000, F.lit(99)).otherwise(F.col("amount")))
    sums = {"id_sum": ("id", "decimal(38,0)"), "amount_sum": ("amount", "decimal(38,2)")}
    got = {r.split_id: r.matches for r in reconcile_ranges(source, copy, "id", 4, sums).collect()}
    assert got == {0: False, 1: True, 2: True, 3: False}


def test_backfill_empties_days_without_events(spark, sf0001):
    # The smallest tables leave some days of the range without events.
    got = rows_of_spark(changes.backfill_change_days(spark, sf0001))
    assert_same(got, rows_of_duckdb(sf0001, changes_sql.BACKFILL_CHANGE_DAYS), "backfill")


def test_email_normalisation_strips_unicode_white_space(spark):
    from tidemark.operators.quality import normalised_email

    # Addresses made up for the test.
    df = spark.createDataFrame([("　 A@B.test\t",), (" a@b.test",), ("a @b.test",)], "email string")
    assert [r[0] for r in df.select(normalised_email()).collect()] == ["a@b.test", "a@b.test", "a @b.test"]
