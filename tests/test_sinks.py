"""Destination tables: staged replacement, day partitions, if-absent, resume."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.plans.snapshot import destination_summary, snapshot_tables
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.scan import FileSource
from tidemark.sources.settings import TableSettings

UTC = dt.timezone.utc
USERS = "id long, email string, created timestamp, updated timestamp"


def _t(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def _users(spark):
    t = _t
    # Accounts made up for the test.
    rows = [
        (1, "a@example.test", t(2024, 1, 1, 0, 0, 0), t(2024, 2, 1)),
        (2, "b@example.test", t(2024, 1, 1, 23, 59, 59), t(2024, 2, 1)),
        (3, "c@example.test", t(2024, 1, 2, 0, 0, 0), t(2024, 2, 2)),
        (4, "d@example.test", None, t(2024, 2, 3)),
    ]
    return spark.createDataFrame(rows, USERS)


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, "t_" + uuid.uuid4().hex[:10], str(tmp_path / "wh"))


def _write_source(spark, tmp_path, name, df):
    path = str(tmp_path / "src" / name)
    df.write.parquet(path)
    return path


def test_day_partitions_reruns_and_overwrites(spark, tmp_path, wh):
    src = _write_source(spark, tmp_path, "users", _users(spark))
    s = TableSettings("users", suffix="__snapshot__")
    snapshot_tables([s], lambda n: FileSource(spark, src), wh)
    days = {r[0]: r[1] for r in wh.read("users__snapshot__").groupBy("created_day").count().collect()}
    assert days == {dt.date(2024, 1, 1): 2, dt.date(2024, 1, 2): 1, None: 1}
    snapshot_tables([s], lambda n: FileSource(spark, src), wh)
    assert wh.read("users__snapshot__").count() == 4

    wh.replace("users__snapshot__", wh.read("users__snapshot__").where("id = 3"), ["created_day"])
    got = wh.read("users__snapshot__")
    assert [r.id for r in got.collect()] == [3]
    assert got.select("created_day").distinct().count() == 1

    empty = wh.read("users__snapshot__").limit(0)
    wh.replace("users__snapshot__", empty, ["created_day"])
    back = wh.read("users__snapshot__")
    assert back.count() == 0 and "email" in back.columns


def test_unpartitioned_when_created_is_excluded_or_renamed(spark, tmp_path, wh):
    src = _write_source(spark, tmp_path, "u1", _users(spark))
    renamed = _write_source(spark, tmp_path, "u2", _users(spark).withColumnRenamed("created", "Created"))
    snapshot_tables([TableSettings("u1", exclude_columns=(" CREATED ",))], lambda n: FileSource(spark, src), wh)
    snapshot_tables([TableSettings("u2")], lambda n: FileSource(spark, renamed), wh)
    for name in ("u1", "u2"):
        assert "created_day" not in wh.read(name).columns
        assert wh.read(name).count() == 4


def test_explicit_partition_key(spark, tmp_path, wh):
    src = _write_source(spark, tmp_path, "u3", _users(spark))
    snapshot_tables([TableSettings("u3", partition_key="updated")], lambda n: FileSource(spark, src), wh)
    assert wh.read("u3").select("updated_day").distinct().count() == 3


def test_failed_write_keeps_previous_rows(spark, wh):
    users = _users(spark)
    wh.replace("users", users)
    broken = users.withColumn("email", F.when(F.col("id") == 3, F.raise_error(F.lit("lost executor"))).otherwise(F.col("email")))
    with pytest.raises(Exception):
        wh.replace("users", broken)
    assert wh.read("users").count() == 4


def test_create_if_absent_leaves_existing_rows(spark, wh):
    users = _users(spark).withColumn("ingest_day", F.lit(dt.date(2025, 1, 1)))
    assert wh.create_if_absent("log", users.where("id <= 2"), ["ingest_day"])
    assert not wh.create_if_absent("log", users, ["ingest_day"])
    assert sorted(r.id for r in wh.read("log").collect()) == [1, 2]


def test_overwrite_partitions_replaces_only_given_days(spark, wh):
    users = _users(spark).withColumn("day", F.to_date("updated"))
    wh.create_if_absent("by_day", users, ["day"])
    wh.overwrite_partitions("by_day", users.where("id = 3").withColumn("email", F.lit("new")))
    rows = {r.id: r.email for r in wh.read("by_day").collect()}
    assert rows == {1: "a@example.test", 2: "b@example.test", 3: "new", 4: "d@example.test"}


def test_stop_at_failing_table_then_resume(spark, tmp_path, wh):
    paths = {n: _write_source(spark, tmp_path, n, _users(spark).withColumn("id", F.col("id") + i)) for i, n in enumerate(["t1", "t2", "t3"])}
    settings = [TableSettings(n, run_order=i, suffix="__s") for i, n in enumerate(["t1", "t2", "t3"])]

    def missing_second(name):
        if name == "t2":
            raise FileNotFoundError(name)
        return FileSource(spark, paths[name])

    with pytest.raises(FileNotFoundError):
        snapshot_tables(settings, missing_second, wh, run_id="r1")
    assert wh.exists("t1__s") and not wh.exists("t2__s") and not wh.exists("t3__s")

    calls = []

    def source_for(name):
        calls.append(name)
        return FileSource(spark, paths[name])

    snapshot_tables(settings, source_for, wh, run_id="r1")
    assert calls == ["t2", "t3"]
    summary = {r.destination: r.rows for r in destination_summary(wh, settings).collect()}
    assert summary == {"t1__s": 4, "t2__s": 4, "t3__s": 4}
