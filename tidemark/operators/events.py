"""Change events: validation, de-duplication and per-record reductions.

The raw log repeats rows (exact repeats and redeliveries with a later
arrival time), so most questions are asked of *events*: the set of valid rows
that share table, record id and log position.  Every reduction here is a
hash or sort aggregate with map-side partial aggregation, so a record that
receives a large share of all changes is combined inside each map task and
never collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.changelog import (
    EVENT_KEY,
    LOG_POSITION,
    RECORD_KEY,
    reject_reason,
    utc_day,
    valid_changes,
    with_event_columns,
)


def seconds_between(later: str, earlier: str) -> F.Column:
    """Exact difference of two instants in seconds, fractions kept."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def distinct_events(
    changes: DataFrame,
    payload: Sequence[str] = ("op", "source_ts_ms"),
    require_commit_time: bool = False,
) -> DataFrame:
    """One row per change event.

    Columns: the event key, ``first_ts_ms`` (earliest arrival among copies),
    ``copies`` (rows, repeats included) and the ``payload`` columns of the
    earliest-arriving copy (ties broken by the payload itself, so the result
    does not depend on row order).
    """
    valid = valid_changes(changes, require_commit_time)
    first = F.min(F.struct(F.col("ts_ms"), *[F.col(c) for c in payload])).alias("_first")
    return valid.groupBy(*EVENT_KEY).agg(
        F.min("ts_ms").alias("first_ts_ms"), F.count(F.lit(1)).alias("copies"), first
    ).select(*EVENT_KEY, *[F.col("_first." + c).alias(c) for c in payload], "first_ts_ms", "copies")


def last_change_per_record(changes: DataFrame, payload: Sequence[str]) -> DataFrame:
    """The last valid row of each record in log order, with ``payload``.

    Arrival time plays no part, so late rows and repeats change nothing.
    """
    valid = valid_changes(changes)
    last = F.max(F.struct(*[F.col(c) for c in LOG_POSITION], *[F.col(c) for c in payload])).alias("_last")
    return valid.groupBy(*RECORD_KEY).agg(last).select(
        *RECORD_KEY, *[F.col("_last." + c).alias(c) for c in LOG_POSITION + list(payload)]
    )


def latest_images(changes: DataFrame) -> DataFrame:
    """Current image of every record from the log alone; deleted ones left out."""
    last = last_change_per_record(changes, ["op", "source_ts_ms", "after"])
    return last.where(F.col("op") != "d").select(
        *RECORD_KEY, F.col("op").alias("last_op"), "source_ts_ms", "after"
    )


def deleted_records(changes: DataFrame) -> DataFrame:
    """Records whose last valid change in log order is a delete."""
    last = last_change_per_record(changes, ["op", "source_ts_ms", "before"])
    return last.where(F.col("op") == "d").select(
        *RECORD_KEY, F.col("source_ts_ms").alias("deleted_at"), "before"
    )


def rejected_rows(changes: DataFrame) -> DataFrame:
    """Every raw row that is neither a valid event nor a schema change, with
    the first reason it fails; repeated rows are each reported."""
    flagged = with_event_columns(changes).withColumn("reason", reject_reason())
    return flagged.where(F.col("reason").isNotNull())


def changes_per_table_day(changes: DataFrame) -> DataFrame:
    ev = distinct_events(changes, require_commit_time=True)
    return ev.groupBy(
        "source_table", utc_day("source_ts_ms").alias("change_day"), "op"
    ).agg(F.count(F.lit(1)).alias("events"))


def duplicate_delivery_summary(changes: DataFrame) -> DataFrame:
    """Rows, events, exact repeats and redeliveries per source table."""
    valid = valid_changes(changes)
    # Rows are told apart by a 96-bit fingerprint of every column (two
    # independent hashes), so only the fingerprint is shuffled, not the
    # images; a collision between two copies of one event is negligible.
    # Hashes skip NULLs, so where they stand is hashed as well.
    cols = [F.col(c) for c in changes.columns]
    cols += [F.col(c).isNull() for c in changes.columns]
    fingerprint = [F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2")]
    per_row = valid.select(*EVENT_KEY, *fingerprint).groupBy(*EVENT_KEY, "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_event = per_row.groupBy(*EVENT_KEY).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    out = per_event.groupBy("source_table").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        F.max("rows").alias("max_copies"),
    )
    return out.select(
        "source_table",
        F.col("rows").cast("long").alias("rows"),
        "events",
        F.col("exact_repeats").cast("long").alias("exact_repeats"),
        (F.col("rows") - F.col("events") - F.col("exact_repeats")).cast("long").alias("redeliveries"),
        F.col("max_copies").cast("long").alias("max_copies"),
    )


def top_k_per_group(df: DataFrame, group: Sequence[str], score: str, tie: str, k: int, spread: int) -> DataFrame:
    """The ``k`` best rows of each group, by ``score`` descending then ``tie``.

    Two rounds keep a group with very many rows out of one task: rows are
    first ranked within ``spread`` hash slices of each group and only each
    slice's best ``k`` go on to the final ranking.
    """
    order = [F.col(score).desc(), F.col(tie).asc()]
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(tie)), F.lit(spread)))
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    pre = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_slice")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def hot_keys_top_k(changes: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    per_record = distinct_events(changes, payload=()).groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("events"))
    top = top_k_per_group(per_record, ["source_table"], "events", "id", k, spread)
    return top.select("source_table", F.col("rank").cast("int").alias("rank"), "id", "events")


def late_events(changes: DataFrame, limit_seconds: float = 3600.0) -> DataFrame:
    ev = distinct_events(changes, require_commit_time=True)
    lag = seconds_between("first_ts_ms", "source_ts_ms")
    return ev.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > limit_seconds).select(
        *EVENT_KEY, "source_ts_ms", "first_ts_ms", "lag_seconds"
    )


def lag_percentiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Capture delay (commit to first arrival) percentiles per table.

    ``percentile_approx`` keeps a bounded sketch per table and merges
    partial sketches, so no table's lags are ever gathered in one place.
    """
    ev = distinct_events(changes, require_commit_time=True).withColumn(
        "lag", seconds_between("first_ts_ms", "source_ts_ms")
    )
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return ev.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q"), F.max("lag").alias("max_lag")
    ).select(
        "source_table",
        "events",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
        "max_lag",
    )


def approx_distinct_changed_keys(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    valid = valid_changes(changes, require_commit_time=True)
    return valid.groupBy("source_table", utc_day("source_ts_ms").alias("change_day")).agg(
        F.approx_count_distinct("id", rsd).cast("long").alias("records"),
        F.count(F.lit(1)).alias("events_rows"),
    )


def ddl_history(changes: DataFrame) -> DataFrame:
    """Schema changes of the source database, once per statement."""
    ddl = changes.where(F.col("ddl").isNotNull())
    first = F.min(F.struct("ts_ms", "database_name")).alias("_first")
    return ddl.groupBy(
        F.col("source.table").alias("source_table"), F.col("source.ts_ms").alias("source_ts_ms"), "ddl"
    ).agg(first).select(
        "source_table",
        "source_ts_ms",
        "ddl",
        F.col("_first.database_name").alias("database_name"),
        F.upper(F.regexp_extract(F.col("ddl"), r"^\s*(\S+)", 1)).alias("kind"),
        F.col("_first.ts_ms").alias("first_ts_ms"),
    )


def transaction_sizes(changes: DataFrame) -> DataFrame:
    # An event's transaction is the id its copies carry; a copy delivered
    # without one does not drop the event from its transaction.
    valid = valid_changes(changes).withColumn("_tx", F.get_json_object("transaction", "$.id"))
    tx = valid.groupBy(*EVENT_KEY).agg(
        F.min("_tx").alias("transaction_id"), F.min(F.struct("ts_ms", "source_ts_ms")).alias("_f")
    ).select(*EVENT_KEY, "transaction_id", F.col("_f.source_ts_ms").alias("source_ts_ms"))
    tx = tx.where(F.col("transaction_id").isNotNull())
    return tx.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sort_array(F.collect_set("source_table")).alias("tables"),
        F.min("source_ts_ms").alias("first_ts"),
        F.max("source_ts_ms").alias("last_ts"),
    )
