"""Change-log jobs over a folder of source tables and their raw change log.

Each function takes a Spark session and the folder holding the tables and
returns a DataFrame.  Jobs that maintain tables write to a fresh namespace
under the session's shared folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.changelog import ENVELOPE_COLUMNS, EVENT_KEY, utc_day
from tidemark.operators import events as E
from tidemark.operators import history as H
from tidemark.operators import overlaps
from tidemark.operators import quality as Q
from tidemark.operators import state as S
from tidemark.operators.projection import exclude_columns
from tidemark.plans import changelog_tables as CT
from tidemark.session import ensure_checkpoint_dir, run_warehouse
from tidemark.sources.settings import read_settings, settings_for
from tidemark.sources.tables import read_change_log, read_table

UTC = dt.timezone.utc
SOURCE_TABLES = ("members", "listings", "trades")
QUARTER = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_change_log(spark, folder)


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in SOURCE_TABLES}


# Event-level questions -------------------------------------------------------


def dedupe_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct change event, with first arrival and copies."""
    ev = E.distinct_events(_log(spark, folder))
    return ev.select(*EVENT_KEY, "op", "source_ts_ms", "first_ts_ms", "copies")


def changes_per_table_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct change events per source table, UTC commit day and op."""
    return E.changes_per_table_day(_log(spark, folder))


def change_event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that are neither valid events nor schema changes, with the
    first failing check; they are written to a quarantine table unchanged
    and read back."""
    wh = run_warehouse(spark, "rejects")
    bad = E.rejected_rows(_log(spark, folder)).select(
        *ENVELOPE_COLUMNS, "reason", utc_day("ts_ms").alias(CT.ARRIVAL_DAY)
    )
    wh.replace(CT.QUARANTINE, bad, [CT.ARRIVAL_DAY])
    q = wh.read(CT.QUARANTINE)
    return q.select(
        "key", "op", "ts_ms",
        F.col("source.table").alias("source_table"),
        F.col("source.file").alias("source_file"),
        F.col("source.pos").alias("source_pos"),
        F.col("source.row").alias("source_row"),
        "reason",
    )


def duplicate_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: valid rows, events, exact repeats, redeliveries, most copies."""
    return E.duplicate_delivery_summary(_log(spark, folder))


def latest_image_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Current image of every record from the log alone (deletes left out)."""
    return E.latest_images(_log(spark, folder))


def deleted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose last change is a delete, with its time and before image."""
    return E.deleted_records(_log(spark, folder))


def hot_keys_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequently changed records of each source table."""
    return E.hot_keys_top_k(_log(spark, folder), k=10)


def late_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that first arrived more than an hour after their commit."""
    return E.late_events(_log(spark, folder), 3600.0)


def change_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p95/p99 and exact max of capture delay per table."""
    return E.lag_percentiles(_log(spark, folder))


def approx_distinct_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct records changed per table and UTC day."""
    return E.approx_distinct_changed_keys(_log(spark, folder))


def ddl_history(spark: SparkSession, folder: str) -> DataFrame:
    """Schema changes of the source database, once per statement."""
    return E.ddl_history(_log(spark, folder))


def transaction_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Events, tables and time span of each source transaction."""
    return E.transaction_sizes(_log(spark, folder))


def out_of_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that arrived before an earlier change of the same record."""
    return H.out_of_order_events(_log(spark, folder))


def change_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of changes to one record separated by 30 quiet minutes."""
    return H.change_bursts(_log(spark, folder), 30)


def member_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How member accounts moved between statuses, from update events."""
    return H.member_status_transitions(_log(spark, folder))


def listing_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing price change with old and new price and % change."""
    return H.listing_price_changes(_log(spark, folder))


def column_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields updates actually change, per source table."""
    return H.column_change_frequency(_log(spark, folder))


def schema_drift_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Image fields that the source column catalog does not know."""
    return H.schema_drift(_log(spark, folder), read_table(spark, folder, "source_columns"))


def parse_change_images(spark: SparkSession, folder: str) -> DataFrame:
    """Listings change events as typed rows, one per distinct event."""
    schema = H.catalog_schema(read_table(spark, folder, "source_columns"), "listings")
    return H.typed_events(_log(spark, folder), "listings", schema)


# State rebuilt from snapshot and log -----------------------------------------


def merge_changes_into_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings: the snapshot upserted with the log, written in
    place of the previous current table (twice, to show a rerun changes
    nothing) and read back."""
    wh = run_warehouse(spark, "merge")
    log = _log(spark, folder)
    wh.replace("listings_current", read_table(spark, folder, "listings"))
    for _ in range(2):
        merged = S.apply_changes(wh.read("listings_current"), log, "listings")
        wh.replace("listings_current", merged)
    return wh.read("listings_current")


def merge_with_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings with columns that appeared after the snapshot (such
    as ship_from) added as STRING columns; written and read back."""
    wh = run_warehouse(spark, "evolve")
    log = _log(spark, folder)
    listings = read_table(spark, folder, "listings")
    extra = S.new_image_fields(log, "listings", listings.columns)
    merged = S.apply_changes(listings, log, "listings", extra_columns=extra)
    wh.replace("listings_current", merged)
    return wh.read("listings_current")


def current_members_redacted(spark: SparkSession, folder: str) -> DataFrame:
    """Current members from snapshot plus log, without excluded columns.

    The excluded columns are dropped from the snapshot and never extracted
    from the images, so their values are not written anywhere.
    """
    wh = run_warehouse(spark, "members_current")
    s = settings_for(read_settings(spark, folder), "members")
    members = exclude_columns(read_table(spark, folder, "members"), s.exclude_columns if s else None)
    current = S.apply_changes(members, _log(spark, folder), "members")
    wh.replace("members_current", current)
    return wh.read("members_current")


def point_in_time_state(spark: SparkSession, folder: str) -> DataFrame:
    """Listings as they stood at 2025-02-15 00:00:00 UTC."""
    moment = dt.datetime(2025, 2, 15, tzinfo=UTC)
    until = F.col("source_ts_ms") <= F.lit(moment)
    return S.apply_changes(read_table(spark, folder, "listings"), _log(spark, folder), "listings", until=until)


def transaction_consistent_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Every table as of 2025-02-15 00:00:00 UTC, applying only source
    transactions fully committed by then (rows as JSON per table and id)."""
    cut = F.lit(dt.datetime(2025, 2, 15, tzinfo=UTC))
    return S.consistent_cut(_tables(spark, folder), _log(spark, folder), cut)


def current_vs_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Records inserted, deleted or updated by the log, per source table."""
    tables = _tables(spark, folder)
    last = S.last_changes_by_table(_log(spark, folder), list(tables))
    frames = [
        S.snapshot_diff(df, last[name]).select(F.lit(name).alias("table_name"), "id", "change", "columns")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day listings per status for each day of the quarter."""
    return H.daily_status_counts(read_table(spark, folder, "listings"), _log(spark, folder), *QUARTER)


def scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned price and status of each listing with validity intervals."""
    return H.scd2_history(read_table(spark, folder, "listings"), _log(spark, folder), "listings", ["price", "status"])


def asof_listing_price_for_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Listing price in force when each trade in the log was created."""
    return H.asof_listing_price(read_table(spark, folder, "listings"), _log(spark, folder))


def orphan_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Changed records that neither exist in the snapshot nor were created."""
    return Q.orphan_change_events(_log(spark, folder), _tables(spark, folder))


def log_coverage_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each snapshot the quarter's changes touched."""
    return Q.log_coverage(_log(spark, folder), _tables(spark, folder))


def reconcile_snapshot_with_log(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each record's first before image equals its snapshot row."""
    return Q.reconcile_with_log(_log(spark, folder), _tables(spark, folder))


def redact_change_images(spark: SparkSession, folder: str) -> DataFrame:
    """The change log with each table's excluded fields removed from images."""
    settings = read_settings(spark, folder)
    return H.redact_images(_log(spark, folder), {s.table_name: s.exclude_columns for s in settings})


# Change tables ---------------------------------------------------------------


def ingest_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw change rows, store each event once in its table's
    day-partitioned change table (run twice: the second run stores
    nothing new) and report events per table and day."""
    ensure_checkpoint_dir(spark)
    wh = run_warehouse(spark, "ingest")
    settings = read_settings(spark, folder)
    log = _log(spark, folder)
    CT.ingest_change_events(log, settings, wh)
    CT.ingest_change_events(log, settings, wh)
    return CT.ingested_summary(wh, sorted(set(CT.changelog_targets(settings).values())))


def backfill_change_days(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log, then rebuild 2025-02-01 .. 2025-02-07 of every change
    table from raw events, twice; events per table and day in the range."""
    ensure_checkpoint_dir(spark)
    wh = run_warehouse(spark, "backfill")
    settings = read_settings(spark, folder)
    log = _log(spark, folder)
    first, last = dt.date(2025, 2, 1), dt.date(2025, 2, 7)
    CT.ingest_change_events(log, settings, wh)
    names = []
    for _ in range(2):
        names = CT.backfill_change_days(log, settings, wh, first, last)
    summary = CT.ingested_summary(wh, names)
    return summary.where((F.col("ingest_day") >= F.lit(first)) & (F.col("ingest_day") <= F.lit(last)))


def compact_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the change log keeping every event since 2025-03-01 and,
    before it, only each record's last non-delete state; read back."""
    wh = run_warehouse(spark, "compact")
    kept = H.compact_events(_log(spark, folder), dt.datetime(2025, 3, 1, tzinfo=UTC))
    wh.replace("change_log_compacted", kept)
    return wh.read("change_log_compacted")



def listing_member_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a listing's price and its seller's account status held together."""
    return overlaps.listing_member_overlaps(read_table(spark, folder, "listings"), read_table(spark, folder, "members"), _log(spark, folder))
