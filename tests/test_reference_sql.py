"""Each job with reference SQL gives the same rows as the SQL (sf0.01)."""

from __future__ import annotations

import pytest

from compare import assert_same, rows_of_duckdb, rows_of_spark
from tidemark.jobs import changes, changes_sql, quality, snapshot, snapshot_sql, upkeep, upkeep_sql

CASES = {
    "table_scan": (snapshot.table_scan, snapshot_sql.TABLE_SCAN),
    "split_scan_integer": (snapshot.split_scan_integer, snapshot_sql.SPLIT_SCAN_INTEGER),
    "split_scan_float": (snapshot.split_scan_float, snapshot_sql.SPLIT_SCAN_FLOAT),
    "split_scan_timestamp": (snapshot.split_scan_timestamp, snapshot_sql.SPLIT_SCAN_TIMESTAMP),
    "split_scan_date": (snapshot.split_scan_date, snapshot_sql.SPLIT_SCAN_DATE),
    "key_bounds": (snapshot.key_bounds, snapshot_sql.KEY_BOUNDS),
    "exclude_columns": (snapshot.exclude_member_columns, snapshot_sql.EXCLUDE_COLUMNS),
    "stamp_snapshot_position": (snapshot.stamp_trades, snapshot_sql.STAMP_SNAPSHOT_POSITION),
    "load_snapshot": (snapshot.load_member_snapshot, snapshot_sql.LOAD_SNAPSHOT),
    "overwrite_table": (snapshot.overwrite_table, snapshot_sql.OVERWRITE_TABLE),
    "write_if_absent": (snapshot.write_if_absent, snapshot_sql.WRITE_IF_ABSENT),
    "provision_changelog_tables": (snapshot.provision_changelog_tables, snapshot_sql.PROVISION_CHANGELOG_TABLES),
    "duplicate_member_emails": (quality.duplicate_member_emails, snapshot_sql.DUPLICATE_MEMBER_EMAILS),
    "orphan_references": (quality.orphan_references, snapshot_sql.ORPHAN_REFERENCES),
    "trade_quality_flags": (quality.trade_quality_flags, snapshot_sql.TRADE_QUALITY_FLAGS),
    "range_checksums": (quality.range_checksums, snapshot_sql.RANGE_CHECKSUMS),
    "incremental_extract_by_updated": (quality.incremental_extract_by_updated, snapshot_sql.INCREMENTAL_EXTRACT_BY_UPDATED),
    "dedupe_change_events": (changes.dedupe_change_events, changes_sql.DEDUPE_CHANGE_EVENTS),
    "changes_per_table_day": (changes.changes_per_table_day, changes_sql.CHANGES_PER_TABLE_DAY),
    "duplicate_delivery_summary": (changes.duplicate_delivery_summary, changes_sql.DUPLICATE_DELIVERY_SUMMARY),
    "latest_image_per_key": (changes.latest_image_per_key, changes_sql.LATEST_IMAGE_PER_KEY),
    "deleted_keys": (changes.deleted_keys, changes_sql.DELETED_KEYS),
    "hot_keys_top_k": (changes.hot_keys_top_k, changes_sql.HOT_KEYS_TOP_K),
    "late_change_events": (changes.late_change_events, changes_sql.LATE_CHANGE_EVENTS),
    "ddl_history": (changes.ddl_history, changes_sql.DDL_HISTORY),
    "transaction_sizes": (changes.transaction_sizes, changes_sql.TRANSACTION_SIZES),
    "out_of_order_events": (changes.out_of_order_events, changes_sql.OUT_OF_ORDER_EVENTS),
    "change_bursts": (changes.change_bursts, changes_sql.CHANGE_BURSTS),
    "member_status_transitions": (changes.member_status_transitions, changes_sql.MEMBER_STATUS_TRANSITIONS),
    "listing_price_changes": (changes.listing_price_changes, changes_sql.LISTING_PRICE_CHANGES),
    "orphan_change_events": (changes.orphan_change_events, changes_sql.ORPHAN_CHANGE_EVENTS),
    "log_coverage_by_table": (changes.log_coverage_by_table, changes_sql.LOG_COVERAGE_BY_TABLE),
    "change_event_rejects": (changes.change_event_rejects, changes_sql.CHANGE_EVENT_REJECTS),
    "merge_changes_into_snapshot": (changes.merge_changes_into_snapshot, changes_sql.MERGE_CHANGES_INTO_SNAPSHOT),
    "point_in_time_state": (changes.point_in_time_state, changes_sql.POINT_IN_TIME_STATE),
    "asof_listing_price_for_trades": (changes.asof_listing_price_for_trades, changes_sql.ASOF_LISTING_PRICE_FOR_TRADES),
    "current_members_redacted": (changes.current_members_redacted, changes_sql.CURRENT_MEMBERS_REDACTED),
    "merge_with_schema_evolution": (changes.merge_with_schema_evolution, changes_sql.MERGE_WITH_SCHEMA_EVOLUTION),
    "scd2_history": (changes.scd2_history, changes_sql.SCD2_HISTORY),
    "listing_member_overlaps": (changes.listing_member_overlaps, changes_sql.LISTING_MEMBER_OVERLAPS),
    "daily_status_counts": (changes.daily_status_counts, changes_sql.DAILY_STATUS_COUNTS),
    "ingest_change_events": (changes.ingest_change_events, changes_sql.INGEST_CHANGE_EVENTS),
    "backfill_change_days": (changes.backfill_change_days, changes_sql.BACKFILL_CHANGE_DAYS),
    "compact_change_log": (changes.compact_change_log, changes_sql.COMPACT_CHANGE_LOG),
    "schema_drift_columns": (changes.schema_drift_columns, changes_sql.SCHEMA_DRIFT_COLUMNS),
    "parse_change_images": (changes.parse_change_images, changes_sql.PARSE_CHANGE_IMAGES),
    "column_change_frequency": (changes.column_change_frequency, changes_sql.COLUMN_CHANGE_FREQUENCY),
    "current_vs_snapshot_diff": (changes.current_vs_snapshot_diff, changes_sql.CURRENT_VS_SNAPSHOT_DIFF),
    "reconcile_snapshot_with_log": (changes.reconcile_snapshot_with_log, changes_sql.RECONCILE_SNAPSHOT_WITH_LOG),
    "merge_listings_since_mark": (upkeep.merge_listings_since_mark, upkeep_sql.LISTINGS_SINCE_MARK),
    "refresh_current_tables": (upkeep.refresh_current_tables, upkeep_sql.CURRENT_TABLES_REFRESHED),
    "sample_marketplace": (upkeep.sample_marketplace, upkeep_sql.MARKETPLACE_SAMPLE),
    "refresh_seller_sales": (upkeep.refresh_seller_sales, upkeep_sql.SELLER_SALES),
    "erase_deleted_members": (upkeep.erase_deleted_members, upkeep_sql.ERASED_HISTORY),
    "keep_recent_change_days": (upkeep.keep_recent_change_days, upkeep_sql.RECENT_CHANGE_DAYS),
    "split_scan_auto": (snapshot.split_scan_auto, snapshot_sql.SPLIT_SCAN_AUTO),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(rows_of_spark(job(spark, sf001)), rows_of_duckdb(sf001, sql), name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The same on the small tables with NULLs, repeated rows and keys."""
    job, sql = CASES[name]
    assert_same(rows_of_spark(job(spark, odd)), rows_of_duckdb(odd, sql), name)
