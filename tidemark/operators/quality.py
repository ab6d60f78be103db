"""Checks on source tables and on how the change log relates to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.changelog import EVENT_KEY, LOG_POSITION, RECORD_KEY, valid_changes
from tidemark.functions.images import typed_image
from tidemark.operators.state import differing_columns
from tidemark.session import ensure_checkpoint_dir


def column_profile(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every column.

    Each row is unpivoted into one (column, value hash, is NULL) entry per
    column and aggregated by column, so every group carries a single
    HyperLogLog++ sketch (combined map-side) instead of one wide row of
    sketches for all columns.  Values are compared through their 64-bit
    hash, which keeps type-exact distinctness (case, white space and Unicode
    form count) at a negligible collision rate.
    """
    frames = []
    for name, df in tables.items():
        cells = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i).alias("pos"),
                        F.col(c).isNull().alias("is_null"),
                        F.xxhash64(F.col(c)).alias("h"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("cell")
        long_form = df.select(cells).select("cell.*")
        frames.append(
            long_form.groupBy("column_name", "pos").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if("is_null").cast("long").alias("nulls"),
                F.approx_count_distinct(F.when(~F.col("is_null"), F.col("h")), rsd).cast("long").alias("distinct_values"),
            ).select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "distinct_values")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def normalised_email(col: str = "email") -> F.Column:
    """E-mail without surrounding white space (any Unicode white space, such
    as full-width spaces), lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def duplicate_emails(members: DataFrame) -> DataFrame:
    """Normalised e-mails shared by two or more member ids."""
    pairs = members.where(F.col("email").isNotNull()).select(normalised_email().alias("email"), "id").distinct()
    return (
        pairs.groupBy("email")
        .agg(F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("accounts") >= 2)
    )


def orphan_references(refs: list[tuple[str, DataFrame, str, DataFrame]]) -> DataFrame:
    """Rows whose reference matches no id of the referenced table.

    ``refs`` entries are (table name, table, column, referenced table).  The
    distinct referenced values are checked first (a small anti-join even
    when one value is referenced by a large share of rows); only then are
    the referencing rows with a missing value picked out.
    """
    frames = []
    for name, table, column, target in refs:
        values = table.where(F.col(column).isNotNull()).select(F.col(column).alias("_v")).distinct()
        missing = values.join(target.select(F.col("id").alias("_v")), "_v", "left_anti")
        rows = table.join(missing, table[column] == missing["_v"], "left_semi")
        frames.append(
            rows.select(
                F.lit(name).alias("table_name"),
                F.col("id").alias("row_id"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("long").alias("missing_id"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def trade_quality_flags(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Trades bought by their own seller, or created before their listing."""
    lst = listings.select(F.col("id").alias("_lid"), F.col("created").alias("_listed"))
    j = trades.join(lst, trades["listing_id"] == lst["_lid"], "left")
    flags = j.select(
        "id",
        F.coalesce(F.col("buyer_id") == F.col("seller_id"), F.lit(False)).alias("buyer_is_seller"),
        F.coalesce(F.col("created") < F.col("_listed"), F.lit(False)).alias("before_listing"),
    )
    return flags.where(F.col("buyer_is_seller") | F.col("before_listing"))


def _table_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = [df.select(F.lit(name).alias("source_table"), "id") for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_change_events(changes: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Records changed in the log that were never created there (no c or r
    row) and are missing from their source table."""
    valid = valid_changes(changes).where(F.col("source_table").isin(*tables.keys()))
    per_event = valid.groupBy(*EVENT_KEY).agg(
        F.max(F.col("op").isin("c", "r")).alias("_cr"), F.min("source_ts_ms").alias("_t")
    )
    per_record = per_event.groupBy(*RECORD_KEY).agg(
        F.max("_cr").alias("_cr"), F.count(F.lit(1)).alias("events"), F.min("_t").alias("first_source_ts")
    )
    orphans = per_record.where(~F.col("_cr")).join(_table_ids(tables), RECORD_KEY, "left_anti")
    return orphans.select(*RECORD_KEY, "events", "first_source_ts")


def log_coverage(changes: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: snapshot rows, and records the log touched, created and
    deleted (last change in log order is a delete)."""
    valid = valid_changes(changes).where(F.col("source_table").isin(*tables.keys()))
    records = valid.groupBy(*RECORD_KEY).agg(
        F.max(F.col("op") == "c").alias("created"),
        F.max(F.struct(*[F.col(c) for c in LOG_POSITION], F.col("op"))).alias("_last"),
    )
    ids = _table_ids(tables)
    touched = records.join(ids, RECORD_KEY, "left_semi").groupBy("source_table").agg(F.count(F.lit(1)).alias("touched"))
    flags = records.groupBy("source_table").agg(
        F.count_if("created").alias("created"), F.count_if(F.col("_last.op") == "d").alias("deleted")
    )
    sizes = [df.agg(F.count(F.lit(1)).alias("snapshot_rows")).select(F.lit(n).alias("source_table"), "snapshot_rows") for n, df in tables.items()]
    base = sizes[0]
    for s in sizes[1:]:
        base = base.unionByName(s)
    out = base.join(touched, "source_table", "left").join(flags, "source_table", "left")
    return out.select(
        F.col("source_table").alias("table_name"),
        "snapshot_rows",
        F.coalesce("touched", F.lit(0)).cast("long").alias("touched"),
        F.coalesce("created", F.lit(0)).cast("long").alias("created"),
        F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted"),
        F.when(F.col("snapshot_rows") > 0, F.coalesce("touched", F.lit(0)) / F.col("snapshot_rows")).alias("touched_share"),
    )


def reconcile_with_log(changes: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """For records the log never created but did update or delete, compare
    the first before image (log order) with the record's snapshot row.

    The log is read once; what it says about each record is kept for all tables."""
    ensure_checkpoint_dir(changes.sparkSession)
    valid = valid_changes(changes).where(F.col("source_table").isin(*tables))
    records = valid.groupBy(*RECORD_KEY).agg(
        F.max(F.col("op") == "c").alias("_c"),
        F.min(F.when(F.col("op").isin("u", "d"), F.struct(*[F.col(c) for c in LOG_POSITION], F.col("before")))).alias("_first"),
    ).where(~F.col("_c") & F.col("_first").isNotNull()).checkpoint()
    frames = []
    for name, df in tables.items():
        schema = df.schema
        names = [f.name for f in schema.fields]
        mine = records.where(F.col("source_table") == name).select(
            "source_table", F.col("id").alias("_id"), typed_image("_first.before", schema).alias("_img")
        )
        snap = df.select(F.col("id").alias("_sid"), F.struct(*names).alias("_row"))
        j = mine.join(snap, mine["_id"] == snap["_sid"], "left")
        cols = differing_columns("_row", "_img", names)
        status = F.when(F.col("_sid").isNull(), "missing").when(F.size(cols) == 0, "match").otherwise("differs")
        frames.append(
            j.select(
                "source_table",
                F.col("_id").alias("id"),
                status.alias("status"),
                F.when(F.col("_sid").isNull(), F.array().cast("array<string>")).otherwise(cols).alias("columns"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def incremental_extract(trades: DataFrame, mark_micros: int) -> DataFrame:
    """Rows updated strictly after the high-water mark (epoch microseconds),
    with the next mark (the largest ``updated`` of all rows) on every row.

    The next mark is one aggregated value, carried as epoch microseconds so
    the session time zone cannot shift it.
    """
    next_mark = trades.agg(F.unix_micros(F.max("updated"))).first()[0]
    mark = F.timestamp_micros(F.lit(mark_micros))
    nxt = F.timestamp_micros(F.lit(next_mark).cast("long"))
    return trades.where(F.col("updated") > mark).withColumn("next_mark", nxt)
