"""Record histories from the change log.

Questions that follow one record's changes in order (gaps between changes,
arrivals out of order, version intervals, the price in force at a moment) use
``running_within_keys``, which spreads a hot record over many partitions.
The rest are per-event comparisons of before and after images or small
aggregates over days and statuses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.changelog import (
    CHANGE_OPS,
    ENVELOPE_COLUMNS,
    EVENT_KEY,
    LOG_POSITION,
    RECORD_KEY,
    is_json_object,
    utc_day,
    valid_changes,
    with_event_columns,
)
from tidemark.functions.images import typed_image
from tidemark.operators.events import distinct_events
from tidemark.operators.sequence import running_within_keys
from tidemark.operators.state import state_changes


def change_bursts(changes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of changes to one record: a new burst starts when the gap to
    the record's previous event (by commit time) exceeds ``gap_minutes``."""
    ev = distinct_events(changes, require_commit_time=True).withColumn(
        "_t", F.unix_micros("source_ts_ms")
    )
    order = ["_t", *LOG_POSITION]
    with_prev = running_within_keys(ev, RECORD_KEY, order, {"_prev_t": ("last", "_t")})
    gap = F.lit(gap_minutes * 60 * 1_000_000)
    flagged = with_prev.withColumn(
        "_new", F.when(F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") > gap), 1).otherwise(0)
    )
    numbered = running_within_keys(flagged, RECORD_KEY, order, {"_before": ("sum", "_new")})
    numbered = numbered.withColumn("_burst", F.coalesce("_before", F.lit(0)) + F.col("_new"))
    return numbered.groupBy(*RECORD_KEY, "_burst").agg(
        F.min("source_ts_ms").alias("burst_start"),
        F.max("source_ts_ms").alias("burst_end"),
        F.count(F.lit(1)).alias("events"),
    ).drop("_burst")


def out_of_order_events(changes: DataFrame) -> DataFrame:
    """Events that arrived before some earlier (in log order) event of the
    same record, with the latest arrival among those earlier events."""
    ev = distinct_events(changes, payload=("op",))
    out = running_within_keys(ev, RECORD_KEY, LOG_POSITION, {"prior_max_ts_ms": ("max", "first_ts_ms")})
    return out.where(F.col("first_ts_ms") < F.col("prior_max_ts_ms")).select(
        *EVENT_KEY, "first_ts_ms", "prior_max_ts_ms"
    )


def _no_log_position() -> list[Column]:
    """Log-position columns of rows that are not change events (a snapshot
    row or a probe); NULL positions sort before every change."""
    return [F.lit(None).cast(t).alias(c) for c, t in (("source_file", "string"), ("source_pos", "long"), ("source_row", "long"))]


def _distinct_state_events(changes: DataFrame, table: str, payload: Sequence[str]) -> DataFrame:
    """One row per distinct state change of ``table`` (copies share id and
    log position); the earliest-arriving copy supplies ``payload``."""
    rows = state_changes(changes, table)
    first = F.min(F.struct(F.col("ts_ms"), *[F.col(c) for c in payload])).alias("_f")
    return rows.groupBy("id", *LOG_POSITION).agg(first).select(
        "id", *LOG_POSITION, *[F.col("_f." + c).alias(c) for c in payload]
    )


def scd2_history(snapshot: DataFrame, changes: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Versions of each record's ``columns`` with validity intervals.

    Version 0 is the snapshot row (valid from NULL), then one version per
    c, r or u change in log order, valid from its commit time; a version ends
    at the commit time of the record's next change of any kind, and a delete
    adds no version of its own.
    """
    schema = snapshot.schema
    img = typed_image("after", schema, columns)
    ev = _distinct_state_events(changes, table, ["op", "source_ts_ms", "after"]).select(
        "id",
        *LOG_POSITION,
        "op",
        "source_ts_ms",
        *[img[c].alias(c) for c in columns],
        F.lit(1).alias("_kind"),
    )
    base = snapshot.select(
        "id",
        *_no_log_position(),
        F.lit(None).cast("string").alias("op"),
        F.lit(None).cast("timestamp").alias("source_ts_ms"),
        *[F.col(c) for c in columns],
        F.lit(0).alias("_kind"),
    )
    is_version = (F.col("_kind") == 0) | (F.col("op") != "d")
    rows = base.unionByName(ev).withColumn("_is_version", F.when(is_version, 1).otherwise(0))
    rows = rows.withColumn("_ts", F.col("source_ts_ms"))
    order = ["_kind", *LOG_POSITION]
    # valid_to: commit time of the next change; a reversed running "last"
    # over a never-NULL marker struct is the lead.
    rows = rows.withColumn("_mark", F.struct(F.col("_ts").alias("t")))
    nxt = running_within_keys(rows, ["id"], order, {"_next": ("last", "_mark")}, descending=True)
    numbered = running_within_keys(nxt, ["id"], order, {"_versions_before": ("sum", "_is_version")})
    versions = numbered.where(F.col("_is_version") == 1)
    return versions.select(
        "id",
        F.coalesce("_versions_before", F.lit(0)).cast("int").alias("version"),
        F.col("source_ts_ms").alias("valid_from"),
        F.col("_next.t").alias("valid_to"),
        F.col("_next.t").isNull().alias("is_current"),
        *[F.col(c) for c in columns],
    )


def asof_listing_price(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """For each trade created in the log, the listing price in force when the
    trade was created (NULL if the listing was unknown or deleted then)."""
    imaged = _with_after_image(changes)
    trades = imaged.where((F.col("source_table") == "trades") & (F.col("op") == "c"))
    t = F.from_json("after", "listing_id BIGINT, created BIGINT")
    trades = trades.groupBy(F.col("id").alias("trade_id")).agg(
        F.min(F.struct(*[F.col(c) for c in LOG_POSITION], t.alias("_t"))).alias("_first")
    ).select("trade_id", F.col("_first._t.listing_id").alias("listing_id"), F.col("_first._t.created").alias("_created"))

    versions = imaged.where(F.col("source_table") == "listings").select(
        F.col("id").alias("listing_id"),
        F.unix_micros("source_ts_ms").alias("_at"),
        *[F.col(c) for c in LOG_POSITION],
        F.struct(
            (F.col("op") == "d").alias("deleted"),
            F.from_json("after", "price DOUBLE")["price"].alias("price"),
        ).alias("_state"),
    ).where(F.col("_at").isNotNull())
    base = listings.select(
        F.col("id").alias("listing_id"),
        F.lit(None).cast("long").alias("_at"),
        *_no_log_position(),
        F.struct(F.lit(False).alias("deleted"), F.col("price")).alias("_state"),
    )
    probe = trades.select(
        "listing_id",
        F.col("_created").alias("_at"),
        *_no_log_position(),
        F.lit(None).cast("struct<deleted:boolean,price:double>").alias("_state"),
        "trade_id",
    )
    no_trade = F.lit(None).cast("long")
    rows = (
        base.withColumn("trade_id", no_trade)
        .unionByName(versions.withColumn("trade_id", no_trade))
        .unionByName(probe)
    )
    # Snapshot rows first (NULL time sorts first), then by commit time with
    # versions before trades at the same instant.
    rows = rows.withColumn("_probe", F.col("trade_id").isNotNull())
    order = ["_at", "_probe", *LOG_POSITION, "trade_id"]
    found = running_within_keys(rows, ["listing_id"], order, {"_in_force": ("last", "_state")})
    return found.where(F.col("_probe")).select(
        "trade_id",
        "listing_id",
        F.timestamp_micros("_at").alias("trade_created"),
        F.when(~F.col("_in_force.deleted"), F.col("_in_force.price")).alias("listing_price"),
    )


def _with_after_image(changes: DataFrame) -> DataFrame:
    """Changes of identified records, with an after image unless deleted.

    Neither a before image nor a log position is needed to know a state."""
    known = F.col("op").isin(*CHANGE_OPS) & F.col("id").isNotNull() & ((F.col("op") == "d") | is_json_object("after"))
    return with_event_columns(changes).where(F.coalesce(known, F.lit(False)))


def member_status_transitions(changes: DataFrame) -> DataFrame:
    ev = _update_events(changes, "members")
    frm = F.get_json_object("before", "$.status")
    to = F.get_json_object("after", "$.status")
    moved = ev.select("id", frm.alias("from_status"), to.alias("to_status")).where(
        ~F.col("from_status").eqNullSafe(F.col("to_status"))
    )
    return moved.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("id").alias("members")
    )


def _update_events(changes: DataFrame, table: str | None, positioned: bool = False) -> DataFrame:
    """Distinct update events whose before and after images are both JSON
    objects; the earliest copy supplies the images.  ``positioned`` leaves out
    events without a log file or position."""
    ev = with_event_columns(changes)
    cond = (
        (F.col("op") == "u")
        & F.col("id").isNotNull()
        & F.col("source_table").isNotNull()
        & is_json_object("before")
        & is_json_object("after")
    )
    if positioned:
        cond = cond & F.col("source_file").isNotNull() & F.col("source_pos").isNotNull()
    if table is not None:
        cond = cond & (F.col("source_table") == table)
    rows = ev.where(F.coalesce(cond, F.lit(False)))
    first = F.min(F.struct("ts_ms", "source_ts_ms", "before", "after")).alias("_f")
    return rows.groupBy(*EVENT_KEY).agg(first).select(
        *EVENT_KEY, *[F.col("_f." + c).alias(c) for c in ("source_ts_ms", "before", "after")]
    )


def listing_price_changes(changes: DataFrame) -> DataFrame:
    ev = _update_events(changes, "listings")
    old = F.from_json("before", "price DOUBLE")["price"]
    new = F.from_json("after", "price DOUBLE")["price"]
    out = ev.select(
        "id", *LOG_POSITION, "source_ts_ms", old.alias("old_price"), new.alias("new_price")
    ).where(F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    pct = F.when(F.col("old_price") != 0, (F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100)
    return out.withColumn("change_pct", pct)


_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _json_differs(a: Column, b: Column) -> Column:
    """Whether two JSON values (as variants; NULL = field absent) differ:
    present in one only, or unequal as JSON values, numbers compared by value
    (1200 equals 1200.0) and everything else by its canonical JSON text."""
    num_a = F.schema_of_variant(a).rlike(_NUMERIC)
    num_b = F.schema_of_variant(b).rlike(_NUMERIC)
    # Doubles hold integers only up to 2**53, so numbers that fit are compared as decimals.
    exact_a, exact_b = (F.try_variant_get(x, "$", "decimal(38,12)") for x in (a, b))
    close = F.try_variant_get(a, "$", "double").eqNullSafe(F.try_variant_get(b, "$", "double"))
    as_num = F.when(exact_a.isNotNull() & exact_b.isNotNull(), (exact_a == exact_b) & close).otherwise(close)
    as_text = F.to_json(a).eqNullSafe(F.to_json(b))
    both_present = a.isNotNull() & b.isNotNull()
    same = F.when(num_a & num_b, as_num).otherwise(as_text)
    return ~(both_present & same) & ~(a.isNull() & b.isNull())


def column_change_frequency(changes: DataFrame) -> DataFrame:
    """Per table and field, the distinct update events that change it."""
    ev = _update_events(changes, None, positioned=True)
    mb = F.from_json("before", "map<string,variant>")
    ma = F.from_json("after", "map<string,variant>")
    ev = ev.select("source_table", *EVENT_KEY[1:], mb.alias("_b"), ma.alias("_a"))
    fields = F.array_distinct(F.concat(F.map_keys("_b"), F.map_keys("_a")))
    changed = F.filter(fields, lambda f: _json_differs(F.col("_b")[f], F.col("_a")[f]))
    per_table = ev.groupBy("source_table").agg(F.count(F.lit(1)).alias("_updates"))
    hits = ev.select("source_table", F.explode(changed).alias("field")).groupBy("source_table", "field").agg(
        F.count(F.lit(1)).alias("events")
    )
    # One row per source table: a bound set by the number of tables.
    return hits.join(F.broadcast(per_table), "source_table").select(
        "source_table", "field", "events", (F.col("events") / F.col("_updates")).alias("share")
    )


def daily_status_counts(listings: DataFrame, changes: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """End-of-day listings per status for each day from ``first_day`` to
    ``last_day``, from the snapshot and the changes committed by then.

    Each listing's changes are first reduced to one winner per day (the
    latest in log order); a running maximum over days then gives the winner
    at each day end.  Status counts are kept as +1/-1 deltas at the days a
    listing's status starts and stops, so the work grows with the number of
    changes, not with listings times days.
    """
    rows = state_changes(changes, "listings").where(F.col("source_ts_ms").isNotNull())
    day = F.greatest(utc_day("source_ts_ms"), F.lit(first_day - dt.timedelta(days=1)))
    rows = rows.where(utc_day("source_ts_ms") <= F.lit(last_day)).withColumn("_day", day)
    status = F.when(F.col("op") != "d", F.get_json_object("after", "$.status"))
    per_day = rows.groupBy("id", "_day").agg(
        F.max(F.struct(*[F.col(c) for c in LOG_POSITION], (F.col("op") == "d").alias("gone"), status.alias("status"))).alias("_w")
    )
    # At most one row per listing and day, so a per-listing window is bounded
    # by the number of days in the range.
    w = Window.partitionBy("id").orderBy("_day")
    per_day = per_day.withColumn("_win", F.max("_w").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_day = per_day.withColumn("_prev", F.lag("_win").over(w))
    changed_state = per_day.where(~F.col("_prev").eqNullSafe(F.col("_win")))
    # Deltas from change days; a state holds from its day to the next change.
    start = F.greatest(F.col("_day"), F.lit(first_day))
    plus = changed_state.where(~F.col("_win.gone")).select(start.alias("day"), F.col("_win.status").alias("status"), F.lit(1).alias("d"))
    nxt = Window.partitionBy("id").orderBy("_day")
    changed_state = changed_state.withColumn("_until", F.lead("_day").over(nxt))
    minus = changed_state.where(~F.col("_win.gone") & F.col("_until").isNotNull()).select(
        F.greatest("_until", F.lit(first_day)).alias("day"), F.col("_win.status").alias("status"), F.lit(-1).alias("d")
    )
    first_change = changed_state.groupBy("id").agg(F.min("_day").alias("_first"))
    snap = listings.select("id", "status").join(first_change, "id", "left")
    snap_plus = snap.select(F.lit(first_day).alias("day"), "status", F.lit(1).alias("d"))
    snap_minus = snap.where(F.col("_first").isNotNull()).select(
        F.greatest("_first", F.lit(first_day)).alias("day"), "status", F.lit(-1).alias("d")
    )
    deltas = plus.unionByName(minus).unionByName(snap_plus).unionByName(snap_minus)
    deltas = deltas.where(F.col("day") <= F.lit(last_day)).groupBy("day", "status").agg(F.sum("d").alias("d"))
    # Statuses times days is small; fill every day and take running sums.
    statuses = deltas.select("status").distinct()
    grid = statuses.select("status", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    dl = deltas.select(F.col("day").alias("_dday"), F.col("status").alias("_dstatus"), F.col("d").alias("_d"))
    filled = grid.join(dl, (grid["day"] == dl["_dday"]) & grid["status"].eqNullSafe(dl["_dstatus"]), "left").select(
        "day", "status", F.coalesce("_d", F.lit(0)).alias("d")
    )
    run = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = filled.withColumn("listings", F.sum("d").over(run))
    return counts.where(F.col("listings") > 0).select("day", "status", F.col("listings").cast("long").alias("listings"))


def compact_events(changes: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Events kept by compaction: every distinct event committed at or after
    ``cutoff``; before it, only each record's last event in log order, and
    only if that event is not a delete.  Rows keep all envelope columns; each
    event keeps its earliest-arriving copy."""
    valid = valid_changes(changes, require_commit_time=True)
    first = F.min(F.struct(F.col("ts_ms"), *[F.col(c) for c in ENVELOPE_COLUMNS if c != "ts_ms"])).alias("_e")
    ev = valid.groupBy(*EVENT_KEY).agg(first).select(*EVENT_KEY, *[F.col("_e." + c).alias(c) for c in ENVELOPE_COLUMNS])
    cut = F.timestamp_micros(F.lit(_epoch_micros(cutoff)))
    recent = ev.where(F.col("source.ts_ms") >= cut)
    old = ev.where(F.col("source.ts_ms") < cut)
    last_old = old.groupBy(*RECORD_KEY).agg(
        F.max(F.struct(*[F.col(c) for c in LOG_POSITION], F.col("op"))).alias("_l")
    )
    keep_old = last_old.where(F.col("_l.op") != "d").select(
        *RECORD_KEY, *[F.col("_l." + c).alias(c) for c in LOG_POSITION]
    )
    # The row number may be NULL, so the position is compared null-safe.
    last = keep_old.withColumnsRenamed({c: "_last_" + c for c in keep_old.columns})
    kept_old = old.join(last, [old[c].eqNullSafe(last["_last_" + c]) for c in keep_old.columns], "left_semi")
    return recent.unionByName(kept_old).select(*ENVELOPE_COLUMNS)


def _epoch_micros(moment: dt.datetime) -> int:
    """Microseconds since the epoch; a naive datetime is taken as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def redact_images(changes: DataFrame, exclusions: Mapping[str, Sequence[str]]) -> DataFrame:
    """Remove excluded fields (trimmed, any case) from both images of the
    named tables' rows; other fields keep their order and JSON values, and a
    non-object image becomes NULL.  Rows of other tables pass unchanged."""
    table = F.col("source.table")
    lowered = {t: sorted({e.strip().lower() for e in cols if e and e.strip()}) for t, cols in exclusions.items()}
    if not lowered:
        return changes
    pairs = []
    for t, cols in sorted(lowered.items()):
        pairs += [F.lit(t), F.array(*[F.lit(c) for c in cols]).cast("array<string>")]
    drop = F.create_map(*pairs)[table]

    def redact(col: str) -> Column:
        text = F.col(col)
        hit = F.exists(F.json_object_keys(text), lambda k: F.array_contains(drop, F.lower(k)))
        m = F.from_json(text, "map<string,variant>")
        kept = F.to_json(F.map_filter(m, lambda k, v: ~F.array_contains(drop, F.lower(k))))
        # Images without an excluded field keep their exact text; only the
        # ones that lose a field are written again.
        return (
            F.when(drop.isNull(), text)
            .when(~is_json_object(text), F.lit(None).cast("string"))
            .when(hit, kept)
            .otherwise(text)
        )

    return changes.withColumns({"before": redact("before"), "after": redact("after")}).select(*changes.columns)


def catalog_schema(catalog: DataFrame, table: str) -> T.StructType:
    """Spark schema of a source table from its column catalog rows.

    The catalog holds one row per column of a few tables, so it is read to
    the driver.
    """
    rows = (
        catalog.where(F.col("table_name") == table)
        .select("column_name", "ordinal_position", "data_type", "column_type")
        .distinct()
        .orderBy("ordinal_position")
        .collect()
    )
    return T.StructType([T.StructField(r["column_name"], _sql_type(r["data_type"], r["column_type"])) for r in rows])


def _sql_type(data_type: str, column_type: str) -> T.DataType:
    """Spark type of a relational column type."""
    dt_ = data_type.lower()
    if dt_ == "bigint":
        return T.LongType()
    if dt_ in ("int", "integer", "mediumint"):
        return T.IntegerType()
    if dt_ == "smallint":
        return T.ShortType()
    if dt_ == "tinyint":
        return T.ByteType()
    if dt_ == "double":
        return T.DoubleType()
    if dt_ == "float":
        return T.FloatType()
    if dt_ == "decimal":
        inside = column_type[column_type.index("(") + 1 : column_type.index(")")]
        p, s = (int(x) for x in inside.split(","))
        return T.DecimalType(p, s)
    if dt_ in ("datetime", "timestamp"):
        return T.TimestampType()
    if dt_ == "date":
        return T.DateType()
    if dt_ in ("bit", "boolean", "bool"):
        return T.BooleanType()
    return T.StringType()


def typed_events(changes: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """One typed row per distinct event of ``table``: the after image for
    c, r, u and the before image for d, converted to ``schema``."""
    ev = with_event_columns(changes)
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    cond = (
        (F.col("source_table") == table)
        & F.col("op").isin("c", "r", "u", "d")
        & F.col("id").isNotNull()
        & F.col("source_file").isNotNull()
        & F.col("source_pos").isNotNull()
        & is_json_object(image)
    )
    rows = ev.where(F.coalesce(cond, F.lit(False))).withColumn("_image", image)
    first = F.min(F.struct("ts_ms", "op", "source_ts_ms", "_image")).alias("_f")
    per = rows.groupBy("id", *LOG_POSITION).agg(first)
    img = typed_image("_f._image", schema)
    return per.select(
        F.col("_f.op").alias("op"),
        *LOG_POSITION,
        F.col("_f.source_ts_ms").alias("source_ts_ms"),
        *[img[f.name].alias(f.name) for f in schema.fields],
    )


def schema_drift(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Image fields that the column catalog does not list for their table."""
    known_rows = catalog.select("table_name", F.lower("column_name").alias("c")).distinct().collect()
    known: dict[str, list[str]] = {}
    for r in known_rows:
        known.setdefault(r[0], []).append(r[1])
    pairs = []
    for t, cols in sorted(known.items()):
        pairs += [F.lit(t), F.array(*[F.lit(c) for c in sorted(cols)])]
    known_map = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,array<string>>")
    v = valid_changes(changes)
    keys = F.array_distinct(F.concat(F.coalesce(F.json_object_keys("before"), F.array().cast("array<string>")),
                                     F.coalesce(F.json_object_keys("after"), F.array().cast("array<string>"))))
    known_here = F.coalesce(known_map[F.col("source_table")], F.array().cast("array<string>"))
    unknown = F.filter(keys, lambda k: ~F.array_contains(known_here, F.lower(k)))
    hits = v.select(*EVENT_KEY, "source_ts_ms", F.explode(unknown).alias("field"))
    per_event = hits.groupBy("source_table", "field", *EVENT_KEY[1:]).agg(F.min("source_ts_ms").alias("_t"))
    return per_event.groupBy("source_table", "field").agg(
        F.min("_t").alias("first_seen"), F.count(F.lit(1)).alias("events")
    )

