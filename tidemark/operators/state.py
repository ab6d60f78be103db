"""Table state rebuilt from a snapshot plus its change log.

The state of a record is decided by its last change in log order (file as
text, position, row).  That last change is found with one aggregate per
record (``max`` of a struct led by the log position), which is combined
map-side, so a record with millions of changes costs no more shuffle than
one with a single change.  The winning images are then joined to the
snapshot on the record id.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.changelog import (
    AFTER_IMAGE_OPS,
    CHANGE_OPS,
    EVENT_KEY,
    LOG_POSITION,
    RECORD_KEY,
    is_json_object,
    with_event_columns,
)
from tidemark.functions.images import typed_image
from tidemark.session import ensure_checkpoint_dir


def state_changes(changes: DataFrame, table: str | None, until: Column | None = None) -> DataFrame:
    """Rows of ``table`` (None: of all tables) that can change its state.

    The op must be c, r, u or d and the key a JSON object with an integer id;
    a c, r or u row whose after image is not a JSON object is ignored.
    ``until`` optionally limits rows by commit time.
    """
    ev = with_event_columns(changes)
    cond = (
        (F.col("source_table") == table if table is not None else F.col("source_table").isNotNull())
        & F.col("op").isin(*CHANGE_OPS)
        & F.col("id").isNotNull()
        & (~F.col("op").isin(*AFTER_IMAGE_OPS) | is_json_object("after"))
    )
    if until is not None:
        cond = cond & until
    return ev.where(F.coalesce(cond, F.lit(False)))


def last_changes(rows: DataFrame, payload: Sequence[str] = ("op", "after"), keys: Sequence[str] = ("id",)) -> DataFrame:
    """Last row per id (or other ``keys``) in log order, with ``payload`` columns."""
    last = F.max(F.struct(*[F.col(c) for c in LOG_POSITION], *[F.col(c) for c in payload])).alias("_last")
    return rows.groupBy(*keys).agg(last).select(*keys, *[F.col("_last." + c).alias(c) for c in payload])


def last_changes_by_table(changes: DataFrame, tables: Iterable[str]) -> dict[str, DataFrame]:
    """The last change (id, op, after) of each id, per table, from one read of the log."""
    ensure_checkpoint_dir(changes.sparkSession)
    rows = state_changes(changes, None).where(F.col("source_table").isin(*tables))
    last = last_changes(rows, keys=RECORD_KEY).checkpoint()
    return {name: last.where(F.col("source_table") == name).drop("source_table") for name in tables}


def last_placed_changes(changes: DataFrame, table: str) -> DataFrame:
    """Last state change per id, among rows whose log position is known.

    Columns: id, the log position, op, source_ts_ms and after.  Of several rows in
    last place, the op, then the commit time, then the image decide.
    """
    rows = state_changes(changes, table).where("source_file IS NOT NULL AND source_pos IS NOT NULL")
    last = F.max(F.struct(*LOG_POSITION, "op", "source_ts_ms", "after")).alias("_last")
    return rows.groupBy("id").agg(last).select("id", "_last.*")


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    table: str,
    until: Column | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Current rows of ``table``: snapshot rows overridden by each id's last
    change.  A delete removes the id; c, r or u make it the after image
    (missing fields NULL, fields without a column dropped).

    ``extra_columns`` are image fields that the snapshot lacks; they are
    added as STRING columns holding the field's JSON value (unquoted for
    strings), NULL for snapshot rows and for images without the field.
    Applying the same log again gives the same rows.
    """
    return apply_last_changes(snapshot, last_changes(state_changes(changes, table, until)), extra_columns)


def apply_last_changes(snapshot: DataFrame, last: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """As ``apply_changes``, from the last change (id, op, after) of each id."""
    schema = snapshot.schema
    img = typed_image("after", schema)
    cols = {f.name: img[f.name] for f in schema.fields}
    if extra_columns:
        values = F.from_json(F.col("after"), "map<string,string>")
        cols.update({c: values[c] for c in extra_columns})
    changed = last.select(
        F.col("id").alias("_id"), F.col("op").alias("_op"), *[v.alias("_new_" + k) for k, v in cols.items()]
    )
    joined = snapshot.join(changed, snapshot["id"] == changed["_id"], "full_outer")
    keep = F.col("_op").isNull() | (F.col("_op") != "d")
    out = []
    for f in schema.fields:
        if f.name == "id":
            out.append(F.coalesce(F.col("_id"), snapshot["id"]).alias("id"))
        else:
            out.append(F.when(F.col("_op").isNull(), snapshot[f.name]).otherwise(F.col("_new_" + f.name)).alias(f.name))
    for c in extra_columns:
        out.append(F.when(F.col("_op").isNull(), F.lit(None).cast("string")).otherwise(F.col("_new_" + c)).alias(c))
    return joined.where(keep).select(*out)


def new_image_fields(changes: DataFrame, table: str, known: Sequence[str]) -> list[str]:
    """Image fields of ``table``'s state changes that are not in ``known``.

    Only the distinct field names reach the driver: a set bounded by the
    width of the source table's schema, not by the number of rows.
    """
    rows = state_changes(changes, table).where(F.col("op").isin(*AFTER_IMAGE_OPS))
    names = rows.select(F.explode(F.json_object_keys("after")).alias("f")).distinct().collect()
    lowered = {k.lower() for k in known}
    return sorted(r[0] for r in names if r[0].lower() not in lowered)


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Sorted names of the columns whose values differ (NULL equals NULL)
    between two structs of the same fields."""
    flags = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in columns]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))


def snapshot_diff(snapshot: DataFrame, last: DataFrame) -> DataFrame:
    """Records inserted, deleted or updated relative to the snapshot by the last
    change (id, op, after) of each id.

    Columns: id, change, columns (the differing columns, sorted, for updates).
    """
    schema = snapshot.schema
    names = [f.name for f in schema.fields]
    # The current row of an id carries that id, as in ``apply_changes``,
    # whatever id field its image holds.
    img = typed_image("after", schema)
    current = F.struct(*[(F.col("id") if n == "id" else img[n]).alias(n) for n in names])
    last = last.select(
        F.col("id").alias("_id"), F.col("op").alias("_op"), F.when(img.isNotNull(), current).alias("_new")
    )
    snap = snapshot.select(F.col("id").alias("_sid"), F.struct(*names).alias("_old"))
    # Only ids with changes can differ from the snapshot.
    j = last.join(snap, snap["_sid"] == last["_id"], "left")
    change = (
        F.when(F.col("_sid").isNull() & (F.col("_op") != "d"), "inserted")
        .when(F.col("_sid").isNotNull() & (F.col("_op") == "d"), "deleted")
        .when(F.col("_sid").isNotNull(), "updated")
    )
    cols = differing_columns("_old", "_new", names)
    out = j.select(
        F.coalesce("_id", "_sid").alias("id"),
        change.alias("change"),
        F.when(change == "updated", cols).otherwise(F.array().cast("array<string>")).alias("columns"),
    )
    return out.where(
        F.col("change").isNotNull() & ((F.col("change") != "updated") | (F.size("columns") > 0))
    )


def transaction_complete_by(changes: DataFrame, cut: Column) -> DataFrame:
    """Change rows committed by ``cut`` whose source transaction (the ``id``
    of the ``transaction`` JSON) is entirely committed by then.

    Rows without a transaction stand alone.  A transaction whose last commit
    time falls after the cut is left out whole, so applying the result never
    shows part of a multi-row transaction.  An event belongs to the
    transaction that any of its copies names: a copy delivered without the id
    is left out with the rest.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    named = with_event_columns(changes).withColumn("_tx", F.get_json_object("transaction", "$.id")).where("_tx IS NOT NULL")
    split = (
        named.groupBy("_tx")
        .agg(F.min("source_ts_ms").alias("_first"), F.max("source_ts_ms").alias("_last"))
        .where((F.col("_first") <= cut) & (F.col("_last") > cut))
        .select("_tx")
    )
    # Only the events of transactions that the cut would split, kept so that
    # later reads of the log don't look for them again.
    events = named.where(F.col("source_ts_ms") <= cut).join(split, "_tx", "left_semi").select(*EVENT_KEY).distinct()
    events = events.select(*[F.col(c).alias("_" + c) for c in EVENT_KEY]).checkpoint()
    committed = with_event_columns(changes).where(F.col("source_ts_ms") <= cut)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_" + c)) for c in EVENT_KEY])
    return committed.join(events, same, "left_anti").select(*changes.columns)


def consistent_cut(snapshots: dict[str, DataFrame], changes: DataFrame, cut: Column) -> DataFrame:
    """All tables' rows at a transaction-consistent cut, as
    (table_name, id, row) with the row as JSON of the table's columns."""
    last = last_changes_by_table(transaction_complete_by(changes, cut), list(snapshots))
    frames = []
    for name, snap in snapshots.items():
        rows = apply_last_changes(snap, last[name])
        frames.append(
            rows.select(F.lit(name).alias("table_name"), "id", F.to_json(F.struct(*rows.columns)).alias("row"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
