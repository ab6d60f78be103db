"""Column expressions over the raw change-event envelope.

A change row carries the record key and the before/after row images as JSON
text, plus a ``source`` struct that says where in the database's log the
change happened.  Everything here is a plain Spark ``Column`` so that it stays
inside whole-stage code generation and is evaluated next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of the ``source`` struct, in envelope order.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.TimestampType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("server_id", T.LongType()),
        T.StructField("gtid", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.LongType()),
        T.StructField("thread", T.LongType()),
        T.StructField("query", T.StringType()),
    ]
)

# The fixed change-event envelope: 8 top-level fields and the source struct.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.TimestampType()),
        T.StructField("transaction", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("ddl", T.StringType()),
        T.StructField("source", SOURCE_SCHEMA),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Change operations: create, snapshot read, update, delete.
CHANGE_OPS = ("c", "r", "u", "d")
AFTER_IMAGE_OPS = ("c", "r", "u")
BEFORE_IMAGE_OPS = ("u", "d")

# Columns that identify one change event; copies of an event share them.
EVENT_KEY = ["source_table", "id", "source_file", "source_pos", "source_row"]
RECORD_KEY = ["source_table", "id"]
LOG_POSITION = ["source_file", "source_pos", "source_row"]

MICROS_PER_DAY = 86_400_000_000


def record_id(key: Column | str = "key") -> Column:
    """Integer ``id`` of a JSON record key, NULL unless the key is a JSON
    object whose ``id`` is an integer literal that fits in 64 bits.

    White space inside the key does not matter, so ``{"id": 7}`` and
    ``{"id":7}`` name the same record.
    """
    return F.from_json(F.col(key) if isinstance(key, str) else key, "id BIGINT")["id"]


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object (``{}`` included)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.json_object_keys(col).isNotNull(), F.lit(False))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def with_event_columns(changes: DataFrame) -> DataFrame:
    """Add flat columns for the record id and the log position of each row."""
    return changes.withColumns(
        {
            "source_table": F.col("source.table"),
            "id": record_id("key"),
            "source_file": F.col("source.file"),
            "source_pos": F.col("source.pos"),
            "source_row": F.col("source.row"),
            "source_ts_ms": F.col("source.ts_ms"),
        }
    )


def valid_change(require_commit_time: bool = False) -> Column:
    """Predicate for a usable change row, over a frame from ``with_event_columns``.

    The op must be one of c, r, u, d (case matters); the key a JSON object
    with an integer id; the source table, log file and position set; the after
    image a JSON object for c, r, u and the before image one for u, d.
    """
    op = F.col("op")
    cond = (
        op.isin(*CHANGE_OPS)
        & F.col("id").isNotNull()
        & F.col("source_table").isNotNull()
        & F.col("source_file").isNotNull()
        & F.col("source_pos").isNotNull()
        & (~op.isin(*AFTER_IMAGE_OPS) | is_json_object("after"))
        & (~op.isin(*BEFORE_IMAGE_OPS) | is_json_object("before"))
    )
    if require_commit_time:
        cond = cond & F.col("source_ts_ms").isNotNull()
    return F.coalesce(cond, F.lit(False))


def valid_changes(changes: DataFrame, require_commit_time: bool = False) -> DataFrame:
    """Valid change rows of a raw envelope frame, with the flat event columns."""
    return with_event_columns(changes).where(valid_change(require_commit_time))


def log_order(prefix: str = "") -> Column:
    """Struct that sorts change rows in log order: file as text, position, row."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in LOG_POSITION])


def reject_reason() -> Column:
    """First failed check of a non-schema-change row, NULL when it passes.

    Over a frame from ``with_event_columns``; rows with a ``ddl`` are schema
    changes and are never rejected.
    """
    op = F.col("op")
    tombstone = op.isNull() & F.col("before").isNull() & F.col("after").isNull()
    no_source = (
        F.col("source").isNull()
        | F.col("source_table").isNull()
        | F.col("source_file").isNull()
        | F.col("source_pos").isNull()
    )
    return (
        F.when(F.col("ddl").isNotNull(), F.lit(None).cast("string"))
        .when(tombstone, "tombstone")
        .when(~F.coalesce(op.isin(*CHANGE_OPS), F.lit(False)), "bad_op")
        .when(F.col("id").isNull(), "bad_key")
        .when(no_source, "no_source")
        .when(op.isin(*AFTER_IMAGE_OPS) & ~is_json_object("after"), "bad_after")
        .when(op.isin(*BEFORE_IMAGE_OPS) & ~is_json_object("before"), "bad_before")
    )
