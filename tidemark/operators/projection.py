"""Column projections applied to every snapshot row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.settings import resolve_exclusions

# The zero change-log position stamped on snapshot rows, in column order:
# commit time 1970-01-01T00:00:00Z, log position 0, row 0.
POSITION_COLUMNS = ("binlog_ts_ms", "binlog_pos", "binlog_row")


def exclude_columns(df: DataFrame, entries: Iterable[str] | None) -> DataFrame:
    """Drop the columns an exclusion list names (trimmed, any case).

    Catalyst prunes the dropped columns from the scan, so they are never read.
    """
    drop = resolve_exclusions(df.columns, entries)
    return df.drop(*drop) if drop else df


def stamp_snapshot_position(df: DataFrame) -> DataFrame:
    """Append the zero log position so snapshot rows sort before any change.

    A source column that already has one of these names is replaced in place.
    The timestamp is built from epoch seconds, so the session time zone does
    not change it.
    """
    return df.withColumns(
        {
            "binlog_ts_ms": F.timestamp_seconds(F.lit(0)),
            "binlog_pos": F.lit(0).cast("int"),
            "binlog_row": F.lit(0).cast("int"),
        }
    )
