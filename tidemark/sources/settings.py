"""Per-table copy settings.

The settings table is small, fixed configuration (a handful of rows), so it
is read to the Spark driver once and used to plan one Spark job per table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tidemark.functions.ranges import MIN_WIDTH
from tidemark.sources.tables import table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSettings:
    """How one source table is copied."""

    table_name: str
    split_column: str | None = None
    split_count: int | None = None
    #: Ranges no wider than this (in key units, or seconds) aren't worth a query each; lower it for large tables with few keys.
    min_split_width: int = MIN_WIDTH
    exclude_columns: tuple[str, ...] = field(default_factory=tuple)
    partition_key: str | None = None
    suffix: str | None = None
    changelog_table: str | None = None
    enabled: bool = True
    run_order: int = 0

    @property
    def destination(self) -> str:
        return self.table_name + (self.suffix or "")

    @property
    def split(self) -> bool:
        return bool(self.split_column) and self.split_count is not None


def _clean(value: str | None) -> str | None:
    if value is None:
        return None
    value = value.strip()
    return value or None


def read_settings(spark: SparkSession, folder: str, name: str = "load_settings") -> list[TableSettings]:
    """All settings rows, names trimmed, in run order."""
    rows = spark.read.parquet(table_path(folder, name)).collect()
    out = [
        TableSettings(
            table_name=r["table_name"].strip(),
            split_column=_clean(r["split_column"]),
            split_count=r["split_count"],
            exclude_columns=tuple(e for e in (r["exclude_columns"] or []) if e is not None),
            partition_key=_clean(r["partition_key"]),
            suffix=r["suffix"],
            changelog_table=_clean(r["changelog_table"]),
            enabled=bool(r["enabled"]),
            run_order=r["run_order"],
        )
        for r in rows
    ]
    return sorted(out, key=lambda s: (s.run_order, s.table_name))


def settings_for(settings: Iterable[TableSettings], table_name: str) -> TableSettings | None:
    """Settings row of a table, matched on the trimmed name."""
    for s in settings:
        if s.table_name == table_name.strip():
            return s
    return None


def resolve_exclusions(columns: Sequence[str], entries: Iterable[str] | None) -> list[str]:
    """The columns an exclusion list removes.

    Entries are trimmed and matched ignoring case; repeats count once and
    entries that name no column change nothing (they are logged, since a
    mistyped exclusion would otherwise copy the column silently).
    """
    wanted = {e.strip().lower() for e in (entries or []) if e is not None and e.strip()}
    hit = [c for c in columns if c.lower() in wanted]
    unknown = wanted - {c.lower() for c in hit}
    if unknown:
        log.warning("exclusions name no column: %s", sorted(unknown))
    return hit
