"""Destination tables in a Spark catalog namespace.

Tables are ordinary catalog tables (``saveAsTable``/``insertInto``), so any
persistent catalog (a Hive metastore, for instance) keeps them across
sessions and their schema survives even when they hold no rows.

Replacement is staged: the new rows are written to a staging table first and
swapped in by renames only after the write has finished, so a failed or
interrupted write never leaves the destination unreadable or half written.
Partitioned tables are created with dynamic partition overwrite, so an
overwrite replaces only the partitions present in the new rows.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

#: Ending of the name that a table has while its replacement takes its place.
ASIDE = "__replaced"
#: How the catalog and folder names write a partition column without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _spec(partition: dict[str, str | None]) -> str:
    return ", ".join(f"{_q(k)} = " + ("NULL" if v is None else "'" + v.replace("'", "\\'") + "'") for k, v in partition.items())


class Warehouse:
    """A namespace of destination tables.

    ``location`` (optional) is where the namespace keeps its files; it should
    be shared storage visible to every executor.  ``options`` go to the
    format's writer with every table that is created (compression, for
    instance).
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.database = database
        self.fmt = fmt
        self.options = dict(options or {})
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}{loc}")

    def fq(self, table: str) -> str:
        return f"{_q(self.database)}.{_q(table)}"

    def _present(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def _rename(self, table: str, to: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.fq(table)} RENAME TO {self.fq(to)}")
        if "PARTITIONED BY" in self.spark.sql(f"SHOW CREATE TABLE {self.fq(to)}").first()[0]:
            # A catalog that tracks partitions may keep their old folders
            # across the rename; re-register them from the table's folder.
            self.spark.sql(f"ALTER TABLE {self.fq(to)} RECOVER PARTITIONS")

    def exists(self, table: str) -> bool:
        """Whether the table exists, after undoing a swap that was stopped
        between its renames: the rows set aside then are the current ones."""
        if self._present(table):
            return True
        if not self._present(table + ASIDE):
            return False
        self._rename(table + ASIDE, table)
        return True

    def read(self, table: str) -> DataFrame:
        self.exists(table)
        # Writes may come from another session (a streaming query's batches
        # run in a cloned session), so drop any cached file listing first.
        self.spark.catalog.refreshTable(self.fq(table))
        return self.spark.table(self.fq(table))

    def _writer(self, df: DataFrame, partition_by: list[str] | None, bucket_by: tuple[int, str] | None = None):
        w = df.write.format(self.fmt).options(**(self.options | DYNAMIC))
        if partition_by:
            w = w.partitionBy(*partition_by)
        if bucket_by:
            w = w.bucketBy(*bucket_by).sortBy(bucket_by[1])
        return w

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None, bucket_by: tuple[int, str] | None = None) -> None:
        """Replace a table whole, keeping the old rows readable until the
        new ones are completely written.

        The new rows go to a staging table first; only after that write has
        finished is the old table renamed aside, the staging table renamed in
        its place, and the old one dropped.  A failed write leaves the old table
        untouched, and after a stop between the renames the next use of the
        table finds the old rows again.  ``bucket_by`` (number, column) lays the
        rows of each partition out in buckets, which joins on that column use.
        """
        staging = f"{table}__staging_{uuid.uuid4().hex[:12]}"
        try:
            self._writer(df, partition_by, bucket_by).mode("errorifexists").saveAsTable(self.fq(staging))
        except BaseException:
            if self.exists(staging):
                self.spark.sql(f"DROP TABLE {self.fq(staging)}")
            raise
        if self.exists(table):
            # Left over if an earlier run was stopped after its swap.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.fq(table + ASIDE)}")
            self._rename(table, table + ASIDE)
        self._rename(staging, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.fq(table + ASIDE)}")

    def create_if_absent(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> bool:
        """Create a table from ``df`` unless it exists; an existing table and
        its rows are left untouched.  Returns whether the table was created."""
        if self.exists(table):
            return False
        self._writer(df, partition_by).mode("ignore").saveAsTable(self.fq(table))
        return True

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        # insertInto is positional, so order the columns as the table has them.
        return df.select(*self.spark.table(self.fq(table)).columns)

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Replace exactly the partitions that ``df`` has rows for."""
        self._aligned(table, df).write.insertInto(self.fq(table), overwrite=True)

    def append(self, table: str, df: DataFrame) -> None:
        self._aligned(table, df).write.insertInto(self.fq(table))

    def partitions(self, table: str) -> list[dict[str, str | None]]:
        """The partitions that the catalog knows, each with its columns' values as text."""
        self.exists(table)
        found = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.fq(table)}").collect():
            pairs = (part.split("=", 1) for part in row[0].split("/"))
            found.append({k: None if v == NO_VALUE else unquote(v) for k, v in pairs})
        return found

    def drop_partitions(self, table: str, partitions: list[dict[str, str | None]]) -> None:
        """Drop whole partitions with their files; the others aren't touched.

        A partition that has moved (see ``move_partitions``) left its former files in
        the table's own folder.  They would come back with the next row of that
        partition, so each one is registered there once more and dropped again.
        """
        if partitions:
            specs = [f"PARTITION ({_spec(p)})" for p in partitions]
            change = f"ALTER TABLE {self.fq(table)} "
            self.spark.sql(f"{change} DROP IF EXISTS {', '.join(specs)}")
            self.spark.sql(f"{change} ADD IF NOT EXISTS {' '.join(specs)}")
            self.spark.sql(f"{change} DROP IF EXISTS {', '.join(specs)}")

    def move_partitions(self, table: str, df: DataFrame, column: str, values: list) -> None:
        """Let partitions of one column be read from new files, which hold ``df``.

        The files are complete before the first partition is switched over.
        """
        detail = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.fq(table)}").where("col_name = 'Location'").first()
        folder = f"{detail['data_type'].rstrip('/')}__moved_{uuid.uuid4().hex[:12]}"
        df.write.format(self.fmt).options(**self.options).partitionBy(column).save(folder)
        for value in values:
            name = NO_VALUE if value is None else str(value)
            place = _spec({column: None if value is None else str(value)})
            self.spark.sql(f"ALTER TABLE {self.fq(table)} PARTITION ({place}) SET LOCATION '{folder}/{column}={name}'")
        self.spark.catalog.refreshTable(self.fq(table))
