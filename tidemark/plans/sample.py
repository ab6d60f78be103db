"""A small copy of a database in which every reference still leads to a row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED, OWNED, REFERENCED = "sampled", "owned", "referenced"


class Reference(NamedTuple):
    """A column of a table that holds ids of a target table."""

    table: str
    column: str
    target: str


def consistent_sample(tables: Mapping[str, DataFrame], references: Sequence[Reference], start: str, sampled: Column) -> DataFrame:
    """(table_name, id, reason) of every row that belongs to the sample, once each.

    The sample starts with the rows of one table that meet a condition.  Rows of other
    tables that refer to them are owned.  Then rows that included ones refer to are
    added, until no reference is open that isn't open in the full tables, too.
    """

    def rows(name: str, ids: DataFrame, reason: str) -> DataFrame:
        found = tables[name].select("id").join(ids, "id", "left_semi").distinct()
        return found.select(F.lit(name).alias("table_name"), "id", F.lit(reason).alias("reason"))

    union = lambda frames: reduce(DataFrame.unionByName, frames)
    first = tables[start].where(sampled).select("id")
    owned = [
        tables[r.table].join(first.select(F.col("id").alias(r.column)), r.column, "left_semi").select(F.lit(r.table).alias("table_name"), "id")
        for r in references if r.target == start
    ]
    included = rows(start, first, SAMPLED).unionByName(union(owned).distinct().withColumn("reason", F.lit(OWNED))).checkpoint()
    added = included
    while True:
        wanted = []
        for r in references:
            own = added.where(F.col("table_name") == r.table).select("id")
            ids = tables[r.table].join(own, "id", "left_semi").select(F.col(r.column).alias("id")).distinct()
            wanted.append(rows(r.target, ids, REFERENCED))
        added = union(wanted).distinct().join(included, ["table_name", "id"], "left_anti").checkpoint()
        if added.isEmpty():
            return included
        included = included.unionByName(added).checkpoint()
