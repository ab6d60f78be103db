"""Connected components of links, found with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in the links (a, b); links go both ways.

    The root is the smallest node of the component.  Every node hooks to its
    smallest neighbour if that is smaller; pointer jumping turns the trees this
    makes into stars, and each star becomes one node of the next pass.  A pass
    at least halves the nodes that still have links.  Nulls, repeated links and
    links from a node to itself add nothing, and no links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        hooks = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        hooks = _stars(hooks)
        labels = _follow(labels, "root", hooks).checkpoint()
        edges = _follow(_follow(edges, "a", hooks), "b", hooks).where("a <> b")
        edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    return labels


def _follow(rows: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """Replace a node by what it hooks to, if it hooks to anything."""
    to = hooks.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    found = rows.join(to, rows[column] == to["_node"], "left")
    return found.withColumn(column, F.coalesce("_root", column)).drop("_node", "_root")


def _stars(hooks: DataFrame) -> DataFrame:
    """Jump along the hooks until all of them end at a node that has none."""
    hooks = hooks.checkpoint()
    while not hooks.join(hooks.select(F.col("node").alias("root")), "root", "left_semi").isEmpty():
        hooks = _follow(hooks, "root", hooks).checkpoint()
    return hooks
