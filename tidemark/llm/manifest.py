"""A Merkle manifest of a dataset: one root for all rows, and a witness for each.

The rows of each group are the leaves of a binary tree, in order.  Leaves are
appended one after the other to a list of open subtrees, each twice as large as
the next; every leaf carries the partial witness up to the root of its open
subtree.  When a subtree's sibling is complete, the two become one and the
witnesses of both grow by the other's digest.

Tasks do this for aligned blocks of leaves.  The roots of the blocks are appended
in the same way to the levels above, and so are the roots of the groups, so no
task holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.sequence import running_within_keys
from tidemark.session import ensure_checkpoint_dir

#: Levels of a block's subtree; a block has at most two to this power leaves.
BLOCK_LEVELS = 12
#: First letter of a witness's step: the sibling's digest follows, and goes to the left or right; or there is no sibling.
LEFT, RIGHT, ALONE = "<", ">", "="


def row_digest(*values: Column) -> Column:
    """SHA-256, as hex text, of values that can't run into each other: length and text of each, `-` for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to; null if either is null."""

    def up(node: Column, step: Column) -> Column:
        side, sibling = F.substring(step, 1, 1), F.substring(step, 2, 64)
        return F.sha2(F.when(side == LEFT, F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(witness, digest, up)


def siblings(witness: Column) -> Column:
    """The digests of a witness as one text, from the leaf's level upwards."""
    return F.translate(F.array_join(witness, ""), LEFT + RIGHT + ALONE, "")


def build(leaves: DataFrame, group_column: str, order_columns: Sequence[str], digest_column: str) -> DataFrame:
    """Add `subroot` (of the row's group), `root` (of all rows) and `witness` (array of steps to the root).

    Groups follow each other as their values sort, null first; so do the rows of a
    group by the order columns, rows that tie there by their digest.  Where nodes are
    paired, a last one without a partner is hashed alone.  The subroot of a single
    row is its digest, and the root of a single group is its subroot.  Null digests
    count as empty texts; repeated rows are leaves of their own; no rows give no
    rows.  Columns with one of the three new names are replaced, all others kept.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    digest = F.coalesce(F.col(digest_column), F.lit(""))
    order = F.struct(*[F.col(c) for c in order_columns], digest)
    nodes = _numbered(leaves.select(F.struct(F.col(group_column).alias("value")).alias("tree"), order.alias("order"), digest.alias("digest"), F.struct(*kept).alias("row")))
    grown = _grow(nodes)
    groups = grown.where("position = 0").select(F.struct(F.lit(0).alias("value")).alias("tree"), F.col("tree").alias("order"), F.col("top").alias("digest"), F.struct("tree").alias("row"))
    above = _grow(_numbered(groups)).select(F.col("row.tree").alias("tree"), F.col("top").alias("root"), F.col("witness").alias("further"))
    return grown.join(above, "tree").select("row.*", F.col("top").alias("subroot"), "root", F.concat("witness", "further").alias("witness"))


def _numbered(nodes: DataFrame) -> DataFrame:
    """Replace `order` by `position`, the number of nodes before this one in its tree."""
    counted = running_within_keys(nodes.withColumn("one", F.lit(1).cast("long")), ["tree"], ["order"], {"position": ("sum", "one")})
    return counted.withColumn("position", F.coalesce("position", F.lit(0).cast("long"))).drop("order", "one")


def _grow(nodes: DataFrame) -> DataFrame:
    """Build the trees over nodes of (tree, position, digest, row); adds `top`, the tree's root, and `witness`."""
    n = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.shiftright("position", BLOCK_LEVELS)
    dealt = nodes.withColumn("block", block).repartition(n, "tree", "block").sortWithinPartitions("tree", "position")
    added = [T.StructField("witness", T.ArrayType(T.StringType())), T.StructField("top", T.StringType()), T.StructField("height", T.IntegerType())]
    parts = dealt.mapInArrow(_append_blocks, T.StructType([*dealt.schema.fields, *added])).checkpoint()
    if parts.where("block > 0").isEmpty():
        return parts.drop("block", "height")
    # Only a tree's last block can be lower than the others, and it is lifted to their height.
    tops = parts.where(F.col("position") == F.shiftleft("block", BLOCK_LEVELS)).select("tree", F.col("block").alias("position"), F.col("top").alias("digest"), "height")
    several = tops.where("position = 1").select("tree", F.lit(True).alias("several"))
    missing = F.when(F.col("several"), F.lit(BLOCK_LEVELS) - F.col("height")).otherwise(0)
    lifts = F.array_repeat(F.lit(ALONE), missing)
    tops = tops.join(several, "tree", "left").select("tree", "position", fold(F.col("digest"), lifts).alias("digest"), F.struct(lifts.alias("lifts")).alias("row"))
    above = _grow(tops).select("tree", F.col("position").alias("block"), F.concat("row.lifts", "witness").alias("further"), F.col("top").alias("highest"))
    return parts.join(above, ["tree", "block"]).withColumns({"witness": F.concat("witness", "further"), "top": F.col("highest")}).select(*nodes.columns, "witness", "top")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class OpenSubtrees:
    """Subtrees of leaves appended so far, and the witness of every leaf up to its subtree's root."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self._open: list[tuple[int, str, int]] = []  # height, root, first leaf

    def append(self, digest: str) -> None:
        """Add a leaf, and join subtrees of equal height as long as there are two."""
        self._open.append((0, digest, len(self.witnesses)))
        self.witnesses.append([])
        while len(self._open) > 1 and self._open[-2][0] == self._open[-1][0]:
            self._join()

    def _extend(self, first: int, end: int, step: str) -> None:
        for witness in self.witnesses[first:end]:
            witness.append(step)

    def _join(self) -> None:
        (height, right, middle), (_, left, first) = self._open.pop(), self._open.pop()
        self._extend(first, middle, RIGHT + right)
        self._extend(middle, len(self.witnesses), LEFT + left)
        self._open.append((height + 1, _digest(left + right), first))

    def close(self) -> tuple[str, int]:
        """Lift the last subtree, alone, to the height of the one before until one is left; its root and height."""
        while len(self._open) > 1:
            height, root, first = self._open.pop()
            while height < self._open[-1][0]:
                self._extend(first, len(self.witnesses), ALONE)
                height, root = height + 1, _digest(root)
            self._open.append((height, root, first))
            self._join()
        height, root, _ = self._open[0]
        return root, height


def _append_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each block's subtree from rows sorted by tree and position."""
    held: list[pa.RecordBatch] = []
    subtrees, before = OpenSubtrees(), None

    def finished() -> Iterator[pa.RecordBatch]:
        root, height = subtrees.close()
        first = 0
        for rows in held:
            own = subtrees.witnesses[first : first + len(rows)]
            first += len(rows)
            added = [pa.array(own, pa.list_(pa.string())), pa.array([root] * len(rows)), pa.array([height] * len(rows), pa.int32())]
            yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, "witness", "top", "height"])

    for batch in batches:
        start = 0
        places = zip(batch["tree"].to_pylist(), batch["block"].to_pylist(), batch["digest"].to_pylist())
        for row, (tree, block, digest) in enumerate(places):
            if before is not None and before != (tree, block):
                held.append(batch.slice(start, row - start))
                yield from finished()
                held, subtrees, start = [], OpenSubtrees(), row
            before = (tree, block)
            subtrees.append(digest)
        held.append(batch.slice(start))
    if before is not None:
        yield from finished()
