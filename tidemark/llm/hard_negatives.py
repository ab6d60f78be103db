"""Hard negatives for contrastive training: rows of other labels that are nearly as similar as a positive.

Similarity is the exact inner product of integer vectors.  Each vector is cut into
segments, of which the mean and the deviation are kept.  Over one segment the
inner product of two vectors lies between

    length * (mean * mean - deviation * deviation)  and
    length * (mean * mean + deviation * deviation),

and the sums of these over all segments bound the score.  A pair is refined into
shorter segments only while its bounds leave open whether it is among the best,
and only what is left after the shortest segments is scored exactly.

Every task holds one block of vectors and compares all anchors with it, some at a
time.  Both bounds of a whole block of pairs are one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

#: Number of segments at each level of refinement.
SEGMENTS = (4, 16)
#: Components of all vectors in a block together.
BLOCK_COMPONENTS = 1 << 23
#: Vectors and anchors that are compared in one step.
_ROWS, _ANCHORS = 2048, 512
#: Squared lengths stay below this, so that all scores are exact as doubles and fit 64 bits a hundredfold.
LONGEST = float(1 << 53)
_ANY = float(1 << 54)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components times `scale`, rounded down; null if the vector or any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "id",
    vector_column: str = "vector",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 3,
    lowest_percent: int = 50,
    highest_percent: int = 95,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the most similar other rows of its label.  For each of
    them, the negatives are the most similar rows of other labels whose score lies
    between the two percentages of the positive's.  Equal scores are ranked by
    smaller id.

    Vectors are arrays of whole numbers, as `whole_numbers` makes them; a shorter one
    counts as if it ended in zeros.  Rows without id, label or vector take no part, nor
    do vectors whose squared length is 2**53 or more.  Of rows with equal ids the one
    with the smallest label and vector counts.  Anchors without positives or
    negatives, and empty tables, give no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (square < LONGEST)).checkpoint()
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
    everything = F.array(F.struct(F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")))
    near = _best(rows, anchors.withColumn("ranges", everything), positives, same_label=True).checkpoint()

    # 100 * score >= lowest * positive and <= highest * positive, for whole numbers.
    bounds = near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"))
    low = -F.expr(f"(-{lowest_percent} * positive_score - pmod(-{lowest_percent} * positive_score, 100)) div 100")
    high = F.expr(f"({highest_percent} * positive_score - pmod({highest_percent} * positive_score, 100)) div 100")
    bounds = bounds.withColumns({"low": low.cast("double"), "high": high.cast("double")}).where("low <= high")
    wanted = bounds.groupBy("anchor_id").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    asked = anchors.join(wanted, anchors["id"] == wanted["anchor_id"]).drop("anchor_id")
    hard = _best(rows, asked, negatives, same_label=False)
    return bounds.join(hard, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score")
    )


def _best(rows: DataFrame, anchors: DataFrame, number: int, same_label: bool) -> DataFrame:
    """The best rows of each anchor in each of its ranges of scores: (anchor_id, low, high, found_id, score, place)."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = max(least, -(-size // BLOCK_COMPONENTS))
    none = F.lit(None).cast("array<struct<low:double,high:double>>")
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "label", "vector", none.alias("ranges"))
    sent = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "label", "vector", "ranges")
    # A block's own vectors, which have no ranges, come before the anchors.
    dealt = held.unionByName(sent).repartition(blocks, "block").sortWithinPartitions("block", F.col("ranges").isNotNull(), "id", "label", "vector")
    found = dealt.mapInArrow(_search(number, same_label), "anchor_id bigint, low double, high double, found_id bigint, score double")
    best = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "found_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= number)


class Vectors:
    """Vectors of one width, and their segments' means and deviations at every level."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.labels, self.values = ids, labels, values

    def __getitem__(self, rows) -> Vectors:
        part = Vectors(self.ids[rows], self.labels[rows], self.values[rows])
        part.__dict__["summaries"] = [(mean[rows], deviation[rows]) for mean, deviation in self.summaries]
        return part

    @cached_property
    def summaries(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Means and deviations of the segments, both times the root of the segment's length."""
        found = []
        for number in SEGMENTS:
            length = max(1, -(-self.values.shape[1] // number))
            padded = np.zeros((len(self.values), number * length))
            padded[:, : self.values.shape[1]] = self.values
            parts = padded.reshape(-1, number, length)
            found.append((parts.mean(2) * length**0.5, parts.std(2) * length**0.5))
        return found


def score_bounds(a: Vectors, b: Vectors, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of every vector of a with every one of b."""
    (mean_a, deviation_a), (mean_b, deviation_b) = a.summaries[level], b.summaries[level]
    middle, spread = mean_a @ mean_b.T, deviation_a @ deviation_b.T
    spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # more than rounding can add up to
    return middle - spread, middle + spread


def open_pairs(anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and exact score of the pairs whose bounds reach between low and high, given for each anchor.

    Each level looks only at anchors and rows that the level before has left open.
    """
    a, b = np.arange(len(anchors.ids)), np.arange(len(rows.ids))
    possible = np.ones((len(a), len(b)), bool)
    for level in range(len(SEGMENTS)):
        least, greatest = score_bounds(anchors[a], rows[b], level)
        possible &= (greatest >= low[a, None]) & (least <= high[a, None])
        some_a, some_b = possible.any(1), possible.any(0)
        a, b, possible = a[some_a], b[some_b], possible[np.ix_(some_a, some_b)]
    scores = anchors.values[a] @ rows.values[b].T
    possible &= (scores >= low[a, None]) & (scores <= high[a, None])
    i, j = np.nonzero(possible)
    return a[i], b[j], scores[i, j]


class Leaders:
    """The best rows found so far, for each anchor and each of its ranges of scores."""

    def __init__(self, anchors: Vectors, owner: np.ndarray, low: np.ndarray, high: np.ndarray, number: int) -> None:
        self.anchors, self.owner, self.low, self.high, self.number = anchors, owner, low, high, number
        self.ids = np.zeros((len(owner), number), np.int64)
        self.scores = np.full((len(owner), number), -np.inf)

    def compare(self, chosen: np.ndarray, rows: Vectors) -> None:
        """Let the rows compete for the places of the chosen anchors; a row isn't compared with itself."""
        asked = np.isin(self.owner, chosen)
        # A score counts from the worst of the range's leaders on, since an equal one may have a smaller id.
        worth = np.maximum(self.low, self.scores[:, -1])
        low, high = np.full(len(self.anchors.ids), np.inf), np.full(len(self.anchors.ids), -np.inf)
        np.minimum.at(low, self.owner[asked], worth[asked])
        np.maximum.at(high, self.owner[asked], self.high[asked])
        a, b, score = open_pairs(self.anchors[chosen], rows, low[chosen], high[chosen])
        other = self.anchors.ids[chosen][a] != rows.ids[b]
        a, b, score = a[other], b[other], score[other]
        starts = np.searchsorted(a, np.arange(len(chosen) + 1))
        place = np.searchsorted(chosen, self.owner)
        for slot in np.flatnonzero(asked):
            mine = slice(starts[place[slot]], starts[place[slot] + 1])
            fits = (score[mine] >= worth[slot]) & (score[mine] <= self.high[slot])
            if fits.any():
                ids, scores = np.concatenate([self.ids[slot], rows.ids[b[mine][fits]]]), np.concatenate([self.scores[slot], score[mine][fits]])
                first = np.lexsort((ids, -scores))[: self.number]
                self.ids[slot], self.scores[slot] = ids[first], scores[first]

    def table(self) -> pa.RecordBatch:
        slot, place = np.nonzero(self.scores > -np.inf)
        found = {"anchor_id": self.anchors.ids[self.owner[slot]], "low": self.low[slot], "high": self.high[slot], "found_id": self.ids[slot, place], "score": self.scores[slot, place]}
        return pa.record_batch({name: pa.array(values) for name, values in found.items()})


def _vectors(batch: pa.RecordBatch, width: int) -> Vectors:
    """A batch's vectors, with zeros at the end up to the width."""
    offsets = batch["vector"].offsets.to_numpy()
    lengths, data = np.diff(offsets), batch["vector"].flatten().to_numpy(zero_copy_only=False)
    values = np.zeros((len(batch), max(width, int(lengths.max(initial=0)))))
    values[np.arange(values.shape[1]) < lengths[:, None]] = data
    return Vectors(batch["id"].to_numpy(), batch["label"].to_numpy(), values)


def _together(parts: list[Vectors]) -> Vectors:
    """One block of vectors sorted by label, with the first of those that share an id."""
    width = max(part.values.shape[1] for part in parts)
    values = np.concatenate([np.pad(part.values, ((0, 0), (0, width - part.values.shape[1]))) for part in parts])
    ids, labels = np.concatenate([part.ids for part in parts]), np.concatenate([part.labels for part in parts])
    _, first = np.unique(ids, return_index=True)
    order = first[np.argsort(labels[first], kind="stable")]
    return Vectors(ids[order], labels[order], values[order])


def _search(number: int, same_label: bool):
    def compare_all(anchors: Vectors, ranges: pa.Array, block: Vectors) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(ranges)), np.diff(ranges.offsets.to_numpy()))
        bounds = ranges.flatten()
        leaders = Leaders(anchors, owner, bounds.field("low").to_numpy(), bounds.field("high").to_numpy(), number)
        for label in np.unique(anchors.labels):
            chosen = np.flatnonzero(anchors.labels == label)
            start, end = np.searchsorted(block.labels, (label, label + 1))
            rows = np.arange(start, end) if same_label else np.r_[0:start, end : len(block.ids)]
            for first in range(0, len(rows), _ROWS):
                leaders.compare(chosen, block[rows[first : first + _ROWS]])
        return leaders.table()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of_block, parts, block = None, [], None
        for batch in batches:
            for one in np.unique(batch["block"].to_numpy()):
                rows = batch.filter(pa.array(batch["block"].to_numpy() == one))
                if one != number_of_block:
                    number_of_block, parts, block = one, [], None
                own = rows.filter(rows["ranges"].is_null())
                if len(own):
                    parts.append(_vectors(own, 0))
                anchors = rows.filter(rows["ranges"].is_valid())
                if len(anchors) and parts and block is None:
                    block = _together(parts)
                for first in range(0, len(anchors) if parts else 0, _ANCHORS):
                    some = anchors.slice(first, _ANCHORS)
                    found = _vectors(some, block.values.shape[1])
                    if found.values.shape[1] > block.values.shape[1]:
                        block = _together([block, Vectors(found.ids[:0], found.labels[:0], found.values[:0])])
                    yield compare_all(found, some["ranges"], block)

    return search
