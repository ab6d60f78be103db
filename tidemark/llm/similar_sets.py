"""Exact Jaccard links between texts that share a key, without listing pairs.

Callers give each text some candidate keys (prefixes or bands of a MinHash
signature).  Texts with equal shingle sets are one class and are compared once.
The classes that share a key are cut into blocks, and each pair of blocks is one
tile of bounded size, so a key that very many texts share spreads over tasks.  A
pair is compared only under its first common key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text
from tidemark.llm.components import components
from tidemark.session import ensure_checkpoint_dir

#: Bounds of a block: classes, and shingles of all its classes together.
BLOCK_CLASSES = 384
BLOCK_SHINGLES = 1 << 19
_COLUMNS = 4096


def keyed(docs: DataFrame, id_column: str, text_column: str, words: int, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(id, text_key, set, size, keys) of each row: digest and size of its shingle set, and its candidate keys.

    `keys` maps shingle hashes and each row's first one to int64 of (rows, keys).
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, begins in text.shingle_blocks(batch["text"], words):
                sets = [np.unique(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:])]
                found = keys(hashes, begins)
                yield pa.record_batch({
                    "id": batch["id"].slice(first, len(sets)),
                    "text_key": batch["text_key"].slice(first, len(sets)),
                    "set": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                    "size": pa.array([len(x) for x in sets], pa.int64()),
                    "keys": pa.array(list(found), pa.list_(pa.int64())),
                })

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(digests, f"id {kind}, text_key bigint, set binary, size bigint, keys array<bigint>")


def linked(docs: DataFrame, keys: DataFrame, id_column: str, text_column: str, words: int, threshold: float) -> DataFrame:
    """One row per row of docs: (id, text_key, class_id, copy_of, n_copies, n_links).

    class_id is the smallest id of all rows connected by links, copy_of the
    smallest id with the same shingle set, n_copies the number of those rows,
    and n_links the number of other rows whose Jaccard similarity is at least the
    threshold, copies included.  `group` is a digest that all rows of a class share.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    keys = keys.checkpoint()
    classes = keys.groupBy("set").agg(F.count("*").alias("copies"), F.first("size").alias("size"), F.first("keys").alias("keys"), F.min(F.struct("id", "text_key")).alias("one"), F.min("id").alias("copy_of")).checkpoint()

    members = classes.where("size > 0").select("set", "size", "keys", "copies", F.posexplode("keys").alias("place", "key"))
    crowds = members.groupBy("place", "key").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("total") / BLOCK_SHINGLES))
    placed = (
        members.join(crowds.select("place", "key", parts.alias("parts")), ["place", "key"])
        .withColumn("block", F.pmod(F.xxhash64("set"), "parts"))
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .withColumn("tile", F.xxhash64("place", "key", F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("crossed", F.col("block") != F.col("other"))
        .select("tile", "place", "block", "crossed", "set", "copies", "keys")
    )
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = _by_tile(placed, n).mapInArrow(_partners, placed.schema).checkpoint()

    needed = kept.select("set").distinct().join(classes, "set").select(F.col("one.id").alias("_id"), F.col("one.text_key").alias("_text_key"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    texts = texts.join(needed, texts["id"].eqNullSafe(needed["_id"]) & (texts["text_key"] == needed["_text_key"])).select("text")
    sets = texts.mapInArrow(_shingle_sets(words), "set binary, shingles binary").dropDuplicates(["set"])
    found = _by_tile(kept.join(sets, "set"), n).mapInArrow(_links(threshold), "set binary, root binary, links bigint").checkpoint()

    roots = components(found.select(F.col("set").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("set"), "root")
    links = found.groupBy("set").agg(F.sum("links").alias("links"))
    classes = classes.join(roots, "set", "left").join(links, "set", "left").withColumn("root", F.coalesce("root", "set"))
    firsts = classes.groupBy("root").agg(F.min("copy_of").alias("class_id"))
    classes = classes.join(firsts, "root").select(
        "set", "class_id", "copy_of", F.col("copies").alias("n_copies"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("root").alias("group")
    )
    return keys.select("id", "text_key", "set").join(classes, "set").drop("set")


def _by_tile(rows: DataFrame, partitions: int) -> DataFrame:
    return rows.repartition(partitions, "tile").sortWithinPartitions("tile")


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one tile after the other, from batches sorted by tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch["tile"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(tile)) + 1).tolist(), len(tile)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and held[-1]["tile"][0].as_py() != int(tile[a]):
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _candidates(tile: pa.Table) -> np.ndarray:
    """Which pairs of rows this tile has to compare, as a symmetric matrix."""
    keys = tile["keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    place, block = tile["place"][0].as_py(), tile["block"].to_numpy()
    pairs = keys[:, None, place] == keys[None, :, place]
    for earlier in range(place):
        pairs &= keys[:, None, earlier] != keys[None, :, earlier]
    if tile["crossed"][0].as_py():
        pairs &= block[:, None] != block[None, :]
    np.fill_diagonal(pairs, False)
    return pairs


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only the rows that have someone to be compared with in their tile."""
    for tile in _tiles(batches):
        yield from tile.filter(pa.array(_candidates(tile).any(1))).to_batches()


def _shingle_sets(words: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, begins in text.shingle_blocks(batch["text"], words):
                found = [np.unique(hashes[a:b]).tobytes() for a, b in zip(begins[:-1], begins[1:])]
                yield pa.record_batch({"set": pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in found], pa.binary()), "shingles": pa.array(found, pa.binary())})

    return sets


def jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of all pairs of sets of distinct values, as a matrix."""
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = int(shared.sum())
    for low in range(0, width, _COLUMNS):
        a, b = np.searchsorted(column, (low, low + _COLUMNS))
        has = np.zeros((len(sets), min(_COLUMNS, width - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common / np.maximum(size[:, None] + size[None, :] - common, 1)


def _links(threshold: float) -> Callable:
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches):
            near = _candidates(tile)
            near &= jaccard([np.frombuffer(x, np.uint64) for x in tile["shingles"].to_pylist()]) >= threshold - 1e-6
            root, before = np.arange(len(tile)), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(near, root[None, :], len(tile)).min(1))
            some = near.any(1)
            sets = tile["set"].combine_chunks()
            yield pa.record_batch({"set": sets, "root": sets.take(pa.array(root)), "links": pa.array(near @ tile["copies"].to_numpy())}).filter(pa.array(some))

    return links
