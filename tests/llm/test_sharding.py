"""Shards against extendible hashing done by plain recursion, on rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.llm import sharding

SIZE = lambda: F.octet_length("text")  # needs a session


def plain_names(rows: list, most: int, bits: str = "") -> dict:
    """Names of all rows' shards: a bucket splits on its next bit only if it is too large."""
    if sum(r.size for r in rows) <= most:
        return {r.doc_id: bits or "all" for r in rows}
    half = [[r for r in rows if (r.hash >> (63 - len(bits))) & 1 == bit] for bit in (0, 1)]
    return plain_names(half[0], most, bits + "0") | plain_names(half[1], most, bits + "1")


def test_only_buckets_that_are_too_large_split(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('x', int(20 + (id * 37) % 90)) AS text")
    hashes = docs.select("doc_id", F.xxhash64("doc_id").alias("hash"), SIZE().alias("size")).collect()
    for most in (300, 2000, 1 << 30):
        found = {r.doc_id: r.shard for r in sharding.shard(docs, ["doc_id"], SIZE(), most).collect()}
        assert found == plain_names(hashes, most)


def test_a_long_row_of_a_hot_key_leaves_the_others_together(spark):
    rows = [(i, 7, "x" * 10) for i in range(1000)] + [(1000, 7, "x" * 9000), (1001, 7, "x" * 600), (1002, 7, None)]
    docs = spark.createDataFrame(rows, "doc_id int, hot int, text string").selectExpr("*", "'a' AS shard", "1 AS bytes", "2 AS hash")
    shards = defaultdict(list)
    for r in sharding.shard(docs, ["hot"], SIZE(), 1000).collect():
        shards[r.shard].append(len(r.text or ""))
        assert (r.bytes, r.hash) == (1, 2)
    assert sum(map(len, shards.values())) == len(rows) and len(shards) <= 23
    assert sorted(sum(x) for x in shards.values())[-2:] == [600, 9000] and max(map(len, shards.values())) > 40


def test_shards_are_read_back_as_written(spark, tmp_path):
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('é', 40) AS text")
    named = sharding.shard(docs, ["doc_id"], SIZE(), 3000)
    stored = sharding.write_shards(named, str(tmp_path / "shards"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, named.collect()))
    files = stored.select("shard", F.col("_metadata.file_path").alias("file")).distinct().collect()
    assert len({r.shard for r in files}) == len(files) > 8
