"""Near-duplicate documents by word n-grams: equal prefixes of MinHash signatures, then exact checks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import minhash, similar_sets
from tidemark.llm.text import mix

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 10
LONGEST_PREFIX = 8
RECALL = 0.999


def prefix_length(threshold: float, trees: int, longest: int, recall: float) -> int:
    """The longest prefix at which enough pairs are still found.

    Starts at the full signature and shortens the matched prefix until two texts
    just at the threshold meet in at least one tree with probability `recall`.
    """
    for length in range(longest, 0, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} trees can't reach a recall of {recall} at a similarity of {threshold}; take more trees")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    trees: int = TREES,
    recall: float = RECALL,
) -> DataFrame:
    """Class and number of links of every row: (id, text_key, class_id, copy_of, n_copies, n_links, group).

    Each tree has MinHash values of its own for a text's shingles.  Texts whose values
    begin alike in a tree, up to the length that the recall allows, are compared
    exactly; see `similar_sets.linked`.

    A null text is empty; texts without words are copies of each other.  Texts of
    fewer words than a shingle are one shingle.  Rows may repeat and ids may be
    null: each row gets its row of the result.  Other columns play no part.
    """
    length = prefix_length(threshold, trees, LONGEST_PREFIX, recall)
    functions = minhash.permutations(trees * length)

    def prefixes(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        values = minhash.signatures(hashes, begins, functions).reshape(-1, trees, length).astype(np.uint64)
        out = np.zeros(values.shape[:2], np.uint64)
        for level in range(length):
            out = mix(out * np.uint64(31) + values[:, :, level] + np.uint64(1))
        return out.view(np.int64)

    keys = similar_sets.keyed(docs, id_column, text_column, words, prefixes)
    return similar_sets.linked(docs, keys, id_column, text_column, words, threshold)


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of docs without near duplicates: one row of each class stays, that of the smallest id.

    Among rows of the same id, the smallest text hash decides, and of fully
    equal ones any single row stays.  All columns come back as they were.
    """
    found = near_duplicates(docs, id_column, text_column, **options)
    stay = found.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("one")).select(F.col("one.id").alias("_stay_id"), F.col("one.text_key").alias("_stay_key"))
    keyed = docs.withColumn("_key", F.xxhash64(text_column))
    kept = keyed.join(stay, keyed[id_column].eqNullSafe(stay["_stay_id"]) & (keyed["_key"] == stay["_stay_key"]), "left_semi")
    return kept.dropDuplicates([id_column, "_key"]).drop("_key")
