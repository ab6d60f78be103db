"""Benchmark passages in documents: a prefix-filtered join of word windows.

A window of a benchmark item can only occur in a document that has the window's
rarest word.  Words are ordered by how often they occur in all documents, and
the rarest one of each window is looked up among the document's words.  Where it
occurs, its place says where the window would have to lie, and the words there
are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.url_rules import ascii_lower
from tidemark.session import ensure_checkpoint_dir

WINDOW_WORDS = 13
#: Bytes of benchmark words that one pass over the documents broadcasts; a larger benchmark takes more passes.
BROADCAST_BYTES = 16 << 20


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z; null for a null text."""
    return F.array_remove(F.split(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _parts(rows: DataFrame, size: Column, by: str) -> list[DataFrame]:
    """Rows in parts of at most about BROADCAST_BYTES, for one broadcast each."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    number = max(1, math.ceil(total / BROADCAST_BYTES))
    return [F.broadcast(rows.where(F.pmod(F.xxhash64(by), F.lit(number)) == part)) for part in range(number)]


def rare_words(docs: DataFrame, benchmark: DataFrame, text_column: str, item_column: str, item_text_column: str, window: int) -> DataFrame:
    """(rare, item, at, words): each window's words, its rarest one, and that word's place in the window."""
    items = benchmark.select(F.col(item_column).alias("item"), words_of(F.col(item_text_column)).alias("all")).where(F.size("all") > 0)
    items = items.groupBy("item", "all").agg(F.count("*")).select("item", "all", F.least(F.size("all"), F.lit(window)).alias("length")).checkpoint()
    vocabulary = items.select(F.explode("all").alias("word")).distinct().checkpoint()
    counts = None
    for part in _parts(vocabulary, F.octet_length("word") + 40, "word"):
        found = docs.select(F.explode(words_of(F.col(text_column))).alias("word")).join(part, "word").groupBy("word").agg(F.count("*").alias("count"))
        counts = found if counts is None else counts.unionByName(found)
    placed = items.select("item", "length", "all", F.posexplode("all").alias("at", "word"))
    ranked = placed.join(counts, "word", "left").withColumn("rank", F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at"))
    starts = F.sequence(F.greatest(F.col("at") - F.col("length") + 1, F.lit(0)), F.least(F.col("at"), F.size("all") - F.col("length")))
    windows = ranked.withColumn("start", F.explode(starts)).groupBy("item", "length", "all", "start").agg(F.min("rank").alias("rank"))
    return windows.select(F.col("rank.word").alias("rare"), "item", (F.col("rank.at") - F.col("start")).alias("at"), F.slice("all", F.col("start") + 1, F.col("length")).alias("words"))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """(id, text_key, n_words, hits, items) for every row of docs.

    A window is `window` consecutive words of an item; an item of fewer words, but
    not none, is one window.  hits are the places (from 0) of the document's words
    inside any occurrence of a window, and items the ids of the items concerned, as
    text.  Whole texts count.  A null text has no words; rows may repeat and ids may
    be null.  text_key is xxhash64 of the text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lookups = rare_words(docs, benchmark, text_column, item_column, item_text_column, window).checkpoint()
    # A null in front of the words meets no item: it brings every row into the result once, with its number of words.
    words = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(words_of(F.col(text_column)), F.array().cast("array<string>")))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), words.alias("all"))
    placed = rows.select("id", "text_key", "all", F.posexplode("all").alias("place", "word"))
    row = F.col("place") == 0
    found = None
    for number, part in enumerate(_parts(lookups, F.octet_length(F.array_join("words", " ")) + 100, "rare")):
        begin, length = F.col("place") - F.col("at"), F.size("words")  # where the window has to start in `all`, counted from 0
        fits = F.when((begin >= 1) & (begin + length <= F.size("all")), F.slice("all", begin + 1, length) == F.col("words")).otherwise(F.lit(False))
        # The words are compared in the join, so that no match carries its document's words along.
        met = placed.join(part, (F.col("word") == F.col("rare")) & fits, "left").where(F.col("rare").isNotNull() | (row if number == 0 else F.lit(False)))
        part_found = met.select("id", "text_key", F.when(row, F.size("all") - 1).alias("n_words"), F.col("item").cast("string").alias("item"), (begin - 1).alias("begin"), length.alias("length"))
        found = part_found if found is None else found.unionByName(part_found)
    # A window that occurs twice at a place, in two items, covers it once.
    found = found.withColumn("covered", F.when(F.col("begin").isNotNull(), F.sequence("begin", F.col("begin") + F.col("length") - 1)))
    hit = F.size("covered") > 0
    documents = found.groupBy("id", "text_key").agg(
        F.count("n_words").alias("rows"),
        F.max("n_words").cast("long").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list(F.when(hit, F.col("covered"))))).alias("hits"),
        F.array_sort(F.collect_set(F.when(hit, F.col("item")))).alias("items"),
    )
    return documents.withColumn("rows", F.explode(F.expr("sequence(1L, rows)"))).drop("rows")
