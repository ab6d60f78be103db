"""Jobs over a folder of text tables, each a thin call of one operator."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, fingerprints, language_id, language_model, near_duplicates, quality, quality_rules, sentencepiece, sharding, url_rules
from tidemark.session import ensure_checkpoint_dir, shared_root
from tidemark.sources.tables import read_table

#: Host, path and action of the rules for crawled pages.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Share of a document's words from which benchmark passages make it contaminated.
CONTAMINATED_SHARE = 20
#: A text with fewer words, or a larger percentage of words in repeated runs, is dropped before the other quality rules.
LEAST_WORDS, MOST_REPEATED = 50, 50


def held_out(parts: int, part: int):
    """Whether a document is kept apart for tests: by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in shards, by extendible hashing of their ids; the shard that holds each document."""
    docs = read_table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    stored = sharding.write_shards(sharding.shard(docs, ["doc_id"], size), f"{shared_root(spark)}/tidemark-shards-{uuid.uuid4().hex[:12]}")
    return stored.select("doc_id", size.alias("n_bytes"), "shard")


def fit_quality(spark: SparkSession, folder: str, docs: DataFrame) -> quality.QualityModel:
    """Quality model of the labelled documents that aren't held out."""
    labels = read_table(spark, folder, "labels").where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("label"))
    return quality.fit(docs, labels.where(~held_out(3, 1)))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score(docs.select("doc_id", "text"), fit_quality(spark, folder, docs), score_column="score")
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside benchmark passages, and whether they make up a twentieth of it."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = decontamination.contamination(docs, benchmark)
    hits = F.size("hits").cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((hits > 0) & (CONTAMINATED_SHARE * hits >= F.col("n_words"))).alias("contaminated"),
    )


def fit_languages(docs: DataFrame) -> language_id.LanguageModel:
    """Language profiles of the documents that aren't held out."""
    return language_id.fit(docs.where(~held_out(4, 2)))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), fit_languages(docs), language_column="lang_pred", score_column="score")
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "copy_of", "n_copies", "n_links")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness."""
    return fingerprints.compare_with_next(read_table(spark, folder, "documents"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge(read_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a model of those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    training = docs.where(~held_out(5, 1))
    ensure_checkpoint_dir(spark)
    counts = language_model.word_counts(training).checkpoint()
    model = language_model.fit(training, counts)
    scored = language_model.score(docs.select("doc_id", "text"), model, counts)
    return scored.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    model = sentencepiece.compile_model()
    encoded = sentencepiece.encode(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    restored = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), sentencepiece.SPACE, " ")
    return sentencepiece.decode(encoded, model).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", restored.alias("restored"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document that the quality rules look at, whether it is kept, and the rules it breaks."""
    counts = quality_rules.count(read_table(spark, folder, "documents").select("doc_id", "text"))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = counts.withColumns({"base_failed": base_failed, "failed_rules": quality_rules.failed_rules()})
    kept = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "failed_rules")
