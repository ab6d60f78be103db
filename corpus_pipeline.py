"""From raw documents to token ids for training: five stages, each a table of its own.

Every stage reads all that the one before it kept.  All but the last return the
columns of the documents; the last adds the token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, jobs, language_id, near_duplicates, quality, sentencepiece
from tidemark.session import shared_root
from tidemark.sources.tables import read_table

#: A document is rejected if its language profile is less similar than this to every known
#: language, even if chance lowered the similarity by ERROR over the root of its letters.
LEAST_LANGUAGE_SCORE, ERROR = 0.2, 2.0


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose most similar labelled documents vote for good quality."""
    scored = quality.score(docs, jobs.fit_quality(spark, folder, docs), score_column="_quality")
    return scored.where("_quality >= 0.5").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    found = language_id.identify(docs, jobs.fit_languages(docs), language_column="_language", score_column="_likeness")
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    similar = F.col("_likeness") + ERROR / F.sqrt(letters) >= LEAST_LANGUAGE_SCORE
    return found.where((F.col("_language") != language_id.UNKNOWN) & similar).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = decontamination.contamination(docs, read_table(spark, folder, "benchmark"))
    bad = found.where((F.size("hits") > 0) & (jobs.CONTAMINATED_SHARE * F.size("hits") >= F.col("n_words"))).select(F.col("id").alias("_id"), F.col("text_key").alias("_key"))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"]) == bad["_key"]), "left_anti")


def add_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the SentencePiece ids of their texts."""
    return sentencepiece.encode(docs, sentencepiece.compile_model())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("n-gram jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("sentencepiece encoding", add_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last stage's table.

    The stages' tables lie in a new folder of the shared storage.  Each one but the
    last is removed when the next one is complete.
    """
    root = f"{shared_root(spark)}/tidemark-corpus-{uuid.uuid4().hex[:12]}"
    docs, before = read_table(spark, folder, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        if before:
            place = spark._jvm.org.apache.hadoop.fs.Path(before)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
        docs, before = spark.read.parquet(path), path
    return docs
