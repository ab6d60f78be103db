"""MinHash fingerprints of documents, and near duplicates by bands of them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import minhash, similar_sets, text

SHINGLE_WORDS = 5
PLACES = 128
BANDS = 32
THRESHOLD = 0.8


def signatures(texts: pa.Array, words: int = SHINGLE_WORDS, places: int = PLACES) -> np.ndarray:
    """MinHash signature of each whole text, of 16 bits a place."""
    functions = minhash.permutations(places)
    found = [minhash.signatures(hashes, begins, functions) for _, hashes, begins in text.shingle_blocks(texts, words)]
    return (np.concatenate(found) >> np.uint32(16)).astype(np.uint16) if found else np.zeros((0, places), np.uint16)


def hexadecimal(values: np.ndarray) -> list[str]:
    """Each signature as text: four hexadecimal digits for each place."""
    digits, width = values.astype(">u2").tobytes().hex(), 4 * values.shape[1]
    return [digits[i : i + width] for i in range(0, len(digits), width)]


def fingerprint(docs: DataFrame, text_column: str = "text", fingerprint_column: str = "fingerprint") -> DataFrame:
    """The rows of docs with the fingerprint of their whole text; null texts are empty.

    Equal texts have equal fingerprints, and the share of equal places of two
    fingerprints estimates the Jaccard similarity of their shingles.
    """

    @F.pandas_udf("string")
    def print_of(texts: pd.Series) -> pd.Series:
        return pd.Series(hexadecimal(signatures(pa.array(texts, pa.string(), from_pandas=True))))

    return docs.withColumn(fingerprint_column, print_of(text_column))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """Class and number of links of every row, as `similar_sets.linked` describes.

    Texts whose signatures agree in a whole band are joined and compared exactly.
    """
    functions = minhash.permutations(PLACES)

    def bands(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        values = minhash.signatures(hashes, begins, functions).reshape(-1, BANDS, PLACES // BANDS).astype(np.uint64)
        out = np.zeros(values.shape[:2], np.uint64)
        for place in range(values.shape[2]):
            out = text.mix(out * np.uint64(31) + values[:, :, place] + np.uint64(1))
        return out.view(np.int64)

    keys = similar_sets.keyed(docs, id_column, text_column, words, bands)
    return similar_sets.linked(docs, keys, id_column, text_column, words, threshold)


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each text, and the text after an edit that takes over half of the next one.

    The edit replaces the last half (rounded down) of a text's characters by as
    many first characters of the next document in ascending order of the integer
    id, or by all it has; after the last document comes the first.  Nulls come
    first among the ids and are empty as texts; equal ids are ordered by text hash.

    Returns the id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and
    near_edited and near_next: the likeness of the text's fingerprint to those of
    the edited text and of the next document.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    kind = dict(rows.dtypes)["id"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The smallest id of each range of ids: one number for each partition.
    ids = rows.where("id IS NOT NULL").select("id").repartitionByRange(n, "id").groupBy(F.spark_partition_id()).agg(F.min("id").alias("id"))
    starts = np.array(sorted(x["id"] for x in ids.collect()), np.int64)
    first = rows.select("id", "text_key").orderBy(F.col("id").asc_nulls_first(), "text_key").first()

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(starts, ids.fillna(-(1 << 63)).to_numpy().astype(np.int64), "right") - 1, 0))

    # A row that opens a range is needed in the range before, too, and the very first row in the last range.
    part, last = F.col("part"), F.lit(max(len(starts) - 1, 0))
    opens = F.col("id").isin(starts[1:].tolist()) if len(starts) > 1 else F.lit(False)
    wraps = F.col("id").eqNullSafe(F.lit(first["id"] if first else None).cast(kind)) & (F.col("text_key") == F.lit(first["text_key"] if first else 0))
    place = lambda at, guest: F.struct(at.cast("int").alias("part"), F.lit(guest).alias("guest"))
    nothing = F.lit(None).cast("struct<part:int,guest:int>")
    places = F.array(place(part, 0), F.when(opens, place(part - 1, 1)).otherwise(nothing), F.when(wraps, place(last, 2)).otherwise(nothing))
    placed = rows.withColumn("part", part_of("id")).withColumn("at", F.explode(F.filter(places, lambda x: x.isNotNull()))).select("id", "text", "text_key", "at.*")
    ordered = placed.repartitionById(max(len(starts), 1), "part").sortWithinPartitions("guest", F.col("id").asc_nulls_first(), "text_key")
    schema = f"{id_column} {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.select("id", "text", "guest").mapInArrow(lambda batches: _with_next(batches, id_column), schema)


def _with_next(batches: Iterator[pa.RecordBatch], id_column: str) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one that follows it, except for guests, which only follow."""
    held: list[pa.RecordBatch] = []
    for whole in batches:
        for at in range(0, len(whole), 1000):
            table = pa.Table.from_batches([*held, whole.slice(at, 1000)])
            held = table.slice(len(table) - 1).to_batches()
            own = int((table["guest"].to_numpy()[:-1] == 0).sum())
            if own:
                yield _compared(table["id"].slice(0, own), table["text"].slice(0, own + 1), id_column)


def _compared(ids: pa.ChunkedArray, column: pa.ChunkedArray, id_column: str) -> pa.RecordBatch:
    texts = [x or "" for x in column.to_pylist()]
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts[:-1], texts[1:])]
    prints, changed = signatures(pa.array(texts, pa.string())), signatures(pa.array(edited, pa.string()))
    return pa.record_batch({
        id_column: ids.combine_chunks(),
        "n_chars": pa.array([len(x) for x in texts[:-1]], pa.int64()),
        "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
        "fingerprint": hexadecimal(prints[:-1]),
        "edited_fingerprint": hexadecimal(changed),
        "near_edited": minhash.estimate(prints[:-1], changed),
        "near_next": minhash.estimate(prints[:-1], prints[1:]),
    })
