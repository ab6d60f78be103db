"""Quality scores by the votes of similar labelled documents.

A document's terms are its words, by their hashes, and short patterns of writing:
which kinds of characters follow each other, and how its words repeat.  A singular value decomposition of
labelled documents turns term weights into latent-semantic vectors.  Those of
the labelled documents are broadcast (their number is bounded), every document
is compared with all of them, and the most similar ones vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text

SAMPLE = 4096
DIMENSIONS = 48
NEIGHBOURS = 25
#: Similarities count with this power, so that close neighbours outvote the rest.
SHARPNESS = 8
_PATTERNS = 4096
_REPEATS = 64
_WORDS = 2048
TERMS = _PATTERNS + _REPEATS + _WORDS

_kinds = np.full(256, 1, np.int64)
_kinds[48:58] = 2
_kinds[65:91] = 3
_kinds[[9, 11, 12, 13, 32]] = 0
_kinds[10] = 4
for _byte in (*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)):
    _kinds[_byte] = 5 + _byte % 11


def term_weights(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Square roots of each row's shares of terms, for patterns, repeats and words apart: float32 of (rows, TERMS)."""
    rows = len(offsets) - 1
    out = np.zeros((rows, TERMS), np.float32)
    if len(data) > 2:
        kinds = _kinds[data]
        pattern = kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:]
        row = np.repeat(np.arange(rows), np.diff(offsets))[: len(pattern)]
        out[:, :_PATTERNS] = np.bincount(row * _PATTERNS + pattern, minlength=rows * _PATTERNS).reshape(rows, -1)
    starts, ends, first_word = text.words(offsets, data)
    hashes = text.hash_spans(data, starts, ends)
    row = np.repeat(np.arange(rows), np.diff(first_word))
    if len(hashes):
        # How far back the same word stands in the same row, on a logarithmic scale.
        order = np.lexsort((np.arange(len(hashes)), hashes, row))
        same = (hashes[order][1:] == hashes[order][:-1]) & (row[order][1:] == row[order][:-1])
        back = np.full(len(hashes), _REPEATS - 1)
        back[order[1:][same]] = np.minimum(np.log2(np.diff(order)[same]) * 2, _REPEATS - 2).astype(np.int64)
        out[:, _PATTERNS:-_WORDS] = np.bincount(row * _REPEATS + back, minlength=rows * _REPEATS).reshape(rows, -1)
        word = (hashes % np.uint64(_WORDS)).astype(np.int64)
        out[:, -_WORDS:] = np.bincount(row * _WORDS + word, minlength=rows * _WORDS).reshape(rows, -1)
    for part in (out[:, :_PATTERNS], out[:, _PATTERNS:-_WORDS], out[:, -_WORDS:]):
        part /= np.maximum(part.sum(1, keepdims=True), 1)
    return np.sqrt(out, out=out)


@dataclass(frozen=True)
class QualityModel:
    """Term weights' mean and projection, and the labelled documents' unit vectors with their labels."""

    mean: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vectors_of(self, weights: np.ndarray) -> np.ndarray:
        found = (weights - self.mean) @ self.projection
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Share of label 1 among the neighbours' weighted votes, 0 to 1."""
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        cosines = self.vectors_of(weights) @ self.vectors.T
        near = np.argpartition(-cosines, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        votes = np.maximum(np.take_along_axis(cosines, near, 1), 1e-3).astype(np.float64) ** SHARPNESS
        return (votes * self.labels[near]).sum(1) / votes.sum(1)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE) -> QualityModel:
    """A model of the documents that `sample` rows of labels name, those whose ids have the smallest hashes.

    `labels` holds the id and a label, 0 or 1; rows without one are left out, and a
    null text is empty.  The executors turn the texts into term weights, and only
    these reach the driver.  Without any labelled document, all scores are 0.5.
    """

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text.blocks(batch["text"]):
                found = term_weights(offsets, data).astype(np.float16)
                yield pa.record_batch({"weights": pa.array([x.tobytes() for x in found], pa.binary()), "label": batch["label"].slice(first, len(found))})

    named = labels.select(F.col(id_column).alias("id"), F.col("label").cast("double").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    chosen = F.broadcast(named.orderBy(F.xxhash64("id"), "id", "label").limit(sample))  # at most `sample` pairs of numbers
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(chosen, "id").select("text", "label")
    found = rows.mapInArrow(weights, "weights binary, label double").toArrow()
    labels = found["label"].to_numpy()
    matrix = np.frombuffer(b"".join(found["weights"].to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)
    if not len(labels):
        return QualityModel(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    mean = matrix.mean(0)
    projection = singular_vectors(matrix - mean, DIMENSIONS)
    model = QualityModel(mean, projection, np.zeros((0, 1), np.float32), labels)
    return QualityModel(mean, projection, model.vectors_of(matrix), labels)


def singular_vectors(matrix: np.ndarray, number: int, passes: int = 4) -> np.ndarray:
    """The leading right singular vectors as columns, by subspace iteration from a fixed random start."""
    width = min(number + 8, *matrix.shape)
    basis = np.random.default_rng(5).standard_normal((matrix.shape[1], width)).astype(np.float32)
    for _ in range(passes):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, turned = np.linalg.svd(matrix @ basis, full_matrices=False)
    return np.ascontiguousarray((basis @ turned.T)[:, :number])


def score(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "quality_score") -> DataFrame:
    """The rows of docs with a score from 0 to 1: higher means that label 1 is likelier.

    Whole texts count, however long.  Null and empty texts have no terms and get
    the votes that such a vector draws.  All other columns pass unchanged.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            found = [known.value.scores(term_weights(offsets, data)) for _, offsets, data in text.blocks(column)]
            values = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*names, "_score"])

    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text_column)
    plain = docs.toDF(*names)
    schema = ", ".join(f"{name} {kind}" for name, kind in plain.dtypes)
    return plain.mapInArrow(scores, f"{schema}, _score double").toDF(*docs.columns, score_column)
