"""Language identification with hyperdimensional n-gram profiles.

Every letter has a fixed random vector of signs.  The vector of an n-gram binds
those of its letters, each permuted by its place, and the vector of a text
bundles (adds) its n-grams.  A language's prototype bundles all its training
texts; a text has the language whose prototype is closest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text

UNKNOWN = "und"
DIMENSIONS = 512
#: Letters beyond a-z share the vectors that remain; 0 is anything but a letter.
_LETTERS = 64
_GRAMS = _LETTERS**3


@cache
def _letter_table() -> np.ndarray:
    """Letter number of every code point, upper and lower case alike."""
    table = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low * 40503 % (_LETTERS - 27)
    return table


@cache
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(3).choice(np.array([-1, 1], np.int8), (_LETTERS, DIMENSIONS))


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """Bound vectors of letter triples numbered by their three letters."""
    letters = _letter_vectors()
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return first[grams // _LETTERS**2] * second[grams // _LETTERS % _LETTERS] * letters[grams % _LETTERS]


def grams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Triples of all rows, each row's first one (with a last bound), and whether the row has a letter.

    Rows are padded with a gap on both sides, and gaps between words count once.
    Triples around nothing but a gap are left out.
    """
    rows = len(offsets) - 1
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = np.insert(_letter_table()[points], np.repeat(leads, 2)[1:-1], 0) if rows else np.zeros(0, np.int32)
    letters = np.concatenate([[0], letters, [0]])
    begins = leads + 2 * np.arange(rows + 1)
    gap = np.concatenate([[False], (letters[1:] == 0) & (letters[:-1] == 0)])
    gap[begins[:-1]] = False
    begins = np.concatenate([[0], np.cumsum(~gap)])[begins]
    letters = letters[~gap]
    found = letters[:-2] * _LETTERS**2 + letters[1:-1] * _LETTERS + letters[2:]
    keep = np.ones(len(found), bool)
    keep[letters[1:-1] == 0] = False
    firsts = np.concatenate([[0], np.cumsum(keep)])[np.minimum(begins, len(found))]
    return found[keep], firsts, np.diff(firsts) > 0


@dataclass(frozen=True)
class LanguageModel:
    """Names of the languages and their unit prototypes."""

    names: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, offsets: np.ndarray, data: np.ndarray) -> tuple[list[str], np.ndarray]:
        found, firsts, lettered = grams(offsets, data)
        known = np.flatnonzero(np.bincount(found, minlength=1))
        vectors = gram_vectors(known).astype(np.float32)
        number = np.zeros(_GRAMS, np.int32)
        number[known] = np.arange(len(known))
        names, scores = [UNKNOWN] * len(lettered), np.zeros(len(lettered))
        if not self.names:
            return names, scores
        for row in np.flatnonzero(lettered):
            counts = np.bincount(number[found[firsts[row] : firsts[row + 1]]])
            some = np.flatnonzero(counts)
            bundle = counts[some].astype(np.float32) @ vectors[some]
            cosines = self.prototypes @ bundle / max(float(np.linalg.norm(bundle)), 1e-9)
            best = int(cosines.argmax())
            names[row], scores[row] = self.names[best], min(max(float(cosines[best]), 0.0), 1.0)
        return names, scores


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Prototypes of all languages in the labelled rows; every row and whole texts count.

    Rows without a language or without letters teach nothing.  Tasks send one
    sum of vectors for each language, so their size doesn't grow with the rows.
    """

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), object)
            for first, offsets, data in text.blocks(batch["text"]):
                found, firsts, _ = grams(offsets, data)
                own = np.repeat(languages[first : first + len(offsets) - 1], np.diff(firsts))
                for name in set(own.tolist()):
                    counts = np.bincount(found[own == name])
                    some = np.flatnonzero(counts)
                    sums[name] = sums.get(name, 0) + counts[some].astype(np.float64) @ gram_vectors(some)
        yield pa.record_batch({"lang": pa.array(list(sums), pa.string()), "place": pa.array([list(range(DIMENSIONS))] * len(sums), pa.list_(pa.int32())), "bundle": pa.array(list(sums.values()), pa.list_(pa.float64()))})

    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).where("lang IS NOT NULL")
    parts = rows.mapInArrow(bundles, "lang string, place array<int>, bundle array<double>")
    each = parts.select("lang", F.explode(F.arrays_zip("place", "bundle")).alias("x")).groupBy("lang", "x.place").agg(F.sum("x.bundle").alias("value"))
    sums = each.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("bundle")).orderBy("lang").collect()
    prototypes = np.array([x["bundle"] for x in sums], np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(tuple(x["lang"] for x in sums), prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", language_column: str = "predicted_lang", score_column: str = "lang_score") -> DataFrame:
    """The rows of docs with the likeliest language of the whole text and its cosine, 0 to 1.

    Null texts and texts without a letter get `und` and 0.  Other columns pass unchanged.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text_column)

    def predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.value.predict(offsets, data) for _, offsets, data in text.blocks(batch.column(at))]
            languages = pa.array([name for block, _ in found for name in block], pa.string())
            scores = pa.array(np.concatenate([x for _, x in found]) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, languages, scores], [*names, "_lang", "_score"])

    plain = docs.toDF(*names)
    schema = ", ".join(f"{name} {kind}" for name, kind in plain.dtypes)
    return plain.mapInArrow(predictions, f"{schema}, _lang string, _score double").toDF(*docs.columns, language_column, score_column)
