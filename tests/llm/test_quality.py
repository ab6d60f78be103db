"""Votes of similar labelled texts, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import quality, text


def sentences(words: list[str], number: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=60)) + "." for _ in range(number)]


# Both vocabularies have the same letters and lengths, so only the words differ.
GOOD, POOR = ["river", "stone", "light", "cloud", "field", "mason"], ["verir", "tones", "tghil", "udloc", "delif", "nosam"]


def test_wording_alone_decides(spark):
    rows = [(i, t, 1) for i, t in enumerate(sentences(GOOD, 60, 1))] + [(100 + i, t, 0) for i, t in enumerate(sentences(POOR, 60, 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit(docs.select("doc_id", "text"), docs.select("doc_id", "label").where("doc_id % 3 > 0"))
    for r in quality.score(docs.where("doc_id % 3 = 0"), model).collect():
        assert (r.quality_score > 0.5) == (r.label == 1)


def test_votes_are_those_of_a_plain_search(spark):
    texts = sentences(GOOD + POOR, 80, 3) + ["", "a", "!!! ###"]
    labels = [i % 3 // 2 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, labels)), "doc_id long, text string, label int")
    model = quality.fit(docs, docs.select("doc_id", "label"))
    weights = np.concatenate([quality.term_weights(offsets, data) for _, offsets, data in text.blocks(pa.array(texts))])
    vectors = model.vectors_of(weights)
    found = {r.doc_id: r.quality_score for r in quality.score(docs.select("doc_id", "text"), model).collect()}
    for i, vector in enumerate(vectors):
        near = sorted(((float(vector @ other), label) for other, label in zip(model.vectors, model.labels)), reverse=True)[: quality.NEIGHBOURS]
        votes = [max(cosine, 1e-3) ** quality.SHARPNESS for cosine, _ in near]
        assert found[i] == pytest.approx(sum(v * label for v, (_, label) in zip(votes, near)) / sum(votes), abs=1e-3)
