"""Hard negatives against a plain search of all pairs, on vectors made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import Vectors, open_pairs, score_bounds

SCHEMA = "id long, label int, vector array<double>, rank string, block int"


def made_up_vectors(number: int, width: int = 20, seed: int = 3) -> list[tuple]:
    pick = random.Random(seed)
    centres = [[pick.randrange(-9, 10) for _ in range(width)] for _ in range(6)]
    # Half of the rows have one label, and equal scores are frequent.
    return [(i, pick.choice([0, 0, 0, 1, 2, 3]), [float(c + pick.randrange(-3, 4)) for c in pick.choice(centres)], "x", 1) for i in range(number)]


def plain(rows: list[tuple]) -> list[tuple]:
    score = lambda a, b: int(sum(x * y for x, y in zip(a[2], b[2])))
    out = []
    for anchor in [r for r in rows if r[0] % 7 == 0]:
        ranked = sorted((r for r in rows if r[0] != anchor[0]), key=lambda r: (-score(anchor, r), r[0]))
        for positive in [r for r in ranked if r[1] == anchor[1]][:5]:
            p = score(anchor, positive)
            hard = [r for r in ranked if r[1] != anchor[1] and 50 * p <= 100 * score(anchor, r) <= 95 * p][:3]
            out += [(anchor[0], positive[0], i + 1, r[0], p, score(anchor, r)) for i, r in enumerate(hard)]
    return sorted(out)


def test_all_pairs_give_the_same(spark):
    rows = made_up_vectors(300)
    rows[10] = (10, 1, rows[10][2][:3], "x", 1)
    rows[14] = (14, 0, [], "x", 1)
    odd = [(None, 1, [1.0], "x", 1), (900, None, [1.0], "x", 1), (901, 1, None, "x", 1), (902, 1, [1e12], "x", 1), (7, 9, rows[7][2], "x", 1), rows[8]]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in hard_negatives.mine(frame, F.col("id") % 7 == 0).collect())
    assert found == plain(rows) and len(found) > 100


def test_few_rows(spark):
    mine = lambda rows: hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.lit(True)).count()
    assert mine([]) == mine([(1, 1, [1.0], "x", 1)]) == mine([(1, 1, [3.0], "x", 1), (2, 1, [3.0], "x", 1)]) == 0


def test_components_are_rounded_down_and_finite(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("-inf")],), ([1.0, None],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(hard_negatives.whole_numbers(F.col("v"))).collect()
    assert [r[0] for r in found] == [[128.0, -1.0], None, None, None, None, []]


@pytest.mark.parametrize("width", [1, 5, 64, 100])
def test_bounds_hold_and_narrow(width):
    pick = np.random.default_rng(width)
    a, b = (Vectors(np.arange(n), np.zeros(n, int), pick.integers(-99, 99, (n, width)).astype(float)) for n in (30, 40))
    exact, before = a.values @ b.values.T, None
    for level in range(len(hard_negatives.SEGMENTS)):
        low, high = score_bounds(a, b, level)
        assert (low <= exact).all() and (exact <= high).all()
        assert before is None or (high - low).mean() <= before
        before = (high - low).mean()
    low, high = np.full(30, 100.0), np.full(30, 5000.0)
    i, j, score = open_pairs(a, b, low, high)
    assert sorted(zip(i, j)) == sorted(zip(*np.nonzero((exact >= 100) & (exact <= 5000)))) and (score == exact[i, j]).all()
