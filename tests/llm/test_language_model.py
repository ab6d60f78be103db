"""The network's gradient and what it learns, on token sequences made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import language_model
from tidemark.llm.language_model import Descent, Network


def test_gradient_is_that_of_small_changes(monkeypatch):
    monkeypatch.setattr(language_model, "STEP_TOKENS", 1 << 40)  # the gradient is only summed
    pick = np.random.default_rng(4)
    units, firsts = pick.integers(0, 200, 45), np.array([0, 14, 15, 30, 45])
    network = Network.start(pick.integers(1, 99, language_model.UNITS))
    descent = Descent(network, 0.1)
    network.train(units, firsts, descent)
    for name in Network.SHAPES:
        slope, weights = getattr(descent.gradient, name).reshape(-1), getattr(network, name).reshape(-1)
        for at in np.argsort(-np.abs(slope))[:6]:
            change, found = 0.02, []
            for sign in (1, -1):
                weights[at] += sign * change
                found.append(-network.log_likelihood(units, firsts).astype(np.float64).sum())
                weights[at] -= sign * change
            assert slope[at] == pytest.approx((found[0] - found[1]) / (2 * change), rel=0.05, abs=0.02), name


def test_network_learns_what_follows_what():
    units = np.tile([3, 40, 7, 500, 40, 9], 3000)  # 40 is followed by 7 or 9, as the unit before it says
    firsts = np.arange(0, len(units) + 1, 600)
    network = Network.start(np.bincount(units, minlength=language_model.UNITS))
    before = network.log_likelihood(units, firsts).mean()
    descent = Descent(network, 0.03)
    for _ in range(30):
        network.train(units, firsts, descent)
    assert network.log_likelihood(units, firsts).mean() > -0.1 > before
