"""Hindsight positions against a general search on small made-up series."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.operators.hindsight import best_positions, scores


def _searched(returns: np.ndarray, rates: np.ndarray, free: np.ndarray, seed: int) -> float:
    """Best score of an evolution of random positions: each generation mixes good ones and adds noise."""
    rng = np.random.default_rng(seed)
    found = rng.uniform(0, 2, (400, len(returns))) * free
    for generation in range(400):
        best = found[np.argsort(-scores(found, returns, rates))[:80]]
        a, b, c = (best[rng.integers(0, 80, 320)] for _ in range(3))
        noise = rng.normal(size=a.shape) * 0.3 * 0.98**generation * (rng.random(a.shape) < 0.3)
        found = np.vstack([best, np.clip(a + 0.6 * (b - c) + noise, 0, 2) * free])
    return scores(found, returns, rates).max()


@pytest.mark.parametrize("seed", range(8))
def test_nearly_the_best_that_a_general_search_finds(seed):
    rng = np.random.default_rng(seed)
    returns = rng.normal(0.002 * (seed % 3 - 1), 0.01 * (1 + seed % 2), 12)
    rates = np.full(12, 0.0002) * (seed % 4)
    free = returns > 0
    position, score = best_positions(returns, rates, free)
    assert ((position >= 0) & (position <= 2)).all() and not position[~free].any()
    assert score == pytest.approx(scores(position, returns, rates))
    assert score >= 0.99 * _searched(returns, rates, free, seed)
    assert score >= scores(0.8 * free, returns, rates)


def test_degenerate_series():
    rates = np.full(5, 0.0001)
    for returns in (np.full(5, -0.01), np.zeros(5), rates):
        position, score = best_positions(returns, rates, returns > 0)
        assert not position.any() and score == 0
    position, score = best_positions(np.array([0.01]), np.array([0.0]), np.array([True]))
    assert np.isfinite(score) and 0 <= position[0] <= 2
