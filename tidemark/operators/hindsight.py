"""Positions that score best once the returns are known, found by ascent along the score's gradient."""

from __future__ import annotations

import numpy as np


def scores(positions: np.ndarray, returns: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Penalised Sharpe score of each row of ``positions``, with population spreads; 0 for a flat result."""
    def growth(x: np.ndarray) -> np.ndarray:
        return np.expm1(np.log1p(np.maximum(x, -1 + 1e-12)).mean(-1))

    excess = positions * (returns - rates)
    spread, market = (rates + excess).std(-1), returns.std()
    gained = growth(excess)
    wild = 1 + np.maximum(0, spread / market - 1.2) if market > 0 else 1.0
    behind = 1 + np.maximum(0, 25200 * (growth(returns - rates) - gained)) ** 2 / 100
    return np.where(spread > 1e-15, np.sqrt(252) * gained / np.maximum(spread, 1e-15) / wild / behind, 0.0)


def best_positions(returns: np.ndarray, rates: np.ndarray, free: np.ndarray, sweep: int = 200, steps: int = 300) -> tuple[np.ndarray, float]:
    """Positions in [0, 2] on the ``free`` days, 0 on all others, that maximise the score.

    The score grows with the mean result and falls with its spread, so the best
    paths aim at one level every day, as far as each day allows. The best of
    ``sweep`` levels, or 0.8 on every free day if that is better, is then improved
    along the gradient until nothing is gained. Without free days the score is 0.
    """
    gap = returns - rates
    free = free & (gap != 0)
    if not free.any():
        return np.zeros(len(returns)), float(scores(np.zeros(len(returns)), returns, rates))
    levels = np.geomspace(1e-7, max(1e-6, float((rates + 2 * np.abs(gap)).max())), sweep)
    aims = np.clip((levels[:, None] - rates) / np.where(free, gap, 1), 0, 2) * free
    tried = np.vstack([aims, 0.8 * free])
    found = scores(tried, returns, rates)
    best, score = tried[found.argmax()], found.max()
    reach = np.geomspace(1e-6, 1, 25)
    for _ in range(steps):
        slope = _slope(best, returns, rates) * free
        slope[((best <= 0) & (slope < 0)) | ((best >= 2) & (slope > 0))] = 0
        if not np.any(slope):
            break
        tried = np.clip(best + reach[:, None] * slope / np.abs(slope).max(), 0, 2)
        found = scores(tried, returns, rates)
        if found.max() <= score + 1e-9 * abs(score):
            break
        best, score = tried[found.argmax()], found.max()
    return best, float(score)


def _slope(positions: np.ndarray, returns: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Direction in which the score grows, by small steps of each position."""
    step = 1e-6
    moved = positions + step * np.eye(len(positions))
    return (scores(moved, returns, rates) - scores(positions, returns, rates)) / step
