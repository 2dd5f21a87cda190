"""Lasso weights at many penalties at once, by following the path of solutions.

As the penalty falls, the weights move along straight lines that only bend where
a feature joins or leaves the model. One small system per bend gives the exact
weights at every penalty, where coordinate descent sweeps many times for each.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def descend(gram: np.ndarray, pull: np.ndarray, penalty: float, start: np.ndarray | None = None,
            tolerance: float = 1e-14, sweeps: int = 100_000) -> np.ndarray:
    """Weights w of least w'Gw / 2 - c'w + penalty |w|_1 by coordinate descent from ``start``."""
    weights = np.zeros(len(pull)) if start is None else start.copy()
    varied = np.flatnonzero(np.diag(gram) > 0)
    for _ in range(sweeps):
        moved = 0.0
        for j in varied:
            own = pull[j] - gram[j] @ weights + gram[j, j] * weights[j]
            new = np.sign(own) * max(abs(own) - penalty, 0.0) / gram[j, j]
            moved = max(moved, abs(new - weights[j]))
            weights[j] = new
        if moved < tolerance:
            break
    return weights


def _bends(gram: np.ndarray, pull: np.ndarray, least: float) -> list[tuple[float, np.ndarray]]:
    """Penalties at which the path bends, falling, and the weights there; ends at ``least`` or a singular system."""
    size = len(pull)
    signs, weights = np.zeros(size), np.zeros(size)
    changed = int(np.abs(pull).argmax())
    penalty = abs(pull[changed])
    signs[changed] = np.sign(pull[changed])
    bends = [(penalty, weights)]
    for _ in range(50 + 20 * size):
        if penalty <= least:
            break
        used = np.flatnonzero(signs)
        try:
            direct, slope = np.linalg.solve(gram[np.ix_(used, used)], np.column_stack([pull[used], signs[used]])).T
        except np.linalg.LinAlgError:
            break
        fixed, moving = pull - gram[:, used] @ direct, gram[:, used] @ slope
        with np.errstate(divide="ignore", invalid="ignore"):
            joins = np.stack([fixed / (1 - moving), -fixed / (1 + moving)])
            leaves = np.full(size, np.nan)
            leaves[used] = direct / slope
        joins[:, used] = np.nan
        if signs[changed]:
            leaves[changed] = np.nan
        else:  # it has just left: only the other side can take it back at once
            joins[0 if fixed[changed] + penalty * moving[changed] > 0 else 1, changed] = np.nan
        events = np.concatenate([joins, leaves[None]])
        events[~((events > 0) & (events <= penalty * (1 + 1e-12)))] = -1.0
        kind, place = np.unravel_index(events.argmax(), events.shape)
        penalty = min(penalty, max(float(events[kind, place]), 0.0))
        weights = np.zeros(size)
        weights[used] = direct - penalty * slope
        bends.append((penalty, weights))
        if penalty == 0:
            break
        changed = int(place)
        signs[changed] = (1.0, -1.0, 0.0)[kind]
    return bends


def lasso_path(gram: np.ndarray, pull: np.ndarray, penalties: Sequence[float]) -> np.ndarray:
    """One row of weights per penalty, each of least w'Gw / 2 - c'w + penalty |w|_1.

    ``gram`` and ``pull`` are the mean products of the centred features with
    each other and with the centred target. Where features follow from each other the
    path can lose its way; such weights are found out by their gradient and mended by
    coordinate descent.
    """
    penalties = np.asarray(penalties, float)
    found = np.zeros((len(penalties), len(pull)))
    if not np.any(pull):
        return found
    bends = _bends(gram, pull, penalties.min())
    places = np.array([place for place, _ in bends])[::-1]
    weights = np.stack([weights for _, weights in bends])[::-1]
    places, kept = np.unique(places, return_index=True)
    for column in range(len(pull)):
        found[:, column] = np.interp(penalties, places, weights[kept, column])
    slack = 1e-9 * np.abs(pull).max()
    for row, penalty in enumerate(penalties):
        gradient = pull - gram @ found[row]
        used = found[row] != 0
        right = np.all(np.abs(gradient) <= penalty + slack) and np.allclose(gradient[used], penalty * np.sign(found[row, used]), rtol=0, atol=slack)
        if not right:
            found[row] = descend(gram, pull, penalty, found[row])
    return found
