"""Walk-forward evaluation of models that are fitted anew for every fold.

A fold trains on all rows of its series before its test. Since training windows
only grow, a model is handed just the rows that are new since the fold before,
so a series costs one pass over its rows however many folds it has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


class FoldModel(Protocol):
    """A model that learns rows bit by bit and sizes positions from what it has learned so far."""

    def learn(self, rows: np.ndarray, returns: np.ndarray) -> None: ...

    def positions(self, rows: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class FoldScheme:
    """Test blocks of ``test`` rows, from row ``first`` on, or counted back from the end while they start after ``first``."""

    first: int
    test: int
    from_end: bool

    def folds(self, rows: int) -> list[tuple[int, int]]:
        """First row of each test block and the row after it, in time order."""
        if self.from_end:
            starts = range(rows - self.test, self.first, -self.test)
            return [(start, start + self.test) for start in reversed(starts)]
        return [(start, min(rows, start + self.test)) for start in range(self.first, rows, self.test)]


class RidgeAllocation:
    """Ridge forecast of returns with a free intercept, as positions clip(gain f + 1, 0, 2).

    Missing features take the mean of the rows learned so far. Only sums over the
    rows are kept: products of the known features, of the flags of missing ones,
    and of the returns. The mean that fills a gap is put in when a fold is solved.
    """

    def __init__(self, width: int, penalty: float = 1.0, gain: float = 150.0) -> None:
        self.width, self.penalty, self.gain = width, penalty, gain
        self.sums = np.zeros((2 * width + 2, 2 * width + 2))
        self.origin: np.ndarray | None = None

    def learn(self, rows: np.ndarray, returns: np.ndarray) -> None:
        known = ~np.isnan(returns)
        rows, returns = rows[known], returns[known]
        if self.origin is None and len(rows):
            # Sums of values near 0 keep their digits; the shift changes the intercept only.
            counts = (~np.isnan(rows)).sum(0)
            self.origin = np.nansum(rows, axis=0) / np.maximum(counts, 1)
        missing = np.isnan(rows)
        shifted = np.where(missing, 0.0, rows - (0 if self.origin is None else self.origin))
        every = np.column_stack([np.ones(len(rows)), shifted, missing, returns])
        self.sums += every.T @ every

    def positions(self, rows: np.ndarray) -> np.ndarray:
        width, n = self.width, self.sums[0, 0]
        if n == 0:
            return np.ones(len(rows))
        origin = self.origin
        seen = n - self.sums[0, width + 1 : -1]
        # A feature never seen fills with 0, the same in training and test.
        fill = np.where(seen > 0, self.sums[0, 1 : width + 1] / np.maximum(seen, 1), -origin)
        design = np.zeros((2 * width + 2, width + 2))
        design[0, 0] = design[-1, -1] = 1
        design[1 : width + 1, 1:-1] = np.eye(width)
        design[width + 1 : -1, 1:-1] = np.diag(fill)
        sums = design.T @ self.sums @ design
        means = sums[0, 1:] / n
        centred = sums[1:, 1:] - n * np.outer(means, means)
        weights = np.linalg.solve(centred[:-1, :-1] + self.penalty * np.eye(width), centred[:-1, -1])
        filled = np.where(np.isnan(rows), fill, rows - origin)
        return np.clip(self.gain * (means[-1] + (filled - means[:-1]) @ weights) + 1, 0, 2)


def fold_positions(rows: DataFrame, features: list[str], label: str, schemes: dict[str, FoldScheme],
                   model: Callable[[], FoldModel], skip: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Positions of a model in every test row of every scheme, fitted on the rows before the test.

    ``rows`` has ``series_id``, ``date_id``, the features, the label and the
    columns to ``keep``. The first ``skip`` rows of a series are never learned.
    Adds ``scheme``, ``fold`` (from 0, in time order), ``train_rows`` (rows before
    the test) and ``position``. A series is one group; the calendar bounds its rows.
    """
    own = ["series_id", "date_id", *keep]
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}

    def evaluate(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date_id", ignore_index=True)
        inputs, returns = series[features].to_numpy(float), series[label].to_numpy(float)
        out = []
        for name, scheme in schemes.items():
            fitted, learned = model(), skip
            for fold, (start, end) in enumerate(scheme.folds(len(series))):
                fitted.learn(inputs[learned:start], returns[learned:start])
                learned = max(learned, start)
                tested = series.loc[start : end - 1, own]
                out.append(tested.assign(scheme=name, fold=fold, train_rows=start, position=fitted.positions(inputs[start:end])))
        added = ["scheme", "fold", "train_rows", "position"]
        return pd.concat(out) if out else pd.DataFrame(columns=own + added)

    schema = ", ".join(f"{name} {kinds[name]}" for name in own) + ", scheme string, fold int, train_rows long, position double"
    return rows.groupBy("series_id").applyInPandas(evaluate, schema)
