"""What the online hybrid remembers of a series between served days.

The windows of a new row reach back 252 rows at most, so a fixed number of recent
values, the running averages and the linear model's weights are enough to compute
its inputs and its forecast without reading any earlier row again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from tidemark.operators.online import MIN_ROWS, WINDOW, OnlineModel

LAGS = (1, 2, 3, 5, 10, 22)
SPANS = (5, 12, 26)
#: Most returns that an indicator looks back on, and most served volatility ratios that a shock is measured against.
RETURNS, RATIOS, LEAST_RATIOS = 66, 100, 21


def _empty() -> np.ndarray:
    return np.empty(0)


@dataclass
class SeriesState:
    """Recent values of one series, oldest first.

    ``inputs`` has a row per day, ``returns`` and ``rates`` the labels up to the
    day before the next one, ``averages`` one running average per span,
    ``weights`` the linear model with its intercept first, ``scores`` the scaled
    inputs of the last served day. Empty arrays stand for what is not known yet.
    """

    last_day: int | None = None
    served: int = 0
    inputs: np.ndarray = field(default_factory=_empty)
    returns: np.ndarray = field(default_factory=_empty)
    rates: np.ndarray = field(default_factory=_empty)
    averages: np.ndarray = field(default_factory=_empty)
    weights: np.ndarray = field(default_factory=_empty)
    scores: np.ndarray = field(default_factory=_empty)
    ratios: np.ndarray = field(default_factory=_empty)

    def serve(self, day: int, features: np.ndarray, last_return: float, last_rate: float, model: OnlineModel) -> tuple[np.ndarray, float, float]:
        """Take in the next served day and return its inputs, linear forecast and volatility shock.

        ``last_return`` and ``last_rate`` belong to the row before; NaN if unknown.
        """
        if self.served or not len(self.inputs):
            if self.last_day is not None:
                self.returns = np.append(self.returns, np.nan_to_num(last_return))[-RETURNS:]
                self.rates = np.append(self.rates, np.nan_to_num(last_rate))[-RETURNS:]
        if len(self.returns):
            rates = np.array([2 / (span + 1) for span in SPANS])
            before = self.averages if len(self.averages) else np.full(len(SPANS), self.returns[-1])
            self.averages = rates * self.returns[-1] + (1 - rates) * before
        indicators, ratio = self._indicators()
        row = np.nan_to_num(np.concatenate([features, indicators]))

        self.inputs = np.vstack([self.inputs.reshape(-1, len(row)), row])[-WINDOW:]
        scores = np.zeros(len(row))
        if len(self.inputs) >= MIN_ROWS:
            scores = (row - self.inputs.mean(0)) / (self.inputs.std(0, ddof=1) + 1e-8)
        weights = self.weights if len(self.weights) else np.zeros(len(row) + 1)
        forecast = weights[0] + scores @ weights[1:]
        if self.served and np.isfinite(last_return):
            error = weights[0] + self.scores @ weights[1:] - last_return
            weights = weights - model.rate * np.append(error, error * self.scores + model.alpha * weights[1:])
        self.weights, self.scores, self.last_day, self.served = weights, scores, day, self.served + 1
        return row, float(forecast), self._shock(ratio)

    def _indicators(self) -> tuple[np.ndarray, float]:
        """The hybrid's indicators in the order of the model inputs, and the ratio of short to long volatility."""
        x, rates = self.returns, self.rates

        def spread(rows: int) -> float:
            return x[-rows:].std(ddof=1) if len(x) >= rows else np.nan

        short, middle, long = (spread(rows) for rows in (5, 22, 66))
        average = self.averages if len(self.averages) else np.full(len(SPANS), np.nan)
        strength = np.nan
        if len(x) >= 13:
            change = np.diff(x[-15:])
            gain, loss = change.clip(0).sum() / 14, (-change).clip(0).sum() / 14
            strength = 100 - 100 / (1 + gain / (loss + 1e-10))
        found = [
            *(values[-lag] if len(values) >= lag else np.nan for values in (x, rates) for lag in LAGS),
            x[-5:].mean() if len(x) >= 5 else np.nan,
            short, middle, long,
            average[0], average[2], average[0] - average[2], average[1] - average[2],
            strength, middle / (long + 1e-8), short / (middle + 1e-8),
        ]
        return np.array(found, float), short / (long + 1e-8) if long > 0 else np.nan

    def _shock(self, ratio: float) -> float:
        """How unusual a volatility ratio is among those served last; NaN while there are few."""
        if not np.isfinite(ratio):
            return np.nan
        self.ratios = np.append(self.ratios, ratio)[-RATIOS:]
        if len(self.ratios) < LEAST_RATIOS:
            return np.nan
        return float((ratio - self.ratios.mean()) / (self.ratios.std(ddof=1) + 1e-8))
