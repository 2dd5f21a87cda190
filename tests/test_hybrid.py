"""The hybrid's online linear model against a plain loop."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tidemark import schema
from tidemark.plans import hybrid
from tidemark.sources.tables import history, serving


def _indicators(r: np.ndarray, f: np.ndarray) -> pd.DataFrame:
    """The final hybrid's indicators of one series, by pandas."""
    r, f = pd.Series(r), pd.Series(f)
    x = r.shift(1)
    found = {f"lag_{name}_{k}": s.shift(k) for name, s in (("fr", r), ("rf", f)) for k in (1, 2, 3, 5, 10, 22)}
    found |= {f"vol_{n}": x.rolling(n).std() for n in (5, 22, 66)}
    found["mom_5"] = x.rolling(5).mean()
    ema = {n: x.ewm(span=n, adjust=False).mean() for n in (5, 12, 26)}
    change = x.diff().fillna(0)
    gain, loss = change.clip(lower=0).rolling(14).mean(), (-change).clip(lower=0).rolling(14).mean()
    found |= {"ema_5": ema[5], "ema_26": ema[26], "cross_5_26": ema[5] - ema[26], "macd": ema[12] - ema[26], "rsi": 100 - 100 / (1 + gain / (loss + 1e-10))}
    found |= {"vol_ratio": found["vol_22"] / (found["vol_66"] + 1e-8), "flash": found["vol_5"] / (found["vol_22"] + 1e-8)}
    return pd.DataFrame(found).fillna(0)


def test_linear_half_of_the_job_equals_pandas(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = hybrid.hybrid_linear_forecasts(spark, folder).toPandas().set_index(["series_id", "date_id"])["forecast"]
    past = history(spark, folder).toPandas()
    feed = serving(spark, folder).toPandas()
    raw = [*schema.D_COLUMNS, *schema.FEATURE_COLUMNS]
    seen = 0
    for series, served in feed.groupby("series_id"):
        own = past[past["series_id"] == series].sort_values("date_id")
        served = served[served["date_id"] > own["date_id"].max()].sort_values("date_id")
        known, told = len(own), served["lagged_forward_returns"].to_numpy()
        y = np.concatenate([own["forward_returns"], told[1:], [np.nan]])
        rates = np.concatenate([own["risk_free_rate"], served["lagged_risk_free_rate"].to_numpy()[1:], [np.nan]])
        inputs = pd.concat([own[raw], served[raw]], ignore_index=True).astype(float).fillna(0)
        inputs = pd.concat([inputs, _indicators(np.nan_to_num(y), np.nan_to_num(rates))], axis=1)
        window = inputs.rolling(252, min_periods=30)
        z = ((inputs - window.mean()) / (window.std() + 1e-8)).fillna(0).to_numpy()
        w, b = np.zeros(z.shape[1]), 0.0
        if known > 75:
            design = np.column_stack([np.ones(known - 75), z[75:known]])
            penalty = 0.001 * (known - 75) * np.diag([0, *np.ones(z.shape[1])])
            b, *w = np.linalg.solve(design.T @ design + penalty, design.T @ y[75:known])
            w = np.array(w)
        for place, day in enumerate(served["date_id"]):
            np.testing.assert_allclose(got[series, day], b + w @ z[known + place], rtol=1e-5, atol=1e-8)
            seen += 1
            if place and np.isfinite(told[place]):
                before = z[known + place - 1]
                error = b + w @ before - told[place]
                w, b = (1 - 1e-6) * w - 0.001 * error * before, b - 0.001 * error
    assert seen == len(got) > 0
