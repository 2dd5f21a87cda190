"""Monitoring reports and earlier feature presets against plain pandas and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tidemark import schema
from tidemark.plans import forecasts, indicators, monitoring, serving
from tidemark.plans.signals import export_run_signals
from tidemark.sources import tables


def penalised_score(p, r, f):
    """Score of one position path, straight from its formula; None where it is undefined."""
    p, r, f = (np.asarray(v, float) for v in (p, r, f))
    if len(p) < 2:
        return None
    s = f * (1 - p) + p * r
    spread, market = s.std(ddof=1), r.std(ddof=1)
    if spread == 0:
        return None
    mean = lambda x: np.prod(1 + x) ** (1 / len(x)) - 1
    volatility = 1 + max(0, spread / market - 1.2) if market else 1
    shortfall = 1 + max(0, 25200 * (mean(r - f) - mean(s - f))) ** 2 / 100
    return min(math.sqrt(252) * mean(s - f) / spread / (volatility * shortfall), 1e6)


@pytest.fixture(scope="module")
def panel(data_root):
    return f"{data_root}/sf0.01"


def test_earlier_presets_match_pandas(spark, panel):
    got = indicators.hybrid_feature_presets(spark, panel).toPandas().set_index(["preset", "series_id", "date_id"]).sort_index()
    h = tables.history(spark, panel).select("series_id", "date_id", "forward_returns", "risk_free_rate").toPandas().fillna(0.0)
    assert len(got) == 3 * len(h)
    for series, rows in h.sort_values("date_id").groupby("series_id"):
        r, f = (rows[c].reset_index(drop=True) for c in ("forward_returns", "risk_free_rate"))
        x = r.shift(1)
        vol, mom = (lambda n: x.rolling(n).std()), (lambda n: x.rolling(n).mean())
        macd = x.ewm(span=12, adjust=False).mean() - x.ewm(span=26, adjust=False).mean()
        want = {
            "lag_r_3": r.shift(3), "lag_f_10": f.shift(10), "vol_22": vol(22), "mom_5": mom(5),
            "vol_66": vol(66), "vol_regime": (vol(22) > vol(66)).astype(int),
            "zscore_22": (x - mom(22)) / (vol(22) + 1e-8), "macd": macd,
            "bb_upper": mom(20) + 2 * vol(20), "bb_lower": mom(20) - 2 * vol(20),
            "rf_mom_5": f.diff().rolling(5).mean(), "stress_index": vol(22) / vol(66) * (1 - 10 * mom(22)),
            "vol_ratio": vol(5) / (vol(22) + 1e-8), "kdj_k": pd.Series(50.0, index=r.index),
        }
        for preset, columns in indicators.EARLIER_PRESETS.items():
            own = got.loc[(preset, series)]
            for name, values in want.items():
                if name in columns:
                    np.testing.assert_allclose(own[name].to_numpy(float), values.fillna(0).to_numpy(), rtol=1e-6, atol=1e-10, err_msg=f"{preset} {name}")
                else:
                    assert own[name].isna().all(), (preset, name)


def test_strategy_scores_match_the_formula(spark, panel):
    got = monitoring.served_strategy_scores(spark, panel).toPandas().set_index(["series_id", "strategy"])
    days = serving.backfill_serving_labels(spark, panel).toPandas().dropna().set_index(["series_id", "date_id"])
    feed = tables.serving(spark, panel).select("series_id", "date_id", "lagged_risk_free_rate").toPandas().set_index(["series_id", "date_id"])
    alpha = tables.family_forecast(spark, panel).toPandas().set_index(["series_id", "date_id"])["f"]
    excess = alpha.reindex(days.index) - feed["lagged_risk_free_rate"].fillna(0).reindex(days.index)
    positions = {
        "hold": pd.Series(1.0, days.index),
        "excess_rule": ((excess > 9.437e-5) * 0.60013).where(excess.notna(), 1.0),
        "tail_risk": forecasts.tail_risk_positions(spark, panel).toPandas().set_index(["series_id", "date_id"])["position"].reindex(days.index).fillna(1.0),
    }
    assert len(got) == 6 * days.index.get_level_values(0).nunique()
    for name, position in positions.items():
        for series, rows in days.assign(p=position).groupby("series_id"):
            want = penalised_score(rows["p"], rows["forward_returns"], rows["risk_free_rate"])
            assert got.loc[(series, name), "n_rows"] == len(rows)
            assert got.loc[(series, name), "score"] == pytest.approx(want, rel=1e-6)


def test_calibration_matches_pandas(spark, panel):
    got = monitoring.forecast_calibration(spark, panel).toPandas().set_index(["family", "level_pct"])
    feed = tables.serving(spark, panel).toPandas()
    y = feed.assign(date_id=feed["date_id"] - 1).set_index(["series_id", "date_id"])["lagged_market_forward_excess_returns"].dropna()
    bank = tables.forecasts(spark, panel).toPandas().dropna()
    bank = bank[[len(q) == 20 and not any(v is None or v != v for v in q) for q in bank["tail_quantiles"]]].join(y.rename("y"), ["series_id", "date_id"], "inner")
    assert len(got) == 21 * bank["family"].nunique()
    for family, rows in bank.groupby("family"):
        for level in (1, 20, 50):
            q = rows["median"] if level == 50 else rows["tail_quantiles"].str[level - 1]
            share, missed = level / 100, rows["y"] - q
            row = got.loc[(family, level)]
            assert row["n_rows"] == len(rows)
            assert row["share_below"] == pytest.approx((missed <= 0).mean())
            assert row["mean_loss"] == pytest.approx(np.maximum(share * missed, (share - 1) * missed).mean())
            variance = np.maximum(np.exp(rows["log_variance"]) - 1e-6, 0).mean()
            assert row["variance_ratio"] == pytest.approx(((rows["y"] - rows["median"]) ** 2).mean() / variance)


def test_distribution_distance():
    assert monitoring.distribution_distance(np.array([1.0, 2.0, 2.0, 3.0]), np.array([1.0, 2.0, 2.0, 3.0] * 3)) == 0
    assert monitoring.distribution_distance(np.array([0.0, 0.0]), np.array([1.0])) == 1
    assert monitoring.distribution_distance(np.array([1.0, 2.0, 3.0, 4.0]), np.array([3.0, 3.0])) == 0.5
    assert monitoring.distribution_distance(np.array([]), np.array([1.0])) is None


def test_drift_covers_every_served_series_and_feature(spark, panel):
    got = monitoring.serving_feature_drift(spark, panel).toPandas().set_index(["series_id", "feature"])
    known, served = (t(spark, panel).toPandas() for t in (tables.history, tables.serving))
    assert len(got) == served["series_id"].nunique() * len(schema.NAMEABLE_COLUMNS)
    for (series, feature), row in got.iterrows():
        left, right = (side.loc[side["series_id"] == series, feature] for side in (known, served))
        assert (row["history_rows"], row["served_rows"]) == (len(left), len(right))
        assert row["served_missing"] == pytest.approx(right.isna().mean())
        left, right = left.dropna().to_numpy(float), right.dropna().to_numpy(float)
        if len(left) and len(right):
            want = max(abs((left <= x).mean() - (right <= x).mean()) for x in {*left, *right})
            assert row["distance"] == pytest.approx(want)


def _run_days(spark, panel):
    runs = tables.signals(spark, panel).select("run_id", "strategy", "series_id", "date_id").toPandas()
    runs = runs.merge(export_run_signals(spark, panel).toPandas(), on=["run_id", "date_id"])
    labels = tables.history(spark, panel).select("series_id", "date_id", "forward_returns", "risk_free_rate").toPandas()
    return runs.merge(labels, "left", ["series_id", "date_id"]).sort_values(["run_id", "date_id"])


def test_leaderboard_matches_scores_of_both_parts(spark, panel):
    got = monitoring.leaderboard_stability(spark, panel).toPandas().set_index(["percent", "strategy"])
    means = {}
    for (_, strategy, _), rows in _run_days(spark, panel).dropna().groupby(["run_id", "strategy", "series_id"]):
        for percent in (8, 14, 20):
            cut = percent * len(rows) // 100
            parts = [penalised_score(part["signal"], part["forward_returns"], part["risk_free_rate"]) for part in (rows[:cut], rows[cut:])]
            if None not in parts:
                means.setdefault((percent, strategy), []).append(parts)
    assert set(got.index) == set(means) and means
    for key, parts in means.items():
        shown, rest = np.mean(parts, axis=0)
        better = sum(np.mean(other, axis=0)[0] > shown for one, other in means.items() if one[0] == key[0])
        assert got.loc[key, "n_runs"] == len(parts)
        assert got.loc[key, "shown_score"] == pytest.approx(shown, rel=1e-6)
        assert got.loc[key, "rest_score"] == pytest.approx(rest, rel=1e-6)
        assert got.loc[key, "shown_rank"] == 1 + better


def test_run_blend_weighs_runs_by_earlier_scores(spark, panel):
    got = monitoring.blend_submitted_runs(spark, panel).toPandas().set_index(["series_id", "date_id"])
    days = _run_days(spark, panel)
    assert len(got) == len(days.groupby(["series_id", "date_id"]))
    assert not got.isna().any().any()
    several = days.groupby(["series_id", "date_id"]).filter(lambda rows: len(rows) > 1)
    for (series, date), rows in list(several.groupby(["series_id", "date_id"]))[::25]:
        scores = []
        for run in rows["run_id"]:
            past = days[(days["run_id"] == run) & (days["series_id"] == series) & (days["date_id"] < date)].dropna()
            score = penalised_score(past["signal"], past["forward_returns"], past["risk_free_rate"]) if len(past) >= 22 else 0
            scores.append(score or 0.0)
        weights = np.exp(np.array(scores) - max(scores))
        weights /= weights.sum()
        assert got.loc[(series, date), "position"] == pytest.approx(weights @ rows["signal"], rel=1e-6)
        assert got.loc[(series, date), "top_weight"] == pytest.approx(weights.max(), rel=1e-6)
