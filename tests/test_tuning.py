"""Settings searches and the model comparison against recomputed errors, scores and planted signals."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidemark.functions.sizing import utility_position_py
from tidemark.plans import forecasts, model_comparison, tuning
from tidemark.session import output_dir
from tidemark.sources import tables


@pytest.fixture(scope="module")
def panel(data_root):
    return f"{data_root}/sf0.01"


def _rules(f, level_4, level_5, tau):
    on = (f > 0).astype(float)
    return np.column_stack([2 * on, np.clip(400 * f + 1, 0, 2), f, level_4 * on, level_5 * (f > tau), 0.09 * on])


def test_tuned_rules_err_no_more_than_untuned(spark, panel):
    got = tuning.tuned_rule_positions(spark, panel, trials=30).toPandas()
    days = forecasts.realised_forecasts(spark, panel).toPandas()
    f, r = days["f"].to_numpy(), days["r"].to_numpy()
    first = got.iloc[0]
    settings = [first[name] for name in ("level_4", "level_5", "tau")]
    untuned = (0.80007, 0.60013, 9.437e-5)
    level_error = lambda own: ((_rules(f, *own)[:, 3:5].mean(1) - r) ** 2).mean()
    assert level_error(settings) <= level_error(untuned)
    blend_error = lambda weights: ((_rules(f, *settings) @ weights - r) ** 2).mean()
    assert sum(first["weights"]) == pytest.approx(1) and min(first["weights"]) >= 0
    assert blend_error(first["weights"]) <= blend_error([0.16, 0.16, 0.2, 0.16, 0.16, 0.16])
    want = np.clip(_rules(got["forecast"].fillna(0).to_numpy(), *settings) @ first["weights"], 0, 2)
    np.testing.assert_allclose(got["position"], np.where(got["forecast"].isna(), 1.0, want), rtol=1e-9)


def test_untuned_tail_settings_give_the_usual_positions(spark, panel):
    candidates = tuning.tail_setting_candidates(3, 1)
    got = tuning.tail_setting_positions(spark, panel, candidates).toPandas().set_index(["series_id", "date_id"])["positions"]
    usual = forecasts.tail_risk_positions(spark, panel).toPandas().set_index(["series_id", "date_id"])["position"]
    np.testing.assert_allclose(got.str[0].reindex(usual.index), usual, rtol=1e-9)

    one = candidates[2]
    bank = tables.forecasts(spark, panel).toPandas().sort_values("date_id")
    want = pd.Series(1.0, usual.index)
    for (series, family), rows in bank.groupby(["series_id", "family"]):
        past = [0.4] * one["n_anchor"]
        for _, row in rows.iterrows():
            q = row["tail_quantiles"]
            if q is None or len(q) != 20 or any(v is None or np.isnan(v) for v in q) or pd.isna(row["median"]) or pd.isna(row["log_variance"]):
                continue
            q = np.array(q[: one["n_levels"]], float)
            variance = max(np.exp(row["log_variance"]) - 1e-6, 0)
            weights = {"var": one["w_var"], "tail": one["w_tail"], "cvar": one["w_cvar"], "anchor": one["w_turnover"]}
            chosen = utility_position_py(row["median"], variance, q.mean(), q.var(), np.mean(past[-one["n_anchor"] :]), weights)
            past.append(chosen)
            naive = np.clip(139.36 * row["median"] + 0.449 * q.mean() + 1, 0, 2)
            want[series, row["date_id"]] += one[f"w_{family}"] * ((1 - one["w_naive"]) * chosen + one["w_naive"] * naive - 1)
    np.testing.assert_allclose(got.str[2].reindex(want.index), want.clip(0, 2), rtol=1e-6)


def test_tail_settings_are_ranked_by_their_block_scores(spark, panel):
    got = tuning.tune_tail_risk_settings(spark, panel, trials=30, block=20).toPandas().set_index("candidate")
    blocks = spark.read.parquet(f"{output_dir(spark, 'tune_tail_risk_settings', panel)}/blocks").toPandas()
    assert len(got) == 31 and not got.drop(columns=["objective", "best"]).duplicated().any()
    scores = blocks.groupby("candidate")["score"]
    want = scores.mean() - 0.5 * scores.var(ddof=0).clip(lower=0.01)
    np.testing.assert_allclose(got["objective"].sort_index(), want.sort_index(), rtol=1e-9)
    assert got.index[got["best"]].tolist() == [want.idxmax()]


def test_days_are_cut_into_equal_test_folds(spark):
    days = pd.DataFrame({"series_id": [1, 2] * 20, "date_id": np.repeat(np.arange(20) * 3, 2)})
    got = model_comparison.dated_folds(spark.createDataFrame(days)).toPandas().groupby("date_id")["fold"].unique().str[0]
    assert got.tolist() == [0] * 5 + [1] * 3 + [2] * 3 + [3] * 3 + [4] * 3 + [5] * 3


def test_every_family_finds_a_planted_step(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 12))
    rows = pd.DataFrame(x, columns=[f"x{k}" for k in range(12)])
    rows = rows.assign(series_id=1, date_id=np.arange(1500), fold=(np.arange(1500) >= 1100).astype("int32"), y=np.where(x[:, 5] > np.median(x[:, 5]), 0.02, -0.01))
    table = spark.createDataFrame(rows).checkpoint()
    got = model_comparison.family_forecasts(table, tuple(f"x{k}" for k in range(12)), "y", k=1).toPandas()
    assert len(got) == 400 and (got["fold"] == 1).all()
    errors = {family: ((got[family] - got["realised"]) ** 2).mean() for family in ("boosted", "forest", "extra", "mean")}
    assert got["mean"].iloc[0] == pytest.approx(rows["y"][:1100].mean())
    assert all(errors[family] < 0.8 * errors["mean"] for family in ("boosted", "forest", "extra")), errors
