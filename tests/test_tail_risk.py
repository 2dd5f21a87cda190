"""The tail-risk strategy: calibrated distributions, a bank that later runs load, and consistent positions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidemark.operators.quantile_forest import fit_quantile_forest, load_forest, with_distribution
from tidemark.plans import forecasts, tail_risk
from tidemark.sources.tables import serving

LEVELS = tuple(round(0.01 * step, 2) for step in range(1, 21))


@pytest.fixture(scope="module")
def panel(spark):
    # Made-up rows: x moves the centre of y, z its spread.
    rng = np.random.default_rng(3)
    x, z = rng.uniform(-1, 1, 60_000), rng.integers(0, 2, 60_000)
    y = np.where(x > 0, 0.01, -0.01) + (0.002 + 0.02 * z) * rng.normal(size=60_000)
    pdf = pd.DataFrame({"x": x, "z": z, "y": y, "median": "kept out"})
    return spark.createDataFrame(pdf[:48_000]), spark.createDataFrame(pdf[48_000:])


def test_every_level_covers_its_share_of_held_out_rows(spark, panel, scratch_dir):
    train, held = panel
    forest = fit_quantile_forest(train, ("x", "z"), "y", numTrees=20, maxDepth=4, minInstancesPerNode=1500, featureSubsetStrategy="all", seed=1)
    got = with_distribution(held, forest, LEVELS).toPandas()
    quantiles = np.stack(got["tail_quantiles"])
    assert (np.diff(quantiles, axis=1) >= 0).all() and (quantiles[:, -1] <= got["median"]).all()
    for wide in (0, 1):
        own = (got["z"] == wide).to_numpy()
        covered = (got["y"].to_numpy()[own, None] <= quantiles[own]).mean(0)
        np.testing.assert_allclose(covered, LEVELS, atol=0.02)
        assert abs((got["y"] <= got["median"])[own].mean() - 0.5) < 0.03
        spread = np.exp(got["log_variance"][own].mean()) - 1e-6
        assert spread == pytest.approx((0.002 + 0.02 * wide) ** 2, rel=0.35)

    forest.save(f"{scratch_dir}/forest")
    again = with_distribution(held, load_forest(spark, f"{scratch_dir}/forest", ("x", "z")), LEVELS).toPandas()
    np.testing.assert_array_equal(np.stack(again["tail_quantiles"]), quantiles)


def test_strategy_covers_served_rows_and_reuses_its_bank(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    got = tail_risk.tail_risk_strategy(spark, folder, out_dir=f"{scratch_dir}/tail")
    rows = got.toPandas().sort_values(["series_id", "date_id", "family"], ignore_index=True)
    keys = serving(spark, folder).select("series_id", "date_id").toPandas()
    assert len(rows) == 3 * len(keys) and not rows.duplicated(["series_id", "date_id", "family"]).any()
    assert rows.notna().all().all() and rows["position"].between(0, 2).all()
    assert (rows["tail_quantiles"].map(len) == 20).all() and rows["tail_quantiles"].map(lambda q: (np.diff(q) >= 0).all()).all()

    # The positions are those that the bank job gives for these forecasts.
    got.drop("position").write.parquet(f"{scratch_dir}/tail_data/forecast_bank.parquet")
    known = forecasts.tail_risk_positions(spark, f"{scratch_dir}/tail_data", f"{scratch_dir}/tail_positions").toPandas()
    both = rows.merge(known, on=["series_id", "date_id"])
    np.testing.assert_allclose(both["position_x"], both["position_y"])

    again = tail_risk.tail_risk_strategy(spark, folder, bank_dir=f"{scratch_dir}/tail/bank", out_dir=f"{scratch_dir}/tail_again")
    again = again.toPandas().sort_values(["series_id", "date_id", "family"], ignore_index=True)
    np.testing.assert_array_equal(again["position"], rows["position"])
