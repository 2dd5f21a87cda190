"""Forests that forecast a whole distribution: every leaf keeps a quantile sketch of its errors.

One forest forecasts the label; a second one groups rows by the size of the first
one's errors. Spark ML grows both over all rows. Each (tree, leaf) of the second
then sums up the errors that reach it in a mergeable sketch, combined within every
task before a shuffle. A forecast adds the errors of all leaves that a row reaches,
one per tree with equal weight, so its quantiles never cross. A model has a fixed
size, whatever it learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Errors that stand for the distribution of a leaf, at evenly spaced ranks.
LEAF_VALUES = 100
#: Accuracy of a leaf's sketch: ranks are off by one in a thousand at most.
SKETCH_ACCURACY = 1000


@dataclass(frozen=True)
class QuantileForest:
    """Forests of the label and of its error over the columns ``features``, and the errors of each leaf."""

    centre: RandomForestRegressionModel
    spread: RandomForestRegressionModel
    leaves: DataFrame
    features: tuple[str, ...]

    def save(self, folder: str) -> None:
        self.centre.write().overwrite().save(f"{folder}/centre")
        self.spread.write().overwrite().save(f"{folder}/spread")
        self.leaves.write.mode("overwrite").parquet(f"{folder}/leaves")


def load_forest(spark: SparkSession, folder: str, features: tuple[str, ...]) -> QuantileForest:
    """A forest as :meth:`QuantileForest.save` left it."""
    centre, spread = (RandomForestRegressionModel.load(f"{folder}/{part}") for part in ("centre", "spread"))
    return QuantileForest(centre, spread, spark.read.parquet(f"{folder}/leaves"), tuple(features))


def _assembled(rows: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Add the model inputs as one vector; missing values count as 0."""
    filled = rows.withColumns({f"_x{place}": F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for place, name in enumerate(features)})
    names = [f"_x{place}" for place in range(len(features))]
    return VectorAssembler(inputCols=names, outputCol="_inputs").transform(filled).drop(*names)


def fit_quantile_forest(rows: DataFrame, features: tuple[str, ...], label: str, **settings) -> QuantileForest:
    """Grow both forests on all ``rows`` with a label; ``settings`` are those of Spark's RandomForestRegressor."""
    rows = _assembled(rows.where(F.col(label).isNotNull()), features).select("_inputs", F.col(label).cast("double").alias("_label"))
    centre = RandomForestRegressor(featuresCol="_inputs", labelCol="_label", predictionCol="_centre", **settings).fit(rows)
    missed = centre.transform(rows).select("_inputs", (F.col("_label") - F.col("_centre")).alias("_error")).withColumn("_size", F.abs("_error"))
    spread = RandomForestRegressor(featuresCol="_inputs", labelCol="_size", predictionCol="_expected", leafCol="_leaf", **settings).fit(missed)
    reached = spread.transform(missed).select("_error", F.posexplode(vector_to_array("_leaf")).alias("tree", "leaf"))
    ranks = F.array(*[F.lit((place + 0.5) / LEAF_VALUES) for place in range(LEAF_VALUES)])
    leaves = reached.groupBy("tree", F.col("leaf").cast("int").alias("leaf")).agg(
        F.percentile_approx("_error", ranks, SKETCH_ACCURACY).alias("values"),
        F.avg("_error").alias("mean"), F.avg(F.col("_error") * F.col("_error")).alias("mean_square"),
    )
    return QuantileForest(centre, spread, leaves.checkpoint(), tuple(features))


def with_distribution(rows: DataFrame, forest: QuantileForest, levels: tuple[float, ...]) -> DataFrame:
    """Add ``median``, ``tail_quantiles`` (at ascending ``levels``) and ``log_variance`` to every row.

    The variance is the mean squared distance from the median; 1e-6 is added
    before the logarithm.
    """
    found = forest.leaves.toPandas()
    table = np.zeros((found["tree"].max() + 1, found["leaf"].max() + 1, LEAF_VALUES + 2))
    table[found["tree"], found["leaf"]] = np.column_stack([np.stack(found["values"]), found["mean"], found["mean_square"]])
    shared = rows.sparkSession.sparkContext.broadcast(table)
    ranks = [*levels, 0.5]

    @F.pandas_udf("median double, tail_quantiles array<double>, log_variance double")
    def forecast(centre: pd.Series, leaves: pd.Series) -> pd.DataFrame:
        out = []
        for first in range(0, len(leaves), 500):
            reached = np.stack(leaves.iloc[first : first + 500].to_numpy()).astype(int)
            pooled = shared.value[np.arange(reached.shape[1]), reached]
            quantiles = np.quantile(pooled[:, :, :LEAF_VALUES].reshape(len(reached), -1), ranks, axis=1)
            mean, square = pooled[:, :, LEAF_VALUES].mean(1), pooled[:, :, LEAF_VALUES + 1].mean(1)
            spread = np.maximum(square - 2 * quantiles[-1] * mean + quantiles[-1] ** 2, 0)
            quantiles = quantiles + centre.iloc[first : first + 500].to_numpy()
            out.append(pd.DataFrame({"median": quantiles[-1], "tail_quantiles": list(quantiles[:-1].T), "log_variance": np.log(spread + 1e-6)}))
        return pd.concat(out) if out else pd.DataFrame({"median": [], "tail_quantiles": [], "log_variance": []})

    own = [name for name in rows.columns if name not in ("median", "tail_quantiles", "log_variance")]
    placed = forest.spread.transform(forest.centre.transform(_assembled(rows, forest.features)))
    return placed.withColumn("_forecast", forecast("_centre", vector_to_array("_leaf"))).select(*own, "_forecast.*")
