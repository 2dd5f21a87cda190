"""Jobs over the model bank: rule signals, blends and tail-risk positions.

The bank holds, per series, day and model family, a median return forecast,
twenty lower-tail quantiles (levels 0.01 ... 0.20) and a log variance.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import clip
from tidemark.functions.sizing import (
    RULE_SCORES,
    RULE_WEIGHTS,
    complete_quantiles,
    decode_variance,
    linear_signal,
    rule_signals as rule_columns,
    softmax,
    tail_adjusted_signal,
    tail_risk,
    weighted_blend,
)
from tidemark.operators.recurrences import turnover_terms
from tidemark.plans.serving import backfill_labels
from tidemark.session import output_dir
from tidemark.sources.tables import family_forecast, forecasts, serving

#: Levels of the bank's tail quantiles, in percent.
TAIL_PERCENTS = range(1, 21)
# Weights of the three model families in the tail-risk position.
FAMILY_WEIGHTS = {"alpha": 0.234, "beta": 0.6, "gamma": 0.166}


def linear_signal_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """clip(f mult + offset, 0, 2) at the three settings in use: (400, 1), (150, 1), (400, 0)."""
    f = family_forecast(spark, base_dir, "alpha")
    return f.select(
        "series_id", "date_id",
        linear_signal("f", 400.0, 1.0).alias("p_400_1"),
        linear_signal("f", 150.0, 1.0).alias("p_150_1"),
        linear_signal("f", 400.0, 0.0).alias("p_400_0"),
    )


def rule_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six exposure rules of the stacked strategy from the alpha forecast."""
    f = family_forecast(spark, base_dir, "alpha")
    return f.select("series_id", "date_id", *rule_columns("f"))


def weighted_rule_blend(spark: SparkSession, base_dir: str, weights=RULE_WEIGHTS) -> DataFrame:
    """Fixed-weight blend of the six rules, bounded; a missing forecast gives 1.0."""
    f = family_forecast(spark, base_dir, "alpha").select("series_id", "date_id", *rule_columns("f"))
    rules = [f"rule{k}" for k in range(1, 7)]
    return f.select("series_id", "date_id", weighted_blend(rules, weights).alias("position"))


def softmax_rule_blend(spark: SparkSession, base_dir: str, scores=RULE_SCORES,
                       temperature: float = 1.0) -> DataFrame:
    """Six rules weighted by a softmax of their past scores, bounded."""
    return weighted_rule_blend(spark, base_dir, softmax(scores, temperature))


def tail_rows(bank: DataFrame, need_variance: bool = False) -> DataFrame:
    """Per forecast row: validity, CVaR, tail variance, variance and the naive signal."""
    ok = F.col("median").isNotNull() & complete_quantiles("tail_quantiles")
    if need_variance:
        ok = ok & F.col("log_variance").isNotNull()
    cvar, tail_var = tail_risk("tail_quantiles")
    return bank.select(
        "series_id", "date_id", "family", "median",
        ok.alias("valid"),
        F.when(ok, cvar).alias("cvar"),
        F.when(ok, tail_var).alias("tail_var"),
        F.when(ok, decode_variance("log_variance")).alias("var"),
        F.when(ok, tail_adjusted_signal("median", cvar)).alias("naive"),
    )


def tail_naive_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position from each family's median and tail CVaR, without optimisation."""
    rows = tail_rows(forecasts(spark, base_dir))
    return rows.select(
        "series_id", "date_id", "family", "valid", "cvar", "tail_var", "var",
        F.col("naive").alias("signal"),
    )


def family_positions(terms: DataFrame) -> DataFrame:
    """Weighted family terms per (series, date); a missing family row counts as 1.

    Every forecast row yields a term (1 when invalid), so pivoting the terms
    covers every (series, date) of the bank without a join.
    """
    j = terms.groupBy("series_id", "date_id").agg(
        *[F.max(F.when(F.col("family") == fam, F.col("term"))).alias(f"term_{fam}") for fam in FAMILY_WEIGHTS]
    )
    filled = {f"term_{fam}": F.coalesce(F.col(f"term_{fam}"), F.lit(1.0)) for fam in FAMILY_WEIGHTS}
    j = j.withColumns(filled)
    total = sum(F.lit(w) * F.col(f"term_{fam}") for fam, w in FAMILY_WEIGHTS.items())
    return j.select("series_id", "date_id", *filled, clip(total).alias("position"))


def tail_risk_positions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One bounded position per series and date from the three families' quantile forecasts.

    Per family, valid rows are sized by the utility-maximising position anchored
    on that family's last two outputs (a sequential recurrence per series and
    family, replayed with applyInPandas), blended 0.9 / 0.1 with the naive
    signal, then the families are weighted and bounded. Writes the positions.
    """
    out = out_dir or output_dir(spark, "tail_risk_positions", base_dir)
    bank = forecasts(spark, base_dir)
    positions = family_positions(turnover_terms(tail_rows(bank, need_variance=True)))
    positions.write.mode("overwrite").parquet(f"{out}/positions")
    return spark.read.parquet(f"{out}/positions")


def forecast_error_by_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared and absolute error of each family's median against realised returns.

    The realised return of day d is the lagged return delivered with the
    series' serving row of day d + 1.
    """
    realised = backfill_labels(serving(spark, base_dir)).select(
        "series_id", "date_id", F.col(schema.RETURN).alias("y")
    )
    bank = forecasts(spark, base_dir).select("series_id", "date_id", "family", "median")
    j = bank.join(realised, ["series_id", "date_id"]).where(
        F.col("median").isNotNull() & F.col("y").isNotNull()
    )
    err = F.col("median") - F.col("y")
    return j.groupBy("family").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    )



# ---------------------------------------------------------------- rule searches


def realised_forecasts(spark: SparkSession, base_dir: str, family: str = "alpha") -> DataFrame:
    """The family's forecast f and the realised return r of each bank day.

    Bank days follow each series' history, so their returns come from the
    serving feed: the lagged return delivered with the next served day.
    """
    f = family_forecast(spark, base_dir, family)
    realised = backfill_labels(serving(spark, base_dir)).select(
        "series_id", "date_id", F.col(schema.RETURN).alias("r")
    )
    return f.join(realised, ["series_id", "date_id"]).where(F.col("f").isNotNull() & F.col("r").isNotNull())


#: Levels and threshold of the second and third exposure rule before tuning.
UNTUNED_THRESHOLDS = (0.80007, 0.60013, 9.437e-5)


def threshold_candidates(trials: int, seed: int) -> list[dict[str, float]]:
    """Seeded levels (0.1 - 1.5) of the two threshold rules and the second rule's threshold (0 - 0.005)."""
    rnd = random.Random(seed)
    drawn = [(rnd.uniform(0.1, 1.5), rnd.uniform(0.1, 1.5), rnd.uniform(0.0, 0.005)) for _ in range(trials)]
    return [dict(zip(("level_4", "level_5", "tau"), values, strict=True)) for values in [UNTUNED_THRESHOLDS, *drawn]]


def weight_candidates(trials: int, seed: int) -> list[dict[str, float]]:
    """Seeded weights of the six rules, at least 0 and adding up to 1."""
    rnd = random.Random(seed)
    drawn = [[rnd.uniform(0.0, 5.0) for _ in range(6)] for _ in range(trials)]
    return [{f"w{rule + 1}": value / sum(raw) for rule, value in enumerate(raw)} for raw in drawn]


def threshold_rules(f, level_4, level_5, tau) -> tuple[Column, Column]:
    """The first level on any positive forecast, the second only above the threshold."""
    f = F.col(f)
    return F.when(f > 0, level_4).otherwise(F.lit(0.0)), F.when(f > tau, level_5).otherwise(F.lit(0.0))


def candidate_errors(rows: DataFrame, candidates: list[dict[str, float]], position) -> DataFrame:
    """Mean squared error of every candidate's position against the return, its place in the list and the rows used.

    ``rows`` holds forecasts ``f`` and returns ``r``; ``position`` maps the
    candidate's column name to a position. Candidates are expanded inside the
    scan and folded into partial sums, so the expanded rows are never shuffled.
    """
    listed = json.dumps([{"place": place, **one} for place, one in enumerate(candidates)])
    kind = ", ".join(f"{name}: double" for name in candidates[0])
    array = F.from_json(F.lit(listed), f"array<struct<place: int, {kind}>>")
    expanded = rows.where("f is not null and r is not null").select("f", "r", F.explode(array).alias("c"))
    errors = expanded.groupBy("c").agg(
        F.avg(F.pow(position("c") - F.col("r"), 2)).alias("mse"), F.count(F.lit(1)).alias("n_rows")
    )
    return errors.select("c.*", "mse", "n_rows")


def best_candidate(rows: DataFrame, candidates: list[dict[str, float]], position) -> DataFrame:
    """The candidate of :func:`candidate_errors` with the least error."""
    return candidate_errors(rows, candidates, position).orderBy("mse", "place").limit(1).drop("place")


def threshold_position(c: str) -> Column:
    """Mean of both threshold rules under the candidate in column ``c``."""
    first, second = threshold_rules("f", F.col(f"{c}.level_4"), F.col(f"{c}.level_5"), F.col(f"{c}.tau"))
    return (first + second) / 2


def best_thresholds(rows: DataFrame, trials: int = 30, seed: int = 42) -> DataFrame:
    """The two exposure levels and the threshold whose mean position errs least."""
    return best_candidate(rows, threshold_candidates(trials, seed), threshold_position)


def best_weights(rows: DataFrame, rules: list[Column], trials: int = 30, seed: int = 42) -> DataFrame:
    """The weights of six exposure rules whose blended position errs least."""
    return best_candidate(
        rows,
        weight_candidates(trials, seed),
        lambda c: sum(F.col(f"{c}.w{place + 1}") * rule for place, rule in enumerate(rules)),
    )


def tune_rule_thresholds(spark: SparkSession, base_dir: str, trials: int = 30, seed: int = 42) -> DataFrame:
    """Search the levels and the threshold of two exposure rules; one row with the best, never worse than untuned."""
    return best_thresholds(realised_forecasts(spark, base_dir), trials, seed)


def tune_blend_weights(spark: SparkSession, base_dir: str, trials: int = 30, seed: int = 42) -> DataFrame:
    """Search six rule weights that add up to 1; one row with the best."""
    return best_weights(realised_forecasts(spark, base_dir), rule_columns("f"), trials, seed)
