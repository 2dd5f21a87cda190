"""Searches for the settings of position rules, measured on what the served days brought."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import clip
from tidemark.functions.sizing import RULE_WEIGHTS, complete_quantiles, decode_variance, rule_signals, weighted_blend
from tidemark.operators.recurrences import turnover_terms_by_setting
from tidemark.operators.scoring import adjusted_sharpe
from tidemark.plans.forecasts import FAMILY_WEIGHTS, candidate_errors, realised_forecasts, threshold_candidates, threshold_position
from tidemark.plans.monitoring import DAY, realised_days
from tidemark.session import output_dir
from tidemark.sources.tables import family_forecast, forecasts


def _shares(draw: random.Random, names: Sequence[str], evenness: float) -> dict[str, float]:
    """Random weights that add up to 1; a low evenness puts most of it on a few."""
    raw = [draw.gammavariate(evenness, 1.0) + 1e-12 for _ in names]
    return {name: value / sum(raw) for name, value in zip(names, raw, strict=True)}


def _least_error(rows: DataFrame, candidates: list[dict[str, float]], position, folder: str) -> dict[str, float]:
    """The candidate with the least error; the first if no row has a return. Writes all candidates' errors."""
    candidate_errors(rows, candidates, position).write.mode("overwrite").parquet(folder)
    best = rows.sparkSession.read.parquet(folder).orderBy("mse", "place").first()
    return candidates[best["place"] if best else 0]


def tuned_rule_positions(spark: SparkSession, base_dir: str, trials: int = 200, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Positions of the six blended exposure rules, with levels and weights tuned on the served days.

    First the two exposure levels and their threshold are chosen, then the six
    weights on the tuned rules. The untuned settings take part in both
    searches, so neither error can exceed theirs. Writes every candidate's error.
    """
    out = out_dir or output_dir(spark, "tuned_rule_positions", base_dir)
    rows = realised_forecasts(spark, base_dir).select("f", "r").checkpoint()
    tuned = _least_error(rows, threshold_candidates(trials, seed), threshold_position, f"{out}/levels")
    rules = rule_signals("f", {3: tuned["level_4"], 4: tuned["level_5"]}, {4: tuned["tau"]})
    names, draw = [f"w{place}" for place in range(1, 7)], random.Random(seed)
    candidates = [dict(zip(names, RULE_WEIGHTS, strict=True)), *(_shares(draw, names, 0.3) for _ in range(trials))]

    def blend(c: str) -> Column:
        return sum((F.col(f"{c}.{name}") * rule for name, rule in zip(names, rules, strict=True)), F.lit(0.0))

    weights = list(_least_error(rows, candidates, blend, f"{out}/weights").values())
    served = family_forecast(spark, base_dir).select(*DAY, F.col("f").alias("forecast"), *rules)
    return served.select(
        *DAY, "forecast", *[F.lit(tuned[name]).alias(name) for name in ("level_4", "level_5", "tau")],
        F.array(*map(F.lit, weights)).alias("weights"), weighted_blend([f"rule{place}" for place in range(1, 7)], weights).alias("position"),
    )


#: Settings of the tail-risk rule before tuning.
TAIL_SETTINGS = {
    "w_var": 0.1486, "w_tail": 0.2766, "w_cvar": 0.001, "w_turnover": 0.01999, "n_levels": 20, "n_anchor": 2, "w_naive": 0.1,
    **{f"w_{family}": weight for family, weight in FAMILY_WEIGHTS.items()},
}


def tail_setting_candidates(trials: int, seed: int) -> list[dict[str, float]]:
    """The untuned settings, then random ones: penalties from a fifth to five times theirs."""
    draw = random.Random(seed)
    found = [TAIL_SETTINGS]
    for _ in range(trials):
        penalties = {name: TAIL_SETTINGS[name] * 5 ** draw.uniform(-1, 1) for name in ("w_var", "w_tail", "w_cvar", "w_turnover")}
        depth = {"n_levels": draw.randint(3, 20), "n_anchor": draw.randint(1, 10), "w_naive": draw.uniform(0, 0.6)}
        found.append(penalties | depth | _shares(draw, [f"w_{family}" for family in FAMILY_WEIGHTS], 1.0))
    return found


def tail_setting_positions(spark: SparkSession, base_dir: str, candidates: list[dict[str, float]]) -> DataFrame:
    """Per bank day, the position under every candidate, in the order of ``candidates``."""
    ok = F.col("median").isNotNull() & F.col("log_variance").isNotNull() & complete_quantiles("tail_quantiles")
    bank = forecasts(spark, base_dir).select(*DAY, "family", "median", "tail_quantiles", decode_variance("log_variance").alias("var"), ok.alias("valid"))
    terms = turnover_terms_by_setting(bank, pd.DataFrame(candidates))
    terms = terms.groupBy(*DAY).agg(*[F.first(F.when(F.col("family") == family, F.col("terms")), True).alias(family) for family in FAMILY_WEIGHTS])
    return terms.select(*DAY, F.array(*[
        clip(sum(F.lit(one[f"w_{family}"]) * F.coalesce(F.col(family)[place], F.lit(1.0)) for family in FAMILY_WEIGHTS))
        for place, one in enumerate(candidates)
    ]).alias("positions"))


def tune_tail_risk_settings(spark: SparkSession, base_dir: str, trials: int = 40, seed: int = 42, block: int = 125,
                            out_dir: str | None = None) -> DataFrame:
    """Settings of the tail-risk rule with their objective on the served days, and the best of them.

    The objective is the mean score over blocks of ``block`` days of a series, less
    half its variance (0.01 at least), so steady settings win. Days without a
    position count as fully invested. Writes every block's score per candidate.
    """
    out = out_dir or output_dir(spark, "tune_tail_risk_settings", base_dir)
    candidates = tail_setting_candidates(trials, seed)
    place = F.row_number().over(Window.partitionBy("series_id").orderBy("date_id")) - 1
    days = realised_days(spark, base_dir).withColumn("block", F.floor(place / block))
    days = days.join(tail_setting_positions(spark, base_dir, candidates), DAY, "left")
    neutral = F.array_repeat(F.lit(1.0), len(candidates))
    days = days.select("series_id", "block", *schema.LABELS[:2], F.posexplode(F.coalesce("positions", neutral)).alias("candidate", "position"))
    scores = adjusted_sharpe(days, ["candidate", "series_id", "block"])
    scores.select("candidate", "series_id", "block", F.col("_n").alias("n_rows"), "score").write.mode("overwrite").parquet(f"{out}/blocks")
    objective = F.avg("score") - 0.5 * F.greatest(F.var_pop("score"), F.lit(0.01))
    measured = spark.read.parquet(f"{out}/blocks").groupBy("candidate").agg(objective.alias("objective"))
    settings = spark.createDataFrame(pd.DataFrame(candidates).rename_axis("candidate").reset_index().astype({"candidate": "int32", "n_levels": "int32", "n_anchor": "int32"}))
    found = settings.join(measured, "candidate", "left")
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("objective"), "candidate")) == 1
    return found.withColumn("best", best)
