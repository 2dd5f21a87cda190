"""Per-group linear models from aggregated Gram matrices.

A least-squares, ridge or lasso fit only needs the sums n, sum x, sum x x^T,
sum x y and sum y^2 of its training rows. Spark computes these per group (series,
fold, block) as one partial + final aggregate; each group's small system is
then solved on the executors with NumPy in ``mapInPandas``. Training rows never
leave Spark and never reach the driver, and expanding-window folds reuse
per-block sums instead of copying rows into every fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.lasso_path import lasso_path


def _pairs(k: int):
    return [(i, j) for i in range(k) for j in range(i, k)]


def gram_aggregates(features: Sequence[str], label: str) -> list[Column]:
    """Sums that define the normal equations of a linear model with intercept."""
    x = [F.col(c) for c in features]
    y = F.col(label)
    out = [F.count(F.lit(1)).cast("double").alias("g_n"), F.sum(y).alias("g_y"), F.sum(y * y).alias("g_yy")]
    out += [F.sum(v).alias(f"g_x{i}") for i, v in enumerate(x)]
    out += [F.sum(v * y).alias(f"g_xy{i}") for i, v in enumerate(x)]
    out += [F.sum(x[i] * x[j]).alias(f"g_xx{i}_{j}") for i, j in _pairs(len(x))]
    return out


def gram_columns(k: int) -> list[str]:
    return (
        ["g_n", "g_y", "g_yy"]
        + [f"g_x{i}" for i in range(k)]
        + [f"g_xy{i}" for i in range(k)]
        + [f"g_xx{i}_{j}" for i, j in _pairs(k)]
    )


def gram_table(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """One row of Gram sums per group."""
    return df.groupBy(*keys).agg(*gram_aggregates(features, label))


def cumulative_grams(blocks: DataFrame, keys: Sequence[str], order: str, k: int) -> DataFrame:
    """Running sums of block Grams in ``order`` (for expanding training windows)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return blocks.select(
        *keys, order, *[F.sum(c).over(w).alias(c) for c in gram_columns(k)]
    )


def system(row, k: int):
    """Augmented normal matrix M = [[n, sx], [sx, Sxx]] and right side [sy, Sxy]."""
    m = np.empty((k + 1, k + 1))
    m[0, 0] = row["g_n"]
    for i in range(k):
        m[0, i + 1] = m[i + 1, 0] = row[f"g_x{i}"]
    for i, j in _pairs(k):
        m[i + 1, j + 1] = m[j + 1, i + 1] = row[f"g_xx{i}_{j}"]
    rhs = np.array([row["g_y"]] + [row[f"g_xy{i}"] for i in range(k)], dtype=float)
    return m, rhs


def full_rank(m: np.ndarray) -> bool:
    """Whether the features of a normal matrix vary and none follows from the others.

    Tested on their correlations: the raw sums of a constant feature differ from
    those of a varying one only by rounding. A feature whose spread is below three
    millionths of its size counts as constant.
    """
    n = m[0, 0]
    if n <= 0 or not np.all(np.isfinite(m)):
        return False
    mean = m[0, 1:] / n
    spread = m[1:, 1:] / n - np.outer(mean, mean)
    variance = np.diag(spread)
    if np.any(variance <= 1e-11 * np.diag(m)[1:] / n):
        return False
    scale = np.sqrt(variance)
    return bool(np.linalg.eigvalsh(spread / np.outer(scale, scale))[0] > 1e-10) if len(scale) else True


def ridge_solution(m: np.ndarray, rhs: np.ndarray, alpha: float):
    """(theta, inverse) for min SSE + alpha |w|^2 with an unpenalised intercept; None if singular."""
    k1 = m.shape[0]
    pen = np.eye(k1) * alpha
    pen[0, 0] = 0.0
    a = m + pen
    if not np.all(np.isfinite(a)) or np.linalg.matrix_rank(a) < k1:
        return None
    inv = np.linalg.inv(a)
    return inv @ rhs, inv


def lasso_solutions(m: np.ndarray, rhs: np.ndarray, alphas: Sequence[float]) -> list[np.ndarray | None]:
    """min SSE / 2n + alpha |w|_1 with an unpenalised intercept, at every alpha.

    Works on the centred Gram matrix, so the cost does not depend on the number
    of rows.
    """
    n = m[0, 0]
    if n <= 0:
        return [None] * len(alphas)
    mean_x = m[0, 1:] / n
    mean_y = rhs[0] / n
    gram = m[1:, 1:] / n - np.outer(mean_x, mean_x)
    found = lasso_path(gram, rhs[1:] / n - mean_x * mean_y, alphas)
    return [np.concatenate([[mean_y - mean_x @ w], w]) for w in found]


def lasso_solution(m: np.ndarray, rhs: np.ndarray, alpha: float) -> np.ndarray | None:
    """:func:`lasso_solutions` at one alpha."""
    return lasso_solutions(m, rhs, [alpha])[0]


def sse(row, theta: np.ndarray, k: int) -> float:
    """Sum of squared residuals of theta on the rows summarised by a Gram row."""
    m, rhs = system(row, k)
    return float(row["g_yy"] - 2.0 * theta @ rhs + theta @ m @ theta)


def solve_groups(grams: DataFrame, keys: Sequence[str], k: int, alphas: Sequence[float],
                 kind: str = "ridge", min_rows: int = 1, per_row: bool = False) -> DataFrame:
    """Coefficients per group and penalty: (keys..., alpha, n_rows, intercept, w0..w{k-1}, train_sse).

    ``kind`` is "ols" (alpha ignored, rank-deficient designs give nulls),
    "ridge" or "lasso". Groups with fewer than ``min_rows`` rows give no output.
    ``per_row`` makes a ridge penalty alpha * n for a group of n rows (the
    batch optimum of per-row weight decay alpha).
    """
    key_types = {f.name: f.dataType.simpleString() for f in grams.schema.fields if f.name in keys}
    out_schema = ", ".join(
        [f"{c} {key_types[c]}" for c in keys]
        + ["alpha double", "n_rows long", "intercept double"]
        + [f"w{i} double" for i in range(k)]
        + ["train_sse double"]
    )
    alphas = [0.0] if kind == "ols" else [float(a) for a in alphas]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for _, row in pdf.iterrows():
                if row["g_n"] < min_rows:
                    continue
                m, rhs = system(row, k)
                lassos = lasso_solutions(m, rhs, alphas) if kind == "lasso" else ()
                for place, a in enumerate(alphas):
                    if kind == "lasso":
                        theta = lassos[place]
                    elif kind == "ols" and not full_rank(m):
                        theta = None
                    else:
                        sol = ridge_solution(m, rhs, a * row["g_n"] if per_row else a)
                        theta = None if sol is None else sol[0]
                    base = [row[c] for c in keys] + [a, int(row["g_n"])]
                    if theta is None:
                        rows.append(base + [None] * (k + 2))
                    else:
                        rows.append(base + list(map(float, theta)) + [sse(row, theta, k)])
            cols = list(keys) + ["alpha", "n_rows", "intercept"] + [f"w{i}" for i in range(k)] + ["train_sse"]
            yield pd.DataFrame(rows, columns=cols)

    return grams.mapInPandas(solve, out_schema)


def ridge_inverses(grams: DataFrame, keys: Sequence[str], k: int, alphas: Sequence[float],
                   min_rows: int = 1) -> DataFrame:
    """Per group: for every alpha, the coefficients and the inverse of the penalised normal matrix.

    Packed as ``theta`` (alpha -> k+1 values) and ``inverse`` (alpha -> (k+1)^2
    values, row-major) arrays in one row per group, so a single join on the
    group key brings every penalty to the rows.
    """
    key_types = {f.name: f.dataType.simpleString() for f in grams.schema.fields if f.name in keys}
    out_schema = ", ".join(
        [f"{c} {key_types[c]}" for c in keys]
        + ["n_rows long", "theta array<array<double>>", "inverse array<array<double>>"]
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for _, row in pdf.iterrows():
                if row["g_n"] < min_rows:
                    continue
                m, rhs = system(row, k)
                thetas, invs = [], []
                for a in alphas:
                    sol = ridge_solution(m, rhs, float(a))
                    thetas.append(None if sol is None else [float(v) for v in sol[0]])
                    invs.append(None if sol is None else [float(v) for v in sol[1].ravel()])
                rows.append([row[c] for c in keys] + [int(row["g_n"]), thetas, invs])
            yield pd.DataFrame(rows, columns=list(keys) + ["n_rows", "theta", "inverse"])

    return grams.mapInPandas(solve, out_schema)


def linear_forecast(features: Sequence[str], prefix: str = "w", intercept: str = "intercept") -> Column:
    """b + sum w_i x_i from coefficient columns joined to the rows."""
    total = F.col(intercept)
    for i, c in enumerate(features):
        total = total + F.col(f"{prefix}{i}") * F.col(c)
    return total


def expanding_penalty_search(rows: DataFrame, keys: Sequence[str], features: Sequence[str], label: str,
                             alphas: Sequence[float], kind: str = "ridge", k: int = 5,
                             min_test: int = 10) -> DataFrame:
    """Mean test MSE per group and penalty over k expanding time-series folds.

    ``rows`` must carry ``row_index`` and ``n_rows`` per group (time order).
    Rows are cut into an initial training segment (block 0) and k test blocks of
    m = N div (k + 1) rows; Gram sums are aggregated once per block, fold j
    trains on the running sum of blocks 0 ... j-1 and is scored on block j, so
    neither folds nor penalties copy a row.
    """
    nf = len(features)
    m = F.floor(F.col("n_rows") / (k + 1))
    start = F.col("n_rows") - F.lit(k) * m
    block = F.when(F.col("row_index") < start, F.lit(0)).otherwise(F.floor((F.col("row_index") - start) / m) + 1)
    staged = rows.where(m >= min_test).withColumn("block", block.cast("int"))
    blocks = gram_table(staged, [*keys, "block"], features, label)
    train = cumulative_grams(blocks, keys, "block", nf)
    gcols = gram_columns(nf)
    train = train.select(*keys, (F.col("block") + 1).alias("block"), *[F.col(c).alias(f"t_{c}") for c in gcols])
    paired = blocks.join(train, [*keys, "block"]).where(F.col("block").between(1, k))
    key_types = {f.name: f.dataType.simpleString() for f in rows.schema.fields if f.name in keys}
    schema = ", ".join([f"{c} {key_types[c]}" for c in keys] + ["fold int", "alpha double", "mse double"])
    alphas = [float(a) for a in alphas]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                tr = {c: row[f"t_{c}"] for c in gcols}
                te = {c: row[c] for c in gcols}
                mtr, rhs = system(tr, nf)
                lassos = lasso_solutions(mtr, rhs, alphas) if kind == "lasso" else ()
                for place, a in enumerate(alphas):
                    if kind == "lasso":
                        theta = lassos[place]
                    else:
                        sol = ridge_solution(mtr, rhs, a)
                        theta = None if sol is None else sol[0]
                    mse = None if theta is None else sse(te, theta, nf) / te["g_n"]
                    out.append((*[row[c] for c in keys], int(row["block"]), a, mse))
            yield pd.DataFrame(out, columns=[*keys, "fold", "alpha", "mse"])

    per_fold = paired.mapInPandas(score, schema)
    return per_fold.groupBy(*keys, "alpha").agg(F.avg("mse").alias("mean_mse"))
