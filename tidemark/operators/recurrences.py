"""Path-dependent recurrences that no closed form or window expression covers.

The turnover-anchored position is non-linear in its state, so it runs per
(series, family) with ``applyInPandas``: each group is the series' served days
(bounded by the fixed trading calendar) replayed in date order inside a task.
The online linear model's step is an affine map of its state, so its replay is
split into blocks of days that are summarised, chained and replayed in
parallel; no group holds more than one block of a series. Only the few columns
a recurrence needs are shipped through Arrow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sizing import utility_position_py

ANCHOR_START = 0.4
UTILITY_SHARE = 0.9


def turnover_step(state: tuple[float, float], mu, var, cvar, tail_var, naive):
    """One valid forecast row: utility position anchored on the last two outputs.

    Returns the row's blended term and the new state (last output, one before).
    """
    last, before = state
    w = utility_position_py(mu, var, cvar, tail_var, (last + before) / 2.0)
    term = UTILITY_SHARE * w + (1.0 - UTILITY_SHARE) * naive
    return term, (w, last)


def _turnover_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date_id", kind="stable")
    state = (ANCHOR_START, ANCHOR_START)
    terms = np.ones(len(pdf))
    cols = [pdf[c].to_numpy() for c in ("valid", "median", "var", "cvar", "tail_var", "naive")]
    for k, (ok, mu, var, cvar, tv, naive) in enumerate(zip(*cols)):
        if ok:
            terms[k], state = turnover_step(state, mu, var, cvar, tv, naive)
    return pd.DataFrame(
        {
            "series_id": pdf["series_id"].to_numpy(),
            "date_id": pdf["date_id"].to_numpy(),
            "family": pdf["family"].to_numpy(),
            "term": terms,
        }
    )


def turnover_terms(rows: DataFrame) -> DataFrame:
    """Blend term per (series, date, family) from the anchored utility recurrence.

    ``rows`` needs series_id, date_id, family, valid, median, var, cvar,
    tail_var and naive. Invalid rows give term 1 and leave the anchor alone.
    """
    slim = rows.select(
        "series_id", "date_id", "family",
        F.coalesce("valid", F.lit(False)).alias("valid"),
        "median", "var", "cvar", "tail_var", "naive",
    )
    return slim.groupBy("series_id", "family").applyInPandas(
        _turnover_group, "series_id long, date_id long, family string, term double"
    )


def turnover_terms_by_setting(rows: DataFrame, settings: pd.DataFrame) -> DataFrame:
    """Like :func:`turnover_terms`, under many settings at once: ``terms`` has one value per row of ``settings``.

    ``rows`` needs series_id, date_id, family, valid, median, var and
    tail_quantiles. ``settings`` has the penalties ``w_var``, ``w_tail``,
    ``w_cvar`` and ``w_turnover``, the number of quantiles ``n_levels`` and of past
    outputs ``n_anchor`` to use, and the share ``w_naive`` of the naive signal.
    """
    one = {name: settings[name].to_numpy() for name in settings}
    every, reach = np.arange(len(settings)), int(settings["n_anchor"].max())
    recent = np.arange(reach)[:, None] < one["n_anchor"]

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date_id", kind="stable")
        terms = np.ones((len(pdf), len(settings)))
        past = np.full((reach, len(settings)), ANCHOR_START)
        for place, (valid, median, var, quantiles) in enumerate(zip(*(pdf[c] for c in ("valid", "median", "var", "tail_quantiles")), strict=True)):
            if not valid:
                continue
            levels = np.arange(1, len(quantiles) + 1)
            means = np.cumsum(quantiles) / levels
            squares = np.cumsum(np.square(quantiles)) / levels
            cvar = means[one["n_levels"] - 1]
            tail_var = np.maximum(squares[one["n_levels"] - 1] - cvar**2, 0)
            anchor = (past * recent).sum(0) / one["n_anchor"]
            weights = [dict(var=one["w_var"][c], tail=one["w_tail"][c], cvar=one["w_cvar"][c], anchor=one["w_turnover"][c]) for c in every]
            chosen = np.array([utility_position_py(median, var, cvar[c], tail_var[c], anchor[c], weights[c]) for c in every])
            naive = np.clip(139.36 * median + 0.449 * cvar + 1, 0, 2)
            terms[place] = (1 - one["w_naive"]) * chosen + one["w_naive"] * naive
            past = np.vstack([chosen, past[:-1]])
        return pdf[["series_id", "date_id", "family"]].assign(terms=list(terms))

    slim = rows.select("series_id", "date_id", "family", F.coalesce("valid", F.lit(False)).alias("valid"), "median", "var", "tail_quantiles")
    return slim.groupBy("series_id", "family").applyInPandas(replay, "series_id long, date_id long, family string, terms array<double>")


def online_linear_path(u: np.ndarray, y: np.ndarray, eta: float, alpha: float,
                       w0=None, b0: float = 0.0):
    """Forecast first, then one gradient step on the previous row.

    At row t >= 1: forecast = w.u_t + b; e = w.u_{t-1} + b - y_{t-1};
    w <- (1 - eta alpha) w - eta e u_{t-1}; b <- b - eta e. Row 0 forecasts b.
    The forecast at t so reflects labels up to t - 2. Returns the forecasts and
    the final (w, b), which has not yet stepped on the last row.
    """
    n, k = u.shape
    w = np.zeros(k) if w0 is None else np.asarray(w0, dtype=float).copy()
    b = float(b0)
    out = np.empty(n)
    for t in range(n):
        out[t] = float(u[t] @ w) + b
        if t >= 1:
            e = float(u[t - 1] @ w) + b - y[t - 1]
            w = (1.0 - eta * alpha) * w - eta * e * u[t - 1]
            b = b - eta * e
    return out, w, b


def _step_maps(z: np.ndarray, y: np.ndarray, eta: float, alpha: float) -> np.ndarray:
    """Each row's online step as an augmented affine map of the state s = (w, b).

    With z = (u, 1): e = z.s - y, w <- (1 - eta alpha) w - eta e u,
    b <- b - eta e, so s <- A s + c with A = D - eta z z^T (D shrinks w only)
    and c = eta y z. Row j's map is the (k+2) x (k+2) matrix [[A, c], [0, 1]].
    """
    n, d = z.shape
    maps = np.zeros((n, d + 1, d + 1))
    diag = np.full(d, 1.0 - eta * alpha)
    diag[-1] = 1.0
    maps[:, np.arange(d), np.arange(d)] = diag
    maps[:, :d, :d] -= eta * z[:, :, None] * z[:, None, :]
    maps[:, :d, d] = eta * y[:, None] * z
    maps[:, d, d] = 1.0
    return maps


def _compose(maps: np.ndarray) -> np.ndarray:
    """maps[n-1] @ ... @ maps[0] by pairwise products, vectorised level by level."""
    size = maps.shape[-1]
    if len(maps) == 0:
        return np.eye(size)
    while len(maps) > 1:
        if len(maps) % 2:
            maps = np.concatenate([maps, np.eye(size)[None]])
        maps = maps[1::2] @ maps[0::2]
    return maps[0]


def online_linear_forecasts(rows: DataFrame, features, label: str, eta: float = 0.001,
                            alpha: float = 0.001, keys=("series_id",), t: str = "date_id",
                            block: int = 256) -> DataFrame:
    """Replay the online linear model per key; nulls in features and label count as 0.

    Each row's gradient step is an affine map of the state (w, b), and affine
    maps compose, so a key's rows need not pass through one task. Rows are cut
    into blocks of ``block`` consecutive ``t`` values and the replay runs in
    three parallel passes:

    1. per (key, block): compose the block's steps into one map, and the same
       map without its last row's step (the state a block's first forecast
       uses was last updated before that step);
    2. per key: a prefix over the block maps -- one small row per block --
       gives each block's two starting states;
    3. per (key, block): replay the block from those states.

    A key with any number of rows so spreads over its blocks, and no group ever
    holds more than one block. The forecasts equal the sequential replay up to
    rounding (the composed maps multiply in a different order).
    """
    feats = list(features)
    k1 = len(feats) + 1
    slim = rows.select(
        *keys, t,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feats],
        F.coalesce(F.col(label).cast("double"), F.lit(0.0)).alias("_y"),
    ).withColumn("_blk", F.floor(F.col(t) / F.lit(block)))
    # Stated, not inferred, so the block pass and the replay share one shuffle of the rows.
    not_null = F.col("_blk").isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    slim = slim.where(not_null)
    key_schema = ", ".join([f"{k} long" for k in keys])

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(t, kind="stable")
        z = np.column_stack([pdf[feats].to_numpy(dtype=float), np.ones(len(pdf))])
        maps = _step_maps(z, pdf["_y"].to_numpy(dtype=float), eta, alpha)
        full, but_last = _compose(maps), _compose(maps[:-1])
        out = pdf[[*keys, "_blk"]].iloc[:1].copy()
        out["m"], out["c"] = [full[:k1, :k1].ravel()], [full[:k1, k1]]
        out["m_but"], out["c_but"] = [but_last[:k1, :k1].ravel()], [but_last[:k1, k1]]
        return out

    maps = slim.groupBy(*keys, "_blk").applyInPandas(
        summarize,
        f"{key_schema}, _blk long, m array<double>, c array<double>, m_but array<double>, c_but array<double>",
    )

    def prefix(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_blk", kind="stable")
        cur, prev = np.zeros(k1), np.zeros(k1)
        starts_cur, starts_prev = [], []
        for m, c, m_but, c_but in zip(pdf["m"], pdf["c"], pdf["m_but"], pdf["c_but"]):
            starts_cur.append(cur)
            starts_prev.append(prev)
            prev = np.asarray(m_but).reshape(k1, k1) @ cur + np.asarray(c_but)
            cur = np.asarray(m).reshape(k1, k1) @ cur + np.asarray(c)
        out = pdf[[*keys, "_blk"]].copy()
        out["s_cur"], out["s_prev"] = starts_cur, starts_prev
        return out

    starts = maps.groupBy(*keys).applyInPandas(
        prefix, f"{key_schema}, _blk long, s_cur array<double>, s_prev array<double>"
    )

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(t, kind="stable")
        z = np.column_stack([pdf[feats].to_numpy(dtype=float), np.ones(len(pdf))])
        y = pdf["_y"].to_numpy(dtype=float)
        cur = np.asarray(pdf["s_cur"].iloc[0], dtype=float)
        prev = np.asarray(pdf["s_prev"].iloc[0], dtype=float)
        shrink = np.full(k1, 1.0 - eta * alpha)
        shrink[-1] = 1.0
        out = np.empty(len(pdf))
        for j in range(len(pdf)):
            out[j] = float(z[j] @ prev)
            e = float(z[j] @ cur) - y[j]
            prev, cur = cur, shrink * cur - eta * e * z[j]
        res = pdf[[*keys, t]].copy()
        res["forecast"] = out
        return res

    joined = slim.join(starts, [*keys, "_blk"])
    schema = ", ".join([f"{k} long" for k in keys] + [f"{t} long", "forecast double"])
    return joined.groupBy(*keys, "_blk").applyInPandas(replay, schema)
