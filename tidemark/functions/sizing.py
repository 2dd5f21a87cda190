"""Column rules that turn forecasts and risk estimates into positions.

A position is the share of capital in the market: 0 is all cash, 1 fully
invested, 2 doubled on credit. Every rule here is a pure Column -> Column
expression, so it runs inside whole-stage codegen next to the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import bound_position, clip, col, lit

# ---------------------------------------------------------------- simple maps


def linear_signal(f, mult: float = 400.0, offset: float = 1.0) -> Column:
    """clip(f * mult + offset, 0, 2); null stays null."""
    return clip(col(f) * F.lit(mult) + F.lit(offset))


def threshold_exposure(f, level: float, tau: float = 0.0) -> Column:
    """``level`` when f is strictly above tau, else 0; null stays null."""
    f = col(f)
    return F.when(f.isNull(), F.lit(None).cast("double")).when(
        f > F.lit(tau), F.lit(float(level))
    ).otherwise(F.lit(0.0))


def low_volatility_position(v, slope: float = 45.0, pivot: float = 0.006) -> Column:
    """clip(1 + slope (pivot - v), 0, 2): lean in when recent volatility is low."""
    return clip(F.lit(1.0) + F.lit(slope) * (F.lit(pivot) - col(v)))


def volatility_target(f, vol, target: float = 0.005, gain: float = 50.0,
                      floor: float = 1e-5, fallback_vol: float = 0.005) -> Column:
    """Unclipped 1 + gain * target * f / v^2, with v = fallback when vol is missing or tiny."""
    vol = col(vol)
    v = F.when(vol.isNull() | (vol <= F.lit(floor)), F.lit(fallback_vol)).otherwise(vol)
    return F.lit(1.0) + F.lit(gain * target) * col(f) / (v * v)


def rsi_damping(p, rsi, hi: float = 75.0, lo: float = 25.0) -> Column:
    """Halve the distance from 1 when RSI is stretched in the position's direction."""
    p, rsi = col(p), col(rsi)
    stretched = ((rsi > F.lit(hi)) & (p > 1)) | ((rsi < F.lit(lo)) & (p < 1))
    return F.when(stretched, F.lit(1.0) + (p - F.lit(1.0)) / F.lit(2.0)).otherwise(p)


def crash_guard(p, momentum, limit: float = -0.01, to: float = 1.0) -> Column:
    """Cut a leveraged position to ``to`` when recent momentum falls below ``limit``."""
    p = col(p)
    return F.when((col(momentum) < F.lit(limit)) & (p > 1), F.lit(to)).otherwise(p)


def regime_limits(p, regime, stress, flash_ratio=None) -> Column:
    """Regime caps applied in order: BEAR trims leverage, BULL adds 5 %, DEFENSIVE caps at 1.5."""
    p, regime, stress = col(p), col(regime), col(stress)
    bear = F.when(p > 1.6, F.lit(1.5)).otherwise(p)
    bear = F.when(stress > 3, F.least(bear, F.lit(1.2))).otherwise(bear)
    bull = F.when(p > 1, F.least(p * F.lit(1.05), F.lit(2.0))).otherwise(p)
    out = F.when(regime == "BEAR", bear).when(regime == "BULL", bull).otherwise(p)
    if flash_ratio is not None:
        out = F.when(col(flash_ratio) > 1.2, F.least(out, F.lit(1.5))).otherwise(out)
    return out


# ---------------------------------------------------------------- tail risk


def tail_risk(quantiles) -> tuple[Column, Column]:
    """CVaR (mean of the lower-tail quantiles) and tail variance max(mean(q^2) - CVaR^2, 0)."""
    q = col(quantiles)
    n = F.size(q).cast("double")
    total = F.aggregate(q, F.lit(0.0), lambda acc, v: acc + v)
    squares = F.aggregate(q, F.lit(0.0), lambda acc, v: acc + v * v)
    cvar = total / n
    return cvar, F.greatest(squares / n - cvar * cvar, F.lit(0.0))


def complete_quantiles(quantiles, levels: int = 20) -> Column:
    """True when the list holds exactly ``levels`` non-null values."""
    q = col(quantiles)
    return (F.size(q) == levels) & (F.size(F.filter(q, lambda v: v.isNull())) == 0)


def decode_variance(log_variance) -> Column:
    """Forecast variance from the stored log(variance + 1e-6)."""
    return F.greatest(F.exp(col(log_variance)) - F.lit(1e-6), F.lit(0.0))


def tail_adjusted_signal(median, cvar, slope: float = 139.36, tail: float = 0.449) -> Column:
    """clip(slope * median + tail * cvar + 1, 0, 2)."""
    return clip(F.lit(slope) * col(median) + F.lit(tail) * col(cvar) + F.lit(1.0))


# Risk and turnover weights of the utility that sizes a position from a
# quantile forecast: variance, CVaR, tail variance, pull to the anchor,
# leverage above 1.2 and shortfall below 1.
UTILITY_WEIGHTS = {
    "var": 0.1486,
    "cvar": 0.001,
    "tail": 0.2766,
    "anchor": 0.01999,
    "lever": 0.0001,
    "under": 0.00049,
}


def utility_position(mu, var, cvar, tail_var, anchor, weights=None) -> Column:
    """Position in [0, 2] that maximises the concave piecewise-quadratic utility.

    U(w) = mu w - lv var w^2 + lc cvar w - lt tail_var w^2 - lk (w - m)^2
           - l1 max(0, w - 1.2) - l2 max(0, 1 - w)^2

    With A = lv var + lt tail_var + lk, b = mu + lc cvar + 2 lk m, u = b / 2A the
    maximiser is found in closed form per piece, so no search or UDF is needed.
    """
    k = dict(UTILITY_WEIGHTS, **(weights or {}))
    a = F.lit(k["var"]) * col(var) + F.lit(k["tail"]) * col(tail_var) + F.lit(k["anchor"])
    b = col(mu) + F.lit(k["cvar"]) * col(cvar) + F.lit(2.0 * k["anchor"]) * (col(anchor) if isinstance(anchor, str) else lit(anchor))
    u = b / (F.lit(2.0) * a)
    below = F.greatest(F.lit(0.0), (b + F.lit(2.0 * k["under"])) / (F.lit(2.0) * (a + F.lit(k["under"]))))
    above = F.least(F.lit(2.0), F.greatest(F.lit(1.2), (b - F.lit(k["lever"])) / (F.lit(2.0) * a)))
    return F.when(u < 1, below).when(u <= 1.2, u).otherwise(above)


def utility_position_py(mu, var, cvar, tail_var, anchor, weights=None) -> float:
    """Scalar twin of :func:`utility_position` for per-row recurrences."""
    k = dict(UTILITY_WEIGHTS, **(weights or {}))
    a = k["var"] * var + k["tail"] * tail_var + k["anchor"]
    b = mu + k["cvar"] * cvar + 2.0 * k["anchor"] * anchor
    u = b / (2.0 * a)
    if u < 1.0:
        return max(0.0, (b + 2.0 * k["under"]) / (2.0 * (a + k["under"])))
    if u <= 1.2:
        return u
    return min(2.0, max(1.2, (b - k["lever"]) / (2.0 * a)))


# ---------------------------------------------------------------- six rules


# The six exposure rules of the stacked strategy, in order: (kind, parameter, tau).
RULES = (
    ("threshold", 2.0, 0.0),
    ("linear", 400.0, None),
    ("raw", None, None),
    ("threshold", 0.80007, 0.0),
    ("threshold", 0.60013, 9.437e-5),
    ("threshold", 0.09, 0.0),
)

# Fixed blend of the six rules: 0.16 each, 0.2 on the raw forecast.
RULE_WEIGHTS = (0.16, 0.16, 0.2, 0.16, 0.16, 0.16)

# Past scores of the six rules used by the softmax blend.
RULE_SCORES = (10.15, 8.09, 1.65, 10.16, 10.22, 10.24)


def rule_signals(f, levels=None, tau=None) -> list[Column]:
    """Six rule columns from one forecast; ``levels``/``tau`` override the threshold rules."""
    out = []
    for k, (kind, param, t) in enumerate(RULES):
        if kind == "threshold":
            level = (levels or {}).get(k, param)
            out.append(threshold_exposure(f, level, (tau or {}).get(k, t)))
        elif kind == "linear":
            out.append(linear_signal(f, param, 1.0))
        else:
            out.append(col(f).cast("double"))
    return [c.alias(f"rule{k + 1}") for k, c in enumerate(out)]


def softmax(scores, temperature: float = 1.0) -> list[float]:
    top = max(scores)
    e = [math.exp((s - top) / temperature) for s in scores]
    total = sum(e)
    return [v / total for v in e]


def weighted_blend(columns, weights, fallback=1.0) -> Column:
    """Bounded weighted sum of signal columns; a null input gives the fallback."""
    total = None
    for c, w in zip(columns, weights):
        term = col(c) * F.lit(float(w))
        total = term if total is None else total + term
    return bound_position(total, fallback=fallback)


# ---------------------------------------------------------------- blend weights


def regime_weight(regime) -> Column:
    """Linear-model weight by regime: BULL 0.3, BEAR 0.6, SIDEWAYS 0.5, other 0.4."""
    r = col(regime)
    return (
        F.when(r == "BULL", F.lit(0.3))
        .when(r == "BEAR", F.lit(0.6))
        .when(r == "SIDEWAYS", F.lit(0.5))
        .otherwise(F.lit(0.4))
    )


def ratio_weight(ratio, hi: float = 1.3, lo: float | None = 0.8) -> Column:
    """Linear-model weight 0.7 above ``hi``, 0.2 below ``lo``, else (and when null) 0.4."""
    r = col(ratio)
    out = F.when(r > F.lit(hi), F.lit(0.7))
    if lo is not None:
        out = out.when(r < F.lit(lo), F.lit(0.2))
    return out.otherwise(F.lit(0.4))


def shock_weight(z, up: float = 2.0, down: float = -1.0) -> Column:
    """Linear-model weight 0.7 on a volatility shock, 0.2 when calm, else 0.4."""
    z = col(z)
    return F.when(z > F.lit(up), F.lit(0.7)).when(z < F.lit(down), F.lit(0.2)).otherwise(F.lit(0.4))


def regime_label(mom, vol) -> Column:
    """BULL for a strong calm rise, BEAR for a fall or turbulence, else SIDEWAYS."""
    mom, vol = col(mom), col(vol)
    return (
        F.when(mom.isNull() | vol.isNull(), F.lit("SIDEWAYS"))
        .when((mom > 0.003) & (vol < 0.008), F.lit("BULL"))
        .when((mom < -0.003) | (vol > 0.012), F.lit("BEAR"))
        .otherwise(F.lit("SIDEWAYS"))
    )

