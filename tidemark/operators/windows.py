"""Per-series window operators: lags, rolling statistics, EMAs and indicators.

Frames always count rows of a series in date order (``rowsBetween``), never
calendar days. A rolling statistic is null until its frame holds ``n`` non-null
values, as a pandas ``rolling(n)`` would be.

All operators are DataFrame -> DataFrame and run as Spark window expressions on
the JVM. Operators that share a window spec land in one Window operator, and all
of them cluster by the series key, so the input's hash partitioning by series is
reused instead of shuffling again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.numeric import col, div

UNBOUNDED = Window.unboundedPreceding


def frame(n: int, keys=schema.KEYS, t=schema.TIME, end: int = 0):
    """The current row and the n-1 rows before it (shifted by ``end``)."""
    return Window.partitionBy(*keys).orderBy(t).rowsBetween(end - (n - 1), end)


def ordered(keys=schema.KEYS, t=schema.TIME):
    return Window.partitionBy(*keys).orderBy(t)


def lagged(c, k: int = 1, keys=schema.KEYS, t=schema.TIME) -> Column:
    """Value k rows earlier in the series; null when there is none."""
    return F.lag(col(c), k).over(ordered(keys, t))


def rolling(c, n: int, fn, keys=schema.KEYS, t=schema.TIME, min_count: int | None = None) -> Column:
    """``fn`` over the last n rows, null until the frame holds ``min_count`` (n) values."""
    w = frame(n, keys, t)
    need = n if min_count is None else min_count
    return F.when(F.count(col(c)).over(w) >= need, fn(col(c)).over(w))


def rolling_mean(c, n, **kw) -> Column:
    return rolling(c, n, F.avg, **kw)


def rolling_std(c, n, **kw) -> Column:
    """Sample standard deviation over the last n rows."""
    return rolling(c, n, F.stddev_samp, **kw)


def lag_features(df, cols=(schema.RETURN, schema.RATE), lags=(1, 2, 3, 5, 10, 22),
                 names=None, keys=schema.KEYS, t=schema.TIME) -> DataFrame:
    """Add ``lag_<name>_<k>`` for every column and lag."""
    names = names or {c: c for c in cols}
    return df.withColumns(
        {f"lag_{names[c]}_{k}": lagged(c, k, keys, t) for c in cols for k in lags}
    )


def first_difference(c, keys=schema.KEYS, t=schema.TIME) -> Column:
    return col(c) - lagged(c, 1, keys, t)


# ---------------------------------------------------------------- EMA


def _ema_block(decay: float) -> int:
    """Rows per block so that decay^-(block-1) stays far inside double range."""
    return max(1, min(1 << 30, int(600.0 / -math.log(decay))))


def decayed_sums(df: DataFrame, values: dict, decay, step: str,
                 keys=schema.KEYS, t=schema.TIME) -> DataFrame:
    """Add y_t = sum over earlier-or-current rows k of z_k decay^(step_t - step_k), per column.

    ``values`` maps output names to the weighted inputs z (null counts as 0);
    ``decay`` is one factor for all outputs or a dict of factors per output;
    ``step`` is a non-decreasing integer column (the decay exponent), null on
    rows the sums should skip.

    The recurrence is solved in closed form, without a Python UDF. Steps are
    cut into blocks small enough that decay^-(offset) cannot overflow; inside a
    block a running sum of z decay^-(offset) gives the local part, and the
    previous block's last value, decayed, carries the history. Older blocks
    weigh decay^block < 1e-260 and vanish in double precision. All columns
    share the block spec, so any number of sums costs the same two windows,
    O(1) work per row.
    """
    decays = decay if isinstance(decay, dict) else {name: decay for name in values}
    block = min(_ema_block(d) for d in decays.values())
    tmp = "__ds"
    step_c = F.col(step)
    staged = df.withColumns({f"{tmp}_blk": F.floor(step_c / block), f"{tmp}_off": step_c % block})
    blk, off = F.col(f"{tmp}_blk"), F.col(f"{tmp}_off")
    w = ordered(keys, t)
    in_block = Window.partitionBy(*keys, f"{tmp}_blk").orderBy(t).rowsBetween(UNBOUNDED, 0)
    staged = staged.withColumns(
        {
            f"{tmp}_loc_{name}": F.pow(F.lit(decays[name]), off)
            * F.sum(
                F.when(step_c.isNotNull(), F.coalesce(z, F.lit(0.0)) * F.pow(F.lit(decays[name]), -off))
            ).over(in_block)
            for name, z in values.items()
        }
    )
    last_in_block = F.lead(blk).over(w) > blk
    staged = staged.withColumn(f"{tmp}_isend", last_in_block)
    before = w.rowsBetween(UNBOUNDED, -1)
    prev_blk = F.last(F.when(F.col(f"{tmp}_isend"), blk), True).over(before)
    carried = {}
    for name in values:
        loc = F.col(f"{tmp}_loc_{name}")
        carry = F.last(F.when(F.col(f"{tmp}_isend"), loc), True).over(before)
        carried[name] = F.when(
            step_c.isNotNull(),
            loc + F.when(prev_blk == blk - 1, carry * F.pow(F.lit(decays[name]), off + 1)).otherwise(F.lit(0.0)),
        )
    out = staged.withColumns(carried)
    return out.drop(f"{tmp}_blk", f"{tmp}_off", f"{tmp}_isend", *[f"{tmp}_loc_{n}" for n in values])


def ema(df: DataFrame, source: str, out, alpha=None, nulls: str = "zero",
        keys=schema.KEYS, t=schema.TIME) -> DataFrame:
    """Exponential moving average y = alpha x + (1 - alpha) y_prev, seeded by the first non-null x.

    ``nulls="zero"``: after the seed a null x counts as 0 (the average still decays);
    ``nulls="hold"``: a null x leaves the average unchanged.
    Rows before the seed are null. With d = 1 - alpha and weighted inputs
    z (x on the seed row, alpha x after), y_t = sum_k z_k d^(t-k), computed by
    :func:`decayed_sums` without any Python code. ``out`` may be a dict of
    output name -> alpha: averages of the same input then share one pass.
    """
    rates = dict(out) if isinstance(out, dict) else {out: alpha}
    if not all(0.0 < a <= 1.0 for a in rates.values()):
        raise ValueError("alpha must lie in (0, 1]")
    out = "_".join(rates)
    x = F.col(source)
    w = ordered(keys, t)
    running = w.rowsBetween(UNBOUNDED, 0)
    seen = F.count(x).over(running)
    tmp = f"__{out}"
    if nulls == "zero":
        df = df.withColumn(f"{tmp}_rn", F.row_number().over(w))
        rn = F.col(f"{tmp}_rn")
        step = rn - F.min(F.when(x.isNotNull(), rn)).over(running)
    elif nulls == "hold":
        step = seen - 1
    else:
        raise ValueError("nulls must be 'zero' or 'hold'")
    staged = df.withColumn(f"{tmp}_step", F.when(seen > 0, step))
    if nulls == "zero":
        staged = staged.drop(f"{tmp}_rn")
    step_c = F.col(f"{tmp}_step")
    seed = (step_c == 0) & x.isNotNull()
    memoryless = {name for name, a in rates.items() if a == 1.0}
    if memoryless:
        # No memory: y is x itself (zero mode) or the last value seen (hold mode).
        value = F.coalesce(x, F.lit(0.0)) if nulls == "zero" else F.last(x, True).over(running)
        staged = staged.withColumns({name: F.when(step_c.isNotNull(), value) for name in memoryless})
    rest = {name: a for name, a in rates.items() if name not in memoryless}
    if rest:
        zs = {name: F.when(seed, x).otherwise(F.lit(a) * x) for name, a in rest.items()}
        staged = decayed_sums(staged, zs, {name: 1.0 - a for name, a in rest.items()}, f"{tmp}_step", keys, t)
    return staged.drop(f"{tmp}_step")


def carry(df: DataFrame, columns: Iterable[str], build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of ``build`` on ``df``, which sees ``columns`` as one value.

    Chains of windows copy every column of a row at each step. One value is copied
    as a whole, and the code that Spark generates for a step stays small; with
    tens of columns the executors can take longer to compile it than to run it.
    ``build`` keeps the value and may drop rows and add columns.
    """
    carried = [name for name in df.columns if name in set(columns)]
    packed = df.select(*[name for name in df.columns if name not in carried], F.struct(*carried).alias("__carried"))
    found = build(packed)
    kept = [F.col("__carried")[name].alias(name) if name in carried else F.col(name) for name in df.columns if name in carried or name in found.columns]
    return found.select(*kept, *[name for name in found.columns if name not in df.columns and name != "__carried"])


def span_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def com_alpha(com: float) -> float:
    return 1.0 / (1.0 + com)


# ---------------------------------------------------------------- indicators


def rsi(x, n: int = 14, keys=schema.KEYS, t=schema.TIME) -> Column:
    """Relative strength index from simple means of gains and losses over n rows.

    d = x - previous x with a missing difference counted as 0; null for the
    first n-1 rows of a series; a flat series gives 0.
    """
    d = F.coalesce(col(x) - F.lag(col(x)).over(ordered(keys, t)), F.lit(0.0))
    w = frame(n, keys, t)
    gain = F.avg(F.greatest(d, F.lit(0.0))).over(w)
    loss = F.avg(F.greatest(-d, F.lit(0.0))).over(w)
    value = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / (loss + F.lit(1e-10)))
    return F.when(F.row_number().over(ordered(keys, t)) >= n, value)


def bollinger(df: DataFrame, x: str, n: int = 20, k: float = 2.0,
              keys=schema.KEYS, t=schema.TIME, bands: bool = False) -> DataFrame:
    """Bollinger band width and position of x within the band; ``bands`` adds its two edges."""
    m = rolling_mean(x, n, keys=keys, t=t)
    sd = rolling_std(x, n, keys=keys, t=t)
    df = df.withColumns({"_bb_m": m, "_bb_sd": sd})
    up = F.col("_bb_m") + F.lit(k) * F.col("_bb_sd")
    lo = F.col("_bb_m") - F.lit(k) * F.col("_bb_sd")
    edges = {"bb_upper": up, "bb_lower": lo} if bands else {}
    return df.withColumns(
        edges | {
            "bb_width": div(up - lo, F.col("_bb_m") + F.lit(1e-10)),
            "bb_pos": div(F.col(x) - lo, up - lo + F.lit(1e-10)),
        }
    ).drop("_bb_m", "_bb_sd")


def kdj(df: DataFrame, n: int = 9, keys=schema.KEYS, t=schema.TIME) -> DataFrame:
    """Stochastic K, D and J lines from high, low and close bars."""
    w = frame(n, keys, t)
    lo, hi = F.min("low").over(w), F.max("high").over(w)
    df = df.withColumn("rsv", div(F.lit(100.0) * (F.col("close") - lo), hi - lo + F.lit(1e-10)))
    df = ema(df, "rsv", "k", com_alpha(2.0), nulls="hold", keys=keys, t=t)
    df = ema(df, "k", "d", com_alpha(2.0), nulls="hold", keys=keys, t=t)
    return df.withColumn("j", F.lit(3.0) * F.col("k") - F.lit(2.0) * F.col("d"))


def zscore(x, mean, sd, eps: float = 1e-8) -> Column:
    return div(col(x) - col(mean), col(sd) + F.lit(eps))
