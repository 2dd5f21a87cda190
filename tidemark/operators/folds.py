"""Time-ordered splits of each series: holdouts, expanding and walk-forward folds.

Every split here is a column computed from a row's 0-based position ``i`` and
its series length ``N``; no row is copied per fold. Fold tables (bounds per
series and fold) are aggregates over the rows that test in each fold, so they
need no join back to the data and no driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.sources.tables import with_row_index, with_series_length

I, N = "row_index", "n_rows"


def indexed(df: DataFrame, keys=schema.KEYS) -> DataFrame:
    """Add the row position ``row_index`` and the series length ``n_rows``."""
    return with_series_length(with_row_index(df, I, keys), N, keys)


def walk_forward_fold(min_train: int = 1500, test: int = 120, anchor: str = "end") -> Column:
    """Walk-forward fold of a row; null outside every fold.

    Anchored at the series' end, test blocks start at b = N - test k for
    k = 1, 2, ... while b > min_train; fold k - 1 tests rows b ... b + test - 1
    and trains on rows before b. Anchored at the start, fold k tests the
    ``test`` rows from row min_train + test k on; the last fold may be shorter.
    """
    i, n = F.col(I), F.col(N)
    if anchor == "start":
        return F.when(i >= min_train, F.floor((i - min_train) / test).cast("int"))
    if anchor != "end":
        raise ValueError(f"anchor must be 'start' or 'end', not {anchor!r}")
    fold = F.floor((n - 1 - i) / test)
    start = n - F.lit(test) * (fold + 1)
    return F.when(start > min_train, fold.cast("int"))


def expanding_fold(k: int = 5, first: int = 0) -> Column:
    """Expanding-window fold: m = N div (k + 1); the last k blocks of m rows test in turn."""
    i, n = F.col(I), F.col(N)
    m = F.floor(n / (k + 1))
    first_test = n - F.lit(k) * m
    fold = F.floor((i - first_test) / m)
    return F.when((m > 0) & (i >= first_test), (fold + first).cast("int"))


def contiguous_block(k: int = 5) -> Column:
    """Unshuffled block 0 ... k-1; the first N mod k blocks hold one extra row."""
    i, n = F.col(I), F.col(N)
    q = F.floor(n / k)
    r = n % k
    big = r * (q + 1)
    return F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q)).cast("int")


def chronological_part(frac: float = 0.99) -> Column:
    """'train' for the first floor(N frac) rows, else 'holdout'."""
    return F.when(F.col(I) < F.floor(F.col(N) * F.lit(frac)), F.lit("train")).otherwise(F.lit("holdout"))


def random_holdout(df: DataFrame, frac: float = 0.01, seed: int = 42, keys=schema.KEYS,
                   t: str = schema.TIME) -> DataFrame:
    """Mark exactly ceil(N frac) rows per series as holdout, chosen by a seeded hash.

    Membership depends only on the seed, the series key and the date, so reruns
    and any partitioning of the input agree.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col(t))
    w = Window.partitionBy(*keys).orderBy(h, F.col(t))
    rank = F.row_number().over(w)
    size = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn("holdout", rank <= F.ceil(size * F.lit(frac)))


def fold_table(rows: DataFrame, fold_col: str = "fold", keys=schema.KEYS, t: str = schema.TIME) -> DataFrame:
    """Inclusive date bounds of every fold from the rows that test in it.

    ``rows`` must carry ``row_index``, the fold column and ``_prev_t`` (the
    previous row's date), so the training end is the date just before the
    test block and the training start is the series' first date.
    """
    return rows.where(F.col(fold_col).isNotNull()).groupBy(*keys, fold_col).agg(
        F.min("_first_t").alias("train_start"),
        F.min_by("_prev_t", F.col(I)).alias("train_end"),
        F.min(t).alias("test_start"),
        F.max(t).alias("test_end"),
        F.min(I).alias("train_rows"),
    )


def with_fold_context(df: DataFrame, keys=schema.KEYS, t: str = schema.TIME) -> DataFrame:
    """Row position, series length, previous date and first date of each row's series."""
    w = Window.partitionBy(*keys).orderBy(t)
    return indexed(df, keys).withColumns(
        {
            "_prev_t": F.lag(t).over(w),
            "_first_t": F.min(t).over(Window.partitionBy(*keys)),
        }
    )
