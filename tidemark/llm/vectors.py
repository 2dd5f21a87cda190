"""Reading embedding columns into matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: str) -> Column:
    """Whether a vector has a direction: only finite components, not all zero."""
    values = F.col(embedding).cast("array<double>")
    broken = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(values, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column in double precision; shorter ones are padded with zeros."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = np.zeros((len(column), width))
    first = 0
    for part in parts:
        lengths = part.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        inside = np.arange(width) < lengths[:, None]
        rows[first : first + len(part)][inside] = part.flatten().to_numpy(zero_copy_only=False)
        first += len(part)
    return rows
