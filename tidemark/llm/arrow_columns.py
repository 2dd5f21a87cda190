"""Adding columns to a table of texts by a function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.shingles import chunks


def add_text_columns(
    docs: DataFrame, text: str, added: dict[str, str], compute: Callable[[pa.Array, np.ndarray, np.ndarray], list[pa.Array]]
) -> DataFrame:
    """Add the columns ``added`` (name to Spark type) that ``compute`` derives from whole texts.

    ``compute`` gets a run of texts of bounded size as an Arrow array, as bytes
    and as the offsets of the texts in them, and returns one array per column.
    Columns of the same name are replaced.
    """
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(text)):
                part = batch.slice(first, len(offsets) - 1)
                columns = compute(part.column(text), data, offsets)
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema]
    return docs.mapInArrow(run, ", ".join(fields + [f"`{name}` {kind}" for name, kind in added.items()]))
