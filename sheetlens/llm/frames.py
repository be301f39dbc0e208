"""Adding results to a table as columns, and cutting its Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame

from sheetlens.functions.columns import col

_HELD = "_fields_to_add"


def add_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """``df`` with the fields of ``struct`` added as columns ``names``.

    Columns that already bear one of the names, in any case, are replaced.
    """
    added = {n.lower() for n in names}
    kept = [c for c in df.columns if c.lower() not in added]
    held = df.select(*[col(c) for c in kept], struct.alias(_HELD))
    return held.select(*[col(c) for c in kept], *[col(_HELD)[n].alias(n) for n in names])


def slices(batch: pa.RecordBatch, column: int = 0, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a column take about ``max_bytes`` in each slice.

    A single longer text is a slice of its own.
    """
    sizes = np.nan_to_num(pa.compute.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float))
    of_slice = np.cumsum(sizes) // max_bytes
    starts = np.flatnonzero(np.diff(of_slice, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=False):
        yield batch.slice(start, stop - start)
