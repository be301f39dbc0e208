"""Sharding along a Hilbert curve through several metadata columns.

Each column is quantised by its own quantiles, the cell of a row is numbered along
the curve, and the rows, sorted by that number, are cut into runs of equal length.
Rows that are near in all columns end up in the same shards, so the value ranges
that Parquet keeps per file exclude most files for a filter on any of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetlens.functions.columns import col, field, is_numeric
from sheetlens.session import materialize

BITS_PER_COLUMN = 4
_ROW_BITS = 33  # monotonically_increasing_id() numbers the rows of a partition below these bits


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position along the Hilbert curve of every row of cell coordinates.

    From the most significant bit down, each level reflects or swaps axes as the
    curve turns; a Gray code then orders the corners.
    """
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            turned = axis >> level & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(turned, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips = np.where(axes[-1] >> level & 1 == 1, flips ^ ((1 << level) - 1), flips)
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ flips) >> level & 1
    return index


def _as_number(df: DataFrame, name: str) -> Column:
    """The column as a double in its own order; texts by their first six bytes."""
    kind = field(df, name).dataType
    if is_numeric(kind) or isinstance(kind, T.BooleanType):
        return F.nanvl(col(name).cast("double"), F.lit(None).cast("double"))
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.unix_timestamp(col(name).cast("timestamp")).cast("double")
    return F.conv(F.rpad(F.hex(F.substring(col(name).cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")


def assign_shards(df: DataFrame, by: Sequence[str], tie_breakers: Sequence[str], n_shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row.

    ``by`` names the columns of the curve and ``tie_breakers`` the columns that
    order rows of one cell, so that a cell with most of the rows is cut like any
    other. Shards differ by one row at most. A null or NaN falls into the lowest
    cell of its column. Rows equal in all these columns are ordered arbitrarily
    but once. Existing ``shard`` and ``slot`` columns are replaced; an empty table
    stays empty. The rows are written once to scratch storage, in curve order.
    """
    steps = [i / (1 << BITS_PER_COLUMN) for i in range(1, 1 << BITS_PER_COLUMN)]
    numbers = [_as_number(df, name) for name in by]
    cuts = df.agg(*[F.percentile_approx(n, steps).alias(f"c{i}") for i, n in enumerate(numbers)]).first()
    edges = [np.array(sorted(set(c or ()))) for c in cuts]

    @F.arrow_udf("long")
    def along_curve(values: pa.Array) -> pa.Array:
        columns = [values.field(i).to_numpy(zero_copy_only=False) for i in range(len(edges))]
        cells = [np.where(np.isnan(c), 0, np.searchsorted(e, c, "left")) for e, c in zip(edges, columns, strict=True)]
        return pa.array(curve_index(np.stack(cells, axis=1), BITS_PER_COLUMN))

    point = F.struct(*[n.alias(f"n{i}") for i, n in enumerate(numbers)])
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    order = ["_curve", *[f"_tie_{i}" for i in range(len(tie_breakers))]]
    keyed = df.select(*[col(c) for c in kept], along_curve(point).alias("_curve"), *[col(t).alias(f"_tie_{i}") for i, t in enumerate(tie_breakers)])
    sorted_rows = keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop(*order)
    placed = materialize(
        sorted_rows.withColumn("_place", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_place", _ROW_BITS)), "curve"
    )
    # One row per partition: how many rows lie before it.
    sizes = sorted(placed.groupBy("_part").count().collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    before = df.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts, strict=False)], "_part long, _before long")
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    total = max(starts[-1], 1)
    ranked = placed.join(before, "_part").withColumn("_rank", rank)
    ranked = ranked.withColumn("shard", F.expr(f"int(_rank * {n_shards} div {total})"))
    return ranked.withColumn("slot", F.expr(f"_rank - (shard * {total}L + {n_shards - 1}) div {n_shards}")).select(
        *[col(c) for c in kept], "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write assigned rows as Parquet, one folder per shard, in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
