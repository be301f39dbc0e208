"""Pairwise Pearson correlation of the numeric columns.

Each pair uses the rows where both values are present (pairwise-complete).
Every task sums up its rows with a few matrix products per Arrow batch and
gives one small row per pair of columns; Spark adds those up per pair. A
constant column, or fewer than two shared rows, gives NULL.

Columns are first shifted by their means (one cheap pass). Pearson's r does
not change under a shift, and centred values keep the sums accurate for
values far from zero, such as large identifiers. One triangle of the matrix
is aggregated and the other half mirrored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import numeric_fields, present_value
from ..functions.formatting import corr_band, round2

# What a task knows of each pair: shared rows, sums, and the range of either side.
_SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy")
_LOWEST, _HIGHEST = ("low_x", "low_y"), ("high_x", "high_y")
PAIR_SUMS = ", ".join(f"{c} double" for c in (*_SUMS, *_LOWEST, *_HIGHEST))


def _numeric_names(df: DataFrame, at_least: int) -> list[str]:
    names = [f.name for f in numeric_fields(df)]
    if len(names) < at_least:
        raise ValueError(f"need at least {at_least} numeric column(s), found {len(names)}")
    return names


def batch_sums(x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums, lowest and highest values of every ordered pair of columns of a batch.

    Entry ``[..., i, j]`` covers column ``i`` on the rows that hold both columns.
    """
    shared = there.astype(float)
    products = x.T @ x
    squares = (x * x).T @ shared
    np.fill_diagonal(products, squares.diagonal())
    sums = np.stack([shared.T @ shared, x.T @ shared, squares, products])
    low, high = np.full(products.shape, np.inf), np.full(products.shape, -np.inf)
    # Columns with gaps in the same rows share their ranges.
    patterns, of = np.unique(there, axis=1, return_inverse=True)
    for k, rows in enumerate(patterns.T):
        held = there & rows[:, None]
        same = of.reshape(-1) == k
        low[:, same] = np.where(held, x, np.inf).min(axis=0)[:, None]
        high[:, same] = np.where(held, x, -np.inf).max(axis=0)[:, None]
    return sums, low, high


def _pair_sums(batches: Iterator) -> Iterator:
    import pyarrow as pa

    total = None
    for batch in batches:
        if not batch.num_rows:
            continue
        there = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
        x = np.where(there, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1), 0.0)
        with np.errstate(all="ignore"):  # infinite values make their own pairs undefined
            sums, low, high = batch_sums(x, there)
            if total is not None:
                sums, low, high = total[0] + sums, np.minimum(total[1], low), np.maximum(total[2], high)
        total = sums, low, high
    if total is not None:
        i, j = np.triu_indices(len(total[1]))
        columns = [pa.array(i, pa.int32()), pa.array(j, pa.int32()), *map(pa.array, of_pairs(*total, i, j))]
        yield pa.RecordBatch.from_arrays(columns, ["i", "j", *_SUMS, *_LOWEST, *_HIGHEST])


def of_pairs(sums: np.ndarray, low: np.ndarray, high: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[np.ndarray]:
    """What :func:`batch_sums` found for the pairs (i, j), in the order of ``PAIR_SUMS``."""
    n, sx, sxx, sxy = sums
    return [n[i, j], sx[i, j], sx[j, i], sxx[i, j], sxx[j, i], sxy[i, j], low[i, j], low[j, i], high[i, j], high[j, i]]


def add_up(partial: DataFrame, keys: list[str]) -> DataFrame:
    """``corr`` for every pair from its partial sums, NULL for a constant side or fewer than two rows."""
    totals = partial.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[F.min(c).alias(c) for c in _LOWEST], *[F.max(c).alias(c) for c in _HIGHEST]
    )

    def moment(total: str, a: str, b: str):
        # Spark may compute this before it drops the pairs without a shared row.
        return F.col(total) - F.try_divide(F.col(a) * F.col(b), F.col("n"))

    varied = (F.col("n") >= 2) & (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    spread = F.sqrt(moment("sxx", "sx", "sx")) * F.sqrt(moment("syy", "sy", "sy"))
    return totals.where(varied).select(*keys, F.try_divide(moment("sxy", "sx", "sy"), spread).alias("corr"))


def pair_correlations(df: DataFrame, names: list[str]) -> DataFrame:
    """``i, j, corr`` for every pair of column indexes ``i <= j`` of ``names``."""
    spark = df.sparkSession
    raw = [present_value(df, n).cast("double") for n in names]
    means = df.agg(*[F.avg(v).alias(f"_a{i}") for i, v in enumerate(raw)]).first()
    centred = df.select(*[(v - F.lit(float(means[i] or 0.0))).alias(f"_c{i}") for i, v in enumerate(raw)])
    stats = add_up(centred.mapInArrow(_pair_sums, f"i int, j int, {PAIR_SUMS}"), ["i", "j"])
    k = len(names)
    grid = spark.createDataFrame([(i, j) for i in range(k) for j in range(i, k)], "i int, j int")
    return grid.join(stats, on=["i", "j"], how="left")


def corr_cells(df: DataFrame, min_columns: int = 2) -> DataFrame:
    """Every ordered pair of numeric columns: ``col_a, col_b, corr`` (unrounded)."""
    names = _numeric_names(df, min_columns)
    tri = pair_correlations(df, names)
    upper = tri.select(F.col("i").alias("_a"), F.col("j").alias("_b"), "corr")
    lower = tri.where(F.col("i") != F.col("j")).select(F.col("j").alias("_a"), F.col("i").alias("_b"), "corr")
    labels = F.array(*[F.lit(n) for n in names])
    return upper.unionByName(lower).select(
        F.element_at(labels, F.col("_a") + 1).alias("col_a"),
        F.element_at(labels, F.col("_b") + 1).alias("col_b"),
        "corr",
    )


def corr_bands(df: DataFrame, min_columns: int = 1) -> DataFrame:
    """Every ordered pair with its rounded correlation and strength band."""
    cells = corr_cells(df, min_columns)
    r = round2(F.col("corr"))
    return cells.select("col_a", "col_b", r.alias("corr"), corr_band(r).alias("band"))


def corr_matrix(df: DataFrame) -> DataFrame:
    """The rounded matrix: one row per numeric column, one double column per numeric column.

    Refused with ``ValueError`` when there is no numeric column or no row.
    """
    names = _numeric_names(df, 1)
    if df.isEmpty():
        raise ValueError("the table has no rows")
    tri = pair_correlations(df, names)
    both = tri.select("i", "j", "corr").unionByName(
        tri.where(F.col("i") != F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "corr")
    )
    k = len(names)
    wide = both.groupBy("i").pivot("j", list(range(k))).agg(F.first(round2(F.col("corr"))))
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1)
    return wide.select(label.alias("column_name"), *[F.col(f"`{j}`").alias(names[j]) for j in range(k)])
