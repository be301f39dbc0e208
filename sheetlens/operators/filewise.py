"""The browse, profile and chart views for many files at once.

These operators take the long cell table of :mod:`sheetlens.sources.uploads`
and compute, for every loaded file, what the single-table operators compute
for one table. Everything is a grouped aggregate keyed by ``file_id`` (and
``position``), so many files are profiled in the same few shuffles and a
large file is spread over many tasks like any other group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.formatting import corr_band, round2
from ..sources.uploads import LOADED, NUMERIC_TYPES, data_cells, file_status
from .columns import MAX_CATEGORIES
from ..session import materialize
from .common import join_per_group
from .correlation import PAIR_SUMS, add_up, batch_sums, of_pairs
from .profile import RANK_BUCKETS, _numeric_rows, numeric_summary
from .quantiles import exact_quantiles

PAGE_SIZE = 100


def loaded(cells: DataFrame) -> DataFrame:
    """Status rows of the files that loaded."""
    return file_status(cells).where(F.col("status") == LOADED)


def browse_summary(cells: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per loaded file: ``file_id, n_rows, n_cols, n_missing, total_pages``."""
    miss = data_cells(cells).groupBy("file_id").agg(F.count_if(F.col("value").isNull()).alias("_m"))
    st = loaded(cells).join(miss, on="file_id", how="left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return st.select(
        "file_id",
        n.alias("n_rows"),
        F.col("n_cols").cast("long"),
        F.coalesce(F.col("_m"), F.lit(0)).cast("long").alias("n_missing"),
        F.expr(f"(coalesce(n_rows, 0) + {page_size - 1}) div {page_size}").cast("long").alias("total_pages"),
    )


def missing_info(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Per loaded file and column with gaps: ``file_id, column_name, position, missing, is_numeric``."""
    miss = data_cells(cells).groupBy("file_id", "position").agg(F.count_if(F.col("value").isNull()).alias("missing"))
    j = types.join(miss, on=["file_id", "position"])
    return j.where(F.col("missing") > 0).select(
        "file_id",
        "column_name",
        F.col("position").cast("int"),
        F.col("missing").cast("long"),
        F.col("data_type").isin(*NUMERIC_TYPES).alias("is_numeric"),
    )


def column_roles(typed: DataFrame, types: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Per loaded file and column: ``file_id, column_name, position, n_distinct, role``."""
    distinct = typed.where(F.col("key").isNotNull()).groupBy("file_id", "position").agg(
        F.count_distinct("key").alias("_d")
    )
    j = types.join(distinct, on=["file_id", "position"], how="left")
    n = F.coalesce(F.col("_d"), F.lit(0)).cast("long")
    t = F.col("data_type")
    role = (
        F.when(t.isin(*NUMERIC_TYPES) & (n > max_categories), "continuous")
        .when(t.isin(*NUMERIC_TYPES), "coded")
        .when(t.isin("string", "boolean"), "categorical")
        .otherwise("other")
    )
    return j.select("file_id", "column_name", F.col("position").cast("int"), n.alias("n_distinct"), role.alias("role"))


def rank_top(counts: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k per group, ranking first within hash buckets of each group.

    ``counts`` must carry a ``text`` column to bucket by. Bucket winners are
    re-ranked per group, so no task sorts all of a large group's rows.
    """
    bucket = F.pmod(F.xxhash64("text"), F.lit(RANK_BUCKETS))
    local = (
        counts.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_b").orderBy(*order)))
        .where(F.col("_r") <= k)
    )
    return local.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(
        F.col("rank") <= k
    )


def top_values_at(typed: DataFrame, position: int = 2, k: int = 10) -> DataFrame:
    """Per loaded file, the ``k`` most frequent values of the column at ``position``.

    Result: ``file_id, rank, column_name, value, count``; ties go to the
    smaller typed value.
    """
    cells = typed.where((F.col("position") == position) & F.col("key").isNotNull())
    counts = cells.groupBy("file_id", "column_name", "key", "text").agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_top(counts, ["file_id"], [F.col("count").desc(), F.col("key").asc()], k)
    return ranked.select("file_id", F.col("rank").cast("int"), "column_name", F.col("text").alias("value"), "count")


def describe_first_continuous(typed: DataFrame, roles: DataFrame) -> DataFrame:
    """Per loaded file, the numeric summary of its first continuous column.

    Result: ``file_id, column_name, label, value``.
    """
    first = roles.where(F.col("role") == "continuous").groupBy("file_id").agg(F.min("position").alias("position"))
    chosen = join_per_group(typed, first, on=["file_id", "position"]).select(
        "file_id", "column_name", F.col("num").alias("_v")
    )
    summary = numeric_summary(chosen, ["file_id", "column_name"])
    return _numeric_rows(summary, ["file_id", "column_name"])


# Consecutive rows of a file that one task turns into a matrix.
ROWS_TOGETHER = 10_000


def _file_pair_sums(batches: Iterator) -> Iterator:
    """Partial sums per file and pair of columns, a few matrix products for each file in a batch."""
    import pyarrow as pa

    for batch in batches:
        if not batch.num_rows:
            continue
        files, cells = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        values = cells.flatten()
        row = np.repeat(np.arange(len(files)), cells.value_lengths().to_numpy(zero_copy_only=False))
        position, x = (values.field(i).to_numpy(zero_copy_only=False) for i in range(2))
        for file in np.unique(files):
            mine = files[row] == file
            rows, r = np.unique(row[mine], return_inverse=True)
            columns, c = np.unique(position[mine], return_inverse=True)
            matrix, there = np.zeros((len(rows), len(columns))), np.zeros((len(rows), len(columns)), bool)
            matrix[r, c], there[r, c] = x[mine], True
            i, j = np.triu_indices(len(columns))
            with np.errstate(all="ignore"):  # infinite values make their own pairs undefined
                sums = of_pairs(*batch_sums(matrix, there), i, j)
            keys = [pa.array(np.full(len(i), file)), pa.array(columns[i], pa.int32()), pa.array(columns[j], pa.int32())]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, sums)], ["file_id", "i", "j", *(f.split()[0] for f in PAIR_SUMS.split(", "))])


def corr_cells(typed: DataFrame, types: DataFrame, finite_only: bool = True) -> DataFrame:
    """Per loaded file, the correlation of every ordered pair of numeric columns: ``file_id, col_a, col_b, corr``.

    Each pair uses the rows where both values are present, and finite unless
    ``finite_only`` is off; then an infinite value makes its pairs NULL. So do a constant
    column and fewer than two shared rows. Files with fewer than two numeric columns are
    kept; those without a row give none.
    """
    numeric = typed.where(F.col("data_type").isin(*NUMERIC_TYPES) & F.col("num").isNotNull())
    if finite_only:
        numeric = numeric.where(F.abs("num") < float("inf"))
    # Centre each column by its mean (r is unchanged by a shift) to keep the sums accurate
    # for values far from zero.
    x = F.col("num") - F.coalesce("mean_value", F.lit(0.0))
    together = F.floor(F.col("row_no") / ROWS_TOGETHER).alias("part")
    cells = numeric.select("file_id", together, "row_no", F.struct("position", x.alias("x")).alias("cell")).repartition("file_id", "part")
    rows = cells.groupBy("file_id", "part", "row_no").agg(F.collect_list("cell").alias("cells")).select("file_id", "cells")
    stats = add_up(rows.mapInArrow(_file_pair_sums, f"file_id long, i int, j int, {PAIR_SUMS}"), ["file_id", "i", "j"])

    cols = types.where(F.col("data_type").isin(*NUMERIC_TYPES)).select("file_id", "position", "column_name")
    a = cols.select("file_id", F.col("position").alias("i"), F.col("column_name").alias("col_a"))
    b = cols.select("file_id", F.col("position").alias("j"), F.col("column_name").alias("col_b"))
    with_rows = typed.select("file_id").distinct()
    grid = a.join(b, on="file_id").where(F.col("i") <= F.col("j")).join(with_rows, on="file_id", how="left_semi")
    corr = F.when(~F.isnan("corr"), F.col("corr")).alias("corr")
    tri = grid.join(stats, on=["file_id", "i", "j"], how="left").select("file_id", "i", "j", "col_a", "col_b", corr)
    mirrored = tri.where(F.col("i") != F.col("j")).select("file_id", F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    return tri.select("file_id", "col_a", "col_b", "corr").unionByName(mirrored)


def corr_view(typed: DataFrame, types: DataFrame) -> DataFrame:
    """Per loaded file, every ordered pair of numeric columns with rounded r and band."""
    cells = corr_cells(typed, types, finite_only=False)
    r = round2(F.col("corr"))
    return cells.select("file_id", "col_a", "col_b", r.alias("corr"), corr_band(r).alias("band"))


@dataclass
class Repairs:
    """One cleaning plan per file, worked out but not yet applied.

    ``marked`` holds the data cells with ``_fd``, the position of the first column whose drop
    removes their row, and ``dropped`` those rows; ``plan`` what to do about each column that misses cells (``strategy`` is
    drop, mean, median or none); ``stats`` the value that fills a column.
    """

    cells: DataFrame
    marked: DataFrame
    dropped: DataFrame
    plan: DataFrame
    stats: DataFrame


def plan_repairs(cells: DataFrame, types: DataFrame, plans: DataFrame) -> Repairs:
    """Work out a cleaning plan per file over the cell table.

    ``plans`` holds ``file_id, column_name, strategy``. The rules are those of
    :func:`sheetlens.operators.cleaning.handle_missing`, applied to every file
    at once: columns with gaps in table order, drops affecting only later
    statistics, means and medians of long or double columns over the rows
    kept by earlier drops.
    """
    data = data_cells(cells)
    gaps = data.groupBy("file_id", "position").agg(F.count_if(F.col("value").isNull()).alias("missing"))
    known = F.when(
        (F.col("strategy") == "drop")
        | (F.col("strategy").isin("mean", "median") & F.col("data_type").isin(*NUMERIC_TYPES)),
        F.col("strategy"),
    )
    plan = (
        types.select("file_id", "position", "column_name", "data_type")
        .join(gaps.where(F.col("missing") > 0), on=["file_id", "position"])
        .join(plans, on=["file_id", "column_name"], how="left")
        .select("file_id", "position", "column_name", "missing", F.coalesce(known, F.lit("none")).alias("strategy"))
    )
    plan = materialize(plan, "repair-plan")
    drops = plan.where(F.col("strategy") == "drop").select("file_id", "position")
    fills = plan.where(F.col("strategy").isin("mean", "median")).select("file_id", "position", "strategy")
    first_drop = (
        data.where(F.col("value").isNull())
        .join(drops, on=["file_id", "position"], how="left_semi")
        .groupBy("file_id", "row_no")
        .agg(F.min("position").alias("_fd"))
    )
    first_drop = materialize(first_drop, "dropped-rows")
    marked = data.join(first_drop, on=["file_id", "row_no"], how="left")
    candidates = join_per_group(marked, fills, on=["file_id", "position"]).where(
        F.col("value").isNotNull() & (F.col("_fd").isNull() | (F.col("_fd") > F.col("position")))
    ).select("file_id", "position", "strategy", F.col("value").try_cast("double").alias("_v"))
    candidates = materialize(candidates, "fill-values")  # several passes read them
    means = candidates.where(F.col("strategy") == "mean").groupBy("file_id", "position").agg(F.avg("_v").alias("_stat"))
    medians = exact_quantiles(candidates.where(F.col("strategy") == "median"), "_v", [0.5], by=["file_id", "position"])
    stats = means.unionByName(medians.select("file_id", "position", F.col("q0").alias("_stat")))
    return Repairs(cells, marked, first_drop, plan, materialize(stats, "fill-stats"))


EFFECTS_SCHEMA = """file_id long, position int, column_name string, missing long, action string,
    rows_removed long, cells_filled long, fill_value double"""


def repair_effects(repairs: Repairs) -> DataFrame:
    """What a plan does to each column with gaps; see ``EFFECTS_SCHEMA`` for the columns.

    ``rows_removed`` counts the rows that this column's drop removes, without those that an
    earlier one took. ``cells_filled`` counts gaps that get a value, also in rows that a later
    drop removes.
    """
    gaps = repairs.marked.where(F.col("value").isNull()).join(
        repairs.stats.withColumnRenamed("_stat", "fill_value"), on=["file_id", "position"], how="left"
    )
    there = F.col("_fd").isNull() | (F.col("_fd") > F.col("position"))
    done = gaps.groupBy("file_id", "position").agg(
        F.count_if(F.col("_fd") == F.col("position")).alias("rows_removed"),
        F.count_if(there & F.col("fill_value").isNotNull()).alias("cells_filled"),
        F.max("fill_value").alias("fill_value"),
    )
    return repairs.plan.join(done, on=["file_id", "position"]).select(
        "file_id",
        "position",
        "column_name",
        "missing",
        F.col("strategy").alias("action"),
        "rows_removed",
        "cells_filled",
        F.when(F.col("cells_filled") > 0, F.col("fill_value")).alias("fill_value"),
    )


def apply_repairs(repairs: Repairs) -> DataFrame:
    """The cell table after a plan: rows dropped, gaps filled with decimal text."""
    cells = repairs.cells
    kept = join_per_group(repairs.marked.where(F.col("_fd").isNull()), repairs.stats, on=["file_id", "position"], how="left")
    filled = F.col("value").isNull() & F.col("_stat").isNotNull()
    cleaned = kept.select(
        "file_id",
        "row_no",
        "position",
        "column_name",
        F.when(filled, F.col("_stat").cast("string")).otherwise(F.col("value")).alias("value"),
        F.when(filled, F.lit("n")).otherwise(F.col("kind")).alias("kind"),
    )
    heads = cells.where(F.col("row_no") == 0)
    gone = repairs.dropped.groupBy("file_id").agg(F.count(F.lit(1)).alias("_gone"))
    heads = heads.join(gone, on="file_id", how="left").withColumn("n_rows", F.col("n_rows") - F.coalesce("_gone", F.lit(0))).drop("_gone")
    cols = heads.columns
    body = cleaned.select(
        "file_id",
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("format"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("n_rows"),
        "row_no",
        "position",
        "column_name",
        "value",
        "kind",
    )
    return heads.select(*cols).unionByName(body)
