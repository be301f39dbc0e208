"""The data behind the sheet's charts: counts, box plots and scatter points.

Rows missing any plotted column are left out of every chart.

Box plots use quartiles by linear interpolation, fences at
``q1 - 1.5 IQR`` and ``q3 + 1.5 IQR`` (inclusive), whiskers at the furthest
observed value within each fence but never inside the box, and outliers
strictly beyond a fence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import all_of, col, field, is_numeric, missing, present_value
from .columns import group_label
from .common import join_per_group
from ..session import materialize
from .quantiles import exact_quantiles

WHISKER = 1.5


def count_by(df: DataFrame, name: str, hue: str | None = None) -> DataFrame:
    """Row counts per observed value of ``name`` and, optionally, ``hue``: the keys and ``count``."""
    keys = [name] + ([hue] if hue else [])
    return (
        df.where(all_of([~missing(df, k) for k in keys]))
        .groupBy(*[col(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("count"))
    )


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Every complete (x, y) pair, one per row: ``x, y``."""
    for n in (x, y):
        if not is_numeric(field(df, n).dataType):
            raise ValueError(f"column {n!r} is not numeric")
    return df.where(~missing(df, x) & ~missing(df, y)).select(
        col(x).cast("double").alias("x"), col(y).cast("double").alias("y")
    )


def _measure(df: DataFrame, value: str):
    dt = field(df, value).dataType
    if isinstance(dt, T.BooleanType):
        return col(value).cast("double")
    if not is_numeric(dt):
        raise ValueError(f"measure {value!r} must be numeric")
    return present_value(df, value).cast("double")


def _fences(df: DataFrame, group: str, value: str) -> tuple[DataFrame, DataFrame]:
    """The input rows with their group label ``_g`` and measure ``_v``, and the
    per-group quartiles and fences."""
    rows = df.select("*", group_label(df, group).alias("_g"), _measure(df, value).alias("_v"))
    base = rows.select("_g", "_v").where(F.col("_g").isNotNull() & F.col("_v").isNotNull())
    qs = exact_quantiles(base, "_v", (0.25, 0.5, 0.75), by=["_g"])
    iqr = F.col("q2") - F.col("q0")
    fences = qs.select(
        "_g",
        "n",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        (F.col("q0") - F.lit(WHISKER) * iqr).alias("_lo"),
        (F.col("q2") + F.lit(WHISKER) * iqr).alias("_hi"),
    )
    return rows, fences


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: ``n, q1, median, q3, whisker_low, whisker_high, n_outliers``.

    The group must be text, boolean or a coded numeric column (at most 10
    distinct values, labelled by its digits); the measure numeric or boolean.
    """
    rows, fences = _fences(df, group, value)
    base = rows.select("_g", "_v").where(F.col("_g").isNotNull() & F.col("_v").isNotNull())
    v = F.col("_v")
    keys = ["_g", "n", "q1", "median", "q3", "_lo", "_hi"]
    stats = join_per_group(base, fences, on=["_g"]).groupBy(*keys).agg(
        F.max(F.when(v <= F.col("_hi"), v)).alias("_wh"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("_wl"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"),
    )
    return stats.select(
        F.col("_g").alias(group),
        F.col("n").cast("long"),
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_wl")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_wh")).alias("whisker_high"),
        F.col("n_outliers").cast("long"),
    )


def box_outliers(df: DataFrame, group: str, value: str) -> DataFrame:
    """The input rows, unchanged, whose measure lies strictly beyond its group's fences."""
    rows, fences = _fences(df, group, value)
    joined = join_per_group(rows, fences.select("_g", "_lo", "_hi"), on=["_g"])
    v = F.col("_v")
    return joined.where((v < F.col("_lo")) | (v > F.col("_hi"))).select(*[col(n) for n in df.columns])


# Sketch accuracy for approximate box plots: rank error at most n / 10,000.
APPROX_ACCURACY = 10_000


def box_stats_approx(df: DataFrame, group: str, value: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """:func:`box_stats` with quartiles from a mergeable quantile sketch.

    ``n`` is exact; each quartile is an observed value within ``n / accuracy``
    ranks of the exact one, and whiskers and outliers follow exactly from the
    reported quartiles.
    """
    rows = df.select(group_label(df, group).alias("_g"), _measure(df, value).alias("_v"))
    base = rows.where(F.col("_g").isNotNull() & F.col("_v").isNotNull())
    q = F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy)
    iqr = F.col("q3") - F.col("q1")
    fences = (
        base.groupBy("_g")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("_g", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
        .select("*", (F.col("q1") - F.lit(WHISKER) * iqr).alias("_lo"), (F.col("q3") + F.lit(WHISKER) * iqr).alias("_hi"))
    )
    fences = materialize(fences, "box-fences")
    v = F.col("_v")
    keys = ["_g", "n", "q1", "median", "q3", "_lo", "_hi"]
    stats = join_per_group(base, fences, on=["_g"]).groupBy(*keys).agg(
        F.max(F.when(v <= F.col("_hi"), v)).alias("_wh"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("_wl"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"),
    )
    return stats.select(
        F.col("_g").alias(group),
        F.col("n").cast("long"),
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_wl")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_wh")).alias("whisker_high"),
        F.col("n_outliers").cast("long"),
    )
