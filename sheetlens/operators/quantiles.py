"""Exact quantiles with linear interpolation, computed without one big buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in a single
aggregation buffer, which does not survive a hot group holding a third of a
100 TB table. This operator gets the same exact answer by selection:

1. One mergeable aggregate per group: the row count ``n`` and approximate
   quantiles just below and just above each target (a bounded-size sketch).
   Those bracket the exact order statistics at ranks ``floor(p(n-1))`` and
   ``ceil(p(n-1))``.
2. If the brackets of the largest group may hold more than ``MAX_RANKED``
   values, another pass counts the values below and inside each bracket and
   cuts it to a few steps of a grid of quantiles of the values inside. This
   repeats until the brackets are small enough for one task.
3. Every value up to the last bracket becomes one row: itself if a bracket
   holds it, else a counter placed just before the next bracket. A partial
   (map-side) aggregate adds up equal rows, so the shuffle carries the distinct
   values inside brackets and one counter per gap.
4. A window over each group's few rows turns the counts into ranks, and the
   order statistics are read off and interpolated.

The sketch is asked for brackets of several widths at once; each group uses
the narrowest one that is valid for its size, and groups of fewer than seven
values rank their whole value set. A bracket that misses its rank (the sketch's error
bound makes this impossible in practice) is detected and the whole
computation repeats with a wider margin, up to the full value range, so the
result is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .common import BROADCAST_MAX_ROWS

DEFAULT_ACCURACY = 100_000
# The most distinct values that one task ranks for one group.
MAX_RANKED = 1_000_000
_MARGIN = 3.0


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    extra: dict | None = None,
    max_ranked: int = MAX_RANKED,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``by``.

    ``extra`` maps result column names to aggregate functions of a column
    name (for example ``F.avg``); they are computed in the same first pass
    over the values and returned per group, saving a scan.

    Rows whose value or any group key is NULL are skipped; callers turn NaN
    into NULL first. The result has the ``by`` columns, ``n`` (the number of
    values) and ``q0``, ``q1`` ... aligned with ``probs``. Position ``p(n-1)``
    from 0 is interpolated linearly, as in the spreadsheet summary.
    """
    probs = [float(p) for p in probs]
    if not probs or any(p < 0 or p > 1 for p in probs):
        raise ValueError("probabilities must lie in [0, 1]")
    by = list(by)
    base = df.select(*[F.col(b) for b in by], F.col(value).cast("double").alias("_v"))
    keep = F.col("_v").isNotNull()
    for b in by:
        keep = keep & F.col(b).isNotNull()
    base = base.where(keep)

    extra = dict(extra or {})
    margin = _MARGIN / accuracy
    while True:
        targets = _Targets(_brackets(base, probs, by, accuracy, margin, extra), by)
        if targets.largest == 0:
            return _empty(df.sparkSession, base, by, len(probs), extra)
        held = 2 * len(probs) * (margin + 1 / accuracy) if margin < 1.0 else 1.0
        while margin < 1.0 and targets.largest * held > max_ranked:
            targets = _Targets(_narrowed(base, targets, by, len(probs), accuracy, extra), by)
            held *= 5 / _grid(accuracy) + 2 / accuracy
        result = materialize(_ranked(base, targets, by, probs, extra), "quantiles")
        if result.where(~F.col("_ok")).isEmpty() or margin >= 1.0:
            return result.drop("_ok")
        margin = min(1.0, margin * 10)


def _empty(spark, base: DataFrame, by: list[str], k: int, extra: dict | None = None) -> DataFrame:
    fields = [f for f in base.schema.fields if f.name in by]
    schema = T.StructType(
        fields
        + [T.StructField("n", T.LongType())]
        + [T.StructField(f"q{i}", T.DoubleType()) for i in range(k)]
        + [T.StructField(name, T.DoubleType()) for name in (extra or {})]
    )
    return spark.createDataFrame([], schema)


# Bracket half-widths, narrowest first, and the smallest group each is valid
# for. The sketch ranks at p n with error n / accuracy, while interpolation
# needs ranks floor(p (n - 1)) and ceil(p (n - 1)), up to two ranks away, so a
# half-width d covers groups with (d - 1 / accuracy) n >= 2. Smaller groups
# are ranked whole.
def _widths(accuracy: int, margin: float) -> list[tuple[float, int]]:
    eps = 1.0 / accuracy
    out = []
    d = margin
    while d < 0.5:
        out.append((d, int(2.0 / (d - eps)) + 1 if d > eps else 1 << 62))
        d *= 10
    return out


class _Targets:
    """The brackets of every group: ``_n``, and per target ``_lo``, ``_hi`` (a value range) and its ranks.

    Without groups this is one row, which becomes literals. With groups it is a table,
    written once and broadcast while it has few rows; beyond that the join shuffles.
    """

    def __init__(self, table: DataFrame, by: list[str]):
        self.by = by
        self.fields = [f for f in table.schema.fields if f.name not in by]
        if by:
            table = materialize(table, "quantile-brackets")
            groups, self.largest = table.agg(F.count(F.lit(1)), F.coalesce(F.max("_n"), F.lit(0))).first()
            self.table = F.broadcast(table) if groups <= BROADCAST_MAX_ROWS else table
        else:
            self.row = table.first()
            self.largest = self.row["_n"]

    def beside(self, df: DataFrame) -> DataFrame:
        """``df`` with its group's brackets as further columns."""
        if self.by:
            return df.join(self.table, on=self.by)
        return df.select("*", *[F.lit(self.row[f.name]).cast(f.dataType).alias(f.name) for f in self.fields])


def _brackets(base: DataFrame, probs: list[float], by: list[str], accuracy: int, margin: float, extra: dict) -> DataFrame:
    """The first brackets, from one aggregate over all values."""
    widths = _widths(accuracy, margin) if margin < 1.0 else []
    levels = [level for p in probs for d, _ in widths for level in (max(0.0, p - d), min(1.0, p + d))]
    n, low, high = F.col("_n"), F.col("_min"), F.col("_max")
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max")]
    aggs += [fn("_v").alias(f"_x_{name}") for name, fn in extra.items()]
    if levels:
        aggs.append(F.percentile_approx("_v", levels, accuracy).alias("_levels"))
    out = []
    for i, p in enumerate(probs):
        lo, hi = low, high
        for w, (_, min_n) in reversed(list(enumerate(widths))):
            j = 2 * (i * len(widths) + w)
            lo = F.when(n >= min_n, low if levels[j] <= 0.0 else F.col("_levels")[j]).otherwise(lo)
            hi = F.when(n >= min_n, high if levels[j + 1] >= 1.0 else F.col("_levels")[j + 1]).otherwise(hi)
        place = F.lit(p) * (n - 1)
        out += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}")]
        out += [F.floor(place).alias(f"_first{i}"), F.ceil(place).alias(f"_second{i}")]
    return base.groupBy(*by).agg(*aggs).select(*by, "_n", *[f"_x_{name}" for name in extra], *out)


def _grid(accuracy: int) -> int:
    """Steps of the quantile grid that cuts a bracket; ten times coarser than the sketch's error."""
    return max(10, min(1000, accuracy // 10))


def _narrowed(base: DataFrame, targets: _Targets, by: list[str], k: int, accuracy: int, extra: dict) -> DataFrame:
    """Brackets cut to the grid steps around their ranks, from one more pass over the values.

    Only values strictly between a bracket's ends are counted as inside, so a value that
    many rows repeat ends up as an end and never keeps a bracket large.
    """
    steps = _grid(accuracy)
    v = F.col("_v")
    aggs, out = [], []
    for i in range(k):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        inside = (v > lo) & (v < hi)
        aggs += [
            F.count_if(v <= lo).alias(f"_below{i}"),
            F.count_if(inside).alias(f"_inside{i}"),
            F.percentile_approx(F.when(inside, v), [j / steps for j in range(steps + 1)], accuracy).alias(f"_grid{i}"),
        ]
        held, grid = F.col(f"_inside{i}"), F.col(f"_grid{i}")
        first, second = (F.col(f"_{which}{i}") - F.col(f"_below{i}") for which in ("first", "second"))
        down = F.floor(F.try_divide(first * steps, held)).cast("int") - 1
        up = F.ceil(F.try_divide((second + 1) * steps, held)).cast("int") + 1
        few = held < 10 * steps
        out += [
            F.when(few | (first < 0), lo).when(first >= held, hi).when(down < 0, lo).otherwise(F.get(grid, down)).alias(f"_lo{i}"),
            F.when(few | (second >= held), hi).when(second < 0, lo).when(up > steps, hi).otherwise(F.get(grid, up)).alias(f"_hi{i}"),
            f"_first{i}",
            f"_second{i}",
        ]
    kept = [f.name for f in targets.fields]
    summary = targets.beside(base).groupBy(*by, *kept).agg(*aggs)
    return summary.select(*by, "_n", *[f"_x_{name}" for name in extra], *out)


def _ranked(base: DataFrame, targets: _Targets, by: list[str], probs: list[float], extra: dict) -> DataFrame:
    """The order statistics of every group, read off the ranks of the values inside its brackets."""
    v = F.col("_v")
    ends = [(F.col(f"_lo{i}"), F.col(f"_hi{i}")) for i in range(len(probs))]
    inside = F.lit(False)
    for lo, hi in ends:
        inside = inside | v.between(lo, hi)
    following = F.array_min(F.array(*[F.when(lo > v, lo) for lo, _ in ends]))
    placed = targets.beside(base).select(
        *by, F.when(inside, v).otherwise(following).alias("_at"), inside.alias("_is_value")
    )
    counts = placed.where(F.col("_at").isNotNull()).groupBy(*by, "_at", "_is_value").agg(F.count(F.lit(1)).alias("_c"))
    so_far = (
        Window.partitionBy(*(by or [F.lit(0)]))
        .orderBy("_at", "_is_value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranks = counts.withColumn("_end", F.sum("_c").over(so_far)).where("_is_value")
    aggs = [F.max("_n").alias("n")] + [F.max(f"_x_{name}").alias(name) for name in extra]
    quantiles, ok = [], F.lit(True)
    for i, p in enumerate(probs):
        for which in ("first", "second"):
            rank = F.col(f"_{which}{i}")
            hit = (rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c"))
            aggs.append(F.max(F.when(hit, F.col("_at"))).alias(f"_{which}_value{i}"))
        low, high = F.col(f"_first_value{i}"), F.col(f"_second_value{i}")
        place = F.lit(p) * (F.col("n") - 1)
        quantiles.append((low + (place - F.floor(place)) * (high - low)).alias(f"q{i}"))
        ok = ok & low.isNotNull() & high.isNotNull()
    found = targets.beside(ranks).groupBy(*by).agg(*aggs)
    return found.select(*by, "n", *quantiles, *list(extra), ok.alias("_ok"))
