"""What each repair that the cleaning form offers would do to a table's numbers.

Every column with gaps is repaired alone, from the unchanged table: by dropping the rows
that miss it, and if it is numeric also by filling its mean or its median. A drop can move
the statistics of every numeric column; a fill moves only those of its own column.

No pass multiplies the rows by the repairs. The first one gives each task's count, mean and
squared deviations of every column, over all rows and over the rows that each drop keeps.
Medians are then selected by counting: the range of a column's values is cut into bins, and
each bin counts its values and those that each drop removes. The bins that hold a wanted
rank are cut again until they hold a single value, so the medians are exact and the counts
stay few, however many rows there are. What a fill does follows from the statistics before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import missing, numeric_fields, present_value

# The most counters that a task keeps while it counts values in bins.
MAX_COUNTERS = 1 << 19

_RESULT = """column_name string, strategy string, affected_column string, rows_left bigint, mean double, std double,
    median double, mean_before double, std_before double, median_before double"""
_PARTIAL = "dropped int, affected int, n_rows long, n long, mean double, squares double, low double, high double"


def _arrays(batch: pa.RecordBatch, n_numeric: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values of the numeric columns, which of them are present, and the gaps of the other columns."""
    values = [c.fill_null(0.0).to_numpy() for c in batch.columns[:n_numeric]]
    there = [c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns[:n_numeric]]
    gaps = [c.to_numpy(zero_copy_only=False) for c in batch.columns[n_numeric:]]
    return np.stack(values), np.stack(there), np.stack(gaps) if gaps else np.empty((0, batch.num_rows), bool)


def _moments(x: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Rows, values, mean, squared deviations, lowest and highest value of each row of ``x``."""
    n = there.sum(axis=1)
    mean = np.where(there, x, 0.0).sum(axis=1) / np.maximum(n, 1)
    squares = (np.where(there, x - mean[:, None], 0.0) ** 2).sum(axis=1)
    low, high = np.where(there, x, np.inf).min(axis=1, initial=np.inf), np.where(there, x, -np.inf).max(axis=1, initial=-np.inf)
    return np.stack([np.full(len(x), x.shape[1]), n, mean, squares, low, high])


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows together."""
    n = a[1] + b[1]
    share = b[1] / np.maximum(n, 1)
    apart = np.where((a[1] > 0) & (b[1] > 0), b[2] - a[2], 0.0)
    mean = np.where(a[1] > 0, a[2] + apart * share, b[2])
    return np.stack([a[0] + b[0], n, mean, a[3] + b[3] + apart**2 * a[1] * share, np.minimum(a[4], b[4]), np.maximum(a[5], b[5])])


def _summaries(n_numeric: int):
    """Each task's moments of every column: over all rows (number 0), and without the gaps of each column."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x, there, gaps = _arrays(batch, n_numeric)
            with np.errstate(all="ignore"):  # infinite values have no moments
                whole = _moments(x, there)
                found = np.stack([whole, *(_moments(x[:, ~gap], there[:, ~gap]) if gap.any() else whole for gap in gaps)], axis=1)
                total = found if total is None else _added(total, found)
        if total is not None:
            dropped, affected = np.indices(total.shape[1:]).reshape(2, -1)
            n_rows, n, *rest = total.reshape(6, -1)
            counts = [pa.array(c.astype(np.int64)) for c in (n_rows, n)]
            columns = [pa.array(dropped, pa.int32()), pa.array(affected, pa.int32()), *counts, *map(pa.array, rest)]
            yield pa.RecordBatch.from_arrays(columns, ["dropped", "affected", "n_rows", "n", "mean", "squares", "low", "high"])

    return summed


def _add_up(partial: DataFrame) -> dict:
    """The tasks' moments together, by number of the dropped column and of the affected one."""
    same = Window.partitionBy("dropped", "affected")
    mean = F.try_divide(F.sum(F.col("n") * F.col("mean")).over(same), F.sum("n").over(same))
    apart = F.when(F.col("n") > 0, F.col("n") * (F.col("mean") - F.col("centre")) ** 2).otherwise(0.0)
    totals = partial.withColumn("centre", mean).groupBy("dropped", "affected").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("n"),
        F.first("centre").alias("mean"),
        F.sum(F.col("squares") + apart).alias("squares"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return {(row["dropped"], row["affected"]): row for row in totals.collect()}


def _keys(values: np.ndarray) -> np.ndarray:
    """Integers in the order of the doubles, one for each."""
    bits = (np.asarray(values, float) + 0.0).view(np.int64)  # adding zero turns -0.0 into 0.0
    return np.where(bits < 0, bits ^ np.int64(2**63 - 1), bits)


def _values(keys: np.ndarray) -> np.ndarray:
    keys = np.asarray(keys, np.int64)
    return np.where(keys < 0, keys ^ np.int64(2**63 - 1), keys).view(float)


def _distance(keys: np.ndarray, start: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) - start.view(np.uint64)  # may exceed the signed range


def _counted(n_numeric: int, n_gaps: int, ranges: list[tuple[int, int, int]], bins: int):
    """Count each task's values in ``bins`` equal parts of the ranges (column, lowest key, highest key).

    Every part with values gives a row: its number, its lowest and highest key, its values,
    and how many of them each drop removes.
    """
    column, start, stop = np.array(ranges, np.int64).T.copy()
    width = _distance(stop, start) // np.uint64(bins) + np.uint64(1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(ranges) * bins
        counts = np.zeros(size * (n_gaps + 1), np.int64)
        low, high = np.full(size, 2**63 - 1), np.full(size, -(2**63))
        for batch in batches:
            x, there, gaps = _arrays(batch, n_numeric)
            for i in np.unique(column).tolist():
                first, last = np.searchsorted(column, [i, i + 1])
                rows = np.flatnonzero(there[i])
                keys = _keys(x[i, rows])
                of = first + np.searchsorted(start[first:last], keys, side="right") - 1
                inside = (of >= first) & (keys <= stop[of])
                rows, keys, of = rows[inside], keys[inside], of[inside]
                part = of * bins + (_distance(keys, start[of]) // width[of]).astype(np.int64)
                np.minimum.at(low, part, keys)
                np.maximum.at(high, part, keys)
                np.add.at(counts, part * (n_gaps + 1), 1)
                gap, row = np.nonzero(gaps[:, rows])
                np.add.at(counts, part[row] * (n_gaps + 1) + gap + 1, 1)
        counts = counts.reshape(size, n_gaps + 1)
        held = np.flatnonzero(counts[:, 0])
        columns = [held, low[held], high[held], *counts[held].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["part", "low", "high", *_count_names(n_gaps)])

    return counted


def _count_names(n_gaps: int) -> list[str]:
    return [f"c{i}" for i in range(n_gaps + 1)]


def select_ranks(table: DataFrame, n_numeric: int, ranges: dict[int, tuple[float, float]], wanted: set[tuple[int, int, int]]) -> dict:
    """The values at ranks, from 0, of numeric columns, each with the rows of a drop left out.

    ``table`` has the numeric columns as doubles and then a boolean for each column with
    gaps. ``ranges`` holds every column's lowest and highest value. A wanted rank is
    (dropped, column, rank), where dropped 0 keeps all rows and 1 is the first boolean.
    """
    n_gaps = len(table.columns) - n_numeric
    names = _count_names(n_gaps)
    schema = "part long, low long, high long, " + ", ".join(f"{c} long" for c in names)
    ends = {i: tuple(_keys(np.array(r)).tolist()) for i, r in ranges.items()}
    # Where each wanted value lies, and its rank among the values there.
    places = {w: ((w[1], *ends[w[1]]), w[2]) for w in wanted}
    while open_ranges := sorted({place for place, _ in places.values() if place[1] < place[2]}):
        bins = max(2, MAX_COUNTERS // (len(open_ranges) * (n_gaps + 1)))
        counted = table.mapInArrow(_counted(n_numeric, n_gaps, open_ranges, bins), schema)
        totals = counted.groupBy("part").agg(F.min("low").alias("low"), F.max("high").alias("high"), *[F.sum(c).alias(c) for c in names])
        part, low, high, *counts = (c.to_numpy() for c in totals.orderBy("part").toArrow().columns)
        for w, (place, rank) in places.items():
            if place[1] == place[2]:
                continue
            first, last = np.searchsorted(part, np.array([0, bins]) + open_ranges.index(place) * bins)
            kept = counts[0][first:last] - (counts[w[0]][first:last] if w[0] else 0)
            upto = np.cumsum(kept)
            at = int(np.searchsorted(upto, rank, side="right"))
            places[w] = (w[1], int(low[first + at]), int(high[first + at])), rank - int(upto[at] - kept[at])
    return {w: float(_values(place[1])) for w, (place, _) in places.items()}


def _middle(n: int) -> tuple[int, int]:
    return (n - 1) // 2, n // 2


def _halfway(low: float, high: float) -> float:
    return low if low == high else low + 0.5 * (high - low)


def compare_repairs(df: DataFrame) -> DataFrame:
    """Per repair and affected numeric column, the rows left and the mean, std and median after and before.

    Columns without gaps need no repair and give no rows. Statistics are NULL for columns
    without values, the deviation also for a single value; filling such a column changes nothing.
    """
    spark = df.sparkSession
    numeric = [f.name for f in numeric_fields(df)]
    if not numeric:
        return spark.createDataFrame([], _RESULT)
    values = [present_value(df, name).cast("double").alias(f"v{i}") for i, name in enumerate(numeric)]
    flags = [missing(df, name).alias(f"g{i}") for i, name in enumerate(df.columns)]
    moments = _add_up(df.select(*values, *flags).mapInArrow(_summaries(len(numeric)), _PARTIAL))
    n_rows = moments[0, 0]["n_rows"] if moments else 0
    gaps = {i: n for i in range(len(flags)) if moments and (n := n_rows - moments[i + 1, 0]["n_rows"])}
    if not gaps:
        return spark.createDataFrame([], _RESULT)

    # The drops by number; 0 stands for the unchanged table.
    states = {0: 0} | {number: i + 1 for number, i in enumerate(gaps, 1)}
    stats = {(number, j): moments[i, j] for number, i in states.items() for j in range(len(numeric))}
    wanted = {(number, j, rank) for (number, j), row in stats.items() if row["n"] for rank in _middle(row["n"])}
    filled = {}
    for i, n in gaps.items():
        if df.columns[i] in numeric:
            j = numeric.index(df.columns[i])
            held = stats[0, j]["n"]
            # The means come between the values, which moves a rank by up to their number.
            filled[j] = [(rank - n, rank) for rank in _middle(held + n)]
            wanted |= {(0, j, rank) for pair in filled[j] for rank in pair if 0 <= rank < held}
    ranges = {j: (stats[0, j]["low"], stats[0, j]["high"]) for j in range(len(numeric)) if stats[0, j]["n"]}
    found = select_ranks(df.select(*values, *[flags[i] for i in gaps]), len(numeric), ranges, wanted)

    def summary(number: int, j: int) -> tuple:
        row = stats[number, j]
        if not row["n"]:
            return None, None, None
        std = math.sqrt(row["squares"] / (row["n"] - 1)) if row["n"] > 1 else None
        return row["mean"], std, _halfway(*(found[number, j, rank] for rank in _middle(row["n"])))

    def filling(j: int, n: int, strategy: str) -> tuple:
        mean, _, median = summary(0, j)
        if mean is None:
            return None, None, None
        held, squares = stats[0, j]["n"], stats[0, j]["squares"]
        if strategy == "median":
            squares += (median - mean) ** 2 * held * n / (held + n)
            mean += (median - mean) * n / (held + n)
        elif not math.isnan(mean):
            sides = ((found.get((0, j, a), -math.inf), found.get((0, j, b), math.inf)) for a, b in filled[j])
            median = _halfway(*(max(low, min(mean, high)) for low, high in sides))
        return mean, math.sqrt(squares / (held + n - 1)), median

    rows = []
    for number, (i, n) in enumerate(gaps.items(), 1):
        name = df.columns[i]
        rows += [(name, "drop", other, n_rows - n, *summary(number, j), *summary(0, j)) for j, other in enumerate(numeric)]
        if name in numeric:
            j = numeric.index(name)
            rows += [(name, strategy, name, n_rows, *filling(j, n, strategy), *summary(0, j)) for strategy in ("mean", "median")]
    return spark.createDataFrame(rows, _RESULT)
