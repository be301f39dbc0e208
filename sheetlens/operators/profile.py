"""Profiling operators: table size, missing report, frequencies and summaries.

Every operator returns a DataFrame and reads the table once per aggregate; no
table row reaches the driver. Summaries follow the spreadsheet conventions:
``std`` divides by n - 1, quartiles interpolate linearly at position p(n - 1),
missing cells (NULL, or NaN in floating columns) are left out, and ties in
frequency rankings go to the smaller value (text by code point, false before
true).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (
    col,
    field,
    is_floating,
    is_numeric,
    is_temporal,
    missing,
    present_value,
)
from ..functions.formatting import as_text
from .columns import EXACT_BELOW, MAX_CATEGORIES, SCREEN_RSD, distinct_at_most
from .common import join_per_group
from .quantiles import exact_quantiles

NUMERIC_LABELS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")
TEMPORAL_LABELS = ("count", "mean", "min", "25%", "50%", "75%", "max")
TEXT_LABELS = ("count", "unique", "top", "freq")
QUARTILES = (0.25, 0.5, 0.75)

# Frequency rankings are computed per column in this many hash buckets first,
# so no single task ranks every distinct value of a high-cardinality column.
RANK_BUCKETS = 32


def table_stats(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``n_cols`` and ``n_missing`` cells."""
    names = df.columns
    miss = [F.count_if(missing(df, n)) for n in names]
    total = reduce(lambda a, b: a + b, miss) if miss else F.lit(0)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(names)).cast("long").alias("n_cols"),
        total.cast("long").alias("n_missing"),
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with gaps, in table order: ``position, column_name, missing, is_numeric``."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(df, f.name)).alias(f"_m{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.col(f"_m{i}").cast("long").alias("missing"),
            F.lit(is_numeric(f.dataType)).alias("is_numeric"),
        )
        for i, f in enumerate(fields)
    ]
    if not entries:
        return row.select(
            F.lit(0).cast("int").alias("position"),
            F.lit("").alias("column_name"),
            F.lit(0).cast("long").alias("missing"),
            F.lit(False).alias("is_numeric"),
        ).where(F.lit(False))
    return row.select(F.inline(F.array(*entries))).where(F.col("missing") > 0)


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """Frequency of each non-missing value: ``value, count``.

    Counting is a partial aggregate per partition, so a hot value costs one
    counter per task before the shuffle.
    """
    v = present_value(df, name)
    if is_floating(field(df, name).dataType):
        v = v + F.lit(0.0)
    return df.where(~missing(df, name)).groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("count"))


def top_values(df: DataFrame, name: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values: ``rank, value, count``, ties to the smaller value.

    The limit runs as a per-partition top-k followed by a merge of those, so
    no task sorts all distinct values.
    """
    return rank_top_k(value_counts(df, name), "value", k)


def rank_top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` highest ``count`` rows of ``counts`` ranked 1..k, ties by ascending ``key``.

    The limit is a per-partition top-k merged in one task (at most ``k`` rows
    per partition); the ranks come from sorting those ``k`` winners inside a
    single aggregate, with no window over the data.
    """
    top = counts.orderBy(F.col("count").desc(), F.col(key).asc()).limit(k)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("_c"), F.col(key).alias("_k")))).alias("_top"))
    return ranked.select(F.posexplode("_top").alias("_pos", "_e")).select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e._k").alias("value"),
        (-F.col("_e._c")).alias("count"),
    )


# ---------------------------------------------------------------------------
# Summaries
# ---------------------------------------------------------------------------


def _micros(c: Column, dt: T.DataType) -> Column:
    """Microseconds since the epoch, independent of the session time zone."""
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dt, T.DateType):
        c = c.cast(T.TimestampNTZType())
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()), c)


def _from_micros(m: Column) -> Column:
    return F.timestamp_add("MICROSECOND", m, F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()))


def numeric_summary(long_df: DataFrame, by: Sequence[str], value: str = "_v") -> DataFrame:
    """Count, mean, std, min, quartiles and max of ``value`` per group.

    ``long_df`` holds one row per cell with NULL for missing; the result has
    the group columns and ``count, mean, std, min, q25, q50, q75, max``. The
    moments ride along in the quantile engine's first pass over the values.
    """
    by = list(by)
    extra = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    qs = exact_quantiles(long_df, value, QUARTILES, by=by, extra=extra)
    return qs.select(
        *by,
        F.col("n").cast("long").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q0").alias("q25"),
        F.col("q1").alias("q50"),
        F.col("q2").alias("q75"),
        "max",
    )


def _numeric_rows(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    cols = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    return summary.select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("label"), F.col(c).cast("double").alias("value"))
                    for label, c in zip(NUMERIC_LABELS, cols)
                ]
            )
        ),
    )


def describe_numeric(df: DataFrame, name: str, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Summary of a continuous column as label rows: ``label, value`` (double).

    Refused with ``ValueError``, in this order, for an unknown column, a
    non-numeric column and a column with at most ``max_categories`` distinct
    values (a coded category).
    """
    f = field(df, name)
    if not is_numeric(f.dataType):
        raise ValueError(f"column {name!r} is not numeric")
    long_df = df.select(present_value(df, name).cast("double").alias("_v"))
    # The distinct-count screen rides in the summary's first pass; only a
    # column estimated near the threshold is counted exactly.
    extra = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max, "_screen": _screen_distinct}
    qs = exact_quantiles(long_df, "_v", QUARTILES, extra=extra)
    first = qs.first()
    estimate = first["_screen"] if first is not None else 0
    if estimate <= max(EXACT_BELOW, 10 * max_categories) and distinct_at_most(df, name, max_categories):
        raise ValueError(f"column {name!r} has at most {max_categories} distinct values")
    summary = qs.select(
        F.col("n").cast("long").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q0").alias("q25"),
        F.col("q1").alias("q50"),
        F.col("q2").alias("q75"),
        "max",
    )
    return _numeric_rows(summary, [])


def _screen_distinct(c):
    return F.approx_count_distinct(c, SCREEN_RSD)


def _stack(df: DataFrame, names: Sequence[str], value_of) -> DataFrame:
    """One row per (column, cell): ``column_name`` and the cells given by ``value_of``."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), value_of(n).alias("_v")) for n in names])
        ).alias("_e")
    ).select("_e.column_name", "_e._v")


def describe_numeric_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Numeric summaries of several columns at once: ``column_name, label, value``."""
    long_df = _stack(df, names, lambda n: present_value(df, n).cast("double"))
    return _numeric_rows(numeric_summary(long_df, ["column_name"]), ["column_name"])


def describe_continuous(df: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Summaries of every continuous column (numeric, more than ``max_categories`` values)."""
    from .columns import column_roles

    # Roles from sketches (exact up to 100 distinct values): the threshold
    # decision is exact without counting every distinct text value.
    numeric_only = df.select(*[col(f.name) for f in df.schema.fields if is_numeric(f.dataType)])
    if not numeric_only.columns:
        return df.sparkSession.createDataFrame([], "column_name string, label string, value double")
    roles = (
        column_roles(numeric_only, max_categories, approximate=True)
        .where(F.col("role") == "continuous")
        .select("column_name")
        .collect()
    )
    names = [r[0] for r in roles]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, label string, value double")
    return describe_numeric_columns(df, names)


def _text_summary(long_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """count, unique, top and freq per group of a stacked text column ``_v``."""
    by = list(by)
    counts = long_df.where(F.col("_v").isNotNull()).groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    return counts.groupBy(*by).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("_v", F.struct(-F.col("_c"), F.col("_v"))).alias("top"),
        F.max("_c").alias("freq"),
    )


def _text_rows(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    return summary.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.lit("count").alias("label"), F.col("count").cast("string").alias("value")),
                F.struct(F.lit("unique").alias("label"), F.col("unique").cast("string").alias("value")),
                F.struct(F.lit("top").alias("label"), F.col("top").alias("value")),
                F.struct(F.lit("freq").alias("label"), F.col("freq").cast("string").alias("value")),
            )
        ),
    )


def _temporal_summary(long_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summary of stacked microsecond values ``_v``; times come back as text."""
    by = list(by)
    m = F.col("_v")
    moments = long_df.where(m.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(m.cast("decimal(20,0)")).alias("_mean"),
        F.min(m).alias("_min"),
        F.max(m).alias("_max"),
    )
    qs = exact_quantiles(long_df, "_v", QUARTILES, by=by)
    if by:
        joined = join_per_group(moments, qs, on=by)
    else:
        row = moments.first()
        if row is None or row["count"] == 0:
            joined = long_df.sparkSession.createDataFrame(
                [(0, *[None] * 6)], "count bigint, _mean decimal(38,4), _min bigint, _max bigint, q0 double, q1 double, q2 double"
            )
        else:
            joined = qs.select(
                F.lit(row["count"]).cast("long").alias("count"),
                F.lit(row["_mean"]).cast("decimal(38,4)").alias("_mean"),
                F.lit(row["_min"]).cast("long").alias("_min"),
                F.lit(row["_max"]).cast("long").alias("_max"),
                "q0",
                "q1",
                "q2",
            )

    def ts(c: Column) -> Column:
        return _from_micros(F.round(c).cast("long")).cast("string")

    return joined.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.lit("count").alias("label"), F.col("count").cast("string").alias("value")),
                F.struct(F.lit("mean").alias("label"), ts(F.col("_mean")).alias("value")),
                F.struct(F.lit("min").alias("label"), ts(F.col("_min")).alias("value")),
                F.struct(F.lit("25%").alias("label"), ts(F.col("q0")).alias("value")),
                F.struct(F.lit("50%").alias("label"), ts(F.col("q1")).alias("value")),
                F.struct(F.lit("75%").alias("label"), ts(F.col("q2")).alias("value")),
                F.struct(F.lit("max").alias("label"), ts(F.col("_max")).alias("value")),
            )
        ),
    )


def _numeric_text():
    """A numeric summary value as text: the count as plain digits, the rest as decimals."""
    v = F.col("value")
    return F.when(F.col("label") == "count", v.cast("long").cast("string")).otherwise(as_text(v, T.DoubleType()))


def _with_every_name(summary: DataFrame, names: Sequence[str]) -> DataFrame:
    """``summary`` with a row of count 0 for every column that has no present value."""
    every = summary.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return every.join(summary, on="column_name", how="left").fillna(0, subset=["count"])


def describe_any(df: DataFrame, name: str) -> DataFrame:
    """Generic summary of any column, with no role guard: ``label, value`` (text).

    Numbers get count, mean, std, min, quartiles and max; timestamps the same
    without std; text and booleans count, unique, top and freq. A column without
    a present value has count 0.
    """
    f = field(df, name)
    dt = f.dataType
    if is_numeric(dt):
        long_df = df.select(present_value(df, name).cast("double").alias("_v"))
        summary = numeric_summary(long_df, []).withColumn("column_name", F.lit(name))
        rows = _numeric_rows(_with_every_name(summary, [name]), [])
        return rows.select("label", _numeric_text().alias("value"))
    if is_temporal(dt):
        long_df = df.select(_micros(col(name), dt).alias("_v"))
        return _temporal_summary(long_df, [])
    long_df = df.select(col(name).cast("string").alias("_v"))
    return _text_rows(_text_summary(long_df, []), [])


def profile_all_columns(df: DataFrame) -> DataFrame:
    """The generic summary of every column by its kind: ``column_name, label, value``.

    Numbers and timestamps share one exact-quantile computation keyed by column,
    whose first pass also takes the moments; text and booleans share
    one frequency aggregate. An all-missing column reports count 0.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if is_numeric(f.dataType)]
    temporal = [f.name for f in fields if is_temporal(f.dataType)]
    text = [f.name for f in fields if not is_numeric(f.dataType) and not is_temporal(f.dataType)]
    parts = []
    measured = numeric + temporal
    if measured:

        def measure(n: str) -> Column:
            micros = n in temporal
            return (_micros(col(n), field(df, n).dataType) if micros else present_value(df, n)).cast("double")

        def mean_time(v: str) -> Column:
            # Doubles hold microseconds exactly, but not their sum.
            return F.avg(F.when(F.col("column_name").isin(*temporal), F.col(v)).try_cast("decimal(20,0)"))

        extra = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max, "mean_time": mean_time}
        qs = exact_quantiles(_stack(df, measured, measure), "_v", QUARTILES, by=["column_name"], extra=extra)
        renamed = qs.withColumnsRenamed({"n": "count", "q0": "q25", "q1": "q50", "q2": "q75"})
        summary = _with_every_name(renamed, measured)
        if numeric:
            rows = _numeric_rows(summary.where(F.col("column_name").isin(*numeric)), ["column_name"])
            parts.append(rows.select("column_name", "label", _numeric_text().alias("value")))
        if temporal:

            def ts(c: Column) -> Column:
                return _from_micros(F.round(c).cast("long")).cast("string")

            t = summary.where(F.col("column_name").isin(*temporal))
            labelled = [
                ("count", F.col("count").cast("string")),
                ("mean", ts(F.col("mean_time"))),
                ("min", ts(F.col("min"))),
                ("25%", ts(F.col("q25"))),
                ("50%", ts(F.col("q50"))),
                ("75%", ts(F.col("q75"))),
                ("max", ts(F.col("max"))),
            ]
            parts.append(
                t.select(
                    "column_name",
                    F.inline(F.array(*[F.struct(F.lit(lb).alias("label"), c.alias("value")) for lb, c in labelled])),
                )
            )
    if text:
        long_df = _stack(df, text, lambda n: col(n).cast("string"))
        summary = _with_every_name(_text_summary(long_df, ["column_name"]), text).fillna(0, subset=["unique"])
        parts.append(_text_rows(summary, ["column_name"]))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _sort_key(df: DataFrame, name: str) -> Column:
    """A struct that orders a column's values by their native order."""
    dt = field(df, name).dataType
    c = col(name)
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.struct(c.cast("long").alias("l"), F.lit(None).cast("double").alias("d"), F.lit(None).cast("string").alias("t"))
    if is_numeric(dt):
        return F.struct(F.lit(None).cast("long").alias("l"), (present_value(df, name).cast("double") + F.lit(0.0)).alias("d"), F.lit(None).cast("string").alias("t"))
    if is_temporal(dt):
        return F.struct(_micros(c, dt).alias("l"), F.lit(None).cast("double").alias("d"), F.lit(None).cast("string").alias("t"))
    return F.struct(F.lit(None).cast("long").alias("l"), F.lit(None).cast("double").alias("d"), c.cast("string").alias("t"))


def top_values_all_columns(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of every column: ``column_name, rank, value, count``.

    Values are counted per (column, value) with a partial aggregate, ranked
    within hash buckets of each column, and the bucket winners ranked again, so
    a column's distinct values are never sorted in one task.
    """
    fields = df.schema.fields
    entries = []
    for i, f in enumerate(fields):
        key = _sort_key(df, f.name)
        text = as_text(present_value(df, f.name), f.dataType)
        entries.append(
            F.when(~missing(df, f.name), F.struct(F.lit(i).alias("position"), key.alias("key"), text.alias("value")))
        )
    cells = df.select(F.explode(F.array_compact(F.array(*entries))).alias("_e")).select("_e.*")
    counts = cells.groupBy("position", "key", "value").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("key").asc()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(RANK_BUCKETS))
    local = counts.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("position", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("position").orderBy(*order))).where(
        F.col("rank") <= k
    )
    names = F.element_at(F.array(*[F.lit(f.name) for f in fields]), F.col("position") + 1)
    return ranked.select(names.alias("column_name"), F.col("rank").cast("int"), "value", "count")


# Sketch accuracy for approximate quartiles: rank error at most n / 10,000.
APPROX_ACCURACY = 10_000


def describe_numeric_approx(
    df: DataFrame, name: str, max_categories: int = MAX_CATEGORIES, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """:func:`describe_numeric` with quartiles from a mergeable quantile sketch.

    One pass with bounded memory per task: count, min and max are exact, mean
    and std are exact up to rounding, and each quartile is an observed value
    whose rank is within ``n / accuracy`` of the exact one.
    """
    f = field(df, name)
    if not is_numeric(f.dataType):
        raise ValueError(f"column {name!r} is not numeric")
    v = present_value(df, name).cast("double")
    q = F.percentile_approx(v, list(QUARTILES), accuracy)
    row = df.agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q[0].alias("q25"),
        q[1].alias("q50"),
        q[2].alias("q75"),
        F.max(v).alias("max"),
        _screen_distinct(v).alias("_screen"),
    ).first()
    if row["_screen"] <= max(EXACT_BELOW, 10 * max_categories) and distinct_at_most(df, name, max_categories):
        raise ValueError(f"column {name!r} has at most {max_categories} distinct values")
    # One pass gave every statistic; the eight label rows are built from it.
    values = [row["count"], row["mean"], row["std"], row["min"], row["q25"], row["q50"], row["q75"], row["max"]]
    return df.sparkSession.createDataFrame(
        [(label, None if x is None else float(x)) for label, x in zip(NUMERIC_LABELS, values)], "label string, value double"
    )
