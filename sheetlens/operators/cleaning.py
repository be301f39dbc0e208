"""Missing-value repair: drop rows, or fill gaps with a column's mean or median.

A cleaning plan maps column names to ``'drop'``, ``'mean'`` or ``'median'``
(exact spellings). It is applied the way the cleaning form works:

* the columns that have gaps are found once, up front, and visited in table
  order, whatever the order of the plan;
* a drop removes the rows missing that column at once, so it changes the
  statistics of later columns but never of earlier ones;
* mean and median use the present values of the rows kept so far, repeated
  rows counting each time, and fill only that column's gaps; the column
  becomes double;
* mean or median on a non-numeric column, an unknown strategy, and a column
  with no entry all do nothing; an all-missing column has no statistic and
  stays missing.

Because a fill never changes another column's gaps, the column-by-column
loop collapses to one pass for all gap counts and means, one grouped exact
median for all medians, and one filter plus projection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import all_of, col, field, is_numeric, missing, present_value
from .quantiles import exact_quantiles

STRATEGIES = ("drop", "mean", "median")


def drop_missing(df: DataFrame, name: str) -> DataFrame:
    """Rows where ``name`` is present (not NULL, not NaN)."""
    return df.where(~missing(df, name))


def _fill(df: DataFrame, fills: Mapping[str, float | None], drops: list[str]) -> DataFrame:
    kept = df.where(all_of([~missing(df, d) for d in drops])) if drops else df
    out = []
    for n in df.columns:
        if n in fills:
            c = col(n).cast("double")
            stat = fills[n]
            if stat is not None:
                c = F.when(missing(df, n), F.lit(float(stat))).otherwise(c)
            out.append(c.alias(n))
        else:
            out.append(col(n))
    return kept.select(*out)


def _medians(df: DataFrame, conds: Mapping[str, object]) -> dict[str, float | None]:
    """Exact medians of several columns, each over the rows its condition keeps."""
    if not conds:
        return {}
    names = list(conds)
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        F.when(conds[n], present_value(df, n).cast("double")).alias("_v"),
                    )
                    for i, n in enumerate(names)
                ]
            )
        ).alias("_e")
    ).select("_e._i", "_e._v")
    if len(names) == 1:
        first = exact_quantiles(stacked, "_v", [0.5]).first()
        return {names[0]: first["q0"] if first is not None else None}
    found = {r["_i"]: r["q0"] for r in exact_quantiles(stacked, "_v", [0.5], by=["_i"]).collect()}
    return {n: found.get(i) for i, n in enumerate(names)}


def _check_numeric(df: DataFrame, name: str) -> None:
    if not is_numeric(field(df, name).dataType):
        raise ValueError(f"column {name!r} is not numeric")


def fill_mean(df: DataFrame, name: str) -> DataFrame:
    """Fill the gaps of a numeric column with the mean of its present values."""
    _check_numeric(df, name)
    stat = df.agg(F.avg(present_value(df, name).cast("double"))).first()[0]
    return _fill(df, {name: stat}, [])


def fill_median(df: DataFrame, name: str) -> DataFrame:
    """Fill the gaps of a numeric column with its exact median."""
    _check_numeric(df, name)
    stat = _medians(df, {name: F.lit(True)})[name]
    return _fill(df, {name: stat}, [])


def handle_missing(df: DataFrame, plan: Mapping[str, str]) -> DataFrame:
    """Apply a per-column plan of ``drop``, ``mean`` and ``median``; see the module notes.

    One pass takes every planned mean, over the rows that the planned drops of
    earlier columns leave. Only planned columns are read for it. Planned fills make
    their columns double whether or not there are gaps, so the result's types follow
    from the plan alone.
    """
    drops: list[str] = []
    means: dict[str, object] = {}
    medians: dict[str, object] = {}
    for f in df.schema.fields:
        strategy = plan.get(f.name)
        if strategy == "drop":
            drops.append(f.name)
        elif strategy in ("mean", "median") and is_numeric(f.dataType):
            (means if strategy == "mean" else medians)[f.name] = all_of([~missing(df, d) for d in drops])
    stats: dict[str, float | None] = {}
    if means:
        taken = [F.avg(F.when(keep, present_value(df, n).cast("double"))) for n, keep in means.items()]
        stats.update(zip(means, df.agg(*taken).first(), strict=True))
    stats.update(_medians(df, medians))
    return _fill(df, stats, drops)
