"""Column-level operators: numeric selection, distinct counts and column roles.

A column's role decides which charts and summaries accept it:

* ``continuous``: numeric with more than ``max_categories`` distinct values;
  gets a summary table and a place in correlations.
* ``coded``: numeric with at most that many distinct values (an all-missing
  column has none); a category label coded as a number.
* ``categorical``: text of any cardinality, or boolean.
* ``other``: timestamps and everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col, field, is_numeric, is_text_like, numeric_fields, present_value

MAX_CATEGORIES = 10

# Approximate distinct counts at or below this estimate are recounted exactly,
# so every small count, and therefore every role, is exact.
EXACT_BELOW = 100

# Relative standard error of the distinct-count sketches: 2% for reported
# estimates, 5% (a much smaller sketch) for the screen before an exact count.
APPROX_RSD = 0.02
SCREEN_RSD = 0.05


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the integer, floating and decimal columns, in table order."""
    return df.select(*[col(f.name) for f in numeric_fields(df)])


def _distinct_expr(df: DataFrame, name: str):
    v = present_value(df, name)
    if isinstance(field(df, name).dataType, (T.FloatType, T.DoubleType)):
        v = v + F.lit(0.0)
    return F.count_distinct(v)


def _report(df_row: DataFrame, names: list[str], value_cols, value_name: str) -> DataFrame:
    return df_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).cast("int").alias("position"),
                        F.lit(n).alias("column_name"),
                        v.cast("long").alias(value_name),
                    )
                    for i, (n, v) in enumerate(zip(names, value_cols))
                ]
            )
        )
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values per column: ``position, column_name, n_distinct``.

    One aggregate for all columns; Spark expands each row once per column and
    pre-aggregates the (column, value) pairs map-side before the shuffle.
    """
    names = df.columns
    row = df.agg(*[_distinct_expr(df, n).alias(f"_d{i}") for i, n in enumerate(names)])
    return _report(row, names, [F.col(f"_d{i}") for i in range(len(names))], "n_distinct")


def _value_hash(df: DataFrame, name: str):
    """A 64-bit hash of the present value (NaN missing, -0.0 the same as 0.0)."""
    v = present_value(df, name)
    if isinstance(field(df, name).dataType, (T.FloatType, T.DoubleType)):
        v = v + F.lit(0.0)
    return F.when(v.isNotNull(), F.xxhash64(v))


def distinct_counts_approx(df: DataFrame, rsd: float = APPROX_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct non-missing values per column, exact where small.

    Every row is stacked into (column, value hash) pairs and one
    HyperLogLog++ sketch per column estimates the distinct hashes: one pass,
    bounded memory per task, and no shuffle of the values themselves.
    Columns estimated at ``exact_below`` or fewer are recounted exactly in a
    second pass over just those columns, so small counts (and roles) are exact.
    """
    names = df.columns
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("p"), _value_hash(df, n).alias("h")) for i, n in enumerate(names)])).alias("e")
    ).select("e.*")
    est = {r["p"]: r["n"] for r in stacked.groupBy("p").agg(F.approx_count_distinct("h", rsd).alias("n")).collect()}
    small = [i for i in range(len(names)) if est.get(i, 0) <= exact_below]
    exact = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[_distinct_expr(df, names[i]).alias(f"_d{i}") for i in small]
    )
    values = [F.col(f"_d{i}") if i in small else F.lit(est.get(i, 0)) for i in range(len(names))]
    return _report(exact, names, values, "n_distinct")


def distinct_at_most(df: DataFrame, name: str, k: int) -> bool:
    """Whether ``name`` has at most ``k`` distinct non-missing values, exactly.

    A small sketch screens the column; only a column estimated near ``k`` is
    counted exactly.
    """
    est = df.agg(F.approx_count_distinct(present_value(df, name), SCREEN_RSD)).first()[0]
    if est > max(EXACT_BELOW, 10 * k):
        return False
    return df.agg(_distinct_expr(df, name)).first()[0] <= k


def role_of(dt: T.DataType, n_distinct, max_categories: int = MAX_CATEGORIES):
    """Role expression for a column of type ``dt`` with ``n_distinct`` values."""
    if is_numeric(dt):
        return F.when(n_distinct > F.lit(max_categories), F.lit("continuous")).otherwise(F.lit("coded"))
    if is_text_like(dt):
        return F.lit("categorical")
    return F.lit("other")


def column_roles(df: DataFrame, max_categories: int = MAX_CATEGORIES, approximate: bool = False) -> DataFrame:
    """Every column with ``position, column_name, n_distinct, role``.

    With ``approximate``, ``n_distinct`` comes from :func:`distinct_counts_approx`
    (exact up to 100, an estimate above), which avoids shuffling every distinct
    value of long free-text columns; the roles are the same either way.
    """
    fields = df.schema.fields
    counts = distinct_counts_approx(df) if approximate else distinct_counts(df)
    role = F.lit("other")
    for i, f in enumerate(fields):
        role = F.when(F.col("position") == i, role_of(f.dataType, F.col("n_distinct"), max_categories)).otherwise(
            role
        )
    return counts.withColumn("role", role)


def group_label(df: DataFrame, name: str, max_categories: int = MAX_CATEGORIES):
    """The text label of a column used as a chart group, or ``ValueError``.

    A numeric column with at most ``max_categories`` distinct values becomes its
    values' text (integers as plain digits); text stays as it is and booleans
    become ``true``/``false``. Any other column cannot group a chart.
    """
    dt = field(df, name).dataType
    if is_numeric(dt):
        if not distinct_at_most(df, name, max_categories):
            raise ValueError(f"column {name!r} has more than {max_categories} distinct values")
        return present_value(df, name).cast("string")
    if isinstance(dt, T.StringType):
        return col(name)
    if isinstance(dt, T.BooleanType):
        return col(name).cast("string")
    raise ValueError(f"column {name!r} cannot be used as a group")


def as_categorical(df: DataFrame, name: str, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """The table with ``name`` turned into its group label; see :func:`group_label`."""
    label = group_label(df, name, max_categories)
    return df.select(*[label.alias(n) if n == name else col(n) for n in df.columns])
