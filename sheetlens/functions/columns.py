"""Column helpers shared by every operator.

Headers of uploaded sheets may hold dots, spaces or backticks, so every
reference to a column by name goes through :func:`col`. A cell is *missing*
when it is NULL, or NaN in a floating column; that is the one rule of
missingness used throughout the library.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """Reference a column by its exact header text."""
    return F.col("`" + name.replace("`", "``") + "`")


def field(df: DataFrame, name: str) -> T.StructField:
    """The schema field of ``name``, or ``ValueError`` if it is absent."""
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise ValueError(f"unknown column: {name!r}")


def is_numeric(dt: T.DataType) -> bool:
    """Integer, floating and decimal types count as numeric; booleans do not."""
    return isinstance(dt, T.NumericType)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_text_like(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.BooleanType))


def is_temporal(dt: T.DataType) -> bool:
    return isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType))


def missing_of(c: Column, dt: T.DataType) -> Column:
    """True where the cell is missing: NULL, or NaN for floating types."""
    if is_floating(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing(df: DataFrame, name: str) -> Column:
    return missing_of(col(name), field(df, name).dataType)


def present_value(df: DataFrame, name: str) -> Column:
    """The cell, with NaN turned into NULL so aggregates skip it."""
    f = field(df, name)
    c = col(name)
    if is_floating(f.dataType):
        return F.when(~F.isnan(c), c)
    return c


def all_of(conds: list[Column]) -> Column:
    """Conjunction of ``conds``; an empty list is TRUE."""
    if not conds:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conds)


def numeric_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if is_numeric(f.dataType)]


def type_name(dt: T.DataType) -> str:
    """Short SQL type name used in reports (``bigint``, ``double`` ...)."""
    return dt.simpleString()
