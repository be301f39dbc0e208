"""Scalar expressions for presenting results: rounding, strength bands, text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import is_temporal

# Correlation strength bands as the profile table colours them: rounded r of at
# least 0.75 is strong_positive, at most -0.75 strong_negative, otherwise an
# absolute value of at least 0.4 is moderate, and the rest weak.
STRONG = 0.75
MODERATE = 0.4


def round2(c: Column) -> Column:
    """Round to 2 places, half to even on the value times 100, with no -0.0."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def corr_band(r: Column) -> Column:
    """Strength band of an already rounded correlation; NULL is ``undefined``."""
    return (
        F.when(r.isNull(), F.lit("undefined"))
        .when(r >= F.lit(STRONG), F.lit("strong_positive"))
        .when(r <= F.lit(-STRONG), F.lit("strong_negative"))
        .when(F.abs(r) >= F.lit(MODERATE), F.lit("moderate"))
        .otherwise(F.lit("weak"))
    )


def as_text(c: Column, dt: T.DataType) -> Column:
    """A typed value as display text.

    Integers become digits, doubles a decimal text that reads back as the same
    double, booleans ``true``/``false`` and timestamps ``YYYY-MM-DD HH:MM:SS``
    with up to six fraction digits and no trailing zeros.
    """
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return (c + F.lit(0.0)).cast("string")
    if is_temporal(dt):
        return c.cast(T.TimestampNTZType()).cast("string") if isinstance(dt, T.DateType) else c.cast("string")
    return c.cast("string")
