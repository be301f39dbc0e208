"""Missing-value tokens and the type-inference patterns of the CSV reader.

A sheet's reader turns a whole cell into a missing value when it equals one
of these tokens exactly (case-sensitive, no trimming, so ``' NA '`` stays a
value). The list is the reader's default missing-value vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 default missing-value tokens of the spreadsheet reader, in code-point order.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

NULL_TOKEN_SET = frozenset(NULL_TOKENS)

# Whole-cell patterns of the typed values the reader recognises.
INT_PATTERN = r"^[+-]?[0-9]+\z"
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?inf\z"
BOOL_TRUE = ("True", "TRUE", "true")
BOOL_FALSE = ("False", "FALSE", "false")
BOOL_SPELLINGS = BOOL_TRUE + BOOL_FALSE


def is_token(c: Column) -> Column:
    """True where the text cell is one of the missing-value tokens."""
    return c.isin(*NULL_TOKENS)


def null_if_token(c: Column) -> Column:
    """The text cell, or NULL when it is a missing-value token."""
    return F.when(c.isNull() | is_token(c), F.lit(None).cast("string")).otherwise(c)
