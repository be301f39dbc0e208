"""Scalar helpers: column references, the missing test, tokens and formatting."""

from .columns import (
    all_of,
    col,
    field,
    is_floating,
    is_numeric,
    is_temporal,
    is_text_like,
    missing,
    missing_of,
    numeric_fields,
    present_value,
)
from .formatting import as_text, corr_band, round2
from .tokens import NULL_TOKENS, is_token, null_if_token

__all__ = [
    "NULL_TOKENS",
    "all_of",
    "as_text",
    "col",
    "corr_band",
    "field",
    "is_floating",
    "is_numeric",
    "is_temporal",
    "is_text_like",
    "is_token",
    "missing",
    "missing_of",
    "null_if_token",
    "numeric_fields",
    "present_value",
    "round2",
]
