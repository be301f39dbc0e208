"""Paged previews of a table in a caller-chosen order.

Pages are numbered from 1 and hold ``size`` rows; a page past the end is
empty and a page number below 1 is refused. The caller supplies a unique order
key (for example ``_metadata.row_index`` of a Parquet scan for file order).
Each task keeps only its best ``offset + size`` rows and the driver merges
those, so a page never sorts the whole table; deep pages cost more, and
exports belong to the sinks.

To number all rows, or to reach any page at the same cost, :func:`number_rows` counts
the rows of each file or split and adds up the counts, without sorting the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import materialize
from .common import join_per_group

PAGE_SIZE = 100


def page(df: DataFrame, order_by: Sequence[str | Column], number: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """Rows ranked ``size * (number - 1) + 1`` to ``size * number`` in ``order_by`` order."""
    if number < 1:
        raise ValueError("page numbers start at 1")
    if size < 1:
        raise ValueError("page size must be positive")
    keys = [col(k) if isinstance(k, str) else k for k in order_by]
    return df.orderBy(*keys).offset((number - 1) * size).limit(size)


def page_count(df: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """One row, ``total_pages``: ceil(rows / size), so 0 rows give 0 pages."""
    return df.agg(F.expr(f"(count(1) + {size - 1}) div {size}").cast("long").alias("total_pages"))


def file_order(df: DataFrame) -> list[Column]:
    """An order key for a Parquet scan's file order: file path, then row index.

    Use it as ``page(df, file_order(df), n)`` on a DataFrame read directly
    from Parquet files, to page through rows in the order they were written.
    """
    return [df["_metadata.file_path"], df["_metadata.row_index"]]


def page_of(row_no: Column, size: int = PAGE_SIZE) -> Column:
    """The page, from 1, on which the row with this number stands."""
    return F.call_function("div", row_no - 1, F.lit(size)) + 1


def number_rows(df: DataFrame, stretch: Sequence[Column], position: Column, name: str = "row_no") -> DataFrame:
    """``df`` with the number of each row, from 1 without gaps, in the column ``name``.

    Rows come in stretches, such as files or splits of files. The columns of ``stretch``
    order the stretches, and ``position`` numbers the rows of one consecutively, from any
    value on. A column that already bears the name is replaced. Only the table of
    stretches is sorted; it has as many rows as Spark's own list of file splits.
    """
    keys = [f"_stretch_{i}" for i in range(len(stretch))]
    kept = [col(c) for c in df.columns if c.lower() != name.lower()]
    placed = df.select(*[c.alias(k) for c, k in zip(stretch, keys, strict=True)], position.alias("_position"), *kept)
    sizes = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.min("_position").alias("_first"))
    earlier = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1
    offsets = materialize(sizes.select(*keys, before.alias("_offset")), "row-offsets")
    return join_per_group(placed, offsets, keys).select((F.col("_position") + F.col("_offset")).alias(name), *kept)


def number_in_file_order(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Number the rows of a table read directly from Parquet files, file after file by name."""
    path, index = file_order(df)
    return number_rows(df, [F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))], index, name)
