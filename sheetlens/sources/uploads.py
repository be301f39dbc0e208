"""Uploaded sheets as one long table of cells, profiled with Spark.

Every file keeps its own header and column types, so the files cannot share
one wide schema. Instead each file is parsed inside a Spark task (one row of
the files table per file) into *cells*:

``file_id, status, reason, format, file_name, n_rows, row_no, position,
column_name, value, kind``

* a refused file gives one row with ``status = 'rejected'`` and its reason;
* a loaded file gives its header as ``row_no = 0`` (carrying ``file_name``
  and ``n_rows``) and one row per data cell from ``row_no = 1``, ``value``
  NULL for missing cells.

The cell table is written once to the checkpoint folder, cutting the parse
out of the lineage; type inference, statistics, roles, frequencies and
correlations are grouped aggregates over it, keyed by ``(file_id, position)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.memory import release_memory
from ..functions.tokens import BOOL_SPELLINGS, FLOAT_PATTERN, INT_PATTERN
from ..session import materialize as write_and_reread
from . import sheetfile

CELL_SCHEMA = (
    "file_id long, status string, reason string, format string, file_name string, n_rows long, "
    "row_no long, position int, column_name string, value string, kind string"
)

# How many cells a parsing task hands to Spark at a time.
CELL_CHUNK = 50_000
# About how much of the files' bodies one task parses.
BYTES_PER_TASK = 4 << 20

LOADED = "loaded"
REJECTED = "rejected"


_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
_ARROW_SCHEMA = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, CELL_SCHEMA.split(","))])


def _parse_one(name: str, body: bytes, mode: str):
    """(format, names, rows) where rows are lists of texts, or of (text, kind) for a workbook."""
    if mode == "escaped":
        return "csv", *sheetfile.read_escaped_csv_bytes(body)
    reason = sheetfile.admission(name, len(body))
    if reason is not None:
        raise sheetfile.SheetError(reason)
    ext = sheetfile.extension(name)
    return (ext, *(sheetfile.read_csv_bytes(body) if ext == "csv" else sheetfile.read_xlsx_bytes(body)))


def _cell_batch(n: int, **columns) -> pa.RecordBatch:
    """``n`` rows of the cell table; a single value fills its column, and columns not given are NULL."""

    def column(field: pa.Field) -> pa.Array:
        value = columns.get(field.name)
        if value is None:
            return pa.nulls(n, field.type)
        if isinstance(value, str | int):
            return pa.repeat(pa.scalar(value, field.type), n)
        return value if isinstance(value, pa.Array) else pa.array(value, field.type)

    return pa.RecordBatch.from_arrays(list(map(column, _ARROW_SCHEMA)), schema=_ARROW_SCHEMA)


def _file_cells(file_id: int, name: str, body: bytes, mode: str) -> Iterator[pa.RecordBatch]:
    """One file's header and cells, at most about ``CELL_CHUNK`` at a time."""
    try:
        fmt, names, rows = _parse_one(name, body, mode)
    except sheetfile.SheetError as e:
        yield _cell_batch(1, file_id=file_id, status=REJECTED, reason=e.reason, file_name=name)
        return
    known = {"file_id": file_id, "status": LOADED, "format": fmt, "file_name": name, "n_rows": len(rows), "row_no": 0}
    if not names:  # a blank sheet has neither columns nor rows
        yield _cell_batch(1, **known)
        return
    width, header = len(names), pa.array(names, pa.string())
    yield _cell_batch(width, **known, position=range(width), column_name=header, value=header)
    step = max(1, CELL_CHUNK // width)
    for first in range(0, len(rows), step):
        some = rows[first : first + step]
        cells = [cell for row in some for cell in row]
        values, kinds = zip(*cells, strict=True) if fmt == "xlsx" else (cells, None)
        position = np.tile(np.arange(width, dtype=np.int32), len(some))
        row_no = np.repeat(np.arange(first + 1, first + len(some) + 1), width)
        yield _cell_batch(len(cells), file_id=file_id, row_no=row_no, position=position, column_name=header.take(pa.array(position)), value=values, kind=kinds)


def _parser(mode: str):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        # One body at a time leaves the batch, so a task never holds a second copy of its files.
        files = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns, strict=True))
        for cells in (cells for file in files for cells in _file_cells(*file, mode)):
            held.append(cells)
            size += cells.num_rows
            if size >= CELL_CHUNK:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
        del held
        release_memory()

    return parse


def _dealt_out(files: DataFrame) -> DataFrame:
    """The files spread over so many tasks that each gets about ``BYTES_PER_TASK``.

    Spark sizes tasks by compressed bytes and hands them thousands of rows at a time. Parsing
    takes far longer than moving the bodies, and a task would hold all bodies of its batch.
    """
    n, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, -(-size // BYTES_PER_TASK))
    return files.repartition(max(1, min(n, tasks)), "file_id")


def read_sheets(files: DataFrame, mode: str = "sheets", materialize: bool = True, deal_out: bool = True) -> DataFrame:
    """Parse a table of files (``file_id, file_name, body``) into cells.

    ``mode`` is ``'sheets'`` (admit csv and xlsx by case-insensitive
    extension) or ``'escaped'`` (every given file read as Latin-1 CSV with
    backslash escapes). The cells are written to the checkpoint folder and
    read back unless ``materialize`` is False. Files are spread over the tasks by their
    size, which reads ``files`` twice; ``deal_out=False`` leaves them where they are.
    """
    files = files.select("file_id", "file_name", "body")
    cells = (_dealt_out(files) if deal_out else files).mapInArrow(_parser(mode), CELL_SCHEMA)
    if not materialize:
        return cells
    return write_and_reread(cells, "cells")


def file_status(cells: DataFrame) -> DataFrame:
    """One row per file: ``file_id, file_name, status, reason, format, n_rows, n_cols``."""
    heads = cells.where(F.col("row_no").isNull() | (F.col("row_no") == 0))
    return heads.groupBy("file_id").agg(
        F.first("file_name", ignorenulls=True).alias("file_name"),
        F.first("status", ignorenulls=True).alias("status"),
        F.first("reason", ignorenulls=True).alias("reason"),
        F.first("format", ignorenulls=True).alias("format"),
        F.max("n_rows").alias("n_rows"),
        F.count("position").alias("n_cols"),
    )


def header(cells: DataFrame) -> DataFrame:
    """``file_id, position, column_name, format`` of every loaded file."""
    heads = cells.where((F.col("row_no") == 0) & F.col("position").isNotNull())
    return heads.select("file_id", "position", "column_name", "format")


def data_cells(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("row_no") >= 1).select("file_id", "row_no", "position", "column_name", "value", "kind")


def infer_types(cells: DataFrame) -> DataFrame:
    """Each loaded file's column types: ``file_id, position, column_name, format, data_type, mean_value, n_present, whole``.

    ``mean_value`` is the mean of the cells that read as finite numbers, taken in the
    same pass; numeric jobs use it to centre values. ``n_present`` counts the cells that
    are not missing, and ``whole`` says whether all of them are whole numbers.

    CSV columns by their non-missing text (all integers: bigint; all numbers,
    exponents or inf: double; all true/false spellings: boolean; otherwise
    string); workbook columns by their cell kinds. A column without a present
    cell is double.
    """
    v = F.col("value")

    def every(cond: Column) -> Column:
        return F.bool_and(F.when(v.isNotNull(), cond))

    flags = data_cells(cells).groupBy("file_id", "position").agg(
        F.count(v).alias("_present"),
        every(v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull()).alias("_int"),
        every(v.rlike(FLOAT_PATTERN)).alias("_float"),
        every(v.isin(*BOOL_SPELLINGS)).alias("_bool"),
        every(F.col("kind") == "n").alias("_n"),
        every(F.col("kind") == "b").alias("_b"),
        every(F.col("kind") == "d").alias("_d"),
        F.avg(F.when(F.abs(v.try_cast("double")) < float("inf"), v.try_cast("double"))).alias("_mean"),
        every(v.try_cast("double").try_cast("bigint") == v.try_cast("double")).alias("_whole"),
    )
    h = header(cells)
    j = h.join(flags, on=["file_id", "position"], how="left")
    none = F.coalesce(F.col("_present"), F.lit(0)) == 0
    csv_type = (
        F.when(none, "double")
        .when(F.col("_int"), "bigint")
        .when(F.col("_float"), "double")
        .when(F.col("_bool"), "boolean")
        .otherwise("string")
    )
    xlsx_type = (
        F.when(none, "double")
        .when(F.col("_n") & F.col("_int"), "bigint")
        .when(F.col("_n"), "double")
        .when(F.col("_b"), "boolean")
        .when(F.col("_d"), "timestamp")
        .otherwise("string")
    )
    return j.select(
        "file_id",
        "position",
        "column_name",
        "format",
        F.when(F.col("format") == "xlsx", xlsx_type).otherwise(csv_type).alias("data_type"),
        F.col("_mean").alias("mean_value"),
        F.coalesce("_present", F.lit(0)).alias("n_present"),
        F.coalesce("_whole", F.lit(False)).alias("whole"),
    )


NUMERIC_TYPES = ("bigint", "double")


def typed_cells(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Data cells with their column's type and typed forms.

    Adds ``data_type``; ``num`` (the double value of numeric cells); ``key``, a
    struct ordering values natively (integers, doubles, then text with false
    before true); and ``text``, the value as display text.
    """
    from ..operators.common import join_per_group

    d = join_per_group(
        data_cells(cells), types.select("file_id", "position", "data_type", "mean_value"), on=["file_id", "position"]
    )
    v = F.col("value")
    t = F.col("data_type")
    as_long = v.try_cast("bigint")
    as_double = v.try_cast("double") + F.lit(0.0)
    lower = F.lower(v)
    key = F.struct(
        F.when(t == "bigint", as_long).alias("l"),
        F.when(t == "double", as_double).alias("d"),
        F.when(t == "boolean", lower).when(t.isin("string", "timestamp"), v).alias("t"),
    )
    text = (
        F.when(t == "bigint", as_long.cast("string"))
        .when(t == "double", as_double.cast("string"))
        .when(t == "boolean", lower)
        .otherwise(v)
    )
    num = F.when(t == "bigint", as_long.cast("double")).when(t == "double", as_double)
    return d.select(
        "file_id",
        "row_no",
        "position",
        "column_name",
        "value",
        "data_type",
        "mean_value",
        F.when(v.isNotNull(), key).alias("key"),
        F.when(v.isNotNull(), text).alias("text"),
        num.alias("num"),
    )


def _write_file(key: tuple[pa.Scalar], cells: pa.Table) -> pa.Table:
    """One file in its own format from its header and cells, which may come in any order."""
    row_no, position = (cells[name].to_numpy() for name in ("row_no", "position"))
    heads = np.flatnonzero(row_no == 0)
    first = cells.slice(heads[0], 1).to_pylist()[0]
    names = cells["column_name"].take(pa.array(heads[np.argsort(position[heads])])).to_pylist() if first["position"] is not None else []
    data = np.flatnonzero(row_no > 0)
    numbers, row = np.unique(row_no[data], return_inverse=True)
    # Where each cell of the sheet stands in the table; cells that it lacks are missing.
    at = np.full(len(numbers) * len(names), -1)
    at[row * len(names) + position[data].astype(np.int64)] = data
    at = pa.array(at, mask=at < 0)
    flat = cells["value"].take(at).to_pylist()
    if first["format"] == "xlsx":
        flat = list(zip(flat, cells["kind"].take(at).to_pylist(), strict=True))
    rows = [flat[i : i + len(names)] for i in range(0, len(flat), len(names) or 1)]
    write = sheetfile.write_xlsx_bytes if first["format"] == "xlsx" else sheetfile.write_csv_bytes
    return pa.table({"file_id": pa.array([key[0].as_py()], pa.int64()), "file_name": [first["file_name"]], "body": pa.array([write(names, rows)], pa.binary())})


def write_sheets(cells: DataFrame) -> DataFrame:
    """Serialise loaded files' cells back into files in their own format.

    Returns ``file_id, file_name, body``. A file is one unit of work (one
    group), as it was when it arrived as one body.
    """
    parts = cells.where(F.col("row_no") >= 0).select("file_id", "file_name", "format", "row_no", "position", "column_name", "value", "kind")
    return parts.groupBy("file_id").applyInArrow(_write_file, "file_id long, file_name string, body binary")
