"""Opening a folder of sheets from its path alone, as one typed table in file order.

Nothing but the path is given: names and types come from the files, and the rows are
numbered as they stand in them, file after file.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..functions.tokens import null_if_token
from ..operators.columns import MAX_CATEGORIES
from ..operators.paging import PAGE_SIZE, number_rows, page_of
from ..session import materialize
from .csv import decide_types
from .files import filesystem, plain_path
from .sheetfile import BAD_WORKBOOK, EMPTY_FILE, SheetError, SheetReader, header_names, present_cell, sheet_names

NUMBERS = ("bigint", "double")


@dataclass(frozen=True)
class OpenedSheet:
    """One table opened from files: ``rows`` holds ``row_no`` and the typed columns ``c0``, ``c1``, ...

    Columns are held by position, since a header may bear any name, ``row_no`` among them.
    """

    rows: DataFrame
    names: list[str]
    types: list[str]

    def table(self) -> DataFrame:
        """The columns under their own names."""
        return self.rows.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(self.names)])

    def page(self, number: int, size: int = PAGE_SIZE) -> DataFrame:
        """A page of :meth:`table`, by the rows' numbers: nothing is sorted or skipped over."""
        if number < 1:
            raise ValueError("page numbers start at 1")
        rows = self.rows.where(F.col("row_no").between((number - 1) * size + 1, number * size))
        return OpenedSheet(rows, self.names, self.types).table()

    def cells(self, page_size: int = PAGE_SIZE) -> DataFrame:
        """Every cell: ``row_no, page_no, position, column_name, data_type, value, number``.

        ``number`` holds the values of numeric columns and ``value`` text and booleans.
        """

        def cell(i: int) -> Column:
            numeric = self.types[i] in NUMBERS
            value = F.lit(None).cast("string") if numeric else F.col(f"c{i}").cast("string")
            number = F.col(f"c{i}").cast("double") if numeric else F.lit(None).cast("double")
            return F.struct(F.lit(self.names[i]).alias("column_name"), F.lit(self.types[i]).alias("data_type"), value.alias("value"), number.alias("number"))

        cells = self.rows.select("row_no", F.posexplode(F.array(*map(cell, range(len(self.names))))).alias("position", "cell"))
        return cells.select("row_no", page_of(F.col("row_no"), page_size).alias("page_no"), "position", "cell.*")


@dataclass(frozen=True)
class _Layout:
    """Files with the same header."""

    names: list[str]
    first_file: str
    files: list[str]
    multiline: bool


def _layouts(spark: SparkSession, path: str) -> list[_Layout]:
    """The headers of all files, and whether quoted cells hold line breaks.

    One pass over the lines. Only files with such cells are later read by one task each.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        "value", plain_path(F.col("_metadata.file_path")).alias("file"), F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    heads = lines.where(F.length(F.trim("value")) > 0).groupBy("file").agg(
        F.min_by("value", "place").alias("head"), F.bool_or(quotes % 2 == 1).alias("multiline")
    )
    groups = heads.groupBy("head", "multiline").agg(F.min("file").alias("first_file"), F.collect_list("file").alias("files")).collect()
    found = []
    for group in groups:
        head = group["head"].removeprefix("﻿")
        if head.count('"') % 2 == 0:
            found.append(_Layout(header_names(next(csv.reader([head]))), group["first_file"], group["files"], group["multiline"]))
            continue
        for file in group["files"]:  # a line break inside a name: rare enough to open each such file
            names = next(csv.reader([_first_record(spark, file)]))
            found.append(_Layout(header_names(names), file, [file], True))
    return sorted(found, key=lambda layout: layout.first_file)


def _first_record(spark: SparkSession, file: str) -> str:
    """The first lines of a file up to the one that closes all quotes."""
    record = ""
    for row in spark.read.text(file).toLocalIterator():
        record += row[0] + "\n"
        if record.count('"') % 2 == 0:
            break
    return record


def _text_rows(spark: SparkSession, path: str, layout: _Layout, only: bool, place: dict[str, int]) -> DataFrame:
    """The rows of one layout's files as text in the combined columns, with their place in the files."""
    width = len(layout.names)
    raw = (
        spark.read.schema(", ".join([*(f"f{i} string" for i in range(width)), "broken string"]))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", layout.multiline)
        .option("columnNameOfCorruptRecord", "broken")
        .option("recursiveFileLookup", "true")
        .csv(path if only else layout.files)
    )
    # Both shorter and longer rows count as broken; only the longer ones have a separator too many.
    unquoted = F.regexp_replace("broken", r'"([^"]|"")*"', "")
    too_long = F.coalesce(F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) >= width, F.lit(False))
    file = plain_path(F.col("_metadata.file_path"))
    fields = {place[name.lower()]: null_if_token(F.col(f"f{i}")) for i, name in enumerate(layout.names)}
    return raw.select(
        F.when(too_long, F.raise_error(F.concat(F.lit("a row has more fields than the header of "), file))).otherwise(file).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        *[fields.get(i, F.lit(None).cast("string")).alias(f"c{i}") for i in range(len(place))],
    )


def open_csv(spark: SparkSession, path: str) -> OpenedSheet:
    """Open all CSV files under ``path`` as one table.

    Files are UTF-8 with a header row. Columns are aligned by name without regard to
    case, spelled as in the first file by name that has them, in the order in which they
    appear; a file without a column has no values there. Types are decided over all
    files. Blank lines are skipped, short rows padded, and a row with more fields than
    its header raises. Files without a line are skipped; without any file with a header
    this raises :class:`SheetError`. Rows are numbered from 1 by file name, then line.
    In files whose lines end in CR LF, a line break inside a cell is read as LF. Every
    different header is a scan of its own.
    """
    layouts = _layouts(spark, path)
    if not layouts:
        raise SheetError(EMPTY_FILE)
    names: dict[str, str] = {}
    for layout in layouts:
        for name in layout.names:
            names.setdefault(name.lower(), name)
    place = {key: i for i, key in enumerate(names)}
    rows = [_text_rows(spark, path, layout, len(layouts) == 1, place) for layout in layouts]
    text = rows[0]
    for more in rows[1:]:
        text = text.unionByName(more)
    # Written once: a second scan could be split differently, and would parse everything again.
    text = materialize(text, "opened-csv")
    types = decide_types(text.select(*[f"c{i}" for i in range(len(names))]))
    typed = [F.col(f"c{i}").cast(types[f"c{i}"]).alias(f"c{i}") for i in range(len(names))]
    numbered = number_rows(text, [F.col("file"), F.col("block")], F.col("place"))
    return OpenedSheet(numbered.select("row_no", *typed), list(names.values()), list(types.values()))


# ---------------------------------------------------------------------------
# Workbooks
# ---------------------------------------------------------------------------

# Rows that a task turns into columns at a time.
ROWS_AT_ONCE = 5_000
_WHOLE = re.compile(r"[+-]?[0-9]+\Z")
# Distinct values that a summary remembers of a column: one more than a coded column may have.
REMEMBERED = MAX_CATEGORIES + 1
_SUMMARY = (
    "file string, problem string, n_rows long, position int, column_name string, present long, "
    "numbers long, wholes long, booleans long, times long, some_values array<string>"
)


def _workbook_paths(spark: SparkSession, path: str) -> DataFrame:
    """The ``.xlsx`` files under ``path``, without reading them."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(path)
    return found.select(plain_path(F.col("path")).alias("file"))


def _open_sheet(file: str) -> SheetReader:
    files, path = filesystem(file)
    return SheetReader(files.open_input_file(path))


class _ColumnSummary:
    """What is known of a column after any number of its cells."""

    def __init__(self):
        self.present = 0
        self.kinds = dict.fromkeys(("n", "whole", "b", "d"), 0)
        self.values: set[str] = set()

    def add(self, value: str, kind: str) -> None:
        self.present += 1
        if kind in self.kinds:
            self.kinds[kind] += 1
        if kind == "n":
            self.kinds["whole"] += _WHOLE.match(value) is not None
            if len(self.values) < REMEMBERED:
                self.values.add(repr(float(value) + 0.0))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every column of every workbook, and one for a workbook without any or that cannot be read."""
    schema = pa.schema([
        *((n, pa.string()) for n in ("file", "problem")), ("n_rows", pa.int64()), ("position", pa.int32()), ("column_name", pa.string()),
        *((n, pa.int64()) for n in ("present", "numbers", "wholes", "booleans", "times")), ("some_values", pa.list_(pa.string())),
    ])
    for file in (file for batch in batches for file in batch.column(0).to_pylist()):
        columns: dict[int, _ColumnSummary] = {}
        header, n_rows = None, 0
        try:
            for cells in _open_sheet(file).rows():
                if header is None:
                    header = cells
                    continue
                n_rows += 1
                for i, cell in cells.items():
                    value, kind = present_cell(cell)
                    summary = columns.setdefault(i, _ColumnSummary())
                    if value is not None:
                        summary.add(value, kind)
        except Exception:  # whatever is wrong with one workbook, the others are read
            yield pa.RecordBatch.from_pylist([{"file": file, "problem": BAD_WORKBOOK}], schema)
            continue
        header = header or {}
        names = sheet_names(header, max([*header, *columns], default=-1) + 1)
        rows = [{"file": file, "n_rows": n_rows}] if not names else []
        for i, name in enumerate(names):
            s = columns.get(i, _ColumnSummary())
            kinds = dict(zip(("numbers", "wholes", "booleans", "times"), s.kinds.values(), strict=True))
            rows.append({"file": file, "n_rows": n_rows, "position": i, "column_name": name, "present": s.present, **kinds, "some_values": sorted(s.values)})
        yield pa.RecordBatch.from_pylist(rows, schema)


def summarise_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Per workbook under ``path`` and column: rows, present cells, their kinds and a few values.

    A task reads a workbook row by row, so its memory does not grow with the sheet. The
    result is written once. A file that is no workbook has one row with its ``problem``.
    """
    return materialize(_workbook_paths(spark, path).mapInArrow(_summaries, _SUMMARY), "workbook-summaries")


def workbook_columns(summaries: DataFrame) -> DataFrame:
    """Every column over all workbooks: ``position, column_name, kind, data_type, role, missing, present``.

    Columns are aligned by name without regard to case and stand in the order of the
    first workbook by name that has them. ``kind`` is number, boolean or timestamp if all
    present cells are of it, otherwise text; a column without any is number. ``role`` is
    the one the chart view gives: continuous (a number with more than 10 distinct values),
    coded, categorical or other. A workbook without the column adds its rows to ``missing``.
    """
    rows = summaries.where("problem is null").groupBy("file").agg(F.max("n_rows").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"))
    every = summaries.where("position is not null").groupBy(F.lower("column_name").alias("key")).agg(
        F.min(F.struct("file", "position", "column_name")).alias("first"),
        *[F.sum(n).alias(n) for n in ("present", "numbers", "wholes", "booleans", "times")],
    )
    values = summaries.select(F.lower("column_name").alias("key"), F.explode("some_values").alias("value"))
    n_values = values.groupBy("key").agg(F.count_distinct("value").alias("n_values"))
    present = F.col("present")
    kind = F.when(F.col("numbers") == present, "number").when(F.col("booleans") == present, "boolean").when(F.col("times") == present, "timestamp").otherwise("text")
    data_type = (
        F.when((F.col("kind") == "number") & (present > 0) & (F.col("wholes") == present), "bigint")
        .when(F.col("kind") == "number", "double").when(F.col("kind") == "timestamp", "timestamp_ntz").when(F.col("kind") == "boolean", "boolean").otherwise("string")
    )
    role = (
        F.when(F.col("kind") == "timestamp", "other").when(F.col("kind") != "number", "categorical")
        .when(F.col("n_values") > MAX_CATEGORIES, "continuous").otherwise("coded")
    )
    # One row per column name: the table's header.
    position = F.row_number().over(Window.orderBy("first")) - 1
    named = every.join(n_values, "key", "left").withColumn("kind", kind).crossJoin(F.broadcast(rows))
    return named.select(
        position.alias("position"), F.col("first.column_name").alias("column_name"), "kind", data_type.alias("data_type"), role.alias("role"),
        (F.col("n_rows") - present).alias("missing"), present,
    )


def open_workbooks(spark: SparkSession, path: str) -> OpenedSheet:
    """Open the first sheets of all workbooks under ``path`` as one table.

    Names, order and types are those of :func:`workbook_columns`, and rows are numbered
    by file name, then row. Files that are no workbooks are left out;
    :func:`summarise_workbooks` names them. Without any column this raises
    :class:`SheetError`.
    """
    summaries = summarise_workbooks(spark, path)
    columns = workbook_columns(summaries).orderBy("position").collect()
    if not columns:
        raise SheetError(EMPTY_FILE)
    place = {c["column_name"].lower(): i for i, c in enumerate(columns)}
    schema = pa.schema([("file", pa.string()), ("place", pa.int64()), *((f"c{i}", pa.string()) for i in range(len(place)))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.column(0).to_pylist()):
            rows = _open_sheet(file).rows()
            header = next(rows, {})
            names: list[str] = []
            for first, chunk in enumerate(iter(lambda rows=rows: list(islice(rows, ROWS_AT_ONCE)), [])):
                width = max([*header, *(i for cells in chunk for i in cells)], default=-1) + 1
                if width > len(names):  # names do not depend on the columns after them
                    names = sheet_names(header, width)
                texts: list[list] = [[None] * len(chunk) for _ in place]
                for r, cells in enumerate(chunk):
                    for i, cell in cells.items():
                        texts[place[names[i].lower()]][r] = present_cell(cell)[0]
                numbers = pa.array(range(first * ROWS_AT_ONCE, first * ROWS_AT_ONCE + len(chunk)), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([file] * len(chunk)), numbers, *(pa.array(t, pa.string()) for t in texts)], schema=schema)

    fields = ", ".join(["file string", "place long", *(f"c{i} string" for i in range(len(place)))])
    text = materialize(summaries.where("problem is null").select("file").distinct().mapInArrow(read, fields), "opened-workbooks")
    numbered = number_rows(text, [F.col("file")], F.col("place"))
    typed = [F.col(f"c{i}").cast(c["data_type"]).alias(f"c{i}") for i, c in enumerate(columns)]
    return OpenedSheet(numbered.select("row_no", *typed), [c["column_name"] for c in columns], [c["data_type"] for c in columns])
