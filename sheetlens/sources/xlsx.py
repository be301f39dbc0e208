"""Workbook sink and source: sharded ``.xlsx`` export and a multi-workbook reader.

Spark has no Excel format, so each task writes and reads whole workbooks with
the standard ``zipfile`` module and plain SpreadsheetML. The sink streams a
partition's rows into workbooks of one sheet, starting a new workbook at the
sheet limit; the reader parses the first sheet of every workbook in a folder
and aligns columns by header name, so the export reads back as one table.
"""

from __future__ import annotations

import datetime as dt
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col, is_floating, is_temporal
from ..functions.memory import release_memory
from ..functions.tokens import null_if_token
from ..session import materialize
from . import sheetfile
from .csv import _refuse_own_input
from .files import filesystem, plain_path

# Rows per sheet in the xlsx format, the header row included.
SHEET_ROW_LIMIT = 1_048_576
# Where tasks write inside the new folder; readers skip names that start like this.
_ATTEMPTS = "_attempts"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
    "</Relationships>"
)
# Style 1 shows a date-time with milliseconds.
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss.000"/></numFmts>'
    '<fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs>'
    "</styleSheet>"
)
_SHEET_HEAD = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
)
_SHEET_TAIL = "</sheetData></worksheet>"


def _column_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


# Characters that XML cannot hold, and text that looks like their escapes.
_UNWRITABLE = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def _text_xml(value: str) -> str:
    # Escape markup and keep carriage returns, which XML parsers would fold away.
    value = _UNWRITABLE.sub(lambda m: f"_x{ord(m[0]):04X}_", value)
    return escape(value).replace("\r", "&#13;")


def _cell_xml(ref: str, value, kind: str) -> str:
    if value is None:
        return ""
    if kind == "s":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_text_xml(str(value))}</t></is></c>'
    if kind == "b":
        return f'<c r="{ref}" t="b"><v>{1 if value else 0}</v></c>'
    if kind == "i":
        return f'<c r="{ref}"><v>{value}</v></c>'
    if kind == "d":
        delta = value - dt.datetime(1899, 12, 30)
        serial = delta.days + (delta.seconds * 1_000_000 + delta.microseconds) / 86_400_000_000
        return f'<c r="{ref}" s="1"><v>{serial!r}</v></c>'
    return f'<c r="{ref}"><v>{value!r}</v></c>'


def _kinds(schema: T.StructType) -> list[str]:
    out = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.BooleanType):
            out.append("b")
        elif is_temporal(t):
            out.append("d")
        elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
            out.append("i")
        elif isinstance(t, T.NumericType):
            out.append("n")
        else:
            out.append("s")
    return out


def _workbook_writer(folder: str, names: list[str], kinds: list[str], rows_per_book: int):
    letters = [_column_letters(i) for i in range(len(names))]
    header = "".join(_cell_xml(f"{letters[i]}1", n, "s") for i, n in enumerate(names))

    def write(batches):
        import pandas as pd
        from pyspark import TaskContext

        fs_, base = filesystem(folder)
        fs_.create_dir(f"{base}/{_ATTEMPTS}", recursive=True)
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        done = []
        state = {"zip": None, "sheet": None, "rows": 0, "seq": 0, "path": None, "stream": None}

        def open_book():
            path = f"part-{part:05d}-{state['seq']:04d}.xlsx"
            stream = fs_.open_output_stream(f"{base}/{_ATTEMPTS}/{attempt}-{path}")
            z = zipfile.ZipFile(stream, "w", compression=zipfile.ZIP_DEFLATED)
            for name, body in (
                ("[Content_Types].xml", _CONTENT_TYPES),
                ("_rels/.rels", _ROOT_RELS),
                ("xl/workbook.xml", _WORKBOOK),
                ("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS),
                ("xl/styles.xml", _STYLES),
            ):
                z.writestr(name, body)
            sheet = z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
            sheet.write((_SHEET_HEAD + f'<row r="1">{header}</row>').encode("utf-8"))
            state.update(zip=z, sheet=sheet, rows=0, path=path, stream=stream)

        def close_book():
            state["sheet"].write(_SHEET_TAIL.encode("utf-8"))
            state["sheet"].close()
            state["zip"].close()
            state["stream"].close()
            done.append((state["path"], state["rows"]))
            state["seq"] += 1
            state["zip"] = None

        for pdf in batches:
            values = [pdf[n].tolist() for n in names]
            for r in range(len(pdf)):
                if state["zip"] is None:
                    open_book()
                state["rows"] += 1
                rn = state["rows"] + 1
                cells = []
                for i in range(len(names)):
                    v = values[i][r]
                    if pd.isna(v):
                        continue
                    if kinds[i] == "d":
                        v = pd.Timestamp(v).to_pydatetime()
                    cells.append(_cell_xml(f"{letters[i]}{rn}", v, kinds[i]))
                state["sheet"].write(f'<row r="{rn}">{"".join(cells)}</row>'.encode("utf-8"))
                if state["rows"] >= rows_per_book:
                    close_book()
        if state["zip"] is not None:
            close_book()
        release_memory()
        if done:
            yield pd.DataFrame({"name": [p for p, _ in done], "attempt": attempt, "n_rows": [n for _, n in done]})

    return write


def _publisher(folder: str):
    """Give the workbooks of the attempts that counted their final names; a second run finds nothing to do."""

    def publish(batches):
        import pandas as pd

        fs_, base = filesystem(folder)
        for pdf in batches:
            for name, attempt in zip(pdf["name"], pdf["attempt"]):
                written = f"{base}/{_ATTEMPTS}/{attempt}-{name}"
                if fs_.get_file_info(written).type.name != "NotFound":
                    fs_.move(written, f"{base}/{name}")
            yield pd.DataFrame({"path": base + "/" + pdf["name"], "n_rows": pdf["n_rows"]})

    return publish


def sink_excel(df: DataFrame, path: str, rows_per_sheet: int = SHEET_ROW_LIMIT) -> DataFrame:
    """Write ``df`` as ``.xlsx`` workbooks of one sheet into the new folder ``path``.

    Every task writes its own workbooks, starting a new one when a sheet
    reaches ``rows_per_sheet`` rows (header included). They appear in the folder only
    once all tasks have ended, and only those of one attempt of each task, so a failed
    or repeated attempt leaves none behind. Missing cells are left
    empty, booleans are boolean cells and timestamps date-time cells. Returns
    the list of workbooks written: ``path, n_rows``. Refuses a path the input
    reads from.
    """
    _refuse_own_input(df, path)
    spark = df.sparkSession
    fs_, base = filesystem(path)
    if fs_.get_file_info(base).type.name != "NotFound":
        raise ValueError(f"output path {path!r} already exists")
    names = df.columns
    kinds = _kinds(df.schema)
    # Integers travel as exact text (pandas would turn a column with gaps into
    # floats) and NaN as a missing cell.
    prepared = df.select(
        *[
            (
                F.when(~F.isnan(col(f.name)), col(f.name))
                if is_floating(f.dataType)
                else col(f.name).cast("string")
                if k == "i"
                else col(f.name)
            ).alias(f.name)
            for f, k in zip(df.schema.fields, kinds)
        ]
    )
    books = prepared.mapInPandas(_workbook_writer(path, names, kinds, rows_per_sheet - 1), "name string, attempt long, n_rows long")
    # Spark keeps the rows of one attempt of every task, which decides whose workbooks count.
    books = materialize(books, "written-workbooks")
    listing = path.rstrip("/") + "_workbooks"
    books.mapInPandas(_publisher(path), "path string, n_rows long").write.parquet(listing)
    if fs_.get_file_info(f"{base}/{_ATTEMPTS}").type.name != "NotFound":
        fs_.delete_dir(f"{base}/{_ATTEMPTS}")  # made above, in a folder that did not exist
    return spark.read.parquet(listing)


# Rows that a task turns into columns at a time.
ROWS_AT_ONCE = 5_000


def _sheet_reader(names: list[str], tokens_missing: bool):
    """Read workbooks row by row from their paths, so that memory does not grow with a sheet."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            fs_, place = filesystem(path)
            with fs_.open_input_file(place) as file:
                rows = sheetfile.sheet_rows(file)
                header, index, width = next(rows, {}), {}, 0
                while some := list(islice(rows, ROWS_AT_ONCE)):
                    reach = max([*header, *(i for cells in some for i in cells)], default=-1) + 1
                    if reach > width:  # names do not depend on the columns after them
                        width, index = reach, {name: i for i, name in enumerate(sheetfile.sheet_names(header, reach))}
                    places = [index.get(name) for name in names]
                    columns = [[sheetfile.present_cell(cells.get(i, (None, None)), tokens_missing)[0] for cells in some] for i in places]
                    yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) for texts in columns], names)
        release_memory()

    return read


def scan_excel(spark: SparkSession, path: str, schema: T.StructType | str, tokens_missing: bool = True) -> DataFrame:
    """Read the first sheet of every workbook under ``path`` into ``schema``.

    Columns are matched by header name; a workbook lacking a column gives
    NULL there. Missing-value tokens become NULL, or stay in text columns when
    ``tokens_missing`` is false, and each column is cast to its schema type. Parallelism is one task per workbook file.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    names = [f.name for f in schema.fields]
    text_schema = ", ".join(f"`{n}` string" for n in names)
    books = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(plain_path(F.col("path")).alias("path"))
    )
    raw = books.mapInArrow(_sheet_reader(names, tokens_missing), text_schema)
    out = []
    for f in schema.fields:
        text = isinstance(f.dataType, T.StringType)
        v = col(f.name) if text and not tokens_missing else null_if_token(col(f.name))
        out.append((v if text else v.cast(f.dataType)).alias(f.name))
    return raw.select(*out)


def workbook_bytes(names: list[str], rows: list[list[tuple[str | None, str | None]]]) -> bytes:
    """An in-memory one-sheet workbook of (value text, kind) cells.

    Kinds: ``n`` number text, ``b`` ``true``/``false``, ``d`` timestamp text,
    ``s`` (or None) text.
    """
    import io

    letters = [_column_letters(i) for i in range(len(names))]
    parts = [_SHEET_HEAD, '<row r="1">', "".join(_cell_xml(f"{letters[i]}1", n, "s") for i, n in enumerate(names)), "</row>"]
    for r, row in enumerate(rows, start=2):
        cells = []
        for i, (value, kind) in enumerate(row):
            if value is None:
                continue
            ref = f"{letters[i]}{r}"
            if kind == "n":
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif kind == "b":
                cells.append(_cell_xml(ref, value == "true", "b"))
            elif kind == "d":
                cells.append(_cell_xml(ref, dt.datetime.fromisoformat(value), "d"))
            else:
                cells.append(_cell_xml(ref, value, "s"))
        parts.append(f'<row r="{r}">{"".join(cells)}</row>')
    parts.append(_SHEET_TAIL)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for name, body in (
            ("[Content_Types].xml", _CONTENT_TYPES),
            ("_rels/.rels", _ROOT_RELS),
            ("xl/workbook.xml", _WORKBOOK),
            ("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS),
            ("xl/styles.xml", _STYLES),
            ("xl/worksheets/sheet1.xml", "".join(parts)),
        ):
            z.writestr(name, body)
    return buf.getvalue()
