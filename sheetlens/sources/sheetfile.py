"""Reading one uploaded sheet file into header names and text cells.

These are per-file helpers that run inside Spark tasks (see
:mod:`sheetlens.sources.uploads`); all profiling of the cells happens in
Spark afterwards. A file is read the way the spreadsheet reader reads it:

* CSV: UTF-8 with a header row; doubled quotes are one quote, quoted cells
  keep commas and newlines, blank lines are skipped, short rows are padded
  with missing cells, and a row with more fields than the header fails the
  file.
* xlsx: the first sheet only, row 1 as the header, cells typed as numbers,
  booleans, dates or text; blank rows are skipped.
* Escaped CSV: bytes as Latin-1, with Python string-literal backslash escapes
  decoded inside each cell.

Header names follow one rule: a blank name becomes ``Unnamed: <position>``,
and a repeat of an earlier name, compared without case, gets ``.1``, ``.2``.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import sys
import unicodedata
import zipfile
from collections.abc import Iterator
from fractions import Fraction
from xml.etree import ElementTree as ET

from ..functions.tokens import NULL_TOKEN_SET

csv.field_size_limit(sys.maxsize)

SUPPORTED = ("csv", "xlsx")

# Reasons a file is refused, in the order they are checked.
NO_EXTENSION = "no_extension"
UNSUPPORTED_EXTENSION = "unsupported_extension"
XLS_UNSUPPORTED = "xls_unsupported"
EMPTY_FILE = "empty_file"
DECODE_ERROR = "decode_error"
TOO_MANY_FIELDS = "too_many_fields"
BAD_WORKBOOK = "bad_workbook"


class SheetError(Exception):
    """A file that cannot be read; ``reason`` is one of the refusal reasons."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def extension(name: str) -> str | None:
    """Lower-cased text after the last dot, or None without a dot."""
    if "." not in name:
        return None
    return name.rsplit(".", 1)[1].lower()


def admission(name: str, size: int) -> str | None:
    """The refusal reason decided by name and size alone, or None."""
    ext = extension(name)
    if ext is None:
        return NO_EXTENSION
    if ext not in ("csv", "xlsx", "xls"):
        return UNSUPPORTED_EXTENSION
    if ext == "xls":
        return XLS_UNSUPPORTED
    if size == 0:
        return EMPTY_FILE
    return None


def header_names(raw: list[str]) -> list[str]:
    """Unique column names by the header rule (blank and case-insensitive repeats)."""
    out: list[str] = []
    used: set[str] = set()
    counts: dict[str, int] = {}
    for pos, name in enumerate(raw):
        name = "" if name is None else str(name)
        if name == "":
            name = f"Unnamed: {pos}"
        key = name.lower()
        if key in used:
            k = counts.get(key, 1)
            candidate = f"{name}.{k}"
            while candidate.lower() in used:
                k += 1
                candidate = f"{name}.{k}"
            counts[key] = k + 1
            name = candidate
        else:
            counts.setdefault(key, 1)
        used.add(name.lower())
        out.append(name)
    return out


def _csv_records(text: str):
    """Non-blank records of a CSV text."""
    for rec in csv.reader(io.StringIO(text, newline="")):
        if rec:
            yield rec


def _rows_from_records(records, decode=None):
    """Header names and padded data rows; raises on a row longer than the header."""
    it = iter(records)
    try:
        header = next(it)
    except StopIteration:  # only blank lines
        return [], []
    if decode is not None:
        header = [decode(h) for h in header]
    names = header_names(header)
    width = len(names)
    rows = []
    for rec in it:
        if len(rec) > width:
            raise SheetError(TOO_MANY_FIELDS)
        if decode is not None:
            rec = [decode(v) for v in rec]
        rows.append([None if v in NULL_TOKEN_SET else v for v in rec] + [None] * (width - len(rec)))
    return names, rows


def read_csv_bytes(body: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header names and data rows of a UTF-8 CSV file; raises :class:`SheetError`."""
    if not body:
        raise SheetError(EMPTY_FILE)
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        raise SheetError(DECODE_ERROR) from None
    if text.startswith("\ufeff"):
        text = text[1:]
    return _rows_from_records(_csv_records(text))


# An escape with all backslashes before it consumed in pairs, or a \N with its name.
_NAMED = re.compile(r"\\(?:N(\{[^}]*\})?|.)", re.DOTALL)


def _known_name(match: re.Match) -> str:
    """The escape as it is; one by name that names no character gets another backslash."""
    escape = match[0]
    if not escape.startswith("\\N"):
        return escape
    try:
        unicodedata.lookup((match[1] or "{}")[1:-1])
    except KeyError:
        return "\\" + escape
    return escape


def _unescape(cell: str) -> str:
    # Each character is a Latin-1 byte; decode Python string-literal escapes.
    if "\\" not in cell:
        return cell
    # A last backslash that escapes nothing stays as written, and so do names of no character.
    lone = (len(cell) - len(cell.rstrip("\\"))) % 2
    escaped = _NAMED.sub(_known_name, cell[: len(cell) - lone])
    try:
        return escaped.encode("latin-1").decode("unicode_escape") + "\\" * lone
    except UnicodeDecodeError:
        raise SheetError(DECODE_ERROR) from None


def read_escaped_csv_bytes(body: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of a Latin-1 CSV whose cells hold backslash escapes."""
    if not body:
        raise SheetError(EMPTY_FILE)
    text = body.decode("latin-1")
    import warnings

    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return _rows_from_records(_csv_records(text), decode=_unescape)


# ---------------------------------------------------------------------------
# xlsx
# ---------------------------------------------------------------------------

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_C, _V, _T, _IS, _ROW = (_NS + tag for tag in ("c", "v", "t", "is", "row"))
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in code for ch in "ymdhs") and "general" not in code


def _text_of(el) -> str:
    parts = []
    for node in el.iter():
        if node.tag == f"{_NS}rPh":
            continue
        if node.tag == f"{_NS}t" and node.text:
            parts.append(node.text)
    return _unescaped("".join(parts))


def _unescaped(text: str) -> str:
    """Characters that XML cannot hold are written as _xHHHH_."""
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def serial_to_datetime(serial: float) -> dt.datetime:
    """A spreadsheet day serial as a timestamp, rounded to the microsecond."""
    micros = round(Fraction(serial) * 86_400_000_000)
    return _EXCEL_EPOCH + dt.timedelta(microseconds=micros)


def format_timestamp(t: dt.datetime) -> str:
    text = t.strftime("%Y-%m-%d %H:%M:%S")
    if t.microsecond:
        text += ("." + f"{t.microsecond:06d}").rstrip("0")
    return text


def read_xlsx_bytes(body: bytes, tokens_missing: bool = True) -> tuple[list[str], list[list[tuple[str | None, str | None]]]]:
    """Header names and rows of (value text, kind) of an xlsx workbook's first sheet.

    kind is ``n`` for numbers, ``b`` booleans, ``d`` date-time cells (value as
    ``YYYY-MM-DD HH:MM:SS[.ffffff]``), ``s`` text, and None for empty cells;
    text equal to a missing-value token is empty.
    """
    if not body:
        raise SheetError(EMPTY_FILE)
    try:
        return _read_xlsx(body, tokens_missing)
    except SheetError:
        raise
    except Exception:
        raise SheetError(BAD_WORKBOOK) from None


def sheet_rows(file) -> Iterator[dict[int, tuple[str | None, str | None]]]:
    """The rows of an open workbook's first sheet, one at a time; raises :class:`SheetError`."""
    try:
        yield from SheetReader(file).rows()
    except Exception:
        raise SheetError(BAD_WORKBOOK) from None


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_NS}sheets/{_NS}sheet")
    rid = sheet.get(f"{_REL_NS}id") if sheet is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in z.namelist():
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = st.find(f"{_NS}numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = f.get("formatCode") or ""
    out = set()
    xfs = st.find(f"{_NS}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                out.add(i)
    return out


Cell = tuple[str | None, str | None]  # value text and kind
_WrittenCell = tuple[dict[str, str], str | None, str | None]  # attributes, value and inline text

# Bytes of a sheet that are parsed before its finished rows are handed on.
READ_AT_ONCE = 1 << 16


class _RowCollector:
    """Takes an XML parser's events and keeps nothing but the cells of finished rows."""

    def __init__(self):
        self.finished: list[tuple[str | None, list[_WrittenCell]]] = []
        self.number, self.row = None, []
        self.attributes, self.value, self.inline = None, None, None  # of the cell that is open
        self.texts: list[str] | None = None  # of the element whose text counts

    def take(self) -> list[tuple[str | None, list[_WrittenCell]]]:
        rows, self.finished = self.finished, []
        return rows

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == _C:
            self.attributes, self.value, self.inline = attributes, None, None
        elif tag == _V or tag == _T and self.inline is not None:
            self.texts = []
        elif tag == _IS:
            self.inline = []
        elif tag == _ROW:
            self.number, self.row = attributes.get("r"), []

    def data(self, text: str) -> None:
        if self.texts is not None:
            self.texts.append(text)

    def end(self, tag: str) -> None:
        if tag == _C:
            self.row.append((self.attributes, self.value, None if self.inline is None else "".join(self.inline)))
            self.inline = None
        elif tag == _V:
            self.value, self.texts = "".join(self.texts) or None, None
        elif tag == _T and self.texts is not None:
            self.inline += self.texts
            self.texts = None
        elif tag == _ROW:
            self.finished.append((self.number, self.row))


class SheetReader:
    """The first sheet of a workbook, read row by row from an open file.

    One row is held at a time, and the workbook's shared texts.
    """

    def __init__(self, file):
        self.workbook = zipfile.ZipFile(file)
        self.shared: list[str] = []
        if "xl/sharedStrings.xml" in self.workbook.namelist():
            with self.workbook.open("xl/sharedStrings.xml") as part:
                for _, el in ET.iterparse(part):
                    if el.tag == f"{_NS}si":
                        self.shared.append(_text_of(el))
                        el.clear()
        self.dates = _date_styles(self.workbook)
        self.columns: dict[str, int] = {}  # by their letters

    def rows(self) -> Iterator[dict[int, Cell]]:
        """The cells of each row by column; blank rows between others are empty, later ones are left out."""
        given = blank = 0
        for number, found in self._written_rows():
            cells = self._cells(found)
            if any(value is not None for value, _ in cells.values()):
                skipped = int(number) - 1 - given if number else blank
                yield from ({} for _ in range(skipped))
                yield cells
                given, blank = given + max(skipped, 0) + 1, 0
            else:
                blank += 1

    def _written_rows(self) -> Iterator[tuple[str | None, list[_WrittenCell]]]:
        """The number and the cells of each row that the sheet holds, as soon as it is read."""
        collected = _RowCollector()
        parser = ET.XMLParser(target=collected)
        with self.workbook.open(_first_sheet_path(self.workbook)) as part:
            while data := part.read(READ_AT_ONCE):
                parser.feed(data)
                yield from collected.take()
        parser.close()
        yield from collected.take()

    def _cells(self, row: list[_WrittenCell]) -> dict[int, Cell]:
        cells: dict[int, Cell] = {}
        after = 0
        for attributes, text, inline in row:
            i = self._column(attributes.get("r") or "", after)
            after = i + 1
            value, kind = self._cell(attributes, text, inline)
            if value is not None:
                cells[i] = value, kind
        return cells

    def _column(self, ref: str, after: int) -> int:
        """The column that a reference such as ``AB12`` names; a cell without one follows the last."""
        letters = ref.rstrip("0123456789")
        known = self.columns.get(letters)
        if known is None or letters == ref:
            at = _CELL_REF.match(ref)
            known = _column_index(at.group(1)) if at else after
            if at and at.end() == len(ref):
                self.columns[letters] = known
        return known

    def _cell(self, attributes: dict[str, str], text: str | None, inline: str | None) -> Cell:
        t = attributes.get("t", "n")
        if t == "inlineStr":
            return (_unescaped(inline), "s") if inline is not None else (None, None)
        if text is None:
            return None, None
        if t == "s":
            return self.shared[int(text)], "s"
        if t in ("str", "e"):
            return text, "s"
        if t == "b":
            return ("true" if text.strip() in ("1", "true") else "false"), "b"
        if t == "d":
            return format_timestamp(dt.datetime.fromisoformat(text)), "d"
        number = float(text)
        if self.dates and int(attributes.get("s", "0")) in self.dates:
            return format_timestamp(serial_to_datetime(number)), "d"
        return text, "n"


def present_cell(cell: Cell, tokens_missing: bool = True) -> Cell:
    """The cell, or two None if it holds an empty text or a missing-value token."""
    value, kind = cell
    if kind == "s" and (value == "" or tokens_missing and value in NULL_TOKEN_SET):
        return None, None
    return cell


def sheet_names(header: dict[int, Cell], width: int) -> list[str]:
    """Column names from a sheet's first row."""
    return header_names([header.get(i, (None, None))[0] or "" for i in range(width)])


def _read_xlsx(body: bytes, tokens_missing: bool = True):
    rows = list(SheetReader(io.BytesIO(body)).rows())
    if not rows:
        return [], []
    width = max(max(cells, default=-1) for cells in rows) + 1
    data = [[present_cell(cells.get(i, (None, None)), tokens_missing) for i in range(width)] for cells in rows[1:]]
    return sheet_names(rows[0], width), data


# ---------------------------------------------------------------------------
# Writing one file back in its own format
# ---------------------------------------------------------------------------


def write_csv_bytes(names: list[str], rows: list[list[str | None]]) -> bytes:
    """A UTF-8 CSV file with a header; missing cells are written empty."""
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    w.writerow(names)
    for row in rows:
        w.writerow(["" if v is None else v for v in row])
    return out.getvalue().encode("utf-8")


def write_xlsx_bytes(names: list[str], rows: list[list[tuple[str | None, str | None]]]) -> bytes:
    """A one-sheet workbook of (value text, kind) cells, kinds as :func:`read_xlsx_bytes` gives them."""
    from .xlsx import workbook_bytes

    return workbook_bytes(names, rows)
