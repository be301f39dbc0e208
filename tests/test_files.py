import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from sheetlens.operators import filewise, profile
from sheetlens.sources import sheetfile, uploads, xlsx


def files_frame(spark, named_bodies):
    rows = [(i + 1, name, bytearray(body)) for i, (name, body) in enumerate(named_bodies)]
    return spark.createDataFrame(rows, "file_id long, file_name string, body binary")


def test_header_rule():
    assert sheetfile.header_names(["a", "a", "", "x.y", "A", "Price", "price"]) == [
        "a", "a.1", "Unnamed: 2", "x.y", "A.2", "Price", "price.1",
    ]


def test_csv_rows_padding_and_refusals():
    names, rows = sheetfile.read_csv_bytes(b"a,b\n1,2\n3\n\n\"x, \"\"y\"\"\",NA\n")
    assert names == ["a", "b"] and rows == [["1", "2"], ["3", None], ['x, "y"', None]]
    for body, reason in ((b"a,b\n1,2\n4,5,6\n", "too_many_fields"), (b"a\n\xff\n", "decode_error"), (b"", "empty_file")):
        with pytest.raises(sheetfile.SheetError) as e:
            sheetfile.read_csv_bytes(body)
        assert e.value.reason == reason


def test_inference_and_tokens(spark):
    # A small made-up sheet covering each type rule and the padded ' NA ' value.
    body = (
        "id,age,score,active,flag,joined,city,empty\n"
        "1,30,1.5,True,true,2024-01-01,Hà Nội,\n"
        "2,,2,False,,2024-01-02,NA,\n"
        '3,41,N/A,TRUE,false,2024-01-03,"Huế, ""old"" town",\n'
        "4,25,4.5,false,true,2024-01-04, NA ,\n"
    ).encode("utf-8")
    cells = uploads.read_sheets(files_frame(spark, [("f1.csv", body)]))
    types = {r["column_name"]: r["data_type"] for r in uploads.infer_types(cells).collect()}
    assert types == {
        "id": "bigint", "age": "bigint", "score": "double", "active": "boolean",
        "flag": "boolean", "joined": "string", "city": "string", "empty": "double",
    }
    summary = filewise.browse_summary(cells).first()
    assert (summary["n_rows"], summary["n_cols"], summary["n_missing"], summary["total_pages"]) == (4, 8, 8, 1)
    missing = {r["column_name"]: (r["missing"], r["is_numeric"]) for r in filewise.missing_info(cells, uploads.infer_types(cells)).collect()}
    assert missing == {"age": (1, True), "score": (1, True), "empty": (4, True), "flag": (1, False), "city": (1, False)}


def test_escaped_latin1():
    names, rows = sheetfile.read_escaped_csv_bytes(b"a,b\n\xe9,\\xe9\n\\u1ef1 \\n,ok\n")
    assert names == ["a", "b"] and rows == [["é", "é"], ["ự \n", "ok"]]
    with pytest.raises(sheetfile.SheetError):
        sheetfile.read_escaped_csv_bytes(b"a\n\\x4\n")


def test_workbook_round_trip_and_split(spark, workdir):
    rows = [(i, f"n{i}" if i % 3 else None, i % 2 == 0, None if i == 4 else 1.5 * i) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "id long, name string, paid boolean, x double").withColumn(
        "at", F.lit("2024-05-01 10:20:30.123").cast("timestamp_ntz")
    ).coalesce(1)
    out = os.path.join(workdir, "books")
    books = xlsx.sink_excel(df, out, rows_per_sheet=4)
    assert sorted(r["n_rows"] for r in books.collect()) == [1, 3, 3]
    back = xlsx.scan_excel(spark, out, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_first_sheet_only_and_skipped_cells(spark):
    def sheet(rows):
        body = "".join(f'<row r="{i + 1}">{r}</row>' for i, r in enumerate(rows))
        return f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>'

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S1" sheetId="1" r:id="rId1"/><sheet name="S2" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet(['<c r="A1" t="inlineStr"><is><t>id</t></is></c><c r="B1" t="inlineStr"><is><t>paid</t></is></c>', '<c r="A2"><v>1</v></c><c r="B2" t="b"><v>1</v></c>', '<c r="A3"><v>2</v></c>']))
        z.writestr("xl/worksheets/sheet2.xml", sheet(['<c r="A1" t="inlineStr"><is><t>other</t></is></c>']))
    names, rows = sheetfile.read_xlsx_bytes(buf.getvalue())
    assert names == ["id", "paid"] and rows == [[("1", "n"), ("true", "b")], [("2", "n"), (None, None)]]


def test_header_only_file(spark):
    cells = uploads.read_sheets(files_frame(spark, [("h.csv", b"id,empty,rating\n")]))
    s = filewise.browse_summary(cells).first()
    assert (s["n_rows"], s["n_cols"], s["n_missing"], s["total_pages"]) == (0, 3, 0, 0)
    assert filewise.missing_info(cells, uploads.infer_types(cells)).count() == 0
    assert profile.table_stats(spark.range(0)).first()["n_rows"] == 0
