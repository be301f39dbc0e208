"""Opening folders from their path alone, and numbering rows. The files are made up for the tests."""

import datetime as dt
import os
import tracemalloc

import pytest
from pyspark.sql import functions as F

from sheetlens.operators import paging
from sheetlens.sources import xlsx
from sheetlens.sources.opened import open_csv, open_workbooks, summarise_workbooks, workbook_columns
from sheetlens.sources.sheetfile import SheetError, SheetReader


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(text.encode())


def test_csv_folder_becomes_one_typed_table(spark, workdir):
    _write(workdir, {
        "b+1 x.csv": "id,Price,note\r\n\r\n1,2.5,\"two\r\nlines, \"\"quoted\"\"\"\r\n2,NA\r\n",
        "a.csv": "﻿id,price,row_no\n10,1e3,true\n 11,,FALSE\n",
        "c.csv": "Note,id,\né,12,\n",
        "d.csv": "id,price,row_no\n",
        "e.csv": "",
    })
    sheet = open_csv(spark, workdir)
    assert sheet.names == ["id", "price", "row_no", "note", "Unnamed: 2"]
    assert sheet.types == ["string", "double", "boolean", "string", "double"]
    rows = {r["row_no"]: tuple(r)[1:] for r in sheet.rows.collect()}
    assert rows == {
        1: ("10", 1000.0, True, None, None),
        2: (" 11", None, False, None, None),
        3: ("1", 2.5, None, 'two\nlines, "quoted"', None),
        4: ("2", None, None, None, None),
        5: ("12", None, None, "é", None),
    }
    assert sheet.table().columns == sheet.names
    assert [r["id"] for r in sheet.page(2, size=3).orderBy("id").collect()] == ["12", "2"]
    assert sheet.page(3, size=3).count() == 0
    cells = {(r["row_no"], r["position"]): r for r in sheet.cells(page_size=2).collect()}
    assert len(cells) == 25 and cells[3, 1]["number"] == 2.5 and cells[3, 1]["value"] is None and cells[3, 1]["page_no"] == 2
    assert cells[2, 2]["value"] == "false" and cells[2, 2]["column_name"] == "row_no"


def test_header_with_a_line_break_and_refusals(spark, workdir):
    _write(f"{workdir}/broken", {"a.csv": '"first\nname",b\n1,2\n3,4\n'})
    sheet = open_csv(spark, f"{workdir}/broken")
    assert sheet.names == ["first\nname", "b"] and [tuple(r) for r in sheet.table().collect()] == [(1, 2), (3, 4)]
    _write(f"{workdir}/long", {"a.csv": 'a,b\n"1,5",2\n3,4,\n'})
    with pytest.raises(Exception, match="more fields than the header"):
        open_csv(spark, f"{workdir}/long")
    _write(f"{workdir}/none", {"a.csv": "\n\n"})
    with pytest.raises(SheetError):
        open_csv(spark, f"{workdir}/none")


def test_splits_of_a_large_file_are_numbered_in_order(spark, workdir):
    _write(workdir, {f"part {i}.csv": "n,text\n" + "".join(f"{1000 * i + k},some text {k}\n" for k in range(1000)) for i in range(3)})
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        sheet = open_csv(spark, workdir)
        assert spark.read.text(workdir).rdd.getNumPartitions() > 10
        assert sheet.rows.where("row_no != c0 + 1").count() == 0 and sheet.rows.count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_parquet_rows_in_file_order(spark, workdir):
    for name, first in (("b", 500), ("a", 0), ("c d", 1200)):
        rows = spark.range(first, first + 500).withColumn("Row_No", F.lit("replaced")).coalesce(1)
        rows.write.parquet(f"{workdir}/{name}")
    table = spark.read.option("recursiveFileLookup", "true").parquet(workdir)
    numbered = paging.number_in_file_order(table).select("*", paging.page_of(F.col("row_no")).alias("page_no"))
    got = [(r["row_no"], r["id"], r["page_no"]) for r in numbered.orderBy("row_no").collect()]
    ids = [*range(1000), *range(1200, 1700)]
    assert got == [(i + 1, n, i // 100 + 1) for i, n in enumerate(ids)]
    assert numbered.columns == ["row_no", "id", "page_no"]
    assert paging.number_in_file_order(table.where("id < 0")).count() == 0


def _workbook(names, rows):
    return xlsx.workbook_bytes(names, rows)


def test_workbooks_become_one_typed_table(spark, workdir):
    n, b, d, s = "n", "b", "d", "s"
    books = {
        "2.xlsx": _workbook(["ID", "extra"], [[("7", n), ("x", s)], [(None, None), ("NA", s)]]),
        "1.XLSX": _workbook(
            ["id", "", "seen", "mixed", "flag", "none"],
            [
                [("1", n), ("0.5", n), ("2024-01-02 03:04:05", d), ("1", n), ("true", b), (None, None)],
                *[[(str(i), n), ("2", n), (None, None), ("text", s), (None, None), ("NaN", s)] for i in range(2, 13)],
            ],
        ),
        "broken.xlsx": b"no workbook",
        "blank.xlsx": _workbook([], []),
    }
    for name, body in books.items():
        with open(f"{workdir}/{name}", "wb") as file:
            file.write(body)
    summaries = summarise_workbooks(spark, workdir)
    assert [r["file"][-11:] for r in summaries.where("problem = 'bad_workbook'").collect()] == ["broken.xlsx"]
    found = [tuple(r) for r in workbook_columns(summaries).orderBy("position").collect()]
    assert found == [
        (0, "id", "number", "bigint", "continuous", 1, 13), (1, "Unnamed: 1", "number", "double", "coded", 2, 12),
        (2, "seen", "timestamp", "timestamp_ntz", "other", 13, 1), (3, "mixed", "text", "string", "categorical", 2, 12),
        (4, "flag", "boolean", "boolean", "categorical", 13, 1), (5, "none", "number", "double", "coded", 14, 0),
        (6, "extra", "text", "string", "categorical", 13, 1),
    ]
    sheet = open_workbooks(spark, workdir)
    rows = {r["row_no"]: tuple(r)[1:] for r in sheet.rows.collect()}
    assert len(rows) == 14 and rows[1] == (1, 0.5, dt.datetime(2024, 1, 2, 3, 4, 5), "1", True, None, None)
    assert rows[12][0] == 12 and rows[13] == (7, None, None, None, None, None, "x") and rows[14] == (None,) * 7


def test_reading_a_large_sheet_holds_one_row(workdir):
    rows = ([(str(i), "n"), ("some text that takes room", "s")] for i in range(60_000))
    with open(f"{workdir}/large.xlsx", "wb") as file:
        file.write(_workbook(["i", "text"], list(rows)))
    tracemalloc.start()
    with open(f"{workdir}/large.xlsx", "rb") as file:
        assert sum(1 for _ in SheetReader(file).rows()) == 60_001
    assert tracemalloc.get_traced_memory()[1] < 3_000_000
    tracemalloc.stop()
