"""Exports and readers on unusual input, with results written by hand.

All cell values and files here are made up for the tests.
"""

import datetime as dt
import os

import pandas as pd

from sheetlens.operators import cleaning
from sheetlens.sources import files, sheetfile, xlsx


def test_workbook_export_keeps_every_value(spark, workdir):
    rows = [(1, "NA", dt.datetime(2024, 1, 2, 3, 4, 5)), (2, "bell \x07 and _x0041_", None), (3, None, None)]
    df = spark.createDataFrame(rows, "id long, note string, at timestamp_ntz")
    # Most of these partitions are empty.
    xlsx.sink_excel(df.repartition(8, "id"), f"{workdir}/books")
    got = xlsx.scan_excel(spark, f"{workdir}/books", df.schema, tokens_missing=False)
    assert sorted(map(tuple, got.collect())) == rows
    assert xlsx.sink_excel(df.limit(0), f"{workdir}/none").count() == 0


def test_failed_and_repeated_attempts_leave_no_workbook(spark, workdir):
    os.makedirs(f"{workdir}/out/_attempts")
    for attempt in (3, 4):  # two attempts of one task; only the second one counted
        with open(f"{workdir}/out/_attempts/{attempt}-part-0.xlsx", "w") as file:
            file.write(f"attempt {attempt}")
    counted = pd.DataFrame({"name": ["part-0.xlsx"], "attempt": [4], "n_rows": [7]})
    for _ in range(2):  # publishing can be repeated, too
        (listed,) = xlsx._publisher(f"{workdir}/out")(iter([counted]))
        assert listed["path"].tolist() == [f"{workdir}/out/part-0.xlsx"]
        with open(listed["path"][0]) as file:
            assert file.read() == "attempt 4"
    df = spark.range(25).repartition(3)
    books = xlsx.sink_excel(df, f"{workdir}/books", rows_per_sheet=6)
    assert sorted(os.listdir(f"{workdir}/books")) == sorted(os.path.basename(r["path"]) for r in books.collect())
    assert xlsx.scan_excel(spark, f"{workdir}/books", df.schema).count() == 25


def test_workbook_rows_keep_their_places():
    body = xlsx.workbook_bytes(["a"], [[("1", "n")], [(None, None)], [("3", "n")], [(None, None)]])
    assert sheetfile.read_xlsx_bytes(body) == (["a"], [[("1", "n")], [(None, None)], [("3", "n")]])


def test_last_backslash_stays():
    assert sheetfile.read_escaped_csv_bytes(b"a,b\nC:\\dir\\,\\\\\n") == (["a", "b"], [["C:\\dir\\", "\\"]])


def test_planned_fills_are_double_without_gaps(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, b long, c long")
    cleaned = cleaning.handle_missing(df, {"a": "mean", "b": "median"})
    assert cleaned.dtypes == [("a", "double"), ("b", "double"), ("c", "bigint")]


def test_names_of_no_character_stay_as_written():
    body = rb"a,b" + b"\n" + rb"C:\Names,\N{BULLET}\x41" + b"\n"
    assert sheetfile.read_escaped_csv_bytes(body) == (["a", "b"], [["C:\\Names", "\u2022A"]])
