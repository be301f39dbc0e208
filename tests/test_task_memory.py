"""Tasks hold and hand over a bounded part of their files at a time. All contents are made up."""

import pyarrow as pa

from sheetlens.sources import uploads, xlsx


def largest_and_all(mode):
    bodies = [b"a,b\n" + b"1,2\n" * 60_000, b"x\n1\n"]
    files = pa.RecordBatch.from_pydict({"file_id": [1, 2], "file_name": ["a.csv", "b.csv"], "body": bodies})
    sizes = [batch.num_rows for batch in uploads._parser(mode)(iter([files]))]
    return max(sizes), sum(sizes)


def test_parsed_cells_leave_in_small_batches():
    largest, cells = largest_and_all("sheets")
    assert largest <= 100_000 and cells == 120_004


def test_escaped_cells_leave_in_small_batches():
    largest, cells = largest_and_all("escaped")
    assert largest <= 100_000 and cells == 120_004


def test_workbook_rows_leave_in_small_batches(workdir):
    with open(f"{workdir}/a.xlsx", "wb") as file:
        file.write(xlsx.workbook_bytes(["a", "b"], [[(str(i), "n"), ("NA", "s")] for i in range(12_000)]))
    batches = list(xlsx._sheet_reader(["b", "a"], True)(iter([pa.RecordBatch.from_pydict({"path": [f"{workdir}/a.xlsx"]})])))
    assert max(batch.num_rows for batch in batches) <= 5_000
    assert [row for batch in batches for row in batch.to_pylist()] == [{"b": None, "a": str(i)} for i in range(12_000)]


def test_files_of_one_partition_are_dealt_out_by_size(spark, monkeypatch):
    monkeypatch.setattr(uploads, "BYTES_PER_TASK", 1_000)
    files = spark.range(0, 200, 1, 1).selectExpr("id AS file_id", "'a.csv' AS file_name", "encode(repeat('a', 500), 'utf-8') AS body")
    dealt = uploads._dealt_out(files)
    assert dealt.rdd.getNumPartitions() == 100
    assert sorted(row.file_id for row in dealt.collect()) == list(range(200))
