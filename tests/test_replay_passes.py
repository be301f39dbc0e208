"""Replaying forms passes over the cells no more often than it must. All contents are made up."""

from sheetlens.operators import filewise, forms
from sheetlens.sources import uploads


def sheet(spark):
    return spark.createDataFrame([(1, "a.csv", bytearray(b"a,b\n1,x\n,y\n3,\n"))], "file_id long, file_name string, body binary")


def test_files_are_written_without_a_join(spark):
    written = uploads.write_sheets(uploads.read_sheets(sheet(spark)).repartition(3, "row_no"))
    assert "Join" not in written._jdf.queryExecution().optimizedPlan().toString()
    assert bytes(written.first()["body"]) == b"a,b\n1,x\n,y\n3,\n"


def test_one_form_parses_its_file_once(spark, monkeypatch):
    parsed, read = [], uploads.read_sheets
    monkeypatch.setattr(uploads, "read_sheets", lambda files: parsed.append(1) or read(files))
    form = "1L request_id, 1L file_id, timestamp'2024-01-01' requested_at, array(struct('strategy_a' name, 'drop' value)) fields"
    counts, done, _ = forms.replay_forms(sheet(spark), spark.range(1).selectExpr(*form.split(", ", 3)))
    assert len(parsed) == 1 and counts.first()["n_requests"] == 1
    assert bytes(done.first()["body"]) == b"a,b\n1,x\n3,\n"


def test_rows_left_are_counted_from_the_dropped_ones(spark):
    cells = uploads.read_sheets(sheet(spark))
    plans = spark.createDataFrame([(1, "a", "drop"), (1, "b", "median")], "file_id long, column_name string, strategy string")
    cleaned = filewise.apply_repairs(filewise.plan_repairs(cells, uploads.infer_types(cells), plans))
    assert "distinct" not in cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert uploads.file_status(cleaned).first()["n_rows"] == 2
