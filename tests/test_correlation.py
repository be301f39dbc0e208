import numpy as np
import pytest

from sheetlens.operators import correlation, filewise
from sheetlens.sources import uploads


@pytest.fixture()
def table(spark):
    rows = [(1.0, 2.0, 4.0, 5.0, "p"), (2.0, 4.0, 1.0, 5.0, "q"), (3.0, 6.0, 3.0, 5.0, "r"), (4.0, None, 2.0, 5.0, "s"), (None, 1.0, 5.0, 5.0, "t")]
    return spark.createDataFrame(rows, "x double, y double, z double, k double, note string")


def test_pairwise_complete_values(table):
    cells = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation.corr_cells(table).collect()}
    assert cells[("x", "y")] == pytest.approx(1.0)
    assert cells[("x", "z")] == pytest.approx(-0.4)
    assert cells[("y", "z")] == pytest.approx(-0.638172, abs=1e-6)
    assert all(v is None for (a, b), v in cells.items() if "k" in (a, b))
    assert all(cells[(a, b)] == cells[(b, a)] for a, b in cells)
    assert "note" not in {a for a, _ in cells}


def test_bands_use_rounded_values(table):
    bands = {(r["col_a"], r["col_b"]): (r["corr"], r["band"]) for r in correlation.corr_bands(table).collect()}
    assert bands[("x", "y")] == (1.0, "strong_positive")
    assert bands[("x", "z")] == (-0.4, "moderate")
    assert bands[("y", "z")] == (-0.64, "moderate")
    assert bands[("x", "k")] == (None, "undefined")


def test_matrix_layout_and_guards(spark, table):
    rows = {r["column_name"]: r.asDict() for r in correlation.corr_matrix(table).collect()}
    assert list(rows) == ["x", "y", "z", "k"] or set(rows) == {"x", "y", "z", "k"}
    assert rows["y"]["z"] == -0.64 and rows["z"]["y"] == -0.64 and rows["k"]["k"] is None
    with pytest.raises(ValueError):
        correlation.corr_matrix(spark.createDataFrame([("a",)], "t string"))
    with pytest.raises(ValueError):
        correlation.corr_matrix(table.limit(0))


def test_columns_without_shared_rows_are_undefined(spark):
    rows = [(1.0, None, None, 3), (2.0, None, None, 5), (None, 1.0, None, 4), (None, 2.0, None, 9)]
    df = spark.createDataFrame(rows, "x double, y double, empty double, z long")
    cells = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation.corr_cells(df).collect()}
    assert cells[("x", "y")] is None and cells[("empty", "empty")] is None and cells[("empty", "z")] is None
    assert cells[("x", "z")] == pytest.approx(1.0) and cells[("y", "z")] == pytest.approx(1.0)
    assert {r["band"] for r in correlation.corr_bands(df).where("col_a = 'empty'").collect()} == {"undefined"}
    assert {r["column_name"]: r["empty"] for r in correlation.corr_matrix(df).collect()} == dict.fromkeys("x y empty z".split())


def test_each_file_has_its_own_correlations(spark, monkeypatch):
    monkeypatch.setattr(filewise, "ROWS_TOGETHER", 50)
    rng = np.random.default_rng(5)
    files, expected = [], {}
    for file in range(3):
        x = np.round(rng.normal(1e6 * file, 3, (400, 3)), 3)
        x[:, 1] += x[:, 0]
        x[rng.random(x.shape) < 0.1] = np.nan
        x[7, 2] = np.inf
        lines = [",".join("" if np.isnan(v) else str(v) for v in row) + ",5,word," for row in x]
        files.append((file, "f.csv", ("a,b,c,constant,text,empty\n" + "\n".join(lines)).encode()))
        finite = np.where(np.isfinite(x), x, np.nan)
        for i, a in enumerate("abc"):
            for j, b in enumerate("abc"):
                both = ~np.isnan(finite[:, i]) & ~np.isnan(finite[:, j])
                expected[file, a, b] = np.corrcoef(finite[both, i], finite[both, j])[0, 1]
    cells = uploads.read_sheets(spark.createDataFrame(files, "file_id long, file_name string, body binary"))
    types = uploads.infer_types(cells)
    typed = uploads.typed_cells(cells, types)
    got = {tuple(r)[:3]: r["corr"] for r in filewise.corr_cells(typed, types).collect()}
    assert len(got) == 3 * 25 and {k for k, v in got.items() if v is not None} == set(expected)
    assert all(got[k] == pytest.approx(v, abs=1e-9) for k, v in expected.items())
    view = {tuple(r)[:3]: r["band"] for r in filewise.corr_view(typed, types).collect()}
    assert view[0, "a", "c"] == "undefined" and view[0, "a", "a"] == "strong_positive"
