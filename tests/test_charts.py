import pytest

from sheetlens.operators import charts


@pytest.fixture()
def boxes(spark):
    rows = [("a", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)] + [("b", v) for v in (1.0, 2.0, 3.0, 100.0)]
    rows += [("c", 7.0), ("c", None), ("d", None), (None, 5.0)]
    return spark.createDataFrame(rows, "g string, v double")


def test_box_stats(boxes):
    got = {r["g"]: r.asDict() for r in charts.box_stats(boxes, "g", "v").collect()}
    assert set(got) == {"a", "b", "c"}
    a, b, c = got["a"], got["b"], got["c"]
    assert (a["q1"], a["median"], a["q3"], a["whisker_low"], a["whisker_high"], a["n_outliers"]) == (2, 3, 4, 1, 4, 1)
    assert (b["q1"], b["median"], b["q3"]) == (1.75, 2.5, 27.25)
    assert (b["whisker_low"], b["whisker_high"], b["n_outliers"]) == (1, 27.25, 1)
    assert (c["n"], c["q1"], c["whisker_low"], c["whisker_high"], c["n_outliers"]) == (1, 7, 7, 7, 0)


def test_box_outliers_are_input_rows(boxes):
    out = charts.box_outliers(boxes, "g", "v")
    assert out.columns == ["g", "v"]
    assert sorted((r["g"], r["v"]) for r in out.collect()) == [("a", 100.0), ("b", 100.0)]


def test_approximate_box_matches_on_small_groups(boxes):
    exact = {r["g"]: r.asDict() for r in charts.box_stats(boxes, "g", "v").collect()}
    approx = {r["g"]: r.asDict() for r in charts.box_stats_approx(boxes, "g", "v").collect()}
    assert set(exact) == set(approx)
    assert all(approx[g]["n"] == exact[g]["n"] for g in exact)


def test_coded_numeric_group_and_refusals(spark):
    df = spark.createDataFrame([(i % 3, float(i)) for i in range(30)], "k long, v double")
    assert {r["k"] for r in charts.box_stats(df, "k", "v").collect()} == {"0", "1", "2"}
    with pytest.raises(ValueError):
        charts.box_stats(df, "v", "k")
    text = spark.createDataFrame([("a", "b")], "g string, t string")
    with pytest.raises(ValueError):
        charts.box_stats(text, "g", "t")


def test_count_by_skips_missing_keys(spark):
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("b", None), (None, "y"), ("c", "y"), ("c", "y")]
    df = spark.createDataFrame(rows, "kind string, shade string")
    got = {(r["kind"], r["shade"]): r["count"] for r in charts.count_by(df, "kind", "shade").collect()}
    assert got == {("a", "x"): 2, ("a", "y"): 1, ("b", "x"): 1, ("c", "y"): 2}
