import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetlens.operators import cleaning


@pytest.fixture()
def orders(spark):
    rows = [(1, 10, "x", 10), (2, None, "x", None), (3, 20, "x", 20), (4, 90, None, 90)]
    return spark.createDataFrame(rows, "id long, a long, b string, c long")


def by_id(df):
    return {r["id"]: r.asDict() for r in df.collect()}


def test_drop_changes_only_later_statistics(orders):
    got = by_id(cleaning.handle_missing(orders, {"c": "mean", "b": "drop", "a": "mean"}))
    assert set(got) == {1, 2, 3}
    assert got[2]["a"] == 40.0 and got[2]["c"] == 15.0


def test_median_and_drops(orders):
    assert by_id(cleaning.handle_missing(orders, {"a": "median"}))[2]["a"] == 20.0
    assert set(by_id(cleaning.handle_missing(orders, {"a": "drop", "b": "drop"}))) == {1, 3}


@pytest.mark.parametrize("plan", [{"b": "mean"}, {"a": "Mean"}, {}])
def test_plans_that_do_nothing(orders, plan):
    assert by_id(cleaning.handle_missing(orders, plan)) == by_id(orders)


def test_fill_keeps_present_values_and_makes_double(spark):
    df = spark.createDataFrame([(1, 2), (2, None), (3, 5)], "id long, v long")
    out = cleaning.fill_median(df, "v")
    assert dict(out.dtypes)["v"] == "double"
    assert {r["id"]: r["v"] for r in out.collect()} == {1: 2.0, 2: 3.5, 3: 5.0}


def test_all_missing_column_stays_missing(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, v double")
    assert [r["v"] for r in cleaning.fill_mean(df, "v").collect()] == [None, None]


def _brute_force(rows, names, numeric, plan):
    """Column-by-column cleaning on Python rows, as the cleaning form works."""
    import statistics

    rows = [list(r) for r in rows]
    gaps = [i for i, _ in enumerate(names) if any(r[i] is None for r in rows)]
    filled = set()
    for i in gaps:
        strategy = plan.get(names[i])
        if strategy == "drop":
            rows = [r for r in rows if r[i] is not None]
        elif strategy in ("mean", "median") and numeric[i]:
            values = [r[i] for r in rows if r[i] is not None]
            filled.add(i)
            if values:
                stat = statistics.fmean(values) if strategy == "mean" else statistics.median(values)
                for r in rows:
                    if r[i] is None:
                        r[i] = stat
    return [tuple(float(v) if (i in filled and v is not None) else v for i, v in enumerate(r)) for r in rows]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(-5, 5)),
            st.one_of(st.none(), st.sampled_from(["x", "y"])),
            st.one_of(st.none(), st.integers(0, 9)),
        ),
        min_size=1,
        max_size=25,
    ),
    st.fixed_dictionaries(
        {},
        optional={
            "a": st.sampled_from(["drop", "mean", "median", "none"]),
            "b": st.sampled_from(["drop", "mean"]),
            "c": st.sampled_from(["drop", "mean", "median"]),
        },
    ),
)
def test_plan_matches_column_by_column(spark, rows, plan):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, a long, b string, c long")
    got = sorted(tuple(r) for r in cleaning.handle_missing(df, plan).collect())
    names = ["id", "a", "b", "c"]
    expected = sorted(_brute_force([(i, *r) for i, r in enumerate(rows)], names, [True, True, False, True], plan))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0] and g[2] == e[2]
        for x, y in ((g[1], e[1]), (g[3], e[3])):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-12)
