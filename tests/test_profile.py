import math

import pytest
from pyspark.sql import functions as F

from sheetlens.operators import columns, paging, profile


@pytest.fixture()
def roles_table(spark):
    rows = [(i, min(i, 11), min(i, 10), i if i <= 10 else None) for i in range(1, 13)]
    return spark.createDataFrame(rows, "i long, eleven long, ten long, ten_gaps long")


def test_roles_threshold(roles_table):
    got = {r["column_name"]: (r["n_distinct"], r["role"]) for r in columns.column_roles(roles_table).collect()}
    assert got == {"i": (12, "continuous"), "eleven": (11, "continuous"), "ten": (10, "coded"), "ten_gaps": (10, "coded")}


def test_describe_numeric_summary_and_guards(roles_table):
    got = {r["label"]: r["value"] for r in profile.describe_numeric(roles_table, "i").collect()}
    assert got["count"] == 12 and got["mean"] == 6.5 and got["min"] == 1 and got["max"] == 12
    assert got["std"] == pytest.approx(3.605551, rel=1e-6)
    assert (got["25%"], got["50%"], got["75%"]) == (3.75, 6.5, 9.25)
    with pytest.raises(ValueError):
        profile.describe_numeric(roles_table, "ten")
    with pytest.raises(ValueError):
        profile.describe_numeric(roles_table, "absent")


@pytest.fixture()
def kinds(spark):
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("b", None), (None, "y"), ("c", "y"), ("c", "y")]
    return spark.createDataFrame(rows, "kind string, shade string")


def test_frequencies_and_ties(kinds):
    counts = {r["value"]: r["count"] for r in profile.value_counts(kinds, "kind").collect()}
    assert counts == {"a": 3, "b": 2, "c": 2}
    top = [(r["rank"], r["value"], r["count"]) for r in profile.top_values(kinds, "kind", k=2).collect()]
    assert sorted(top) == [(1, "a", 3), (2, "b", 2)]
    summary = {r["label"]: r["value"] for r in profile.describe_any(kinds, "kind").collect()}
    assert summary == {"count": "7", "unique": "3", "top": "a", "freq": "3"}


def test_missing_counts_include_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "")], "x double, t string")
    stats = profile.table_stats(df).first()
    assert (stats["n_rows"], stats["n_cols"], stats["n_missing"]) == (3, 2, 3)
    report = [(r["column_name"], r["missing"], r["is_numeric"]) for r in profile.missing_report(df).collect()]
    assert report == [("x", 2, True), ("t", 1, False)]


@pytest.mark.parametrize("n, pages", [(0, 0), (1, 1), (100, 1), (101, 2), (250, 3)])
def test_page_count(spark, n, pages):
    assert paging.page_count(spark.range(n)).first()["total_pages"] == pages


def test_pages_cover_rows_once(spark):
    df = spark.range(1, 251).withColumnRenamed("id", "k")
    assert [r["k"] for r in paging.page(df, ["k"], 3).collect()] == list(range(201, 251))
    assert paging.page(df, ["k"], 4).count() == 0
    seen = [r["k"] for p in (1, 2, 3) for r in paging.page(df, ["k"], p).collect()]
    assert sorted(seen) == list(range(1, 251))
    with pytest.raises(ValueError):
        paging.page(df, ["k"], 0)


def test_timestamp_summary_text(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",), ("2024-01-02 00:00:00",), (None,)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t")
    )
    got = {r["label"]: r["value"] for r in profile.describe_any(df, "t").collect()}
    assert got["count"] == "2" and got["mean"] == "2024-01-01 12:00:00" and got["25%"] == "2024-01-01 06:00:00"


def test_top_values_all_columns_orders_numbers_natively(spark):
    df = spark.createDataFrame([(9,), (10,), (10,), (9,), (100,)], "n long")
    got = [(r["rank"], r["value"], r["count"]) for r in profile.top_values_all_columns(df).collect()]
    assert sorted(got) == [(1, "9", 2), (2, "10", 2), (3, "100", 1)]


def test_distinct_counts_exact_and_approx(spark):
    df = spark.createDataFrame([(0.0, "É"), (-0.0, "É"), (float("nan"), "é"), (1.0, None)], "x double, t string")
    exact = {r["column_name"]: r["n_distinct"] for r in columns.distinct_counts(df).collect()}
    approx = {r["column_name"]: r["n_distinct"] for r in columns.distinct_counts_approx(df).collect()}
    assert exact == approx == {"x": 2, "t": 2}
    assert not math.isnan(1.0)


def test_approximate_roles_agree(spark, roles_table):
    from sheetlens.operators import columns as cols

    exact = {r["column_name"]: r["role"] for r in cols.column_roles(roles_table).collect()}
    approx = {r["column_name"]: r["role"] for r in cols.column_roles(roles_table, approximate=True).collect()}
    assert exact == approx


def test_pages_in_file_order(spark, workdir):
    import os

    import pyarrow as pa
    import pyarrow.parquet as papq

    # Made-up values written in a known, unsorted order.
    values = [(i * 7919) % 1000 for i in range(250)]
    path = os.path.join(workdir, "ordered.parquet")
    papq.write_table(pa.table({"v": values}), path, row_group_size=64)
    df = spark.read.parquet(path)
    got = [r["v"] for r in paging.page(df, paging.file_order(df), 2).collect()]
    assert got == values[100:200]


def test_columns_without_values_have_count_zero(spark):
    df = spark.createDataFrame([(None, None, None)], "n double, s string, t timestamp")
    for name in df.columns:
        got = {r["label"]: r["value"] for r in profile.describe_any(df, name).collect()}
        assert got.pop("count") == "0"
        assert got.pop("unique", "0") == "0"
        assert got and set(got.values()) == {None}
    counts = {r["column_name"]: r["value"] for r in profile.profile_all_columns(df).where("label = 'count'").collect()}
    assert counts == {"n": "0", "s": "0", "t": "0"}
